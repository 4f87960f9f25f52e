"""Column expressions for the JSON wire format of clicks and counts.

Everything here is a built-in Spark expression, so parsing and rendering run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwindows.schemas import CLICK_FIELDS

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    # The wire format is strict JSON: no single quotes, comments or NaN.
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_WRITE_NULLS = {"ignoreNullFields": "false"}
# Longer texts are left to the parser, which has its own limits.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]{0,9999}+"'
_PLAIN_CLICK = (
    rf'^\{{"seller_id":{_PLAIN_STRING},"ad_id":{_PLAIN_STRING},"timestamp":(?:0|-?[1-9][0-9]{{0,17}}),"page_url":{_PLAIN_STRING}\}}\z'
)


def is_plain_click(text: Column) -> Column:
    """True for a click written as ``click_json`` writes it, with no nulls and
    no escapes. Its fields can be read without parsing the JSON."""
    return text.rlike(_PLAIN_CLICK)


def plain_field(text: Column, field: str) -> Column:
    """The text of a field of a plain click. No string in it holds a quote, so
    a quoted name before a colon is always a key."""
    return F.regexp_extract(text, rf'"{field}":"?([^"]*+)' if field != "timestamp" else r'"timestamp":(-?[0-9]+)', 1)


def parse_object(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse the first JSON value of ``text`` as an object of variant fields.

    Returns a struct with one variant per field and ``_corrupt_record``, which
    is set when the text is not a JSON object. Text after the object is
    ignored; a repeated key keeps its last value. The whole struct is null for
    empty or blank text.
    """
    schema = ", ".join(f"`{f}` variant" for f in fields) + f", {_CORRUPT} string"
    return F.from_json(text, schema, _JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` found one JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def json_type(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null; null when absent."""
    return F.schema_of_variant(v)


def number_text(text: Column, field: str) -> Column:
    """A number of a flat JSON object as it is written in ``text`` (``7.50``,
    ``1e3``), from the first object and the last repeat of its key; null if the
    key is not found in plain letters."""
    first_object = F.regexp_extract(text, r'(?s)^\s*+\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+', 0)
    number = F.regexp_extract(first_object, rf'(?s)^.*"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.nullif(number, F.lit(""))


def is_integer(v: Column) -> Column:
    return v.isNotNull() & json_type(v).isin(*INTEGER_TYPES) & v.try_cast("bigint").isNotNull()


def object_keys(text: Column) -> Column:
    """Top-level keys of the first JSON object in ``text`` (null if none)."""
    return F.json_object_keys(text)


def only_known_keys(keys: Column, known: tuple[str, ...] = CLICK_FIELDS) -> Column:
    """True when every key is one of ``known`` (a code-generated set difference)."""
    allowed = F.array(*[F.lit(k) for k in known])
    return F.size(F.array_except(keys, allowed)) == 0


def to_json_object(*cols: Column | str) -> Column:
    """A compact JSON object of ``cols`` in the given order, nulls written.

    Strings escape the quote, the backslash and characters below U+0020 and
    keep every other character as it is.
    """
    return F.to_json(F.struct(*cols), _WRITE_NULLS)


def click_json(seller_id: Column, ad_id: Column, timestamp: Column, page_url: Column) -> Column:
    """The canonical click value: seller_id, ad_id, timestamp, page_url."""
    return to_json_object(
        seller_id.alias("seller_id"),
        ad_id.alias("ad_id"),
        timestamp.cast("bigint").alias("timestamp"),
        page_url.alias("page_url"),
    )


def count_json(seller_id: Column, count: Column, window_start: Column, window_end: Column) -> Column:
    """The count topic value: seller_id, count, window_start, window_end."""
    return to_json_object(
        seller_id.alias("seller_id"),
        count.cast("bigint").alias("count"),
        window_start.cast("bigint").alias("window_start"),
        window_end.cast("bigint").alias("window_end"),
    )


def count_key(seller_id: Column, window_start: Column) -> Column:
    """The count topic key: ``<seller_id>@<window_start>``."""
    return F.concat(seller_id, F.lit("@"), window_start.cast("string"))
