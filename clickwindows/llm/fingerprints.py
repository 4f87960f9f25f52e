"""Document fingerprints by consistent weighted sampling.

A text is a set of terms (runs of five words) weighted by how often each
occurs. For every component of the fingerprint, each weighted term draws a
number from gamma and uniform variates that depend only on the term and the
component, and the smallest number wins. Two texts have the same winner with a
probability equal to the generalised Jaccard similarity of their weighted
terms, so the share of equal components estimates it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwindows.llm.tables import read

COMPONENTS = 64
#: Components worked out together; more make code that the JVM does not compile.
PART = 8
TERM_WORDS = 5
WEIGHT_BITS = 24
#: A component is written as so many hexadecimal digits.
DIGITS = 4
#: Gamma variates come from a table of 2^TABLE_BITS equally likely values. The
#: ones in the TAIL ranges that decide the winner of a long text are drawn exactly.
TABLE_BITS = 10
TAIL = 8
#: Documents that are put in order together, and the most such groups.
GROUP_ROWS = 64
MOST_GROUPS = 8192


def gamma_quantiles(n: int) -> list[float]:
    """The middles of n equally likely ranges of the gamma distribution of shape 2."""
    out, x = [], 0.0
    for i in range(n):
        p = (i + 0.5) / n
        low, high = x, 60.0
        for _ in range(60):  # the distribution function is 1 - (1 + x) e^-x
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < p else (low, x)
        out.append(x)
    return out


def terms(text: Column) -> Column:
    """The distinct terms of a text, each as a number: a hash in the upper bits
    and in the lower WEIGHT_BITS how often the term occurs.

    A text of fewer than five words is one term; a text without words has one
    empty term, so that every text has a fingerprint.
    """
    words = F.transform(F.split(text, r"[ \t-\r]+"), lambda w: F.xxhash64(w))
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - TERM_WORDS, F.lit(0))),
        lambda i: F.shiftleft(F.xxhash64(*(F.get(w, i + k) for k in range(TERM_WORDS))), WEIGHT_BITS) + 1,
    )
    ends = lambda s: F.filter(
        F.transform(s, lambda x, i: F.when(~x.eqNullSafe(F.get(s, i + 1)), F.struct(x.alias("term"), i.alias("at")))),
        lambda x: x.isNotNull(),
    )
    counted = lambda e: F.transform(e, lambda x, i: x.term + x.at - F.coalesce(F.get(e, i - 1).at, F.lit(-1)) - 1)
    weighted = lambda s: F.when(F.size(F.array_distinct(s)) == F.size(s), s).otherwise(_with(F.sort_array(s), lambda x: _with(ends(x), counted)))
    return _with(words, lambda w: _with(runs(w), weighted))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _constants(values: Iterable[float], kind: str) -> Column:
    """An array of constants as one literal."""
    values = [repr(v) for v in values]
    return F.split(F.lit(",".join(values)), ",").cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def _draws() -> list[Column]:
    """For each component of the row's part the smallest draw of all terms, with a mark of its winner.

    With r and c from gamma(2, 1) and b uniform, a term of weight w draws
    ln c - r (t - b + 1), where t = floor(ln w / r + b); the winner is the pair
    of term and t. The draw fills the upper bits of a number and the winner's
    mark the lower ones, so that the smallest number tells both.

    Large r and small c win. Above a bound x, r is x plus one exponential
    variate, or plus two with a probability of 1 / (1 + x). For a small c the
    distribution function p is inverted by its series in the root of 2p.
    """
    size = 1 << TABLE_BITS
    quantiles = gamma_quantiles(size)
    bound = gamma_quantiles(size // (2 * TAIL))[-1]  # so that r is above it in TAIL of `size` cases
    r_table = _constants(quantiles, "double")
    c_table = _constants(map(math.log, quantiles), "double")
    out = []
    for k in range(PART):
        h = F.xxhash64(F.shiftright("term", WEIGHT_BITS), F.col("part") + k)
        more = lambda i, k=k: (F.shiftrightunsigned(F.xxhash64("term", F.col("part") + k, F.lit(i)), 11) + 0.5) * 0.5**53
        at_r, at_c = h.bitwiseAND(size - 1).cast("int"), F.shiftright(h, TABLE_BITS).bitwiseAND(size - 1).cast("int")
        large = bound - F.ln(F.when(more(1) * (1 + bound) < 1, more(2) * more(3)).otherwise(more(2)))
        r = F.when(at_r < size - TAIL, F.get(r_table, at_r)).otherwise(large)
        p2 = more(4) * (2 * TAIL / size)
        small = F.ln(p2) / 2 + F.ln(1 + F.sqrt(p2) / 3 + p2 * (11 / 72))
        c = F.when(at_c >= TAIL, F.get(c_table, at_c)).otherwise(small)
        b = F.shiftrightunsigned(h, 2 * TABLE_BITS) * (0.5 ** (64 - 2 * TABLE_BITS))
        t = F.when(F.col("log_weight") == 0, F.lit(0).cast("long")).otherwise(F.floor(F.col("log_weight") / r + b))
        draw = c - r * (t - b + 1)
        rank = ((draw + 1000.0) * float(1 << 30)).cast("long")
        mark = (F.shiftrightunsigned(h, 44) + t * 7919).bitwiseAND((1 << 4 * DIGITS) - 1)
        out.append(F.min(F.shiftleft(rank, 4 * DIGITS).bitwiseOR(mark)).alias(f"c{k}"))
    return out


def add_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The fingerprint of every whole text: `keys` and fingerprint.

    `keys` tell the rows apart. If the table is already dealt out by some of
    them, nothing is moved again. Null counts as empty.
    """
    parts = F.explode(F.array(*map(F.lit, range(0, COMPONENTS, PART)))).alias("part")
    exploded = texts.select(*keys, F.explode(terms(F.coalesce(text, F.lit("")))).alias("term")).select("*", parts)
    weight = F.col("term").bitwiseAND((1 << WEIGHT_BITS) - 1)
    weighted = exploded.select(*keys, "part", "term", F.when(weight > 1, F.ln(weight)).otherwise(0.0).alias("log_weight"))
    least = weighted.groupBy(*keys, "part").agg(*_draws())
    digits = (F.lpad(F.hex(F.col(f"c{k}").bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0") for k in range(PART))
    pieces = least.select(*keys, F.struct("part", F.lower(F.concat(*digits)).alias("digits")).alias("piece"))
    whole = F.array_join(F.sort_array(F.collect_list("piece")).getField("digits"), "")
    return pieces.groupBy(*keys).agg(whole.alias("fingerprint"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal components of two fingerprints, from 0 to 1."""
    parts = lambda x: F.transform(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda i: F.substring(x, i * DIGITS + 1, F.lit(DIGITS)))
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.aggregate(F.zip_with(parts(a), parts(b), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / float(COMPONENTS)


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents with the one that follows by descending doc_id (after the last: the first).

    The ids are cut at up to MOST_GROUPS quantiles, and each group is put in
    order by itself. The first document of a group also goes, as a guest, to
    the end of the group before it, so no group needs to see another. Nulls
    come last; equal ids are in the order of their texts. Adds `after` and
    place, the position in the group.
    """
    ids = docs.agg(F.count("doc_id").alias("n"), F.max("doc_id").alias("top")).first()
    groups = min(MOST_GROUPS, ids.n // GROUP_ROWS + 1)
    cuts = {ids.top} - {None}
    if groups > 1:
        shares = [i / groups for i in range(1, groups)]
        cuts |= set(docs.agg(F.percentile_approx("doc_id", shares, 20 * groups)).first()[0])
    found = _constants(sorted(cuts, reverse=True), "bigint")
    steps = _constants((1 << b for b in reversed(range(len(cuts).bit_length()))), "int")
    # How many cuts are at or above the id, by binary search.
    above = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(found, at + step - 1) >= F.col("doc_id"), at + step).otherwise(at)
    )
    group = F.when(F.col("doc_id").isNull(), F.lit(len(cuts))).otherwise(above)
    is_cut = F.get(found, F.col("group") - 1) == F.col("doc_id")
    wraps = is_cut & (F.col("group") == 1)
    own = F.struct(F.col("group"), F.lit(0).alias("guest"))
    guest = F.struct(F.when(wraps, len(cuts)).otherwise(F.col("group") - 1).alias("group"), F.when(wraps, 2).otherwise(1).alias("guest"))
    dealt = docs.withColumn("group", group).withColumn("at", F.explode(F.when(is_cut, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("group").orderBy(F.col("guest") == 2, F.desc_nulls_last("doc_id"), "text")
    return dealt.select("doc_id", "text", "at.group", "at.guest").withColumns(
        {"after": F.coalesce(F.lead("text").over(order), F.lit("")), "place": F.row_number().over(order)}
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and an edited version of it.

    In the edited text the second half of the characters gives way to as many
    from the start of the next document. Also returns how alike the fingerprint
    is to that of the edited text and to that of the next document.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("after", half))
    rows = _in_order(docs).withColumn("edited", edited)
    versions = F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    keys = ["group", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    facts = {"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)}
    both = rows.withColumns(facts).select(*keys, versions.alias("v")).select(*keys, "v.version", "v.text")
    order = Window.partitionBy("group").orderBy("place", "version")
    prints = add_fingerprints(both, [*keys, "version"]).withColumns(
        {"edited_fingerprint": F.lead("fingerprint").over(order), "next_fingerprint": F.lead("fingerprint", 2).over(order)}
    )
    return prints.where("version = 0 AND guest = 0").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
