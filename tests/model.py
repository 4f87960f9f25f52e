"""A brute-force model of the click-count semantics in plain Python.

It decodes each record with Python's own JSON parser and applies the
lateness rule by walking every partition in offset order, one record at a
time. It shares no code with the library, so agreement between the two is
evidence that both state the rules the same way.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

FIELDS = ("seller_id", "ad_id", "timestamp", "page_url")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
WS = " \t\n\r"
_INT = re.compile(r"^-?[0-9]+$")


class _Obj(list):
    """A JSON object as its (key, value) pairs, in order."""


class _Num:
    def __init__(self, text: str, integral: bool):
        self.text = text
        self.integral = integral


def _reject(name):
    raise ValueError(f"non-numeric constant {name}")


_DECODER = json.JSONDecoder(
    object_pairs_hook=_Obj,
    parse_int=lambda s: _Num(s, True),
    parse_float=lambda s: _Num(s, False),
    parse_constant=_reject,
)


def parse_first_object(value: bytes):
    """The first JSON value of ``value`` if it is an object, else None."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.lstrip(WS)
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, _Obj) else None


def _text(v):
    if v is None:
        return None, True
    if isinstance(v, str):
        return v, True
    if isinstance(v, bool):
        return ("true" if v else "false"), True
    if isinstance(v, _Num):
        return v.text, True
    return None, False


def _epoch(v):
    if v is None:
        return 0
    if isinstance(v, bool):
        return None
    if isinstance(v, _Num):
        n = int(Decimal(v.text)) if not v.integral else int(v.text)
        return n if LONG_MIN <= n <= LONG_MAX else None
    if isinstance(v, str) and _INT.match(v):
        n = int(v)
        return n if LONG_MIN <= n <= LONG_MAX else None
    return None


def decode(value: bytes | None, record_ms: int) -> tuple[dict | None, str | None]:
    """(fields, error) for one click record."""
    if value is None:
        return None, "null_value"
    obj = parse_first_object(value)
    if obj is None:
        return None, "bad_json"
    fields = dict(obj)
    out = {}
    for f in ("seller_id", "ad_id", "page_url"):
        out[f], ok = _text(fields.get(f))
        if not ok:
            return None, "bad_json"
    out["timestamp"] = _epoch(fields.get("timestamp"))
    if out["timestamp"] is None:
        return None, "bad_json"
    if any(k not in FIELDS for k, _ in obj):
        return None, "unknown_field"
    if record_ms < 0:
        return None, "bad_time"
    return out, None


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - _EPOCH) // timedelta(milliseconds=1)


def load_records(path: str) -> list[dict]:
    """Distinct click records with record_ms, decoded fields and error."""
    rows = pq.read_table(path, columns=["key", "value", "topic", "partition", "offset", "timestamp"]).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for r in seen.values():
        ms = epoch_ms(r["timestamp"])
        fields, error = decode(r["value"], ms)
        key = r["key"].decode("utf-8", errors="replace") if r["key"] is not None else None
        rec = {
            "topic": r["topic"],
            "partition": r["partition"],
            "offset": r["offset"],
            "record_ms": ms,
            "key": key,
            "value": r["value"],
            "error": error,
        }
        rec.update(fields or dict.fromkeys(FIELDS))
        out.append(rec)
    return out


def window_start(ms: int, size: int = 5000) -> int:
    return (ms // size) * size


def lateness(records: list[dict], grace: int = 0, size: int = 5000) -> list[dict]:
    """Candidates in partition offset order with stream_time and late."""
    cands = [r for r in records if r["error"] is None and r["seller_id"] is not None]
    by_part = defaultdict(list)
    for r in cands:
        by_part[(r["topic"], r["partition"])].append(r)
    out = []
    for rows in by_part.values():
        st = None
        for r in sorted(rows, key=lambda x: x["offset"]):
            st = r["record_ms"] if st is None else max(st, r["record_ms"])
            ws = window_start(r["record_ms"], size)
            out.append(dict(r, stream_time=st, window_start=ws, late=ws + size + grace <= st))
    return out


def window_counts(records: list[dict]) -> Counter:
    return Counter(
        (r["seller_id"], window_start(r["record_ms"]))
        for r in records
        if r["error"] is None and r["seller_id"] is not None
    )


def drop_late_counts(records: list[dict], grace: int = 0) -> Counter:
    return Counter((r["seller_id"], r["window_start"]) for r in lateness(records, grace) if not r["late"])


def count_value(seller: str, count: int, start: int) -> str:
    return json.dumps(
        {"seller_id": seller, "count": count, "window_start": start, "window_end": start + 5000},
        ensure_ascii=False,
        separators=(",", ":"),
    )
