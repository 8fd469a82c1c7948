"""A per-row Python model of the lake's rules, used as a brute-force check of the Spark plans.

It reads records the way a permissive JSON reader does and applies the batch
rules with plain loops; it is meant for small inputs only.
"""

from __future__ import annotations

import ast
import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

I64 = (-(2**63), 2**63 - 1)
SPECIAL_AMOUNTS = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}
FIELDS = ["transaction_id", "customer_id", "amount", "currency", "merchant", "timestamp", "event_id"]

TS = re.compile(
    r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?"
    r"(?:[T ](\d{1,2})(?::(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?)?"
    r"(?:Z|([+-])(\d{2}):?(\d{2}))?\s*$"
)


def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _pairs(text):
    """Parse like a lenient JSON reader; returns a list of (name, value) pairs, or None."""
    if not text:
        return None
    def hook(pairs):
        return ("obj", pairs)

    try:
        value, _ = json.JSONDecoder(object_pairs_hook=hook).raw_decode(text.lstrip())
    except ValueError:
        try:
            value = ast.literal_eval(text.strip())
            if isinstance(value, dict):
                value = ("obj", list(value.items()))
        except (ValueError, SyntaxError):
            return None
    if isinstance(value, tuple) and value and value[0] == "obj":
        return value[1]
    return None


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "obj":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _convert(name, v):
    """The value of a field, or None if it has the wrong JSON type."""
    if v is None:
        return None
    if name in ("transaction_id", "customer_id"):
        if isinstance(v, int) and not isinstance(v, bool) and I64[0] <= v <= I64[1]:
            return v
        return None
    if name == "amount":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        if isinstance(v, str) and v in SPECIAL_AMOUNTS:
            return SPECIAL_AMOUNTS[v]
        return None
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"))


def decode(text):
    out = dict.fromkeys(FIELDS)
    pairs = _pairs(text)
    if pairs is None:
        return out
    for name, v in pairs:
        if name in out:
            out[name] = _convert(name, v)
    return out


def event_time(text):
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, sign, oh, om = m.groups()
    try:
        local = datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    if oh is not None and (int(oh) > 23 or int(om) > 59):
        return None
    micros = int((frac or "").ljust(6, "0")[:6] or 0)
    offset = 0 if sign is None else (1 if sign == "+" else -1) * (int(oh) * 3600 + int(om) * 60)
    return local + timedelta(microseconds=micros) - timedelta(seconds=offset)


def batch_of(ts, trigger=10):
    return math.floor(ts.timestamp() // trigger)


def lake_reason(r):
    if r["transaction_id"] is None:
        return "null_transaction_id"
    if r["customer_id"] is None:
        return "null_customer_id"
    if r["amount"] is None:
        return "null_amount"
    if not math.isnan(r["amount"]) and r["amount"] <= 0:
        return "non_positive_amount"
    if r["event_ts"] is None:
        return "bad_timestamp"
    return None


def bronze(records):
    rows = []
    for rec in records:
        raw = utf8(rec["value"])
        r = {
            "kafka_key": utf8(rec["key"]),
            "kafka_partition": rec["partition"],
            "kafka_offset": rec["offset"],
            "kafka_ingest_ts": rec["timestamp"],
            "raw_value": raw,
            **decode(raw),
        }
        r["batch_id"] = batch_of(rec["timestamp"])
        r["event_ts"] = event_time(r["timestamp"])
        r["failure_reason"] = lake_reason(r)
        rows.append(r)
    return rows


def _arrival(r):
    return (r["kafka_ingest_ts"], r["kafka_partition"], r["kafka_offset"])


def _first_per(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or _arrival(r) < _arrival(best[k]):
            best[k] = r
    return list(best.values())


def lake(records, lateness=timedelta(minutes=10)):
    """All layers of the model: dict of lists of row dicts."""
    rows = bronze(records)
    valid = []
    for r in rows:
        if r["failure_reason"] is None:
            v = dict(r)
            v["currency"] = v["currency"] if v["currency"] is not None else "USD"
            if v["event_id"] is None:
                v["event_id"] = f'{v["transaction_id"]}-{v["customer_id"]}-{v["timestamp"]}'
            valid.append(v)
    newest = defaultdict(lambda: None)
    for v in valid:
        b = v["batch_id"]
        newest[b] = v["event_ts"] if newest[b] is None else max(newest[b], v["event_ts"])
    on_time = [v for v in valid if v["event_ts"] >= newest[v["batch_id"]] - lateness]
    late = [v for v in valid if v["event_ts"] < newest[v["batch_id"]] - lateness]
    pass1 = _first_per(on_time, lambda r: (r["batch_id"], r["event_id"]))
    silver = _first_per(pass1, lambda r: (r["batch_id"], r["transaction_id"]))
    return {"bronze": rows, "valid": valid, "on_time": on_time, "late": late, "pass1": pass1, "silver": silver,
            "cutoffs": {b: t - lateness for b, t in newest.items()}}
