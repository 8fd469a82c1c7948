"""Repair, restatement, compaction, settlement and topic checks against plain Python over the odd tables."""

import json
import math
import os
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import model
from txlake.operators import payments, ranks, topic_health
from txlake.plans import accounts
from txlake.sinks.versions import complete_versions, read_version, write_version
from txlake.sources.records import read_records, read_table, table_path

UTC = timezone.utc


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _plain(v):
    if isinstance(v, datetime):
        return v.astimezone(UTC).replace(tzinfo=None)
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lake(spark, folder):
    return model.lake(_rows(read_records(spark, table_path(folder, "tx_records"))))


@pytest.fixture(scope="module")
def silver(spark, folder):
    return _rows(read_table(spark, folder, "silver_history"))


def _code(currency):
    return currency.strip().upper()


def test_readers_keep_the_last_complete_version(spark, tmp_path):
    table, rows = f"{tmp_path}/table", spark.range(3).select("id", (F.col("id") % 2).alias("part"))
    assert read_version(spark, table, rows.schema).count() == 0
    first = write_version(rows, table, "part")
    broken = rows.withColumn("id", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        write_version(broken, table, "part")
    assert read_version(spark, table, rows.schema).count() == 3
    write_version(rows.where("id = 0"), table, "part")
    assert read_version(spark, table, rows.schema).count() == 1 and os.path.isdir(first) and len(complete_versions(spark, table)) == 2


def _merchant(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name or "").lower()).strip() or None


def _once(silver):
    kept = {}
    for r in sorted(silver, key=lambda r: (r["silver_processed_ts"], r["kafka_partition"], r["kafka_offset"], r["merchant"] is None)):
        kept.setdefault(r["transaction_id"], r)
    return list(kept.values())


def test_settlement(spark, folder, silver, tmp_path):
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in _once(silver):
        group = want[_merchant(r["merchant"]), _code(r["currency"]), r["event_date"]]
        group[0] += 1
        group[1] += not math.isfinite(r["amount"])
        group[2] += r["amount"] if math.isfinite(r["amount"]) else 0
    found = {tuple(r)[:3]: tuple(r)[3:] for r in accounts.settle(read_table(spark, folder, "silver_history"), f"{tmp_path}/held").collect()}
    assert found.keys() == want.keys()
    for k, v in want.items():
        assert found[k] == pytest.approx(tuple(v)), k
    assert spark.read.parquet(f"{tmp_path}/held").count() == sum(v[1] for v in want.values())


def test_spellings_of_a_merchant(spark):
    names = ["Café  Noir", "café noir ", " CAFÉ\tNOIR", None, "", " 　", "Ab"]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    assert [r.n for r in frame.select("i", payments.merchant_name("n").alias("n")).orderBy("i").collect()] == ["café noir"] * 3 + [None] * 3 + ["ab"]


@pytest.mark.parametrize("job,sql", [(accounts.currency_revenue, accounts.CURRENCY_REVENUE_SQL), (accounts.payment_velocity, accounts.PAYMENT_VELOCITY_SQL)])
def test_accounts_match_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW silver_history AS SELECT * FROM read_parquet('{folder}/silver_history.parquet')")
    key = lambda r: str(r[:2])
    for got, want in zip(sorted((tuple(map(_plain, r)) for r in job(spark, folder).collect()), key=key), sorted((tuple(map(_plain, r)) for r in con.execute(sql).fetchall()), key=key), strict=True):
        assert all(a == b or a == pytest.approx(b) for a, b in zip(got, want, strict=True))


def test_statements(spark, folder, silver):
    want, so_far = {}, defaultdict(lambda: [0, 0.0])
    for r in sorted(_once(silver), key=lambda r: (r["event_ts"], r["transaction_id"])):
        entry = so_far[r["customer_id"], _code(r["currency"])]
        entry[0] += 1
        entry[1] += r["amount"] if math.isfinite(r["amount"]) else 0
        want[r["transaction_id"]] = (r["customer_id"], _code(r["currency"]), entry[0], _plain(r["event_ts"]), r["merchant"], _plain(r["amount"]), pytest.approx(entry[1]))
    found = accounts.customer_statements(spark, folder).collect()
    assert {r.transaction_id: tuple(_plain(v) for c, v in r.asDict().items() if c != "transaction_id") for r in found} == want
    assert len(found) == len(want)


def test_unusual_amounts(spark, folder, lake, silver):
    size = lambda r: (math.isnan(r["amount"]), 0 if math.isnan(r["amount"]) else r["amount"])
    past = defaultdict(list)
    for r in _once(silver):
        past[r["customer_id"], _code(r["currency"])].append(size(r))
    want = {}
    for r in model._first_per(model._first_per(lake["silver"], lambda r: r["event_id"]), lambda r: r["transaction_id"]):
        earlier = past[r["customer_id"], _code(r["currency"])]
        want[r["transaction_id"]] = (r["customer_id"], _code(r["currency"]), _plain(r["amount"]), len(earlier), sum(p >= size(r) for p in earlier))
    found = accounts.unusual_amounts(spark, folder).collect()
    assert {r.transaction_id: tuple(map(_plain, r))[1:] for r in found} == want and len(found) == len(want)


def test_odd_amounts_are_ranked(spark):
    amounts = [0.5, 0.9, 1.0, 1.0, 7.25, 2e15, 3e15, math.inf, math.nan, math.nan]
    past = spark.createDataFrame([(1, "usd", a) for a in amounts], "customer_id long, currency string, amount double")
    new = spark.createDataFrame([(i, 1, " USD", a) for i, a in enumerate([*amounts, 0.1, 5.0])] + [(99, 2, "USD", 1.0)], "transaction_id long, customer_id long, currency string, amount double")
    found = {r.transaction_id: (r.past_payments, r.past_at_least) for r in payments.unusual_amounts(new, past).collect()}
    assert found == dict(enumerate((10, n) for n in [10, 9, 8, 8, 6, 5, 4, 3, 2, 2, 10, 6])) | {99: (0, 0)}


def _paths(value, path="$"):
    """Types and paths of a payload whose numbers were read as (type,) tuples."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, value[0] if isinstance(value, tuple) else names[type(value)]
    for name, inner in value.items() if isinstance(value, dict) else []:
        yield from _paths(inner, f"{path}.{name}")
    for inner in value if isinstance(value, list) else []:
        yield from _paths(inner, f"{path}[]")


def test_payload_fields(spark, folder):
    made_up = [b'{"a b":[1,{"c":1.0}],"a b":[2e1,{"c":null},NaN,[]]}', b'{"a": 1} x', b"\xff", b"-5", b"[" * 100_000, b'"\\ud800"']
    rows = [(v, datetime(2024, 1, 1, i, tzinfo=UTC)) for i, v in enumerate([*made_up, None])]
    records = read_records(spark, table_path(folder, "tx_records")).select("value", "timestamp")
    records = records.union(spark.createDataFrame(rows, records.schema))
    seen = defaultdict(list)
    for r in records.collect():
        try:
            told = json.loads(bytes(r.value or b"").decode(), parse_int=lambda _: ("integer",), parse_float=lambda _: ("float",), parse_constant=lambda _: ("float",))
        except (ValueError, RecursionError):
            continue
        for found in set(_paths(told)):
            seen[found].append(_plain(r.timestamp))
    found = {tuple(r)[:2]: tuple(map(_plain, r))[2:] for r in topic_health.payload_fields(records).collect()}
    assert found == {k: (len(v), min(v), max(v)) for k, v in seen.items()}
    assert ("$.a b[].c", "null") in found and ("$.a b[].c", "float") not in found


def test_percentiles_of_one_large_group(spark):
    values = spark.range(30_000).select(F.lit(1).alias("g"), F.expr("(id * 7919 % 30000 - 9000) * 123456789 div (1 + id % 3)").alias("v"))
    ordered = sorted(r.v for r in values.collect())
    found = {r.percent: r.value for r in ranks.exact_percentiles(values, "g", "v", [1, 50, 99, 100]).collect()}
    assert found == {p: ordered[p * 300 - 1] for p in (1, 50, 99, 100)}


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_offset_gaps(spark, block):
    at = lambda o: datetime(2024, 1, 1) + timedelta(seconds=o)
    offsets = {0: [5, 6, 6, 9, 10, 30, 31], 1: [3, 7, 8, 20], 2: [4, 9], 3: [1, 2, 3], 4: [1, 9]}
    upto = {1: 5, 2: 1, 4: 9, 5: 7}
    want = set()
    for p, found in offsets.items():
        lost = [o for o in range(upto.get(p, min(found) - 1) + 1, max(found)) if o not in found]
        for o in lost:
            if o - 1 not in lost:
                last = next(e for e in range(o, 99) if e + 1 not in lost)
                want.add((p, o, last, last - o + 1, at(o - 1) if o - 1 in found else None, at(last + 1)))
    rows = spark.createDataFrame([(p, o, at(o).replace(tzinfo=UTC)) for p, x in offsets.items() for o in x], "partition int, offset long, timestamp timestamp")
    got = topic_health.offset_gaps(rows, spark.createDataFrame(list(upto.items()), "partition int, upto long"), block)
    assert {tuple(map(_plain, r)) for r in got.collect()} == want
