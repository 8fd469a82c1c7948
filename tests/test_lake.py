"""The medallion plan against the per-row model, on the odd tables and on rows built here."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests import model
from txlake.operators.decode import json_decode
from txlake.operators.reports import report_quarantine_reasons
from txlake.plans.medallion import MedallionPlan
from txlake.schemas import RECORD_SCHEMA
from txlake.sources.records import read_records, table_path


def _records(spark, folder):
    return read_records(spark, table_path(folder, "tx_records"))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    recs = _records(spark, folder)
    return folder, MedallionPlan(recs), model.lake([r.asDict() for r in recs.collect()])


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_decode_matches_model(case):
    _, plan, m = case
    got = {(r.kafka_partition, r.kafka_offset): r for r in plan.checked.collect()}
    assert len(got) == len(m["bronze"])
    for want in m["bronze"]:
        have = got[(want["kafka_partition"], want["kafka_offset"])]
        assert have.raw_value == want["raw_value"]
        for f in ["transaction_id", "customer_id", "currency", "merchant", "timestamp", "event_id"]:
            assert getattr(have, f) == want[f], (f, want["raw_value"])
        assert _same_float(have.amount, want["amount"]), want["raw_value"]
        assert have.batch_id == want["batch_id"]
        if want["event_ts"] is None:
            assert have.event_ts is None
        else:
            assert have.event_ts.astimezone(timezone.utc) == want["event_ts"]
        assert have.failure_reason == want["failure_reason"], want["raw_value"]


def test_silver_matches_model(case):
    _, plan, m = case
    got = sorted((r.batch_id, r.transaction_id, r.event_id, r.kafka_partition, r.kafka_offset) for r in plan.silver.collect())
    want = sorted((r["batch_id"], r["transaction_id"], r["event_id"], r["kafka_partition"], r["kafka_offset"]) for r in m["silver"])
    assert got == want


def test_late_and_dedup_steps_match_model(case):
    _, plan, m = case
    assert plan.on_time.count() == len(m["on_time"])
    assert plan.late.count() == len(m["late"])
    assert plan.after_event_dedup.count() == len(m["pass1"])
    late = {(r.kafka_partition, r.kafka_offset): r.lateness_seconds for r in plan.late.collect()}
    assert all(s > 0 for s in late.values())


def test_batch_stats_law(case):
    _, plan, _ = case
    bad = plan.batch_stats.filter(
        F.col("bronze_rows") != F.col("quarantine_rows") + F.col("late_rows") + F.col("duplicate_rows") + F.col("silver_rows")
    )
    assert bad.count() == 0
    totals = plan.batch_stats.agg(F.sum("bronze_rows"), F.sum("duplicate_rows")).first()
    assert totals[0] == plan.bronze.count()
    assert totals[1] == plan.duplicates.count()


def test_quarantine_is_complement_of_valid(case):
    _, plan, m = case
    assert plan.quarantine.count() + plan.valid.count() == plan.bronze.count()
    want = Counter(r["failure_reason"] for r in m["bronze"] if r["failure_reason"])
    got = {r.failure_reason: r.n for r in report_quarantine_reasons(plan.quarantine).collect()}
    assert got == dict(want)
    assert "unknown" not in got


def test_gold_sums_equal_silver(case):
    _, plan, _ = case
    g = plan.gold.agg(F.sum("transaction_count").alias("n")).first().n
    assert g == plan.silver.count()
    partial = plan.gold.groupBy("batch_id").agg(F.sum("transaction_count").alias("n"))
    snap = plan.snapshots.select("batch_id", F.col("total_transactions").alias("n"))
    assert sorted(partial.collect()) == sorted(snap.collect())


def test_global_dedup_is_subset(case):
    _, plan, _ = case
    g = plan.silver_global
    assert g.count() == g.select("transaction_id").distinct().count() == g.select("event_id").distinct().count()
    keys = ["batch_id", "transaction_id", "kafka_partition", "kafka_offset"]
    assert g.select(*keys).subtract(plan.silver.select(*keys)).count() == 0


T0 = datetime(2024, 3, 10, 12, 0, 0, tzinfo=timezone.utc)


def _rec(offset, broker_s, payload, partition=0, key=b"7"):
    """A made-up topic record for the tests."""
    value = None if payload is None else payload.encode()
    return (key, value, "transactions", partition, offset, T0 + timedelta(seconds=broker_s), 0)


def _payload(txn, ts, amount=10.0, event_id=None, customer=7):
    ev = "" if event_id is None else f', "event_id": "{event_id}"'
    return f'{{"transaction_id": {txn}, "customer_id": {customer}, "amount": {amount}, "timestamp": "{ts}"{ev}}}'


def test_batch_scope_by_hand(spark):
    # Batch 0 is broker time 12:00:00-12:00:09, batch 1 the next ten seconds.
    rows = [
        _rec(1, 0, _payload(1, "2024-03-10T12:10:00Z", 10, "a")),
        _rec(2, 1, _payload(1, "2024-03-10T12:10:00Z", 10, "a")),
        _rec(3, 2, _payload(1, "2024-03-10T12:09:59Z", 99, "b")),
        _rec(4, 3, _payload(2, "2024-03-10T12:00:00Z", 20, "c")),
        _rec(5, 4, _payload(3, "2024-03-10T11:59:59.999999Z", 30, "d")),
        _rec(6, 5, _payload(4, "2024-03-10T23:00:00Z", -1, "e")),
        _rec(7, 6, _payload(5, "2024-03-10T12:00:59.999999Z", 40, "f")),
        _rec(8, 10, _payload(1, "2024-03-10T12:10:00Z", 10, "a")),
        _rec(9, 20, _payload(6, "2024-03-10T09:00:00Z", 50, "g")),
        _rec(10, 30, _payload(7, "2024-03-10T12:11:00Z", 0, "h")),
    ]
    plan = MedallionPlan(spark.createDataFrame(rows, RECORD_SCHEMA))
    silver = sorted((r.batch_id - plan.silver.agg(F.min("batch_id")).first()[0], r.event_id) for r in plan.silver.collect())
    assert silver == [(0, "a"), (0, "c"), (0, "f"), (1, "a"), (2, "g")]
    assert plan.quarantine.count() == 2
    assert plan.silver.agg(F.sum("amount")).first()[0] == 130
    assert plan.gold.count() == 4
    snaps = plan.snapshots.orderBy("batch_id").collect()
    assert [s.total_transactions for s in snaps] == [3, 1, 1]
    assert snaps[-1].total_revenue == 50
    assert plan.silver.agg(F.avg("amount")).first()[0] == 26
    assert plan.gold.agg(F.avg("avg_transaction_value")).first()[0] == 25
    dropped = {r.kafka_offset: (r.dropped_by, r.kept_offset) for r in plan.duplicates.collect()}
    assert dropped == {2: ("event_id", 1), 3: ("transaction_id", 1)}


def test_defaults_and_fallback(spark):
    rows = [
        _rec(1, 0, '{"transaction_id": 1, "customer_id": 7, "amount": 10.5, "timestamp": "2024-01-01T00:00:00Z"}'),
        _rec(2, 0, '{"transaction_id": 2, "customer_id": 7, "amount": 1, "currency": "", "timestamp": "2024-01-01T00:00:01Z", "event_id": ""}'),
        _rec(3, 0, '{"transaction_id": 3, "customer_id": 7, "amount": "NaN", "currency": " usd", "timestamp": "2024-01-01T01:30:00+02:00"}'),
    ]
    plan = MedallionPlan(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {r.kafka_offset: r for r in plan.valid.collect()}
    assert got[1].currency == "USD" and got[1].event_id == "1-7-2024-01-01T00:00:00Z"
    assert got[2].currency == "" and got[2].event_id == ""
    assert got[3].currency == " usd" and math.isnan(got[3].amount)
    bronze = {r.kafka_offset: r for r in plan.bronze.collect()}
    assert str(bronze[3].event_date) == "2023-12-31"


def test_unreadable_values_are_kept_in_bronze(spark):
    rows = [
        _rec(1, 0, None),
        _rec(2, 0, ""),
        _rec(3, 0, "[]"),
        _rec(4, 0, "42"),
        _rec(5, 0, '{"transaction_id": 1, "customer_id": "x"}'),
        _rec(6, 0, '{"transaction_id": 1, "customer_id": 7, "amount": 5, "timestamp": "20240101"}'),
    ]
    plan = MedallionPlan(spark.createDataFrame(rows, RECORD_SCHEMA))
    reasons = {r.kafka_offset: r.failure_reason for r in plan.quarantine.collect()}
    assert reasons == {1: "null_transaction_id", 2: "null_transaction_id", 3: "null_transaction_id",
                       4: "null_transaction_id", 5: "null_customer_id", 6: "bad_timestamp"}
    dates = {r.kafka_offset: r.event_date for r in plan.bronze.collect()}
    assert all(d is not None for d in dates.values())


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    recs = _records(spark, odd_dir)
    a = MedallionPlan(recs).silver.select("batch_id", "transaction_id", "kafka_offset")
    b = MedallionPlan(recs.repartition(7, "offset")).silver.select("batch_id", "transaction_id", "kafka_offset")
    assert sorted(a.collect()) == sorted(b.collect())


def test_layer_laws(case):
    _, plan, _ = case
    from txlake.functions import minute_start
    from txlake.operators.gold import gold_reaggregated

    merged = gold_reaggregated(plan.gold).select("window_start", "customer_id", "transaction_count", "total_revenue")
    per_minute = plan.silver.groupBy(minute_start("event_ts").alias("window_start"), "customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_revenue")
    )
    keys = ["window_start", "customer_id"]
    joined = merged.alias("g").join(per_minute.alias("s"), keys, "full_outer")
    assert joined.filter(F.col("g.transaction_count") != F.col("s.transaction_count")).count() == 0
    assert joined.filter(F.col("g.transaction_count").isNull() | F.col("s.transaction_count").isNull()).count() == 0
    close = F.abs(F.col("g.total_revenue") - F.col("s.total_revenue")) <= 1e-6 * F.abs(F.col("s.total_revenue")) + 1e-9
    assert joined.filter(~(close | (F.isnan("g.total_revenue") & F.isnan("s.total_revenue")))).count() == 0

    bad = plan.silver.filter(
        F.col("transaction_id").isNull() | F.col("customer_id").isNull() | F.col("event_ts").isNull()
        | ~((F.col("amount") > 0) | F.isnan("amount"))
    )
    assert bad.count() == 0

    late = plan.late.select("kafka_partition", "kafka_offset")
    assert late.join(plan.quarantine, ["kafka_partition", "kafka_offset"]).count() == 0
    assert late.join(plan.silver, ["kafka_partition", "kafka_offset"]).count() == 0


def test_names_repeated_inside_a_value_touch_no_other_field(spark):
    """Payloads made up for the test; the last of two equal names counts at the top, too."""
    texts = ['{"transaction_id": 1, "amount": {"a": {"b": 1, "b": 2}}, "customer_id": 7, "merchant": "m", "event_id": "e"}', '{"amount": 3, "x": {"y": 1, "y": 2}, "merchant": "n"}']
    rows = json_decode(spark.createDataFrame([(t,) for t in texts], "raw_value string")).collect()
    assert [(r.transaction_id, r.customer_id, r.amount, r.merchant, r.event_id) for r in rows] == [(1, 7, None, "m", "e"), (None, None, 3.0, "n", None)]
