import math
import random
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal


from tests import model
from txlake.functions import minute_start, parse_event_time, round_half_away, trigger_batch_id, utc_date
from txlake.functions.text import utf8_text

EDGE_TIMES = [
    "2024", "2024-03", "2024-3-1", "2024-03-10", " 2024-03-10 ", "2024-03-10T01", "2024-03-10 01:02",
    "2024-03-10T01:02:03", "2024-03-10T01:02:03Z", "2024-03-10T01:02:03.1234567+0530",
    "2024-03-10T01:30:00+02:00", "2024-03-09T17:46:37.094951-07:00", "2024-03-10Z", "2024-03-10T01+0100",
    "2024-03-10T01:02Z", "20240310T000102Z", "1710028800", "12:00:00", "yesterday", "not-a-time", "",
    "2024-02-30", "2024-02-29", "2023-02-29", "2024-13-01", "2024-03-10T24:00", "2024-03-10T23:59:60",
    "2024-13-45T99:00:00Z", "2024-03-10T01:02:03.", "\t2024-03-10T01:02:03Z\n", "2024-03-10  01:02",
    "2024-03-10T01:02:03+5:30", "2024-03-10T01:02:03+23:59", "2024-03-10T01:02:03-1900", "2024-03-10T01:02+24:00",
    "2024-03-10T01:02:03+05:60", None,
]


def test_event_time_matches_model(spark):
    # Session zone other than UTC: results must not depend on it.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(t,) for t in EDGE_TIMES], "t string")
        got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for t in EDGE_TIMES:
        want = model.event_time(t)
        have = got[t]
        if want is None:
            assert have is None, t
        else:
            assert have is not None, t
            assert have.replace(tzinfo=None) == want.astimezone(timezone.utc).replace(tzinfo=None) or (
                have.astimezone(timezone.utc) == want
            ), t


def test_round_half_away_exact(spark):
    rng = random.Random(7)
    values = [1.005, 0.125, -0.125, 2.675, 1.115, 0.005, 0.0049, -1.005, 12.345, 123456.785, 0.0, -0.0, 3.0]
    values += [round(rng.uniform(0, 1000), 3) for _ in range(2000)]
    values += [rng.uniform(0, 1e6) / rng.randint(1, 60) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values + [math.nan, math.inf, -math.inf, None]], "x double")
    got = df.select("x", round_half_away("x").alias("r")).collect()
    for row in got:
        x = row.x
        if x is None:
            assert row.r is None
        elif math.isnan(x):
            assert math.isnan(row.r)
        elif math.isinf(x):
            assert row.r == x
        else:
            assert row.r == float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), x


def test_time_columns_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = datetime(2024, 3, 9, 23, 59, 59, 999999, tzinfo=timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"),
            minute_start("ts").alias("m"),
            trigger_batch_id("ts").alias("b"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d) == "2024-03-09"
    assert row.b == math.floor(ts.timestamp()) // 10
    assert row.m.astimezone(timezone.utc) == datetime(2024, 3, 9, 23, 59, tzinfo=timezone.utc)


def test_utf8_text_replaces_bad_bytes(spark):
    samples = [b"\xff\xfe{}", b"ok\xc3", b"caf\xc3\xa9", None]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in samples], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == [None if b is None else b.decode("utf-8", errors="replace") for b in samples]
