"""Reports over stored Silver rows, compared with the SQL that states them, run in DuckDB."""

import math
import os
from datetime import timezone

import duckdb
import pytest

from txlake.plans import history

CASES = [
    ("history_gold_partials", history.history_gold_partials, history.HISTORY_GOLD_PARTIALS_SQL, False),
    ("report_gold_totals", history.report_gold_totals, history.GOLD_TOTALS_SQL, True),
    ("report_gold_top_customers", history.report_gold_top_customers, history.GOLD_TOP_CUSTOMERS_SQL, True),
    ("report_gold_windows", history.report_gold_windows, history.GOLD_WINDOWS_SQL, True),
    ("report_silver_totals", history.report_silver_totals, history.SILVER_TOTALS_SQL, True),
    ("report_silver_top_customers", history.report_silver_top_customers, history.SILVER_TOP_CUSTOMERS_SQL, True),
    ("report_silver_per_minute", history.report_silver_per_minute, history.SILVER_PER_MINUTE_SQL, True),
    ("report_silver_exact_totals", history.report_silver_exact_totals, history.SILVER_EXACT_TOTALS_SQL, True),
    ("report_latest_snapshot", history.report_latest_snapshot, history.LATEST_SNAPSHOT_SQL, True),
]


def _norm(v):
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp") and v.tzinfo is not None:
        return v.timestamp()
    if hasattr(v, "timestamp"):
        return v.replace(tzinfo=timezone.utc).timestamp()
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows(rows, ordered):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, name, fn, sql, ordered):
    path = os.path.join(data_dir, folder)
    got = fn(spark, path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW silver_history AS SELECT * FROM read_parquet('{path}/silver_history.parquet')")
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == got.columns
    have = [tuple(r) for r in got.collect()]
    if name == "report_latest_snapshot":
        have = [r[:-1] for r in have]
        want = [r[:-1] for r in want]
    a, b = _rows(have, ordered), _rows(want, ordered)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def test_approx_distinct_within_bounds(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = history.report_silver_totals(spark, path).first()
    approx = history.report_silver_totals_approx(spark, path).first()
    assert abs(approx.unique_customers_approx - exact.unique_customers) <= 0.05 * exact.unique_customers
    assert approx.total_transactions == exact.total_transactions
    per_minute = history.unique_customers_per_minute_approx(spark, path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = dict(
        con.execute(
            f"SELECT epoch(date_trunc('minute', event_ts)), COUNT(DISTINCT customer_id) "
            f"FROM read_parquet('{path}/silver_history.parquet') GROUP BY 1"
        ).fetchall()
    )
    rows = per_minute.collect()
    assert len(rows) == len(want)
    for r in rows:
        exact_n = want[r.minute.timestamp()]
        assert abs(r.customers_approx - exact_n) <= max(1, 0.05 * exact_n)
