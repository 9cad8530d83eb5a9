"""History queries against SQL over a plain day-by-day loop.

The loop works on collected rows of the small tables and knows nothing of the
library. DuckDB then states what each query should return from its results.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import D1, D2, D3, bag, hold, landing

from tillroll import schemas
from tillroll.operators import replay
from tillroll.plans import history, sales

REPORT = """
CREATE VIEW report AS
SELECT s.Batch_Date, s.Vendor_ID, v.Vendor_Name, s.Sale_Currency, s.Quantity_Sold,
       CAST(p.Product_Price AS BIGINT) * s.Quantity_Sold AS Sale_Amount,
       CASE WHEN r.Exchange_Rate <> 0 THEN ROUND(CAST(CAST(p.Product_Price AS BIGINT) * s.Quantity_Sold AS DOUBLE)
            / CAST(r.Exchange_Rate AS DOUBLE), 2) END AS Amount_USD
FROM valid s JOIN product_catalog p USING (Product_ID) JOIN vendor_master v USING (Vendor_ID)
JOIN currency_rates r ON s.Sale_Currency = r.Currency_Code
"""

EXPECTED = {
    "replay_valid_all_days": "SELECT * FROM valid",
    "hold_backlog_by_vendor": """
        SELECT Vendor_ID, Hold_Reason, COUNT(*), COUNT(DISTINCT Sale_ID), MIN(Sale_Date)
        FROM held WHERE Batch_Date = (SELECT MAX(Batch_Date) FROM held) GROUP BY ALL""",
    "hold_reason_counts_by_day": """
        SELECT Batch_Date, Hold_Reason, COUNT(*), COUNT(DISTINCT Sale_ID) FROM held GROUP BY ALL""",
    "resent_valid_sales": """
        SELECT Sale_ID, MIN(Batch_Date), MAX(Batch_Date), COUNT(DISTINCT Batch_Date), COUNT(*)
        FROM valid WHERE Sale_ID IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT Batch_Date) > 1""",
    "latest_valid_sale": """
        SELECT Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency, Batch_Date,
               (SELECT COUNT(DISTINCT Batch_Date) FROM valid w WHERE w.Sale_ID = v.Sale_ID)
        FROM valid v WHERE Sale_ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY Sale_ID ORDER BY Batch_Date DESC, Quantity_Sold DESC,
            Product_ID DESC NULLS LAST, Sale_Date DESC NULLS LAST) = 1""",
    "product_daily_quantity": """
        SELECT Batch_Date, Product_ID, COUNT(*), SUM(Quantity_Sold) FROM valid GROUP BY ALL""",
    "vendor_daily_usd": """
        SELECT Batch_Date, Vendor_ID, MAX(Vendor_Name), COUNT(*), SUM(Quantity_Sold), SUM(Amount_USD)
        FROM report GROUP BY Batch_Date, Vendor_ID""",
    "currency_daily_amounts": """
        SELECT Batch_Date, Sale_Currency, COUNT(*), SUM(Sale_Amount), SUM(Amount_USD),
               COUNT(*) - COUNT(Amount_USD) FROM report GROUP BY ALL""",
    "top_vendors_by_usd": """
        SELECT ROW_NUMBER() OVER (ORDER BY SUM(Amount_USD) DESC NULLS LAST, Vendor_ID), Vendor_ID,
               SUM(Amount_USD), COUNT(*) FROM report GROUP BY Vendor_ID ORDER BY 1 LIMIT 10""",
    "vendor_report_rows_named": """
        SELECT Vendor_Name, COUNT(DISTINCT Vendor_ID), COUNT(*) FROM report GROUP BY ALL""",
    "daily_quality_counts": """
        SELECT Batch_Date, Landed, Valid, Released, New_Held, Held - New_Held, Held FROM days""",
    "hold_lifecycle": """
        WITH entered AS (
            SELECT Sale_ID, DATE '2025-12-31' AS d FROM opening_hold UNION ALL SELECT Sale_ID, Batch_Date FROM held),
        firsts AS (SELECT Sale_ID, MIN(d) AS f FROM entered WHERE Sale_ID IS NOT NULL GROUP BY ALL),
        life AS (SELECT f.Sale_ID, f.f, MIN(r.Batch_Date) AS r FROM firsts f
                 LEFT JOIN released r ON r.Sale_ID = f.Sale_ID AND r.Batch_Date > f.f GROUP BY ALL)
        SELECT Sale_ID, f, r,
               Sale_ID IN (SELECT Sale_ID FROM held WHERE Sale_ID IS NOT NULL
                           AND Batch_Date = (SELECT MAX(Batch_Date) FROM days)),
               DATE_DIFF('day', f, COALESCE(r, (SELECT MAX(Batch_Date) FROM days))) FROM life""",
    "daily_usd_forecast_backtest": """
        WITH weeks AS (SELECT DATE '2026-02-04' + 7 * CAST(i AS INT) AS w FROM range(8) t(i)),
        sums AS (
            SELECT w, Vendor_ID,
                   COALESCE(SUM(Amount_USD) FILTER (Batch_Date >= w AND Batch_Date < w + 7), 0) AS actual,
                   COALESCE(SUM(Amount_USD) FILTER (Batch_Date < w AND Batch_Date >= w - 28), 0) / 4 AS f,
                   COALESCE(SUM(Amount_USD) FILTER (Batch_Date < w AND Batch_Date >= w - 7), 0) AS naive
            FROM report, weeks GROUP BY ALL)
        SELECT w, Vendor_ID, actual, f, naive,
               SUM(ABS(f - actual)) OVER (PARTITION BY w) / SUM(ABS(actual)) OVER (PARTITION BY w),
               SUM(ABS(naive - actual)) OVER (PARTITION BY w) / SUM(ABS(actual)) OVER (PARTITION BY w)
        FROM sums""",
}


def _largest(rows, column):
    found = {}
    for r in rows:
        key, value = r["Sale_ID"], r[column]
        if key is not None and value is not None:
            found[key] = max(value, found.get(key, value))
    return found


def _run_days(landed, held):
    """Valid rows, hold snapshots, released sales and counts of each day."""
    by_day = defaultdict(list)
    for r in landed:
        by_day[r[schemas.DAY]].append(r)
    valid, snapshots, released, days = [], [], [], []
    for day in sorted(by_day):
        quantity, vendor = _largest(held, "Quantity_Sold"), _largest(held, "Vendor_ID")
        complete, rejected = [], []
        for r in by_day[day]:
            q = quantity.get(r["Sale_ID"]) if r["Quantity_Sold"] is None else r["Quantity_Sold"]
            v = vendor.get(r["Sale_ID"]) if r["Vendor_ID"] is None else r["Vendor_ID"]
            r = r | {"Quantity_Sold": q, "Vendor_ID": v}
            if q is None or v is None:
                rejected.append(r | {"Hold_Reason": "Qty_Sold Missing" if q is None else "Vendor_ID Missing"})
            else:
                complete.append(r)
        freed = {r["Sale_ID"] for r in complete} & {r["Sale_ID"] for r in held} - {None}
        touched = {r["Sale_ID"] for r in by_day[day]} - {None}
        held = rejected + [r for r in held if r["Sale_ID"] not in touched]
        valid += complete
        snapshots += [r | {schemas.DAY: day} for r in held]
        released += [{"Sale_ID": s, schemas.DAY: day} for s in freed]
        days.append({schemas.DAY: day, "Landed": len(by_day[day]), "Valid": len(complete), "Released": len(freed),
                     "New_Held": len(rejected), "Held": len(held)})
    return valid, snapshots, released, days


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    tables = {t: pq.read_table(f"{sf001}/{t}.parquet") for t in ("sale_landing", "opening_hold")}
    names = [*schemas.HOLD_COLUMNS, schemas.DAY]
    fields = {f.name: f for t in tables.values() for f in t.schema}
    results = _run_days(*(t.to_pylist() for t in tables.values()))
    con.register("valid", pa.Table.from_pylist(results[0], pa.schema([fields[c] for c in names if c != "Hold_Reason"])))
    con.register("held", pa.Table.from_pylist(results[1], pa.schema([fields[c] for c in names])))
    con.register("released", pa.Table.from_pylist(results[2]))
    con.register("days", pa.Table.from_pylist(results[3]))
    for t in ("opening_hold", "product_catalog", "vendor_master", "currency_rates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    con.execute(REPORT)
    return con


def test_adding_a_day_again_changes_nothing(spark):
    land = landing(spark, [("S1", "P1", None, "V1", D1), (None, "P1", None, "V1", D1), ("S1", "P1", None, None, D2),
                           ("S2", "P2", 3, None, D2), ("S1", "P1", 4, None, D3)])
    opening = hold(spark, [("S2", "P2", None, None, schemas.QTY_MISSING)])
    table = replay.replay(land.where(land[schemas.DAY] == D1), opening).history()
    for day in (D2, D2, D3, D3):
        table = replay.add_day(table, land.where(land[schemas.DAY] == day), day)
    assert bag(table) == bag(replay.replay(land, opening).history())


def test_merging_a_day_again_changes_nothing(spark):
    valid = landing(spark, [("S1", "P1", 1, "V1", D1), ("S1", "P1", 2, "V1", D2), ("S1", "P1", 2, "V1", D2),
                            ("S2", "P1", 5, "V1", D1), (None, "P1", 5, "V1", D1)])
    table = None
    for day in (D1, D2, D1, D2, D1):
        table = history.merge_latest(table, valid.where(valid[schemas.DAY] == day))
    got = history.latest_versions(table)
    assert bag(got, ["Sale_ID", "Quantity_Sold", schemas.DAY, "Versions"]) == [("S1", 2, D2, 2), ("S2", 5, D1, 1)]


def test_daily_report_is_published(spark, sf001):
    published = []
    report = sales.daily_report_day(spark, sf001, publish=lambda df: published.append(df.count()))
    assert published == [report.count()]


def test_merging_shuffles_each_row_once(spark):
    valid = landing(spark, [("S1", "P1", 1, "V1", D1), ("S2", "P1", 5, "V1", D2)])
    table = history.merge_latest(None, valid).localCheckpoint()
    merged = history.merge_latest(table, valid)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
