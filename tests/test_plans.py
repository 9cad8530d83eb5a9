"""Plan checks: no Python in the hot path, no cross products, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import schemas
from tillroll.plans import audits, daily, history, sales, tickets
from tillroll.plans.tables import inputs
from tillroll.sources.zones import Zones

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
       "FlatMapGroupsInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    sales.join_rates_all, sales.tag_hold_reason, sales.preview_landing,
    history.replay_valid_all_days, history.hold_lifecycle, history.vendor_daily_usd,
    history.hold_reason_counts_by_day, history.daily_quality_counts,
    audits.repeated_sales_in_batch, audits.unmatched_currency_sales,
    tickets.ticket_distinct_counts, tickets.ticket_null_counts,
], ids=lambda f: f.__name__)
def test_no_python_or_cross_products(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for word in BAD:
        assert word not in plan, word


def test_day_scan_prunes_partitions(spark, sf001, workdir):
    z = Zones(spark, workdir)
    daily.stage_landing(z, inputs(spark, sf001).landing)
    df = z.scan_day(daily.LANDING, dt.date(2026, 1, 3), schemas.LANDING_DDL)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(Batch_Date" in plan
    assert df.where("Batch_Date <> DATE'2026-01-03'").count() == 0


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(sales.project_sale_keys(spark, sf001))
    assert "ReadSchema: struct<Sale_ID:string,Product_ID:string>" in plan


def test_rates_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(sales.join_rates_all(spark, sf001))
