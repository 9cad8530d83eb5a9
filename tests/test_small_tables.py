"""Whole queries over folders of small invented tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import D1, D2, D3, TS, bag, hold, landing
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import audits, history, tickets


def write(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def sales_folder(spark, workdir):
    rows = [
        ("S1", "P1", None, "V1", D1), ("S2", "P1", 1, None, D1), ("S3", "P1", None, None, D1), ("S3", "P1", None, None, D1),
        ("S1", "P1", 3, "V1", D3), ("S9", "P1", 2, None, D2)]
    rows += [(f"T{i}", "P1", i, "V1", D2) for i in range(1, 10)]
    return write(
        workdir, sale_landing=landing(spark, rows),
        opening_hold=hold(spark, [("S9", "P1", None, "V1", schemas.QTY_MISSING), ("S8", "P1", 1, None, schemas.VENDOR_MISSING)]),
        product_catalog=spark.createDataFrame([("P1", "one", 10, "USD", TS)], schemas.PRODUCT_DDL),
        vendor_master=spark.createDataFrame([("V1", "Shop", *[None] * 5, TS)], schemas.VENDOR_DDL),
        currency_rates=spark.createDataFrame([("Dollar", "USD", 1.0, TS)], schemas.RATE_DDL))


def test_release_latency(spark, sales_folder):
    # S1 waits two days, S9 (held since 31 December) two; S3, S2 and S8 still wait.
    assert bag(history.release_latency_by_reason(spark, sales_folder)) == [
        (schemas.QTY_MISSING, 3, 2, 1, 2.0), (schemas.VENDOR_MISSING, 2, 0, 2, None)]


def test_sketches_are_exact_on_few_rows(spark, sales_folder):
    assert bag(audits.approx_distinct_sales_per_day(spark, sales_folder)) == [(D1, 3), (D2, 10), (D3, 1)]
    # Amounts of 10 to 90, with 20 and 30 twice.
    assert bag(history.approx_amount_usd_quantiles(spark, sales_folder)) == [("USD", 11, 40.0, 80.0, 90.0)]


def test_ticket_estimates(spark, workdir):
    n = F.col("id")
    table = spark.range(40_000).select(
        n.alias("Summons_Number"), F.when(n % 50 == 0, "BUSY").when(n % 50 == 1, None).otherwise(n.cast("string")).alias("Plate_ID"),
        F.when(n < 100, "NJ").otherwise("NY").alias("Registration_State"), F.lit("01/02/2015").alias("Issue_Date"))
    folder = write(workdir, parking_tickets=table)
    states = {r.Registration_State: r for r in tickets.approx_distinct_plates_by_state(spark, folder).collect()}
    assert (states["NJ"].Tickets, states["NY"].Tickets) == (100, 39_900)
    assert states["NJ"].Plates == pytest.approx(97, abs=4)
    assert states["NY"].Plates == pytest.approx(38_305, rel=0.04)
    busy = tickets.approx_frequent_plates(spark, folder).collect()
    assert [r.Plate_ID for r in busy] == ["BUSY"] and busy[0].Tickets == pytest.approx(800, abs=20)
    [sample] = tickets.sampled_issue_date_counts(spark, folder).collect()
    assert sample.Estimate == 100 * sample.Sampled == pytest.approx(40_000, rel=0.25)
    assert bag(tickets.infer_ticket_schema(spark, folder)) == [
        (1, "Summons_Number", "int"), (2, "Plate_ID", "string"), (3, "Registration_State", "string"), (4, "Issue_Date", "string")]
