"""Profiling operators over invented rows."""

from __future__ import annotations

import datetime as dt

from helpers import bag

from tillroll.operators import profiling


def _tickets(spark):
    return spark.createDataFrame(
        [(1, "AB1", "07/04/2025"), (2, None, "7/4/2025"), (3, "AB1", "02/30/2025"),
         (3, "AB1", "02/30/2025"), (4, "ab1", None), (5, "BLANKPLATE", "12/31/2999")],
        "Summons_Number bigint, Plate_ID string, Issue_Date string")


def test_counts(spark):
    df = _tickets(spark)
    assert profiling.count_rows(df, "Rows").collect()[0]["Rows"] == 6
    by = dict(profiling.count_by(df, "Issue_Date", "n").collect())
    assert by[None] == 1 and by["02/30/2025"] == 2 and by["7/4/2025"] == 1


def test_null_and_distinct_counts_in_file_order(spark):
    df = _tickets(spark)
    assert bag(profiling.null_counts(df)) == [
        (1, "Summons_Number", 0, 6), (2, "Plate_ID", 1, 6), (3, "Issue_Date", 1, 6)]
    assert bag(profiling.distinct_counts(df)) == [
        (1, "Summons_Number", 5), (2, "Plate_ID", 3), (3, "Issue_Date", 4)]


def test_us_dates(spark):
    df = _tickets(spark)
    out = df.select(profiling.parse_us_date(df["Issue_Date"]).alias("d")).collect()
    assert [r["d"] for r in out] == [dt.date(2025, 7, 4), None, None, None, None,
                                     dt.date(2999, 12, 31)]


def test_preview_and_coalesce(spark):
    df = _tickets(spark).repartition(6)
    assert [r[0] for r in profiling.preview(df, 3).collect()] == [1, 2, 3]
    small = profiling.coalesce_partitions(df, 4)
    assert small.rdd.getNumPartitions() <= 4 and small.count() == 6


def test_profile_table_total_on_every_row(spark):
    out = profiling.profile_table(_tickets(spark), "Issue_Date", "Tickets").collect()
    assert {r["Total_Rows"] for r in out} == {6}
