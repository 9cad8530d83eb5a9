"""Delimited files and raw landing lines."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas
from tillroll.functions import dates
from tillroll.operators import landing_text

UTC = dt.timezone.utc


def _lines(spark, texts, name="Sales_Landing/SalesDump_01012026/a.dat"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)],
                                 "File_Name string, Line_No int, Line string")


def test_landing_lines_parse_rules(spark):
    # Invented feed lines covering each parsing rule.
    lines = _lines(spark, [
        schemas.LANDING_HEADER,
        "",
        "S1|P1|2|V1|2026-01-01||INR\r",
        'S2|"P|2"|2.0|V1|2026-01-01 10:00:00|12.5|USD',
        "S3|P3| 3 |V1|2026-01-01T10:00:00.000+05:30||USD",
        "S4|P4|4,000|V1|01/02/2026|x|USD",
        "S5|P5|99999999999|V1|2026-02-30||USD",
        "S6|P6|-3||||",
        "short|row",
        "a|b|c|d|e|f|g|h|i",
    ])
    cleaned = landing_text.clean_lines(lines)
    got = {r["Sale_ID"]: r for r in landing_text.typed(cleaned).collect()}
    assert set(got) == {"S1", "S2", "S3", "S4", "S5", "S6"}
    assert got["S1"]["Quantity_Sold"] == 2 and got["S1"]["Sale_Currency"] == "INR"
    assert got["S1"]["Sale_Date"].date() == dt.date(2026, 1, 1)
    assert got["S2"]["Product_ID"] == "P|2" and got["S2"]["Quantity_Sold"] is None
    assert got["S2"]["Sale_Amount"] == 12.5
    assert got["S3"]["Quantity_Sold"] is None
    assert got["S4"]["Quantity_Sold"] is None and got["S4"]["Sale_Date"] is None
    assert got["S4"]["Sale_Amount"] is None
    assert got["S5"]["Quantity_Sold"] is None and got["S5"]["Sale_Date"] is None
    assert got["S6"]["Quantity_Sold"] == -3 and got["S6"]["Vendor_ID"] is None
    assert {r[schemas.DAY] for r in got.values()} == {dt.date(2026, 1, 1)}
    rej = sorted(tuple(r) for r in landing_text.rejected(cleaned).select(
        "Line_No", "Field_Count", "Reject_Reason").collect())
    assert rej == [(9, 2, "short row"), (10, 9, "long row")]


def test_sale_date_forms_are_instants(spark):
    df = spark.createDataFrame([("2026-01-01",), ("2026-01-01 05:06:07",),
                                ("2026-01-01T05:30:00.000+05:30",), ("bad",)], "t string")
    out = df.select(dates.iso_utc_text(dates.parse_sale_date(df["t"])).alias("x")).collect()
    assert [r["x"] for r in out] == ["2026-01-01T00:00:00.000+00:00",
                                     "2026-01-01T05:06:07.000+00:00",
                                     "2026-01-01T00:00:00.000+00:00", None]


def test_labels_cross_years(spark):
    df = spark.createDataFrame([("Sales_Landing/SalesDump_01012026/x.dat",)], "p string")
    day = dates.batch_day_of(df["p"])
    from pyspark.sql import functions as F
    r = df.select(day.alias("d"), dates.day_to_label(F.date_sub(day, 1)).alias("l")).collect()[0]
    assert r["d"] == dt.date(2026, 1, 1) and r["l"] == "31122025"


def test_stray_quotes_and_double_returns(spark):
    rows = [("f", 1, 'S1|5" P|2|V1|2026-01-01||INR'), ("f", 2, 'S2|"a|b"|7|"V2"||9|INR\r\r'), ("f", 3, "S3|P|7\r|V|||\r")]
    cleaned = landing_text.clean_lines(spark.createDataFrame(rows, "File_Name string, Line_No int, Line string"))
    got = landing_text.typed(cleaned).select("Sale_ID", "Product_ID", "Quantity_Sold", "Sale_Currency").collect()
    assert [tuple(r) for r in got] == [
        ("S1", '5" P', 2, "INR"), ("S2", "a|b", 7, "INR\r"), ("S3", "P", None, None)]


def test_another_feed_schema(spark):
    ddl = "Item string, Price double, Stock int"
    rows = [("SalesDump_01012026/a.dat", i, line) for i, line in enumerate(
        ["Item|Price|Stock", "pen|1.5|7", "cup||x", "a|b"], 1)]
    lines = spark.createDataFrame(rows, "File_Name string, Line_No int, Line string")
    cleaned = landing_text.clean_lines(lines, ddl)
    got = landing_text.typed(cleaned, ddl).select("Item", "Price", "Stock").collect()
    assert sorted(map(tuple, got)) == [("cup", None, None), ("pen", 1.5, 7)]
    assert [r["Line_No"] for r in landing_text.rejected(cleaned, ddl).collect()] == [4]
