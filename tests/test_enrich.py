"""Pricing, vendor names and currency conversion."""

from __future__ import annotations

import datetime as dt

from helpers import D1, TS, bag, landing

from tillroll.operators import enrich


def _products(spark, rows):
    return spark.createDataFrame(
        [(p, n, price, "INR", TS) for (p, n, price) in rows],
        "Product_ID string, Product_Name string, Product_Price int, "
        "Product_Price_Currency string, Product_updated_date timestamp")


def _vendors(spark, rows):
    return spark.createDataFrame(
        [(v, n, None, None, None, None, "00123", TS) for (v, n) in rows],
        "Vendor_ID string, Vendor_Name string, Vendor_Add_Street string, Vendor_Add_City string, "
        "Vendor_Add_State string, Vendor_Add_Country string, Vendor_Add_Zip string, "
        "Vendor_Updated_Date timestamp")


def _rates(spark, rows):
    return spark.createDataFrame(
        [(f"name {c}", c, r, TS) for (c, r) in rows],
        "Currency string, Currency_Code string, Exchange_Rate float, Currency_Updated_Date timestamp")


def _sales(spark, rows):
    df = landing(spark, [(s, p, q, v, D1) for (s, p, q, v, _) in rows])
    cur = {s: c for (s, _, _, _, c) in rows}
    from pyspark.sql import functions as F
    mapping = F.create_map(*[x for k, c in cur.items() for x in (F.lit(k), F.lit(c))])
    return df.withColumn("Sale_Currency", mapping[F.col("Sale_ID")])


def test_worked_value_and_overflow(spark):
    sales = _sales(spark, [("S1", "P1", 2, "V1", "INR"), ("S2", "P2", 10000, "V1", "USD")])
    products = _products(spark, [("P1", "Tea, 'green'", 2500), ("P2", "Big", 300000)])
    out = enrich.enrich_vendor_usd(
        enrich.join_products(sales, products), _vendors(spark, [("V1", "Acme")]),
        _rates(spark, [("INR", 76.31517), ("USD", 1.0)]))
    got = {r["Sale_ID"]: (r["Sale_Amount"], r["Amount_USD"]) for r in out.collect()}
    assert got["S1"] == (5000.0, 65.52)
    assert got["S2"] == (3000000000.0, 3000000000.0)
    assert out.columns[-1] == "Batch_Date"


def test_priced_amount_is_exact_long_and_null_price(spark):
    sales = _sales(spark, [("S1", "P1", 10000, "V1", "USD"), ("S2", "P2", 3, "V1", "USD")])
    priced = enrich.join_products(sales, _products(spark, [("P1", "x", 300000), ("P2", "y", None)]))
    assert dict(priced.select("Sale_ID", "Sale_Amount").collect()) == {"S1": 3000000000, "S2": None}
    assert dict(priced.dtypes)["Sale_Amount"] == "bigint"


def test_zero_or_null_rate_gives_null_and_codes_match_exactly(spark):
    sales = _sales(spark, [("S1", "P1", 1, "V1", "VES"), ("S2", "P1", 1, "V1", "HUF"),
                           ("S3", "P1", 1, "V1", "inr"), ("S4", "P1", 1, "V1", "USD ")])
    out = enrich.enrich_vendor_usd(
        enrich.join_products(sales, _products(spark, [("P1", "x", 5)])),
        _vendors(spark, [("V1", "Acme")]),
        _rates(spark, [("VES", 0.0), ("HUF", None), ("INR", 80.0), ("USD", 1.0)]))
    assert bag(out, ["Sale_ID", "Amount_USD"]) == [("S1", None), ("S2", None)]


def test_duplicate_dimension_keys_multiply_and_unknown_keys_drop(spark):
    sales = _sales(spark, [("S1", "P1", 1, "V1", "EUR"), ("S2", "p1", 1, "V1", "EUR"),
                           ("S3", "P1", 1, "V9", "EUR")])
    products = _products(spark, [("P1", "a", 1), ("P1", "b", 2)])
    rates = _rates(spark, [("EUR", 0.92), ("EUR", 0.93)])
    out = enrich.report(sales, products, _vendors(spark, [("V1", "Acme")]), rates)
    assert out.count() == 4
    assert {r[0] for r in out.select("Sale_ID").collect()} == {"S1"}


def test_report_columns(spark):
    sales = _sales(spark, [("S1", "P1", 1, "V1", "USD")])
    out = enrich.report(sales, _products(spark, [("P1", "x", 5)]),
                        _vendors(spark, [("V1", None)]), _rates(spark, [("USD", 1.0)]))
    assert out.columns == ["Sale_ID", "Product_ID", "Product_Name", "Quantity_Sold", "Vendor_ID",
                           "Sale_Date", "Sale_Amount", "Sale_Currency", "Vendor_Name",
                           "Amount_USD", "Batch_Date"]
    assert out.collect()[0]["Vendor_Name"] is None
    assert dt.date(2026, 1, 1) == out.collect()[0]["Batch_Date"]
