"""Reports at dated listings, landing drift and the ticket table, on invented rows."""

from __future__ import annotations

import datetime as dt

from helpers import D1, D2, D3, bag, landing

from tillroll import schemas
from tillroll.operators import enrich
from tillroll.plans import audits, listings, tickets
from tillroll.plans.daily import Dimensions


def at(day):
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def dims(spark, products, vendors=(("V1", "Shop", None),), rates=(("USD", 1.0, None),)):
    return Dimensions(
        spark.createDataFrame([(k, n, p, "USD", d) for k, n, p, d in products], schemas.PRODUCT_DDL),
        spark.createDataFrame([(k, n, *[None] * 5, d) for k, n, d in vendors], schemas.VENDOR_DDL),
        spark.createDataFrame([("x", k, r, d) for k, r, d in rates], schemas.RATE_DDL))


def sales_on(spark, *rows):
    """(Sale_ID, Product_ID, Sale_Date)"""
    data = [(s, p, 2, "V1", d, None, "USD", D3) for s, p, d in rows]
    return spark.createDataFrame(data, schemas.with_day(schemas.LANDING_DDL))


def test_a_sale_takes_the_listing_of_its_day(spark):
    listed = dims(spark, [
        ("P1", "old", 10, at(5)), ("P1", "new", 20, at(9)), ("P1", "new too", 15, at(9)),
        ("P2", "undated", 1, None), ("P2", "dated", 3, at(5)), (None, "nameless", 7, at(1))])
    valid = sales_on(
        spark, ("before all", "P1", at(1)), ("first day", "P1", at(5)), ("between", "P1", at(8)), ("last", "P1", at(9)),
        ("no date", "P1", None), ("undated", "P2", at(4)), ("dated", "P2", at(6)), ("unlisted", "P3", at(6)),
        ("no product", None, at(6)), ("twice", "P2", at(6)), ("twice", "P2", at(6)))
    got = listings.dated_report(valid, listed)
    assert bag(got, ["Sale_ID", "Product_Name", "Amount_USD"]) == sorted([
        ("before all", "old", 20.0), ("first day", "old", 20.0), ("between", "old", 20.0), ("last", "new", 40.0),
        ("no date", "new", 40.0), ("undated", "undated", 2.0), ("dated", "dated", 6.0), ("twice", "dated", 6.0),
        ("twice", "dated", 6.0)], key=repr)


def test_with_single_listings_the_report_is_the_usual_one(spark):
    products = [("P1", "one", 10, at(5)), ("P2", None, None, None)]
    valid = sales_on(spark, ("a", "P1", at(1)), ("b", "P2", at(9)), ("c", "P2", None))
    once, twice = dims(spark, products), dims(spark, products * 2)
    usual = bag(enrich.report(valid, once.products, once.vendors, once.rates))
    assert bag(listings.dated_report(valid, once)) == usual
    assert bag(listings.dated_report(valid, twice)) == usual


def test_drift_is_nothing_for_the_same_mix_and_one_for_another(spark):
    rows = [("S", "P1", 1, "V1", D1), ("S", "P2", 1, None, D1)]
    rows += [(s, p, q, v, D2) for s, p, q, v, _ in rows * 3] + [("S", "P9", None, "V1", D3)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in audits.landing_drift(landing(spark, rows)).collect()}
    assert got[D1, "Product_ID"] == (2, None, 0.0, None, None)
    assert got[D2, "Vendor_ID"] == (6, 2.0, 0.5, 0.5, 0.0)
    assert got[D3, "Product_ID"] == (1, 4.0, 0.0, 0.0, 1.0)
    assert got[D3, "Quantity_Sold"] == (1, 4.0, 1.0, 0.0, 1.0)
    earlier = audits.landing_drift(landing(spark, [r for r in rows if r[-1] < D3]))
    assert {(r[0], r[1]): tuple(r[2:]) for r in earlier.collect()} == {k: v for k, v in got.items() if k[0] < D3}


def test_ticket_rows_agree_or_leave_a_gap(spark, workdir):
    rows = [
        (1, "AB1", "03/04/2015", "1200A"), (1, None, "03/04/2015", "1200A"), (1, "AB1", None, "1200P"),
        (2, "ab1", "02/30/2015", "0130P"), (2, "AB1", "2/3/2015", "1330P"), (3, None, None, None)]
    data = spark.createDataFrame(rows, "Summons_Number long, Plate_ID string, Issue_Date string, Violation_Time string")
    tickets.write_ticket_table(data, workdir)
    assert bag(spark.read.parquet(f"{workdir}/table")) == [
        (1, "AB1", dt.date(2015, 3, 4), None, 3, 1), (2, None, None, 810, 2, 1), (3, None, None, None, 1, 0)]
    assert bag(spark.read.parquet(f"{workdir}/conflicting")) == sorted(rows[:5], key=repr)
    assert bag(spark.read.parquet(f"{workdir}/unreadable")) == sorted(rows[3:5], key=repr)
