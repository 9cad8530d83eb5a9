"""Queries over the daily sales pipeline: one day, all days, and its operators.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
input tables -- plus optional parameters, and returns a DataFrame. Jobs that
write zones do so in a fresh folder under the session's shared folder (see
:func:`tillroll.session.new_workspace`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import amounts
from tillroll.operators import enrich, hold, quality
from tillroll.plans import daily, feeds
from tillroll.plans.tables import Inputs, inputs
from tillroll.session import new_workspace
from tillroll.sources import delimited
from tillroll.sources.zones import Zones, as_date

FIRST_DAY = date(2026, 1, 1)


def _landing_day(inp: Inputs, day) -> DataFrame:
    return inp.landing.where(F.col(schemas.DAY) == F.lit(as_date(day)))


def run_through(spark: SparkSession, data_dir: str, day=FIRST_DAY, report: bool = False,
                repair: bool = True, publish=None) -> tuple[Inputs, Zones]:
    """Run the daily jobs for every batch day up to and including ``day``.

    Earlier days are caught up set-based (with repair) or one by one
    (without); ``day`` itself runs through :func:`daily.run_day`, so its
    previous hold is read back from the written snapshot.
    """
    d = as_date(day)
    inp = inputs(spark, data_dir)
    zones = Zones(spark, new_workspace(spark, "daily"))
    landing = inp.landing.where(F.col(schemas.DAY) <= F.lit(d))
    daily.stage_landing(zones, landing)
    earlier = [x for x in daily.day_list(landing) if x < d]
    if earlier:
        if repair:
            daily.catch_up(zones, inp.opening, earlier)
        else:
            daily.run_days(zones, inp.opening, earlier, repair=False)
    daily.run_day(zones, d, inp.opening, inp.dims() if report else None, repair=repair, publish=publish)
    return inp, zones


# --- one batch day -----------------------------------------------------------

def refine_day_valid(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's valid zone: landing rows, repaired from the previous hold, that are complete."""
    _, zones = run_through(spark, data_dir, day)
    return zones.read_day(daily.VALID, day, schemas.LANDING_DDL)


def refine_day_hold(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's hold snapshot: new incomplete rows with a reason plus untouched held rows."""
    _, zones = run_through(spark, data_dir, day)
    return zones.read_day(daily.HOLD, day, schemas.HOLD_DDL)


def refine_day_valid_as_written(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The valid zone without repair: complete landing rows of the day as delivered."""
    _, zones = run_through(spark, data_dir, day, repair=False)
    return zones.read_day(daily.VALID, day, schemas.LANDING_DDL)


def refine_day_hold_as_written(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The hold without repair: incomplete rows plus held rows not released today."""
    _, zones = run_through(spark, data_dir, day, repair=False)
    return zones.read_day(daily.HOLD, day, schemas.HOLD_DDL)


def refine_day_released(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """Sale keys released from hold on ``day``: valid today and held before."""
    inp, zones = run_through(spark, data_dir, day)
    valid = zones.read_day(daily.VALID, day, schemas.LANDING_DDL)
    prev = daily.previous_hold(zones, day, inp.opening)
    return hold.released_from_hold(valid, prev).select(
        "Sale_ID", F.lit(as_date(day)).alias(schemas.DAY))


def repair_from_hold(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The first day's landing rows with missing quantity/vendor filled from the opening hold."""
    inp = inputs(spark, data_dir)
    return hold.repair_from_hold(_landing_day(inp, day), inp.opening, flag="Repaired")


def still_on_hold(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """Opening-hold rows whose sale does not land on ``day``, carried unchanged."""
    inp = inputs(spark, data_dir)
    return hold.still_on_hold(inp.opening, _landing_day(inp, day)).select(*inp.opening.columns)


def enrich_products_day(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's priced zone: valid sales joined to products, amount = price x quantity."""
    _, zones = run_through(spark, data_dir, day, report=True)
    return zones.read_day(daily.PRICED, day, daily.PRICED_DDL)


def enrich_vendor_usd_day(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's usd_enriched zone: vendor names, rates and US-dollar amounts."""
    _, zones = run_through(spark, data_dir, day, report=True)
    return zones.read_day(daily.USD_ENRICHED, day, daily.USD_DDL)


def daily_report_day(spark: SparkSession, data_dir: str, day=FIRST_DAY, publish=None) -> DataFrame:
    """The ten-column US-dollar sales report of one batch day, after all stages ran.

    ``publish``, when given, is called with the report, for example to append it to a database table.
    """
    _, zones = run_through(spark, data_dir, day, report=True, publish=publish)
    return enrich.project_report(zones.read_day(daily.USD_ENRICHED, day, daily.USD_DDL))


def sql_over_zones(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's report written as SQL over named views of the zones and dimensions."""
    inp, zones = run_through(spark, data_dir, day, report=True)
    zones.read_day(daily.VALID, day, schemas.LANDING_DDL).createOrReplaceTempView("valid_sales")
    zones.read_day(daily.PRICED, day, daily.PRICED_DDL).createOrReplaceTempView("priced_sales")
    inp.products.createOrReplaceTempView("products")
    inp.vendors.createOrReplaceTempView("vendors")
    inp.rates.createOrReplaceTempView("rates")
    return spark.sql(REPORT_SQL)


# The report as SQL over the views registered by sql_over_zones: vendor names
# by key, rates by currency code, the amount divided by local units per dollar.
REPORT_SQL = """
SELECT p.Sale_ID, p.Product_ID, p.Product_Name, p.Quantity_Sold, p.Vendor_ID, p.Sale_Date,
       CAST(p.Sale_Amount AS DOUBLE) AS Sale_Amount, p.Sale_Currency, v.Vendor_Name,
       ROUND(TRY_DIVIDE(CAST(p.Sale_Amount AS DOUBLE), CAST(r.Exchange_Rate AS DOUBLE)), 2)
         AS Amount_USD,
       p.Batch_Date
FROM priced_sales p
JOIN vendors v ON p.Vendor_ID = v.Vendor_ID
JOIN rates r ON p.Sale_Currency = r.Currency_Code
"""


# --- every batch day ---------------------------------------------------------

def report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every batch day, hold state carried from day to day in date order.

    All days are replayed set-based and every zone is written for every day
    (valid, hold snapshots, priced, usd_enriched), one job per zone.
    """
    inp = inputs(spark, data_dir)
    return _report_of(inp, inp.landing)


def _report_of(inp: Inputs, landing: DataFrame) -> DataFrame:
    zones = Zones(inp.spark, new_workspace(inp.spark, "report"))
    daily.stage_landing(zones, landing)
    daily.catch_up(zones, inp.opening)
    daily.enrich_all_days(zones, inp.dims())
    return daily.zone_report(zones)


def report_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every batch day over both sales feeds: typed rows and raw landing lines.

    A sale found in both feeds is one sale, so either feed can complete what the
    other left on hold. Lines with the wrong number of fields, or from a folder
    that names no day, are set aside beside the typed ones.
    """
    inp = inputs(spark, data_dir)
    read = Zones(spark, new_workspace(spark, "lines"))
    feeds.ingest_lines(read, inp.lines)
    lines = read.read(feeds.LANDING, schemas.LANDING_DDL)
    return _report_of(inp, inp.landing.select(*lines.columns).unionByName(lines))


# --- operators over all landing rows ----------------------------------------

def project_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and product key of every landing row."""
    return quality.project_keys(inputs(spark, data_dir).landing)


def filter_complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with both a quantity and a vendor."""
    return quality.filter_complete(inputs(spark, data_dir).landing)


def filter_incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows lacking a quantity or a vendor."""
    return quality.filter_incomplete(inputs(spark, data_dir).landing)


def tag_hold_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete landing rows with the reason of the first missing field."""
    return quality.tag_hold_reason(filter_incomplete_sales(spark, data_dir))


def join_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete landing row priced against the product catalog."""
    inp = inputs(spark, data_dir)
    return enrich.join_products(quality.filter_complete(inp.landing), inp.products)


def join_vendors_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales of all days with their vendor names."""
    inp = inputs(spark, data_dir)
    return enrich.join_vendors(join_products_all(spark, data_dir), inp.vendors)


def join_rates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor-named sales of all days with rates and US-dollar amounts."""
    inp = inputs(spark, data_dir)
    return enrich.join_rates(join_vendors_all(spark, data_dir), inp.rates)


def preview_landing(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` landing rows in key order, NULLs last."""
    landing = inputs(spark, data_dir).landing
    order = ["Sale_ID", schemas.DAY, "Product_ID", "Quantity_Sold", "Vendor_ID",
             "Sale_Date", "Sale_Amount", "Sale_Currency"]
    return landing.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def sale_amount_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price x quantity per complete sale with a known product, exact in 64 bits."""
    inp = inputs(spark, data_dir)
    prod = inp.products.select("Product_ID", "Product_Price")
    joined = quality.filter_complete(inp.landing).join(prod, "Product_ID", "inner")
    amount = amounts.sale_amount(F.col("Product_Price"), F.col("Quantity_Sold"))
    return joined.select(
        "Sale_ID", schemas.DAY, "Product_Price", "Quantity_Sold",
        amount.alias("Sale_Amount"), amounts.widen_amount(amount).alias("Amount_Double"),
    )


def amount_usd_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local amount, float rate and the US-dollar amount of every converted sale."""
    return join_rates_all(spark, data_dir).select(
        "Sale_ID", schemas.DAY, "Sale_Amount", "Exchange_Rate", "Amount_USD")


def backfill_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new-or-old choice of the repair, per landing row and matching opening-hold row."""
    inp = inputs(spark, data_dir)
    old = inp.opening.select(
        "Sale_ID", F.col("Quantity_Sold").alias("Old_Qty"), F.col("Vendor_ID").alias("Old_Vendor"))
    new = inp.landing.select(
        "Sale_ID", schemas.DAY, F.col("Quantity_Sold").alias("New_Qty"),
        F.col("Vendor_ID").alias("New_Vendor"))
    return new.join(old, "Sale_ID", "inner").select(
        "Sale_ID", schemas.DAY, "New_Qty", "Old_Qty",
        hold.backfill_null(F.col("New_Qty"), F.col("Old_Qty")).alias("Qty"),
        "New_Vendor", "Old_Vendor",
        hold.backfill_null(F.col("New_Vendor"), F.col("Old_Vendor")).alias("Vendor"),
    )


# --- zones as storage --------------------------------------------------------

def scan_day_landing(spark: SparkSession, data_dir: str, day=date(2026, 2, 2)) -> DataFrame:
    """One batch day of the landing zone; the scan is pruned to the day's folder."""
    inp = inputs(spark, data_dir)
    zones = Zones(spark, new_workspace(spark, "landing"))
    daily.stage_landing(zones, inp.landing)
    return zones.scan_day(daily.LANDING, day, schemas.LANDING_DDL)


def write_day_partition(spark: SparkSession, data_dir: str, day=date(2026, 1, 15)) -> DataFrame:
    """Rewrite one day of a day-partitioned zone (twice) and read the whole zone back.

    The zone first receives every landing row; the day is then replaced by
    its as-delivered valid rows. Other days are untouched and the second
    write changes nothing.
    """
    inp = inputs(spark, data_dir)
    zones = Zones(spark, new_workspace(spark, "zone"))
    zone = "sales"
    zones.write_days(inp.landing.select(*schemas.LANDING_COLUMNS, schemas.DAY), zone)
    valid = quality.filter_complete(_landing_day(inp, day))
    for _ in range(2):
        zones.write_day(valid, zone, day)
    return zones.read(zone, schemas.LANDING_DDL)


def write_delimited_zone(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """The day's hold snapshot written as headered pipe-delimited text and read back."""
    _, zones = run_through(spark, data_dir, day)
    held = zones.read_day(daily.HOLD, day, schemas.HOLD_DDL)
    folder = f"{zones.root}/hold_text"
    delimited.write_delimited(held, folder)
    return delimited.scan_with_header(spark, folder, schemas.with_day(schemas.HOLD_DDL))
