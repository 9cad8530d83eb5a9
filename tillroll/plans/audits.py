"""Data-quality audits of the sales feeds and dimensions.

Each shows what the enrichment joins silently do -- drop unknown keys,
multiply duplicated ones -- or how the feed behaves: repeats, lateness, the
hot vendor and hot products that dominate joins and shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import quality
from tillroll.plans import sales
from tillroll.plans.tables import inputs

DAY = schemas.DAY


def unmatched_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete sales whose product key matches no catalog entry (dropped by pricing)."""
    inp = inputs(spark, data_dir)
    return quality.filter_complete(inp.landing).join(
        inp.products.select("Product_ID"), "Product_ID", "left_anti"
    ).select(*inp.landing.columns)


def unmatched_vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales whose vendor key matches no vendor (dropped by the vendor join)."""
    inp = inputs(spark, data_dir)
    priced = sales.join_products_all(spark, data_dir)
    return priced.join(inp.vendors.select("Vendor_ID"), "Vendor_ID", "left_anti").select(
        *priced.columns)


def unmatched_currency_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor-named sales whose currency matches no rate code (dropped by conversion)."""
    inp = inputs(spark, data_dir)
    named = sales.join_vendors_all(spark, data_dir)
    codes = inp.rates.select("Currency_Code")
    return named.join(codes, named["Sale_Currency"] == codes["Currency_Code"], "left_anti")


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, vendor and currency keys listed more than once."""
    inp = inputs(spark, data_dir)

    def dupes(df: DataFrame, key: str, label: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("Listings"))
                .where(F.col("Listings") >= 2)
                .select(F.lit(label).alias("Dimension"), F.col(key).alias("Key"), "Listings"))

    return (dupes(inp.products, "Product_ID", "product")
            .unionByName(dupes(inp.vendors, "Vendor_ID", "vendor"))
            .unionByName(dupes(inp.rates, "Currency_Code", "rate")))


def repeated_sales_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale keys landing more than once in a batch: copies and distinct versions.

    Rows are first reduced to distinct rows with their counts (NULLs equal),
    then per (day, key): copies = total, versions = distinct rows.
    """
    landing = inputs(spark, data_dir).landing.where(F.col("Sale_ID").isNotNull())
    cols = schemas.LANDING_COLUMNS + [DAY]
    distinct_rows = landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (distinct_rows.groupBy(DAY, "Sale_ID")
            .agg(F.sum("c").alias("Copies"), F.count(F.lit(1)).alias("Versions"))
            .where(F.col("Copies") >= 2))


def currency_mismatch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete sales whose product is priced in another currency than the sale's."""
    inp = inputs(spark, data_dir)
    prod = inp.products.select("Product_ID", "Product_Price_Currency")
    return (quality.filter_complete(inp.landing).join(prod, "Product_ID", "inner")
            .where(F.col("Sale_Currency").isNotNull()
                   & F.col("Product_Price_Currency").isNotNull()
                   & (F.col("Sale_Currency") != F.col("Product_Price_Currency")))
            .select("Sale_ID", DAY, "Product_ID", "Sale_Currency", "Product_Price_Currency"))


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def sale_date_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per batch day by whole days between sale date and arrival."""
    landing = inputs(spark, data_dir).landing
    lag = F.datediff(F.col(DAY), utc_day(F.col("Sale_Date")))
    return landing.groupBy(DAY, lag.alias("Lag_Days")).agg(F.count(F.lit(1)).alias("Rows"))


def vendor_skew_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per vendor key and their share of all rows."""
    landing = inputs(spark, data_dir).landing
    total = landing.count()
    return landing.groupBy("Vendor_ID").agg(F.count(F.lit(1)).alias("Rows")).select(
        "Vendor_ID", "Rows", (F.col("Rows") / F.lit(float(total) if total else None))
        .cast("double").alias("Share"))


def approx_distinct_sales_per_day(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sale keys landing per day (HyperLogLog++, ~1% error)."""
    landing = inputs(spark, data_dir).landing
    return landing.groupBy(DAY).agg(
        F.approx_count_distinct("Sale_ID", rsd).cast("long").alias("Sales"))


def heavy_hitters(df: DataFrame, column: str, share: float, name: str,
                  slack: float = 0.5, tracked: int = 1 << 16) -> DataFrame:
    """Values of ``column`` in more than ``share`` of rows, with upper-bound counts.

    One pass: a global aggregation of the row count and a frequent-items
    sketch (``approx_top_k``), merged across partitions. Every value above
    ``share`` is returned; values above ``share * slack`` may be. Counts
    never undercount and overcount by at most ~3.5/``tracked`` of the rows.
    """
    k = int(1 / (share * slack)) + 1
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"),
    )
    return (agg.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") > F.col("n") * share)
            .select(F.col("t.item").alias(column), F.col("t.count").cast("long").alias(name)))


def approx_landing_count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot product keys (over 0.1% of landing rows) with approximate row counts."""
    return heavy_hitters(inputs(spark, data_dir).landing, "Product_ID", 0.001, "Rows")


#: Columns that the daily run depends on.
DRIFT_COLUMNS = ["Product_ID", "Quantity_Sold", "Vendor_ID", "Sale_Currency"]


def landing_drift(landing: DataFrame, days: int = 7) -> DataFrame:
    """How far each day's rows depart from the ``days`` batch days before it, per column.

    ``Distance`` is the share of rows that would need another value to give the
    past's mix: 0 for the same mix, 1 for nothing in common. Rows are counted per day
    and value first. Only these counts are then repeated for the days that look back on them.
    """
    day, by_day = F.col(schemas.DAY), Window.orderBy(schemas.DAY)
    past = by_day.rowsBetween(-days, -1)
    # One row per batch day.
    calendar = landing.groupBy(schemas.DAY).agg(F.count(F.lit(1)).alias("Landed")).select(
        schemas.DAY, "Landed", F.sum("Landed").over(past).alias("Past"), F.count(F.lit(1)).over(past).alias("Past_Days"),
        F.collect_list(schemas.DAY).over(by_day.rowsBetween(0, days)).alias("Seen_From"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("Column_Name"), F.col(c).cast("string").alias("Value"))
                                for c in DRIFT_COLUMNS]))
    counts = landing.select(day, cells.alias("c")).groupBy(schemas.DAY, "c.Column_Name", "c.Value").agg(
        F.count(F.lit(1)).alias("n"))
    seen = counts.join(calendar.select(schemas.DAY, "Seen_From"), schemas.DAY).select(
        F.explode("Seen_From").alias("At"), "Column_Name", "Value", day, "n")
    today = day == F.col("At")
    mix = seen.groupBy("At", "Column_Name", "Value").agg(
        F.sum(F.when(today, F.col("n")).otherwise(0)).alias("Now"),
        F.sum(F.when(today, 0).otherwise(F.col("n"))).alias("Before"))
    mix = mix.join(calendar.drop("Seen_From").withColumnRenamed(schemas.DAY, "At"), "At")
    now, before = F.col("Now") / F.col("Landed"), F.col("Before") / F.col("Past")
    missing = F.col("Value").isNull()
    return mix.groupBy(F.col("At").alias(schemas.DAY), "Column_Name").agg(
        F.max("Landed").alias("Landed"), F.max(F.when(F.col("Past_Days") > 0, F.col("Past") / F.col("Past_Days"))).alias("Usual_Landed"),
        F.sum(F.when(missing, now).otherwise(0.0)).alias("Missing_Share"),
        F.sum(F.when(F.col("Past").isNotNull(), F.when(missing, before).otherwise(0.0))).alias("Usual_Missing_Share"),
        (F.sum(F.abs(now - before)) / 2).alias("Distance"))


def landing_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing day beside the seven before it: volume, missing values and mix of values."""
    return landing_drift(inputs(spark, data_dir).landing)
