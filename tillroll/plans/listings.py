"""The sales report at the listings that were in force when each sale was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import amounts
from tillroll.plans.daily import Dimensions
from tillroll.plans.history import replay_inputs


def listing_periods(table: DataFrame, key: str, updated: str, values: list[str]) -> DataFrame:
    """Each key's listings as periods without gaps: ``Key``, ``From``, ``Until`` and ``values``.

    A listing counts from its update until the next one. The first also counts for all time
    before it (``From`` is NULL), the last has no end. A NULL date comes before every other. Of
    listings with the same date, the one with the largest values counts, NULL being smallest.
    """
    dated = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("Key"), F.col(updated).alias("From")).agg(
        F.max(F.struct(*values)).alias("Listing"))
    order = Window.partitionBy("Key").orderBy(F.col("From").asc_nulls_first())
    return dated.select(
        "Key", F.when(F.row_number().over(order) > 1, F.col("From")).alias("From"),
        F.lead("From").over(order).alias("Until"), "Listing.*")


def join_listing(sales: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """``sales`` with the values listed for ``key`` at ``Sale_Date``; sales with an unlisted key drop out.

    A sale without a date takes the latest listing. Every sale meets one period, so none is doubled.
    """
    sold = F.coalesce("Sale_Date", F.lit("9999-12-31").cast("timestamp"))
    in_force = F.coalesce(F.col("From") <= sold, F.lit(True)) & F.coalesce(sold < F.col("Until"), F.lit(True))
    return sales.join(periods, (sales[key] == periods["Key"]) & in_force).drop("Key", "From", "Until")


def dated_report(valid: DataFrame, dims: Dimensions) -> DataFrame:
    """The ten-column report, one row per valid sale whose product, vendor and currency are listed."""
    products = listing_periods(dims.products, "Product_ID", "Product_updated_date", ["Product_Price", "Product_Name"])
    vendors = listing_periods(dims.vendors, "Vendor_ID", "Vendor_Updated_Date", ["Vendor_Name"])
    rates = listing_periods(dims.rates, "Currency_Code", "Currency_Updated_Date", ["Exchange_Rate"])
    sales = join_listing(valid.drop("Sale_Amount"), products, "Product_ID")
    sales = join_listing(join_listing(sales, vendors, "Vendor_ID"), rates, "Sale_Currency")
    amount = amounts.widen_amount(amounts.sale_amount(F.col("Product_Price"), F.col("Quantity_Sold")))
    sales = sales.withColumn("Sale_Amount", amount)
    sales = sales.withColumn("Amount_USD", amounts.amount_usd(F.col("Sale_Amount"), F.col("Exchange_Rate")))
    return sales.select(*schemas.REPORT_COLUMNS, schemas.DAY)


def report_dated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of all days, in which a key that is listed again no longer doubles its sales."""
    inp, out = replay_inputs(spark, data_dir)
    return dated_report(out.valid(), inp.dims())
