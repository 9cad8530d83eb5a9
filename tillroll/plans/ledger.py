"""An append-only ledger of sales, in which corrections are posted as reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import amounts
from tillroll.plans import daily
from tillroll.plans.history import replay_inputs
from tillroll.session import new_workspace
from tillroll.sources.zones import Zones

DAY = schemas.DAY
LEDGER = "ledger"
LEDGER_DDL = ("Sale_ID string, Entry string, Product_ID string, Vendor_ID string, Sale_Currency string, "
              "Quantity bigint, Amount_USD double")
#: A version with other values in these columns corrects the sale.
COMPARED = ["Product_ID", "Quantity_Sold", "Vendor_ID", "Sale_Currency"]
#: Of several rows of a sale on one day, the largest in this order is its version.
_ORDER = ["Quantity_Sold", "Product_ID", "Sale_Date", "Vendor_ID", "Sale_Currency"]


def sale_versions(valid: DataFrame) -> DataFrame:
    """One row per sale and day on which it was valid; rows without a sale key are left out."""
    best = valid.where(F.col("Sale_ID").isNotNull()).groupBy("Sale_ID", DAY).agg(
        F.max(F.struct(*_ORDER)).alias("Best"))
    return best.select("Sale_ID", DAY, "Best.*")


def value_in_usd(versions: DataFrame, dims: daily.Dimensions) -> DataFrame:
    """``versions`` with ``Amount_USD``, at the latest listing of each product and rate.

    Of listings with the same date, the largest price or rate counts. The amount
    is NULL where a product, vendor or currency isn't listed.
    """
    latest = lambda table, key, date, value: table.groupBy(F.col(key).alias("Key")).agg(
        F.max(F.struct(date, value))[value].alias(value))
    prices = latest(dims.products, "Product_ID", "Product_updated_date", "Product_Price")
    rates = latest(dims.rates, "Currency_Code", "Currency_Updated_Date", "Exchange_Rate")
    vendors = dims.vendors.select(F.col("Vendor_ID").alias("Key")).distinct().withColumn("Known", F.lit(True))
    for table, column in ((prices, "Product_ID"), (rates, "Sale_Currency"), (vendors, "Vendor_ID")):
        versions = versions.join(table, versions[column] == table["Key"], "left").drop("Key")
    amount = amounts.widen_amount(amounts.sale_amount(F.col("Product_Price"), F.col("Quantity_Sold")))
    usd = F.when(F.col("Known"), amounts.amount_usd(amount, F.col("Exchange_Rate")))
    return versions.withColumn("Amount_USD", usd).drop("Product_Price", "Exchange_Rate", "Known")


def ledger_entries(versions: DataFrame) -> DataFrame:
    """The entries of each day: a sale's first version, then reversal and new values where one changed."""
    values = F.struct(*COMPARED, "Amount_USD")
    before = F.lag(values).over(Window.partitionBy("Sale_ID").orderBy(DAY))
    rows = versions.select("Sale_ID", DAY, values.alias("New"), before.alias("Old"))
    same = F.lit(True)
    for column in COMPARED:
        same = same & F.col("New")[column].eqNullSafe(F.col("Old")[column])
    rows = rows.where(F.col("Old").isNull() | ~same)

    def entry(name: str, side: str, sign: int):
        v = F.col(side)
        signed = lambda x: x if sign > 0 else F.lit(0) - x
        return F.struct(
            F.lit(name).alias("Entry"), v["Product_ID"].alias("Product_ID"), v["Vendor_ID"].alias("Vendor_ID"),
            v["Sale_Currency"].alias("Sale_Currency"), signed(v["Quantity_Sold"].cast("bigint")).alias("Quantity"),
            signed(v["Amount_USD"]).alias("Amount_USD"))

    posted = F.when(F.col("Old").isNull(), F.array(entry("sale", "New", 1))).otherwise(
        F.array(entry("reversal", "Old", -1), entry("sale", "New", 1)))
    return rows.select("Sale_ID", DAY, F.explode(posted).alias("e")).select("Sale_ID", "e.*", DAY)


def post(zones: Zones, entries: DataFrame, days: list) -> list:
    """Append the entries of ``days`` to the ledger; days that it already has are left as posted."""
    new = sorted(set(days) - set(zones.versions(LEDGER) or {}))
    if new:
        zones.write_days(entries.where(F.col(DAY).isin(new)), LEDGER, new)
    return new


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after every batch day was posted; a sale's entries add up to its latest version."""
    inp, out = replay_inputs(spark, data_dir)
    zones = Zones(spark, new_workspace(spark, "ledger"))
    versions = value_in_usd(sale_versions(out.valid()), inp.dims())
    post(zones, ledger_entries(versions), daily.day_list(inp.landing))
    return zones.read(LEDGER, LEDGER_DDL).select(DAY, *schemas.struct(LEDGER_DDL).names)
