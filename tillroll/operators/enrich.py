"""Enrichment: price valid sales, name their vendors and convert to US dollars.

All three joins are inner equi-joins on exact key text: unknown (or lower
case, or padded) keys drop the sale, and a key listed twice in a dimension
gives two rows. No join hint is given: Spark broadcasts a dimension only while
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles, with adaptive execution splitting the hot vendor's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import amounts


def _rest(df: DataFrame, first: list[str]) -> list[str]:
    return [c for c in df.columns if c not in first]


def join_products(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Priced sales: ``Product_Name`` after ``Product_ID``; amount = price x quantity.

    The incoming amount is discarded. Columns after the landing columns (such
    as ``Batch_Date``) are kept at the end.
    """
    prod = products.select("Product_ID", "Product_Name", "Product_Price")
    joined = valid.drop("Sale_Amount").join(prod, "Product_ID", "inner")
    extra = [c for c in valid.columns if c not in schemas.LANDING_COLUMNS]
    return joined.select(
        "Sale_ID", "Product_ID", "Product_Name", "Quantity_Sold", "Vendor_ID", "Sale_Date",
        amounts.sale_amount(F.col("Product_Price"), F.col("Quantity_Sold")).alias("Sale_Amount"),
        "Sale_Currency", *extra,
    )


def join_vendors(priced: DataFrame, vendors: DataFrame) -> DataFrame:
    """Append ``Vendor_Name``; no other vendor column is carried."""
    vend = vendors.select("Vendor_ID", "Vendor_Name")
    return priced.join(vend, "Vendor_ID", "inner").select(*priced.columns, "Vendor_Name")


def join_rates(named: DataFrame, rates: DataFrame) -> DataFrame:
    """Append the four rate columns and ``Amount_USD``; the amount becomes a double."""
    rate = rates.select(*schemas.RATE_COLUMNS)
    cols = [
        amounts.widen_amount(F.col("Sale_Amount")).alias("Sale_Amount") if c == "Sale_Amount"
        else F.col(c)
        for c in named.columns
    ]
    return (
        named.join(rate, named["Sale_Currency"] == rate["Currency_Code"], "inner")
        .select(
            *cols, *schemas.RATE_COLUMNS,
            amounts.amount_usd(F.col("Sale_Amount"), F.col("Exchange_Rate")).alias("Amount_USD"),
        )
    )


def enrich_vendor_usd(priced: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Vendor names and US-dollar amounts for priced sales.

    Columns: the priced columns except the day, then ``Vendor_Name``, the
    four rate columns, ``Amount_USD``, and the day last when present.
    """
    enriched = join_rates(join_vendors(priced, vendors), rates)
    if schemas.DAY in priced.columns:
        enriched = enriched.select(*_rest(enriched, [schemas.DAY]), schemas.DAY)
    return enriched


def project_report(enriched: DataFrame) -> DataFrame:
    """The ten report columns (plus the day when present); rate columns dropped."""
    extra = [schemas.DAY] if schemas.DAY in enriched.columns else []
    return enriched.select(*schemas.REPORT_COLUMNS, *extra)


def report(valid: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid sales to the published report in one plan: price, name, convert, project."""
    return project_report(enrich_vendor_usd(join_products(valid, products), vendors, rates))
