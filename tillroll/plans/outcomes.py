"""Where sales end up: reported, held or dropped by a lookup, and what can be recovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import enrich
from tillroll.plans.history import replay_inputs
from tillroll.plans.tables import Inputs

DAY = schemas.DAY
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: How far a valid row got in the lookups, from the first one that failed to none.
STAGES = ["unknown product", "unknown vendor", "unknown currency", "reported"]


def _listed(inp: Inputs) -> dict[str, DataFrame]:
    """The keys that each lookup of a sale knows, once each, by the sale's column."""
    return {
        "Product_ID": inp.products.select("Product_ID").distinct(),
        "Vendor_ID": inp.vendors.select("Vendor_ID").distinct(),
        "Sale_Currency": inp.rates.select(F.col("Currency_Code").alias("Sale_Currency")).distinct(),
    }


def _looked_up(valid: DataFrame, inp: Inputs) -> DataFrame:
    """``valid`` with a flag ``Has_<column>`` for each key that a lookup knows."""
    for column, keys in _listed(inp).items():
        valid = valid.join(keys.withColumn(f"Has_{column}", F.lit(True)), column, "left")
    return valid


def sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every sale ever received, with its deliveries and the last batch that had it.

    Deliveries, the final hold and the valid rows' progress through the lookups
    come together in one aggregation by sale.
    """
    inp, out = replay_inputs(spark, data_dir)
    out = out.materialize()
    stage = (F.when(F.col("Has_Product_ID").isNull(), 1).when(F.col("Has_Vendor_ID").isNull(), 2)
             .when(F.col("Has_Sale_Currency").isNull(), 3).otherwise(4))
    none, no_day = F.lit(None).cast("int"), F.lit(None).cast("date")
    facts = (
        inp.landing.select("Sale_ID", DAY, none.alias("Stage"), none.alias("Held"))
        .union(inp.opening.select("Sale_ID", no_day, none, none))
        .union(_looked_up(out.valid(), inp).select("Sale_ID", no_day, stage, none))
        .union(out.final_hold().select("Sale_ID", no_day, none, F.lit(1)))
    )
    per_sale = facts.where(F.col("Sale_ID").isNotNull()).groupBy("Sale_ID").agg(
        F.max("Stage").alias("Stage"), F.max("Held").alias("Held"), F.count(DAY).alias("Deliveries"),
        F.max(DAY).alias("Last_Batch"))
    dropped = F.element_at(F.array(*map(F.lit, STAGES)), F.col("Stage"))
    outcome = F.when(F.col("Stage") == len(STAGES), STAGES[-1]).when(F.col("Held") == 1, "held").otherwise(dropped)
    return per_sale.select("Sale_ID", outcome.alias("Outcome"), "Deliveries", "Last_Batch")


def _plain(key: Column) -> Column:
    """A key without outer spaces and with A-Z in lower case."""
    return F.translate(F.trim(key), CAPITALS, SMALL)


def recover_dropped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows for valid sales that a lookup drops only for stray spaces or another case in a key.

    The index of plain keys is used only for rows with a key that has no exact
    match. The ``Given_`` columns hold the keys as received.
    """
    inp, out = replay_inputs(spark, data_dir)
    keys = _listed(inp)
    exact = [F.col(f"Has_{c}").isNotNull() for c in keys]
    rows = _looked_up(out.valid(), inp).where(~(exact[0] & exact[1] & exact[2]))
    for column, listed in keys.items():
        index = listed.groupBy(_plain(F.col(column)).alias("Plain")).agg(F.min(column).alias("Listed"))
        rows = rows.withColumn("Plain", _plain(F.col(column))).join(index, "Plain", "left").drop("Plain")
        found = F.when(F.col(f"Has_{column}"), F.col(column)).otherwise(F.col("Listed"))
        given = "Given_Currency" if column == "Sale_Currency" else f"Given_{column}"
        rows = rows.withColumn(given, F.col(column)).withColumn(column, found).drop("Listed", f"Has_{column}")
    given = ["Given_Product_ID", "Given_Vendor_ID", "Given_Currency"]
    rows = rows.dropna(subset=list(keys)).select(*schemas.LANDING_COLUMNS, DAY, *given)
    priced = enrich.join_products(rows, inp.products)
    return enrich.enrich_vendor_usd(priced, inp.vendors, inp.rates).select(*schemas.REPORT_COLUMNS, DAY, *given)
