"""Completeness rules: which sales are valid, which are held, and why.

A sale is complete when every required column is present. Nothing else is
checked: zero or negative quantities, unknown keys and a NULL sale key pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas

REQUIRED = ("Quantity_Sold", "Vendor_ID")

# Reason per missing column, in the order the rules are tried.
DEFAULT_RULES = (
    ("Quantity_Sold", schemas.QTY_MISSING),
    ("Vendor_ID", schemas.VENDOR_MISSING),
)


def is_complete(required: Sequence[str] = REQUIRED) -> Column:
    """True when every required column is non-NULL (never NULL itself)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def project_keys(sales: DataFrame) -> DataFrame:
    """The sale and product key of every row."""
    return sales.select("Sale_ID", "Product_ID")


def filter_complete(sales: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows with every required column present."""
    return sales.where(is_complete(required))


def filter_incomplete(sales: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """The exact complement of :func:`filter_complete`."""
    return sales.where(~is_complete(required))


def hold_reason(rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> Column:
    """The reason of the first rule whose column is NULL, else NULL."""
    expr = None
    for name, label in rules:
        expr = (F.when(F.col(name).isNull(), F.lit(label)) if expr is None
                else expr.when(F.col(name).isNull(), F.lit(label)))
    return expr


def tag_hold_reason(
    incomplete: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    name: str = "Hold_Reason",
) -> DataFrame:
    """Append one hold reason per row; the first missing field wins."""
    return incomplete.withColumn(name, hold_reason(rules))
