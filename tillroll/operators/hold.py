"""One day of the refine job: split a day's sales into valid and hold.

``L`` is the day's landing and ``H`` the previous hold snapshot. With repair
(the default), an incomplete landing row first takes a missing quantity or
vendor from the held row of the same sale; without it, the landing rows are
filtered as delivered. The hold snapshot of the day is its incomplete rows,
tagged with a reason, plus the held rows that today's landing does not touch
(with repair) or does not release (without repair).

All joins are equi-joins on ``Sale_ID``; a NULL key never matches, so held
rows without a key are always carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import quality

HELD_QTY = "_held_qty"
HELD_VENDOR = "_held_vendor"


def backfill_null(new, old):
    """The new value unless it is NULL, else the old one."""
    return F.coalesce(new, old)


def reduce_hold(prev_hold: DataFrame) -> DataFrame:
    """One row per non-NULL held sale key: its largest held quantity and vendor.

    A sale held twice would otherwise multiply the landing rows it repairs.
    """
    return (
        prev_hold.where(F.col("Sale_ID").isNotNull())
        .groupBy("Sale_ID")
        .agg(F.max("Quantity_Sold").alias(HELD_QTY), F.max("Vendor_ID").alias(HELD_VENDOR))
    )


def repair_from_hold(landing: DataFrame, prev_hold: DataFrame, flag: str | None = None) -> DataFrame:
    """Fill each landing row's missing quantity and vendor from the held sale.

    Every landing row is kept exactly once (left join against one row per
    key); all other columns come from the landing row. With ``flag`` set, a
    boolean column of that name tells whether either value came from the hold.
    """
    joined = landing.join(reduce_hold(prev_hold), "Sale_ID", "left")
    out = []
    for name in landing.columns:
        if name == "Quantity_Sold":
            out.append(backfill_null(F.col(name), F.col(HELD_QTY)).alias(name))
        elif name == "Vendor_ID":
            out.append(backfill_null(F.col(name), F.col(HELD_VENDOR)).alias(name))
        else:
            out.append(F.col(name))
    if flag:
        out.append(
            ((F.col("Quantity_Sold").isNull() & F.col(HELD_QTY).isNotNull())
             | (F.col("Vendor_ID").isNull() & F.col(HELD_VENDOR).isNotNull())).alias(flag)
        )
    return joined.select(*out)


def released_from_hold(valid: DataFrame, prev_hold: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of today's valid rows that were held before."""
    return (
        valid.select("Sale_ID").where(F.col("Sale_ID").isNotNull())
        .join(prev_hold.select("Sale_ID"), "Sale_ID", "left_semi")
        .distinct()
    )


def still_on_hold(prev_hold: DataFrame, touched_keys: DataFrame) -> DataFrame:
    """Held rows whose key is not among ``touched_keys``; NULL keys always stay."""
    return prev_hold.join(touched_keys.select("Sale_ID"), "Sale_ID", "left_anti")


def union_hold(new_hold: DataFrame, carried: DataFrame) -> DataFrame:
    """Today's rejects plus the carried rows, duplicates kept."""
    return new_hold.unionByName(carried)


def refine_day(
    landing_day: DataFrame,
    prev_hold: DataFrame,
    day: date,
    repair: bool = True,
    rules: Sequence[tuple[str, str]] = quality.DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """The valid zone and hold snapshot of ``day``.

    ``landing_day`` holds the day's landing rows (landing columns; any batch
    day column is replaced) and ``prev_hold`` the previous snapshot (hold
    columns; extra columns are dropped). Both results carry ``Batch_Date``.
    """
    landing = landing_day.select(*schemas.LANDING_COLUMNS)
    held = prev_hold.select(*schemas.HOLD_COLUMNS)
    candidates = repair_from_hold(landing, held) if repair else landing
    return split_day(candidates, held, day, by_valid=not repair, rules=rules)


def split_day(
    candidates: DataFrame,
    prev_hold: DataFrame,
    day: date,
    by_valid: bool = False,
    rules: Sequence[tuple[str, str]] = quality.DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """The valid zone and hold snapshot of ``day`` from its landing rows, repaired or as delivered.

    A held sale leaves the hold when it lands again or, with ``by_valid``, only
    when one of its rows is complete.
    """
    day_col = F.lit(day).cast("date").alias(schemas.DAY)
    complete = quality.is_complete()
    valid = candidates.where(complete).select(*schemas.LANDING_COLUMNS, day_col)
    rejects = quality.tag_hold_reason(candidates.where(~complete).select(*schemas.LANDING_COLUMNS), rules)
    carried = still_on_hold(prev_hold.select(*schemas.HOLD_COLUMNS), valid if by_valid else candidates)
    hold = union_hold(rejects, carried).select(*schemas.HOLD_COLUMNS, day_col)
    return valid, hold
