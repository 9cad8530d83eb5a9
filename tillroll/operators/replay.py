"""Set-based replay of the daily refine job over every batch day at once.

Running the refine job day after day (``tillroll.plans.daily``) costs one
round of Spark jobs per day, each reading the previous snapshot back. The
hold state of one sale, however, depends only on that sale's own deliveries:
a key's held rows change exactly on the days the key lands, and the repair
uses only the largest held quantity and vendor. So the whole replay can be
computed per key as a left-to-right fold over the key's landing days:

1. Only sales that the hold concerns are followed: those in the opening hold and
   those with an incomplete landing row. A complete row is valid as delivered,
   so the rows of all other sales pass through without any shuffle.
2. Reduce the followed sales' landing rows to one summary per (Sale_ID,
   Batch_Date) and group these per Sale_ID -- at most one entry per batch day, a
   bound set by the calendar, not the data -- join the opening hold's
   reduced state, and fold the days in date order with the built-in
   ``aggregate`` higher-order function, giving the hold state before each day.
3. Join every incomplete landing row and every row of the opening hold to its key's
   states (the state side has one row per key), to repair the landing row and decide
   valid or held, and to find when a held row leaves. Both go through one join, so that
   a job that reads the whole history computes the states once.

The result is a *hold history*: each held row with the day it was held from
and the day its sale next landed (when it left the hold), so any day's
snapshot is a filter and the final hold is the open-ended rows. Landing rows
with a NULL key never match a held row; they are split off before any
shuffle and, when incomplete, stay held for good.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import hold, quality

HELD_UNTIL = "Held_Until"
HELD_FROM = "Held_From"
IS_VALID = "Is_Valid"
IS_OLD = "Is_Old"

_SUMMARY = ["n", "n_vnull", "mq_vnull", "n_qnull", "mv_qnull", "n_both"]


def _followed(landing: DataFrame, opening: DataFrame) -> DataFrame:
    """Landing rows of the sales that the hold concerns, with what their day summaries need.

    The keys are few beside the landing rows, so they are looked up in a hash table, which
    spares sorting every landing row.
    """
    incomplete = landing.where(~quality.is_complete()).select("Sale_ID")
    keys = incomplete.union(opening.select("Sale_ID")).where(F.col("Sale_ID").isNotNull()).distinct()
    rows = landing.select("Sale_ID", schemas.DAY, "Quantity_Sold", "Vendor_ID")
    return rows.where(F.col("Sale_ID").isNotNull()).join(keys.hint("shuffle_hash"), "Sale_ID", "left_semi")


def _day_summaries(followed: DataFrame) -> DataFrame:
    qn = F.col("Quantity_Sold").isNull()
    vn = F.col("Vendor_ID").isNull()
    one = F.lit(1)
    return (
        followed.groupBy("Sale_ID", schemas.DAY)
        .agg(
            F.count(one).alias("n"),
            F.count(F.when(vn, one)).alias("n_vnull"),
            F.max(F.when(vn, F.col("Quantity_Sold"))).alias("mq_vnull"),
            F.count(F.when(qn, one)).alias("n_qnull"),
            F.max(F.when(qn, F.col("Vendor_ID"))).alias("mv_qnull"),
            F.count(F.when(qn & vn, one)).alias("n_both"),
        )
    )


def _step(acc: Column, d: Column) -> Column:
    """One landing day of one key: hold state before -> state after."""
    q, v = acc["Q"], acc["V"]
    qs, vs = q.isNotNull(), v.isNotNull()
    incomplete = (
        F.when(qs & vs, F.lit(0).cast("long"))
        .when(qs, d["n_vnull"])
        .when(vs, d["n_qnull"])
        .otherwise(d["n_qnull"] + d["n_vnull"] - d["n_both"])
    )
    new_q = (
        F.when(qs & ~vs, F.greatest(d["mq_vnull"], F.when(d["n_both"] > 0, q)))
        .when(~qs & ~vs, d["mq_vnull"])
    )
    new_v = (
        F.when(~qs & vs, F.greatest(d["mv_qnull"], F.when(d["n_both"] > 0, v)))
        .when(~qs & ~vs, d["mv_qnull"])
    )
    # The largest reason text among the new held rows: 'Vendor_ID Missing' when
    # some held row has a quantity after repair, else 'Qty_Sold Missing'.
    vendor_reason = (qs & ~vs & (incomplete > 0)) | (~qs & ~vs & (d["n_vnull"] > d["n_both"]))
    entry = F.struct(
        d[schemas.DAY].alias(schemas.DAY),
        q.alias("Q_Before"),
        v.alias("V_Before"),
        acc["Held"].alias("Held_Before"),
        incomplete.alias("Held_Rows"),
        (d["n"] - incomplete).alias("Valid_Rows"),
        F.when(incomplete > 0, vendor_reason).alias("Vendor_Reason"),
        d["Next_Day"].alias("Next_Day"),
    )
    return F.struct(
        new_q.cast("int").alias("Q"),
        new_v.cast("string").alias("V"),
        (incomplete > 0).alias("Held"),
        F.concat(acc["out"], F.array(entry)).alias("out"),
    )


def _key_states(landing: DataFrame, opening: DataFrame) -> DataFrame:
    """One row per non-NULL Sale_ID in the opening hold or with an incomplete landing row.

    ``states``: per landing day, in date order, the state before the day and
    what the day did (see :func:`_step`), with ``Next_Day`` the key's next
    landing day. ``Open_*``: the opening hold's reduced state for the key.
    """
    summaries = _day_summaries(_followed(landing, opening))
    per_key = summaries.groupBy("Sale_ID").agg(
        F.array_sort(F.collect_list(F.struct(schemas.DAY, *_SUMMARY))).alias("days")
    )
    open_state = (
        opening.where(F.col("Sale_ID").isNotNull())
        .groupBy("Sale_ID")
        .agg(
            F.max("Quantity_Sold").alias("Open_Q"),
            F.max("Vendor_ID").alias("Open_V"),
            F.count(F.lit(1)).alias("Open_Rows"),
            F.min("Snapshot_Date").alias("Open_Date"),
            F.max("Hold_Reason").alias("Open_Reason"),
        )
    )
    keyed = per_key.join(open_state, "Sale_ID", "full_outer")
    days = F.coalesce(F.col("days"), F.array().cast(per_key.schema["days"].dataType))
    out_type = "array<struct<{}:date,Q_Before:int,V_Before:string,Held_Before:boolean," \
               "Held_Rows:bigint,Valid_Rows:bigint,Vendor_Reason:boolean,Next_Day:date>>".format(schemas.DAY)
    listed = days
    days = F.transform(
        days, lambda x, i: x.withField("Next_Day", F.try_element_at(listed, i + 2)[schemas.DAY]))
    init = F.struct(
        F.col("Open_Q").alias("Q"),
        F.col("Open_V").alias("V"),
        F.col("Open_Rows").isNotNull().alias("Held"),
        F.array().cast(out_type).alias("out"),
    )
    folded = F.aggregate(days, init, _step)
    return keyed.select(
        "Sale_ID", folded["out"].alias("states"),
        "Open_Rows", "Open_Date", "Open_Reason",
        folded["Held"].alias("Held_At_End"),
    )


@dataclass
class HoldReplay:
    """Outcome of replaying every batch day.

    ``rows``: every landing row, repaired, with ``Is_Valid``, ``Hold_Reason``
    (NULL when valid) and ``Held_Until`` (for held rows: the key's next
    landing day, NULL while still held). ``opening``: opening hold rows with
    ``Held_Until`` = the key's first landing day. ``keys``: per-key states of
    every sale that was in the opening hold or landed incomplete.
    ``landing``: the landing rows as given. ``judged``: the incomplete landing rows of
    ``rows`` together with the rows of ``opening``, which ``Is_Old`` marks.
    """

    judged: DataFrame
    keys: DataFrame
    landing: DataFrame
    inputs: tuple[DataFrame, DataFrame] | None = None

    def materialize(self) -> "HoldReplay":
        """Compute the replay once and cut its lineage (see :func:`replay`)."""
        if self.inputs is None:
            return self
        landing, opening = self.inputs
        return replay(landing, opening, materialize=True)

    @property
    def rows(self) -> DataFrame:
        complete = self.landing.where(quality.is_complete()).select(
            "*", F.lit(None).cast("date").alias(HELD_UNTIL), F.lit(True).alias(IS_VALID),
            F.lit(None).cast("string").alias("Hold_Reason"))
        return complete.unionByName(self.judged.where(~F.col(IS_OLD)).drop(IS_OLD))

    @property
    def opening(self) -> DataFrame:
        return self.judged.where(F.col(IS_OLD)).select(
            *schemas.HOLD_COLUMNS, F.col(schemas.DAY).alias("Snapshot_Date"), HELD_UNTIL)

    @cached_property
    def last_day(self) -> date | None:
        """The last batch day, looked up when first asked for."""
        return self.landing.agg(F.max(schemas.DAY)).first()[0]

    def valid(self) -> DataFrame:
        """All valid zones: landing columns and the day each row became valid."""
        return self.rows.where(F.col(IS_VALID)).select(*schemas.LANDING_COLUMNS, schemas.DAY)

    def history(self) -> DataFrame:
        """Every held row with ``Held_From`` (inclusive) and ``Held_Until`` (exclusive)."""
        return self.judged.where(~F.col(IS_VALID)).select(
            *schemas.HOLD_COLUMNS, F.col(schemas.DAY).alias(HELD_FROM), HELD_UNTIL)

    def snapshot(self, day: date) -> DataFrame:
        """The hold snapshot written for ``day`` (a batch day), with ``Batch_Date``."""
        return held_on(self.history(), day)

    def final_hold(self) -> DataFrame:
        """The hold snapshot after the last batch day."""
        return (
            self.history()
            .where(F.col(HELD_UNTIL).isNull())
            .select(*schemas.HOLD_COLUMNS, F.lit(self.last_day).cast("date").alias(schemas.DAY))
        )

    def key_days(self) -> DataFrame:
        """One row per (Sale_ID, landing day) with the day's hold transition."""
        return self.keys.select("Sale_ID", F.explode("states").alias("s")).select("Sale_ID", "s.*")


def held_on(history: DataFrame, day: date) -> DataFrame:
    """The hold snapshot of ``day`` from a hold history, with ``Batch_Date``."""
    d = F.lit(day).cast("date")
    return history.where(
        (F.col(HELD_FROM) <= d) & (F.col(HELD_UNTIL).isNull() | (F.col(HELD_UNTIL) > d))
    ).select(*schemas.HOLD_COLUMNS, d.alias(schemas.DAY))


def add_day(history: DataFrame, landing_day: DataFrame, day: date) -> DataFrame:
    """A hold history with the landing rows of ``day`` worked in.

    What the history says of ``day`` and later days is undone first, so adding
    its last day again changes nothing.
    """
    d = F.lit(day).cast("date")
    past = history.where(F.col(HELD_FROM) < d).withColumn(
        HELD_UNTIL, F.when(F.col(HELD_UNTIL) < d, F.col(HELD_UNTIL)))
    landed = landing_day.select("Sale_ID", d.alias("_landed")).distinct()
    closed = past.join(landed, "Sale_ID", "left").select(
        *schemas.HOLD_COLUMNS, HELD_FROM, F.coalesce(HELD_UNTIL, "_landed").alias(HELD_UNTIL))
    repaired = hold.repair_from_hold(
        landing_day.select(*schemas.LANDING_COLUMNS), past.where(F.col(HELD_UNTIL).isNull()))
    new = quality.tag_hold_reason(repaired.where(~quality.is_complete()), quality.DEFAULT_RULES)
    return closed.unionByName(new.select(
        *schemas.HOLD_COLUMNS, d.alias(HELD_FROM), F.lit(None).cast("date").alias(HELD_UNTIL)))


def replay(landing: DataFrame, opening: DataFrame, materialize: bool = False) -> HoldReplay:
    """Replay the repairing refine job over every batch day of ``landing``.

    ``landing``: landing columns plus ``Batch_Date``. ``opening``: hold
    columns plus ``Snapshot_Date``, the snapshot left before the first day.
    With ``materialize``, the per-key states and then the rows that landed
    incomplete are checkpointed (reliably, to the session's checkpoint folder) as
    they are built, so a job that reads several results runs the fold once and a
    lost executor does not force a recomputation. Complete rows are read from ``landing``.
    """
    landing = landing.select(*schemas.LANDING_COLUMNS, schemas.DAY)
    opening = opening.select(*schemas.HOLD_COLUMNS, "Snapshot_Date")
    keys = _key_states(landing, opening)
    if materialize:
        from tillroll.session import shared_dir

        shared_dir(landing.sparkSession)
        keys = keys.checkpoint(eager=True)

    by_day = keys.select(
        "Sale_ID",
        F.map_from_entries(
            F.transform("states", lambda s: F.struct(s[schemas.DAY], s))
        ).alias("by_day"),
        F.try_element_at("states", F.lit(1))[schemas.DAY].alias("First_Day"),
    )
    incomplete = landing.where(~quality.is_complete()).select(
        "*", F.lit(None).cast("string").alias("Hold_Reason"), F.lit(False).alias(IS_OLD))
    todo = incomplete.unionByName(
        opening.withColumnRenamed("Snapshot_Date", schemas.DAY).withColumn(IS_OLD, F.lit(True)))
    keyed = todo.where(F.col("Sale_ID").isNotNull()).join(by_day, "Sale_ID", "inner")
    st = F.when(~F.col(IS_OLD), F.try_element_at(F.col("by_day"), F.col(schemas.DAY)))
    repaired = keyed.select(
        *todo.columns, F.when(F.col(IS_OLD), F.col("First_Day")).otherwise(st["Next_Day"]).alias(HELD_UNTIL),
        st["Q_Before"].alias("Q_Before"), st["V_Before"].alias("V_Before"),
    ).withColumns({
        "Quantity_Sold": F.coalesce("Quantity_Sold", "Q_Before"),
        "Vendor_ID": F.coalesce("Vendor_ID", "V_Before"),
    }).drop("Q_Before", "V_Before")
    unkeyed = todo.where(F.col("Sale_ID").isNull()).withColumn(HELD_UNTIL, F.lit(None).cast("date"))
    judged = (
        repaired.unionByName(unkeyed)
        .withColumn(IS_VALID, ~F.col(IS_OLD) & quality.is_complete())
        .withColumn("Hold_Reason", F.when(F.col(IS_OLD), F.col("Hold_Reason")).otherwise(quality.hold_reason()))
    )
    if materialize:  # by day, so that a task that writes these rows to a zone opens few of its days
        judged = judged.hint("rebalance", schemas.DAY).checkpoint(eager=True)
    return HoldReplay(judged=judged, keys=keys, landing=landing,
                      inputs=None if materialize else (landing, opening))
