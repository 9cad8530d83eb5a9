"""Queries over the replay of every batch day: final hold, valid history, hold life cycle.

All of them start from one set-based replay (:mod:`tillroll.operators.replay`)
of ``sale_landing`` from ``opening_hold``. Per-day snapshot figures are
computed from the hold *history* (each held row with the interval it was
held) as running sums of entries and exits, so no day's full snapshot is
materialised unless a job writes it.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import enrich, replay
from tillroll.plans import daily
from tillroll.plans.tables import Inputs, inputs
from tillroll.session import new_workspace, shared_dir
from tillroll.sources.zones import CODEC, Zones

DAY = schemas.DAY


def replay_inputs(spark: SparkSession, data_dir: str) -> tuple[Inputs, replay.HoldReplay]:
    inp = inputs(spark, data_dir)
    return inp, replay.replay(inp.landing, inp.opening)


def replay_final_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold snapshot left after running every batch day in date order.

    The valid zone and the hold snapshot of every day are written; the
    result is read back from the last day's written snapshot.
    """
    inp = inputs(spark, data_dir)
    zones = Zones(spark, new_workspace(spark, "replay"))
    daily.stage_landing(zones, inp.landing)
    daily.catch_up(zones, inp.opening)
    return daily.latest_hold(zones, inp.opening)


def replay_valid_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's valid rows from a date-ordered replay, tagged with their day."""
    return replay_inputs(spark, data_dir)[1].valid()


def _batch_days(inp: Inputs) -> list[date]:
    return daily.day_list(inp.landing)


def hold_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held sale: first held, first released after that, still held at the end."""
    inp, out = replay_inputs(spark, data_dir)
    return _lifecycle(out).drop("First_Reason")


def _lifecycle(out: replay.HoldReplay) -> DataFrame:
    states = F.col("states")
    first_new = F.array_min(F.transform(
        F.filter(states, lambda s: s["Held_Rows"] > 0), lambda s: s[DAY]))
    first_new_reason = F.try_element_at(
        F.filter(states, lambda s: s["Held_Rows"] > 0), F.lit(1))["Vendor_Reason"]
    in_opening = F.col("Open_Rows").isNotNull()
    first_held = F.when(in_opening, F.col("Open_Date")).otherwise(first_new)
    keyed = out.keys.select(
        "Sale_ID", "states", "Held_At_End",
        first_held.alias("First_Held"),
        F.when(in_opening, F.col("Open_Reason")).otherwise(
            F.when(first_new_reason, F.lit(schemas.VENDOR_MISSING))
            .otherwise(F.lit(schemas.QTY_MISSING))).alias("First_Reason"),
    ).where(F.col("First_Held").isNotNull())
    released = F.array_min(F.transform(
        F.filter(states, lambda s: s["Held_Before"] & (s["Valid_Rows"] > 0)
                 & (s[DAY] > F.col("First_Held"))),
        lambda s: s[DAY]))
    last = F.lit(out.last_day).cast("date")
    return keyed.select(
        "Sale_ID", "First_Held", released.alias("Released"),
        F.col("Held_At_End").alias("Still_Held"),
        F.datediff(F.coalesce(released, last), F.col("First_Held")).alias("Days_Held"),
        "First_Reason",
    )


def release_latency_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long held sales wait for release, by the reason they were first held for."""
    _, out = replay_inputs(spark, data_dir)
    life = _lifecycle(out)
    return life.groupBy("First_Reason").agg(
        F.count(F.lit(1)).alias("Sales"),
        F.count("Released").alias("Released"),
        F.count(F.when(F.col("Still_Held"), 1)).alias("Still_Held"),
        F.avg(F.when(F.col("Released").isNotNull(), F.col("Days_Held"))).alias(
            "Avg_Days_To_Release"),
    )


def hold_backlog_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final hold per vendor and reason: rows, distinct sales, oldest sale date."""
    _, out = replay_inputs(spark, data_dir)
    return out.final_hold().groupBy("Vendor_ID", "Hold_Reason").agg(
        F.count(F.lit(1)).alias("Held"),
        F.countDistinct("Sale_ID").alias("Sales"),
        F.min("Sale_Date").alias("Oldest_Sale"),
    )


def resent_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales valid on two or more batch days, so counted more than once in reports."""
    valid = replay_valid_all_days(spark, data_dir).where(F.col("Sale_ID").isNotNull())
    return (
        valid.groupBy("Sale_ID").agg(
            F.min(DAY).alias("First_Valid"), F.max(DAY).alias("Last_Valid"),
            F.countDistinct(DAY).alias("Valid_Days"), F.count(F.lit(1)).alias("Valid_Rows"))
        .where(F.col("Valid_Days") >= 2)
    )


# Order of preference among a sale's rows on its latest valid day.
_LATEST_ORDER = ["Quantity_Sold", "Product_ID", "Sale_Date", "Vendor_ID",
                 "Sale_Amount", "Sale_Currency"]


def merge_latest(table: DataFrame | None, valid: DataFrame) -> DataFrame:
    """The latest-version table with valid rows of one or more days merged in.

    The table has one row per non-NULL sale key: ``Latest``, its row from the
    latest day it was valid, and ``Valid_Days``, the days it was valid on. Ties on
    that day go to the largest quantity, then product, then sale date. Merging
    rows that were merged before changes nothing, in whatever order.
    """
    rows = valid.where(F.col("Sale_ID").isNotNull()).select(
        "Sale_ID", F.struct(DAY, *_LATEST_ORDER).alias("Latest"), F.array(DAY).alias("Valid_Days"))
    both = rows if table is None else table.unionByName(rows)
    return both.groupBy("Sale_ID").agg(
        F.max("Latest").alias("Latest"),
        F.array_distinct(F.flatten(F.collect_list("Valid_Days"))).alias("Valid_Days"))


def latest_versions(table: DataFrame) -> DataFrame:
    """The latest-version table as sales, with ``Versions``, the number of days each was valid on."""
    return table.select(
        "Sale_ID", *[f"Latest.{c}" for c in schemas.LANDING_COLUMNS[1:]], f"Latest.{DAY}",
        F.size("Valid_Days").alias("Versions"))


def latest_valid_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid version of every sale over all days, kept as a table.

    The replay's valid rows are merged into the table in date order, a month of
    days at a time. Each merge reads the table that the one before it wrote.
    """
    inp, out = replay_inputs(spark, data_dir)
    valid = out.materialize().valid()
    folder, table = new_workspace(spark, "latest"), None
    for (year, month), days in groupby(_batch_days(inp), lambda d: (d.year, d.month)):
        path = f"{folder}/{year}-{month:02}"
        merge_latest(table, valid.where(F.col(DAY).isin(list(days)))).write.option("compression", CODEC).parquet(path)
        table = spark.read.parquet(path)
    return latest_versions(merge_latest(None, valid) if table is None else table)


def hold_history_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held row once, with the days it was held from and until.

    All days but the last are replayed at once and written as the interval
    table; the last day is then added to it, as a daily run does. Any day's hold is
    :func:`tillroll.operators.replay.held_on` of this table.
    """
    inp = inputs(spark, data_dir)
    folder, days = new_workspace(spark, "hold_history"), _batch_days(inp)
    last = days[-1] if days else None
    before = replay.replay(inp.landing.where(F.col(DAY) < F.lit(last).cast("date")), inp.opening)
    before.history().write.parquet(f"{folder}/before")
    table = spark.read.parquet(f"{folder}/before")
    if last is None:
        return table
    today = inp.landing.where(F.col(DAY) == F.lit(last))
    replay.add_day(table, today, last).write.parquet(f"{folder}/latest")
    return spark.read.parquet(f"{folder}/latest")


def product_daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and rows per product and day over the valid zones."""
    valid = replay_valid_all_days(spark, data_dir)
    return valid.groupBy(DAY, "Product_ID").agg(
        F.count(F.lit(1)).alias("Sales"),
        F.sum(F.col("Quantity_Sold").cast("long")).alias("Quantity"))


def all_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every batch day as one plan (no zones written)."""
    inp, out = replay_inputs(spark, data_dir)
    return enrich.report(out.valid(), inp.products, inp.vendors, inp.rates)


def vendor_daily_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-dollar sales, rows and units per vendor and batch day."""
    return all_days_report(spark, data_dir).groupBy(DAY, "Vendor_ID").agg(
        F.max("Vendor_Name").alias("Vendor_Name"),
        F.count(F.lit(1)).alias("Sales"),
        F.sum(F.col("Quantity_Sold").cast("long")).alias("Quantity"),
        F.sum("Amount_USD").alias("Amount_USD"))


def currency_daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local and US-dollar totals per sale currency and batch day."""
    return all_days_report(spark, data_dir).groupBy(DAY, "Sale_Currency").agg(
        F.count(F.lit(1)).alias("Sales"),
        F.sum("Sale_Amount").alias("Local_Amount"),
        F.sum("Amount_USD").alias("Amount_USD"),
        F.count(F.when(F.col("Amount_USD").isNull(), 1)).alias("Unconverted"))


def top_vendors_by_usd(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` vendors with the largest US-dollar sales over all days.

    A distributed top-k (per-partition top ``n``, then a merge); only the
    ``n`` winners are numbered.
    """
    totals = all_days_report(spark, data_dir).groupBy("Vendor_ID").agg(
        F.sum("Amount_USD").alias("Amount_USD"), F.count(F.lit(1)).alias("Sales"))
    order = [F.col("Amount_USD").desc_nulls_last(), F.col("Vendor_ID").asc_nulls_last()]
    top = totals.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("Rank"), "Vendor_ID", "Amount_USD", "Sales")


def vendor_report_rows_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per vendor name text, and how many vendor keys share it."""
    return all_days_report(spark, data_dir).groupBy("Vendor_Name").agg(
        F.countDistinct("Vendor_ID").alias("Vendor_Keys"), F.count(F.lit(1)).alias("Sales"))


def approx_amount_usd_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of US-dollar amounts per currency.

    ``percentile_approx`` keeps a mergeable sketch per group, so a currency
    holding most rows is combined map-side; rank error is about 1/accuracy.
    """
    rep = all_days_report(spark, data_dir).where(F.col("Amount_USD").isNotNull())
    q = F.percentile_approx("Amount_USD", [0.5, 0.9, 0.99], accuracy)
    return rep.groupBy("Sale_Currency").agg(F.count(F.lit(1)).alias("Rows"), q.alias("q")).select(
        "Sale_Currency", "Rows", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"),
        F.col("q")[2].alias("P99"))


# --- per-day hold figures from the history ----------------------------------

def _running(deltas: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Running sums of ``values`` over days, per ``keys`` (rows: one per key and day)."""
    w = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(*keys, DAY, *[F.sum(v).over(w).alias(v) for v in values])


def _entries_exits(history: DataFrame, keys: list[str], weight: Column, name: str) -> DataFrame:
    enter = history.select(*keys, F.col(replay.HELD_FROM).alias(DAY), weight.alias(name))
    leave = history.where(F.col(replay.HELD_UNTIL).isNotNull()).select(
        *keys, F.col(replay.HELD_UNTIL).alias(DAY), (-weight).alias(name))
    return enter.unionByName(leave)


def _spread_to_days(running: DataFrame, keys: list[str], days: list[date]) -> DataFrame:
    """Carry each running value forward to every batch day until the key's next change."""
    w = Window.partitionBy(*keys).orderBy(DAY)
    nxt = F.lead(DAY).over(w)
    day_arr = F.array(*[F.lit(d) for d in days])
    with_next = running.withColumn("_next", nxt)
    covered = F.filter(day_arr, lambda d: (d >= F.col(DAY))
                       & (F.col("_next").isNull() | (d < F.col("_next"))))
    return with_next.select("*", F.explode(covered).alias("_day")).drop(DAY, "_next") \
        .withColumnRenamed("_day", DAY)


def hold_reason_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's hold snapshot size by reason text: rows and distinct sales."""
    inp, out = replay_inputs(spark, data_dir)
    out = out.materialize()
    history = out.history()
    keys = ["Hold_Reason"]
    rows = _entries_exits(history, keys, F.lit(1).cast("long"), "Held")
    # A sale's held rows share one interval, so one entry per (sale, reason, interval).
    sales_hist = history.where(F.col("Sale_ID").isNotNull()).select(
        "Sale_ID", "Hold_Reason", replay.HELD_FROM, replay.HELD_UNTIL).distinct()
    sales = _entries_exits(sales_hist, keys, F.lit(1).cast("long"), "Sales")
    deltas = (rows.withColumn("Sales", F.lit(0).cast("long"))
              .unionByName(sales.withColumn("Held", F.lit(0).cast("long")))
              .groupBy(*keys, DAY).agg(F.sum("Held").alias("Held"), F.sum("Sales").alias("Sales")))
    running = _running(deltas, keys, ["Held", "Sales"])
    spread = _spread_to_days(running, keys, _batch_days(inp))
    return spread.where(F.col("Held") > 0).select(DAY, "Hold_Reason", "Held", "Sales")


def daily_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: landed, valid, released, newly held, carried and held rows."""
    inp, out = replay_inputs(spark, data_dir)
    out = out.materialize()
    per_day = out.rows.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("Landed"),
        F.count(F.when(F.col(replay.IS_VALID), 1)).alias("Valid"),
        F.count(F.when(~F.col(replay.IS_VALID), 1)).alias("New_Held"))
    released = out.key_days().where(F.col("Held_Before") & (F.col("Valid_Rows") > 0)) \
        .groupBy(DAY).agg(F.count(F.lit(1)).alias("Released"))
    deltas = _entries_exits(out.history(), [], F.lit(1).cast("long"), "Held") \
        .groupBy(DAY).agg(F.sum("Held").alias("Held"))
    running = _running(deltas.withColumn("_all", F.lit(0)), ["_all"], ["Held"]).drop("_all")
    spread = _spread_to_days(running.withColumn("_all", F.lit(0)), ["_all"],
                             _batch_days(inp)).drop("_all")
    return (
        per_day.join(released, DAY, "left").join(spread, DAY, "left")
        .select(DAY, "Landed", "Valid",
                F.coalesce("Released", F.lit(0)).cast("long").alias("Released"),
                "New_Held",
                (F.coalesce("Held", F.lit(0)) - F.col("New_Held")).alias("Carried"),
                F.coalesce("Held", F.lit(0)).cast("long").alias("Held"))
    )


# --- learning from the history ----------------------------------------------

def _usd_on(days: list[date]) -> Column:
    """A vendor's US-dollar sales on the listed days, zero if there are none."""
    return F.coalesce(F.sum(F.when(F.col(DAY).isin(days), F.col("Amount_USD"))), F.lit(0.0))


def _daily_forecast(known: list[date], lookback: int) -> Column:
    """A vendor's forecast for one day: its mean over the last ``lookback`` known batch days."""
    recent = known[-lookback:]
    return _usd_on(recent) / F.lit(float(max(len(recent), 1)))


def daily_usd_forecast(spark: SparkSession, data_dir: str, horizon: int = 7,
                       lookback: int = 28) -> DataFrame:
    """Next week's US-dollar sales per vendor, from the daily reports.

    The forecast for each of the ``horizon`` days after the last batch day is
    the vendor's mean daily US-dollar sales over the last ``lookback`` batch
    days (days without sales count as zero), together with the number of
    days the vendor sold on in that window. A vendor that sold nothing in it
    gets a forecast of zero. One aggregation per vendor.
    """
    days = _batch_days(inputs(spark, data_dir))
    last = F.lit(days[-1] if days else None).cast("date")
    future = F.sequence(F.date_add(last, 1), F.date_add(last, horizon))
    per_vendor = vendor_daily_usd(spark, data_dir).groupBy("Vendor_ID").agg(
        _daily_forecast(days, lookback).alias("Forecast_USD"),
        F.count(F.when(F.col(DAY).isin(days[-lookback:]), 1)).alias("Active_Days"))
    return per_vendor.select(
        "Vendor_ID", F.explode(future).alias("Forecast_Date"), "Forecast_USD", "Active_Days")


def daily_usd_forecast_backtest(spark: SparkSession, data_dir: str, first_week=date(2026, 2, 4),
                                weeks: int = 8, lookback: int = 28) -> DataFrame:
    """The weekly forecast against what was sold, beside repeating the week before.

    For each week and vendor, the forecast uses only batch days before the week.
    The errors are the week's absolute misses over all vendors, as a share of its
    absolute sales; every row of a week carries them.
    """
    days = _batch_days(inputs(spark, data_dir))
    results = []
    for start in (first_week + timedelta(7 * i) for i in range(weeks)):
        week = [start + timedelta(i) for i in range(7)]
        known = [d for d in days if d < start]
        results.append(F.struct(
            F.lit(start).alias("Week_Start"),
            _usd_on(week).alias("Actual_USD"),
            (_daily_forecast(known, lookback) * 7).alias("Forecast_USD"),
            _usd_on([d - timedelta(7) for d in week]).alias("Naive_USD")))
    path = f"{new_workspace(spark, 'backtest')}/weeks"
    per_vendor = vendor_daily_usd(spark, data_dir).groupBy("Vendor_ID").agg(F.array(*results).alias("weeks"))
    per_vendor.select("Vendor_ID", F.inline("weeks")).write.parquet(path)
    weekly = spark.read.parquet(path)

    def error(guess: str) -> Column:
        missed = F.sum(F.abs(F.col(guess) - F.col("Actual_USD")))
        return F.try_divide(missed, F.sum(F.abs("Actual_USD")))

    errors = weekly.groupBy("Week_Start").agg(
        error("Forecast_USD").alias("Week_Error"), error("Naive_USD").alias("Naive_Error"))
    return weekly.join(errors, "Week_Start").select(
        "Week_Start", "Vendor_ID", "Actual_USD", "Forecast_USD", "Naive_USD", "Week_Error", "Naive_Error")


def hold_release_model(spark: SparkSession, data_dir: str, within: int = 7,
                       holdout_days: int = 14, prior: float = 5.0) -> DataFrame:
    """How likely a newly held sale is released within ``within`` days, by first reason.

    Sales first held on a batch day are labelled released-in-time or not.
    The model is the smoothed release rate per first reason, learned from
    sales first held on earlier days and checked on the last
    ``holdout_days`` days whose label is already known: one row per reason
    with the learned probability, the held-out rate and the held-out Brier
    score.
    """
    inp, out = replay_inputs(spark, data_dir)
    days = daily.day_list(inp.landing)
    last_known = days[-1] if days else None
    life = _lifecycle(out).where(F.col("First_Held") >= F.lit(days[0] if days else None))
    label_known = F.col("First_Held") <= F.date_sub(F.lit(last_known), within)
    labelled = life.where(label_known).select(
        "First_Reason", "First_Held",
        (F.col("Released").isNotNull()
         & (F.datediff("Released", "First_Held") <= within)).cast("double").alias("y"))
    # Read four times below, so the replay must not run again for each.
    shared_dir(spark)
    labelled = labelled.checkpoint()
    split = F.date_sub(F.lit(last_known), within + holdout_days)
    # A label looks ``within`` days ahead, so training ends that long before the test days.
    train = labelled.where(F.col("First_Held") <= F.date_sub(split, within))
    test = labelled.where(F.col("First_Held") > split)
    base = train.agg(F.avg("y").alias("base")).select(F.coalesce("base", F.lit(0.0)).alias("base"))
    rates = train.groupBy("First_Reason").agg(F.sum("y").alias("k"), F.count(F.lit(1)).alias("n"))
    base_rate = base.first()["base"]
    model = rates.select(
        "First_Reason", F.col("n").alias("Train_Sales"),
        ((F.col("k") + F.lit(prior * base_rate)) / (F.col("n") + F.lit(prior))).alias(
            "Probability"))
    scored = test.join(model, "First_Reason", "left").select(
        "First_Reason", "y", F.coalesce("Probability", F.lit(base_rate)).alias("p"))
    checked = scored.groupBy("First_Reason").agg(
        F.count(F.lit(1)).alias("Test_Sales"), F.avg("y").alias("Test_Rate"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("Brier"))
    return model.join(checked, "First_Reason", "full_outer").select(
        "First_Reason", F.coalesce("Train_Sales", F.lit(0)).alias("Train_Sales"),
        F.coalesce("Probability", F.lit(base_rate)).alias("Probability"),
        F.coalesce("Test_Sales", F.lit(0)).alias("Test_Sales"), "Test_Rate", "Brier")
