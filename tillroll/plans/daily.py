"""The daily batch jobs over zones: refine, price, convert, publish.

``run_day`` is the entry point for one batch day. It finds the hold snapshot
the day starts from (the latest finished day before it, else the opening
hold), writes the valid zone, then the hold snapshot, then records the day as
finished; pricing and currency conversion follow. ``run_days`` runs days in
date order and resumes after the last finished day, redoing a half-written
day by replacing its folders.

Each day's state is read back from the written snapshot, so the plan of a
day never grows with the number of days before it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import enrich, hold, replay
from tillroll.sources.jdbc import PublishedTable
from tillroll.sources.zones import UNTIL, Zones, as_date

LANDING = "landing"
VALID = "valid"
HOLD = "hold"
REPAIRED = "repaired"
PRICED = "priced"
USD_ENRICHED = "usd_enriched"

PRICED_DDL = (
    "Sale_ID string, Product_ID string, Product_Name string, Quantity_Sold int, "
    "Vendor_ID string, Sale_Date timestamp, Sale_Amount bigint, Sale_Currency string"
)
USD_DDL = (
    "Sale_ID string, Product_ID string, Product_Name string, Quantity_Sold int, "
    "Vendor_ID string, Sale_Date timestamp, Sale_Amount double, Sale_Currency string, "
    "Vendor_Name string, " + schemas.RATE_DDL + ", Amount_USD double"
)


@dataclass
class Dimensions:
    """The current product, vendor and rate snapshots."""

    products: DataFrame
    vendors: DataFrame
    rates: DataFrame


def stage_landing(zones: Zones, landing: DataFrame) -> None:
    """Write landing rows into the landing zone, one folder per batch day.

    Rows are rebalanced by day before the write, so each day lands in a few
    files, and adaptive execution splits a large day over several tasks.
    """
    rows = landing.select(*schemas.LANDING_COLUMNS, schemas.DAY)
    zones.write_days(rows.hint("rebalance", schemas.DAY), LANDING)


def opening_as_hold(opening: DataFrame) -> DataFrame:
    """The opening hold in snapshot form: hold columns, its snapshot day as ``Batch_Date``."""
    return opening.select(*schemas.HOLD_COLUMNS, F.col("Snapshot_Date").alias(schemas.DAY))


def previous_hold(zones: Zones, day, opening: DataFrame,
                  finished: Iterable[date] | None = None) -> DataFrame:
    """The snapshot ``day`` starts from: the latest finished day before it, else the opening hold.

    An empty snapshot counts as written. ``finished`` may pass the known
    finished days to save reading the commit log.
    """
    d = as_date(day)
    done = zones.committed_days() if finished is None else sorted(finished)
    earlier = [x for x in done if x < d]
    if not earlier:
        return opening_as_hold(opening)
    return zones.read_day(HOLD, earlier[-1], schemas.HOLD_DDL, required=True)


def refine(zones: Zones, day, opening: DataFrame, repair: bool = True,
           finished: Iterable[date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the valid zone, then the hold snapshot, of ``day``; then mark it finished.

    A finished day is reopened first, with the days after it, which build on it.
    """
    d = as_date(day)
    finished = zones.committed_days() if finished is None else list(finished)
    if any(x >= d for x in finished):
        zones.reopen(d)
    landing = zones.read_day(LANDING, d, schemas.LANDING_DDL)
    prev = previous_hold(zones, d, opening, finished)
    if repair:  # written once, as both the valid zone and the hold are taken from it
        zones.write_day(hold.repair_from_hold(landing, prev), REPAIRED, d)
        landing = zones.read_day(REPAIRED, d, schemas.LANDING_DDL)
    valid, held = hold.split_day(landing, prev, d, by_valid=not repair)
    zones.write_day(valid, VALID, d)
    zones.write_day(held, HOLD, d)
    zones.commit(d)
    return (zones.read_day(VALID, d, schemas.LANDING_DDL),
            zones.read_day(HOLD, d, schemas.HOLD_DDL))


def price(zones: Zones, day, dims: Dimensions) -> DataFrame:
    """Price the day's valid zone and write the priced zone for the day."""
    d = as_date(day)
    valid = zones.read_day(VALID, d, schemas.LANDING_DDL)
    zones.write_day(enrich.join_products(valid, dims.products), PRICED, d)
    return zones.read_day(PRICED, d, PRICED_DDL)


def convert(zones: Zones, day, dims: Dimensions) -> DataFrame:
    """Name vendors and convert the day's priced zone to US dollars; write it."""
    d = as_date(day)
    priced = zones.read_day(PRICED, d, PRICED_DDL)
    zones.write_day(enrich.enrich_vendor_usd(priced, dims.vendors, dims.rates), USD_ENRICHED, d)
    return zones.read_day(USD_ENRICHED, d, USD_DDL)


def run_day(zones: Zones, day, opening: DataFrame, dims: Dimensions | None = None,
            repair: bool = True, publish=None,
            finished: Iterable[date] | None = None) -> DataFrame | None:
    """All stages for one batch day; returns the day's report when ``dims`` is given.

    ``publish``, when given, is called with the report (for example a JDBC
    append from :mod:`tillroll.sources.jdbc`).
    """
    d = as_date(day)
    refine(zones, d, opening, repair=repair, finished=finished)
    if dims is None:
        return None
    price(zones, d, dims)
    report = enrich.project_report(convert(zones, d, dims))
    if publish is not None:
        publish(report)
    return report


def run_days(zones: Zones, opening: DataFrame, days: Iterable | None = None,
             dims: Dimensions | None = None, repair: bool = True) -> list[date]:
    """Run every landing day after the last finished one, in date order.

    A day that was stopped part way (valid written, hold not) has no commit,
    so it is run again and its folders are replaced. Returns the days run.
    """
    todo = sorted(as_date(x) for x in days) if days is not None else zones.days(
        LANDING, schemas.LANDING_DDL)
    finished = zones.committed_days()
    if finished:
        todo = [x for x in todo if x > finished[-1]]
    for d in todo:
        run_day(zones, d, opening, dims, repair=repair, finished=finished)
        finished.append(d)
    return todo


def write_snapshots(zones: Zones, history: DataFrame, days: Iterable[date]) -> None:
    """Write the hold snapshot of each of ``days`` from a hold history.

    Most rows are held for many days. Each is written once, with its interval, so the
    work follows the number of held rows and not the length of their stay.
    """
    rows = history.select(*schemas.HOLD_COLUMNS, F.col(replay.HELD_FROM).alias(schemas.DAY),
                          F.col(replay.HELD_UNTIL).alias(UNTIL))
    zones.write_spans(rows, HOLD, days)


def catch_up(zones: Zones, opening: DataFrame, days: Iterable | None = None,
             since=None, landing_zone: str = LANDING) -> list[date]:
    """Run every pending landing day at once, with the same zones as ``run_days``.

    The state is taken only from the written zones: the snapshot of the last
    finished day (the opening hold before any). The pending days are then
    replayed set-based (:mod:`tillroll.operators.replay`) and written with
    one job per zone -- valid, the hold snapshot of every pending day, and
    the commit log -- instead of one round of jobs per day. A day left half
    written by an earlier run is pending, so its folders are replaced.
    ``since`` forces every day from it on to be redone (a backfill after a
    landing day was corrected); the state is then the snapshot before it.
    ``landing_zone`` names the zone holding the landing rows.
    """
    todo = sorted(as_date(x) for x in days) if days is not None else zones.days(
        landing_zone, schemas.LANDING_DDL)
    finished = zones.committed_days()
    if since is not None and finished and finished[-1] >= as_date(since):
        zones.reopen(since)
        finished = [x for x in finished if x < as_date(since)]
    start = opening_as_hold(opening)
    if finished:
        todo = [x for x in todo if x > finished[-1]]
        start = zones.read_day(HOLD, finished[-1], schemas.HOLD_DDL, required=True)
    if not todo:
        return []
    landing = zones.read(landing_zone, schemas.LANDING_DDL).where(
        F.col(schemas.DAY).isin(todo))
    state = start.select(*schemas.HOLD_COLUMNS, F.col(schemas.DAY).alias("Snapshot_Date"))
    outcome = replay.replay(landing, state).materialize()
    zones.write_days(outcome.valid(), VALID, todo)
    write_snapshots(zones, outcome.history(), todo)
    zones.commit(*todo)
    return todo


def backfill(zones: Zones, day, corrected: DataFrame, opening: DataFrame) -> list[date]:
    """Replace one past landing day with corrected rows and replay it and every later day.

    Every later hold snapshot and valid zone is rewritten from the snapshot
    before ``day``; days before it are untouched. If it stops half way, the next
    run redoes the same days.
    """
    d = as_date(day)
    zones.reopen(d)
    zones.write_day(corrected.select(*schemas.LANDING_COLUMNS), LANDING, d)
    return catch_up(zones, opening, since=d)


def zone_report(zones: Zones) -> DataFrame:
    """The report over every day of the usd_enriched zone."""
    return enrich.project_report(zones.read(USD_ENRICHED, USD_DDL))


def publish_pending(zones: Zones, table: PublishedTable, again: Iterable = ()) -> list[date]:
    """Publish every finished day that ``table`` doesn't have yet, and the days in ``again``.

    What is left to do is found from the zones and the table alone. Returns the days published.
    """
    todo = sorted((set(zones.committed_days()) - set(table.published_days())) | {as_date(d) for d in again})
    table.replace_days(zone_report(zones).where(F.col(schemas.DAY).isin(todo)), todo)
    return todo


def latest_hold(zones: Zones, opening: DataFrame) -> DataFrame:
    """The snapshot after the last finished day (the opening hold before any)."""
    done = zones.committed_days()
    if not done:
        return opening_as_hold(opening)
    return zones.read_day(HOLD, done[-1], schemas.HOLD_DDL, required=True)


def enrich_all_days(zones: Zones, dims: Dimensions) -> None:
    """Price and convert every day of the valid zone in one job per zone.

    Used after a replay: the hold chain needs days in order, pricing does not.
    """
    enrich_days(zones, dims, zones.days(VALID, schemas.LANDING_DDL))


def enrich_days(zones: Zones, dims: Dimensions, days: list[date]) -> None:
    """Price and convert the listed days of the valid zone, one job per zone."""
    if not days:
        return
    valid = zones.read(VALID, schemas.LANDING_DDL).where(F.col(schemas.DAY).isin(days))
    zones.write_days(enrich.join_products(valid, dims.products), PRICED, days)
    priced = zones.read(PRICED, PRICED_DDL).where(F.col(schemas.DAY).isin(days))
    zones.write_days(enrich.enrich_vendor_usd(priced, dims.vendors, dims.rates), USD_ENRICHED, days)


def all_valid(zones: Zones) -> DataFrame:
    return zones.read(VALID, schemas.LANDING_DDL)


def day_list(landing: DataFrame) -> list[date]:
    """Batch days present in ``landing``, ascending (one row per day)."""
    return sorted(r[0] for r in landing.select(schemas.DAY).distinct().collect())
