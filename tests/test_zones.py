"""Zones on disk: day replacement, empty days, the commit log, resume and backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import bag, hold, landing
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import replay
from tillroll.plans import daily
from tillroll.sources.zones import Zones

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3, 5)]


def _land(spark):
    # A sale held on day 1, completed on day 3; a NULL key; a repeat; a gap on day 4.
    return landing(spark, [
        ("S1", "P1", None, "V1", DAYS[0]), ("S2", "P1", 2, "V1", DAYS[0]),
        ("S2", "P1", 2, "V1", DAYS[0]), (None, "P1", None, None, DAYS[1]),
        ("S3", "P2", 1, None, DAYS[1]), ("S1", "P1", 4, None, DAYS[2]),
        ("S3", "P2", None, "V2", DAYS[3])])


def _open(spark):
    return hold(spark, [("S9", "P1", None, "V1", schemas.QTY_MISSING),
                        ("S1", "P1", None, "V7", "Qty Sold Missing")])


def test_write_day_replaces_only_that_day(spark, workdir):
    z = Zones(spark, workdir)
    land = _land(spark)
    z.write_days(land, "sales")
    z.write_day(land.where("Sale_ID = 'S2'"), "sales", DAYS[0])
    z.write_day(land.where("Sale_ID = 'S2'"), "sales", DAYS[0])
    got = z.read("sales", schemas.LANDING_DDL)
    assert got.where(F.col(schemas.DAY) == DAYS[0]).count() == 2
    assert got.where(F.col(schemas.DAY) != DAYS[0]).count() == 4
    z.write_day(land.limit(0), "sales", DAYS[1])
    assert z.read_day("sales", DAYS[1], schemas.LANDING_DDL).count() == 0
    assert z.read_day("sales", dt.date(2030, 1, 1), schemas.LANDING_DDL).count() == 0


def test_run_days_equals_catch_up_and_replay(spark, workdir):
    land, opening = _land(spark), _open(spark)
    a = Zones(spark, workdir + "/a")
    daily.stage_landing(a, land)
    daily.run_days(a, opening)
    b = Zones(spark, workdir + "/b")
    daily.stage_landing(b, land)
    daily.catch_up(b, opening)
    assert a.committed_days() == b.committed_days() == DAYS
    for d in DAYS:
        assert bag(a.read_day(daily.HOLD, d, schemas.HOLD_DDL)) == bag(
            b.read_day(daily.HOLD, d, schemas.HOLD_DDL))
    assert bag(daily.all_valid(a)) == bag(daily.all_valid(b))
    out = replay.replay(land, opening)
    assert bag(daily.latest_hold(a, opening)) == bag(out.final_hold())


def test_resume_redoes_half_written_day(spark, workdir):
    land, opening = _land(spark), _open(spark)
    z = Zones(spark, workdir)
    daily.stage_landing(z, land)
    daily.run_days(z, opening, DAYS[:2])
    # Stopped after writing day 3's valid zone, before its hold.
    valid, _ = daily.hold.refine_day(z.read_day(daily.LANDING, DAYS[2], schemas.LANDING_DDL),
                                     daily.previous_hold(z, DAYS[2], opening), DAYS[2])
    z.write_day(valid, daily.VALID, DAYS[2])
    assert z.committed_days() == DAYS[:2]
    ran = daily.catch_up(Zones(spark, workdir), opening)
    assert ran == DAYS[2:]
    out = replay.replay(land, opening)
    assert bag(daily.latest_hold(z, opening)) == bag(out.final_hold())
    assert bag(daily.all_valid(z)) == bag(out.valid())
    # Rerunning changes nothing.
    assert daily.catch_up(z, opening) == []


def test_previous_hold_uses_latest_finished_day_even_if_empty(spark, workdir):
    land, opening = _land(spark), _open(spark)
    z = Zones(spark, workdir)
    daily.stage_landing(z, land)
    assert daily.previous_hold(z, DAYS[0], opening).count() == 2
    daily.run_days(z, opening, DAYS[:3])
    z.write_day(spark.createDataFrame([], schemas.struct(schemas.HOLD_DDL)), daily.HOLD, DAYS[2])
    assert daily.previous_hold(z, DAYS[3], opening).count() == 0


def test_backfill_rewrites_later_days(spark, workdir):
    land, opening = _land(spark), _open(spark)
    z = Zones(spark, workdir)
    daily.stage_landing(z, land)
    daily.catch_up(z, opening)
    fixed = land.where(F.col(schemas.DAY) == DAYS[1]).withColumn(
        "Vendor_ID", F.coalesce("Vendor_ID", F.lit("V5"))).withColumn(
        "Quantity_Sold", F.coalesce("Quantity_Sold", F.lit(1)))
    fixed = spark.createDataFrame(fixed.collect(), fixed.schema)
    daily.backfill(z, DAYS[1], fixed, opening)
    corrected = land.where(F.col(schemas.DAY) != DAYS[1]).unionByName(fixed)
    out = replay.replay(corrected, opening)
    assert bag(daily.latest_hold(z, opening)) == bag(out.final_hold())
    assert bag(daily.all_valid(z)) == bag(out.valid())


def _stop_at(monkeypatch, number):
    """Let the write with this number put its files in place, then stop before they count."""
    switch, left = Zones._switch, [number]

    def stop(self, zone, versions):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError(zone)
        switch(self, zone, versions)

    monkeypatch.setattr(Zones, "_switch", stop)


@pytest.mark.parametrize("number", range(3))
def test_stopped_backfill_leaves_every_day_readable(spark, workdir, monkeypatch, number):
    land, opening = _land(spark), _open(spark)
    fixed = landing(spark, [("S3", "P2", 1, "V5", DAYS[1])])
    z = Zones(spark, workdir)
    daily.stage_landing(z, land)
    daily.catch_up(z, opening)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stop_at(patch, number)
        daily.backfill(z, DAYS[1], fixed, opening)
    corrected = land.where(F.col(schemas.DAY) != DAYS[1]).unionByName(fixed)
    now = land if number == 0 else corrected
    assert bag(z.read(daily.LANDING, schemas.LANDING_DDL)) == bag(now)
    assert z.committed_days() == DAYS[:1]
    assert daily.catch_up(z, opening) == DAYS[1:]
    out = replay.replay(now, opening)
    assert bag(daily.latest_hold(z, opening)) == bag(out.final_hold())
    assert bag(daily.all_valid(z)) == bag(out.valid())


@pytest.mark.parametrize("number", range(3))
def test_stopped_day_is_redone_by_a_plain_run(spark, workdir, monkeypatch, number):
    land, opening = _land(spark), _open(spark)
    z = Zones(spark, workdir)
    daily.stage_landing(z, land)
    daily.run_days(z, opening, DAYS[:2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stop_at(patch, number)
        daily.run_day(z, DAYS[2], opening)
    assert z.committed_days() == DAYS[:2]
    assert daily.run_days(z, opening) == DAYS[2:]
    out = replay.replay(land, opening)
    assert bag(daily.latest_hold(z, opening)) == bag(out.final_hold())
    assert bag(daily.all_valid(z)) == bag(out.valid())


def test_a_day_can_be_replaced_by_what_is_read_from_it(spark, workdir):
    z = Zones(spark, workdir)
    z.write_days(_land(spark), "sales")
    z.write_day(z.read_day("sales", DAYS[0], schemas.LANDING_DDL).where("Sale_ID = 'S1'"), "sales", DAYS[0])
    assert z.read_day("sales", DAYS[0], schemas.LANDING_DDL).count() == 1
    z.write_days(_land(spark).limit(0), "sales", DAYS[:2])
    assert z.days("sales", schemas.LANDING_DDL) == DAYS[2:]
    assert z.read("sales", schemas.LANDING_DDL).count() == 2


def test_lost_snapshot_of_a_finished_day_is_an_error(spark, workdir):
    z = Zones(spark, workdir)
    z.commit(DAYS[0])
    with pytest.raises(FileNotFoundError):
        daily.latest_hold(z, _open(spark))


def test_zone_files_are_packed_tightly(spark, workdir):
    zones = Zones(spark, workdir)
    zones.write_days(spark.range(1000).selectExpr("id % 10 as Quantity_Sold", "date'2026-01-01' as Batch_Date"), "many")
    zones.write_day(spark.range(1000), "one", dt.date(2026, 1, 2))
    for zone in ("many", "one"):
        files = zones.spark.read.option("recursiveFileLookup", "true").parquet(zones.path(zone)).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_rows_that_stay_for_days_are_stored_once(spark, workdir):
    # S1 is held on days 1 and 2, S9 on every day, S8 only between two listed days.
    ddl = f"{schemas.HOLD_DDL}, Held_From date, Held_Until date"
    held = [("S1", DAYS[0], DAYS[2]), ("S9", dt.date(2025, 12, 31), None), ("S8", dt.date(2026, 1, 4), DAYS[3])]
    history = spark.createDataFrame([(s, "P1", None, "V1", None, None, "USD", "r", a, b) for s, a, b in held], ddl)
    z = Zones(spark, workdir)
    daily.write_snapshots(z, history, DAYS)
    files = spark.read.option("recursiveFileLookup", "true").parquet(z.path(daily.HOLD))
    assert bag(files, ["Sale_ID"]) == [("S1",), ("S9",)]
    want = [("S1", DAYS[0]), ("S1", DAYS[1]), *[("S9", d) for d in DAYS]]
    assert bag(z.read(daily.HOLD, schemas.HOLD_DDL), ["Sale_ID", schemas.DAY]) == want
    for d in DAYS:
        got = z.read_day(daily.HOLD, d, schemas.HOLD_DDL)
        assert bag(got, ["Sale_ID", schemas.DAY]) == [row for row in want if row[1] == d]
    # A later version of some days leaves the others as they were.
    daily.write_snapshots(z, history.where("Sale_ID = 'S1'"), DAYS[1:2])
    z.write_day(history.select(*schemas.HOLD_COLUMNS), daily.HOLD, DAYS[3])
    want = [("S1", DAYS[0]), ("S1", DAYS[1]), ("S9", DAYS[0]), ("S9", DAYS[2]), *[(s, DAYS[3]) for s in ("S1", "S8", "S9")]]
    assert bag(z.read(daily.HOLD, schemas.HOLD_DDL), ["Sale_ID", schemas.DAY]) == sorted(want, key=repr)


def test_repaired_rows_take_one_file_a_day(spark, workdir):
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    rows = [(f"S{i}", "P1", None, "V1", days[i % 8]) for i in range(80)]
    opening = hold(spark, [(f"S{i}", "P1", 2, None, schemas.VENDOR_MISSING) for i in range(80)])
    z = Zones(spark, workdir)
    daily.stage_landing(z, landing(spark, rows))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # as with tables too large for their partitions to be merged
    try:
        daily.catch_up(z, opening)
    finally:
        spark.conf.unset(merging)
    valid = z.read(daily.VALID, schemas.LANDING_DDL)
    assert valid.count() == 80
    assert len(valid.inputFiles()) == len(days)


def test_rows_of_several_days_start_on_the_next_written_day(spark, workdir):
    zones = Zones(spark, workdir)
    d = [dt.date(2026, 1, n) for n in range(1, 8)]
    rows = [("before", d[0], None), ("on", d[2], None), ("between", d[3], d[5]), ("gone", d[3], d[4]), ("after", d[6], None)]
    zones.write_spans(spark.createDataFrame(rows, f"Name string, {schemas.DAY} date, Until date"), "held", [d[1], d[2], d[4], d[5]])
    assert bag(zones.read("held", "Name string")) == sorted(
        [("before", x) for x in (d[1], d[2], d[4], d[5])] + [("on", x) for x in (d[2], d[4], d[5])] + [("between", d[4])], key=repr)
