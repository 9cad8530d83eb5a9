"""The set-based replay equals the day-by-day refine chain (the brute-force version)."""

from __future__ import annotations

import datetime as dt

from helpers import bag, hold, landing
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.operators import hold as H
from tillroll.operators import replay
from tillroll.plans import daily

DAYS = [dt.date(2026, 1, d) for d in range(1, 6)]
KEYS = st.sampled_from(["S1", "S2", "S3", None])
QTY = st.sampled_from([None, None, 1, 5, -2])
VEND = st.sampled_from([None, None, "V1", "V2"])
ROW = st.tuples(KEYS, st.sampled_from(["P1", "P2"]), QTY, VEND, st.sampled_from(DAYS))
OPEN = st.tuples(KEYS, st.just("P0"), QTY, VEND, st.sampled_from([schemas.QTY_MISSING, None]))


def chain(spark, land, opening):
    """Brute force: run refine_day for each day in order, feeding each hold to the next."""
    prev = opening.drop("Snapshot_Date")
    valids = []
    for d in daily.day_list(land):
        day_rows = land.where(land[schemas.DAY] == d)
        valid, prev = H.refine_day(day_rows, prev, d)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
        valids.append(spark.createDataFrame(valid.collect(), valid.schema))
    return valids, prev


def compare(spark, land, opening):
    out = replay.replay(land, opening)
    valids, final = chain(spark, land, opening)
    cols = schemas.HOLD_COLUMNS
    assert bag(out.final_hold(), cols) == bag(final, cols)
    want_valid = sorted((r for v in valids for r in bag(v)), key=repr)
    assert bag(out.valid()) == want_valid


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=14), held=st.lists(OPEN, max_size=4))
def test_replay_matches_day_by_day(spark, rows, held):
    compare(spark, landing(spark, rows), hold(spark, held))


def test_replay_matches_on_small_tables(spark, sf001):
    from tillroll.session import read_table

    land = read_table(spark, sf001, "sale_landing")
    first_days = daily.day_list(land)[:12]
    land = land.where(land[schemas.DAY].isin(first_days))
    compare(spark, land, read_table(spark, sf001, "opening_hold"))


def test_snapshot_of_a_middle_day(spark):
    land = landing(spark, [("S1", "P1", None, "V1", dt.date(2026, 1, 1)),
                           ("S1", "P1", 3, None, dt.date(2026, 1, 3))])
    out = replay.replay(land, hold(spark, []))
    assert out.snapshot(dt.date(2026, 1, 2)).count() == 1
    assert out.snapshot(dt.date(2026, 1, 3)).count() == 0
    assert out.final_hold().count() == 0


def test_only_sales_that_the_hold_concerns_are_followed(spark):
    day, later = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    land = landing(spark, [("S1", "P1", 2, "V1", day), ("S2", "P1", None, "V1", day), ("S2", "P1", 3, "V1", later),
                           ("S3", "P1", 1, "V1", later), (None, "P1", 1, "V1", day)])
    opening = hold(spark, [("S3", "P1", None, "V1", schemas.QTY_MISSING)])
    out = replay.replay(land, opening)
    assert bag(out.keys, ["Sale_ID"]) == [("S2",), ("S3",)]
    assert bag(out.valid(), ["Sale_ID"]) == [("S1",), ("S2",), ("S3",), (None,)]
    compare(spark, land, opening)


def test_the_hold_history_computes_each_sales_states_once(spark):
    day, later = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    land = landing(spark, [("S1", "P1", None, "V1", day), ("S2", "P1", 4, "V1", later), (None, "P1", None, "V1", day)])
    opening = hold(spark, [("S2", "P0", 2, "V1", None), ("S3", "P0", None, "V1", schemas.QTY_MISSING)])
    history = replay.replay(land, opening).history()
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1
    assert bag(history, ["Sale_ID", "Quantity_Sold", "Hold_Reason", replay.HELD_UNTIL]) == sorted([
        ("S1", None, schemas.QTY_MISSING, None), ("S2", 2, None, later), ("S3", None, schemas.QTY_MISSING, None),
        (None, None, schemas.QTY_MISSING, None)], key=repr)
