"""The refine job on invented rows: hold, release, repair and their edge cases."""

from __future__ import annotations

from helpers import D1, D2, bag, hold, landing

from tillroll import schemas
from tillroll.operators import hold as H

Q, V = schemas.QTY_MISSING, schemas.VENDOR_MISSING


def _prev(spark):
    # A backlog of three: two kettles without a vendor, one lamp without a quantity.
    return hold(spark, [
        ("kettle-a", "KT", 12, None, V),
        ("kettle-b", "KT", 5, None, V),
        ("lamp-a", "LM", None, "north", Q),
    ]).drop("Snapshot_Date")


def _day2(spark):
    return landing(spark, [
        ("kettle-a", "KT", None, "south", D2),  # resent with the vendor but no quantity: repaired
        ("lamp-a", "LM", None, None, D2),       # resent with less than before: stays held
        ("mug-a", "MG", 40, "east", D2),        # new, complete
        ("mug-b", "MG", 41, None, D2),          # new, no vendor
    ])


def test_repair_releases_and_carries(spark):
    valid, held = H.refine_day(_day2(spark), _prev(spark), D2)
    assert bag(valid, ["Sale_ID", "Product_ID", "Quantity_Sold", "Vendor_ID"]) == [
        ("kettle-a", "KT", 12, "south"), ("mug-a", "MG", 40, "east")]
    assert bag(held, ["Sale_ID", "Vendor_ID", "Hold_Reason"]) == [
        ("kettle-b", None, V), ("lamp-a", "north", Q), ("mug-b", None, V)]
    assert {r[0] for r in held.select(schemas.DAY).collect()} == {D2}


def test_as_written_holds_resent_sale_twice(spark):
    valid, held = H.refine_day(_day2(spark), _prev(spark), D2, repair=False)
    assert bag(valid, ["Sale_ID"]) == [("mug-a",)]
    assert sorted(r[0] for r in held.select("Sale_ID").collect()) == [
        "kettle-a", "kettle-a", "kettle-b", "lamp-a", "lamp-a", "mug-b"]


def test_null_key_never_matches_and_is_always_carried(spark):
    prev = hold(spark, [(None, "P1", None, "V1", Q), ("S1", "P1", None, "V1", Q)]).drop(
        "Snapshot_Date")
    today = landing(spark, [(None, "P1", 5, None, D2), ("S1", "P1", 5, None, D2)])
    valid, held = H.refine_day(today, prev, D2)
    assert bag(valid, ["Sale_ID", "Vendor_ID"]) == [("S1", "V1")]
    # The NULL-key landing row is not repaired; the NULL-key held row stays.
    assert bag(held, ["Sale_ID", "Quantity_Sold", "Hold_Reason"]) == sorted(
        [(None, 5, V), (None, None, Q)], key=repr)


def test_sale_held_twice_does_not_multiply_landing_rows(spark):
    prev = hold(spark, [("S1", "P1", None, "V1", Q), ("S1", "P1", None, "V2", Q)]).drop(
        "Snapshot_Date")
    today = landing(spark, [("S1", "P1", None, None, D2)])
    valid, held = H.refine_day(today, prev, D2)
    assert valid.count() == 0
    # One new held row, carrying the largest held vendor; the old rows are superseded.
    assert bag(held, ["Sale_ID", "Vendor_ID", "Hold_Reason"]) == [("S1", "V2", Q)]


def test_repeated_rows_stay_repeated_and_odd_values_pass(spark):
    today = landing(spark, [("S1", "P1", 0, "V1", D1), ("S1", "P1", 0, "V1", D1),
                            ("S2", "bad key ", -3, "V9", D1)])
    valid, held = H.refine_day(today, _prev(spark), D1)
    assert valid.count() == 3 and held.count() == 3


def test_repair_flag_and_backfill(spark):
    prev = hold(spark, [("S1", "P1", 7, None, V)])
    today = landing(spark, [("S1", "P1", None, "V1", D1), ("S2", "P1", None, "V1", D1)])
    out = H.repair_from_hold(today, prev, flag="Repaired")
    assert bag(out, ["Sale_ID", "Quantity_Sold", "Repaired"]) == [("S1", 7, True), ("S2", None, False)]


def test_released_keys_are_distinct(spark):
    prev = _prev(spark)
    valid, _ = H.refine_day(_day2(spark).unionByName(_day2(spark)), prev, D2)
    assert bag(H.released_from_hold(valid, prev)) == [("kettle-a",)]
