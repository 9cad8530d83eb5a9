"""Outcomes, recovered sales, the ledger and both feeds together, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import D1, D2, D3, bag, landing
from pyspark.sql import functions as F
from tillroll.plans import history, ledger, outcomes, sales
from tillroll.plans.tables import inputs
from tillroll.sources.zones import Zones


@pytest.fixture(scope="module")
def known(spark, sf001):
    """The tables that a plain check needs, as lists of rows."""
    inp = inputs(spark, sf001)
    tables = {"landing": inp.landing, "opening": inp.opening, "products": inp.products, "vendors": inp.vendors,
              "rates": inp.rates, "valid": history.replay_valid_all_days(spark, sf001),
              "hold": history.replay_final_hold(spark, sf001), "report": sales.report_all_days(spark, sf001)}
    return {name: table.collect() for name, table in tables.items()}


def test_every_sale_has_its_outcome(spark, sf001, known):
    products, vendors = ({r[0] for r in known[t]} for t in ("products", "vendors"))
    reported, held = ({r.Sale_ID for r in known[t]} for t in ("report", "hold"))
    furthest = defaultdict(int)
    for r in known["valid"]:
        stage = (r.Product_ID in products) + (r.Product_ID in products and r.Vendor_ID in vendors)
        furthest[r.Sale_ID] = max(furthest[r.Sale_ID], stage)
    days = defaultdict(list)
    for r in known["landing"]:
        days[r.Sale_ID].append(r.Batch_Date)
    want = {}
    for sale in {r.Sale_ID for t in ("landing", "opening") for r in known[t]} - {None}:
        outcome = ("reported" if sale in reported else "held" if sale in held
                   else ["unknown product", "unknown vendor", "unknown currency"][furthest[sale]])
        want[sale] = (outcome, len(days[sale]), max(days[sale], default=None))
    got = outcomes.sale_outcomes(spark, sf001).collect()
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_recovered_sales_match_a_plain_lookup(spark, sf001, known):
    keys = {"Product_ID": [r[0] for r in known["products"]], "Vendor_ID": [r[0] for r in known["vendors"]],
            "Sale_Currency": [r[1] for r in known["rates"]]}
    small = {i: i + 32 for i in range(65, 91)}
    plain = lambda key: key.strip(" ").translate(small)
    want = Counter()
    for r in known["valid"]:
        found = {}
        for column, listed in keys.items():
            near = [k for k in listed if r[column] is not None and plain(k) == plain(r[column])]
            found[column] = r[column] if r[column] in near else min(near, default=None)
        given = tuple(r[c] for c in keys)
        if None not in found.values() and given != tuple(found.values()):
            copies = 1
            for column, listed in keys.items():
                copies *= listed.count(found[column])
            want[(r.Sale_ID, *found.values(), *given)] += copies
    got = outcomes.recover_dropped_sales(spark, sf001)
    columns = ["Sale_ID", *keys, "Given_Product_ID", "Given_Vendor_ID", "Given_Currency"]
    assert Counter(tuple(r) for r in got.select(*columns).collect()) == want
    assert want


def test_ledger_adds_up_to_the_latest_versions(spark, sf001, known):
    entries = ledger.sales_ledger(spark, sf001).collect()
    assert len({(r.Batch_Date, r.Sale_ID, r.Entry) for r in entries}) == len(entries)
    smallest = lambda values: tuple((v is not None, v) if v is not None else (False,) for v in values)
    latest = {}
    for r in known["valid"]:
        if r.Sale_ID is not None:
            order = (r.Batch_Date, smallest((r.Quantity_Sold, r.Product_ID, r.Sale_Date, r.Vendor_ID, r.Sale_Currency)))
            latest[r.Sale_ID] = max(latest.get(r.Sale_ID, (order, r)), (order, r), key=lambda x: x[0])
    newest = lambda table, key, date, value: {
        k: max(((smallest((r[date], r[value])), r[value]) for r in known[table] if r[key] == k))[1]
        for k in {r[key] for r in known[table]}}
    prices = newest("products", "Product_ID", "Product_updated_date", "Product_Price")
    rates = newest("rates", "Currency_Code", "Currency_Updated_Date", "Exchange_Rate")
    vendors = {r.Vendor_ID for r in known["vendors"]}
    quantity, amount = defaultdict(int), defaultdict(float)
    for r in entries:
        quantity[r.Sale_ID] += r.Quantity
        amount[r.Sale_ID] += r.Amount_USD or 0
    assert set(quantity) == set(latest)
    for sale, (_, r) in latest.items():
        assert quantity[sale] == r.Quantity_Sold
        price, rate = prices.get(r.Product_ID), rates.get(r.Sale_Currency)
        usd = price * r.Quantity_Sold / rate if price is not None and rate and r.Vendor_ID in vendors else 0
        assert abs(amount[sale] - float(Decimal(repr(usd)).quantize(Decimal("0.01"), ROUND_HALF_UP))) < 1e-6


def test_posting_a_day_again_changes_nothing(spark, workdir):
    rows = [("S1", "P1", 2, "V1", D1), ("S1", "P1", 2, "V1", D2), ("S1", "P1", 5, "V1", D3), ("S2", "P1", 0, "V1", D1)]
    versions = ledger.sale_versions(landing(spark, rows)).withColumn("Amount_USD", F.lit(1.5))
    entries, zones = ledger.ledger_entries(versions), Zones(spark, workdir)
    assert ledger.post(zones, entries, [D1, D2]) == [D1, D2]
    assert ledger.post(zones, entries.withColumn("Quantity", F.lit(99).cast("long")), [D1, D2]) == []
    assert ledger.post(zones, entries, [D1, D2, D3]) == [D3]
    got = zones.read(ledger.LEDGER, ledger.LEDGER_DDL)
    assert bag(got, ["Batch_Date", "Sale_ID", "Entry", "Quantity", "Amount_USD"]) == sorted([
        (D1, "S1", "sale", 2, 1.5), (D1, "S2", "sale", 0, 1.5), (D3, "S1", "reversal", -2, -1.5),
        (D3, "S1", "sale", 5, 1.5)], key=repr)
