"""The forecast and the release model, checked on held-out days of the small tables."""

from __future__ import annotations

from tillroll.plans import history


def test_release_model_beats_a_coin(spark, data_root):
    import os

    rows = history.hold_release_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    assert all(0.0 <= r["Probability"] <= 1.0 for r in rows)
    scored = [r for r in rows if r["Test_Sales"]]
    n = sum(r["Test_Sales"] for r in scored)
    brier = sum(r["Brier"] * r["Test_Sales"] for r in scored) / n
    # Held-out squared error, over all held-out sales, below that of always answering one half.
    assert brier < 0.25


def test_forecast_covers_next_week_per_vendor(spark, sf001):
    out = history.daily_usd_forecast(spark, sf001)
    per_vendor = out.groupBy("Vendor_ID").count().collect()
    assert per_vendor and all(r["count"] == 7 for r in per_vendor)
    assert out.where("Forecast_USD < 0").count() == 0


def test_release_model_replays_once(spark, sf001):
    # What the model is computed from is stored, so its plan no longer reads the landing table.
    assert history.hold_release_model(spark, sf001).inputFiles() == []
