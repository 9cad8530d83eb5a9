"""Small helpers for building invented rows and comparing results."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas

D1 = dt.date(2026, 1, 1)
D2 = dt.date(2026, 1, 2)
D3 = dt.date(2026, 1, 3)
TS = dt.datetime(2026, 1, 1, 10, 30, tzinfo=dt.timezone.utc)


def landing(spark, rows):
    """Landing rows: (Sale_ID, Product_ID, qty, Vendor_ID, Batch_Date); other columns fixed."""
    data = [(s, p, q, v, TS, None, "USD", d) for (s, p, q, v, d) in rows]
    return spark.createDataFrame(data, schemas.with_day(schemas.LANDING_DDL))


def hold(spark, rows, snapshot=dt.date(2025, 12, 31)):
    """Opening hold rows: (Sale_ID, Product_ID, qty, Vendor_ID, reason)."""
    data = [(s, p, q, v, TS, None, "USD", r, snapshot) for (s, p, q, v, r) in rows]
    return spark.createDataFrame(data, schemas.HOLD_DDL + ", Snapshot_Date date")


def bag(df, cols=None):
    """The rows of ``df`` as a sorted list of tuples (a multiset)."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
