"""tillroll: a daily retail-sales batch pipeline on Spark DataFrames.

The library refines each day's sales feed into a *valid* zone and a *hold*
snapshot of incomplete sales, repairs held sales when corrections arrive on
later days, prices valid sales against a product catalog, converts them to US
dollars through vendor and exchange-rate lookups, publishes the results to
day-partitioned zones or a JDBC table, and profiles large CSV datasets.

Every operator is a plain ``DataFrame -> DataFrame`` function; I/O lives in
``tillroll.sources``; whole queries over a folder of tables live in
``tillroll.plans``; streaming variants live in ``tillroll.streaming``.
"""

__all__ = ["schemas", "session"]
