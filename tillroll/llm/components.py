"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows
from tillroll.session import new_workspace, shared_dir


#: Makes Spark delete the shuffle files of a query as soon as the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    The shuffle files made on the way are deleted at once. Otherwise they would
    fill the disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, as the setting is read when one is made
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


#: Nodes that a task joins up at a time.
_LOCAL_NODES = 1_000_000


def _local_links(links: DataFrame) -> DataFrame:
    """Links (high, low) that connect the same nodes: in each partition, every node to the smallest it reaches there.

    The smallest ones are linked to themselves, so no node gets lost.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        first: dict[int, int] = {}

        def root(node: int) -> int:
            path = []
            while (above := first.setdefault(node, node)) != node:
                path.append(node)
                node = above
            first.update(dict.fromkeys(path, node))
            return node

        for high, low in rows:
            a, b = root(high), root(low)
            first[max(a, b)] = min(a, b)
            if len(first) >= _LOCAL_NODES:
                yield from ((node, root(node)) for node in list(first))
                first.clear()
        yield from ((node, root(node)) for node in list(first))

    return map_rows(links, work, "high long, low long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node hangs on one other node only, and that one on none."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.union(edges.select("low", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Links may repeat, point either way or join a node to itself. Links with a
    null end are ignored. They are dealt to as few tasks as their size asks for, and
    each task first joins up its own.
    Each pass then hangs every node's larger neighbours, and after them
    its smaller ones, on the smallest one, until only stars are left; the number of
    passes grows with the logarithm of the graph's diameter.
    """
    ends = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").cast("long").alias("high"), F.least("a", "b").cast("long").alias("low")
    )
    joined = checkpointed(_local_links(ends.hint("rebalance")).distinct())
    edges = joined.where("high > low")
    while not _is_star_forest(edges):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("first"))
        least = least.select("node", F.least("node", "first").alias("first"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("first").alias("low"))
        hubs = large.groupBy("high").agg(F.min("low").alias("hub"))
        moved = large.distinct().join(hubs, "high").where("low > hub").select(F.col("low").alias("high"), F.col("hub").alias("low"))
        edges = checkpointed(moved.union(hubs).distinct())
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = joined.where("high = low").select(F.col("high").alias("node")).join(stars, "node", "left_anti")
    return stars.union(roots.select("node", F.col("node").alias("component")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared folder and read from there, so that its size is known to joins."""
    folder = new_workspace(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
