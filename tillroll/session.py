"""Session-level helpers: where jobs keep their zones, and table loading.

Jobs that write zones need a folder every executor can reach: the one named by
``spark.checkpoint.dir``, or else a folder in the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (one vendor carries a tenth of all sales), and switch a join to
    # broadcast only when its measured side is below the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # All timestamps in the feeds are UTC instants; date-only text is midnight UTC.
    "spark.sql.session.timeZone": "UTC",
    # Writing one day of a zone must leave the other days in place.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the pipeline relies on (all are SQL confs)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and zones.

    Read from ``spark.checkpoint.dir``. When it is unset, a fresh folder in the
    session's warehouse is used, which all executors reach as well.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/tillroll-{uuid.uuid4().hex[:12]}")
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
