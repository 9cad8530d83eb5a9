"""Day-partitioned zones: the folders that link the daily jobs.

Layout under a root folder::

    <root>/<zone>/Version=<id>/Batch_Date=<yyyy-MM-dd>/part-*.parquet
    <root>/_manifest/<zone>/part-*.parquet    (which version holds each day)
    <root>/_commits/part-*.parquet            (one row per finished day)

Every write goes to a new version. Only when all of its files are there does one
small file in the manifest switch its days over. So a write that stops leaves the
old days readable, and a job may replace the day that it reads. Files of earlier
versions are kept. Streams may also append to a zone of their own, which has day
folders but neither versions nor manifest.

Rows that stay in a zone day after day, as in the hold, are stored once, with their
first day and the day from which they are gone. Such a version has no day folders, but
each day is still read as if it had been written in full (:meth:`Zones.write_spans`).

The commit log records, after a day's hold snapshot is written, that the day is
complete; a resumed run and the search for the latest snapshot rely on it rather
than on ``max(Batch_Date)`` of the rows, since an empty snapshot has no rows.
"""

from __future__ import annotations

import re
import time
import uuid
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

COMMITS = "_commits"
REOPENED = "_reopened"
LOG_DDL = "Batch_Date date, Noted_At long"
MANIFEST = "_manifest"
MANIFEST_DDL = "Batch_Date date, Version string, Switched_At long"
VERSION = "Version"
UNTIL = "Until"
#: Marks versions whose rows stand for several days.
SPANS = "spans-"
#: Zones are written once and read often, so files are packed tighter than by default.
CODEC = "zstd"

_DAY_FOLDER = re.compile(f"/{schemas.DAY}=([0-9-]+)/")


def as_date(day) -> date:
    """Accept a ``date`` or ISO text."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    return date.fromisoformat(str(day))


def _held_on(day: Column) -> Column:
    """Whether a row stored with its first day and ``Until`` is there on ``day``."""
    return (day >= F.col(schemas.DAY)) & (F.col(UNTIL).isNull() | (day < F.col(UNTIL)))


class Zones:
    """The zones of one pipeline installation, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, zone: str) -> str:
        return f"{self.root}/{zone}"

    def write_day(self, df: DataFrame, zone: str, day) -> None:
        """Replace one day of ``zone`` with ``df`` (its day column is implied)."""
        out = df.drop(schemas.DAY) if schemas.DAY in df.columns else df
        version = uuid.uuid4().hex
        out.write.option("compression", CODEC).parquet(f"{self.path(zone)}/{VERSION}={version}/{schemas.DAY}={as_date(day).isoformat()}")
        self._switch(zone, {as_date(day): version})

    def write_days(self, df: DataFrame, zone: str, days=()) -> None:
        """Replace every day present in ``df``, and each of ``days``, in one job.

        A listed day without rows becomes empty. Other days are left untouched.
        """
        version = uuid.uuid4().hex
        folder = f"{self.path(zone)}/{VERSION}={version}"
        df.write.option("compression", CODEC).partitionBy(schemas.DAY).parquet(folder)
        files = self.spark.read.schema(df.schema).parquet(folder).inputFiles()
        present = {date.fromisoformat(d) for f in files for d in _DAY_FOLDER.findall(f)}
        self._switch(zone, dict.fromkeys(map(as_date, days)) | dict.fromkeys(present, version))

    def write_spans(self, df: DataFrame, zone: str, days) -> None:
        """Replace each of ``days`` with the rows of ``df`` that it holds, storing every row once.

        A row is held from its day column on, until the day in ``Until``, on which it
        is gone; NULL: it stays. A row that none of ``days`` holds is left out.
        """
        days = sorted(map(as_date, days))
        if not days:
            return
        since = F.col(schemas.DAY)
        # The search through all days is slow, and most rows start on one of them.
        first = F.when(since <= F.lit(days[0]), F.lit(days[0])).when(since.isin(days), since).otherwise(
            F.array_min(F.filter(F.array(*map(F.lit, days)), lambda d: d >= since)))
        rows = df.withColumn(schemas.DAY, first).where(_held_on(F.col(schemas.DAY)))
        version = f"{SPANS}{uuid.uuid4().hex}"
        rows.write.option("compression", CODEC).parquet(f"{self.path(zone)}/{VERSION}={version}")
        self._switch(zone, dict.fromkeys(days, version))

    def _switch(self, zone: str, versions: dict[date, str | None]) -> None:
        """Make each day's new version the current one, all at once; None stands for an empty day."""
        now = time.time_ns()
        rows = self.spark.createDataFrame([(d, v, now) for d, v in versions.items()], MANIFEST_DDL)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}/{zone}")

    def _log(self, path: str, ddl: str) -> list[tuple] | None:
        """All rows of a small log, None if it has never been written."""
        try:
            return [tuple(r) for r in self.spark.read.schema(ddl).parquet(f"{self.root}/{path}").collect()]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self, zone: str) -> dict[date, str | None] | None:
        """The current version of every day of ``zone``; None for a zone without versions."""
        log = self._log(f"{MANIFEST}/{zone}", MANIFEST_DDL)
        return None if log is None else {d: v for d, v, _ in sorted(log, key=lambda r: r[2])}

    def _open(self, zone: str, versions: dict[date, str | None], ddl: str) -> DataFrame:
        """The rows of the given days, each day in its given version."""
        schema = schemas.struct(schemas.with_day(ddl))
        written = {d: v for d, v in sorted(versions.items()) if v}
        folders = [self._folder(zone, d, v) for d, v in written.items() if not v.startswith(SPANS)]
        spans = {d: v for d, v in written.items() if v.startswith(SPANS)}
        if not written:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path(zone))
        whole = reader.schema(schema).parquet(*folders).select(*schema.names) if folders else None
        if not spans:
            return whole
        stored = reader.schema(schemas.struct(f"{ddl}, {UNTIL} date, {schemas.DAY} date, {VERSION} string")).parquet(
            *[f"{self.path(zone)}/{VERSION}={v}" for v in dict.fromkeys(spans.values())])
        if len(spans) == 1:
            (day,) = map(F.lit, spans)
            held = stored.where(_held_on(day)).withColumn(schemas.DAY, day)
        else:
            days_of = F.create_map(*[x for v in dict.fromkeys(spans.values()) for x in (
                F.lit(v), F.array(*[F.lit(d) for d, of in spans.items() if of == v]))])
            held = stored.withColumn(schemas.DAY, F.explode(F.filter(days_of[F.col(VERSION)], _held_on)))
        held = held.select(*schema.names)
        return held if whole is None else whole.unionByName(held)

    def read(self, zone: str, ddl: str) -> DataFrame:
        """All days of ``zone`` with the zone's schema and ``Batch_Date`` last."""
        current = self.versions(zone)
        if current is not None:
            return self._open(zone, current, ddl)
        schema = schemas.struct(schemas.with_day(ddl))
        try:
            return self.spark.read.schema(schema).parquet(self.path(zone))
        except AnalysisException as exc:  # the zone has never been written
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _folder(self, zone: str, day: date, version: str) -> str:
        return f"{self.path(zone)}/{VERSION}={version}/{schemas.DAY}={day.isoformat()}"

    def read_day(self, zone: str, day, ddl: str, required: bool = False) -> DataFrame:
        """One day of ``zone``, reading only that day's folder.

        A day never written reads as empty, unless it is ``required``: a lost
        day must not pass for an empty one.
        """
        d, current = as_date(day), self.versions(zone)
        if current is None or d not in current:
            if required:
                raise FileNotFoundError(f"finished day without data: {self.path(zone)}, {d.isoformat()}")
            return self.read(zone, ddl).where(F.col(schemas.DAY) == F.lit(d))
        return self._open(zone, {d: current[d]}, ddl)

    def scan_day(self, zone: str, day, ddl: str) -> DataFrame:
        """One day of ``zone`` as a partition filter over the whole zone.

        Spark prunes the scan to the day's folder (``PartitionFilters`` in the
        plan); prefer :meth:`read_day` when the zone has many days, as it
        skips listing the other folders.
        """
        return self.read(zone, ddl).where(F.col(schemas.DAY) == F.lit(as_date(day)))

    def commit(self, *days) -> None:
        """Record that ``days`` are finished (their hold snapshots are complete), all at once."""
        self._note(COMMITS, days)

    def reopen(self, day) -> None:
        """Withdraw the commits of ``day`` and every later day, in one write.

        Must come before any of these days is replaced: if the redo stops half
        way, the next run then starts from the snapshot before ``day``.
        """
        self._note(REOPENED, [day])

    def _note(self, log: str, days) -> None:
        rows = self.spark.createDataFrame([(as_date(d), time.time_ns()) for d in days], LOG_DDL)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{log}")

    def committed_days(self) -> list[date]:
        """Finished days in ascending order; a commit counts if its day wasn't reopened after it."""
        latest = dict(sorted(self._log(COMMITS, LOG_DDL) or [], key=lambda r: r[1]))
        reopened = self._log(REOPENED, LOG_DDL) or []
        return sorted(d for d, at in latest.items() if not any(start <= d and at <= when for start, when in reopened))

    def days(self, zone: str, ddl: str) -> list[date]:
        """Days of a zone that hold data, ascending (bounded by the calendar).

        Days written as spans all count, even if no row is held on them.
        """
        current = self.versions(zone)
        if current is not None:
            return sorted(d for d, version in current.items() if version)
        return sorted(r[0] for r in self.read(zone, ddl).select(schemas.DAY).distinct().collect())
