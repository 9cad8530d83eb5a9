"""Profiling a large table: the parking-ticket dataset.

Counts overall and per value, missing and distinct values per column, a
month histogram of a text date, previews, and sketches (distinct counts,
frequent values, a seeded sample) that answer in one pass. Per-column
profiles use one scan: the columns are unpivoted with ``stack`` into
(position, value) pairs, never one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.plans.audits import heavy_hitters
from tillroll.plans.tables import inputs
from tillroll.session import new_workspace
from tillroll.sources import delimited


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs(spark, data_dir).tickets


def count_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows of the ticket dataset."""
    return profiling.count_rows(_tickets(spark, data_dir), "Rows")


def count_tickets_by_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per exact ``Issue_Date`` text; NULL is its own group."""
    return profiling.count_by(_tickets(spark, data_dir), "Issue_Date", "Tickets")


def ticket_counts_by_column(spark: SparkSession, data_dir: str,
                            column: str = "Registration_State") -> DataFrame:
    """Tickets per value of any column, the value shown as text."""
    df = _tickets(spark, data_dir)
    return profiling.count_by(df.select(F.col(column).cast("string").alias("Value")),
                              "Value", "Tickets")


def ticket_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, in file order: missing values and all rows."""
    return profiling.null_counts(_tickets(spark, data_dir))


def ticket_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, in file order: exact number of distinct non-NULL values."""
    return profiling.distinct_counts(_tickets(spark, data_dir))


def tickets_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per calendar month of issue; unparsable or missing dates as one NULL month."""
    issued = profiling.parse_us_date(F.col("Issue_Date"))
    return profiling.count_by(
        _tickets(spark, data_dir).select(F.trunc(issued, "month").alias("Month")),
        "Month", "Tickets")


def preview_tickets(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` tickets by number, then every other column, NULLs last."""
    return profiling.preview(_tickets(spark, data_dir), n)


def coalesce_partitions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ticket rows in at most ``n`` partitions, merged without a shuffle."""
    return profiling.coalesce_partitions(_tickets(spark, data_dir), n)


def _tickets_as_csv(spark: SparkSession, data_dir: str) -> str:
    folder = f"{new_workspace(spark, 'tickets-csv')}/parking_tickets"
    delimited.write_delimited(_tickets(spark, data_dir), folder, header=True, sep=",")
    return folder


def profile_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tickets stored as headered CSV with an inferred schema.

    Rows per ``Issue_Date`` value and the total on every row. The schema
    inferred on the way is reported by :func:`infer_ticket_schema`.
    """
    df = delimited.scan_inferred(spark, _tickets_as_csv(spark, data_dir))
    return profiling.profile_table(df, "Issue_Date", "Tickets")


def infer_ticket_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column types Spark infers for the tickets stored as headered CSV."""
    df = delimited.scan_inferred(spark, _tickets_as_csv(spark, data_dir))
    return profiling.schema_rows(spark, df)


def approx_distinct_plates_by_state(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per registration state (HyperLogLog++) and exact tickets."""
    return _tickets(spark, data_dir).groupBy("Registration_State").agg(
        F.approx_count_distinct("Plate_ID", rsd).cast("long").alias("Plates"),
        F.count(F.lit(1)).alias("Tickets"))


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates on more than 0.1% of tickets, found in one pass with a frequent-items sketch."""
    df = _tickets(spark, data_dir)
    # Counted against all tickets: NULL plates count in the total, never as a plate.
    return heavy_hitters(df, "Plate_ID", 0.001, "Tickets").where(F.col("Plate_ID").isNotNull())


def sampled_issue_date_counts(spark: SparkSession, data_dir: str,
                              fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Tickets per ``Issue_Date`` estimated from a seeded Bernoulli sample."""
    sample = _tickets(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = round(1 / fraction)
    return profiling.count_by(sample, "Issue_Date", "Sampled").select(
        "Issue_Date", "Sampled", (F.col("Sampled") * scale).cast("long").alias("Estimate"))


def typed_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with ``Issue_Date`` as a date and ``Violation_Time`` as ``Violation_Minute``, NULL if unreadable.

    Times look like ``0915A`` or ``0230P``; minutes count from midnight.
    """
    time = F.when(F.col("Violation_Time").rlike(r"\A(0[1-9]|1[0-2])[0-5][0-9][AP]\z"), F.col("Violation_Time"))
    hour = F.substring(time, 1, 2).cast("int") % 12 + F.when(F.substring(time, 5, 1) == "P", 12).otherwise(0)
    minute = hour * 60 + F.substring(time, 3, 2).cast("int")
    return tickets.withColumn("Issue_Date", profiling.parse_us_date(F.col("Issue_Date"))).withColumn(
        "Violation_Time", minute).withColumnRenamed("Violation_Time", "Violation_Minute")


def one_row_per_ticket(typed: DataFrame) -> DataFrame:
    """One row per ``Summons_Number`` with the values that its rows agree on.

    NULLs don't disagree. A column whose values differ is NULL and counts in
    ``Conflicts``; ``Copies`` is the number of rows. All values are equal if the
    smallest is the largest, so each task combines its rows before the shuffle.
    """
    details = [c for c in typed.columns if c != "Summons_Number"]
    ends = typed.groupBy("Summons_Number").agg(
        *[f(c).alias(f"{c}_{f.__name__}") for c in details for f in (F.min, F.max)], F.count(F.lit(1)).alias("Copies"))
    agreed = {c: F.col(f"{c}_min") == F.col(f"{c}_max") for c in details}
    conflicts = sum((F.when(~same, 1).otherwise(0) for same in agreed.values()), F.lit(0))
    return ends.select("Summons_Number", *[F.when(same, F.col(f"{c}_min")).alias(c) for c, same in agreed.items()],
                       "Copies", conflicts.alias("Conflicts"))


def write_ticket_table(tickets: DataFrame, folder: str) -> None:
    """Write the ticket table to ``folder``/table, and beside it the rows that need a look.

    ``conflicting`` holds the rows of tickets with differing values, ``unreadable``
    those whose date or time can't be read.
    """
    typed = typed_tickets(tickets)
    one_row_per_ticket(typed).write.parquet(f"{folder}/table")
    disputed = tickets.sparkSession.read.parquet(f"{folder}/table").where("Conflicts > 0").select("Summons_Number")
    tickets.join(disputed, "Summons_Number", "left_semi").write.parquet(f"{folder}/conflicting")
    read = typed_tickets(tickets.select(F.struct("*").alias("Row"), "Issue_Date", "Violation_Time"))
    lost = (F.col("Issue_Date").isNull() & F.col("Row.Issue_Date").isNotNull()) | (
        F.col("Violation_Minute").isNull() & F.col("Row.Violation_Time").isNotNull())
    read.where(lost).select("Row.*").write.parquet(f"{folder}/unreadable")


def build_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickets as a typed table with one row each, although their rows repeat with differing details."""
    folder = new_workspace(spark, "ticket-table")
    write_ticket_table(_tickets(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/table")
