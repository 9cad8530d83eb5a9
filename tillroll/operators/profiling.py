"""Table profiling operators: counts, per-column profiles, previews, partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inferred Spark types as they are reported.


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows (partial counts per partition, then a sum)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per value of ``key``; NULL forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by every column in turn, NULLs last (a top-k, not a sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


def coalesce_partitions(df: DataFrame, n: int = 4) -> DataFrame:
    """At most ``n`` partitions by merging neighbours; no shuffle, rows unchanged."""
    return df.coalesce(n)


def _unpivot(df: DataFrame) -> DataFrame:
    """(Position, value as text) for every column of every row, in one projection."""
    cols = df.columns
    args = ", ".join(f"{i + 1}, CAST(`{c}` AS STRING)" for i, c in enumerate(cols))
    return df.select(F.expr(f"stack({len(cols)}, {args}) AS (Position, Value)"))


def _names(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(df.columns)], "Position int, Column_Name string")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column in file order: Position, Column_Name, Nulls, Rows (one scan)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    args = ", ".join(f"{i + 1}, '{c}', _n{i}" for i, c in enumerate(df.columns))
    return wide.select(
        F.expr(f"stack({len(df.columns)}, {args}) AS (Position, Column_Name, Nulls)"),
        F.col("_rows").alias("Rows"),
    ).select(F.col("Position").cast("int"), "Column_Name", "Nulls", "Rows")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column in file order: exact distinct non-NULL values.

    Values are unpivoted, de-duplicated per column (map-side first), then
    counted; a column with no values reports 0.
    """
    spark = df.sparkSession
    pairs = _unpivot(df).where(F.col("Value").isNotNull()).distinct()
    counts = pairs.groupBy("Position").agg(F.count(F.lit(1)).alias("Distinct_Values"))
    return (_names(spark, df).join(counts, "Position", "left")
            .select(F.col("Position").cast("int"), "Column_Name",
                    F.coalesce("Distinct_Values", F.lit(0)).cast("long").alias("Distinct_Values")))


def parse_us_date(text: Column) -> Column:
    """``MM/dd/yyyy`` text (two-digit month and day, four-digit year) to a date.

    Impossible dates and any other shape give NULL.
    """
    shaped = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return F.when(shaped, F.to_date(F.try_to_timestamp(text, F.lit("MM/dd/yyyy"))))


def profile_table(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per ``key`` value with the table's total on every row.

    The total is a scalar subquery that adds up the counts, so the table is read
    once and no task has to hold all values.
    """
    counts = count_by(df, key, name)
    total = counts.agg(F.coalesce(F.sum(name), F.lit(0).cast("long"))).scalar()
    return counts.select(key, name, total.alias("Total_Rows"))


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: Position, Column_Name, Inferred_Type (Spark's simple type name)."""
    rows = [(i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "Position int, Column_Name string, Inferred_Type string")
