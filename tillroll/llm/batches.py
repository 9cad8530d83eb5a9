"""Row-wise Python work over DataFrames in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows per Arrow batch. Texts can be long, so a batch holds few of them.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Keep the rows that a Python worker holds at a time few."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The batch's rows as tuples, made one at a time."""
    columns = batch.columns
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in columns)


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``work`` over all rows of each partition and return the tuples it yields.

    ``work`` gets an iterator over the partition's rows, so it can keep state
    from row to row and never sees the partition as a whole.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(schema))
    small_batches(df.sparkSession)

    def run(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*pending, strict=True) if pending else [[] for _ in fields]
            arrays = [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)]
            pending.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=fields)

        for row in work(row for b in incoming for row in rows_of(b)):
            pending.append(row)
            if len(pending) >= BATCH_ROWS:
                yield batch()
        yield batch()

    return df.mapInArrow(run, schema)
