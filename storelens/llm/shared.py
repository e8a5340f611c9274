"""Small helpers of the training-data jobs: stored intermediate tables and Arrow batches as plain columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import work_dir

#: Rows of a few numbers that may be sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    This cuts the lineage, so a lost executor repeats one step and not the whole job.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def columns_of(batch: pa.RecordBatch) -> Iterator[list]:
    """The columns of a batch as Python lists, in order."""
    return (column.to_pylist() for column in batch.columns)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` (one row at least): texts differ in length by orders of magnitude."""
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def fresh(name: str, columns: list[str]) -> str:
    """The name, with underscores added until none of the columns has it (Spark ignores case)."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
