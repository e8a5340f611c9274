"""Small DataFrame patterns shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_dir


def top_ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in order, with a 1-based ``rank``.

    The limit runs first (TakeOrderedAndProject keeps at most k rows per task),
    so the ranking window only ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row results side by side in one row.

    The rows are unioned and folded with ``first(ignorenulls)``: no join, and
    the input is a handful of rows whatever the size of the data behind them.
    """
    columns: list[str] = []
    for f in frames:
        columns += [c for c in f.columns if c not in columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def long_metrics(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot chosen numeric columns into (metric, value double) rows."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(ids, metrics, "metric", "value")


def computed_once(df: DataFrame) -> DataFrame:
    """A small result that several others are built from, computed now and kept."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """Quantiles of ``value`` per ``group``, linear between neighbours, as the array ``quantiles``.

    Equal values are counted first, and the values are then dealt out by ranges.  Running
    counts tell which values hold the wanted positions, so no task sees all values of a
    group.  Null values don't count, and a group without others has no row.
    """
    checkpoint_dir(rows.sparkSession)
    counted = rows.select(F.col(group).alias("of"), F.col(value).cast("double").alias("value")).where("value is not null").groupBy(
        "of", "value").agg(F.count(F.lit(1)).alias("n"))
    # Ranges depend on a sample, so they are fixed before they are read twice.
    placed = counted.repartitionByRange("of", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    of_group = Window.partitionBy("of")
    parts = placed.groupBy("of", "part").agg(F.sum("n").alias("size")).select(
        F.col("of").alias("part_of"), F.col("part").alias("part_id"), F.sum("size").over(of_group).alias("total"),
        (F.sum("size").over(of_group.orderBy("part")) - F.col("size")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("of", "part").orderBy("value"))
    ranked = placed.join(parts, F.col("of").eqNullSafe(F.col("part_of")) & (F.col("part") == F.col("part_id"))).withColumn("upto", upto)

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("upto")) & (position >= F.col("upto") - F.col("n")), F.col("value")))

    def quantile(share: float) -> Column:
        position = F.lit(float(share)) * (F.col("total") - 1)
        beyond = F.max(position - F.floor(position))
        return value_at(F.floor(position)) * (1 - beyond) + value_at(F.ceil(position)) * beyond

    return ranked.groupBy("of").agg(F.array(*map(quantile, shares)).alias("quantiles")).withColumnRenamed("of", group)
