"""Versioned Parquet tables on a shared file system.

Plain Parquet has no MERGE or atomic overwrite, so a table here is a folder of
immutable versions plus a small marker file for each published one:

    <root>/<table>/_versions/<version>/part-*.parquet
    <root>/<table>/_published/<number>            (holds the version)

A writer fills a new version folder completely, then creates its marker with the next
number.  Only one writer can create a number, and markers are never replaced or removed.
Readers take the highest one, so they see the old or the new version at any moment, and
never a mix.  A writer that builds on the published version says which one it read; if
another was published since, it gets ``Overtaken`` and must start again from the new one.  A group of tables can
share its markers, so several tables switch together.  A table of a group can also be a
log: each version then holds the rows it adds, and readers take all published ones.

Append-only tables write each attempt of a batch to its own folder and then
record a commit for it; readers take, per batch, the latest committed attempt.
A retried batch (for example a micro-batch replayed after a restart) thus
replaces its earlier attempt for readers, and nothing is ever deleted:

    <root>/<table>/batch=<id>/attempt=<uuid>/part-*.parquet
    <root>/<table>/_commits/commit=<id>-<uuid>/part-*.parquet   (batch, attempt, committed_at)
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKERS = "_published"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, found = _jvm_fs(spark, path)
    return fs.exists(found)


class Overtaken(RuntimeError):
    """Another writer has published since this one read the tables."""


def _markers(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """Number and version of every marker, in order.  A marker whose writer gave up has no version."""
    jvm, fs, folder = _jvm_fs(spark, f"{base}/{_MARKERS}")
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.isdigit():
            with_text = fs.open(status.getPath())
            found.append((int(name), jvm.org.apache.commons.io.IOUtils.toString(with_text, "UTF-8")))
            with_text.close()
    return sorted(found)


def _published(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    return [(number, version) for number, version in _markers(spark, base) if version]


def last_published(spark: SparkSession, root: str, group: str) -> tuple[int, str | None]:
    """What a writer builds on: the number of the last marker, and the version that readers see (None before the first)."""
    markers = _markers(spark, f"{root}/{group}")
    return (markers[-1][0] if markers else 0), next((version for _, version in reversed(markers) if version), None)


def _publish(spark: SparkSession, base: str, version: str, after: tuple[int, str | None] | None = None) -> None:
    """Create the marker of a complete version: one step, after which readers see it.

    With ``after``, only if nothing was published since ``last_published`` gave this.
    """
    while True:
        markers = _markers(spark, base)
        number = after[0] + 1 if after else (markers[-1][0] + 1 if markers else 1)
        _, fs, marker = _jvm_fs(spark, f"{base}/{_MARKERS}/{number:012d}")
        try:
            out = fs.create(marker, False)
        except Py4JJavaError as error:
            if not fs.exists(marker):
                raise
            if after:
                raise Overtaken(base) from error
            continue
        # The version that was read may have been overtaken by a marker that was still empty then.
        seen = [v for n, v in _published(spark, base) if n < number]
        if after and (seen[-1] if seen else None) != after[1]:
            out.close()
            raise Overtaken(base)
        out.write(bytearray(version.encode()))
        out.close()
        return


def new_version_id() -> str:
    return uuid.uuid4().hex


def write_unpublished(root: str, group: str, version: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables of a version that isn't published yet; return them as written."""
    out = {}
    for name, df in tables.items():
        path = f"{root}/{group}/_versions/{version}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = df.sparkSession.read.parquet(path)
    return out


def write_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], group: str,
                 version: str | None = None, after: tuple[int, str | None] | None = None) -> str:
    """Write several tables as one new version and publish them together.

    Every table is written in full before the shared marker appears.  ``version`` may have
    other tables already.  ``after`` is what ``last_published`` gave before the tables
    were read that these build on.  Returns the version id.
    """
    version = version or new_version_id()
    write_unpublished(root, group, version, tables)
    _publish(spark, f"{root}/{group}", version, after)
    return version


def write_table(spark: SparkSession, root: str, name: str, df: DataFrame,
                version: str | None = None) -> str:
    """Write one table as a new version and publish it."""
    return write_tables(spark, root, {name: df}, group=name, version=version)


def read_current(spark: SparkSession, root: str, name: str, group: str | None = None) -> DataFrame:
    """Read the published version of a table (of a group, when given)."""
    base = f"{root}/{group or name}"
    markers = _published(spark, base)
    if not markers:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return read_version(spark, root, name, group or name, markers[-1][1])


def read_version(spark: SparkSession, root: str, name: str, group: str, version: str) -> DataFrame:
    """Read a certain version of a table, such as one that a newer has replaced."""
    return spark.read.parquet(f"{root}/{group}/_versions/{version}/{name}")


def read_log(spark: SparkSession, root: str, name: str, group: str) -> DataFrame:
    """Read what all published versions of a group added to a log."""
    base = f"{root}/{group}"
    paths = [f"{base}/_versions/{version}/{name}" for _, version in _published(spark, base)]
    if not paths:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(*paths)


def append_batch(root: str, name: str, df: DataFrame, batch_id: str | int) -> str:
    """Append one attempt of a batch, then commit it; readers see the latest commit per batch."""
    spark = df.sparkSession
    attempt = "a" + uuid.uuid4().hex
    path = f"{root}/{name}/batch={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    commit = spark.createDataFrame([(str(batch_id), attempt)], "batch string, attempt string").select(
        "batch", "attempt", F.current_timestamp().alias("committed_at"))
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}/_commits/commit={batch_id}-{attempt}")
    return path


def read_appended(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read the latest committed attempt of every batch (empty when none was written)."""
    jvm, fs, jpath = _jvm_fs(spark, f"{root}/{name}/_commits")
    if not fs.exists(jpath):
        if schema is None:
            raise FileNotFoundError(f"{root}/{name}")
        return spark.createDataFrame([], schema)
    commits = (spark.read.parquet(f"{root}/{name}/_commits").withColumn("batch", F.col("batch").cast("string"))
               .groupBy("batch").agg(F.max_by("attempt", "committed_at").alias("attempt")))
    reader = spark.read.option("basePath", f"{root}/{name}")
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [
            T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]))
    data = reader.parquet(f"{root}/{name}/batch=*/attempt=*")
    data = data.withColumn("batch", F.col("batch").cast("string"))
    return data.join(commits, ["batch", "attempt"], "left_semi").drop("batch", "attempt")
