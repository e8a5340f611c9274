"""Continuous collection over detail responses as they land.

The landed detail table is read as a file stream.  Each micro-batch keeps, per
app id, its earliest-landed row (by landed_at, then response_id); ids already
stored, already tried before the run, or tried by an earlier micro-batch are
skipped, so an id is tried once even when its first response failed.  The
batch's decisions are appended under the micro-batch id to three tables: the
tried-id log, the collected catalog rows and their review snapshots.  A
micro-batch that is re-run after a failure overwrites its own folders, and
the stream checkpoint resumes after the last committed batch, so a stop and
restart ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import ingest
from storelens.operators.frames import computed_once
from storelens.sources import landed, tables
from storelens.sources.catalog import GAMES_COLUMNS, stream_reader

c = F.col

TRIED_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("tried_at", T.TimestampNTZType()), T.StructField("outcome", T.StringType()),
])


def _decide(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Decisive (earliest-landed) row per new app id of a micro-batch, with its outcome."""
    first = (batch.groupBy("app_id")
             .agg(F.min(F.struct("landed_at", "response_id", "fetched_at", "body")).alias("r"))
             .select("app_id", "r.response_id", "r.fetched_at", "r.body")
             .join(known, "app_id", "left_anti"))
    records = landed.parse_app_details(first, dedupe=False)
    judged = first.select("app_id").join(
        records.withColumn("_keep", ingest.collector_gate(records)), "app_id", "left")
    outcome = (F.when(c("_keep").isNull(), F.lit("failed"))
               .when(c("_keep"), F.lit("collected")).otherwise(F.lit("rejected")))
    return judged.withColumn("outcome", outcome)


def collect_catalog_stream(spark: SparkSession, details_path: str, catalog: DataFrame, tried: DataFrame,
                           reviews: DataFrame, history: DataFrame, now: datetime, out_root: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           max_batches: int | None = None,
                           with_collected: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run (or resume) the collection stream to the end of the landed input.

    Returns every app id tried by the run so far with its outcome.  ``with_collected`` gets the
    catalog rows that each micro-batch has added, with the batch's number.  A repeated
    micro-batch calls it again.
    """
    schema = spark.read.parquet(details_path).schema
    reader, folder = stream_reader(spark, details_path, schema, files_per_batch)
    stream = reader.parquet(folder).select("response_id", "app_id", "fetched_at", "landed_at", "body")
    # Reviews are parsed once a run; micro-batches look up their apps in this narrow table.
    summaries = computed_once(ingest.latest_reviews(landed.parse_reviews(reviews, dedupe=False)))
    # Ids stored or tried before the run: read once (one column) and kept for every micro-batch.
    initially_known = (catalog.select("app_id").unionByName(tried.select("app_id")).distinct()
                       .persist(StorageLevel.MEMORY_AND_DISK))
    t = ingest._ts(now)
    seen = {"n": 0}

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = tables.read_appended(spark, out_root, "stream_tried", TRIED_SCHEMA).where(
            c("batch_id") < batch_id).select("app_id")
        decided = _decide(batch, initially_known.unionByName(earlier)).checkpoint(eager=True)
        tables.append_batch(out_root, "stream_tried", decided.select(
            "app_id", F.lit(batch_id).cast("bigint").alias("batch_id"), t.alias("tried_at"), "outcome"), batch_id)
        kept = decided.where(c("outcome") == "collected").drop("_keep", "outcome")
        rows = ingest.shape_records(kept, summaries)
        titles = ingest.as_catalog_rows(rows, now)
        written = tables.append_batch(out_root, "stream_catalog", titles, batch_id)
        snaps = ingest.append_review_snapshots(
            history, summaries.join(kept.select("app_id"), "app_id", "left_semi"), now, id_origin=summaries)
        tables.append_batch(out_root, "stream_review_history", snaps, batch_id)
        if with_collected is not None:
            with_collected(spark.read.schema(titles.schema).parquet(written), batch_id)
        seen["n"] += 1

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        if max_batches is None:
            query.awaitTermination()
        else:
            while query.isActive and seen["n"] < max_batches:
                query.awaitTermination(0.2)
            query.stop()
    finally:
        initially_known.unpersist()
    return tables.read_appended(spark, out_root, "stream_tried", TRIED_SCHEMA).select("app_id", "outcome")


def with_streamed(spark: SparkSession, out_root: str, catalog: DataFrame, tried: DataFrame,
                  history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalog, tried ids and review history together with what a stream has added below ``out_root``.

    A batch pass that is given these goes on where the stream stopped and tries none of its ids again.
    """
    def both(table: DataFrame, name: str) -> DataFrame:
        return table.unionByName(tables.read_appended(spark, out_root, name, table.schema))

    return (both(catalog.select(*GAMES_COLUMNS), "stream_catalog"),
            both(tried.select(*TRIED_SCHEMA.names), "stream_tried"), both(history, "stream_review_history"))
