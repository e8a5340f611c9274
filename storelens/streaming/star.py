"""Keeping the star schema current while titles are collected.

The schema starts as the migration of the stored catalog.  Each micro-batch of the
collection stream then appends to it, under its own number: names not seen before, with the
ids that follow those given out so far, and the links and facts of its titles.

A micro-batch only builds on what earlier ones appended.  So one that is repeated after a
stop gives the same ids to the same names, and its new attempt takes the place of the old one.
Nothing that is already there is rewritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import star
from storelens.plans.normalization import STAR_GROUP, migrate_star_schema, read_star
from storelens.sources import tables
from storelens.streaming.collection import collect_catalog_stream

c = F.col

#: The appended part of each table of the schema.
APPENDED = {"dims": "stream_dimensions", "bridges": "stream_bridges", "facts": "stream_facts"}


def current_star(spark: SparkSession, out_root: str, before_batch: int | None = None) -> dict[str, DataFrame]:
    """The migrated schema with all that was appended, or only what came before a micro-batch."""
    out = {}
    for part, first in read_star(spark, out_root).items():
        added = tables.read_appended(spark, out_root, APPENDED[part], first.withColumn("added_in", F.lit(0).cast("long")).schema)
        if before_batch is not None:
            added = added.where(c("added_in") < before_batch)
        out[part] = first.unionByName(added.drop("added_in"))
    return out


def link_titles(titles: DataFrame, out_root: str, batch_id: int) -> None:
    """Append the names, links and facts of newly collected titles."""
    known = current_star(titles.sparkSession, out_root, before_batch=batch_id)["dims"]
    added_in = F.lit(batch_id).cast("long").alias("added_in")
    names = star.new_dimension_rows(star.dimension_names(titles), known)
    written = titles.sparkSession.read.schema(known.schema).parquet(
        tables.append_batch(out_root, APPENDED["dims"], names.select(*known.columns, added_in), batch_id))
    bridges = star.build_bridge(titles, known.unionByName(written))
    tables.append_batch(out_root, APPENDED["bridges"], bridges.select("*", added_in), batch_id)
    tables.append_batch(out_root, APPENDED["facts"], star.normalize_facts(titles).select("*", added_in), batch_id)


def named_links(parts: dict[str, DataFrame]) -> DataFrame:
    """Every link of a game with the name it leads to."""
    bridge_of = F.concat(F.lit("game_"), c("dimension"))
    names = parts["dims"].select(bridge_of.alias("bridge"), c("id").alias("dim_id"), "name")
    return parts["bridges"].join(names, ["bridge", "dim_id"]).select("bridge", "game_id", "name", "dim_id", "is_primary")


def verify(parts: dict[str, DataFrame], n_titles: int) -> None:
    """Raise if the facts aren't one per title, or if ids aren't unique and without gaps."""
    n_facts, n_ids = parts["facts"].agg(F.count(F.lit(1)), F.count_distinct("app_id")).first()
    broken = parts["dims"].groupBy("dimension").agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).where(
        "ids != n or last != n")
    if not n_facts == n_ids == n_titles or not broken.isEmpty():
        raise ValueError(f"the star schema has {n_facts} facts for {n_titles} titles; dimensions with faulty ids: "
                         f"{[row.dimension for row in broken.collect()]}")


def sync_star_schema(spark: SparkSession, details_path: str, catalog: DataFrame, prior: DataFrame | None, tried: DataFrame,
                     reviews: DataFrame, history: DataFrame, now: datetime, out_root: str, checkpoint: str,
                     files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the collection stream and link its titles; returns all links with their names.

    The arguments are those of ``collect_catalog_stream``, and ``prior`` has dimension rows whose ids stay.
    """
    if tables.last_published(spark, out_root, STAR_GROUP)[1] is None:
        migrate_star_schema(catalog, prior, out_root)
    tried_now = collect_catalog_stream(
        spark, details_path, catalog, tried, reviews, history, now, out_root, checkpoint, files_per_batch, max_batches,
        with_collected=lambda titles, batch_id: link_titles(titles, out_root, batch_id))
    parts = current_star(spark, out_root)
    verify(parts, catalog.count() + tried_now.where("outcome = 'collected'").count())
    return named_links(parts)
