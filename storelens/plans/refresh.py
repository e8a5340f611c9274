"""The nightly run: from landed responses to a current catalog and star schema, published as one version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import audit, ingest, star
from storelens.plans import collection
from storelens.plans.normalization import long_form, migrate_star_schema, migrated, read_star, star_tables
from storelens.session import work_dir
from storelens.sources import landed, tables
from storelens.sources.catalog import read_table

c = F.col

#: The group of all tables that a run publishes.
NIGHTLY = "nightly"
FATES = ["screened", "known", "awaiting", "failed", "rejected", "collected"]


def refresh_catalog(start: dict[str, DataFrame], app_pages: DataFrame, detail_raw: DataFrame, review_raw: DataFrame,
                    prior: DataFrame | None, now: datetime, out_root: str) -> DataFrame:
    """One run on top of all earlier ones; returns a row count per stage and table.

    Listed apps that pass the screening, and are neither stored nor tried, are collected once their details have
    landed.  The others wait.  The catalog, the rows added to the review history and the tried ids,
    and the star schema appear together, so a run that stops leaves nothing, and one that is
    overtaken by another starts again.  ``start`` has ``store_games``, ``tried_ids`` and ``review_history``
    from before the first run, and ``prior`` has dimension rows whose ids stay.
    """
    spark = detail_raw.sparkSession
    screened = ingest.screen_candidates(landed.parse_app_list(app_pages)).select(c("appid").alias("app_id")).distinct()
    while True:
        after = tables.last_published(spark, out_root, NIGHTLY)
        state = collection.collected_so_far(spark, out_root, NIGHTLY, start)
        known = state["store_games"].select("app_id").unionByName(state["tried_ids"].select("app_id")).distinct()
        pending = screened.join(known, "app_id", "left_anti")

        version = tables.new_version_id()
        written = tables.write_unpublished(out_root, NIGHTLY, version, collection.collection_pass(
            state["store_games"], detail_raw.join(pending, "app_id", "left_semi"), review_raw, state["tried_ids"], state["review_history"], now))
        earlier = read_star(spark, out_root, NIGHTLY) if after[1] else None
        schema = long_form(tables.write_unpublished(out_root, NIGHTLY, version, star_tables(
            migrated(written["store_games"], prior, earlier))))
        counts = star.table_counts(written["store_games"], schema["facts"], schema["dims"], schema["bridges"])

        fates = (screened.join(known.withColumn("is_known", F.lit(True)), "app_id", "left")
                 .join(written["tried_ids"].select("app_id", "outcome"), "app_id", "left")
                 .select(F.when(c("is_known"), "known").otherwise(F.coalesce("outcome", F.lit("awaiting"))).alias("fate")))
        stages = spark.createDataFrame([(fate,) for fate in FATES], "stage string")
        fates = fates.select(F.explode(F.array(F.lit("screened"), "fate")).alias("stage")).groupBy("stage").agg(F.count(F.lit(1)).alias("n"))
        report = stages.join(fates, "stage", "left").select("stage", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
        # The report describes this version, so it is made before anyone can build on it.
        report = tables.write_unpublished(out_root, NIGHTLY, version, {"report": report.unionByName(
            counts.withColumnRenamed("table_name", "stage"))})["report"]
        verify({row.stage: row.row_count for row in report.collect()})
        try:
            tables.write_tables(spark, out_root, {}, NIGHTLY, version, after)
        except tables.Overtaken:
            continue
        return report


def verify(counts: dict[str, int]) -> None:
    """Raise if titles were lost between the stages or in the migration."""
    if counts["screened"] != sum(counts[fate] for fate in FATES[1:]) or counts["games"] != counts["games_normalized"]:
        raise ValueError(f"row counts disagree: {counts}")


def nightly_catalog_refresh_job(spark: SparkSession, root: str, now: datetime = collection.DEFAULT_NOW) -> DataFrame:
    start = {name: read_table(spark, root, name) for name in ("store_games", "tried_ids", "review_history")}
    rest = (read_table(spark, root, name) for name in ("app_list_pages", "detail_responses", "review_responses", "prior_dimensions"))
    return refresh_catalog(start, *rest, now, work_dir(spark, "nightly"))


def audit_star_schema_job(spark: SparkSession, root: str, now: datetime = collection.DEFAULT_NOW) -> DataFrame:
    """What a star schema of the stored catalog lacks once the landed records are merged into the catalog."""
    stored = read_table(spark, root, "store_games")
    out = work_dir(spark, "audit")
    migrate_star_schema(stored, read_table(spark, root, "prior_dimensions"), out)
    batch = ingest.flatten_records(landed.parse_app_details(read_table(spark, root, "detail_responses"), dedupe=False),
                                   landed.parse_reviews(read_table(spark, root, "review_responses"), dedupe=False))
    parts = read_star(spark, out)
    return audit.differing_titles(ingest.upsert_games(stored, batch, now), parts["facts"], parts["bridges"], parts["dims"])


NIGHTLY_CATALOG_REFRESH_SQL = f"""WITH screened AS (SELECT DISTINCT appid AS app_id FROM ({collection.SCREEN_CANDIDATES_SQL})),
pending AS (SELECT app_id FROM screened WHERE app_id NOT IN (SELECT app_id FROM store_games) AND app_id NOT IN (SELECT app_id FROM tried_ids)),
landed AS (SELECT DISTINCT app_id FROM detail_responses WHERE app_id IN (SELECT app_id FROM pending)),
parsed AS (SELECT DISTINCT app_id FROM ({landed.PARSE_APP_DETAILS_SQL}) WHERE app_id IN (SELECT app_id FROM landed)),
catalog AS ({collection.collect_sql("landed")}),
counts AS (WITH {star.counts_sql("catalog", True, False)[len("WITH "):]}
UNION ALL SELECT 'games', count(*) FROM catalog
UNION ALL SELECT 'screened', count(*) FROM screened
UNION ALL SELECT 'known', (SELECT count(*) FROM screened) - (SELECT count(*) FROM pending)
UNION ALL SELECT 'awaiting', (SELECT count(*) FROM pending) - (SELECT count(*) FROM landed)
UNION ALL SELECT 'failed', (SELECT count(*) FROM landed) - (SELECT count(*) FROM parsed)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM parsed) - (SELECT count(*) FROM catalog) + (SELECT count(*) FROM store_games)
UNION ALL SELECT 'collected', (SELECT count(*) FROM catalog) - (SELECT count(*) FROM store_games))
SELECT table_name AS stage, row_count FROM counts"""


def _differs(column: str) -> str:
    if column not in star.DIMENSIONS:
        return f"o.{column} IS DISTINCT FROM n.{column}"
    names = "list_sort(list_distinct(list_filter(coalesce({0}, []), lambda x: x <> '')))"
    first = "" if column == "categories" else f" OR nullif(o.{column}[1], '') IS DISTINCT FROM nullif(n.{column}[1], '')"
    return f"{names.format('o.' + column)} <> {names.format('n.' + column)}{first}"


#: A schema migrated from the stored catalog, against the catalog after the landed records were merged.
AUDIT_STAR_SCHEMA_SQL = f"""WITH n AS ({collection.UPSERT_GAMES_SQL}),
d AS (SELECT coalesce(o.app_id, n.app_id) AS app_id,
  CASE WHEN o.app_id IS NULL THEN 'missing' WHEN n.app_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
  CASE WHEN o.app_id IS NULL OR n.app_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
    {", ".join(f"CASE WHEN {_differs(column)} THEN '{column}' END" for column in audit.COMPARED)}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM store_games o FULL JOIN n ON o.app_id = n.app_id)
SELECT * FROM d WHERE difference <> 'changed' OR len(changed_columns) > 0"""
