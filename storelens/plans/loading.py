"""Loading landed records through validation: faulty ones are kept aside and never reach the catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import ingest, validation
from storelens.plans import collection
from storelens.session import work_dir
from storelens.sources import landed, tables
from storelens.sources.catalog import read_table

c = F.col

#: The group of all tables that a load publishes.
LOAD = "validated_load"
#: Findings that keep a record out of the catalog.
BLOCKING = ["ERROR", "CRITICAL"]


def load_validated_records(start: DataFrame, detail_raw: DataFrame, review_raw: DataFrame, now: datetime, out_root: str) -> DataFrame:
    """Merge each title's latest valid record into the catalog; returns one row per title with a record.

    ``start`` is the catalog from before the first load; later loads go on from the last published one.  A load publishes a new
    version of these tables together, and earlier versions stay readable:

    - ``store_games``: the catalog.  A title without a valid record stays as it was.
    - ``quarantine``: the faulty records with all their findings.
    - ``parse_outcomes``: how many responses could be parsed, and how many not.
    - ``outcomes``: the result.

    A load that is overtaken by another starts again from the catalog of that one.
    """
    spark = detail_raw.sparkSession
    summaries = ingest.latest_reviews(landed.parse_reviews(review_raw, dedupe=False))
    version = tables.new_version_id()
    # Each record is parsed and checked once.
    checked = tables.write_unpublished(out_root, LOAD, version, {"checked_records": collection.records_to_validate(
        landed.parse_app_details(detail_raw), summaries).withColumn("findings", validation.all_findings(now))})["checked_records"]
    is_faulty = F.exists("findings", lambda found: found["severity"].isin(BLOCKING))
    per_title = checked.groupBy("app_id").agg(F.count_if(~is_faulty).alias("valid"), F.count_if(is_faulty).alias("quarantined"))
    latest = landed.latest_per_app(checked.where(~is_faulty).select(*landed.DETAIL_COLUMNS), ["fetched_at", "response_id"])
    written = tables.write_unpublished(out_root, LOAD, version, {
        "quarantine": checked.where(is_faulty), "parse_outcomes": landed.detail_parse_counts(detail_raw), "latest_valid": latest})
    latest = written["latest_valid"]

    while True:
        after = tables.last_published(spark, out_root, LOAD)
        catalog = tables.read_current(spark, out_root, "store_games", LOAD) if after[1] else start
        stored = catalog.select("app_id", F.lit(True).alias("stored"))
        outcome = F.when(c("response_id").isNull(), "quarantined").when(c("stored"), "refreshed").otherwise("added")
        outcomes = (per_title.join(latest.select("app_id", "response_id"), "app_id", "left").join(stored, "app_id", "left")
                    .select("app_id", outcome.alias("outcome"), "response_id", "valid", "quarantined"))
        merged = ingest.upsert_games(catalog, ingest.shape_records(latest, summaries), now)
        try:
            version = tables.write_tables(spark, out_root, {"store_games": merged, "outcomes": outcomes}, LOAD, version, after)
        except tables.Overtaken:
            # What was written for the older catalog stays unpublished.
            version = tables.new_version_id()
            tables.write_unpublished(out_root, LOAD, version, {name: written[name] for name in ("quarantine", "parse_outcomes")})
            continue
        return tables.read_version(spark, out_root, "outcomes", LOAD, version)


def load_validated_records_job(spark: SparkSession, root: str, now: datetime = collection.DEFAULT_NOW) -> DataFrame:
    return load_validated_records(*(read_table(spark, root, name) for name in ("store_games", "detail_responses", "review_responses")),
                                  now, work_dir(spark, "load"))


LOAD_VALIDATED_RECORDS_SQL = f"""WITH {landed.DETAILS_CTE}, s AS ({collection.validate_raw_records_sql()}),
v AS (SELECT d.app_id, d.response_id, d.fetched_at, coalesce(n_error + n_critical, 0) > 0 AS faulty FROM details d LEFT JOIN s USING (response_id))
SELECT app_id, CASE WHEN bool_and(faulty) THEN 'quarantined' WHEN app_id IN (SELECT app_id FROM store_games) THEN 'refreshed' ELSE 'added' END AS outcome,
  arg_max(response_id, (fetched_at, response_id)) FILTER (WHERE NOT faulty) AS response_id,
  count(*) FILTER (WHERE NOT faulty)::BIGINT AS valid, count(*) FILTER (WHERE faulty)::BIGINT AS quarantined FROM v GROUP BY app_id"""
