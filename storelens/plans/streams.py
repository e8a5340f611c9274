"""Streaming and request-log jobs over the landed tables.

Streams write below a fresh folder of the session's checkpoint location and
keep their stream checkpoints there, so a job can be stopped and resumed.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.sql_common import indie_collector_sql
from storelens.functions import rules as R
from storelens.session import work_dir
from storelens.sources import landed
from storelens.sources.catalog import read_table, table_path
from storelens.streaming import collection, requests, star

DEFAULT_NOW = datetime(2026, 7, 1)


def request_stats_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "request-stats")
    return requests.request_stats(spark, table_path(root, "api_requests"), out, os.path.join(out, "_checkpoint"))


def request_health_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "request-health")
    return requests.request_health(spark, table_path(root, "api_requests"), out, os.path.join(out, "_checkpoint"))


def latency_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return requests.latency_percentiles(read_table(spark, root, "api_requests"))


def quota_audit_job(spark: SparkSession, root: str, limit: int = 200, window_s: int = 300) -> DataFrame:
    return requests.quota_audit(read_table(spark, root, "api_requests"), limit, window_s)


def collect_catalog_stream_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    out = work_dir(spark, "collect-stream")
    return collection.collect_catalog_stream(
        spark, table_path(root, "detail_responses"), read_table(spark, root, "store_games"),
        read_table(spark, root, "tried_ids"), read_table(spark, root, "review_responses"),
        read_table(spark, root, "review_history"), now, out, os.path.join(out, "_checkpoint"))


def sync_star_schema_stream_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    out = work_dir(spark, "star-stream")
    return star.sync_star_schema(
        spark, table_path(root, "detail_responses"), *(read_table(spark, root, name) for name in (
            "store_games", "prior_dimensions", "tried_ids", "review_responses", "review_history")),
        now, out, os.path.join(out, "_checkpoint"))


COLLECT_CATALOG_STREAM_SQL = f"""WITH {landed.DETAILS_CTE},
dec AS (SELECT app_id, response_id FROM detail_responses
  WHERE app_id NOT IN (SELECT app_id FROM store_games) AND app_id NOT IN (SELECT app_id FROM tried_ids)
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY landed_at, response_id) = 1),
j AS (SELECT dec.app_id, d.* EXCLUDE (app_id, response_id), d.response_id AS rid FROM dec
  LEFT JOIN details d ON d.response_id = dec.response_id)
SELECT app_id, CASE WHEN rid IS NULL THEN 'failed'
  WHEN {indie_collector_sql(R.COLLECTOR_MAJOR_PUBLISHERS, R.COLLECTOR_EXCLUDED_NAME_WORDS)} THEN 'collected'
  ELSE 'rejected' END AS outcome FROM j"""
