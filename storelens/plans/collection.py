"""Collection jobs: parse landed responses, choose candidates, merge titles into the catalog.

Jobs that change tables write new versions or append batches below an output
folder (``storelens.sources.tables``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import batches, ingest, planning, validation
from storelens.operators.sql_common import indie_api_sql, indie_collector_sql
from storelens.functions import rules as R
from storelens.session import work_dir
from storelens.sources import landed, tables
from storelens.sources.catalog import GAMES_COLUMNS, read_table

c = F.col

DEFAULT_NOW = datetime(2026, 7, 1)
DEFAULT_SEEDS = [413150, 367520, 391540]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- parsing

def parse_app_list_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_app_list(_read(spark, root, "app_list_pages"))


def parse_app_details_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_app_details(_read(spark, root, "detail_responses"))


def parse_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.parse_reviews(_read(spark, root, "review_responses"))


def detail_parse_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.detail_parse_counts(_read(spark, root, "detail_responses"))


def _details(spark: SparkSession, root: str, dedupe: bool = False) -> DataFrame:
    return landed.parse_app_details(_read(spark, root, "detail_responses"), dedupe=dedupe)


def _reviews(spark: SparkSession, root: str, dedupe: bool = False) -> DataFrame:
    return landed.parse_reviews(_read(spark, root, "review_responses"), dedupe=dedupe)


def flatten_records_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_records(_details(spark, root), _reviews(spark, root))


def indie_collector_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.indie_collector_rule(_details(spark, root, dedupe=True))


def indie_api_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.indie_api_rule(_details(spark, root, dedupe=True))


# ---------------------------------------------------------------- candidates

def screen_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.screen_candidates(landed.parse_app_list(_read(spark, root, "app_list_pages")))


def sample_candidates_job(spark: SparkSession, root: str, seeds: list[int] = DEFAULT_SEEDS,
                          limit: int = 1000, seed: int = 42) -> DataFrame:
    screened = ingest.screen_candidates(landed.parse_app_list(_read(spark, root, "app_list_pages")))
    return ingest.sample_candidates(screened, seeds, limit, seed)


def pending_ids_job(spark: SparkSession, root: str) -> DataFrame:
    screened = ingest.screen_candidates(landed.parse_app_list(_read(spark, root, "app_list_pages")))
    return ingest.pending_ids(screened, _read(spark, root, "store_games"), _read(spark, root, "tried_ids"))


def plan_collection_job(spark: SparkSession, root: str, quota: int = 200) -> DataFrame:
    return planning.plan_collection(pending_ids_job(spark, root), *(
        _read(spark, root, name) for name in ("store_games", "tried_ids", "detail_responses")), quota)


def ingest_progress_job(spark: SparkSession, root: str, target: int = 1000) -> DataFrame:
    return ingest.ingest_progress(_read(spark, root, "tried_ids"), target)


# ---------------------------------------------------------------- merges

def upsert_games_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Merge the latest landed records and publish the catalog as a new table version."""
    batch = ingest.flatten_records(_details(spark, root), _reviews(spark, root))
    merged = ingest.upsert_games(_read(spark, root, "store_games"), batch, now)
    out = work_dir(spark, "catalog")
    tables.write_table(spark, out, "store_games", merged)
    return tables.read_current(spark, out, "store_games")


def insert_if_absent_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    batch = ingest.flatten_records(_details(spark, root), _reviews(spark, root), earliest=True)
    return ingest.insert_if_absent(_read(spark, root, "store_games"), batch, now)


def append_review_snapshots_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Append one history row per parsed summary as a new batch; return the whole history."""
    history = _read(spark, root, "review_history")
    new_rows = ingest.append_review_snapshots(history, _reviews(spark, root, dedupe=True), now)
    out = work_dir(spark, "history")
    tables.append_batch(out, "review_history", new_rows, batch_id=now.strftime("%Y%m%d%H%M%S"))
    appended = tables.read_appended(spark, out, "review_history")
    return history.unionByName(appended.select(*history.columns))


def batch_yield_job(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_yield(*(_read(spark, root, t) for t in ("detail_responses", "review_responses", "tried_ids")))


# ---------------------------------------------------------------- one collection pass

#: The group of tables that a pass publishes: the catalog, and the logs ``review_history`` and ``tried_ids``.
COLLECTION = "collection"


def collection_pass(catalog: DataFrame, detail_raw: DataFrame, review_raw: DataFrame, tried: DataFrame,
                    history: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """What a pass over landed details makes of the catalog, and what it adds to the review history and the tried ids.

    Candidates are landed app ids neither stored nor tried.  Each gets its
    latest parsed record (none: failed), the ingest gate (false: rejected) and
    otherwise joins the catalog with its latest review counts.
    """
    details = landed.parse_app_details(detail_raw, dedupe=False)
    reviews = landed.parse_reviews(review_raw, dedupe=False)
    candidates = (detail_raw.select("app_id").distinct()
                  .join(catalog.select("app_id"), "app_id", "left_anti")
                  .join(tried.select("app_id"), "app_id", "left_anti"))
    latest = landed.latest_per_app(details.join(candidates, "app_id", "left_semi"),
                                   ["fetched_at", "response_id"])
    judged = candidates.join(latest.withColumn("_keep", ingest.collector_gate(latest)), "app_id", "left")
    outcome = (F.when(c("_keep").isNull(), F.lit("failed"))
               .when(c("_keep"), F.lit("collected")).otherwise(F.lit("rejected")))
    judged = judged.withColumn("outcome", outcome).checkpoint(eager=True)

    kept = judged.where(c("outcome") == "collected").drop("_keep", "outcome")
    summaries = ingest.latest_reviews(reviews)
    added = ingest.insert_if_absent(catalog, ingest.shape_records(kept, summaries), now)
    batch_id = (tried.agg(F.coalesce(F.max("batch_id"), F.lit(0)).alias("b")).first()["b"] or 0) + 1

    snapshots = ingest.append_review_snapshots(
        history, summaries.join(kept.select("app_id"), "app_id", "left_semi"), now)
    tried_rows = judged.select("app_id", F.lit(batch_id).cast("bigint").alias("batch_id"),
                               ingest._ts(now).alias("tried_at"), "outcome")
    return {"store_games": added, "review_history": snapshots, "tried_ids": tried_rows}


def collect_indie_catalog(catalog: DataFrame, detail_raw: DataFrame, review_raw: DataFrame, tried: DataFrame,
                          history: DataFrame, now: datetime, out_root: str, after: tuple[int, str | None] | None = None) -> DataFrame:
    """One collection pass; returns the published catalog.

    Its three tables are published together.  A pass that stops before that leaves no trace for
    readers, and its retry finds the same candidates.  ``after`` is as in ``tables.write_tables``.
    """
    spark = catalog.sparkSession
    tables.write_tables(spark, out_root, collection_pass(catalog, detail_raw, review_raw, tried, history, now), group=COLLECTION, after=after)
    return tables.read_current(spark, out_root, "store_games", group=COLLECTION)


def collected_so_far(spark: SparkSession, out_root: str, group: str, start: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Catalog, tried ids and review history after the passes published below ``out_root``; ``start`` before the first."""
    if tables.last_published(spark, out_root, group)[1] is None:
        return start
    logs = {name: start[name].unionByName(tables.read_log(spark, out_root, name, group)) for name in ("tried_ids", "review_history")}
    return {"store_games": tables.read_current(spark, out_root, "store_games", group)} | logs


def continue_collection(start: dict[str, DataFrame], detail_raw: DataFrame, review_raw: DataFrame, now: datetime, out_root: str) -> DataFrame:
    """A pass on top of all published ones.  If another pass is published meanwhile, it starts again from there.

    ``start`` has the tables ``store_games``, ``tried_ids`` and ``review_history`` from before the first pass.
    """
    spark = detail_raw.sparkSession
    while True:
        after = tables.last_published(spark, out_root, COLLECTION)
        state = collected_so_far(spark, out_root, COLLECTION, start)
        try:
            return collect_indie_catalog(state["store_games"], detail_raw, review_raw, state["tried_ids"],
                                         state["review_history"], now, out_root, after)
        except tables.Overtaken:
            continue


def collect_indie_catalog_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return collect_indie_catalog(
        _read(spark, root, "store_games"), _read(spark, root, "detail_responses"),
        _read(spark, root, "review_responses"), _read(spark, root, "tried_ids"),
        _read(spark, root, "review_history"), now, work_dir(spark, "collect"))


# ---------------------------------------------------------------- raw record validation

def records_to_validate(details: DataFrame, summaries: DataFrame) -> DataFrame:
    """Parsed detail records with all columns that the checks look at; review counts come from the title's latest summary."""
    counts = summaries.select("app_id", c("total_positive").alias("positive_reviews"),
                              c("total_negative").alias("negative_reviews"), "total_reviews")
    return details.join(counts, "app_id", "left").withColumn("recommendation_score", F.lit(None).cast("double"))


def validate_raw_records(detail_raw: DataFrame, review_raw: DataFrame, now: datetime,
                         out_root: str) -> DataFrame:
    """Validate landed detail records before they reach the catalog.

    Writes the findings table, the per-record score table and the parse
    outcome counts; returns the scores, read back.
    """
    spark = detail_raw.sparkSession
    records = landed.parse_app_details(detail_raw, dedupe=True)
    records = records_to_validate(records, ingest.latest_reviews(landed.parse_reviews(review_raw, dedupe=False)))
    scores, findings = validation.record_scores_and_findings(records, now, key="response_id")
    tables.write_tables(spark, out_root, {
        "record_findings": findings,
        "record_scores": scores,
        "parse_outcomes": landed.detail_parse_counts(detail_raw),
    }, group="validation")
    return tables.read_current(spark, out_root, "record_scores", group="validation").select(
        "response_id", "app_id", "findings", "n_info", "n_warning", "n_error", "n_critical", "score")


def validate_raw_records_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return validate_raw_records(_read(spark, root, "detail_responses"), _read(spark, root, "review_responses"),
                                now, work_dir(spark, "validation"))


# ---------------------------------------------------------------- expected results in DuckDB SQL

_NOW_SQL = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"
_LATEST_REVIEWS = """lrev AS (SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, response_id DESC) = 1)"""
_RECORD_COLS_SQL = """app_id, name, type, is_free, detailed_description, short_description, developers, publishers,
  price_currency, price_initial, price_final, price_discount_percent, release_date_text, release_date_coming_soon,
  coalesce(platforms_windows, false) AS platforms_windows, coalesce(platforms_mac, false) AS platforms_mac,
  coalesce(platforms_linux, false) AS platforms_linux, genres, categories,
  r.total_positive AS positive_reviews, r.total_negative AS negative_reviews, r.total_reviews"""
_GAMES_COLS_SQL = ", ".join(GAMES_COLUMNS)


def _flatten_sql(order: str) -> str:
    return f"""WITH {landed.DETAILS_CTE}, {landed.REVIEWS_CTE}, {_LATEST_REVIEWS},
pick AS (SELECT * FROM details
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at {order}, response_id {order}) = 1),
batch AS (SELECT {_RECORD_COLS_SQL} FROM pick LEFT JOIN lrev r USING (app_id))"""


FLATTEN_RECORDS_SQL = _flatten_sql("DESC") + "\nSELECT * FROM batch"

UPSERT_GAMES_SQL = _flatten_sql("DESC") + f"""
SELECT coalesce(s.app_id, b.app_id) AS app_id,
  CASE WHEN b.app_id IS NOT NULL THEN b.name ELSE s.name END AS name,
  CASE WHEN s.app_id IS NULL THEN b.type ELSE s.type END AS type,
  CASE WHEN s.app_id IS NULL THEN b.is_free ELSE s.is_free END AS is_free,
  CASE WHEN b.app_id IS NOT NULL THEN b.detailed_description ELSE s.detailed_description END AS detailed_description,
  CASE WHEN b.app_id IS NOT NULL THEN b.short_description ELSE s.short_description END AS short_description,
  CASE WHEN s.app_id IS NULL THEN b.developers ELSE s.developers END AS developers,
  CASE WHEN s.app_id IS NULL THEN b.publishers ELSE s.publishers END AS publishers,
  CASE WHEN s.app_id IS NULL THEN b.price_currency ELSE s.price_currency END AS price_currency,
  CASE WHEN s.app_id IS NULL THEN b.price_initial ELSE s.price_initial END AS price_initial,
  CASE WHEN s.app_id IS NULL THEN b.price_final ELSE s.price_final END AS price_final,
  CASE WHEN s.app_id IS NULL THEN b.price_discount_percent ELSE s.price_discount_percent END AS price_discount_percent,
  CASE WHEN s.app_id IS NULL THEN b.release_date_text ELSE s.release_date_text END AS release_date_text,
  CASE WHEN s.app_id IS NULL THEN b.release_date_coming_soon ELSE s.release_date_coming_soon END AS release_date_coming_soon,
  CASE WHEN s.app_id IS NULL THEN b.platforms_windows ELSE s.platforms_windows END AS platforms_windows,
  CASE WHEN s.app_id IS NULL THEN b.platforms_mac ELSE s.platforms_mac END AS platforms_mac,
  CASE WHEN s.app_id IS NULL THEN b.platforms_linux ELSE s.platforms_linux END AS platforms_linux,
  CASE WHEN s.app_id IS NULL THEN b.genres ELSE s.genres END AS genres,
  CASE WHEN s.app_id IS NULL THEN b.categories ELSE s.categories END AS categories,
  CASE WHEN b.app_id IS NOT NULL THEN b.positive_reviews ELSE s.positive_reviews END AS positive_reviews,
  CASE WHEN b.app_id IS NOT NULL THEN b.negative_reviews ELSE s.negative_reviews END AS negative_reviews,
  CASE WHEN b.app_id IS NOT NULL THEN b.total_reviews ELSE s.total_reviews END AS total_reviews,
  CASE WHEN s.app_id IS NULL THEN NULL::DOUBLE ELSE s.recommendation_score END AS recommendation_score,
  CASE WHEN s.app_id IS NULL THEN {_NOW_SQL} ELSE s.created_at END AS created_at,
  CASE WHEN b.app_id IS NOT NULL THEN {_NOW_SQL} ELSE s.updated_at END AS updated_at
FROM store_games s FULL OUTER JOIN batch b ON s.app_id = b.app_id"""

_NEW_ROW_SQL = f"""app_id, name, type, is_free, detailed_description, short_description, developers, publishers,
  price_currency, price_initial, price_final, price_discount_percent, release_date_text, release_date_coming_soon,
  platforms_windows, platforms_mac, platforms_linux, genres, categories, positive_reviews, negative_reviews,
  total_reviews, NULL::DOUBLE AS recommendation_score, {_NOW_SQL} AS created_at, {_NOW_SQL} AS updated_at"""

INSERT_IF_ABSENT_SQL = _flatten_sql("ASC") + f"""
SELECT {_GAMES_COLS_SQL} FROM store_games
UNION ALL SELECT {_NEW_ROW_SQL} FROM batch WHERE app_id NOT IN (SELECT app_id FROM store_games)"""

APPEND_REVIEW_SNAPSHOTS_SQL = f"""WITH {landed.REVIEWS_CTE},
k AS (SELECT coalesce((SELECT max(snapshot_id) FROM review_history), 0) AS base,
  (SELECT min(response_id) FROM reviews) AS mn)
SELECT snapshot_id, app_id, total_positive, total_negative, total_reviews, review_score, review_score_desc,
  created_at FROM review_history
UNION ALL SELECT (base + response_id - mn + 1)::BIGINT, app_id, total_positive, total_negative, total_reviews,
  review_score, review_score_desc, {_NOW_SQL} FROM reviews, k"""

_GATE_SQL = indie_collector_sql(R.COLLECTOR_MAJOR_PUBLISHERS, R.COLLECTOR_EXCLUDED_NAME_WORDS)

INDIE_COLLECTOR_RULE_SQL = f"WITH {landed.DETAILS_CTE} SELECT response_id, app_id, {_GATE_SQL} AS keep FROM details"

INDIE_API_RULE_SQL = (f"WITH {landed.DETAILS_CTE} SELECT response_id, app_id, "
                      f"{indie_api_sql(R.API_INDIE_GENRE_WORDS, R.API_MAJOR_PUBLISHERS)} AS is_indie FROM details")


def collect_sql(candidates: str) -> str:
    """The catalog after a pass over the app ids of a table."""
    return f"""WITH {landed.DETAILS_CTE}, {landed.REVIEWS_CTE}, {_LATEST_REVIEWS},
cand AS (SELECT DISTINCT app_id FROM {candidates}
  WHERE app_id NOT IN (SELECT app_id FROM store_games) AND app_id NOT IN (SELECT app_id FROM tried_ids)),
pick AS (SELECT * FROM details WHERE app_id IN (SELECT app_id FROM cand)
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, response_id DESC) = 1),
kept AS (SELECT * FROM pick WHERE {_GATE_SQL}),
batch AS (SELECT {_RECORD_COLS_SQL} FROM kept LEFT JOIN lrev r USING (app_id))
SELECT {_GAMES_COLS_SQL} FROM store_games
UNION ALL SELECT {_NEW_ROW_SQL} FROM batch"""


COLLECT_INDIE_CATALOG_SQL = collect_sql("detail_responses")

SCREEN_CANDIDATES_SQL = f"""WITH entries AS ({landed.APP_LIST_SQL}),
l AS (SELECT *, lower(coalesce(name, '')) AS ln FROM entries)
SELECT page_id, position, appid, ({' OR '.join(f"contains(ln, '{w}')" for w in ingest.INDIE_KEYWORDS)}) AS has_keyword
FROM l WHERE appid IS NOT NULL AND appid > 0
  AND NOT ({' OR '.join(f"contains(ln, '{w}')" for w in ingest.NON_GAME_WORDS)})"""

PENDING_IDS_SQL = f"""WITH s AS ({SCREEN_CANDIDATES_SQL})
SELECT DISTINCT appid FROM s WHERE appid NOT IN (SELECT app_id FROM store_games)
  AND appid NOT IN (SELECT app_id FROM tried_ids)"""

PLAN_COLLECTION_SQL = f"""WITH last_try AS (SELECT app_id, bool_and(outcome = 'failed') AS failed FROM (
    SELECT * FROM tried_ids QUALIFY rank() OVER (PARTITION BY app_id ORDER BY tried_at DESC) = 1) GROUP BY app_id),
ids AS (SELECT appid AS app_id, 0 AS urgency FROM ({PENDING_IDS_SQL})
  UNION ALL SELECT app_id, 1 FROM last_try WHERE failed AND app_id NOT IN (SELECT app_id FROM store_games)
  UNION ALL SELECT app_id, 2 FROM store_games),
o AS (SELECT app_id, ['new', 'retry', 'refresh'][urgency + 1] AS reason, row_number() OVER (
    ORDER BY urgency, (SELECT max(fetched_at) FROM detail_responses d WHERE d.app_id = ids.app_id) NULLS FIRST, app_id) AS position FROM ids)
SELECT app_id, reason, position, (position - 1) // 100 + 1 AS window_no FROM o"""

INGEST_PROGRESS_SQL = """WITH b AS (SELECT batch_id, count(*)::BIGINT AS processed,
  count(*) FILTER (WHERE outcome = 'skipped')::BIGINT AS skipped,
  count(*) FILTER (WHERE outcome = 'collected')::BIGINT AS collected,
  min(tried_at) AS f, max(tried_at) AS l FROM tried_ids GROUP BY batch_id)
SELECT batch_id, processed, skipped, collected,
  (100.0 * collected / nullif(processed - skipped, 0))::DOUBLE AS acceptance_pct,
  sum(processed) OVER (ORDER BY batch_id)::BIGINT AS cum_processed,
  sum(collected) OVER (ORDER BY batch_id)::BIGINT AS cum_collected,
  (100.0 * sum(collected) OVER (ORDER BY batch_id) / 1000)::DOUBLE AS target_pct,
  (processed / nullif(epoch_us(l) - epoch_us(f), 0) * 3.6e9)::DOUBLE AS per_hour
FROM b"""


def validate_raw_records_sql(now: datetime = DEFAULT_NOW) -> str:
    cte = validation.findings_cte(now).replace("SELECT app_id,", "SELECT response_id,")
    return f"""WITH {landed.DETAILS_CTE}, {landed.REVIEWS_CTE}, {_LATEST_REVIEWS},
src AS (SELECT d.*, r.total_positive AS positive_reviews, r.total_negative AS negative_reviews, r.total_reviews,
  NULL::DOUBLE AS recommendation_score FROM details d LEFT JOIN lrev r USING (app_id)), {cte},
w AS (SELECT *, CASE severity WHEN 'WARNING' THEN 0.2 WHEN 'ERROR' THEN 0.6 WHEN 'CRITICAL' THEN 1.0 ELSE 0.0 END AS wt
  FROM findings),
s AS (SELECT response_id, count(*)::BIGINT AS findings,
  count(*) FILTER (WHERE severity = 'INFO')::BIGINT AS n_info,
  count(*) FILTER (WHERE severity = 'WARNING')::BIGINT AS n_warning,
  count(*) FILTER (WHERE severity = 'ERROR')::BIGINT AS n_error,
  count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS n_critical,
  (1.0 - sum(wt) / count(*))::DOUBLE AS score FROM w GROUP BY response_id)
SELECT s.response_id, src.app_id, findings, n_info, n_warning, n_error, n_critical, score
FROM s JOIN src USING (response_id)"""

