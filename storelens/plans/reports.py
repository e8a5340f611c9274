"""Insight and report jobs: rule-based insights, signals, payloads and long-form reports.

Report jobs read the catalog once into a persisted projection, derive every
section from it, and write the stacked report as a table in one job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import dashboard, insights, labels, market, quality, success
from storelens.operators.dashboard import DASHBOARD_KPIS_SQL
from storelens.operators.frames import computed_once
from storelens.session import work_dir
from storelens.sources import tables
from storelens.sources.catalog import games_only, read_table

DEFAULT_NOW = datetime(2026, 7, 1)
DEFAULT_REPORT_ID = "report-20260701"

# Catalog columns the reports read.
REPORT_COLUMNS = [
    "app_id", "name", "type", "is_free", "developers", "publishers", "genres", "categories",
    "price_final", "price_initial", "platforms_windows", "platforms_mac", "platforms_linux",
    "positive_reviews", "negative_reviews", "total_reviews", "created_at",
]


def _games(spark: SparkSession, root: str) -> DataFrame:
    return games_only(read_table(spark, root, "store_games"))


def _insights(g: DataFrame) -> DataFrame:
    return insights.market_insights(market.market_overview(g), market.tier_shares(g),
                                     market.genre_concentration(g), market.platform_mix(g),
                                     market.developer_ecosystem(g))


def market_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return _insights(_games(spark, root))


def market_highlights_job(spark: SparkSession, root: str) -> DataFrame:
    g = _games(spark, root)
    return insights.market_highlights(market.genre_trends(g), market.market_size(g), market.price_trends(g),
                                      success.success_tiers(g))


def market_signals_job(spark: SparkSession, root: str) -> DataFrame:
    g = _games(spark, root)
    return insights.market_signals(dashboard.dashboard_kpis(labels.dashboard_frame(g)), market.market_overview(g))


def insight_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    g = _games(spark, root)
    return insights.insight_payloads(dashboard.dashboard_kpis(labels.dashboard_frame(g)),
                                     market.genre_summary(g), market.tier_shares(g), success.success_tiers(g))


def _persisted_games(spark: SparkSession, root: str) -> DataFrame:
    return _games(spark, root).select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


def market_report(g: DataFrame, report_id: str, now: datetime) -> DataFrame:
    overview, tiers, platforms, developers, concentration = map(computed_once, (
        market.market_overview(g), market.tier_shares(g), market.platform_mix(g), market.developer_ecosystem(g),
        market.genre_concentration(g)))
    rows = [
        insights.section_rows(overview, "overview"),
        insights.section_rows(market.genre_summary(g), "genre", "primary_genre"),
        insights.section_rows(tiers, "price", "price_category"),
        insights.section_rows(platforms, "platform"),
        insights.section_rows(developers, "developers"),
        insights.section_rows(concentration, "concentration"),
        insights.label_rows(insights.market_insights(overview, tiers, concentration, platforms, developers),
                            "insight", "topic", "code", "value", "code"),
    ]
    return insights.stamp(insights._union(rows), report_id, now)


def success_report(g: DataFrame, report_id: str, now: datetime) -> DataFrame:
    by_price, by_genre, by_platform = map(computed_once, (
        success.success_by_price(g), success.success_by_genre(g), success.success_by_platform(g)))
    rows = [
        insights.section_rows(success.success_tiers(g), "tiers", "tier"),
        insights.section_rows(by_price, "price", "price_tier"),
        insights.section_rows(by_genre, "genre", "genre"),
        insights.section_rows(by_platform, "platform", "strategy"),
        insights.label_rows(success.best_strategies(by_price, by_genre, by_platform), "best", "dimension",
                            "choice", "success_rate", "choice"),
    ]
    return insights.stamp(insights._union(rows), report_id, now)


def quality_report(g: DataFrame, report_id: str, now: datetime) -> DataFrame:
    profile, dist, fresh = map(computed_once, (
        quality.quality_profile(g), quality.distribution_profile(g), quality.freshness(g, now)))
    actions = quality.quality_actions(profile, dist, fresh).select(
        F.lit("actions").alias("section"), F.col("code").alias("metric"), F.lit(1.0).alias("value"))
    rows = insights._union([insights.metric_rows(profile, "profile"), insights.metric_rows(dist, "distribution"),
                            insights.metric_rows(fresh, "freshness"), actions])
    return insights.stamp(rows, report_id, now)


def _write_report(spark: SparkSession, name: str, build, root: str, report_id: str, now: datetime) -> DataFrame:
    g = _persisted_games(spark, root)
    try:
        out = work_dir(spark, name)
        tables.write_table(spark, out, name, build(g, report_id, now))
        return tables.read_current(spark, out, name)
    finally:
        g.unpersist()


def market_report_job(spark: SparkSession, root: str, report_id: str = DEFAULT_REPORT_ID,
                      now: datetime = DEFAULT_NOW) -> DataFrame:
    return _write_report(spark, "market_report", market_report, root, report_id, now)


def success_report_job(spark: SparkSession, root: str, report_id: str = DEFAULT_REPORT_ID,
                       now: datetime = DEFAULT_NOW) -> DataFrame:
    return _write_report(spark, "success_report", success_report, root, report_id, now)


def quality_report_job(spark: SparkSession, root: str, report_id: str = DEFAULT_REPORT_ID,
                       now: datetime = DEFAULT_NOW) -> DataFrame:
    return _write_report(spark, "quality_report", quality_report, root, report_id, now)


# ---------------------------------------------------------------- expected results in DuckDB SQL

MARKET_INSIGHTS_SQL = f"""WITH mo AS ({market.MARKET_OVERVIEW_SQL}), ts AS ({market.TIER_SHARES_SQL}),
gc AS ({market.GENRE_CONCENTRATION_SQL}), pm AS ({market.PLATFORM_MIX_SQL}), de AS ({market.DEVELOPER_ECOSYSTEM_SQL}),
v AS (SELECT 'market_structure' AS topic, (SELECT indie_pct FROM mo) AS value
  UNION ALL SELECT 'price_strategy', coalesce((SELECT sum(pct) FROM ts WHERE price_category IN ('Free', 'Budget ($0-5)')), 0.0)
  UNION ALL SELECT 'genre_diversity', (SELECT hhi FROM gc)
  UNION ALL SELECT 'platform_strategy', (SELECT 100.0 * (windows_mac + all_platforms) / nullif(total_games, 0) FROM pm)
  UNION ALL SELECT 'developer_ecosystem', (SELECT concentration_pct FROM de))
SELECT topic, CASE topic
  WHEN 'market_structure' THEN CASE WHEN value > 50 THEN 'major_segment' ELSE 'niche' END
  WHEN 'price_strategy' THEN CASE WHEN value > 60 THEN 'low_price_dominant' ELSE 'mixed' END
  WHEN 'genre_diversity' THEN CASE WHEN value < 1000 THEN 'high' WHEN value < 2500 THEN 'moderate' ELSE 'concentrated' END
  WHEN 'platform_strategy' THEN CASE WHEN value > 50 THEN 'multi_platform' ELSE 'windows_led' END
  ELSE CASE WHEN value < 20 THEN 'distributed' ELSE 'led_by_few' END END AS code, value::DOUBLE AS value FROM v"""

MARKET_HIGHLIGHTS_SQL = f"""WITH gt AS ({market.GENRE_TRENDS_SQL}), ms AS ({market.MARKET_SIZE_SQL}),
pt AS ({market.PRICE_TRENDS_SQL}), st AS ({success.SUCCESS_TIERS_SQL}),
r AS ((SELECT 'top_genre' AS code, genre AS subject, game_count::DOUBLE AS value FROM gt
    ORDER BY game_count DESC, genre LIMIT 1)
  UNION ALL SELECT 'indie_share', NULL, indie_pct FROM ms
  UNION ALL SELECT 'avg_price', NULL, avg_price FROM ms
  UNION ALL SELECT 'free_band', NULL, game_count::DOUBLE FROM pt WHERE price_tier = 'Free'
  UNION ALL SELECT 'success_price', NULL, avg(avg_price) FROM st WHERE tier IN ('Highly Successful', 'Successful'))
SELECT code, subject, value::DOUBLE AS value FROM r WHERE value IS NOT NULL"""

MARKET_SIGNALS_SQL = f"""WITH k AS ({DASHBOARD_KPIS_SQL}), mo AS ({market.MARKET_OVERVIEW_SQL}),
v AS (SELECT 'reviewed' AS signal, (SELECT reviewed_pct FROM k) AS value
  UNION ALL SELECT 'paid_price', (SELECT avg_paid_price FROM k)
  UNION ALL SELECT 'free_share', (SELECT free_pct FROM k)
  UNION ALL SELECT 'median_price', (SELECT median_price FROM k)
  UNION ALL SELECT 'indie_share', (SELECT indie_pct FROM mo)
  UNION ALL SELECT 'windows', (SELECT windows_pct FROM mo))
SELECT signal, value::DOUBLE AS value, CASE WHEN value IS NULL THEN NULL ELSE CASE signal
  WHEN 'reviewed' THEN CASE WHEN value > 70 THEN 'high' WHEN value > 50 THEN 'medium' ELSE 'low' END
  WHEN 'paid_price' THEN CASE WHEN value < 10 THEN 'low' WHEN value < 20 THEN 'medium' ELSE 'high' END
  WHEN 'free_share' THEN CASE WHEN value > 20 THEN 'high' WHEN value > 10 THEN 'medium' ELSE 'low' END
  WHEN 'median_price' THEN CASE WHEN value <= 10 THEN 'low' WHEN value <= 25 THEN 'medium' ELSE 'high' END
  WHEN 'indie_share' THEN CASE WHEN value > 50 THEN 'high' ELSE 'low' END
  ELSE CASE WHEN value > 90 THEN 'high' ELSE 'low' END END END AS level FROM v"""


def _unpivot_sql(sql: str, section: str, metrics: list[str], subject: str | None) -> str:
    subj = f"{subject}::VARCHAR" if subject else "NULL::VARCHAR"
    cols = ", ".join(f"{m}::DOUBLE AS {m}" for m in metrics)
    return f"""SELECT '{section}' AS section, subject, metric, value, NULL::VARCHAR AS label FROM (
  SELECT {subj} AS subject, {cols} FROM ({sql})) UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(metrics)}))"""


def _stamped(body: str, report_id: str, now: datetime) -> str:
    return (f"SELECT '{report_id}' AS report_id, TIMESTAMP '{now:%Y-%m-%d %H:%M:%S}' AS generated_at, "
            f"section, subject, metric, value::DOUBLE AS value, label FROM ({body})")


def market_report_sql(report_id: str = DEFAULT_REPORT_ID, now: datetime = DEFAULT_NOW) -> str:
    body = "\nUNION ALL ".join([
        _unpivot_sql(market.MARKET_OVERVIEW_SQL, "overview", [
            "total_games", "indie_games", "indie_pct", "avg_price_all", "avg_price_indie", "avg_price_non_indie",
            "median_price_indie", "windows_pct", "mac_pct", "linux_pct", "avg_platforms"], None),
        _unpivot_sql(market.GENRE_SUMMARY_SQL, "genre",
                     ["rank", "game_count", "avg_price", "median_price", "avg_platforms"], "primary_genre"),
        _unpivot_sql(market.TIER_SHARES_SQL, "price", ["tier_order", "game_count", "pct"], "price_category"),
        _unpivot_sql(market.PLATFORM_MIX_SQL, "platform", [
            "windows_only", "windows_mac", "all_platforms", "total_games", "windows_pct", "mac_pct", "linux_pct",
            "single_platform_pct", "multi_platform_pct"], None),
        _unpivot_sql(market.DEVELOPER_ECOSYSTEM_SQL, "developers", [
            "total_developers", "solo_developers", "active_developers", "prolific_developers", "avg_games",
            "median_games", "concentration_pct", "prolific_avg_games", "prolific_avg_price"], None),
        _unpivot_sql(market.GENRE_CONCENTRATION_SQL, "concentration", ["total_genres", "top5_share_pct", "hhi"], None),
        f"SELECT 'insight', topic, 'code', value, code FROM ({MARKET_INSIGHTS_SQL})",
    ])
    return _stamped(body, report_id, now)


def success_report_sql(report_id: str = DEFAULT_REPORT_ID, now: datetime = DEFAULT_NOW) -> str:
    body = "\nUNION ALL ".join([
        _unpivot_sql(success.SUCCESS_TIERS_SQL, "tiers", [
            "tier_order", "game_count", "avg_price", "avg_platforms", "indie_pct", "avg_rating"], "tier"),
        _unpivot_sql(success.SUCCESS_BY_PRICE_SQL, "price", [
            "tier_order", "total_games", "successful_games", "success_rate", "avg_rating", "avg_price",
            "avg_total_reviews"], "price_tier"),
        _unpivot_sql(success.SUCCESS_BY_GENRE_SQL, "genre", [
            "rank", "total_games", "successful_games", "success_rate", "avg_rating", "avg_price", "avg_positive"],
            "genre"),
        _unpivot_sql(success.SUCCESS_BY_PLATFORM_SQL, "platform", [
            "total_games", "successful_games", "success_rate", "avg_rating", "avg_price", "avg_platforms"],
            "strategy"),
        f"SELECT 'best', dimension, 'choice', success_rate, choice FROM ({success.BEST_STRATEGIES_SQL})",
    ])
    return _stamped(body, report_id, now)


def quality_report_sql(report_id: str = DEFAULT_REPORT_ID, now: datetime = DEFAULT_NOW) -> str:
    def metrics(sql: str, section: str, cols: list[str], kinds: dict[str, str]) -> str:
        def conv(x: str) -> str:
            k = kinds.get(x)
            if k == "bool":
                return f"{x}::INT::DOUBLE AS {x}"
            if k == "ts":
                return f"epoch({x})::DOUBLE AS {x}"
            return f"{x}::DOUBLE AS {x}"
        return f"""SELECT '{section}' AS section, metric, value FROM (
  SELECT {", ".join(conv(x) for x in cols)} FROM ({sql})) UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(cols)}))"""

    profile = ["total_games", "missing_names", "missing_genres", "missing_developers", "missing_prices",
               "negative_prices", "extreme_prices", "missing_positive", "missing_negative", "negative_review_rows",
               "missing_timestamps", "unique_app_ids", "avg_price", "price_stddev", "score"]
    dist = ["min_price", "max_price", "avg_price", "q1_price", "median_price", "q3_price", "min_reviews",
            "max_reviews", "avg_reviews", "median_reviews", "zero_reviews", "windows_count", "mac_count",
            "linux_count", "total_games", "wide_price_range", "price_outlier", "low_review_coverage", "low_windows"]
    fresh = ["oldest", "newest", "last_day", "last_week", "this_month", "total_games", "stale_week", "no_recent"]
    bools = {x: "bool" for x in ["wide_price_range", "price_outlier", "low_review_coverage", "low_windows",
                                 "stale_week", "no_recent"]}
    bools.update({"oldest": "ts", "newest": "ts"})
    body = "\nUNION ALL ".join([
        metrics(quality.QUALITY_PROFILE_SQL, "profile", profile, bools),
        metrics(quality.DISTRIBUTION_PROFILE_SQL, "distribution", dist, bools),
        metrics(quality.freshness_sql(now), "freshness", fresh, bools),
        f"SELECT 'actions', code, 1.0 FROM ({quality.quality_actions_sql(now)})",
    ])
    return (f"SELECT '{report_id}' AS report_id, TIMESTAMP '{now:%Y-%m-%d %H:%M:%S}' AS generated_at, "
            f"section, metric, value::DOUBLE AS value FROM ({body})")
