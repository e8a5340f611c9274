"""Jobs over the stored catalog: labels, market, success, dashboard and quality numbers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import dashboard, labels, market, patterns, prediction, prices, quality, reviews, similar, success, timeline, validation
from storelens.sources import landed
from storelens.sources.catalog import games_only, read_games, read_table

# The default "now" of time-dependent jobs: the end of the collection period
# the sample catalogs cover.  Callers pass their own.
DEFAULT_NOW = datetime(2026, 7, 1)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_games")


def _games(spark: SparkSession, root: str) -> DataFrame:
    """G with every catalog column; each operator's projection prunes the scan."""
    return games_only(_catalog(spark, root))


# ---------------------------------------------------------------- labels

def read_games_job(spark: SparkSession, root: str) -> DataFrame:
    return read_games(_catalog(spark, root))


def enrich_games_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.enrich_games(_games(spark, root))


def indie_rule_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.indie_rules(_catalog(spark, root))


def price_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.price_tiers(_games(spark, root))


def rating_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.ratings(_catalog(spark, root))


def success_label_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.success_labels(_games(spark, root))


def platform_strategy_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.platform_strategies(_games(spark, root))


def flag_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.flag_companies(_catalog(spark, root))


def parse_release_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.release_dates(_catalog(spark, root))


def filter_games_job(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Indie games priced $0-$20 released 2010-2030: a typical dashboard filter."""
    params = dict(indie_only=True, pricing="all", lo=0.0, hi=20.0, year_lo=2010, year_hi=2030)
    params.update(filters)
    frame = labels.filter_frame(_games(spark, root))
    return labels.filter_games(frame, **params).select("app_id")


# ---------------------------------------------------------------- market

def market_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return market.market_overview(_games(spark, root))


def genre_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_summary(_games(spark, root))


def price_describe_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return market.price_describe_by_genre(_games(spark, root))


def genre_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_concentration(_games(spark, root))


def tier_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return market.tier_shares(_games(spark, root))


def paid_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return market.paid_price_stats(_games(spark, root))


def genre_pricing_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_pricing(_games(spark, root))


def platform_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return market.platform_mix(_games(spark, root))


def price_by_platform_count_job(spark: SparkSession, root: str) -> DataFrame:
    return market.price_by_platform_count(_games(spark, root))


def genre_platforms_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_platforms(_games(spark, root))


def developer_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return market.developer_stats(_games(spark, root))


def developer_ecosystem_job(spark: SparkSession, root: str) -> DataFrame:
    return market.developer_ecosystem(_games(spark, root))


def genre_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_trends(_games(spark, root))


def price_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return market.price_trends(_games(spark, root))


def market_size_job(spark: SparkSession, root: str) -> DataFrame:
    return market.market_size(_games(spark, root))


def genre_indie_share_job(spark: SparkSession, root: str) -> DataFrame:
    return market.genre_indie_share(_games(spark, root))


def compare_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return market.compare_segments(_games(spark, root))


def tier_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    return market.tier_crosstab(_games(spark, root))


# ---------------------------------------------------------------- success

def success_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    return success.success_tiers(_games(spark, root))


def success_by_price_job(spark: SparkSession, root: str) -> DataFrame:
    return success.success_by_price(_games(spark, root))


def success_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return success.success_by_genre(_games(spark, root))


def success_by_platform_job(spark: SparkSession, root: str) -> DataFrame:
    return success.success_by_platform(_games(spark, root))


def reviewed_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return success.reviewed_performance(_games(spark, root))


def hit_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return success.hit_rate(_games(spark, root))


def best_strategies_job(spark: SparkSession, root: str) -> DataFrame:
    g = _games(spark, root)
    return success.best_strategies(success.success_by_price(g), success.success_by_genre(g),
                                   success.success_by_platform(g))


# ---------------------------------------------------------------- dashboard

def dashboard_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return labels.dashboard_frame(_games(spark, root))


def dashboard_kpis_job(spark: SparkSession, root: str, fx: float = 150.0, **filters) -> DataFrame:
    """KPIs over the dashboard frame, optionally filtered as ``filter_games`` does."""
    frame = labels.dashboard_frame(_games(spark, root))
    if filters:
        keys = labels.filter_games(labels.filter_frame(_games(spark, root)), **filters).select("app_id")
        frame = frame.join(keys, "app_id", "left_semi")
    return dashboard.dashboard_kpis(frame, fx)


def genre_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.genre_reviews(_games(spark, root))


def tier_competition_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.tier_competition(_games(spark, root))


def rating_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.rating_by_tier(_games(spark, root))


def paid_rating_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.paid_rating_by_tier(_games(spark, root))


def histogram_job(spark: SparkSession, root: str, column: str = "price_usd", bins: int = 20,
                  segmented: bool = False, log: bool = False) -> DataFrame:
    frame = labels.dashboard_frame(_games(spark, root))
    return dashboard.histogram(frame, column, bins, "is_free" if segmented else None, log)


def genre_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.genre_frequency(_games(spark, root))


def genre_combinations_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.genre_combinations(_games(spark, root))


def price_rating_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.price_rating_correlation(_games(spark, root))


def monthly_releases_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_releases(labels.release_dates(_games(spark, root)))


def active_developers_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.active_developers(_catalog(spark, root))


def top_games_job(spark: SparkSession, root: str, by: str = "reviews", k: int = 10) -> DataFrame:
    return dashboard.top_games(_games(spark, root), by, k)


def latest_games_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return dashboard.latest_games(_catalog(spark, root), k)


def top_values_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return dashboard.top_values(labels.enrich_games(_games(spark, root)), k)


def genre_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.genre_leaders(dashboard.genre_reviews(_games(spark, root)))


def catalog_status_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.catalog_status(_catalog(spark, root))


def review_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.review_quantiles_approx(_games(spark, root))


# ---------------------------------------------------------------- quality

def quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_profile(_games(spark, root))


def quick_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.quick_quality(_games(spark, root))


def distribution_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.distribution_profile(_games(spark, root))


def freshness_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return quality.freshness(_games(spark, root), now)


def quality_actions_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    g = _games(spark, root)
    return quality.quality_actions(quality.quality_profile(g), quality.distribution_profile(g),
                                   quality.freshness(g, now))


def invariants_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.invariants(_catalog(spark, root))


def outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.outliers(_games(spark, root))


# ---------------------------------------------------------------- record validation

def clean_records_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.clean_records(_catalog(spark, root))


def schema_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.findings(_catalog(spark, root), "schema", DEFAULT_NOW,
                               columns=("field_name", "rule", "severity"))


def schema_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.schema_notices(_catalog(spark, root))


def completeness_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.findings(_catalog(spark, root), "completeness", DEFAULT_NOW,
                               columns=("field_name", "severity", "rule", "missing", "original_value"))


def consistency_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.findings(_catalog(spark, root), "consistency", DEFAULT_NOW)


def business_findings_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return validation.findings(_catalog(spark, root), "business", now,
                               columns=("field_name", "severity", "rule", "original_value"))


def anomaly_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.findings(_catalog(spark, root), "anomaly", DEFAULT_NOW)


def record_quality_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return validation.record_quality(_catalog(spark, root), now)


# ---------------------------------------------------------------- review history

def review_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_growth(read_table(spark, root, "review_history"))


def forecast_reviews_job(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    return reviews.forecast_reviews(read_table(spark, root, "review_history"), horizon)


def genre_momentum_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.genre_momentum(read_table(spark, root, "review_history"), _games(spark, root))


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_history(landed.parse_app_details(read_table(spark, root, "detail_responses")))


def discount_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return prices.discount_effect(price_history_job(spark, root), read_table(spark, root, "review_history"))


def market_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline.market_timeline(landed.parse_app_details(read_table(spark, root, "detail_responses"), dedupe=False),
                                    landed.parse_reviews(read_table(spark, root, "review_responses"), dedupe=False))


# ---------------------------------------------------------------- single games

def similar_games_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return similar.similar_games(_games(spark, root), k)


def success_probability_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return prediction.success_probability(_games(spark, root), seed)


def success_patterns_job(spark: SparkSession, root: str, min_games: int = 5) -> DataFrame:
    return patterns.success_patterns(_games(spark, root), min_games)
