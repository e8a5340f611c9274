"""Per-game labels: enrichment, rule evaluations, tiers, ratings and filters.

These are narrow projections (no shuffle), evaluated row by row inside one
whole-stage code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.dates import parse_release_date
from storelens.functions.text import first_or
from storelens.operators.sql_common import (
    ENRICHED_CTE, GAMES_CTE, INDIE_ANALYZER_SQL, INDIE_EXACT_SQL, INDIE_MIGRATION_SQL,
    INDIE_SUBSTRING_SQL, TIER_ANALYST_SQL, TIER_SIX_BAND_SQL,
)

c = F.col


def price_usd(cents="price_final"):
    return c(cents) / F.lit(100.0)


def enrich_games(games: DataFrame) -> DataFrame:
    """Analysis columns per game: dollar price, indie flag, primaries, platforms, tier."""
    usd = F.when(F.coalesce(c("is_free"), F.lit(False)), F.lit(0.0)).otherwise(price_usd())
    return games.select(
        "app_id",
        usd.alias("price_usd"),
        R.indie_analyzer(c("genres"), c("developers"), c("publishers")).alias("is_indie"),
        first_or(c("genres"), "Other").alias("primary_genre"),
        first_or(c("developers"), "Unknown").alias("primary_developer"),
        R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
        .alias("platform_count"),
        R.tier_analyst(c("price_final"), c("is_free")).alias("price_category"),
    )


def enrich_with(games: DataFrame, *extra: str) -> DataFrame:
    """enrich_games plus chosen raw columns of the same rows (one scan, no join)."""
    usd = F.when(F.coalesce(c("is_free"), F.lit(False)), F.lit(0.0)).otherwise(price_usd())
    return games.select(
        "app_id",
        usd.alias("price_usd"),
        R.indie_analyzer(c("genres"), c("developers"), c("publishers")).alias("is_indie"),
        first_or(c("genres"), "Other").alias("primary_genre"),
        first_or(c("developers"), "Unknown").alias("primary_developer"),
        R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
        .alias("platform_count"),
        R.tier_analyst(c("price_final"), c("is_free")).alias("price_category"),
        *extra,
    )


def indie_rules(catalog: DataFrame) -> DataFrame:
    """The four catalog-side indie definitions for every stored title."""
    g, d, p = c("genres"), c("developers"), c("publishers")
    return catalog.select(
        "app_id",
        R.indie_analyzer(g, d, p).alias("analyzer"),
        R.indie_migration(g, d, p).alias("migration"),
        R.indie_substring(g).alias("substring"),
        R.indie_exact(g).alias("exact"),
    )


def price_tiers(games: DataFrame) -> DataFrame:
    """Each game labelled under the six price-tier schemes."""
    cents, free = c("price_final"), c("is_free")
    return games.select(
        "app_id",
        R.tier_analyst(cents, free).alias("analyst"),
        R.tier_six_band(cents).alias("six_band"),
        R.tier_view(cents, free).alias("view"),
        R.tier_dashboard_sql(cents, free).alias("dashboard_sql"),
        R.tier_dashboard(cents).alias("dashboard"),
        R.tier_cut(cents).alias("cut"),
    )


def ratings(catalog: DataFrame) -> DataFrame:
    """The six review-rating formulas for every stored title."""
    p, n, t = c("positive_reviews"), c("negative_reviews"), c("total_reviews")
    return catalog.select(
        "app_id",
        R.rating_of_total(p, t).alias("of_total"),
        R.rating_of_sum(p, n).alias("of_sum"),
        R.rating_view(p, t).alias("view"),
        R.rating_percent_75(p, n).alias("percent_75"),
        R.rating_smoothed(p, n).alias("smoothed"),
        R.rating_percent(p, n).alias("percent"),
    )


def success_labels(games: DataFrame) -> DataFrame:
    """Success tier, flag and hit per game."""
    p, n = c("positive_reviews"), c("negative_reviews")
    return games.select(
        "app_id",
        R.success_tier(p, n).alias("tier"),
        R.success_flag(p, n).alias("flag"),
        R.success_hit(p, n).alias("hit"),
    )


def platform_strategies(games: DataFrame) -> DataFrame:
    return games.select(
        "app_id",
        R.platform_strategy(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
        .alias("strategy"),
    )


def flag_companies(catalog: DataFrame) -> DataFrame:
    """Distinct developer and publisher names with their star-schema flags."""
    devs = catalog.select(F.lit("developer").alias("role"), F.explode("developers").alias("name"))
    pubs = catalog.select(F.lit("publisher").alias("role"), F.explode("publishers").alias("name"))
    names = devs.unionByName(pubs).where(c("name").isNotNull() & (c("name") != "")).distinct()
    return names.select(
        "role", "name",
        F.when(c("role") == "developer", R.developer_is_indie(c("name")))
        .otherwise(R.publisher_is_major(c("name"))).alias("flag"),
    )


def release_dates(catalog: DataFrame) -> DataFrame:
    """Parsed release date and year for every stored title."""
    d = parse_release_date(c("release_date_text"))
    return catalog.select("app_id", d.alias("release_date")).withColumn(
        "year", F.year("release_date").cast("int"))


def dashboard_frame(games: DataFrame, *extra: str) -> DataFrame:
    """The dashboard's frame (D): indie games with filled counts, rating and tier.

    ``extra`` names raw catalog columns to carry along (one scan, no join).
    """
    pos = F.coalesce(c("positive_reviews"), F.lit(0)).cast("bigint")
    neg = F.coalesce(c("negative_reviews"), F.lit(0)).cast("bigint")
    total = pos + neg
    return games.where(R.indie_exact(c("genres"))).select(
        "app_id", "name", "is_free",
        price_usd().alias("price_usd"),
        pos.alias("positive"), neg.alias("negative"), total.alias("total"),
        F.when(total == 0, F.lit(75.0)).otherwise(F.try_divide(pos * F.lit(100.0), total))
        .alias("rating"),
        first_or(c("genres"), "Unknown").alias("primary_genre"),
        first_or(c("developers"), "Unknown").alias("primary_developer"),
        first_or(c("publishers"), "Unknown").alias("primary_publisher"),
        R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
        .alias("platform_count"),
        R.tier_dashboard_sql(c("price_final"), c("is_free")).alias("price_tier"),
        *extra,
    )


def filter_games(frame: DataFrame, indie_only: bool = False, pricing: str = "all",
                 lo: float | None = None, hi: float | None = None,
                 genres: list[str] | None = None,
                 year_lo: int | None = None, year_hi: int | None = None) -> DataFrame:
    """Rows matching the dashboard filters.

    ``frame`` needs is_indie, is_free, price_usd, primary_genre and year.  A
    filter left as None is not applied; a NULL test fails the row.
    """
    cond = F.lit(True)
    if indie_only:
        cond = cond & c("is_indie")
    if pricing == "paid":
        cond = cond & (c("is_free") == F.lit(False))
    elif pricing == "free":
        cond = cond & (c("is_free") == F.lit(True))
    if lo is not None or hi is not None:
        in_range = F.lit(True)
        if lo is not None:
            in_range = in_range & (c("price_usd") >= F.lit(float(lo)))
        if hi is not None:
            in_range = in_range & (c("price_usd") <= F.lit(float(hi)))
        free_pass = (c("is_free") == F.lit(True)) & F.lit(lo is not None and float(lo) == 0.0)
        cond = cond & (F.coalesce(in_range, F.lit(False)) | F.coalesce(free_pass, F.lit(False)))
    if genres is not None:
        cond = cond & c("primary_genre").isin(*genres)
    if year_lo is not None:
        cond = cond & (c("year") >= F.lit(int(year_lo)))
    if year_hi is not None:
        cond = cond & (c("year") <= F.lit(int(year_hi)))
    return frame.where(F.coalesce(cond, F.lit(False)))


def filter_frame(games: DataFrame) -> DataFrame:
    """enrich_games with is_free and the release year: the input of filter_games."""
    d = parse_release_date(c("release_date_text"))
    return enrich_with(games, "is_free", F.year(d).cast("int").alias("year"))


# ---------------------------------------------------------------- expected results in DuckDB SQL


READ_GAMES_SQL = f"""WITH {GAMES_CTE}
SELECT app_id, name, type, is_free, short_description, developers, publishers, price_currency,
  price_initial, price_final, price_discount_percent, release_date_text, release_date_coming_soon,
  platforms_windows, platforms_mac, platforms_linux, genres, categories, positive_reviews,
  negative_reviews, total_reviews, created_at FROM g"""

ENRICH_GAMES_SQL = f"""WITH {ENRICHED_CTE}
SELECT app_id, price_usd::DOUBLE AS price_usd, is_indie, primary_genre, primary_developer,
  platform_count::INT AS platform_count, price_category FROM e"""

INDIE_RULE_SQL = f"""SELECT app_id, {INDIE_ANALYZER_SQL} AS analyzer, {INDIE_MIGRATION_SQL} AS migration,
  {INDIE_SUBSTRING_SQL} AS substring, {INDIE_EXACT_SQL} AS exact FROM store_games"""

PRICE_TIER_SQL = f"""WITH {GAMES_CTE}
SELECT app_id, {TIER_ANALYST_SQL} AS analyst, {TIER_SIX_BAND_SQL} AS six_band,
  CASE WHEN is_free THEN 'free' WHEN price_final < 500 THEN 'low' WHEN price_final < 1500 THEN 'mid'
    WHEN price_final < 3000 THEN 'high' ELSE 'premium' END AS view,
  CASE WHEN is_free THEN 'free' WHEN price_final <= 500 THEN 'low' WHEN price_final <= 1500 THEN 'mid'
    WHEN price_final <= 3000 THEN 'high' ELSE 'premium' END AS dashboard_sql,
  CASE WHEN price_final = 0 THEN 'free' WHEN price_final <= 500 THEN 'low' WHEN price_final <= 1500 THEN 'mid'
    WHEN price_final <= 3000 THEN 'high' ELSE 'premium' END AS dashboard,
  CASE WHEN NOT (price_final > 0) OR price_final IS NULL THEN NULL WHEN price_final <= 500 THEN '$0-5'
    WHEN price_final <= 1000 THEN '$5-10' WHEN price_final <= 2000 THEN '$10-20'
    WHEN price_final <= 5000 THEN '$20-50' WHEN price_final <= 10000 THEN '$50+' END AS cut
FROM g"""

RATING_SQL = """SELECT app_id,
  coalesce(CASE WHEN coalesce(total_reviews, 0) = 0 THEN NULL
    ELSE coalesce(positive_reviews, 0)::DOUBLE / coalesce(total_reviews, 0) END, 0.0) AS of_total,
  coalesce(CASE WHEN positive_reviews + negative_reviews = 0 THEN NULL
    ELSE positive_reviews::DOUBLE / (positive_reviews + negative_reviews) END, 0.0) AS of_sum,
  CASE WHEN total_reviews = 0 THEN NULL ELSE positive_reviews::DOUBLE / total_reviews END AS view,
  CASE WHEN coalesce(positive_reviews, 0) + coalesce(negative_reviews, 0) = 0 THEN 75.0
    ELSE 100.0 * coalesce(positive_reviews, 0) / (coalesce(positive_reviews, 0) + coalesce(negative_reviews, 0)) END::DOUBLE AS percent_75,
  CASE WHEN positive_reviews + negative_reviews + 1 = 0 THEN NULL
    ELSE 100.0 * positive_reviews / (positive_reviews + negative_reviews + 1) END::DOUBLE AS smoothed,
  coalesce(round_even((CASE WHEN coalesce(positive_reviews, 0) + coalesce(negative_reviews, 0) = 0 THEN NULL
    ELSE 100.0 * coalesce(positive_reviews, 0) / (coalesce(positive_reviews, 0) + coalesce(negative_reviews, 0)) END)::VARCHAR::DECIMAL(38, 12), 1), 0.0)::DOUBLE AS percent
FROM store_games"""

_OF_SUM = ("coalesce(CASE WHEN positive_reviews + negative_reviews = 0 THEN NULL "
           "ELSE positive_reviews::DOUBLE / (positive_reviews + negative_reviews) END, 0.0)")

SUCCESS_LABEL_SQL = f"""WITH {GAMES_CTE}
SELECT app_id,
  CASE WHEN NOT coalesce(positive_reviews + negative_reviews >= 10, false) THEN NULL
    WHEN {_OF_SUM} >= 0.9 AND positive_reviews >= 100 THEN 'Highly Successful'
    WHEN {_OF_SUM} >= 0.8 AND positive_reviews >= 50 THEN 'Successful'
    WHEN {_OF_SUM} >= 0.7 AND positive_reviews >= 20 THEN 'Moderately Successful'
    ELSE 'Below Average' END AS tier,
  CASE WHEN coalesce(positive_reviews + negative_reviews >= 10, false)
    THEN positive_reviews >= 50 AND {_OF_SUM} >= 0.8 END AS flag,
  coalesce(CASE WHEN positive_reviews + negative_reviews + 1 = 0 THEN NULL
    ELSE 100.0 * positive_reviews / (positive_reviews + negative_reviews + 1) END >= 85
    AND positive_reviews + negative_reviews >= 100, false) AS hit
FROM g"""

PLATFORM_STRATEGY_SQL = f"""WITH {GAMES_CTE},
f AS (SELECT app_id, coalesce(platforms_windows, false) AS w, coalesce(platforms_mac, false) AS m,
  coalesce(platforms_linux, false) AS l FROM g)
SELECT app_id, CASE WHEN w AND NOT m AND NOT l THEN 'Windows Only' WHEN w AND m AND NOT l THEN 'Windows + Mac'
  WHEN w::INT + m::INT + l::INT >= 2 THEN 'Multi-Platform' ELSE 'Other' END AS strategy FROM f"""

FLAG_COMPANIES_SQL = """WITH names AS (
  SELECT DISTINCT 'developer' AS role, unnest(developers) AS name FROM store_games
  UNION SELECT DISTINCT 'publisher' AS role, unnest(publishers) AS name FROM store_games)
SELECT role, name, CASE WHEN role = 'developer' THEN name NOT IN ('Electronic Arts', 'Activision',
  'Ubisoft', 'Sony', 'Microsoft', 'Nintendo', 'Take-Two Interactive', 'Square Enix', 'Capcom', 'Konami',
  'Sega', 'Bandai Namco', 'Warner Bros')
  ELSE name IN ('Electronic Arts', 'Activision Blizzard', 'Ubisoft', 'Sony Interactive Entertainment',
  'Microsoft Studios', 'Nintendo', 'Take-Two Interactive', 'Square Enix', 'Capcom', 'Konami', 'Sega',
  'Bandai Namco Entertainment', 'Warner Bros. Games', 'Bethesda Softworks', 'Epic Games',
  'Valve Corporation') END AS flag
FROM names WHERE name IS NOT NULL AND name <> ''"""

# Release dates: the same accepted forms, tried in the same order.
RELEASE_DATE_SQL_EXPR = r"""coalesce(
  CASE WHEN regexp_matches(t, '^\d{1,2} [A-Za-z]{3,9}, \d{4}$') THEN coalesce(try_strptime(t, '%d %b, %Y'), try_strptime(t, '%d %B, %Y')) END,
  CASE WHEN regexp_matches(t, '^[A-Za-z]{3,9} \d{1,2}, \d{4}$') THEN coalesce(try_strptime(t, '%b %d, %Y'), try_strptime(t, '%B %d, %Y')) END,
  CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(t, '%Y-%m-%d') END,
  CASE WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(t, '%m/%d/%Y') END,
  CASE WHEN regexp_matches(t, '^[A-Za-z]{3,9} \d{4}$') THEN coalesce(try_strptime(t, '%b %Y'), try_strptime(t, '%B %Y')) END,
  CASE WHEN regexp_matches(t, '^\d{4}$') THEN try_strptime(t, '%Y') END)::DATE"""

STRIP_SQL = r"regexp_replace({0}, '^[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\pZ]+$', '', 'g')"

PARSE_RELEASE_DATES_SQL = f"""WITH s AS (SELECT app_id, {STRIP_SQL.format('release_date_text')} AS t FROM store_games),
d AS (SELECT app_id, {RELEASE_DATE_SQL_EXPR} AS release_date FROM s)
SELECT app_id, release_date, year(release_date)::INT AS year FROM d"""

FILTER_GAMES_SQL = f"""WITH {ENRICHED_CTE},
s AS (SELECT e.*, {STRIP_SQL.format('release_date_text')} AS t FROM e),
y AS (SELECT s.*, year({RELEASE_DATE_SQL_EXPR})::INT AS year FROM s)
SELECT app_id FROM y
WHERE coalesce(is_indie AND (coalesce(price_usd BETWEEN 0.0 AND 20.0, false) OR coalesce(is_free AND true, false))
  AND year BETWEEN 2010 AND 2030, false)"""
