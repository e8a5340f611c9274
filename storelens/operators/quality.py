"""Table-level data quality of the catalog: profiles, distribution, freshness, invariants.

Each profile is one pass: a single global aggregate of conditional counts,
which Spark computes as per-task partial sums merged in one small final task.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.numeric import count_true
from storelens.operators.frames import combine_rows, exact_quantiles
from storelens.operators.sql_common import GAMES_CTE, OF_SUM_SQL

c = F.col


def _empty_or_null(arr: Column) -> Column:
    return arr.isNull() | (F.size(arr) == 0)


def _ts(now: datetime) -> Column:
    """A wall-clock literal, independent of the session time zone."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ------------------------------------------------------------------ quality issues

QUALITY_ISSUES = ["missing_names", "missing_genres", "missing_developers", "negative_prices",
                  "extreme_prices", "negative_reviews"]


def quality_profile(games: DataFrame) -> DataFrame:
    p, n = c("positive_reviews"), c("negative_reviews")
    paid = F.when(c("price_final") > 0, c("price_final") / F.lit(100.0))
    prof = games.agg(
        F.count(F.lit(1)).alias("total_games"),
        count_true(c("name").isNull() | (c("name") == "")).alias("missing_names"),
        count_true(_empty_or_null(c("genres"))).alias("missing_genres"),
        count_true(_empty_or_null(c("developers"))).alias("missing_developers"),
        count_true(c("price_final").isNull()).alias("missing_prices"),
        count_true(c("price_final") < 0).alias("negative_prices"),
        count_true(c("price_final") > 10000).alias("extreme_prices"),
        count_true(p.isNull()).alias("missing_positive"),
        count_true(n.isNull()).alias("missing_negative"),
        count_true((p < 0) | (n < 0)).alias("negative_review_rows"),
        count_true(c("created_at").isNull()).alias("missing_timestamps"),
        F.count_distinct("app_id").alias("unique_app_ids"),
        F.avg(paid).alias("avg_price"),
        F.stddev_samp(paid).alias("price_stddev"),
    )
    N = c("total_games").cast("double")
    terms = [
        1 - c("missing_names") / N, 1 - c("missing_genres") / N, 1 - c("missing_developers") / N,
        1 - (c("negative_prices") + c("extreme_prices")) / N,
        1 - (c("missing_positive") + c("missing_negative")) / (2 * N),
        c("unique_app_ids") / N,
    ]
    score = F.when(c("total_games") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * sum(terms[1:], terms[0]) / F.lit(6.0), 1))
    counters = ["missing_names", "missing_genres", "missing_developers", "negative_prices",
                "extreme_prices", "negative_review_rows"]
    issues = F.filter(F.array(*[F.when(c(k) > 0, F.lit(code)) for k, code in zip(counters, QUALITY_ISSUES)]),
                      lambda x: x.isNotNull())
    return prof.select("*", score.alias("score"), issues.alias("issues"))


QUALITY_PROFILE_SQL = f"""WITH {GAMES_CTE},
p AS (SELECT count(*)::BIGINT AS total_games,
  count(*) FILTER (WHERE name IS NULL OR name = '')::BIGINT AS missing_names,
  count(*) FILTER (WHERE genres IS NULL OR len(genres) = 0)::BIGINT AS missing_genres,
  count(*) FILTER (WHERE developers IS NULL OR len(developers) = 0)::BIGINT AS missing_developers,
  count(*) FILTER (WHERE price_final IS NULL)::BIGINT AS missing_prices,
  count(*) FILTER (WHERE price_final < 0)::BIGINT AS negative_prices,
  count(*) FILTER (WHERE price_final > 10000)::BIGINT AS extreme_prices,
  count(*) FILTER (WHERE positive_reviews IS NULL)::BIGINT AS missing_positive,
  count(*) FILTER (WHERE negative_reviews IS NULL)::BIGINT AS missing_negative,
  count(*) FILTER (WHERE positive_reviews < 0 OR negative_reviews < 0)::BIGINT AS negative_review_rows,
  count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS missing_timestamps,
  count(DISTINCT app_id)::BIGINT AS unique_app_ids,
  avg(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS avg_price,
  stddev_samp(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS price_stddev
  FROM g)
SELECT *, CASE WHEN total_games = 0 THEN 0.0 ELSE round_even((100.0 * ((1 - missing_names / total_games::DOUBLE)
  + (1 - missing_genres / total_games::DOUBLE) + (1 - missing_developers / total_games::DOUBLE)
  + (1 - (negative_prices + extreme_prices) / total_games::DOUBLE)
  + (1 - (missing_positive + missing_negative) / (2.0 * total_games))
  + unique_app_ids / total_games::DOUBLE) / 6.0)::VARCHAR::DECIMAL(38, 12), 1) END::DOUBLE AS score,
  list_filter([CASE WHEN missing_names > 0 THEN 'missing_names' END,
    CASE WHEN missing_genres > 0 THEN 'missing_genres' END,
    CASE WHEN missing_developers > 0 THEN 'missing_developers' END,
    CASE WHEN negative_prices > 0 THEN 'negative_prices' END,
    CASE WHEN extreme_prices > 0 THEN 'extreme_prices' END,
    CASE WHEN negative_review_rows > 0 THEN 'negative_reviews' END], lambda x: x IS NOT NULL) AS issues
FROM p"""


# ------------------------------------------------------------------ quick quality

def quick_quality(games: DataFrame) -> DataFrame:
    prof = games.agg(
        F.count(F.lit(1)).alias("total_games"),
        count_true(c("name").isNull() | (c("name") == "")).alias("missing_names"),
        count_true(c("genres").isNull()).alias("missing_genres"),
        count_true(c("price_final").isNull()).alias("missing_prices"),
    )
    missing = c("missing_names") + c("missing_genres") + c("missing_prices")
    score = F.when(c("total_games") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * (1 - missing / (3.0 * c("total_games"))), 1))
    return prof.select("*", score.alias("score"))


QUICK_QUALITY_SQL = f"""WITH {GAMES_CTE},
p AS (SELECT count(*)::BIGINT AS total_games,
  count(*) FILTER (WHERE name IS NULL OR name = '')::BIGINT AS missing_names,
  count(*) FILTER (WHERE genres IS NULL)::BIGINT AS missing_genres,
  count(*) FILTER (WHERE price_final IS NULL)::BIGINT AS missing_prices FROM g)
SELECT *, CASE WHEN total_games = 0 THEN 0.0 ELSE round_even((100.0 * (1 - (missing_names + missing_genres
  + missing_prices) / (3.0 * total_games)))::VARCHAR::DECIMAL(38, 12), 1) END::DOUBLE AS score FROM p"""


# ------------------------------------------------------------------ distribution profile

def distribution_profile(games: DataFrame) -> DataFrame:
    paid = F.when(c("price_final") > 0, c("price_final") / F.lit(100.0))
    reviews = c("positive_reviews") + c("negative_reviews")
    prof = games.agg(
        F.min(paid).alias("min_price"), F.max(paid).alias("max_price"), F.avg(paid).alias("avg_price"),
        F.percentile(paid, [0.25, 0.5, 0.75]).alias("_q"),
        F.min(reviews).alias("min_reviews"), F.max(reviews).alias("max_reviews"),
        F.avg(reviews).alias("avg_reviews"),
        count_true(reviews == 0).alias("zero_reviews"),
        count_true(c("platforms_windows")).alias("windows_count"),
        count_true(c("platforms_mac")).alias("mac_count"),
        count_true(c("platforms_linux")).alias("linux_count"),
        F.count(F.lit(1)).alias("total_games"),
    )
    # Review totals have many different values, prices few.
    middle = exact_quantiles(games.select(F.lit("all").alias("games"), reviews.alias("reviews")), "games", "reviews", [0.5])
    prof = combine_rows(prof, middle.select(c("quantiles")[0].alias("median_reviews")))
    q1, q3 = c("_q")[0], c("_q")[2]
    total = c("total_games")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return prof.select(
        "min_price", "max_price", "avg_price", q1.alias("q1_price"), c("_q")[1].alias("median_price"),
        q3.alias("q3_price"), c("min_reviews").cast("bigint").alias("min_reviews"),
        c("max_reviews").cast("bigint").alias("max_reviews"), "avg_reviews", "median_reviews",
        "zero_reviews", "windows_count", "mac_count", "linux_count", "total_games",
        flag(c("max_price") - c("min_price") > 1000).alias("wide_price_range"),
        flag(c("max_price") > q3 + 1.5 * (q3 - q1)).alias("price_outlier"),
        flag((total > 0) & (c("zero_reviews") / total > 0.8)).alias("low_review_coverage"),
        flag((total > 0) & (c("windows_count") / total < 0.5)).alias("low_windows"),
    )


DISTRIBUTION_PROFILE_SQL = f"""WITH {GAMES_CTE},
p AS (SELECT min(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS min_price,
  max(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS max_price,
  avg(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS avg_price,
  quantile_cont(price_final / 100.0, 0.25) FILTER (WHERE price_final > 0)::DOUBLE AS q1_price,
  quantile_cont(price_final / 100.0, 0.5) FILTER (WHERE price_final > 0)::DOUBLE AS median_price,
  quantile_cont(price_final / 100.0, 0.75) FILTER (WHERE price_final > 0)::DOUBLE AS q3_price,
  min(positive_reviews + negative_reviews)::BIGINT AS min_reviews,
  max(positive_reviews + negative_reviews)::BIGINT AS max_reviews,
  avg(positive_reviews + negative_reviews)::DOUBLE AS avg_reviews,
  quantile_cont(positive_reviews + negative_reviews, 0.5)::DOUBLE AS median_reviews,
  count(*) FILTER (WHERE positive_reviews + negative_reviews = 0)::BIGINT AS zero_reviews,
  count(*) FILTER (WHERE platforms_windows)::BIGINT AS windows_count,
  count(*) FILTER (WHERE platforms_mac)::BIGINT AS mac_count,
  count(*) FILTER (WHERE platforms_linux)::BIGINT AS linux_count,
  count(*)::BIGINT AS total_games FROM g)
SELECT *, coalesce(max_price - min_price > 1000, false) AS wide_price_range,
  coalesce(max_price > q3_price + 1.5 * (q3_price - q1_price), false) AS price_outlier,
  coalesce(total_games > 0 AND zero_reviews / total_games::DOUBLE > 0.8, false) AS low_review_coverage,
  coalesce(total_games > 0 AND windows_count / total_games::DOUBLE < 0.5, false) AS low_windows
FROM p"""


# ------------------------------------------------------------------ freshness

def freshness(games: DataFrame, now: datetime) -> DataFrame:
    ts, t = c("created_at"), _ts(now)
    month_start = F.date_trunc("month", t).cast("timestamp_ntz")
    prof = games.agg(
        F.min(ts).alias("oldest"), F.max(ts).alias("newest"),
        count_true(ts > t - F.expr("INTERVAL 1 DAY")).alias("last_day"),
        count_true(ts > t - F.expr("INTERVAL 7 DAYS")).alias("last_week"),
        count_true((ts >= month_start) & (ts <= t)).alias("this_month"),
        F.count(F.lit(1)).alias("total_games"),
    )
    return prof.select(
        "*",
        F.coalesce((c("total_games") > 0) & (c("last_week") / c("total_games") < 0.1), F.lit(False))
        .alias("stale_week"),
        ((c("last_day") == 0) & (c("total_games") > 100)).alias("no_recent"),
    )


def freshness_sql(now: datetime) -> str:
    t = f"TIMESTAMP '{now:%Y-%m-%d %H:%M:%S}'"
    return f"""WITH {GAMES_CTE},
p AS (SELECT min(created_at) AS oldest, max(created_at) AS newest,
  count(*) FILTER (WHERE created_at > {t} - INTERVAL 1 DAY)::BIGINT AS last_day,
  count(*) FILTER (WHERE created_at > {t} - INTERVAL 7 DAY)::BIGINT AS last_week,
  count(*) FILTER (WHERE created_at >= date_trunc('month', {t}) AND created_at <= {t})::BIGINT AS this_month,
  count(*)::BIGINT AS total_games FROM g)
SELECT *, coalesce(total_games > 0 AND last_week / total_games::DOUBLE < 0.1, false) AS stale_week,
  (last_day = 0 AND total_games > 100) AS no_recent FROM p"""


# ------------------------------------------------------------------ quality actions

def quality_actions(profile: DataFrame, distribution: DataFrame, fresh: DataFrame) -> DataFrame:
    """Action codes from the three one-row results, as rows."""
    rules = [
        (profile, {
            "improve_quality": c("score") < 80,
            "fill_missing": (c("missing_names") > 0) | (c("missing_genres") > 0) | (c("missing_developers") > 0),
            "fix_negative": (c("negative_prices") > 0) | (c("negative_review_rows") > 0)}),
        (distribution, {
            "review_price_range": c("wide_price_range") | c("price_outlier"),
            "review_coverage": c("low_review_coverage") | c("low_windows")}),
        (fresh, {"refresh_collection": c("stale_week"), "check_collector": c("no_recent")}),
    ]
    return reduce(DataFrame.unionByName, [
        frame.select(F.explode(F.array_compact(F.array(*[F.when(due, F.lit(code)) for code, due in codes.items()]))).alias("code"))
        for frame, codes in rules])


def quality_actions_sql(now: datetime) -> str:
    return f"""WITH qp AS ({QUALITY_PROFILE_SQL}), dp AS ({DISTRIBUTION_PROFILE_SQL}), fr AS ({freshness_sql(now)})
SELECT 'improve_quality' AS code FROM qp WHERE score < 80
UNION ALL SELECT 'fill_missing' FROM qp WHERE missing_names > 0 OR missing_genres > 0 OR missing_developers > 0
UNION ALL SELECT 'fix_negative' FROM qp WHERE negative_prices > 0 OR negative_review_rows > 0
UNION ALL SELECT 'review_price_range' FROM dp WHERE wide_price_range OR price_outlier
UNION ALL SELECT 'review_coverage' FROM dp WHERE low_review_coverage OR low_windows
UNION ALL SELECT 'refresh_collection' FROM fr WHERE stale_week
UNION ALL SELECT 'check_collector' FROM fr WHERE no_recent"""


# ------------------------------------------------------------------ invariants

def invariants(catalog: DataFrame) -> DataFrame:
    """Violation counts per check, from one aggregate unpivoted into rows."""
    p, n, t = c("positive_reviews"), c("negative_reviews"), c("total_reviews")
    score = c("recommendation_score")
    checks = {
        "duplicate_keys": F.count(F.lit(1)) - F.count_distinct("app_id"),
        "negative_price": count_true(c("price_final") < 0),
        "final_above_initial": count_true(c("price_final") > c("price_initial")),
        "reviews_above_total": count_true(p + n > t),
        "rating_out_of_range": count_true((score < 0) | (score > 100)),
    }
    for col in catalog.columns:
        checks[f"complete:{col}"] = F.count(F.lit(1)) - F.count(c(f"`{col}`"))
    names = list(checks)
    safe = [f"c{i}" for i in range(len(names))]
    row = catalog.agg(*[expr.cast("bigint").alias(s) for expr, s in zip(checks.values(), safe)])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), c(s).alias("violations")) for name, s in zip(names, safe)
    ])).alias("x"))
    return stacked.select("x.check", "x.violations", (c("x.violations") == 0).alias("passed"))


def invariants_sql(columns: list[str]) -> str:
    parts = [
        "SELECT 'duplicate_keys' AS \"check\", (count(*) - count(DISTINCT app_id))::BIGINT AS violations FROM store_games",
        "SELECT 'negative_price', count(*) FILTER (WHERE price_final < 0) FROM store_games",
        "SELECT 'final_above_initial', count(*) FILTER (WHERE price_final > price_initial) FROM store_games",
        "SELECT 'reviews_above_total', count(*) FILTER (WHERE positive_reviews + negative_reviews > total_reviews) FROM store_games",
        "SELECT 'rating_out_of_range', count(*) FILTER (WHERE recommendation_score < 0 OR recommendation_score > 100) FROM store_games",
    ]
    parts += [f"SELECT 'complete:{col}', count(*) - count(\"{col}\") FROM store_games" for col in columns]
    body = "\nUNION ALL ".join(parts)
    return f'SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM ({body})'


# ------------------------------------------------------------------ outliers

def outliers(games: DataFrame) -> DataFrame:
    """Paid games beyond the IQR fence of paid prices, and niche well-rated titles.

    The quartiles are one global aggregate, fetched as two numbers, so every
    row is tested against literals.
    """
    price = c("price_final") / F.lit(100.0)
    q = games.where(c("price_final") > 0).agg(F.percentile(price, [0.25, 0.75]).alias("q")).first()["q"]
    q1, q3 = (q[0], q[1]) if q else (None, None)
    upper = F.lit(q3 + 1.5 * (q3 - q1) if q else None).cast("double")
    lower = F.lit(q1 - 1.5 * (q3 - q1) if q else None).cast("double")
    p, n = c("positive_reviews"), c("negative_reviews")
    of_sum = R.rating_of_sum(p, n)
    rows = games.select("app_id", price.alias("price"), c("price_final"), of_sum.alias("of_sum"),
                        (p + n).alias("reviews"))
    paid = c("price_final") > 0
    kinds = F.array(
        F.when(paid & (c("price") > upper), F.struct(F.lit("price_high").alias("kind"), c("price").alias("value"))),
        F.when(paid & (c("price") < lower), F.struct(F.lit("price_low").alias("kind"), c("price").alias("value"))),
        F.when((c("of_sum") >= 0.8) & c("reviews").between(1, 200),
               F.struct(F.lit("niche").alias("kind"), c("of_sum").alias("value"))),
    )
    return rows.select("app_id", F.inline(F.filter(kinds, lambda x: x.isNotNull())))


OUTLIERS_SQL = f"""WITH {GAMES_CTE},
f AS (SELECT quantile_cont(price_final / 100.0, 0.25) AS q1, quantile_cont(price_final / 100.0, 0.75) AS q3
  FROM g WHERE price_final > 0),
x AS (SELECT app_id, price_final, price_final / 100.0 AS price, {OF_SUM_SQL} AS of_sum,
  positive_reviews + negative_reviews AS reviews FROM g)
SELECT app_id, 'price_high' AS kind, price::DOUBLE AS value FROM x, f WHERE price_final > 0 AND price > q3 + 1.5 * (q3 - q1)
UNION ALL SELECT app_id, 'price_low', price::DOUBLE FROM x, f WHERE price_final > 0 AND price < q1 - 1.5 * (q3 - q1)
UNION ALL SELECT app_id, 'niche', of_sum::DOUBLE FROM x WHERE of_sum >= 0.8 AND reviews BETWEEN 1 AND 200"""
