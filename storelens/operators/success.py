"""Success analyses: which tiers, price bands, genres and platform strategies succeed.

R, the reviewed indie games, is G where an element of genres contains 'Indie'
and p + n is at least 10 (a NULL count excludes the game).  "Successful" is
p >= 50 and p / (p + n) >= 0.8.  All aggregates combine map-side; the genre
breakdown explodes each game's genre list (bounded per game) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.numeric import count_true, dollars_mean, pct
from storelens.operators.frames import top_ranked
from storelens.operators.labels import enrich_with
from storelens.operators.sql_common import (
    ENRICHED_CTE, GAMES_CTE, INDIE_SUBSTRING_SQL, OF_SUM_SQL, PLATFORM_COUNT_SQL,
    SIX_BAND_ORDER_SQL, TIER_SIX_BAND_SQL,
)

c = F.col


def _plat() -> Column:
    return R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))


def _of_sum() -> Column:
    return R.rating_of_sum(c("positive_reviews"), c("negative_reviews"))


def is_successful() -> Column:
    return (c("positive_reviews") >= 50) & (_of_sum() >= 0.8)


def reviewed_indie(games: DataFrame) -> DataFrame:
    """R: indie (substring rule) games with at least 10 reviews."""
    p, n = c("positive_reviews"), c("negative_reviews")
    return games.where(R.indie_substring(c("genres")) & F.coalesce(p + n >= 10, F.lit(False)))


def _success_aggs() -> list[Column]:
    total = F.count(F.lit(1))
    succ = count_true(is_successful())
    return [
        total.alias("total_games"),
        succ.alias("successful_games"),
        F.bround(pct(succ, total), 1).alias("success_rate"),
        F.bround(F.avg(_of_sum()), 3).alias("avg_rating"),
        dollars_mean(F.avg("price_final")).alias("avg_price"),
    ]


# ------------------------------------------------------------------ success tiers

def success_tiers(games: DataFrame) -> DataFrame:
    tier = R.success_tier(c("positive_reviews"), c("negative_reviews"))
    rows = games.select(tier.alias("tier"), "price_final", "positive_reviews", "negative_reviews",
                        _plat().alias("platform_count"),
                        R.indie_substring(c("genres")).alias("indie")).where(c("tier").isNotNull())
    n = F.count(F.lit(1))
    return rows.groupBy("tier").agg(
        n.alias("game_count"),
        dollars_mean(F.avg("price_final")).alias("avg_price"),
        F.bround(F.avg("platform_count"), 1).alias("avg_platforms"),
        F.bround(pct(count_true(c("indie")), n), 1).alias("indie_pct"),
        F.bround(F.avg(_of_sum()), 3).alias("avg_rating"),
    ).select(R.success_tier_order(c("tier")).alias("tier_order"), "tier", "game_count",
             "avg_price", "avg_platforms", "indie_pct", "avg_rating")


SUCCESS_TIERS_SQL = f"""WITH {GAMES_CTE},
t AS (SELECT *, CASE WHEN NOT coalesce(positive_reviews + negative_reviews >= 10, false) THEN NULL
    WHEN {OF_SUM_SQL} >= 0.9 AND positive_reviews >= 100 THEN 'Highly Successful'
    WHEN {OF_SUM_SQL} >= 0.8 AND positive_reviews >= 50 THEN 'Successful'
    WHEN {OF_SUM_SQL} >= 0.7 AND positive_reviews >= 20 THEN 'Moderately Successful'
    ELSE 'Below Average' END AS tier FROM g)
SELECT (CASE tier WHEN 'Highly Successful' THEN 0 WHEN 'Successful' THEN 1
    WHEN 'Moderately Successful' THEN 2 ELSE 3 END)::INT AS tier_order,
  tier, count(*)::BIGINT AS game_count,
  (round_even((avg(price_final))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  round_even((avg({PLATFORM_COUNT_SQL}))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS avg_platforms,
  round_even((100.0 * count(*) FILTER (WHERE {INDIE_SUBSTRING_SQL}) / count(*))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS indie_pct,
  round_even((avg({OF_SUM_SQL}))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
FROM t WHERE tier IS NOT NULL GROUP BY tier"""

REVIEWED_INDIE_CTE = (GAMES_CTE + f""",
r AS (SELECT *, {OF_SUM_SQL} AS rr,
  positive_reviews >= 50 AND {OF_SUM_SQL} >= 0.8 AS ok FROM g
  WHERE {INDIE_SUBSTRING_SQL} AND coalesce(positive_reviews + negative_reviews >= 10, false))""")

_SUCCESS_SQL_AGGS = """count(*)::BIGINT AS total_games, count(*) FILTER (WHERE ok)::BIGINT AS successful_games,
  round_even((100.0 * count(*) FILTER (WHERE ok) / count(*))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS success_rate,
  round_even((avg(rr))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating,
  (round_even((avg(price_final))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price"""


# ------------------------------------------------------------------ success by price

def success_by_price(games: DataFrame) -> DataFrame:
    r = reviewed_indie(games).withColumn("price_tier", R.tier_six_band(c("price_final")))
    p, n = c("positive_reviews"), c("negative_reviews")
    return r.groupBy("price_tier").agg(
        *_success_aggs(), F.bround(F.avg(p + n), 0).alias("avg_total_reviews"),
    ).select(R.six_band_order(c("price_tier")).alias("tier_order"), "price_tier", "total_games",
             "successful_games", "success_rate", "avg_rating", "avg_price", "avg_total_reviews")


SUCCESS_BY_PRICE_SQL = f"""WITH {REVIEWED_INDIE_CTE},
x AS (SELECT *, {TIER_SIX_BAND_SQL} AS price_tier FROM r)
SELECT {SIX_BAND_ORDER_SQL.format('price_tier')}::INT AS tier_order, price_tier, {_SUCCESS_SQL_AGGS},
  round_even((avg(positive_reviews + negative_reviews))::VARCHAR::DECIMAL(38, 12), 0)::DOUBLE AS avg_total_reviews
FROM x GROUP BY price_tier"""


# ------------------------------------------------------------------ success by genre

def success_by_genre(games: DataFrame, min_games: int = 5, top: int = 15) -> DataFrame:
    r = reviewed_indie(games).select(F.explode("genres").alias("genre"), "price_final",
                                     "positive_reviews", "negative_reviews")
    total = F.count(F.lit(1))
    grouped = r.groupBy("genre").agg(
        *_success_aggs(),
        F.bround(F.avg("positive_reviews"), 0).alias("avg_positive"),
        F.try_divide(count_true(is_successful()).cast("double"), total).alias("_rate"),
    ).where(c("total_games") >= min_games)
    ranked = top_ranked(grouped, [c("_rate").desc(), c("total_games").desc(), c("genre").asc()], top)
    return ranked.select("rank", "genre", "total_games", "successful_games", "success_rate",
                         "avg_rating", "avg_price", "avg_positive")


SUCCESS_BY_GENRE_SQL = f"""WITH {REVIEWED_INDIE_CTE},
x AS (SELECT unnest(genres) AS genre, price_final, positive_reviews, negative_reviews, rr, ok FROM r),
grp AS (SELECT genre, {_SUCCESS_SQL_AGGS},
  round_even((avg(positive_reviews))::VARCHAR::DECIMAL(38, 12), 0)::DOUBLE AS avg_positive,
  count(*) FILTER (WHERE ok)::DOUBLE / count(*) AS rate
  FROM x GROUP BY genre HAVING count(*) >= 5)
SELECT row_number() OVER (ORDER BY rate DESC, total_games DESC, genre)::INT AS rank, genre, total_games,
  successful_games, success_rate, avg_rating, avg_price, avg_positive
FROM grp ORDER BY rate DESC, total_games DESC, genre LIMIT 15"""


# ------------------------------------------------------------------ success by platform

def success_by_platform(games: DataFrame) -> DataFrame:
    strategy = R.platform_strategy(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
    r = reviewed_indie(games).select(strategy.alias("strategy"), "price_final", "positive_reviews",
                                     "negative_reviews", _plat().alias("platform_count"))
    return r.where(c("strategy") != "Other").groupBy("strategy").agg(
        *_success_aggs(), F.bround(F.avg("platform_count"), 1).alias("avg_platforms"),
    )


SUCCESS_BY_PLATFORM_SQL = f"""WITH {REVIEWED_INDIE_CTE},
f AS (SELECT *, coalesce(platforms_windows, false) AS w, coalesce(platforms_mac, false) AS m,
  coalesce(platforms_linux, false) AS l FROM r),
x AS (SELECT *, CASE WHEN w AND NOT m AND NOT l THEN 'Windows Only' WHEN w AND m AND NOT l THEN 'Windows + Mac'
  WHEN w::INT + m::INT + l::INT >= 2 THEN 'Multi-Platform' ELSE 'Other' END AS strategy,
  w::INT + m::INT + l::INT AS pc FROM f)
SELECT strategy, {_SUCCESS_SQL_AGGS}, round_even((avg(pc))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS avg_platforms
FROM x WHERE strategy <> 'Other' GROUP BY strategy"""


# ------------------------------------------------------------------ reviewed performance

def reviewed_performance(games: DataFrame, min_games: int = 2, top_genres: int = 5) -> DataFrame:
    """Overall, per primary genre and per price category, in one scan (grouping sets)."""
    rows = enrich_with(games, "total_reviews", "positive_reviews").where(
        c("is_indie") & (c("total_reviews") > 0)).withColumn(
        "of_total", R.rating_of_total(c("positive_reviews"), c("total_reviews")))
    sets = rows.groupingSets([[], ["primary_genre"], ["price_category"]],
                             "primary_genre", "price_category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("game_count"),
        F.avg("total_reviews").alias("_avg_reviews"),
        F.avg("of_total").alias("_avg_rating"),
    )
    level = (F.when(c("_gid") == 3, F.lit("overall"))
             .when(c("_gid") == 1, F.lit("genre")).otherwise(F.lit("tier")))
    grp = F.when(c("_gid") == 1, c("primary_genre")).when(c("_gid") == 2, c("price_category"))
    labelled = sets.select(level.alias("level"), grp.alias("grp"), "game_count",
                           "_avg_reviews", "_avg_rating")
    genre_rank = F.row_number().over(
        Window.partitionBy("level").orderBy(c("_avg_reviews").desc(), c("grp").asc()))
    genres = (labelled.where((c("level") == "genre") & (c("game_count") >= min_games))
              .withColumn("_r", genre_rank).where(c("_r") <= top_genres).drop("_r"))
    out = labelled.where(c("level") != "genre").unionByName(genres)
    return out.select("level", "grp", "game_count",
                      F.bround(c("_avg_reviews"), 2).alias("avg_reviews"),
                      F.bround(c("_avg_rating"), 2).alias("avg_rating"))


REVIEWED_PERFORMANCE_SQL = f"""WITH {ENRICHED_CTE},
x AS (SELECT *, coalesce(CASE WHEN coalesce(total_reviews, 0) = 0 THEN NULL
    ELSE coalesce(positive_reviews, 0)::DOUBLE / total_reviews END, 0.0) AS of_total
  FROM e WHERE is_indie AND total_reviews > 0),
ov AS (SELECT 'overall' AS level, NULL::VARCHAR AS grp, count(*)::BIGINT AS game_count,
  avg(total_reviews) AS ar, avg(of_total) AS rt FROM x),
ge AS (SELECT 'genre' AS level, primary_genre AS grp, count(*)::BIGINT AS game_count,
  avg(total_reviews) AS ar, avg(of_total) AS rt FROM x GROUP BY primary_genre HAVING count(*) >= 2
  ORDER BY ar DESC, grp LIMIT 5),
ti AS (SELECT 'tier' AS level, price_category AS grp, count(*)::BIGINT AS game_count,
  avg(total_reviews) AS ar, avg(of_total) AS rt FROM x GROUP BY price_category)
SELECT level, grp, game_count, round_even((ar)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_reviews, round_even((rt)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
FROM (SELECT * FROM ov UNION ALL SELECT * FROM ge UNION ALL SELECT * FROM ti)"""


# ------------------------------------------------------------------ hit rate

def hit_rate(games: DataFrame) -> DataFrame:
    hit = R.success_hit(c("positive_reviews"), c("negative_reviews"))
    total = F.count(F.lit(1))
    return games.agg(total.alias("total_games"), count_true(hit).alias("hit_games"),
                     pct(count_true(hit), total).alias("hit_pct"))


HIT_RATE_SQL = f"""WITH {GAMES_CTE},
h AS (SELECT coalesce(CASE WHEN positive_reviews + negative_reviews + 1 = 0 THEN NULL
    ELSE 100.0 * positive_reviews / (positive_reviews + negative_reviews + 1) END >= 85
    AND positive_reviews + negative_reviews >= 100, false) AS hit FROM g)
SELECT count(*)::BIGINT AS total_games, count(*) FILTER (WHERE hit)::BIGINT AS hit_games,
  (100.0 * count(*) FILTER (WHERE hit) / nullif(count(*), 0))::DOUBLE AS hit_pct FROM h"""


# ------------------------------------------------------------------ best strategies

def best_strategies(by_price: DataFrame, by_genre: DataFrame, by_platform: DataFrame) -> DataFrame:
    """The label with the best success rate per dimension; ties go to the first in order."""
    def best(df: DataFrame, dimension: str, label: str, key: Column) -> DataFrame:
        packed = F.struct((-c("success_rate")).alias("neg"), key.alias("key"),
                          c(label).alias("choice"), c("success_rate").alias("rate"))
        return (df.agg(F.min(packed).alias("b"))
                .select(F.lit(dimension).alias("dimension"), c("b.choice").alias("choice"),
                        c("b.rate").alias("success_rate"))
                .where(c("choice").isNotNull()))

    return (best(by_price, "price_band", "price_tier", c("tier_order").cast("string"))
            .unionByName(best(by_genre, "genre", "genre", F.lpad(c("rank").cast("string"), 10, "0")))
            .unionByName(best(by_platform, "platform", "strategy", c("strategy"))))


BEST_STRATEGIES_SQL = f"""WITH p AS ({SUCCESS_BY_PRICE_SQL}),
gq AS ({SUCCESS_BY_GENRE_SQL}),
pl AS ({SUCCESS_BY_PLATFORM_SQL})
(SELECT 'price_band' AS dimension, price_tier AS choice, success_rate FROM p
  ORDER BY success_rate DESC, tier_order LIMIT 1)
UNION ALL (SELECT 'genre', genre, success_rate FROM gq ORDER BY success_rate DESC, rank LIMIT 1)
UNION ALL (SELECT 'platform', strategy, success_rate FROM pl ORDER BY success_rate DESC, strategy LIMIT 1)"""
