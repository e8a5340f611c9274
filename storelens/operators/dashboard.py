"""Numbers behind the dashboards: KPIs, genre and tier tables, distributions, top lists.

The dashboard frame D (``labels.dashboard_frame``) is the indie games with
filled review counts and a 75-default rating.  Operators return small
DataFrames a front end can render; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.numeric import count_true, dollars_mean, pct
from storelens.operators.frames import combine_rows, exact_quantiles, top_ranked
from storelens.operators.labels import RELEASE_DATE_SQL_EXPR, STRIP_SQL, dashboard_frame
from storelens.operators.sql_common import (
    ENRICHED_CTE, GAMES_CTE, INDIE_EXACT_SQL, PLATFORM_COUNT_SQL, first_or_sql,
)

c = F.col

# DuckDB statement of D, the dashboard frame.
DASHBOARD_FRAME_CTE = GAMES_CTE + f""",
d0 AS (SELECT *, coalesce(positive_reviews, 0) AS positive, coalesce(negative_reviews, 0) AS negative
  FROM g WHERE {INDIE_EXACT_SQL}),
d AS (SELECT app_id, name, is_free, price_final::DOUBLE / 100 AS price_usd, price_final,
  positive::BIGINT AS positive, negative::BIGINT AS negative, (positive + negative)::BIGINT AS total,
  CASE WHEN positive + negative = 0 THEN 75.0 ELSE 100.0 * positive / (positive + negative) END::DOUBLE AS rating,
  {first_or_sql('genres', 'Unknown')} AS primary_genre,
  {first_or_sql('developers', 'Unknown')} AS primary_developer,
  {first_or_sql('publishers', 'Unknown')} AS primary_publisher,
  {PLATFORM_COUNT_SQL}::INT AS platform_count,
  CASE WHEN is_free THEN 'free' WHEN price_final <= 500 THEN 'low' WHEN price_final <= 1500 THEN 'mid'
    WHEN price_final <= 3000 THEN 'high' ELSE 'premium' END AS price_tier,
  CASE WHEN price_final = 0 THEN 'free' WHEN price_final <= 500 THEN 'low' WHEN price_final <= 1500 THEN 'mid'
    WHEN price_final <= 3000 THEN 'high' ELSE 'premium' END AS price_band,
  genres
  FROM d0)"""

DASHBOARD_FRAME_SQL = f"""WITH {DASHBOARD_FRAME_CTE}
SELECT app_id, name, is_free, price_usd, positive, negative, total, rating, primary_genre,
  primary_developer, primary_publisher, platform_count, price_tier FROM d"""

_TIER_ORDER_SQL = ("(CASE {0} WHEN 'free' THEN 0 WHEN 'low' THEN 1 WHEN 'mid' THEN 2 "
                   "WHEN 'high' THEN 3 ELSE 4 END)::INT")


def dashboard_with_band(games: DataFrame) -> DataFrame:
    """D plus the raw cents and the price band by price (free at $0)."""
    d = dashboard_frame(games, "price_final")
    return d.withColumn("price_band", R.tier_dashboard(c("price_final")))


# ------------------------------------------------------------------ dashboard kpis

def dashboard_kpis(frame: DataFrame, fx: float = 150.0) -> DataFrame:
    """Headline indicators over (a filtered) D, with yen conversions."""
    n = F.count(F.lit(1))
    paid = c("price_usd") > 0
    reviewed = c("total") > 0
    return frame.agg(
        n.alias("total_games"),
        count_true(c("is_free")).alias("free_games"),
        count_true(paid).alias("paid_games"),
        pct(count_true(c("is_free")), n).alias("free_pct"),
        F.avg(F.when(paid, c("price_usd"))).alias("avg_paid_price"),
        F.avg("price_usd").alias("avg_price"),
        F.median("price_usd").alias("median_price"),
        (F.avg("price_usd") * F.lit(float(fx))).alias("avg_price_yen"),
        (F.median("price_usd") * F.lit(float(fx))).alias("median_price_yen"),
        pct(count_true(reviewed), n).alias("reviewed_pct"),
        F.avg(F.when(reviewed, c("total"))).alias("avg_reviews_reviewed"),
        F.sum("total").cast("bigint").alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("platform_count").alias("avg_platforms"),
    )


DASHBOARD_KPIS_SQL = f"""WITH {DASHBOARD_FRAME_CTE}
SELECT count(*)::BIGINT AS total_games, count(*) FILTER (WHERE is_free)::BIGINT AS free_games,
  count(*) FILTER (WHERE price_usd > 0)::BIGINT AS paid_games,
  (100.0 * count(*) FILTER (WHERE is_free) / nullif(count(*), 0))::DOUBLE AS free_pct,
  avg(price_usd) FILTER (WHERE price_usd > 0)::DOUBLE AS avg_paid_price,
  avg(price_usd)::DOUBLE AS avg_price, quantile_cont(price_usd, 0.5)::DOUBLE AS median_price,
  (avg(price_usd) * 150.0)::DOUBLE AS avg_price_yen, (quantile_cont(price_usd, 0.5) * 150.0)::DOUBLE AS median_price_yen,
  (100.0 * count(*) FILTER (WHERE total > 0) / nullif(count(*), 0))::DOUBLE AS reviewed_pct,
  avg(total) FILTER (WHERE total > 0)::DOUBLE AS avg_reviews_reviewed,
  sum(total)::BIGINT AS total_reviews, avg(rating)::DOUBLE AS avg_rating,
  avg(platform_count)::DOUBLE AS avg_platforms
FROM d"""


# ------------------------------------------------------------------ genre reviews

def genre_reviews(games: DataFrame, min_games: int = 5, top: int = 10) -> DataFrame:
    d = dashboard_with_band(games).where(c("primary_genre") != "Indie")
    pos, neg = F.sum("positive"), F.sum("negative")
    grouped = d.groupBy("primary_genre").agg(
        F.count(F.lit(1)).alias("game_count"),
        dollars_mean(F.avg("price_final")).alias("avg_price"),
        F.bround(F.avg("platform_count"), 2).alias("avg_platforms"),
        pos.cast("bigint").alias("positive_sum"),
        neg.cast("bigint").alias("negative_sum"),
        (pos + neg).cast("bigint").alias("total_reviews"),
    ).where(c("game_count") >= min_games)
    grouped = grouped.withColumn(
        "rating", F.coalesce(F.try_divide(c("positive_sum").cast("double"), c("total_reviews")),
                             F.lit(0.0)))
    return grouped.orderBy(c("game_count").desc(), c("primary_genre").asc()).limit(top)


GENRE_REVIEWS_SQL = f"""WITH {DASHBOARD_FRAME_CTE}
SELECT primary_genre, count(*)::BIGINT AS game_count,
  (round_even((avg(price_final))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_platforms,
  sum(positive)::BIGINT AS positive_sum, sum(negative)::BIGINT AS negative_sum,
  sum(total)::BIGINT AS total_reviews,
  coalesce(sum(positive)::DOUBLE / nullif(sum(total), 0), 0.0)::DOUBLE AS rating
FROM d WHERE primary_genre <> 'Indie' GROUP BY primary_genre HAVING count(*) >= 5
ORDER BY game_count DESC, primary_genre LIMIT 10"""


# ------------------------------------------------------------------ tier competition

def tier_competition(games: DataFrame) -> DataFrame:
    d = dashboard_with_band(games)
    stats = d.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("game_count"),
        dollars_mean(F.avg("price_final")).alias("avg_price"),
        dollars_mean(F.median("price_final")).alias("median_price"),
        F.bround(F.max("price_usd"), 2).alias("max_price"),
        F.bround(F.min("price_usd"), 2).alias("min_price"),
        F.bround(F.avg("rating"), 2).alias("avg_rating"),
        F.bround(F.avg("total"), 2).alias("avg_reviews"),
    )
    stat_cols = ["avg_price", "median_price", "max_price", "min_price", "avg_rating", "avg_reviews"]
    return stats.dropna(subset=stat_cols).select(
        R.view_order(c("price_band")).alias("tier_order"), c("price_band").alias("price_tier"),
        "game_count", *stat_cols)


TIER_COMPETITION_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
s AS (SELECT price_band, count(*)::BIGINT AS game_count,
  (round_even((avg(price_final))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  (round_even((quantile_cont(price_final, 0.5))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS median_price,
  round_even((max(price_usd))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS max_price, round_even((min(price_usd))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS min_price,
  round_even((avg(rating))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating, round_even((avg(total))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_reviews
  FROM d GROUP BY price_band)
SELECT {_TIER_ORDER_SQL.format('price_band')} AS tier_order, price_band AS price_tier, game_count, avg_price,
  median_price, max_price, min_price, avg_rating, avg_reviews
FROM s WHERE avg_price IS NOT NULL AND median_price IS NOT NULL AND max_price IS NOT NULL
  AND min_price IS NOT NULL AND avg_rating IS NOT NULL AND avg_reviews IS NOT NULL"""


# ------------------------------------------------------------------ rating by tier

def _rating_summary(rows: DataFrame) -> DataFrame:
    """Count, means and five-number summary of ``rating`` for each ``price_tier``."""
    quartiles = exact_quantiles(rows, "price_tier", "rating", [0.25, 0.5, 0.75])
    return rows.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.bround(F.avg("rating"), 3).alias("avg_rating"),
        F.bround(F.avg("total"), 3).alias("avg_reviews"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ).join(quartiles, "price_tier").select(
        "price_tier", "game_count", "avg_rating", "avg_reviews", "min_rating",
        c("quantiles")[0].alias("q1_rating"), c("quantiles")[1].alias("median_rating"),
        c("quantiles")[2].alias("q3_rating"), "max_rating")


def rating_by_tier(games: DataFrame) -> DataFrame:
    """Ratings of reviewed games per price tier."""
    return _rating_summary(dashboard_with_band(games).where(c("total") > 0).select(
        c("price_band").alias("price_tier"), "rating", "total"))


def paid_rating_by_tier(games: DataFrame) -> DataFrame:
    """Smoothed ratings of reviewed games per band of paid prices; prices above $100 have no band."""
    return _rating_summary(dashboard_with_band(games).where(c("total") > 0).select(
        R.tier_cut(c("price_final")).alias("price_tier"), R.rating_smoothed(c("positive"), c("negative")).alias("rating"), "total",
    ).where(c("price_tier").isNotNull()))


RATING_BY_TIER_SQL = f"""WITH {DASHBOARD_FRAME_CTE}
SELECT price_band AS price_tier, count(*)::BIGINT AS game_count,
  round_even((avg(rating))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating, round_even((avg(total))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_reviews,
  min(rating)::DOUBLE AS min_rating, quantile_cont(rating, 0.25)::DOUBLE AS q1_rating,
  quantile_cont(rating, 0.5)::DOUBLE AS median_rating, quantile_cont(rating, 0.75)::DOUBLE AS q3_rating,
  max(rating)::DOUBLE AS max_rating
FROM d WHERE total > 0 GROUP BY price_band"""

PAID_RATING_BY_TIER_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
p AS (SELECT CASE WHEN price_final <= 500 THEN '$0-5' WHEN price_final <= 1000 THEN '$5-10' WHEN price_final <= 2000 THEN '$10-20'
    WHEN price_final <= 5000 THEN '$20-50' ELSE '$50+' END AS price_tier, total, 100.0 * positive / (total + 1) AS rating
  FROM d WHERE total > 0 AND price_final > 0 AND price_final <= 10000)
SELECT price_tier, count(*)::BIGINT AS game_count,
  round_even((avg(rating))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating, round_even((avg(total))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_reviews,
  min(rating)::DOUBLE AS min_rating, quantile_cont(rating, 0.25)::DOUBLE AS q1_rating,
  quantile_cont(rating, 0.5)::DOUBLE AS median_rating, quantile_cont(rating, 0.75)::DOUBLE AS q3_rating,
  max(rating)::DOUBLE AS max_rating
FROM p GROUP BY price_tier"""


# ------------------------------------------------------------------ histogram

def histogram(frame: DataFrame, column: str = "price_usd", bins: int = 20,
              segment: str | None = None, log: bool = False) -> DataFrame:
    """Equal-width bin counts from the minimum to the maximum, on shared edges.

    The two edges are one global aggregate, fetched as two numbers; every row
    then finds its bin arithmetically, and the counts are one grouped
    aggregate.  The bin grid comes from ``sequence(1, bins)`` per segment, so
    empty bins appear with 0 and no join forms pairs.
    """
    value = c(column).cast("double")
    seg = (F.coalesce(c(segment).cast("string"), F.lit("null")) if segment else F.lit("all"))
    rows = frame.select(seg.alias("segment"), value.alias("v")).where(c("v").isNotNull())
    if log:
        rows = rows.where(c("v") >= 0).withColumn("v", F.log10(F.lit(1.0) + c("v")))
    lo, hi = rows.agg(F.min("v"), F.max("v")).first()
    spark = frame.sparkSession
    if lo is None:
        return spark.createDataFrame([], "segment string, bin int, lower double, upper double, count bigint")
    lo_c, span = F.lit(float(lo)), F.lit(float(hi) - float(lo))
    raw_bin = (F.floor((c("v") - lo_c) / span * F.lit(float(bins))).cast("int") + 1) if hi > lo else F.lit(1)
    counts = (rows.select("segment", F.least(raw_bin, F.lit(bins)).alias("bin"))
              .groupBy("segment", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rows.select("segment").distinct().select(
        "segment", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = lo_c + (c("bin") - 1) * span / F.lit(float(bins))
    upper = lo_c + c("bin") * span / F.lit(float(bins))
    return (grid.join(counts, ["segment", "bin"], "left")
            .select("segment", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(c("count"), F.lit(0)).cast("bigint").alias("count")))


HISTOGRAM_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
v AS (SELECT price_usd AS v FROM d WHERE price_usd IS NOT NULL),
e AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN e.hi > e.lo THEN least(floor((v - e.lo) / ((e.hi - e.lo) / 20.0))::INT + 1, 20) ELSE 1 END AS bin
  FROM v, e),
cnt AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT range::INT AS bin FROM range(1, 21))
SELECT 'all' AS segment, grid.bin, (e.lo + (grid.bin - 1) * (e.hi - e.lo) / 20.0)::DOUBLE AS lower,
  (e.lo + grid.bin * (e.hi - e.lo) / 20.0)::DOUBLE AS upper, coalesce(n, 0)::BIGINT AS count
FROM grid CROSS JOIN e LEFT JOIN cnt ON cnt.bin = grid.bin WHERE EXISTS (SELECT 1 FROM v)"""


# ------------------------------------------------------------------ genre frequency

def genre_frequency(games: DataFrame, top: int = 10) -> DataFrame:
    d = games.where(R.indie_exact(c("genres")))
    g = d.select(F.explode(F.array_distinct("genres")).alias("genre")).where(c("genre").isNotNull())
    counts = g.groupBy("genre").agg(F.count(F.lit(1)).alias("game_count"))
    return top_ranked(counts, [c("game_count").desc(), c("genre").asc()], top).select(
        "rank", "genre", "game_count")


GENRE_FREQUENCY_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
x AS (SELECT unnest(list_distinct(genres)) AS genre FROM d)
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*)::BIGINT AS game_count
FROM x WHERE genre IS NOT NULL GROUP BY genre ORDER BY game_count DESC, genre LIMIT 10"""


def genre_combinations(games: DataFrame, top: int = 10) -> DataFrame:
    d = games.where(R.indie_exact(c("genres")) & (F.size("genres") >= 2))
    combos = d.select(F.array_join("genres", ", ").alias("combination"))
    counts = combos.groupBy("combination").agg(F.count(F.lit(1)).alias("game_count"))
    return top_ranked(counts, [c("game_count").desc(), c("combination").asc()], top).select(
        "rank", "combination", "game_count")


GENRE_COMBINATIONS_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
x AS (SELECT array_to_string(genres, ', ') AS combination FROM d WHERE len(genres) >= 2)
SELECT row_number() OVER (ORDER BY count(*) DESC, combination)::INT AS rank, combination,
  count(*)::BIGINT AS game_count
FROM x GROUP BY combination ORDER BY game_count DESC, combination LIMIT 10"""


# ------------------------------------------------------------------ price rating correlation

def price_rating_correlation(games: DataFrame, min_rows: int = 10) -> DataFrame:
    """Pearson r of price and rating over reviewed D rows (ANSI-safe, clamped to [-1, 1])."""
    d = dashboard_frame(games).where((c("total") > 0) & c("price_usd").isNotNull())
    cov = F.covar_samp("price_usd", "rating")
    den = F.stddev_samp("price_usd") * F.stddev_samp("rating")
    stats = d.agg(F.count(F.lit(1)).alias("n"),
                  F.try_divide(cov, F.when(den > 0, den)).alias("_r"))
    r = F.when(c("n") >= min_rows, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c("_r"))))
    return stats.select("n", r.alias("r")).withColumn(
        "status", F.when(c("n") < min_rows, F.lit("insufficient"))
        .when(c("r").isNull(), F.lit("undefined")).otherwise(F.lit("ok")))


PRICE_RATING_CORRELATION_SQL = f"""WITH {DASHBOARD_FRAME_CTE},
s AS (SELECT count(*)::BIGINT AS n,
  CASE WHEN stddev_samp(price_usd) * stddev_samp(rating) > 0
    THEN covar_samp(price_usd, rating) / (stddev_samp(price_usd) * stddev_samp(rating)) END AS r0
  FROM d WHERE total > 0 AND price_usd IS NOT NULL)
SELECT n, CASE WHEN n >= 10 THEN greatest(-1.0, least(1.0, r0)) END::DOUBLE AS r,
  CASE WHEN n < 10 THEN 'insufficient' WHEN r0 IS NULL THEN 'undefined' ELSE 'ok' END AS status FROM s"""


def monthly_releases(dated: DataFrame) -> DataFrame:
    """Releases per month; first and last release over all months.

    The overall range is a window over the per-month table (one row per
    month), not over the games.
    """
    months = dated.where(c("release_date").isNotNull()).groupBy(
        F.trunc("release_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("releases"),
        F.min("release_date").alias("_first"), F.max("release_date").alias("_last"))
    everything = Window.partitionBy()
    return months.select("month", "releases",
                         F.min("_first").over(everything).alias("first_release"),
                         F.max("_last").over(everything).alias("last_release"))


# ------------------------------------------------------------------ catalog status

def catalog_status(catalog: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    indie = count_true(F.coalesce(F.array_contains("genres", "Indie"), F.lit(False))
                       | F.coalesce(F.array_contains("genres", "indie"), F.lit(False)))
    reviewed = F.when(c("total_reviews") > 0, c("total_reviews"))
    price = F.when(c("price_final") > 0, c("price_final") / F.lit(100.0))
    overall = catalog.agg(
        total.alias("total"), indie.alias("indie"), pct(indie, total).alias("indie_pct"),
        F.count(reviewed).alias("reviewed"), F.avg(reviewed).alias("avg_reviews"),
        F.min(reviewed).alias("min_reviews"), F.max(reviewed).alias("max_reviews"),
        F.count(price).alias("priced"), F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
    )
    per_type = (catalog.groupBy(F.coalesce(c("type"), F.lit("null")).alias("k"))
                .agg(F.count(F.lit(1)).alias("v"))
                .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("per_type")))
    both = combine_rows(overall, per_type)
    stage = (F.when(c("total") < 100, F.lit("start")).when(c("total") < 500, F.lit("small"))
             .when(c("total") < 1000, F.lit("medium")).otherwise(F.lit("target_reached")))
    return both.select(
        "total", "indie", "indie_pct", "per_type", "reviewed", "avg_reviews", "min_reviews",
        "max_reviews", "priced", "avg_price", "min_price", "max_price", stage.alias("stage"),
        F.least(F.lit(100.0), c("total") / F.lit(10.0)).alias("progress_pct"))


CATALOG_STATUS_SQL = """WITH t AS (SELECT coalesce(type, 'null') AS k, count(*)::BIGINT AS v FROM store_games GROUP BY 1),
m AS (SELECT map_from_entries(list(struct_pack(k := k, v := v))) AS per_type FROM t),
o AS (SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE coalesce(list_contains(genres, 'Indie'), false) OR coalesce(list_contains(genres, 'indie'), false))::BIGINT AS indie,
  count(total_reviews) FILTER (WHERE total_reviews > 0)::BIGINT AS reviewed,
  avg(total_reviews) FILTER (WHERE total_reviews > 0)::DOUBLE AS avg_reviews,
  min(total_reviews) FILTER (WHERE total_reviews > 0)::BIGINT AS min_reviews,
  max(total_reviews) FILTER (WHERE total_reviews > 0)::BIGINT AS max_reviews,
  count(*) FILTER (WHERE price_final > 0)::BIGINT AS priced,
  avg(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS avg_price,
  min(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS min_price,
  max(price_final / 100.0) FILTER (WHERE price_final > 0)::DOUBLE AS max_price FROM store_games)
SELECT total, indie, (100.0 * indie / nullif(total, 0))::DOUBLE AS indie_pct, per_type, reviewed, avg_reviews,
  min_reviews, max_reviews, priced, avg_price, min_price, max_price,
  CASE WHEN total < 100 THEN 'start' WHEN total < 500 THEN 'small' WHEN total < 1000 THEN 'medium'
    ELSE 'target_reached' END AS stage, least(100.0, total / 10.0)::DOUBLE AS progress_pct
FROM o, m"""


def active_developers(catalog: DataFrame, min_games: int = 2, top: int = 10) -> DataFrame:
    rows = catalog.select(F.explode("developers").alias("developer"), "total_reviews").where(
        c("developer").isNotNull())
    grouped = rows.groupBy("developer").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("total_reviews").alias("avg_reviews"),
    ).where(c("game_count") >= min_games)
    ranked = top_ranked(grouped, [c("game_count").desc(), c("avg_reviews").desc_nulls_first(),
                                  c("developer").asc()], top)
    return ranked.select("rank", "developer", "game_count", "avg_reviews")


ACTIVE_DEVELOPERS_SQL = """WITH x AS (SELECT unnest(developers) AS developer, total_reviews FROM store_games),
grp AS (SELECT developer, count(*)::BIGINT AS game_count, avg(total_reviews)::DOUBLE AS avg_reviews
  FROM x WHERE developer IS NOT NULL GROUP BY developer HAVING count(*) >= 2)
SELECT row_number() OVER (ORDER BY game_count DESC, avg_reviews DESC NULLS FIRST, developer)::INT AS rank,
  developer, game_count, avg_reviews
FROM grp ORDER BY game_count DESC, avg_reviews DESC NULLS FIRST, developer LIMIT 10"""


# ------------------------------------------------------------------ top games

def top_games(games: DataFrame, by: str = "reviews", k: int = 10) -> DataFrame:
    measure = {"reviews": c("total"), "rating": c("rating"), "price": c("price_usd")}[by]
    d = dashboard_frame(games).select("app_id", "name", measure.cast("double").alias("value"))
    ranked = top_ranked(d.where(c("value").isNotNull()), [c("value").desc(), c("app_id").asc()], k)
    return ranked.select("rank", "app_id", "name", "value")


TOP_GAMES_SQL = f"""WITH {DASHBOARD_FRAME_CTE}
SELECT row_number() OVER (ORDER BY total DESC, app_id)::INT AS rank, app_id, name, total::DOUBLE AS value
FROM d WHERE total IS NOT NULL ORDER BY total DESC, app_id LIMIT 10"""


def latest_games(catalog: DataFrame, k: int = 5) -> DataFrame:
    rows = catalog.select(
        "app_id", "name",
        F.when(F.size("developers") > 0, F.get(c("developers"), 0)).alias("first_developer"),
        F.when(c("developers").isNull(), F.lit(0)).otherwise(F.size("developers")).cast("int")
        .alias("developer_count"),
        "created_at")
    ranked = top_ranked(rows, [c("created_at").desc_nulls_last(), c("app_id").desc()], k)
    return ranked.select("rank", "app_id", "name", "first_developer", "developer_count", "created_at")


LATEST_GAMES_SQL = """SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, app_id DESC)::INT AS rank,
  app_id, name, CASE WHEN len(developers) > 0 THEN developers[1] END AS first_developer,
  coalesce(len(developers), 0)::INT AS developer_count, created_at
FROM store_games ORDER BY created_at DESC NULLS LAST, app_id DESC LIMIT 5"""


def top_values(enriched: DataFrame, k: int = 10) -> DataFrame:
    counts = enriched.groupBy("primary_genre").agg(F.count(F.lit(1)).alias("game_count"))
    total = enriched.agg(F.count(F.lit(1))).scalar()
    return top_ranked(counts, [c("game_count").desc(), c("primary_genre").asc()], k).select(
        "rank", "primary_genre", "game_count", pct(c("game_count"), total).alias("share_pct"))


def genre_leaders(table: DataFrame) -> DataFrame:
    """For each measure of the genre table, the genre with the largest value."""
    measures = {"most_games": "game_count", "best_rating": "rating", "highest_price": "avg_price", "most_reviews": "total_reviews"}
    best = table.agg(*[
        F.min(F.when(c(col).isNotNull(), F.struct(
            (-c(col).cast("double")).alias("neg"), (-c("game_count")).alias("gc"), c("primary_genre").alias("g"),
            c(col).cast("double").alias("v")))).alias(name)
        for name, col in measures.items()])
    return best.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), c(name)["g"].alias("primary_genre"), c(name)["v"].alias("value"))
        for name in measures]))).where(c("value").isNotNull())


GENRE_LEADERS_SQL = f"""WITH gr AS ({GENRE_REVIEWS_SQL})
(SELECT 'most_games' AS measure, primary_genre, game_count::DOUBLE AS value FROM gr WHERE game_count IS NOT NULL
  ORDER BY game_count DESC, game_count DESC, primary_genre LIMIT 1)
UNION ALL (SELECT 'best_rating', primary_genre, rating FROM gr WHERE rating IS NOT NULL
  ORDER BY rating DESC, game_count DESC, primary_genre LIMIT 1)
UNION ALL (SELECT 'highest_price', primary_genre, avg_price FROM gr WHERE avg_price IS NOT NULL
  ORDER BY avg_price DESC, game_count DESC, primary_genre LIMIT 1)
UNION ALL (SELECT 'most_reviews', primary_genre, total_reviews::DOUBLE FROM gr WHERE total_reviews IS NOT NULL
  ORDER BY total_reviews DESC, game_count DESC, primary_genre LIMIT 1)"""


# ------------------------------------------------------------------ approximate quantiles

def review_quantiles_approx(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error at most n / accuracy) with exact counts.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so memory does not grow with the catalog.
    """
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    reviews = c("positive_reviews") + c("negative_reviews")
    price = F.when(c("price_final") > 0, c("price_final") / F.lit(100.0))
    row = games.agg(
        F.count(reviews).alias("n_r"),
        F.percentile_approx(reviews.cast("double"), probs, accuracy).alias("q_r"),
        F.count(price).alias("n_p"),
        F.percentile_approx(price, probs, accuracy).alias("q_p"),
    )
    def measure(name: str, n: str, q: str) -> DataFrame:
        return row.select(F.lit(name).alias("measure"), c(n).alias("n"),
                          *[c(q)[i].cast("double").alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])
    return measure("reviews", "n_r", "q_r").unionByName(measure("price", "n_p", "q_p"))


MONTHLY_RELEASES_SQL_TEMPLATE = """WITH {games},
s AS (SELECT {strip} AS t FROM g),
d AS (SELECT {date} AS release_date FROM s),
m AS (SELECT date_trunc('month', release_date)::DATE AS month, count(*)::BIGINT AS releases FROM d
  WHERE release_date IS NOT NULL GROUP BY 1)
SELECT month, releases, (SELECT min(release_date) FROM d) AS first_release,
  (SELECT max(release_date) FROM d) AS last_release FROM m"""

MONTHLY_RELEASES_SQL = MONTHLY_RELEASES_SQL_TEMPLATE.format(
    games=GAMES_CTE, strip=STRIP_SQL.format("release_date_text"), date=RELEASE_DATE_SQL_EXPR)

TOP_VALUES_SQL = f"""WITH {ENRICHED_CTE},
cnt AS (SELECT primary_genre, count(*)::BIGINT AS game_count FROM e GROUP BY primary_genre)
SELECT row_number() OVER (ORDER BY game_count DESC, primary_genre)::INT AS rank, primary_genre, game_count,
  (100.0 * game_count / sum(game_count) OVER ())::DOUBLE AS share_pct
FROM cnt ORDER BY game_count DESC, primary_genre LIMIT 10"""
