"""Market analyses of the games: size, pricing, genres, platforms, developers.

Every operator is a grouped or global aggregate over the enriched games, which
Spark runs as a map-side partial aggregate plus a final aggregate; groups are
few (genres, tiers, platform counts), so the final stage is small.  Exact
medians and quartiles use ``percentile``, which keeps a value-to-count map per
group; prices take few distinct values, so the maps stay small.

Each operator has a DuckDB statement of the same result (``*_SQL``) used by the
tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.numeric import count_true, dollars_mean, pct, ratio
from storelens.operators.frames import combine_rows, top_ranked
from storelens.operators.labels import enrich_with
from storelens.operators.sql_common import (
    ENRICHED_CTE, GAMES_CTE, PLATFORM_COUNT_SQL, SIX_BAND_ORDER_SQL,
    INDIE_SUBSTRING_SQL, TIER_SIX_BAND_SQL,
)

c = F.col


def _cents() -> Column:
    """Price in cents with free games at 0 (price_usd * 100)."""
    return F.when(F.coalesce(c("is_free"), F.lit(False)), F.lit(0)).otherwise(c("price_final"))


def analysis_frame(games: DataFrame) -> DataFrame:
    """Enriched games with the raw columns the market analyses read."""
    return enrich_with(
        games, _cents().alias("price_cents"), "is_free", "price_final",
        "platforms_windows", "platforms_mac", "platforms_linux", "genres",
        "positive_reviews", "negative_reviews", "total_reviews")


def _flag_pct(flag: str, where: Column | None = None) -> Column:
    """100 * share of true among non-NULL values of a flag (optionally within a subset)."""
    v = c(flag) if where is None else F.when(where, c(flag))
    return pct(count_true(v), F.count(v))


def _round_median_dollars(cents: Column) -> Column:
    return dollars_mean(F.median(cents))


# ------------------------------------------------------------------ market overview

def market_overview(games: DataFrame) -> DataFrame:
    a = analysis_frame(games)
    indie, paid = c("is_indie"), c("price_usd") > 0
    return a.agg(
        F.count(F.lit(1)).alias("total_games"),
        count_true(indie).alias("indie_games"),
        pct(count_true(indie), F.count(F.lit(1))).alias("indie_pct"),
        F.coalesce(F.avg(F.when(paid, c("price_usd"))), F.lit(0.0)).alias("avg_price_all"),
        F.coalesce(F.avg(F.when(paid & indie, c("price_usd"))), F.lit(0.0)).alias("avg_price_indie"),
        F.coalesce(F.avg(F.when(paid & ~indie, c("price_usd"))), F.lit(0.0)).alias("avg_price_non_indie"),
        F.coalesce(F.median(F.when(paid & indie, c("price_usd"))), F.lit(0.0)).alias("median_price_indie"),
        _flag_pct("platforms_windows", indie).alias("windows_pct"),
        _flag_pct("platforms_mac", indie).alias("mac_pct"),
        _flag_pct("platforms_linux", indie).alias("linux_pct"),
        F.avg(F.when(indie, c("platform_count"))).alias("avg_platforms"),
    )


MARKET_OVERVIEW_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(*)::BIGINT AS total_games,
  count(*) FILTER (WHERE is_indie)::BIGINT AS indie_games,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_indie) / count(*) END::DOUBLE AS indie_pct,
  coalesce(avg(price_usd) FILTER (WHERE price_usd > 0), 0)::DOUBLE AS avg_price_all,
  coalesce(avg(price_usd) FILTER (WHERE price_usd > 0 AND is_indie), 0)::DOUBLE AS avg_price_indie,
  coalesce(avg(price_usd) FILTER (WHERE price_usd > 0 AND NOT is_indie), 0)::DOUBLE AS avg_price_non_indie,
  coalesce(quantile_cont(price_usd, 0.5) FILTER (WHERE price_usd > 0 AND is_indie), 0)::DOUBLE AS median_price_indie,
  (100.0 * count(*) FILTER (WHERE is_indie AND platforms_windows) / nullif(count(platforms_windows) FILTER (WHERE is_indie), 0))::DOUBLE AS windows_pct,
  (100.0 * count(*) FILTER (WHERE is_indie AND platforms_mac) / nullif(count(platforms_mac) FILTER (WHERE is_indie), 0))::DOUBLE AS mac_pct,
  (100.0 * count(*) FILTER (WHERE is_indie AND platforms_linux) / nullif(count(platforms_linux) FILTER (WHERE is_indie), 0))::DOUBLE AS linux_pct,
  avg(platform_count) FILTER (WHERE is_indie)::DOUBLE AS avg_platforms
FROM e"""


# ------------------------------------------------------------------ genre summary

def genre_summary(games: DataFrame, top: int = 10, by: str = "game_count") -> DataFrame:
    """The first ``top`` primary genres of indie games by ``game_count``, or by ``avg_price``, highest first."""
    a = analysis_frame(games).where(c("is_indie"))
    grouped = a.groupBy("primary_genre").agg(
        F.count(F.lit(1)).alias("game_count"),
        dollars_mean(F.avg("price_cents")).alias("avg_price"),
        _round_median_dollars(c("price_cents")).alias("median_price"),
        F.bround(F.avg("platform_count"), 2).alias("avg_platforms"),
    )
    ranked = top_ranked(grouped, [c(by).desc_nulls_last(), c("primary_genre").asc()], top)
    return ranked.select("rank", "primary_genre", "game_count", "avg_price", "median_price",
                         "avg_platforms")


GENRE_SUMMARY_SQL = f"""WITH {ENRICHED_CTE},
grp AS (SELECT primary_genre, count(*)::BIGINT AS game_count,
  round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0 AS avg_price,
  round_even((quantile_cont(price_cents, 0.5))::VARCHAR::DECIMAL(38, 12), 0) / 100.0 AS median_price,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 2) AS avg_platforms
  FROM e WHERE is_indie GROUP BY primary_genre)
SELECT row_number() OVER (ORDER BY game_count DESC, primary_genre)::INT AS rank, primary_genre,
  game_count, avg_price::DOUBLE AS avg_price, median_price::DOUBLE AS median_price,
  avg_platforms::DOUBLE AS avg_platforms
FROM grp ORDER BY game_count DESC, primary_genre LIMIT 10"""


# ------------------------------------------------------------------ price describe by genre

def price_describe_by_genre(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie") & c("price_usd").isNotNull())
    q = F.percentile(c("price_usd"), [0.25, 0.5, 0.75])
    return a.groupBy("primary_genre").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price_usd").alias("mean"),
        F.stddev_samp("price_usd").alias("std"),
        F.min("price_usd").alias("min"),
        q.alias("_q"),
        F.max("price_usd").alias("max"),
    ).select("primary_genre", "count", "mean", "std", "min",
             c("_q")[0].alias("q25"), c("_q")[1].alias("median"), c("_q")[2].alias("q75"), "max")


PRICE_DESCRIBE_BY_GENRE_SQL = f"""WITH {ENRICHED_CTE}
SELECT primary_genre, count(*)::BIGINT AS count, avg(price_usd)::DOUBLE AS mean,
  stddev_samp(price_usd)::DOUBLE AS std, min(price_usd)::DOUBLE AS min,
  quantile_cont(price_usd, 0.25)::DOUBLE AS q25, quantile_cont(price_usd, 0.5)::DOUBLE AS median,
  quantile_cont(price_usd, 0.75)::DOUBLE AS q75, max(price_usd)::DOUBLE AS max
FROM e WHERE is_indie AND price_usd IS NOT NULL GROUP BY primary_genre"""


# ------------------------------------------------------------------ genre concentration

def genre_concentration(games: DataFrame) -> DataFrame:
    """Genre count, top-five share and HHI of indie games by primary genre.

    Counts per genre come from one partial + final aggregate; the five largest
    come from a top-k (each task keeps five), so no list of all genres is ever
    gathered in one place.
    """
    counts = analysis_frame(games).where(c("is_indie")).groupBy("primary_genre").count()
    n = F.sum("count")
    stats = counts.agg(
        F.count(F.lit(1)).alias("total_genres"),
        n.alias("_n"),
        F.sum(c("count") * c("count")).alias("_sq"),
    )
    top5 = counts.orderBy(c("count").desc()).limit(5).agg(F.sum("count").alias("_top5"))
    both = combine_rows(stats, top5)
    return both.select(
        "total_genres",
        pct(c("_top5"), c("_n")).alias("top5_share_pct"),
        F.try_divide(c("_sq").cast("double") * F.lit(10000.0), (c("_n") * c("_n")).cast("double"))
        .alias("hhi"),
    )


GENRE_CONCENTRATION_SQL = f"""WITH {ENRICHED_CTE},
cnt AS (SELECT primary_genre, count(*) AS c FROM e WHERE is_indie GROUP BY primary_genre),
ranked AS (SELECT c, row_number() OVER (ORDER BY c DESC) AS r FROM cnt)
SELECT count(*)::BIGINT AS total_genres,
  (100.0 * sum(c) FILTER (WHERE r <= 5) / nullif(sum(c), 0))::DOUBLE AS top5_share_pct,
  (10000.0 * sum(c * c) / nullif(sum(c) * sum(c), 0))::DOUBLE AS hhi
FROM ranked"""


# ------------------------------------------------------------------ tier shares

def tier_shares(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie"))
    counts = a.groupBy("price_category").agg(F.count(F.lit(1)).alias("game_count"))
    total = F.sum("game_count").over(Window.partitionBy())
    return counts.select(
        "price_category",
        R.analyst_order(c("price_category")).alias("tier_order"),
        "game_count",
        F.bround(pct(c("game_count"), total), 1).alias("pct"),
    )


TIER_SHARES_SQL = f"""WITH {ENRICHED_CTE},
cnt AS (SELECT price_category, count(*)::BIGINT AS game_count FROM e WHERE is_indie GROUP BY price_category)
SELECT price_category,
  (CASE price_category WHEN 'Free' THEN 0 WHEN 'Budget ($0-5)' THEN 1 WHEN 'Mid-range ($5-15)' THEN 2
   WHEN 'Premium ($15-30)' THEN 3 ELSE 4 END)::INT AS tier_order,
  game_count, round_even((100.0 * game_count / sum(game_count) OVER ())::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS pct
FROM cnt"""


# ------------------------------------------------------------------ paid price stats

def paid_price_stats(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie") & (c("price_usd") > 0))
    q = F.percentile(c("price_usd"), [0.25, 0.5, 0.75])
    return a.agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_usd").alias("mean"), q.alias("_q"),
        F.stddev_samp("price_usd").alias("std"), F.min("price_usd").alias("min"),
        F.max("price_usd").alias("max"),
    ).select("n", "mean", c("_q")[1].alias("median"), "std", c("_q")[0].alias("q25"),
             c("_q")[2].alias("q75"), "min", "max")


PAID_PRICE_STATS_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(*)::BIGINT AS n, avg(price_usd)::DOUBLE AS mean,
  quantile_cont(price_usd, 0.5)::DOUBLE AS median, stddev_samp(price_usd)::DOUBLE AS std,
  quantile_cont(price_usd, 0.25)::DOUBLE AS q25, quantile_cont(price_usd, 0.75)::DOUBLE AS q75,
  min(price_usd)::DOUBLE AS min, max(price_usd)::DOUBLE AS max
FROM e WHERE is_indie AND price_usd > 0"""


# ------------------------------------------------------------------ genre pricing

def genre_pricing(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie"))
    total = F.count("price_usd")
    free = count_true(c("is_free"))
    return a.groupBy("primary_genre").agg(
        dollars_mean(F.avg("price_cents")).alias("avg_price"),
        _round_median_dollars(c("price_cents")).alias("median_price"),
        total.alias("total_games"),
        free.alias("free_games"),
        F.bround(pct(free, total), 1).alias("free_ratio"),
    )


GENRE_PRICING_SQL = f"""WITH {ENRICHED_CTE}
SELECT primary_genre,
  (round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  (round_even((quantile_cont(price_cents, 0.5))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS median_price,
  count(price_usd)::BIGINT AS total_games,
  count(*) FILTER (WHERE is_free)::BIGINT AS free_games,
  round_even((100.0 * count(*) FILTER (WHERE is_free) / nullif(count(price_usd), 0))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS free_ratio
FROM e WHERE is_indie GROUP BY primary_genre"""


# ------------------------------------------------------------------ platform mix

def platform_mix(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie"))
    w, m, lx = c("platforms_windows"), c("platforms_mac"), c("platforms_linux")
    n = F.count(F.lit(1))
    return a.agg(
        count_true(w & ~m & ~lx).alias("windows_only"),
        count_true(w & m & ~lx).alias("windows_mac"),
        count_true(w & m & lx).alias("all_platforms"),
        n.alias("total_games"),
        _flag_pct("platforms_windows").alias("windows_pct"),
        _flag_pct("platforms_mac").alias("mac_pct"),
        _flag_pct("platforms_linux").alias("linux_pct"),
        pct(count_true(c("platform_count") == 1), n).alias("single_platform_pct"),
        pct(count_true(c("platform_count") >= 2), n).alias("multi_platform_pct"),
    )


PLATFORM_MIX_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(*) FILTER (WHERE platforms_windows AND NOT platforms_mac AND NOT platforms_linux)::BIGINT AS windows_only,
  count(*) FILTER (WHERE platforms_windows AND platforms_mac AND NOT platforms_linux)::BIGINT AS windows_mac,
  count(*) FILTER (WHERE platforms_windows AND platforms_mac AND platforms_linux)::BIGINT AS all_platforms,
  count(*)::BIGINT AS total_games,
  (100.0 * count(*) FILTER (WHERE platforms_windows) / nullif(count(platforms_windows), 0))::DOUBLE AS windows_pct,
  (100.0 * count(*) FILTER (WHERE platforms_mac) / nullif(count(platforms_mac), 0))::DOUBLE AS mac_pct,
  (100.0 * count(*) FILTER (WHERE platforms_linux) / nullif(count(platforms_linux), 0))::DOUBLE AS linux_pct,
  (100.0 * count(*) FILTER (WHERE platform_count = 1) / nullif(count(*), 0))::DOUBLE AS single_platform_pct,
  (100.0 * count(*) FILTER (WHERE platform_count >= 2) / nullif(count(*), 0))::DOUBLE AS multi_platform_pct
FROM e WHERE is_indie"""


# ------------------------------------------------------------------ price by platform count

def price_by_platform_count(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie"))
    return a.groupBy("platform_count").agg(
        dollars_mean(F.avg("price_cents")).alias("avg_price"),
        _round_median_dollars(c("price_cents")).alias("median_price"),
        F.count("price_usd").alias("priced_games"),
        F.count(F.lit(1)).alias("game_count"),
    )


PRICE_BY_PLATFORM_COUNT_SQL = f"""WITH {ENRICHED_CTE}
SELECT platform_count::INT AS platform_count,
  (round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  (round_even((quantile_cont(price_cents, 0.5))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS median_price,
  count(price_usd)::BIGINT AS priced_games, count(*)::BIGINT AS game_count
FROM e WHERE is_indie GROUP BY platform_count"""


# ------------------------------------------------------------------ genre platforms

def genre_platforms(games: DataFrame) -> DataFrame:
    a = analysis_frame(games).where(c("is_indie"))

    def share(flag: str) -> Column:
        return F.bround(ratio(count_true(c(flag)), F.count(flag)), 3) * F.lit(100.0)

    return a.groupBy("primary_genre").agg(
        share("platforms_windows").alias("windows_pct"),
        share("platforms_mac").alias("mac_pct"),
        share("platforms_linux").alias("linux_pct"),
        F.bround(F.avg("platform_count"), 3).alias("avg_platforms"),
    )


GENRE_PLATFORMS_SQL = f"""WITH {ENRICHED_CTE}
SELECT primary_genre,
  (round_even((count(*) FILTER (WHERE platforms_windows)::DOUBLE / nullif(count(platforms_windows), 0))::VARCHAR::DECIMAL(38, 12), 3) * 100.0)::DOUBLE AS windows_pct,
  (round_even((count(*) FILTER (WHERE platforms_mac)::DOUBLE / nullif(count(platforms_mac), 0))::VARCHAR::DECIMAL(38, 12), 3) * 100.0)::DOUBLE AS mac_pct,
  (round_even((count(*) FILTER (WHERE platforms_linux)::DOUBLE / nullif(count(platforms_linux), 0))::VARCHAR::DECIMAL(38, 12), 3) * 100.0)::DOUBLE AS linux_pct,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE AS avg_platforms
FROM e WHERE is_indie GROUP BY primary_genre"""


# ------------------------------------------------------------------ developer groups

def developer_groups(games: DataFrame) -> DataFrame:
    """Indie games per primary developer with the rounded mean price."""
    a = analysis_frame(games).where(c("is_indie"))
    return a.groupBy("primary_developer").agg(
        F.count(F.lit(1)).alias("game_count"),
        dollars_mean(F.avg("price_cents")).alias("avg_price"),
    )


def developer_stats(games: DataFrame, min_games: int = 1, top: int = 15) -> DataFrame:
    g = developer_groups(games).where(c("game_count") >= min_games)
    ranked = top_ranked(g, [c("game_count").desc(), c("primary_developer").asc()], top)
    return ranked.select("rank", "primary_developer", "game_count", "avg_price")


DEVELOPER_STATS_SQL = f"""WITH {ENRICHED_CTE},
grp AS (SELECT primary_developer, count(*)::BIGINT AS game_count,
  (round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price
  FROM e WHERE is_indie GROUP BY primary_developer)
SELECT row_number() OVER (ORDER BY game_count DESC, primary_developer)::INT AS rank,
  primary_developer, game_count, avg_price
FROM grp ORDER BY game_count DESC, primary_developer LIMIT 15"""


def developer_ecosystem(games: DataFrame) -> DataFrame:
    groups = developer_groups(games)
    gc = c("game_count")
    prolific = gc >= 3
    prolific_price = F.avg(F.when(prolific, c("avg_price")))
    return groups.agg(
        F.count(F.lit(1)).alias("total_developers"),
        count_true(gc == 1).alias("solo_developers"),
        count_true(gc >= 2).alias("active_developers"),
        count_true(prolific).alias("prolific_developers"),
        F.avg(gc).alias("avg_games"),
        F.median(gc).alias("median_games"),
        pct(F.sum(F.when(prolific, gc)), F.sum(gc)).alias("concentration_pct"),
        F.avg(F.when(prolific, gc)).alias("prolific_avg_games"),
        prolific_price.alias("prolific_avg_price"),
    ).withColumn("price_strategy",
                 F.when(c("prolific_avg_price") < 10, F.lit("budget")).otherwise(F.lit("premium")))


DEVELOPER_ECOSYSTEM_SQL = f"""WITH {ENRICHED_CTE},
grp AS (SELECT primary_developer, count(*) AS game_count,
  round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0 AS avg_price
  FROM e WHERE is_indie GROUP BY primary_developer),
agg AS (SELECT count(*)::BIGINT AS total_developers,
  count(*) FILTER (WHERE game_count = 1)::BIGINT AS solo_developers,
  count(*) FILTER (WHERE game_count >= 2)::BIGINT AS active_developers,
  count(*) FILTER (WHERE game_count >= 3)::BIGINT AS prolific_developers,
  avg(game_count)::DOUBLE AS avg_games,
  quantile_cont(game_count, 0.5)::DOUBLE AS median_games,
  (100.0 * sum(game_count) FILTER (WHERE game_count >= 3) / nullif(sum(game_count), 0))::DOUBLE AS concentration_pct,
  avg(game_count) FILTER (WHERE game_count >= 3)::DOUBLE AS prolific_avg_games,
  avg(avg_price) FILTER (WHERE game_count >= 3)::DOUBLE AS prolific_avg_price
  FROM grp)
SELECT *, CASE WHEN prolific_avg_price < 10 THEN 'budget' ELSE 'premium' END AS price_strategy FROM agg"""


# ------------------------------------------------------------------ avg positive price cents

def _avg_positive_price_cents() -> Column:
    """Mean of price_final when above 0, else 0 (NULL too), in cents."""
    return F.avg(F.when(c("price_final") > 0, c("price_final")).otherwise(F.lit(0)))


def _avg_of_sum_if_positive() -> Column:
    """Mean of p / (p + n) when p > 0, else 0; NULL results are skipped."""
    p, n = c("positive_reviews"), c("negative_reviews")
    return F.avg(F.when(p > 0, F.try_divide(p.cast("double"), p + n)).otherwise(F.lit(0.0)))


def genre_trends(games: DataFrame, min_games: int = 5, top: int = 25) -> DataFrame:
    """Per genre element of all games: counts, prices, free share, rating, platforms.

    Exploding genres multiplies rows by the list length (bounded per game);
    the aggregate combines map-side before the shuffle on genre.
    """
    plat = R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
    rows = games.where(F.size("genres") > 0).select(
        F.explode("genres").alias("genre"), "price_final", "is_free",
        "positive_reviews", "negative_reviews", plat.alias("platform_count"))
    n = F.count(F.lit(1))
    free = count_true(c("is_free"))
    grouped = rows.groupBy("genre").agg(
        n.alias("game_count"),
        dollars_mean(_avg_positive_price_cents()).alias("avg_price"),
        free.alias("free_games"),
        F.bround(pct(free, n), 1).alias("free_ratio"),
        F.coalesce(F.bround(_avg_of_sum_if_positive(), 3), F.lit(0.0)).alias("avg_rating"),
        F.bround(F.avg("platform_count"), 1).alias("avg_platforms"),
    ).where(c("game_count") >= min_games)
    return grouped.orderBy(c("game_count").desc(), c("genre").asc()).limit(top)


GENRE_TRENDS_SQL = f"""WITH {GAMES_CTE},
x AS (SELECT unnest(genres) AS genre, price_final, is_free, positive_reviews, negative_reviews,
  {PLATFORM_COUNT_SQL} AS platform_count FROM g WHERE len(genres) > 0)
SELECT genre, count(*)::BIGINT AS game_count,
  (round_even((avg(CASE WHEN price_final > 0 THEN price_final ELSE 0 END))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  count(*) FILTER (WHERE is_free)::BIGINT AS free_games,
  round_even((100.0 * count(*) FILTER (WHERE is_free) / count(*))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS free_ratio,
  coalesce(round_even((avg(CASE WHEN positive_reviews > 0 THEN
    CASE WHEN positive_reviews + negative_reviews = 0 THEN NULL ELSE positive_reviews::DOUBLE / (positive_reviews + negative_reviews) END
    ELSE 0.0 END))::VARCHAR::DECIMAL(38, 12), 3), 0.0)::DOUBLE AS avg_rating,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS avg_platforms
FROM x GROUP BY genre HAVING count(*) >= 5
ORDER BY game_count DESC, genre LIMIT 25"""


# ------------------------------------------------------------------ price trends

def price_trends(games: DataFrame) -> DataFrame:
    plat = R.platform_count(c("platforms_windows"), c("platforms_mac"), c("platforms_linux"))
    rows = games.select(
        R.tier_six_band(c("price_final")).alias("price_tier"),
        "positive_reviews", "negative_reviews", R.indie_substring(c("genres")).alias("indie"),
        plat.alias("platform_count"))
    n = F.count(F.lit(1))
    indie = count_true(c("indie"))
    return rows.groupBy("price_tier").agg(
        n.alias("game_count"),
        F.coalesce(F.bround(_avg_of_sum_if_positive(), 3), F.lit(0.0)).alias("avg_rating"),
        indie.alias("indie_count"),
        F.bround(pct(indie, n), 1).alias("indie_ratio"),
        F.bround(F.avg("platform_count"), 1).alias("avg_platforms"),
    ).select(R.six_band_order(c("price_tier")).alias("tier_order"), "price_tier", "game_count",
             "avg_rating", "indie_count", "indie_ratio", "avg_platforms")


PRICE_TRENDS_SQL = f"""WITH {GAMES_CTE},
x AS (SELECT {TIER_SIX_BAND_SQL} AS price_tier, positive_reviews, negative_reviews,
  {INDIE_SUBSTRING_SQL} AS indie, {PLATFORM_COUNT_SQL} AS platform_count FROM g)
SELECT {SIX_BAND_ORDER_SQL.format('price_tier')}::INT AS tier_order, price_tier, count(*)::BIGINT AS game_count,
  coalesce(round_even((avg(CASE WHEN positive_reviews > 0 THEN
    CASE WHEN positive_reviews + negative_reviews = 0 THEN NULL ELSE positive_reviews::DOUBLE / (positive_reviews + negative_reviews) END
    ELSE 0.0 END))::VARCHAR::DECIMAL(38, 12), 3), 0.0)::DOUBLE AS avg_rating,
  count(*) FILTER (WHERE indie)::BIGINT AS indie_count,
  round_even((100.0 * count(*) FILTER (WHERE indie) / count(*))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS indie_ratio,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS avg_platforms
FROM x GROUP BY price_tier"""


# ------------------------------------------------------------------ market size

def market_size(games: DataFrame) -> DataFrame:
    p, n = c("positive_reviews"), c("negative_reviews")
    total = F.count(F.lit(1))
    indie = count_true(R.indie_substring(c("genres")))
    free = count_true(c("is_free"))
    reviewed = count_true(p > 0)
    return games.agg(
        total.alias("total_games"),
        indie.alias("indie_games"), F.bround(pct(indie, total), 1).alias("indie_pct"),
        free.alias("free_games"), F.bround(pct(free, total), 1).alias("free_pct"),
        reviewed.alias("reviewed_games"), F.bround(pct(reviewed, total), 1).alias("reviewed_pct"),
        dollars_mean(_avg_positive_price_cents()).alias("avg_price"),
        F.sum(p + n).cast("bigint").alias("total_reviews"),
        count_true(c("platforms_windows")).alias("windows_games"),
        count_true(c("platforms_mac")).alias("mac_games"),
        count_true(c("platforms_linux")).alias("linux_games"),
    )


MARKET_SIZE_SQL = f"""WITH {GAMES_CTE}
SELECT count(*)::BIGINT AS total_games,
  count(*) FILTER (WHERE {INDIE_SUBSTRING_SQL})::BIGINT AS indie_games,
  round_even((100.0 * count(*) FILTER (WHERE {INDIE_SUBSTRING_SQL}) / nullif(count(*), 0))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS indie_pct,
  count(*) FILTER (WHERE is_free)::BIGINT AS free_games,
  round_even((100.0 * count(*) FILTER (WHERE is_free) / nullif(count(*), 0))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS free_pct,
  count(*) FILTER (WHERE positive_reviews > 0)::BIGINT AS reviewed_games,
  round_even((100.0 * count(*) FILTER (WHERE positive_reviews > 0) / nullif(count(*), 0))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS reviewed_pct,
  (round_even((avg(CASE WHEN price_final > 0 THEN price_final ELSE 0 END))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  sum(positive_reviews + negative_reviews)::BIGINT AS total_reviews,
  count(*) FILTER (WHERE platforms_windows)::BIGINT AS windows_games,
  count(*) FILTER (WHERE platforms_mac)::BIGINT AS mac_games,
  count(*) FILTER (WHERE platforms_linux)::BIGINT AS linux_games
FROM g"""


# ------------------------------------------------------------------ genre indie share

def genre_indie_share(games: DataFrame) -> DataFrame:
    a = analysis_frame(games)
    n = F.count(F.lit(1))
    indie = count_true(c("is_indie"))
    return a.groupBy("primary_genre").agg(
        n.alias("game_count"),
        indie.alias("indie_count"),
        F.bround(pct(indie, n), 1).alias("indie_pct"),
        dollars_mean(F.avg("price_cents")).alias("avg_price"),
        F.bround(F.avg("platform_count"), 2).alias("avg_platforms"),
    )


GENRE_INDIE_SHARE_SQL = f"""WITH {ENRICHED_CTE}
SELECT primary_genre, count(*)::BIGINT AS game_count,
  count(*) FILTER (WHERE is_indie)::BIGINT AS indie_count,
  round_even((100.0 * count(*) FILTER (WHERE is_indie) / count(*))::VARCHAR::DECIMAL(38, 12), 1)::DOUBLE AS indie_pct,
  (round_even((avg(price_cents))::VARCHAR::DECIMAL(38, 12), 0) / 100.0)::DOUBLE AS avg_price,
  round_even((avg(platform_count))::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS avg_platforms
FROM e GROUP BY primary_genre"""


# ------------------------------------------------------------------ compare segments

def compare_segments(games: DataFrame) -> DataFrame:
    a = analysis_frame(games)
    return a.groupBy("is_indie").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg(F.when(c("price_usd") > 0, c("price_usd"))).alias("avg_paid_price"),
        _flag_pct("platforms_windows").alias("windows_pct"),
        _flag_pct("platforms_mac").alias("mac_pct"),
        _flag_pct("platforms_linux").alias("linux_pct"),
    )


COMPARE_SEGMENTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT is_indie, count(*)::BIGINT AS game_count,
  avg(price_usd) FILTER (WHERE price_usd > 0)::DOUBLE AS avg_paid_price,
  (100.0 * count(*) FILTER (WHERE platforms_windows) / nullif(count(platforms_windows), 0))::DOUBLE AS windows_pct,
  (100.0 * count(*) FILTER (WHERE platforms_mac) / nullif(count(platforms_mac), 0))::DOUBLE AS mac_pct,
  (100.0 * count(*) FILTER (WHERE platforms_linux) / nullif(count(platforms_linux), 0))::DOUBLE AS linux_pct
FROM e GROUP BY is_indie"""


# ------------------------------------------------------------------ tier crosstab

def tier_crosstab(games: DataFrame) -> DataFrame:
    """Share of each segment in each analyst tier; empty cells are 0.

    The pivot lists the five labels, so every cell exists without a join.
    """
    a = analysis_frame(games)
    wide = a.groupBy("is_indie").pivot("price_category", R.ANALYST_TIERS).count().na.fill(0)
    total = sum((c(f"`{t}`") for t in R.ANALYST_TIERS), F.lit(0))
    stacked = wide.select(
        "is_indie",
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("price_category"),
                     pct(c(f"`{t}`"), total).alias("pct"))
            for t in R.ANALYST_TIERS])).alias("cell"))
    return stacked.select("cell.price_category", "is_indie", "cell.pct")


TIER_CROSSTAB_SQL = f"""WITH {ENRICHED_CTE},
seg AS (SELECT is_indie, count(*) AS n FROM e GROUP BY is_indie),
tiers AS (SELECT unnest(['Free', 'Budget ($0-5)', 'Mid-range ($5-15)', 'Premium ($15-30)', 'AAA ($30+)']) AS price_category),
cells AS (SELECT is_indie, price_category, count(*) AS k FROM e GROUP BY ALL)
SELECT t.price_category, s.is_indie, (100.0 * coalesce(k, 0) / s.n)::DOUBLE AS pct
FROM seg s CROSS JOIN tiers t LEFT JOIN cells c ON c.is_indie = s.is_indie AND c.price_category = t.price_category"""
