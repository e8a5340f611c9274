"""Review momentum and forecasts from the append-only review history.

Each title's first and last snapshots are found with struct min/max
aggregates, which Spark combines map-side, so a title with a very long
history never lands whole in one task.  Snapshots written twice (same time
and counts under a new id) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.frames import computed_once

c = F.col


def review_growth(history: DataFrame) -> DataFrame:
    """Per title: distinct snapshots, first and last snapshot time, and review growth between them."""
    snap = F.struct("created_at", "total_positive", "total_negative", "total_reviews")
    per_app = history.groupBy("app_id").agg(
        F.count_distinct("created_at", "total_positive", "total_negative", "total_reviews").alias("snapshots"),
        F.min(snap).alias("f"), F.max(snap).alias("l"))
    days = F.expr("timestampdiff(MICROSECOND, f.created_at, l.created_at)") / F.lit(86_400_000_000.0)
    return per_app.select(
        "app_id", "snapshots", c("f.created_at").alias("first_at"), c("l.created_at").alias("last_at"),
        (c("l.total_positive") - c("f.total_positive")).alias("positive_growth"),
        (c("l.total_negative") - c("f.total_negative")).alias("negative_growth"),
        (c("l.total_reviews") - c("f.total_reviews")).alias("total_growth"),
        days.alias("days"),
        F.try_divide((c("l.total_reviews") - c("f.total_reviews")).cast("double"), F.when(days > 0, days))
        .alias("reviews_per_day"),
    )


def distinct_snapshots(history: DataFrame) -> DataFrame:
    """The snapshots without those written twice: rows alike in all but ``snapshot_id`` count once, under the smallest."""
    return history.groupBy(*(column for column in history.columns if column != "snapshot_id")).agg(F.min("snapshot_id").alias("snapshot_id"))


# ------------------------------------------------------------------ momentum of genres

def monthly_changes(history: DataFrame) -> DataFrame:
    """Per title and calendar month with a change, the reviews gained: ``app_id``, ``month``, ``reviews``, ``positive``.

    Changes between neighbouring snapshots add up to the last total of a month minus the last
    one before it.  So a long history is only combined, never sorted, and a title has
    one row per month.
    """
    counts = F.struct("created_at", "snapshot_id", "total_reviews", "total_positive")
    months = distinct_snapshots(history).groupBy("app_id", F.trunc(c("created_at").cast("date"), "month").alias("month")).agg(
        F.min(counts).alias("first"), F.max(counts).alias("last"), F.count(F.lit(1)).alias("n"))
    before = F.lag("last").over(Window.partitionBy("app_id").orderBy("month"))
    since = F.coalesce(before, "first")
    return months.select(
        "app_id", "month", (before.isNotNull() | (c("n") > 1)).alias("has_change"),
        (c("last.total_reviews") - since["total_reviews"]).alias("reviews"),
        (c("last.total_positive") - since["total_positive"]).alias("positive")).where("has_change").drop("has_change")


def genre_momentum(history: DataFrame, games: DataFrame) -> DataFrame:
    """Reviews gained per genre and calendar month; a title counts once under each of its genres."""
    genres = games.select("app_id", F.explode(F.array_distinct("genres")).alias("genre")).where("genre is not null and genre != ''")
    return monthly_changes(history).join(genres, "app_id").groupBy("genre", "month").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("reviews").alias("reviews_gained"), F.sum("positive").alias("positive_gained"))


# ------------------------------------------------------------------ forecast

#: How many days of a title's own history weigh as much as the growth of all titles.
PRIOR_DAYS = 60.0
#: Parts of the estimated growth that can be carried forward; the best one on earlier snapshots is taken.
DAMPING = (0.0, 0.25, 0.5, 0.75, 1.0, 1.25)


def _days(later: Column, earlier: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000.0)


def _growth(first: str, last: str, days: Column, all_titles: float) -> Column:
    """Reviews that a title gains in some days after ``last``, by its own pace since ``first`` and that of all titles."""
    gained = (c(f"{last}.total_reviews") - c(f"{first}.total_reviews")).cast("double")
    expected = F.lit(all_titles * PRIOR_DAYS) * c(f"{last}.total_reviews")
    return days * (gained + expected) / (_days(c(f"{last}.created_at"), c(f"{first}.created_at")) + PRIOR_DAYS)


def forecast_reviews(history: DataFrame, horizon: int = 30) -> DataFrame:
    """Each title's expected review total ``horizon`` days after its last snapshot, and a backtest of the same method.

    A title's growth per day shrinks toward the growth per review of all titles, the more the shorter its
    history.  How much of it to carry forward is learned as well.  Both are learned without any title's last
    snapshot, so ``backtest``, the forecast for that time from the snapshots before it, can't know its outcome.
    It is null for titles with snapshots of one time only.
    """
    snapshots = distinct_snapshots(history).select("app_id", F.struct("created_at", "snapshot_id", "total_reviews").alias("s"))

    def with_previous(titles: DataFrame, last: str, previous: str) -> DataFrame:
        """Add each title's last snapshot from before ``last``."""
        earlier = snapshots.join(titles.select("app_id", c(f"{last}.created_at").alias("until")), "app_id").where("s.created_at < until")
        return titles.join(earlier.groupBy("app_id").agg(F.max("s").alias(previous)), "app_id", "left")

    titles = snapshots.groupBy("app_id").agg(F.count(F.lit(1)).alias("snapshots"), F.min("s").alias("first"), F.max("s").alias("last"))
    titles = computed_once(with_previous(with_previous(titles, "last", "known"), "known", "older"))

    known_days = _days(c("known.created_at"), c("first.created_at"))
    pace = titles.agg(F.sum(c("known.total_reviews") - c("first.total_reviews")) / F.nullif(
        F.sum(known_days * c("known.total_reviews")), F.lit(0.0))).first()[0] or 0.0
    test = _growth("first", "older", _days(c("known.created_at"), c("older.created_at")), pace)
    errors = titles.agg(*(F.sum(F.abs(_total("older", test * part) - c("known.total_reviews"))) for part in DAMPING)).first()
    damping = min(zip((error or 0.0 for error in errors), DAMPING))[1]

    since_known = _growth("first", "known", _days(c("last.created_at"), c("known.created_at")), pace)
    return titles.select(
        "app_id", "snapshots", c("last.created_at").alias("last_at"), c("last.total_reviews").alias("last_total"),
        _total("known", since_known * damping).alias("backtest"),
        _total("last", _growth("first", "last", F.lit(float(horizon)), pace) * damping).alias("forecast"))


def _total(last: str, growth: Column) -> Column:
    """A total that grew; null without a last snapshot, and never below zero."""
    return F.when(c(last).isNotNull(), F.greatest(c(f"{last}.total_reviews") + growth, F.lit(0.0)))


GENRE_MOMENTUM_SQL = """WITH h AS (SELECT app_id, created_at, total_reviews, total_positive, min(snapshot_id) AS id FROM review_history
  GROUP BY app_id, created_at, total_reviews, total_positive, total_negative, review_score, review_score_desc),
d AS (SELECT app_id, date_trunc('month', created_at)::DATE AS month,
  total_reviews - lag(total_reviews) OVER w AS r, total_positive - lag(total_positive) OVER w AS p
  FROM h WINDOW w AS (PARTITION BY app_id ORDER BY created_at, id)),
g AS (SELECT DISTINCT app_id, unnest(genres) AS genre FROM store_games WHERE type = 'game')
SELECT genre, month, count(DISTINCT app_id)::BIGINT AS titles, sum(r)::BIGINT AS reviews_gained, sum(p)::BIGINT AS positive_gained
FROM d JOIN g USING (app_id) WHERE r IS NOT NULL AND genre IS NOT NULL AND genre <> '' GROUP BY genre, month"""

REVIEW_GROWTH_SQL = """WITH h AS (SELECT DISTINCT app_id, created_at, total_positive, total_negative, total_reviews
  FROM review_history),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY created_at, total_positive, total_negative,
    total_reviews) AS a,
  row_number() OVER (PARTITION BY app_id ORDER BY created_at DESC, total_positive DESC, total_negative DESC,
    total_reviews DESC) AS z,
  count(*) OVER (PARTITION BY app_id) AS n FROM h),
f AS (SELECT * FROM r WHERE a = 1), l AS (SELECT * FROM r WHERE z = 1)
SELECT f.app_id, f.n::BIGINT AS snapshots, f.created_at AS first_at, l.created_at AS last_at,
  l.total_positive - f.total_positive AS positive_growth, l.total_negative - f.total_negative AS negative_growth,
  l.total_reviews - f.total_reviews AS total_growth,
  ((epoch_us(l.created_at) - epoch_us(f.created_at)) / 86400000000.0)::DOUBLE AS days,
  CASE WHEN epoch_us(l.created_at) > epoch_us(f.created_at) THEN ((l.total_reviews - f.total_reviews)
    / ((epoch_us(l.created_at) - epoch_us(f.created_at)) / 86400000000.0))::DOUBLE END AS reviews_per_day
FROM f JOIN l USING (app_id)"""
