"""The market month by month, as it stood at the end of each, from all landed responses.

A title's state only matters where it changes.  So each title gets one row per month with
responses, holding what changed since its row before, and the changes of all titles are
added up per month.  Running totals over the months then give the market at the end of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.operators.frames import computed_once
from storelens.operators.sql_common import INDIE_ANALYZER_SQL
from storelens.sources.landed import DETAILS_CTE, REVIEWS_CTE

c = F.col

COUNTS = ["games", "indie_games", "free_games", "discounted_games", "paid_games"]


def market_timeline(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per calendar month between the first and the last fetched detail record, with the market at its end.

    ``details`` and ``reviews`` are parsed rows, in which copies do no harm.  A title counts by its latest
    record fetched until then, and only while that has the type ``game``.
    """
    month = F.trunc(c("fetched_at").cast("date"), "month").alias("month")
    is_game = c("type") == "game"
    is_paid = is_game & ~c("is_free") & (c("price_final") > 0)

    def one_if(condition):
        return F.coalesce(condition, F.lit(False)).cast("long")

    state = F.struct(
        one_if(is_game).alias("games"),
        one_if(is_game & R.indie_analyzer(c("genres"), c("developers"), c("publishers"))).alias("indie_games"),
        one_if(is_game & c("is_free")).alias("free_games"), one_if(is_game & (c("price_discount_percent") > 0)).alias("discounted_games"),
        one_if(is_paid).alias("paid_games"), F.when(is_paid, c("price_final")).otherwise(0).cast("decimal(20,0)").alias("cents"))
    at = (c("fetched_at"), c("response_id"))
    # The latest record and the latest summary of each title and month; Spark combines them before it shuffles.
    both = details.select("app_id", month, F.struct(*at, state.alias("state")).alias("d"), F.lit(None).alias("r")).unionByName(
        reviews.select("app_id", month, F.lit(None).alias("d"), F.struct(*at, "total_reviews").alias("r")))
    months = computed_once(both.groupBy("app_id", "month").agg(F.max("d").alias("d"), F.max("r").alias("r")))

    of_title = Window.partitionBy("app_id").orderBy("month")
    known = months.select("app_id", "month", F.last("d.state", True).over(of_title).alias("state"),
                          F.last("r.total_reviews", True).over(of_title).alias("reviews")).where("state is not null")
    totals = known.select("app_id", "month", *(c(f"state.{name}").alias(name) for name in COUNTS), c("state.cents").alias("cents"),
                          (c("state.games") * F.coalesce("reviews", F.lit(0))).alias("total_reviews"))
    measures = [*COUNTS, "cents", "total_reviews"]
    changes = totals.select("month", *((c(m) - F.coalesce(F.lag(m).over(of_title), F.lit(0))).alias(m) for m in measures)).groupBy(
        "month").agg(*(F.sum(m).alias(m) for m in measures))

    calendar = months.where("d is not null").agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # A row per month, however many titles there are.
    until = Window.orderBy("month")
    return calendar.join(changes, "month", "left").select("month", *(
        F.coalesce(F.sum(m).over(until), F.lit(0)).alias(m) for m in measures)).select(
        "month", "games", "indie_games", "free_games", "discounted_games",
        F.try_divide(c("cents").cast("double"), c("paid_games") * 100.0).alias("avg_paid_price"), "total_reviews")


#: Every month looks at all responses fetched before its end.
MARKET_TIMELINE_SQL = f"""WITH {DETAILS_CTE}, {REVIEWS_CTE},
m AS (SELECT unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS month FROM details),
d AS (SELECT month, x.* FROM m JOIN details x ON fetched_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, app_id ORDER BY fetched_at DESC, response_id DESC) = 1),
v AS (SELECT month, x.app_id, total_reviews FROM m JOIN reviews x ON fetched_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, app_id ORDER BY fetched_at DESC, response_id DESC) = 1),
g AS (SELECT d.*, total_reviews FROM d LEFT JOIN v USING (month, app_id) WHERE type = 'game')
SELECT month::DATE AS month, count(app_id)::BIGINT AS games, count(*) FILTER (WHERE app_id IS NOT NULL AND {INDIE_ANALYZER_SQL})::BIGINT AS indie_games,
  count(*) FILTER (WHERE is_free)::BIGINT AS free_games, count(*) FILTER (WHERE price_discount_percent > 0)::BIGINT AS discounted_games,
  avg(price_final / 100) FILTER (WHERE NOT is_free AND price_final > 0) AS avg_paid_price, coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews
FROM m LEFT JOIN g USING (month) GROUP BY month"""
