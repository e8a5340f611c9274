"""Price history: the offers of each title over time, from the landed detail records.

A title can have a large share of all records, so no step sorts all of one title's.  Changes are
found within each day.  A small table with a title's days then tells whether an offer goes on from
the day before and how many periods came earlier, which numbers the periods of all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.frames import computed_once
from storelens.sources.landed import DETAILS_CTE

c = F.col

OFFER_COLUMNS = ["is_free", "price_currency", "price_initial", "price_final", "price_discount_percent"]


def price_history(details: DataFrame) -> DataFrame:
    """One row per title and period of an unchanged offer, numbered by ``version``.

    ``details`` has parsed records, each ``response_id`` once.  They count in the order in which they were
    fetched, whenever they landed.  A null equals a null.  An offer that comes back starts a new period.
    """
    at = F.struct("fetched_at", "response_id")
    rows = details.select("app_id", F.to_date("fetched_at").alias("day"), at.alias("at"), F.struct(*OFFER_COLUMNS).alias("offer"))
    in_day = Window.partitionBy("app_id", "day").orderBy("at")
    before = F.lag("offer").over(in_day)
    rows = computed_once(rows.withColumn("changed", before.isNotNull() & ~before.eqNullSafe(c("offer")))
                         .withColumn("changes", F.sum(c("changed").cast("int")).over(in_day)))

    days = rows.groupBy("app_id", "day").agg(
        F.min_by("offer", "at").alias("first"), F.max_by("offer", "at").alias("last"), F.max("changes").alias("in_day"))
    of_title = Window.partitionBy("app_id").orderBy("day")
    goes_on = F.coalesce(F.lag("last").over(of_title).eqNullSafe(c("first")), F.lit(False))
    days = days.withColumn("starts", (~goes_on).cast("int")).withColumn(
        "base", F.sum(c("starts") + c("in_day")).over(of_title) - c("in_day"))
    periods = rows.join(days.select("app_id", "day", "base"), ["app_id", "day"]).groupBy(
        "app_id", (c("base") + c("changes")).cast("int").alias("version")).agg(
        F.any_value("offer").alias("offer"), F.min("at.fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("observations"))
    periods = computed_once(periods)
    following = periods.select("app_id", (c("version") - 1).alias("version"), c("valid_from").alias("valid_to"))
    return periods.join(following, ["app_id", "version"], "left").select(
        "app_id", "version", "offer.*", "valid_from", "valid_to", "observations")


# ------------------------------------------------------------------ what discounts bring

def discount_effect(periods: DataFrame, history: DataFrame) -> DataFrame:
    """Reviews gained per level of discount, against what the same titles gain at their usual pace.

    ``periods`` is a price history, and ``history`` has snapshots of review totals.  A change between two snapshots
    is spread evenly over the time between them.  Only titles seen at two levels or more count.
    """
    level = "price_discount_percent"
    gained = discounted_time(periods, history).groupBy("app_id", level).agg(F.sum("days").alias("days"), F.sum("gained").alias("gained"))
    of_title = Window.partitionBy("app_id")
    compared = gained.select("*", F.count(F.lit(1)).over(of_title).alias("levels"),
                             (F.sum("gained").over(of_title) / F.sum("days").over(of_title)).alias("pace")).where("levels > 1")
    return compared.groupBy(level).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("days").alias("days"), F.sum("gained").alias("reviews_gained"),
        F.sum(c("days") * c("pace")).alias("expected_reviews")).withColumn("uplift", F.try_divide("reviews_gained", "expected_reviews"))


def discounted_time(periods: DataFrame, history: DataFrame) -> DataFrame:
    """The time of each title cut at its snapshots and price changes: ``app_id``, ``price_discount_percent``, ``days``, ``gained``.

    What lies around an instant is looked up within its day, and beyond that in a table with one row per title and day.
    So a title with very many rows is never sorted in one task.
    """
    snapshots = history.select("app_id", c("created_at").alias("at"), F.struct("snapshot_id", "total_reviews", "created_at").alias("snapshot"), F.lit(None).alias("offer"))
    offers = periods.select("app_id", c("valid_from").alias("at"), F.lit(None).alias("snapshot"), F.struct("version", "price_discount_percent").alias("offer"))
    # Of several snapshots or offers at one instant, the last one written counts.
    instants = computed_once(snapshots.unionByName(offers).groupBy("app_id", F.to_date("at").alias("day"), "at").agg(
        F.max("snapshot").alias("snapshot"), F.max("offer").alias("offer")))

    first_snapshot = F.min_by("snapshot", F.when(c("snapshot").isNotNull(), c("at")))
    days = instants.groupBy("app_id", "day").agg(
        F.min("at").alias("at"), first_snapshot.alias("first"),
        F.max_by("snapshot", F.when(c("snapshot").isNotNull(), c("at"))).alias("last"), F.max("offer").alias("offer"))
    by_day = Window.partitionBy("app_id").orderBy("day")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    around = days.select("app_id", "day", F.last("last", True).over(earlier).alias("last_before"), F.last("offer", True).over(earlier).alias("offer_before"),
                         F.first("first", True).over(later).alias("first_after"), F.lead("at").over(by_day).alias("at_after"))

    in_day = Window.partitionBy("app_id", "day").orderBy("at")
    so_far, rest = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(1, Window.unboundedFollowing)
    pieces = instants.select("app_id", "day", "at", F.last("snapshot", True).over(so_far).alias("s"), F.last("offer", True).over(so_far).alias("o"),
                             F.first("snapshot", True).over(rest).alias("t"), F.lead("at").over(in_day).alias("until")).join(around, ["app_id", "day"])
    pieces = pieces.select("app_id", "at", F.coalesce("until", "at_after").alias("until"), F.coalesce("s", "last_before").alias("s"),
                           F.coalesce("t", "first_after").alias("t"), F.coalesce("o", "offer_before")["price_discount_percent"].alias("price_discount_percent"))
    days_here, days_between = _days("at", "until"), _days("s.created_at", "t.created_at")
    return pieces.where("s is not null and t is not null and price_discount_percent is not null").select(
        "app_id", "price_discount_percent", days_here.alias("days"),
        ((c("t.total_reviews") - c("s.total_reviews")) * days_here / days_between).alias("gained"))


def _days(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", c(start), c(end)) / F.lit(86_400_000_000.0)


_OFFER = ", ".join(OFFER_COLUMNS)

PRICE_HISTORY_SQL = f"""WITH {DETAILS_CTE},
o AS (SELECT app_id, {_OFFER}, fetched_at, response_id, row({_OFFER})::VARCHAR AS offer FROM details),
s AS (SELECT *, coalesce(offer <> lag(offer) OVER w, true)::INT AS starts FROM o
  WINDOW w AS (PARTITION BY app_id ORDER BY fetched_at, response_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY app_id ORDER BY fetched_at, response_id) AS version FROM s),
p AS (SELECT app_id, version::INT AS version, {_OFFER}, min(fetched_at) AS valid_from, count(*)::BIGINT AS observations
  FROM v GROUP BY app_id, version, {_OFFER})
SELECT app_id, version, {_OFFER}, valid_from, lead(valid_from) OVER (PARTITION BY app_id ORDER BY version) AS valid_to, observations FROM p"""

#: Every interval between snapshots meets every price period that overlaps it.
DISCOUNT_EFFECT_SQL = f"""WITH p AS ({PRICE_HISTORY_SQL}),
h AS (SELECT app_id, created_at, total_reviews FROM review_history
  QUALIFY row_number() OVER (PARTITION BY app_id, created_at ORDER BY snapshot_id DESC) = 1),
i AS (SELECT app_id, created_at AS a, lead(created_at) OVER w AS z, lead(total_reviews) OVER w - total_reviews AS change
  FROM h WINDOW w AS (PARTITION BY app_id ORDER BY created_at)),
o AS (SELECT app_id, price_discount_percent, change, epoch_us(z) - epoch_us(a) AS whole,
  epoch_us(least(z, coalesce(valid_to, z))) - epoch_us(greatest(a, valid_from)) AS part
  FROM i JOIN p USING (app_id) WHERE z IS NOT NULL AND price_discount_percent IS NOT NULL),
t AS (SELECT app_id, price_discount_percent, sum(part) / 86400000000 AS days, sum(change * part / whole) AS gained FROM o
  WHERE part > 0 GROUP BY ALL),
u AS (SELECT *, sum(gained) OVER (PARTITION BY app_id) / sum(days) OVER (PARTITION BY app_id) AS pace FROM t
  QUALIFY count(*) OVER (PARTITION BY app_id) > 1)
SELECT price_discount_percent, count(*)::BIGINT AS titles, sum(days) AS days, sum(gained) AS reviews_gained,
  sum(days * pace) AS expected_reviews, sum(gained) / nullif(sum(days * pace), 0) AS uplift FROM u GROUP BY price_discount_percent"""
