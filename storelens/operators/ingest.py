"""Ingest: screen listed apps, choose candidates, shape landed records, merge them into the catalog.

Landed responses are parsed by ``storelens.sources.landed``.  Per-app choices
("latest record", "earliest record") are aggregates of a struct keyed by
app_id, combined map-side, so an app fetched very often (one title takes a
large share of the fetches) never lands whole in one task.  Merges into the
catalog are joins on app_id, where every side has at most one row per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.functions.numeric import pct
from storelens.functions.text import contains_any
from storelens.sources.catalog import GAMES_COLUMNS
from storelens.sources.landed import latest_per_app

c = F.col

# Name substrings that mark a listed app as not a game (lower case).
NON_GAME_WORDS = ["dlc", "soundtrack", "demo", "trailer", "wallpaper", "tool"]
# Name substrings that make a listed app a likely indie candidate (lower case).
INDIE_KEYWORDS = [
    "indie", "independent", "pixel", "retro", "adventure", "casual", "puzzle", "platformer",
    "roguelike", "survival", "crafting", "sandbox", "exploration", "story", "narrative",
]

# The batch columns a landed record provides (store_games columns it can fill).
RECORD_COLUMNS = [x for x in GAMES_COLUMNS if x not in ("recommendation_score", "created_at", "updated_at")]


def _ts(now: datetime) -> Column:
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ------------------------------------------------------------------ screen candidates

def screen_candidates(entries: DataFrame) -> DataFrame:
    """Drop invalid ids and non-game names; flag names with indie keywords."""
    lname = F.lower(F.coalesce(c("name"), F.lit("")))
    kept = entries.where(c("appid").isNotNull() & (c("appid") > 0) & ~contains_any(lname, NON_GAME_WORDS))
    return kept.select("page_id", "position", "appid", contains_any(lname, INDIE_KEYWORDS).alias("has_keyword"))


def sample_candidates(screened: DataFrame, seeds: list[int], limit: int, seed: int,
                      keyword_quota: int = 500, random_quota: int = 500) -> DataFrame:
    """A reproducible shuffled batch from seeds, early keyword hits and random titles without a keyword.

    Keyword hits are the first distinct appids in listing order (a top-k, so
    each task keeps only ``keyword_quota`` rows); "random" is an order by a
    seeded hash, also a top-k.
    """
    spark = screened.sparkSession
    # Each appid at its first keyword listing (page_id, position); appids listed only without a keyword
    # have no such position.
    first_hit = screened.groupBy("appid").agg(
        F.min(F.when(c("has_keyword"), F.struct("page_id", "position"))).alias("first"))
    hits = (first_hit.where(c("first").isNotNull()).orderBy(c("first").asc(), c("appid").asc())
            .limit(keyword_quota).select("appid"))
    others = (first_hit.where(c("first").isNull())
              .orderBy(F.xxhash64(c("appid"), F.lit(seed)), c("appid")).limit(random_quota).select("appid"))
    seed_df = spark.createDataFrame([(int(s),) for s in seeds], "appid bigint")
    pool = seed_df.unionByName(hits).unionByName(others).distinct()
    # The pool never holds more than seeds + both quotas, so a larger limit keeps it whole.
    cap = min(int(limit), len(seeds) + keyword_quota + random_quota)
    return pool.orderBy(F.xxhash64(c("appid"), F.lit(seed + 1)), c("appid")).limit(cap)


def pending_ids(screened: DataFrame, catalog: DataFrame, tried: DataFrame) -> DataFrame:
    """Screened appids neither stored in the catalog nor already tried."""
    ids = screened.select("appid").distinct()
    return (ids.join(catalog.select(c("app_id").alias("appid")), "appid", "left_anti")
            .join(tried.select(c("app_id").alias("appid")), "appid", "left_anti"))


# ------------------------------------------------------------------ latest reviews

def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each app's latest review summary (by fetched_at, then response_id), without the review texts."""
    return latest_per_app(reviews.drop("reviews"), ["fetched_at", "response_id"])


def shape_records(details: DataFrame, summaries: DataFrame) -> DataFrame:
    """Detail records (one per app) with review counts from the app's summary, as catalog columns."""
    counts = summaries.select("app_id", c("total_positive").alias("positive_reviews"),
                              c("total_negative").alias("negative_reviews"), "total_reviews")
    joined = details.join(counts, "app_id", "left")
    return joined.select(*[
        F.coalesce(c(x), F.lit(False)).alias(x) if x.startswith("platforms_") else c(x)
        for x in RECORD_COLUMNS])


def flatten_records(details: DataFrame, reviews: DataFrame, earliest: bool = False) -> DataFrame:
    """One catalog-shaped row per app with a parsed detail record.

    ``details`` and ``reviews`` are parsed rows (copies may repeat: choosing
    one row per app makes them harmless).  The detail record is the latest
    by (fetched_at, response_id), or the earliest with ``earliest``.
    """
    chosen = latest_per_app(details, ["fetched_at", "response_id"], earliest=earliest)
    return shape_records(chosen, latest_reviews(reviews))


# ------------------------------------------------------------------ as catalog rows

def as_catalog_rows(batch: DataFrame, now: datetime) -> DataFrame:
    """Batch records as new catalog rows: no score, created and updated now."""
    t = _ts(now)
    return batch.select(*RECORD_COLUMNS, F.lit(None).cast("double").alias("recommendation_score"),
                        t.alias("created_at"), t.alias("updated_at")).select(*GAMES_COLUMNS)


UPSERT_REFRESHED = ["name", "detailed_description", "short_description", "positive_reviews",
                    "negative_reviews", "total_reviews"]


def upsert_games(catalog: DataFrame, batch: DataFrame, now: datetime,
                 update_columns: list[str] = UPSERT_REFRESHED) -> DataFrame:
    """Insert new titles; on existing ones refresh only ``update_columns`` and updated_at.

    A full outer join on app_id with a match marker (not ``coalesce``), so a
    NULL in the batch overwrites the stored value, as the merge intends.
    Running it twice with the same ``now`` gives the same table.
    """
    old = catalog.select(*GAMES_COLUMNS).withColumn("_old", F.lit(True))
    new = as_catalog_rows(batch, now).select(*[c(x).alias(f"_n_{x}") for x in GAMES_COLUMNS]).withColumn(
        "_new", F.lit(True))
    j = old.join(new, old["app_id"] == new["_n_app_id"], "full_outer")
    only_new = c("_old").isNull()
    out = []
    for x in GAMES_COLUMNS:
        if x == "app_id":
            out.append(F.coalesce(c("app_id"), c("_n_app_id")).alias(x))
        elif x == "updated_at" or x in update_columns:
            out.append(F.when(c("_new").isNotNull(), c(f"_n_{x}")).otherwise(c(x)).alias(x))
        else:
            out.append(F.when(only_new, c(f"_n_{x}")).otherwise(c(x)).alias(x))
    return j.select(*out)


def insert_if_absent(catalog: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Add batch rows whose key is absent; existing rows never change (first write wins)."""
    new = as_catalog_rows(batch, now).join(catalog.select("app_id"), "app_id", "left_anti")
    return catalog.select(*GAMES_COLUMNS).unionByName(new)


def append_review_snapshots(history: DataFrame, summaries: DataFrame, now: datetime,
                            id_origin: DataFrame | None = None) -> DataFrame:
    """The new history rows, one per parsed summary, with fresh unique snapshot ids.

    A new id is the largest existing id plus the summary's response_id offset
    from the smallest response id of ``id_origin`` (default: the summaries),
    so ids are unique (response ids are unique after parsing) and a retry
    writes the same ids.  The two offsets are fetched as numbers.
    """
    base = history.agg(F.coalesce(F.max("snapshot_id"), F.lit(0))).first()[0]
    origin = (id_origin if id_origin is not None else summaries).agg(F.min("response_id")).first()[0]
    return summaries.select(
        (F.lit(int(base)) + c("response_id") - F.lit(int(origin or 0)) + 1).cast("bigint").alias("snapshot_id"),
        "app_id", "total_positive", "total_negative", "total_reviews", "review_score", "review_score_desc",
        _ts(now).alias("created_at"))


# ------------------------------------------------------------------ running totals

def running_totals(per_key: DataFrame, key: str, values: list[str], bucket: int = 4096) -> DataFrame:
    """Running sums of ``values`` in ascending ``key`` without a single-task window.

    Keys are grouped into buckets of ``bucket`` consecutive ids; bucket totals
    get a prefix sum over the (small) bucket table, and each row adds its
    running sum within its bucket.
    """
    b = F.floor(c(key) / F.lit(bucket))
    rows = per_key.withColumn("_b", b)
    totals = rows.groupBy("_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                    for v in values])
    within = Window.partitionBy("_b").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(offsets, "_b")
    return joined.select(*per_key.columns,
                         *[(c(f"_o_{v}") + F.sum(v).over(within)).cast("bigint").alias(f"cum_{v}")
                           for v in values])


def ingest_progress(tried: DataFrame, target: int) -> DataFrame:
    per_batch = tried.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(c("outcome") == "skipped").alias("skipped"),
        F.count_if(c("outcome") == "collected").alias("collected"),
        F.min("tried_at").alias("_first"), F.max("tried_at").alias("_last"),
    )
    cum = running_totals(per_batch, "batch_id", ["processed", "collected"])
    hours = F.expr("timestampdiff(MICROSECOND, _first, _last)") / F.lit(3.6e9)
    return cum.select(
        "batch_id", "processed", "skipped", "collected",
        pct(c("collected"), c("processed") - c("skipped")).alias("acceptance_pct"),
        "cum_processed", "cum_collected",
        pct(c("cum_collected"), F.lit(int(target))).alias("target_pct"),
        F.try_divide(c("processed").cast("double"), F.when(hours > 0, hours)).alias("per_hour"),
    )


# ------------------------------------------------------------------ collector gate

def collector_gate(records: DataFrame) -> Column:
    return R.indie_collector(c("name"), c("type"), c("genres"), c("categories"), c("developers"),
                             c("publishers"))


def indie_collector_rule(records: DataFrame) -> DataFrame:
    return records.select("response_id", "app_id", collector_gate(records).alias("keep"))


def indie_api_rule(records: DataFrame) -> DataFrame:
    return records.select("response_id", "app_id",
                          R.indie_api(c("genres"), c("categories"), c("publishers")).alias("is_indie"))
