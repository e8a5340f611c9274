"""Derived insights and long-form reports assembled from the one-row and small results.

Insights are rows of (topic or code, label, value) computed from aggregate
results; reports stack the numeric columns of several results into one long
table (section, subject, metric, value, label) stamped with a report id.
Inputs here are a handful of rows, so the unions and unpivots are cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.frames import combine_rows

c = F.col

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _topic(frame: DataFrame, topic: str, value: Column, code: Column) -> DataFrame:
    return frame.select(F.lit(topic).alias("topic"), code.alias("code"), value.cast("double").alias("value"))


def market_insights(overview: DataFrame, tiers: DataFrame, concentration: DataFrame, platforms: DataFrame,
                    developers: DataFrame) -> DataFrame:
    """Five rule-based insights; a NULL value takes the last code."""
    v = c("value")
    low_price = tiers.agg(
        F.coalesce(F.sum(F.when(c("price_category").isin("Free", "Budget ($0-5)"), c("pct"))), F.lit(0.0))
        .alias("value"))
    multi = platforms.select(F.try_divide((c("windows_mac") + c("all_platforms")).cast("double") * 100.0,
                                          c("total_games")).alias("value"))
    return _union([
        _topic(overview.select(c("indie_pct").alias("value")), "market_structure", v,
               F.when(v > 50, "major_segment").otherwise("niche")),
        _topic(low_price, "price_strategy", v, F.when(v > 60, "low_price_dominant").otherwise("mixed")),
        _topic(concentration.select(c("hhi").alias("value")), "genre_diversity", v,
               F.when(v < 1000, "high").when(v < 2500, "moderate").otherwise("concentrated")),
        _topic(multi, "platform_strategy", v, F.when(v > 50, "multi_platform").otherwise("windows_led")),
        _topic(developers.select(c("concentration_pct").alias("value")), "developer_ecosystem", v,
               F.when(v < 20, "distributed").otherwise("led_by_few")),
    ])


def market_highlights(genre_trends: DataFrame, size: DataFrame, price_trends: DataFrame,
                      tiers: DataFrame) -> DataFrame:
    """Largest genre, indie share, mean price, free-band count, mean price of successful tiers."""
    def row(frame: DataFrame, code: str, value: Column, subject: Column | None = None) -> DataFrame:
        return frame.select(F.lit(code).alias("code"),
                            (subject if subject is not None else F.lit(None).cast("string")).alias("subject"),
                            value.cast("double").alias("value")).where(c("value").isNotNull())

    top = genre_trends.orderBy(c("game_count").desc(), c("genre").asc()).limit(1)
    success_price = tiers.where(c("tier").isin("Highly Successful", "Successful")).agg(
        F.avg("avg_price").alias("v"))
    return _union([
        row(top, "top_genre", c("game_count"), c("genre")),
        row(size, "indie_share", c("indie_pct")),
        row(size, "avg_price", c("avg_price")),
        row(price_trends.where(c("price_tier") == "Free"), "free_band", c("game_count")),
        row(success_price, "success_price", c("v")),
    ])


def market_signals(kpis: DataFrame, overview: DataFrame) -> DataFrame:
    """Threshold signals over the dashboard indicators; a NULL value has a NULL level."""
    def signals(frame: DataFrame, levels: dict[str, tuple[str, Callable[[Column], Column]]]) -> DataFrame:
        return frame.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("signal"), c(col).cast("double").alias("value"), level(c(col).cast("double")).alias("level"))
            for name, (col, level) in levels.items()])))

    return _union([
        signals(kpis, {
            "reviewed": ("reviewed_pct", lambda v: F.when(v > 70, "high").when(v > 50, "medium").when(v.isNotNull(), "low")),
            "paid_price": ("avg_paid_price", lambda v: F.when(v < 10, "low").when(v < 20, "medium").when(v.isNotNull(), "high")),
            "free_share": ("free_pct", lambda v: F.when(v > 20, "high").when(v > 10, "medium").when(v.isNotNull(), "low")),
            "median_price": ("median_price", lambda v: F.when(v <= 10, "low").when(v <= 25, "medium").when(v.isNotNull(), "high"))}),
        signals(overview, {
            "indie_share": ("indie_pct", lambda v: F.when(v > 50, "high").when(v.isNotNull(), "low")),
            "windows": ("windows_pct", lambda v: F.when(v > 90, "high").when(v.isNotNull(), "low"))}),
    ])


def insight_payloads(kpis: DataFrame, genres: DataFrame, tiers: DataFrame, success_tiers: DataFrame) -> DataFrame:
    """One JSON summary per dashboard section, as input for generated commentary.

    Lists inside a payload come from top-k results (at most a few rows), so
    gathering them into one row is bounded.
    """
    top3 = genres.orderBy(c("game_count").desc(), c("primary_genre").asc()).limit(3).agg(
        F.collect_list(F.struct("primary_genre", "game_count")).alias("top_genres"))
    kpi_doc = combine_rows(kpis, top3)
    top5 = genres.orderBy(c("game_count").desc(), c("primary_genre").asc()).limit(5).agg(
        F.collect_list(F.struct(*genres.columns)).alias("genres"))
    tier_doc = tiers.agg(F.collect_list(F.struct("price_category", "pct")).alias("tiers"))
    profile = success_tiers.where(c("tier").isin("Highly Successful", "Successful")).agg(
        F.sum("game_count").alias("successful_games"),
        F.avg("avg_price").alias("avg_price"),
        F.avg("avg_platforms").alias("avg_platforms"),
        F.avg("indie_pct").alias("indie_pct"),
        F.avg("avg_rating").alias("avg_rating"))

    def doc(frame: DataFrame, section: str) -> DataFrame:
        return frame.select(F.lit(section).alias("section"),
                            F.to_json(F.struct(*frame.columns)).alias("payload"))

    return _union([doc(kpi_doc, "kpis"), doc(top5, "genres"), doc(tier_doc, "pricing"),
                   doc(profile, "success_profile")])


# ------------------------------------------------------------------ long reports

def numeric_columns(frame: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in frame.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def section_rows(frame: DataFrame, section: str, subject: str | None = None,
                 metrics: list[str] | None = None) -> DataFrame:
    """(section, subject, metric, value, label) rows for chosen numeric columns of a result."""
    metrics = metrics if metrics is not None else numeric_columns(frame, (subject,) if subject else ())
    subj = c(subject).cast("string") if subject else F.lit(None).cast("string")
    base = frame.select(subj.alias("subject"), *[c(m).cast("double").alias(m) for m in metrics])
    long = base.unpivot(["subject"], metrics, "metric", "value")
    return long.select(F.lit(section).alias("section"), "subject", "metric", "value",
                       F.lit(None).cast("string").alias("label"))


def label_rows(frame: DataFrame, section: str, subject: str, label: str, value: str, metric: str) -> DataFrame:
    return frame.select(F.lit(section).alias("section"), c(subject).cast("string").alias("subject"),
                        F.lit(metric).alias("metric"), c(value).cast("double").alias("value"),
                        c(label).cast("string").alias("label"))


def stamp(rows: DataFrame, report_id: str, now: datetime) -> DataFrame:
    t = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return rows.select(F.lit(report_id).alias("report_id"), t.alias("generated_at"), *rows.columns)


def metric_rows(frame: DataFrame, section: str) -> DataFrame:
    """(section, metric, value) for numeric, boolean and timestamp columns of a one-row result.

    Booleans become 1 or 0; timestamps become seconds since 1970-01-01.
    """
    cols = []
    for f in frame.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            cols.append(c(f.name).cast("double").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(c(f.name).cast("int").cast("double").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                            f"cast(`{f.name}` as timestamp_ntz))")
            cols.append((micros / F.lit(1e6)).alias(f.name))
    base = frame.select(F.lit(0).alias("_id"), *cols)
    names = [n for n in base.columns if n != "_id"]
    return base.unpivot(["_id"], names, "metric", "value").select(
        F.lit(section).alias("section"), "metric", "value")
