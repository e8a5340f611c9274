"""Request-log analytics: streaming window statistics and health, and a batch quota audit.

The log's ``ts`` is a wall-clock TIMESTAMP_NTZ.  Spark's time windows take a
TIMESTAMP, so one is rebuilt from the wall clock's microseconds since 1970-01-01
(independent of the session time zone), and window bounds are turned back the same way.

Every request counts, however late it lands, and repeated request ids count once.  Each
micro-batch of the log stream appends counts and sums for the windows that its new requests
fall into, and the result adds these parts up.  So its cost depends on its own rows and
days, not on the length of the log.  A batch that is repeated after a failure
replaces its own earlier part.
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources import tables
from storelens.sources.catalog import stream_reader

c = F.col

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock TIMESTAMP_NTZ column."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ts}`)")


def event_time(ts: str = "ts") -> Column:
    """A TIMESTAMP with the same epoch value as the wall clock (for time windows)."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ts}`)"))


def to_wall(instant: str) -> Column:
    """Back from an event-time TIMESTAMP (a column path) to the wall-clock TIMESTAMP_NTZ."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")


LOG_COLUMNS = ("request_id", "ts", "success", "response_time")


# ------------------------------------------------------------------ parts of a log stream

def read_log_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader, folder = stream_reader(spark, path, schema, files_per_batch)
    return reader.parquet(folder)


def unseen(rows: DataFrame, noted: str, batch_id: int) -> DataFrame:
    """The requests of a micro-batch that no earlier one had.

    Copies of a request have its time.  So the ids noted below a folder lie in one folder per day, and
    only those of the days in this batch are read.
    """
    spark = rows.sparkSession
    if not tables.exists(spark, noted):
        return rows
    days = [f"{noted}/day={row.day}" for row in rows.select("day").distinct().collect()]
    known = [day for day in days if tables.exists(spark, day)]
    if not known:
        return rows
    # A repeated micro-batch doesn't count what its first attempt noted.
    ids = spark.read.schema("request_id long, day date, batch long").option("basePath", noted).parquet(*known)
    return rows.join(ids.where(c("batch") < batch_id), ["request_id", "day"], "left_anti")


def add_up(spark: SparkSession, stream: DataFrame, out_root: str, name: str, checkpoint: str,
           summarize: Callable[[DataFrame], DataFrame], max_batches: int | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Drive ``stream`` to the end of the available input; return what ``summarize`` made of each micro-batch's new requests.

    The same window can be in several of these parts, which the caller merges.  ``max_batches`` stops after that
    many micro-batches; the checkpoint makes the next run continue there.  ``keys`` are the columns that
    ``summarize`` needs besides ``LOG_COLUMNS``.
    """
    # A micro-batch is read with all columns of its stream, so the others are left out here.
    requests = stream.where("ts is not null").select(*LOG_COLUMNS, *keys, F.to_date("ts").alias("day"))
    seen = {"n": 0}

    def sink(batch: DataFrame, batch_id: int) -> None:
        noted = f"{out_root}/request_ids"
        once = unseen(batch, noted, batch_id).repartition("request_id").dropDuplicates(["request_id"])
        # Each minute's requests are brought together first; else every task has sums for nearly every window.
        by_minute = once.withColumn("minute", F.window("ts", "1 minute")).repartition("minute").drop("minute")
        tables.append_batch(out_root, name, summarize(by_minute), batch_id)
        # Each day's ids are brought together first; else every task writes a file for every day.
        ids = batch.select("request_id", "day", F.lit(batch_id).alias("batch")).hint("rebalance", "day")
        ids.write.partitionBy("day", "batch").mode("append").parquet(noted)
        seen["n"] += 1

    query = (requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    while query.isActive and (max_batches is None or seen["n"] < max_batches):
        query.awaitTermination(0.2)
    if max_batches is None:
        query.awaitTermination()
    query.stop()
    return tables.read_appended(spark, out_root, name)


# ------------------------------------------------------------------ window statistics

#: Counts and sums of requests; those of two sets add up to those of both.
ADDITIVE = ("total", "successes", "timed", "seconds")


def _added_up(log: DataFrame, *keys: str | Column) -> DataFrame:
    seconds = c("response_time").cast("decimal(28,12)")  # decimals add up to the same in any order
    sums = (F.count(F.lit(1)), F.count_if(c("success")), F.count("response_time"), F.sum(seconds))
    return log.groupBy(*keys).agg(*(part.alias(name) for name, part in zip(ADDITIVE, sums)))


def _joined_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*(column for column in parts.columns if column not in ADDITIVE)).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE))


def merged(parts: DataFrame) -> DataFrame:
    """One row per window from the parts of all micro-batches, with the mean ``latency``."""
    return _joined_up(parts).withColumn("latency", c("seconds").cast("double") / F.nullif(c("timed"), F.lit(0)))


def window_parts(log: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    # No window starts or ends within a pane.  So requests are added up once, and not for each window that they are in.
    panes = _added_up(log, "client_id", F.window(event_time("ts"), f"{gcd(size_s, slide_s)} seconds").alias("pane"))
    windows = F.window("pane.start", f"{size_s} seconds", f"{slide_s} seconds")
    return _joined_up(panes.select("client_id", windows.alias("w"), *ADDITIVE))


def window_stats(log: DataFrame, size_s: int = 300, slide_s: int = 60, limit: int = 200) -> DataFrame:
    """Per client and sliding window: requests, their outcomes, mean latency and what is left of the quota.

    Windows start at multiples of the slide.
    """
    return stats_of_parts(window_parts(log, size_s, slide_s), limit)


def stats_of_parts(parts: DataFrame, limit: int) -> DataFrame:
    return merged(parts).select(
        "client_id", to_wall("w.start").alias("window_start"), to_wall("w.end").alias("window_end"),
        "total", "successes", (c("total") - c("successes")).alias("failures"),
        (c("successes") / c("total")).alias("success_rate"),
        F.coalesce("latency", F.lit(0.0)).alias("avg_latency"),
        (F.lit(int(limit)) - c("successes")).cast("bigint").alias("capacity"))


def request_stats(spark: SparkSession, log_path: str, out_root: str, checkpoint: str, size_s: int = 300,
                  slide_s: int = 60, limit: int = 200, files_per_batch: int | None = None,
                  max_batches: int | None = None) -> DataFrame:
    """Streaming per-client sliding-window request statistics; returns the table of finished windows."""
    stream = read_log_stream(spark, log_path, spark.read.parquet(log_path).schema, files_per_batch)
    return stats_of_parts(add_up(spark, stream, out_root, "request_stats", checkpoint,
                                 lambda log: window_parts(log, size_s, slide_s), max_batches, keys=("client_id",)), limit)


# ------------------------------------------------------------------ health

def interval_parts(log: DataFrame, interval_s: int) -> DataFrame:
    return _added_up(log, F.window(event_time("ts"), f"{interval_s} seconds").alias("w"))


def health_of_parts(parts: DataFrame) -> DataFrame:
    """Per fixed interval: error rate, mean latency, a status and the pace factor that follows from it."""
    agg = merged(parts)
    err, lat = (c("total") - c("successes")) / c("total"), c("latency")
    status = (F.when((err > 0.1) | F.coalesce(lat > 5, F.lit(False)), F.lit("degraded"))
              .when((err < 0.05) & F.coalesce(lat < 2.5, F.lit(False)), F.lit("healthy"))
              .otherwise(F.lit("steady")))
    out = agg.select(to_wall("w.start").alias("interval_start"), "total",
                     err.alias("error_rate"), lat.alias("avg_latency"), status.alias("status"))
    return out.withColumn("factor", F.when(c("status") == "degraded", 0.8)
                          .when(c("status") == "healthy", 1.1).otherwise(1.0))


def request_health(spark: SparkSession, log_path: str, out_root: str, checkpoint: str, interval_s: int = 60,
                   files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Streaming health per fixed interval; returns the table of finished intervals."""
    stream = read_log_stream(spark, log_path, spark.read.parquet(log_path).schema, files_per_batch)
    return health_of_parts(add_up(spark, stream, out_root, "request_health", checkpoint,
                                  lambda log: interval_parts(log, interval_s), max_batches))


# ------------------------------------------------------------------ quota audit

def latency_percentiles(log: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile response times and the share of timeouts, per endpoint and clock hour.

    The percentiles are measured times whose rank is at most 0.1 % off, from summaries that Spark
    merges map-side, so a busy endpoint does not load one task.  Repeated request ids count once,
    and requests without a time of day are left out.
    """
    hour = 3_600_000_000
    timed_out = ~c("success") & F.lower("error_message").contains("timeout")
    once = log.where(c("ts").isNotNull()).select(
        "request_id", "endpoint", "response_time", F.coalesce(timed_out, F.lit(False)).alias("timed_out"),
        (wall_micros("ts") - F.pmod(wall_micros("ts"), F.lit(hour))).alias("micros")).dropDuplicates(["request_id"])
    per_hour = once.groupBy("endpoint", "micros").agg(
        F.count(F.lit(1)).alias("requests"), F.count("response_time").alias("timed"),
        F.percentile_approx("response_time", [0.5, 0.9, 0.99], 1000).alias("p"),
        F.avg(c("timed_out").cast("int")).alias("timeout_share"))
    return per_hour.select(
        "endpoint", F.expr(f"timestampadd(MICROSECOND, micros, {_EPOCH})").alias("hour_start"), "requests", "timed",
        *[F.get("p", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p90", "p99"))], "timeout_share")


def quota_audit(log: DataFrame, limit: int = 200, window_s: int = 300) -> DataFrame:
    """Per request: earlier successes of its client in the trailing window, and the verdict.

    Requests are partitioned by (client, time bucket of the window length), so
    a busy client spreads over many tasks.  Each bucket also receives the
    previous bucket's successes as context rows, which is all the history a
    trailing window of that length can reach.
    """
    w_us = int(window_s) * 1_000_000
    rows = log.dropDuplicates(["request_id"]).select(
        "request_id", "client_id", "ts", "success", wall_micros("ts").alias("us"))
    bucket = F.floor(c("us") / F.lit(w_us))
    # Every request goes to its own bucket; a success also goes to the next bucket as context.
    copies = F.when(c("success"), F.array(F.struct(bucket.alias("b"), F.lit(False).alias("ctx")),
                                          F.struct((bucket + 1).alias("b"), F.lit(True).alias("ctx")))) \
        .otherwise(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("ctx"))))
    both = (rows.select("*", F.inline(copies))
            .withColumn("s", c("success").cast("int")))
    part = Window.partitionBy("client_id", "b")
    before = part.orderBy("us", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    expired = part.orderBy("us").rangeBetween(Window.unboundedPreceding, -w_us)
    live = part.orderBy("us").rangeBetween(-w_us + 1, 0)
    scored = both.select(
        "*",
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("s").over(expired), F.lit(0)).alias("_expired"),
        F.min(F.when(c("success"), c("us"))).over(live).alias("_oldest"),
    ).where(~c("ctx"))
    prior = (c("_before") - c("_expired")).cast("bigint")
    over = prior + 1 > F.lit(int(limit))
    return scored.select(
        "request_id", "client_id", "ts", prior.alias("prior"), over.alias("over_limit"),
        F.when(over, (c("_oldest") + F.lit(w_us) - c("us")) / F.lit(1e6)).otherwise(F.lit(0.0)).alias("wait_seconds"),
    )


# ------------------------------------------------------------------ expected results in DuckDB SQL

REQUEST_STATS_SQL = """WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
w AS (SELECT client_id, (epoch_us(ts) // 60000000 - k) * 60000000 AS ws, success, response_time
  FROM r CROSS JOIN range(5) t(k))
SELECT client_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
  count(*)::BIGINT AS total, count(*) FILTER (WHERE success)::BIGINT AS successes,
  count(*) FILTER (WHERE NOT success)::BIGINT AS failures,
  (count(*) FILTER (WHERE success) / count(*))::DOUBLE AS success_rate,
  coalesce(avg(response_time), 0.0)::DOUBLE AS avg_latency,
  (200 - count(*) FILTER (WHERE success))::BIGINT AS capacity
FROM w GROUP BY client_id, ws"""

REQUEST_HEALTH_SQL = """WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
g AS (SELECT epoch_us(ts) // 60000000 * 60000000 AS s, count(*) AS total,
  count(*) FILTER (WHERE NOT success) / count(*) AS error_rate, avg(response_time) AS avg_latency
  FROM r GROUP BY 1),
x AS (SELECT make_timestamp(s) AS interval_start, total::BIGINT AS total, error_rate::DOUBLE AS error_rate,
  avg_latency::DOUBLE AS avg_latency,
  CASE WHEN error_rate > 0.1 OR coalesce(avg_latency > 5, false) THEN 'degraded'
    WHEN error_rate < 0.05 AND coalesce(avg_latency < 2.5, false) THEN 'healthy' ELSE 'steady' END AS status FROM g)
SELECT *, CASE status WHEN 'degraded' THEN 0.8 WHEN 'healthy' THEN 1.1 ELSE 1.0 END::DOUBLE AS factor FROM x"""

QUOTA_AUDIT_SQL = """WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, ts, success FROM api_requests),
s AS (SELECT client_id, ts, request_id FROM r WHERE success),
j AS (SELECT r.request_id, r.client_id, r.ts, count(s.request_id)::BIGINT AS prior, min(s.ts) AS oldest
  FROM r LEFT JOIN s ON s.client_id = r.client_id AND s.ts > r.ts - INTERVAL 300 SECOND
    AND (s.ts < r.ts OR (s.ts = r.ts AND s.request_id < r.request_id))
  GROUP BY r.request_id, r.client_id, r.ts)
SELECT request_id, client_id, ts, prior, prior + 1 > 200 AS over_limit,
  CASE WHEN prior + 1 > 200 THEN (epoch_us(oldest) + 300000000 - epoch_us(ts)) / 1e6 ELSE 0.0 END::DOUBLE AS wait_seconds
FROM j"""
