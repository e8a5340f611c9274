"""Parsing of landed store-API responses.

Responses land as raw JSON text in Parquet tables.  They are parsed with fixed
schemas by ``from_json`` (JVM side, no Python); a body that is NULL or not
valid JSON parses to NULL and yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

APP_LIST_SCHEMA = T.StructType([
    T.StructField("applist", T.StructType([
        T.StructField("apps", T.ArrayType(T.StructType([
            T.StructField("appid", T.LongType()),
            T.StructField("name", T.StringType()),
        ]))),
    ])),
])

_DESCRIBED = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("description", T.StringType()),
]))

DETAIL_RECORD_SCHEMA = T.StructType([
    T.StructField("store_appid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("detailed_description", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("price_overview", T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("initial", T.LongType()),
        T.StructField("final", T.LongType()),
        T.StructField("discount_percent", T.LongType()),
        T.StructField("final_formatted", T.StringType()),
    ])),
    T.StructField("release_date", T.StructType([
        T.StructField("coming_soon", T.BooleanType()),
        T.StructField("date", T.StringType()),
    ])),
    T.StructField("platforms", T.StructType([
        T.StructField("windows", T.BooleanType()),
        T.StructField("mac", T.BooleanType()),
        T.StructField("linux", T.BooleanType()),
    ])),
    T.StructField("genres", _DESCRIBED),
    T.StructField("categories", _DESCRIBED),
])

# The body is keyed by the requested id, so it parses to a map.
DETAIL_BODY_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("data", DETAIL_RECORD_SCHEMA),
]))

REVIEW_BODY_SCHEMA = T.StructType([
    T.StructField("success", T.IntegerType()),
    T.StructField("query_summary", T.StructType([
        T.StructField("num_reviews", T.LongType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_score_desc", T.StringType()),
        T.StructField("total_positive", T.LongType()),
        T.StructField("total_negative", T.LongType()),
        T.StructField("total_reviews", T.LongType()),
    ])),
    T.StructField("reviews", T.ArrayType(T.StringType())),
])

# Columns of a parsed detail record, in output order.
DETAIL_COLUMNS = [
    "response_id", "app_id", "fetched_at", "name", "type", "is_free", "detailed_description",
    "short_description", "developers", "publishers", "price_currency", "price_initial",
    "price_final", "price_discount_percent", "release_date_text", "release_date_coming_soon",
    "platforms_windows", "platforms_mac", "platforms_linux", "genres", "categories",
]

REVIEW_COLUMNS = [
    "response_id", "app_id", "fetched_at", "total_positive", "total_negative", "total_reviews",
    "review_score", "review_score_desc", "reviews",
]

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def whole_json(body: str, schema: T.DataType) -> Column:
    """The one JSON value that makes up a body; null if it is invalid or followed by anything else.

    The parser stops at the end of the first value, so the body is read as the only element of a list.
    """
    found = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def parse_app_list(pages: DataFrame) -> DataFrame:
    """One row per entry of every parseable app-list page, with its position."""
    parsed = pages.select("page_id", whole_json("body", APP_LIST_SCHEMA).alias("j"))
    return (
        parsed.where(F.col("j.applist.apps").isNotNull())
        .select("page_id", F.posexplode("j.applist.apps").alias("position", "app"))
        .select("page_id", F.col("position").cast("int").alias("position"),
                F.col("app.appid").alias("appid"), F.col("app.name").alias("name"))
    )


def _detail_entry(responses: DataFrame) -> DataFrame:
    body = whole_json("body", DETAIL_BODY_SCHEMA)
    return responses.select(
        "*",
        body.alias("_map"),
    ).withColumn("_entry", F.try_element_at("_map", F.col("app_id").cast("string")))


def detail_outcome(map_col: Column, entry_col: Column) -> Column:
    """Why a detail response does or does not yield a record."""
    return (
        F.when(map_col.isNull(), F.lit("unparseable"))
        .when(entry_col.isNull(), F.lit("mismatched"))
        .when(~F.coalesce(entry_col["success"], F.lit(False)) | entry_col["data"].isNull(),
              F.lit("failed"))
        .otherwise(F.lit("parsed"))
    )


def _descriptions(arr: Column) -> Column:
    return F.coalesce(F.transform(arr, lambda g: g["description"]), _empty_strings())


def _record_columns(d: Column) -> list[Column]:
    return [
        F.coalesce(d["name"], F.lit("")).alias("name"),
        F.coalesce(d["type"], F.lit("")).alias("type"),
        F.coalesce(d["is_free"], F.lit(False)).alias("is_free"),
        d["detailed_description"].alias("detailed_description"),
        d["short_description"].alias("short_description"),
        F.coalesce(d["developers"], _empty_strings()).alias("developers"),
        F.coalesce(d["publishers"], _empty_strings()).alias("publishers"),
        d["price_overview"]["currency"].alias("price_currency"),
        d["price_overview"]["initial"].alias("price_initial"),
        d["price_overview"]["final"].alias("price_final"),
        d["price_overview"]["discount_percent"].alias("price_discount_percent"),
        d["release_date"]["date"].alias("release_date_text"),
        d["release_date"]["coming_soon"].alias("release_date_coming_soon"),
        d["platforms"]["windows"].alias("platforms_windows"),
        d["platforms"]["mac"].alias("platforms_mac"),
        d["platforms"]["linux"].alias("platforms_linux"),
        _descriptions(d["genres"]).alias("genres"),
        _descriptions(d["categories"]).alias("categories"),
    ]


def parse_app_details(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flat typed records of successful lookups of the requested id.

    Repeated landings of one response (same ``response_id``) are copies; with
    ``dedupe`` they count once.  The dedupe runs after parsing and filtering,
    so only kept records are shuffled.  Consumers that keep one record per app
    anyway can pass ``dedupe=False`` and save the shuffle.
    """
    e = _detail_entry(responses.select("response_id", "app_id", "fetched_at", "body"))
    kept = e.where(detail_outcome(F.col("_map"), F.col("_entry")) == "parsed")
    out = kept.select("response_id", "app_id", "fetched_at", *_record_columns(F.col("_entry.data")))
    return out.dropDuplicates(["response_id"]) if dedupe else out


def detail_outcomes(responses: DataFrame) -> DataFrame:
    """Each landed detail response with its batch and its outcome: parsed, unparseable, mismatched or failed."""
    e = _detail_entry(responses.select("response_id", "batch_id", "app_id", "body"))
    return e.select("response_id", "batch_id", detail_outcome(F.col("_map"), F.col("_entry")).alias("outcome"))


def detail_parse_counts(responses: DataFrame) -> DataFrame:
    """Count distinct responses per outcome."""
    return detail_outcomes(responses).groupBy("outcome").agg(F.count_distinct("response_id").alias("responses"))


def is_review_summary(body: str) -> Column:
    """Whether a review response succeeded and so yields a summary."""
    return F.coalesce(whole_json(body, REVIEW_BODY_SCHEMA)["success"] == 1, F.lit(False))


def parse_reviews(responses: DataFrame, dedupe: bool = True, keep_reviews: int = 10) -> DataFrame:
    """One typed summary row per successful review response (``success`` = 1)."""
    j = whole_json("body", REVIEW_BODY_SCHEMA)
    parsed = responses.select("response_id", "app_id", "fetched_at", j.alias("j"))
    s = F.col("j.query_summary")
    out = parsed.where(F.coalesce(F.col("j.success") == 1, F.lit(False))).select(
        "response_id", "app_id", "fetched_at",
        F.coalesce(s["total_positive"], F.lit(0)).cast("bigint").alias("total_positive"),
        F.coalesce(s["total_negative"], F.lit(0)).cast("bigint").alias("total_negative"),
        F.coalesce(s["total_reviews"], F.lit(0)).cast("bigint").alias("total_reviews"),
        F.coalesce(s["review_score"], F.lit(0)).cast("int").alias("review_score"),
        F.coalesce(s["review_score_desc"], F.lit("")).alias("review_score_desc"),
        F.coalesce(F.slice(F.col("j.reviews"), 1, keep_reviews), _empty_strings()).alias("reviews"),
    )
    return out.dropDuplicates(["response_id"]) if dedupe else out


def latest_per_app(records: DataFrame, order: list[str], earliest: bool = False) -> DataFrame:
    """One row per app_id: the row with the greatest (or least) ordering key.

    Implemented as an aggregate of a struct, which Spark combines map-side, so a
    title with a large share of the fetches does not load one task.
    """
    value_cols = [c for c in records.columns if c != "app_id"]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*value_cols).alias("v"))
    agg = F.min(packed) if earliest else F.max(packed)
    return records.groupBy("app_id").agg(agg.alias("_best")).select("app_id", "_best.v.*")


# ---------------------------------------------------------------- expected results in DuckDB SQL

APP_LIST_SQL = """WITH p AS (SELECT page_id, json_extract(body, '$.applist.apps') AS apps FROM app_list_pages
  WHERE json_valid(body) AND json_type(json_extract(body, '$.applist.apps')) = 'ARRAY'),
e AS (SELECT page_id, apps, unnest(range(json_array_length(apps)::BIGINT)) AS position FROM p)
SELECT page_id, position::INT AS position,
  TRY_CAST(json_extract(apps, '$[' || position || '].appid') AS BIGINT) AS appid,
  json_extract_string(apps, '$[' || position || '].name') AS name FROM e"""

# Parsed detail records (one per response_id) as a common table expression named ``details``.
DETAILS_CTE = """dr AS (SELECT DISTINCT ON (response_id) response_id, app_id, fetched_at, body FROM detail_responses),
de AS (SELECT response_id, app_id, fetched_at,
  CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    THEN json_extract(body, '$."' || app_id::VARCHAR || '"') END AS entry FROM dr),
dp AS (SELECT response_id, app_id, fetched_at, json_extract(entry, '$.data') AS d FROM de
  WHERE json_type(json_extract(entry, '$.success')) = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
    AND json_type(json_extract(entry, '$.data')) = 'OBJECT'),
details AS (SELECT response_id, app_id, fetched_at,
  coalesce(json_extract_string(d, '$.name'), '') AS name,
  coalesce(json_extract_string(d, '$.type'), '') AS type,
  coalesce(TRY_CAST(json_extract(d, '$.is_free') AS BOOLEAN), false) AS is_free,
  json_extract_string(d, '$.detailed_description') AS detailed_description,
  json_extract_string(d, '$.short_description') AS short_description,
  coalesce(from_json(json_extract(d, '$.developers'), '["VARCHAR"]'), []::VARCHAR[]) AS developers,
  coalesce(from_json(json_extract(d, '$.publishers'), '["VARCHAR"]'), []::VARCHAR[]) AS publishers,
  json_extract_string(d, '$.price_overview.currency') AS price_currency,
  TRY_CAST(json_extract(d, '$.price_overview.initial') AS BIGINT) AS price_initial,
  TRY_CAST(json_extract(d, '$.price_overview.final') AS BIGINT) AS price_final,
  TRY_CAST(json_extract(d, '$.price_overview.discount_percent') AS BIGINT) AS price_discount_percent,
  json_extract_string(d, '$.release_date.date') AS release_date_text,
  TRY_CAST(json_extract(d, '$.release_date.coming_soon') AS BOOLEAN) AS release_date_coming_soon,
  TRY_CAST(json_extract(d, '$.platforms.windows') AS BOOLEAN) AS platforms_windows,
  TRY_CAST(json_extract(d, '$.platforms.mac') AS BOOLEAN) AS platforms_mac,
  TRY_CAST(json_extract(d, '$.platforms.linux') AS BOOLEAN) AS platforms_linux,
  coalesce(list_transform(from_json(json_extract(d, '$.genres'), '[{"description": "VARCHAR"}]'),
    lambda g: g.description), []::VARCHAR[]) AS genres,
  coalesce(list_transform(from_json(json_extract(d, '$.categories'), '[{"description": "VARCHAR"}]'),
    lambda g: g.description), []::VARCHAR[]) AS categories
  FROM dp)"""

# Parsed review summaries (one per response_id) as a common table expression named ``reviews``.
REVIEWS_CTE = """rr AS (SELECT DISTINCT ON (response_id) response_id, app_id, fetched_at, body FROM review_responses),
rp AS (SELECT response_id, app_id, fetched_at, body::JSON AS j FROM rr
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
reviews AS (SELECT response_id, app_id, fetched_at,
  coalesce(TRY_CAST(json_extract(j, '$.query_summary.total_positive') AS BIGINT), 0) AS total_positive,
  coalesce(TRY_CAST(json_extract(j, '$.query_summary.total_negative') AS BIGINT), 0) AS total_negative,
  coalesce(TRY_CAST(json_extract(j, '$.query_summary.total_reviews') AS BIGINT), 0) AS total_reviews,
  coalesce(TRY_CAST(json_extract(j, '$.query_summary.review_score') AS INT), 0) AS review_score,
  coalesce(json_extract_string(j, '$.query_summary.review_score_desc'), '') AS review_score_desc,
  coalesce(from_json(json_extract(j, '$.reviews'), '["VARCHAR"]')[1:10], []::VARCHAR[]) AS reviews
  FROM rp WHERE json_type(json_extract(j, '$.success')) IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(j, '$.success') AS BIGINT) = 1)"""

PARSE_APP_DETAILS_SQL = f"WITH {DETAILS_CTE} SELECT * FROM details"
PARSE_REVIEWS_SQL = f"WITH {REVIEWS_CTE} SELECT * FROM reviews"

DETAIL_PARSE_COUNTS_SQL = """WITH dr AS (SELECT DISTINCT ON (response_id) response_id, app_id, body FROM detail_responses),
v AS (SELECT response_id, app_id, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM dr),
e AS (SELECT response_id, body,
  CASE WHEN body IS NOT NULL AND json_type(body::JSON) = 'OBJECT'
    THEN json_extract(body, '$."' || app_id::VARCHAR || '"') END AS entry FROM v),
o AS (SELECT response_id, CASE
  WHEN body IS NULL OR json_type(body::JSON) <> 'OBJECT' THEN 'unparseable'
  WHEN entry IS NULL OR json_type(entry) = 'NULL' THEN 'mismatched'
  WHEN json_type(json_extract(entry, '$.success')) = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
    AND json_type(json_extract(entry, '$.data')) = 'OBJECT' THEN 'parsed'
  ELSE 'failed' END AS outcome FROM e)
SELECT outcome, count(DISTINCT response_id)::BIGINT AS responses FROM o GROUP BY outcome"""
