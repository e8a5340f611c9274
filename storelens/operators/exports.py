"""Exports and imports: JSON snapshots, SQL insert dumps and document-store records.

A snapshot holds at most ``limit`` games (a top-k), so assembling it into one
JSON document is bounded.  SQL dumps and documents are written in parallel as
ordered part files; nothing passes through the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.rules import indie_exact
from storelens.functions.text import first_or
from storelens.operators.frames import top_ranked
from storelens.sources.catalog import GAMES_COLUMNS

c = F.col

SNAPSHOT_COLUMNS = [
    "app_id", "name", "type", "is_free", "short_description", "developers", "publishers", "price_final",
    "platforms_windows", "platforms_mac", "platforms_linux", "genres", "positive_reviews",
    "negative_reviews", "total_reviews", "created_at",
]

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_text(ts: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.' and six digits when the fraction is non-zero."""
    micros = F.expr(f"pmod(timestampdiff(MICROSECOND, {_EPOCH}, `{ts}`), 1000000)")
    base = F.date_format(c(ts), "yyyy-MM-dd HH:mm:ss")
    return F.when(micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(base)


def _ts_lit(now: datetime) -> Column:
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ------------------------------------------------------------------ snapshot rows

#: Written games have every field, null ones too.
ALL_FIELDS = {"ignoreNullFields": "false"}


def snapshot_rows(games: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` most-reviewed indie games (exact rule), NULL totals last, with rank."""
    indie = games.where(indie_exact(c("genres")))
    ranked = top_ranked(indie, [c("total_reviews").desc_nulls_last(), c("app_id").asc()], limit)
    return ranked.select("rank", *[timestamp_text("created_at").alias("created_at") if x == "created_at" else x
                                   for x in SNAPSHOT_COLUMNS])


def snapshot_document(rows: DataFrame, now: datetime, source: str, bare: bool = False) -> DataFrame:
    """One row holding the snapshot as JSON text: an envelope with a manifest, or a bare list."""
    games = F.transform(F.sort_array(F.collect_list(F.struct("rank", *SNAPSHOT_COLUMNS))),
                        lambda g: F.struct(*[g[x].alias(x) for x in SNAPSHOT_COLUMNS]))
    doc = rows.agg(games.alias("games"), F.count(F.lit(1)).alias("count"))
    if bare:
        return doc.select(F.to_json("games", ALL_FIELDS).alias("value"))
    info = F.struct(F.lit(now.strftime("%Y-%m-%dT%H:%M:%S")).alias("timestamp"), c("count").alias("count"),
                    F.lit(source).alias("source"))
    return doc.select(F.to_json(F.struct(info.alias("export_info"), c("games")), ALL_FIELDS).alias("value"))


def write_text(doc: DataFrame, path: str) -> None:
    doc.coalesce(1).write.mode("errorifexists").text(path)


# ------------------------------------------------------------------ lenient game

_LENIENT_GAME = T.StructType([T.StructField(x, T.StringType()) for x in SNAPSHOT_COLUMNS])


def read_snapshot(spark, path: str) -> DataFrame:
    """Games of JSON snapshots (enveloped or bare lists), leniently typed.

    Every scalar is read as text and converted with ``try_cast``, so a
    number or date that cannot be read becomes NULL and its row is kept.  Each
    file is one document (a snapshot is bounded by its export limit).
    """
    text = spark.read.option("wholetext", True).text(path)
    trimmed = F.ltrim(c("value"))
    games = F.when(trimmed.startswith("["), F.from_json("value", T.ArrayType(_LENIENT_GAME))).otherwise(
        F.from_json("value", T.StructType([T.StructField("games", T.ArrayType(_LENIENT_GAME))]))["games"])
    g = text.select(F.explode(games).alias("g")).select("g.*")
    p = F.expr("try_cast(positive_reviews AS BIGINT)")
    n = F.expr("try_cast(negative_reviews AS BIGINT)")
    total = p + n
    return g.select(
        F.expr("try_cast(app_id AS BIGINT)").alias("app_id"), "name",
        (F.expr("try_cast(price_final AS BIGINT)") / F.lit(100.0)).alias("price_usd"),
        total.alias("total"),
        F.try_divide(p * F.lit(100.0), total + 1).alias("smoothed"),
        F.expr("try_cast(created_at AS TIMESTAMP_NTZ)").alias("created_at"),
    )


# ------------------------------------------------------------------ sql text

def _sql_text(x: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(x, F.lit("'"), F.lit("''")), F.lit("'"))


def sql_literal(field: T.StructField) -> Column:
    """A column's value as a SQL literal."""
    x, t = c(field.name), field.dataType
    if isinstance(t, T.StringType):
        v = _sql_text(x)
    elif isinstance(t, T.BooleanType):
        v = F.when(x, F.lit("TRUE")).when(~x, F.lit("FALSE"))
    elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        v = F.concat(F.lit("'"), timestamp_text(field.name), F.lit("'"))
    elif isinstance(t, T.ArrayType):
        items = F.transform(x, lambda e: F.coalesce(_sql_text(e), F.lit("NULL")))
        v = F.when(F.size(x) == 0, F.lit("ARRAY[]::text[]")).otherwise(
            F.concat(F.lit("ARRAY["), F.array_join(items, ","), F.lit("]")))
    else:
        v = x.cast("string")
    return F.coalesce(v, F.lit("NULL"))


def insert_statements(catalog: DataFrame, table: str = "games", key: str = "app_id") -> DataFrame:
    """One idempotent INSERT per row: (app_id, created_at, statement)."""
    fields = [catalog.schema[x] for x in GAMES_COLUMNS]
    head = f"INSERT INTO {table} ({', '.join(GAMES_COLUMNS)}) VALUES ("
    values = F.concat_ws(", ", *[sql_literal(f) for f in fields])
    stmt = F.concat(F.lit(head), values, F.lit(f") ON CONFLICT ({key}) DO NOTHING;"))
    return catalog.select("app_id", "created_at", stmt.alias("statement"))


def write_sql_dump(statements: DataFrame, path: str, now: datetime) -> None:
    """Write statements newest first, after a header comment with time and count.

    The sort is a range-partitioned parallel sort; part files in name order
    form the dump in order (the header sorts first).
    """
    count = statements.agg(F.count(F.lit(1)).alias("n"))
    header = count.select(
        F.lit(0).alias("_part"), F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("bigint").alias("app_id"),
        F.concat(F.lit(f"-- games export generated at {now:%Y-%m-%d %H:%M:%S}, "), c("n").cast("string"),
                 F.lit(" statements")).alias("value"))
    body = statements.select(F.lit(1).alias("_part"), "created_at", "app_id", c("statement").alias("value"))
    ordered = header.unionByName(body).orderBy(c("_part"), c("created_at").desc_nulls_last(), c("app_id"))
    ordered.select("value").write.mode("errorifexists").text(path)


# ------------------------------------------------------------------ documents

def documents(snapshot: DataFrame) -> DataFrame:
    """Document-store records from snapshot rows: id key, defaults and a platform list."""
    final = F.coalesce(c("price_final"), F.lit(0)).cast("bigint")
    pos = F.coalesce(c("positive_reviews"), F.lit(0)).cast("bigint")
    neg = F.coalesce(c("negative_reviews"), F.lit(0)).cast("bigint")
    total = pos + neg
    platforms = F.filter(F.array(
        F.when(c("platforms_windows"), F.lit("Windows")), F.when(c("platforms_mac"), F.lit("Mac")),
        F.when(c("platforms_linux"), F.lit("Linux"))), lambda x: x.isNotNull())
    return snapshot.select(
        c("app_id").cast("string").alias("doc_id"), "app_id", "name", "type", "is_free", "short_description",
        F.lit(0).cast("bigint").alias("price_initial"), final.alias("price_final"),
        F.bround(final / F.lit(100.0), 2).alias("price_usd"),
        pos.alias("positive"), neg.alias("negative"), total.alias("total"),
        F.coalesce(F.bround(F.try_divide(pos * F.lit(100.0), total), 1), F.lit(0.0)).alias("positive_percentage"),
        "developers", "publishers", "genres", F.array().cast("array<string>").alias("tags"),
        platforms.alias("platforms"), F.lit(0).cast("bigint").alias("estimated_owners"),
        F.lit(0).cast("bigint").alias("peak_ccu"),
    )


def import_manifest(docs: DataFrame, now: datetime, source: str) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(now.strftime("%Y-%m-%dT%H:%M:%S")).alias("timestamp"), "count", F.lit(source).alias("source"))


# ------------------------------------------------------------------ document read schema

DOCUMENT_READ_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("platforms", T.ArrayType(T.StringType())),
    T.StructField("platforms_windows", T.BooleanType()), T.StructField("platforms_mac", T.BooleanType()),
    T.StructField("platforms_linux", T.BooleanType()),
])


def from_documents(docs: DataFrame) -> DataFrame:
    """The dashboard's columns from schemaless documents, filling absent primaries and platform counts."""
    flags = [c("platforms_windows"), c("platforms_mac"), c("platforms_linux")]
    has_flags = flags[0].isNotNull() | flags[1].isNotNull() | flags[2].isNotNull()
    flag_count = sum((F.coalesce(f, F.lit(False)).cast("int") for f in flags[1:]),
                     F.coalesce(flags[0], F.lit(False)).cast("int"))
    count = (F.when(has_flags, flag_count).when(c("platforms").isNotNull(), F.size("platforms"))
             .otherwise(F.lit(1)))
    return docs.select(
        "app_id", "name", "price_usd",
        first_or(c("developers"), "Unknown").alias("primary_developer"),
        first_or(c("publishers"), "Unknown").alias("primary_publisher"),
        first_or(c("genres"), "Unknown").alias("primary_genre"),
        count.cast("int").alias("platform_count"),
    )


# ------------------------------------------------------------------ replace indie rows

def replace_indie_rows(catalog: DataFrame, snapshot_games: DataFrame, now: datetime) -> DataFrame:
    """Remove the exact-rule indie rows, then add snapshot games whose key is absent.

    Rows whose test is NULL (genres NULL) stay.  Among repeated snapshot keys
    the first occurrence (lowest position in the file) wins.
    """
    test = F.array_contains(c("genres"), "Indie")
    kept = catalog.where(~F.coalesce(test, F.lit(False)) | test.isNull()).select(*GAMES_COLUMNS)
    first = (snapshot_games.groupBy("app_id").agg(F.min(F.struct("_pos", *[x for x in SNAPSHOT_COLUMNS
                                                                          if x != "app_id"])).alias("g"))
             .select("app_id", *[c(f"g.{x}").alias(x) for x in SNAPSHOT_COLUMNS if x != "app_id"]))
    new = first.join(kept.select("app_id"), "app_id", "left_anti")
    schema = {f.name: f.dataType for f in catalog.schema.fields}
    cols = []
    for x in GAMES_COLUMNS:
        if x == "updated_at":
            cols.append(_ts_lit(now).alias(x))
        elif x == "created_at":
            cols.append(F.expr("try_cast(created_at AS TIMESTAMP_NTZ)").alias(x))
        elif x in SNAPSHOT_COLUMNS:
            cols.append(c(x).cast(schema[x]).alias(x))
        else:
            cols.append(F.lit(None).cast(schema[x]).alias(x))
    return kept.unionByName(new.select(*cols))


_TYPED_GAME = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("is_free", T.BooleanType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("price_final", T.LongType()), T.StructField("platforms_windows", T.BooleanType()),
    T.StructField("platforms_mac", T.BooleanType()), T.StructField("platforms_linux", T.BooleanType()),
    T.StructField("genres", T.ArrayType(T.StringType())), T.StructField("positive_reviews", T.LongType()),
    T.StructField("negative_reviews", T.LongType()), T.StructField("total_reviews", T.LongType()),
    T.StructField("created_at", T.StringType()),
])


def snapshot_games(spark, path: str) -> DataFrame:
    """Typed games of enveloped snapshots, with their position in the file (``_pos``)."""
    text = spark.read.option("wholetext", True).text(path)
    doc = F.from_json("value", T.StructType([T.StructField("games", T.ArrayType(_TYPED_GAME))]))
    return text.select(F.posexplode(doc["games"]).alias("_pos", "g")).select("_pos", "g.*")
