"""Export and import jobs: JSON snapshots, SQL dumps, document-store records."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.rules import indie_exact
from storelens.operators import exports
from storelens.session import work_dir
from storelens.sources import tables
from storelens.sources.catalog import GAMES_COLUMNS, games_only, read_table

DEFAULT_NOW = datetime(2026, 7, 1)
DEFAULT_SOURCE = "storelens catalog"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_games")


def export_json_snapshot(catalog: DataFrame, out_path: str, now: datetime = DEFAULT_NOW,
                         source: str = DEFAULT_SOURCE, limit: int = 1000, bare: bool = False) -> DataFrame:
    """Write the snapshot document; return the exported rows."""
    rows = exports.snapshot_rows(games_only(catalog), limit)
    exports.write_text(exports.snapshot_document(rows, now, source, bare=bare), out_path)
    return rows


def export_json_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "snapshot")
    export_json_snapshot(_catalog(spark, root), os.path.join(out, "envelope"))
    return exports.snapshot_rows(games_only(read_table(spark, root, "store_games")), 1000)


def read_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the snapshot in both forms, read them back, and return the enveloped form's rows."""
    out = work_dir(spark, "snapshot")
    catalog = _catalog(spark, root)
    export_json_snapshot(catalog, os.path.join(out, "envelope"))
    export_json_snapshot(catalog, os.path.join(out, "bare"), bare=True)
    return exports.read_snapshot(spark, os.path.join(out, "envelope"))


def export_sql_dump(catalog: DataFrame, out_path: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    games = games_only(catalog).where(indie_exact(F.col("genres")))
    statements = exports.insert_statements(games)
    exports.write_sql_dump(statements, out_path, now)
    return statements.select("app_id", "statement")


def export_sql_dump_job(spark: SparkSession, root: str) -> DataFrame:
    return export_sql_dump(_catalog(spark, root), os.path.join(work_dir(spark, "sql-dump"), "games.sql"))


def export_document_store(catalog: DataFrame, out_root: str, now: datetime = DEFAULT_NOW,
                          source: str = DEFAULT_SOURCE) -> DataFrame:
    """Write document records (JSON lines) and the import manifest; return the documents."""
    docs = exports.documents(exports.snapshot_rows(games_only(catalog), 1000))
    docs.write.mode("errorifexists").json(os.path.join(out_root, "documents"))
    exports.import_manifest(docs, now, source).coalesce(1).write.mode("errorifexists").json(
        os.path.join(out_root, "manifest"))
    return docs


def export_document_store_job(spark: SparkSession, root: str) -> DataFrame:
    return export_document_store(_catalog(spark, root), work_dir(spark, "documents"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(exports.DOCUMENT_READ_SCHEMA).json(path)


def from_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: export documents, load them back into the dashboard's columns."""
    out = work_dir(spark, "documents")
    export_document_store(_catalog(spark, root), out)
    return exports.from_documents(read_documents(spark, os.path.join(out, "documents")))


def import_json_snapshot(catalog: DataFrame, snapshot_path: str, out_root: str,
                         now: datetime = DEFAULT_NOW) -> DataFrame:
    """Replace the catalog's indie rows with a snapshot's games; publish in one step."""
    spark = catalog.sparkSession
    merged = exports.replace_indie_rows(catalog, exports.snapshot_games(spark, snapshot_path), now)
    tables.write_table(spark, out_root, "store_games", merged)
    return tables.read_current(spark, out_root, "store_games")


def import_json_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "import")
    catalog = _catalog(spark, root)
    export_json_snapshot(catalog, os.path.join(out, "snapshot"))
    return import_json_snapshot(catalog, os.path.join(out, "snapshot"), os.path.join(out, "catalog"))


# ---------------------------------------------------------------- expected results in DuckDB SQL

def _ts_text_sql(x: str) -> str:
    return (f"(strftime({x}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({x}) % 1000000 <> 0 "
            f"THEN '.' || lpad((epoch_us({x}) % 1000000)::VARCHAR, 6, '0') ELSE '' END)")


_SNAPSHOT_CTE = f"""snap AS (SELECT row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, app_id)::INT AS rank,
  app_id, name, type, is_free, short_description, developers, publishers, price_final, platforms_windows,
  platforms_mac, platforms_linux, genres, positive_reviews, negative_reviews, total_reviews,
  {_ts_text_sql('created_at')} AS created_at, created_at AS created_ts
  FROM store_games WHERE type = 'game' AND coalesce(list_contains(genres, 'Indie'), false)
  ORDER BY total_reviews DESC NULLS LAST, app_id LIMIT 1000)"""

EXPORT_JSON_SNAPSHOT_SQL = f"WITH {_SNAPSHOT_CTE} SELECT * EXCLUDE (created_ts) FROM snap"

READ_SNAPSHOT_SQL = f"""WITH {_SNAPSHOT_CTE}
SELECT app_id, name, price_final / 100.0 AS price_usd, positive_reviews + negative_reviews AS total,
  (100.0 * positive_reviews / (positive_reviews + negative_reviews + 1))::DOUBLE AS smoothed, created_ts AS created_at
FROM snap"""

EXPORT_DOCUMENT_STORE_SQL = f"""WITH {_SNAPSHOT_CTE},
d AS (SELECT *, coalesce(price_final, 0) AS pf, coalesce(positive_reviews, 0) AS pos,
  coalesce(negative_reviews, 0) AS neg FROM snap)
SELECT app_id::VARCHAR AS doc_id, app_id, name, type, is_free, short_description, 0::BIGINT AS price_initial,
  pf::BIGINT AS price_final, round_even((pf / 100.0)::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS price_usd,
  pos::BIGINT AS positive, neg::BIGINT AS negative, (pos + neg)::BIGINT AS total,
  coalesce(round_even((100.0 * pos / nullif(pos + neg, 0))::VARCHAR::DECIMAL(38, 12), 1), 0.0)::DOUBLE AS positive_percentage,
  developers, publishers, genres, []::VARCHAR[] AS tags,
  list_filter([CASE WHEN platforms_windows THEN 'Windows' END, CASE WHEN platforms_mac THEN 'Mac' END,
    CASE WHEN platforms_linux THEN 'Linux' END], lambda x: x IS NOT NULL) AS platforms,
  0::BIGINT AS estimated_owners, 0::BIGINT AS peak_ccu FROM d"""


def _literal_sql(col: str, kind: str) -> str:
    text = "'''' || replace({0}, '''', '''''') || ''''"
    if kind == "string":
        v = text.format(col)
    elif kind == "bool":
        v = f"CASE WHEN {col} THEN 'TRUE' WHEN NOT {col} THEN 'FALSE' END"
    elif kind == "ts":
        v = f"'''' || {_ts_text_sql(col)} || ''''"
    elif kind == "array":
        item = "coalesce(" + text.format("e") + ", 'NULL')"
        v = (f"CASE WHEN len({col}) = 0 THEN 'ARRAY[]::text[]' ELSE 'ARRAY[' || "
             f"array_to_string(list_transform({col}, lambda e: {item}), ',') || ']' END")
    else:
        v = f"{col}::VARCHAR"
    return f"coalesce({v}, 'NULL')"


_KINDS = {"name": "string", "type": "string", "detailed_description": "string", "short_description": "string",
          "price_currency": "string", "release_date_text": "string", "is_free": "bool",
          "release_date_coming_soon": "bool", "platforms_windows": "bool", "platforms_mac": "bool",
          "platforms_linux": "bool", "developers": "array", "publishers": "array", "genres": "array",
          "categories": "array", "created_at": "ts", "updated_at": "ts"}

EXPORT_SQL_DUMP_SQL = (
    "SELECT app_id, 'INSERT INTO games (" + ", ".join(GAMES_COLUMNS) + ") VALUES (' || "
    + " || ', ' || ".join(_literal_sql(x, _KINDS.get(x, "number")) for x in GAMES_COLUMNS)
    + " || ') ON CONFLICT (app_id) DO NOTHING;' AS statement FROM store_games "
    "WHERE type = 'game' AND coalesce(list_contains(genres, 'Indie'), false)")

IMPORT_JSON_SNAPSHOT_SQL = f"""WITH {_SNAPSHOT_CTE},
kept AS (SELECT * FROM store_games WHERE NOT coalesce(list_contains(genres, 'Indie'), false)
  OR list_contains(genres, 'Indie') IS NULL)
SELECT * FROM kept
UNION ALL SELECT app_id, name, type, is_free, NULL, short_description, developers, publishers, NULL, NULL,
  price_final, NULL, NULL, NULL, platforms_windows, platforms_mac, platforms_linux, genres, NULL,
  positive_reviews, negative_reviews, total_reviews, NULL, created_ts, TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'
FROM snap WHERE app_id NOT IN (SELECT app_id FROM kept)"""
