"""Reading the catalog tables.

Tables are Parquet datasets in one folder, one dataset per table name.  Reads
select only the columns a job needs, so Catalyst prunes the Parquet scan and
pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the stored catalog, in table order.
GAMES_COLUMNS = [
    "app_id", "name", "type", "is_free", "detailed_description", "short_description",
    "developers", "publishers", "price_currency", "price_initial", "price_final",
    "price_discount_percent", "release_date_text", "release_date_coming_soon",
    "platforms_windows", "platforms_mac", "platforms_linux", "genres", "categories",
    "positive_reviews", "negative_reviews", "total_reviews", "recommendation_score",
    "created_at", "updated_at",
]

# The 22 columns the analyses read from the games of the catalog.
ANALYSIS_COLUMNS = [
    "app_id", "name", "type", "is_free", "short_description", "developers", "publishers",
    "price_currency", "price_initial", "price_final", "price_discount_percent",
    "release_date_text", "release_date_coming_soon", "platforms_windows", "platforms_mac",
    "platforms_linux", "genres", "categories", "positive_reviews", "negative_reviews",
    "total_reviews", "created_at",
]


def table_path(root: str, name: str) -> str:
    """Location of a table below a folder of tables.

    A folder holds either ``<name>.parquet`` (a file or dataset) or ``<name>``.
    """
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def games_only(catalog: DataFrame) -> DataFrame:
    """The games of the catalog: type equal to 'game' exactly."""
    return catalog.where(F.col("type") == "game")


def read_games(catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Scan the games of the catalog with the analysis columns (G)."""
    return games_only(catalog).select(*(columns or ANALYSIS_COLUMNS))


def stream_reader(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A file-stream reader for a table at ``path`` (a folder, or one Parquet file).

    A file stream watches a folder; a single-file table is read through its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader, path
