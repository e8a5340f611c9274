"""Checking the content of the star schema against the catalog, title by title.

Equal row counts can hide stale titles.  Both sides are reduced to one hash per title and column, with
the links of a title gathered to lists of names again.  The hashes of all titles in a range of ids add up
to one number, in any order.  Only ranges where the numbers differ are compared title by title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.frames import computed_once
from storelens.operators.star import DIMENSIONS, FACT_DROPPED
from storelens.sources.catalog import GAMES_COLUMNS

c = F.col

#: What the fact table has of the catalog, without the time of its last update.
VALUES = [column for column in GAMES_COLUMNS if column not in (*FACT_DROPPED, "app_id", "updated_at")]
COMPARED = sorted([*VALUES, *DIMENSIONS])
#: Titles are compared in this many ranges.
RANGES = 4096


def _digests(titles: DataFrame, names: dict[str, Column]) -> DataFrame:
    """Per title, a hash for each compared column.  Whether a value is null is hashed too, as Spark skips nulls."""
    hashes = [names[column] if column in names else F.xxhash64(c(column).isNull(), column) for column in COMPARED]
    return titles.select("app_id", F.array(*hashes).alias("hashes"))


def catalog_digests(catalog: DataFrame) -> DataFrame:
    def listed(column: str) -> Column:
        entries = F.coalesce(c(column), F.array().cast("array<string>"))
        first = F.nullif(F.get(entries, F.lit(0)), F.lit(""))
        return F.xxhash64(F.array_sort(F.array_distinct(F.filter(entries, lambda name: name.isNotNull() & (name != "")))),
                          *([] if column == "categories" else [first]))

    return _digests(catalog, {column: listed(column) for column in DIMENSIONS})


def star_digests(facts: DataFrame, bridges: DataFrame, dims: DataFrame) -> DataFrame:
    named = bridges.join(dims.select(F.concat(F.lit("game_"), "dimension").alias("bridge"), c("id").alias("dim_id"), "name"), ["bridge", "dim_id"])
    lists, hashes = [], {}
    for column, (_, bridge) in DIMENSIONS.items():
        own = c("bridge") == bridge
        lists += [F.array_sort(F.collect_set(F.when(own, c("name")))).alias(f"{column}_names"),
                  F.max(F.when(own & c("is_primary"), c("name"))).alias(f"{column}_first")]
        names = F.coalesce(f"{column}_names", F.array().cast("array<string>"))
        hashes[column] = F.xxhash64(names, *([] if column == "categories" else [f"{column}_first"]))
    linked = named.groupBy(c("game_id").alias("app_id")).agg(*lists)
    return _digests(facts.join(linked, "app_id", "left"), hashes)


def differing_titles(catalog: DataFrame, facts: DataFrame, bridges: DataFrame, dims: DataFrame) -> DataFrame:
    """Titles that only one side has, or whose columns differ: ``app_id``, ``difference``, ``changed_columns``.

    ``missing`` titles are only in the catalog, ``extra`` ones only in the star schema.
    """
    size = F.pmod(F.xxhash64("app_id"), F.lit(RANGES))
    sides = [computed_once(side.withColumn("range", size)) for side in (catalog_digests(catalog), star_digests(facts, bridges, dims))]
    sums = [side.groupBy("range").agg(F.sum(F.xxhash64("app_id", "hashes").cast("decimal(20,0)")).alias(name))
            for side, name in zip(sides, ("ours", "theirs"))]
    suspect = F.broadcast(sums[0].join(sums[1], "range", "full").where(~c("ours").eqNullSafe(c("theirs"))).select("range"))
    ours, theirs = (side.join(suspect, "range", "left_semi").select("app_id", c("hashes").alias(name))
                    for side, name in zip(sides, ("ours", "theirs")))
    changed = F.filter(F.array(*map(F.lit, COMPARED)), lambda _, i: F.get("ours", i) != F.get("theirs", i))
    difference = F.when(c("theirs").isNull(), "missing").when(c("ours").isNull(), "extra").when(c("ours") != c("theirs"), "changed")
    return ours.join(theirs, "app_id", "full").select(
        "app_id", difference.alias("difference"),
        F.when(c("ours").isNotNull() & c("theirs").isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        "difference is not null")
