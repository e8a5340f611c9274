"""Competing titles: for each game, the others whose genres and categories are most alike.

The measure is the share of common tags, so games with the same tags have the same
neighbours.  All work is done once per distinct set of tags.  A set needs the ``k + 1`` first others at
most, and each stands for its ``k + 1`` first games: nobody can be listed behind more than ``k`` of them.

- **The index.** Among the sets with certain tags, those with the fewest other tags are
  most alike to any set that shares exactly these.  So an index keeps the first sets for each part of a set:
  up to three of its tags, or all but up to three.  A part that nearly every set has costs one short list.
- **What to look up.** Sets that differ in one tag on either side are found first.  How alike these are tells
  which smaller parts can matter at all.  In a large catalog few do.
- **The rest.** Only sets that share more than three tags and differ in more than three on one side are not in the index.
  They are searched by their rarest tags, for those sets that have no ``k + 1`` games more alike than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.frames import computed_once

c = F.col

#: Tags that the index combines, or leaves out of a set.
INDEXED = 3


def tag_set(genres: str = "genres", categories: str = "categories") -> Column:
    """The distinct genres and categories of a game, as 64-bit hashes; a genre and a category of the same text are two tags."""
    def tagged(column: str, mark: str) -> Column:
        named = F.filter(column, lambda name: name.isNotNull() & (name != ""))
        return F.transform(F.coalesce(named, F.array().cast("array<string>")), lambda name: F.xxhash64(F.lit(mark), name))

    return F.array_sort(F.array_distinct(F.concat(tagged(genres, "genre"), tagged(categories, "category"))))


def combinations(tags: Column, most: int) -> Column:
    """All combinations of one to ``most`` elements, in the order of the array."""
    if most == 1:
        return F.transform(tags, lambda tag: F.array(tag))
    return F.flatten(F.transform(tags, lambda tag, i: F.concat(F.array(F.array(tag)), F.transform(
        combinations(F.slice(tags, i + 2, F.size(tags)), most - 1), lambda others: F.concat(F.array(tag), others)))))


def parts(tags: Column, most: int = INDEXED) -> Column:
    """All of the tags, and all but up to ``most`` of them, in the order of the array."""
    return F.concat(F.array(tags), F.transform(combinations(tags, most), lambda left_out: F.array_except(tags, left_out)))


def indexed_parts(tags: Column) -> Column:
    """What the index has of a set, each part once."""
    return F.concat(combinations(tags, INDEXED), F.filter(parts(tags), lambda part: F.size(part) > INDEXED))


def _first(rows: DataFrame, of: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark cuts the groups before it shuffles them."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(of).orderBy(*order))).where(c("place") <= k)


def preferred() -> list[Column]:
    """Games with more reviews come first, then those with smaller ids."""
    return [c("total_reviews").desc_nulls_last(), c("app_id")]


def _spread(rows: DataFrame, by: str) -> DataFrame:
    """Few small rows that many others are made of, dealt out to all tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)


#: A set that was found for another, with its number of games and the first of them.
_FOUND = ("id", "other", "similarity", "n_games", "total_reviews", "app_id")


def _look_up(wanted: DataFrame, sets: DataFrame, kept: Column, k: int) -> DataFrame:
    """The sets whose common tags with a wanted one are exactly its part ``shared``, the first ``k + 1`` for each part."""
    listed = sets.select(c("id").alias("other"), c("tags").alias("others"), *_FOUND[3:], F.explode(kept).alias("shared"))
    index = _first(listed, "shared", [F.size("others"), *preferred()], k + 1)
    n_common = F.size("shared")
    return wanted.join(index, "shared").where(F.size(F.array_intersect("tags", "others")) == n_common).withColumn(
        "similarity", n_common / (F.size("tags") + F.size("others") - n_common))


def _least(found: DataFrame, k: int) -> DataFrame:
    """How alike a further game must be to be among the first ``k + 1`` of a set, as far as these are found."""
    alike = found.groupBy("id", "similarity").agg(F.sum("n_games").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("id").orderBy(c("similarity").desc()))
    return alike.withColumn("upto", upto).groupBy("id").agg(
        F.coalesce(F.max(F.when(c("upto") > k, c("similarity"))), F.lit(0.0)).alias("least"))


def _by_rarity(sets: DataFrame) -> DataFrame:
    """The tags of each set in ``ordered``, the rarest first."""
    tags = sets.select("id", F.explode("tags").alias("tag"))
    counted = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return tags.join(counted, "tag").groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("n", "tag"))), lambda t: t["tag"]).alias("ordered"))


def _search(sets: DataFrame, bound: DataFrame) -> DataFrame:
    """The sets that the index can't lead to and that are alike enough to matter."""
    large = sets.where(F.size("tags") > INDEXED)
    ordered = large.join(_by_rarity(large), "id").withColumn("n", F.size("tags"))
    # One of the two has more than INDEXED tags that the other lacks.
    unsettled = ordered.join(bound, "id").where(c("n") / (c("n") + INDEXED + 1) >= c("least"))
    needed = F.greatest(F.lit(INDEXED + 1), F.ceil(c("least") * c("n") - 1e-9)).cast("int")
    searched = unsettled.select("id", "ordered", "least", "n", F.posexplode(F.slice("ordered", 1, c("n") - needed + 1)).alias("at", "tag"))
    holders = ordered.select(c("id").alias("other"), c("tags").alias("others"), c("n").alias("other_n"), *_FOUND[3:],
                             F.posexplode("ordered").alias("other_at", "tag"))
    # Two sets can meet at several tags; the first common one counts.  Behind it must be enough others.
    in_reach = F.least(c("n") - c("at"), c("other_n") - c("other_at"))
    enough = ((F.greatest("n", "other_n") > 2 * INDEXED + 1) & (in_reach > INDEXED)
              & (in_reach * (1 + c("least")) >= c("least") * (c("n") + c("other_n")) - 1e-9))
    n_common = F.size("common")
    return (searched.join(holders, "tag").where(enough).withColumn("common", F.array_intersect("ordered", "others"))
            .where((F.get("common", F.lit(0)) == c("tag")) & (n_common > INDEXED) & (F.greatest("n", "other_n") - n_common > INDEXED))
            .withColumn("similarity", n_common / (c("n") + c("other_n") - n_common)).where(c("similarity") >= c("least")))


def similar_games(games: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar other games of each game, among those that share a tag with it.

    ``games`` has one row per ``app_id``.  Ties go to more reviews (null last), then the smaller id.
    A game without tags has no rows, and one with fewer than ``k`` candidates has fewer.
    """
    tagged = games.select("app_id", "total_reviews", tag_set().alias("tags")).where(F.size("tags") > 0)
    # Each set with its first games, which stand for all of them.
    heads = _first(tagged, "tags", preferred(), k + 1).groupBy("tags").agg(
        F.array_sort(F.collect_list(F.struct("place", "app_id", "total_reviews"))).alias("games"))
    sets = computed_once(_spread(heads, "tags").select(F.monotonically_increasing_id().alias("id"), "tags", "games", F.size("games").alias("n_games"),
                                      c("games")[0]["total_reviews"].alias("total_reviews"), c("games")[0]["app_id"].alias("app_id")))

    def but_one(tags: Column) -> Column:
        return F.filter(parts(tags, 1), lambda part: F.size(part) > 0)

    closest = _look_up(sets.select("id", "tags", F.explode(but_one(c("tags"))).alias("shared")), sets, but_one(c("tags")), k)
    # Two sets are at most as alike as their common part and the whole of one.
    promising = F.filter(indexed_parts(c("tags")), lambda part: F.size(part) / F.size("tags") >= c("least"))
    wanted = _spread(sets.join(_least(closest, k), "id"), "id").select("id", "tags", "least", F.explode(promising).alias("shared"))
    alike = [c("similarity").desc(), *preferred()]
    near = computed_once(_first(_look_up(wanted, sets, indexed_parts(c("tags")), k).where(c("similarity") >= c("least")).select(*_FOUND),
                                "id", alike, k + 1).drop("place"))
    found = _first(near.unionByName(_search(sets, _least(near, k)).select(*_FOUND)), "id", alike, k + 1)

    listed = found.select("id", "other", "similarity").join(sets.select(c("id").alias("other"), F.explode("games").alias("game")), "other")
    ranked = _first(listed.select("id", "similarity", "game.app_id", "game.total_reviews"), "id", alike, k + 1)
    neighbours = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "app_id", "similarity"))).alias("near"))
    others = F.slice(F.filter("near", lambda game: game["app_id"] != c("app_id")), 1, k)
    return (tagged.join(sets.select("id", "tags").join(neighbours, "id"), "tags").select("app_id", F.posexplode(others).alias("before", "game"))
            .select("app_id", (c("before") + 1).cast("int").alias("rank"), c("game.app_id").alias("similar_id"), "game.similarity"))


SIMILAR_GAMES_SQL = """WITH t AS (
  SELECT DISTINCT app_id, kind, tag FROM (
    SELECT app_id, 'genre' AS kind, unnest(genres) AS tag FROM store_games WHERE type = 'game'
    UNION ALL SELECT app_id, 'category', unnest(categories) FROM store_games WHERE type = 'game')
  WHERE tag IS NOT NULL AND tag <> ''),
n AS (SELECT app_id, count(*) AS n FROM t GROUP BY app_id),
p AS (SELECT a.app_id, b.app_id AS similar_id, count(*) AS common FROM t a JOIN t b USING (kind, tag)
  WHERE a.app_id <> b.app_id GROUP BY ALL),
s AS (SELECT p.app_id, similar_id, common::DOUBLE / (x.n + y.n - common) AS similarity FROM p
  JOIN n x ON x.app_id = p.app_id JOIN n y ON y.app_id = similar_id)
SELECT s.app_id, (row_number() OVER (PARTITION BY s.app_id
    ORDER BY similarity DESC, g.total_reviews DESC NULLS LAST, similar_id))::INT AS rank, similar_id, similarity
FROM s JOIN store_games g ON g.app_id = similar_id QUALIFY rank <= 10"""
