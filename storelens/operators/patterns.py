"""What successful games have in common: every recurring combination of genres and categories.

Many combinations are shared by exactly the same games, so only the largest of each such family is
reported (a *closed* pattern).  They are found level by level.  A pattern is extended by one tag, and
completed with all tags that the remaining games share.  Tags are numbered from the rarest to the most
common, and an extension counts only if it completes nothing before its own tag.  So every pattern is
reached once, and none has to be remembered or compared with the others.

A game's tags are bits of a few numbers, so that completing a pattern is a bitwise AND, which Spark combines
before it shuffles.  Games with the same tags are counted together first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.frames import computed_once
from storelens.operators.star import dense_ranks
from storelens.operators.success import REVIEWED_INDIE_CTE, is_successful, reviewed_indie

c = F.col

#: Bits used of each 64-bit number.
WORD = 63


def tag_names(genres: str = "genres", categories: str = "categories") -> Column:
    """A game's distinct tags in code-point order, such as ``genre:Indie`` and ``category:Co-op``."""
    def tagged(column: str, mark: str) -> Column:
        named = F.filter(column, lambda name: name.isNotNull() & (name != ""))
        return F.coalesce(F.transform(named, lambda name: F.concat(F.lit(mark), name)), F.array().cast("array<string>"))

    return F.array_sort(F.array_distinct(F.concat(tagged(genres, "genre:"), tagged(categories, "category:"))))


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (number % WORD).cast("int"))


def _word(number: Column) -> Column:
    return F.floor(number / WORD)


def _holds(words: str, n_words: int, number: Column) -> Column:
    """Whether a set of tags has the tag of this number."""
    return reduce(Column.__or__, ((_word(number) == i) & (c(f"{words}.w{i}").bitwiseAND(_bit(number)) != 0) for i in range(n_words)))


def _agree_before(number: Column, a: str, b: str, n_words: int) -> Column:
    """Whether two sets of tags have the same tags of smaller numbers."""
    def same(i: int) -> Column:
        before = F.when(_word(number) > i, F.lit(-1).cast("long")).when(_word(number) == i, _bit(number) - 1).otherwise(F.lit(0).cast("long"))
        return c(f"{a}.w{i}").bitwiseXOR(c(f"{b}.w{i}")).bitwiseAND(before) == 0

    return reduce(Column.__and__, map(same, range(n_words)))


def success_patterns(games: DataFrame, min_games: int = 5) -> DataFrame:
    """One row per set of tags that at least ``min_games`` reviewed indie games share, and that no further tag fits.

    ``lift`` compares its success rate with that of all reviewed indie games; it is null if none succeeded.
    """
    sets = computed_once(reviewed_indie(games).select(tag_names().alias("tags"), is_successful().alias("ok")).groupBy("tags").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("ok").alias("successful_games")))
    overall = sets.agg(F.try_divide(F.sum("successful_games"), F.sum("games"))).first()[0]

    tags = sets.select("*", F.explode("tags").alias("tag"))
    frequent = tags.groupBy("tag").agg(F.sum("games").alias("n")).where(c("n") >= min_games)
    numbers = computed_once(dense_ranks(frequent.select(F.lit(0).alias("all"), F.struct("n", "tag").alias("by_rarity")), "all", "by_rarity")
                            .select("by_rarity.tag", (c("rank") - 1).alias("number")))
    n_tags = numbers.count()
    n_words = max(1, -(-n_tags // WORD))

    def words(combine) -> Column:
        return F.struct(*(combine(i).alias(f"w{i}") for i in range(n_words)))

    # Each set of tags with the pattern that it is searched for, and the tags that may extend the pattern.
    held = tags.join(numbers, "tag").groupBy("tags", "games", "successful_games").agg(
        words(lambda i: F.bit_or(F.when(_word(c("number")) == i, _bit(c("number"))).otherwise(F.lit(0).cast("long")))).alias("held"),
        F.collect_list("number").alias("open"))
    searched = held.drop("tags").withColumn("pattern", words(lambda _: F.lit(0).cast("long")))
    levels = []
    while True:
        searched = computed_once(searched)
        extended = searched.withColumn("number", F.explode("open"))
        found = extended.groupBy("pattern", "number").agg(
            words(lambda i: F.bit_and(f"held.w{i}")).alias("complete"), F.sum("games").alias("games"), F.sum("successful_games").alias("successful_games"))
        found = computed_once(found.where((c("games") >= min_games) & _agree_before(c("number"), "pattern", "complete", n_words)))
        levels.append(found.select("complete", "games", "successful_games"))
        if found.isEmpty():
            break
        left = F.filter("open", lambda other: (other > c("number")) & ~_holds("complete", n_words, other))
        searched = (extended.join(found.select("pattern", "number", "complete"), ["pattern", "number"])
                    .select("games", "successful_games", "held", left.alias("open"), c("complete").alias("pattern")).where(F.size("open") > 0))

    patterns = reduce(DataFrame.unionByName, levels)
    in_pattern = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(max(n_tags - 1, 0)).cast("long")), lambda number: _holds("complete", n_words, number))
    rate = c("successful_games") / c("games")
    return (patterns.withColumn("number", F.explode(in_pattern)).join(numbers, "number")
            .groupBy("complete", "games", "successful_games").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
            .select("tags", "games", "successful_games", rate.alias("success_rate"),
                    F.try_divide(rate, F.lit(overall).cast("double")).alias("lift")))


#: Every closed pattern is what some games have in common, so common tags are taken again and again until none are new.
SUCCESS_PATTERNS_SQL = f"""WITH RECURSIVE {REVIEWED_INDIE_CTE},
t AS (SELECT list_sort(list_distinct(list_concat(
    list_transform(list_filter(coalesce(genres, []), lambda x: x <> ''), lambda x: 'genre:' || x),
    list_transform(list_filter(coalesce(categories, []), lambda x: x <> ''), lambda x: 'category:' || x)))) AS tags, ok FROM r),
s AS (SELECT tags, count(*) AS n, count(*) FILTER (WHERE ok) AS good FROM t GROUP BY tags),
p AS (SELECT tags FROM s UNION SELECT list_sort(list_intersect(p.tags, s.tags)) FROM p, s),
k AS (SELECT p.tags, sum(n)::BIGINT AS games, sum(good)::BIGINT AS successful_games FROM p JOIN s ON list_has_all(s.tags, p.tags)
  WHERE len(p.tags) > 0 GROUP BY p.tags HAVING sum(n) >= 5)
SELECT tags, games, successful_games, successful_games / games AS success_rate,
  successful_games / games / nullif((SELECT sum(good) / sum(n) FROM s), 0) AS lift FROM k"""
