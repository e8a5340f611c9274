"""The chance that a game succeeds, from what is known at its release.

Games with enough reviews to tell are dealt into folds by a hash of their id.  A logistic model per fold is
trained by Spark on all other folds, and scores the games of its own.  So no game's score depends on
its own reviews.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import rules as R
from storelens.operators.frames import computed_once

c = F.col

FOLDS = 5
#: Places for the traits.  Catalogs have some hundred genres and categories.
TRAIT_BITS = 12
#: Weight of the assumption that traits don't matter, in games.
PRIOR_GAMES = 16.0
#: A score is at least this far from certainty.
MARGIN = 1e-6


def release_traits() -> Column:
    """What is known about a game at its release, as an array of texts."""
    def named(mark: str, column: str) -> Column:
        return F.transform(F.array_distinct(F.coalesce(column, F.array().cast("array<string>"))),
                           lambda name: F.concat(F.lit(mark), F.coalesce(name, F.lit(""))))

    flags = ("is_free", "platforms_windows", "platforms_mac", "platforms_linux")
    single = [F.concat(F.lit(f"{flag} "), F.coalesce(c(flag).cast("string"), F.lit("unknown"))) for flag in flags]
    price = F.concat(F.lit("price "), F.coalesce(R.tier_six_band(c("price_final")), F.lit("")))
    return F.concat(named("genre ", "genres"), named("category ", "categories"), F.array(*single, price))


def success_probability(games: DataFrame, seed: int = 42) -> DataFrame:
    """Each game with its success flag (null with under 10 reviews) and its predicted ``probability`` of success.

    Where the other folds have no examples of both outcomes, all games of a fold get the smoothed share of successes.
    """
    rows = games.select("app_id", R.success_flag(c("positive_reviews"), c("negative_reviews")).alias("success"), release_traits().alias("traits"))
    rows = HashingTF(numFeatures=1 << TRAIT_BITS, binary=True, inputCol="traits", outputCol="features").transform(rows)
    rows = computed_once(rows.select("app_id", "success", c("success").cast("double").alias("label"), "features",
                                     F.pmod(F.xxhash64("app_id", F.lit(seed)), F.lit(FOLDS)).alias("fold")))
    counts = {r.fold: (r.n, r.successes) for r in rows.where("label is not null").groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("success").alias("successes")).collect()}

    def scored(fold: int) -> DataFrame:
        own = rows.where(c("fold") == fold)
        n, successes = (sum(count[i] for other, count in counts.items() if other != fold) for i in (0, 1))
        if not 0 < successes < n:
            return own.select("app_id", "success", F.lit((successes + 1) / (n + 2)).alias("probability"))
        model = LogisticRegression(regParam=PRIOR_GAMES / n, standardization=False, maxIter=200, tol=1e-9).fit(
            rows.where((c("fold") != fold) & c("label").isNotNull()))
        chance = vector_to_array("probability")[1]
        return model.transform(own).select("app_id", "success", F.greatest(F.least(chance, F.lit(1 - MARGIN)), F.lit(MARGIN)).alias("probability"))

    return reduce(DataFrame.unionByName, map(scored, range(FOLDS)))
