"""Mixing document sources to target weights by Poisson replication.

Each source gets a repetition rate: the characters it should contribute divided
by those it has.  A document of the source appears ``Poisson(rate)`` times.  The
draw inverts the distribution at a uniform number hashed from the document and a
seed, so a rerun or a retried task makes the same copies.

Everything is DataFrame functions.  The only per-source state is one row for each
source, and no step gathers the documents of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared import stored
from storelens.sources.catalog import read_table

#: A rate above this is drawn as a sum of equal parts, each with a distribution that doubles can hold.
PART_RATE = 16.0


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """Repetition rate per source: columns ``mix_source``, ``rate``.

    ``weights`` has columns ``source`` and ``weight`` (relative; a source that is
    missing there, or has a null or negative weight, gets none).  Without it a
    source weighs its characters to the power ``temperature``, which lifts small
    sources.  The mixture has ``epochs`` times the characters of ``docs``.  A null
    source is a source of its own.  Sources without any text are measured as one
    character, so that their rate is finite.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.greatest(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")), F.lit(1.0)).alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(temperature)))
    else:
        wanted = (weights.groupBy(F.col("source").alias("wanted_source"))
                  .agg(F.max(F.col("weight").cast("double")).alias("weight")))
        weighted = sizes.join(wanted, F.col("mix_source").eqNullSafe(F.col("wanted_source")), "left").select(
            "mix_source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    weighted = stored(weighted, "mix-sources")
    total = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    return weighted.join(F.broadcast(total)).select(
        "mix_source",
        F.when(F.col("all_weight") > 0,
               F.lit(float(epochs)) * F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars"))
        .otherwise(0.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the parts: the top 53 bits of a 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def with_distribution(rates: DataFrame) -> DataFrame:
    """Add ``parts`` and ``cumulative``: the distribution function of one part, up to where doubles end."""
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("parts")
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))
    steps = F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda acc, k: F.struct((acc["p"] * mean / k).alias("p"), F.concat(
            acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * mean / k)).alias("cdf")))
    return rates.withColumn("parts", parts).withColumn("cumulative", steps["cdf"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixture: the columns of ``docs``, a row for each copy, in shuffled order.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass through.
    Rows that agree in id and text are copied alike.  A null id or text is hashed
    as null.  An empty table gives an empty mixture.
    """
    rates = with_distribution(source_rates(docs, weights, temperature, epochs))
    rates = stored(rates.where("rate > 0"), "mix-rates")  # a plain table: its side of the join is measured before it runs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("doc"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("doc_hash"),
                        F.col("source").alias("doc_source"))
    drawn = keyed.join(rates, F.col("doc_source").eqNullSafe(F.col("mix_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda total, part: total + F.size(F.filter(
            "cumulative", lambda c: c <= _uniform(F.col("doc_hash"), part))))
    repeated = (drawn.select("doc", "doc_hash", copies.alias("copies")).where("copies > 0")
                .select("doc", "doc_hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                .select("doc", F.xxhash64("doc_hash", "copy").alias("place")))
    return repeated.repartition("place").sortWithinPartitions("place").select("doc.*")


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents mixed to the default weights: small sources lifted, as many characters as before."""
    return mix_sources(read_table(spark, root, "documents"))
