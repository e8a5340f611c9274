"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, as a table of the same columns
as ``documents``.  Only the last returns something else: the pieces of packed sequences.
Each result is written before the next stage reads it, so a failure repeats one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.jaccard import drop_near_copies
from storelens.llm.mixing import mix_sources
from storelens.llm.packing import pack_documents
from storelens.llm.quality import keep_good
from storelens.llm.secrets import mask_secrets
from storelens.llm.shared import stored
from storelens.sources.catalog import read_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with 80 % of their runs of five words in common, keep the one with the smallest id."""
    return drop_near_copies(docs, size=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources weigh more."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", reject_bad_documents),
    ("near-copies", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
