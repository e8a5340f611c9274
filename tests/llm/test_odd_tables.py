"""Steps that keep the columns of their input, on tables with clashing names, repeated rows, nulls or no rows.  The texts are made up."""

from __future__ import annotations

import pytest

from storelens.llm import jaccard, mixing, periodic, quality, secrets, substrings

TAKEN = ["bad_id", "BAD_HASH", "copy_id", "copy_hash", "rejected", "bad_score", "votes", "features", "text_hash", "spans", "version",
         "first", "node", "n_words", "runs", "epochs", "copies"]
LONG = " ".join(f"word{i}" for i in range(30))
ROWS = [(1, LONG, "a"), (1, LONG, "a"), (None, None, None), (2, "", "a"), (3, "short text", "b"), (None, "other words here", "b")]


@pytest.mark.parametrize("step", [quality.keep_good, jaccard.drop_near_copies, secrets.mask_secrets, mixing.mix_sources,
                                  substrings.drop_repeated_passages, periodic.collapse_runs])
def test_input_columns_stay(spark, step):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").selectExpr(
        "*", *(f"'{name} of ' || coalesce(source, '') as {name}" for name in TAKEN))
    result = step(docs)
    assert result.columns[:len(docs.columns)] == docs.columns
    for row in result.collect():
        assert [row[name] for name in TAKEN] == [f"{name} of {row.source or ''}" for name in TAKEN]
    assert step(docs.limit(0)).collect() == []
