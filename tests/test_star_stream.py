"""The star schema under a collection stream that is stopped, or fails, after every micro-batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.sources import tables
from storelens.sources.catalog import read_table
from storelens.streaming import star
from storelens.streaming.collection import with_streamed

from tests.test_streams import _land_in_files

TABLES = ("store_games", "prior_dimensions", "tried_ids", "review_responses", "review_history")


def _links(spark, root, landed, out, **options):
    return star.sync_star_schema(spark, landed, *(read_table(spark, root, name) for name in TABLES), dt.datetime(2026, 7, 1), out,
                                 os.path.join(out, "_checkpoint"), files_per_batch=1, **options)


def test_a_stop_after_any_batch_changes_nothing(spark, data_root, scratch_dir, monkeypatch):
    root = f"{data_root}/odd"
    # New names in the last quarter of the landed rows, so that ids go on across batches.  They are made up.
    raw = read_table(spark, root, "detail_responses")
    raw = raw.withColumn("body", F.when(F.col("app_id") % 4 == 0, F.regexp_replace(
        "body", '"developers": ?\\["', F.concat(F.lit('"developers": ["'), F.col("app_id").cast("string"), F.lit(" Works "))))
        .otherwise(F.col("body")))
    landed = _land_in_files(spark, raw, "landed_at", 3, os.path.join(scratch_dir, "landed"))
    whole_dir, stopped_dir = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "stopped")
    whole = sorted(_links(spark, root, landed, whole_dir).collect(), key=repr)

    seen = _links(spark, root, landed, stopped_dir, max_batches=1).collect()
    append = tables.append_batch

    def fails_at_links(root, name, df, batch_id):
        if name == "stream_bridges":
            raise OSError("made up")
        return append(root, name, df, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "append_batch", fails_at_links)
        with pytest.raises(Exception, match="made up"):
            _links(spark, root, landed, stopped_dir)
    assert set(seen) <= set(_links(spark, root, landed, stopped_dir, max_batches=1).collect())
    assert sorted(_links(spark, root, landed, stopped_dir).collect(), key=repr) == whole

    catalog = with_streamed(spark, whole_dir, *(read_table(spark, root, name) for name in ("store_games", "tried_ids", "review_history")))[0]
    expected = set()
    for row in catalog.select("app_id", "genres", "categories", "developers", "publishers").collect():
        for column in ("genres", "categories", "developers", "publishers"):
            names = row[column] or []
            expected |= {(f"game_{column}", row.app_id, name, None if column == "categories" else names.index(name) == 0)
                         for name in names if name}
    assert {(r.bridge, r.game_id, r.name, r.is_primary) for r in whole} == expected and len(whole) == len(expected)
    ids = {}
    for r in whole:
        ids.setdefault((r.bridge, r.name), set()).add(r.dim_id)
    assert all(len(found) == 1 for found in ids.values())
    prior = {(f"game_{r.dimension}", r.name): r.id for r in read_table(spark, root, "prior_dimensions").collect()}
    assert all(ids[key] == {prior[key]} for key in ids.keys() & prior.keys())
    assert not tables.read_appended(spark, whole_dir, "stream_dimensions").where("added_in > 0").isEmpty()
