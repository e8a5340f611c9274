"""Validated loads: faulty records stay out of the catalog, and no version is lost."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import ingest
from storelens.plans import loading
from storelens.sources import landed, tables
from storelens.sources.catalog import read_table

NOW = dt.datetime(2026, 7, 1)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return [read_table(spark, f"{data_root}/sf0.001", name) for name in ("store_games", "detail_responses", "review_responses")]


def test_a_faulty_record_changes_no_title(spark, landing, scratch_dir):
    start, details, reviews = landing
    outcomes = loading.load_validated_records(start, details, reviews, NOW, scratch_dir).collect()
    assert sum(r.valid + r.quarantined for r in outcomes) == landed.parse_app_details(details).count()
    catalog = tables.read_current(spark, scratch_dir, "store_games", loading.LOAD)
    first = tables.last_published(spark, scratch_dir, loading.LOAD)[1]
    before = rows(catalog)

    # Made-up records: later than all others, but free with a price.
    bad = details.groupBy("app_id").agg(F.max("response_id").alias("response_id")).join(details, ["app_id", "response_id"]).dropDuplicates(["response_id"]).select(
        (F.col("response_id") + 10 ** 9).alias("response_id"), "app_id", "batch_id", F.lit(dt.datetime(2026, 6, 30)).cast("timestamp_ntz").alias("fetched_at"), "landed_at",
        "http_status", F.concat(F.lit('{"'), "app_id", F.lit('": {"success": true, "data": {"name": "Made up", "type": "game", "is_free": true, '
                                                              '"price_overview": {"final": 100}}}}')).alias("body"))
    again = loading.load_validated_records(start, details.unionByName(bad), reviews, NOW, scratch_dir).collect()
    assert rows(tables.read_current(spark, scratch_dir, "store_games", loading.LOAD)) == before
    assert rows(tables.read_version(spark, scratch_dir, "store_games", loading.LOAD, first)) == before
    assert sum(r.quarantined for r in again) == sum(r.quarantined for r in outcomes) + bad.count()
    assert {r.outcome for r in again} == {"refreshed", "quarantined"}
    kept_aside = tables.read_current(spark, scratch_dir, "quarantine", loading.LOAD)
    assert kept_aside.where("name = 'Made up' and size(findings) > 0").count() == bad.count()


def test_equals_a_plain_merge_without_faulty_records(spark, landing, scratch_dir, monkeypatch):
    start, details, reviews = landing
    monkeypatch.setattr(loading, "BLOCKING", ["none"])
    loading.load_validated_records(start, details, reviews, NOW, scratch_dir)
    batch = ingest.flatten_records(landed.parse_app_details(details), landed.parse_reviews(reviews))
    assert rows(tables.read_current(spark, scratch_dir, "store_games", loading.LOAD)) == rows(ingest.upsert_games(start, batch, NOW))


def test_an_overtaken_load_starts_again(spark, landing, scratch_dir, monkeypatch):
    start, details, reviews = landing
    last_published, other = tables.last_published, []

    def overtaken(*args):
        seen = last_published(*args)
        if not other:
            other.append(tables.write_tables(spark, scratch_dir, {"store_games": start.where("app_id % 2 = 0")}, loading.LOAD))
        return seen

    monkeypatch.setattr(tables, "last_published", overtaken)
    outcomes = loading.load_validated_records(start, details, reviews, NOW, scratch_dir).collect()
    assert {r.app_id % 2 for r in outcomes if r.outcome == "refreshed"} == {0}
    assert tables.read_current(spark, scratch_dir, "quarantine", loading.LOAD).count() == sum(r.quarantined for r in outcomes)
    assert tables.read_current(spark, scratch_dir, "parse_outcomes", loading.LOAD).count()
