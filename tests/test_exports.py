"""Exports: the written files have the promised shape and round-trip."""

from __future__ import annotations

import glob
import json
import os

from storelens.plans import exports as X
from storelens.sources.catalog import read_table


def _text_parts(folder: str) -> list[str]:
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_sql_dump_header_then_newest_first(spark, data_root, scratch_dir):
    catalog = read_table(spark, f"{data_root}/odd", "store_games")
    out = os.path.join(scratch_dir, "games.sql")
    statements = X.export_sql_dump(catalog, out)
    lines = _text_parts(out)
    assert lines[0].startswith("-- games export generated at") and lines[0].endswith(f"{statements.count()} statements")
    assert all(x.startswith("INSERT INTO games (app_id, name, type") for x in lines[1:])
    assert all(x.endswith(") ON CONFLICT (app_id) DO NOTHING;") for x in lines[1:])
    order = {r.statement: r.created_at for r in statements.join(catalog.select("app_id", "created_at"), "app_id").collect()}
    stamps = [order[x] for x in lines[1:]]
    known = [t for t in stamps if t is not None]
    assert known == sorted(known, reverse=True)


def test_json_snapshot_envelope_and_round_trip(spark, data_root, scratch_dir):
    catalog = read_table(spark, f"{data_root}/odd", "store_games")
    env, bare = os.path.join(scratch_dir, "env"), os.path.join(scratch_dir, "bare")
    rows = X.export_json_snapshot(catalog, env, limit=50)
    X.export_json_snapshot(catalog, bare, limit=50, bare=True)
    doc = json.loads("\n".join(_text_parts(env)))
    assert doc["export_info"]["count"] == len(doc["games"]) == rows.count()
    assert [g["app_id"] for g in doc["games"]] == [r.app_id for r in rows.orderBy("rank").collect()]
    assert "\\u" not in "\n".join(_text_parts(env))
    from storelens.operators import exports
    a = sorted(exports.read_snapshot(spark, env).collect())
    b = sorted(exports.read_snapshot(spark, bare).collect())
    assert a == b and len(a) == rows.count()
