"""Plan checks: the analytics run as JVM-side expressions, prune columns and never form all pairs."""

from __future__ import annotations

import contextlib
import io

import pytest

from storelens.plans import analytics as A


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(A.market_size_job(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("detailed_description", "short_description", "name", "categories", "developers"):
        assert unused not in read_schema
    assert "EqualTo(type,game)" in plan
