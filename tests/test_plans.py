"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans, broadcast lexicons."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from traitlens.plans import entity_jobs
from traitlens.sources.tables import Tables


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_feature_table_plan(spark, sf001):
    plan = _plan(entity_jobs.build_feature_table(Tables(spark, sf001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # the word-usage and sentiment features come from a single pass over the line texts
    text_scans = [r for r in plan.splitlines() if "ReadSchema" in r and "line:string" in r]
    assert len(text_scans) == 1
    assert "SortAggregate" not in plan.split("InMemoryRelation")[0]


def test_current_delivery_choice_reads_two_columns(spark, sf001):
    from traitlens.sources import transcripts as tr

    plan = _plan(tr.current_deliveries(Tables(spark, sf001).transcript_lines))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("line:" not in r and "line_no" not in r for r in read)
