"""The daily run in its three modes, and the exports it writes."""

from __future__ import annotations

import csv
import tempfile
from pathlib import Path

from lumbung.plans import jobs
from lumbung.plans.context import RunContext
from lumbung.plans.refresh import refresh, table_counts
from lumbung.schemas import FACTS


def _counts(ctx):
    return {r["table_name"]: r["row_count"] for r in table_counts(ctx).collect()}


def test_dimension_then_fact_only_equals_full_run(spark, sf0001):
    full = jobs.run_context(spark, sf0001)
    refresh(full, "full", exports=())
    split = RunContext.create(spark, sf0001, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    refresh(split, "dimension_only", exports=())
    assert all(_counts(split)[t] == 0 for t in FACTS)
    refresh(split, "fact_only", exports=())
    assert _counts(split) == _counts(full)
    for t in FACTS:
        a, b = split.warehouse.read(t), full.warehouse.read(t)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_full_run_writes_six_dated_exports(spark, sf0001):
    ctx = RunContext.create(spark, sf0001, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    out = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    result = refresh(ctx, "full", export_dir=out)
    names = sorted(Path(p).name for p in result.exports.values())
    assert names == sorted(
        f"{n}_metrics_20250709.csv" for n in ("registration", "customer", "sales", "claims", "customer_service", "investment")
    )
    with open(result.exports["customer"], newline="") as f:
        header = next(csv.reader(f))
    assert header == [
        "age_group", "customer_count", "policy_count", "total_premium",
        "avg_premium_per_customer", "total_sum_assured", "avg_customer_tenure_days",
    ]
    again = refresh(ctx, "full", export_dir=out)
    assert sorted(again.skipped) == sorted(result.loaded)
