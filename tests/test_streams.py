"""Streaming jobs end equal to their batch counterparts, and replays never double-apply."""

from __future__ import annotations

from lumbung.plans import jobs
from lumbung.schemas import columns
from lumbung.streaming import jobs as stream_jobs


def _without(df, drop):
    return df.select(*[c for c in df.columns if c not in drop])


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_customer_stream_equals_daily_replay(spark, sf0001):
    streamed = stream_jobs.policyholder_update_stream_scd2(spark, sf0001)
    replayed = jobs.dim_customer_daily_replay(spark, sf0001)
    assert streamed.count() == replayed.count() > 0
    assert _same(_without(streamed, {"customer_key"}), _without(replayed, {"customer_key"}))
    assert replayed.where("is_current").groupBy("customer_id").count().where("count <> 1").isEmpty()


def test_replay_restart_applies_nothing_twice(spark, sf0001):
    first = jobs.dim_customer_daily_replay(spark, sf0001).collect()
    again = jobs.dim_customer_daily_replay(spark, sf0001).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_service_stream_equals_batch_fact(spark, sf0001):
    open_cols = {"service_key", "batch_id", "created_at"}
    streamed = stream_jobs.service_stream_fact_load(spark, sf0001)
    batch = jobs.fact_customer_service_load(spark, sf0001)
    assert streamed.count() == batch.count() > 0
    assert streamed.select("service_key").distinct().count() == streamed.count()
    # Keys of the other dimensions come from the same warehouse build, so they compare too.
    assert _same(_without(streamed, open_cols), _without(batch, open_cols))


def test_stream_rerun_on_same_checkpoint_adds_nothing(spark, sf0001):
    a = stream_jobs.sales_stream_daily_conversion(spark, sf0001).collect()
    b = stream_jobs.sales_stream_daily_conversion(spark, sf0001).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sum(r["activities"] for r in a) > 0


def test_history_as_of_matches_version_intervals(spark, sf0001):
    from datetime import date

    dim = jobs.dim_customer_daily_replay(spark, sf0001).collect()
    on = date(2025, 7, 12)
    want = {
        r["customer_id"]: r["valid_from"]
        for r in dim
        if r["valid_from"] <= on and (r["valid_to"] is None or on < r["valid_to"])
    }
    got = {r["customer_id"]: r["valid_from"] for r in jobs.customer_history_as_of(spark, sf0001).collect()}
    assert got == want and len(got) > 0
