"""Publishing versions: readers see a version only after its write completes."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lumbung.plans.context import RunContext
from lumbung.plans.dimensions import load_dimension
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources import files, warehouse
from lumbung.sources.tables import SourceTables
from lumbung.sources.warehouse import Warehouse


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_publish_and_read_back(spark, wh):
    df = spark.range(0, 10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    v = wh.publish("t", df, "r1", key="k")
    assert (v.rows, v.max_key, v.run_id) == (10, 9, "r1")
    assert wh.read("t").count() == 10


def test_failed_write_leaves_previous_version(spark, wh):
    wh.publish("t", spark.range(0, 3).withColumnRenamed("id", "k"), "r1", key="k")
    bad = spark.range(0, 3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        wh.publish("t", bad, "r2", key="k")
    assert wh.head("t").run_id == "r1" and wh.read("t").count() == 3


def test_empty_load_keeps_previous_rows(spark, wh):
    rows = spark.range(0, 4).select(F.col("id").alias("k"), (F.col("id") > 0).alias("resolved"))
    first = wh.publish("f", rows, "r1", key="k", split_resolved=True, keep_previous_if_empty=True)
    assert (first.rows, first.rejected) == (3, 1)
    none = wh.publish("f", rows.where("false"), "r2", key="k", split_resolved=True, keep_previous_if_empty=True)
    assert none is None and wh.head("f") == first
    assert sorted(r[0] for r in wh.read("f").collect()) == [1, 2, 3]


def test_insert_if_absent_keeps_existing_rows(spark):
    from lumbung.operators.relational import insert_if_absent

    target = spark.createDataFrame([(1, "old")], "k int, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "b"), (2, "b")], "k int, v string")
    once = insert_if_absent(target, rows, ["k"])
    twice = insert_if_absent(once, rows, ["k"])
    assert sorted(map(tuple, twice.collect())) == [(1, "old"), (2, "b")]


def test_warehouse_init_creates_missing_typed_tables(spark, wh):
    from lumbung.plans.refresh import warehouse_init
    from lumbung.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

    ctx = RunContext(spark, SourceTables(spark, "/nonexistent"), wh, date(2025, 7, 9), datetime(2025, 7, 9))
    assert warehouse_init(ctx) == list(WAREHOUSE_TABLES)
    assert warehouse_init(ctx) == []
    assert wh.read("fact_claim").schema == WAREHOUSE_SCHEMAS["fact_claim"] and wh.read("fact_claim").count() == 0


def test_of_two_overlapping_loads_one_is_published(spark, wh, monkeypatch):
    rows = spark.range(3).withColumnRenamed("id", "k")
    stats = Warehouse._written_stats

    def another_finishes_first(self, *args):
        monkeypatch.setattr(Warehouse, "_written_stats", stats)
        wh.publish("t", rows, "other", key="k")
        return stats(self, *args)

    monkeypatch.setattr(Warehouse, "_written_stats", another_finishes_first)
    with pytest.raises(RuntimeError, match="another load"):
        wh.publish("t", rows, "slow", key="k")
    assert wh.head("t").run_id == "other"
    wh.publish("t", rows, "next", key="k")
    assert wh.head("t").run_id == "next" and len(wh.superseded("t")) == 1


def test_load_of_rejected_rows_keeps_the_table_and_their_count(spark, wh):
    rows = spark.range(4).select(F.col("id").alias("k"), (F.col("id") > 0).alias("resolved"))
    how = {"key": "k", "split_resolved": True, "keep_previous_if_empty": True}
    first = wh.publish("f", rows, "r1", **how)
    assert wh.publish("f", rows.withColumn("resolved", F.lit(False)), "r2", **how) is None
    assert wh.head("f") == first and wh.read("f").count() == 3
    assert (wh.last_load("f").run_id, wh.last_load("f").rows, wh.last_load("f").rejected) == ("r2", 0, 4)
    assert wh.publish("f", rows, "r3", **how).run_id == "r3" == wh.last_load("f").run_id


def test_load_that_stalls_before_publishing_fails(spark, wh, monkeypatch):
    """Another load is published at the last moment, when the slow one has seen that all is as before."""
    rows = spark.range(3).withColumnRenamed("id", "k")
    create = files.create_whole

    def stall(*args):
        monkeypatch.setattr(files, "create_whole", create)
        wh.publish("t", rows, "other", key="k")
        return create(*args)

    monkeypatch.setattr(files, "create_whole", stall)
    with pytest.raises(RuntimeError, match="another load"):
        wh.publish("t", rows, "slow", key="k")
    assert wh.head("t").run_id == "other"


def test_loads_of_different_tables_do_not_disturb_each_other(spark, wh):
    rows = spark.range(3).withColumnRenamed("id", "k")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: wh.publish(f"t{n}", rows, "r", key="k"), range(12)))
    assert all(wh.head(f"t{n}").rows == 3 for n in range(12))


def test_only_one_writer_creates_a_file(spark, wh):
    path = f"{wh.root}/one.json"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda n: files.create_whole(spark, path, f"é{n}"), range(16)))
    assert won.count(True) == 1 and files.read_text(spark, path) == f"é{won.index(True)}"
    assert files.list_names(spark, wh.root) == ["one.json"]


def test_draft_is_published_in_one_step(spark, wh):
    def rows(n):
        return spark.range(n).withColumnRenamed("id", "k")

    wh.publish("a", rows(1), "old", key="k")
    wh.publish("b", rows(1), "old", key="k")
    draft = wh.draft("next")
    draft.publish("a", rows(2), "new", key="k")
    assert wh.read("a").count() == 1 and draft.read("a").count() == 2 and draft.read("b").count() == 1
    again = wh.draft("next")  # a run that was stopped finds what it had loaded
    assert again.head("a").run_id == "new"
    again.publish("b", rows(3), "new", key="k")
    assert wh.publish_draft(again) == ["a", "b"]
    assert (wh.read("a").count(), wh.read("b").count()) == (2, 3)
    assert wh.publish_draft(again) == []

    late = wh.draft("late")
    late.publish("a", rows(4), "late", key="k")
    wh.publish("a", rows(5), "direct", key="k")
    with pytest.raises(RuntimeError, match="another load of a"):
        wh.publish_draft(late)
    assert wh.head("a").run_id == "direct"


def test_closed_versions_stay_in_their_files(spark, wh, monkeypatch):
    """One customer changes each day: files of closed versions are only added to."""
    monkeypatch.setattr(warehouse, "CLOSED_FOLDERS", 3)

    def load(day, address):
        rows = [(1, "A", None, address, None, None), (2, "B", None, "same", None, None)]
        sources = SourceTables(spark, "/nonexistent", {"policyholder": spark.createDataFrame(rows, SOURCE_SCHEMAS["policyholder"])})
        load_dimension(RunContext(spark, sources, wh, date(2025, 7, day), datetime(2025, 7, day)), "dim_customer")
        return wh.head("dim_customer").closed

    assert load(1, "one") == ()
    first, second = load(2, "two"), load(3, "three")
    assert len(first) == 1 and second[:1] == first and load(4, "three") == second
    assert len(load(5, "four")) == 3 and len(load(6, "five")) == 1  # joined into one folder
    rows = wh.read("dim_customer").where("customer_id = 1").orderBy("valid_from").collect()
    assert [(r.alamat, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == [
        ("one", 1, 2), ("two", 2, 3), ("three", 3, 5), ("four", 5, 6), ("five", 6, None),
    ]
    assert wh.head("dim_customer").rows == wh.read("dim_customer").count() == 6
    assert wh.read_current("dim_customer").count() == 2
    assert wh.read("dim_customer").select("customer_key").distinct().count() == 6


def test_dimension_load_shuffles_its_rows_once(spark, wh, monkeypatch):
    """Copies count once and members whose rows disagree are left out, without a pass over whole rows for each."""
    written, publish = {}, Warehouse.publish

    def noted(self, table, df, *args, **kw):
        written[table] = df._jdf.queryExecution().executedPlan().toString()
        return publish(self, table, df, *args, **kw)

    monkeypatch.setattr(Warehouse, "publish", noted)
    day = date(2020, 1, 1)
    rows = [(i, name, day, "a", "j", "Sales", day) for i, name in [(1, "A"), (1, "A"), (2, "B"), (3, "C"), (3, "D"), (4, None), (4, None)]]
    sources = SourceTables(spark, "/nonexistent", {"employee": spark.createDataFrame(rows, SOURCE_SCHEMAS["employee"])})
    load = load_dimension(RunContext(spark, sources, wh, date(2025, 7, 9), datetime(2025, 7, 9)), "dim_employee")
    assert load.quarantined == 1
    assert sorted(r.employee_id for r in wh.read("dim_employee").collect()) == [1, 2, 4]
    assert written["dim_employee"].count("Exchange hashpartitioning") == 1
