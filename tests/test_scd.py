"""Type 2 dimension behaviour, checked case by case and against a sequential replay."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumbung.operators.keys import assign_surrogate_keys
from lumbung.operators.relational import split_conflicts
from lumbung.operators.scd import apply_changes
from lumbung.plans.dimensions import CUSTOMER
from lumbung.plans.replay import apply_customer_changes
from lumbung.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS

RUN_TS = datetime(2025, 7, 9)
D0 = date(2025, 7, 9)
COLS = ["customer_id", "nama", "tanggal_lahir", "alamat", "referral_code", "tanggal_daftar"]


def holder(cid, alamat="Jl. A", referral=None, nama="Budi"):
    return (cid, nama, date(1980, 1, 1), alamat, referral, date(2020, 1, 1))


def load(spark, prior, rows, as_of=D0):
    src = spark.createDataFrame(rows, SOURCE_SCHEMAS["policyholder"])
    clean, conflicts = split_conflicts(src, "customer_id")
    next_key = (prior.agg(F.max("customer_key")).first()[0] or 0) + 1
    return apply_changes(prior, clean, CUSTOMER, RUN_TS, valid_from=F.lit(as_of), next_key=next_key), conflicts


def empty(spark):
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS["dim_customer"])


def test_same_snapshot_twice_adds_nothing(spark):
    rows = [holder(1), holder(2, referral="R")]
    first, _ = load(spark, empty(spark), rows)
    first = first.cache()
    second, _ = load(spark, first, rows, date(2025, 7, 10))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))


def test_change_closes_old_version_on_the_change_date(spark):
    first, _ = load(spark, empty(spark), [holder(1)])
    second, _ = load(spark, first.cache(), [holder(1, alamat="Jl. B")], date(2025, 7, 10))
    rows = {r["alamat"]: r for r in second.collect()}
    assert rows["Jl. A"]["valid_to"] == date(2025, 7, 10) and not rows["Jl. A"]["is_current"]
    assert rows["Jl. B"]["valid_from"] == date(2025, 7, 10) and rows["Jl. B"]["is_current"]
    assert rows["Jl. A"]["customer_key"] != rows["Jl. B"]["customer_key"]


def test_null_to_value_is_a_change_but_null_to_empty_referral_is_not(spark):
    first, _ = load(spark, empty(spark), [holder(1, referral=None), holder(2, nama=None)])
    second, _ = load(spark, first.cache(), [holder(1, referral=""), holder(2, nama="Sari")], date(2025, 7, 10))
    per = second.groupBy("customer_id").count().orderBy("customer_id").collect()
    assert [(r[0], r[1]) for r in per] == [(1, 1), (2, 2)]


def test_member_missing_from_source_stays_current(spark):
    first, _ = load(spark, empty(spark), [holder(1), holder(2)])
    second, _ = load(spark, first.cache(), [holder(1)], date(2025, 7, 10))
    assert second.where("customer_id = 2 AND is_current").count() == 1


def test_conflicting_rows_are_quarantined_and_copies_count_once(spark):
    dim, conflicts = load(spark, empty(spark), [holder(1), holder(1), holder(2, alamat="X"), holder(2, alamat="Y")])
    assert [r["customer_id"] for r in dim.collect()] == [1]
    assert [(r[0], r[1]) for r in conflicts.collect()] == [(2, 2)]


def test_ordered_changes_in_one_extract(spark):
    first, _ = load(spark, empty(spark), [holder(1, alamat="A")])
    schema = SOURCE_SCHEMAS["policyholder_update"]
    upd = spark.createDataFrame(
        [holder(1, alamat=a) + (date(2025, 7, 10), s) for a, s in (("A", 1), ("A", 2), ("B", 3), ("A", 4), ("A", 4))], schema
    )
    out = apply_customer_changes(first.cache(), upd, RUN_TS, 100).orderBy("valid_from", F.asc_nulls_last("valid_to")).collect()
    assert [(r["alamat"], r["valid_from"], r["valid_to"], r["is_current"]) for r in out] == [
        ("A", D0, date(2025, 7, 10), False),
        ("B", date(2025, 7, 10), date(2025, 7, 10), False),
        ("A", date(2025, 7, 10), None, True),
    ]


def replay_by_hand(initial, updates):
    """Sequential reference: apply rows one at a time to a dict of current versions."""
    versions, current = [], {}
    for cid, attrs in initial:
        current[cid] = [attrs, D0, None]
        versions.append(current[cid])
    for cid, attrs, day, _ in sorted(updates, key=lambda u: (u[2], u[3])):
        cur = current.get(cid)
        if cur is not None and cur[0] == attrs:
            continue
        if cur is not None:
            cur[2] = day
        current[cid] = [attrs, day, None]
        versions.append(current[cid])
    return sorted(((attrs, vf, vt) for attrs, vf, vt in versions), key=_order)


def _order(v):
    return (v[0], v[1], v[2] or date.max)


@settings(max_examples=8, deadline=None, phases=(Phase.explicit, Phase.generate), derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", "C"]), st.integers(10, 12)),
        min_size=1,
        max_size=12,
    )
)
def test_replay_matches_sequential_application(spark, changes):
    initial = [(1, "A"), (2, "B")]
    first, _ = load(spark, empty(spark), [holder(c, alamat=a) for c, a in initial])
    schema = SOURCE_SCHEMAS["policyholder_update"]
    rows = [holder(c, alamat=a) + (date(2025, 7, d), i) for i, (c, a, d) in enumerate(changes)]
    out = apply_customer_changes(first, spark.createDataFrame(rows, schema), RUN_TS, 1000)
    got = sorted(((r["alamat"], r["valid_from"], r["valid_to"]) for r in out.collect()), key=_order)
    want = replay_by_hand(initial, [(c, a, date(2025, 7, d), i) for i, (c, a, d) in enumerate(changes)])
    assert got == want
    assert out.where("is_current").groupBy("customer_id").count().where("count <> 1").count() == 0
    assert out.select("customer_key").distinct().count() == out.count()


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("bk"))
    a = assign_surrogate_keys(df.repartition(3), "k", ["bk"], start=10)
    b = assign_surrogate_keys(df.repartition(17), "k", ["bk"], start=10)
    ka = {r["bk"]: r["k"] for r in a.collect()}
    kb = {r["bk"]: r["k"] for r in b.collect()}
    assert ka == kb and len(set(ka.values())) == 5000 and min(ka.values()) >= 10


def test_member_split_and_change_detection(spark):
    from lumbung.operators.scd import changed_members, member_exists

    dim, _ = load(spark, empty(spark), [holder(1), holder(2, nama=None), holder(3, referral=None)])
    src = spark.createDataFrame(
        [holder(1), holder(2, nama="Sari"), holder(3, referral=""), holder(4)], SOURCE_SCHEMAS["policyholder"]
    )
    known, new = member_exists(src, dim, "customer_id")
    assert sorted(r[0] for r in known.collect()) == [1, 2, 3] and [r[0] for r in new.collect()] == [4]
    assert [r[0] for r in changed_members(src, dim, CUSTOMER).collect()] == [2]
    assert changed_members(src, dim, CUSTOMER, null_safe=False).count() == 0


def test_plain_inequality_misses_changes_from_null(spark):
    first, _ = load(spark, empty(spark), [holder(1, nama=None)])
    src = spark.createDataFrame([holder(1, nama="Sari")], SOURCE_SCHEMAS["policyholder"])
    out = apply_changes(first, src, CUSTOMER, RUN_TS, valid_from=F.lit(date(2025, 7, 10)), next_key=10, null_safe=False)
    assert out.count() == 1


def test_plain_inequality_compares_with_the_last_kept_version(spark):
    rows = [(*holder(1, alamat=a)[:3], a, None, date(2020, 1, 1), D0, i) for i, a in enumerate(["A", None, "B", None, "B"])]
    changes = spark.createDataFrame(rows, SOURCE_SCHEMAS["policyholder_update"])
    how = {"valid_from": F.col("extract_date"), "order": ["seq"]}
    plain = apply_changes(empty(spark), changes, CUSTOMER, RUN_TS, null_safe=False, **how)
    assert sorted((r.alamat, r.is_current) for r in plain.collect()) == [("A", False), ("B", True)]
    assert apply_changes(empty(spark), changes, CUSTOMER, RUN_TS, **how).count() == 5


def test_keys_are_given_once_to_copies(spark):
    rows = spark.range(3000).selectExpr("nullif(id, 7) as id").withColumn("word", F.lit("a"))
    keyed = assign_surrogate_keys(rows, "key", ["id"], start=5)
    again = assign_surrogate_keys(rows.unionByName(rows), "key", ["id"], start=5, once=True)
    assert sorted(again.collect(), key=str) == sorted(keyed.collect(), key=str)


def test_rows_that_differ_in_where_they_are_null_are_conflicts(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "x", None), (2, "x", None), (2, "x", None)], "id int, a string, b string")
    clean, conflicts = split_conflicts(rows, "id")
    assert [tuple(r) for r in clean.collect()] == [(2, "x", None)]
    assert [tuple(r) for r in conflicts.collect()] == [(1, 2)]


def test_keyed_rows_of_a_month_come_together(spark):
    day = F.expr("20240101 + 100 * cast(id % 12 as int) + cast(id % 28 as int)")
    rows = spark.range(6000).withColumn("day", F.when(F.col("id") != 7, day))
    keyed = assign_surrogate_keys(rows.unionByName(rows).repartition(5), "key", ["id"], start=5, once=True, day="day")
    assert sorted(keyed.select("id").toPandas()["id"]) == list(range(6000))
    assert keyed.select("key").distinct().count() == 6000 and keyed.agg(F.min("key")).first()[0] >= 5
    again = assign_surrogate_keys(rows.repartition(3), "key", ["id"], start=5, day="day")
    assert keyed.exceptAll(again).isEmpty() and again.exceptAll(keyed).isEmpty()
    # One shuffle numbers the rows and sorts them into months: each task holds a run of months.
    months = [sorted({r.day // 100 for r in part if r.day}) for part in keyed.rdd.glom().collect()]
    ends = sorted((m[0], m[-1]) for m in months if m)
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def test_rows_that_differ_in_a_column_not_kept_are_conflicts(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", None), (2, "a", "x"), (2, "a", "x")], "id int, a string, b string")
    clean, conflicts = split_conflicts(rows, "id", keep=["a"])
    assert [tuple(r) for r in clean.collect()] == [(2, "a")]
    assert [tuple(r) for r in conflicts.collect()] == [(1, 2)]
