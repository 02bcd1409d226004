"""Several days of change extracts: against a replay row by row, by hand, and stopped part-way."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lumbung.operators.relational import key_lookup_as_of
from lumbung.plans import jobs
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import SourceTables

D0, D1, D2 = date(2025, 7, 9), date(2025, 7, 10), date(2025, 7, 11)


def _tables(spark, rows):
    return {t: spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in rows.items()}


def test_replay_equals_applying_rows_one_by_one(spark, sf0001):
    found = jobs.dim_policy_daily_replay(spark, sf0001).collect()
    keys = {r.policy_key for r in found}
    assert len(keys) == len(found)
    start = jobs.dim_policy_load(spark, sf0001).collect()
    assert {r.policy_key for r in start} <= keys
    customers = jobs.dim_customer_daily_replay(spark, sf0001).collect()
    src = SourceTables(spark, sf0001)
    products = {r.product_id: [(D0, None, tuple(r)[1:5])] for r in src.read("insurance_product").collect()}
    for r in sorted(src.read("product_update").collect(), key=lambda r: r.extract_date):
        held = products.setdefault(r.product_id, [])
        if not held or held[-1][2] != tuple(r)[1:5]:
            if held:
                held[-1] = (held[-1][0], r.extract_date, held[-1][2])
            held.append((r.extract_date, None, tuple(r)[1:5]))

    def since(versions, day):
        return next((a for a, b, *_ in versions if a <= day and (b is None or day < b)), None)

    holders: dict = {}
    for r in customers:
        holders.setdefault(r.customer_id, []).append((r.valid_from, r.valid_to))
    chains = {r.policy_id: [[r.customer_id, r.product_id, r.tanggal_mulai, r.tanggal_berakhir, D0, None]] for r in start}
    rows = {r.seq: r for r in src.read("policy_update").collect()}
    for r in sorted(rows.values(), key=lambda r: (r.extract_date, r.seq)):
        held, new = chains.setdefault(r.policy_id, []), [r.customer_id, r.product_id, r.tanggal_mulai, r.tanggal_berakhir]
        if held and held[-1][:4] == new:
            continue
        if held:
            held[-1][5] = r.extract_date
        held.append([*new, r.extract_date, None])
    want = [(i, *v, since(holders.get(v[0], []), v[4]), since(products.get(v[1], []), v[4])) for i, c in chains.items() for v in c]
    columns = ("policy_id", "customer_id", "product_id", "tanggal_mulai", "tanggal_berakhir", "valid_from", "valid_to", "customer_valid_from", "product_valid_from")
    assert sorted(map(repr, want)) == sorted(repr(tuple(r[c] for c in columns)) for r in found)
    assert len(found) > len(start)


def test_key_as_of_a_date(spark):
    versions = spark.createDataFrame(
        [(1, 10, D0, D1), (1, 11, D1, D1), (1, 12, D1, None), (2, 20, D1, D2)], "m long, k long, valid_from date, valid_to date"
    )
    rows = [(1, D0), (1, D1), (1, D2), (2, D0), (2, D1), (2, D2), (3, D1), (None, D1), (1, None), (1, D1)]
    found = key_lookup_as_of(spark.createDataFrame(rows, "m long, d date"), versions, "m", "d", "k")
    assert found.columns == ["m", "d", "k"]
    want = [10, 12, 12, None, 20, None, None, None, None, 12]
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(repr((*r, k)) for r, k in zip(rows, want, strict=True))
    assert found.where(F.col("k").isNull()).count() == 5
