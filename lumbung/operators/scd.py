"""Type 2 slowly changing dimensions as one set-based pass.

Each member's history is a chain: its current version first, then the incoming change rows in
arrival order. A change row that equals its predecessor on every tracked column changes nothing;
every other one opens a new version that lasts until the next one opens. The current version is
closed when the first real change arrives. This one rule covers a daily snapshot (at most one
change row per member) and ordered change extracts (several rows per member, applied one at a
time). Rows are shuffled and sorted once, by bucket and member: the passes that find changes, close
versions and number new ones all follow that order. Closed history takes no part.

Members absent from the changes keep their rows untouched, derived columns included, and existing
surrogate keys never change. New versions get keys above the prior largest key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.operators.keys import bucket_key, key_bucket
from lumbung.schemas import WAREHOUSE_SCHEMAS

AUDIT_COLUMNS = ("valid_from", "valid_to", "is_current", "batch_id", "created_at", "updated_at")


def batch_id(prefix: str, run_ts: datetime) -> Column:
    """Load batch label, e.g. ``CUST_LOAD_20250709_000000``."""
    return F.lit(f"{prefix}_{run_ts:%Y%m%d_%H%M%S}")


@dataclass(frozen=True)
class Scd2Spec:
    """How one dimension is versioned.

    ``derive`` returns the derived columns of a new version, given the date the version starts.
    ``empty_is_null`` lists tracked columns where an empty string equals NULL.
    """

    table: str
    business_key: str
    key: str
    tracked: tuple[str, ...]
    batch_prefix: str
    derive: Callable[[Column], dict[str, Column]] = field(default=lambda at: {})
    empty_is_null: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return WAREHOUSE_SCHEMAS[self.table].fieldNames()

    @cached_property
    def derived(self) -> list[str]:
        return list(self.derive(F.lit(None).cast("date")).keys())

    @cached_property
    def payload(self) -> list[str]:
        """Columns a change row must carry: everything except key, derived and audit columns."""
        skip = set(AUDIT_COLUMNS) | set(self.derived) | {self.key}
        return [c for c in self.columns if c not in skip]


def apply_changes(prior: DataFrame, changes: DataFrame, spec: Scd2Spec, run_ts: datetime, **how) -> DataFrame:
    """The complete next version of a dimension after applying ``changes`` to ``prior``: its closed
    history and what ``changed_versions``, which takes the same options, makes of the rest."""
    history = prior.where(~F.col("is_current")).select(*spec.columns)
    return history.unionByName(changed_versions(current_rows(prior), changes, spec, run_ts, **how))


def changed_versions(
    current: DataFrame,
    changes: DataFrame,
    spec: Scd2Spec,
    run_ts: datetime,
    *,
    valid_from: Column,
    order: list[str] | None = None,
    next_key: int = 1,
    null_safe: bool = True,
) -> DataFrame:
    """The current versions of a dimension's members after ``changes``, and the versions closed by them.

    ``changes`` carries ``spec.payload``; ``valid_from`` is the date each change takes effect and
    ``order`` the columns that sequence changes of one member on the same date. New versions get
    keys from ``next_key`` upwards. With ``null_safe=False`` a change to or from NULL is not a
    change (plain ``!=``), for loads that must reproduce that older rule; it gathers the changes of
    each member in an array.
    """
    order = order or []
    types = {f.name: f.dataType for f in WAREHOUSE_SCHEMAS[spec.table].fields}
    cols = spec.columns
    bk = spec.business_key
    order_types = {c: changes.schema[c].dataType for c in order}

    current = current.select(
        *cols,
        F.lit(0).alias("__src"),
        F.col("valid_from").alias("__at"),
        *[F.lit(None).cast(t).alias(c) for c, t in order_types.items() if c not in cols],
    )
    payload = set(spec.payload)
    incoming = changes.select(
        *[(F.col(c) if c in payload else F.lit(None).cast(types[c])).alias(c) for c in cols],
        F.lit(1).alias("__src"),
        valid_from.cast("date").alias("__at"),
        *[F.col(c) for c in order if c not in cols],
    )
    sequence = ["__src", "__at", *order]
    chain = current.unionByName(incoming).withColumn("__bucket", key_bucket(bk))
    if not null_safe:
        chain = _plainly_different(chain, spec, sequence)
    chain = chain.repartition("__bucket")
    w = Window.partitionBy("__bucket", bk).orderBy(*sequence)
    if null_safe:
        differs = F.lag("__src").over(w).isNull() | (F.col("__src") == 0)
        for c in spec.tracked:
            v = F.nullif(F.col(c), F.lit("")) if c in spec.empty_is_null else F.col(c)
            differs = differs | ~v.eqNullSafe(F.lag(v).over(w))
        chain = chain.withColumn("__keep", differs).where("__keep").drop("__keep")

    is_new = F.col("__src") == 1
    so_far = Window.partitionBy("__bucket").orderBy(bk, *sequence).rowsBetween(Window.unboundedPreceding, 0)
    kept = chain.withColumn("__next", F.lead("__at").over(w)).withColumn("__n", F.count_if(is_new).over(so_far))
    closes = (F.col("__src") == 0) & F.col("__next").isNotNull()
    changed = is_new | closes
    ts = F.lit(run_ts).cast("timestamp_ntz")
    made = {
        **spec.derive(F.col("__at")),
        spec.key: bucket_key(next_key, F.col("__n"), F.col("__bucket")),
        "valid_from": F.col("__at"),
        "batch_id": batch_id(spec.batch_prefix, run_ts),
        "created_at": ts,
    }
    ended = {"valid_to": F.col("__next"), "is_current": F.col("__next").isNull(), "updated_at": ts}
    values = {c: F.when(is_new, v).otherwise(F.col(c)) for c, v in made.items()}
    values |= {c: F.when(changed, v).otherwise(F.col(c)) for c, v in ended.items()}
    return kept.select(*[values.get(c, F.col(c)).cast(types[c]).alias(c) for c in cols])


def _plainly_different(chain: DataFrame, spec: Scd2Spec, order: list[str]) -> DataFrame:
    """Rows of each member that differ, by plain ``!=``, from the last row kept before them.

    A row with a NULL may be passed over, so what a row is compared with depends on all rows before it.
    """

    def add(kept: Column, row: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        differs = last.isNull() | (row["__src"] == 0)
        for c in spec.tracked:
            a, b = row[c], last[c]
            if c in spec.empty_is_null:
                a, b = F.nullif(a, F.lit("")), F.nullif(b, F.lit(""))
            differs = differs | F.coalesce(a != b, F.lit(False))
        return F.when(differs, F.concat(kept, F.array(row))).otherwise(kept)

    row = F.struct(*order, *[c for c in chain.columns if c not in order])
    rows = chain.groupBy(spec.business_key).agg(F.sort_array(F.collect_list(row)).alias("__rows"))
    kept = F.aggregate("__rows", F.slice("__rows", 1, 0), add)
    return rows.select(F.inline(kept)).select(*chain.columns)


def member_exists(source: DataFrame, dim: DataFrame, business_key: str) -> tuple[DataFrame, DataFrame]:
    """Source rows split into members the dimension already holds a current version of, and new
    members (semi and anti joins, so the dimension is never multiplied in)."""
    keys = current_rows(dim).select(business_key)
    return source.join(keys, business_key, "left_semi"), source.join(keys, business_key, "left_anti")


def changed_members(
    source: DataFrame, dim: DataFrame, spec: Scd2Spec, null_safe: bool = True
) -> DataFrame:
    """Source rows of known members whose tracked columns differ from their current version."""
    cur = current_rows(dim).select(
        spec.business_key, *[F.col(c).alias(f"__cur_{c}") for c in spec.tracked]
    )
    differs = F.lit(False)
    for c in spec.tracked:
        a, b = F.col(c), F.col(f"__cur_{c}")
        if c in spec.empty_is_null:
            a, b = F.nullif(a, F.lit("")), F.nullif(b, F.lit(""))
        differs = differs | (~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    joined = source.join(cur, spec.business_key)
    return joined.where(differs).select(*source.columns)


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def version_as_of(dim: DataFrame, on_date: Column) -> DataFrame:
    """The version of each member valid on a date (half-open intervals, so zero-length versions
    never match)."""
    return dim.where(
        (F.col("valid_from") <= on_date)
        & (F.col("valid_to").isNull() | (on_date < F.col("valid_to")))
    )
