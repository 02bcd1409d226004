"""Data-quality checks as aggregations: each returns counts of violations, never the rows.

Parquet enforces no constraints, so NOT NULL, unique, foreign-key and row rules become one
aggregation pass per table; several tables are combined with ``unionByName`` into one job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stack(names: list[str], label: str, value: str) -> Column:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return F.expr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table (empty strings are not NULL)."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.col("__rows").alias("rows"),
                _stack(cols, "column_name", "nulls"),
            )
        )
    return _union(parts).select(
        "table_name", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long")
    )


def compact(df: DataFrame, keep: Iterable[str] = ()) -> list[Column]:
    """Columns that tell rows apart as well as all their columns do, with one digest for all texts.

    Long free text is then compared without being shuffled. ``keep`` names texts to leave as they are.
    """
    keep = set(keep)
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string" and f.name not in keep]
    others = [F.col(c) for c in df.columns if c not in texts]
    if not texts:
        return others
    # With its length before it no text can run into the next one.
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]
    return [*others, F.unhex(F.sha2(F.concat(*parts), 256)).alias("__texts")]


def key_profile(name: str, df: DataFrame, key: str) -> DataFrame:
    """Repeated keys, exact repeated rows and keys carried by differing rows, for one table.

    Rows are first collapsed to distinct rows with their multiplicity (map-side, so a heavily
    repeated row costs little), then to keys. NULL keys and NULL fields compare as equal.
    """
    distinct_rows = df.groupBy(*compact(df, keep=[key])).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__variants")
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.lit(key).alias("key_columns"),
        F.sum("__rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("__rows") > 1).cast("long").alias("repeated_keys"),
        (F.sum("__rows") - F.sum("__variants")).cast("long").alias("exact_repeat_rows"),
        F.count_if(F.col("__variants") >= 2).cast("long").alias("conflicting_keys"),
    )


def unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`key_profile` of every table, keyed on its first column."""
    return _union(key_profile(name, df, df.columns[0]) for name, df in tables.items())


def orphan_profile(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL reference, those without a parent, and their distinct values."""
    values = child.select(F.col(child_col).alias("__v")).where(F.col("__v").isNotNull())
    parents = parent.select(F.col(parent_col).alias("__v")).distinct().withColumn("__hit", F.lit(True))
    joined = values.join(parents, "__v", "left")
    orphan = F.col("__hit").isNull()
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("child_rows"),
        F.count_if(orphan).cast("long").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("__v"))).cast("long").alias("orphan_values"),
    )


def foreign_keys(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]]) -> DataFrame:
    """:func:`orphan_profile` for each ``(child table, column, parent table, column)``."""
    return _union(
        orphan_profile(tables[ct], cc, tables[pt], pc).select(
            F.lit(f"{ct}.{cc}").alias("child"), F.lit(f"{pt}.{pc}").alias("parent"), "*"
        )
        for ct, cc, pt, pc in references
    )


def rule_violations(name: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows of a table (distinct rows once) breaking each rule; a NULL outcome is no violation."""
    broken = df.select(*compact(df), *[cond.alias(r) for r, cond in rules.items()]).dropDuplicates()
    stats = broken.agg(*[F.count_if(r).alias(r) for r in rules])
    return stats.select(F.lit(name).alias("table_name"), _stack(list(rules), "rule", "violations")).select(
        "table_name", "rule", F.col("violations").cast("long")
    )


def scd2_interval_checks(name: str, dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Version-history checks of one dimension; every count should be 0.

    one_current: members without exactly one current version. current_open: current rows with an
    end, or closed rows without one. ordered: rows ending before they start. contiguous: versions
    (after the first, by start) not starting where the previous one ended. no_overlap: pairs of
    non-zero-length versions of a member whose half-open intervals overlap. unique_key: surrogate
    keys on more than one row.
    """
    bk, vf, vt = F.col(business_key), F.col("valid_from"), F.col("valid_to")
    per_member = dim.groupBy(business_key).agg(F.count_if("is_current").alias("__c"))
    one_current = per_member.agg(F.count_if(F.col("__c") != 1).alias("v")).select(
        F.lit("one_current").alias("check"), "v"
    )
    row_checks = dim.agg(
        F.count_if((F.col("is_current") & vt.isNotNull()) | (~F.col("is_current") & vt.isNull())).alias(
            "current_open"
        ),
        F.count_if(vt < vf).alias("ordered"),
    ).select(_stack(["current_open", "ordered"], "check", "v"))
    w = Window.partitionBy(business_key).orderBy(vf, F.asc_nulls_last("valid_to"), key)
    contiguous = (
        dim.select(
            vf,
            F.lag("valid_to").over(w).alias("__prev_to"),
            F.row_number().over(w).alias("__n"),
        )
        .agg(F.count_if((F.col("__n") > 1) & ~vf.eqNullSafe(F.col("__prev_to"))).alias("v"))
        .select(F.lit("contiguous").alias("check"), "v")
    )
    unique_key = (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.count_if(F.col("__n") > 1).alias("v"))
        .select(F.lit("unique_key").alias("check"), "v")
    )
    parts = [one_current, row_checks, contiguous, overlapping_pairs(dim, business_key, key), unique_key]
    return _union(parts).select(
        F.lit(name).alias("dimension"), "check", F.col("v").cast("long").alias("violations")
    )


def overlapping_pairs(dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Number of overlapping pairs of non-zero-length versions, without building the pairs.

    For version i, the versions overlapping it are those starting before i ends, minus those
    ending on or before i starts, minus i itself. Both counts come from running sums over one
    ordered sweep of start and end events per member; each pair is seen from both sides.
    """
    vf, vt = F.col("valid_from"), F.col("valid_to")
    versions = dim.where(vt.isNull() | (vt > vf)).select(business_key, key, vf, vt)
    # Event kinds in tie order: an end at t, the "ends up to t" probe, the "starts before t"
    # probe, a start at t.
    starts = versions.select(business_key, F.lit(None).cast("long").alias("__id"), vf.alias("t"), F.lit(3).alias("k"))
    ends = versions.where(vt.isNotNull()).select(
        business_key, F.lit(None).cast("long").alias("__id"), vt.alias("t"), F.lit(0).alias("k")
    )
    probe_b = versions.select(business_key, F.col(key).cast("long").alias("__id"), vf.alias("t"), F.lit(1).alias("k"))
    probe_a = versions.select(
        business_key,
        F.col(key).cast("long").alias("__id"),
        F.coalesce(vt, F.lit("9999-12-31").cast("date")).alias("t"),
        F.lit(2).alias("k"),
    )
    events = starts.unionByName(ends).unionByName(probe_b).unionByName(probe_a)
    w = Window.partitionBy(business_key).orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.select(
        "__id",
        "k",
        F.sum(F.when(F.col("k") == 3, 1).otherwise(0)).over(w).alias("__starts"),
        F.sum(F.when(F.col("k") == 0, 1).otherwise(0)).over(w).alias("__ends"),
    ).where(F.col("__id").isNotNull())
    per_version = swept.groupBy("__id").agg(
        F.sum(F.when(F.col("k") == 2, F.col("__starts")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("k") == 1, F.col("__ends")).otherwise(0)).alias("b"),
    )
    return per_version.agg(
        (F.coalesce(F.sum(F.col("a") - F.col("b") - 1), F.lit(0)) / 2).cast("long").alias("v")
    ).select(F.lit("no_overlap").alias("check"), "v")
