"""Set-based building blocks: repeat handling and key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a row's values. The hash passes over NULLs, so it is also told where they are."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys whose rows disagree, with their number of rows; only fingerprints of the rows are shuffled."""
    marked = df.select(key, fingerprint([c for c in df.columns if c != key]).alias("__mark")).groupBy(key)
    marks = marked.agg(F.min("__mark").alias("__lo"), F.max("__mark").alias("__hi"), F.count(F.lit(1)).alias("rows"))
    return marks.where("__lo != __hi").select(key, "rows")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys``; NULL is a key like any other."""
    listed = keys.select(F.col(key).alias("__listed"))
    return df.join(listed, F.col(key).eqNullSafe(F.col("__listed")), "left_anti")


def split_conflicts(df: DataFrame, key: str, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats and separate keys whose rows disagree.

    One aggregation: per key, the smallest and largest row (as structs). They are equal exactly
    when every row of the key is the same, so the clean side keeps that row and the conflict side
    lists the key with its number of rows. Copies collapse map-side before the shuffle, so a key
    that holds a large share of the rows does not overload one task. The list of conflicts, which needs
    no row itself, compares fingerprints, so that only those are shuffled for it. ``keep`` names the columns
    that the clean side needs; the others are compared by a fingerprint too.
    Returns ``(clean, conflicts)``; ``conflicts`` has columns ``key, rows``.
    """
    others = [c for c in df.columns if c != key]
    kept = [c for c in others if keep is None or c in keep]
    rest = [c for c in others if c not in kept]
    row = F.struct(*kept, *[fingerprint(rest).alias("__rest")] * bool(rest))
    grouped = df.groupBy(key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    same = F.col("__lo").eqNullSafe(F.col("__hi"))
    clean = grouped.where(same).select(key, *[F.col(f"__lo.{c}").alias(c) for c in kept])
    return clean, conflicting_keys(df, key)


def key_lookup(
    df: DataFrame,
    dim_current: DataFrame,
    business_key: str | tuple[str, str],
    key: str,
    *,
    alias: str | None = None,
    extra: dict[str, str] | None = None,
    spread_nulls: str | None = None,
) -> DataFrame:
    """Left join to the current dimension version of each business key.

    ``business_key`` is the shared column name, or ``(fact column, dimension column)``.
    ``extra`` maps further dimension columns to output names (taken together with the key).
    A NULL or unknown business key gives NULL outputs. Where many business keys are NULL, name a
    column with varied values in ``spread_nulls``: those rows then spread over all tasks by it.
    """
    fact_col, dim_col = (business_key, business_key) if isinstance(business_key, str) else business_key
    out_key = alias or key
    extra = extra or {}
    lookup = dim_current.select(
        F.col(dim_col).alias("__bk"),
        F.col(key).alias(out_key),
        *[F.col(src).alias(dst) for src, dst in extra.items()],
    )
    match = F.col(fact_col) == F.col("__bk")
    if spread_nulls:
        stand_in = F.xxhash64(spread_nulls).cast(df.schema[fact_col].dataType)
        match = F.col(fact_col).isNotNull() & (F.coalesce(fact_col, stand_in) == F.col("__bk"))
    return df.join(lookup, match, "left").drop("__bk")


def key_lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    business_key: str,
    on_date: str,
    key: str,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Left join to the dimension version that was in force at the end of each row's date.

    ``versions`` is a whole type 2 dimension. The version of a member is looked up once for each date that
    its rows name, in one ordered pass that carries the last version forward. Rows then meet the result by
    plain equality, so those of a member with very many rows can be split over tasks. Rows with a NULL
    or unknown member, or a date before its first version, get a NULL key. ``extra`` maps further
    dimension columns to output names.
    """
    taken = {key: key, **(extra or {})}
    # Versions that end on the day they begin are never in force at its end.
    held = versions.where("valid_to is null or valid_to > valid_from").select(
        F.col(business_key).alias("__bk"), F.col("valid_from").alias("__on"), F.struct("valid_to", *taken).alias("__held")
    )
    asked = df.where(F.col(business_key).isNotNull()).select(F.col(business_key).alias("__bk"), F.col(on_date).alias("__on"))
    steps = held.unionByName(asked.distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("__bk").orderBy("__on", F.col("__held").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = steps.withColumn("__last", F.last("__held", ignorenulls=True).over(so_far)).where("__held is null")
    in_force = F.col("__last.valid_to").isNull() | (F.col("__on") < F.col("__last.valid_to"))
    found = found.select("__bk", "__on", *[F.when(in_force, F.col(f"__last.{c}")).alias(n) for c, n in taken.items()])
    return df.join(found, (F.col(business_key) == F.col("__bk")) & (F.col(on_date) == F.col("__on")), "left").drop("__bk", "__on")


def date_key_lookup(df: DataFrame, calendar: DataFrame, date_col: str | Column, out: str) -> DataFrame:
    """Calendar key of a date or timestamp column; NULL for NULL or uncovered dates."""
    d = F.to_date(F.col(date_col) if isinstance(date_col, str) else date_col)
    cal = calendar.select(F.col("date_actual").alias(f"__d_{out}"), F.col("time_key").alias(out))
    return df.join(cal, d == F.col(f"__d_{out}"), "left").drop(f"__d_{out}")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the rows whose keys it does not hold yet (each new key once).

    Existing rows are never changed, so rerunning with the same rows adds nothing.
    """
    new = rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
