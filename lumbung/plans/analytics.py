"""Portfolio analytics straight from the operational tables.

Time series are built from per-event deltas and running sums over a generated day or month axis,
so their cost grows with the rows, never with rows times periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.business import flag_count, safe_ratio

DEFAULT_FIRST_MONTH = date(2015, 1, 1)
COMPLAINT = "Keluhan"


def policy_in_force_monthly(
    policies: DataFrame,
    products: DataFrame,
    as_of: date,
    first_month: date = DEFAULT_FIRST_MONTH,
    last_month: date | None = None,
) -> DataFrame:
    """Month-end policies in force and their premium, with new policies, by product type.

    A policy is in force at a month end when it started on or before it and has not ended
    before it. Each policy contributes +1 at its first month end and -1 after its last one; a
    running sum per type over the month axis gives the count (and premium) in force.
    ``last_month`` defaults to the last complete month before ``as_of``.
    """
    last = last_month or date(as_of.year, as_of.month, 1)
    if last_month is None:
        last = date(last.year - 1, 12, 1) if last.month == 1 else date(last.year, last.month - 1, 1)
    typed = policies.dropDuplicates(["policy_id"]).join(
        products.select("product_id", "jenis_product"), "product_id", "left"
    )
    start_m = F.trunc("tanggal_mulai", "month")
    end = F.col("tanggal_berakhir")
    last_in = F.when(end == F.last_day(end), F.trunc(end, "month")).otherwise(
        F.add_months(F.trunc(end, "month"), -1)
    )
    ever = end.isNull() | (last_in >= start_m)
    premium = F.col("premium")
    has_p = premium.isNotNull().cast("long")
    enter = typed.select(
        "jenis_product",
        start_m.alias("month"),
        F.when(ever, 1).otherwise(0).cast("long").alias("d_count"),
        F.when(ever, premium).alias("d_premium"),
        F.when(ever, has_p).otherwise(0).cast("long").alias("d_premium_n"),
        F.lit(1).cast("long").alias("d_new"),
    )
    leave = typed.where(ever & end.isNotNull()).select(
        "jenis_product",
        F.add_months(last_in, 1).alias("month"),
        F.lit(-1).cast("long").alias("d_count"),
        (-premium).alias("d_premium"),
        (-has_p).alias("d_premium_n"),
        F.lit(0).cast("long").alias("d_new"),
    )
    deltas = (
        enter.unionByName(leave)
        .groupBy("jenis_product", "month")
        .agg(
            F.sum("d_count").alias("d_count"),
            F.sum("d_premium").alias("d_premium"),
            F.sum("d_premium_n").alias("d_premium_n"),
            F.sum("d_new").alias("d_new"),
        )
    )
    axis = (
        deltas.groupBy("jenis_product")
        .agg(F.min("month").alias("m0"))
        .where(F.col("m0") <= F.lit(last))
        .select(
            "jenis_product",
            F.explode(F.sequence("m0", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
    )
    joined = axis.join(
        deltas.withColumnRenamed("jenis_product", "__t").withColumnRenamed("month", "__m"),
        axis["jenis_product"].eqNullSafe(F.col("__t")) & (axis["month"] == F.col("__m")),
        "left",
    )
    w = Window.partitionBy("jenis_product").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.select(
        "jenis_product",
        "month",
        F.sum(F.coalesce("d_count", F.lit(0))).over(w).alias("in_force"),
        F.sum(F.coalesce("d_premium", F.lit(0))).over(w).alias("premium"),
        F.sum(F.coalesce("d_premium_n", F.lit(0))).over(w).alias("premium_n"),
        F.coalesce("d_new", F.lit(0)).alias("new_policies"),
    )
    return running.where(
        (F.col("month") >= F.lit(first_month))
        & ((F.col("in_force") > 0) | (F.col("new_policies") > 0))
    ).select(
        F.last_day("month").alias("month_end"),
        "jenis_product",
        F.col("in_force").cast("long"),
        F.when(F.col("premium_n") > 0, F.col("premium")).cast("decimal(22,2)").alias("premium_in_force"),
        F.col("new_policies").cast("long"),
    )


def claim_backlog_daily(claims: DataFrame, as_of: date) -> DataFrame:
    """Claims submitted, decided and open per day from the first claim date to ``as_of``.

    A claim counts once: earliest claim date, latest decision date (NULL, still open, wins).
    """
    per = claims.groupBy("claim_id").agg(
        F.min("claim_date").alias("c"),
        F.when(F.count_if(F.col("decision_date").isNull()) > 0, F.lit(None).cast("date"))
        .otherwise(F.max("decision_date"))
        .alias("d"),
    )
    days = per.agg(F.min("c").alias("first")).select(
        F.explode(F.sequence("first", F.lit(as_of))).alias("day")
    )
    submitted = per.groupBy(F.col("c").alias("day")).agg(F.count(F.lit(1)).alias("submitted"))
    decided = (
        per.where(F.col("d").isNotNull())
        .groupBy(F.col("d").alias("day"))
        .agg(F.count(F.lit(1)).alias("decided"))
    )
    # A claim stops being open on the later of its submission and decision dates.
    closed = (
        per.where(F.col("d").isNotNull())
        .groupBy(F.greatest("c", "d").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    series = days.join(submitted, "day", "left").join(decided, "day", "left").join(closed, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "day",
        F.coalesce("submitted", F.lit(0)).cast("long").alias("submitted"),
        F.coalesce("decided", F.lit(0)).cast("long").alias("decided"),
        (
            F.sum(F.coalesce("submitted", F.lit(0))).over(w)
            - F.sum(F.coalesce("closed", F.lit(0))).over(w)
        )
        .cast("long")
        .alias("open_claims"),
    )


def customer_summary(
    holders: DataFrame, policies: DataFrame, claims: DataFrame, interactions: DataFrame
) -> DataFrame:
    """One row per policyholder: policies and premium, claims and amounts, service contacts.

    Every measure is aggregated to one row per customer before the final join, so a customer
    holding many policies (a group account) never fans out a join.
    """
    pol = policies.dropDuplicates(["policy_id"]).select("policy_id", "customer_id", "premium")
    per_policy = pol.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("premium").alias("total_premium")
    )
    claim_amounts = (
        claims.select("claim_id", "policy_id", "claim_amount")
        .join(pol.select("policy_id", "customer_id"), "policy_id")
        .groupBy("customer_id", "claim_id")
        .agg(F.max("claim_amount").alias("amount"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("total_claim_amount"))
    )
    contacts = (
        interactions.groupBy("customer_id", "service_id")
        .agg(F.max(F.col("interaction_type") == COMPLAINT).alias("complaint"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("interactions"), flag_count("complaint").alias("complaints"))
    )
    members = holders.select("customer_id").distinct()
    rows = (
        members.join(per_policy, "customer_id", "left")
        .join(claim_amounts, "customer_id", "left")
        .join(contacts, "customer_id", "left")
    )
    return rows.select(
        "customer_id",
        F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
        F.col("total_premium").cast("decimal(22,2)"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.col("total_claim_amount").cast("decimal(25,2)"),
        F.coalesce("interactions", F.lit(0)).cast("long").alias("interactions"),
        F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
    )


def approx_claim_amount_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of claim amounts per type (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("claim_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        claims.dropDuplicates()
        .groupBy("claim_type")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("__q"))
        .select(
            "claim_type",
            "claims",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def approx_monthly_distinct_customers(interactions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct service contacts (exact) and approximate distinct customers per month.

    Copies of an interaction collapse first (map-side), then each month merges one HyperLogLog
    sketch per task; with ``lg_config_k`` 16 the relative standard error is about 0.4%.
    """
    month = F.trunc(F.to_date("interaction_date"), "month")
    once = interactions.groupBy(month.alias("month"), "service_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    return once.groupBy("month").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"),
    )


def claim_development_triangle(policies: DataFrame, claims: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Approved claims against premium for each product type and year of policy start, cumulated over
    the years since. Claims from before the start of their policy or after ``as_of`` don't count."""
    cohort = ["jenis_product", "start_year"]
    policy = (
        policies.where(F.col("tanggal_mulai") <= F.lit(as_of))
        .dropDuplicates(["policy_id"])
        .join(products.select("product_id", "jenis_product"), "product_id", "left")
        .select("policy_id", "jenis_product", "premium", "tanggal_mulai", F.year("tanggal_mulai").alias("start_year"))
    )
    sold = (
        policy.groupBy(*cohort)
        .agg(F.count("*").alias("policies"), F.sum("premium").alias("total_premium"))
        .withColumn("development_year", F.explode(F.sequence(F.lit(0), F.lit(as_of.year) - F.col("start_year"))))
    )
    approved = (
        claims.where(F.col("claim_date") <= F.lit(as_of))
        .groupBy("claim_id", "policy_id", "claim_date")
        .agg(F.max("approved_amount").alias("approved"))
        .join(policy, "policy_id")
        .where(F.col("claim_date") >= F.col("tanggal_mulai"))
        .groupBy(*cohort, (F.year("claim_date") - F.col("start_year")).alias("development_year"))
        .agg(F.count("*").alias("claims"), F.sum("approved").alias("approved"))
    )
    years = (
        sold.unionByName(approved, allowMissingColumns=True)
        .groupBy(*cohort, "development_year")
        .agg(*[F.max(c).alias(c) for c in ("policies", "total_premium", "claims", "approved")])
    )
    so_far = Window.partitionBy(*cohort).orderBy("development_year")
    total = F.coalesce(F.sum("approved").over(so_far), F.lit(0)).cast("decimal(25,2)")
    return years.select(
        *cohort,
        "development_year",
        "policies",
        F.col("total_premium").cast("decimal(22,2)").alias("total_premium"),
        F.coalesce(F.sum("claims").over(so_far), F.lit(0)).alias("cumulative_claims"),
        total.alias("cumulative_approved"),
        safe_ratio(total, "total_premium").alias("loss_ratio"),
    )
