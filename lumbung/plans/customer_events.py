"""What happened to each customer, in order, and which sales contact led to each policy.

A group account can hold a large share of all events. Its events are therefore numbered day by day, and
its contacts are searched period by period, so that no task gets a customer whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_timeline(
    policies: DataFrame, claims: DataFrame, activities: DataFrame, investments: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Every customer's policies, claims, sales contacts, investments and service contacts as one
    numbered history. Claims and investments belong to the customer of their policy; those without a
    known policy are left out, and repeated rows are one event."""
    owner = policies.select("policy_id", "customer_id").distinct()
    kinds = [
        ("policy", policies, "policy_id", "tanggal_mulai"),
        ("claim", claims.join(owner, "policy_id"), "claim_id", "claim_date"),
        ("sales", activities, "activity_id", "activity_date"),
        ("investment", investments.join(owner, "policy_id"), "investment_id", "investment_date"),
        ("service", interactions, "service_id", "interaction_date"),
    ]
    parts = [
        rows.select(
            F.col("customer_id").cast("long").alias("customer_id"),
            F.to_date(day).alias("event_date"),
            F.lit(kind).alias("event_type"),
            F.col(key).alias("event_id"),
        )
        for kind, rows, key, day in kinds
    ]
    events = reduce(DataFrame.unionByName, parts).distinct()

    # A customer's days are few, however many events they hold.
    by_day = Window.partitionBy("customer_id").orderBy("event_date")
    earlier = F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = (
        events.groupBy("customer_id", "event_date")
        .agg(F.count("*").alias("n"))
        .select("customer_id", "event_date", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.lag("event_date").over(by_day).alias("previous"))
    )
    place = F.row_number().over(Window.partitionBy("customer_id", "event_date").orderBy("event_type", "event_id"))
    since = F.when(F.col("place") > 1, F.lit(0)).otherwise(F.datediff("event_date", "previous"))
    return (
        events.withColumn("place", place)
        .join(days, ["customer_id", "event_date"])
        .select(
            "customer_id",
            (F.col("earlier") + F.col("place")).alias("event_number"),
            "event_date",
            "event_type",
            "event_id",
            since.alias("days_since_previous"),
        )
    )


def policy_sales_attribution(policies: DataFrame, activities: DataFrame, window_days: int = 90) -> DataFrame:
    """Each policy with the last completed sales contact with its customer in the ``window_days`` days
    before it started; policies without one have NULLs instead."""
    contacts = (
        activities.where(F.col("status") == "Completed")
        .groupBy("customer_id", F.col("activity_date").alias("day"))
        .agg(F.max(F.struct("activity_id", "employee_id", "program_id")).alias("contact"))
    )
    policy = policies.dropDuplicates(["policy_id"]).select("policy_id", "customer_id", "premium", "tanggal_mulai")
    starts = policy.select("customer_id", F.col("tanggal_mulai").alias("day")).distinct()
    # A contact in one period can only lead to policies that start in it or in the next.
    period = F.floor(F.unix_date("day") / F.lit(max(window_days, 1)))
    offered = contacts.select(
        "customer_id",
        "day",
        F.struct("day", "contact").alias("offer"),
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    moments = offered.unionByName(starts.withColumn("period", period), allowMissingColumns=True)
    latest = F.max("offer").over(Window.partitionBy("customer_id", "period").orderBy("day"))
    credited = (
        moments.withColumn("latest", latest)
        .where(F.col("offer").isNull() & (F.datediff("day", "latest.day") <= window_days))
        .select("customer_id", F.col("day").alias("tanggal_mulai"), "latest")
    )
    return policy.join(credited, ["customer_id", "tanggal_mulai"], "left").select(
        "policy_id",
        "customer_id",
        "premium",
        "latest.contact.*",
        F.datediff("tanggal_mulai", "latest.day").alias("days_before"),
    )
