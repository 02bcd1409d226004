"""Claims ranked by how strongly they suggest fraud, without claims known to be fraudulent.

Every claim gets a level for each sign, the higher the more suspicious. A level counts for as much as it is
rare: the score adds, over the signs, the negative log2 of the share of claims that reach that level. So signs
that many claims show say little, and no weights need to be set.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.config import checkpoint_root

#: Levels above this one count as this one.
TOP = 40
#: A sign is named as a reason when at most one claim in eight reaches its level.
REASON_BITS = 3.0
SIGNS = {
    "soon_after_start": "the claim came in the first year of the policy, or before it began",
    "near_sum_assured": "the amount is a large share of the sum assured, or above it",
    "unusual_amount": "the amount is far above the median of its claim and product type",
    "frequent_claims": "the customer made many claims within three months for the policies that they hold",
    "repeated_claim": "other claims ask the same amount for the same cause from the same policy",
    "shared_address": "several policyholders live at the customer's address",
    "outside_cover": "the policy had ended, or is unknown",
}


def _level(value: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(TOP), F.coalesce(F.floor(value), F.lit(0)))).cast("int")


def _recent_claims(claims: DataFrame) -> DataFrame:
    """For each customer and month: their claims in it and the two months before."""
    monthly = claims.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.array(*[F.col("month") + i for i in range(3)])).alias("month")
    return monthly.select("customer_id", "n", later).groupBy("customer_id", "month").agg(F.sum("n").alias("recent"))


def _neighbours(holders: DataFrame) -> DataFrame:
    """For each customer: how many policyholders share the address that most do."""
    text = F.lower(F.trim(F.regexp_replace("alamat", r"\s+", " ")))
    homes = holders.where("trim(alamat) <> ''").select("customer_id", F.sha2(text, 256).alias("home")).distinct()
    shared = homes.groupBy("home").agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
    return homes.join(shared, "home").groupBy("customer_id").agg(F.max("sharing").alias("sharing"))


def sign_levels(
    claims: DataFrame, archive: DataFrame, policies: DataFrame, holders: DataFrame, products: DataFrame
) -> DataFrame:
    """One row for each claim, archived ones too: claim_id, whether it is ``current``, and a level for each sign."""
    held = ["policy_id", "claim_type", "claim_amount", "claim_date"]
    both = claims.select("claim_id", *held, F.lit(True).alias("current"))
    both = both.unionByName(archive.select("claim_id", *held, F.lit(False).alias("current")))
    # A claim that was sent again with another status is one claim.
    once = both.groupBy("claim_id").agg(F.max(F.struct("current", *held)).alias("c")).select("claim_id", "c.*")
    policy = policies.dropDuplicates(["policy_id"]).join(products.select("product_id", "jenis_product"), "product_id", "left")
    policy = policy.select("policy_id", "customer_id", "jenis_product", "tanggal_mulai", "tanggal_berakhir", "sum_assured")
    months = F.year("claim_date") * 12 + F.month("claim_date")
    rows = once.join(policy, "policy_id", "left").withColumn("month", months)
    kind = ["claim_type", F.coalesce("jenis_product", F.lit("")).alias("product_type")]
    usual = rows.groupBy(*kind).agg(F.percentile_approx("claim_amount", 0.5).alias("median"))
    same = rows.groupBy("policy_id", "claim_type", "claim_amount").agg(F.count(F.lit(1)).alias("same"))
    portfolio = policy.groupBy("customer_id").agg(F.count(F.lit(1)).alias("policies"))
    customers = portfolio.join(_neighbours(holders), "customer_id", "left")
    recent = _recent_claims(rows.where("customer_id is not null")).join(customers, "customer_id", "left")
    rows = (
        rows.withColumn("product_type", F.coalesce("jenis_product", F.lit("")))
        .join(usual, ["claim_type", "product_type"], "left")
        .join(same, ["policy_id", "claim_type", "claim_amount"], "left")
        .join(recent, ["customer_id", "month"], "left")
    )
    amount, days = F.col("claim_amount").cast("double"), F.datediff("claim_date", "tanggal_mulai")
    ended = F.coalesce(F.col("claim_date") > F.col("tanggal_berakhir"), F.lit(False))
    levels = {
        "soon_after_start": F.when(days < 0, 13).otherwise(12 - days / 30),
        "near_sum_assured": 20 * F.try_divide(amount, F.col("sum_assured").cast("double")),
        "unusual_amount": 4 * F.log2(F.try_divide(amount, F.col("median").cast("double"))),
        "frequent_claims": 4 * F.col("recent") / F.col("policies"),
        "repeated_claim": F.col("same") - 1,
        "shared_address": F.col("sharing") - 1,
        "outside_cover": (ended | F.col("customer_id").isNull()).cast("int"),
    }
    return rows.select("claim_id", "policy_id", "customer_id", "claim_amount", "current", *[_level(v).alias(s) for s, v in levels.items()])


def level_bits(levels: DataFrame) -> dict[str, float]:
    """For each sign and level, as ``sign:level``: the negative log2 of the share of claims that reach it.

    There are at most ``TOP`` + 1 levels for each sign, whatever the number of claims.
    """
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("sign"), F.col(s).alias("level")) for s in SIGNS])).alias("s")
    counts = levels.select(each).groupBy("s.sign", "s.level").agg(F.count(F.lit(1)).alias("n"))
    reach = Window.partitionBy("sign").orderBy(F.desc("level"))
    share = F.sum("n").over(reach) / F.sum("n").over(Window.partitionBy("sign"))
    return {f"{r.sign}:{r.level}": r.bits for r in counts.select("sign", "level", (-F.log2(share)).alias("bits")).collect()}


def screen_claims(
    claims: DataFrame, archive: DataFrame, policies: DataFrame, holders: DataFrame, products: DataFrame
) -> DataFrame:
    """Every current claim with its score, the most suspicious first, and the signs that speak most for it."""
    checkpoint_root(claims.sparkSession)
    levels = sign_levels(claims, archive, policies, holders, products).checkpoint()
    table = F.from_json(F.lit(json.dumps(level_bits(levels))), "map<string,double>")
    bits = {s: F.element_at(table, F.concat(F.lit(f"{s}:"), F.col(s).cast("string"))) for s in SIGNS}
    named = F.array(*[F.struct(b.alias("bits"), F.lit(s).alias("sign")) for s, b in bits.items()])
    strong = F.filter(F.sort_array(named, asc=False), lambda x: x["bits"] >= REASON_BITS)
    score = sum(bits.values(), F.lit(0.0))
    out = levels.where("current").select(
        "claim_id", "policy_id", "customer_id", "claim_amount", score.alias("fraud_score"), strong["sign"].alias("reasons")
    )
    return out.orderBy(F.desc("fraud_score"), "claim_id")
