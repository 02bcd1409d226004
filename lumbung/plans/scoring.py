"""Rejection-risk scoring of open claims, learned from decided claims with Spark ML.

Features come from the claim and its policy and product: the claim type and product type, the
claim amount (log) and its share of the sum assured, how long after the policy start the claim
came, and the eligibility flags of the product rules. A logistic regression is trained on claims
Approved, Paid or Rejected in the archive and scores claims that are still Submitted or Under Review.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.config import checkpoint_root
from lumbung.plans.rules import claim_eligibility

DECIDED = ("Approved", "Paid", "Rejected")
OPEN = ("Submitted", "Under Review")
NUMERIC = ("log_amount", "amount_share", "days_after_start", "status_ok", "date_ok", "type_ok", "amount_ok", "policy_found")
CATEGORIES = ("claim_type", "jenis_product")


def claim_features(claims: DataFrame, policies: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """One row per distinct claim row with model features and, for decided claims, the label."""
    distinct = claims.dropDuplicates()
    flags = claim_eligibility(distinct, policies, products, as_of).drop("status")
    policy = policies.dropDuplicates(["policy_id"]).select("policy_id", "product_id", "tanggal_mulai", "sum_assured")
    base = (
        distinct.select("claim_id", "policy_id", "claim_type", "claim_amount", "claim_date", "status")
        .join(policy, "policy_id", "left")
        .join(products.select("product_id", "jenis_product"), "product_id", "left")
    )
    # Eligibility flags are per distinct claim row; the claim id and its policy identify it here.
    rows = base.join(flags.dropDuplicates(["claim_id"]), "claim_id", "left")

    def num(c):
        return F.coalesce(c.cast("double"), F.lit(0.0))

    return rows.select(
        "claim_id",
        "status",
        F.coalesce(F.col("claim_type"), F.lit("unknown")).alias("claim_type"),
        F.coalesce(F.col("jenis_product"), F.lit("unknown")).alias("jenis_product"),
        num(F.log1p(F.col("claim_amount").cast("double"))).alias("log_amount"),
        num(F.try_divide(F.col("claim_amount").cast("double"), F.col("sum_assured").cast("double"))).alias("amount_share"),
        num(F.datediff("claim_date", "tanggal_mulai")).alias("days_after_start"),
        *[num(F.col(c)).alias(c) for c in ("status_ok", "date_ok", "type_ok", "amount_ok", "policy_found")],
        F.when(F.col("status").isin(*DECIDED), (F.col("status") == "Rejected").cast("double")).alias("label"),
    )


def rejection_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORIES]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_rejection_model(features: DataFrame) -> PipelineModel:
    return rejection_pipeline().fit(features.where(F.col("label").isNotNull()))


def open_claims(claims: DataFrame) -> DataFrame:
    """One row per claim that has no decided or unknown state in any of its rows."""
    state = claims.groupBy("claim_id").agg(
        F.every(F.coalesce(F.col("status").isin(*OPEN), F.lit(False))).alias("open"),
        F.min(F.struct(*[c for c in claims.columns if c != "claim_id"])).alias("row"),
    )
    return state.where("open").select("claim_id", "row.*").select(*claims.columns)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("claim_id", vector_to_array("probability")[1].alias("rejection_probability"))


def score_open_claims(
    claims: DataFrame, decided: DataFrame, policies: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Rejection probability of every open claim, from a model fitted on ``decided`` claims."""
    checkpoint_root(claims.sparkSession)
    # Fitting passes over the features several times; a checkpoint computes the joins once.
    learned = claim_features(decided.where(F.col("status").isin(*DECIDED)), policies, products, as_of)
    model = train_rejection_model(learned.checkpoint(eager=True))
    return score(model, claim_features(open_claims(claims), policies, products, as_of))


def evaluate_rejection_model(
    decided: DataFrame, policies: DataFrame, products: DataFrame, as_of: date, split_date: date
) -> DataFrame:
    """Score claims made from ``split_date`` on with a model that learned only from earlier ones.

    ``auc`` is the share of pairs of a rejected and an accepted claim that the scores put in the right
    order, ties counting half; NULL when the held-out claims are all rejected or all accepted.
    """
    checkpoint_root(decided.sparkSession)
    claims = decided.where(F.col("status").isin(*DECIDED)).dropDuplicates(["claim_id"])
    later = F.col("claim_date") >= F.lit(split_date)
    model = train_rejection_model(claim_features(claims.where(~later), policies, products, as_of).checkpoint())
    held_out = claim_features(claims.where(later), policies, products, as_of)
    scores = score(model, held_out).join(held_out.select("claim_id", "label"), "claim_id").checkpoint()
    auc = None
    if scores.select("label").distinct().count() == 2:
        # Without bins every distinct score is a point of the curve.
        auc = BinaryClassificationEvaluator(rawPredictionCol="rejection_probability", numBins=0).evaluate(scores)
    return scores.select(
        "claim_id",
        (F.col("label") == 1).alias("rejected"),
        "rejection_probability",
        F.lit(auc).cast("double").alias("auc"),
    )
