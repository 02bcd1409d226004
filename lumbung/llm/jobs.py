"""Jobs over a folder of corpus tables: each takes (spark, folder) and covers every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.additive_model import fit_quality, quality_score
from lumbung.llm.binary_packing import decompose_documents
from lumbung.llm.bpe import encode_documents
from lumbung.llm.centroid_clusters import cluster_vectors
from lumbung.llm.jaccard_join import similar_documents
from lumbung.llm.kneser_ney import score_documents, train
from lumbung.llm.packing import pack_documents
from lumbung.llm.quality_trees import fit_rules, judge
from lumbung.llm.ranked_search import rank_documents
from lumbung.llm.recompression import remove_repeats
from lumbung.llm.statistics import COUNTS
from lumbung.llm.suffix_dedup import remove_earlier_strings
from lumbung.llm.vector_search import nearest_vectors

#: Texts are classified as good from this score on.
GOOD_FROM = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: its id's checksum as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as checksums for comparing runs."""
    decoded = encode_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), decoded=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for measuring accuracy."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = _fold(4) == 2
    model = fit_quality(docs, labels, held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    judged = docs.select("doc_id", judge(fit_rules(docs, labels), "text").alias("v"))
    return judged.select("doc_id", *(f"v.{c}" for c in COUNTS), "v.base_failed", "v.kept", "v.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens packed from all documents, one row per piece."""
    return pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def sequences_of_binary_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of up to 2,048 tokens whose lengths are powers of two."""
    return decompose_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 35 words found twice or more leaves of every document."""
    cleaned = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing byte strings that documents with smaller ids have leaves of every document."""
    cleaned = remove_earlier_strings(documents(spark, folder))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their 4-word sequences."""
    return similar_documents(documents(spark, folder), gram=4, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    docs = documents(spark, folder)
    held_out = _fold(7) == 2
    model = train(docs.where(~held_out))
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.stats["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, out of eight found in ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
