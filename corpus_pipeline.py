"""Preparation of a training corpus: filter by quality, drop repeats, pack into sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels that the quality models learn
from, and returns what it keeps of ``docs``. Stages are written as Parquet and read again, so a later one
never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.additive_model import fit_quality, quality_score
from lumbung.llm.jaccard_join import first_of_similar
from lumbung.llm.jobs import GOOD_FROM, tokenizer_file
from lumbung.llm.packing import pack_documents
from lumbung.llm.quality_trees import fit_rules, judge
from lumbung.llm.recompression import remove_repeats
from lumbung.llm.shared_tables import new_folder
from lumbung.sources.files import delete_own


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the additive model scores as bad."""
    model = fit_quality(docs, _labels(spark, folder))
    return docs.where(quality_score(model, "text") >= GOOD_FROM)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return docs.where(judge(fit_rules(docs, _labels(spark, folder)), "text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word sequences.

    Different texts that share an id all stay, as do documents without an id.
    """
    return first_of_similar(docs, gram=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one copy of every passage of 35 words or more, and drop documents of which no word is left.

    Nothing else of a text changes, so lines and program code keep their form.
    """
    cleaned = remove_repeats(docs, first_stays=True).where("n_removed < n_words")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of training sequences, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        written = new_folder(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        if before:
            delete_own(spark, before)
        docs, before = spark.read.parquet(written), written
    return docs
