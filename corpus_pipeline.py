"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where root is the folder of corpus tables, and
returns what it keeps; `run` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, line_dedup, packing, quality, queries, similarity_join
from revlens.llm.storage import scratch, written
from revlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier holds for poor or toxic."""
    model = quality.fit_quality_model(docs, queries.good_labels(spark, root))
    return model.score(docs).where("quality_score >= 0.5").drop("quality_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that ten documents have from all but the first of them, and documents
    that have no text left by it."""
    kept = line_dedup.drop_repeated_lines(docs, min_documents=10, keep_first=True)
    kept = kept.where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return _measured(kept.drop("n_lines", "n_dropped"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    classes = similarity_join.similar_documents(docs, words=5, percent=80)
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    found = decontamination.find_benchmark_questions(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all remaining documents into sequences of 2,048 ids; one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


def _measured(docs: DataFrame) -> DataFrame:
    """`n_chars` of the texts as they are now, where the table has that column."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark questions", drop_benchmark_questions),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`."""
    docs = read_table(spark, root, "documents")
    folder = scratch(docs, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, root), f"{folder}/{i}")
    return docs
