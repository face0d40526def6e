"""Jobs over a folder of corpus tables; each takes (spark, root) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import (
    curriculum,
    decontamination,
    language,
    line_dedup,
    near_vectors,
    packing,
    quality,
    resampling,
    sharding,
    similarity_join,
    source_divergence,
    token_store,
)
from revlens.llm.storage import scratch, written
from revlens.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file and report each one as read back from it: its
    first position in the file, its number of ids and their CRC-32."""
    docs = read_table(spark, root, "documents")
    path = f"{scratch(docs, 'tokens')}/documents"
    token_store.write_token_store(docs, path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    n_tokens, crc = (F.length("ids") / 4).cast("long"), F.crc32("ids")
    return token_store.read_documents(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc.alias("ids_crc32")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents on 24 shards by id, and say where each would go with 25.

    `size` is the bytes that a document takes in its shard: its text and 8 for its id.
    """
    text = F.col("text").cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"),
    )
    tree = sharding.even_tree(24)
    return sharding.place_on_shards(rows, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree)).alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 ids; one row per piece."""
    docs = read_table(spark, root, "documents")
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link all documents that share nine tenths of their three-word shingles."""
    return similarity_join.similar_documents(read_table(spark, root, "documents"), words=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop every line that ten documents have, and digest what each document keeps."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"), min_documents=10, min_chars=1)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, from centroids learned on two thirds of them.

    `held_out` marks the third that nothing was learned from, for measuring accuracy.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.fit_centroids(docs.where(~held_out))
    found = language.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "within_reach")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that contain a benchmark question, with the question and its place."""
    return decontamination.find_benchmark_questions(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents: good are those of high quality that are not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read_table(spark, root, "labels").select("doc_id", good.cast("int").alias("good"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality; `keep` marks those to train on."""
    docs = read_table(spark, root, "documents")
    scored = quality.fit_quality_model(docs, good_labels(spark, root)).score(docs)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings of the same label with a cosine of 0.93 or more; `kept` marks
    one vector of each class."""
    found = near_vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to one and a half times their words, each source read twice at most.

    Sources weigh 3, 1 and 2 in turn: the first kind fades from 4 to 2 over training, the
    second stays, the third grows from 1 to 3.
    """
    docs = read_table(spark, root, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", words.alias("size")), f"{scratch(docs, 'mix')}/sized")
    kind = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    pick = lambda *weights: F.element_at(F.array(*map(F.lit, weights)), kind + 1)
    schedules = sized.select("source").distinct().select(
        "source", curriculum.steady_or_changing(pick(4, 1, 1), pick(2, 1, 3)).alias("schedule")
    )
    return curriculum.mix_sources(sized, schedules, share=1.5, max_repeats=2)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare the words of all sources of each language, and name what marks each source."""
    return source_divergence.audit_sources(read_table(spark, root, "documents"), min_documents=3, top=200)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, likelier the more their words resemble the benchmark's."""
    return resampling.resample_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
