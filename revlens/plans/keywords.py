"""Keyword jobs over the enriched stage and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import config
from revlens.operators import keywords
from revlens.plans._common import run_dir, table


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "themed_reviews")


def unread_keywords(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Each bank's most frequent words in reviews that the English-only analysis cannot read."""
    return keywords.unread_keywords(_stage(spark, root), k)


def tfidf_matrix(
    spark: SparkSession, root: str, max_features: int = 50, min_df: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Corpus-wide TF-IDF weights of unigrams and bigrams per review (term frequencies
    written once, as in tfidf_keywords)."""
    out = run_dir(spark, "tfidf_matrix", out_dir)
    stage = _stage(spark, root)
    tf = keywords.term_frequencies(stage)
    tf.write.parquet(f"{out}/term_frequencies")
    tf = spark.read.parquet(f"{out}/term_frequencies")
    weights, _ = keywords.fit_tfidf(tf, keywords.document_counts(stage), max_features=max_features, min_df=min_df)
    return weights


def tfidf_keywords(
    spark: SparkSession, root: str, max_features: int = 30, min_df: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Keywords per bank by mean TF-IDF, fitted per bank.

    The term-frequency table feeds three branches (document frequencies, weights, norms);
    it is written once and read back instead of tokenising the reviews three times.
    """
    out = run_dir(spark, "tfidf_keywords", out_dir)
    stage = _stage(spark, root)
    tf = keywords.term_frequencies(stage, ["bank"])
    tf.write.parquet(f"{out}/term_frequencies")
    tf = spark.read.parquet(f"{out}/term_frequencies")
    weights, vocab = keywords.fit_tfidf(tf, keywords.document_counts(stage, ["bank"]), ["bank"], max_features=max_features, min_df=min_df)
    return keywords.keyword_scores(weights, vocab, "bank")


def lemma_keywords(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Most frequent noun, adjective and verb lemmas per bank."""
    return keywords.lemma_keywords(_stage(spark, root), table(spark, root, "lemmas"), k=k)


def word_frequencies(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The word-cloud table of all stage reviews."""
    return keywords.word_frequencies(_stage(spark, root), k=k)


def approx_term_frequencies(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most frequent words of all stage reviews, with relative weights."""
    return keywords.approx_term_frequencies(_stage(spark, root), k=k)


def approx_duplicate_share(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct review texts per bank of the raw feed and the implied repeat share.

    HyperLogLog++ sketches are merged map-side, so each bank costs a few kilobytes of
    shuffle whatever its size; rsd=0.01 keeps the estimate well inside 5%.
    """
    raw = table(spark, root, "raw_reviews")
    agg = raw.groupBy("bank").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("review", rsd).alias("approx_distinct"),
    )
    return agg.select(
        "bank",
        F.col("n_rows").cast("long"),
        F.col("approx_distinct").cast("long"),
        (F.lit(100.0) * (F.lit(1.0) - F.col("approx_distinct") / F.col("n_rows"))).alias("approx_dup_pct"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the same results.


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_STOP_SQL = "[" + ", ".join(_q(w) for w in config.ENGLISH_STOP_WORDS) + "]"
_NORM_SQL = "trim(regexp_replace(lower(coalesce(review, '')), '[^a-z0-9]+', ' ', 'g'))"


def _tfidf_sql(group: str | None, max_features: int, min_df: int) -> str:
    g = f"{group}, " if group else ""
    gj = f"USING ({group}, term)" if group else "USING (term)"
    part = f"PARTITION BY {group} " if group else ""
    vocab = (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY total DESC, term) AS r "
        f"FROM st WHERE df >= {min_df}) WHERE r <= {max_features}"
        if group
        else f"SELECT * FROM st WHERE df >= {min_df} ORDER BY total DESC, term LIMIT {max_features}"
    )
    n = f"SELECT {group}, count(*) AS n FROM themed_reviews GROUP BY {group}" if group else "SELECT count(*) AS n FROM themed_reviews"
    nj = f"JOIN n USING ({group})" if group else ", n"
    return f"""
WITH d AS (
  SELECT {g}review_id,
         list_filter(string_split({_NORM_SQL}, ' '), lambda t: length(t) >= 2 AND NOT list_contains({_STOP_SQL}, t)) AS toks
  FROM themed_reviews
), terms AS (
  SELECT {g}review_id, unnest(toks) AS term FROM d
  UNION ALL
  SELECT {g}review_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM d
), tf AS (SELECT {g}review_id, term, count(*) AS tf FROM terms GROUP BY ALL),
st AS (SELECT {g}term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY ALL),
vocab AS ({vocab}),
n AS ({n}),
w AS (
  SELECT tf.*, vocab.df, n.n, tf.tf * (ln((1 + n.n) / (1 + vocab.df)) + 1) AS w
  FROM tf JOIN vocab {gj} {nj}
), weights AS (
  SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY {g}review_id)) AS weight FROM w
)"""


TFIDF_MATRIX_SQL = _tfidf_sql(None, 50, 1) + "\nSELECT review_id, term, weight FROM weights"

TFIDF_KEYWORDS_SQL = (
    _tfidf_sql("bank", 30, 2)
    + """, sums AS (SELECT bank, term, sum(weight) AS s FROM weights GROUP BY bank, term),
scored AS (
  SELECT v.bank, v.term, v.df, coalesce(s.s, 0) / n.n AS score
  FROM vocab v JOIN n USING (bank) LEFT JOIN sums s USING (bank, term)
)
SELECT bank, CAST(row_number() OVER (PARTITION BY bank ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, df, score
FROM scored
"""
)

LEMMA_KEYWORDS_SQL = """
WITH t AS (SELECT bank, unnest(regexp_extract_all(lower(review), '[a-z]+')) AS token FROM themed_reviews),
c AS (
  SELECT t.bank, l.lemma, count(*) AS count
  FROM t JOIN lemmas l ON t.token = l.token
  WHERE l.pos IN ('NOUN', 'ADJ', 'VERB') AND NOT l.is_stop AND length(l.lemma) > 2
  GROUP BY t.bank, l.lemma
), r AS (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY count DESC, lemma) AS rank FROM c)
SELECT bank, CAST(rank AS INTEGER) AS rank, lemma, count FROM r WHERE rank <= 30
"""

_WC_STOP_SQL = "[" + ", ".join(_q(w) for w in config.WORDCLOUD_STOP_WORDS) + "]"

APPROX_TERM_FREQUENCIES_SQL = f"""
WITH t AS (
  SELECT unnest(list_filter(string_split({_NORM_SQL}, ' '),
                lambda x: length(x) >= 2 AND NOT list_contains({_WC_STOP_SQL}, x))) AS term
  FROM themed_reviews
), c AS (SELECT term, count(*) AS approx_count FROM t GROUP BY term ORDER BY approx_count DESC, term LIMIT 100)
SELECT term, approx_count, approx_count / max(approx_count) OVER () AS weight FROM c
"""

UNREAD_KEYWORDS_SQL = """
WITH w AS (
  SELECT bank, review_id, rating, unnest(list_distinct(regexp_extract_all(lower(review), '[\\p{L}\\p{M}]+'))) AS word
  FROM themed_reviews WHERE NOT regexp_matches(review, '[A-Za-z]')
), g AS (
  SELECT bank, word, count(*) AS n_reviews, avg(rating) AS avg_rating, min(review_id) AS example_id FROM w GROUP BY bank, word
)
SELECT bank, CAST(row_number() OVER (PARTITION BY bank ORDER BY n_reviews DESC, word) AS INTEGER) AS rank, word, n_reviews, avg_rating, example_id
FROM g QUALIFY rank <= 30
"""
