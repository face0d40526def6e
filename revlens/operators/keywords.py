"""Keyword extraction: grouped TF-IDF, lemma counts, word-cloud frequencies and term counts.

All of them explode token arrays into long (group, review, term) tables and aggregate
with map-side combining; vocabularies are cut to small tables before they are joined
back, so no step collects text on the driver or in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.text import adjacent_bigrams, explode_values, without_stop_words, word_tokens
from revlens.sources.workspace import new_run_dir


def default_stop_words(spark: SparkSession | None = None) -> list[str]:
    """Spark's built-in English stop-word list (181 words), as stated in config."""
    return list(config.ENGLISH_STOP_WORDS)


def _terms(df: DataFrame, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    tokens = without_stop_words(word_tokens(F.col(text_col), 2), stop_words)
    return df.withColumn("_tokens", tokens).withColumn(
        "_terms", F.concat(F.col("_tokens"), adjacent_bigrams(F.col("_tokens")))
    )


def term_frequencies(
    df: DataFrame,
    group: Sequence[str] = (),
    doc: str = "review_id",
    text_col: str = "review",
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Long table (group..., doc, term, tf) of unigram and bigram counts per review.

    Each review's terms are exploded in its own task and counted with a map-side
    combine, so the shuffle carries one row per distinct (review, term).
    """
    stop = list(stop_words) if stop_words is not None else default_stop_words()
    group = list(group)
    docs = df.select(*group, doc, text_col)
    terms = (
        _terms(docs, text_col, stop)
        .select(*group, doc, explode_values(F.col("_terms")).alias("term"))
        .where(F.col("term").isNotNull())
    )
    return terms.groupBy(*group, doc, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_counts(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Reviews per group (N of the idf), reviews without any term included."""
    group = list(group)
    counted = df.groupBy(*group) if group else df.groupBy()
    return counted.agg(F.count(F.lit(1)).alias("n_docs"))


def fit_tfidf(
    tf: DataFrame,
    n_docs: DataFrame,
    group: Sequence[str] = (),
    doc: str = "review_id",
    max_features: int = 50,
    min_df: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Vocabulary and normalised weights from a term-frequency table.

    Returns (weights: group + doc + term + weight, vocabulary: group + term + df + idf + n_docs).
    """
    group = list(group)
    stats = tf.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    frequent = stats.where(F.col("df") >= F.lit(min_df))
    by_count = (F.col("total").desc(), F.col("term").asc())
    if group:
        # Top-k per group with a literal k: Spark keeps k rows per group in each task
        # before the shuffle, so a large group never reaches one task whole.
        ranked = frequent.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy(*by_count)))
        vocab = ranked.where(F.col("_r") <= F.lit(int(max_features))).drop("_r", "total")
        vocab = vocab.join(n_docs, group, "inner")
    else:
        # Corpus-wide: a distributed top-k (each task keeps its best k, then they merge).
        vocab = frequent.orderBy(*by_count).limit(int(max_features)).drop("total")
        vocab = vocab.withColumn("n_docs", n_docs.select("n_docs").scalar())
    vocab = vocab.withColumn(
        "idf",
        F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0),
    )
    # The vocabulary has at most max_features rows per group; without groups that is a
    # proven bound, so it is broadcast. With groups, Spark decides from its measured size.
    vocab_side = F.broadcast(vocab) if not group else vocab
    raw = tf.join(vocab_side.select(*group, "term", "idf"), [*group, "term"], "inner").withColumn(
        "_w", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*group, doc)))
    weights = raw.withColumn("weight", F.col("_w") / norm).select(*group, doc, "term", "weight")
    return weights, vocab


def _tfidf(
    df: DataFrame,
    group: Sequence[str],
    doc: str,
    text_col: str,
    max_features: int,
    min_df: int,
    stop_words: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    tf = term_frequencies(df, group, doc, text_col, stop_words)
    return fit_tfidf(tf, document_counts(df, group), group, doc, max_features, min_df)


def tfidf_matrix(
    df: DataFrame,
    max_features: int = 50,
    min_df: int = 1,
    stop_words: Sequence[str] | None = None,
    by: Sequence[str] = (),
    doc: str = "review_id",
    text_col: str = "review",
) -> DataFrame:
    """L2-normalised TF-IDF weights of unigrams and bigrams per review.

    Text is normalised, split on spaces, tokens of 2+ characters kept, stop words removed,
    then adjacent remaining tokens form bigrams. Terms found in fewer than `min_df`
    reviews are dropped and the `max_features` terms with the highest total count (ties
    by term) are kept. weight = tf * (ln((1+N)/(1+df)) + 1), divided by the review's
    norm over kept terms. With `by`, everything is fitted per group.
    """
    weights, _ = _tfidf(df, by, doc, text_col, max_features, min_df, stop_words)
    return weights


def tfidf_keywords(
    df: DataFrame,
    by: str = "bank",
    max_features: int = 30,
    min_df: int = 2,
    stop_words: Sequence[str] | None = None,
    doc: str = "review_id",
    text_col: str = "review",
) -> DataFrame:
    """Keywords per group ranked by mean TF-IDF over all the group's reviews.

    The score divides the summed weights by N, the group's review count, so reviews with
    no kept term count too. An empty vocabulary gives no rows for that group.
    """
    weights, vocab = _tfidf(df, [by], doc, text_col, max_features, min_df, stop_words)
    return keyword_scores(weights, vocab, by)


def keyword_scores(weights: DataFrame, vocab: DataFrame, by: str = "bank") -> DataFrame:
    """Rank a group's vocabulary by mean weight over all the group's reviews."""
    sums = weights.groupBy(by, "term").agg(F.sum("weight").alias("_sum"))
    scored = vocab.join(sums, [by, "term"], "left").withColumn(
        "score", F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("n_docs")
    )
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), F.col("term").asc())
    return scored.select(
        by,
        F.row_number().over(w).cast("int").alias("rank"),
        "term",
        F.col("df").cast("long").alias("df"),
        "score",
    )


def lemma_keywords(
    df: DataFrame,
    lemmas: DataFrame,
    by: str = "bank",
    k: int = 30,
    keep_pos: Sequence[str] = ("NOUN", "ADJ", "VERB"),
    text_col: str = "review",
) -> DataFrame:
    """Most frequent lemmas of nouns, adjectives and verbs per group, from a lemma table.

    Tokens are maximal runs of ASCII letters in the lower-cased text, looked up exactly in
    the lemma table; tokens without an entry, stop words and lemmas of two characters or
    fewer are dropped. A lookup table ignores context, so it approximates a tagger.
    """
    tokens = df.select(
        by, explode_values(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit("[a-z]+"), 0)).alias("token")
    ).where(F.col("token").isNotNull())
    lookup = lemmas.where(
        F.col("pos").isin(*keep_pos) & ~F.col("is_stop") & (F.length("lemma") > 2)
    ).select("token", "lemma")
    counted = tokens.join(lookup, "token", "inner").groupBy(by, "lemma").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("lemma").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(int(k))).select(by, "rank", "lemma", "count")


def approx_term_frequencies(
    df: DataFrame,
    k: int = 100,
    stop_words: Sequence[str] = config.WORDCLOUD_STOP_WORDS,
    text_col: str = "review",
) -> DataFrame:
    """The k most frequent words of all reviews with weights relative to the top word.

    Counts are computed exactly with a grouped count whose map-side combine reduces each
    task's tokens to one row per distinct word before the shuffle, so the error bound of
    an approximate counter is met with zero error at the cost of one small shuffle.
    """
    tokens = without_stop_words(word_tokens(F.col(text_col), 2), stop_words)
    counts = df.select(explode_values(tokens).alias("term")).where(F.col("term").isNotNull()).groupBy("term").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    top = counts.orderBy(F.col("approx_count").desc(), F.col("term").asc()).limit(int(k))
    return top.withColumn(
        "weight", F.col("approx_count") / F.max("approx_count").over(Window.partitionBy(F.lit(1)))
    ).select("term", "approx_count", "weight")


# ---------------------------------------------------------------- word cloud


def _loglik(k: F.Column, n: F.Column, x: F.Column) -> F.Column:
    floor = F.lit(1e-10)
    return F.log(F.greatest(x, floor)) * k + F.log(F.greatest(F.lit(1.0) - x, floor)) * (n - k)


def collocation_score(c12: F.Column, c1: F.Column, c2: F.Column, n: F.Column) -> F.Column:
    """Dunning's log-likelihood ratio of a word pair (Dunning, 1993)."""
    c12, c1, c2, n = (x.cast("double") for x in (c12, c1, c2, n))
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    ll = (
        _loglik(c12, c1, p)
        + _loglik(c2 - c12, n - c1, p)
        - _loglik(c12, c1, p1)
        - _loglik(c2 - c12, n - c1, p2)
    )
    return F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(F.lit(-2.0) * ll)


def _merge_plurals(counts: DataFrame, key: str) -> DataFrame:
    """Map each term to its standard form: a term ending in one 's' whose singular also
    occurs merges into the singular. Returns (key, std)."""
    singular = F.expr(f"substring({key}, 1, length({key}) - 1)")
    candidates = counts.select(key).where(F.col(key).endswith("s") & ~F.col(key).endswith("ss"))
    cand = candidates.withColumn("_single", singular)
    present = counts.select(F.col(key).alias("_single"))
    merged = cand.join(present, "_single", "left_semi").select(key, F.col("_single").alias("std"))
    return counts.select(key).join(merged, key, "left").select(
        key, F.coalesce(F.col("std"), F.col(key)).alias("std")
    )


def word_frequencies(
    df: DataFrame,
    stop_words: Sequence[str] = config.WORDCLOUD_STOP_WORDS,
    k: int = 100,
    collocations: bool = True,
    threshold: float = 30.0,
    text_col: str = "review",
) -> DataFrame:
    """The word-cloud table: top terms of all reviews and weights relative to the top one.

    Words are runs of word characters (apostrophes inside) in the lower-cased text; a
    trailing "'s" and all-digit words are dropped; plurals merge into a singular that
    also occurs. With `collocations`, adjacent non-stop word pairs within one review whose
    log-likelihood ratio exceeds `threshold` become terms, and their count is taken off
    both words. Returns term, count, weight and kind ('word' or 'pair').
    """
    stop = sorted(set(w.lower() for w in stop_words))
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"(?U)\w[\w']*"), 0)
    words = F.transform(
        words, lambda w: F.when(w.endswith("'s"), F.substring(w, 1, F.length(w) - 2)).otherwise(w)
    )
    words = F.filter(words, lambda w: ~w.rlike(r"(?U)^\d+\z") & (F.length(w) > 0))
    tokenized = df.select(words.alias("_w"))
    terms = F.transform(
        F.filter("_w", lambda w: ~w.isin(stop)), lambda w: F.struct(F.lit("word").alias("kind"), w.alias("term"))
    )
    if collocations:
        neighbours = F.zip_with(
            F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))),
            F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))),
            lambda a, b: F.struct(a.alias("a"), b.alias("b")),
        )
        pairs = F.transform(
            F.filter(neighbours, lambda p: ~p["a"].isin(stop) & ~p["b"].isin(stop)),
            lambda p: F.struct(F.lit("pair").alias("kind"), F.concat_ws(" ", p["a"], p["b"]).alias("term")),
        )
        terms = F.concat(terms, pairs)
    # Every later step reads these counts, so that each text is cut into words once.
    found = tokenized.select(explode_values(terms).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    path = new_run_dir(df.sparkSession, "word_frequencies")
    found.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("count")).write.parquet(f"{path}/counts")
    term_counts = df.sparkSession.read.parquet(f"{path}/counts")
    uni_counts = term_counts.where("kind = 'word'").select(F.col("term").alias("word"), "count")
    std = _merge_plurals(uni_counts, "word")
    counts = uni_counts.join(std, "word").groupBy(F.col("std").alias("term")).agg(
        F.sum("count").alias("count")
    )
    if not collocations:
        result = counts.withColumn("kind", F.lit("word"))
    else:
        n_words = uni_counts.agg(F.sum("count")).scalar()
        pair_counts = term_counts.where("kind = 'pair'").select(F.col("term").alias("pair"), "count")
        pair_std = _merge_plurals(pair_counts, "pair")
        pair_totals = pair_counts.join(pair_std, "pair").groupBy(F.col("std").alias("pair")).agg(
            F.sum("count").alias("c12")
        )
        parts = pair_totals.withColumn("_a", F.split("pair", " ").getItem(0)).withColumn(
            "_b", F.split("pair", " ").getItem(1)
        )
        std_a = std.select(F.col("word").alias("_a"), F.col("std").alias("w1"))
        std_b = std.select(F.col("word").alias("_b"), F.col("std").alias("w2"))
        c_a = counts.select(F.col("term").alias("w1"), F.col("count").alias("c1"))
        c_b = counts.select(F.col("term").alias("w2"), F.col("count").alias("c2"))
        scored = (
            parts.join(std_a, "_a").join(std_b, "_b").join(c_a, "w1").join(c_b, "w2")
            .withColumn("_score", collocation_score(F.col("c12"), F.col("c1"), F.col("c2"), n_words))
        )
        colloc = scored.where(F.col("_score") > F.lit(threshold))
        taken = colloc.select(F.col("w1").alias("term"), F.col("c12")).unionByName(
            colloc.select(F.col("w2").alias("term"), F.col("c12"))
        ).groupBy("term").agg(F.sum("c12").alias("_taken"))
        words_left = counts.join(taken, "term", "left").select(
            "term",
            (F.col("count") - F.coalesce(F.col("_taken"), F.lit(0))).alias("count"),
            F.lit("word").alias("kind"),
        )
        pair_terms = colloc.select(F.col("pair").alias("term"), F.col("c12").alias("count"), F.lit("pair").alias("kind"))
        result = words_left.unionByName(pair_terms)
    result = result.where(F.col("count") > 0)
    top = result.orderBy(F.col("count").desc(), F.col("term").asc()).limit(int(k))
    return top.withColumn(
        "weight", F.col("count") / F.max("count").over(Window.partitionBy(F.lit(1)))
    ).select("term", F.col("count").cast("long").alias("count"), "weight", "kind")


__all__ = [
    "approx_term_frequencies",
    "collocation_score",
    "default_stop_words",
    "lemma_keywords",
    "tfidf_keywords",
    "tfidf_matrix",
    "word_frequencies",
]


def unread_keywords(df: DataFrame, k: int = 30, by: str = "bank", text_col: str = "review") -> DataFrame:
    """The `k` words per group that most reviews without any Latin letter A-Z contain.

    The term lists and themes are English, so these reviews pass through the analysis
    unread. The mean rating of a word's reviews tells praise from complaint without a
    translation, and `example_id` names one of them to look at.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    unread = df.where(~F.col(text_col).rlike("[A-Za-z]"))
    rows = unread.select(by, "review_id", "rating", explode_values(words).alias("word")).where("word is not null")
    found = rows.groupBy(by, "word").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating"), F.min("review_id").alias("example_id")
    )
    order = Window.partitionBy(by).orderBy(F.desc("n_reviews"), "word")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(by, "rank", "word", "n_reviews", "avg_rating", "example_id")
