"""Enrichment of reviews: theme tagging, lexicon counts and pluggable sentiment scoring.

Everything here is a per-row column expression (no shuffle), except the per-bank
lexicon totals, which are one grouped aggregation with map-side combining.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.text import count_occurrences, explode_values, is_blank, lexicon_hits, normalize_text
from revlens.functions.themes import parse_theme_list, tag_themes_expr


def normalize_review_text(df: DataFrame, text_col: str = "review", out_col: str = "text_norm") -> DataFrame:
    """Add normalised text: lower case, ASCII letters and digits, single spaces."""
    return df.withColumn(out_col, normalize_text(F.col(text_col)))


def tag_themes(
    df: DataFrame,
    taxonomy: Mapping[str, Sequence[str]] = config.THEME_TAXONOMY,
    text_col: str = "review",
    normalized: bool = False,
) -> DataFrame:
    """Replace `themes` and `theme_count` with the taxonomy themes found in the text.

    The text is lower-cased (or fully normalised with `normalized=True`, the notebook
    preset). A theme applies once when any of its keywords is a substring; themes keep
    taxonomy order; null text gives an empty list.
    """
    text = normalize_text(F.col(text_col)) if normalized else F.lower(F.col(text_col))
    # The matched text is its own column so it is computed once, not once per keyword.
    prepared = df.withColumn("_match_text", text)
    themes = tag_themes_expr(F.col("_match_text"), taxonomy)
    return (
        prepared.withColumn("themes", themes)
        .withColumn("theme_count", F.size("themes").cast("int"))
        .drop("_match_text")
    )


def parse_theme_lists(df: DataFrame, col: str = "themes", out_col: str = "themes", count_col: str | None = "n_themes") -> DataFrame:
    """Parse theme lists stored as text into arrays (see functions.themes.parse_theme_list)."""
    out = df.withColumn(out_col, parse_theme_list(F.col(col)))
    if count_col:
        out = out.withColumn(count_col, F.when(F.col(out_col).isNotNull(), F.size(out_col)).cast("int"))
    return out


def lexicon_counts(
    df: DataFrame,
    by: str = "bank",
    positive: Sequence[str] = config.POSITIVE_TERMS,
    negative: Sequence[str] = config.NEGATIVE_TERMS,
    text_col: str = "review",
) -> DataFrame:
    """Occurrences of each lexicon term per group, zeros included.

    Occurrences are non-overlapping substrings of the lower-cased review, counted within
    each review and summed, so no phrase is matched across two reviews. All terms are
    summed in one aggregation pass, then turned into rows.
    """
    lowered = F.col("_lowered")
    terms = [("positive", t) for t in positive] + [("negative", t) for t in negative]
    sums = [
        F.coalesce(F.sum(count_occurrences(lowered, t)), F.lit(0)).cast("long").alias(f"_t{i}")
        for i, (_, t) in enumerate(terms)
    ]
    agg = df.select(by, F.lower(F.col(text_col)).alias("_lowered")).groupBy(by).agg(*sums)
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("polarity"), F.lit(t).alias("term"), F.col(f"_t{i}").alias("count"))
            for i, (p, t) in enumerate(terms)
        ]
    )
    return agg.select(F.col(by), F.inline(rows))


# ---------------------------------------------------------------- sentiment


def label_from_logits(
    logits: Column,
    labels: Sequence[str],
    text: Column | None = None,
) -> tuple[Column, Column]:
    """(label, score) from a logits array: softmax, arg-max (first wins), winning probability.

    Labels other than POSITIVE and NEGATIVE become NEUTRAL. Null, empty or blank text
    gives NEUTRAL with 0.5. The score is the confidence of the winning label, so it is at
    least 1/len(labels); it is not a polarity.
    """
    label_arr = F.array(*[F.lit(l) for l in labels])
    top = F.array_max(logits)
    idx = F.array_position(logits, top)
    winner = F.element_at(label_arr, idx.cast("int"))
    label = F.when(winner.isin(config.POSITIVE, config.NEGATIVE), winner).otherwise(F.lit(config.NEUTRAL))
    denom = F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    score = F.lit(1.0) / denom
    if text is not None:
        blank = is_blank(text)
        label = F.when(blank, F.lit(config.NEUTRAL)).otherwise(label)
        score = F.when(blank, F.lit(0.5)).otherwise(score)
    return label, score


@dataclass(frozen=True)
class LexiconScorer:
    """Offline default scorer: logits [negative hits, positive hits] from the lexicons.

    A stand-in for a trained classifier; it runs as a native expression, so scoring a
    table adds no Python work and no shuffle.
    """

    positive: Sequence[str] = config.POSITIVE_TERMS
    negative: Sequence[str] = config.NEGATIVE_TERMS
    labels: Sequence[str] = (config.NEGATIVE, config.POSITIVE)

    def logits(self, text: Column) -> Column:
        # lower() appears in every hit count; Spark evaluates the shared subexpression
        # once per row inside the generated code of this single projection.
        lowered = F.lower(text)
        neg = lexicon_hits(lowered, self.negative).cast("double")
        pos = lexicon_hits(lowered, self.positive).cast("double")
        return F.array(neg, pos)


@dataclass(frozen=True)
class BatchModelScorer:
    """A text classifier run in batches on the executors.

    `make_predict_fn` is called once per Python worker and returns a function mapping a
    numpy array of texts to a 2-D array of logits (one row per text, one column per
    label). A text longer than `chunk_chars` is scored in chunks of that length, whose
    logits are averaged by their lengths. Texts are sent in batches over Arrow, so any exported model (for example through onnxruntime and
    tokenizers) can be plugged in without per-row Python.
    """

    make_predict_fn: Callable[[], Callable]
    labels: Sequence[str]
    batch_size: int = 32
    chunk_chars: int = 2048

    def _make_whole_text_fn(self) -> Callable:
        predict, size, step = self.make_predict_fn(), self.chunk_chars, self.batch_size

        def predict_whole(texts: np.ndarray) -> np.ndarray:
            chunks = [(i, t[at : at + size]) for i, t in enumerate(texts) for at in range(0, max(1, len(t)), size)]
            batches = [np.array([c for _, c in chunks[at : at + step]], dtype=object) for at in range(0, len(chunks), step)]
            logits = np.concatenate([np.asarray(predict(b), dtype=float) for b in batches])
            weights = np.array([max(1, len(c)) for _, c in chunks], dtype=float)[:, None]
            sums, totals = np.zeros((len(texts), logits.shape[1])), np.zeros((len(texts), 1))
            of = [i for i, _ in chunks]
            np.add.at(sums, of, logits * weights)
            np.add.at(totals, of, weights)
            return sums / totals

        return predict_whole

    def logits(self, text: Column) -> Column:
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql.types import ArrayType, DoubleType

        udf = predict_batch_udf(
            self._make_whole_text_fn,
            return_type=ArrayType(DoubleType()),
            batch_size=self.batch_size,
        )
        return udf(F.coalesce(text, F.lit("")))


def score_sentiment(
    df: DataFrame,
    scorer: LexiconScorer | BatchModelScorer | None = None,
    text_col: str = "review",
) -> DataFrame:
    """Append sentiment_label and sentiment_score for every row from a pluggable scorer."""
    scorer = scorer or LexiconScorer()
    text = F.col(text_col)
    with_logits = df.withColumn("_logits", scorer.logits(text))
    with_logits = with_logits.select(*df.columns, "_logits")
    label, score = label_from_logits(F.col("_logits"), scorer.labels, text)
    return (
        with_logits.withColumn("sentiment_label", label)
        .withColumn("sentiment_score", score.cast("double"))
        .drop("_logits")
    )


def lexicon_sentiment(
    df: DataFrame,
    positive: Sequence[str] = config.POSITIVE_TERMS,
    negative: Sequence[str] = config.NEGATIVE_TERMS,
    text_col: str = "review",
) -> DataFrame:
    """Per row: lexicon hits and the two-class softmax label and confidence.

    Ties go to NEGATIVE (the first label); blank text is NEUTRAL with 0.5.
    """
    prepared = df.withColumn("_lowered", F.lower(F.col(text_col)))
    neg = lexicon_hits(F.col("_lowered"), negative)
    pos = lexicon_hits(F.col("_lowered"), positive)
    scored = prepared.withColumn("neg_hits", neg).withColumn("pos_hits", pos).drop("_lowered")
    blank = is_blank(F.col(text_col))
    margin = F.abs(F.col("pos_hits") - F.col("neg_hits")).cast("double")
    return scored.withColumn(
        "sentiment_label",
        F.when(blank, F.lit(config.NEUTRAL))
        .when(F.col("pos_hits") > F.col("neg_hits"), F.lit(config.POSITIVE))
        .otherwise(F.lit(config.NEGATIVE)),
    ).withColumn(
        "sentiment_score",
        F.when(blank, F.lit(0.5)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))),
    )


# ---------------------------------------------------------------- cohorts


def cohort_flags(df: DataFrame, use_sentiment: bool = True) -> tuple[Column, Column]:
    """(is_positive, is_negative) by rating and, optionally, by sentiment label."""
    pos = F.col("rating") >= 4
    neg = F.col("rating") <= 2
    if use_sentiment:
        pos = pos | (F.col("sentiment_label") == F.lit(config.POSITIVE))
        neg = neg | (F.col("sentiment_label") == F.lit(config.NEGATIVE))
    return F.coalesce(pos, F.lit(False)), F.coalesce(neg, F.lit(False))


def polarity_cohorts(df: DataFrame, use_sentiment: bool = True, keep: Sequence[str] = ("review_id", "bank")) -> DataFrame:
    """One row per review and cohort ('positive', 'negative') it belongs to.

    A five-star NEGATIVE review is in both cohorts; a three-star unlabelled one in none.
    """
    pos, neg = cohort_flags(df, use_sentiment)
    cohorts = F.array_compact(F.array(F.when(pos, F.lit("positive")), F.when(neg, F.lit("negative"))))
    return df.select(*keep, F.explode(cohorts).alias("cohort"))


# ---------------------------------------------------------------- opinions on themes

# Where the clauses of a lower-cased review end: at punctuation and at the word "but".
CLAUSE_END = r"[.!?;,]|(?<![\p{L}\p{M}\p{N}_])but(?![\p{L}\p{M}\p{N}_])"


def theme_opinions(
    df: DataFrame,
    taxonomy: Mapping[str, Sequence[str]] = config.THEME_TAXONOMY,
    positive: Sequence[str] = config.POSITIVE_TERMS,
    negative: Sequence[str] = config.NEGATIVE_TERMS,
    keep: Sequence[str] = ("review_id",),
    text_col: str = "review",
) -> DataFrame:
    """One row per review and theme: whether the clauses about the theme praise or blame it.

    Each clause is tagged and its lexicon hits are counted on its own, so praise of one
    theme does not hide a complaint about another. Clauses without a theme count for none.
    All work on a review happens in its row; nothing is shuffled.
    """

    def judged(clause: Column) -> Column:
        return F.struct(
            tag_themes_expr(clause, taxonomy).alias("themes"),
            lexicon_hits(clause, positive).alias("pos"),
            lexicon_hits(clause, negative).alias("neg"),
        )

    def hits(polarity: str) -> Column:
        about = F.filter("_clauses", lambda c: F.array_contains(c["themes"], F.col("theme")))
        return F.aggregate(about, F.lit(0).cast("long"), lambda total, c: total + c[polarity])

    clauses = df.select(*keep, F.transform(F.split(F.lower(text_col), CLAUSE_END), judged).alias("_clauses"))
    themes = F.array_distinct(F.flatten(F.col("_clauses.themes")))
    rows = clauses.select("*", explode_values(themes).alias("theme")).where("theme is not null")
    counted = rows.select(*keep, "theme", hits("pos").alias("pos_hits"), hits("neg").alias("neg_hits"))
    opinion = (
        F.when(F.col("pos_hits") > F.col("neg_hits"), config.POSITIVE)
        .when(F.col("neg_hits") > F.col("pos_hits"), config.NEGATIVE)
        .otherwise(config.NEUTRAL)
    )
    return counted.withColumn("opinion", opinion)
