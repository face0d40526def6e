"""Column expressions over review text. All of them run inside the JVM (no Python per row)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode whitespace, including the information separators U+001C..U+001F
# that Python's str.isspace() counts and Java's \s does not.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

# Maximal runs of characters that are not ASCII lower-case letters or digits.
NON_ALNUM_RUN = r"[^a-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(text: Column | str) -> Column:
    """Replace every whitespace run by one space and trim the ends; null stays null."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    t = _col(text)
    return t.isNull() | (collapse_whitespace(t) == F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lower-case, keep only ASCII letters and digits separated by single spaces.

    Null becomes the empty string; non-Latin scripts, emoji and punctuation vanish.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.trim(F.regexp_replace(lowered, NON_ALNUM_RUN, " "))


def count_occurrences(text: Column | str, term: str) -> Column:
    """Non-overlapping occurrences of a literal term in the text, scanned left to right.

    Removing every occurrence shortens the text by len(term) characters per occurrence,
    which is exactly the non-overlapping left-to-right count. Null text gives null.
    """
    if not term:
        raise ValueError("term must be non-empty")
    t = _col(text)
    removed = F.replace(t, F.lit(term), F.lit(""))
    return ((F.length(t) - F.length(removed)) / F.lit(len(term))).cast("long")


def lexicon_hits(lowered_text: Column | str, terms: Iterable[str]) -> Column:
    """Total occurrences of all terms in already lower-cased text; null text counts 0."""
    t = _col(lowered_text)
    total = None
    for term in terms:
        c = F.coalesce(count_occurrences(t, term), F.lit(0).cast("long"))
        total = c if total is None else total + c
    return total if total is not None else F.lit(0).cast("long")


def word_tokens(text: Column | str, min_chars: int = 2) -> Column:
    """Tokens of normalised text: split on spaces, keep tokens of min_chars or more."""
    norm = normalize_text(text)
    return F.filter(F.split(norm, " "), lambda tok: F.length(tok) >= F.lit(min_chars))


def without_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop stop words from a token array, keeping repeats and order."""
    words = sorted(set(stop_words))
    if not words:
        return tokens
    return F.filter(tokens, lambda tok: ~tok.isin(words))


def adjacent_bigrams(tokens: Column) -> Column:
    """Pairs of adjacent tokens joined by one space, in order."""
    n = F.greatest(F.size(tokens) - F.lit(1), F.lit(0))
    return F.zip_with(
        F.slice(tokens, F.lit(1), n),
        F.slice(tokens, F.lit(2), n),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def explode_values(values: Column) -> Column:
    """Explode a computed array without Spark inferring a `size(array) > 0` filter.

    `explode` makes the optimizer add that filter below the projection that builds the
    array (and below any repartition), so the array would be computed twice per row.
    `explode_outer` infers nothing; callers drop its null row of empty arrays with
    `where(col.isNotNull())`. Only for arrays whose elements are never null.
    """
    return F.explode_outer(values)
