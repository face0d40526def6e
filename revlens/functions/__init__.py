"""Column expressions shared by the operators: text, dates, themes and exact rounding."""

from revlens.functions.dates import parse_iso_date_or_unknown, parse_review_date
from revlens.functions.numeric import (
    decimal_round_half_up,
    percent,
    percent_round_half_up,
    ratio_round_half_up,
    round6,
)
from revlens.functions.text import (
    adjacent_bigrams,
    collapse_whitespace,
    count_occurrences,
    is_blank,
    lexicon_hits,
    normalize_text,
    without_stop_words,
    word_tokens,
)
from revlens.functions.themes import parse_theme_list, tag_themes_expr, taxonomy_position

__all__ = [
    "adjacent_bigrams",
    "collapse_whitespace",
    "count_occurrences",
    "decimal_round_half_up",
    "is_blank",
    "lexicon_hits",
    "normalize_text",
    "parse_iso_date_or_unknown",
    "parse_review_date",
    "parse_theme_list",
    "percent",
    "percent_round_half_up",
    "ratio_round_half_up",
    "round6",
    "tag_themes_expr",
    "taxonomy_position",
    "without_stop_words",
    "word_tokens",
]
