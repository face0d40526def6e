"""Theme lists: tagging text against a taxonomy and parsing lists stored as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One list item: a single- or double-quoted string without its own quote character inside.
_ITEM = r"""(?:'[^']*'|"[^"]*")"""
# A whole list literal: brackets around comma-separated items, optional trailing comma.
THEME_LIST_LITERAL = r"^\[\s*(?:" + _ITEM + r"(?:\s*,\s*" + _ITEM + r")*\s*,?\s*)?\]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_theme_list(text: Column | str) -> Column:
    """Parse a theme list stored as text into array<string>, without evaluating it.

    Null gives null. Text starting with '[' must be a well-formed list literal of quoted
    items (kept in order, case and inner spaces); '[]' gives an empty array and a malformed
    list such as '[oops' gives null. Any other text is a one-item list of itself.
    """
    t = _col(text)
    items = F.regexp_extract_all(t, F.lit("(" + _ITEM + ")"), 1)
    unquoted = F.transform(items, lambda x: F.substring(x, 2, F.length(x) - 2))
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t.startswith("["), F.when(t.rlike(THEME_LIST_LITERAL), unquoted))
        .otherwise(F.array(t))
    )


def any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """True when any keyword is a substring of the text (null text gives null)."""
    cond = None
    for kw in keywords:
        c = text.contains(kw)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def tag_themes_expr(text: Column, taxonomy: Mapping[str, Sequence[str]]) -> Column:
    """Themes whose keywords occur in the text, in taxonomy order, each at most once.

    The text is matched as given; callers lower-case or normalise it first. Null text
    gives an empty array.
    """
    tagged = [F.when(any_keyword(text, kws), F.lit(name)) for name, kws in taxonomy.items()]
    if not tagged:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*tagged))


def taxonomy_position(theme: Column, taxonomy_names: Sequence[str]) -> Column:
    """1-based position of a theme in the taxonomy; themes outside it sort after all."""
    pos = F.array_position(F.array(*[F.lit(n) for n in taxonomy_names]), theme)
    return F.when(pos > 0, pos).otherwise(F.lit(len(taxonomy_names) + 1)).cast("int")
