"""Parsing of the review date strings found in raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in order: (whole-string shape, Spark datetime pattern). Each pattern only
# runs on strings of its shape, so four-digit years and one- or two-digit days and months
# are enforced exactly, and day-first layouts win over the month-first fallback.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
)

# ISO date-time with a space or 'T' between date and time, optional seconds, fraction and zone.
ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?" + f"({ZONE[:-1]})?$"

# Anchors must not accept a trailing newline, so \z replaces $ at the very end.
_END = "\\z"


def _anchored(shape: str) -> str:
    return shape[:-1] + _END if shape.endswith("$") else shape


def parse_review_date(text: Column | str) -> Column:
    """First successful parse of the whole string over DATE_LAYOUTS, then ISO date-times.

    The date is the one written, whatever zone follows the time. Impossible dates, sentinels such as 'Unknown', empty strings and null give null.
    Surrounding spaces are not trimmed, so padded strings give null too.
    """
    s = F.col(text) if isinstance(text, str) else text
    candidates = [
        F.when(s.rlike(_anchored(shape)), F.try_to_date(s, pattern))
        for shape, pattern in DATE_LAYOUTS
    ]
    iso = F.when(
        s.rlike(_anchored(ISO_DATETIME)),
        F.to_date(F.regexp_replace(s, r"(?<=:\d{2}|\.\d{1,9})" + _anchored(ZONE), "").try_cast("timestamp_ntz")),
    )
    return F.coalesce(*candidates, iso)


def parse_iso_date_or_unknown(text: Column | str) -> Column:
    """A stage date: 'yyyy-MM-dd' text, or the sentinel 'Unknown' (and anything else) as null."""
    s = F.col(text) if isinstance(text, str) else text
    return F.when(s.rlike(_anchored(r"^\d{4}-\d{2}-\d{2}$")), F.try_to_date(s, "yyyy-MM-dd"))
