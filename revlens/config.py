"""Default dictionaries, rule tables and constants of the review-analytics jobs.

Every value here defines results: the order of a taxonomy or a term list sets the
output order and breaks ties, so the lists are kept in their natural order.
All of them can be replaced by passing another value to the operator that uses it.
"""

from __future__ import annotations

# Source label given to reviews whose feed carries none.
DEFAULT_SOURCE = "Google Play Store"

# Bank value given to reviews whose feed carries none.
UNKNOWN_BANK = "Unknown"

# Sentiment labels written by the scorers.
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Default theme taxonomy: theme name -> keywords. A theme applies to a review when any
# keyword is a substring of the lower-cased review text.
THEME_TAXONOMY: dict[str, tuple[str, ...]] = {
    "Account Access Issues": (
        "login", "password", "pin", "authentication", "access", "locked", "blocked",
        "verification", "security", "biometric", "fingerprint", "face id",
    ),
    "Transaction Performance": (
        "transfer", "transaction", "slow", "fast", "speed", "timeout", "failed", "pending",
        "delay", "processing", "instant", "quick", "lag", "freeze",
    ),
    "User Interface & Experience": (
        "ui", "interface", "design", "layout", "navigation", "user friendly", "easy",
        "confusing", "cluttered", "modern", "outdated", "button", "menu", "screen", "display",
        "visual", "aesthetic",
    ),
    "Customer Support": (
        "support", "help", "service", "contact", "response", "assistance", "complaint",
        "issue", "problem", "resolve", "chat", "call", "email",
    ),
    "Feature Requests": (
        "feature", "add", "missing", "need", "want", "request", "suggest", "improve",
        "enhancement", "new", "option", "functionality", "capability",
    ),
    "App Reliability": (
        "crash", "error", "bug", "glitch", "freeze", "hang", "not working", "broken", "issue",
        "problem", "stable", "reliable", "unstable",
    ),
    "Payment & Banking Features": (
        "payment", "bill", "mobile money", "m-pesa", "telebirr", "cbe birr", "balance",
        "account", "deposit", "withdraw", "statement", "history",
    ),
}

# Smaller taxonomy of the exploratory notebook preset, matched against normalised text.
NOTEBOOK_TAXONOMY: dict[str, tuple[str, ...]] = {
    "Account Access Issues": ("login", "password", "pin", "authentication", "locked"),
    "Transaction Performance": ("transfer", "slow", "fast", "timeout", "processing"),
    "User Interface & Experience": ("ui", "interface", "design", "navigation", "user friendly"),
    "Customer Support": ("support", "help", "response"),
    "Feature Requests": ("feature", "add", "missing", "request"),
    "App Reliability": ("crash", "bug", "glitch", "freeze"),
}

# Column names of the theme matrix, one per default theme, in taxonomy order.
THEME_COLUMNS: dict[str, str] = {
    "Account Access Issues": "account_access_issues",
    "Transaction Performance": "transaction_performance",
    "User Interface & Experience": "user_interface_experience",
    "Customer Support": "customer_support",
    "Feature Requests": "feature_requests",
    "App Reliability": "app_reliability",
    "Payment & Banking Features": "payment_banking_features",
}

# Positive and negative lexicon terms, counted as substrings of the lower-cased review.
POSITIVE_TERMS: tuple[str, ...] = (
    "fast", "quick", "easy", "good", "great", "excellent", "love", "best", "smooth",
    "reliable", "convenient", "user friendly", "simple", "helpful", "secure", "stable",
    "efficient", "amazing", "wonderful", "perfect",
)
NEGATIVE_TERMS: tuple[str, ...] = (
    "slow", "crash", "error", "bug", "problem", "issue", "bad", "terrible", "frustrating",
    "difficult", "confusing", "broken", "failed", "poor", "unreliable", "freeze", "hang",
    "timeout", "disappointed", "worst",
)

# Stop words of the word-cloud table.
WORDCLOUD_STOP_WORDS: tuple[str, ...] = (
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "do", "does",
    "did", "will", "would", "should", "could", "may", "might", "must", "can", "this", "that",
    "these", "those", "i", "you", "he", "she", "it", "we", "they", "app", "bank", "banking",
)

# Recommendation rules: (rule_no, priority, action, finding list, findings that fire it).
# Rules 5 and 6 fire on the mean rating instead and are listed in RATING_RULES.
FINDING_RULES: tuple[tuple[int, str, str, str, tuple[str, ...]], ...] = (
    (1, "High", "speed_up_transactions", "pain", ("slow", "Transaction Performance")),
    (2, "High", "fix_stability", "pain", ("crash", "App Reliability")),
    (3, "Medium", "improve_sign_in", "pain", ("login", "Account Access Issues")),
    (4, "Medium", "improve_support", "pain", ("support", "Customer Support")),
    (7, "Low", "keep_speed", "driver", ("fast", "Transaction Performance")),
)
# (rule_no, priority, action, lower bound inclusive or None, upper bound exclusive or None)
RATING_RULES: tuple[tuple[int, str, str, float | None, float | None], ...] = (
    (5, "High", "audit_ux", None, 3.5),
    (6, "Medium", "work_negative_themes", 3.5, 4.0),
)
# Rules each preset uses: the script preset has no rule 6, the notebook preset no rule 7.
PRESET_RULES: dict[str, tuple[int, ...]] = {
    "script": (1, 2, 3, 4, 5, 7),
    "notebook": (1, 2, 3, 4, 5, 6),
}
FALLBACK_ACTION = "keep_monitoring"
# Why each action is advised, and what it should achieve.
ACTION_NOTES: dict[str, tuple[str, str]] = {
    "speed_up_transactions": ("Unhappy reviewers complain about slow transfers and payments.", "Payments finish sooner and fewer are given up or sent twice."),
    "fix_stability": ("Crashes and errors are among the main complaints.", "Customers can finish what they start, and the rating recovers."),
    "improve_sign_in": ("Customers report being locked out or unable to sign in.", "Fewer support calls and fewer customers who stop using the app."),
    "improve_support": ("Complaints mention support that does not answer or help.", "Problems are solved before they become bad reviews."),
    "audit_ux": ("The mean rating is below 3.5, so dissatisfaction is broad.", "The worst steps for customers are found and mended first."),
    "work_negative_themes": ("The rating is fair, but a few themes hold it down.", "Work on those themes lifts the mean rating above four."),
    "keep_speed": ("Satisfied reviewers praise how fast the app is.", "The bank keeps what sets it apart."),
    "keep_monitoring": ("No rule found a problem that stands out.", "New problems are noticed early."),
}

# Data targets checked by kpi_checks: check -> (comparison, threshold).
KPI_TARGETS: dict[str, tuple[str, float]] = {
    "reviews_per_bank_min": (">=", 400.0),
    "total_reviews": (">=", 1200.0),
    "missing_pct": ("<", 5.0),
    "sentiment_coverage_pct": (">=", 90.0),
    "theme_coverage_pct": (">=", 90.0),
    "themes_per_bank_min": (">=", 3.0),
    "stored_reviews": (">", 1000.0),
}

# Warehouse rules on fact rows.
MIN_RATING = 1
MAX_RATING = 5
MAX_LABEL_LENGTH = 20
MAX_ABS_SCORE = 10  # decimal(5,4) holds values below 10 in absolute value

# Default stop words of the TF-IDF keywords: Spark's built-in English list
# (pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english")), 181 words.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)
