"""Finding documents that contain benchmark questions, re-parameterised ones included.

Numbers, units and names become typed placeholders, so a question matches even with its
values replaced. Windows of the resulting template words are joined by hash. A match
counts only if the replaced values are consistent: one value of the question must stand
for the same value of the document throughout. Windows of plain lower-case words are
joined too, which find a question whose case or line breaks were changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import scratch, written

#: Units of measurement that follow a number.
UNITS = (
    "mm", "cm", "km", "m", "mg", "kg", "g", "ml", "l", "ms", "s", "min", "h", "kb", "mb", "gb",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "miles", "feet", "inches",
    "pounds", "dollars", "euros", "meters", "metres", "grams", "litres", "liters", "percent",
)

#: Starts a placeholder. It is a letter to the word pattern below and absent from prose.
_SLOT = "ˑ"
_NUMBER = r"\d+(?:[.,]\d+)*"
#: A capitalised word, not all in capitals, that does not start a sentence or a line.
_NAME = r"\p{Lu}(?<=[^.!?\s] \p{Lu})\p{Ll}+(?![\p{L}\p{N}])"
#: The ids of this many documents at most are sent to every task: 8 MB.
_FEW_IDS = 1 << 20
_BETWEEN_WORDS = r"[^\p{L}\p{N}_]+"
#: The same, but for the signs inside a replaced number.
_BETWEEN_VALUES = rf"(?:[^\p{{L}}\p{{N}}_](?:(?!\d)|(?<!{_SLOT}number_[\d.,]{{0,40}}[^\p{{L}}\p{{N}}_])))+"


def template_words(text: Column, with_values: bool = False) -> Column:
    """The lower-case words of a text with a placeholder for each number, unit and name.

    `with_values` appends the replaced value to each placeholder, after an underscore.
    """
    value = "_$1" if with_values else ""
    amount = rf"({_NUMBER})\s?(?:({'|'.join(UNITS)})\b)"
    named = F.regexp_replace(text, f"({_NAME})", f"{_SLOT}name{value}")
    both = F.regexp_replace(named, amount, f"{_SLOT}number{value} {_SLOT}unit{value.replace('1', '2')}")
    plain = F.regexp_replace(both, rf"(?<![\p{{L}}\p{{N}}_]|\d[.,])({_NUMBER})", f"{_SLOT}number{value} ")
    words = F.split(F.lower(plain), _BETWEEN_VALUES if with_values else _BETWEEN_WORDS)
    # Punctuation at the start or end leaves an empty word.
    return F.array_remove(words, "")


def _as_template(words: Column) -> Column:
    """Words with values, without the values."""
    return F.transform(words, lambda w: F.when(w.startswith(_SLOT), F.substring_index(w, "_", 1)).otherwise(w))


def _plain(word: Column) -> Column:
    """A word with its value as it stands in the text, in lower case."""
    return F.when(word.startswith(_SLOT), F.regexp_replace(word, "^[^_]*_", "")).otherwise(word)


def _hashed(words: Column) -> Column:
    """A hash per word, so that no window reads the letters of its words again."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(words: Column, window: int | Column) -> Column:
    starts = F.when((F.size(words) >= window) & (F.size(words) > 0), F.sequence(F.lit(1), F.size(words) - window + 1))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))


def _ranges(offset: Column, window: int) -> Column:
    """The ranges of offsets that an offset lies in: itself, wider ones, and all.

    Words put into a copy move its later windows, so a copy is also looked for within
    ranges. They overlap by half, so that no copy is cut by the end of a range.
    """
    wide = [(width, shift) for width in (window, 8 * window) for shift in (0, width // 2)]
    found = [F.struct(F.lit(width).alias("width"), F.lit(shift).alias("shift"), F.floor((offset + shift) / width).alias("part")) for width, shift in [(1, 0), *wide]]
    return F.array(*found, F.struct(F.lit(0).alias("width"), F.lit(0).alias("shift"), F.lit(0).cast("long").alias("part")))


def find_benchmark_questions(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """A row for each document and benchmark question that it contains.

    doc_id, item_id, share (of the question's template windows found in the document),
    first_word and last_word (where, among the document's template words), and verbatim
    (no value was replaced). A question is found if some place of the document holds at
    least `min_share` of it with consistent values, whatever other places hold.
    Windows with placeholders for over half of their words say too little without their
    values; questions that have no other window, and those shorter than a window, are found
    only whole and with their own values. Null or empty texts contain nothing. Repeated
    documents or questions give a row for each distinct id.
    """
    folder = scratch(docs, "benchmark-questions")
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    # A window is known by its template and by its plain words, which no change of case or
    # line breaks alters. Plain words that match stand for their template too.
    words = items.select("item_id", template_words(F.col("item_text"), with_values=True).alias("words"))
    both = words.select("item_id", "words", _hashed(_as_template(F.col("words"))).alias("template"), _hashed(F.transform("words", _plain)).alias("plain"))
    width = F.least(F.lit(window), F.size("words"))
    pairs = F.arrays_zip(_windows(F.col("template"), width).alias("template"), _windows(F.col("plain"), width).alias("plain"))
    placed = both.select("item_id", "words", width.alias("width"), F.posexplode(pairs).alias("at", "pair"))
    slots = F.size(F.filter(F.slice("words", F.col("at") + 1, window), lambda w: w.startswith(_SLOT)))
    telling = (F.col("width") == window) & (slots * 2 <= window)
    placed = placed.select("item_id", "width", "at", F.when(telling, F.col("pair.template")).alias("template"), F.col("pair.plain").alias("plain"))
    placed = written(placed, f"{folder}/windows")
    by_template = placed.where("template <> plain").select(F.col("template").alias("hash"), "item_id", "at", "template", F.lit(None).cast("long").alias("plain"))
    known = placed.select(F.col("plain").alias("hash"), "item_id", "at", "template", "plain").unionByName(by_template)
    totals = placed.groupBy("item_id").agg(F.count_distinct("template").alias("templates"), F.count_distinct("plain").alias("plains"), F.count("*").alias("windows"))
    short = [row.width for row in placed.where(F.col("width") < window).select("width").distinct().collect()]

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
    hashed = source.select("doc_id", F.xxhash64("doc_text").alias("text_hash"), template_words(F.col("doc_text"), with_values=True).alias("words"))
    hashed = hashed.select("doc_id", "text_hash", _hashed(_as_template(F.col("words"))).alias("template"), _hashed(F.transform("words", _plain)).alias("plain"))
    wholes = [_windows(F.col("plain"), n).alias(f"whole_{n}") for n in short]
    hashed = hashed.select("doc_id", "text_hash", _windows(F.col("template"), window).alias("by_template"), _windows(F.col("plain"), window).alias("by_plain"), *wholes)
    # Most windows have no value, so that both forms are the same.
    other = F.zip_with("by_template", "by_plain", lambda t, p: F.nullif(p, t))
    forms = hashed.select("doc_id", "text_hash", F.explode(F.array("by_template", other, *(f"whole_{n}" for n in short))).alias("hashes"))
    hashes = forms.select("doc_id", "text_hash", F.posexplode("hashes").alias("doc_at", "hash")).where("hash is not null")
    met = written(hashes.join(known, "hash").select("doc_id", "text_hash", "item_id", "at", "doc_at", "template", "plain"), f"{folder}/met")
    pair = ["doc_id", "text_hash", "item_id"]
    held = [F.size(F.collect_set(form)).alias(f"{form}_met") for form in ("template", "plain")]
    share = F.greatest(F.try_divide("template_met", "templates"), F.try_divide("plain_met", "plains"))
    whole = met.groupBy(pair).agg(*held).join(totals, "item_id")
    counts = ["templates", "plains", "windows"]
    likely = whole.where(share >= min_share).select(*pair, *counts)
    # A window that a text repeats has one place in each range.
    ranged = met.join(likely, pair).withColumn("range", F.explode(_ranges(F.col("doc_at") - F.col("at"), window)))
    place = F.min(F.struct("doc_at", F.isnull("plain").alias("replaced"), "template", "plain")).alias("place")
    first = ranged.groupBy(*pair, *counts, "range", "at").agg(place).select("*", "place.*")
    copies = first.groupBy(*pair, *counts, "range").agg(*held, F.collect_list(F.struct("at", "doc_at")).alias("places"))
    entire = (F.col("range.width") == 1) & (F.size("places") == F.col("windows"))
    copies = copies.where((share >= min_share) & ((F.col("templates") > 0) | entire)).groupBy(pair).agg(F.collect_set(F.struct(share.alias("share"), "places")).alias("copies"))
    likely = written(copies, f"{folder}/likely")

    # Only documents that hold a likely question are split again, once each, and of them only
    # the words around each place go on.
    ids = likely.select("doc_id").distinct()
    held = source.join(F.broadcast(ids), "doc_id", "left_semi") if ids.count() <= _FEW_IDS else source
    texts = held.withColumn("text_hash", F.xxhash64("doc_text")).join(likely.select("doc_id", "text_hash").distinct(), ["doc_id", "text_hash"], "left_semi")
    texts = written(texts.select("doc_id", "text_hash", template_words(F.col("doc_text"), with_values=True).alias("theirs")), f"{folder}/texts")
    places = F.col("copy.places")
    start = F.array_min(F.transform(places, lambda p: p["doc_at"]))
    last = F.array_max(F.transform(places, lambda p: p["doc_at"]))
    around = texts.join(likely, ["doc_id", "text_hash"]).select("doc_id", "item_id", "theirs", F.explode("copies").alias("copy"))
    around = around.withColumn("theirs", F.slice("theirs", start + 1, last - start + window))
    valued = around.join(items, "item_id").withColumn("ours", template_words(F.col("item_text"), with_values=True))
    valued = written(valued.drop("item_text"), f"{folder}/values")

    def met_words(place: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(window)),
            lambda k: F.struct(
                F.get("ours", place["at"] + k - 1).alias("ours"),
                _plain(F.get("theirs", place["doc_at"] - start + k - 1)).alias("theirs"),
            ),
        )

    values = F.filter(F.array_distinct(F.flatten(F.transform(places, met_words))), lambda p: p["ours"].startswith(_SLOT))
    ours = F.size(F.array_distinct(F.transform("values", lambda p: p["ours"])))
    stop = last + F.least(F.lit(window), F.size("ours")) - 1
    checked = valued.withColumn("values", values).where(ours == F.size("values"))
    verbatim = F.forall("values", lambda p: _plain(p["ours"]) == p["theirs"])
    # The fullest copy counts; of equally full ones a verbatim, then a short, then an early one.
    best = F.max(F.struct(F.col("copy.share").alias("share"), verbatim.alias("verbatim"), (start - stop).alias("short"), (-start).alias("early")))
    found = checked.groupBy("doc_id", "item_id").agg(best.alias("best"))
    first_word = -F.col("best.early")
    return found.select(
        "doc_id",
        "item_id",
        "best.share",
        first_word.alias("first_word"),
        (first_word - F.col("best.short")).alias("last_word"),
        "best.verbatim",
    )
