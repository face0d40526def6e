"""The two-table review warehouse: a `banks` dimension and a review fact table.

Facts are kept as immutable Parquet snapshots (see sources.snapshots). Loads are
validated against the warehouse rules first; a load that breaks any rule publishes
nothing. Merges join only the facts an update touches, with no per-row or per-batch
loops.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config, schemas
from revlens.functions.dates import parse_iso_date_or_unknown
from revlens.functions.themes import parse_theme_list
from revlens.operators.enrichment import lexicon_sentiment, tag_themes
from revlens.operators.ids import stable_review_id

DEFAULT_LOAD_TS = _dt.datetime(2026, 8, 1, 0, 0, 0)

# Columns an upsert replaces on an existing fact, even with null; bank_id, source and
# created_at are kept.
MERGED_COLUMNS = ("review_text", "rating", "review_date", "sentiment_label", "sentiment_score", "themes")


def _ts(load_ts: _dt.datetime) -> Column:
    """The load time as a timestamp without zone, built from its text so that neither
    the Python process's nor the session's time zone can shift it."""
    return F.lit(load_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def score_to_decimal(score: Column) -> Column:
    """A confidence rounded half-up to 4 places as decimal(5,4); out of range gives null."""
    return F.round(score.cast("decimal(38,18)"), 4).try_cast("decimal(5,4)")


def resolve_bank_ids(stage: DataFrame, banks: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Attach bank_id by exact bank name; rows without a match are skipped.

    The dimension is small and Spark broadcasts it by measured size, so the stage is
    not shuffled.
    """
    dim = banks.select(F.col("bank_name").alias(bank_col), "bank_id")
    return stage.join(dim, bank_col, "inner")


def unmatched_reviews(stage: DataFrame, banks: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Stage rows whose bank equals no bank_name exactly; the complement of resolve_bank_ids."""
    dim = banks.select(F.col("bank_name").alias(bank_col))
    return stage.join(dim, bank_col, "left_anti")


def to_fact_rows(
    stage: DataFrame, banks: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS, cast_scores: bool = True
) -> DataFrame:
    """Shape stage rows into fact rows: bank ids resolved, types of the fact table.

    Casting makes a score that is out of range null; leave scores as they are with
    `cast_scores=False` to validate them first.

    'Unknown' and other non-dates become null dates, scores are rounded half-up to 4
    places, theme lists stored as text are parsed, and created_at is the load time.
    """
    resolved = resolve_bank_ids(stage, banks)
    return resolved.select(
        F.col("review_id").cast("long"),
        F.col("bank_id").cast("int"),
        F.col("review").alias("review_text"),
        F.col("rating").cast("int"),
        parse_iso_date_or_unknown(F.col("date")).alias("review_date"),
        F.col("sentiment_label"),
        (score_to_decimal(F.col("sentiment_score")) if cast_scores else F.col("sentiment_score")).alias("sentiment_score"),
        F.col("source"),
        parse_theme_list(F.col("themes")).alias("themes"),
        _ts(load_ts).alias("created_at"),
    )


def seed_banks(banks: DataFrame, apps: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Add registry banks that the dimension lacks; existing rows stay unchanged.

    New ids continue after the largest existing id, in ascending name order; the app
    name is that of the bank's app with the smallest app_id. Running it on its own output
    adds nothing. Both inputs are dimension-sized.
    """
    existing = banks.select(F.col("bank_name").alias("bank"))
    missing = (
        apps.join(existing, "bank", "left_anti")
        .groupBy("bank")
        .agg(F.min_by("app_name", "app_id").alias("app_name"))
    )
    top = banks.agg(F.coalesce(F.max("bank_id"), F.lit(0))).scalar()
    added = missing.select(
        (top + F.row_number().over(Window.orderBy("bank"))).cast("int").alias("bank_id"),
        F.col("bank").alias("bank_name"),
        "app_name",
        _ts(load_ts).alias("created_at"),
    )
    return banks.select(*schemas.BANKS.fieldNames()).unionByName(added)


def reviews_with_banks(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """The star join: every fact with its bank, plus one row per bank without facts.

    Written as an inner join to the (broadcast-sized) dimension plus the banks missing
    from the facts' small set of bank ids, instead of a left join that would have to
    shuffle the fact table by bank_id and put a dominant bank into one task.
    """
    dim = banks.select("bank_id", "bank_name", "app_name")
    fact_cols = ["review_id", "rating", "review_date", "sentiment_label", "sentiment_score", "themes"]
    with_facts = facts.select("bank_id", *fact_cols).join(dim, "bank_id", "inner")
    used = facts.select("bank_id").distinct()
    empty = dim.join(used, "bank_id", "left_anti")
    fact_types = dict(facts.select(*fact_cols).dtypes)
    empty = empty.select(
        "bank_id", "bank_name", "app_name", *[F.lit(None).cast(fact_types[c]).alias(c) for c in fact_cols]
    )
    cols = ["bank_id", "bank_name", "app_name", *fact_cols]
    return with_facts.select(*cols).unionByName(empty.select(*cols))


def delete_banks_cascade(banks: DataFrame, facts: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Remove banks named exactly in `names` and every fact of those banks.

    Returns (remaining banks, remaining facts). The deleted set is a filtered slice of
    the dimension, so removing facts is a broadcast anti-join with no shuffle.
    """
    names = list(names)
    doomed = banks.where(F.col("bank_name").isin(names)) if names else banks.limit(0)
    kept_banks = banks.join(doomed.select("bank_id"), "bank_id", "left_anti")
    kept_facts = facts.join(doomed.select("bank_id"), "bank_id", "left_anti")
    return kept_banks, kept_facts


# ---------------------------------------------------------------- validation


def _row_rules() -> Column:
    known = F.col("_known_bank").isNotNull()
    score = F.col("sentiment_score").cast("double")
    rounded = F.round(score.try_cast("decimal(38,18)"), 4)
    out_of_range = F.isnan(score) | (F.abs(score) >= F.lit(1e6)) | (F.abs(rounded) >= F.lit(config.MAX_ABS_SCORE))
    checks = [
        ("null_review_id", F.col("review_id").isNull()),
        ("null_bank_id", F.col("bank_id").isNull()),
        ("null_review_text", F.col("review_text").isNull()),
        ("null_rating", F.col("rating").isNull()),
        ("rating_range", ~F.col("rating").between(config.MIN_RATING, config.MAX_RATING)),
        ("unknown_bank_id", F.col("bank_id").isNotNull() & ~known),
        ("label_length", F.length("sentiment_label") > config.MAX_LABEL_LENGTH),
        ("score_range", out_of_range),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]))


def constraint_violations(rows: DataFrame, banks: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """Every warehouse rule broken by the rows, per batch, rule and review_id.

    Row rules: null review_id, bank_id, review_text or rating; rating outside 1..5;
    bank_id not in the dimension; label longer than 20 characters; |score| rounded to 4
    places of 10 or more. Batch rule: a review_id on two or more rows of one batch.
    n_rows counts the rows involved. Without `batch_col` the rows form one batch (null).
    """
    data = rows if batch_col else rows.withColumn("batch_id", F.lit(None).cast("long"))
    batch = batch_col or "batch_id"
    dim = banks.select(F.col("bank_id"), F.lit(True).alias("_known_bank")).distinct()
    flagged = data.join(dim, "bank_id", "left").withColumn("_rules", _row_rules())
    per_row = (
        flagged.select(F.col(batch).alias("batch_id"), "review_id", F.explode("_rules").alias("rule"))
        .groupBy("batch_id", "rule", "review_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    repeated = (
        data.where(F.col("review_id").isNotNull())
        .groupBy(F.col(batch).alias("batch_id"), "review_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select("batch_id", F.lit("duplicate_review_id").alias("rule"), "review_id", "n_rows")
    )
    return per_row.select("batch_id", "rule", "review_id", "n_rows").unionByName(repeated)


# ---------------------------------------------------------------- merging


def upsert_reviews(target: DataFrame, updates: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge update rows (unique review_id) into the fact table by review_id.

    New ids are inserted with their bank_id and source and created_at = load_ts. An
    existing id takes text, rating, date, label, score and themes from the update, even
    when null, and keeps bank_id, source and created_at. Facts without update are kept.

    The facts meet the updates in one join, which Spark broadcasts when the load is small, so
    an ordinary load does not shuffle them. To tell new ids, only the facts' ids are read again.
    """
    facts = target.select(*schemas.FACT_COLUMNS)
    new = updates.select("review_id", F.struct(*MERGED_COLUMNS, "bank_id", "source").alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    kept = facts.join(new, "review_id", "left").select(
        *[value(c) if c in MERGED_COLUMNS else F.col(c) for c in schemas.FACT_COLUMNS]
    )
    stored = facts.select("review_id").join(updates.select("review_id"), "review_id", "left_semi")
    inserted = new.join(stored, "review_id", "left_anti").select("review_id", "_new.*", _ts(load_ts).alias("created_at"))
    merged = kept.unionByName(inserted.select(*schemas.FACT_COLUMNS))
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schemas.REVIEW_FACTS.fields])


def preview_load(stage: DataFrame, banks: DataFrame, facts: DataFrame) -> DataFrame:
    """What loading a stage would do to each of its rows, without loading it.

    outcome is 'skipped' (unknown bank), 'insert', 'other_bank' (the stored review of this
    id belongs to another bank), 'unchanged' or 'update'; `changed` lists the columns whose
    stored value would change.
    """
    prepared = to_fact_rows(stage, banks).select("review_id", "bank_id", F.struct(*MERGED_COLUMNS).alias("new"))
    skipped = unmatched_reviews(stage, banks).select("review_id")
    stored = facts.select("review_id", F.col("bank_id").alias("stored_bank_id"), F.struct(*MERGED_COLUMNS).alias("old"))
    rows = prepared.unionByName(skipped, allowMissingColumns=True).join(stored, "review_id", "left")
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in MERGED_COLUMNS]
    both = F.col("bank_id").isNotNull() & F.col("stored_bank_id").isNotNull()
    rows = rows.withColumn("changed", F.when(both, F.array_compact(F.array(*differs))))
    outcome = (
        F.when(F.col("bank_id").isNull(), "skipped")
        .when(F.col("stored_bank_id").isNull(), "insert")
        .when(F.col("bank_id") != F.col("stored_bank_id"), "other_bank")
        .when(F.size("changed") == 0, "unchanged")
        .otherwise("update")
    )
    return rows.select("review_id", "bank_id", "stored_bank_id", outcome.alias("outcome"), "changed")


def prepare_updates(updates: DataFrame) -> DataFrame:
    """Update rows in fact types: scores rounded half-up to 4 places as decimal(5,4)."""
    return updates.withColumn("sentiment_score", score_to_decimal(F.col("sentiment_score")))


def accepted_batches(updates: DataFrame, violations: DataFrame) -> DataFrame:
    """Update rows of batches without any violation."""
    bad = violations.select("batch_id").distinct()
    return updates.join(bad, "batch_id", "left_anti")


def fold_batches(accepted: DataFrame) -> DataFrame:
    """Collapse accepted batches, applied in batch_id order, into one row per review_id.

    Applying batches one after another leaves, for each id, the merged columns of its
    last batch and the bank_id and source of its first batch (the one that inserted it,
    if it was new). Both come from one grouped aggregation instead of a loop over batches.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in MERGED_COLUMNS]), "batch_id").alias("_last")
    first = F.min_by(F.struct("bank_id", "source"), "batch_id").alias("_first")
    folded = accepted.groupBy("review_id").agg(last, first)
    return folded.select("review_id", "_last.*", "_first.*")


def apply_review_batches(
    facts: DataFrame,
    updates: DataFrame,
    banks: DataFrame,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    violations: DataFrame | None = None,
) -> DataFrame:
    """The fact table after applying every load batch in batch_id order.

    A batch with any violation is rejected whole; accepted batches merge as in
    upsert_reviews. Equivalent to applying them one by one, computed in one pass.
    """
    violations = violations if violations is not None else constraint_violations(updates, banks)
    accepted = accepted_batches(prepare_updates(updates), violations)
    return upsert_reviews(facts, fold_batches(accepted), load_ts)


def backfill_analysis(facts: DataFrame) -> DataFrame:
    """Score the facts without a sentiment label and tag those without themes.

    The two gaps are filled independently; whatever is stored stays, empty theme lists and
    missing scores of labelled facts included. A second run changes nothing.
    """
    stored = facts.withColumnsRenamed({"sentiment_label": "_label", "sentiment_score": "_score", "themes": "_themes"})
    found = tag_themes(lexicon_sentiment(stored, text_col="review_text"), text_col="review_text")
    score = F.when(F.col("_label").isNull(), score_to_decimal(F.col("sentiment_score"))).otherwise(F.col("_score"))
    filled = {
        "sentiment_score": score,
        "sentiment_label": F.coalesce("_label", "sentiment_label"),
        "themes": F.coalesce("_themes", "themes"),
    }
    return found.withColumns(filled).select(*facts.columns)


def analysis_coverage(facts: DataFrame) -> DataFrame:
    """Facts per bank, and how many have a label and a theme."""
    return facts.groupBy("bank_id").agg(
        F.count("*").alias("n_facts"),
        F.count("sentiment_label").alias("n_labelled"),
        F.count_if(F.size("themes") > 0).alias("n_themed"),
    )


def rekey_facts(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """One fact per bank name and text, under its stable id, with the ids it had before.

    Facts of one bank and text are copies; the newest one (by `created_at`, then the old
    id) gives all other columns. Facts whose bank is not in `banks` are left out.
    """
    named = facts.join(banks.select("bank_id", "bank_name"), "bank_id")
    others = [c for c in facts.columns if c not in ("review_id", "review_text")]
    newest = F.max_by(F.struct(*others), F.struct("created_at", "review_id"))
    merged = named.groupBy("bank_name", "review_text").agg(
        newest.alias("_newest"), F.sort_array(F.collect_set("review_id")).alias("old_ids")
    )
    rekeyed = merged.select(stable_review_id("bank_name", "review_text").alias("review_id"), "review_text", "_newest.*", "old_ids")
    return rekeyed.select(*facts.columns, "old_ids")
