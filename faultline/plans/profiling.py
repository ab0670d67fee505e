"""Profiles of the incident tables and of each cleaning step.

These jobs answer the questions a data team asks before training: what codes
occur and which are valid, how many lines each file carries, which report
numbers repeat, how long narratives are, how many rows each cleaning step
keeps, and why each rejected line was dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.functions.text import is_numeric_only, null_if_blank, null_if_missing_token
from faultline.operators import profiling as PR
from faultline.operators.sizing import bounded_values, broadcast_if_small
from faultline.operators.stacking import add_row_ordinal
from faultline.plans import records as R
from faultline.sources.tables import write_table
from faultline.sources.workspace import run_dir, stored_copy

# Why a line does not reach the corpus, in the order the rules apply.
REJECT_REASONS = (
    "duplicate_report",
    "missing_code",
    "invalid_code",
    "non_maintenance_code",
    "missing_text",
    "rare_label",
)

FUNNEL_STEPS = (
    (1, "collect_records"),
    (2, "dedupe_keep_first"),
    (3, "blank_to_null"),
    (4, "semi_join_codes"),
    (5, "drop_null_rows"),
    (6, "filter_codes"),
    (7, "select_text_label"),
    (8, "fill_nulls"),
    (9, "drop_sentinel_text"),
    (10, "drop_rare_labels"),
    (11, "numeric_only_texts"),
)


def code_dictionary_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes of the code dictionary, NULL included."""
    return PR.distinct_values(R.code_dictionary(spark, tables_dir), "code")


def cause_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw cause code, largest first, NULL excluded."""
    return PR.value_counts(R.unnumbered_lines(spark, tables_dir), P.CAUSE_CODE)


def extract_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the maintenance extract."""
    return PR.null_counts(R.maintenance_extract(spark, tables_dir))


def first_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stacked lines in input order.

    The first n lines of the input order are numbered 0 to n-1, so a top-n
    over the unnumbered lines (n rows per task reach the final merge) gives
    them without numbering every line; only those n rows are then ranked.
    """
    lines = R.unnumbered_lines(spark, tables_dir)
    order = [F.col(P.SOURCE_FILE), F.col(P.SOURCE_ROW), F.col(P.LINE_ID)]
    top = lines.orderBy(*order).limit(n)
    numbered = top.withColumn(P.ROW_ORD, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return numbered.select(P.ROW_ORD, P.LINE_ID, P.SOURCE_FILE, *R.record_columns(lines))


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's 0-based position by source file, then position in the file."""
    raw = R.raw_records(spark, tables_dir).select(P.LINE_ID, P.SOURCE_FILE, P.SOURCE_ROW)
    numbered = add_row_ordinal(raw, P.SOURCE_FILE, P.SOURCE_ROW, tiebreak_cols=(P.LINE_ID,), name=P.ROW_ORD)
    return numbered.select(P.LINE_ID, P.ROW_ORD)


def records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source file and how many record columns each file carries."""
    raw = R.raw_records(spark, tables_dir)
    return PR.columns_carried(raw, P.SOURCE_FILE, R.record_columns(raw))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers on two or more lines, with versions and files among the copies.

    Copies are counted over the unnumbered lines, so the text columns never
    cross a shuffle (versions travel as digests). Each repeated number's first
    line, the smallest (file, position, line_id), then takes its row_ord from a
    numbering of three narrow columns, joined on the unique line_id.
    """
    lines = R.unnumbered_lines(spark, tables_dir)
    position = F.struct(F.col(P.SOURCE_FILE), F.col(P.SOURCE_ROW), F.col(P.LINE_ID))
    dups = PR.duplicate_keys(lines, P.REPORT_NUMBER, position, R.record_columns(lines), P.SOURCE_FILE, "_first")
    numbers = row_ordinal(spark, tables_dir)
    joined = dups.withColumn(P.LINE_ID, F.col(f"_first.{P.LINE_ID}")).join(numbers, P.LINE_ID)
    return joined.select(
        P.REPORT_NUMBER, "n_lines", F.col(P.ROW_ORD).cast("long").alias("first_row_ord"), "n_versions", "n_files"
    )


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field in which a later line of a report number differs from the first, which alone is kept.

    Only lines of repeated numbers are compared. Each later line meets the one
    first line in a join that Spark can split, however many lines share a number.
    """
    stacked = R.collect_records(spark, tables_dir)
    number = F.col(P.REPORT_NUMBER)
    repeated = (
        stacked.where(number.isNotNull()).groupBy(P.REPORT_NUMBER)
        .agg(F.min(P.ROW_ORD).alias("kept_row_ord"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    lines = stored_copy(stacked.join(repeated, P.REPORT_NUMBER))
    columns = [c for c in R.record_columns(stacked) if c != P.REPORT_NUMBER]
    first = lines.where(F.col(P.ROW_ORD) == F.col("kept_row_ord")).select(P.REPORT_NUMBER, F.struct(*columns).alias("kept"))
    pairs = lines.where(F.col(P.ROW_ORD) > F.col("kept_row_ord")).join(first, P.REPORT_NUMBER)
    fields = F.array(*[F.struct(F.lit(c).alias("column"), F.col("kept")[c].alias("kept_value"), F.col(c).alias("revised_value")) for c in columns])
    revised = F.filter(fields, lambda f: ~f["kept_value"].eqNullSafe(f["revised_value"]))
    return pairs.select(P.ROW_ORD, P.REPORT_NUMBER, "kept_row_ord", F.explode(revised).alias("f")).select(
        P.ROW_ORD, "f.column", P.REPORT_NUMBER, "kept_row_ord", "f.kept_value", "f.revised_value"
    )


def code_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw cause code (NULL included) with its count, dictionary and maintenance status."""
    stacked = R.unnumbered_lines(spark, tables_dir)
    counts = stacked.groupBy(F.col(P.CAUSE_CODE).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    dictionary = (
        R.code_dictionary(spark, tables_dir)
        .where(F.col("code").isNotNull())
        .select(F.col("code").alias("_code"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = counts.join(broadcast_if_small(dictionary), F.col("code") == F.col("_code"), "left")
    return joined.select(
        "code",
        F.col("n").cast("long"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_dictionary"),
        F.coalesce(F.col("code").isin(list(P.MAINTENANCE_CODES)), F.lit(False)).alias("maintenance"),
    )


def narrative_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: narrative length in words and characters, and rows over the model's word room."""
    return PR.text_length_profile(R.labelled_corpus(spark, tables_dir))


def approx_distinct_report_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct report numbers per source file (HyperLogLog++, 1% relative error)."""
    raw = R.raw_records(spark, tables_dir).select(
        P.SOURCE_FILE, null_if_missing_token(F.col(P.REPORT_NUMBER)).alias(P.REPORT_NUMBER)
    )
    return PR.approx_distinct_by(raw, P.SOURCE_FILE, P.REPORT_NUMBER)


def narrative_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of corpus narrative length."""
    return PR.length_quantiles(R.labelled_corpus(spark, tables_dir), "text", (0.5, 0.9, 0.99, 0.999))


# ---------------------------------------------------------------- line fates


def first_rule_frame(stacked: DataFrame, codes: DataFrame) -> DataFrame:
    """Every stacked line with the first rule before the rare-label rule that rejects it.

    The first line per report number is found by a partial-then-final
    aggregate of (report number, position) and marked through a join on the
    unique line_id, so a report number held by many lines never gathers them
    in one task. The position is row_ord when the lines are numbered, else
    (source file, position in file, line_id), the order row_ord numbers. The
    narrative is reduced to two flags (missing, numeric-only) before the join,
    so no text crosses the shuffle.
    """
    if P.ROW_ORD in stacked.columns:
        position = F.struct(F.col(P.ROW_ORD), F.col(P.LINE_ID))
    else:
        position = F.struct(F.col(P.SOURCE_FILE), F.col(P.SOURCE_ROW), F.col(P.LINE_ID))
    firsts = stacked.groupBy(P.REPORT_NUMBER).agg(F.min(position).alias("_p")).select(
        F.col(f"_p.{P.LINE_ID}").alias(P.LINE_ID), F.lit(True).alias("_first")
    )
    dictionary = (
        codes.where(F.col("code").isNotNull()).select(F.col("code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    )
    code = null_if_blank(F.col(P.CAUSE_CODE))
    text = F.coalesce(null_if_blank(F.col(P.NARRATIVE)), F.lit(P.FILL_SENTINEL))
    numbered = [P.ROW_ORD] if P.ROW_ORD in stacked.columns else []
    lines = (
        stacked.select(
            *numbered,
            P.LINE_ID,
            code.alias("_label"),
            (text == F.lit(P.FILL_SENTINEL)).alias("_no_text"),
            is_numeric_only(text).alias("_numeric"),
        )
        .join(firsts, P.LINE_ID, "left")
        .join(broadcast_if_small(dictionary), F.col("_label") == F.col("_code"), "left")
    )
    reason = (
        F.when(F.col("_first").isNull(), F.lit("duplicate_report"))
        .when(F.col("_label").isNull(), F.lit("missing_code"))
        .when(F.col("_known").isNull(), F.lit("invalid_code"))
        .when(~F.col("_label").isin(list(P.MAINTENANCE_CODES)), F.lit("non_maintenance_code"))
        .when(F.col("_no_text"), F.lit("missing_text"))
    )
    return lines.select(*numbered, P.LINE_ID, "_label", "_numeric", reason.alias("reason"))


def judged_lines_frame(stacked: DataFrame, codes: DataFrame) -> DataFrame:
    """Every stacked line with ``reason``: the first rule that rejects it, NULL if it is kept."""
    judged = first_rule_frame(stacked, codes)
    survivors = judged.where(F.col("reason").isNull()).groupBy("_label").agg(F.count(F.lit(1)).alias("_n"))
    # Surviving labels are maintenance codes: a bounded table, broadcast back.
    rare = survivors.where(F.col("_n") < 2).select(F.col("_label").alias("_rare"), F.lit(True).alias("_is_rare"))
    marked = judged.join(F.broadcast(rare), F.col("_label") == F.col("_rare"), "left")
    rare_rule = F.col("reason").isNull() & F.col("_is_rare").isNotNull()
    return marked.withColumn("reason", F.when(rare_rule, F.lit("rare_label")).otherwise(F.col("reason"))).drop(
        "_rare", "_is_rare"
    )


def judged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its fate; lines are judged unnumbered and take row_ord from a narrow numbering."""
    judged = judged_lines_frame(R.unnumbered_lines(spark, tables_dir), R.code_dictionary(spark, tables_dir))
    numbers = row_ordinal(spark, tables_dir)
    return judged.join(numbers, P.LINE_ID).select(P.ROW_ORD, *judged.columns)


def quarantine_rejected_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line that does not reach the corpus, with the first rule that rejected it; written."""
    out = out_dir or run_dir(spark, "quarantine_rejected_records")
    rejected = judged_lines(spark, tables_dir).where(F.col("reason").isNotNull()).select(P.ROW_ORD, P.LINE_ID, "reason")
    return write_table(rejected, f"{out}/rejected")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step, from raw lines to the labelled corpus.

    One aggregate over the lines: per first failing rule and label, the line
    count and the numeric-only texts. That table has a few rows per
    maintenance code; the rare-label rule and the step counts follow from it.
    """
    judged = first_rule_frame(R.unnumbered_lines(spark, tables_dir), R.code_dictionary(spark, tables_dir))
    label = F.when(F.col("reason").isNull(), F.col("_label"))
    per = judged.groupBy("reason", label.alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("reason").isNull() & F.col("_numeric"), 1)).alias("numeric"),
    )
    rows = bounded_values(per.select(F.struct("reason", "label", "n", "numeric").alias("r")), "r", 10_000)
    by_reason: dict = {}
    numeric = 0
    for reason, label_value, n, num in rows:
        if reason is None and int(n) < 2:
            reason = "rare_label"
        by_reason[reason] = by_reason.get(reason, 0) + int(n)
        if reason is None:
            numeric += int(num)
    left = sum(by_reason.values())
    counts = {1: left}
    left -= by_reason.get("duplicate_report", 0)
    counts[2] = counts[3] = left
    left -= by_reason.get("missing_code", 0) + by_reason.get("invalid_code", 0)
    counts[4] = counts[5] = left
    left -= by_reason.get("non_maintenance_code", 0)
    counts[6] = counts[7] = counts[8] = left
    left -= by_reason.get("missing_text", 0)
    counts[9] = left
    left -= by_reason.get("rare_label", 0)
    counts[10] = left
    counts[11] = numeric
    return spark.createDataFrame(
        [(no, name, counts[no]) for no, name in FUNNEL_STEPS], "step_no int, step string, n_rows long"
    )


def event_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: event dates missing, malformed, before, inside or after the file's period.

    A file named ``..._<first year>_<last year>.csv`` covers those years; a
    report whose event date falls in an earlier year was filed late. A date is
    well formed when it is eight digits naming a real calendar day.
    """
    stacked = R.unnumbered_lines(spark, tables_dir)
    c8 = F.col("c8")
    parsed = F.when(c8.rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(c8, F.lit("yyyyMMdd")))
    year = F.year(parsed)
    first = F.regexp_extract(F.col(P.SOURCE_FILE), r"_(\d{4})_(\d{4})\.", 1).try_cast("int")
    last = F.regexp_extract(F.col(P.SOURCE_FILE), r"_(\d{4})_(\d{4})\.", 2).try_cast("int")
    lines = stacked.select(P.SOURCE_FILE, c8.isNull().alias("missing"), parsed.alias("d"), year.alias("y"), first.alias("f"), last.alias("l"))
    valid = F.col("d").isNotNull()
    return lines.groupBy(P.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("missing"), 1)).alias("n_missing"),
        F.count(F.when(~F.col("missing") & ~valid, 1)).alias("n_malformed"),
        F.count(F.when(valid & (F.col("y") < F.col("f")), 1)).alias("n_late"),
        F.count(F.when(valid & (F.col("y") >= F.col("f")) & (F.col("y") <= F.col("l")), 1)).alias("n_in_period"),
        F.count(F.when(valid & (F.col("y") > F.col("l")), 1)).alias("n_after"),
    )


def label_mix_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: corpus rows per label and their share of the file's corpus rows.

    The files are consecutive five-year periods, so this shows how the mix of
    maintenance causes drifts over time, which random splits average away.
    Corpus rows find their file through the row number, a key unique on both
    sides of the join; the share is a window over the aggregated counts, one
    row per file and label.
    """
    corpus = R.labelled_corpus(spark, tables_dir).select("id", "label")
    files = R.stacked_records(spark, tables_dir).select(F.col(P.ROW_ORD).alias("id"), P.SOURCE_FILE)
    counts = corpus.join(files, "id").groupBy(P.SOURCE_FILE, "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(P.SOURCE_FILE))
    return counts.select(P.SOURCE_FILE, "label", F.col("n").cast("long"), (F.col("n") / total).alias("share"))
