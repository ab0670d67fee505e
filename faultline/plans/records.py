"""Raw incident records to a labelled ``(id, text, label)`` corpus.

The stages follow the order the data needs: stack the period files and number
their lines, de-duplicate by report number, null blank cells, keep records
whose cause code is in the code dictionary, keep maintenance codes, project
the narrative and label, fill and drop missing text, and drop labels seen
once. Each ``*_job``-style function reads a folder of Parquet tables and
returns a DataFrame; functions ending in ``_frame`` work on DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.operators import cleaning as C
from faultline.operators.stacking import add_row_ordinal, number_lines, union_by_name
from faultline.sources.batch_ingest import collect_in_batches
from faultline.sources.csv_files import read_csv, read_csv_lines, write_csv
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir, stable_dir, stored_copy

RAW_TABLE = "incident_reports"
CODED_TABLE = "coded_reports"  # the same columns, with narratives that tell the cause code
CODES_TABLE = "code_dictionary"


def record_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if P.is_record_column(c)]


# ---------------------------------------------------------------- frames


def stack_records_frame(raw: DataFrame) -> DataFrame:
    """Stacked raw lines: missing tokens nulled in every ``c`` column and ``row_ord`` added.

    Input order is (source file, position in file); the file names sort
    chronologically. Output columns: row_ord, line_id, src_file, then the
    ``c`` columns in table order.
    """
    cols = record_columns(raw)
    nulled = C.null_missing_tokens(raw, cols)
    numbered = number_lines(nulled, P.SOURCE_FILE, P.SOURCE_ROW, tiebreak_cols=(P.LINE_ID,), name=P.ROW_ORD)
    return numbered.select(P.ROW_ORD, P.LINE_ID, P.SOURCE_FILE, *cols)


def clean_records_frame(stacked: DataFrame, codes: DataFrame) -> DataFrame:
    """First line per report number, blanks nulled, dictionary codes only, code present.

    De-duplication runs first, so a rejected first line hides later copies.
    """
    first = C.dedupe_keep_first(stacked, [P.REPORT_NUMBER], P.ROW_ORD)
    blanks = C.blank_to_null(first, record_columns(first))
    known = C.semi_join_codes(blanks, codes, P.CAUSE_CODE)
    return C.drop_null_rows(known, [P.CAUSE_CODE])


def extract_maintenance_frame(cleaned: DataFrame) -> DataFrame:
    """Maintenance-coded records projected to row_ord and the 33 label and text columns."""
    maint = C.filter_codes(cleaned, P.CAUSE_CODE, P.MAINTENANCE_CODES)
    return C.keep_columns(maint, (P.ROW_ORD,) + P.EXTRACT_COLUMNS)


def text_label_frame(extract: DataFrame) -> DataFrame:
    return C.select_text_label(extract, P.NARRATIVE, P.CAUSE_CODE, P.ROW_ORD)


def corpus_before_rare_frame(extract: DataFrame) -> DataFrame:
    """(id, text, label) with missing values filled and sentinel text dropped."""
    filled = C.fill_nulls(text_label_frame(extract), P.FILL_SENTINEL, ["text", "label"])
    return C.drop_sentinel_text(filled, P.FILL_SENTINEL)


# Labels are maintenance codes or the fill sentinel: a list known in advance.
LABEL_BOUND = len(P.MAINTENANCE_CODES) + 1


def rare_labels_dropped_frame(corpus: DataFrame) -> DataFrame:
    """``corpus`` without the rows whose label occurs only once in it."""
    return C.drop_rare_labels(corpus, "label", 2, label_bound=LABEL_BOUND)


def labelled_corpus_frame(extract: DataFrame) -> DataFrame:
    """The labelled corpus: filled, sentinel text dropped, labels seen once dropped."""
    return rare_labels_dropped_frame(corpus_before_rare_frame(extract))


# ---------------------------------------------------------------- readers


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def code_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CODES_TABLE)


def stacked_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked, numbered lines as a lazy plan (nothing written)."""
    return stack_records_frame(raw_records(spark, tables_dir))


def unnumbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked lines without ``row_ord``: the same rows and values.

    Profiles that count lines rather than order them read this, so they skip
    the shuffle that numbering takes.
    """
    raw = raw_records(spark, tables_dir)
    return C.null_missing_tokens(raw, record_columns(raw))


def cleaned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_records_frame(stacked_records(spark, tables_dir), code_dictionary(spark, tables_dir))


def maintenance_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_maintenance_frame(cleaned_records(spark, tables_dir))


def labelled_corpus(
    spark: SparkSession, tables_dir: str, reports: str = RAW_TABLE, columns: Sequence[str] = ("id", "text", "label")
) -> DataFrame:
    """The labelled corpus from the raw lines of table ``reports`` in one pass.

    The label count and the rows it filters both read the narrow rows of
    ``columns``, stored once, so the raw lines are de-duplicated and cleaned a
    single time however often the corpus is read after. Jobs that need no text
    leave it out.
    """
    cleaned = clean_records_frame(stack_records_frame(read_table(spark, tables_dir, reports)), code_dictionary(spark, tables_dir))
    before = stored_copy(corpus_before_rare_frame(extract_maintenance_frame(cleaned)).select(*columns))
    return rare_labels_dropped_frame(before)


# ---------------------------------------------------------------- jobs that write


def collect_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack the period files, number lines in input order and write the stacked table."""
    out = out_dir or run_dir(spark, "collect_records")
    return write_table(stacked_records(spark, tables_dir), f"{out}/stacked")


def clean_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stacked table, then the cleaned table; return the cleaned rows."""
    out = out_dir or run_dir(spark, "clean_records")
    stacked = collect_records(spark, tables_dir, out)
    cleaned = clean_records_frame(stacked, code_dictionary(spark, tables_dir))
    return write_table(cleaned, f"{out}/cleaned")


def extract_maintenance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stacked, cleaned and the 33-column maintenance extract; return the extract."""
    out = out_dir or run_dir(spark, "extract_maintenance")
    cleaned = clean_records(spark, tables_dir, out)
    return write_table(extract_maintenance_frame(cleaned), f"{out}/extract")


def build_labelled_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stage up to the labelled corpus; return the corpus."""
    out = out_dir or run_dir(spark, "build_labelled_corpus")
    extract = extract_maintenance(spark, tables_dir, out)
    return write_table(labelled_corpus_frame(extract), f"{out}/corpus")


# Lines of CSV files are placed by their bytes, and numbered within so many.
CSV_BLOCK = 1 << 27


def collect_csv_files(spark: SparkSession, paths: Sequence[str], out_dir: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Stack headed CSV files in the order of ``paths``, number their lines and write the stacked table.

    Columns are matched by name, so files may order them differently or lack some.
    The table has every known record column, also one that no file holds.
    """
    out = out_dir or run_dir(spark, "collect_csv_files")
    lines = union_by_name([read_csv_lines(spark, path, encoding).withColumn("_file", F.lit(i)) for i, path in enumerate(paths)])
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in P.RECORD_COLUMNS if c not in lines.columns})
    columns = sorted(record_columns(lines), key=lambda c: int(c[1:]))
    numbered = add_row_ordinal(lines, "_file", "_line", name=P.ROW_ORD, block_rows=CSV_BLOCK)
    return write_table(numbered.select(P.ROW_ORD, P.SOURCE_FILE, *columns), f"{out}/stacked")


def clean_csv_files(
    spark: SparkSession, paths: Sequence[str], codes: DataFrame, out_dir: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Cleaned records from headed CSV files; ``codes`` lists the valid cause codes in ``code``."""
    out = out_dir or run_dir(spark, "clean_csv_files")
    stacked = collect_csv_files(spark, paths, out, encoding)
    return write_table(clean_records_frame(stacked, codes), f"{out}/cleaned")


# ---------------------------------------------------------------- single steps


def records_first_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines with only the first line per report number."""
    return C.dedupe_keep_first(stacked_records(spark, tables_dir), [P.REPORT_NUMBER], P.ROW_ORD)


def records_blanks_nulled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines with empty and white-space-only cells made NULL."""
    return C.blank_to_null(stacked_records(spark, tables_dir))


def records_with_known_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines whose cause code is in the code dictionary."""
    return C.semi_join_codes(
        stacked_records(spark, tables_dir), code_dictionary(spark, tables_dir), P.CAUSE_CODE
    )


def records_with_cause_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines that have a cause code."""
    return C.drop_null_rows(stacked_records(spark, tables_dir), [P.CAUSE_CODE])


def records_with_maintenance_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines whose cause code is one of the maintenance codes."""
    return C.filter_codes(stacked_records(spark, tables_dir), P.CAUSE_CODE, P.MAINTENANCE_CODES)


def records_extract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines projected to row_ord and the extract columns (an absent name is ignored)."""
    return C.keep_columns(
        stacked_records(spark, tables_dir), (P.ROW_ORD,) + P.EXTRACT_COLUMNS + ("c999",)
    )


def extract_text_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintenance extract as (id, text, label)."""
    return text_label_frame(maintenance_extract(spark, tables_dir))


def text_label_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, text, label) with NULL text and label replaced by the sentinel."""
    return C.fill_nulls(extract_text_label(spark, tables_dir), P.FILL_SENTINEL, ["text", "label"])


def text_label_without_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled (id, text, label) without rows whose text is the sentinel."""
    return C.drop_sentinel_text(text_label_filled(spark, tables_dir), P.FILL_SENTINEL)


def text_label_without_rare_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus: the step that drops labels seen on one row only."""
    return labelled_corpus(spark, tables_dir)


def narratives_without_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready labelled narratives without numeric-only texts."""
    return C.drop_numeric_text(read_table(spark, tables_dir, "labelled_narratives"))


def usable_narratives_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many corpus narratives each cause code has after all cleaning."""
    corpus = corpus_before_rare_frame(maintenance_extract(spark, tables_dir))
    return C.label_counts(corpus).where(F.col("n") >= 2)


def restartable_collect(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Collect records file by file in few passes, resuming after a stop; equals collect_records.

    The output folder is the same for every run over the same tables, so a
    second run continues the first, and a run after completion only reads.
    """
    root = out_dir or stable_dir(spark, "restartable_collect", tables_dir)

    def stack(lines: DataFrame, offset: int) -> DataFrame:
        numbered = stack_records_frame(lines)
        return numbered.withColumn(P.ROW_ORD, (F.col(P.ROW_ORD) + F.lit(offset)).cast("long"))

    collected = collect_in_batches(raw_records(spark, tables_dir), root, stack, max_files)
    if collected is None:
        return spark.createDataFrame([], stack_records_frame(raw_records(spark, tables_dir)).schema)
    return collected


def csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned records as headed CSV with row_ord first, and read the files back."""
    out = out_dir or run_dir(spark, "csv_sink")
    cleaned = clean_records_frame(stacked_records(spark, tables_dir), code_dictionary(spark, tables_dir))
    write_csv(cleaned, f"{out}/cleaned_csv")
    return read_csv(spark, f"{out}/cleaned_csv", cleaned.schema, na_tokens=())
