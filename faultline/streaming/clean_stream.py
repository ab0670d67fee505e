"""Cleaning incident records that arrive as a stream of source files.

A Structured Streaming query reads Parquet files from a landing folder, one
file per micro-batch in arrival order, and processes each micro-batch with
``foreachBatch``:

1. number the batch's lines after all lines of earlier batches (row_ord);
2. keep the first line per report number within the batch (a ranking window
   with a per-partition limit, so a hot report number is cut down before the
   shuffle);
3. drop report numbers seen in earlier batches (an anti join against the
   seen-numbers state, NULL matching NULL);
4. apply the cleaning rules (blank cells to NULL, dictionary codes only,
   code present) to the new first lines;
5. write the kept rows and the batch's new report numbers into fresh attempt
   folders and commit them together.

The seen-numbers table is the state kept across batches: a line whose report
number was seen earlier never appears, even if that first line was rejected.
Rows once committed are never withdrawn. A file that arrives after lines that
come later in input order stops the query, as its lines would get wrong numbers. After a restart from the query's
checkpoint, a batch already committed is skipped and a half-written one is
redone, so the final table equals the batch cleaning job exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.operators import cleaning as C
from faultline.operators.sizing import bounded_values
from faultline.sources.commit_log import CommitLog


def _clean_batch(batch: DataFrame, batch_id: int, log: CommitLog, codes, stack_lines) -> None:
    name = f"{batch_id:012d}"
    commits = log.committed()
    if name in commits:
        return
    offset = sum(int(c["n_lines"]) for b, c in commits.items() if b < name)
    batch.persist()
    place = F.struct(P.SOURCE_FILE, P.SOURCE_ROW)
    n_lines, start, end = batch.agg(F.count(F.lit(1)), F.min(place), F.max(place)).first()
    committed = max(((c["last_file"], c["last_line"]) for b, c in commits.items() if b < name and c["last_file"]), default=None)
    if start and committed and tuple(start) <= committed:
        batch.unpersist()
        raise ValueError(f"lines from {tuple(start)} on arrived after those up to {committed}, which come later")
    stacked = stack_lines(batch, offset)
    first = C.dedupe_keep_first(stacked, [P.REPORT_NUMBER], P.ROW_ORD)
    seen = log.read_committed("seen")
    if seen is not None:
        # The lines lie by report number already, and an equality leaves them there; a null-safe one would shuffle them again.
        if not seen.where(F.col(P.REPORT_NUMBER).isNull()).isEmpty():
            first = first.where(F.col(P.REPORT_NUMBER).isNotNull())
        first = first.join(seen, P.REPORT_NUMBER, "left_anti")
    attempt = log.new_attempt()
    first = first.persist()
    blanked = C.blank_to_null(first, [c for c in first.columns if P.is_record_column(c)])
    # A short dictionary is an exact, non-null list, so membership is a literal
    # filter; a long one stays a table and membership a semi join.
    if isinstance(codes, DataFrame):
        known = C.semi_join_codes(blanked, codes, P.CAUSE_CODE)
    else:
        known = C.filter_codes(blanked, P.CAUSE_CODE, codes)
    kept = C.drop_null_rows(known, [P.CAUSE_CODE])
    kept.write.parquet(log.attempt_path(name, attempt, "data"))
    first.select(P.REPORT_NUMBER).write.parquet(log.attempt_path(name, attempt, "seen"))
    log.commit(name, batch_id, n_lines, attempt, last=end and tuple(end))
    first.unpersist()
    batch.unpersist()


def clean_stream(
    spark: SparkSession,
    landing_dir: str,
    schema,
    codes: DataFrame,
    out_root: str,
    stack_lines,
    files_per_batch: int = 1,
    max_listed_codes: int = 100_000,
) -> DataFrame:
    """Run the stream over every file now in ``landing_dir`` and return the cleaned table.

    ``stack_lines(lines, offset)`` numbers a batch's lines from ``offset``.
    The query checkpoints under ``out_root/_checkpoint``; calling again with
    the same ``out_root`` resumes from it. A dictionary of up to
    ``max_listed_codes`` codes is applied as a literal list, a longer one as a
    semi join.
    """
    log = CommitLog(spark, out_root)
    code_list = bounded_values(
        codes.where(F.col("code").isNotNull()).select("code").distinct(), "code", max_listed_codes
    )
    if code_list is None:
        code_list = codes
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _clean_batch(df, bid, log, code_list, stack_lines))
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cleaned = log.read_committed("data")
    if cleaned is None:
        return spark.createDataFrame([], schema)
    return cleaned
