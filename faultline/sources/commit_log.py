"""A commit log that makes batch outputs exactly-once across restarts.

Each batch writes its data into a new attempt folder and then records a
commit row naming that folder. Readers take only committed attempts, the
newest commit per batch, so a batch cut off mid-write is simply redone into a
fresh folder and never read twice. Commit rows are one small JSON table per
batch; the log has one row per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch string, seq long, n_lines long, attempt string, first_row long, last_file string, last_line long, committed_at timestamp"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict] | None = None

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> dict[str, dict]:
        """Batch name -> its newest commit row (``seq``, ``n_lines``, ``attempt``, ``first_row``, ``last_file``, ``last_line``).

        The log is read from storage once per object; later commits made
        through the same object are added to that view.
        """
        if self._known is not None:
            return dict(self._known)
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_path}/*").collect()
        except AnalysisException:
            return {}
        out: dict[str, dict] = {}
        for r in sorted(rows, key=lambda r: (r.batch, r.committed_at, r.attempt)):
            out[r.batch] = r.asDict()
        self._known = out
        return dict(out)

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def attempt_path(self, batch: str, attempt: str, part: str = "data") -> str:
        return f"{self.root}/{part}/{batch}/{attempt}"

    def commit(self, batch: str, seq: int, n_lines: int, attempt: str, first_row: int = 0, last: tuple[str, int] | None = None) -> None:
        """Record ``attempt`` as the batch's data; ``last`` is the source file and position of its last line."""
        values = (batch, int(seq), int(n_lines), attempt, int(first_row), *(last or (None, None)))
        columns = COMMIT_SCHEMA.rsplit(",", 1)[0]
        row = self.spark.createDataFrame([values], columns).selectExpr("*", "current_timestamp() AS committed_at")
        row.coalesce(1).write.json(f"{self.commits_path}/{batch}-{attempt}")
        known = self.committed()
        known[batch] = dict(zip(("batch", "seq", "n_lines", "attempt", "first_row", "last_file", "last_line"), values))
        self._known = known

    def read_committed(self, part: str = "data") -> DataFrame | None:
        """All committed attempts of ``part`` as one table, or None before the first commit."""
        commits = self.committed()
        if not commits:
            return None
        paths = [self.attempt_path(b, c["attempt"], part) for b, c in sorted(commits.items())]
        return self.spark.read.parquet(*paths)
