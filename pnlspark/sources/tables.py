"""Reading the journal's input tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pnlspark.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame, with the table's known schema if any."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class JournalTables:
    """The tables of an installation, read lazily from ``root``.

    - ``uploads``: one row per uploaded export file.
    - ``export_lines``: raw text lines of exports not yet loaded.
    - ``trade_exports``: export rows already split into typed fields.
    - ``strategy_slots``: saves of an account's four strategy names.
    - ``trade_edits``: table-grid edits, one row per edited trade row.
    - ``accounts``: the broker accounts.

    Line and export tables hold every (file_id, line_no) once, so they are read as they
    are and steps that look at single rows scan only the columns they need.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._memo: dict = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "JournalTables":
        """Tables given as DataFrames (e.g. one micro-batch's uploads and lines) instead
        of read from a folder; tables not given cannot be used."""
        obj = cls(spark, root="")
        for name, df in frames.items():
            obj.__dict__[name] = df
        if "trade_exports" in frames and "trade_exports_raw" not in frames:
            obj.__dict__["trade_exports_raw"] = frames["trade_exports"]
        return obj

    def memo(self, key: str, build):
        """A derived result computed once per instance (``build()`` on first use)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def uploads(self) -> DataFrame:
        return self._read("uploads")

    @cached_property
    def upload_count(self) -> int:
        """Rows of ``uploads`` (from Parquet footers): a bound on every per-upload table."""
        return self.uploads.count()

    @cached_property
    def export_lines(self) -> DataFrame:
        return self._read("export_lines")

    @cached_property
    def trade_exports(self) -> DataFrame:
        """Export rows, one per file_id and line_no."""
        return self._read("trade_exports")

    @cached_property
    def trade_exports_raw(self) -> DataFrame:
        """Export rows as stored, for steps that collapse copies themselves."""
        return self._read("trade_exports")

    @cached_property
    def strategy_slots(self) -> DataFrame:
        return self._read("strategy_slots")

    @cached_property
    def trade_edits(self) -> DataFrame:
        return self._read("trade_edits")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")
