"""File selection and load-ledger reports over the landing folder and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import ledger as ledgers
from landfall.operators import selection
from landfall.schemas import READERSHIP_CSV_COLUMNS
from landfall.tables import table

RUN_INSTANT = "2024-07-01 00:00:00"
RAW_TABLES = ("read_events_raw", "transaction_extract_raw", "action_extract_raw", "kpi_extract_raw")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file as a load run lists it: path, name and modification time."""
    return selection.file_manifest(table(spark, folder, "feed_files"))


def lookback_filter(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT) -> DataFrame:
    """Files inside their feed's lookback window before ``as_of``."""
    files = table(spark, folder, "feed_files")
    kept = selection.feed_lookback(files, selection.ts(as_of))
    return kept.select("file_id", "feed", "file_name", "modified_at")


def filename_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics feed's name-rule decision for each of its files."""
    files = table(spark, folder, "feed_files").where(F.col("feed") == "readership_csv_segment")
    return selection.filename_exclude(files).select("file_id", "file_name", "rejected")


def route_files(spark: SparkSession, folder: str, selector: str = "Actions") -> DataFrame:
    """Receivables files routed to their table for the run's selector."""
    files = table(spark, folder, "feed_files").where(F.col("path").startswith("landing/extracts/"))
    return selection.route_files(files, selector).select("file_id", "file_name", "target", "dedup_key")


def unseen_files(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Delivered files not yet logged for ``env``."""
    files = table(spark, folder, "feed_files").select("file_id", "path", "file_name", "modified_at")
    return ledgers.unseen_files(files, table(spark, folder, "file_ledger"), env).select(*files.columns)


def ledger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows per file name and environment."""
    return ledgers.ledger_count(table(spark, folder, "file_ledger"))


def raw_visible_rows(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Landed readership rows whose load is logged for ``env``."""
    raw = table(spark, folder, "read_events_raw")
    visible = ledgers.visible_rows(raw, table(spark, folder, "file_ledger"), env)
    return visible.select(*READERSHIP_CSV_COLUMNS, "last_updated_datetime", "batch_id", "source_file", "source_line")


def crashed_batches(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Loads in the raw tables that never reached the ledger."""
    raws = {name: table(spark, folder, name) for name in RAW_TABLES}
    return ledgers.crashed_loads(raws, table(spark, folder, "file_ledger"), env)


def ledger_reconciliation(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Each ledger entry of ``env`` checked against the landing folder and the raw tables."""
    raws = {name: table(spark, folder, name) for name in RAW_TABLES}
    return ledgers.reconcile_ledger(table(spark, folder, "file_ledger"), table(spark, folder, "feed_files"), raws, env)


def unseen_dates(spark: SparkSession, folder: str, start: str = "2024-01-01", end: str = "2024-06-29", env: str = "prod") -> DataFrame:
    """Report days of ``[start, end]`` not yet loaded for ``env``."""
    return ledgers.unseen_dates(ledgers.date_spine(spark, start, end), table(spark, folder, "date_ledger"), env)
