"""Load ledgers: which files and days were loaded, and audits of the landed tables.

A file or day counts as loaded once its ledger row exists; the ledger is written after
the rows are landed, so raw rows without a ledger row belong to a crashed load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.selection import folder_of


def unseen_files(files: DataFrame, ledger: DataFrame, env: str) -> DataFrame:
    """Files whose name has no ledger row for ``env`` (names compare exactly)."""
    logged = ledger.where(F.col("env") == env).select("file_name")
    return files.join(logged, "file_name", "left_anti").select(*files.columns)


def unseen_dates(spine: DataFrame, ledger: DataFrame, env: str) -> DataFrame:
    """Days of ``spine`` (column ``snapshot_date``) with no ledger row for ``env``."""
    logged = ledger.where(F.col("env") == env).select("snapshot_date")
    return spine.join(logged, "snapshot_date", "left_anti").select(*spine.columns)


def date_spine(spark, start: str, end: str) -> DataFrame:
    """One row per day of the inclusive range ``[start, end]``, column ``snapshot_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("snapshot_date")
    )


def ledger_count(ledger: DataFrame) -> DataFrame:
    """Ledger rows per ``(file_name, env)``; a file retried under a second batch counts 2."""
    return ledger.groupBy("file_name", "env").agg(F.count(F.lit(1)).alias("n"))


def file_ledger_rows(loaded: DataFrame, run_at: Column, env: str, batch_id: Column | str) -> DataFrame:
    """One ledger row per loaded file (columns ``path``, ``file_name``, ``modified_at``)."""
    batch = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    return loaded.select(
        F.col("modified_at").alias("file_last_modified_timestamp"),
        run_at.alias("current_time_utc"),
        F.lit(env).alias("env"),
        batch.alias("batch_id"),
        folder_of(F.col("path")).alias("folder_name"),
        "file_name",
    )


def date_ledger_rows(days: DataFrame, run_at: Column, env: str, batch_id: str) -> DataFrame:
    """One ledger row per loaded day (column ``snapshot_date``), sharing the run's batch."""
    return days.select(
        run_at.alias("current_timestamp_utc"),
        F.lit(env).alias("env"),
        F.lit(batch_id).alias("batch_id"),
        "snapshot_date",
    )


def visible_rows(raw: DataFrame, ledger: DataFrame, env: str) -> DataFrame:
    """Landed rows whose ``(batch_id, source_file)`` is logged for ``env``; crashed loads hide."""
    logged = (
        ledger.where(F.col("env") == env)
        .select("batch_id", F.col("file_name").alias("source_file"))
        .distinct()
    )
    return raw.join(logged, ["batch_id", "source_file"], "left_semi")


def load_summary(raw: DataFrame) -> DataFrame:
    """Per landed load ``(batch_id, source_file)``: its row count and first load stamp."""
    return raw.groupBy("batch_id", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("last_updated_datetime").alias("loaded_at")
    )


def crashed_loads(raw_tables: Mapping[str, DataFrame], ledger: DataFrame, env: str = "prod") -> DataFrame:
    """Loads present in the raw tables but missing from the ledger of ``env``.

    Each raw table is first reduced to one row per load, so only those small summaries
    meet the ledger.
    """
    logged = ledger.where(F.col("env") == env).select("batch_id", F.col("file_name").alias("source_file")).distinct()
    parts = [
        load_summary(df).join(logged, ["batch_id", "source_file"], "left_anti").select(
            F.lit(name).alias("raw_table"), "batch_id", "source_file", "rows", "loaded_at"
        )
        for name, df in raw_tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_ledger(ledger: DataFrame, files: DataFrame, raw_tables: Mapping[str, DataFrame], env: str = "prod") -> DataFrame:
    """Audit each ledger entry of ``env`` against the landing folder and the raw tables.

    ``in_folder``: a delivered file has the name. ``raw_rows``: landed rows of the entry's
    ``(batch_id, file_name)``. ``mtime_matches``: some delivered file of that name has the
    logged mtime (NULL when not in the folder).
    """
    entries = ledger.where(F.col("env") == env)
    counts = None
    for df in raw_tables.values():
        part = df.groupBy("batch_id", F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("batch_id", "file_name").agg(F.sum("n").alias("raw_rows"))
    folder = files.groupBy("file_name").agg(F.collect_set("modified_at").alias("_mtimes"))
    out = entries.join(folder, "file_name", "left").join(counts, ["batch_id", "file_name"], "left")
    in_folder = F.col("_mtimes").isNotNull()
    return out.select(
        "file_name",
        "batch_id",
        "folder_name",
        in_folder.alias("in_folder"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.when(in_folder, F.array_contains("_mtimes", F.col("file_last_modified_timestamp"))).alias("mtime_matches"),
    )
