"""Receivables models: staging, current state and type-2 history of the daily extracts.

Three extracts arrive per tenant and weekday: open items (Transaction), collection
actions (Actions) and KPIs. Staging keeps the first copy of each key per file load and
parses the extraction time strictly; current state is the newest row per business key;
history is the SCD2 table a daily snapshot builds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.hashing import row_hash
from landfall.functions.timestamps import parse_ts_strict
from landfall.operators import dedup, history
from landfall.schemas import (
    ACTION_COLUMNS,
    ACTION_KEY,
    ACTION_TRACKED,
    KPI_COLUMNS,
    KPI_KEY,
    LANDING_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTION_TRACKED,
)
from landfall.session import run_dir
from landfall.sources.delimited import read_header_csv
from landfall.storage import Warehouse
from landfall.tables import table

ACTION_MODEL = (*ACTION_COLUMNS, "last_updated_datetime")
TRANSACTION_MODEL = (TRANSACTION_KEY, "extraction_date", "technical_payment_center_code", "fields", "last_updated_datetime")
KPI_MODEL = (*KPI_COLUMNS, "last_updated_datetime")

# Cut-off of the history that the merge and change-detection reports start from.
HISTORY_CUTOFF = "2024-06-01 00:00:00"
# Instant of the point-in-time report.
AS_OF_INSTANT = "2024-04-01 00:00:00"
# Load-stamp split between previous current state and the new batch.
INCREMENTAL_SPLIT = "2024-06-01"


def pb_code(code: Column) -> Column:
    """The open-item filter: payment-centre code ends in ``-PB`` (case-sensitive; NULL fails)."""
    return F.coalesce(code.endswith("-PB"), F.lit(False))


# Collection actions -----------------------------------------------------------------


def typed_actions(raw: DataFrame) -> DataFrame:
    """Landed action rows with the extraction time parsed strictly and ``row_hash`` added."""
    return raw.select(
        parse_ts_strict(F.col("extraction_date")).alias("extraction_date"),
        *[c for c in ACTION_COLUMNS if c != "extraction_date"],
        *LANDING_COLUMNS,
        row_hash(ACTION_TRACKED).alias("row_hash"),
    )


def stage_actions(raw: DataFrame) -> DataFrame:
    """First copy of each ``(extraction_date, unique_action_code)`` text per file load, typed."""
    return typed_actions(dedup.keep_first_per_load(raw, ["extraction_date", ACTION_KEY]))


def current_actions(raw: DataFrame) -> DataFrame:
    """Newest row per action over all loads (NULL extraction time first), typed."""
    return dedup.current_state(typed_actions(raw), ACTION_KEY)


def actions_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging of the landed collection-action extracts."""
    return stage_actions(table(spark, folder, "action_extract_raw")).select(*ACTION_MODEL)


def actions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every collection action."""
    return current_actions(table(spark, folder, "action_extract_raw")).select(*ACTION_MODEL)


def action_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Change digest of every landed action row over its 17 tracked columns."""
    raw = table(spark, folder, "action_extract_raw")
    return raw.select("source_file", "batch_id", "source_line", ACTION_KEY, row_hash(ACTION_TRACKED).alias("row_hash"))


def actions_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Action history as daily snapshots build it, one merge per load batch in load order;
    written as a new table version and published as a view."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "actions-history"))
    hist = action_batch_history(table(spark, folder, "action_extract_raw"))
    out = wh.write_version("actions_history", hist)
    wh.publish_view("ACTIONS_HISTORY", "actions_history")
    return out


def action_batch_history(raw: DataFrame) -> DataFrame:
    """History as one snapshot per load batch builds it.

    Runs on typed landed rows: keeping the first copy per file load first would not
    change any pick, since the picks already prefer the newest load, then the smallest
    line, exactly the copy staging keeps. That saves a shuffle.
    """
    return history.replay_batches(typed_actions(raw), ACTION_KEY, ACTION_MODEL)


def action_backfill_history(raw: DataFrame, before: str | None = None) -> DataFrame:
    """History replayed extract by extract, optionally from extracts dated before ``before``
    (on typed landed rows, as in :func:`action_batch_history`)."""
    staged = typed_actions(raw)
    if before is not None:
        staged = staged.where(F.col("extraction_date") < F.lit(before).cast("timestamp_ntz"))
    return history.replay_extracts(staged, ACTION_KEY, ACTION_MODEL)


def actions_history_backfill(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Action history rebuilt from every extract (no lookback), written as a table."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "actions-backfill"))
    return wh.write_version("actions_history", action_backfill_history(table(spark, folder, "action_extract_raw")))


def scd2_merge(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge today's action current state into the history of extracts before the cut-off,
    written as a new history version."""
    raw = table(spark, folder, "action_extract_raw")
    wh = warehouse or Warehouse(spark, run_dir(spark, "actions-merge"))
    base = wh.write_version("actions_history", action_backfill_history(raw, HISTORY_CUTOFF))
    merged = history.merge_history(base, current_actions(raw), ACTION_KEY, ACTION_MODEL)
    return wh.write_version("actions_history", merged)


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each action key as new, changed, unchanged or absent against the open rows
    of the history of extracts before the cut-off."""
    raw = table(spark, folder, "action_extract_raw")
    open_rows = action_backfill_history(raw, HISTORY_CUTOFF)
    return history.detect_changes(open_rows, current_actions(raw), ACTION_KEY)


def history_as_of(spark: SparkSession, folder: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """State of every action at ``instant``, read from the replayed history."""
    hist = action_backfill_history(table(spark, folder, "action_extract_raw"))
    return history.as_of(hist, F.lit(instant).cast("timestamp_ntz")).select(*ACTION_MODEL, "valid_from")


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations of the replayed action history (none when it is sound)."""
    hist = action_backfill_history(table(spark, folder, "action_extract_raw"))
    return history.integrity_problems(hist, ACTION_KEY)


def incremental_current_state(
    spark: SparkSession, folder: str, split: str = INCREMENTAL_SPLIT, warehouse: Warehouse | None = None
) -> DataFrame:
    """Action current state from the previous state plus only the newly loaded rows.

    The previous state (rows stamped before ``split``) is written first, as a daily run
    finds it; the new version is the top row per key of that table and the new rows.
    """
    raw = table(spark, folder, "action_extract_raw")
    wh = warehouse or Warehouse(spark, run_dir(spark, "actions-current"))
    typed = typed_actions(raw)
    previous = wh.write_version("actions_current", dedup.current_state(typed.where(F.col("last_updated_datetime") < split), ACTION_KEY))
    new_rows = typed.where(F.col("last_updated_datetime") >= split)
    state = dedup.current_state(previous.unionByName(new_rows), ACTION_KEY)
    return wh.write_version("actions_current", state).select(*ACTION_MODEL)


# Open items ---------------------------------------------------------------------------


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Landed open-item rows as the staging model: key, parsed time, code, all 89 values."""
    return raw.select(
        TRANSACTION_KEY,
        parse_ts_strict(F.col("extraction_date")).alias("extraction_date"),
        "technical_payment_center_code",
        F.array(*[F.col(c) for c in TRANSACTION_COLUMNS]).alias("fields"),
        *LANDING_COLUMNS,
        row_hash(TRANSACTION_TRACKED).alias("row_hash"),
    )


def stage_transactions(raw: DataFrame) -> DataFrame:
    """First copy of each ``(extraction_date, item_technical_number)`` text per file load."""
    return typed_transactions(dedup.keep_first_of_wide(raw, ["extraction_date", TRANSACTION_KEY]))


def current_transactions(raw: DataFrame) -> DataFrame:
    """Newest row per item, kept only when that row's code ends in ``-PB``."""
    top = dedup.current_state(typed_transactions(raw), TRANSACTION_KEY)
    return top.where(pb_code(F.col("technical_payment_center_code")))


def transactions_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging of the landed open-item extracts."""
    return stage_transactions(table(spark, folder, "transaction_extract_raw")).select(*TRANSACTION_MODEL)


def transactions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the open items that sit in a ``-PB`` payment centre."""
    return current_transactions(table(spark, folder, "transaction_extract_raw")).select(*TRANSACTION_MODEL)


def transactions_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Open-item history as daily snapshots build it from the filtered current state;
    written as a new version and published as a view."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "transactions-history"))
    hist = transaction_batch_history(table(spark, folder, "transaction_extract_raw"))
    out = wh.write_version("transactions_history", hist)
    wh.publish_view("TRANSACTIONS_HISTORY", "transactions_history")
    return out


def transaction_batch_history(raw: DataFrame) -> DataFrame:
    """Open-item history as one snapshot per load batch builds it, from the ``-PB``
    current state (on typed landed rows, as in :func:`action_batch_history`)."""
    code = F.col("technical_payment_center_code")
    return history.replay_batches(typed_transactions(raw), TRANSACTION_KEY, TRANSACTION_MODEL, eligible=pb_code(code))


def transaction_backfill_history(raw: DataFrame) -> DataFrame:
    """Open-item history replayed extract by extract with the ``-PB`` filter per extract."""
    staged = typed_transactions(raw)
    return history.replay_extracts(staged, TRANSACTION_KEY, TRANSACTION_MODEL, eligible=pb_code(F.col("technical_payment_center_code")))


def transactions_history_backfill(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Open-item history rebuilt extract by extract with the ``-PB`` filter per extract."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "transactions-backfill"))
    return wh.write_version("transactions_history", transaction_backfill_history(table(spark, folder, "transaction_extract_raw")))


def transactions_pb_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose newest row left the ``-PB`` filter while an earlier row was in it."""
    typed = typed_transactions(table(spark, folder, "transaction_extract_raw")).where(F.col(TRANSACTION_KEY).isNotNull())
    rank = dedup.rank_struct()
    code = F.col("technical_payment_center_code")
    per_item = typed.groupBy(TRANSACTION_KEY).agg(
        F.max(F.struct(rank.alias("r"), code.alias("code"), F.col("extraction_date").alias("ext"))).alias("newest"),
        F.max(F.when(pb_code(code), F.struct(rank.alias("r"), F.col("extraction_date").alias("ext")))).alias("newest_pb"),
    )
    exits = per_item.where(~pb_code(F.col("newest.code")) & F.col("newest_pb").isNotNull())
    return exits.select(
        TRANSACTION_KEY,
        F.col("newest.code").alias("newest_code"),
        F.col("newest.ext").alias("newest_extraction_date"),
        F.col("newest_pb.ext").alias("last_pb_extraction_date"),
    )


def item_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """How long each open item stayed in each collection status. Neighbouring versions of the
    item's history with one status form a period; the last one has no end."""
    hist = transaction_backfill_history(table(spark, folder, "transaction_extract_raw"))
    status = F.get("fields", F.lit(TRANSACTION_COLUMNS.index("status_code"))).alias("status_code")
    versions = hist.select(TRANSACTION_KEY, "valid_from", "valid_to", status)
    in_order = Window.partitionBy(TRANSACTION_KEY).orderBy("valid_from")
    turned = ~F.col("status_code").eqNullSafe(F.lag("status_code").over(in_order))
    numbered = versions.withColumn("_turned", turned.cast("int")).withColumn("_period", F.sum("_turned").over(in_order))
    periods = numbered.groupBy(TRANSACTION_KEY, "_period").agg(
        F.min("valid_from").alias("started_at"),
        F.max_by("valid_to", "valid_from").alias("ended_at"),
        F.first("status_code").alias("status_code"),
        F.count(F.lit(1)).alias("versions"),
    )
    return periods.drop("_period").withColumn("days", F.timestamp_diff("DAY", F.col("started_at"), F.col("ended_at")))


def open_item_aging_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open items and the amount still due per extract day, buyer and lateness bucket, in the
    ``-PB`` payment centres. The newest row of an item on a day counts, so extracts that were sent
    again add nothing. A text that is no number adds no amount, but its item counts."""
    raw = table(spark, folder, "transaction_extract_raw")
    due = F.col("remaining_amount_in_accounting_currency_")
    amount = F.when(due.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), due.try_cast("decimal(38,6)"))
    items = raw.select(
        TRANSACTION_KEY, parse_ts_strict(F.col("extraction_date")).alias("extraction_date"), "technical_payment_center_code",
        "technical_buyer_code", "items_late_delays", amount.alias("amount"), *LANDING_COLUMNS,
    ).where(F.col(TRANSACTION_KEY).isNotNull() & F.col("extraction_date").isNotNull())
    newest = dedup.current_state(items.withColumn("extract_day", F.to_date("extraction_date")), TRANSACTION_KEY, within=["extract_day"])
    return newest.where(pb_code(F.col("technical_payment_center_code"))).groupBy("extract_day", "technical_buyer_code", "items_late_delays").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("amount_due"),
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First row in file order per extraction date and item, within each open-item file load."""
    raw = table(spark, folder, "transaction_extract_raw")
    first = dedup.keep_first_per_load(raw.select("source_file", "batch_id", "source_line", "extraction_date", TRANSACTION_KEY), ["extraction_date", TRANSACTION_KEY])
    return first


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every open-item row whose extraction date and item repeat within its file load."""
    raw = table(spark, folder, "transaction_extract_raw").select("source_file", "batch_id", "source_line", "extraction_date", TRANSACTION_KEY)
    return dedup.duplicate_rows(raw, ["extraction_date", TRANSACTION_KEY])


def dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per open-item file load: initial, duplicated, removed and final row counts."""
    raw = table(spark, folder, "transaction_extract_raw").select("source_file", "batch_id", "extraction_date", TRANSACTION_KEY)
    return dedup.dedup_stats(raw, ["extraction_date", TRANSACTION_KEY])


# KPIs -----------------------------------------------------------------------------------


def stage_kpis(raw: DataFrame) -> DataFrame:
    """First copy of each company per extraction-time text within a file load, as text."""
    return dedup.keep_first_per_load(raw, ["extraction_date", KPI_KEY])


def kpi_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Pass-through staging of the landed KPI extracts."""
    return stage_kpis(table(spark, folder, "kpi_extract_raw")).select(*KPI_MODEL)


def kpi_current(spark: SparkSession, folder: str) -> DataFrame:
    """Newest KPI row of every company over all extracts, values as delivered."""
    rows = table(spark, folder, "kpi_extract_raw").withColumn("_extracted", parse_ts_strict(F.col("extraction_date")))
    return dedup.current_state(rows, KPI_KEY, extraction="_extracted").select(*KPI_MODEL)


# Extract parsing reports ------------------------------------------------------------------


def csv_semicolon(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every delivered Actions extract that parses (quoted ``;`` CSV)."""
    files = table(spark, folder, "feed_files").where(F.col("feed") == "actions")
    rows, _ = read_header_csv(files, ACTION_COLUMNS, sep=";", quoted=True, receivables_names=True, fail_long=True)
    return rows.select("file_name", "source_line", *ACTION_COLUMNS)


def csv_unquoted_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every delivered Transaction extract (unquoted ``;`` text with a BOM)."""
    files = table(spark, folder, "feed_files").where(F.col("feed") == "transaction")
    rows, _ = read_header_csv(files, TRANSACTION_COLUMNS, sep=";", quoted=False, receivables_names=True, fail_long=True)
    return rows.select("file_name", "source_line", "extraction_date", TRANSACTION_KEY, F.array(*TRANSACTION_COLUMNS).alias("fields"))


def parse_ts_strict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed extraction-time text with its strictly parsed timestamp; any
    invalid text fails the job."""
    raw = table(spark, folder, "transaction_extract_raw").select(F.col("extraction_date").alias("raw")).distinct()
    return raw.select("raw", parse_ts_strict(F.col("raw")).alias("parsed"))


def history_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per extraction day of the replayed action history: versions opened, versions closed,
    and versions open at the end of the day.

    Versions are first counted per day (partial counts before the shuffle); the running
    open count is a cumulative sum over the small per-day table.
    """
    hist = action_backfill_history(table(spark, folder, "action_extract_raw"))
    opened = hist.groupBy(F.to_date("valid_from").alias("change_date")).agg(F.count(F.lit(1)).alias("opened"))
    closed = hist.where(F.col("valid_to").isNotNull()).groupBy(F.to_date("valid_to").alias("change_date")).agg(
        F.count(F.lit(1)).alias("closed")
    )
    days = opened.join(closed, "change_date", "full_outer").select(
        "change_date",
        F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
    )
    running = Window.orderBy("change_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("open_versions", (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("bigint"))
