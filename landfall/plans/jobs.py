"""Daily jobs: load a feed's new files, then update its models and publish them.

Each job function takes ``(spark, folder)`` plus run parameters and a warehouse (a new
one under the shared folder when none is given), and returns the updated model table.
Running a job again with the same parameters and warehouse loads nothing new. Models
are updated from their previous version plus the logged batches they do not hold yet, so a
run that stopped between two writes is made up for by the next one. The first run in a
warehouse starts from the rows landed before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import dedup, history
from landfall.plans import readership as rd
from landfall.plans import receivables as rc
from landfall.plans.ingest import FEEDS, RUN_INSTANT, Feed, landed_before, run_feed
from landfall.schemas import ACTION_KEY, TRANSACTION_KEY
from landfall.session import run_dir
from landfall.storage import HistoryStore, Warehouse


@dataclass(frozen=True)
class Load:
    """A feed after its daily run: rows landed before the warehouse existed, and the batches
    logged in it since, in load order. Landed rows of loads that were never logged stay out of
    the models, since their files are loaded again."""

    warehouse: Warehouse
    feed: Feed
    before: DataFrame
    logged: list[str]

    def missing(self, name: str) -> list[str]:
        """Logged batches that table ``name`` does not hold, also those of stopped runs."""
        applied = self.warehouse.applied_batches(name)
        return [b for b in self.logged if b not in applied]

    def rows(self, batches: Sequence[str]) -> DataFrame:
        """Landed rows of ``batches``."""
        landed = self.warehouse.landed(self.feed.raw_table, self.before) if batches else None
        return self.before.limit(0) if landed is None else landed.where(F.col("batch_id").isin(list(batches)))


def _load(spark: SparkSession, folder: str, feed_name: str, warehouse: Warehouse | None, as_of: str, env: str) -> Load:
    """Run the daily load of a feed."""
    feed = FEEDS[feed_name]
    wh = warehouse or Warehouse(spark, run_dir(spark, feed_name.replace("_", "-")))
    run_feed(spark, folder, feed, wh, as_of, env)
    return Load(wh, feed, landed_before(spark, folder, feed), wh.logged_batches("file_ledger", feed.name, env))


def _reduced(load: Load, name: str, reduce: Callable[[DataFrame], DataFrame],
             prepare: Callable[[DataFrame], DataFrame] = lambda raw: raw) -> DataFrame:
    """A table of one row per key: ``reduce`` over its previous version and the new rows."""
    previous, batches = load.warehouse.current(name), load.missing(name)
    if previous is not None and not batches:
        return previous
    start = prepare(load.before) if previous is None else previous
    return load.warehouse.write_version(name, reduce(start.unionByName(prepare(load.rows(batches)))), batches)


def _derived(load: Load, name: str, rows: DataFrame) -> DataFrame:
    """A table rebuilt from another one whenever a load brought rows."""
    previous, batches = load.warehouse.current(name), load.missing(name)
    return previous if previous is not None and not batches else load.warehouse.write_version(name, rows, batches)


def _appended(load: Load, name: str, model: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A table that each load extends by its own rows."""
    wh, batches = load.warehouse, load.missing(name)
    if wh.current_path(name) is None:
        wh.append_part(name, model(load.before.unionByName(load.rows(batches))), batches)
    elif batches:
        wh.append_part(name, model(load.rows(batches)), batches)
    return wh.parts(name)


# Readership ----------------------------------------------------------------------------------
#
# Latest-load deduplication keeps its state (one raw row per event) as a table. Feeds without
# deduplication extend their table by the new rows.


def readership_csv_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Load new readership CSV files, then update the deduplicated readership table."""
    return _csv_reads(_load(spark, folder, "readership_csv", warehouse, as_of, env))


def _csv_reads(load: Load) -> DataFrame:
    state = _reduced(load, "readership_csv_latest", lambda rows: dedup.latest_load(rows, rd.CSV_EVENT_KEY))
    return _derived(load, "readership_csv", rd.readership_csv_model(state))


def readership_zip_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Load new zipped view files, then extend the document-view table."""
    return _zip_views(_load(spark, folder, "readership_zip", warehouse, as_of, env))


def _zip_views(load: Load) -> DataFrame:
    return _appended(load, "document_views", rd.views_model)


def readership_xlsx_banner_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Load new banner workbooks, then update the workbook readership table."""
    return _banner_reads(_load(spark, folder, "readership_xlsx_banner", warehouse, as_of, env))


def _banner_reads(load: Load) -> DataFrame:
    state = _reduced(load, "research_reads_latest", lambda rows: dedup.latest_load(rows, rd.BANNER_EVENT_KEY))
    return _derived(load, "research_reads", rd.banner_select(state))


def readership_xlsx_spacer_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Load new spacer workbooks, then update the workbook document-view table."""
    return _spacer_views(_load(spark, folder, "readership_xlsx_spacer", warehouse, as_of, env))


def _spacer_views(load: Load) -> DataFrame:
    state = _reduced(load, "doc_views_latest", lambda rows: dedup.latest_load(rows, rd.SPACER_EVENT_KEY))
    return _derived(load, "doc_views", rd.spacer_select(state))


def readership_csv_segment_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Load new account-statistics files, then extend the buy-side segment table."""
    return _segment_reads(_load(spark, folder, "readership_csv_segment", warehouse, as_of, env))


def _segment_reads(load: Load) -> DataFrame:
    return _appended(load, "account_segment", rd.segment_model)


# How to update each feed's table, and its columns for report id, title, firm, reader, e-mail and time.
READS = {
    "readership_csv": (_csv_reads, ("contributor_provided_id", "title", "customer_name", "user_name", "business_email", "transaction_date")),
    "readership_zip": (_zip_views, ("raw_doc_id", "title", None, "name", "useremail", "viewed_datetime")),
    "readership_xlsx_banner": (_banner_reads, ("doc_id", "report_title", "firm_name", "reader_name", "email", "date_time_read")),
    "readership_csv_segment": (_segment_reads, ("doc_id", "headline", "account_name", "user_name", "email", "event_date")),
    "readership_xlsx_spacer": (_spacer_views, ("doc_id", "headline", "client_name", "user_name", "user_email", "viewed_date")),
}
READ_COLUMNS = ("doc_id", "title", "firm_name", "reader_name", "reader_email", "read_at")


def readership_feeds_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Load the new files of all readership feeds, then update their tables and the one table of
    who read which report when.

    No table is touched before every feed has landed and logged its files. A run that stops
    earlier leaves all of them as they were, and the next run makes up for it.
    """
    wh = warehouse or Warehouse(spark, run_dir(spark, "readership-feeds"))
    with ThreadPoolExecutor(max_workers=len(READS)) as pool:
        loads = dict(zip(READS, pool.map(lambda feed: _load(spark, folder, feed, wh, as_of, env), READS)))
    logged = {batch for load in loads.values() for batch in load.logged}
    parts = []
    for feed, (update, columns) in READS.items():
        values = [F.lit(None).cast("string").alias(name) if c is None else F.col(c).alias(name) for c, name in zip(columns, READ_COLUMNS)]
        parts.append(update(loads[feed]).select(F.lit(feed).alias("feed"), *values))
    previous = wh.current("report_reads")
    if previous is not None and logged <= wh.applied_batches("report_reads"):
        return previous
    return wh.write_version("report_reads", reduce(DataFrame.unionByName, parts), logged)


# Receivables -------------------------------------------------------------------------------
#
# Staging is append-only (a load's staging rows never change), the current state is the
# previous state plus the newly landed rows, and the history rewrites only its open rows.


def _merged_history(load: Load, name: str, first: Callable[[DataFrame], DataFrame], state: Callable[[DataFrame], DataFrame],
                    current: DataFrame, key: str, columns: Sequence[str]) -> HistoryStore:
    """The history with every logged batch merged in, one step for each.

    The newest batch is merged from ``current``. Where a stopped run left earlier batches out,
    the current state after each of them is computed anew with ``state``."""
    store = HistoryStore(load.warehouse, name)
    if not store.exists():
        store.apply(first(load.before))
    for batch in load.missing(name):
        upto = load.logged[: load.logged.index(batch) + 1]
        now = current if upto == load.logged else state(load.before.unionByName(load.rows(upto)))
        store.apply(history.merge_open(store.open_rows(), now, key, columns), [batch])
    return store


def actions_daily_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Route and load new Actions extracts, update staging and current state, merge history."""
    load = _load(spark, folder, "actions", warehouse, as_of, env)
    _appended(load, "actions_staging", lambda raw: rc.stage_actions(raw).select(*rc.ACTION_MODEL))

    def newest(rows: DataFrame) -> DataFrame:
        return dedup.current_state(rows, ACTION_KEY)

    current = _reduced(load, "actions_current", newest, rc.typed_actions)
    store = _merged_history(load, "actions_history", rc.action_batch_history, lambda raw: newest(rc.typed_actions(raw)),
                            current, ACTION_KEY, rc.ACTION_MODEL)
    if env == "prod":
        store.publish_view("ACTIONS_HISTORY")
        load.warehouse.publish_view("ACTIONS_CURRENT", "actions_current")
    return current.select(*rc.ACTION_MODEL)


def transactions_daily_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Route and load new Transaction extracts, update staging and the ``-PB`` current
    state, merge history. The unfiltered newest row per item is kept as state, since a
    newer row outside ``-PB`` must still displace older ``-PB`` rows."""
    load = _load(spark, folder, "transaction", warehouse, as_of, env)
    _appended(load, "transactions_staging", lambda raw: rc.stage_transactions(raw).select(*rc.TRANSACTION_MODEL))

    def newest(rows: DataFrame) -> DataFrame:
        return dedup.current_state(rows, TRANSACTION_KEY)

    def shown(rows: DataFrame) -> DataFrame:
        return rows.where(rc.pb_code(F.col("technical_payment_center_code")))

    current = _derived(load, "transactions_current", shown(_reduced(load, "transactions_newest", newest, rc.typed_transactions)))
    store = _merged_history(load, "transactions_history", rc.transaction_batch_history, lambda raw: shown(newest(rc.typed_transactions(raw))),
                            current, TRANSACTION_KEY, rc.TRANSACTION_MODEL)
    if env == "prod":
        store.publish_view("TRANSACTIONS_HISTORY")
        load.warehouse.publish_view("TRANSACTIONS_CURRENT", "transactions_current")
    return current.select(*rc.TRANSACTION_MODEL)


def kpi_daily_job(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Route and load new KPI extracts, then extend the pass-through KPI table (no view)."""
    return _appended(_load(spark, folder, "kpi", warehouse, as_of, env), "kpi_staging", lambda raw: rc.stage_kpis(raw).select(*rc.KPI_MODEL))
