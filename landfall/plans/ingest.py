"""The daily load run: list, filter, skip logged files, parse, land, log.

A feed is a folder under the landing root with a lookback window, an optional name rule
or receivables route, a reader and a raw table. One run of a feed:

1. lists the folder and keeps files inside the lookback window that pass the name rule
   and have no ledger row for the environment;
2. opens every new file once on executors and writes the parsed rows, plus one marker
   row per file that fails, to a staging table of the run;
3. appends the rows of the files that parsed to the raw table (one load stamp per file,
   one batch id per run), then appends one ledger row per such file;
4. records the failing files as rejects; they are not logged, so the next run retries.

Because the ledger is written only after the rows are landed, a crash leaves landed rows
without a ledger row: the next run loads the file again under a new batch, and readers
that need exactly-once rows semi-join the raw table to the ledger.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import ledger as ledgers
from landfall.operators.selection import (
    FEED_LOOKBACK,
    list_folder,
    lookback_filter,
    month_or_excluded_name,
    route_target,
    ts,
    visible_files,
)
from landfall.plans import readership as rd
from landfall.schemas import (
    ACTION_COLUMNS,
    BANNER_COLUMNS,
    KPI_COLUMNS,
    READERSHIP_CSV_COLUMNS,
    SEGMENT_CSV_COLUMNS,
    SPACER_COLUMNS,
    TRANSACTION_COLUMNS,
    ZIP_VIEW_COLUMNS,
)
from landfall.session import run_dir
from landfall.sources import archives, delimited, large_files, workbooks
from landfall.storage import Warehouse, write_once
from landfall.tables import table

LANDING_ROOT = "landing/"
RUN_INSTANT = "2024-07-01 00:00:00"


def _with_rejects(rows: DataFrame, rejects: DataFrame, columns) -> DataFrame:
    """Rows plus one marker row per failing file (``_reason`` set, values NULL)."""
    marks = rejects.select(
        "file_name",
        F.lit(None).cast("bigint").alias("source_line"),
        *[F.lit(None).cast("string").alias(c) for c in columns],
        F.col("reason").alias("_reason"),
    )
    data = rows.select("file_name", "source_line", *columns, F.lit(None).cast("string").alias("_reason"))
    return data.unionByName(marks)


def _first_per_key(rows: DataFrame, key) -> DataFrame:
    w = Window.partitionBy("file_name", *key).orderBy("source_line")
    return rows.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")


def parse_readership_csv(files: DataFrame) -> DataFrame:
    rows, rejects = rd.read_readership_csv(files, keep=write_once)
    return _with_rejects(rows, rejects, READERSHIP_CSV_COLUMNS)


def parse_segment_csv(files: DataFrame) -> DataFrame:
    rows, rejects = rd.read_readership_csv(files, SEGMENT_CSV_COLUMNS, keep=write_once)
    return _with_rejects(rows, rejects, SEGMENT_CSV_COLUMNS)


def parse_zip_views(files: DataFrame) -> DataFrame:
    lines, rejects = archives.scan_pipe_lines(files, keep=write_once)
    empty = lines.groupBy("file_name").count().select("file_name")
    no_rows = files.select("file_name").join(empty, "file_name", "left_anti").join(rejects, "file_name", "left_anti")
    rejects = rejects.unionByName(no_rows.select("file_name", F.lit("empty").alias("reason")))
    return _with_rejects(rd.repair_views(lines), rejects, ZIP_VIEW_COLUMNS)


def _workbook_parser(locate: Callable[[DataFrame], DataFrame], columns, bind: Callable[[DataFrame], DataFrame]):
    def parse(files: DataFrame) -> DataFrame:
        grid, unreadable = workbooks.scan_grid(files, keep=write_once)
        located = locate(grid)
        found = located.where(F.col("header_row").isNotNull()).select("file_name").distinct()
        no_header = (
            files.select("file_name")
            .join(found, "file_name", "left_anti")
            .join(unreadable, "file_name", "left_anti")
            .select("file_name", F.lit("no_header").alias("reason"))
        )
        return _with_rejects(bind(grid), unreadable.unionByName(no_header), columns)

    return parse


def _extract_parser(columns, key, quoted: bool):
    def parse(files: DataFrame) -> DataFrame:
        rows, rejects = delimited.read_header_csv(
            files, columns, sep=";", quoted=quoted, receivables_names=True, fail_long=True, keep=write_once
        )
        return _with_rejects(_first_per_key(rows.select("file_name", "source_line", *columns), key), rejects, columns)

    return parse


def _large_extract_parser(columns, key, quoted: bool):
    def parse(spark: SparkSession, location: str, name: str) -> DataFrame:
        if quoted:
            rows, rejects = large_files.read_large_quoted(spark, location, name, columns, sep=";", receivables_names=True, fail_long=True)
        else:
            rows, rejects = large_files.read_large_unquoted(spark, location, name, columns)
        return _with_rejects(_first_per_key(rows, key), rejects, columns)

    return parse


def _large_csv_parser(columns):
    def parse(spark: SparkSession, location: str, name: str) -> DataFrame:
        return _with_rejects(*large_files.read_large_quoted(spark, location, name, columns), columns)

    return parse


@dataclass(frozen=True)
class Feed:
    """One delivery feed: where its files land and how a run loads them."""

    name: str
    folder: str
    raw_table: str
    columns: tuple
    parse: Callable[[DataFrame], DataFrame]
    lookback_days: int
    inclusive: bool
    name_rule: Callable[[Column], Column] | None = None
    route: str | None = None
    base_table: str | None = None
    # Reads one large file of a landing folder by many tasks: (session, location, name of the file).
    parse_large: Callable[[SparkSession, str, str], DataFrame] | None = None


def _lookback(name: str) -> dict:
    days, inclusive = FEED_LOOKBACK[name]
    return {"lookback_days": days, "inclusive": inclusive}


FEEDS: dict[str, Feed] = {
    "readership_csv": Feed(
        "readership_csv", "inbox/readership/", "read_events_raw", READERSHIP_CSV_COLUMNS, parse_readership_csv,
        name_rule=lambda n: n.contains("readership"), base_table="read_events_raw", **_lookback("readership_csv"),
        parse_large=_large_csv_parser(READERSHIP_CSV_COLUMNS),
    ),
    "readership_zip": Feed("readership_zip", "inbox/views/", "doc_views_raw", ZIP_VIEW_COLUMNS, parse_zip_views, **_lookback("readership_zip")),
    "readership_xlsx_banner": Feed(
        "readership_xlsx_banner", "drop/research_reads/", "research_reads_raw", BANNER_COLUMNS,
        _workbook_parser(rd.locate_banner, BANNER_COLUMNS, rd.banner_rows), **_lookback("readership_xlsx_banner"),
    ),
    "readership_xlsx_spacer": Feed(
        "readership_xlsx_spacer", "drop/doc_views/", "doc_views_xlsx_raw", SPACER_COLUMNS,
        _workbook_parser(rd.locate_spacer, SPACER_COLUMNS, rd.spacer_rows), **_lookback("readership_xlsx_spacer"),
    ),
    "readership_csv_segment": Feed(
        "readership_csv_segment", "EquityResearchData/", "account_stats_raw", SEGMENT_CSV_COLUMNS, parse_segment_csv,
        name_rule=lambda n: ~month_or_excluded_name(n), **_lookback("readership_csv_segment"),
        parse_large=_large_csv_parser(SEGMENT_CSV_COLUMNS),
    ),
    "transaction": Feed(
        "transaction", "extracts/", "transaction_extract_raw", TRANSACTION_COLUMNS,
        _extract_parser(TRANSACTION_COLUMNS, ("extraction_date", "item_technical_number"), quoted=False),
        route="Transaction", base_table="transaction_extract_raw", **_lookback("transaction"),
        parse_large=_large_extract_parser(TRANSACTION_COLUMNS, ("extraction_date", "item_technical_number"), quoted=False),
    ),
    "actions": Feed(
        "actions", "extracts/", "action_extract_raw", ACTION_COLUMNS,
        _extract_parser(ACTION_COLUMNS, ("extraction_date", "unique_action_code"), quoted=True),
        route="Actions", base_table="action_extract_raw", **_lookback("actions"),
        parse_large=_large_extract_parser(ACTION_COLUMNS, ("extraction_date", "unique_action_code"), quoted=True),
    ),
    "kpi": Feed(
        "kpi", "extracts/", "kpi_extract_raw", KPI_COLUMNS,
        _extract_parser(KPI_COLUMNS, ("extraction_date", "technical_company_number"), quoted=True),
        route="KPI", base_table="kpi_extract_raw", **_lookback("kpi"),
        parse_large=_large_extract_parser(KPI_COLUMNS, ("extraction_date", "technical_company_number"), quoted=True),
    ),
}


def feed_files_in(files: DataFrame, feed: Feed) -> DataFrame:
    """Listed files of a feed's folder that pass its name rule or route."""
    out = visible_files(files).where(F.col("path").startswith(LANDING_ROOT + feed.folder))
    if feed.name_rule is not None:
        out = out.where(feed.name_rule(F.col("file_name")))
    if feed.route is not None:
        out = out.where((route_target(F.col("file_name")) == feed.route) & F.col("file_name").contains(feed.route))
    return out


def new_files(files: DataFrame, ledger: DataFrame, feed: Feed, as_of: Column, env: str) -> DataFrame:
    """Files a run of ``feed`` loads, with ``load_order`` by modification time, then path."""
    cands = lookback_filter(feed_files_in(files, feed), as_of, feed.lookback_days, feed.inclusive)
    cands = ledgers.unseen_files(cands, ledger, env)
    order = F.row_number().over(Window.orderBy("modified_at", "path"))
    return cands.select("file_id", "path", "file_name", "modified_at", "size_bytes").withColumn("load_order", order)


@dataclass
class FeedRun:
    """What one run of a feed did."""

    feed: Feed
    batch_id: str
    files: DataFrame
    landed: DataFrame
    rejects: DataFrame
    ledger_rows: DataFrame


def load_instant(warehouse: Warehouse, feed: Feed, as_of: str) -> Column:
    """Instant that a run's load stamps count from: ``as_of``, or a second after the feed's last
    logged load where that is later, so a file retried in a second run is stamped later."""
    logged = warehouse.ledger("file_ledger")
    if logged is None:
        return ts(as_of)
    last = logged.where(F.col("folder_name").contains(feed.folder.rstrip("/"))).select(F.max("current_time_utc").cast("string")).first()[0]
    return ts(as_of) if last is None else F.greatest(ts(as_of), ts(last) + F.expr("INTERVAL 1 SECOND"))


def load_stamp(run_at: Column, load_order: Column) -> Column:
    """Load stamp text of a file: the run instant plus its load order in microseconds, so
    later-loaded files carry later stamps."""
    instant = run_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ((load_order - 1) / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.date_format(instant, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def contents_from_table(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """File contents of the chosen files, from a table of delivered files. Readers get a file's
    path as its name, since files of two folders may share a name."""
    return files.join(chosen.select("path"), "path", "left_semi").select(F.col("path").alias("file_name"), "content")


@dataclass(frozen=True)
class LandingFolder:
    """Contents of a real landing folder. Only the chosen files are read, by path; their list is
    small (one entry per new file), so it is collected to drive the scan. Files above
    ``large_bytes`` are read in splits where the feed can do so."""

    spark: SparkSession
    root: str
    large_bytes: int = 64 << 20

    def location(self, path: str) -> str:
        return f"{self.root.rstrip('/')}/{path}"

    def __call__(self, files: DataFrame, chosen: DataFrame) -> DataFrame:
        paths = {self.location(r[0]): r[0] for r in chosen.select("path").collect()}
        if not paths:
            return self.spark.createDataFrame([], "file_name string, content binary")
        raw = self.spark.read.format("binaryFile").load(list(paths))
        below_root = F.substring_index("path", re.sub(r"^\w+:(//[^/]*)?", "", self.location("")), -1)
        return raw.select(below_root.alias("file_name"), "content")


def contents_from_folder(spark: SparkSession, root: str) -> LandingFolder:
    """A contents reader for a real landing folder."""
    return LandingFolder(spark, root)


def _parse_chosen(spark: SparkSession, feed: Feed, files: DataFrame, chosen: DataFrame, contents: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Rows and failures of all chosen files, large ones read in splits."""
    if feed.parse_large is None or not isinstance(contents, LandingFolder):
        return feed.parse(contents(files, chosen))
    large = F.col("size_bytes") > contents.large_bytes
    parts = [feed.parse_large(spark, contents.location(r[0]), r[0]) for r in chosen.where(large).select("path").collect()]
    return _union([feed.parse(contents(files, chosen.where(~large))), *parts])


def run_feed(spark: SparkSession, folder: str, feed: Feed, warehouse: Warehouse, as_of: str = RUN_INSTANT, env: str = "prod",
             files: DataFrame | None = None,
             contents: Callable[[DataFrame, DataFrame], DataFrame] = contents_from_table) -> FeedRun:
    """Run the daily load of one feed against ``warehouse``; see the module text.

    ``files`` is the listing (``path`` relative to the landing root, ``file_name``,
    ``modified_at``, ``size_bytes``); ``contents`` reads the bytes of the chosen files.
    """
    files = files if files is not None else table(spark, folder, "feed_files")
    ledger = warehouse.ledger("file_ledger", table(spark, folder, "file_ledger"))
    return load_files(spark, feed, warehouse, files, new_files(files, ledger, feed, ts(as_of), env), contents, as_of, env)


def load_files(spark: SparkSession, feed: Feed, warehouse: Warehouse, files: DataFrame, chosen: DataFrame,
               contents: Callable[[DataFrame, DataFrame], DataFrame], as_of: str = RUN_INSTANT, env: str = "prod") -> FeedRun:
    """Parse, land and log the ``chosen`` files (with ``load_order``) of the listing ``files``."""
    batch_id = str(uuid.uuid4())
    run_at = load_instant(warehouse, feed, as_of)
    chosen_path = f"{warehouse.root}/_runs/{batch_id}/files"
    chosen.write.parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    staged_path = f"{warehouse.root}/_runs/{batch_id}/parsed"
    _parse_chosen(spark, feed, files, chosen, contents).withColumnRenamed("file_name", "path").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    good = staged.where(F.col("_reason").isNull()).join(chosen.select("path", "file_name", "load_order"), "path")
    landed = good.select(
        *feed.columns,
        load_stamp(run_at, F.col("load_order")).alias("last_updated_datetime"),
        F.lit(batch_id).alias("batch_id"),
        F.col("file_name").alias("source_file"),
        F.col("source_line").cast("bigint"),
    )
    warehouse.append_raw(feed.raw_table, landed)
    failed = staged.where(F.col("_reason").isNotNull()).select("path", F.col("_reason").alias("reason")).distinct()
    rejects = chosen.join(failed, "path").select("file_id", "file_name", "reason", F.lit(feed.name).alias("feed"), F.lit(batch_id).alias("batch_id"))
    warehouse.append_rejects(rejects, feed.name)
    ledger_rows = ledgers.file_ledger_rows(chosen.join(failed, "path", "left_anti"), run_at, env, batch_id)
    warehouse.append_ledger("file_ledger", ledger_rows, writer=feed.name)
    landed_now = warehouse.landed(feed.raw_table)
    landed_now = landed_now.where(F.col("batch_id") == batch_id) if landed_now is not None else None
    logged = warehouse.ledger("file_ledger").where(F.col("batch_id") == batch_id)
    return FeedRun(feed, batch_id, chosen, landed_now, warehouse.rejects().where(F.col("batch_id") == batch_id), logged)


def load_archive(spark: SparkSession, root: str, path: str, feed: Feed, warehouse: Warehouse, as_of: str = RUN_INSTANT, env: str = "prod") -> FeedRun:
    """Load the file ``path`` below ``root`` with many tasks, such as a feed's full archive, as the
    daily run loads a delivered file. The name rules and the lookback of daily files do not apply;
    a file that is logged already is not loaded again."""
    chosen = list_folder(spark, f"{root.rstrip('/')}/{path}").drop("content").withColumn("path", F.lit(path))
    ledger = warehouse.ledger("file_ledger")
    if ledger is not None:
        chosen = ledgers.unseen_files(chosen, ledger, env)
    chosen = chosen.withColumn("load_order", F.lit(1))
    return load_files(spark, feed, warehouse, chosen, chosen, LandingFolder(spark, root, large_bytes=0), as_of, env)


def landed_before(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Rows of a feed's raw table from loads before the warehouse; none where the folder has no such table."""
    if feed.base_table:
        return table(spark, folder, feed.base_table)
    schema = ", ".join([f"`{c}` string" for c in feed.columns] + ["last_updated_datetime string", "batch_id string", "source_file string", "source_line bigint"])
    return spark.createDataFrame([], schema)


def raw_table(spark: SparkSession, folder: str, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """A feed's whole raw table: earlier loads (when the folder has them) plus this warehouse's."""
    return warehouse.raw(feed.raw_table, landed_before(spark, folder, feed))


# Whole-run reports ------------------------------------------------------------------------

RECEIVABLE_FEEDS = ("transaction", "actions", "kpi")


def incremental_ingest(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod") -> DataFrame:
    """Files a daily run loads per feed, after listing, lookback, name rules, routing and
    the ledger check, with each file's load order within its feed."""
    files = table(spark, folder, "feed_files")
    ledger = table(spark, folder, "file_ledger")
    run_at = ts(as_of)
    parts = []
    for name, feed in FEEDS.items():
        cands = lookback_filter(feed_files_in(files, feed).where(F.col("feed") == name), run_at, feed.lookback_days, feed.inclusive)
        parts.append(ledgers.unseen_files(cands, ledger, env).select(F.lit(name).alias("feed"), "file_id", "file_name", "modified_at", "path"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.row_number().over(Window.partitionBy("feed").orderBy("modified_at", "path")).cast("int")
    return out.select("feed", "file_id", "file_name", order.alias("load_order"))


def daily_run(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod",
              warehouse: Warehouse | None = None) -> dict[str, FeedRun]:
    """Run every feed once against one warehouse."""
    wh = warehouse or Warehouse(spark, run_dir(spark, "daily-run"))
    files = table(spark, folder, "feed_files")
    # Feeds share nothing but the ledger, which each run only appends to, so their runs are
    # submitted concurrently and Spark schedules their jobs side by side.
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        futures = {name: pool.submit(run_feed, spark, folder, feed, wh, as_of, env, files) for name, feed in FEEDS.items()}
        return {name: f.result() for name, f in futures.items()}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_bad_files(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod") -> DataFrame:
    """Files of a daily run that fail to parse, with the reason; none of them is logged."""
    runs = daily_run(spark, folder, as_of, env)
    return _union([r.rejects.select("file_id", "file_name", "reason") for r in runs.values()])


def file_ledger_append(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod") -> DataFrame:
    """Ledger rows a daily run writes: one per file it loaded."""
    runs = daily_run(spark, folder, as_of, env)
    return _union([r.ledger_rows for r in runs.values()])


def raw_append(spark: SparkSession, folder: str, as_of: str = RUN_INSTANT, env: str = "prod") -> DataFrame:
    """Readership CSV rows a daily run appends to the raw table."""
    wh = Warehouse(spark, run_dir(spark, "raw-append"))
    run = run_feed(spark, folder, FEEDS["readership_csv"], wh, as_of, env)
    return run.landed.select(*READERSHIP_CSV_COLUMNS, "last_updated_datetime", "batch_id", "source_file", "source_line")
