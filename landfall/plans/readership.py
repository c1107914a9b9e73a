"""Readership models: who read which research report, from five delivery formats.

Deliveries: a comma CSV with header, zipped pipe-delimited views, a banner-topped
workbook, a workbook with spacer columns, and an account-statistics CSV. Each is parsed
on executors, landed as text, then deduplicated by latest load where the feed repeats
events, with time texts parsed into timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import null_if_token, split_doc_id
from landfall.functions.timestamps import parse_ts_auto, parse_ts_format
from landfall.operators import dedup, headers
from landfall.schemas import (
    BANNER_COLUMNS,
    BANNER_POSITION_NAMES,
    READERSHIP_CSV_COLUMNS,
    SEGMENT_CSV_COLUMNS,
    SPACER_COLUMNS,
    SPACER_DROPPED_POSITIONS,
    SPACER_HEADER_LABELS,
    ZIP_VIEW_COLUMNS,
)
from landfall.sources import archives, delimited, workbooks
from landfall.tables import table

# Event identity of the readership CSV and the workbook feeds (raw text, NULLs equal).
CSV_EVENT_KEY = ("transaction_id", "uuid", "contributor_provided_id", "transaction_date")
BANNER_EVENT_KEY = ("readership_event_id_factset", "reader_id_factset", "doc_id_contributor", "datetime_read")
SPACER_EVENT_KEY = ("transaction_id", "local_analyst_id", "unique_id", "local_doc_id", "viewed_date")
BANNER_TITLE_LABEL = "Date/time read"
# Account segment kept by the statistics model.
BUY_SIDE_SEGMENT = "PM | Buy Side"


def feed(files: DataFrame, name: str) -> DataFrame:
    return files.where(F.col("feed") == name)


# Readership CSV -----------------------------------------------------------------------


def read_readership_csv(files: DataFrame, columns=READERSHIP_CSV_COLUMNS, **options) -> tuple[DataFrame, DataFrame]:
    """Comma CSV rows bound by header name; over-long records dropped, short ones padded."""
    rows, rejects = delimited.read_header_csv(files, columns, sep=",", quoted=True, **options)
    return rows.select("file_name", "source_line", *columns), rejects


def csv_skip_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every delivered readership CSV (names containing ``readership``)."""
    files = feed(table(spark, folder, "feed_files"), "readership_csv").where(F.col("file_name").contains("readership"))
    return read_readership_csv(files)[0]


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readership rows with the reader null tokens turned into NULL."""
    raw = table(spark, folder, "read_events_raw")
    return raw.select("batch_id", "source_file", "source_line", *[null_if_token(c).alias(c) for c in READERSHIP_CSV_COLUMNS])


def dedup_readership_csv(raw: DataFrame) -> DataFrame:
    """Latest-loaded copy of each CSV event, post and transaction dates parsed."""
    return readership_csv_model(dedup.latest_load(raw, CSV_EVENT_KEY))


def readership_csv_model(latest: DataFrame) -> DataFrame:
    """The readership table from already deduplicated rows: dates parsed."""
    cols = [
        parse_ts_auto(F.col(c)).alias(c) if c in ("post_date", "transaction_date") else F.col(c)
        for c in READERSHIP_CSV_COLUMNS
    ]
    return latest.select(*cols, "last_updated_datetime")


def readership_csv_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-loaded copy of each readership CSV event from the landed raw rows."""
    return dedup_readership_csv(table(spark, folder, "read_events_raw"))


def readership_events_by_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Reads per customer firm, report and day: how often each firm reads which research. An
    event counts once however often it was delivered; reads without a valid time have no day."""
    events = readership_csv_dedup(spark, folder)
    return events.groupBy("customer_number", "contributor_provided_id", F.to_date("transaction_date").alias("read_date")).agg(
        F.count(F.lit(1)).alias("reads")
    )


def parse_ts_auto_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed transaction-date text with its parsed timestamp."""
    raw = table(spark, folder, "read_events_raw").select(F.col("transaction_date").alias("raw")).distinct()
    return raw.select("raw", parse_ts_auto(F.col("raw")).alias("parsed"))


def union_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readership rows plus every delivered readership CSV row, aligned by name."""
    landed = table(spark, folder, "read_events_raw").select(*READERSHIP_CSV_COLUMNS, "source_file", "source_line")
    delivered = csv_skip_bad_lines(spark, folder).withColumnRenamed("file_name", "source_file")
    return landed.unionByName(delivered, allowMissingColumns=True)


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized header names of every delivered CSV header, by its feed's rules."""
    files = table(spark, folder, "feed_files")
    parts = [
        delimited.header_cells(feed(files, "readership_csv"), ",", True, False),
        delimited.header_cells(feed(files, "readership_csv_segment"), ",", True, False),
        delimited.header_cells(feed(files, "transaction"), ";", False, True),
        delimited.header_cells(feed(files, "actions"), ";", True, True),
    ]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    dup = F.count(F.lit(1)).over(Window.partitionBy("file_name", "name")) > 1
    return cells.withColumn("collision", dup)


# Statistics CSV ---------------------------------------------------------------------------


def segment_model(landed: DataFrame) -> DataFrame:
    """Buy-side portfolio-manager rows of the statistics feed, dates parsed; no dedup."""
    kept = landed.where(F.col("account_type") == BUY_SIDE_SEGMENT)
    cols = [
        parse_ts_auto(F.col(c)).alias(c) if c in ("event_date", "document_posted_date") else F.col(c)
        for c in SEGMENT_CSV_COLUMNS
    ]
    return kept.select(*cols, "last_updated_datetime")


# Zipped views -------------------------------------------------------------------------------


def zip_delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the first member of every zipped view file."""
    return archives.scan_pipe_lines(feed(table(spark, folder, "feed_files"), "readership_zip"))[0]


def repair_views(lines: DataFrame) -> DataFrame:
    """View rows from pipe-delimited fields: a title split by a ``|`` (11 fields) is joined
    back as ``strip(f8) + ':' + f9`` with ``f10`` as category; short lines pad NULL."""
    f = F.col("fields")
    split_title = F.col("n_fields") == 11
    title = F.when(
        split_title,
        F.concat(F.regexp_replace(F.coalesce(F.get(f, 8), F.lit("")), r"^\s+|\s+$", ""), F.lit(":"), F.coalesce(F.get(f, 9), F.lit(""))),
    ).otherwise(F.get(f, 8))
    category = F.when(split_title, F.get(f, 10)).otherwise(F.get(f, 9))
    cols = [F.get(f, i).alias(c) for i, c in enumerate(ZIP_VIEW_COLUMNS[:8])]
    return lines.select("file_name", "source_line", *cols, title.alias("title"), category.alias("category"))


def views_model(landed: DataFrame) -> DataFrame:
    """Document views without ``RT`` documents, view time parsed; no dedup."""
    kept = landed.where(~F.col("raw_doc_id").startswith("RT"))
    cols = [parse_ts_auto(F.col(c)).alias(c) if c == "viewed_datetime" else F.col(c) for c in ZIP_VIEW_COLUMNS]
    return kept.select(*cols, "last_updated_datetime")


# Workbooks ----------------------------------------------------------------------------------


def xlsx_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Cell grid of the first worksheet of every readership workbook."""
    files = table(spark, folder, "feed_files").where(F.col("feed").isin("readership_xlsx_banner", "readership_xlsx_spacer"))
    return workbooks.scan_grid(files)[0]


def locate_banner(grid: DataFrame) -> DataFrame:
    return headers.locate_title_header(grid, BANNER_TITLE_LABEL, BANNER_POSITION_NAMES)


def locate_spacer(grid: DataFrame) -> DataFrame:
    return headers.locate_label_header(grid, SPACER_HEADER_LABELS, SPACER_DROPPED_POSITIONS, "refinitiv_doc_id")


def promote_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """Header row, title column and column names of every banner workbook."""
    grid = workbooks.scan_grid(feed(table(spark, folder, "feed_files"), "readership_xlsx_banner"))[0]
    located = locate_banner(grid)
    summary = headers.header_summary(located)
    titles = located.groupBy("file_name").agg(F.first("title_column", ignorenulls=True).alias("title_column"))
    out = summary.join(titles, "file_name")
    has = F.col("header_row").isNotNull()
    return out.select(
        "file_name",
        "title_column",
        "header_row",
        F.when(has, F.col("columns")).alias("columns"),
        F.when(has, F.col("data_rows")).alias("data_rows"),
    )


def promote_header_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Header label, row and column names of every spacer workbook, or its rejection."""
    grid = workbooks.scan_grid(feed(table(spark, folder, "feed_files"), "readership_xlsx_spacer"))[0]
    located = locate_spacer(grid)
    names = F.transform("header", lambda e: e["name"])
    per_file = located.groupBy("file_name").agg(
        F.first("label", ignorenulls=True).alias("label"),
        F.first("header_row", ignorenulls=True).alias("header_row"),
        F.first(F.when(F.col("header").isNotNull(), names), ignorenulls=True).alias("columns"),
    )
    return per_file.withColumn("rejected", F.col("header_row").isNull())


def banner_rows(grid: DataFrame) -> DataFrame:
    """Data rows of banner workbooks bound to the 39 banner columns."""
    rows = headers.data_rows(locate_banner(grid))
    return rows.select("file_name", F.col("row_number").cast("bigint").alias("source_line"), *headers.bind_cells(BANNER_COLUMNS))


def spacer_rows(grid: DataFrame) -> DataFrame:
    """Data rows of spacer workbooks bound to the 31 spacer columns."""
    rows = headers.data_rows(locate_spacer(grid))
    return rows.select("file_name", F.col("row_number").cast("bigint").alias("source_line"), *headers.bind_cells(SPACER_COLUMNS))


def parse_ts_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct banner read-time text (column 2 below the header) with its timestamp."""
    grid = workbooks.scan_grid(feed(table(spark, folder, "feed_files"), "readership_xlsx_banner"))[0]
    rows = headers.data_rows(locate_banner(grid))
    raw = rows.select(F.get(F.col("cells"), 2).alias("raw")).distinct()
    return raw.select("raw", parse_ts_format(F.col("raw")).alias("parsed"))


def split_doc_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids split from the composite workbook ids below each found header."""
    files = table(spark, folder, "feed_files")
    spacer = headers.data_rows(locate_spacer(workbooks.scan_grid(feed(files, "readership_xlsx_spacer"))[0]))
    banner = headers.data_rows(locate_banner(workbooks.scan_grid(feed(files, "readership_xlsx_banner"))[0]))

    def ids(rows: DataFrame, column: int, position: int) -> DataFrame:
        raw = F.get(F.col("cells"), column)
        return rows.select(
            "file_name",
            F.col("row_number").cast("int").alias("row_number"),
            raw.alias("raw"),
            F.lit(position).alias("position"),
            split_doc_id(raw, position).alias("doc_id"),
        )

    return ids(spacer, 2, 4).unionByName(ids(banner, 0, -2))


def banner_select(latest: DataFrame) -> DataFrame:
    """The workbook readership table from already deduplicated banner rows."""
    c = F.col
    return latest.select(
        split_doc_id(c("doc_id_contributor"), -2).alias("doc_id"),
        c("e_mail").alias("email"),
        parse_ts_format(c("datetime_read")).alias("date_time_read"),
        "platform",
        c("reader_id_factset").alias("reader_id"),
        "reader_name",
        "phone",
        c("parent_firm_id_factset").alias("parent_firm_id"),
        "parent_firm_name",
        c("firm_id_factset").alias("firm_id"),
        "firm_name", "firm_address", "firm_city", "firm_state", "firm_country",
        c("doc_id_contributor").alias("raw_doc_id"),
        "doc_id_factset",
        c("readership_event_id_factset").alias("readership_event_id"),
        parse_ts_format(c("datetime_published")).alias("date_time_published"),
        parse_ts_format(c("datetime_received")).alias("date_time_received"),
        "report_title", "primary_issuer_ticker", "primary_issuer_name", "primary_analyst_code_contributor",
        "primary_analyst_code_factset", "primary_analyst_name", "number_of_pages_in_report", "report_purpose",
        "report_focus", "asset_class", "asset_type", "primary_industry_code_factset",
        "primary_industry_name_factset", "security_type", "discipline", "research_approach", "periodicity",
        "region", "country", "compilation_indicator",
        c("last_updated_datetime").alias("last_updated"),
    )


def spacer_select(latest: DataFrame) -> DataFrame:
    """The document-view table from already deduplicated spacer rows. ``RT`` documents are
    dropped here too; the document id is part of the event key, so dropping them before
    or after deduplication gives the same rows."""
    latest = latest.where(~F.col("local_doc_id").startswith("RT"))
    cols = []
    for c in SPACER_COLUMNS:
        if c == "local_doc_id":
            cols.append(F.col(c).alias("raw_doc_id"))
        elif c in ("published_date", "viewed_date"):
            cols.append(parse_ts_auto(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return latest.select(*cols, split_doc_id(F.col("local_doc_id"), 4).alias("doc_id"), "last_updated_datetime")

