"""Choosing which delivered files a run looks at: listing, lookback, name rules, routing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookback per feed: (days before the run instant, whether the cutoff itself is kept).
# The file-server feeds compare inclusively, the object-store feeds strictly.
FEED_LOOKBACK: Mapping[str, tuple[int, bool]] = {
    "readership_csv": (7, True),
    "readership_zip": (7, True),
    "readership_csv_segment": (7, True),
    "readership_xlsx_banner": (7, False),
    "readership_xlsx_spacer": (7, False),
    "transaction": (20, False),
    "actions": (20, False),
    "kpi": (20, False),
    "other": (20, False),
}

# Receivables routing: the first table name found in the file name picks the target,
# and each target deduplicates on the extraction date plus its business key.
ROUTES = (
    ("Transaction", ("extraction_date", "item_technical_number")),
    ("Actions", ("extraction_date", "unique_action_code")),
    ("KPI", ("extraction_date", "technical_company_number")),
)

# Full English month names; a statistics file whose name contains one is rejected.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june", "july", "august", "september",
    "october", "november", "december",
)
# Names the statistics feed never loads besides month-named and .dat files.
EXCLUDED_NAMES = (".", "..", "HistoricalEquityResearch_stats.csv")


def ts(value: str) -> Column:
    """A UTC instant literal, e.g. ``ts("2024-07-01 00:00:00")``."""
    return F.to_timestamp(F.lit(value))


def visible_files(files: DataFrame) -> DataFrame:
    """Listed files without zero-byte files and hidden or marker files (names starting with
    ``_`` or ``.``), as a directory listing for loading shows them."""
    return files.where((F.col("size_bytes") > 0) & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))


def file_manifest(files: DataFrame) -> DataFrame:
    """``(path, file_name, mtime)`` of every visible file, as a load run sees the folder."""
    return visible_files(files).select("path", "file_name", F.col("modified_at").alias("mtime"))


def list_folder(spark, root: str, since: dt.datetime | None = None) -> DataFrame:
    """A landing folder listed and read with Spark, in the shape of a delivered-files table.

    Columns ``file_id`` (a stable hash of the path), ``path, file_name, modified_at,
    size_bytes, content``; Spark's binary file source already skips hidden and
    ``_``-prefixed files, and reads ``content`` only where it is selected.

    With ``since`` (UTC), files last modified before it are left out while the folder is listed, so
    a long archive adds no rows to the plan. Pass a feed's cutoff; :func:`lookback_filter` then
    decides about a file exactly at it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if since is not None:
        # The option keeps files after its instant only.
        before = since - dt.timedelta(microseconds=1)
        reader = reader.option("timeZone", "UTC").option("modifiedAfter", before.strftime("%Y-%m-%dT%H:%M:%S.%f"))
    raw = reader.load(root)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def lookback_filter(files: DataFrame, as_of: Column, days: int, inclusive: bool, column: str = "modified_at") -> DataFrame:
    """Files modified in the ``days`` before ``as_of`` or later: after the cutoff, and at
    the cutoff only when inclusive."""
    cutoff = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    keep = F.col(column) >= cutoff if inclusive else F.col(column) > cutoff
    return files.where(keep)


def feed_lookback(files: DataFrame, as_of: Column, rules: Mapping[str, tuple[int, bool]] = FEED_LOOKBACK) -> DataFrame:
    """Files inside their own feed's lookback window before ``as_of``; feeds without a rule
    are dropped."""
    keep = None
    for feed, (days, inclusive) in rules.items():
        cutoff = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
        inside = F.col("modified_at") >= cutoff if inclusive else F.col("modified_at") > cutoff
        cond = (F.col("feed") == feed) & inside
        keep = cond if keep is None else keep | cond
    return files.where(keep)


def month_or_excluded_name(name: Column) -> Column:
    """True for names the statistics feed rejects: dot entries, the history file, ``.dat``
    files and any name containing a full month name in any case."""
    months = "|".join(MONTH_NAMES)
    return name.isin(*EXCLUDED_NAMES) | name.endswith(".dat") | F.lower(name).rlike(months)


def filename_exclude(files: DataFrame) -> DataFrame:
    """Each file with ``rejected`` set by :func:`month_or_excluded_name`."""
    return files.withColumn("rejected", month_or_excluded_name(F.col("file_name")))


def route_target(name: Column) -> Column:
    """The receivables table a file name routes to: the first of Transaction, Actions, KPI
    it contains (case-sensitive), else NULL."""
    out = None
    for target, _ in ROUTES:
        cond = name.contains(target)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out


def route_files(files: DataFrame, selector: str) -> DataFrame:
    """Files routed to a receivables table whose name also holds the run's selector.

    Adds ``target`` and ``dedup_key`` (the columns that identify a row within a file).
    """
    keys = None
    for target, key in ROUTES:
        arr = F.array(*[F.lit(k) for k in key])
        cond = F.col("target") == target
        keys = F.when(cond, arr) if keys is None else keys.when(cond, arr)
    routed = files.withColumn("target", route_target(F.col("file_name")))
    routed = routed.where(F.col("target").isNotNull() & F.col("file_name").contains(selector))
    return routed.withColumn("dedup_key", keys)


def folder_of(path: Column, root: str = "landing/") -> Column:
    """The folder of a path below the landing root, e.g. ``inbox/readership``."""
    folder = F.regexp_replace(path, "/[^/]*$", "")
    return F.when(folder.startswith(root), F.substring(folder, len(root) + 1, 1 << 20)).otherwise(folder)
