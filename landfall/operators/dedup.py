"""Deduplication: first copy within a file load, latest load across files, current state.

All three are top-1-per-group windows. Spark plans a ``rank = 1`` filter on a window as a
group limit on both sides of the shuffle, so only one row per group and partition
crosses the network, even for a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.storage import write_once

# A file load: one delivered file landed under one batch.
LOAD = ("source_file", "batch_id")
# Hashes of repeated keys that are sent to every executor, 8 bytes each.
MOST_REPEATED = 1_000_000


def _top1(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_first_per_load(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Within each file load, the row with the smallest ``source_line`` per key text.

    NULL keys equal each other; exact duplicate rows collapse into one; the same key in
    two loads gives two rows.
    """
    return _top1(raw, [*LOAD, *key], [F.col("source_line").asc()])


def keep_first_of_wide(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`keep_first_per_load`, for rows with many columns.

    Few keys repeat within a load. They are found by a hash of load and key first, and only rows
    with such a hash are shuffled; all others stay where they are read. Where more than
    ``MOST_REPEATED`` hashes repeat, all rows are shuffled.
    """
    group = F.xxhash64(*LOAD, *key)
    groups = raw.select(group.alias("_group")).groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    repeated = write_once(groups.where("_n > 1").select("_group"), "repeated-keys")
    if repeated.count() > MOST_REPEATED:
        return keep_first_per_load(raw, key)
    marked = raw.withColumn("_group", group)
    once = marked.join(F.broadcast(repeated), "_group", "left_anti").select(*raw.columns)
    again = marked.join(F.broadcast(repeated), "_group", "left_semi").select(*raw.columns)
    return once.unionByName(keep_first_per_load(again, key))


def duplicate_rows(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row (repeats kept) of a per-load key group with more than one row, with ``copies``."""
    w = Window.partitionBy(*LOAD, *key)
    return raw.withColumn("copies", F.count(F.lit(1)).over(w)).where(F.col("copies") > 1)


def dedup_stats(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per file load: ``initial`` rows, ``duplicated`` rows in repeated groups, ``final``
    groups and ``removed`` = initial minus final."""
    groups = raw.groupBy(*LOAD, *key).agg(F.count(F.lit(1)).alias("_n"))
    per_load = groups.groupBy(*LOAD).agg(
        F.sum("_n").alias("initial"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicated"),
        F.count(F.lit(1)).alias("final"),
    )
    return per_load.select(
        *LOAD,
        F.col("initial").cast("bigint"),
        F.col("duplicated").cast("bigint"),
        (F.col("initial") - F.col("final")).cast("bigint").alias("removed"),
        F.col("final").cast("bigint"),
    )


def latest_load_order() -> list[Column]:
    """Newest load first: greatest load stamp, then greatest file name, then first line."""
    return [
        F.col("last_updated_datetime").desc(),
        F.col("source_file").desc(),
        F.col("source_line").asc(),
        F.col("batch_id").desc(),
    ]


def latest_load(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The most recently loaded copy of each key (raw text, NULLs equal)."""
    return _top1(rows, key, latest_load_order())


def current_order(extraction: str = "extraction_date", nulls_first: bool = True) -> list[Column]:
    """Current-state ranking: newest extraction time (NULL first by default), then the
    newest load."""
    ext = F.col(extraction).desc_nulls_first() if nulls_first else F.col(extraction).desc_nulls_last()
    return [ext, *latest_load_order()]


def current_state(rows: DataFrame, key: str, extraction: str = "extraction_date", nulls_first: bool = True,
                  within: Sequence[str] = ()) -> DataFrame:
    """Newest row per business key over all loads; NULL keys form one group. With ``within``
    there is one for each value of those columns, such as a day.

    Keeping the first copy per file load first would not change the winner: copies of a
    key within one load share extraction time, stamp and file, and the ranking already
    prefers the smallest line. So this runs straight on landed rows.
    """
    return _top1(rows, [key, *within], current_order(extraction, nulls_first))


def rank_struct(extraction: str = "extraction_date") -> Column:
    """A struct whose maximum is the current-state winner (NULL extraction time highest)."""
    ext = F.col(extraction)
    return F.struct(
        ext.isNull().alias("null_ext"),
        F.coalesce(ext, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("ext"),
        F.col("last_updated_datetime").alias("lud"),
        F.col("source_file").alias("file"),
        (-F.col("source_line")).alias("neg_line"),
        F.col("batch_id").alias("batch"),
    )
