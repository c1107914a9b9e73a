"""Exact copies by two-pass Bloom filtering, in built-in DataFrame functions.

Every text has a digest and every digest sets two bits of a Bloom filter. The first pass
finds the bits that are set more than once. A text whose two bits are both among them may
have copies, any other text has none. The second pass tests every row against those bits:
only rows that may have copies are shuffled to form groups, all others pass straight
through. A false alarm costs a shuffled row and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import store
from landfall.session import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
BITS_PER_ROW = 16
# Groups that hold more than this share of the rows are joined without a shuffle: there are
# at most a thousand of them.
HOT_SHARE = 1 / 1000


def _slot(seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256", F.lit(seed)), F.lit(bits))


def _bit(bitmap: str, slot: str) -> Column:
    """Bit of ``slot`` in its bitmap; false where there is none."""
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def flag_repeats(rows: DataFrame, bits: int) -> DataFrame:
    """Add ``repeated``: whether the row's digest may occur in other rows as well."""
    slotted = rows.withColumn("_s0", _slot(0, bits)).withColumn("_s1", _slot(1, bits))
    used = slotted.select(F.explode(F.array("_s0", "_s1")).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    seen_again = used.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    seen_again = store(seen_again, "repeated-bits")
    for k in (0, 1):
        # bits / 8 bytes at most, whatever the size of the table.
        side = F.broadcast(seen_again.select(F.col("bucket").alias(f"_b{k}"), F.col("bitmap").alias(f"_m{k}")))
        slotted = slotted.join(side, F.bitmap_bucket_number(f"_s{k}") == F.col(f"_b{k}"), "left")
    return slotted.select(*rows.columns, (_bit("_m0", "_s0") & _bit("_m1", "_s1")).alias("repeated"))


def _resolve(rows: DataFrame, total: int) -> DataFrame:
    """Group rows of equal digest and give each row the group's size and the row that stays."""
    first = F.min(F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), F.col("doc_id"), F.col("row"))).alias("best")
    groups = store(rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), first), "copy-groups")
    groups = groups.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    large = F.broadcast(groups.where(F.col("group_size") > total * HOT_SHARE))
    small = groups.where(F.col("group_size") <= total * HOT_SHARE)
    return rows.join(large, "text_sha256").unionByName(rows.join(large, "text_sha256", "left_anti").join(small, "text_sha256"))


def mark_copies(docs: DataFrame, filter_bits: int = 1 << 29) -> DataFrame:
    """Find the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal apart from white space.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (the row of its group that
    stays: most characters, then smallest ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.

    ``filter_bits`` bounds the filter that every task holds (64 MB by default). Digests are
    dealt into as many ranges as keep each range's filter within it, and the ranges are
    processed one after the other, so each row is tested once at any size.

    A null text counts as empty, and empty texts are copies of each other. Rows without a
    ``doc_id`` stay only where no other row of the group has one. Of repeated rows exactly one
    is ``kept``. Texts of any length are read whole and never shuffled. Other columns are
    ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ranges = max(1, -(-docs.count() * BITS_PER_ROW // filter_bits))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.char_length(text).alias("n_chars"), F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("range", F.pmod(F.xxhash64("text_sha256", F.lit("range")), F.lit(ranges)).cast("int"))
    digests, result = run_dir(spark, "digests"), run_dir(spark, "copies")
    rows.write.partitionBy("range").parquet(digests)
    alone = [F.lit(1).cast("bigint").alias("group_size"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row")]
    columns = ["doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"]
    for k in range(ranges):
        part = spark.read.schema(rows.schema).parquet(digests).where(F.col("range") == k).drop("range")
        total = part.count()
        flagged = store(flag_repeats(part, max(1, total * BITS_PER_ROW)), "flagged")
        single = flagged.where("NOT repeated").select("*", *alone)
        marked = single.unionByName(_resolve(flagged.where("repeated"), total))
        marked.select(*columns).write.mode("append").parquet(result)
    return spark.read.parquet(result)
