"""One very large delimited file, read by many tasks at once.

Spark cuts the file into splits at line ends. Without quoting a line is a record. A first pass
counts the lines of every split and looks for lines with too many fields; the counts, summed over
the splits in file order, then number every line of the second pass exactly, however the file was cut.

With quoting a line break may belong to a field, and whether it does depends on all text before
it. A line either leaves quotes open, leaves them closed, or passes on the state that it began
with, possibly turned round. Such steps can be combined without knowing where they begin: first
over the lines of each split, then over the splits, which gives every split the state that it begins with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import null_if_token
from landfall.sources.delimited import parse_delimited, split_fields
from landfall.storage import write_once


def _lines(spark: SparkSession, path: str, blank: bool) -> DataFrame:
    """Lines (blank ones where ``blank``) with the start of their split and an id that grows along the split."""
    text = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("split"))
    return (text if blank else text.where(~F.col("value").isin("", "\r"))).withColumn("id", F.monotonically_increasing_id())


def _header(spark: SparkSession, text: str | None, sep: str, quoted: bool, receivables_names: bool) -> tuple[list[str], str | None]:
    """Normalized names of a header record, and why the file fails if it does."""
    file = spark.createDataFrame([("", (text or "").encode())], "file_name string, content binary")
    header = parse_delimited(file, sep, quoted, receivables_names).first()
    names = header["header"] or []
    return names, "empty" if not names else "name_collision" if header["collision"] else None


def _results(spark: SparkSession, records: DataFrame, fields: Column, name: str, names: list[str], columns: Sequence[str], reason: str | None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``records`` (with ``source_line``), their fields bound by header name, and the rejects."""
    data = records.select("source_line", F.inline(F.array(F.struct(fields.alias("fields")))))
    cells = [null_if_token(F.get("fields", F.lit(names.index(c)))).alias(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns]
    rows = data.select(F.lit(name).alias("file_name"), "source_line", *cells)
    rejects = spark.createDataFrame([(name, reason)] if reason else [], "file_name string, reason string")
    return rows if reason is None else rows.limit(0), rejects


def _numbered(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Lines with their number in the whole file; the header has number 0."""
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split of one file.
    begin = splits.select("split", "first_id", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.col("id") - F.col("first_id")
    checked = F.when((within >= 0) & (within < F.col("n")), within).otherwise(F.raise_error(F.lit("the file was cut differently in the two passes")).cast("bigint"))
    return lines.join(F.broadcast(begin), "split").select("value", (F.col("before") + checked).alias("source_line"))


def read_large_unquoted(spark: SparkSession, path: str, name: str, columns: Sequence[str], sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Rows of one file by the rules of :func:`landfall.sources.delimited.read_header_csv` for
    unquoted text in which an over-long record fails the file.

    Returns ``(rows, rejects)``: ``(file_name, source_line, *columns)`` and
    ``(file_name, reason)``, where ``file_name`` is ``name``. No task holds more than its split.
    """
    lines = _lines(spark, path, blank=False)
    n_fields = F.length("value") - F.length(F.replace("value", F.lit(sep), F.lit(""))) + 1
    splits = lines.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"), F.max(n_fields).alias("most"))
    # The first split is the first partition, so this reads no further than the header.
    head = lines.where("split = 0").select("value").head(1) or lines.orderBy("split", "id").select("value").head(1)
    names, reason = _header(spark, head[0][0].removesuffix("\r") if head else None, sep, False, True)
    if reason is None and splits.agg(F.max("most")).first()[0] > len(names):
        reason = "too_many_fields"
    data = _numbered(lines, splits).where("source_line > 0")
    return _results(spark, data, split_fields(F.regexp_replace("value", "\r$", ""), sep, False), name, names, columns, reason)


def _combined(steps: DataFrame, order: Window) -> DataFrame:
    """Replace each row's step by the one that all rows up to it make together.

    A step is ``leaves``, whether quotes are open after it, or null where that depends on the
    state before it; ``turns`` then tells whether it turns that state round."""
    turned = steps.withColumn("_turns", F.sum(F.col("turns").cast("int")).over(order))
    known = turned.withColumn("_known", F.last(F.when(F.col("leaves").isNotNull(), F.struct("leaves", "_turns")), ignorenulls=True).over(order))
    odd = (F.col("_turns") - F.coalesce("_known._turns", F.lit(0))) % 2 == 1
    return known.withColumn("leaves", F.col("_known.leaves") != odd).withColumn("turns", F.col("leaves").isNull() & odd).drop("_turns", "_known")


def _quoted_records(lines: DataFrame, sep: str) -> DataFrame:
    """``split, id, text`` of every non-blank record, placed where its first line is."""
    s = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    # Closed fields, quotes that open no field, and plain text; a quote after them opens a field.
    closed = rf'(?:(?<![^{s}])"(?:[^"]++|"")*+"|(?<=[^{s}])"|[^"]++)*+'
    from_outside = F.col("value").rlike(rf'\A{closed}"')
    from_inside = F.col("value").rlike(rf'\A(?:[^"]++|"")*+(?:\z|"{closed}")')
    along, over_splits = Window.partitionBy("split").orderBy("id"), Window.orderBy("split")
    steps = lines.withColumn("leaves", F.when(from_outside == from_inside, from_outside)).withColumn("turns", from_outside & ~from_inside)
    steps = _combined(steps, along)
    steps = write_once(steps.withColumn("before", F.lag(F.struct("leaves", "turns")).over(along)), "quote-steps")

    # One row for each split of one file.
    ends = _combined(steps.groupBy("split").agg(F.max_by(F.struct("leaves", "turns"), "id").alias("end")).select("split", "end.*"), over_splits)
    starts = ends.select("split", F.coalesce(F.lag(F.coalesce("leaves", "turns")).over(over_splits), F.lit(False)).alias("start"))
    placed = steps.join(F.broadcast(starts), "split").select(
        "split", "id", "value",
        F.when(F.col("before").isNull(), ~F.col("start")).otherwise(~F.coalesce("before.leaves", F.col("start") != F.col("before.turns"))).alias("begins"),
        F.coalesce("leaves", F.col("start") != F.col("turns")).alias("open"),
    )
    whole = placed.where("begins AND NOT open").select("split", "id", F.col("value").alias("text"))

    # Only lines of records with line breaks are brought together, also across splits.
    parts = placed.where("NOT begins OR open").withColumn("at", F.when(F.col("begins"), F.struct("split", "id")))
    carried = parts.groupBy("split").agg(F.max("at").alias("last"))
    carried = carried.select("split", F.last("last", ignorenulls=True).over(over_splits.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    parts = parts.withColumn("at", F.last("at", ignorenulls=True).over(along)).join(F.broadcast(carried), "split").withColumn("at", F.coalesce("at", "carried"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "id", "value"))), lambda line: line["value"]), "\n")
    joined = parts.groupBy("at").agg(text.alias("text")).select("at.split", "at.id", "text")
    return whole.unionByName(joined).withColumn("text", F.regexp_replace("text", "\r$", "")).where("text <> ''")


def read_large_quoted(spark: SparkSession, path: str, name: str, columns: Sequence[str], sep: str = ",", receivables_names: bool = False,
                      fail_long: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of one file by the rules of :func:`landfall.sources.delimited.read_header_csv` for quoted text.

    Returns ``(rows, rejects)`` as :func:`read_large_unquoted` does. No task holds more than a split
    and the records that begin in it. The one difference: where the last field is never closed, a
    line break at the very end of the file does not count to it.
    """
    records = _quoted_records(_lines(spark, path, blank=True), sep)
    records = write_once(records.withColumn("n_fields", F.size(split_fields(F.col("text"), sep, True))), "records")
    head = records.orderBy("split", "id").head(1)
    names, reason = _header(spark, head[0]["text"] if head else None, sep, True, receivables_names)
    if head:
        records = records.where((F.col("split") != head[0]["split"]) | (F.col("id") != head[0]["id"]))
    kept = records.where(F.col("n_fields") <= len(names))
    if fail_long and reason is None and not records.where(F.col("n_fields") > len(names)).isEmpty():
        reason = "too_many_fields"
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = kept.groupBy("split").agg(F.count(F.lit(1)).alias("n")).select("split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("split").orderBy("id"))
    numbered = kept.join(F.broadcast(counts), "split").withColumn("source_line", F.col("earlier") + within)
    return _results(spark, numbered, split_fields(F.col("text"), sep, True), name, names, columns, reason)
