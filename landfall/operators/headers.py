"""Header promotion for workbooks whose header row sits below banner rows.

The cell grid of a workbook is ``(file_name, row_number, cells)``. Per file, windowed
aggregates find the header row and its names; the rows below it are the data. All
steps share one partitioning by file, so a grid is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import normalize_name_col


def _file() -> Window:
    return Window.partitionBy("file_name")


def _first_nonnull(col: Column) -> Column:
    return F.first(col, ignorenulls=True).over(_file())


def header_entries(cells: Column, renames: Mapping[int, str] | None = None, drop: Sequence[int] = (),
                   overrides: Mapping[int, str] | None = None) -> Column:
    """Array of ``(pos, name)`` for the header row's non-empty cells, names normalized.

    ``renames`` replace the names at zero-based positions; ``drop`` positions are left
    out; ``overrides`` name positions regardless of their text.
    """
    entries = F.transform(cells, lambda c, i: F.struct(i.alias("pos"), c.alias("raw"), normalize_name_col(c).alias("name")))

    def named(e: Column) -> Column:
        name = e["name"]
        for pos, new in {**(renames or {}), **(overrides or {})}.items():
            name = F.when(e["pos"] == pos, F.lit(new)).otherwise(name)
        return F.struct(e["pos"].alias("pos"), name.alias("name"))

    kept = F.filter(entries, lambda e: e["raw"].isNotNull() & ~e["pos"].isin(*drop) if drop else e["raw"].isNotNull())
    return F.transform(kept, named)


def locate_title_header(grid: DataFrame, label: str, renames: Mapping[int, str]) -> DataFrame:
    """Banner workbooks: the header row has ``label`` in the column of the report title.

    Adds ``title_column`` (first non-empty cell of sheet row 1), ``header_row`` (smallest
    row whose cell there equals ``label``) and ``header`` (``(pos, name)`` entries).
    """
    first_filled = F.array_position(F.transform("cells", lambda c: c.isNotNull()), F.lit(True))
    title = F.when(F.col("row_number") == 1, (first_filled - 1).cast("int"))
    g = grid.withColumn("title_column", _first_nonnull(title))
    match = F.get(F.col("cells"), F.col("title_column")) == F.lit(label)
    g = g.withColumn("header_row", F.min(F.when(match, F.col("row_number"))).over(_file()))
    head = F.when(F.col("row_number") == F.col("header_row"), header_entries(F.col("cells"), renames))
    return g.withColumn("header", _first_nonnull(head))


def locate_label_header(grid: DataFrame, labels: Sequence[str], drop: Sequence[int], label_name: str) -> DataFrame:
    """Spacer workbooks: the header row starts with the first of ``labels`` that occurs.

    A label earlier in ``labels`` wins over any position. Adds ``label``, ``header_row``
    and ``header`` (entries without the ``drop`` positions, column 0 named
    ``label_name``).
    """
    g = grid
    firsts = []
    for i, lab in enumerate(labels):
        col = f"_at{i}"
        g = g.withColumn(col, F.min(F.when(F.get(F.col("cells"), 0) == F.lit(lab), F.col("row_number"))).over(_file()))
        firsts.append((lab, F.col(col)))
    header_row = F.coalesce(*[c for _, c in firsts])
    label = None
    for lab, c in firsts:
        label = F.when(c.isNotNull(), F.lit(lab)) if label is None else label.when(c.isNotNull(), F.lit(lab))
    g = g.withColumn("header_row", header_row).withColumn("label", label).drop(*[f"_at{i}" for i in range(len(labels))])
    head = F.when(F.col("row_number") == F.col("header_row"), header_entries(F.col("cells"), drop=drop, overrides={0: label_name}))
    return g.withColumn("header", _first_nonnull(head))


def data_rows(located: DataFrame) -> DataFrame:
    """The rows below each file's header row."""
    return located.where(F.col("row_number") > F.col("header_row"))


def bind_cells(columns: Sequence[str]) -> list[Column]:
    """Data cells bound to ``columns`` through the located header's ``(pos, name)`` entries."""
    names = F.transform("header", lambda e: e["name"])
    out = []
    for c in columns:
        idx = F.array_position(names, F.lit(c))
        pos = F.get(F.col("header"), (idx - 1).cast("int"))["pos"]
        out.append(F.get(F.col("cells"), pos).alias(c))
    return out


def header_summary(located: DataFrame) -> DataFrame:
    """One row per workbook: the located header and how many data rows follow it."""
    names = F.transform("header", lambda e: e["name"])
    return located.groupBy("file_name").agg(
        F.first("header_row", ignorenulls=True).alias("header_row"),
        F.first(F.when(F.col("header").isNotNull(), names), ignorenulls=True).alias("columns"),
        F.sum(F.when(F.col("row_number") > F.col("header_row"), 1).otherwise(0)).cast("bigint").alias("data_rows"),
    )
