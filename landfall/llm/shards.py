"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every row hashes to a cell by its key, every shard owns
several virtual nodes, and a row belongs to the next virtual node clockwise. A shard that
has reached its load bound passes further rows on to the next shard clockwise, so no
shard exceeds the bound and rows move only where a shard overflows.

Rows are placed by counts, not one by one: only the number of rows in each cell (a table
of at most ``cells`` rows) goes through the sequential walk around the ring. It returns,
for each cell, which ranks of its rows go to which shard. Everything runs in built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import store


def _walk_order(cell: Column, shards: int, virtual_nodes: int, cells: int) -> Column:
    """Shards in the order in which a row of ``cell`` meets them clockwise."""
    nodes = F.transform(
        F.sequence(F.lit(0), F.lit(shards * virtual_nodes - 1)),
        lambda i: F.struct(
            F.pmod(F.pmod(F.xxhash64(i % shards, F.floor(i / shards), F.lit("node")), F.lit(cells)) - cell, F.lit(cells)).alias("steps"),
            (i % shards).cast("int").alias("shard"),
        ),
    )
    return F.array_distinct(F.transform(F.array_sort(nodes), lambda node: node.shard))


def ring_places(counts: DataFrame, shards: int, slack: float, virtual_nodes: int, cells: int) -> DataFrame:
    """Walk the ring once over ``counts`` (cell, n) and return ``cell, shard, home, low, high,
    first_slot``: rows of the cell ranked ``low <= rank < high`` go to ``shard``, where they
    take the slots from ``first_slot`` on. ``home`` is the shard of an unbounded ring."""
    cell_type = "array<struct<cell:int,n:bigint,walk:array<int>>>"
    place_type = "array<struct<cell:int,shard:int,home:int,low:bigint,high:bigint,first_slot:bigint>>"
    ring = counts.select(F.struct("cell", "n", _walk_order(F.col("cell"), shards, virtual_nodes, cells).alias("walk")).alias("c"))
    ring = ring.agg(F.array_sort(F.collect_list("c")).cast(cell_type).alias("ring"), F.coalesce(F.sum("c.n"), F.lit(0)).alias("total"))

    # The bound of each shard. Without slack the bounds add up to the number of rows, and the
    # first shards take the remainder of the division.
    bounded = F.floor(F.col("total") * F.lit(1.0 + slack) / shards) if slack else F.floor(F.col("total") / shards)
    bounds = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (bounded + F.when(s < F.col("total") % shards, 1).otherwise(0)).cast("bigint")
    )
    none_used = F.array_repeat(F.lit(0).cast("bigint"), shards)

    def fill(state: Column, cell: Column) -> Column:
        """Give the rows of one cell to the shards on its walk, each up to its bound."""

        def offer(s: Column, shard: Column) -> Column:
            used = F.element_at(s.used, shard + 1)
            take = F.least(cell.n - s.done, F.element_at(s.bounds, shard + 1) - used)
            place = F.struct(
                cell.cell.alias("cell"), shard.alias("shard"), F.element_at(cell.walk, 1).alias("home"),
                s.done.alias("low"), (s.done + take).alias("high"), used.alias("first_slot"),
            )
            return F.when(take <= 0, s).otherwise(
                F.struct(
                    s.bounds.alias("bounds"),
                    F.transform(s.used, lambda u, i: F.when(i == shard, u + take).otherwise(u)).alias("used"),
                    (s.done + take).alias("done"),
                    F.concat(s.places, F.array(place)).cast(place_type).alias("places"),
                )
            )

        start = F.struct(state.bounds.alias("bounds"), state.used.alias("used"), F.lit(0).cast("bigint").alias("done"), state.places.alias("places"))
        return F.aggregate(cell.walk, start, offer)

    start = F.struct(bounds.alias("bounds"), none_used.alias("used"), F.lit(0).cast("bigint").alias("done"), F.array().cast(place_type).alias("places"))
    return ring.select(F.inline(F.aggregate("ring", start, fill).places))


def assign_shards(
    docs: DataFrame, shards: int = 8, slack: float = 0.0, virtual_nodes: int = 32, cells: int = 4096
) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Returns ``doc_id, size, text_crc32, home_shard, shard, slot``: ``size`` is the UTF-8
    length of the text plus one, ``slot`` numbers the rows of a shard from 0 without gaps.
    With ``slack`` 0 the shards' row counts differ by one at most; with ``slack`` 0.1 no
    shard holds more than 1.1 times the mean and fewer rows leave their home shard.

    A null text counts as empty. A row without ``doc_id`` is placed by its text. Repeated
    rows are all placed, each in its own slot. Other columns are ignored. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text))
    rows = store(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(place, F.lit(cells)).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    places = ring_places(rows.groupBy("cell").agg(F.count("*").alias("n")), shards, slack, virtual_nodes, cells)
    in_cell = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    # At most cells + shards * shards places: a cell is split only where a shard fills up.
    return (
        ranked.alias("r")
        .join(F.broadcast(places).alias("p"), F.expr("r.cell = p.cell AND r.rank >= p.low AND r.rank < p.high"))
        .select("doc_id", "size", "text_crc32", F.col("home").alias("home_shard"), "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))
    )
