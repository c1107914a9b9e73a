"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landfall.session import run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage and keeps a result that several later steps use; any executor can
    read the files, so losing one costs no rework.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` over ``df`` with its column ``text`` as bytes (UTF-8; null stays null)."""
    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(work, schema)


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from Python lists, NumPy arrays or Arrow arrays in schema order."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_text_result(
    df: DataFrame, into: str, kind: DataType, prepare: Callable[[], Callable[[bytes], object]], keep_text: bool = False
) -> DataFrame:
    """Add column ``into`` with a function's value for each whole ``text`` (null: empty bytes).

    ``prepare`` runs once in each task and returns the function. The other columns pass
    through unchanged; the text is dropped unless ``keep_text``. An input column named
    ``into`` is replaced.
    """
    names = [c for c in df.columns if c != into and (keep_text or c != "text")]
    passed = df.select(*[F.col(f"`{c}`") for c in names])
    arrow = to_arrow_type(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_of = prepare()
        for batch in batches:
            values = pa.array([value_of(t.as_py() or b"") for t in batch.column(batch.num_columns - 1)], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names=[*names, into])

    # By number, since Python functions take no columns with a dot in their name.
    return df.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(names)], F.col("text").cast("binary").alias("_text_bytes")).mapInArrow(work, passed.schema.add(into, kind))


def map_groups(df: DataFrame, by: str, work: Callable[[pa.Table, np.ndarray], pa.RecordBatch | None], schema: str,
               then: Sequence[str] = ()) -> DataFrame:
    """Bring the rows of each value of ``by`` (bigint) together, in the order of the columns
    ``then``, and process whole groups.

    ``work`` gets a table of complete groups and the row numbers at which they begin, so
    that many small groups cost one call. A group must fit in a task's memory.
    """

    def whole(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held)
        ids = rows.column(by).to_numpy()
        return rows, np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(by)
            if held and ids[batch.num_rows - 1] == held[0].column(by)[0]:
                held.append(batch)
                continue
            rows, starts = whole([*held, batch])
            if starts[-1]:
                if (out := work(rows.slice(0, starts[-1]), starts[:-1])) is not None:
                    yield out
            held = rows.slice(starts[-1]).to_batches()
        if held and (out := work(*whole(held))) is not None:
            yield out

    return df.repartition(by).sortWithinPartitions(by, *then).mapInArrow(run, schema)
