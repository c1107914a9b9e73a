"""Current state of collection actions, kept up to date from a stream of landed extract rows.

The stream is a keyed aggregation: for each ``unique_action_code`` the state store keeps the
maximum of the current-state ranking over every row seen so far. Keeping the first copy per
file load does not change that maximum (see ``dedup.current_state``), and it does not depend on
the order of arrival. Each micro-batch appends the keys whose newest row changed; a reader takes
the highest-ranked row of each key. Nothing written earlier is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.dedup import rank_struct
from landfall.plans.receivables import ACTION_MODEL, typed_actions
from landfall.schemas import ACTION_KEY
from landfall.storage import Warehouse
from landfall.streaming import start_stream

STATE_TABLE = "actions_current_stream"


def best_rows(rows: DataFrame) -> DataFrame:
    """Newest row of each action so far: its ranking and the model columns."""
    best = F.struct(rank_struct().alias("ranking"), F.struct(*ACTION_MODEL).alias("row"))
    return typed_actions(rows).groupBy(ACTION_KEY).agg(F.max(best).alias("best")).select("best.ranking", "best.row.*")


def stream_current_actions(rows: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Start keeping the current state over the stream ``rows`` of landed action rows."""
    path = warehouse.table_path(STATE_TABLE)
    return start_stream(best_rows(rows), lambda changed: changed.write.mode("append").parquet(path), checkpoint, "update", every)


def current_after_stream(warehouse: Warehouse) -> DataFrame:
    """Current state of every action that a stream has seen."""
    newest = Window.partitionBy(ACTION_KEY).orderBy(F.col("ranking").desc())
    columns = ", ".join(f"{c} {'timestamp_ntz' if c == 'extraction_date' else 'string'}" for c in ACTION_MODEL)
    rows = warehouse.appended(STATE_TABLE, f"ranking int, {columns}")
    return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*ACTION_MODEL)
