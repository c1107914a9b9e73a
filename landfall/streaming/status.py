"""News of status changes, from a stream of landed open-item rows.

For each item the state store keeps its newest row, the load batch that was applied last and the
status before that batch. Items are kept in a fixed number of groups, since calling Python costs far more
than applying a row. Load batches must arrive one after another, as loads append them, but
a batch may be spread over micro-batches: what it did to an item is then reported again once more of it
is known, and readers take the last report. So the result does not depend on how the stream is divided,
and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from landfall.functions.timestamps import parse_ts_strict
from landfall.schemas import TRANSACTION_KEY
from landfall.storage import Warehouse
from landfall.streaming import start_stream

REPORTS = "item_status_reports"
# What decides which row of an item is the newest, in this order.
RANKING = ("extracted", "last_updated_datetime", "source_file", "before_line")
# Groups of items: each is one entry of the state store. A checkpoint is bound to their number.
GROUPS = 4096
STATE = f"items array<struct<{TRANSACTION_KEY} string, batch_id string, known boolean, status_before string, reported boolean, extracted bigint, last_updated_datetime string, source_file string, before_line bigint, status_code string>>"
REPORT = f"{TRANSACTION_KEY} string, batch_id string, previous_status_code string, status_code string, changed boolean, extracted bigint, last_updated_datetime string, source_file string, before_line bigint"


def _report(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply new rows of a group of items, for each item load batch by load batch."""
    tops: dict[str, dict[str, tuple]] = {}
    begun: dict[tuple[str, str], str] = {}
    for frame in frames:
        batches, codes = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("batch_id", "status_code"))
        for item, batch, code, *ranking in zip(frame[TRANSACTION_KEY], batches, codes, *(frame[c].tolist() for c in RANKING)):
            begun[item, batch] = min(begun.get((item, batch), ranking[1]), ranking[1])
            best = tops.setdefault(item, {})
            if batch not in best or ranking > best[batch][0]:
                best[batch] = (ranking, code)
    items = {item: kept for item, *kept in state.get[0]} if state.exists else {}
    found = []
    for item, best in tops.items():
        last, known, before, reported, *newest, status = items.get(item, (None, False, None, False, None, None, None, None, None))
        for batch in sorted(best, key=lambda b: (b != last, begun[item, b], b)):
            if batch != last:
                last, known, before, reported = batch, newest[0] is not None, status, False
            ranking, code = best[batch]
            if newest[0] is None or ranking > newest:
                newest, status = ranking, code
                changed = not known or status != before
                if changed or reported:
                    found.append((item, batch, before, status, changed, *newest))
                    reported = True
        items[item] = (last, known, before, reported, *newest, status)
    state.update(([(item, *kept) for item, kept in items.items()],))
    if found:
        yield pd.DataFrame(found, columns=[field.split()[0] for field in REPORT.split(", ")])


def status_reports(rows: DataFrame) -> DataFrame:
    """What each load batch did to the status of its items, from a stream of landed rows."""
    # Missing files rank last and missing lines first, as in the current state.
    dated = rows.select(
        TRANSACTION_KEY, "batch_id", "status_code", F.unix_micros(parse_ts_strict(F.col("extraction_date")).cast("timestamp")).alias("extracted"),
        "last_updated_datetime", F.coalesce("source_file", F.lit("")).alias("source_file"), F.coalesce(-F.col("source_line"), F.lit(1)).alias("before_line"),
    ).where(F.col(TRANSACTION_KEY).isNotNull() & F.col("extracted").isNotNull())
    grouped = dated.withColumn("item_group", F.pmod(F.xxhash64(TRANSACTION_KEY), F.lit(GROUPS)))
    return grouped.groupBy("item_group").applyInPandasWithState(_report, REPORT, STATE, "append", "NoTimeout")


def stream_item_status(rows: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Start reporting status changes over the stream ``rows`` of landed open-item rows."""
    path = warehouse.table_path(REPORTS)
    return start_stream(status_reports(rows), lambda new: new.write.mode("append").parquet(path), checkpoint, every=every)


def status_changes(warehouse: Warehouse) -> DataFrame:
    """Every item and load batch that first showed the item or changed its status."""
    reports = warehouse.appended(REPORTS, REPORT)
    newest = Window.partitionBy(TRANSACTION_KEY, "batch_id").orderBy(*[F.col(c).desc() for c in RANKING])
    final = reports.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1 AND changed")
    extracted = F.timestamp_micros("extracted").cast("timestamp_ntz").alias("extraction_date")
    return final.select(TRANSACTION_KEY, "batch_id", "previous_status_code", "status_code", extracted, "last_updated_datetime")
