"""The flat ad-spend table, kept up to date from a stream of fetched reports.

Each micro-batch lands the flat rows of its newest successful report per advertisable and day,
then logs these reports. Of all logged reports of a day the newest one counts, so a later
fetch replaces the day's rows without rewriting any file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.ads import ad_spend_model, chosen_reports, spend_rows, stamp_text
from landfall.schemas import AD_SPEND_COLUMNS
from landfall.storage import Warehouse
from landfall.streaming import start_stream

SPEND, REPORTS = "ad_spend_stream", "ad_report_ledger"


def land_reports(batch: DataFrame, warehouse: Warehouse) -> None:
    """Land the flat rows of one micro-batch, then log its reports."""
    batch_id = F.lit(str(uuid.uuid4())).alias("batch_id")
    reports = chosen_reports(batch)
    warehouse.append_raw(SPEND, spend_rows(reports, stamp_text(F.col("fetched_at")), carry=["advertisable_eid"]).select("*", batch_id))
    day = F.date_format("snapshot_date", "yyyy-MM-dd").alias("snapshot_date")
    warehouse.append_ledger(REPORTS, reports.select("advertisable_eid", day, "fetched_at", "report_id", batch_id), writer="ad_spend-stream")


def stream_ad_reports(reports: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Start landing the stream ``reports`` of fetched ad reports."""
    return start_stream(reports, lambda batch: land_reports(batch, warehouse), checkpoint, every=every)


def spend_after_stream(warehouse: Warehouse) -> DataFrame:
    """Flat ad-spend rows of the newest report of each advertisable and day."""
    day = ["advertisable_eid", "snapshot_date"]
    newest = Window.partitionBy(*day).orderBy(F.col("fetched_at").desc(), F.col("report_id").desc(), "batch_id")
    landed = warehouse.landed(SPEND)
    if landed is None:
        reports = warehouse.spark.createDataFrame([], "report_id bigint, advertisable_eid string, snapshot_date date, fetched_at timestamp, http_status int, payload string")
        return ad_spend_model(reports)
    reports = warehouse.ledger(REPORTS).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    return landed.join(reports.select(*day, "batch_id"), [*day, "batch_id"], "left_semi").select(*AD_SPEND_COLUMNS)
