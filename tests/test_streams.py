"""Streams: resumed from a checkpoint, started anew on the same warehouse, and replayed."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from landfall.plans import receivables
from landfall.session import shared_dir
from landfall.storage import Warehouse
from landfall.streaming import ads as ad_stream
from landfall.streaming import receivables as receivables_stream
from landfall.streaming import status as status_stream
from landfall.tables import table


@pytest.fixture
def base(spark):
    return tempfile.mkdtemp(prefix="stream-", dir=shared_dir(spark))


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def deliver(base, folder, name, transaction):
    """One readership file with a single event; made up for the test."""
    path = os.path.join(base, "landing/inbox/readership", folder)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as file:
        file.write(f"Transaction ID,Title\n{transaction},t\n")


@pytest.mark.parametrize("name, arrival, start, result, expected", [
    ("action_extract_raw", "last_updated_datetime", receivables_stream.stream_current_actions, receivables_stream.current_after_stream, receivables.actions_current),
])
def test_resumed_stream_equals_the_batch_model(spark, data_root, base, name, arrival, start, result, expected):
    folder, wh = os.path.join(data_root, "odd"), Warehouse(spark, f"{base}/warehouse")
    rows = table(spark, folder, name)
    middle = rows.select(F.percentile_approx(F.unix_micros(F.col(arrival).cast("timestamp")), 0.5)).first()[0]
    late = F.unix_micros(F.col(arrival).cast("timestamp")) > middle
    # The later half arrives first: the order of arrival must not matter.
    for portion in (rows.where(late), rows.where(~late)):
        portion.write.mode("append").parquet(f"{base}/source")
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 2).parquet(f"{base}/source")
        start(stream, wh, f"{base}/checkpoint", every=None).awaitTermination()
    same(result(wh), expected(spark, folder))


def status_rows(n_batches=24):
    """Made-up extract rows in load order: late and repeated extracts, repeated keys, null statuses."""
    rng = random.Random(4)
    for batch in range(n_batches):
        for line in range(rng.randrange(6, 20)):
            day = max(1, min(28, batch + 1 - rng.choice([0, 0, 0, 1, 5])))
            item, status = rng.choice([None, *"abcdefgh"]), rng.choice([None, "OPEN", "DISP"])
            yield (item, f"{day:02}/03/2024 01:00:00" if rng.random() > 0.05 else None, status, f"2024-04-{batch + 1:02} 05:00:00.00000{line % 2}", f"b{99 - batch}", f"f{line % 2}", line)


def expected_changes(rows):
    state, found = {}, set()
    for batch in dict.fromkeys(r[4] for r in rows):
        before = dict(state)
        for item, day, status, stamp, b, file, line in rows:
            if b == batch and item and day:
                state[item] = max(state.get(item, ((),)), ((day, stamp, file, -line), status), key=lambda s: s[0])
        found |= {(k, batch, before[k][1] if k in before else None, s[1], s[0][0], s[0][1]) for k, s in state.items() if k not in before and s or k in before and before[k][1] != s[1]}
    return found


@pytest.mark.parametrize("per_file, files_per_batch", [(7, 1), (1000, 1), (11, 3)])
def test_status_changes_do_not_depend_on_the_division(spark, base, per_file, files_per_batch):
    rows, wh = list(status_rows()), Warehouse(spark, f"{base}/warehouse")
    schema = "item_technical_number string, extraction_date string, status_code string, last_updated_datetime string, batch_id string, source_file string, source_line bigint"
    assert status_stream.status_changes(wh).count() == 0
    for portion in (rows[:90], rows[90:]):  # the border lies within a load batch
        spark.createDataFrame(portion, schema).coalesce(1).write.option("maxRecordsPerFile", per_file).mode("append").parquet(f"{base}/source")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{base}/source")
        status_stream.stream_item_status(stream, wh, f"{base}/checkpoint", every=None).awaitTermination()
    # A micro-batch that is written twice, as after a failure, changes nothing.
    reports = spark.read.parquet(wh.table_path(status_stream.REPORTS))
    reports.limit(20).write.mode("append").parquet(wh.table_path(status_stream.REPORTS))
    got = status_stream.status_changes(wh).withColumn("extraction_date", F.date_format("extraction_date", "dd/MM/yyyy HH:mm:ss")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_changes(rows)


def test_status_stream_keeps_items_in_few_groups(spark, base, monkeypatch):
    monkeypatch.setattr(status_stream, "GROUPS", 4)
    wh = Warehouse(spark, f"{base}/warehouse")
    # Made-up rows of 60 items in two load batches; the second one changes every third status.
    for batch in (1, 2):
        status = F.when((F.col("id") % 3 == 0) & F.lit(batch == 2), "DISP").otherwise("OPEN")
        rows = spark.range(60).select(
            F.concat(F.lit("i"), "id").alias("item_technical_number"), F.lit(f"0{batch}/03/2024 01:00:00").alias("extraction_date"), status.alias("status_code"),
            F.lit(f"2024-03-0{batch} 05:00:00.000000").alias("last_updated_datetime"), F.lit(f"b{batch}").alias("batch_id"), F.lit("f").alias("source_file"), F.col("id").alias("source_line"),
        )
        rows.write.mode("append").parquet(f"{base}/source")
        query = status_stream.stream_item_status(spark.readStream.schema(rows.schema).parquet(f"{base}/source"), wh, f"{base}/checkpoint", every=None)
        query.awaitTermination()
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4
    counts = status_stream.status_changes(wh).groupBy("batch_id").count().collect()
    assert {tuple(r) for r in counts} == {("b1", 60), ("b2", 20)}


def test_streams_without_input_give_empty_results(spark, base):
    wh = Warehouse(spark, f"{base}/warehouse")
    assert ad_stream.spend_after_stream(wh).count() == 0
    assert receivables_stream.current_after_stream(wh).count() == 0
