"""Stray quotes, long numbers and late files. The deliveries are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
from types import SimpleNamespace

import pytest
from landfall.functions.timestamps import parse_ts_auto
from landfall.operators.selection import list_folder, lookback_filter
from landfall.session import shared_dir
from landfall.sources.delimited import split_fields, split_records
from pyspark.sql import functions as F


@pytest.mark.parametrize("sep", [",", ";"])
def test_quotes_open_only_where_a_field_starts(spark, sep):
    text = '5" pipe,a\n"x\ny",b\n"in ""it"" ",c\ny" z,"d"tail\nlast,e\n'.replace(",", sep)
    records = spark.createDataFrame([(text,)], "t string").select(F.explode(split_records(F.col("t"), sep, True)).alias("r"))
    got = [r[0] for r in records.select(split_fields(F.col("r"), sep, True)).collect()]
    assert got == list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))


def test_long_fractions_and_numbers(spark):
    texts = ["2024-06-16 01:02:03.123456789", "2024-06-16T01:02:03Z", "2024-06-16 01:02:03Z", "123\n", "60", "9" * 30, "1718579493000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ts_auto("t").alias("p"))
    got = [r[0] for r in rows.select(F.when(F.year("p") < 9999, F.col("p"))).collect()]
    assert got == [dt.datetime(2024, 6, 16, 1, 2, 3, 123456), dt.datetime(2024, 6, 16, 1, 2, 3), None, None, dt.datetime(1970, 1, 1, 0, 1), None, None]
    assert rows.where("p IS NOT NULL").count() == 4


def test_files_newer_than_the_run_are_kept(spark):
    files = spark.sql("SELECT timestamp'2024-07-02 00:00:00' AS modified_at")
    assert lookback_filter(files, F.lit("2024-07-01").cast("timestamp"), 7, True).count() == 1


def test_a_listing_leaves_out_files_before_its_cutoff(spark):
    root, cutoff = tempfile.mkdtemp(prefix="listing-", dir=shared_dir(spark)), dt.datetime(2024, 6, 24, tzinfo=dt.timezone.utc)
    for name, seconds in (("old", -1), ("at_cutoff", 0), ("new", 1)):
        with open(f"{root}/{name}.csv", "w") as file:
            file.write("A\n")
        os.utime(f"{root}/{name}.csv", (cutoff.timestamp() + seconds,) * 2)
    names = lambda **limits: sorted(r.file_name for r in list_folder(spark, root, **limits).select("file_name").collect())
    assert names() == ["at_cutoff.csv", "new.csv", "old.csv"]
    assert names(since=cutoff) == ["at_cutoff.csv", "new.csv"]
    assert names(since=cutoff + dt.timedelta(days=1)) == []


def test_a_cluster_needs_a_shared_folder():
    # A made-up session of a cluster without the setting.
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
