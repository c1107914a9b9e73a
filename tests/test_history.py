"""Type-2 history: replays against a step-by-step application of the merge rules, the
merge itself, and the history laws; plus small hand-built cases."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import SCALES
from landfall.functions.hashing import row_hash
from landfall.plans import receivables as rc
from landfall.storage import write_once
from landfall.tables import table
from oracle import _norm

HCOLS = ["row_hash", "valid_from", "valid_to", "scd_id", "updated_at"]


def _rows(df, key):
    return sorted(tuple(_norm(r[c]) for c in [key, *HCOLS]) for r in df.select(key, *HCOLS).collect())


def _brute_rows(versions, key):
    return sorted(tuple(_norm(v[c]) for c in [key, *HCOLS]) for v in versions)


@pytest.mark.parametrize("scale", SCALES)
def test_action_batch_replay_equals_step_by_step_merges(spark, data_root, scale):
    staged = rc.stage_actions(table(spark, os.path.join(data_root, scale), "action_extract_raw"))
    want = brute.replay_by_batch(staged.toPandas(), "unique_action_code")
    got = rc.action_batch_history(table(spark, os.path.join(data_root, scale), "action_extract_raw"))
    assert _rows(got, "unique_action_code") == _brute_rows(want, "unique_action_code")


@pytest.mark.parametrize("scale", SCALES)
def test_transaction_batch_replay_equals_step_by_step_merges(spark, data_root, scale):
    staged = rc.stage_transactions(table(spark, os.path.join(data_root, scale), "transaction_extract_raw"))

    def pb(r):
        return isinstance(r["technical_payment_center_code"], str) and r["technical_payment_center_code"].endswith("-PB")

    want = brute.replay_by_batch(staged.toPandas(), "item_technical_number", pb)
    got = rc.transaction_batch_history(table(spark, os.path.join(data_root, scale), "transaction_extract_raw"))
    assert _rows(got, "item_technical_number") == _brute_rows(want, "item_technical_number")


@pytest.mark.parametrize("scale", SCALES)
def test_replayed_histories_obey_the_laws(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert receivables_integrity(spark, folder).count() == 0


def receivables_integrity(spark, folder):
    return rc.history_integrity_check(spark, folder)


def _extracts(spark, rows):
    """Build landed-looking action rows: (key, day, value, load stamp, file)."""
    data = []
    for i, (key, day, value, stamp, file) in enumerate(rows):
        ext = None if day is None else f"{day:02d}/03/2024 01:00:00"
        data.append((ext, key, value, stamp, f"b-{stamp}", file, i + 1))
    df = spark.createDataFrame(
        data, "extraction_date string, unique_action_code string, state string, last_updated_datetime string, batch_id string, source_file string, source_line bigint"
    )
    return df.select(
        rc.parse_ts_strict(F.col("extraction_date")).alias("extraction_date"),
        "unique_action_code",
        "state",
        "last_updated_datetime",
        "batch_id",
        "source_file",
        "source_line",
        row_hash(["state"]).alias("row_hash"),
    )


MODEL = ("extraction_date", "unique_action_code", "state", "last_updated_datetime")


def _versions(df):
    return sorted((r["state"], r["valid_from"].day, None if r["valid_to"] is None else r["valid_to"].day) for r in df.collect())


def test_histories_can_be_compared_as_sets_of_rows(spark, data_root):
    raw = table(spark, os.path.join(data_root, "sf0.01"), "action_extract_raw")
    rebuilt = rc.action_batch_history(raw)
    kept = write_once(rebuilt)
    assert rebuilt.exceptAll(kept).count() == 0 and kept.exceptAll(rebuilt).count() == 0
