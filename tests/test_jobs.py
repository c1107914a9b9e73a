"""Daily jobs: reruns add nothing, crashes between landing and logging are retried, bad
files are quarantined, views are published in prod only."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from landfall.operators import ledger as ledgers
from landfall.plans import ingest, jobs, readership, receivables
from landfall.plans.ingest import FEEDS, raw_table, run_feed
from landfall.schemas import READERSHIP_CSV_COLUMNS
from landfall.session import shared_dir
from landfall.storage import Warehouse
from landfall.tables import table


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=shared_dir(spark)))


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


EARLY = "2024-06-26 12:00:00"


@pytest.fixture(scope="module")
def early_folder(spark, data_root):
    """The tables as they stood at ``EARLY``: later files are not delivered yet."""
    folder = tempfile.mkdtemp(prefix="early-", dir=shared_dir(spark))
    for name in os.listdir(_folder(data_root)):
        if name != "feed_files.parquet":
            os.symlink(os.path.join(_folder(data_root), name), os.path.join(folder, name))
    table(spark, _folder(data_root), "feed_files").where(F.col("modified_at") <= F.lit(EARLY).cast("timestamp")).write.parquet(f"{folder}/feed_files.parquet")
    return folder


def test_readership_job_rerun_loads_nothing(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    first = jobs.readership_csv_job(spark, folder, warehouse=wh)
    raw_rows = wh.landed("read_events_raw").count()
    ledger_rows = wh.ledger("file_ledger").count()
    second = jobs.readership_csv_job(spark, folder, warehouse=wh)
    assert wh.landed("read_events_raw").count() == raw_rows
    assert wh.ledger("file_ledger").count() == ledger_rows
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_job_output_is_the_model_over_landed_plus_new_rows(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    out = jobs.readership_csv_job(spark, folder, warehouse=wh)
    landed = wh.landed("read_events_raw", table(spark, folder, "read_events_raw"))
    stamps = landed.select("source_file", "last_updated_datetime").distinct().groupBy("source_file").count()
    assert stamps.where("count > 1").count() == 0
    newest_old = table(spark, folder, "read_events_raw").agg(F.max("last_updated_datetime")).first()[0]
    assert landed.where(F.col("last_updated_datetime") <= newest_old).count() == 0
    expected = readership.dedup_readership_csv(table(spark, folder, "read_events_raw").unionByName(landed))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_crash_between_landing_and_logging_is_retried_once(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    feed = FEEDS["readership_csv"]
    crashed = run_feed(spark, folder, feed, wh)
    # Simulate the crash: the rows stay landed, the ledger rows are lost.
    lost = wh.ledger("file_ledger")
    crashed_batch = crashed.batch_id
    fresh = Warehouse(spark, wh.root + "-retry")
    wh.landed("read_events_raw").write.partitionBy("batch_id").parquet(fresh.raw_path("read_events_raw"))
    retry = run_feed(spark, folder, feed, fresh)
    assert retry.files.count() == crashed.files.count() > 0
    visible = ledgers.visible_rows(fresh.landed("read_events_raw"), fresh.ledger("file_ledger"), "prod")
    assert visible.where(F.col("batch_id") == crashed_batch).count() == 0
    assert visible.groupBy("source_file", "source_line").count().where("count > 1").count() == 0
    assert lost.count() == crashed.files.count()


def test_bad_files_are_quarantined_and_retried(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    run = run_feed(spark, folder, FEEDS["actions"], wh)
    rejected = {r["file_name"]: r["reason"] for r in run.rejects.collect()}
    assert rejected == {"t000_Actions_20240627_partial.csv": "too_many_fields"}
    logged = {r["file_name"] for r in run.ledger_rows.collect()}
    assert "t000_Actions_20240627_partial.csv" not in logged and len(logged) == run.files.count() - 1
    again = run_feed(spark, folder, FEEDS["actions"], wh)
    assert [r["file_name"] for r in again.files.collect()] == ["t000_Actions_20240627_partial.csv"]


def test_actions_job_history_and_prod_views(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    current = jobs.actions_daily_job(spark, folder, warehouse=wh)
    raw = raw_table(spark, folder, FEEDS["actions"], wh)
    assert current.exceptAll(receivables.current_actions(raw).select(*receivables.ACTION_MODEL)).count() == 0
    assert spark.table("ACTIONS_HISTORY").where("valid_to IS NULL").groupBy("unique_action_code").count().where("count > 1").count() == 0
    dev = _wh(spark)
    spark.sql("DROP VIEW ACTIONS_CURRENT")
    jobs.actions_daily_job(spark, folder, env="dev", warehouse=dev)
    assert not spark.catalog.tableExists("ACTIONS_CURRENT")


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("job, feed, full, view, replay", [
    (jobs.actions_daily_job, "actions", lambda raw: receivables.current_actions(raw).select(*receivables.ACTION_MODEL),
     "ACTIONS_HISTORY", receivables.action_batch_history),
    (jobs.readership_csv_job, "readership_csv", readership.dedup_readership_csv, None, None),
])
def test_a_job_stopped_before_any_write_is_made_up_for(spark, data_root, early_folder, monkeypatch, job, feed, full, view, replay):
    """The job is stopped before its first table write, then before its second, and so on. The
    run after each stop must give what a rebuild over all logged rows gives."""
    folder, write = _folder(data_root), Warehouse._write
    for stop_at in range(1, 9):
        wh, calls = _wh(spark), []

        def failing(self, name, *args):
            calls.append(name)
            if len(calls) == stop_at:
                raise _Stopped(name)
            return write(self, name, *args)

        monkeypatch.setattr(Warehouse, "_write", failing)
        try:
            job(spark, early_folder, as_of=EARLY, warehouse=wh)
        except _Stopped:
            pass
        else:
            assert stop_at > 2
            break
        finally:
            monkeypatch.setattr(Warehouse, "_write", write)
        out = job(spark, folder, warehouse=wh)
        raw = raw_table(spark, folder, FEEDS[feed], wh)
        assert wh.landed(FEEDS[feed].raw_table).select("batch_id").distinct().count() == 2
        same(out, full(raw))
        if view:
            kept = spark.table(view)
            same(kept, replay(raw).select(*kept.columns))


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_selects_nothing_after_the_run_is_logged(spark, data_root):
    folder, wh = _folder(data_root), _wh(spark)
    runs = ingest.daily_run(spark, folder, warehouse=wh)
    chosen = {r["file_id"] for run in runs.values() for r in run.files.collect()}
    assert chosen == {r["file_id"] for r in ingest.incremental_ingest(spark, folder).collect()}
    again = ingest.daily_run(spark, folder, warehouse=wh)
    leftover = {r["file_name"] for run in again.values() for r in run.files.collect()}
    assert leftover == {r["file_name"] for run in runs.values() for r in run.rejects.collect()}


def test_raw_rows_are_text_exactly_as_parsed(spark, data_root):
    folder = _folder(data_root)
    appended = ingest.raw_append(spark, folder)
    parsed = readership.csv_skip_bad_lines(spark, folder).withColumnRenamed("file_name", "source_file")
    a = appended.select("source_file", "source_line", *READERSHIP_CSV_COLUMNS)
    b = parsed.join(appended.select("source_file").distinct(), "source_file").select("source_file", "source_line", *READERSHIP_CSV_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert all(t == "string" for c, t in appended.dtypes if c != "source_line")


def test_two_incremental_runs_equal_a_full_rebuild(spark, data_root, early_folder):
    folder, wh = _folder(data_root), _wh(spark)
    jobs.actions_daily_job(spark, early_folder, as_of=EARLY, warehouse=wh)
    current = jobs.actions_daily_job(spark, folder, as_of="2024-07-01 00:00:00", warehouse=wh)
    raw = raw_table(spark, folder, FEEDS["actions"], wh)
    assert wh.landed("action_extract_raw").select("batch_id").distinct().count() == 2
    full_current = receivables.current_actions(raw).select(*receivables.ACTION_MODEL)
    assert current.exceptAll(full_current).count() == 0 and full_current.exceptAll(current).count() == 0
    kept = spark.table("ACTIONS_HISTORY")
    full = receivables.action_batch_history(raw).select(*kept.columns)
    assert kept.exceptAll(full).count() == 0 and full.exceptAll(kept).count() == 0


def test_two_incremental_transaction_runs_equal_a_full_rebuild(spark, data_root, early_folder):
    folder, wh = _folder(data_root), _wh(spark)
    jobs.transactions_daily_job(spark, early_folder, as_of=EARLY, warehouse=wh)
    current = jobs.transactions_daily_job(spark, folder, as_of="2024-07-01 00:00:00", warehouse=wh)
    raw = raw_table(spark, folder, FEEDS["transaction"], wh)
    full_current = receivables.current_transactions(raw).select(*receivables.TRANSACTION_MODEL)
    assert current.exceptAll(full_current).count() == 0 and full_current.exceptAll(current).count() == 0
    kept = spark.table("TRANSACTIONS_HISTORY")
    full = receivables.transaction_batch_history(raw).select(*kept.columns)
    assert kept.exceptAll(full).count() == 0 and full.exceptAll(kept).count() == 0


def test_feed_run_over_a_real_folder_reads_only_new_files(spark, data_root):
    """The same run over files on disk: listed with the binary file source, and only the
    chosen files' bytes read."""
    import datetime as dt
    import os as _os

    folder = _folder(data_root)
    root = tempfile.mkdtemp(prefix="landing-", dir=shared_dir(spark))
    delivered = table(spark, folder, "feed_files").where(F.col("path").startswith("landing/inbox/readership/")).collect()
    for r in delivered:
        target = _os.path.join(root, r["path"])
        _os.makedirs(_os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
        stamp = r["modified_at"].replace(tzinfo=dt.timezone.utc).timestamp()
        _os.utime(target, (stamp, stamp))
    listed = selection_list(spark, root)
    wh = _wh(spark)
    run = run_feed(spark, folder, FEEDS["readership_csv"], wh, files=listed, contents=ingest.contents_from_folder(spark, root))
    ref = run_feed(spark, folder, FEEDS["readership_csv"], _wh(spark))
    cols = ["source_file", "source_line", *READERSHIP_CSV_COLUMNS]
    a, b = run.landed.select(*cols), ref.landed.select(*cols)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def selection_list(spark, root):
    from landfall.operators.selection import list_folder

    listed = list_folder(spark, root)
    prefix = "file:" + root.rstrip("/") + "/"
    return listed.withColumn("path", F.regexp_replace("path", "^" + prefix.replace(".", "\\\\."), ""))


def test_two_incremental_readership_runs_equal_a_full_rebuild(spark, data_root, early_folder):
    folder, wh = _folder(data_root), _wh(spark)
    jobs.readership_csv_job(spark, early_folder, as_of=EARLY, warehouse=wh)
    out = jobs.readership_csv_job(spark, folder, as_of="2024-07-01 00:00:00", warehouse=wh)
    assert wh.landed("read_events_raw").select("batch_id").distinct().count() == 2
    full = readership.dedup_readership_csv(raw_table(spark, folder, FEEDS["readership_csv"], wh))
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    views = jobs.readership_zip_job(spark, early_folder, as_of=EARLY, warehouse=wh)
    views = jobs.readership_zip_job(spark, folder, as_of="2024-07-01 00:00:00", warehouse=wh)
    full_views = readership.views_model(raw_table(spark, folder, FEEDS["readership_zip"], wh))
    assert views.exceptAll(full_views).count() == 0 and full_views.exceptAll(views).count() == 0


def test_all_readership_feeds_in_one_run(spark, data_root, early_folder, monkeypatch):
    """A run that stops while a feed lands its files leaves every table as it was; the next one
    gives what the five jobs give."""
    folder, wh, append = _folder(data_root), _wh(spark), Warehouse.append_raw
    before = jobs.readership_feeds_job(spark, early_folder, as_of=EARLY, warehouse=wh)
    written = wh._read(wh._versions_path()).count()

    def failing(self, name, rows):
        if name == FEEDS["readership_zip"].raw_table:
            raise _Stopped(name)
        return append(self, name, rows)

    monkeypatch.setattr(Warehouse, "append_raw", failing)
    with pytest.raises(_Stopped):
        jobs.readership_feeds_job(spark, folder, warehouse=wh)
    monkeypatch.setattr(Warehouse, "append_raw", append)
    assert wh._read(wh._versions_path()).count() == written
    out = jobs.readership_feeds_job(spark, folder, warehouse=wh)
    assert out.count() > before.count()
    own = {
        "readership_csv": (jobs.readership_csv_job, "transaction_date"), "readership_zip": (jobs.readership_zip_job, "viewed_datetime"),
        "readership_xlsx_banner": (jobs.readership_xlsx_banner_job, "date_time_read"), "readership_xlsx_spacer": (jobs.readership_xlsx_spacer_job, "viewed_date"),
        "readership_csv_segment": (jobs.readership_csv_segment_job, "event_date"),
    }
    for feed, (job, read_at) in own.items():
        alone = _wh(spark)
        job(spark, early_folder, as_of=EARLY, warehouse=alone)
        rows = job(spark, folder, warehouse=alone).select(F.col(read_at).alias("read_at"))
        assert rows.count() > 0
        same(out.where(F.col("feed") == feed).select("read_at"), rows)
    same(jobs.readership_feeds_job(spark, folder, warehouse=wh), out)
