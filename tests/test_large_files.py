"""One large file read in splits, and files of one name. The deliveries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from landfall.plans.ingest import FEEDS, contents_from_folder, load_archive, run_feed
from landfall.session import shared_dir
from landfall.sources.delimited import read_header_csv
from landfall.sources.large_files import read_large_quoted, read_large_unquoted
from landfall.storage import Warehouse

COLUMNS = ["a", "b", "missing"]


def write(spark, text):
    folder = tempfile.mkdtemp(prefix="large-", dir=shared_dir(spark))
    with open(f"{folder}/big.csv", "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return folder


@pytest.fixture
def splits(spark):
    """Sets the number of bytes of a split."""
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    yield lambda size: [spark.conf.set(s, str(size)) for s in settings]
    for s in settings:
        spark.conf.unset(s)


@pytest.mark.parametrize("text", [
    "\ufeffB;A\n" + "".join(f'{i};"v{i % 7}\n' + "\r\n" * (i % 5 == 0) for i in range(900)) + "last",
    "A;B\r\n" + "NA;é\r\n" * 300,
    "A;B\n" + "1;2\n" * 400 + "1;2;3\n" + "1;2\n" * 400,
    "A;a\n1;2\n",
    "A;B\n",
    "\n\n",
    "",
])
def test_any_division_of_a_file_gives_the_rows_of_the_whole_file(spark, splits, text):
    path = write(spark, text) + "/big.csv"
    content = spark.createDataFrame([("big.csv", bytearray(text.encode()))], "file_name string, content binary")
    want = [sorted(map(tuple, df.collect())) for df in read_header_csv(content, COLUMNS, ";", False, True, fail_long=True)]
    for parts in (1, 3, 50):
        splits(max(len(text.encode()) // parts, 1) + 1)
        got = [sorted(map(tuple, df.collect())) for df in read_large_unquoted(spark, path, "big.csv", COLUMNS)]
        assert got == want, parts


def _quoted_text(seed):
    """Records with made-up fields, many with quotes, separators and line breaks in odd places."""
    rng = random.Random(seed)
    pieces = ["x", '"', '""', ";", "\n", "\r\n", "é", "NA", " ", '";"', '"\n"', '"a\nb"', '"a;b\n\n"', "\n1;2\n", "\n3;4\n"]
    return "A;B;C\n" + "".join(rng.choice(pieces) for _ in range(rng.choice([40, 400]))) + "x"


@pytest.mark.parametrize("text", [
    "\ufeff\"B\";\"A\nC\"\n" + "".join(f'{i};"v\n{i % 7}"\n' + "\r\n" * (i % 5 == 0) for i in range(200)),
    "A;B\n1;2\n1;2;3\n3;4\n",
    'A;B\n1;"never closed\n' + "2;3\n" * 50 + "end",
    *map(_quoted_text, range(2)),
])
def test_quoted_line_breaks_are_read_right_in_any_division(spark, splits, text):
    path = write(spark, text) + "/big.csv"
    content = spark.createDataFrame([("big.csv", bytearray(text.encode()))], "file_name string, content binary")
    fail_long = text.startswith("A;B\n1;2\n1;2;3")
    want = [sorted(map(str, df.collect())) for df in read_header_csv(content, COLUMNS, ";", True, True, fail_long=fail_long)]
    splits(len(text.encode()) // 9 + 1)
    got = [sorted(map(str, df.collect())) for df in read_large_quoted(spark, path, "big.csv", COLUMNS, ";", True, fail_long)]
    assert got == want


def test_an_archive_is_landed_and_logged_once(spark, splits):
    text = "Extraction Date;Item Technical Number\n" + "".join(f"d{i // 90};k{i % 60}\n" for i in range(360))
    root, feed = write(spark, text), FEEDS["transaction"]
    splits(500)
    wh = Warehouse(spark, f"{root}/warehouse")
    for _ in range(2):
        load_archive(spark, root, "big.csv", feed, wh)
        rows = wh.landed(feed.raw_table).select("source_line", "extraction_date", "item_technical_number").collect()
        first = {}
        for i in range(360):
            first.setdefault((f"d{i // 90}", f"k{i % 60}"), i + 1)
        assert sorted(map(tuple, rows)) == sorted((n, *key) for key, n in first.items())
        assert [r.file_name for r in wh.ledger("file_ledger").collect()] == ["big.csv"]


def test_files_of_one_name_land_once_each(spark, data_root):
    root = tempfile.mkdtemp(prefix="landing-", dir=shared_dir(spark))
    day = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc).timestamp()
    listed = []
    for i, part in enumerate(("east", "west")):
        path = f"landing/inbox/readership/{part}/readership_new.csv"
        os.makedirs(os.path.dirname(f"{root}/{path}"))
        with open(f"{root}/{path}", "w") as file:
            file.write(f"Transaction ID,Title\n{part},t\n")
        os.utime(f"{root}/{path}", (day, day))
        listed.append((i, path, "readership_new.csv", dt.datetime(2024, 6, 30), 40))
    files = spark.createDataFrame(listed, "file_id bigint, path string, file_name string, modified_at timestamp, size_bytes bigint")
    run = run_feed(spark, os.path.join(data_root, "odd"), FEEDS["readership_csv"], Warehouse(spark, f"{root}/warehouse"), files=files, contents=contents_from_folder(spark, root))
    landed = run.landed.select("transaction_id", "last_updated_datetime").collect()
    assert sorted(r.transaction_id for r in landed) == ["east", "west"] and len({r[1] for r in landed}) == 2
    assert run.ledger_rows.count() == 2 and run.rejects.count() == 0
