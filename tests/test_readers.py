"""Readers against an independent parse with Python's csv and zipfile modules."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import SCALES
from landfall.functions.text import NULL_TOKENS, normalize_name, null_if_token
from landfall.plans import readership, receivables
from landfall.schemas import ACTION_COLUMNS, READERSHIP_CSV_COLUMNS, TRANSACTION_COLUMNS
from landfall.tables import table


def _null(v):
    return None if v in NULL_TOKENS else v


def _records(text: str, delimiter: str, quoted: bool):
    if quoted:
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True, strict=False)
    else:
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quoting=csv.QUOTE_NONE)
    return [r for r in reader if r != []]


def expected_rows(files, delimiter, quoted, receivables_names, columns, drop_long):
    out = []
    for name, content in files:
        text = bytes(content).decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
        recs = _records(text, delimiter, quoted)
        if not recs:
            continue
        header = [normalize_name(h, receivables_names) for h in recs[0]]
        data = recs[1:]
        if not drop_long and any(len(r) > len(header) for r in data):
            continue
        kept = [r for r in data if len(r) <= len(header)] if drop_long else data
        for i, r in enumerate(kept, start=1):
            vals = {h: _null(r[j]) if j < len(r) else None for j, h in enumerate(header)}
            out.append((name, i, *[vals.get(c) for c in columns]))
    return sorted(out, key=repr)


def _files(spark, folder, feed, extra=None):
    df = table(spark, folder, "feed_files").where(F.col("feed") == feed)
    if extra is not None:
        df = df.where(extra)
    return [(r["file_name"], r["content"]) for r in df.select("file_name", "content").collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_readership_csv_matches_python_csv(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    files = _files(spark, folder, "readership_csv", F.col("file_name").contains("readership"))
    want = expected_rows(files, ",", True, False, READERSHIP_CSV_COLUMNS, drop_long=True)
    got = sorted((tuple(r) for r in readership.csv_skip_bad_lines(spark, folder).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_semicolon_actions_match_python_csv(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = expected_rows(_files(spark, folder, "actions"), ";", True, True, ACTION_COLUMNS, drop_long=False)
    got = sorted((tuple(r) for r in receivables.csv_semicolon(spark, folder).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_unquoted_transactions_match_python_csv(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = expected_rows(_files(spark, folder, "transaction"), ";", False, True, TRANSACTION_COLUMNS, drop_long=False)
    want = sorted(((n, i, f[0], f[8], tuple(f)) for n, i, *f in want), key=repr)
    got = receivables.csv_unquoted_bom(spark, folder).collect()
    got = sorted(((r[0], r[1], r[2], r[3], tuple(r[4])) for r in got), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", ("sf0.01", "sf0.1"))
def test_parsed_files_equal_their_landed_rows(spark, data_root, scale):
    """Files delivered and also landed by an earlier load parse to exactly the landed rows,
    once the landed text's null tokens are read as NULL (raw tables keep the text)."""
    folder = os.path.join(data_root, scale)
    parsed = readership.csv_skip_bad_lines(spark, folder).withColumnRenamed("file_name", "source_file")
    landed = table(spark, folder, "read_events_raw")
    common = parsed.select("source_file").distinct().join(landed.select("source_file").distinct(), "source_file")
    assert common.count() > 0
    cols = ["source_file", "source_line", *READERSHIP_CSV_COLUMNS]
    a = parsed.join(common, "source_file").select(*cols)
    b = landed.join(common, "source_file").select(
        "source_file", "source_line", *[null_if_token(c).alias(c) for c in READERSHIP_CSV_COLUMNS]
    ).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _decode_zip_text(data: bytes) -> str:
    text = data.decode("latin-1")
    out, i = [], 0
    pattern = re.compile(r"\\u([0-9a-fA-F]{4})|\\x([0-9a-fA-F]{2})|\\n|\\t|\\\\")
    for m in pattern.finditer(text):
        out.append(text[i:m.start()])
        tok = m.group(0)
        if m.group(1):
            out.append(chr(int(m.group(1), 16)))
        elif m.group(2):
            out.append(chr(int(m.group(2), 16)))
        else:
            out.append({"\\n": "\n", "\\t": "\t", "\\\\": "\\"}[tok])
        i = m.end()
    out.append(text[i:])
    return "".join(out)


@pytest.mark.parametrize("scale", SCALES)
def test_zip_scan_matches_python_zipfile(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = []
    for name, content in _files(spark, folder, "readership_zip"):
        with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
            text = _decode_zip_text(z.read(z.infolist()[0]))
        lines = [ln for ln in text.split("\n") if ln != ""]
        kept = [ln.split("|") for ln in lines if len(ln.split("|")) <= 11]
        for i, f in enumerate(kept, start=1):
            want.append((name, i, len(f), tuple(_null(v) for v in f)))
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in readership.zip_delimited_scan(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
