"""Hand-built edge cases for the column functions, readers, selection rules and reports."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from landfall.functions import normalize_name, parse_ts_auto, parse_ts_format, parse_ts_strict, row_hash, split_doc_id
from landfall.operators import dedup, selection
from landfall.plans import readership
from landfall.sources import archives, delimited, workbooks


def files(spark, *items):
    return spark.createDataFrame([(n, bytearray(c)) for n, c in items], "file_name string, content binary")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_header_names_follow_the_rules():
    assert normalize_name("Date/time read") == "datetime_read"
    assert normalize_name("E-mail") == "e_mail"
    assert normalize_name("# Pages") == "number_of_pages"
    assert normalize_name("Doc ID (contributor)") == "doc_id_contributor"
    assert normalize_name("Amt.USD", receivables=True) == "amt_usd"
    assert normalize_name("Amt.USD") == "amt.usd"
    assert normalize_name("Remaining Amount ", receivables=True) == "remaining_amount_"


def test_timestamp_parsers(spark):
    got = one_col(spark, ["5-mar-2024 3:07", "31-Feb-2024 03:07", "05-MAR-2024 13:07", None, "5-mar-2024"], parse_ts_format)
    assert got == [dt.datetime(2024, 3, 5, 3, 7), None, dt.datetime(2024, 3, 5, 13, 7), None, None]
    auto = one_col(
        spark,
        [" 2024-06-16T16:40:05Z ", "2024-13-45 25:61:00", "06/16/2024 11:36", "1718579493", "15-Jun-2024 15:49", "2024-06-16", "junk", "2024"],
        parse_ts_auto,
    )
    assert auto == [
        dt.datetime(2024, 6, 16, 16, 40, 5), None, dt.datetime(2024, 6, 16, 11, 36), dt.datetime(2024, 6, 16, 23, 11, 33),
        dt.datetime(2024, 6, 15, 15, 49), dt.datetime(2024, 6, 16), None, dt.datetime(1970, 1, 1, 0, 33, 44),
    ]
    assert one_col(spark, ["01/11/2025 01:00:00", None], parse_ts_strict) == [dt.datetime(2025, 11, 1, 1, 0), None]
    with pytest.raises(Exception, match="31/02/2025 01:00:00"):
        one_col(spark, ["31/02/2025 01:00:00"], parse_ts_strict)


def test_split_doc_id(spark):
    df = spark.createDataFrame([("a_b_c",), ("a",), ("a_b",), (None,)], "s string")
    got = [tuple(r) for r in df.select(split_doc_id("s", -2), split_doc_id("s", 4)).collect()]
    assert got == [("b", ""), ("", ""), ("a", ""), (None, None)]


def test_row_hash_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "", "b")], "x string, y string, z string")
    assert {r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()} == {"8e4350bbfbeaae12c71013d7e16e6603"}


def test_comma_csv_pads_short_drops_long_and_maps_null_tokens(spark):
    rows, _ = delimited.read_header_csv(files(spark, ("f.csv", b"a,b,c\n1,2,3\n4,5\n6,7,8,9\nNA,,x\n")), ["a", "b", "c"])
    assert [tuple(r) for r in rows.select("source_line", "a", "b", "c").orderBy("source_line").collect()] == [
        (1, "1", "2", "3"), (2, "4", "5", None), (3, None, None, "x"),
    ]


def test_csv_files_are_independent_and_keep_text(spark):
    rows, _ = delimited.read_header_csv(files(spark, ("1.csv", b"id,n\n007,12\n"), ("2.csv", b"n,id\n13,008\n")), ["id", "n"])
    assert sorted(tuple(r) for r in rows.select("file_name", "id", "n").collect()) == [("1.csv", "007", "12"), ("2.csv", "008", "13")]


def test_quoted_semicolon_fields_and_line_breaks(spark):
    content = b'a;b\r\n1;"x ""y"" z"\r\n2;"line one\nline two"\r\n;lead empty\r\n'
    rows, rejects = delimited.read_header_csv(files(spark, ("s.csv", content)), ["a", "b"], sep=";", fail_long=True)
    assert [tuple(r) for r in rows.select("a", "b").orderBy("source_line").collect()] == [
        ("1", 'x "y" z'), ("2", "line one\nline two"), (None, "lead empty"),
    ]
    assert rejects.count() == 0


def test_semicolon_file_with_an_over_long_record_fails_whole(spark):
    rows, rejects = delimited.read_header_csv(
        files(spark, ("bad.csv", b"a;b\n1;2\n3;4;5\n"), ("good.csv", b"a;b\n1;2\n")), ["a", "b"], sep=";", fail_long=True
    )
    assert [r[0] for r in rows.select("file_name").collect()] == ["good.csv"]
    assert [tuple(r) for r in rejects.collect()] == [("bad.csv", "too_many_fields")]


def test_unquoted_reader_strips_bom_and_keeps_quotes(spark):
    rows, _ = delimited.read_header_csv(
        files(spark, ("t.csv", "﻿Id;Note\n1;\"open\n".encode())), ["id", "note"], sep=";", quoted=False, receivables_names=True
    )
    assert [tuple(r) for r in rows.select("id", "note").collect()] == [("1", '"open')]


def _zip(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_zip_first_member_repairs_split_titles(spark):
    first = b"D1|a|b|c|d|e|f|2024-06-16 07:41:00|Plain|Credit\nD2|a|b|c|d|e|f|2024-06-16 07:41:00|Alpha |Beta|Equity\nD3|1|2|3|4|5|6|7|8|9|10|11\nD4|a|b|c|d|e|f|x|R\\u00e9sum\\u00e9|Cat\n"
    lines, rejects = archives.scan_pipe_lines(files(spark, ("v.zip", _zip(("views.txt", first), ("readme.txt", b"X|Y"))), ("bad.zip", b"not a zip")))
    views = readership.repair_views(lines)
    got = [(r["raw_doc_id"], r["title"], r["category"]) for r in views.orderBy("source_line").collect()]
    assert got == [("D1", "Plain", "Credit"), ("D2", "Alpha:Beta", "Equity"), ("D4", "Résumé", "Cat")]
    assert [tuple(r) for r in rejects.collect()] == [("bad.zip", "unreadable")]


def _xlsx(rows_xml: str, strings: list[str]) -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    return _zip(
        ("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="R" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        ("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>'),
        ("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>"),
        ("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>"),
    )


def test_workbook_grid_and_banner_header(spark):
    sheet = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row><row r="2"></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="s"><v>2</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>x</t></is></c><c r="B4" t="s"><v>3</v></c><c r="D4"><v>8</v></c></row>'
    )
    book = _xlsx(sheet, ["Title", "Doc ID", "Date/time read", "5-Jun-2024 13:07"])
    grid, rejects = workbooks.scan_grid(files(spark, ("w.xlsx", book), ("x.xlsx", b"junk")))
    assert [(r["row_number"], list(r["cells"])) for r in grid.orderBy("row_number").collect()] == [
        (1, [None, "Title"]), (3, ["Doc ID", "Date/time read"]), (4, ["x", "5-Jun-2024 13:07", None, "8"]),
    ]
    assert [tuple(r) for r in rejects.collect()] == [("x.xlsx", "unreadable")]
    located = readership.locate_banner(grid)
    assert {(r["title_column"], r["header_row"]) for r in located.collect()} == {(1, 3)}


def test_spacer_header_prefers_the_first_label(spark):
    sheet = '<row r="2"><c r="A2" t="s"><v>1</v></c></row><row r="5"><c r="A5" t="s"><v>0</v></c><c r="C5" t="s"><v>2</v></c></row>'
    book = _xlsx(sheet, ["Refinitiv Doc ID", "LSEG Doc ID", "Local Doc ID"])
    grid, _ = workbooks.scan_grid(files(spark, ("s.xlsx", book)))
    located = readership.locate_spacer(grid)
    rows = {(r["label"], r["header_row"]) for r in located.collect()}
    assert rows == {("Refinitiv Doc ID", 5)}
    names = located.select(F.transform("header", lambda e: e["name"])).first()[0]
    assert list(names) == ["refinitiv_doc_id", "local_doc_id"]


def test_file_rules(spark):
    df = spark.createDataFrame([(n,) for n in ["stats_MAY.csv", "dismay.csv", "x.dat", "stats_0301.csv"]], "file_name string")
    kept = [r[0] for r in selection.filename_exclude(df).where("NOT rejected").collect()]
    assert kept == ["stats_0301.csv"]
    routed = selection.route_files(spark.createDataFrame([(n,) for n in ["Actions_20250101.csv", "KPI_20250101.csv", "test.csv"]], "file_name string"), "Actions")
    assert [r["file_name"] for r in routed.collect()] == ["Actions_20250101.csv"]
    t = spark.createDataFrame([(dt.datetime(2024, 6, 24),)], "modified_at timestamp")
    as_of = selection.ts("2024-07-01 00:00:00")
    assert selection.lookback_filter(t, as_of, 7, True).count() == 1
    assert selection.lookback_filter(t, as_of, 7, False).count() == 0


def test_keep_first_and_stats(spark):
    df = spark.createDataFrame([("f", "b", i, k) for i, k in enumerate(["k1", "k1", "k2", "k1"], start=1)], "source_file string, batch_id string, source_line bigint, key string")
    assert sorted(r["source_line"] for r in dedup.keep_first_per_load(df, ["key"]).collect()) == [1, 3]
    stats = dedup.dedup_stats(df, ["key"]).first()
    assert (stats["initial"], stats["duplicated"], stats["removed"], stats["final"]) == (4, 3, 2, 2)


def test_current_state_prefers_null_dated_rows(spark):
    df = spark.createDataFrame(
        [("k", dt.datetime(2024, 1, 2), "s1", "f", 1, "b1"), ("k", None, "s0", "f", 2, "b0")],
        "k string, extraction_date timestamp_ntz, last_updated_datetime string, source_file string, source_line bigint, batch_id string",
    )
    assert dedup.current_state(df, "k").first()["extraction_date"] is None


def _report(campaigns):
    return json.dumps({"data": {"advertisable": {"byEID": {"campaigns": campaigns}}}})


def test_workbook_without_a_header_label_is_rejected(spark):
    from landfall.plans.ingest import FEEDS

    good = _xlsx('<row r="3"><c r="A3" t="s"><v>0</v></c></row><row r="4"><c r="A4" t="s"><v>1</v></c></row>', ["LSEG Doc ID", "R1"])
    bad = _xlsx('<row r="3"><c r="A3" t="s"><v>0</v></c></row>', ["Doc"])
    parsed = FEEDS["readership_xlsx_spacer"].parse(files(spark, ("good.xlsx", good), ("bad.xlsx", bad), ("junk.xlsx", b"junk")))
    reasons = {r["file_name"]: r["_reason"] for r in parsed.where("_reason IS NOT NULL").collect()}
    assert reasons == {"bad.xlsx": "no_header", "junk.xlsx": "unreadable"}
    assert [r["refinitiv_doc_id"] for r in parsed.where("_reason IS NULL").collect()] == ["R1"]


def test_wide_rows_stay_in_place_unless_their_key_repeats(spark, monkeypatch, capsys):
    raw = spark.createDataFrame(
        [("f", "b", 3, "d", "k"), ("f", "b", 2, "d", "k"), ("f", "b", 2, "d", "k"), ("f", "b", 4, None, "k"), ("f", "b", 5, None, "k"), ("f", "c", 3, "d", "k"), ("g", "b", 1, "d", None)],
        "source_file string, batch_id string, source_line long, d string, k string",
    )
    want = [("f", "b", 2, "d", "k"), ("f", "b", 4, None, "k"), ("f", "c", 3, "d", "k"), ("g", "b", 1, "d", None)]
    found = dedup.keep_first_of_wide(raw, ["d", "k"])
    found.explain()
    plan = capsys.readouterr().out
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert plan.count("Exchange hashpartitioning") == 1 and "LeftSemi" in plan.split("Exchange hashpartitioning")[1]
    monkeypatch.setattr(dedup, "MOST_REPEATED", 1)
    assert sorted(map(tuple, dedup.keep_first_of_wide(raw, ["d", "k"]).collect()), key=str) == sorted(want, key=str)
