"""Spreadsheet deliveries: the cell grid of each workbook's first worksheet.

A workbook is a zip of XML parts. A ``mapInPandas`` step opens each workbook on an
executor with the standard library and yields one row per non-empty sheet row; header
detection and naming then run as Spark expressions (see ``operators.headers``).
"""

from __future__ import annotations

import io
import sys
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The executor-side parsers are shipped by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

GRID_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+", ref)
    idx = 0
    for ch in letters.group(0).upper() if letters else "":
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    names = set(archive.namelist())
    try:
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rid = first.get(f"{_REL}id") if first is not None else None
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                if path in names:
                    return path
    except (KeyError, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, list]]:
    """``(row_number, cells)`` of the first worksheet's rows that hold a non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            sst = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        sheet = ElementTree.fromstring(archive.read(_first_sheet_path(archive)))
    out = []
    next_row = 1
    for row in sheet.iter(f"{_MAIN}row"):
        number = int(row.get("r", next_row))
        next_row = number + 1
        values: dict[int, str] = {}
        next_col = 0
        for cell in row.iter(f"{_MAIN}c"):
            ref = cell.get("r")
            col = _column_index(ref) if ref else next_col
            next_col = col + 1
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is not None and value != "":
                values[col] = value
        if values:
            width = max(values) + 1
            out.append((number, [values.get(i) for i in range(width)]))
    return out


def _grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        names, numbers, cells, errors = [], [], [], []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            try:
                rows = sheet_rows(content)
            except Exception:  # whatever is wrong with one workbook, the other files still load
                names.append(name)
                numbers.append(None)
                cells.append(None)
                errors.append("unreadable")
                continue
            for number, row in rows:
                names.append(name)
                numbers.append(number)
                cells.append(row)
                errors.append(None)
        yield pd.DataFrame({"file_name": names, "row_number": numbers, "cells": cells, "error": errors})


def scan_grid(files: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda grid: grid) -> tuple[DataFrame, DataFrame]:
    """``(file_name, row_number, cells)`` for every non-empty row of each first worksheet.

    ``cells`` is indexed by zero-based column up to the row's last non-empty cell, with
    NULL for absent or empty cells; string cells give their text and numeric cells their
    stored value text. Also returns ``(file_name, reason)`` for unreadable workbooks.
    A caller that uses the result more than once can have ``keep`` write the cells, so that
    workbooks are opened once.
    """
    grid = keep(files.select("file_name", "content").mapInPandas(_grids, GRID_SCHEMA))
    rows = grid.where("error IS NULL").drop("error")
    rejects = grid.where("error IS NOT NULL").select("file_name", grid["error"].alias("reason"))
    return rows, rejects
