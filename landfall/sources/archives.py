"""Zipped deliveries: the first member of each archive, read as pipe-delimited text.

Spark has no unzip expression, so a small ``mapInPandas`` step opens each archive on an
executor and returns the first member's bytes. Decoding, escape handling, line and field
splitting run in the JVM.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.delimited import null_tokens_in

# The executor-side parsers are shipped by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("member", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def _first_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        members, errors = [], []
        for content in pdf["content"]:
            member, error = None, None
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    infos = [i for i in archive.infolist() if not i.is_dir()]
                    if infos:
                        member = archive.read(infos[0])
                    else:
                        error = "empty"
            except Exception:  # whatever is wrong with one archive, the other files still load
                error = "unreadable"
            members.append(member)
            errors.append(error)
        yield pd.DataFrame({"file_name": pdf["file_name"], "member": members, "error": errors})


def first_member(files: DataFrame) -> DataFrame:
    """``(file_name, member, error)``: bytes of each archive's first member, or why not."""
    return files.select("file_name", "content").mapInPandas(_first_members, _MEMBER_SCHEMA)


# Backslash escapes decoded in zipped text: runs of \uXXXX code units (a surrogate only
# as part of a high-low pair, so the run always decodes), \xXX, \n, \t and \\;
# everything else, including a lone surrogate escape, stays plain text.
_UNIT = r"\\u(?:[0-9a-cA-CefEF][0-9a-fA-F]{3}|[dD][0-7][0-9a-fA-F]{2}|[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})"
_ESCAPE_TOKENS = rf"((?:{_UNIT})+|\\x[0-9a-fA-F]{{2}}|\\n|\\t|\\\\|\\|[^\\]+)"


def _decode_token(tok: Column) -> Column:
    hex_run = F.regexp_replace(tok, r"\\u", "")
    return (
        F.when(tok.startswith("\\u"), F.decode(F.unhex(hex_run), "UTF-16BE"))
        .when(tok.startswith("\\x"), F.decode(F.unhex(F.substring(tok, 3, 2)), "ISO-8859-1"))
        .when(tok == "\\n", F.lit("\n"))
        .when(tok == "\\t", F.lit("\t"))
        .when(tok == "\\\\", F.lit("\\"))
        .otherwise(tok)
    )


def decode_escaped_latin1(data: Column) -> Column:
    """Bytes read one byte per Latin-1 character, then backslash escapes replaced."""
    text = F.decode(data, "ISO-8859-1")
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKENS), 1)
    return F.array_join(F.transform(tokens, _decode_token), "")


def scan_pipe_lines(files: DataFrame, max_fields: int = 11,
                    keep: Callable[[DataFrame], DataFrame] = lambda members: members) -> tuple[DataFrame, DataFrame]:
    """Lines of each archive's first member, as ``(file_name, source_line, n_fields, fields)``.

    Lines end at LF and blank lines are skipped; fields split on every ``|``; lines with
    more than ``max_fields`` fields are dropped and ``source_line`` counts kept lines.
    Null tokens become NULL. Also returns ``(file_name, reason)`` for archives that could
    not be read. A caller that uses both can have ``keep`` write the members, so that archives
    are opened once.
    """
    members = keep(first_member(files))
    text = decode_escaped_latin1(F.col("member"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line != "")
    fields = F.transform(lines, lambda line: F.split(line, r"\|", -1))
    kept = F.filter(fields, lambda f: F.size(f) <= max_fields)
    good = members.where(F.col("error").isNull())
    rows = good.select("file_name", F.posexplode(kept).alias("_pos", "_f")).select(
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("source_line"),
        F.size("_f").alias("n_fields"),
        null_tokens_in(F.col("_f")).alias("fields"),
    )
    rejects = members.where(F.col("error").isNotNull()).select("file_name", F.col("error").alias("reason"))
    return rows, rejects
