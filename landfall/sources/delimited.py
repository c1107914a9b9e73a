"""Delimited text deliveries: comma CSV, semicolon extracts with and without quoting.

Parsing runs in the JVM with built-in expressions: the file text is cut into records by
a quote-aware regular expression, records into fields, and the header record names the
fields. Nothing is sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import NULL_TOKENS, normalize_name_col, null_if_token

_PLAIN_RECORD = r"([^\n]*+)(?:\n|$)"


def _quoted_record(sep: str) -> str:
    """One record: quoted fields (which may hold line breaks and doubled quotes; an unterminated
    one runs to the end of the text) and plain text; ends at LF or end. A quote opens a field
    only where the field starts, elsewhere it is plain text."""
    s = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return rf'((?:(?<![^{s}\n])"(?:[^"]++|"")*+(?:"|$)|"|[^"\n]++)*+)(?:\n|$)'


def _quoted_field(sep: str) -> str:
    # Every match starts with its separator, so no match is empty: an empty match would
    # make the regex engine skip the next character and lose a field.
    s = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return rf'{s}("(?:[^"]++|"")*+(?:"[^{s}]*+|$)|[^{s}]*+)'


def file_text(content: Column) -> Column:
    """UTF-8 text of the file bytes, without a leading byte-order mark.

    A cast rather than ``decode`` so that malformed bytes become replacement characters
    instead of failing the task.
    """
    return F.regexp_replace(content.cast("string"), "^\ufeff", "")


def split_records(text: Column, sep: str, quoted: bool) -> Column:
    """Array of the non-blank records of a text; a CR before the LF is removed."""
    raw = F.regexp_extract_all(text, F.lit(_quoted_record(sep) if quoted else _PLAIN_RECORD), 1)
    trimmed = F.transform(raw, lambda r: F.regexp_replace(r, "\r$", ""))
    return F.filter(trimmed, lambda r: r != "")


def _unquote(field: Column) -> Column:
    """Text inside the quotes, with doubled quotes undone, and any text after the closing quote."""
    parts = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
    inner, rest = F.regexp_extract(field, parts, 1), F.regexp_extract(field, parts, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(record: Column, sep: str, quoted: bool) -> Column:
    """Array of the field texts of one record, quotes removed where quoting applies."""
    if quoted:
        prefixed = F.concat(F.lit(sep), record)
        return F.transform(F.regexp_extract_all(prefixed, F.lit(_quoted_field(sep)), 1), _unquote)
    return F.split(record, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)


def null_tokens_in(values: Column) -> Column:
    """Array with every reader null token replaced by NULL."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.transform(values, lambda v: F.when(~F.array_contains(tokens, v), v))


def _split_lines(text: Column, sep: str, quoted: bool) -> Column:
    if quoted:
        return split_records(text, sep, True)
    return F.array_remove(F.split(text, "\r?\n", -1), "")


def _field_count(record: Column, sep: str, quoted: bool) -> Column:
    if quoted:
        return F.size(split_fields(record, sep, True))
    return F.length(record) - F.length(F.replace(record, F.lit(sep), F.lit(""))) + 1


def parse_delimited(files: DataFrame, sep: str, quoted: bool, receivables_names: bool) -> DataFrame:
    """One row per file: its header and its data records as record texts.

    Columns: ``file_name``, ``raw_header`` (header cells), ``header`` (normalized names),
    ``records`` (data record texts, blank lines dropped), ``n_long`` (records with more
    fields than the header) and ``collision`` (two header cells normalize alike).

    Header and records come out of a generator (``inline``), so they are computed once
    per file: later filters and per-record lambdas refer to the generated values and
    cannot be rewritten to parse the file again.
    """
    lines = _split_lines(file_text(F.col("content")), sep, quoted)
    per_file = files.select("file_name", lines.alias("_lines"))
    head = F.get(F.col("_lines"), 0)
    raw_header = F.when(head.isNotNull(), split_fields(head, sep, quoted))
    data = F.when(F.size("_lines") > 1, F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(1))))
    one = F.struct(
        raw_header.alias("raw_header"),
        F.transform(raw_header, lambda h: normalize_name_col(h, receivables_names)).alias("header"),
        F.coalesce(data, F.array().cast("array<string>")).alias("records"),
    )
    out = per_file.select("file_name", F.inline(F.array(one)))
    n_head = F.size("header")
    n_long = F.size(F.filter("records", lambda r: _field_count(r, sep, quoted) > n_head))
    return out.select(
        "*",
        F.when(F.col("raw_header").isNull(), F.lit(0)).otherwise(n_long).alias("n_long"),
        (F.size(F.array_distinct("header")) < n_head).alias("collision"),
    )


def explode_records(parsed: DataFrame, columns: Sequence[str], sep: str, quoted: bool, drop_long: bool) -> DataFrame:
    """One row per data record, fields bound to ``columns`` by header name, null tokens
    as NULL.

    With ``drop_long`` over-long records are dropped and ``source_line`` counts kept
    records; otherwise ``source_line`` is the 1-based data record number. Column
    positions are looked up once per file; each record is split once, after the explode.
    """
    recs = F.col("records")
    if drop_long:
        recs = F.filter(recs, lambda r: _field_count(r, sep, quoted) <= F.size("header"))
    positions = F.array(*[(F.array_position(F.col("header"), F.lit(c)) - 1).cast("int") for c in columns])
    per_file = parsed.select("file_name", F.inline(F.array(F.struct(positions.alias("_idx"), recs.alias("_recs")))))
    exploded = per_file.select("file_name", "_idx", F.posexplode("_recs").alias("_pos", "_rec"))
    split = exploded.select("file_name", "_idx", "_pos", split_fields(F.col("_rec"), sep, quoted).alias("_fields"))
    cols = [null_if_token(F.get(F.col("_fields"), F.get(F.col("_idx"), i))).alias(c) for i, c in enumerate(columns)]
    return split.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("source_line"), *cols)


def _rejects(parsed: DataFrame, fail_long: bool) -> DataFrame:
    reason = F.when(F.size("raw_header").isNull() | (F.size("raw_header") <= 0), F.lit("empty"))
    reason = reason.when(F.col("collision"), F.lit("name_collision"))
    if fail_long:
        reason = reason.when(F.col("n_long") > 0, F.lit("too_many_fields"))
    return parsed.select("file_name", reason.alias("reason")).where("reason IS NOT NULL")


def read_header_csv(
    files: DataFrame,
    columns: Sequence[str],
    sep: str = ",",
    quoted: bool = True,
    receivables_names: bool = False,
    fail_long: bool = False,
    keep: Callable[[DataFrame], DataFrame] = lambda parsed: parsed,
) -> tuple[DataFrame, DataFrame]:
    """Rows of delimited files with a header record, bound to ``columns`` by name.

    Records end at LF or CRLF outside quotes and blank lines are skipped. With ``quoted``
    a double-quoted field may hold the separator, line breaks and doubled quotes;
    without it quotes are plain text. Short records pad NULL. Over-long records are
    dropped, or with ``fail_long`` make their whole file fail. Null tokens become NULL.

    Returns ``(rows, rejects)``: rows ``(file_name, source_line, *columns)`` of the files
    that parse, and ``(file_name, reason)`` for those that fail. Both come from one parsed
    table; a caller that uses both can have ``keep`` write it, so that files are parsed once.
    """
    parsed = keep(parse_delimited(files, sep, quoted, receivables_names))
    rejects = _rejects(parsed, fail_long)
    good = parsed.where(~F.col("collision") & F.col("raw_header").isNotNull())
    if fail_long:
        good = good.where(F.col("n_long") == 0)
    rows = explode_records(good, columns, sep, quoted, drop_long=not fail_long)
    return rows, rejects


def header_cells(files: DataFrame, sep: str, quoted: bool, receivables_names: bool) -> DataFrame:
    """``(file_name, position, raw_name, name, collision)`` for every header cell."""
    parsed = parse_delimited(files, sep, quoted, receivables_names)
    cells = parsed.select(
        "file_name",
        F.posexplode(F.arrays_zip(F.col("raw_header").alias("raw_name"), F.col("header").alias("name"))).alias("position", "cell"),
    ).select("file_name", F.col("position").cast("int"), "cell.raw_name", "cell.name")
    return cells
