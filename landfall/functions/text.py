"""Text rules of the original readers: null tokens, header names, composite ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the delivery readers treat as missing (the pandas reader defaults),
# matched exactly: case and surrounding white space matter.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_token(col: Column | str) -> Column:
    """NULL where the value is one of the reader null tokens, else the value unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_name(name: str, receivables: bool = False) -> str:
    """Warehouse column name of a delivered header cell.

    In order: lower-case; space to ``_``; ``#_`` to ``number_of_``; delete ``(``, ``)``
    and ``/``; ``-`` to ``_``. Receivables headers also turn ``.`` into ``_``. Nothing
    is trimmed, so a trailing space becomes a trailing underscore.
    """
    out = name.lower().replace(" ", "_").replace("#_", "number_of_")
    out = re.sub(r"[()/]", "", out).replace("-", "_")
    if receivables:
        out = out.replace(".", "_")
    return out


def normalize_name_col(col: Column, receivables: bool = False) -> Column:
    """Column form of :func:`normalize_name`, for header cells parsed on executors."""
    out = F.replace(F.lower(col), F.lit(" "), F.lit("_"))
    out = F.replace(out, F.lit("#_"), F.lit("number_of_"))
    out = F.regexp_replace(out, r"[()/]", "")
    out = F.replace(out, F.lit("-"), F.lit("_"))
    if receivables:
        out = F.replace(out, F.lit("."), F.lit("_"))
    return out


def split_doc_id(col: Column | str, position: int) -> Column:
    """The ``position``-th ``_`` token (negative counts from the end).

    Out of range gives the empty string and NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit("_"), F.lit(position))
