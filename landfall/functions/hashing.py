"""Digests used for change detection and history row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str | Column]) -> Column:
    """MD5 (lower-case hex) of the columns joined by ``|``, each NULL taken as ``''``.

    A NULL and an empty string hash alike, and a ``|`` moving between adjacent fields
    leaves the digest unchanged; both are kept so digests stay comparable with the
    history tables built by earlier runs.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def scd_id(key: Column | str, updated_at: Column | str) -> Column:
    """History row id: MD5 of the key, ``|`` and ``updated_at`` as ``yyyy-MM-dd HH:mm:ss``."""
    k = F.col(key) if isinstance(key, str) else key
    u = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return F.md5(F.concat(k, F.lit("|"), F.date_format(u, "yyyy-MM-dd HH:mm:ss")))
