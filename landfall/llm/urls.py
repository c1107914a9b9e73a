"""Column expressions for URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"


def host(url: Column) -> Column:
    """Lower-case host name without a final dot; empty where there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, AUTHORITY, 1)), r"\.$", "")


def path(url: Column) -> Column:
    """Path from its first slash on, without query and fragment; ``/`` where it is empty."""
    found = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)", 1)
    return F.when(found == "", "/").otherwise(found)


def canonical(url: Column) -> Column:
    """One form for URLs that name the same resource: without user, scheme, the port that is the
    scheme's default, fragment and trailing ``?``, the host in lower case. Null where there is no host."""
    scheme = F.lower(F.regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.\-]*)://", 1))
    port = F.regexp_extract(url, AUTHORITY + r":0*(\d+)", 2)
    usual = (port == "") | ((port == "80") & scheme.isin("http", "")) | ((port == "443") & (scheme == "https"))
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)
    name = F.concat(host(url), F.when(usual, "").otherwise(F.concat(F.lit(":"), port)), path(url), F.rtrim(query))
    return F.when(host(url) != "", name)
