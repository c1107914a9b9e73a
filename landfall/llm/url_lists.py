"""URL filters with dated lists: each capture is judged by the entries in force when it was fetched.

A list changes over time. Its dated additions and removals become validity intervals, and
captures are joined to the intervals of every domain and path prefix they fall under, as
of their fetch time. A later change of a list does not alter the verdict on older captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import urls


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, pattern, valid_from, valid_to`` (null: still valid) from dated ``changes``
    (``list_name, pattern, action, changed_at``; action ``add`` or ``remove``).

    Repeated additions extend an interval instead of starting a new one. Of changes at the same time a
    removal counts. Rows with a null or another action are ignored."""
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"^\*?\.", "")
    changes = (
        changes.where("changed_at IS NOT NULL AND action IN ('add', 'remove')")
        .where(pattern != "")
        .groupBy("list_name", pattern.alias("pattern"), "changed_at")
        .agg(F.min((F.col("action") == "add").cast("int")).alias("listed"))
    )
    by_entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed").over(by_entry)).where("listed <> coalesce(before, 0)")
    return turns.withColumn("valid_to", F.lead("changed_at").over(by_entry)).where("listed = 1").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def patterns_of(url: Column) -> Column:
    """Every pattern that covers ``url``: its host, the domains above it, its host with each
    leading part of the path (``example.com/ads/``), and the page itself: its host with the whole path,
    with and without a final slash, and with the query where there is one."""
    labels = F.split(urls.host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(urls.path(url), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.lower(F.array_join(F.slice(parts, 1, i), "/")), F.lit("/")))
    whole = F.lower(urls.path(url))
    bare = F.regexp_replace(whole, "/$", "")
    query = F.lower(F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1))
    paths = F.concat(prefixes, F.array(bare, F.concat(bare, F.lit("/")), F.concat(whole, query)))
    return F.array_distinct(F.concat(domains, F.transform(paths, lambda p: F.concat(urls.host(url), p))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``lists`` (sorted names of the lists that covered the capture when it was fetched),
    ``patterns`` (the entries) and ``blocked`` to ``captures`` (``url``, ``fetched_at``).

    A capture without URL or fetch time is never blocked. Repeated captures are judged alike. Input
    columns with the names of the new ones are replaced."""
    own = [c for c in captures.columns if c not in ("lists", "patterns", "blocked")]
    fetches = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    covered = fetches.withColumn("pattern", F.explode(patterns_of(F.col("url"))))
    active = F.expr("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    verdicts = (
        covered.join(validity_intervals(changes), "pattern")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.array_sort(F.collect_set("pattern")).alias("patterns"))
    )
    empty = F.array().cast("array<string>")
    return captures.select(*[F.col(f"`{c}`") for c in own]).join(verdicts, ["url", "fetched_at"], "left").select(
        *[F.col(f"`{c}`") for c in own], F.coalesce("lists", empty).alias("lists"), F.coalesce("patterns", empty).alias("patterns"), F.col("patterns").isNotNull().alias("blocked")
    )
