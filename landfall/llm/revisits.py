"""Resolution of "not modified" captures in a web archive.

A crawler that asks again for a page may get status 304 and no content. Such a capture stands for the
latest earlier full response of the same URL. It is resolved only if the validators (``ETag``,
else ``Last-Modified``) agree, and the headers that a 304 may update are merged into
those of the full response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import urls

# Headers that describe the content or one connection; a 304 never changes the stored ones.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def lower_names(headers: Column) -> Column:
    """Header map with names in lower case; of names that then coincide the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e.key)))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e.key) == n), -1).value))


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers with the permitted headers of a 304 response put in their place."""
    update = F.map_filter(update, lambda name, _: ~name.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each row with status 304: ``capture_id, resource, fetched_at, response_id,
    outcome, headers``.

    ``captures`` has ``capture_id`` (unique), ``url``, ``fetched_at``, ``status`` and ``headers``
    (map). ``response_id`` is the latest capture with status 200 of the same resource that was
    fetched earlier; of several at the same time the largest id counts. ``outcome`` is
    ``resolved``, ``unchecked`` (no validator to compare, taken as resolved),
    ``validator_mismatch`` or ``no_response``; ``headers`` is null for the last two. Captures
    whose URL is null or has no host, or without time, have no response. Repeated rows of a capture
    give a row each. An empty table gives an empty result; other columns are ignored.

    A busy URL is not gathered in one task: the search runs within each hour of a resource, and
    only the last response of each hour is carried on to later hours.
    """
    slim = captures.where("status IN (200, 304)").select(
        "capture_id", urls.canonical(F.col("url")).alias("resource"), "fetched_at", "status", lower_names(F.col("headers")).alias("headers")
    )
    is_dated = F.col("resource").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(F.col("status") == 200, F.struct("fetched_at", "capture_id"))
    # A full response's headers are looked up at the end, for the responses that are found.
    points = slim.where(is_dated).withColumn("hour", F.date_trunc("hour", "fetched_at")).withColumn("response", response)
    points = points.withColumn("headers", F.when(F.col("status") == 304, F.col("headers")))

    # Every row of an earlier instant in the same hour, then the hours before.
    earlier = Window.partitionBy("resource", "hour").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy("resource", "hour").agg(F.max("response").alias("last"))
    before = Window.partitionBy("resource").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("resource", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = points.withColumn("near", F.max("response").over(earlier)).where("status = 304").join(hours, ["resource", "hour"])
    columns = ["capture_id", "resource", "fetched_at", "headers"]
    found = found.select(*columns, F.coalesce("near.capture_id", "carried.capture_id").alias("response_id"), F.coalesce("near.fetched_at", "carried.fetched_at").alias("response_at"))
    undated = slim.where((F.col("status") == 304) & ~is_dated)
    found = found.unionByName(undated.select(*columns), allowMissingColumns=True)

    # One row for each response, also where its row is repeated.
    stored = slim.where("status = 200").groupBy(F.col("capture_id").alias("response_id"), F.col("fetched_at").alias("response_at"))
    stored = stored.agg(F.min_by("headers", F.to_json("headers")).alias("stored"))
    revisits = found.join(stored, ["response_id", "response_at"], "left")
    tag = lambda headers: F.regexp_replace(headers["etag"], r"^\s*W/", "")
    new, old = F.col("headers"), F.col("stored")
    same = F.when(tag(new).isNotNull(), F.coalesce(tag(new) == tag(old), F.lit(False))).when(
        new["last-modified"].isNotNull(), F.coalesce(new["last-modified"] == old["last-modified"], F.lit(False))
    )
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("validator_mismatch")
    return revisits.withColumn("outcome", outcome).select(
        "capture_id", "resource", "fetched_at", "response_id", "outcome", F.when(F.col("outcome").isin("resolved", "unchecked"), merge_headers(old, new)).alias("headers")
    )
