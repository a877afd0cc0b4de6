"""Fill in not-modified records of web archives from the responses they confirm.

A crawler that finds a page unchanged stores a short record with status 304 and
no body. Each such revisit takes the body of the latest earlier full response of
the same canonical URL, if their validators agree, and the stored headers
updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that describe the short message itself, not the stored page.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
_HEADERS = "map<string,string>"


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no user, default port or fragment, ``/`` for an empty path and sorted query arguments."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    scheme = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    site = F.lower(F.regexp_replace(F.regexp_extract(url, r"^[^:/?]+://([^/?]*)", 1), "^.*@", ""))
    site = F.when(scheme == "http", F.regexp_replace(site, ":80$", "")).when(scheme == "https", F.regexp_replace(site, ":443$", "")).otherwise(site)
    path = F.regexp_extract(url, r"^[^:/?]+://[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&")), "&")
    full = F.concat(scheme, F.lit("://"), site, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(scheme == "", url).otherwise(full)


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast(_HEADERS)))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def merged_headers(stored: Column, update: Column) -> Column:
    """Stored headers with those of a 304 in place of their old values."""
    update = F.map_filter(update, lambda k, v: ~k.isin(NOT_MERGED))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.array_contains(F.map_keys(update), k)), update)


def _agree(stored: Column, revisit: Column) -> Column:
    """Whether validators allow the match: entity tags if both have one (weak comparison), else modification dates."""
    tag = lambda headers: F.regexp_replace(F.trim(F.try_element_at(headers, F.lit("etag"))), "^W/", "")
    changed = lambda headers: F.try_element_at(headers, F.lit("last-modified"))
    both_tags = tag(stored).isNotNull() & tag(revisit).isNotNull()
    both_dates = changed(stored).isNotNull() & changed(revisit).isNotNull()
    return F.when(both_tags, tag(stored) == tag(revisit)).when(both_dates, changed(stored) == changed(revisit)).otherwise(True)


def resolve_revisits(records: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row for every record with status 304.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``,
    ``headers`` and ``body``. Returns ``record_id``, ``url``, ``fetched_at``,
    ``outcome``, ``response_id``, ``headers`` and ``body``. The outcome is
    ``resolved``; ``validators differ`` if the latest earlier response has other
    validators (it is named, but not used); or ``no earlier response``, also for
    records without URL or time. Only responses with status 200 count, and only
    strictly earlier ones; of several at one time the largest id wins.

    A much-visited URL is split by time: each ``bucket`` is searched by itself,
    and the latest response of every bucket, a small table, is carried forward.
    """
    slim = records.select(
        "record_id", "status", "fetched_at", canonical_url(F.col("url")).alias("key"), F.date_trunc(bucket, "fetched_at").alias("bucket")
    ).where("key is not null and fetched_at is not null and status in (200, 304)")
    response = F.when(F.col("status") == 200, F.struct("fetched_at", "record_id"))

    latest = slim.groupBy("key", "bucket").agg(F.max(response).alias("latest"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("key", "bucket", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy("key", "bucket").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        slim.withColumn("inside", F.max(response).over(before))
        .where("status = 304")
        .join(carried, ["key", "bucket"])
        .select("record_id", F.coalesce("inside", "carried")["record_id"].alias("response_id"))
    )

    revisits = records.where("status = 304").select("record_id", "url", "fetched_at", lower_names(F.col("headers")).alias("update"))
    responses = records.where("status = 200").select(F.col("record_id").alias("response_id"), lower_names(F.col("headers")).alias("stored"), "body")
    joined = revisits.join(found, "record_id", "left").join(responses, "response_id", "left")
    agree = _agree(F.col("stored"), F.col("update"))
    outcome = F.when(F.col("response_id").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ")
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "outcome",
        "response_id",
        F.when(resolved, merged_headers(F.col("stored"), F.col("update"))).otherwise(F.col("update")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
