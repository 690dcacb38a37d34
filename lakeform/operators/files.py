"""Landing listing operators: manifest, routing, unseen keys and snapshot winners.

All of them take a listing DataFrame with at least ``object_key``,
``listed_at``, ``poll_id``, ``size_bytes`` and ``etag`` (one row per object
per poll in which it was new or changed, as a landing-store poller records
it) and are plain aggregations and anti-joins, so they scale with the
listing, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeform.plans.catalog import CONTRACTS, REPLACE_TARGETS


def key_folder(key: Column) -> Column:
    """Text before the first '/', NULL when the key has none."""
    return F.when(key.contains("/"), F.substring_index(key, "/", 1))


def key_name(key: Column) -> Column:
    """Text after the last '/' ('' for a marker key ending in '/')."""
    return F.substring_index(key, "/", -1)


def route_target(key: Column) -> Column:
    """Target table of a landing key, NULL when no contract takes it.

    Matching is case-sensitive on the first path segment and the last one;
    rules are tried in catalog order and the first match wins. Keys with no
    '/' or ending in '/' route nowhere.
    """
    folder, name = key_folder(key), key_name(key)
    routable = key.contains("/") & (name != F.lit(""))
    expr = None
    for c in CONTRACTS:
        cond = routable & (folder == F.lit(c.route_folder))
        if c.route_token is not None:
            cond = cond & name.contains(c.route_token)
        expr = F.when(cond, F.lit(c.target)) if expr is None else expr.when(cond, F.lit(c.target))
    return expr


def first_listings(listing: DataFrame) -> DataFrame:
    """One row per key: its first listing (earliest listed_at, ties by smallest etag)."""
    first = F.min(F.struct("listed_at", "etag", "poll_id", "size_bytes")).alias("f")
    return listing.groupBy("object_key").agg(first).select(
        "object_key",
        F.col("f.listed_at").alias("first_listed_at"),
        F.col("f.etag").alias("first_etag"),
        F.col("f.poll_id").alias("first_poll_id"),
        F.col("f.size_bytes").alias("first_size"),
    )


def files_discover(listing: DataFrame) -> DataFrame:
    """File manifest: each key split into folder and file name, with its listing history."""
    key = F.col("object_key")
    latest = F.max(F.struct("listed_at", "size_bytes")).alias("latest")
    agg = listing.groupBy("object_key").agg(
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("etag").alias("versions"),
        latest,
    )
    return agg.select(
        "object_key",
        key_folder(key).alias("folder"),
        key_name(key).alias("file_name"),
        key.endswith("/").alias("is_marker"),
        "first_listed_at",
        "last_listed_at",
        "versions",
        F.col("latest.size_bytes").alias("latest_size"),
    )


def files_route(listing: DataFrame) -> DataFrame:
    """Every distinct listed key with its target table (NULL when skipped)."""
    keys = listing.select("object_key").distinct()
    return keys.select("object_key", route_target(F.col("object_key")).alias("target"))


def files_unseen(listing: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Keys not in the ledger, each once, with their first listing time and etag.

    Identity is the key alone: a ledger key that changed is not returned, the
    same content under a new key is.
    """
    firsts = first_listings(listing)
    return firsts.join(ledger_keys.select("object_key").distinct(), "object_key", "left_anti").select(
        "object_key", "first_listed_at", "first_etag"
    )


def routed_keys(listing: DataFrame) -> DataFrame:
    """Distinct keys with their target and first poll; unroutable keys have NULL target."""
    firsts = first_listings(listing)
    return firsts.select(
        "object_key",
        route_target(F.col("object_key")).alias("target"),
        "first_poll_id",
        "first_listed_at",
        "first_etag",
    )


def snapshot_winners(routed: DataFrame) -> DataFrame:
    """For each replaced target: the key the table ends up holding.

    The winner is the key with the greatest first poll; within that poll the
    smallest key wins, because a poll's queue is drained from its end. Two
    partial aggregations, so a target with very many keys does not gather
    them in one task.
    """
    cand = routed.where(F.col("target").isin(REPLACE_TARGETS))
    last_poll = cand.groupBy("target").agg(F.max("first_poll_id").alias("first_poll_id"))
    at_last = cand.join(last_poll, ["target", "first_poll_id"])
    return at_last.groupBy("target", F.col("first_poll_id").alias("poll_id")).agg(
        F.min("object_key").alias("object_key")
    ).select("target", "object_key", "poll_id")


def files_snapshot_winner(listing: DataFrame) -> DataFrame:
    """Winning key and its poll for every replaced target some key routes to."""
    return snapshot_winners(routed_keys(listing))


def duplicate_content_files(listing: DataFrame) -> DataFrame:
    """Etags carried by two or more keys' first versions: content that appends load twice."""
    firsts = first_listings(listing)
    return (
        firsts.groupBy(F.col("first_etag").alias("etag"))
        .agg(
            F.count("*").alias("n"),
            F.array_sort(F.collect_list("object_key")).alias("keys"),
            F.min("first_listed_at").alias("first_listed_at"),
        )
        .where(F.col("n") >= 2)
        .select("etag", "keys", "first_listed_at")
    )
