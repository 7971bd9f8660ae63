"""Catalog discovery: visibility, text search, tag and provider filters, paging.

An entry is visible to a client when it is public or granted to that client.
The client's grants are reduced to distinct entry ids *before* the join, so
an entry granted many times never fans out and no ``distinct`` over the
joined rows is needed. Pages are one ``orderBy().offset().limit()``, which
Spark runs as a bounded top-n per task (``TakeOrderedAndProject``); the
total is a separate aggregate. Keyset paging (``after`` a cursor) keeps deep
pages as cheap as the first one.

Text tests follow the classic SQL ``LIKE`` of small row stores: substring
match, ASCII letters compared case-insensitively, every other character
exactly, ``%`` and ``_`` in the search text acting as wildcards.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.functions.text import ascii_lower


def listing_order() -> list[Column]:
    """Newest first (nulls last), then id ascending: a total order, so pages are stable."""
    return [F.col("added_at").desc_nulls_last(), F.col("id").asc()]

ENTRY_COLUMNS = [
    "id", "name", "description", "agent_card_url", "tags", "provider_organization", "added_at", "is_public",
]


def split_tags(tags: Column) -> Column:
    """Comma-joined tag text as a list; parts kept as they are; null or empty gives an empty list."""
    return F.when(tags.isNull() | (tags == ""), F.array().cast("array<string>")).otherwise(F.split(tags, ",", -1))


def join_tags(tags: Column) -> Column:
    return F.array_join(tags, ",")


def _ascii_fold(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def text_test(column: Column, text: str) -> Column:
    """True when ``text`` occurs in the column under ASCII case folding; ``%``/``_`` are wildcards.

    A null column gives null (the test fails).
    """
    pattern = ("%" + _ascii_fold(text) + "%").replace("\\", "\\\\")
    return ascii_lower(column).like(pattern)


def matches_text(text: str | None, columns: list[str]) -> Column:
    """The search text passes on at least one of the columns; empty or null text keeps everything."""
    if not text:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a | b, [text_test(F.col(c), text) for c in columns]), F.lit(False))


def matches_tags(tags: list[str] | None, column: str = "tags") -> Column:
    """Every requested tag passes the text test on the tag text; no tags keeps everything."""
    if not tags:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a & b, [text_test(F.col(column), t) for t in tags]), F.lit(False))


def matches_provider(provider: str | None, column: str = "provider_organization") -> Column:
    if not provider:
        return F.lit(True)
    return F.coalesce(text_test(F.col(column), provider), F.lit(False))


def public_entries(agents: DataFrame) -> DataFrame:
    return agents.where(F.col("is_public") == F.lit(True))


def granted_ids(grants: DataFrame, client_id: str) -> DataFrame:
    """Distinct entry ids granted to one client."""
    return (
        grants.where(F.col("client_id") == F.lit(client_id))
        .where(F.col("agent_id").isNotNull())
        .select(F.col("agent_id").alias("_granted_id"))
        .distinct()
    )


def visible_entries(agents: DataFrame, grants: DataFrame, client_id: str) -> DataFrame:
    """Entries public or granted to the client, each once."""
    granted = granted_ids(grants, client_id)
    joined = agents.join(granted, agents["id"] == granted["_granted_id"], "left")
    return joined.where(
        (F.col("is_public") == F.lit(True)) | F.col("_granted_id").isNotNull()
    ).drop("_granted_id")


def page(df: DataFrame, offset: int = 0, limit: int = 100, order: list[Column] | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the order, with their 1-based ``position``."""
    order = order or listing_order()
    top = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


def total(df: DataFrame) -> DataFrame:
    """One row: ``total_count`` of distinct entry ids."""
    return df.agg(F.count_distinct("id").alias("total_count"))


def listing(df: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """A page of entries with position and the total count on every row."""
    rows = page(df, offset, limit)
    return rows.crossJoin(total(df)).select(
        "position", "id", "name", "description", "agent_card_url",
        split_tags(F.col("tags")).alias("tags"),
        "provider_organization", "added_at", "is_public", "total_count",
    )


def search(
    agents: DataFrame,
    grants: DataFrame,
    client_id: str,
    text: str | None = None,
    tags: list[str] | None = None,
    provider: str | None = None,
) -> DataFrame:
    """Visible entries matching the free text, every tag and the provider."""
    visible = visible_entries(agents, grants, client_id)
    return visible.where(
        matches_text(text, ["name", "description", "tags", "provider_organization"])
        & matches_tags(tags)
        & matches_provider(provider)
    )


def after_cursor(df: DataFrame, cursor: tuple | None) -> DataFrame:
    """Rows strictly after ``(added_at, id)`` in the order added_at desc nulls last, id asc."""
    if cursor is None:
        return df
    added_at, entry_id = cursor
    if added_at is None:
        return df.where(F.col("added_at").isNull() & (F.col("id") > F.lit(entry_id)))
    a = F.lit(added_at).cast("timestamp")
    return df.where(
        F.col("added_at").isNull()
        | (F.col("added_at") < a)
        | ((F.col("added_at") == a) & (F.col("id") > F.lit(entry_id)))
    )


def keyset_page(df: DataFrame, cursor: tuple | None = None, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows after the cursor, positions 1..limit within the page."""
    return page(after_cursor(df, cursor), 0, limit).select("position", "id", "added_at")


ENVELOPE_ITEM = (
    "struct<id:string,name:string,description:string,url:string,tags:array<string>,is_public:boolean,"
    "provider_organization:string,added_at:timestamp>"
)


def envelope(df: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """One row: the page's entries in order, total_count, offset and limit.

    The page is bounded by ``limit`` rows, so the list is too.
    """
    rows = page(df, offset, limit)
    items = rows.agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("position").alias("p"),
                    F.struct(
                        "id", "name", "description", F.col("agent_card_url").alias("url"),
                        split_tags(F.col("tags")).alias("tags"), "is_public", "provider_organization", "added_at",
                    ).alias("e"),
                )
            )
        ).alias("items")
    ).select(F.transform("items", lambda x: x["e"]).cast(f"array<{ENVELOPE_ITEM}>").alias("resources"))
    return items.crossJoin(total(df)).select(
        "resources", "total_count", F.lit(offset).cast("int").alias("offset"), F.lit(limit).cast("int").alias("limit")
    )


def client_visible_counts(clients: DataFrame, agents: DataFrame, grants: DataFrame) -> DataFrame:
    """For every registered client: public entries, entries granted only to it, and their sum.

    Grant pairs are de-duplicated first (a hot client's repeats collapse on
    the map side), then joined to the non-public entry ids; the public count
    is one scalar aggregate.
    """
    public_count = agents.agg(F.count_if(F.col("is_public") == F.lit(True)).alias("public_count"))
    private_ids = agents.where(F.coalesce(F.col("is_public"), F.lit(False)) == F.lit(False)).select(
        F.col("id").alias("agent_id")
    ).distinct()
    pairs = grants.where(F.col("client_id").isNotNull() & F.col("agent_id").isNotNull()).select(
        "client_id", "agent_id"
    ).distinct()
    granted_only = pairs.join(private_ids, "agent_id").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("granted_only_count")
    )
    client_ids = clients.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    return (
        client_ids.join(granted_only, "client_id", "left")
        .crossJoin(public_count)
        .select(
            "client_id",
            "public_count",
            F.coalesce("granted_only_count", F.lit(0)).cast("long").alias("granted_only_count"),
            (F.col("public_count") + F.coalesce("granted_only_count", F.lit(0))).cast("long").alias("visible_count"),
        )
    )
