"""Catalog discovery jobs over the registry tables (agents, entitlements, api_clients)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators import catalog as C
from lakelens.operators import search as batch_search
from lakelens.workspace import read_table


def busiest_client(grants: DataFrame) -> str:
    """The client holding the most grants (smallest id on ties): the default caller of the jobs."""
    row = (
        grants.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("client_id"))
        .select("client_id")
        .first()
    )
    return row["client_id"] if row else ""


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "agents"), read_table(spark, folder, "entitlements")


def catalog_public_page(spark: SparkSession, folder: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of public entries, newest first, with the number of public entries."""
    agents = read_table(spark, folder, "agents")
    return C.listing(C.public_entries(agents), offset, limit)


def catalog_entitled_page(
    spark: SparkSession, folder: str, client_id: str | None = None, offset: int = 0, limit: int = 100
) -> DataFrame:
    """One page of the entries a client may see (public or granted), newest first, with the total."""
    agents, grants = _tables(spark, folder)
    client_id = client_id if client_id is not None else busiest_client(grants)
    return C.listing(C.visible_entries(agents, grants, client_id), offset, limit)


def catalog_visible_count(spark: SparkSession, folder: str, client_id: str | None = None) -> DataFrame:
    """Number of distinct entries visible to one client."""
    agents, grants = _tables(spark, folder)
    client_id = client_id if client_id is not None else busiest_client(grants)
    return C.total(C.visible_entries(agents, grants, client_id)).select(
        F.lit(client_id).alias("client_id"), "total_count"
    )


def catalog_search_page(
    spark: SparkSession,
    folder: str,
    client_id: str | None = None,
    text: str | None = "data",
    tags: list[str] | None = ["etl"],
    provider: str | None = "labs",
    offset: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Visible entries matching free text, every tag and a provider: one page and the total."""
    agents, grants = _tables(spark, folder)
    client_id = client_id if client_id is not None else busiest_client(grants)
    return C.listing(C.search(agents, grants, client_id, text, tags, provider), offset, limit)


def catalog_text_search(spark: SparkSession, folder: str, client_id: str | None = None, text: str | None = "data") -> DataFrame:
    """Visible entries whose name, description, tags or provider contains a text."""
    agents, grants = _tables(spark, folder)
    client_id = client_id if client_id is not None else busiest_client(grants)
    return C.search(agents, grants, client_id, text=text).select("id", "name")


def catalog_search_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For every name, provider and tag in use as a search text: all public entries that contain it."""
    agents = read_table(spark, folder, "agents")
    texts = F.concat(F.array("name", "provider_organization"), C.split_tags(F.col("tags")))
    searches = agents.select(F.explode(texts).alias("search_text")).where("search_text != ''")
    return batch_search.search_all(searches, C.public_entries(agents), ["name", "description", "tags", "provider_organization"])


def catalog_tag_filter(spark: SparkSession, folder: str, tags: list[str] = ["etl", "quality"]) -> DataFrame:
    """Entries whose tag text contains every requested tag."""
    agents = read_table(spark, folder, "agents")
    return agents.where(C.matches_tags(tags)).select("id", "tags")


def catalog_provider_filter(spark: SparkSession, folder: str, provider: str = "labs") -> DataFrame:
    """Entries whose provider contains a text (ASCII case folded, SQL wildcards)."""
    agents = read_table(spark, folder, "agents")
    return agents.where(C.matches_provider(provider)).select("id", "provider_organization")


def catalog_tags_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's comma-joined tags as a list, with the list length."""
    agents = read_table(spark, folder, "agents")
    tag_list = C.split_tags(F.col("tags"))
    return agents.select("id", tag_list.alias("tag_list"), F.size(tag_list).cast("int").alias("tag_count"))


def catalog_page_envelope(spark: SparkSession, folder: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """The public listing page as one record: entries, total count, offset and limit."""
    agents = read_table(spark, folder, "agents")
    return C.envelope(C.public_entries(agents), offset, limit)


def catalog_keyset_page(
    spark: SparkSession,
    folder: str,
    client_id: str | None = None,
    cursor: tuple | None = None,
    limit: int = 100,
) -> DataFrame:
    """The entries visible to a client after a (added_at, id) cursor, one page at a time."""
    agents, grants = _tables(spark, folder)
    client_id = client_id if client_id is not None else busiest_client(grants)
    return C.keyset_page(C.visible_entries(agents, grants, client_id), cursor, limit)


def client_visible_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every registered client: public, granted-only and visible entry counts."""
    agents, grants = _tables(spark, folder)
    return C.client_visible_counts(read_table(spark, folder, "api_clients"), agents, grants)


# ---------------------------------------------------------------------------
# Keyed writes to the catalog tables


AGENT_COLUMNS = [
    ("id", "string"), ("name", "string"), ("description", "string"), ("agent_card_url", "string"),
    ("tags", "string"), ("is_public", "boolean"), ("provider_organization", "string"),
    ("added_at", "timestamp"), ("added_by", "string"), ("agent_card_content", "string"),
]


def register_entries(current: DataFrame, batch: DataFrame, table_root: str, fail: bool = False) -> DataFrame:
    """Strict insert of new entries: write current plus batch as the next version, or nothing.

    Returns the violations (id, reason); an empty result means the batch was written.
    With ``fail``, violations raise :class:`InsertConflict` instead.
    """
    from lakelens.operators import writes as W
    from lakelens.workspace import checkpointed, write_version

    violations = checkpointed(W.insert_violations(current, batch, "id"))
    if fail:
        W.refuse_violations(violations)
    if violations.limit(1).count() == 0:
        write_version(current.unionByName(batch.select(*current.columns)), table_root)
    return violations


def upsert_entries(current: DataFrame, batch: DataFrame, order: str, table_root: str) -> DataFrame:
    """Insert or wholly replace entries by id (greatest ``order`` per id wins); write and return the next version."""
    from lakelens.operators import writes as W
    from lakelens.workspace import read_version, write_version

    nxt = W.upsert(current, batch, ["id"], [order])
    version = write_version(nxt, table_root)
    return read_version(current.sparkSession, table_root, version)


def with_entry_defaults(batch: DataFrame, load_time: str = "2026-01-01 00:00:00") -> DataFrame:
    """Entries with the declared defaults filled for columns the batch lacks."""
    from lakelens.functions.text import utc_timestamp
    from lakelens.operators import writes as W

    defaults = {"is_public": F.lit(False), "added_at": utc_timestamp(load_time)}
    return W.apply_defaults(batch, AGENT_COLUMNS, defaults)


def add_grants(current: DataFrame, batch: DataFrame, table_root: str) -> DataFrame:
    """Add grant pairs not present yet with fresh ids; write current plus added as the next version.

    Returns the added grants (id, client_id, agent_id).
    """
    from lakelens.operators import writes as W
    from lakelens.workspace import checkpointed, write_version

    added = checkpointed(W.insert_ignore(current, batch, ["client_id", "agent_id"], id_column="id"))
    nxt = current.unionByName(added, allowMissingColumns=True)
    write_version(nxt, table_root)
    return added
