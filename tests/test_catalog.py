"""Catalog visibility, text tests and paging on small registries built for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelens.operators import catalog as C

AGENTS = "id string, name string, description string, agent_card_url string, tags string, is_public boolean, provider_organization string, added_at timestamp"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def agents(spark):
    rows = [
        ("a1", "Data agent", None, "u1", "etl,Quality", True, "Acme Labs", T0),
        ("a2", "100% sure", "d", "u2", "", False, "Labs_X", T0),
        ("a3", "Ünïcode DATA", "x", "u3", None, None, None, T0),
        ("a4", "other", "ETL pipes", "u4", " netlist ,q", False, "LABS", None),
        ("a5", "five", "e", "u5", "etl", False, "Zed", T0 + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, AGENTS)


def grants(spark):
    rows = [("c1", "a2"), ("c1", "a2"), ("c1", "a4"), ("c1", "missing"), ("c2", "a5"), (None, "a5")]
    return spark.createDataFrame(rows, "client_id string, agent_id string")


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_visibility_is_public_or_granted_once(spark):
    visible = C.visible_entries(agents(spark), grants(spark), "c1")
    assert ids(visible) == ["a1", "a2", "a4"]
    assert ids(C.visible_entries(agents(spark), grants(spark), "nobody")) == ["a1"]


def test_text_test_folds_ascii_only_and_keeps_wildcards(spark):
    df = agents(spark)
    assert ids(df.where(C.matches_text("data", ["name"]))) == ["a1", "a3"]
    assert ids(df.where(C.matches_text("ünï", ["name"]))) == []
    assert ids(df.where(C.matches_text("ÜNï", ["name"]))) == ["a3"]
    assert ids(df.where(C.matches_text("ÜNÏ", ["name"]))) == []
    assert ids(df.where(C.matches_text("100%", ["name"]))) == ["a2"]
    assert ids(df.where(C.matches_provider("labs_"))) == ["a2"]
    assert ids(df.where(C.matches_provider("labs"))) == ["a1", "a2", "a4"]
    assert ids(df.where(C.matches_provider(""))) == ids(df)
    assert ids(df.where(C.matches_tags(["etl", "q"]))) == ["a1", "a4"]


def test_tags_split_keeps_parts(spark):
    rows = agents(spark).select("id", C.split_tags(F.col("tags")).alias("t")).collect()
    got = {r["id"]: r["t"] for r in rows}
    assert got["a1"] == ["etl", "Quality"] and got["a2"] == [] and got["a3"] == []
    assert got["a4"] == [" netlist ", "q"]
    back = agents(spark).select("id", "tags", C.join_tags(C.split_tags(F.col("tags"))).alias("j")).collect()
    assert all(r["j"] == (r["tags"] or "") for r in back)


def test_listing_order_positions_and_total(spark):
    page = C.listing(C.visible_entries(agents(spark), grants(spark), "c1"), offset=1, limit=5).collect()
    assert [(r["position"], r["id"]) for r in page] == [(2, "a2"), (3, "a4")]
    assert {r["total_count"] for r in page} == {3}


def test_envelope_past_the_end_is_empty(spark):
    row = C.envelope(C.public_entries(agents(spark)), offset=10, limit=5).first()
    assert row["resources"] == [] and row["total_count"] == 1 and row["offset"] == 10


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 4), st.lists(st.integers(0, 3), min_size=3, max_size=25))
def test_keyset_pages_cover_every_visible_entry_once(spark, limit, days):
    rows = [(f"a{i:02d}", None if d == 0 else T0 + dt.timedelta(days=d), True) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "id string, added_at timestamp, is_public boolean")
    seen, cursor = [], None
    while True:
        page = C.keyset_page(df, cursor, limit).collect()
        if not page:
            break
        seen += [r["id"] for r in page]
        cursor = (page[-1]["added_at"], page[-1]["id"])
    full = [r["id"] for r in C.page(df, 0, len(rows)).collect()]
    assert seen == full and sorted(seen) == sorted(r[0] for r in rows)


def test_client_counts(spark):
    clients = spark.createDataFrame([("c1",), ("c2",), ("c3",), ("c1",)], "client_id string")
    got = {r["client_id"]: tuple(r)[1:] for r in C.client_visible_counts(clients, agents(spark), grants(spark)).collect()}
    assert got == {"c1": (1, 2, 3), "c2": (1, 1, 2), "c3": (1, 0, 1)}
