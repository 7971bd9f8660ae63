"""Many searches at once return what testing each text against each entry returns."""

import os
import re
import string

import pyarrow.parquet as pq

from lakelens.operators import search
from lakelens.plans import catalog

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = ["name", "description", "tags", "provider_organization"]


def contains(text, searched):
    parts = {"%": ".*", "_": "."}
    pattern = "".join(parts.get(c, re.escape(c)) for c in searched.translate(FOLD))
    return text is not None and re.search(pattern, text.translate(FOLD), re.DOTALL) is not None


def test_searches_equal_a_scan_for_each(spark):
    rows = [
        ("a", "Data agent", None), ("b", "100% sure", "back\\slash"), ("c", "ÜNïcode DATA", ""), ("d", None, None),
        ("e", "x", "two\nlines  end "), ("f", "😀 smile😀", "data"), ("a", "Data agent", None), ("g", "a_b.c", "(aXb)"), (None, "data", None),
    ]
    searches = [
        "data", "DATA", "a", "at", "", "%", "_", "__________", "d%a", "d_ta", "a%t", "100%", "\\", "k\\s", "ünï", "ÜNï", "\n", " ", "  ",
        "end ", "😀", "😀 s", "_smile_", "zzz", "a_b", "(a", ".c", "a.b", "%e%s%", "data", None,
    ]
    entries = spark.createDataFrame(rows, "id string, name string, description string")
    texts = spark.createDataFrame([(s,) for s in searches], "search_text string")
    found = [tuple(r) for r in search.search_all(texts, entries, ["name", "description"]).collect()]
    expected = {(s, r[0]) for s in searches if s is not None for r in rows if any(contains(t, s) for t in r[1:])}
    assert len(found) == len(expected) and set(found) == expected
    assert search.search_all(texts, entries.limit(0), ["name"]).count() == 0
    assert search.search_all(texts.limit(0), entries, ["name"]).count() == 0


def test_searches_of_the_whole_catalog(spark, data_root):
    folder = os.path.join(data_root, "odd")
    agents = pq.read_table(f"{folder}/agents.parquet").to_pylist()
    texts = {t for a in agents for t in (a["name"], a["provider_organization"], *(a["tags"] or "").split(","))} - {None, ""}
    expected = {(t, a["id"]) for a in agents if a["is_public"] for t in texts if any(contains(a[c], t) for c in COLUMNS)}
    found = [tuple(r) for r in catalog.catalog_search_batch(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
