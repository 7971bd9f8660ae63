"""Token ids written as equal-length sequences and read back. All texts are made up."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakelens.llm import jobs, token_files

END = 2
ROWS = [
    (7, "two words"), (3, None), (5, ""), (9, "a b  c\n\n d # <|endoftext|> e"), (1, "long text, " * 3000), (None, "no id"),
    (4, "same"), (4, "same"), (4, "other"), (-6, "日本   x"),
]


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")


def ids_of(definition, text):
    return [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, END]


def test_documents_return_from_the_files(spark, scratch, definition):
    frame = spark.createDataFrame([(t, i, 0) for i, t in ROWS], "text string, doc_id long, id int").repartition(3)
    files = token_files.write_files(frame, f"{scratch}/out", definition, END, length=16)
    found = token_files.read_documents(spark, files).orderBy("start").collect()
    assert [r["id"] for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    expected, start = {}, 0
    for i, text in ROWS:
        ids = np.array(ids_of(definition, text), "<u4")
        expected.setdefault(i, []).append((len(ids), zlib.crc32(ids.tobytes())))
    for row in found:
        assert row["start"] == start
        expected[row["id"]].remove((row["n_tokens"], row["ids_crc32"]))
        start += row["n_tokens"]
    assert not any(expected.values())


def test_sequences_are_views_of_the_mapped_file(spark, scratch, definition):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string").where("doc_id IS NOT NULL").coalesce(1)
    files = token_files.write_files(frame.repartition(1), f"{scratch}/out", definition, END, length=8)
    stream = [x for i in (-6, 1, 3) for x in ids_of(definition, dict(ROWS)[i])]
    got = []
    for file in files.orderBy("part").collect():
        reader, count = token_files.open_sequences(file["path"])
        assert count == file["sequences"]
        before = pa.total_allocated_bytes()
        for index in range(count):
            ids, mask = token_files.sequence(reader, index)
            assert len(ids) == len(mask) == 8 and not ids.flags.owndata
            got += ids[: mask.true_count].tolist()
        assert pa.total_allocated_bytes() == before
    assert got[: len(stream)] == stream and len(got) == sum(len(ids_of(definition, t)) for i, t in ROWS if i is not None)


def test_a_table_without_rows_gives_no_documents(spark, scratch, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_documents(spark, token_files.write_files(empty, f"{scratch}/out", definition, END)).count() == 0


def test_texts_cut_into_parts_encode_like_whole_ones(definition):
    tool, pick = token_files.Encoder(definition), np.random.default_rng(1)
    bits = ["  ", " ", "\n", "\t", "\r", "a", "be", "'s", "'", "é", "日", " ", "\x1c", "\x85", "<|endoftext|>", "1", "!", ",", "."]
    texts = ["".join(pick.choice(bits, pick.integers(25))) for _ in range(5000)]
    token_files.CACHED, kept = 2000, token_files.CACHED  # the memory of parts turns over many times
    try:
        found = [np.frombuffer(ids, tool.dtype).tolist() for at in range(0, 5000, 100) for ids in tool.encode(texts[at : at + 100])]
    finally:
        token_files.CACHED = kept
    assert found == [e.ids for e in tool.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_are_remembered_whatever_white_space_a_text_holds(definition):
    tool = token_files.Encoder(definition)
    tool.encode(["first\u00a0line of stone, and river"])
    assert {"of", "stone", "river"} <= tool.known.keys()
