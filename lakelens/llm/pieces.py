"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file's protobuf gives everything the backend needs: normaliser
settings, pieces with their scores and the byte fallback. In most vocabularies
no piece holds the space marker after another character, nor a comma or full
stop after a letter, so a text can be cut there and equal parts are encoded once
while a worker remembers them. Every new part is also encoded by the
SentencePiece library; where the two differ, its ids are used and the text is marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models, normalizers

MARKER = "▁"
#: Characters of text that a worker encodes at once, new parts that it hands to the libraries at once, and parts whose ids it remembers, twice.
STEP = 250_000
LEARNED_PARTS = 500
CACHED_PARTS = 250_000

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Codec:
    """Encoder and decoder for one SentencePiece model of type unigram or BPE."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        normalised = sentencepiece_model_pb2.ModelProto()
        normalised.CopyFrom(proto)
        normalised.normalizer_spec.add_dummy_prefix = normalised.normalizer_spec.remove_extra_whitespaces = False
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=normalised.SerializeToString())
        self.pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        self.backend = Tokenizer(self._model(proto.trainer_spec))
        charsmap = self.rules.precompiled_charsmap
        self.charsmap = normalizers.Precompiled(charsmap) if charsmap else None
        used = [piece for piece, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)]
        self.cuts = not any(MARKER in piece.lstrip(MARKER) for piece in used)
        inner = {b for piece in used for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = {mark for mark in ",.;:!?" if mark in used and mark not in inner} if self.cuts else set()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differ: set[str] = set()
        self.lost: set[str] = set()
        self.bytes = [self._bytes(piece, kind) for piece, _, kind in self.pieces]

    def _model(self, trainer) -> models.Model:
        if trainer.model_type == UNIGRAM:
            scores = [(piece, score) for piece, score, _ in self.pieces]
            return models.Unigram(scores, unk_id=trainer.unk_id, byte_fallback=trainer.byte_fallback)
        if trainer.model_type != BPE:
            raise ValueError("only unigram and BPE models are supported")
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        merges = []
        for piece, score, kind in self.pieces:
            if kind in (NORMAL, USER_DEFINED):
                halves = ((piece[:at], piece[at:]) for at in range(1, len(piece)))
                merges += [(-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
        ordered = [(a, b) for *_, a, b in sorted(merges)]
        unknown = self.pieces[trainer.unk_id][0]
        return models.BPE(ids, ordered, unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback)

    def _bytes(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:-1], 16)])
        if kind == CONTROL:
            return b""
        return " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARKER, " ").encode()

    def normalise(self, text: str) -> str:
        """The text as the model's rules rewrite it, with spaces for markers."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if self.rules.add_dummy_prefix and text:
            text = " " + text
        return text.replace(MARKER, " ")

    def cut(self, text: str) -> list[str]:
        """The parts of a normalised text, each without the space that begins it; a marker begins a part without one."""
        text = text[1:] if text.startswith(" ") else MARKER + text
        if not self.cuts:
            return [text]
        return re.split("(?<=[^ ]) ", text) if text.startswith(" ") or "  " in text else text.split(" ")

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts, and on which the libraries differ or decoding doesn't restore them."""
        texts = [part[1:] if part.startswith(MARKER) else " " + part for part in parts]
        for at in range(0, len(parts), LEARNED_PARTS):
            some = texts[at : at + LEARNED_PARTS]
            expected = self.reference.encode(some, num_threads=1)
            ids = list(chain.from_iterable(expected))
            marked = [text.replace(" ", MARKER) for text in some]
            if self.backend.encode(marked, is_pretokenized=True, add_special_tokens=False).ids != ids:
                found = self.backend.encode_batch_fast(marked, add_special_tokens=False)
                self.differ.update(part for part, want, f in zip(parts[at:], expected, found) if f.ids != want)
            if b"".join(map(self.bytes.__getitem__, ids)) != "".join(some).encode("utf-8", "replace"):
                decoded = (b"".join(map(self.bytes.__getitem__, want)) for want in expected)
                self.lost.update(part for part, text, back in zip(parts[at:], some, decoded) if back != text.encode("utf-8", "replace"))
            data, end = np.array(ids, np.int32).tobytes(), 0
            for part, want in zip(parts[at : at + LEARNED_PARTS], expected, strict=True):
                start, end = end, end + 4 * len(want)
                self.known[part] = data[start:end]

    def _recall(self, parts: set[str]) -> set[str]:
        """Take up again those parts that were known before the memory last turned over; returns the others."""
        self.known.update((part, self.older[part]) for part in parts if part in self.older)
        return parts.difference(self.known)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """For each text its ids, whether the backend gave them all, and whether they decode to the text as normalised."""
        if len(self.known) > CACHED_PARTS:  # parts that are used again before the next time are kept
            self.known, self.older = {}, self.known
            self.differ, self.lost = ({part for part in parts if part in self.older} for parts in (self.differ, self.lost))
        cut = [self.cut(self.normalise(text)) if text else [] for text in texts]
        new = self._recall(set().union(*cut).difference(self.known))
        ended = [(part, part[:-1], MARKER + part[-1]) for part in new if part[-1:] in self.marks and part[-2:-1].isalpha()]
        halves = {half for _, *both in ended for half in both}
        self._learn(list(self._recall(new.difference(part for part, *_ in ended).union(halves).difference(self.known))))
        self.known.update((part, self.known[word] + self.known[mark]) for part, word, mark in ended)
        for found in (self.differ, self.lost):
            if found:
                found.update([part for part, word, mark in ended if word in found or mark in found])
        for parts in cut:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)
            yield ids, self.differ.isdisjoint(parts) if self.differ else True, self.lost.isdisjoint(parts) if self.lost else True

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a model file's content, made once per worker."""
    return Codec(model)


def _steps(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in runs of about ``STEP`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= STEP:
            yield run
            run, size = [], 0
    if run:
        yield run


def encoded(text: Column, model: bytes) -> Column:
    """Struct (ids, parity, restored) for each text.

    ``parity``: the rebuilt backend and the SentencePiece library agree.
    ``restored``: decoding the ids gives the normalised text back. Null and
    empty texts have no ids, and both are true.
    """

    @F.pandas_udf("ids array<int>, parity boolean, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tool = codec(model)
        for texts in batches:
            for run in _steps(texts):  # handed on at once, so that a worker never holds the ids of a whole batch
                yield pd.DataFrame(tool.encode(run), columns=["ids", "parity", "restored"])

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; null for null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: None if ids is None else codec(model).decode(np.asarray(ids, np.int64)))

    return decode(ids)


def encode_documents(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, parity, restored) for every row, whole texts; see :func:`encoded`. An empty table gives none."""
    return documents.select(id_col, encoded(F.col(text_col), model).alias("_e")).select(
        id_col, F.size("_e.ids").alias("n_tokens"), "_e.ids", "_e.parity", "_e.restored"
    )
