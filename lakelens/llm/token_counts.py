"""Token counts of a byte-level BPE tokenizer without producing the tokens.

The vocabulary is compiled, as texts call for it, into a deterministic
transducer over bytes: each transition carries the change in the number of
tokens, so a word's count is the sum along its path. A text is worked on in
chunks. What a chunk does to a count that arrives from its left is a small map
(its first and last open piece, and the tokens between), and such maps compose
in any grouping, so long texts are reduced pairwise.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the byte-level pre-tokenizer splits a text.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
#: What a worker keeps in memory; beyond it, states and words are found anew.
MOST_STATES = 200_000
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Deterministic transducer from the bytes of a word to its number of tokens.

    A prefix of a word ends in one known token. A state holds, for every place
    in the prefix where a token that is still open may have begun, the bytes
    since then, the token before it and the count up to it, relative to the
    count so far. Nothing else in the past matters for what follows.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        letters = byte_letters()
        as_bytes = lambda piece: bytes(letters[ch] for ch in piece)
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        if len(self.halves) < len(self.ranks):
            raise ValueError("several merges make the same token")
        self.tokens = {bytes([b]) for b in range(256)} | set(self.halves)
        self.open = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.reset()

    def reset(self) -> None:
        """Forget all states, and what was learned about tokens."""
        start = ((b"", b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.sides: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.whole: dict[bytes, bool] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short word by applying the merges in order of rank."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def side(self, token: bytes, half: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (1) edge while a token is built, each with the rank of the merge that ends it."""
        if (token, half) not in self.sides:
            part, until, parts = token, float("inf"), []
            while True:
                parts.append((part, until))
                if part not in self.halves:
                    break
                until = self.ranks[self.halves[part]]
                part = self.halves[part][half]
            self.sides[token, half] = parts
        return self.sides[token, half]

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can stand after ``before`` (nothing at a word's start).

        It cannot if two parts that face each other while both are built merge
        before either is used up; of equal merges, the one further left is first.
        """
        if token not in self.whole:
            self.whole[token] = self.merged(token) == [token]
        if not before or not self.whole[token]:
            return self.whole[token]
        for left, left_until in self.side(before, 1):
            for right, right_until in self.side(token, 0):
                rank = self.ranks.get((left, right))
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition of ``state`` over ``byte``: the next state and the change in the count."""
        letter = bytes([byte])
        grown = [(since + letter, before, count) for since, before, count in self.states[state]]
        last, change = next((t, count + 1) for t, before, count in grown if t in self.tokens and self.follows(before, t))
        after = (*((since, before, count - change) for since, before, count in grown if since in self.open), (b"", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        self.steps[state][byte] = step = (self.numbers[after], change)
        return step

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self.states) > MOST_STATES:
            self.reset()
        state = total = 0
        steps = self.steps
        for byte in word:
            state, change = steps[state].get(byte) or self.compile(state, byte)
            total += change
        return total


class TokenCounter(dict):
    """Counts whole texts; as a dictionary, it remembers the counts of frequent words."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normaliser or added prefix can be compiled")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.transducer = CountingTransducer(merges)
        self.words = regex.compile(WORDS).findall
        self.borders = regex.compile(r"(?<=\S)(?=\s)")
        whole = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.whole = regex.compile("|".join(map(regex.escape, whole))) if whole else None

    def __missing__(self, word: str) -> int:
        count = self.transducer.count(word.encode("utf-8", "surrogatepass"))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def piece(self, text: str) -> int:
        """Tokens of a piece of text that no token crosses."""
        return sum(map(self.__getitem__, self.words(text)))

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does: (open piece at its start, tokens inside, open piece at its end).

        No token spans a change from other characters to white space. A chunk
        without one is all open: (chunk, None, "").
        """
        first = self.borders.search(chunk)
        if not first:
            return chunk, None, ""
        cut = first.start()
        end = next(m.start() for m in regex.finditer(r"(?r)(?<=\S)(?=\s)", chunk))
        return chunk[:cut], self.piece(chunk[cut:end]), chunk[end:]

    def compose(self, left: tuple, right: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks as one."""
        if left[1] is None:
            return left[0] + right[0], right[1], right[2]
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.piece(left[2] + right[0]) + right[1], right[2]

    def segment(self, text: str) -> int:
        """Tokens of a text without added tokens."""
        if len(text) <= CHUNK:
            return self.piece(text)
        maps = [self.chunk_map(text[at : at + CHUNK]) for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            joined = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = joined + maps[len(joined) * 2 :]
        head, inner, tail = maps[0]
        return self.piece(head) + (inner or 0) + self.piece(tail)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; an added token's string counts as that one token."""
        if not text:
            return 0
        parts = self.whole.split(text) if self.whole else [text]
        return len(parts) - 1 + sum(map(self.segment, parts))


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer's definition, made once per worker."""
    return TokenCounter(definition)


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of each text (null and empty: 0) for a tokenizer definition in JSON, without special tokens added."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(counter(definition).count).astype("int64")

    return counts(text)
