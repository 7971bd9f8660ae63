"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a longest stretch of words with one period, at least two periods and
``SHORTEST`` words long. Most words of ordinary prose can't belong to one: a
word in a run comes again within half of the text around it. Words that don't
are taken out, which splits the text; in the shorter segments further words
become too rare, and so on. Only what survives is compared with itself at
every lag, from places so close together that each run holds one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that a run has at least.
SHORTEST = 12
#: Pairs of places that are compared at once.
STEP = 1 << 20

RUN = "start long, length long, period long"


def survivors(codes: np.ndarray) -> np.ndarray:
    """Positions of the words that are frequent enough in their segment to join a run.

    Splitting goes on until it takes out less than a hundredth of what is left,
    for short texts until nothing changes; the scan needs no more than that.
    """
    places = np.arange(len(codes))
    while len(places):
        # a segment is a stretch of neighbouring positions
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(places) != 1) + 1, [len(places)]])
        sizes = np.diff(bounds)
        segment = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((codes[places], segment))
        word, home = codes[places[order]], segment[order]
        near = (word[1:] == word[:-1]) & (home[1:] == home[:-1]) & (np.diff(order) * 2 <= sizes[home[1:]])
        again = np.zeros(len(places), bool)
        again[order[1:][near]] = again[order[:-1][near]] = True
        kept = places[again & (sizes[segment] >= SHORTEST)]
        lost, places = len(places) - len(kept), kept
        if lost * 100 <= len(places):
            break
    return places


def phrase_names(codes: np.ndarray) -> list[np.ndarray]:
    """Numbers for all phrases of 1, 2, 4, ... words, equal for equal phrases, up to a length at which none comes twice."""
    names = [codes.astype(np.int64)]
    while len(names[-1]) > (half := 1 << len(names) - 1):
        pairs = names[-1][:-half] * (names[-1].max() + 1) + names[-1][half:]
        distinct, named = np.unique(pairs, return_inverse=True)
        names.append(named)
        if len(distinct) == len(named):
            break
    return names


def _equal(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """For each pair of places, how many words are equal from there on, or going ``back``, before them."""
    total = np.zeros(len(a), np.int64)
    for level in reversed(range(len(names))):
        size, of = 1 << level, names[level]
        low, high = (a - total - size, b - total - size) if back else (a + total, b + total)
        inside = (low >= 0) & (high < len(of))
        total += size * (inside & (of[np.where(inside, low, 0)] == of[np.where(inside, high, 0)]))
    return total


def _open_places(places: np.ndarray, runs: list[np.ndarray], longest: int) -> np.ndarray:
    """The places that runs with greater periods, up to ``longest``, can reach: these overlap known runs by less than both periods."""
    known = np.unique(np.concatenate(runs), axis=0) if runs else np.zeros((0, 3), np.int64)
    known = known[known[:, 1] > 2 * (known[:, 2] + longest)]
    edge = known[:, 2] + longest
    return places[_cover(known[:, 0] + edge, known[:, 0] + known[:, 1] - edge, places[-1] + 1)[places] == 0] if len(known) else places


def _cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the stretches hold each of the first ``size`` positions."""
    change = np.zeros(max(size, ends.max()) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:size]


def _meetings(name: np.ndarray, places: np.ndarray, periods: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places whose phrase comes again one period later, with the period."""
    rows = max(1, STEP // len(periods))
    for at in range(0, len(places), rows):
        a, q = places[at : at + rows, None], periods[None, :]
        later = a + q
        i, j = np.nonzero((later < len(name)) & (name[a] == name[np.minimum(later, len(name) - 1)]))
        yield a[i, 0], periods[j]


def find_runs(codes: np.ndarray) -> np.ndarray:
    """(start, length, smallest period) of every run in a list of word numbers, by start, then period."""
    places = survivors(codes)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # segments are laid side by side, with a number of its own between two
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    own = -1 - np.arange(len(breaks))
    text = np.insert(codes[places].astype(np.int64), breaks, own) + len(breaks)
    origin = np.insert(places, breaks, -1)
    longest = np.diff(np.concatenate([[0], breaks, [len(places)]])).max()
    names, found = phrase_names(text), []
    for level in range(1, len(names)):
        # equal words of a run and its next period: as many as the period has, and six at least
        size = 1 << level
        first, last = (1 if level == 1 else 2 * size - 1), min(4 * size - 2, longest // 2)
        if first > last:
            break
        places = _open_places(np.arange(0, len(names[level]), size), found, last)
        for a, q in _meetings(names[level], places, np.arange(first, last + 1)):
            before, after = _equal(names, a, a + q, True), _equal(names, a, a + q, False)
            runs = np.stack([a - before, before + after + q, q], axis=1)
            found.append(np.unique(runs[(before + after >= q) & (runs[:, 1] >= SHORTEST)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)
    # multiples of a run's period give the same stretch again
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[: len(runs)]]
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats(text: bytes | None) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words joined by spaces without what follows a run's first period."""
    words, numbers = (text or b"").split(), defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if len(runs):
        dropped = _cover(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words))
        words = compress(words, (dropped == 0).tolist())
    return runs, b" ".join(words)


def word_runs(text: Column) -> Column:
    """Struct (runs, collapsed) for each text.

    ``runs``: start (word number from 0), length and smallest period, in words, of
    every run, by start, then period; ``collapsed``: the words without repetition,
    joined by single spaces. Words are runs of anything but ASCII white space
    and compare exactly. Null, empty and blank texts have no runs and collapse
    to an empty text.
    """

    @F.arrow_udf(f"struct<runs: array<struct<{RUN}>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = zip(*(repeats(t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
        flat = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        listed = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets), listed)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text.cast("binary"))
