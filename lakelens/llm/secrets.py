"""Credentials in texts: by fixed forms, and by how little they compress.

Names and code repeat what stands around them; a random key doesn't. A string
that follows a word such as "credential" or "private key" is compressed
together with its surroundings, with a dictionary of common identifiers given
to the compressor. The bytes that it adds per character tell whether it is
made of known parts or is random.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values given to a name for a secret, cloud access keys, and long hexadecimal strings. Matches that are too short don't count.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words after which a random string is likely to be a credential, and the strings looked at, up to ``NEAR`` characters later.
CONTEXT = re.compile(
    r"password|passwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential|authorization|bearer|signature|\bauth\b",
    re.I | re.A,
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
NEAR = 80
#: How far the lines or segments of one key may stand apart, indentation and quotes included.
GAP = 16
AROUND = 512

#: Common parts of code, settings and identifiers, for the compressor's dictionary.
IDENTIFIERS = """
abstract account access action address admin allow application argument array async attribute auth authorization await backend
base64 bearer before boolean bucket buffer build cache callback catch certificate channel class client cluster collection column
command comment commit common component config configuration connection constant const container content context continue control
controller cookie counter create credential current custom database dataset datetime debug default define delete deploy description
development device dictionary directory disable document domain double download driver element email enable encoding endpoint engine
entity environment error event example exception execute expire export extends extension factory false field filename filter final
float folder follow footer format frontend function gateway generate get global group handler hash header height host hostname html
http https identifier identity image import include index initialize input insert instance integer interface internal invalid item
iterator javascript json key keyword label language length level library license listener local localhost location lock login logout
manager mapping master match maximum memory message metadata method middleware migration minimum mobile model module monitor mount
mutable name namespace native network node notification null number object offset operation option order organization origin output
override owner package parameter parent parser password path pattern payload permission placeholder platform plugin policy pool port
position prefix primary priority private process processor production profile project property protected protocol provider proxy
public publish python query queue random range read readonly record redirect reference refresh region register registry release
remote remove render repository request required reset resource response result return role root route router runtime sample schedule
schema scope script search secret section secure security select sender sequence server service session setting shared signature
single size socket source stage standard start state static status storage store stream string struct style submit subscribe success
suffix switch symbol system table target task template temporary test thread throw timeout timestamp title token topic trace
transaction transform true type undefined unique update upload user username utility validate validation value variable vector
verify version view virtual void volume warning webhook widget width window worker workspace write wrapper your_api_key_here
changeme example_password my-secret-token 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


@lru_cache(maxsize=2)
def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(candidate: str, around: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that ``candidate`` adds to ``around`` and the identifiers, per character."""
    size = lambda text: len(_compressor(identifiers).compress(text.encode("utf-8", "replace")))
    return (size(around + candidate) - size(around)) / len(candidate)


def _kind_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed forms."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def find_secrets(text: str | None, least: float = 0.7) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, by start, then kind; ends are exclusive, in code points.

    ``novel``: strings of 16 characters or more, letters and digits mixed,
    shortly after a sensitive word or another find that follows one, that add
    at least ``least`` compressed bytes per character. So all lines of a key and
    all segments of a token are judged, also after one that adds less. Those
    that overlap another find are left out.
    """
    if not text:
        return []
    spans = sorted(_kind_spans(text))
    starts, furthest = [start for start, *_ in spans], list(accumulate((end for *_, end in spans), max))
    judged = 0  # every string is judged once, so that long texts take time in proportion
    for word in CONTEXT.finditer(text):
        limit = word.end() + NEAR
        while near := CANDIDATE.search(text, max(word.end(), judged), limit):
            start, judged = CANDIDATE.match(text, near.start()).span()  # the string may go on beyond the limit
            value, before = text[start:judged], bisect_left(starts, judged)
            if before and furthest[before - 1] > start:
                limit = judged + NEAR
                continue
            if not (re.search(r"\d", value) and re.search(r"[A-Za-z]", value)):
                continue
            limit = max(limit, judged + GAP + 16)  # a string counts as near if its first 16 characters are
            around = text[max(0, start - AROUND) : start] + text[judged : judged + AROUND]
            if novelty(value, around.replace(value, "")) >= least:  # a key that stands there twice is no less a secret
                spans.append((start, 3, judged))
                limit = judged + NEAR
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for each text, see :func:`find_secrets`; empty for null and empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    return spans(text)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with ``mark`` in place of each run of overlapping finds."""
    out, end = [], 0
    for _, start, stop in find_secrets(text):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*out, text[end:]]) if out else text


def redacted(text: Column) -> Column:
    """Column of :func:`redact`; texts without finds, null and empty ones stay as they are."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return replace(text)
