"""The schema that a collection of JSON documents has in fact: paths, types and where types conflict."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.text import pct_half_up
from lakelens.workspace import checkpointed


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


class _Number(str):
    """The type of a number, told from how it is written, in place of its value."""


_DECODER = json.JSONDecoder(
    parse_int=lambda _: _Number("integer"), parse_float=lambda _: _Number("decimal"), parse_constant=_refuse
)


def _kind(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if value is None:
        return "null"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}[type(value)]


def paths_and_types(text: str | None) -> list[tuple[str, str]] | None:
    """Each (path, type) found in a document once, its top as the empty path; None if it isn't one JSON object.

    A path has ``/key`` for each step into an object and ``/[]`` for each into a
    list; ``~`` and ``/`` in keys are written ``~0`` and ``~1``. Documents nested
    deeper than the parser allows (thousands of levels) count as invalid.
    """
    try:
        top = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, open_ = set(), [("", top)]
    while open_:
        path, value = open_.pop()
        found.add((path, _kind(value)))
        if isinstance(value, dict):
            open_ += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}/[]", v) for v in value]
    # half of a surrogate pair may be escaped in JSON, but can't be stored as text
    return [(path.encode("utf-8", "replace").decode(), kind) for path, kind in found]


def _paths(text: Column) -> Column:
    @F.pandas_udf("array<struct<path:string,value_type:string>>")
    def paths(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (found := paths_and_types(t)) is None else [{"path": p, "value_type": k} for p, k in found])

    return paths(text)


def document_schema(documents: DataFrame, collection: str = "collection", document: str = "document") -> DataFrame:
    """One row per collection, path and type: documents that have it, their share, and whether the path's types conflict.

    Texts that aren't one valid JSON object are left out. Only counts are
    shuffled, never documents. Null conflicts with nothing, nor do whole numbers
    with other numbers.
    """
    found = documents.select(F.col(collection).alias("collection"), F.inline(_paths(F.col(document))))
    counts = checkpointed(found.groupBy("collection", "path", "value_type").agg(F.count(F.lit(1)).alias("documents")))
    types = counts.groupBy("collection", "path").agg(F.collect_list(F.struct("value_type", "documents")).alias("types"))
    # every valid document has a top
    valid = counts.where("path = ''").select(F.col("collection").alias("_of"), F.col("documents").alias("valid"))
    kinds = F.array_distinct(F.transform("types", lambda t: F.when(t["value_type"] == "integer", "decimal").otherwise(t["value_type"])))
    conflict = F.size(F.array_remove(kinds, "null")) > 1
    return (
        types.where("path != ''")
        .join(valid, F.col("collection").eqNullSafe(F.col("_of")))
        .select("collection", "path", "valid", conflict.alias("type_conflict"), F.inline("types"))
        .select("collection", "path", "value_type", "documents", pct_half_up(F.col("documents"), F.col("valid")).alias("presence"), "type_conflict")
    )
