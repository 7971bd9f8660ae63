"""CSV files whose quoted values hold line breaks, read by many tasks at once.

Where a record ends depends on whether the reader stands inside quotes, and
that on all text before. Files are still read in byte ranges:

1. each range reports how it leaves the quotes if it is entered outside of
   them, and if inside, and whether a record ends in it;
2. these reports, one small row for each range, are joined in file order, which
   tells for every range how it is entered;
3. each range then returns its records. What is left at its two ends is put
   together with the neighbours' ends and read as a record of its own.

A double quote opens quotes only as a field's first character. Inside, two
quotes are one, a single one closes them, and commas and line breaks belong to
the value. A line feed outside quotes ends a record, with a carriage return
before it if there is one. Blank records are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakelens.functions.patterns import CSV_NULL_TOKENS
from lakelens.sources.readers import typed
from lakelens.sources.uploads import column_names
from lakelens.workspace import run_dir

_QUOTED = re.compile(r'(?:\A|(?<=[,\n]))"[^"]*+(?:""[^"]*+)*+("?)')
_FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)")?([^,\n]*+)([,\n])')


def complete(text: str) -> tuple[int, bool]:
    """Where the last whole record of a text ends, and whether the text ends inside quotes."""
    quoted = [(m.start(), m.end(), m[1]) for m in _QUOTED.finditer(text)]
    limit = len(text)
    for start, end, _ in reversed(quoted):
        if (at := text.rfind("\n", end, limit)) >= 0:
            break
        limit = start
    else:
        at = text.rfind("\n", 0, limit)
    return at + 1, bool(quoted) and not quoted[-1][2]


def split_records(text: str) -> Iterator[tuple[list[str], str]]:
    """The fields and the text of each record in a text of whole records."""
    fields, start = [], 0
    for m in _FIELD.finditer(text):
        quoted, plain, end = m.groups()
        if end == "\n":
            plain = plain.removesuffix("\r")
        fields.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        if end == "\n":
            if record := text[start : m.end() - 1].strip():
                yield fields, text[start : m.end() - 1]
            fields, start = [], m.end()


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """Each byte range with its lines, in pieces of some thousand."""
    def pieces() -> Iterator[tuple[tuple[str, int], str]]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
            for key, lines in groupby(rows, lambda r: r[:2]):
                yield key, "".join(f"{line}\n" for _, _, line in lines)

    for key, found in groupby(pieces(), lambda p: p[0]):
        yield key, (text for _, text in found)


class _Reader:
    """Cuts the pieces of a range into whole records and what is left."""

    def __init__(self, inside: bool):
        # a text that is entered inside quotes is read as if they were opened just before it
        self.rest, self.inside = ['"'] if inside else [], inside

    def add(self, piece: str) -> str:
        """The whole records that the piece completes; quotes that stay open are looked through once."""
        if self.inside and '"' not in piece:
            self.rest.append(piece)
            return ""
        text = "".join([*self.rest, piece])
        end, self.inside = complete(text)
        self.rest = [text[end:]]
        return text[:end]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), pieces in _ranges(batches):
        readers, ended = [_Reader(False), _Reader(True)], [False, False]
        for piece in pieces:
            for i, reader in enumerate(readers):
                ended[i] |= bool(reader.add(piece))
        row = {"file": file, "range": start, "inside": [r.inside for r in readers], "ended": ended}
        yield pa.RecordBatch.from_pylist([row])


def entries(reports: list[tuple[str, int, list[bool], list[bool]]]) -> dict[tuple[str, int], tuple[bool, int]]:
    """How each range is entered: inside quotes or not, and in which range the record began that is open there."""
    found: dict[tuple[str, int], tuple[bool, int]] = {}
    for _, ranges in groupby(sorted(reports), lambda r: r[0]):
        inside, began = False, 0
        for file, start, leaves, ended in ranges:
            found[file, start] = inside, began if inside else start
            if ended[inside] or not inside:
                began = start
            inside = leaves[inside]
    return found


def _whole(text: str) -> list[str] | None:
    """The fields of a record put together from several ranges; null if it never leaves its quotes."""
    return None if complete(text)[1] else next(split_records(text), [[]])[0]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, fields, record) for every record of the CSV files under ``path``.

    ``header`` marks the first record of a file; ``fields`` is null for a record
    that never leaves its quotes, and ``record`` is its text as it stands in the
    file. Blank records and empty files give no rows. The records are written to
    the shared folder, from which the result is read.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), "value"
    )
    reports = lines.mapInArrow(_report, "file string, range long, inside array<boolean>, ended array<boolean>").collect()
    entered = entries([tuple(r) for r in reports])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "range", "began", "header", "fields", "record"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.string()]
        for (file, start), pieces in _ranges(batches):
            # a range that is entered inside quotes first gives the end of a record from an earlier one
            inside, began = entered[file, start]
            reader, first = _Reader(inside), start == 0
            for piece in pieces:
                text, rows = reader.add(piece), []
                if text and inside:
                    cut = next(m.end() for m in _FIELD.finditer(text) if m[3] == "\n")
                    rows.append((file, start, began, False, None, text[1:cut]))
                    text, inside = text[cut:], False
                for fields, record in split_records(text):
                    rows.append((file, start, start, first, fields, record))
                    first = False
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            if rest := "".join(reader.rest)[1 if inside else 0 :]:
                row = (file, start, began if inside else start, first, None, rest)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    table = run_dir(spark, "csv-records")
    lines.mapInArrow(read, "file string, range long, began long, header boolean, fields array<string>, record string").write.parquet(table)
    written = spark.read.parquet(table)
    # at most two parts from each range are left to be joined
    parts = written.where("fields IS NULL").groupBy("file", "began").agg(
        F.max("header").alias("header"), F.array_sort(F.collect_list(F.struct("range", "record"))).alias("parts")
    )
    fields = F.udf(lambda text: _whole(text), "array<string>")
    joined = parts.select("file", "header", F.array_join("parts.record", "").alias("text")).select(
        "file", "header", fields("text").alias("fields"), F.regexp_replace("text", r"\n\z", "").alias("record")
    )
    return written.where("fields IS NOT NULL").select("file", "header", "fields", "record").unionByName(joined)


def load(
    spark: SparkSession, path: str, schema: str | None = None, null_tokens: list[str] = CSV_NULL_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """The good records of CSV files as a table, and those that can't be loaded as (file, record, reason).

    All files must have the same header. With ``schema`` the columns get its names
    and types, otherwise the header's names and text. Values equal to a null token
    are null, as are missing last fields; all others stay as they are. A record is
    rejected as ``unclosed_quote``, ``too_many_fields`` or, if a value doesn't fit
    its column's type, ``wrong_type``.
    """
    records = read_records(spark, path)
    headers = [r["fields"] for r in records.where("header").select("fields").distinct().limit(2).collect()]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(f"the files must have one header in common, found {headers}")
    names = column_names([name.removeprefix("\ufeff") for name in headers[0]])
    columns = StructType.fromDDL(schema).fields if schema else [StructField(n, StringType()) for n in names]
    if len(columns) != len(names):
        raise ValueError(f"the schema has {len(columns)} columns, the header {len(names)}")
    tokens, value = F.array(*[F.lit(t) for t in null_tokens]), lambda i: F.get("values", F.lit(i))
    typed = [value(i).try_cast(c.dataType).alias(c.name) for i, c in enumerate(columns)]
    misfit = reduce(Column.__or__, [value(i).isNotNull() & value(i).try_cast(c.dataType).isNull() for i, c in enumerate(columns)])
    reason = (
        F.when(F.col("fields").isNull(), "unclosed_quote").when(F.size("fields") > len(names), "too_many_fields").when(misfit, "wrong_type")
    )
    judged = records.where("NOT header").withColumn(
        "values", F.transform("fields", lambda v: F.when(~F.array_contains(tokens, v), v))
    ).withColumn("reason", reason)
    return judged.where("reason IS NULL").select(*typed), judged.where("reason IS NOT NULL").select("file", "record", "reason")


def load_table(spark: SparkSession, path: str, schema: str, out_dir: str | None = None) -> DataFrame:
    """Load CSV files as the table ``<out_dir>/records`` and put what can't be loaded into ``<out_dir>/rejected``."""
    good, bad = load(spark, path, schema)
    out_dir = out_dir or run_dir(spark, "csv-table")
    good.write.parquet(f"{out_dir}/records")
    bad.write.parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/records")


def ingest_csv_file(spark: SparkSession, path: str, table_path: str, null_tokens: list[str] = CSV_NULL_TOKENS) -> tuple[int, int]:
    """Append the good records of CSV files to a table, and the others to ``<table_path>_rejected``.

    Values are stored as text and typed when the table is read, so that no later
    file can make it unreadable. Returns the numbers of loaded and rejected records.
    """
    good, bad = load(spark, path, null_tokens=null_tokens)
    good.write.mode("append").parquet(table_path)
    bad.write.mode("append").parquet(f"{table_path}_rejected")
    return good.count(), bad.count()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that :func:`ingest_csv_file` fills, with the columns of all loads, typed by all their values."""
    return typed(spark.read.option("mergeSchema", True).parquet(table_path))
