"""Raw CSV uploads held as lines: parse, quarantine, load into typed tables.

Input is one row per line ``(file_name, line_no, line)``; line 1 of a file is
its header. Everything runs as Spark SQL expressions:

* the header is split at commas, a leading byte-order mark dropped, names
  trimmed and lower-cased;
* a data line splits at commas outside quotes. A quote opens quotes only as a
  field's first character; inside, two quotes are one and one closes them. The
  line is cut at its quotes and the pieces are put together in one pass;
* a line that ends inside quotes is quarantined as ``unclosed_quote``, one with
  more fields than its header as ``too_many_fields``;
* a field equal to a null token is null; missing trailing fields are null.

Lines are joined to their file's header on ``file_name``; Spark's adaptive
execution broadcasts the header table when it is small and splits skewed
files otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.patterns import CSV_NULL_TOKENS
from lakelens.sources.readers import typed
from lakelens.workspace import latest_version, read_version, write_version

TRIM = r"^\s+|\s+$"

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _outside(done: Column, field: Column, quoted: Column, text: Column, closed: Column) -> Column:
    """The state after text outside quotes, which ends a field at each comma."""
    parts = F.split(text, ",", -1)
    more = F.size(parts) > 1
    ended = F.concat(done, F.array(F.concat(field, parts[0])), F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))))
    return F.struct(
        F.when(more, ended).otherwise(done).alias("done"),
        F.when(more, F.element_at(parts, -1)).otherwise(F.concat(field, text)).alias("field"),
        (quoted & ~more).alias("quoted"), F.lit(False).alias("inside"), (closed & (text == "")).alias("closed"),
    )


def split_line(line: Column) -> Column:
    """Struct of a line's fields without their quoting (``done``) and whether it ends ``inside`` quotes."""
    pieces = F.split(line, '"', -1)
    none = F.array().cast("array<string>")
    start = _outside(none, F.lit(""), F.lit(False), pieces[0], F.lit(False))

    def after_quote(state: Column, text: Column) -> Column:
        doubled = ~state["inside"] & state["closed"]
        opens = ~state["inside"] & ~state["closed"] & ~state["quoted"] & (state["field"] == "")
        field = F.when(state["inside"] | opens, state["field"]).otherwise(F.concat(state["field"], F.lit('"')))
        within = F.struct(
            state["done"].alias("done"), F.concat(field, text).alias("field"),
            F.lit(True).alias("quoted"), F.lit(True).alias("inside"), F.lit(False).alias("closed"),
        )
        return F.when(doubled | opens, within).otherwise(
            _outside(state["done"], field, state["quoted"], text, state["inside"])
        )

    end = lambda s: F.struct(F.concat(s["done"], F.array(s["field"])).alias("done"), s["inside"].alias("inside"))
    quoted = F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, after_quote, end)
    plain = F.struct(F.split(line, ",", -1).alias("done"), F.lit(False).alias("inside"))
    return F.when(F.size(pieces) > 1, quoted).otherwise(plain)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1, BOM dropped, trimmed, lower-cased)."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            F.split(F.regexp_replace(F.col("line"), "^\ufeff", ""), ",", -1),
            lambda x: F.lower(F.regexp_replace(x, TRIM, "")),
        ).alias("header"),
    )
    return head


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their header, fields and status.

    Columns: file_name, line_no, line, header, fields (unquoted, null tokens
    as null; null for bad lines), reason (null, 'unclosed_quote' or
    'too_many_fields').
    """
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    joined = data.join(headers(lines), "file_name").withColumn("_cut", split_line(F.col("line")))
    too_many = F.size("_cut.done") > F.size("header")
    reason = F.when(F.col("_cut.inside"), F.lit("unclosed_quote")).when(too_many, F.lit("too_many_fields"))
    nulls = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    fields = F.transform("_cut.done", lambda f: F.when(~F.array_contains(nulls, f), f))
    return joined.select(
        "file_name", "line_no", "line", "header",
        F.when(reason.isNull(), fields).alias("fields"),
        reason.alias("reason"),
    )


def long_fields(parsed: DataFrame) -> DataFrame:
    """One row per good data line and header field: file_name, line_no, column_name, value."""
    good = parsed.where(F.col("reason").isNull())
    return good.select(
        "file_name", "line_no", F.posexplode("header").alias("pos", "column_name"), "fields"
    ).select(
        "file_name", "line_no", "column_name",
        F.try_element_at("fields", F.col("pos") + 1).alias("value"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: bad data lines with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def header_table_name(header: Column) -> Column:
    """Name of the table that holds files with this header; the header's own text is no part of it."""
    return F.concat(F.lit("table_"), F.substring(F.sha2(F.to_json(header), 256), 1, 16))


def column_names(header: list[str]) -> list[str]:
    """Usable names for a header's columns: none empty, none twice."""
    names: list[str] = []
    for i, name in enumerate(header, 1):
        name = name or f"column_{i}"
        while name in names:
            name = f"{name}_{i}"
        names.append(name)
    return names


LOAD_COLUMN = "_load"


def loaded_files(spark, out_dir: str) -> DataFrame | None:
    """The manifest: one row per loaded file with the load that committed it (None before any load)."""
    try:
        return read_version(spark, f"{out_dir}/_loaded_files")
    except FileNotFoundError:
        return None


def _committed(spark, out_dir: str) -> DataFrame:
    """Parsed lines of committed loads."""
    rows, manifest = spark.read.parquet(f"{out_dir}/lines"), loaded_files(spark, out_dir)
    if manifest is None:
        return rows.limit(0)
    return rows.join(manifest, ["file_name", LOAD_COLUMN], "left_semi")


def loaded_tables(spark, out_dir: str) -> DataFrame:
    """(table_name, header) of every loaded table."""
    return _committed(spark, out_dir).where(F.col("reason").isNull()).select("table_name", "header").distinct()


def read_loaded(spark, out_dir: str, table: str) -> DataFrame:
    """The rows of a loaded table, typed by the values of all its loads."""
    rows = _committed(spark, out_dir).where((F.col("table_name") == table) & F.col("reason").isNull())
    header = rows.select("header").first()
    if header is None:
        return rows.select("file_name", "line_no")
    names = column_names(header[0])
    fields = rows.select(
        F.struct("file_name", "line_no").alias("_from"),
        *[F.try_element_at("fields", F.lit(i)).alias(f"c{i}") for i in range(1, len(names) + 1)],
    )
    columns = typed(fields.drop("_from")).schema
    values = [F.col(f"c{i}").try_cast(f.dataType).alias(n) for i, (n, f) in enumerate(zip(names, columns, strict=True), 1)]
    return fields.select(F.col("_from.file_name").alias("_file_name"), F.col("_from.line_no").alias("_line_no"), *values)


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """The bad lines of all loads, with their reason."""
    return rejected_lines(_committed(spark, out_dir))


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load good lines into one table per distinct header and quarantine bad lines.

    All lines are parsed and written once, with a folder for each header's
    table. Values stay text; :func:`read_loaded` types them over all loads, so a
    later file with other values can't break a table. Every row carries this
    run's load id. The ``_loaded_files`` manifest gets a new version listing
    (file, load) at the end, and readers keep only rows of committed loads: a
    run stopped half-way leaves nothing visible and a rerun loads each file
    once. Files already in the manifest are skipped. Returns the long form of
    the good lines of this run.
    """
    spark = lines.sparkSession
    load = uuid.uuid4().hex
    manifest = loaded_files(spark, out_dir)
    if manifest is not None:
        lines = lines.join(manifest.select("file_name"), "file_name", "left_anti")
    parsed = parse_lines(lines).withColumns({LOAD_COLUMN: F.lit(load), "table_name": header_table_name(F.col("header"))})
    schema = parsed.schema
    parsed.write.mode("append").partitionBy("table_name").parquet(f"{out_dir}/lines")
    headers(lines).withColumn(LOAD_COLUMN, F.lit(load)).write.mode("append").parquet(f"{out_dir}/headers")
    committed = lines.select("file_name", F.lit(load).alias(LOAD_COLUMN)).distinct()
    write_version(committed.unionByName(manifest) if manifest is not None else committed, f"{out_dir}/_loaded_files")
    return long_fields(spark.read.schema(schema).parquet(f"{out_dir}/lines").where(F.col(LOAD_COLUMN) == load))


BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def publish(spark, out_dir: str) -> DataFrame:
    """Publish all loaded files as cleaned tables, one for each header, and account for every line.

    Values lose white space at both ends and are null if nothing is left; records
    without a value and copies of a record are dropped. All tables and their
    counts are written first and become visible together, with one entry in
    ``<out_dir>/published``; the entry names the loads it covers, so that a rerun
    without new files changes nothing. Returns the counts: header, files,
    data_lines, rejected_lines, empty_records, repeated_records, published_rows.
    """
    covered = f"{latest_version(spark, f'{out_dir}/_loaded_files')}"
    root = f"{out_dir}/published"
    if latest_version(spark, root) is not None and (entry := read_version(spark, root).first())["covered"] == covered:
        return spark.read.parquet(f"{out_dir}/{entry['folder']}/counts")
    manifest, folder = loaded_files(spark, out_dir), f"tables/{uuid.uuid4().hex}"
    files = spark.read.parquet(f"{out_dir}/headers").join(manifest, ["file_name", LOAD_COLUMN], "left_semi")
    lines = _committed(spark, out_dir)

    width, value = F.size("header"), lambda v: F.nullif(F.regexp_replace(v, BLANKS, ""), F.lit(""))
    cleaned = F.transform(F.sequence(F.lit(0), width - 1), lambda i: value(F.get("fields", i)))
    good = lines.where("reason IS NULL").select("table_name", cleaned.alias("fields")).where(F.exists("fields", lambda v: v.isNotNull()))
    # copies are told by a digest, so that each record is shuffled once and combined before
    digest = F.unhex(F.sha2(F.to_json("fields", {"ignoreNullFields": "false"}), 256))
    kept = good.groupBy("table_name", digest.alias("record")).agg(F.first("fields").alias("fields"), F.count(F.lit(1)).alias("copies"))
    kept.drop("record").write.partitionBy("table_name").parquet(f"{out_dir}/{folder}/records")

    published = spark.read.schema("fields array<string>, copies long, table_name string").parquet(f"{out_dir}/{folder}/records")
    kept_rows = published.groupBy("table_name").agg(F.count(F.lit(1)).alias("published_rows"), F.sum("copies").alias("records"))
    of_lines = lines.groupBy("table_name").agg(F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("rejected_lines"))
    of_files = files.groupBy(header_table_name(F.col("header")).alias("table_name"), "header").agg(F.count(F.lit(1)).alias("files"))
    n = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    of_files.join(of_lines, "table_name", "left").join(kept_rows, "table_name", "left").select(
        F.array_join("header", ",").alias("header"), "files", n("data_lines").alias("data_lines"), n("rejected_lines").alias("rejected_lines"),
        (n("data_lines") - n("rejected_lines") - n("records")).alias("empty_records"),
        (n("records") - n("published_rows")).alias("repeated_records"), n("published_rows").alias("published_rows"),
    ).write.parquet(f"{out_dir}/{folder}/counts")
    write_version(spark.createDataFrame([(covered, folder)], "covered string, folder string"), root)
    return spark.read.parquet(f"{out_dir}/{folder}/counts")


def read_published(spark, out_dir: str, header: list[str]) -> DataFrame:
    """The published table of the files with this header, typed by its values."""
    folder = read_version(spark, f"{out_dir}/published").first()["folder"]
    rows = spark.read.schema("fields array<string>, table_name string").parquet(f"{out_dir}/{folder}/records").where(
        F.col("table_name") == header_table_name(F.array(*[F.lit(h) for h in header]))
    )
    return typed(rows.select(*[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(column_names(header))]))
