"""Tables that grow load by load: distinct counts from stored sketches, and keyed tables that keep every version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.functions.text import comparable, is_floating, utc_wall_clock, value_text
from lakelens.operators.profile import col
from lakelens.operators.writes import latest_in_batch
from lakelens.workspace import read_version, write_version

#: Size of a sketch: 2^13 registers, for a relative standard error of about 1 %.
SKETCH_SIZE = 13


def summarise_days(df: DataFrame, time: str, out_dir: str) -> None:
    """Append a summary of new rows to ``out_dir``: for each UTC day of ``time`` and column the rows and a sketch of the values.

    Give it only what was added since the last call: earlier rows aren't needed
    again. Late rows of a day that has a summary are merged when it is read.
    """
    fields = df.schema.fields
    text = lambda f: value_text(comparable(col(f.name), f.dataType) if is_floating(f.dataType) else col(f.name), f.dataType)
    days = df.groupBy(F.to_date(utc_wall_clock(col(time))).alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.hll_sketch_agg(text(f), F.lit(SKETCH_SIZE)).alias(f"s{i}") for i, f in enumerate(fields)]
    )
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"s{i}").alias("sketch")) for i, f in enumerate(fields)])
    days.select("load_day", "rows", F.inline(cells)).write.mode("append").parquet(out_dir)


def distinct_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """From the stored summaries: load_day, column_name, load_rows, and estimates of the distinct values of that day and up to it."""
    days = spark.read.parquet(out_dir).groupBy("load_day", "column_name").agg(
        F.sum("rows").alias("load_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("column_name").orderBy("load_day"))
    return days.select(
        "load_day", "column_name", "load_rows", F.hll_sketch_estimate("sketch").alias("load_unique"), F.hll_sketch_estimate(so_far).alias("total_unique")
    )


# ---------------------------------------------------------------------------
# Keyed tables with all versions

BUCKETS = 64
_PLACE = "bucket int, folder string"


def _manifest(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return read_version(spark, f"{out_dir}/manifest", schema=schema)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)


def apply_loads(df: DataFrame, out_dir: str, key: str, load: str, order: list[str], buckets: int = BUCKETS) -> list[int]:
    """Apply the loads in ``df`` that the table at ``out_dir`` doesn't have yet; returns the buckets that were written.

    A load is all rows with one value of ``load``; of several rows of a key in
    it, the greatest by ``order`` counts. Keys are dealt into ``buckets``, and
    only those that hold keys of the new loads are written again, into a new
    folder. A new version of the manifest, which names the folder of every
    bucket and all loads, makes the result visible at once: a run that stops
    before leaves nothing behind that is read. Rows without a key are left out.
    """
    spark, schema = df.sparkSession, f"{_PLACE}, load {df.schema[load].dataType.simpleString()}"
    manifest = _manifest(spark, out_dir, schema)
    known = manifest.where("load IS NOT NULL").select(F.col("load").alias(load))
    new = df.join(known, load, "left_anti").select(*df.columns)
    chosen = latest_in_batch(new, [key, load], order).withColumn("_bucket", F.pmod(F.xxhash64(col(key)), F.lit(buckets)).cast("int"))
    folder = f"{out_dir}/data/{uuid.uuid4().hex}"
    touched = sorted(r[0] for r in chosen.select("_bucket").distinct().collect())  # at most ``buckets`` numbers
    if not touched:
        return []
    held = [(r["bucket"], r["folder"]) for r in manifest.where("bucket IS NOT NULL").collect()]
    if old := [f"{path}/_bucket={b}" for b, path in held if b in touched]:
        chosen = chosen.unionByName(_buckets(spark, old, df.schema))
    chosen.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
    places = [(b, path, None) for b, path in held if b not in touched] + [(b, folder, None) for b in touched]
    nowhere = [F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("string").alias("folder")]
    loads = known.unionByName(new.select(load).distinct()).select(*nowhere, F.col(load).alias("load"))
    write_version(spark.createDataFrame(places, schema).unionByName(loads), f"{out_dir}/manifest")
    return touched


def _buckets(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    rows = spark.read.schema(schema).parquet(*paths)
    bucket = F.regexp_extract(F.col("_metadata.file_path"), r"_bucket=(\d+)/", 1).cast("int")
    return rows.withColumn("_bucket", bucket)


def loaded_rows(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The row of every key in every load."""
    places = _manifest(spark, out_dir, _PLACE).where("bucket IS NOT NULL").collect()
    if not places:
        return spark.createDataFrame([], schema)
    return _buckets(spark, [f"{p['folder']}/_bucket={p['bucket']}" for p in places], schema).drop("_bucket")


def table_as_of(rows: DataFrame, key: str, load: str, time) -> DataFrame:
    """The table as it was after the last load up to ``time``: the latest row of each key."""
    return latest_in_batch(rows.where(col(load) <= F.lit(time)), [key], [load])


def version_history(rows: DataFrame, key: str, load: str) -> DataFrame:
    """Every version of every key, with valid_from and valid_to (null for the current one).

    A load that repeats the key's values starts no version; nulls equal each other.
    """
    values = [c for c in rows.columns if c not in (key, load)]
    by_load, state = Window.partitionBy(key).orderBy(load), F.struct(*[col(c) for c in values])
    changed = rows.withColumn("_was", F.lag(state).over(by_load)).where(F.col("_was").isNull() | ~F.col("_was").eqNullSafe(state))
    return changed.select(key, *values, F.col(load).alias("valid_from"), F.lead(load).over(by_load).alias("valid_to"))
