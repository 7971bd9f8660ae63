"""Data-quality checks on small tables with expected rows written by hand."""

from lakelens.functions.rows import row_digest
from lakelens.operators import quality, writes
from lakelens.plans import recruiting


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_nulls_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, ""), (None, "a"), (None, "a")], "id int, name string")
    assert rows(quality.row_count(df, "t")) == [("t", 5)]
    assert rows(quality.null_count(df, "t", "name")) == [("t", "name", 5, 1)]
    assert rows(quality.duplicate_keys(df, "t", ["id"])) == [("t", "id", "1", 2)]


def test_messages_a_microsecond_apart_are_two(spark):
    df = spark.sql("SELECT timestamp'2025-01-01 00:00:00.000001' AS t UNION ALL SELECT timestamp'2025-01-01 00:00:00.000002'")
    assert df.select(row_digest(df)).distinct().count() == 2


def test_an_older_load_that_arrives_later_does_not_win(spark, scratch):
    load = "SELECT 1L AS employer_id, '{0}' AS name, '' AS city, '' AS industry, '' AS website, '' AS phone, '' AS employee_count, timestamp'{1}' AS loaded_at"
    for i, (name, day) in enumerate([("new", "2025-02-01"), ("old", "2025-01-01")]):
        spark.sql(load.format(name, day)).write.parquet(f"{scratch}/{i}/raw_employers.parquet")
        merged = recruiting.merge_employer_loads(spark, f"{scratch}/{i}", f"{scratch}/employers")
    assert [r["name"] for r in merged.collect()] == ["new"]


def test_a_refused_insert_tells_how_many_keys_clash(spark):
    current, batch = spark.range(2000), spark.range(1500)
    try:
        writes.insert_strict(current, batch, "id")
    except writes.InsertConflict as conflict:
        assert conflict.count == 1500 and len(conflict.examples) == 5
    else:
        raise AssertionError("the insert was not refused")
