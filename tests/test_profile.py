"""Profiling rules on small frames built for the test, and consistency of the whole profile."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelens.operators import profile as P
from lakelens.operators import sensitive as S
from lakelens.workspace import read_table

NAN = float("nan")


def by_name(rows, key="column_name"):
    return {r[key]: r for r in rows}


def test_null_ladder_edges_and_scores(spark):
    # 100 rows; column k has k nulls: 10, 11, 20, 21, 50, 51 percent
    nulls = {"c10": 10, "c11": 11, "c20": 20, "c21": 21, "c50": 50, "c51": 51}
    rows = [tuple(None if i < n else f"v{i}" for n in nulls.values()) for i in range(100)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in nulls))
    stats = by_name(P.null_stats(df).collect())
    assert [stats[c]["null_percentage"] for c in nulls] == [10.0, 11.0, 20.0, 21.0, 50.0, 51.0]
    # unique 90..89 % -> no rarity penalty; scores 100, 95, 95, 85, 85, 70
    score = P.quality_score(df).first()[0]
    assert score == round((100 + 95 + 95 + 85 + 85 + 70) / 6, 2)


def test_id_and_rarity_penalties(spark):
    rows = [(i % 89, i, "x") for i in range(100)]  # 89 % and 100 % distinct ids, 1 % distinct text
    df = spark.createDataFrame(rows, "provider_id long, width long, flag string")
    cols = by_name(P.distinct_stats(df).collect())
    assert cols["provider_id"]["unique_percentage"] == 89.0
    assert cols["flag"]["unique_percentage"] == 1.0
    # provider_id: -20 (id, < 90); width: 0 ('id' inside, 100 %); flag: 0 (1 % is not < 1)
    assert P.quality_score(df).first()[0] == round((80 + 100 + 100) / 3, 2)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, name string, x double")
    stats = by_name(P.null_stats(df).collect())
    assert all(r["null_percentage"] == 0.0 and not r["nullable"] for r in stats.values())
    # every column: unique 0 % -> -10; 'id' column also -20
    assert P.quality_score(df).first()[0] == round((70 + 90 + 90) / 3, 2)
    num = by_name(P.numeric_stats(df).collect())
    assert num["x"]["min_value"] is None and num["x"]["std_dev"] is None


def test_numeric_edges(spark):
    df = spark.createDataFrame(
        [(1.0, NAN, -0.0, True), (None, NAN, 0.0, False), (NAN, NAN, None, None)],
        "one double, all_nan double, zeros double, flag boolean",
    )
    num = by_name(P.numeric_stats(df).collect())
    assert num["one"]["min_value"] == 1.0 and num["one"]["std_dev"] is None
    assert all(num["all_nan"][k] is None for k in ("min_value", "max_value", "mean_value", "std_dev"))
    assert num["flag"]["mean_value"] == 0.5
    distinct = by_name(P.distinct_stats(df).collect())
    assert distinct["zeros"]["unique_count"] == 1 and distinct["all_nan"]["unique_count"] == 0
    nulls = by_name(P.null_stats(df).collect())
    assert nulls["one"]["null_count"] == 2 and nulls["all_nan"]["null_count"] == 3


def test_gate_and_value_lists(spark):
    rows = [(f"v{i % 20}", f"w{i % 21}", None if i % 7 == 0 else ("B" if i % 2 else "a")) for i in range(42)]
    df = spark.createDataFrame(rows, "twenty string, twentyone string, small string")
    assert P.gated_columns(df) == ["twenty", "small"]
    bounded = by_name(P.bounded_values(df).collect())
    assert bounded["small"]["bounded_values"] == ["B", "a", None]
    top = [r for r in P.top_values(df).collect() if r["column_name"] == "twenty"]
    assert len(top) == 10 and [r["value"] for r in top[:3]] == ["v0", "v1", "v10"]


def test_all_null_column_bounded_list(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert P.bounded_values(df).first()["bounded_values"] == [None]


def test_special_characters_are_unicode_aware(spark):
    # made-up values for the test
    df = spark.createDataFrame([("é",), ("データ",), ("a_b c",), ("a@b",), ("🙂",), (None,)], "s string")
    assert P.special_chars(df).first()["special_rows"] == 2


@pytest.mark.parametrize(
    "values, expected",
    [
        (["2024-01-05", "2024-1-5"], "%Y-%m-%d"),
        (["12/31/2024", "1/2/2024"], "%m/%d/%Y"),
        (["31/12/2024", "1/2/2024"], "%d/%m/%Y"),
        (["2024-01-05 10:00:00", "2024-1-5 1:2:3"], "%Y-%m-%d %H:%M:%S"),
        (["12/31/2024 23:59:59"], "%m/%d/%Y %H:%M:%S"),
        (["2024-01-05T10:00:00"], "%Y-%m-%dT%H:%M:%S"),
        (["2024-01-05", "12/31/2024"], None),
        (["2024-02-30"], None),
        (["24-01-05"], None),
        (["2024-01-05", ""], "%Y-%m-%d"),
        ([None, None], None),
        (["", None], None),
    ],
)
def test_date_formats(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "birth_date string")
    row = P.date_formats(df).first()
    assert row["date_format"] == expected
    assert row["values_tested"] == sum(1 for v in values if v)


def test_timestamp_date_format(spark):
    midnight = [(dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc),) for d in (1, 2)]
    timed = midnight + [(dt.datetime(2024, 1, 3, 4, 5, 6, tzinfo=dt.timezone.utc),)]
    fraction = timed + [(dt.datetime(2024, 1, 3, 4, 5, 6, 500, tzinfo=dt.timezone.utc),)]
    for rows, expected in [(midnight, "%Y-%m-%d"), (timed, "%Y-%m-%d %H:%M:%S"), (fraction, None)]:
        df = spark.createDataFrame(rows, "loaded_at timestamp")
        assert P.date_formats(df).first()["date_format"] == expected


def test_sample_values_take_the_first_non_null_in_row_order(spark):
    rows = [(3, "c"), (1, None), (2, "b"), (None, "a")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = [(r["column_name"], r["position"], r["value"]) for r in P.sample_values(df, 2).collect()]
    assert sorted(got) == [("k", 1, "1"), ("k", 2, "2"), ("v", 1, "a"), ("v", 2, "b")]


def test_whole_profile_agrees_with_the_single_queries(spark, sf001):
    df = read_table(spark, sf001, "candidates")
    prof = by_name(P.profile_columns(df, "candidates").collect())
    for part in (P.null_stats(df), P.distinct_stats(df), P.numeric_stats(df), P.special_chars(df), P.date_formats(df)):
        for r in part.collect():
            for k, v in r.asDict().items():
                if k in prof[r["column_name"]].asDict() and k != "column_name":
                    assert prof[r["column_name"]][k] == v, (r["column_name"], k)
    flags = by_name(S.sensitive_columns(df, "candidates").collect())
    assert {c: prof[c]["is_potential_phi"] for c in prof} == {c: flags[c]["is_potential_phi"] for c in flags}
    bounded = by_name(P.bounded_values(df).collect())
    for c, r in prof.items():
        assert r["bounded_values"] == (bounded[c]["bounded_values"] if c in bounded else None)


def test_table_profile_matches_score_and_size(spark, sf001):
    df = read_table(spark, sf001, "messages")
    table = P.profile_table(df, "messages").first()
    assert table["data_quality_score"] == P.quality_score(df).first()[0]
    size = P.size_estimate(df).first()
    assert (table["total_bytes"], table["estimated_size_mb"]) == (size["total_bytes"], size["estimated_size_mb"])
    assert table["row_count"] == df.count() and len(table["columns"]) == len(df.columns)


def test_sample_values_sparse_column_falls_back_to_its_own_pass(spark):
    rows = [(i, None if i < 50 else f"s{i:03d}") for i in range(60)]
    df = spark.createDataFrame(rows, "k long, sparse string")
    got = P.sample_values(df, 3, probe_factor=2).collect()
    by_col = {}
    for r in got:
        by_col.setdefault(r["column_name"], []).append((r["position"], r["value"]))
    assert sorted(by_col["k"]) == [(1, "0"), (2, "1"), (3, "2")]
    assert sorted(by_col["sparse"]) == [(1, "s050"), (2, "s051"), (3, "s052")]


@pytest.mark.parametrize("table, column", [("candidates", "date_of_birth"), ("job_postings", "posted_date")])
def test_text_date_fits_match_strptime(spark, sf001, table, column):
    import duckdb

    from lakelens.functions.patterns import DATE_FORMATS

    df = read_table(spark, sf001, table).select(column)
    got = df.agg(
        *[F.count_if(F.col(column).isNotNull() & P.fits_date_format(F.col(column), k)).alias(f"f{k}")
          for k in range(len(DATE_FORMATS))]
    ).first()
    layouts = [r"\d{4}-\d{1,2}-\d{1,2}", r"\d{1,2}/\d{1,2}/\d{4}", r"\d{1,2}/\d{1,2}/\d{4}",
               r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}",
               r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}"]
    path = f"{sf001}/{table}.parquet"
    sql = "SELECT " + ", ".join(
        f"count(*) FILTER (WHERE regexp_full_match({column}, '{lay}') AND try_strptime({column}, '{fmt}') IS NOT NULL)"
        for lay, fmt in zip(layouts, DATE_FORMATS)
    ) + f" FROM read_parquet('{path}')"
    expected = duckdb.sql(sql).fetchall()[0]
    assert tuple(got) == expected


def test_source_report_agrees_with_the_single_jobs(spark, sf001, scratch):
    from lakelens.plans import profiling

    tables = ["candidates", "job_postings", "raw_employers"]
    report = profiling.discover_source_report(spark, sf001, tables=tables, out_dir=scratch).first()
    sizes = {r["table_name"]: r for r in profiling.table_size_estimate(spark, sf001, tables).collect()}
    scores = {r["table_name"]: r["data_quality_score"] for r in profiling.table_quality_score(spark, sf001, tables).collect()}
    flags = profiling.sensitive_columns(spark, sf001, tables).where("is_potential_phi").collect()
    assert report["total_tables"] == 3
    assert report["total_rows"] == sum(read_table(spark, sf001, t).count() for t in tables)
    assert round(report["total_size_mb"] * 100) == sum(round(sizes[t]["estimated_size_mb"] * 100) for t in tables)
    cents = sum(round(scores[t] * 100) for t in tables)
    assert report["mean_quality_score"] == (2 * cents + 3) // 6 / 100.0
    assert report["phi_columns"] == sorted(f"{r['table_name']}.{r['column_name']}" for r in flags)
    assert report["recommendations"]


def test_table_without_columns(spark):
    df = spark.range(3).select()
    assert P.null_stats(df).count() == 0 and P.distinct_stats(df).count() == 0
    assert P.quality_score(df).first()[0] == 0.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]), st.floats(allow_infinity=False)), max_size=40))
def test_value_counts_add_up_to_non_null_rows(spark, values):
    texts = [None if v is None else str(v) for v in values]
    floats = [v if isinstance(v, float) else None for v in values]
    df = spark.createDataFrame(list(zip(texts, floats)), "t string, x double")
    counts = P.value_counts(df, ["t", "x"]).collect()
    for column, raw in (("t", texts), ("x", floats)):
        non_null = sum(1 for v in raw if v is not None and v == v)
        assert sum(r["count"] for r in counts if r["column_name"] == column and r["value"] is not None) == non_null
        assert sum(r["count"] for r in counts if r["column_name"] == column) == len(raw)


def test_approximate_profile_is_close(spark, sf001):
    df = read_table(spark, sf001, "job_postings")
    exact = by_name(P.profile(df, "job_postings")[0].collect())
    approx = by_name(P.profile(df, "job_postings", approx_distinct=True)[0].collect())
    for c, r in exact.items():
        assert abs(approx[c]["unique_count"] - r["unique_count"]) <= max(1, 0.08 * r["unique_count"])
        assert approx[c]["null_count"] == r["null_count"] and approx[c]["top_values"] == r["top_values"]


def test_wide_table_is_profiled_in_column_groups(spark):
    rows = [tuple([i] + [None if (i + j) % 7 == 0 else f"v{(i * j) % 5}" for j in range(119)]) for i in range(30)]
    schema = "k long, " + ", ".join(f"c{j} string" for j in range(119))
    df = spark.createDataFrame(rows, schema)
    grouped = P.column_statistics(df, group_size=25).orderBy("ordinal").collect()
    single = P.column_statistics(df, group_size=1000).orderBy("ordinal").collect()
    assert [r["column_name"] for r in grouped] == df.columns
    assert [tuple(r) for r in grouped] == [tuple(r) for r in single]
