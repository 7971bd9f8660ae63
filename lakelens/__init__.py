"""lakelens: data discovery and quality jobs on Spark.

The library profiles tables column by column, finds columns that may hold
personal or health data, scores and checks data quality, answers catalog
visibility and search queries with stable paging, applies keyed writes as
pure DataFrame functions, ingests raw CSV uploads, and rolls session logs up
into completion, summary and status tables in batch or as a stream.

Layout:
    functions/  column expressions shared by all jobs (text form of values,
                exact percentages, ASCII text tests, row canonicalisation,
                skew-safe running scans)
    sources/    readers for files, JDBC tables, document collections and
                raw CSV upload lines
    operators/  the jobs themselves, each a function of DataFrames
    streaming/  Structured Streaming versions of the session roll-ups
    plans/      ready-made jobs over a folder of parquet tables
"""

__version__ = "0.1.0"
