"""Ready-made jobs over a folder of parquet tables (``<folder>/<table>.parquet``).

Each job is a function ``(spark, folder, **parameters) -> DataFrame`` that
reads the tables it needs, runs the operators and returns the result. Jobs
that write outputs put them under the shared folder named by
``spark.checkpoint.dir`` unless an output folder is given.
"""

REGISTRY_TABLES = ["agents", "api_clients", "registry_users", "entitlements"]
SESSION_TABLES = ["sessions", "messages", "captures"]
RECRUITING_TABLES = ["candidates", "job_postings", "raw_employers", "upload_lines"]
PROFILED_TABLES = ["candidates", "job_postings", "raw_employers", "messages", "captures"]
SCANNED_TABLES = ["candidates", "job_postings", "raw_employers", "registry_users", "messages"]
SCHEMAS = {"registry": REGISTRY_TABLES, "sessions": SESSION_TABLES, "recruiting": RECRUITING_TABLES}
