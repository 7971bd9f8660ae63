"""Allow and block rules on hosts and paths, applied by one sorted sweep.

With its labels reversed, a host sorts next to its subdomains: a rule for
``example.org`` covers the interval of keys that start with ``org.example.``.
Such intervals are nested or apart, never crossing. A sweep over the sorted
hosts and the ends of all intervals therefore carries a stack of the rules that
cover the current host; the paths of those few rules are then compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` and for null."""
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the host's end to the next ``?``, ``#`` or the end; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels, last first, each followed by a dot: a prefix of the keys of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Sweep events (key, turn, stack): at the start of each rule host's interval and right after its end.

    The stack holds all rules of the host and of the domains above it, or
    after the end, only of those above.
    """
    parts = F.split("host", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = rules.select("host").distinct().withColumn("domain", F.explode(above))
    held = hosts.join(rules.withColumnRenamed("host", "domain"), "domain")
    rule = F.struct("domain", "path", "action")
    stacks = held.groupBy("host").agg(F.collect_set(rule).alias("open"))
    before = F.filter("open", lambda r: r["domain"] != F.col("host"))
    key = host_key(F.col("host"))
    starts = stacks.select(key.alias("key"), F.lit(1).alias("turn"), F.col("open").alias("stack"))
    after = F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))  # "/" is the character after "."
    return starts.unionByName(stacks.select(after.alias("key"), F.lit(0).alias("turn"), before.alias("stack")))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) for distinct ``hosts(host)``: the rules whose hosts cover it, null if there are none.

    Hosts and events are sorted into ranges. Each range is swept on its own and
    starts with the stack that the ranges before it left.
    """
    events = _stacks(rules)
    stack = events.schema["stack"].dataType
    points = hosts.select(host_key(F.col("host")).alias("key"), F.lit(2).alias("turn"), F.lit(None).cast(stack).alias("stack"), "host")
    ranges = checkpointed(
        points.unionByName(events.withColumn("host", F.lit(None).cast("string")))
        .repartitionByRange("key").withColumn("range", F.spark_partition_id())
    )
    left = ranges.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.struct("key", "turn"))).alias("left"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("range", F.last("left", ignorenulls=True).over(earlier).alias("carried"))  # one row for each range
    so_far = Window.partitionBy("range").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
        .where("turn = 2").join(F.broadcast(carried), "range").select("host", F.coalesce("stack", "carried").alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with _host, _path, _rule and _verdict.

    ``rules(action, host, path)``: a rule fits urls of its host and all
    subdomains whose path starts with the rule's. Of several that fit, the one
    with the longest host and path decides; if none fits, the rule is null and
    the verdict is ``default``. Null urls and those without ``://`` have an
    empty host and path. Each distinct host is looked up once, however many
    pages it has. No rules, or no pages, are fine.
    """
    split = pages.withColumns({"_host": url_host(F.col(url_col)), "_path": url_path(F.col(url_col))})
    stacks = active_rules(split.select(F.col("_host").alias("host")).distinct(), rules.select("action", "host", "path").distinct())
    fitting = F.filter("_stack", lambda r: F.startswith(F.col("_path"), r["path"]))
    best = F.array_max(
        F.transform(fitting, lambda r: F.struct(
            F.length(F.concat(r["domain"], r["path"])).alias("size"), F.concat(r["domain"], r["path"]).alias("rule"), r["action"].alias("action")
        ))
    )
    return (
        split.join(stacks.select(F.col("host").alias("_host"), F.col("stack").alias("_stack")), "_host", "left")
        .withColumn("_best", best)
        .withColumns({"_rule": F.col("_best.rule"), "_verdict": F.coalesce("_best.action", F.lit(default))})
        .select(*[F.col(f"`{c}`") for c in pages.columns], "_host", "_path", "_rule", "_verdict")
    )
