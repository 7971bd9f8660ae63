"""Read-only SQL over registered tables, and derived views.

A submitted statement runs only if every operator of its plan is a read
operator (projection, filter, join, aggregate, sort, limit, set operation,
window, CTE, ...). The plan is the one that Spark's own parser makes of the very
text that then runs, so nothing in comments or literals can mislead the check.
An allowlist means an operator Spark adds later is refused until reviewed.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

READ_OPERATORS = {
    "Project", "Filter", "Aggregate", "Sort", "GlobalLimit", "LocalLimit", "Limit", "Offset", "Tail",
    "Join", "LateralJoin", "Union", "Intersect", "Except", "Distinct", "Deduplicate", "SubqueryAlias",
    "UnresolvedRelation", "UnresolvedHaving", "UnresolvedSubqueryColumnAliases", "UnresolvedInlineTable",
    "UnresolvedTableValuedFunction", "UnresolvedWith", "LocalRelation", "OneRowRelation", "CTE",
    "WithCTE", "CTERelationDef", "CTERelationRef", "Window", "WithWindowDefinition", "Generate", "Pivot",
    "Unpivot", "Sample", "Repartition", "RepartitionByExpression", "Range", "View", "Expand",
    "UnresolvedTVFAliases", "RebalancePartitions", "Hint", "UnresolvedHint", "ResolvedHint",
}

#: Functions that run any Java code, and the expression they turn into.
CODE_FUNCTIONS = {"reflect", "java_method", "try_reflect"}
CODE_EXPRESSION = "CallMethodViaReflection"


class NotReadOnly(ValueError):
    """The statement would change data, settings or the catalog."""


def _members(node: JavaObject, name: str) -> Iterator[JavaObject]:
    found = getattr(node, name)()
    return (found.apply(i) for i in range(found.size()))


def _check_expression(node: JavaObject, tables: set[str] | None) -> None:
    kind = node.nodeName()
    name = node.nameParts().mkString(".").lower() if kind == "UnresolvedFunction" else ""
    if name.rsplit(".", 1)[-1] in CODE_FUNCTIONS or kind == CODE_EXPRESSION:
        raise NotReadOnly("functions that call Java code are refused")
    if "UnresolvedIdentifier" in node.getClass().getSimpleName():
        raise NotReadOnly("names made by an expression are refused")
    for child in _members(node, "children"):
        _check_expression(child, tables)
    if any(m.getName() == "plan" and m.getParameterCount() == 0 for m in node.getClass().getMethods()):
        _check_plan(node.plan(), tables)


def _check_plan(node: JavaObject, tables: set[str] | None) -> None:
    """Check an operator and all below it; ``tables`` are the names that can be read there (None: any)."""
    kind = node.nodeName().lstrip("'")
    if kind not in READ_OPERATORS:
        raise NotReadOnly(f"statement uses an operator that is not read-only: {kind}")
    if kind == "UnresolvedRelation" and tables is not None:
        name = node.multipartIdentifier().mkString(".")
        if name.lower() not in tables:
            raise NotReadOnly(f"statement reads another relation than the registered tables: {name}")
    for expression in _members(node, "expressions"):
        _check_expression(expression, tables)
    if kind == "UnresolvedWith":
        # a named query can be read by those after it and by the statement itself, nowhere else
        for query in _members(node, "innerChildren"):
            with_own = None if tables is None else tables | {query.alias().lower()}
            _check_plan(query, with_own if node.allowRecursion() else tables)
            tables = with_own
    for child in _members(node, "children"):
        _check_plan(child, tables)


def check_read_only(spark: SparkSession, sql: str, tables: list[str] | None = None) -> None:
    """Raise :class:`NotReadOnly` unless the statement only reads.

    Functions that call Java code are refused. With ``tables``, so is every
    relation but these and the statement's own named queries, files by path
    included.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except PySparkException as exc:
        raise NotReadOnly(f"statement cannot be parsed: {str(exc).splitlines()[0][:200]}") from exc
    _check_plan(plan, None if tables is None else {name.lower() for name in tables})


def run_readonly_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the tables as temporary views and run the statement if it only reads them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    check_read_only(spark, sql, list(tables))
    result = spark.sql(sql)
    # a query is resolved here but not run yet: its final plan shows functions wherever they stood
    if CODE_EXPRESSION in _expression_names(result._jdf.queryExecution().analyzed()):
        raise NotReadOnly("functions that call Java code are refused")
    return result


def _expression_names(plan: JavaObject) -> set[str]:
    """The kinds of all expressions in a resolved plan, subqueries included."""
    names, plans = set(), [plan]
    while plans:
        node = plans.pop()
        plans += [*_members(node, "children"), *_members(node, "innerChildren"), *_members(node, "subqueries")]
        open_ = list(_members(node, "expressions"))
        while open_:
            expression = open_.pop()
            names.add(expression.nodeName())
            open_ += _members(expression, "children")
    return names


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a derived result as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
