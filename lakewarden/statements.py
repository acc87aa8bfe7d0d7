"""Find the tables and columns a SQL query reads by analyzing it against empty temp views."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakewarden.model import Dataset
from lakewarden.sources.sessions import clone_session
from lakewarden.sources.tables import no_rows

# Matches plan nodes and expressions that read stored data or execute external code.
_EXTERNAL_ACCESS_REGEX = re.compile(
    r'"class":"[\w.]*\.(?:(?!Local|OneRow|CTE)\w*Relation\w*|Script\w*|CallMethod\w*|TryReflect)"'
)


def get_sql_name(dataset: Dataset) -> str:
    """What a role's query calls a table, such as `curated_sales_metrics`."""
    return f"{dataset.layer}_{dataset.name}"


def find_referenced_datasets(
    statement: str, datasets: Iterable[Dataset]
) -> list[Dataset]:
    """Return the datasets whose SQL name appears anywhere in the statement."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [dataset for dataset in datasets if get_sql_name(dataset) in tokens]


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for one query, with SQL on file paths disabled."""
    session = clone_session(spark)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    return session


def used_columns(
    session: SparkSession,
    statement: str,
    allowed_columns: Mapping[Dataset, Sequence[str]],
) -> dict[Dataset, set[str]] | None:
    """Return the columns a query selects, filters, joins or sorts on, for each table it reads.

    No data is read. Returns None if the statement is not a plain query, needs columns outside
    `allowed_columns`, or accesses anything other than those tables.
    """
    for dataset, column_names in allowed_columns.items():
        no_rows(session, dataset.columns).select(*column_names).createOrReplaceTempView(
            get_sql_name(dataset)
        )
    try:
        session._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        plan_json = _get_analyzed_plan_json(session.sql(statement))
    except AnalysisException:
        return None
    if _EXTERNAL_ACCESS_REGEX.search(plan_json):
        return None
    visitor = _PlanVisitor(
        {get_sql_name(dataset): dataset for dataset in allowed_columns}
    )
    visitor.plan(iter(json.loads(plan_json)))
    return {
        dataset: {
            name for expr_id, name in columns.items() if expr_id in visitor.referenced
        }
        for dataset, columns in visitor.columns.items()
    }


def _get_analyzed_plan_json(df: DataFrame) -> str:
    return df._jdf.queryExecution().analyzed().toJSON()


class _PlanVisitor:
    """Collects table columns and attribute references from a plan serialized in pre-order."""

    def __init__(self, tables: Mapping[str, Dataset]) -> None:
        self._tables = tables
        self.columns: dict[Dataset, dict[int, str]] = {}
        self.referenced: set[int] = set()

    def plan(self, nodes: Iterator[dict], under_select: bool = False) -> None:
        """Visit the next node and its subtree. `under_select` means a select list is above it."""
        node = next(nodes)
        node_type = _get_node_type(node)
        if node_type == "View" and (
            dataset := self._tables.get(node["desc"]["identifier"]["table"])
        ):
            outputs = (
                output[0] for output in _consume_subtree(nodes)[0]["projectList"]
            )
            self.columns.setdefault(dataset, {}).update(
                {_get_expr_id(o): o["name"] for o in outputs}
            )
            return
        if node_type == "Project" and under_select:
            # Below the select list, Spark passes through unrequested columns, e.g. for USING joins.
            self._expressions([expr for expr in node["projectList"] if len(expr) > 1])
        else:
            self._expressions(list(node.values()))
        under_select = node_type != "SubqueryAlias" and (
            under_select or node_type in ("Project", "Aggregate")
        )
        for _ in range(node["num-children"]):
            self.plan(nodes, under_select)

    def _expressions(self, value: Any) -> None:
        if isinstance(value, list):
            for item in value:
                self._expressions(item)
        elif isinstance(value, dict) and "class" in value:
            if _get_node_type(value) == "AttributeReference":
                self.referenced.add(_get_expr_id(value))
            if "plan" in value:
                self.plan(iter(value["plan"]))
            self._expressions([item for name, item in value.items() if name != "plan"])


def _consume_subtree(nodes: Iterator[dict]) -> list[dict]:
    node = next(nodes)
    return [
        node,
        *(
            descendant
            for _ in range(node["num-children"])
            for descendant in _consume_subtree(nodes)
        ),
    ]


def _get_node_type(node: dict) -> str:
    return node["class"].rpartition(".")[2]


def _get_expr_id(expression: dict) -> int:
    return expression["exprId"]["id"]
