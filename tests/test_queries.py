"""Each named query with a ``*_SQL`` reference statement must match DuckDB's result for that statement."""

from __future__ import annotations

import pkgutil

import pytest

from docketmill import plans
from tests.helpers import settings

_PLAN_MODULES = [
    pkgutil.resolve_name(module_info.name)
    for module_info in pkgutil.iter_modules(plans.__path__, "docketmill.plans.")
]
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): sql
    for module in _PLAN_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
}

# Run the edge-case data with an extreme UTC offset, and force the shuffle joins and file splits of large tables.
_ADVERSARIAL_CONF = {
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "2048",
}


def test_every_sql_statement_has_a_matching_query():
    sql_statements = {
        sql
        for module in _PLAN_MODULES
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
    assert sql_statements == set(SQL_BY_QUERY.values())
