"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<query>.sql`` file computes one job's published result over the
warehouse tables registered as views under their table names.  A file may use
another file's query as a subquery by writing ``{{name}}``; files starting
with ``_`` are such shared parts and state no job of their own.  The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
Rounding half away from zero of a DOUBLE goes through ``DECIMAL(38,9)`` so that
binary noise at a tie does not decide the result.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular include of {name}")
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"({_expand(m.group(1), seen + (name,))})", text)


def _on_loaded_tables(query: str) -> str:
    """``query`` evaluated on the stored tables after the batch loads.

    A CTE named like a table shadows it inside the query; its own definition
    reads the base views through their qualified ``main.`` names.
    """
    def based(name: str) -> str:
        return _expand(name).replace("from observations", "from main.observations").replace(
            "from forecast_surveys", "from main.forecast_surveys")

    return (
        "with observations as (\n"
        "    select * from main.observations\n"
        "    union all\n"
        f"    select * exclude (run_date) from ({based('_series_inserts')})\n"
        "),\n"
        "forecast_surveys as (\n"
        "    select * from main.forecast_surveys\n"
        "    union all\n"
        f"    select * exclude (run_date) from ({based('_survey_inserts')})\n"
        ")\n"
        f"select * from ({_expand(query)})"
    )


def reference_sql() -> dict[str, str]:
    """Query name to a self-contained DuckDB statement.

    Files whose name starts with ``_`` are shared parts, only used through
    ``{{name}}``.  The refresh on arrival ends with the panel of the fully
    loaded tables, so its statement is the panel over those tables.
    """
    statements = {p.stem: _expand(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
    return statements
