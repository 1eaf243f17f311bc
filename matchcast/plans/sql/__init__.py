"""The queries stated a second time, as plain DuckDB SQL with no regard for scale. Tests compare the two.

Each file is named after the query that it states. A line ``-- uses: a, b`` makes those files, or
the ones in ``shared``, available to it as common table expressions.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """The queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """A query's SQL with everything that it uses, to run against views named like the input tables."""
    texts: dict[str, str] = {}
    uses: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        part = pending.pop()
        texts[part] = (
            (_FOLDER if part in names() else _FOLDER / "shared") / f"{part}.sql"
        ).read_text()
        declared = re.search(r"^-- uses: (.+)$", texts[part], re.MULTILINE)
        uses[part] = declared[1].split(", ") if declared else []
        pending += uses[part]
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{texts[part]})"
        for part in TopologicalSorter(uses).static_order()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
