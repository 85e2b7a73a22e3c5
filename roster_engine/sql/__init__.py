"""DuckDB statements that state what the queries return, used by the tests.

Each `<name>.sql` file in this folder is a standalone statement over the
views `signup_export`, `shift_catalog` and `venue_rules`, written
independently of the Spark code so the two can be compared row for row.
The shared cleaning and matching steps live in `_prelude.sql`, a WITH
clause that is put in front of every statement.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_prelude.sql"


def oracle_queries() -> dict[str, str]:
    """All statements, keyed by query name."""
    folder = resources.files(__name__)
    prelude = folder.joinpath(PRELUDE).read_text(encoding="utf-8")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != PRELUDE:
            out[entry.name[: -len(".sql")]] = prelude + entry.read_text(encoding="utf-8")
    return out
