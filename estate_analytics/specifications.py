"""Reference SQL queries that specify the expected output of each job.

Each deterministic job has a ``<job name>.sql`` file next to its code, written in the DuckDB dialect. The query
expresses the same logic as simply as possible, ignoring scalability, and the tests compare the Spark job against it.
The queries assume the default business date and parameters. They build on the definitions in ``plans/facts.sql`` and
in their package's ``shared.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

FACTS_SQL_PATH = Path(__file__).parent / "plans" / "facts.sql"


def load_specification(job: Callable) -> str | None:
    """Return the job's reference SQL as a single query over the raw tables, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    definitions = [
        file.read_text("utf-8")
        for file in (FACTS_SQL_PATH, path.with_name("shared.sql"))
        if file.exists()
    ]
    return "".join([*definitions, "SELECT * FROM (\n", path.read_text("utf-8"), ")"])
