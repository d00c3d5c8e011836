"""Reference implementations of the jobs, written as DuckDB SQL over views of the input tables.

Each `.sql` file is stored next to the job it specifies and is written for clarity, not for scale. The tests compare
job output against these queries. A file can include another as a subquery with a `{{name}}` placeholder.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def specification_files() -> dict[str, Path]:
    """Return the paths of all SQL specifications, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_specification(name: str) -> str:
    """Load a specification as a self-contained SQL statement, recursively expanding its includes."""
    sql = specification_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_specification(match[1])})", sql
    )
