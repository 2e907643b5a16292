"""Reference SQL queries for validating job results on DuckDB.

Each ``NAME.sql`` is stored next to the code it validates and reads the input tables as views.
A ``{{ NAME }}`` placeholder includes another query as a subquery.
"""

import re
from pathlib import Path


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_check_sql(name: str) -> str:
    """Load the named DuckDB query with all placeholders expanded."""
    return expand_sql(find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace each ``{{ NAME }}`` placeholder with the named subquery."""
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_check_sql(match[1])})", template
    )
