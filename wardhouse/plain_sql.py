"""Reference DuckDB queries over the landed tables, giving job results for default arguments.

Each query is stored in a `.sql` file next to its job. It is written for clarity rather than scale,
shares no code with the job, and provides the expected result in tests. Within a file, `${name}`
is a placeholder for the query in `name.sql`.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def load_plain_sql(name: str) -> str:
    """Load the named query, recursively expanding its placeholders into subqueries."""
    [path] = PACKAGE_FOLDER.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_plain_sql(match[1])})", sql)


def has_plain_sql(name: str) -> bool:
    """Return whether the named reference query exists. Estimates, samples and models have none."""
    return any(PACKAGE_FOLDER.glob(f"*/{name}.sql"))
