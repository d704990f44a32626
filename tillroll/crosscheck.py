"""Reference DuckDB SQL for validating query results on small tables.

Each package stores its statements in `sql/<name>.sql`. They read the tables of a data folder as
views, and a `${name}` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"{len(paths)} statements are named {name}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
