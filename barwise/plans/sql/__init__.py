"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is a plain query over the input tables registered as views under
their own names. A file may include another one as ``{{name}}`` (its text is
pasted in parentheses), so shared steps such as bar cleaning are written once.
The test suite runs these and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def sql_names() -> list[str]:
    """Names of all reference queries."""
    root = resources.files(__name__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """Text of reference query ``name`` with its includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)).strip().rstrip(";"), text).strip().rstrip(";")
