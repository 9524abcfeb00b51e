"""Independent statements, in DuckDB's SQL, of what the queries return. The tests compare the two.

``<query>.sql`` reads the tables as views under their own names. In any file, ``${name}`` stands for
the text of ``shared/<name>.sql``, or of another query's file.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """List the queries that have a statement."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a statement with all its shared parts filled in."""
    own = _SQL_DIR / f"{name}.sql"
    source = own if own.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    return expand_includes(source.read_text(encoding="utf-8").strip())


def expand_includes(text: str) -> str:
    """Replace each ``${name}`` in a text by that statement."""
    return re.sub(r"\$\{(\w+)\}", lambda part: load_statement(part[1]), text)
