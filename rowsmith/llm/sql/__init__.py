"""Independent brute-force reference implementations of selected queries in DuckDB SQL."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the reference SQL for the named query function."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8").strip()
