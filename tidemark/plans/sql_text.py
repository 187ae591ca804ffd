"""Access to the reference SQL files kept beside the jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over views named after the tables."""
    out = {}
    for entry in resources.files("tidemark.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
