"""What the plans return, stated a second time in DuckDB SQL so that tests can compare the two.

A file may select from the input tables and from any other file by name. ``${name}`` pastes in that file's
whole statement, which is how a file reruns it over other inputs.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _read_sql_sources() -> dict[str, str]:
    found = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in found
    }


def names() -> list[str]:
    return sorted(_read_sql_sources())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    used = sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_sources()[name]))
        & set(_read_sql_sources())
    )
    return {name: used} | {
        key: value
        for other in used
        for key, value in _resolve_dependencies(other).items()
    }


def _expand_template(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_statement(match[1]),
        _read_sql_sources()[name],
    )


def build_statement(name: str) -> str:
    """One self-contained query over the input tables."""
    steps = TopologicalSorter(_resolve_dependencies(name)).static_order()
    return (
        "WITH "
        + ",\n".join(f"{step} AS (\n{_expand_template(step)})" for step in steps)
        + f"\nSELECT * FROM {name}"
    )
