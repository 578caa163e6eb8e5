"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file sits beside the module that implements the query ``<name>``.
It reads the lake tables as views of the same names and computes the result directly;
the test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text, from every ``.sql`` file of the package."""
    out: dict[str, str] = {}
    pending = [resources.files("velolake")]
    while pending:
        folder = pending.pop()
        for entry in folder.iterdir():
            if entry.is_dir() and not entry.name.startswith("__"):
                pending.append(entry)
            elif entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
