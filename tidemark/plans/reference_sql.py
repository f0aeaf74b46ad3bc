"""DuckDB reference SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` beside this module computes the job's result over views named
after the input tables.  A first line ``-- needs: <file>`` prepends the common
table expressions of ``<file>.sql`` (for example the parsed behaviour log), so
each statement stays self-contained when loaded.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full DuckDB statement computing job ``name``."""
    text = _read(name)
    lines = text.splitlines()
    shared = []
    while lines and lines[0].startswith("-- needs:"):
        shared.extend(part.strip() for part in lines.pop(0)[len("-- needs:"):].split(","))
    body = "\n".join(lines).strip()
    if not shared:
        return body
    ctes = ",\n".join(_read(s).strip() for s in shared)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_shared"))
