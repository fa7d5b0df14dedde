"""DuckDB statements that restate what the jobs compute, used as test oracles.

A file whose first line is ``-- uses: detail_model`` is a final SELECT over
the common table expressions of ``detail_model.sql``, which is prepended.
Each statement reads the landing tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "detail_model")


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    text = _read(name)
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        prelude = first.split(":", 1)[1].strip()
        return _read(prelude) + "\n" + text
    return text
