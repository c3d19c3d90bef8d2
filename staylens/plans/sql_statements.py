"""Access to the SQL statements kept beside the jobs.

Each ``<job>.sql`` file states in plain SQL what the job of that name
returns, over views named after the tables.  They serve as an independent
check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

from staylens.functions.text import STOP_WORDS

_HERE = Path(__file__).parent


def _fill(text: str) -> str:
    words = ", ".join("'" + w + "'" for w in STOP_WORDS)
    return text.replace("__STOP_WORDS__", words)


def statement(job: str) -> str:
    """The SQL for ``job``, ready to run."""
    return _fill((_HERE / f"{job}.sql").read_text())


def all_statements() -> dict[str, str]:
    return {p.stem: _fill(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
