"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

Tables are read as views named after the tables. The tests run each file and
compare its rows with the job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_all() -> dict[str, str]:
    """Every SQL statement of this folder, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
