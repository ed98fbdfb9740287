"""DuckDB SQL stating what some jobs return, used to test the jobs."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def all_queries() -> dict[str, str]:
    """Job name -> SQL over tables registered as views under their names."""
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
