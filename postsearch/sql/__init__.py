"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the stored tables as views named ``tweet``,
``user_docs``, ``feed_lines``, ``avatar_status`` and ``search_requests``, with
the session time zone set to UTC.  The tests compare each job with its file.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """All reference queries by job name."""
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
