"""DuckDB SQL that states what a job returns, kept beside the job's code.

Each ``<job name>.sql`` file in the package folders is a query over views named
after the tables (``labelled_posts``, ``stream_messages``, ``prediction_log``,
``hand_labels``, ``stop_words``). Tests run it with DuckDB on the same Parquet
files and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
