"""DuckDB statements that state what some jobs return, used to check them.

Each ``.sql`` file here is named after the job it checks and reads the input
tables as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def check_sql() -> dict[str, str]:
    """Job name to DuckDB statement, for every statement in this folder."""
    out = {}
    folder = resources.files(__name__)
    clicks = folder.joinpath("_clicks.sql").read_text(encoding="utf-8").rstrip()
    for item in folder.iterdir():
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8").replace("{clicks}", clicks)
    return dict(sorted(out.items()))
