"""Reference SQL for the dashboards, written independently for DuckDB.

Each ``<name>.sql`` beside this module states what the job of the same name
returns, over views named after the input tables (``game_events`` ...).  The
files continue the WITH list of ``typed_events.sql``; ``{other}`` inserts
another reference query as a subquery.  Tests run both engines over the same
Parquet files and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
# Reference SQL lives beside the code of its query: batch plans here, live jobs in streaming/.
FOLDERS = (HERE, HERE.parent / "streaming")

ROW_ORDER = "event_time, event_id, received_time, event_name, app_version, parameters"
ROW_ORDER_W = ", ".join(f"w.{c.strip()}" for c in ROW_ORDER.split(","))

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _path(name: str) -> Path:
    for folder in FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    raise FileNotFoundError(name)


def _body(name: str) -> str:
    text = _path(name).read_text()
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()

    def fill(m: re.Match) -> str:
        key = m.group(1)
        if key == "row_order":
            return ROW_ORDER
        if key == "row_order_w":
            return ROW_ORDER_W
        return _body(key)

    return _PLACEHOLDER.sub(fill, body)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return _body("typed_events") + "\n" + _body(name)


def available() -> list[str]:
    skip = {"typed_events", "retained_by_day", "numbered_battles", "paired_battles"}
    return sorted(p.stem for folder in FOLDERS for p in folder.glob("*.sql") if p.stem not in skip)
