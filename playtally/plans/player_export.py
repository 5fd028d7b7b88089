"""All data held about players who ask for it, from every raw table.

Nothing is left out or cleaned: test traffic, odd clocks and unreadable payloads
belong to a player's data too. Rows equal in every column count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_TIMES = {
    "game_events": "event_time",
    "store_receipts": "updated_time",
    "account_flags": "flagged_at",
    "arena_matches": "match_time",
}
"""Each raw table with players, and the time of its records."""


def export_player_data(tables: Mapping[str, DataFrame], players: DataFrame) -> DataFrame:
    """(user_id, source, record_time, record) of every row of ``players`` (user_id) in the raw tables, as JSON."""
    wanted = players.select("user_id").distinct()
    found = None
    for name, time in RECORD_TIMES.items():
        rows = tables[name].join(wanted, "user_id", "left_semi").select(*tables[name].columns).distinct()
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false", "timeZone": "UTC"})
        rows = rows.select("user_id", F.lit(name).alias("source"), F.col(time).alias("record_time"), record.alias("record"))
        found = rows if found is None else found.unionByName(rows)
    return found
