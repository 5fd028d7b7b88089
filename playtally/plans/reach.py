"""Distinct players over any range of dates, from stored daily summaries.

Daily player counts can't be added up, as most players come back. A summary
therefore keeps a sketch of the players of each date and platform. Sketches can
be merged in any number and order, a repeated player changes nothing, and late
rows only need a further sketch for their own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.plans.common import in_scope_rows
from playtally.plans.users import other_if_blank

SKETCH_SIZE = 13
"""Logarithm of a sketch's size: 8 KB for an error of about one percent."""


def summarize_days(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(date, platform, players): a sketch of the players with rows of each date and platform."""
    rows = in_scope_rows(events, scope)
    return rows.groupBy(F.to_date("event_time").alias("date"), other_if_blank(F.col("platform")).alias("platform")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("players")
    )


def player_reach(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct players per platform in each of ``ranges`` (range_start, range_end; both included).

    ``days`` may hold several sketches of one date and platform.
    """
    wanted = ranges.distinct().withColumn("date", F.explode(F.sequence("range_start", "range_end")))
    return days.join(wanted, "date").groupBy("range_start", "range_end", "platform").agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).cast("bigint").alias("players")
    )
