"""Machine state timelines built from orders and stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import MINUTE, elapsed_time
from shopfloor.operators.series import state_timeline

# In order of precedence.
STATES = ("unplanned_down", "planned_down", "running", "idle")


def build_state_timeline(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Build contiguous state intervals for each machine, from its first order or stop to its last."""
    downtime_state = F.when(~F.col("is_planned"), "unplanned_down").otherwise(
        "planned_down"
    )
    running_intervals = orders.select(
        "machine_id", "actual_start", "actual_end", F.lit("running")
    )
    downtime_intervals = stops.select(
        "machine_id", "downtime_start", "downtime_end", downtime_state
    )
    intervals = running_intervals.union(downtime_intervals).toDF(
        "machine_id", "start", "end", "state"
    )
    timeline = state_timeline(intervals, ["machine_id"], "start", "end", STATES)
    return timeline.withColumn(
        "duration_minutes", elapsed_time("state_start", "state_end", MINUTE)
    )
