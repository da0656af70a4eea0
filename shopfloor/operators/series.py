"""Gaps-and-islands detection and state timelines that avoid sorting a whole time series in one task."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sum_or_zero
from shopfloor.functions.columns import make_struct
from shopfloor.functions.dates import DAY, HOUR, floor_time, to_micros, micros_between
from shopfloor.functions.measures import (
    Measures,
    contributions,
    max_measure,
    min_measure,
    merge_measures,
)
from shopfloor.sources.folders import materialize


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap in a series that is strictly longer than ``threshold``.

    No such gap fits inside a time bucket as wide as the threshold, so each bucket is reduced to its first and last
    timestamp before the shuffle. The remaining rows per series are bounded by its time span, whatever its event rate.
    """
    buckets = df.groupBy(*keys, floor_time(time_col, threshold)).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    previous_time = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_first"))
    gaps = buckets.select(
        *keys, previous_time.alias("gap_start"), F.col("_first").alias("gap_end")
    )
    return gaps.filter(micros_between("gap_start", "gap_end") > to_micros(threshold))


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    max_step: timedelta,
    measures: Measures,
    block: timedelta | str = HOUR,
) -> DataFrame:
    """Return ``run_start``, ``run_end`` and the measures for each run of consecutive rows that meet ``condition``.

    A run ends before a row that fails the condition, or that comes more than ``max_step`` after the previous row.
    Each series must have at most one row per timestamp.

    Runs are first detected within each time ``block``. Only runs that include the first or last row of their block
    can cross its boundary, so at most two per block are then merged across the series. If ``df`` is already
    partitioned by blocks of at least ``max_step``, pass the block start column's name as ``block`` to avoid a shuffle.
    """
    measures = {
        "run_start": min_measure(time_col),
        "run_end": max_measure(time_col),
        **measures,
    }
    points = df.select(
        *keys,
        (
            F.col(block)
            if isinstance(block, str)
            else floor_time(time_col, max(block, max_step))
        ).alias("_block"),
        condition.alias("_meets"),
        *contributions(measures),
    )

    block_window = Window.partitionBy("_block", *keys).orderBy("run_start")
    boundary_flags = {
        "_continues": F.lag("_meets").over(block_window)
        & _is_within_max_step(block_window, max_step),
        "_opens": F.lag("run_start").over(block_window).isNull(),
        "_closes": F.lead("run_start").over(block_window).isNull(),
    }
    partial_runs = (
        points.withColumns(boundary_flags)
        .filter("_meets")
        .withColumn("_run", _run_number(block_window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
            *merge_measures(measures),
        )
    )

    series_window = Window.partitionBy(*keys, "_enclosed_in").orderBy("run_start")
    continues_run = (
        F.lag("_closes").over(series_window)
        & F.col("_opens")
        & _is_within_max_step(series_window, max_step)
    )
    return (
        partial_runs.withColumn(
            "_enclosed_in",
            F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_block")),
        )
        .withColumn("_continues", continues_run)
        .withColumn("_run", _run_number(series_window))
        .groupBy(*keys, "_enclosed_in", "_run")
        .agg(*merge_measures(measures))
        .select(*keys, *measures)
    )


def state_timeline(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    states: Sequence[str],
    block: timedelta = DAY,
) -> DataFrame:
    """Flatten overlapping intervals into disjoint segments with a ``state_start``, ``state_end`` and ``state``.

    ``intervals`` must have a ``state`` column. Where intervals overlap, the state listed first in ``states`` takes
    priority; the last entry fills the gaps between intervals. This is a sweep line: starts and ends become +1/-1
    deltas, which are summed within each time ``block`` and carried forward across blocks. Intervals are never
    compared pairwise and no task sorts a whole series.
    """
    *interval_states, gap_state = states
    deltas = F.array(
        make_struct(_time=F.col(start_col), _step=1),
        make_struct(_time=F.col(end_col), _step=-1),
    )
    delta_cols = [f"_count{index}" for index in range(len(interval_states))]
    boundaries = materialize(
        intervals.filter(F.col(end_col) > F.col(start_col))
        .select(*keys, "state", F.inline(deltas))
        .groupBy(*keys, floor_time("_time", block).alias("_block"), "_time")
        .agg(
            *(
                sum_or_zero(F.when(F.col("state") == state, F.col("_step")))
                for state in interval_states
            )
        )
        .toDF(*keys, "_block", "_time", *delta_cols)
    )
    series_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy("_time")
    offsets = boundaries.groupBy(*keys, "_block").agg(
        *(
            (F.sum(F.sum(name)).over(series_window) - F.sum(name)).alias(
                f"_carried{name}"
            )
            for name in delta_cols
        )
    )

    def resolve_state(open_counts: Iterable[Column]) -> Column:
        active_states = (
            F.when(count > 0, state)
            for count, state in zip(open_counts, interval_states, strict=True)
        )
        return F.coalesce(*active_states, F.lit(gap_state))

    counts = {
        name: F.col(f"_carried{name}") + F.sum(name).over(block_window)
        for name in delta_cols
    }
    state_cols = {
        "state": resolve_state(counts.values()),
        "_before": resolve_state(counts[name] - F.col(name) for name in delta_cols),
    }
    transitions = (
        boundaries.join(offsets, [*keys, "_block"])
        .withColumns(state_cols)
        .filter(F.col("state") != F.col("_before"))
    )
    next_transitions = transitions.groupBy(*keys, "_block").agg(
        F.lead(F.min("_time")).over(series_window).alias("_following")
    )
    state_end = F.coalesce(F.lead("_time").over(block_window), "_following").alias(
        "state_end"
    )
    segments = transitions.join(next_transitions, [*keys, "_block"]).select(
        *keys, "_time", state_end, "state"
    )
    return segments.withColumnRenamed("_time", "state_start").filter(
        F.col("state_end").isNotNull()
    )


def _is_within_max_step(window: WindowSpec, max_step: timedelta) -> Column:
    return micros_between(F.lag("run_end").over(window), "run_start") <= to_micros(
        max_step
    )


def _run_number(window: WindowSpec) -> Column:
    is_run_start = ~F.col("_continues").eqNullSafe(True)
    return F.count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
