"""Aggregation of events by the time intervals that cover them, using a segment tree instead of a range join.

A plain range join compares each event with every interval of its key, and emits a row for every interval that
covers it. On a hot key with overlapping intervals, both grow quadratically. Instead:

1. Interval boundaries split each key's day into numbered *slots*. All events in a slot are covered by the same
   intervals, so they are aggregated once.
2. Slots are the leaves of a segment tree, in which *node* ``(level, index)`` covers ``2 ** level`` consecutive
   slots. Any range of slots decomposes into at most two nodes per level.
3. Slots and intervals are equi-joined on nodes, with each side first reduced to one row per node.

The cost is one sort of the events, plus a logarithmic number of rows per interval and day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import DAY, HOUR, floor_time, to_micros, add_duration
from shopfloor.functions.measures import Measures, contributions, merge_measures
from shopfloor.operators.frames import Bounds, union_all


@dataclass(frozen=True)
class Intervals:
    """A set of intervals, each covering ``start <= time < end`` for one ``key`` and identified by ``name``.

    An interval with a null start or end, or with ``end <= start``, is empty. ``period`` bounds the event
    timestamps, so an open-ended interval running to the year 9999 costs no more than any other.
    Events are sorted per key and time ``block``, which must divide a day evenly. If the events are already
    partitioned by key and block, set ``block_starts`` to their block start column to avoid another shuffle.
    """

    rows: DataFrame
    key: str
    name: str
    start: str
    end: str
    period: Bounds
    block: timedelta = HOUR
    block_starts: str | None = None

    def summarize(
        self,
        events: DataFrame,
        time_col: str,
        measures: Measures,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate measures per interval and ``by``. An event counts towards every interval that covers it."""
        node_keys = [self.key, "_day", "_level", "_index"]
        per_node = (
            _ancestor_nodes(self._slots(events, time_col, measures, by))
            .groupBy(*node_keys, *by)
            .agg(*merge_measures(measures))
        )
        return (
            _covering_nodes(self._spans())
            .join(per_node, node_keys)
            .groupBy(self.name, *by)
            .agg(*merge_measures(measures))
        )

    def allocate(
        self, events: DataFrame, time_col: str, measures: Measures
    ) -> DataFrame:
        """Aggregate measures per key, UTC ``day`` and interval, counting each event exactly once.

        An event is assigned to the covering interval with the latest start, with ties broken by the greatest name.
        Events outside all intervals are reported under a null name.
        """
        node_keys = [self.key, "_day", "_level", "_index"]
        latest_interval = F.max(F.struct(self.start, self.name)).alias("_claim")
        allocated = (
            _ancestor_nodes(self._slots(events, time_col, measures, by=()))
            .join(
                _covering_nodes(self._spans()).groupBy(*node_keys).agg(latest_interval),
                node_keys,
                "left",
            )
            .groupBy(self.key, "_day", "_time", *measures)
            .agg(F.max("_claim")[self.name].alias(self.name))
        )
        return allocated.groupBy(self.key, F.col("_day").alias("day"), self.name).agg(
            *merge_measures(measures)
        )

    def _relevant(self) -> DataFrame:
        """Return the non-empty intervals that have a key and overlap the period."""
        start, end = F.col(self.start), F.col(self.end)
        overlaps = (
            (start < end) & (start <= self.period.greatest) & (end > self.period.least)
        )
        return self.rows.filter(F.col(self.key).isNotNull() & overlaps).select(
            self.key, self.name, start, end
        )

    def _daily_cuts(self) -> DataFrame:
        """Return two boundary rows per interval and overlapping day: its start and end, clipped to that day."""
        first_time = F.greatest(self.start, F.lit(self.period.least))
        last_time = F.least(
            add_duration(self.end, -timedelta.resolution), F.lit(self.period.greatest)
        )
        days = F.sequence(
            F.unix_micros(floor_time(first_time, DAY)),
            F.unix_micros(last_time),
            F.lit(to_micros(DAY)),
        )
        per_day = (
            self._relevant()
            .withColumn("_day", F.explode(days))
            .withColumn("_day", F.timestamp_micros("_day"))
        )
        boundaries = F.array(
            F.greatest(self.start, "_day"), F.least(self.end, add_duration("_day", DAY))
        )
        return per_day.withColumn("_time", F.explode(boundaries)).withColumn(
            "_is_cut", F.lit(True)
        )

    def _slot_number(self) -> Column:
        """Return the running count of boundaries per key and day, up to and including the row's timestamp."""
        return F.count("_is_cut").over(
            Window.partitionBy("_day", self.key).orderBy("_time")
        )

    def _spans(self) -> DataFrame:
        """Return the half-open slot range ``[_first, _stop)`` that each interval covers on each day."""
        return (
            self._daily_cuts()
            .withColumn("_slot", self._slot_number())
            .groupBy(self.key, "_day", self.name, self.start)
            .agg(F.min("_slot").alias("_first"), F.max("_slot").alias("_stop"))
        )

    def _slots(
        self, events: DataFrame, time_col: str, measures: Measures, by: Sequence[str]
    ) -> DataFrame:
        """Return partial aggregates of the events, each tagged with the single slot that contains it."""
        segments = self._stretches(events, time_col, measures, by).withColumn(
            "_day", floor_time("_time", DAY)
        )
        timeline = union_all(
            [segments, self._daily_cuts().select(self.key, "_day", "_time", "_is_cut")]
        )
        return timeline.withColumn("_slot", self._slot_number()).filter(
            F.col("_is_cut").isNull()
        )

    def _stretches(
        self, events: DataFrame, time_col: str, measures: Measures, by: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate events between consecutive interval or block boundaries. Only this step reads raw events."""
        block_start = (
            F.col(self.block_starts)
            if self.block_starts
            else floor_time(time_col, self.block)
        )
        window_cols = (
            self.key,
            block_start.alias("_block"),
            F.col(time_col).alias("_time"),
        )
        points = events.select(*window_cols, *by, *contributions(measures))
        boundaries = (
            self._relevant()
            .select(self.key, F.explode(F.array(self.start, self.end)).alias("_cut"))
            .withColumn("_block", floor_time("_cut", self.block))
            .repartition(self.key, "_block")
        )
        timeline = union_all([points, boundaries.withColumn("_time", F.col("_cut"))])
        last_boundary = F.max("_cut").over(
            Window.partitionBy("_block", self.key).orderBy("_time")
        )
        return (
            timeline.withColumn("_time", F.coalesce(last_boundary, "_block"))
            .filter(F.col("_cut").isNull())
            .groupBy(self.key, "_block", "_time", *by)
            .agg(*merge_measures(measures))
            .drop("_block")
        )


def _ancestor_nodes(slots: DataFrame) -> DataFrame:
    """Explode each slot into the nodes that contain it. Higher nodes also contain slot 0, which no interval covers."""
    return slots.withColumn("_level", _explode_levels("_slot")).withColumn(
        "_index", _index_on_level(F.col("_slot"))
    )


def _covering_nodes(spans: DataFrame) -> DataFrame:
    """Explode each span into the minimal set of nodes that covers it exactly.

    On each level, these are the outermost nodes inside the span whose sibling extends beyond it.
    """
    low = _index_on_level(F.col("_first") - 1) + 1
    high = _index_on_level(F.col("_stop")) - 1
    return (
        spans.withColumn("_level", _explode_levels("_stop"))
        .filter(low <= high)
        .withColumn(
            "_index",
            F.explode(F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))),
        )
        .filter(F.col("_index").isNotNull())
    )


def _explode_levels(slot_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(slot_col)) - 1))


def _index_on_level(slot: Column) -> Column:
    return F.call_function("shiftright", slot, F.col("_level"))
