"""Test generic operators against brute-force results on random data with many ties and time bucket boundaries."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType, TimestampType

from shopfloor.functions.dates import DAY, HOUR, MINUTE
from shopfloor.functions.measures import min_measure, row_count, total
from shopfloor.operators import cleaning, dedupe, paging
from shopfloor.operators.asof import asof_join
from shopfloor.operators.frames import compute_bounds
from shopfloor.operators.intervals import Intervals
from shopfloor.operators.lookup import lookup
from shopfloor.operators.ordering import number_rows_by_time, running_totals
from shopfloor.operators.series import find_gaps, find_runs
from tests.rows import (
    minutes_after_base,
    parse_utc,
    collect_sorted,
    get_executed_plan,
    listed,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def dice():
    return random.Random(7)


def generate_skewed_rows(rng: random.Random, count: int) -> list[tuple]:
    """Generate (id, key, timestamp) rows over three days, skewed towards one of two keys."""
    return [
        (row_id, rng.choice("aaab"), minutes_after_base(30 * rng.randrange(144)))
        for row_id in range(count)
    ]


def test_normalizes_column_names_and_fills_missing_values(frame):
    df = cleaning.normalize_column_names(
        frame([(None, float("nan")), ("A", 2.0)], "` Reason Code` string, Score double")
    )
    filled_df = cleaning.fill_missing(
        df, {"reason_code": "UNKNOWN", "score": 1, "absent": 0}
    )
    assert filled_df.columns == ["reason_code", "score"]
    assert listed(filled_df) == [("UNKNOWN", 1.0), ("A", 2.0)]


def test_enforce_types_casts_invalid_values_to_null(frame):
    df = frame(
        [("7", "1.5", "2026-03-10 06:30"), ("seven", "NaN", "soon")],
        "n string, x string, t string",
    )
    typed_df = cleaning.enforce_types(
        df, {"n": IntegerType(), "x": DoubleType(), "t": TimestampType()}
    )
    assert listed(typed_df) == [
        (7, 1.5, parse_utc("2026-03-10 06:30")),
        (None, None, None),
    ]


def test_conform_to_schema_adds_optional_columns_and_drops_extra_columns(frame):
    df = cleaning.conform_to_schema(
        frame([("1", 2)], "ID string, extra int"),
        StructType.fromDDL("id int, price double"),
    )
    assert listed(df) == [(1, None)]


def test_deduplication_treats_nulls_as_equal(frame):
    df = frame([(None, 1), (None, 2), ("a", 3), ("a", 3)], "key string, version int")
    assert collect_sorted(dedupe.latest_per_key(df, ["key"], ["version"])) == [
        (None, 2),
        ("a", 3),
    ]
    assert collect_sorted(dedupe.collapse_resubmissions(df, ["version"])) == [
        (None, 1, 2),
        ("a", 3, 2),
    ]


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    plan = get_executed_plan(
        dedupe.drop_duplicate_rows(
            spark.range(100).withColumn("key", F.col("id") % 2), ["key"]
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_lookup_uses_skew_join_between_operations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", F.greatest(F.lit(0), 200 - F.col("id"))
    )
    versions_df = spark.range(600).selectExpr("id % 300 AS key", "id AS version")
    lookup_df = dedupe.latest_per_key(versions_df, ["key"], ["version"])
    aggregated_df = (
        lookup(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.max("version"))
    )
    assert len(aggregated_df.collect()) == 201
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_running_totals_continue_across_partitions(frame, configure, dice):
    configure(NO_COALESCE_CONF)
    amounts = [dice.randint(-9, 9) for _ in range(500)]
    df = frame(dice.sample(list(enumerate(amounts)), 500), "place int, amount int")
    totals_df = running_totals(
        df, ["place"], {"row": F.lit(1), "so_far": F.col("amount")}
    )
    assert listed(totals_df.orderBy("place"), "row", "so_far") == list(
        enumerate(accumulate(amounts), start=1)
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_row_numbers_continue_across_time_buckets(frame, dice, newest_first):
    rows = generate_skewed_rows(dice, 300)
    events_df = frame(rows, "id int, key string, t timestamp")
    numbered_df = number_rows_by_time(
        events_df, ["key"], "t", "id", "n", HOUR, newest_first
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]), reverse=newest_first)
    expected = [
        (key, n, row[0])
        for key in "ab"
        for n, row in enumerate((r for r in sorted_rows if r[1] == key), 1)
    ]
    assert collect_sorted(numbered_df, "key", "n", "id") == expected


@pytest.mark.parametrize(
    ("inclusive", "block"), [(False, HOUR), (True, HOUR), (False, DAY)]
)
def test_asof_join_matches_latest_preceding_row(frame, dice, inclusive, block):
    left = [
        *generate_skewed_rows(dice, 200),
        (200, None, minutes_after_base(900)),
        (201, "a", None),
        (202, "c", minutes_after_base(900)),
    ]
    right = [
        *generate_skewed_rows(dice, 60),
        (60, None, minutes_after_base(0)),
        (61, "a", None),
    ]

    def find_match_brute_force(key, time):
        candidates = [
            (t, n) for n, k, t in right if None not in (key, time, t) and k == key
        ]
        return max(
            ((t, n) for t, n in candidates if t < time or (inclusive and t == time)),
            default=(None, None),
        )[1]

    join_inputs = frame(left, "id int, key string, t timestamp"), frame(
        right, "match int, key string, since timestamp"
    )
    joined_df = asof_join(
        *join_inputs,
        ["key"],
        "t",
        "since",
        inclusive=inclusive,
        prefer=["since", "match"],
        block=block,
    )
    assert collect_sorted(joined_df, "id", "match") == [
        (row_id, find_match_brute_force(key, time)) for row_id, key, time in left
    ]


class TestIntervals:
    @pytest.fixture(autouse=True)
    def heavily_overlapping(self, frame, dice):
        durations = [
            timedelta(minutes=minutes) for minutes in (-30, 0, 1, 30, 60, 450, 3000)
        ]
        self.spans = [
            (n, key, start, start + dice.choice(durations))
            for n, key, start in generate_skewed_rows(dice, 250)
        ]
        self.spans += [
            (251, "b", parse_utc("1900-01-01"), parse_utc("9999-12-31")),
            (252, "a", parse_utc("2001-01-01"), parse_utc("2002-01-01")),
        ]
        self.points = [
            (n, key, time + dice.choice([0, 0, 7]) * MINUTE)
            for n, key, time in generate_skewed_rows(dice, 600)
        ]
        self.points += [
            (600, "a", minutes_after_base(-600)),
            (601, "c", minutes_after_base(0)),
        ]
        intervals_df = frame(
            [*self.spans, (250, "a", minutes_after_base(0), None)],
            "name int, key string, start timestamp, end timestamp",
        )
        self.events = frame(self.points, "value int, key string, t timestamp")
        self.intervals = Intervals(
            intervals_df,
            "key",
            "name",
            "start",
            "end",
            compute_bounds(self.events, ["t"])["t"],
        )

    def covering(self, key, time):
        return [
            (start, name)
            for name, k, start, end in self.spans
            if k == key and start <= time < end
        ]

    def test_summarize_includes_event_in_every_containing_interval(self):
        values_by_interval = defaultdict(list)
        for value, key, time in self.points:
            for _, name in self.covering(key, time):
                values_by_interval[name].append(value)
        measures = {
            "n": row_count(),
            "least": min_measure("value"),
            "sum": total("value"),
        }
        expected = sorted(
            (name, len(values), min(values), sum(values))
            for name, values in values_by_interval.items()
        )
        assert (
            collect_sorted(self.intervals.summarize(self.events, "t", measures))
            == expected
        )

    def test_allocate_assigns_event_to_latest_starting_interval(self):
        expected = defaultdict(int)
        for value, key, time in self.points:
            expected[
                key, time.date(), max(self.covering(key, time), default=(None, None))[1]
            ] += value
        actual = listed(
            self.intervals.allocate(self.events, "t", {"sum": total("value")})
        )
        assert {
            (key, day.date(), name): amount for key, day, name, amount in actual
        } == expected
        assert len(actual) == len(expected)


def test_gaps_must_strictly_exceed_threshold(frame, dice):
    timestamps = [
        minutes_after_base(minutes)
        for minutes in accumulate(dice.choices([0, 0.5, 4, 5, 5.001, 9, 3000], k=400))
    ]
    gaps_df = find_gaps(
        frame((("a", time) for time in timestamps), "key string, t timestamp"),
        ["key"],
        "t",
        5 * MINUTE,
    )
    assert collect_sorted(gaps_df) == [
        ("a", start, end)
        for start, end in pairwise(timestamps)
        if end - start > 5 * MINUTE
    ]


@pytest.mark.parametrize("block", [MINUTE, 20 * MINUTE, DAY])
def test_runs_are_merged_across_time_buckets(frame, dice, block):
    timestamps = [
        minutes_after_base(minutes)
        for minutes in accumulate(dice.choices([0.5, 0.5, 0.5, 2, 5, 5.001], k=900))
    ]
    rows = [("a", time, dice.choice([*[True] * 8, False, None])) for time in timestamps]
    expected, in_run = [], False
    for _, time, meets_condition in rows:
        if meets_condition and in_run and time - expected[-1][-1] <= 5 * MINUTE:
            expected[-1].append(time)
        elif meets_condition:
            expected.append([time])
        in_run = meets_condition
    series_df = frame(rows, "key string, t timestamp, meets boolean")
    runs_df = find_runs(
        series_df, ["key"], "t", F.col("meets"), 5 * MINUTE, {"n": row_count()}, block
    )
    assert collect_sorted(runs_df) == [
        ("a", run[0], run[-1], len(run)) for run in expected
    ]


def test_pagination_returns_all_rows_across_shallow_and_deep_pages(
    frame, configure, dice
):
    configure(NO_COALESCE_CONF)
    entries = [
        (
            minutes_after_base(
                dice.choice([0, 29.99, 30, 5000]) + dice.randrange(5) / 120
            ),
            row_id,
        )
        for row_id in range(130)
    ]
    df = frame(entries, "time timestamp, id int")
    pages = [paging.Page(number, size=40) for number in range(1, 6)]
    actual = [
        row for page in pages for row in listed(page.newest_first(df, ["time", "id"]))
    ]
    assert actual == [
        (position, *entry, 130)
        for position, entry in enumerate(sorted(entries, reverse=True), start=1)
    ]


@pytest.mark.parametrize(("number", "size"), [(1, 501), (1, 0), (0, 50)])
def test_page_rejects_invalid_number_or_size(number, size):
    with pytest.raises(ValueError, match="page"):
        paging.Page(number, size)
