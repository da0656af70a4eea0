"""Tests for expectations, data quality audits and fault injection."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from shopfloor.sources import catalog
from shopfloor.sources.catalog import MACHINES, READINGS
from shopfloor.sources.extracts import Extracts
from shopfloor.validation import audits, faults, jobs
from shopfloor.validation.expectations import (
    Expectation,
    ExpectationFailedError,
    parse_expectations,
    run_expectations,
)
from shopfloor.validation.rules import positive, required
from tests.rows import minutes_after_base, collect_sorted, listed, machine, make_reading


@pytest.fixture
def numbers(frame):
    return frame(zip([1, 2, 2, None, None]), "n int")


def is_plausible_count(count: int, total_rows: int, rate: float) -> bool:
    return abs(count - total_rows * rate) <= 1 + 5 * sqrt(
        total_rows * rate * (1 - rate)
    )


def test_each_expectation_type_reports_failed_and_total_counts(numbers):
    checks = [
        Expectation("t", "not_null", "n"),
        Expectation("t", "unique", "n"),
        Expectation("t", "between", "n", minimum=2, maximum=2),
        Expectation("t", "in_set", "n", values=[1, 2]),
        Expectation("t", "unique", "absent"),
    ]
    results = [
        (row.success, row.failed_count, row.total_count)
        for row in run_expectations({"t": numbers}, checks)
    ]
    assert results == [
        (False, 2, 5),
        (False, 4, 5),
        (False, 1, 3),
        (True, 0, 3),
        (False, 5, 5),
    ]


def test_strict_mode_raises_on_first_failure(numbers):
    checks = [
        Expectation("t", "between", "n"),
        Expectation("t", "unique", "n"),
        Expectation("t", "not_null", "n"),
    ]
    with pytest.raises(ExpectationFailedError, match="unique"):
        run_expectations({"t": numbers}, checks, strict=True)


def test_unknown_check_type_is_skipped_with_warning(caplog):
    config = "".join(
        f"[[check]]\ntable = 't'\ncolumn = 'n'\ntype = '{kind}'\n"
        for kind in ("pretty", "unique")
    )
    assert parse_expectations(config) == [Expectation("t", "unique", "n")]
    assert "pretty" in caplog.text


def test_null_passes_rule_unless_value_is_required(numbers):
    violations_df = audits.count_rule_violations(
        numbers, [positive("n"), required(positive("n"))]
    )
    assert listed(violations_df, "failed_rows", "total_rows") == [(0, 5), (2, 5)]


def test_null_keys_are_not_counted_as_duplicates(numbers):
    assert listed(audits.profile_key(numbers, ["n"])) == [(5, 2, 1, 1)]


def test_lines_shifts_and_plants_are_audited_when_enabled(spark, plant, frame):
    data_dir = plant(
        {MACHINES: [machine("M1"), machine("M2", line_code="L9", plant_code="Z")]}
    )
    lines, shifts = catalog.LAYOUT_TABLES
    frame([("L1", "One", "A", None, None, 2, True)], lines.schema).write.parquet(
        f"{data_dir}/{lines.name}.parquet"
    )
    frame([("S", "Day", "06:00", "14:00", 8, 9, "A")], shifts.schema).write.parquet(
        f"{data_dir}/{shifts.name}.parquet"
    )
    fk_df = jobs.foreign_key_audit(spark, data_dir, lines_and_shifts=True)
    rules_df = jobs.master_rule_audit(
        spark, data_dir, lines_and_shifts=True, plants=("A",)
    )
    assert fk_df.count() == 20
    assert collect_sorted(fk_df.where("orphan_rows > 0"), "child_column") == [
        "line_code"
    ]
    assert collect_sorted(rules_df.where("failed_rows > 0"), "rule_name") == [
        "oee_target",
        "plant_code",
        "shift_duration_hours",
    ]


def test_each_reading_is_stored_once_as_accepted_or_quarantined(spark, plant, tmp_path):
    invalid_reading = make_reading(
        2, value=9999, machine_id="M9", received_at=minutes_after_base(-6)
    )
    data_dir = plant(
        {
            MACHINES: [machine()],
            READINGS: [
                make_reading(1, received_at=minutes_after_base(-5)),
                invalid_reading,
            ]
            * 2,
        }
    )
    quarantined_df = jobs.sensor_quarantine(spark, data_dir, target=str(tmp_path))
    assert collect_sorted(quarantined_df, "reasons") == [
        "future_timestamp,out_of_range,unknown_machine"
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/intake/sensor_readings")
    assert collect_sorted(stored_df, "reading_id", "outcome") == [
        (1, "accepted"),
        (2, "quarantine"),
    ]


def test_fault_injection_matches_expected_rates_and_preserves_other_values(
    spark, sample_dir, tmp_path
):
    result = (
        jobs.sensor_fault_injection(spark, sample_dir, target=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    source = Extracts(spark, sample_dir).current(READINGS).toArrow().to_pandas()
    result, source = (
        pdf.set_index("reading_id").sort_index() for pdf in (result, source)
    )
    assert result.index.equals(source.index)

    is_halved = result.was_scaled & (result.value == result.original_value * 0.5)
    rates = [
        (result.was_blanked, 0.15),
        (result.was_scaled, 0.02),
        (result.copies == 2, 0.001),
        (is_halved, 0.01),
    ]
    for fault_mask, rate in [
        *rates,
        (result.was_blanked & result.was_scaled, 0.15 * 0.02),
    ]:
        assert is_plausible_count(fault_mask.sum(), len(result), rate)

    assert result.original_value.equals(source.value.astype(float))
    assert result.value.equals(
        result.original_value * (1 + 0.5 * result.was_scaled - is_halved)
    )
    assert result.is_anomaly_flagged.equals(
        source.is_anomaly_flagged | result.was_scaled
    )
    assert result.data_quality_score.equals(
        source.data_quality_score.astype(float).mask(result.was_blanked)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/faulty/sensor_readings")
    assert listed(audits.profile_key(stored_df, ["reading_id"]), "surplus_rows") == [
        (result.copies == 2).sum()
    ]


def test_fault_injection_depends_on_seed_not_partitioning(spark):
    def get_nulled_ids(num_partitions: int, seed: int) -> list[int]:
        df = spark.range(0, 500, numPartitions=num_partitions).withColumn("x", F.lit(1))
        return collect_sorted(
            faults.inject_nulls(df, "id", "x", 0.2, seed).where("x IS NULL"), "id"
        )

    assert (
        get_nulled_ids(1, seed=1)
        == get_nulled_ids(7, seed=1)
        != get_nulled_ids(7, seed=2)
    )


def test_inject_duplicates_appends_suffix_to_duplicate_keys(frame):
    duplicated_df = faults.inject_duplicates(
        frame([["Q1"]], "id string"), "id", rate=1.0, seed=0, suffix="-DUP"
    )
    assert collect_sorted(duplicated_df, "id") == ["Q1", "Q1-DUP"]


def test_range_check_failures_match_injected_out_of_range_count(spark):
    df = spark.range(2000).withColumns({"x": F.lit(40.0), "flag": F.lit(False)})
    faulty_df = faults.inject_out_of_range(
        df, "id", "x", "flag", F.lit(20), F.lit(65), 0.1, seed=3
    )
    (result,) = run_expectations(
        {"t": faulty_df}, [Expectation("t", "between", "x", minimum=20, maximum=65)]
    )
    assert result.failed_count == faulty_df.where("was_moved AND flag").count()
    assert is_plausible_count(result.failed_count, 2000, 0.1)
