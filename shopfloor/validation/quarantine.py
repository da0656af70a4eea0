"""Row-level validation and quarantine storage for rejected rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.business import is_reading_in_range
from shopfloor.functions.dates import add_duration
from shopfloor.operators.lookup import lookup
from shopfloor.sources.catalog import TableSpec
from shopfloor.sources.files import MALFORMED
from shopfloor.sources.tables import Table
from shopfloor.validation.rules import Rule

REASONS_COLUMN = "reasons"

# Maximum clock skew: how far a reading's timestamp may be ahead of the time it was received.
CLOCK_TOLERANCE = timedelta(minutes=5)


class QuarantineStore(Table):
    """Output of ``with_rejection_reasons``, partitioned into ``outcome=accepted`` and ``outcome=quarantine``.

    A single job writes both partitions, so the input is read once and every row ends up in exactly one of them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        outcome = F.when(F.col(REASONS_COLUMN).isNull(), "accepted").otherwise(
            "quarantine"
        )
        super().__init__(
            spark, f"{base_dir}/intake/{spec.name}", folders={"outcome": outcome}
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows, ready for the silver layer."""
        return self._read_folders(F.col("outcome") == "accepted").drop(
            REASONS_COLUMN, MALFORMED
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with all original columns and their rejection reasons."""
        return self._read_folders(F.col("outcome") == "quarantine")

    def verdicts(self) -> DataFrame:
        """Return all rows with a boolean ``accepted`` column."""
        return self.read().withColumn("accepted", F.col(REASONS_COLUMN).isNull())


def with_rejection_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of all violated rules, in rule order, or null for a valid row.

    A record that the file reader could not parse has no values to validate, so its only reason is 'malformed'.
    """
    reasons = F.concat_ws(",", *(F.when(rule.is_broken(), rule.name) for rule in rules))
    if MALFORMED in df.columns:
        reasons = F.when(F.col(MALFORMED).isNull(), reasons).otherwise("malformed")
    return df.withColumn(REASONS_COLUMN, F.nullif(reasons, F.lit("")))


def validate_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Validate sensor readings and add their rejection reasons. Late arrival does not make a reading invalid."""
    known_machines = machines.select("machine_id", F.lit(True).alias("_is_known"))
    rules = (
        Rule(
            "future_timestamp",
            F.col("reading_timestamp") <= add_duration("received_at", CLOCK_TOLERANCE),
        ),
        Rule("out_of_range", is_reading_in_range(codes.INSTRUMENT_RANGES)),
        Rule("unknown_machine", F.col("_is_known").isNotNull()),
        Rule("unknown_type", F.col("sensor_type").isin(*codes.SENSOR_TYPES)),
    )
    return with_rejection_reasons(
        lookup(readings, known_machines, "machine_id"), rules
    ).select(*readings.columns, REASONS_COLUMN)
