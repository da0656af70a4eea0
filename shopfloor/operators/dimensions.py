"""Dimension maintenance: SCD type 1, stable surrogate keys and SCD type 2."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopfloor.operators.frames import compute_bounds, literal_rows
from shopfloor.operators.lookup import lookup
from shopfloor.operators.ordering import number_rows

UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"


def with_unknown_member(
    dimension: DataFrame, natural_key: str, key: str, **attributes: str
) -> DataFrame:
    """Add the unknown member, which facts reference when they match no dimension row."""
    defaults = {
        field.name: "Unknown" if isinstance(field.dataType, StringType) else None
        for field in dimension.schema
    }
    defaults |= {key: UNKNOWN_KEY, natural_key: UNKNOWN_ID, **attributes}
    unknown_member = literal_rows(
        dimension.sparkSession, [list(defaults.values())], dimension.schema.toNullable()
    )
    return dimension.unionByName(unknown_member)


def build_scd1_dimension(members: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Build an SCD type 1 dimension: reassign surrogate keys in natural key order and add the unknown member."""
    return with_unknown_member(
        _assign_surrogate_keys(members, natural_key, key, after=0), natural_key, key
    )


def with_key_or_unknown(
    df: DataFrame, dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Look up the surrogate key, falling back to ``UNKNOWN_KEY`` if the natural key is null or unmatched."""
    key_mapping = dimension.filter(F.col(key) != UNKNOWN_KEY).select(natural_key, key)
    return (
        lookup(df, key_mapping, natural_key)
        .fillna({key: UNKNOWN_KEY})
        .select(*df.columns, key)
    )


def with_stable_keys(
    members: DataFrame, existing: DataFrame | None, natural_key: str, key: str
) -> DataFrame:
    """Reuse the surrogate keys in ``existing`` and give new members the next keys in natural key order.

    Previously loaded facts reference these keys, so a key must never be reassigned to another member.
    """
    if existing is None:
        return _assign_surrogate_keys(members, natural_key, key, after=0)
    max_key = max(compute_bounds(existing, [key])[key].greatest or 0, 0)
    new_members = _assign_surrogate_keys(
        members.join(existing, natural_key, "left_anti"),
        natural_key,
        key,
        after=max_key,
    )
    return new_members.unionByName(
        members.join(existing.select(natural_key, key), natural_key)
    )


def find_new_versions(
    snapshot: DataFrame, history: DataFrame, natural_key: str, changed_at: str
) -> DataFrame:
    """Return the snapshot rows that start a new version: new members and those changed since their last version."""
    latest_versions = history.groupBy(natural_key).agg(
        F.max(changed_at).alias("_last_known")
    )
    is_new = F.col("_last_known").isNull() | (F.col(changed_at) > F.col("_last_known"))
    return (
        snapshot.join(latest_versions, natural_key, "left")
        .filter(is_new)
        .select(*snapshot.columns)
    )


def build_scd2_dimension(
    history: DataFrame, natural_key: str, changed_at: str, key: str
) -> DataFrame:
    """Build an SCD type 2 dimension. Each version is valid until the member's next one; the latest is open-ended.

    The surrogate key is a hash of the natural key and ``valid_from``, so it is stable across rebuilds. A member
    gains at most one version per snapshot, which bounds the window size.
    """
    valid_to = F.lead(changed_at).over(
        Window.partitionBy(natural_key).orderBy(changed_at)
    )
    return history.select(
        F.md5(F.concat_ws("@", natural_key, F.unix_micros(changed_at))).alias(key),
        *(name for name in history.columns if name != changed_at),
        F.col(changed_at).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _assign_surrogate_keys(
    members: DataFrame, natural_key: str, key: str, after: int
) -> DataFrame:
    numbered = number_rows(members, [natural_key], key)
    return numbered.select(
        (F.col(key) + after).cast("int").alias(key), *members.columns
    )
