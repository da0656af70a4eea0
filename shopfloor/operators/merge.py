"""Idempotent upserts and inserts into stored tables by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import SECOND
from shopfloor.operators.dedupe import drop_duplicate_rows, latest_per_key
from shopfloor.operators.frames import compute_bounds, union_all
from shopfloor.operators.lookup import MAX_BROADCAST_ROWS
from shopfloor.sources.tables import DailyTable, MonthlyTable, StagedRows, Table


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``changes`` into ``target``, replacing rows with matching keys and inserting the rest.

    With ``newest_by``, a change replaces a row only if its values in those columns are strictly greater.
    """
    if not newest_by:
        return (
            target.join(changes, list(keys), "left_anti")
            .unionByName(changes)
            .select(*changes.columns)
        )
    unioned = target.withColumn("_is_stored", F.lit(True)).unionByName(
        changes.withColumn("_is_stored", F.lit(False))
    )
    return latest_per_key(unioned, keys, [*newest_by, "_is_stored"]).select(
        *changes.columns
    )


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], newest_by: Sequence[str] = ()
) -> None:
    """Apply ``merge_rows`` to a stored table. ``changes`` must have one row per key and is computed only once."""
    with table.stage(changes) as staged:
        upsert_staged(table, staged, keys, newest_by)


def upsert_staged(
    table: Table, staged: StagedRows, keys: Sequence[str], newest_by: Sequence[str] = ()
) -> None:
    """Upsert changes that are already staged.

    If a monthly table contains none of their keys, the staged files are appended as they are. Otherwise only the
    affected month or day partitions are rewritten.
    """
    if staged.is_empty or not table.exists():
        table.append_staged(staged)
        return
    changes = staged.rows
    if not isinstance(table, MonthlyTable):
        table.rewrite(merge_rows(table.read(), changes, keys, newest_by))
    elif match_counts := table.rows_per_part(
        matched := find_existing_rows(table, changes, keys)
    ):
        partitions = match_counts.keys() | table.staged_parts(staged)
        if sum(match_counts.values()) <= MAX_BROADCAST_ROWS:
            merged = _merge_small_overlap(
                table.read_parts(partitions), changes, matched, keys, newest_by
            )
        else:
            merged = merge_rows(table.read_parts(partitions), changes, keys, newest_by)
        table.rewrite_parts(merged, partitions)
    else:
        table.append_staged(staged)


def insert_if_absent(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append one row for each key not yet in the table. Existing rows are never updated."""
    table.recover()
    if isinstance(table, DailyTable):
        append_new_keys(
            table,
            rows,
            keys,
            _read_key_range(table, rows, keys) if table.exists() else None,
        )
    else:
        table.append(find_new_rows(table, rows, keys))


def append_new_keys(
    table: DailyTable, rows: DataFrame, keys: Sequence[str], existing: DataFrame | None
) -> None:
    """Append one row for each key not in ``existing``. Only days whose keys may overlap are anti-joined."""
    if existing is not None and (days := table.parts_sharing(existing, rows, keys)):
        may_overlap = table.in_parts(days)
        new_rows = drop_duplicate_rows(rows.filter(may_overlap), keys).join(
            existing.filter(may_overlap), list(keys), "left_anti"
        )
        rows = rows.filter(~may_overlap).unionByName(new_rows)
    table.append(table.deal(rows, keys), is_dealt=True)


def find_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys are not yet in the table, deduplicated by key."""
    new_rows = drop_duplicate_rows(rows, keys)
    if table.exists():
        new_rows = new_rows.join(
            _read_key_range(table, rows, keys), list(keys), "left_anti"
        )
    return new_rows.select(*rows.columns)


def find_existing_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows whose keys appear in ``rows``. A batch of new, increasing ids skips the join."""
    candidates = _read_key_range(table, rows, keys)
    if candidates.select(*keys).isEmpty():
        return candidates.limit(0)
    if isinstance(table, DailyTable):
        may_overlap = table.in_parts(table.parts_sharing(candidates, rows, keys))
        candidates = candidates.filter(may_overlap)
        rows = rows.filter(may_overlap)
    return candidates.join(rows, list(keys), "left_semi")


def _merge_small_overlap(
    target: DataFrame,
    changes: DataFrame,
    matched: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Apply ``merge_rows`` only to keys that can conflict: null keys and those in the small ``matched`` set."""
    matched_keys = F.broadcast(
        matched.select(*keys).distinct().withColumn("_is_shared", F.lit(True))
    )
    may_conflict = F.greatest(
        F.col("_is_shared").isNotNull(), *(F.col(key).isNull() for key in keys)
    )
    flagged_dfs = [
        df.join(matched_keys, list(keys), "left") for df in (target, changes)
    ]
    merged = merge_rows(
        *(df.filter(may_conflict) for df in flagged_dfs), keys, newest_by
    )
    return union_all(
        [merged, *(df.filter(~may_conflict) for df in flagged_dfs)]
    ).select(*changes.columns)


def _read_key_range(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the stored rows within a batch's key range, so the scan can skip most of a long history."""
    key_bounds = compute_bounds(rows, keys)
    period = (
        key_bounds.get(table.time_column) if isinstance(table, MonthlyTable) else None
    )
    existing = (
        table.read_period(period.least, period.greatest + SECOND)
        if period and period.least
        else table.read()
    )
    for key, (min_value, max_value) in key_bounds.items():
        existing = existing.filter(F.col(key).between(min_value, max_value))
    return existing
