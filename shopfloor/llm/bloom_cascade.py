"""Exact set membership with a Bloom filter cascade (Larisch et al., 2017), using only Spark SQL functions.

The first filter contains the member keys. The second contains the first filter's false positives within the universe,
the third the member keys that pass the second, and so on until a filter has no false positives. For any key in that
universe, the first level that rejects it determines exactly whether it is a member.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.folders import Scratch

MIN_HASHES = 4
MAX_BYTES = 32 << 20

_MIN_FILTER_BYTES = 8

# Size of the bitmaps returned by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed its size limit in bytes."""


@dataclass(frozen=True)
class BloomFilter:
    level: int
    n_hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys_df: DataFrame, level: int, n_hashes: int, n_bytes: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Only the aggregated bitmap pages are collected."""
        exploded_df = keys_df.select(
            "key", F.explode(F.lit(list(range(n_hashes)))).alias("number")
        )
        positions_df = exploded_df.select(
            _place(F.col("key"), level, F.col("number"), n_bytes).alias("place")
        )
        page = F.expr(f"place div {8 * _PAGE_BYTES}")
        bit_offset = F.col("place") % (8 * _PAGE_BYTES)
        page_bitmaps = dict(
            positions_df.groupBy(page).agg(F.bitmap_construct_agg(bit_offset)).collect()
        )
        pages = (
            page_bitmaps.get(page_idx, bytes(_PAGE_BYTES))
            for page_idx in range(math.ceil(n_bytes / _PAGE_BYTES))
        )
        return cls(level, n_hashes, b"".join(pages)[:n_bytes])

    def passes(self, key: Column) -> Column:
        """Check whether all of a key's bits are set. The bitmap appears once in the query plan for any hash count."""

        def is_bit_set(hash_idx: Column) -> Column:
            position = _place(key, self.level, hash_idx, len(self.bits))
            byte = F.substring(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, 1
            )
            # ISO-8859-1 maps each byte to the code point with the same value.
            return F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), position % 8) == 1

        return F.forall(F.lit(list(range(self.n_hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        max_bytes: int,
    ) -> "BloomCascade":
        """Build a cascade on ``key`` for ``members_df``. ``universe_df`` may contain duplicates and is scanned once.

        ``universe_size`` may be a rough upper bound. Each level is sized for about half as many false positives as it
        has keys, so the cascade grows with the member count and only logarithmically with the universe. It is embedded
        in the query plan, so ``CascadeTooLarge`` is raised before building a level that takes it over ``max_bytes``.
        """
        levels = []
        with Scratch(members_df.sparkSession) as scratch:
            included_df, excluded_df, n_excluded = (
                scratch.store("listed", members_df.distinct()),
                universe_df,
                universe_size,
            )
            while n_included := included_df.count():
                n_hashes = max(
                    math.ceil(math.log2(2 * max(n_excluded, 1) / n_included)),
                    MIN_HASHES,
                )
                n_bytes = max(
                    math.ceil(n_included * n_hashes / math.log(2) / 8),
                    _MIN_FILTER_BYTES,
                )
                if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
                    raise CascadeTooLarge(
                        f"the cascade needs more than max_bytes, which is {max_bytes}"
                    )
                levels.append(
                    BloomFilter.of(included_df, len(levels), n_hashes, n_bytes)
                )
                false_positives_df = (
                    excluded_df.filter(levels[-1].passes(F.col("key")))
                    .distinct()
                    .join(included_df, "key", "left_anti")
                )
                included_df, excluded_df, n_excluded = (
                    scratch.store(f"level{len(levels)}", false_positives_df),
                    included_df,
                    n_included,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether a key in the universe is a member. Later levels rule out each level's false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _place(key: Column, level: int, hash_idx: Column, n_bytes: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), hash_idx, key), F.lit(8 * n_bytes))
