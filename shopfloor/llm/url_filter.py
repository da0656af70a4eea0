"""Allow or block pages by host and path rules, without joins, shuffling the pages or Python UDFs.

A rule's key is its host followed by its path, such as ``example.com/de/``. A URL's candidate keys combine its host
suffixes with its path prefixes, limited to the sizes that occur in the rules. Bloom filter cascades built over all
candidate keys in the corpus determine exactly which keys are rules, and which of those are block rules.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.bloom_cascade import MAX_BYTES, BloomCascade, CascadeTooLarge
from shopfloor.sources.folders import Scratch, materialize

RULE_ACTIONS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleSet:
    """A set of rules stored as two Bloom filter cascades: one for all rule keys and one for block rule keys."""

    is_rule: BloomCascade
    blocks: BloomCascade

    @classmethod
    def of(
        cls, rules: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
    ) -> "RuleSet":
        keys = rules.select("key")
        block_keys = rules.filter(F.col("verdict") == "block").select("key")
        is_rule = BloomCascade.of(keys, universe, universe_size, max_bytes)
        return cls(is_rule, BloomCascade.of(block_keys, keys, keys.count(), max_bytes))

    def best_fit(self, candidates: Column) -> Column:
        """Return a struct with the best matching ``rule`` and its ``verdict``, or null. Greater structs rank higher."""

        def build_match(key: Column) -> Column:
            return F.struct(
                F.length(key).alias("length"),
                F.length(F.substring_index(key, "/", 1)).alias("host_length"),
                key.alias("rule"),
                F.when(self.blocks.contains(key), "block")
                .otherwise("allow")
                .alias("verdict"),
            )

        return F.array_max(
            F.transform(F.filter(candidates, self.is_rule.contains), build_match)
        )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: Literal["allow", "block"] = "allow",
    max_bytes: int = MAX_BYTES,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule``, and that rule's ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's; a null path matches every path. Ties are broken by the longer host, and ``block`` takes
    precedence if a rule is listed with both verdicts. Unmatched URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs are not truncated. Each
    row is evaluated independently, including duplicates. Either DataFrame may be empty. Existing columns with the same
    names as the four output columns are overwritten.

    No cascade exceeds ``max_bytes``, which by default holds about ten million rules. Larger lists are applied in
    partitions, with the same result. The pages are then written out after each partition, so drop wide columns first.
    """
    if default not in RULE_ACTIONS:
        raise ValueError(f"the default must be one of {RULE_ACTIONS}")
    rules = _validate_rules(rules)
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    label_counts = _collect_distinct_sizes(rules, F.size(F.split("host", r"\.")))
    path_lengths = _collect_distinct_sizes(rules, F.length("path"))
    candidates = _candidate_rule_keys(label_counts, path_lengths)
    universe = parsed.select(F.explode(candidates).alias("key"))
    rule_sets = _partition_rules(
        rules,
        universe,
        pages.count() * len(label_counts) * len(path_lengths),
        max_bytes,
    )

    df = first_pass_df = parsed.withColumn("rule", next(rule_sets).best_fit(candidates))
    with Scratch(pages.sparkSession) as scratch:
        for rule_set in rule_sets:
            df = scratch.store("judged", df).withColumn(
                "rule", F.greatest("rule", rule_set.best_fit(candidates))
            )
        if df is not first_pass_df:
            df = materialize(df)
    return df.withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    is_valid = (
        F.col("verdict").isin(*RULE_ACTIONS)
        & host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
    )
    if invalid := rules.filter(~F.coalesce(is_valid, F.lit(False))).first():
        raise ValueError(
            f"a rule needs a verdict of {RULE_ACTIONS}, a host, and no path or one from '/': {invalid}"
        )
    return rules.select(
        "verdict",
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path).alias("key"),
    )


def _partition_rules(
    rules: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
) -> Iterator[RuleSet]:
    """Yield rule sets, repeatedly halving the rules by key hash until every cascade fits in ``max_bytes``."""
    stack = [(0, 1)]
    while stack:
        remainder, modulus = stack.pop()
        partition = rules.filter(F.pmod(F.xxhash64("key"), F.lit(modulus)) == remainder)
        try:
            yield RuleSet.of(partition, universe, universe_size, max_bytes)
        except CascadeTooLarge:
            if partition.select("key").distinct().count() == 1:
                raise
            stack += [(remainder, 2 * modulus), (remainder + modulus, 2 * modulus)]


def _collect_distinct_sizes(rules: DataFrame, size: Column) -> list[int]:
    """Collect the sorted distinct values of ``size``. Their count is bounded by the length of the longest rule."""
    return sorted(value for (value,) in rules.select(size).distinct().collect())


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build all rule keys of the given sizes that would match a row's ``host`` and ``path``."""
    counts, lengths = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    hosts = F.transform(
        counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))

    def build_host_keys(host: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left("path", length))
        )

    return F.flatten(F.transform(F.array_distinct(hosts), build_host_keys))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
