"""Test the Bloom filter cascade against set membership, and URL rules against reference SQL and hand-written cases."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import jobs
from shopfloor.llm.bloom_cascade import (
    MAX_BYTES,
    BloomCascade,
    BloomFilter,
    CascadeTooLarge,
)
from shopfloor.llm.url_filter import RULE_ACTIONS, RuleSet, apply_url_rules
from tests.llm.texts import run_reference_sql
from tests.rows import collect_sorted, get_executed_plan, listed
from tests.sql_twins import assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"


def test_multi_level_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(60_000, numPartitions=2).withColumn(
        "key", F.col("id").cast("string")
    )
    members_df = spark.range(0, 70_000, 7, numPartitions=2).select(
        F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(members_df, universe_df.select("key"), 60_000, MAX_BYTES)
    assert len(cascade.levels) > 3
    assert collect_sorted(
        universe_df.filter(cascade.contains(F.col("key"))), "id"
    ) == list(range(0, 60_000, 7))
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.of(members_df, universe_df.select("key"), 60_000, max_bytes=100)


def test_bloom_filter_appears_once_in_plan_regardless_of_hash_count(spark):
    keys_df = spark.range(2_000, numPartitions=2).select(
        F.col("id").cast("string").alias("key")
    )
    bloom = BloomFilter.of(keys_df, level=0, n_hashes=20, n_bytes=10_000)
    probed_df = keys_df.select(bloom.passes(F.col("key")).alias("passes"))
    assert get_executed_plan(probed_df).count(bloom.bits.hex().upper()) == 1
    assert set(listed(probed_df, "passes")) == {True}


def test_rules_exceeding_cascade_size_limit_are_applied_in_batches(cluttered, frame):
    rng = random.Random(2)
    hosts = [
        f"{subdomain}site{i}.test" for i in range(30) for subdomain in ("", "www.")
    ]
    paths = ["", "/", "/a", "/a/b", "/a/bcd"]
    rules = [
        (rng.choice(RULE_ACTIONS), host, path)
        for host in hosts
        for path in rng.choices(paths, k=2)
    ]
    host_paths = [(host, path) for host in hosts for path in paths]

    def match_brute_force(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in matches
        ]
        return max(ranked)[2:] if ranked else (None, "allow")

    pages_df = cluttered(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
        PAGES_SCHEMA,
    )
    with mock.patch.object(
        RuleSet, "best_fit", autospec=True, side_effect=RuleSet.best_fit
    ) as best_fit_spy:
        verdicts_df = apply_url_rules(
            pages_df, frame(rules, RULES_SCHEMA), max_bytes=100
        )
    assert best_fit_spy.call_count > 1
    assert listed(verdicts_df.orderBy("page_id"), "rule", "verdict") == [
        match_brute_force(*pair) for pair in host_paths
    ]


def test_raises_when_single_rule_exceeds_size_limit(cluttered, frame):
    with pytest.raises(CascadeTooLarge):
        apply_url_rules(
            cluttered([], PAGES_SCHEMA),
            frame(jobs.URL_RULES[:1], RULES_SCHEMA),
            max_bytes=1,
        )


def test_job_matches_reference_sql_without_joins_shuffles_or_udfs(spark, corpus):
    rng = random.Random(1)
    schemes = ["http://", "HTTPS://", "://", "", "x?y://"]
    hosts = [
        "",
        *"net a.NET anet example.net b.Example.net myexample.net example.com É.org a.net:80".split(),
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/de/1",
        "/fr/\n",
        "?/en/",
        "#/fr/",
        "/x?u=http://a.net/",
    ]
    urls = [
        None,
        *("".join(map(rng.choice, (schemes, hosts, paths))) for _ in range(1500)),
    ]
    data_dir = corpus(pages={"page_id": range(len(urls)), "url": urls})
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df, run_reference_sql(jobs.url_verdicts, "pages", data_dir)
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(verdicts_df))


def test_rule_tie_breaking_and_edge_case_urls(cluttered, frame):
    rules = [
        ("allow", "A.test", None),
        ("block", "test", "/x"),
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
    ]
    cases = {
        "http://a.test/x": ("a.test", "allow"),
        f"http://{'sub.' * 50_000}b.test/": ("b.test/", "block"),
        "http://c.test/xy": ("test/x", "block"),
        "a.test/": (None, "block"),
        "": (None, "block"),
        None: (None, "block"),
    }
    verdicts_df = apply_url_rules(
        cluttered([(None, url) for url in cases] * 2, PAGES_SCHEMA),
        frame(rules, RULES_SCHEMA),
        default="block",
    )
    assert (
        listed(verdicts_df, "rule", "verdict", "key")
        == [(*expected, "extra") for expected in cases.values()] * 2
    )


def test_handles_empty_pages_or_rules(cluttered, frame):
    assert listed(
        apply_url_rules(
            cluttered([(1, "http://a.net/")], PAGES_SCHEMA), frame([], RULES_SCHEMA)
        ),
        "verdict",
    ) == ["allow"]
    assert (
        apply_url_rules(
            cluttered([], PAGES_SCHEMA), frame(jobs.URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "rule", [("ban", "a.test", "/"), ("block", None, "/"), ("block", "a.test", "x")]
)
def test_rejects_malformed_rule(cluttered, frame, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        apply_url_rules(cluttered([], PAGES_SCHEMA), frame([rule], RULES_SCHEMA))
