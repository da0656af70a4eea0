"""Synthetic text generators and reference implementations for testing the operators."""

import random
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa

from tests.sql_twins import get_reference_sql_path

CONFLICTING_COLUMN_NAMES = """id key row ids group node root count rank start end spans _spans rest digest identity content queue
n_bytes n_tokens text_hash fingerprint vector score toxicity quality_score piece_ids kept_bytes host rule""".split()

# Whitespace variants, contractions, special tokens, multi-byte characters and out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "it",
        "The",
        "a",
        "123",
        "7",
        ",",
        ".",
        "!?",
        "<|endoftext|>",
        "<|",
        "endoftext",
        "<s>",
    ),
    *("é", "à", "ß", "e\u0301", "É", "日本語", "😀", "\U000e0041", "\ufffd"),
]

_SYLLABLES = "ba ke li mo nu pra sto vel dor fin gan hü jé".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n_fragments))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(job: Callable, table_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the expected result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(get_reference_sql_path(job).read_text()).to_arrow_table()
