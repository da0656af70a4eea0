"""Fixtures for tokenizer files and corpus tables with the edge cases that every operator must handle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import jobs
from shopfloor.llm.vocabularies import resolve_tokenizer_path
from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing, which hide cross-partition behaviour on small tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )


@pytest.fixture
def cluttered(frame):
    """Return a function that builds a two-partition DataFrame with extra columns named like operators' internal ones."""

    def build_df(rows, schema: str = "doc_id long, text string"):
        df = frame(rows, schema).coalesce(2)
        return df.withColumns(
            {
                name: F.lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return build_df


@pytest.fixture
def corpus(tmp_path):
    """Return a function that writes corpus tables, given as dicts of columns, to a directory."""

    def write_corpus(**tables: dict) -> str:
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus
