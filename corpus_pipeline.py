"""Build training sequences from raw documents: filter, deduplicate and pack.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose labelled documents are
used to train the two classifiers. All stages except the last preserve the input columns, including any extra ones,
and every stage accepts an empty DataFrame.

    python corpus_pipeline.py /data/corpus /data/packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import jobs
from shopfloor.llm.packing import assemble_sequences
from shopfloor.llm.quality import drop_low_quality
from shopfloor.llm.repeats import remove_repeats
from shopfloor.llm.simhash import drop_near_duplicates
from shopfloor.llm.toxicity import drop_toxic
from shopfloor.session import build_session
from shopfloor.sources.folders import Scratch, materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose full text is at least 50% likely to be toxic. Null and empty texts are kept, and
    duplicate rows are either all kept or all dropped."""
    return drop_toxic(
        docs, jobs.toxicity_chain(spark, sf_dir), ["toxic"], jobs.MAX_TOXICITY
    )


def filter_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score over all lines is below the threshold. Null and blank texts are dropped, and
    duplicate rows are either all kept or all dropped."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir), jobs.MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop documents left empty, and recompute ``n_chars``.

    Null and empty input texts pass through unchanged.
    """
    deduped_df = remove_repeats(docs, jobs.MIN_REPEAT_BYTES)
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the pieces. Null or empty text yields only the end-of-document token."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("quality", filter_poor),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def export_sequences(
    spark: SparkSession, corpus_dir: str, output_dir: str, pad_id: int = 0
) -> None:
    """Write ``sequences`` (padded token ids for training) and ``pieces`` (their lineage to source documents)."""
    pieces = run(spark, corpus_dir)
    assemble_sequences(pieces, pad_id, jobs.SEQUENCE_TOKENS).write.parquet(
        f"{output_dir}/sequences"
    )
    pieces.drop("ids").write.parquet(f"{output_dir}/pieces")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences and their pieces")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up the last sequence"
    )
    args = parser.parse_args()
    export_sequences(build_session(), args.corpus, args.output, args.pad_id)


if __name__ == "__main__":
    main()
