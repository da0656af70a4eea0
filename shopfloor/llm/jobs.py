"""Jobs that run the operators with production settings on a folder of corpus tables. Each reports on every row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import embedding_dedup, quality, simhash, toxicity, unigram
from shopfloor.llm.packing import pack_sequences
from shopfloor.llm.repeats import mark_repeats
from shopfloor.llm.token_counts import count_tokens
from shopfloor.llm.top_k import top_k
from shopfloor.llm.training import model_exists
from shopfloor.llm.url_filter import apply_url_rules
from shopfloor.llm.vocabularies import resolve_tokenizer_path
from shopfloor.operators.frames import literal_rows
from shopfloor.sources.folders import Folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
EOD_TOKEN_ID = 1
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 200
MAX_TOXICITY = 0.5
MIN_QUALITY = 0.7
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MIN_COSINE = 0.93

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, byte-fallback count, and whether the ids decode back to its text."""
    encoded_df = unigram.encode(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", n_pieces, "n_fallback_bytes", "round_trip", "piece_ids"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages, and compute a SHA-256 digest of the remaining bytes."""
    marked_df = mark_repeats(read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES)
    n_removed = F.aggregate(
        "repeated_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return marked_df.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Pages that match no rule are allowed."""
    rules_df = literal_rows(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's toxicity probability, ``is_toxic`` flag and per-category probabilities.

    An existing model in ``model_dir`` is reused and needs no labels. Otherwise a model is trained and saved there.
    """
    chain = _load_or_train_model(
        toxicity.ClassifierChain, toxicity_chain, spark, data_dir, model_dir
    )
    scored_df = toxicity.score(read_table(spark, data_dir, "documents"), chain)
    toxic_score = F.col("toxicity")["toxic"]
    category_cols = (
        F.col("toxicity")[name].alias(f"{name}_probability")
        for name in toxicity.CATEGORY_KEYWORDS
    )
    return scored_df.select(
        "doc_id",
        toxic_score.alias("toxic_score"),
        (toxic_score >= MAX_TOXICITY).alias("is_toxic"),
        *category_cols,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return top_k(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, group_col="label"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether it is in the holdout set.

    An existing model in ``model_dir`` is reused and needs no labels. Otherwise a model is trained and saved there.
    """
    model = _load_or_train_model(
        quality.QualityModel, quality_model, spark, data_dir, model_dir
    )
    scored_df = quality.score(read_table(spark, data_dir, "documents"), model)
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


JOBS = (
    sentence_pieces,
    token_counts,
    simhash_groups,
    repeated_passages,
    url_verdicts,
    toxicity_scores,
    nearest_vectors,
    embedding_groups,
    packed_pieces,
    quality_scores,
)


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Train a classifier chain over the abuse categories, ending in overall toxicity, the only labelled target."""
    return toxicity.train_on_binary_labels(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels")),
        "toxic",
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the line-level quality model, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train(read_table(spark, data_dir, "documents"), train_labels_df)


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents as the holdout set for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences that preserve the source mix, returning pieces with token ids and checksums."""
    pieces_df = pack_sequences(
        docs_df,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOD_TOKEN_ID,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _load_or_train_model[Model: (toxicity.ClassifierChain, quality.QualityModel)](
    model_cls: type[Model],
    train_fn: Callable[[SparkSession, str], Model],
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
) -> Model:
    if model_dir is None:
        return train_fn(spark, data_dir)
    folder = Folder(spark, model_dir)
    if not model_exists(folder):
        train_fn(spark, data_dir).save(folder)
    return model_cls.load(folder)
