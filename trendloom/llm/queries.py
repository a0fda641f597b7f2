"""Predefined queries that each apply one operator to a full table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import huffman, mixing, nearest, packing, pii, quality, repeats
from trendloom.llm.corpus import read_corpus, text_or_empty
from trendloom.llm.minhash import MinHash
from trendloom.llm.near_duplicates import near_duplicates
from trendloom.llm.pii_candidates import STRICT_PATTERNS
from trendloom.llm.tokens import token_ids
from trendloom.session import make_temp_path

PACKING_END_ID = 2
STORE_END_ID = 1
CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, with its source's size and target."""
    doc_sizes = read_corpus(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    mixed = build_standard_mix(doc_sizes, F.col("size")).withColumn(
        "taken", F.expr("size * copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strict_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_standard_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remaining bytes."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full index for the 20 nearest neighbours of every twentieth embedding."""
    index = nearest.build_index(read_corpus(spark, data_dir, "embeddings"))
    return index.search(index.rows.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% similarity and flag each cluster's representative."""
    return near_duplicates(read_corpus(spark, data_dir), MinHash(percent=85))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack chunks into 4,096-token sequences and return each one's position and token id checksum."""
    chunks = build_standard_chunks(read_corpus(spark, data_dir)).drop("ids")
    return packing.pack_chunks(chunks).select(*CHUNK_COLUMNS)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a Huffman-coded token store, then read back and summarise each one."""
    store_path = make_temp_path(spark, "token-store")
    ids = token_ids(spark, "text", STORE_END_ID, id_bytes=2)
    huffman.write_token_store(
        read_corpus(spark, data_dir).withColumn("ids", ids), store_path, id_bytes=2
    )
    return huffman.read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Mix sources to 150% of the corpus size, with round-robin weights 5, 2, 1 and at most two epochs."""
    weights = mixing.round_robin_weights([5, 2, 1])
    return mixing.mix_sources(docs, weights, scale=1.5, max_epochs=2, size=size)


def score_standard_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``score`` column from a model trained on two thirds of the quality labels.

    The only metadata feature is the log2 bucket of the text length, so identical texts score the same.
    """
    metadata = [F.floor(F.log2(F.length(text_or_empty()) + 1))]
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, train_labels, metadata), metadata
    )


def build_standard_chunks(docs: DataFrame) -> DataFrame:
    """Chunk documents for packing with the default tokenizer, adding a token id checksum per chunk."""
    return packing.chunk_documents(docs, PACKING_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
