"""Hashed TF-IDF features for hashtags.

Each occurrence is a single-token document, so its vector has one non-zero element. It is stored
as two columns, ``slot`` (the feature index) and ``tfidf``, so weights for millions of batches can
be fitted at once by aggregation. Videos have multiple tokens and use MLlib vectors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal
from trendloom.functions.tags import lower_case, or_placeholder
from trendloom.operators.hashtags import occurrences
from trendloom.operators.leaderboards import get_latest_records
from trendloom.operators.ranking import top_k
from trendloom.schemas import COUNTERS

NUM_SLOTS = 100


def compute_idf_weights(
    num_docs: np.ndarray | int, doc_frequencies: np.ndarray
) -> np.ndarray:
    """Compute smoothed inverse document frequencies using MLlib's formula."""
    return np.log((num_docs + 1) / (doc_frequencies + 1))


def with_slot(tokens: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Add the ``slot`` that each ``token`` hashes to."""
    hashed = _with_term_frequencies(tokens, F.array("token"), num_slots)
    return hashed.withColumn("slot", _active_slots()[0]).drop("tf")


def with_slots(df: DataFrame, tokens: Column, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Add the distinct ``slots`` that an array of tokens hashes to."""
    return (
        _with_term_frequencies(df, tokens, num_slots)
        .withColumn("slots", _active_slots())
        .drop("tf")
    )


def hash_occurrences(records: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Return hashtag occurrences, including placeholders, with their hashed ``slot``."""
    return with_slot(occurrences(records), num_slots)


def count_rows_by_slot(df: DataFrame, num_slots: int = NUM_SLOTS) -> np.ndarray:
    """Return an array of row counts indexed by ``slot``."""
    counts = dict(df.groupBy("slot").count().collect())
    return np.array([counts.get(slot, 0) for slot in range(num_slots)])


def compute_batch_tfidf(
    batches: DataFrame, by: Sequence[str], num_slots: int = NUM_SLOTS
) -> DataFrame:
    """Add ``tfidf`` to :func:`hash_occurrences`, with IDF computed within each batch."""
    batch_count = F.count("*").over(Window.partitionBy(*by))
    slot_count = F.count("*").over(Window.partitionBy(*by, "slot"))
    return (
        hash_occurrences(batches, num_slots)
        # Sort once so that both windows reuse the ordering.
        .sortWithinPartitions(*by, "slot").withColumn(
            "tfidf", F.log((batch_count + 1) / (slot_count + 1))
        )
    )


def compute_global_tfidf(records: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Add ``tfidf`` to :func:`hash_occurrences`, with IDF computed over the whole table."""
    tags = hash_occurrences(records, num_slots)
    counts = count_rows_by_slot(tags, num_slots)
    idf = nested_literal(
        compute_idf_weights(counts.sum(), counts).tolist(), "ARRAY<DOUBLE>"
    )
    return tags.withColumn("tfidf", idf[F.col("slot")])


def compute_video_term_frequencies(
    records: DataFrame, num_slots: int = NUM_SLOTS
) -> DataFrame:
    """Return the counters and hashed term frequency vector ``tf`` of each video's latest record."""
    tokens = F.transform(F.array_compact(or_placeholder(F.col("hashtags"))), lower_case)
    videos = get_latest_records(records, "hashtags", *COUNTERS)
    return _with_term_frequencies(videos, tokens, num_slots).drop("hashtags")


def fit_idf(videos: DataFrame, num_slots: int = NUM_SLOTS) -> np.ndarray:
    """Compute each slot's IDF weight from its document frequency across the ``tf`` vectors."""
    # Append a sentinel slot to every video to get the total document count in the same pass.
    active_slots = videos.select(
        F.explode(F.array_append(_active_slots(), num_slots)).alias("slot")
    )
    counts = count_rows_by_slot(active_slots, num_slots + 1)
    return compute_idf_weights(counts[-1], counts[:-1])


def assemble_features(
    videos: DataFrame, idf: np.ndarray, columns: Sequence[str]
) -> DataFrame:
    """Add the vector ``features``: ``tf`` weighted by ``idf``, followed by numeric ``columns``."""
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="_tfidf"
    )
    assembler = VectorAssembler(inputCols=["_tfidf", *columns], outputCol="features")
    return assembler.transform(idf_scaler.transform(videos)).drop("_tfidf")


def summarize_slot_tags(
    records: DataFrame, k: int = 3, num_slots: int = NUM_SLOTS
) -> DataFrame:
    """Return each slot's tag counts, its ``k`` most frequent tags and the top tag's share."""
    token_counts = occurrences(records).groupBy("token").agg(F.count("*").alias("uses"))
    tags = with_slot(token_counts, num_slots)
    totals = tags.groupBy("slot").agg(
        F.sum("uses").alias("occurrences"),
        F.count("*").alias("distinct_tags"),
        (F.max("uses") / F.sum("uses")).alias("top_share"),
    )
    top_tags = (
        top_k(tags, [F.desc("uses"), "token"], k, ["slot"])
        .groupBy("slot")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias(
                "top_tags"
            )
        )
    )
    return totals.join(top_tags, "slot").select(
        "slot", "occurrences", "distinct_tags", "top_tags", "top_share"
    )


def _with_term_frequencies(df: DataFrame, tokens: Column, num_slots: int) -> DataFrame:
    # SQL's hash() treats trailing bytes differently from standard MurmurHash3; HashingTF does not.
    hasher = HashingTF(inputCol="_tokens", outputCol="tf", numFeatures=num_slots)
    return hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def _active_slots() -> Column:
    return F.unwrap_udt("tf")["indices"]
