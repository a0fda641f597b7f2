"""Queries that build hashtag features and find similar videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs import analysis, training
from trendloom.operators import components, dense, features, neighbours, similarity
from trendloom.operators.batching import TASK_BATCH_KEYS, full_batches
from trendloom.operators.ordering import TASK
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table

EMBEDDING_DIMENSIONS = 64


def batch_hashtag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag occurrence's hash slot and TF-IDF weight within its batch."""
    tfidf_df = _build_batch_features(spark, data_dir)
    return tfidf_df.select("batch_id", "seq", "pos", "hashtag", "slot", "tfidf")


def video_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each video's feature vector: tag TF-IDF followed by the three counters."""
    records = read_table(spark, data_dir, "video_records")
    return training.build_video_features(records, make_temp_path(spark, "features"))


def feature_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tags in each hash slot, to interpret attributions and detect collisions."""
    return features.summarize_slot_tags(read_table(spark, data_dir, "video_records"))


def hashtag_lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three locality-sensitive hashes per occurrence from global TF-IDF weights."""
    tfidf_df = features.compute_global_tfidf(
        read_table(spark, data_dir, "video_records")
    )
    return similarity.compute_lsh_signatures(
        tfidf_df.select("seq", "pos", "slot", "tfidf")
    )


def batch_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ordered pairs of occurrences in each batch with a vector distance below 1."""
    tfidf_df = _build_batch_features(spark, data_dir).withColumn(
        "video", F.col("video_id")
    )
    return similarity.similar_pairs(
        tfidf_df, TASK_BATCH_KEYS, ["seq", "pos", "video"]
    ).select(
        "batch_id", "seq_a", "pos_a", "seq_b", "pos_b", "video_a", "video_b", "distance"
    )


def batch_hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job, which also stores signatures and pairs, and return the clusters."""
    records = read_table(spark, data_dir, "video_records")
    return analysis.cluster_records(records, make_temp_path(spark, "clusters"))


def batch_similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each batch's videos into connected components of the similarity graph."""
    return similarity.find_similarity_components(
        _build_batch_features(spark, data_dir), TASK_BATCH_KEYS
    ).drop(TASK)


def shared_tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all videos into connected components linked by shared hashtags."""
    return components.find_shared_tag_components(
        read_table(spark, data_dir, "video_records")
    )


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours by hashtag similarity for each tagged video."""
    return neighbours.find_related_videos(read_table(spark, data_dir, "video_records"))


def dense_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered pairs of user-supplied dense vectors with a distance below 1."""
    return dense.find_dense_similar_pairs(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )


def _build_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = full_batches(read_table(spark, data_dir, "video_records"))
    return features.compute_batch_tfidf(batches, TASK_BATCH_KEYS)
