"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of hashed words, structural statistics and hashed metadata. Each
feature has a linear weight and a short vector of latent factors, and a pair of features interacts
through the inner product of their factors. All pairwise terms take one pass over the features, since

    Σ_{i<j} ⟨v_i, v_j⟩ x_i x_j  =  ½ (|Σ_i v_i x_i|² − Σ_i |v_i|² x_i²)

The model is fitted on a bounded sample of labelled rows. Scoring reads each full text with no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, uniform
from trendloom.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    ranges,
    split_words,
    unpack_binary,
)
from trendloom.llm.boosting import probability
from trendloom.llm.corpus import bottom_k_sample
from trendloom.session import checkpoint

# The structural statistics include the fraction of bytes in each of these classes.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 5
NUM_HASHED_FEATURES = 2**14
NUM_FEATURES = NUM_STATISTICS + NUM_HASHED_FEATURES
METADATA_VALUE = 0.3

SAMPLE_ROWS = 10_000
SAMPLE_VALUES = 6_000_000
BATCH_ROWS = 64

VECTOR_SCHEMA = "features ARRAY<INT>, values ARRAY<FLOAT>"


@dataclass(frozen=True)
class Vectors:
    """CSR sparse matrix: ``offsets`` delimit each row's ``features`` and ``values``. No row is empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = ranges(self.offsets[rows], lengths)
        return Vectors(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def dot(self, feature_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``X**power @ feature_weights``, returning one value per row."""
        return np.add.reduceat(
            feature_weights[self.features] * self.values**power, self.offsets[:-1]
        )

    def transposed_dot(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``(X**power).T @ row_weights``, returning one value per feature."""
        weighted = np.repeat(row_weights, np.diff(self.offsets)) * self.values**power
        return np.bincount(self.features, weighted, NUM_FEATURES)


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear weight per feature and a latent factor matrix of shape (rank, features)."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the per-factor sums reused in the gradient."""
        factor_sums = np.array([vectors.dot(factor) for factor in self.factors])
        interactions = (factor_sums**2).sum(axis=0) - vectors.dot(
            (self.factors**2).sum(axis=0), power=2
        )
        return vectors.dot(self.weights) + interactions / 2, factor_sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    sample_rows: int = SAMPLE_ROWS,
    sample_values: int = SAMPLE_VALUES,
    rank: int = 8,
    seed: int = DEFAULT_SEED,
) -> FactorisationMachine:
    """Fit a quality model to ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    Training uses the full texts of a seeded sample of at most ``sample_rows`` labelled documents, or
    fewer if their vectors could exceed ``sample_values`` entries in total. ``metadata`` lists
    categorical expressions over ``docs``. Null ids and labels are skipped, a document's labels are
    averaged, and documents are deduplicated by id. With no labelled documents, every score is 0.5.
    """
    targets = labels.groupBy("doc_id").agg(F.avg("label").alias("target")).dropna()
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    max_words = F.least(
        F.zeroifnull(F.octet_length("text")) / 2 + 1, F.lit(NUM_HASHED_FEATURES)
    )
    sizes = inputs.groupBy("doc_id").agg(
        F.max(max_words + NUM_STATISTICS + len(metadata)).alias("values")
    )
    labelled = checkpoint(sizes.join(targets, "doc_id"))
    sample_key = uniform(seed, "training", "doc_id")
    sample = (
        bottom_k_sample(labelled, sample_key, sample_rows, labelled.count())
        .withColumn("so_far", F.sum("values").over(Window.orderBy(sample_key)))
        .filter(F.col("so_far") <= sample_values)
        .select("doc_id", "target")
    )

    @F.arrow_udf(VECTOR_SCHEMA)
    def vectorise(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors in _vectorise_batches(batches):
            columns = vectors.features.astype(np.int32), vectors.values.astype(
                np.float32
            )
            list_arrays = [
                pa.ListArray.from_arrays(vectors.offsets, column) for column in columns
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    examples = (
        inputs.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min(F.struct("text", "metadata")).alias("doc"))
        .select(
            "doc_id", "target", vectorise("doc.text", "doc.metadata").alias("vector")
        )
        .select("doc_id", "target", "vector.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    vectors = Vectors(
        features.values.to_numpy(), values.values.to_numpy(), values.offsets.to_numpy()
    )
    return fit_factorisation_machine(vectors, examples["target"].to_numpy(), rank, seed)


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    ``metadata`` must match the expressions used in training. Rows are scored independently. Null text
    is treated as an empty string, and null metadata as its own category.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors in _vectorise_batches(batches):
            yield pa.array(probability(model.margins(vectors)[0]))

    return docs.withColumn("score", score("text", _hash_metadata(metadata)))


def fit_factorisation_machine(
    vectors: Vectors,
    targets: np.ndarray,
    rank: int,
    seed: int,
    steps: int = 400,
    learning_rate: float = 0.05,
    l2_penalty: float = 1e-3,
) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss with mini-batch Adam."""
    parameters = np.zeros((1 + rank, NUM_FEATURES))
    model = FactorisationMachine(parameters[0], parameters[1:])
    if not len(targets):
        return model
    rng = np.random.default_rng(seed)
    parameters[1:] = rng.normal(scale=0.01, size=(rank, NUM_FEATURES))
    # Word features are numerous and sparse, so regularise them more strongly than the statistics.
    penalties = np.where(
        np.arange(NUM_FEATURES) < NUM_STATISTICS, l2_penalty / 10, l2_penalty
    )
    first_moment, second_moment = np.zeros((2, *parameters.shape))

    for step in range(1, steps + 1):
        rows = rng.integers(len(targets), size=BATCH_ROWS)
        batch = vectors.take(rows)
        margins, factor_sums = model.margins(batch)
        errors = (probability(margins) - targets[rows]) / BATCH_ROWS
        gradient = np.array(
            [
                batch.transposed_dot(weights)
                for weights in (errors, *(errors * factor_sums))
            ]
        )
        gradient[1:] -= model.factors * batch.transposed_dot(errors, power=2)
        gradient += penalties * parameters

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + l2_penalty)
    return model


def vectorise_texts(texts: pa.Array, metadata: pa.Array) -> Vectors:
    """Build a sparse feature vector per text; ``metadata`` holds a fixed-length hash list for each."""
    rows = np.arange(len(texts))
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    buckets = (words.vocabulary_hashes() % NUM_HASHED_FEATURES).astype(np.int64)[
        words.ids
    ]
    cells, counts = np.unique(
        np.repeat(rows, n_words) * NUM_HASHED_FEATURES + buckets, return_counts=True
    )
    word_rows, word_buckets = np.divmod(cells, NUM_HASHED_FEATURES)
    term_freqs = counts / n_words[word_rows]
    n_distinct = np.bincount(word_rows, minlength=len(rows))

    content, offsets = unpack_binary(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    byte_counts = np.array(
        [np.bincount(content[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    statistics = [
        np.ones(len(rows)),
        np.log1p(n_words) / 10,
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 3,
        n_distinct / np.maximum(n_words, 1),
        3
        * np.sqrt(
            np.bincount(
                word_rows, term_freqs * (counts - 1) / n_words[word_rows], len(rows)
            )
        ),
        *(
            3 * np.sqrt(byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes)
            for byte_class in BYTE_CLASSES
        ),
    ]

    # Insert each row's statistics and metadata features before its word features.
    categories = (
        NUM_STATISTICS
        + metadata.flatten().to_numpy().reshape(len(rows), -1) % NUM_HASHED_FEATURES
    )
    features = np.column_stack(
        [np.tile(np.arange(NUM_STATISTICS), (len(rows), 1)), categories]
    )
    values = np.column_stack([*statistics, np.full(categories.shape, METADATA_VALUE)])
    insert_positions = np.repeat(lengths_to_offsets(n_distinct)[:-1], features.shape[1])
    return Vectors(
        np.insert(NUM_STATISTICS + word_buckets, insert_positions, features.ravel()),
        np.insert(np.sqrt(term_freqs), insert_positions, values.ravel()),
        lengths_to_offsets(n_distinct + features.shape[1]),
    )


def _vectorise_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[Vectors]:
    for texts, metadata in batches:
        for batch_slice in slice_by_bytes(texts):
            yield vectorise_texts(texts[batch_slice], metadata[batch_slice])


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (F.xxhash64(F.lit(i), value) for i, value in enumerate(metadata))
    return F.array(*hashes).cast("array<long>")
