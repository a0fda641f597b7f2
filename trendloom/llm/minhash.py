"""MinHash signatures, with task-local pruning and verification of candidate document pairs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    pack_binary,
    ranges,
    run_offsets,
    mix64,
    split_words,
)

# Each MinHash value is reduced to one byte, so a band is a 56-bit integer.
HASHES_PER_BAND = 7
HASHES_PER_BATCH = 32
SHINGLES_PER_BATCH = 512


class MinHash:
    """MinHash LSH for finding pairs with a Jaccard similarity of at least ``percent`` percent.

    ``false_negative_rate`` bounds both the probability that a pair at the threshold shares no band
    and the posterior probability that a pruned pair meets the threshold.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        false_negative_rate: float = 1e-6,
        seed: int = DEFAULT_SEED,
    ) -> None:
        if not (0 < percent < 100 and 0 < false_negative_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss between 0 and 1"
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(false_negative_rate)
            / math.log1p(-((percent / 100) ** HASHES_PER_BAND))
        )
        self.hashes = self.bands * HASHES_PER_BAND
        self.multipliers = (
            np.random.default_rng(seed).integers(2**32, size=self.hashes, dtype="u4")
            | 1
        )
        hash_counts = [
            *range(HASHES_PER_BATCH, self.hashes, HASHES_PER_BATCH),
            self.hashes,
        ]
        self.fewest_matches = [
            fewest_matches(n, percent / 100, false_negative_rate / len(hash_counts))
            for n in hash_counts
        ]

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's distinct shingle count and MinHash signature."""
        words = split_words(pc.ascii_lower(texts))
        ids, starts, offsets = self._shingles(words)
        word_hashes = np.append(words.vocabulary_hashes(), np.uint64(0))[ids]
        hashes = np.zeros(len(ids) - self.shingle_words + 1, np.uint64)
        for i in range(self.shingle_words):
            hashes = mix64(hashes + word_hashes[i : i + len(hashes)])

        n_shingles = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for row, doc_hashes in enumerate(np.split(hashes[starts], offsets[1:-1])):
            doc_hashes = _distinct(doc_hashes).astype(np.uint32)
            n_shingles[row] = len(doc_hashes)
            for start in range(0, len(doc_hashes), SHINGLES_PER_BATCH):
                permuted = (
                    doc_hashes[start : start + SHINGLES_PER_BATCH, None]
                    * self.multipliers
                )
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
        signature_bytes = (mix64(min_hashes.astype(np.uint64)) >> 56).astype(np.uint8)
        signatures = pack_binary(
            signature_bytes.ravel(), self.hashes * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [n_shingles, signatures], ["n_shingles", "signature"]
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the ``candidates`` that share a band with ``row`` and pass BayesLSH pruning.

        If ``band`` is non-negative, it must be the pair's first shared band. Signatures are compared
        in batches, and a pair is pruned as soon as it has too few matches (Satuluri and
        Parthasarathy, 2012). Byte collisions can only add false positives.
        """
        is_match = signatures[candidates] == signatures[row]
        band_matches = is_match.reshape(
            len(candidates), self.bands, HASHES_PER_BAND
        ).all(axis=2)
        active = np.flatnonzero(
            band_matches.any(axis=1)
            & ((band < 0) | (band_matches.argmax(axis=1) == band))
        )
        n_matches = np.zeros(len(active), np.int64)
        for batch, min_matches in enumerate(self.fewest_matches):
            if not len(active):
                break
            n_matches += is_match[
                active, batch * HASHES_PER_BATCH : (batch + 1) * HASHES_PER_BATCH
            ].sum(axis=1)
            active = active[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates[active]

    def shingle_sets(self, texts: pa.Array) -> "ShingleSets":
        """Build each text's exact shingle set, using dictionary encoding rather than hash values."""
        ids, starts, offsets = self._shingles(split_words(pc.ascii_lower(texts)))
        shingles = sliding_window_view(ids, self.shingle_words)[starts].ravel()
        encoded = pack_binary(
            shingles, self.shingle_words * np.arange(len(starts) + 1)
        ).dictionary_encode()
        sets = [
            _distinct(shingle_ids)
            for shingle_ids in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        return ShingleSets(sets, len(encoded.dictionary), self.percent)

    def _shingles(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids padded after each text, shingle start indices, and per-text shingle offsets."""
        n_words = np.diff(words.offsets)
        width = self.shingle_words
        ids = np.insert(
            words.ids, np.repeat(words.offsets[1:], width), len(words.vocabulary)
        )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return (
            ids,
            ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles),
            lengths_to_offsets(n_shingles),
        )


class ShingleSets:
    """Non-empty sets of shingle ids in ``[0, universe_size)``, for exact Jaccard comparison."""

    def __init__(
        self, sets: list[np.ndarray], universe_size: int, percent: int
    ) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(shingle_ids) for shingle_ids in sets])
        self._is_held = np.zeros(universe_size, bool)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``row`` meets the threshold.

        ``candidates`` must not be empty.
        """
        self._is_held[self.sets[row]] = True
        is_shared = self._is_held[
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        ]
        self._is_held[self.sets[row]] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= self.percent * (self.sizes[row] + self.sizes[candidates] - n_shared)
        ]


def fewest_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the minimum matches out of ``n_hashes`` for P(similarity >= threshold) >= ``min_posterior``.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    posterior, n_trials = 0.0, n_hashes + 1
    for n_matches in range(n_trials):
        log_binom = (
            math.lgamma(n_trials + 1)
            - math.lgamma(n_matches + 1)
            - math.lgamma(n_trials - n_matches + 1)
        )
        log_prob = n_matches * math.log(threshold) + (
            n_trials - n_matches
        ) * math.log1p(-threshold)
        posterior += math.exp(log_binom + log_prob)
        if posterior >= min_posterior:
            return n_matches
    return n_hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]
