"""Task-local steps of the depth-limited suffix sort; see ``repeats``."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trendloom.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    run_offsets,
    mix64,
    slice_by_weight,
)

RUN_WINDOWS = 32
HASH_CHUNK_SIZE = 2**15
WINDOWS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows of ``content``. A run's windows share a document and a leading digit."""

    content: np.ndarray
    window: int
    starts: np.ndarray
    counts: np.ndarray
    doc_ids: np.ndarray
    digits: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        columns = self.starts, self.counts, self.doc_ids, self.digits
        return Runs(self.content, self.window, *(column[index] for column in columns))

    def positions(self) -> np.ndarray:
        """Return the start offset of each window."""
        return ranges(self.starts, self.counts)

    def text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all runs and the offsets that delimit them."""
        lengths = self.counts + self.window - 1
        width = RUN_WINDOWS + self.window - 1
        rows = sliding_window_view(np.pad(self.content, (0, width)), width)
        chunks = [
            rows[self.starts[batch_slice]][
                np.arange(width) < lengths[batch_slice, None]
            ]
            for batch_slice in slice_by_weight(self.counts, WINDOWS_PER_BATCH)
        ]
        return np.concatenate([self.content[:0], *chunks]), lengths_to_offsets(lengths)

    def cut(self, max_windows: np.ndarray | int) -> "Runs":
        """Split runs so that each has at most ``max_windows`` windows."""
        max_windows = np.broadcast_to(max_windows, self.counts.shape)
        n_splits = -(-self.counts // max_windows)
        run_indices = np.repeat(np.arange(len(n_splits)), n_splits)
        runs = self[run_indices]
        split_offsets = ranges(0, n_splits) * max_windows[run_indices]
        counts = np.minimum(runs.counts - split_offsets, max_windows[run_indices])
        return replace(runs, starts=runs.starts + split_offsets, counts=counts)


class DuplicateRuns:
    """Groups of byte-identical runs. Only the lowest-id representatives (``leaders``) need sorting."""

    def __init__(self, runs: Runs) -> None:
        runs = runs[np.argsort(runs.doc_ids, kind="stable")]
        texts: pa.DictionaryArray = pack_binary(*runs.text()).dictionary_encode()
        text_ids = texts.indices.to_numpy()
        first_indices = np.unique(text_ids, return_index=True)[1]
        is_duplicate = first_indices[text_ids] != np.arange(len(text_ids))
        self.leaders = runs[first_indices]
        self._followers = runs[is_duplicate]
        self._leader_no = text_ids[is_duplicate]

    def settle(self, repeated: np.ndarray) -> None:
        """Update ``repeated`` in place for the duplicate runs, given their representatives' flags."""
        for batch_slice in slice_by_weight(self._followers.counts, WINDOWS_PER_BATCH):
            duplicates = self._followers[batch_slice]
            representatives = self.leaders[self._leader_no[batch_slice]]
            is_later_doc = np.repeat(
                duplicates.doc_ids > representatives.doc_ids, duplicates.counts
            )
            repeated[duplicates.positions()] = (
                is_later_doc | repeated[representatives.positions()]
            )


def build_anchored_runs(
    content: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> Runs:
    """Group all document windows into runs, using each window's anchor as its leading digit.

    The anchor is the minimizer: the smallest hash of the window's n-grams (Roberts et al., 2004). It
    depends only on the window's bytes, and adjacent windows usually share it.
    """
    ngram_size = max(1, 2 * window // 5)
    words = sliding_uint64(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - window + 1, offsets[:-1])
    ] = True

    starts = [offsets[:0]]
    anchors = [np.zeros(0, np.uint64)]
    n_windows = max(0, len(content) - window + 1)
    for start in range(0, n_windows, HASH_CHUNK_SIZE):
        count = min(HASH_CHUNK_SIZE, n_windows - start)
        word_bytes = min(8, ngram_size)
        hashes = words[start : start + count + window - word_bytes] >> (
            64 - 8 * word_bytes
        )
        hashes = mix64(
            _widen_windows(
                hashes, word_bytes, ngram_size, lambda left, right: mix64(left) + right
            )
        )
        minimizers = _widen_windows(hashes, 1, window - ngram_size + 1, np.minimum)
        is_run_start = is_boundary[start : start + count] | np.append(
            True, minimizers[1:] != minimizers[:-1]
        )
        starts.append(start + np.flatnonzero(is_run_start))
        anchors.append(minimizers[is_run_start])

    starts = np.concatenate(starts)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = np.diff(starts, append=n_windows)
    runs = Runs(
        content, window, starts, counts, doc_ids[doc_indices], np.concatenate(anchors)
    )
    return runs[starts + window <= offsets[doc_indices + 1]].cut(RUN_WINDOWS)


def first_window_hashes(runs: Runs) -> np.ndarray:
    """Hash all bytes of each run's first window."""
    words = sliding_uint64(runs.content)
    hashes = np.zeros(len(runs.starts), np.uint64)
    for offset in range(0, runs.window, 8):
        hashes = mix64(
            hashes
            + (words[runs.starts + offset] >> 8 * max(0, offset + 8 - runs.window))
        )
    return hashes


def find_repeated_windows(runs: Runs) -> np.ndarray:
    """Return a mask marking the start of each window that also occurs in a lower-id document."""
    repeated = np.zeros(len(runs.content), bool)
    duplicates = DuplicateRuns(runs)
    runs = duplicates.leaders[np.argsort(duplicates.leaders.digits)]
    runs = runs[has_multiple_documents(run_offsets(runs.digits), runs.doc_ids)]

    words = sliding_uint64(runs.content)
    group_offsets = run_offsets(runs.digits)
    group_sizes = np.diff(lengths_to_offsets(runs.counts)[group_offsets])
    for batch_slice in slice_by_weight(group_sizes, WINDOWS_PER_BATCH):
        batch = runs[group_offsets[batch_slice.start] : group_offsets[batch_slice.stop]]
        repeated[
            _radix_sort(words, batch, lengths_to_offsets(group_sizes[batch_slice]))
        ] = True
    duplicates.settle(repeated)
    return repeated


def has_multiple_documents(
    group_offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the elements whose group contains more than one document id."""
    is_multi_doc = np.minimum.reduceat(
        doc_ids, group_offsets[:-1]
    ) != np.maximum.reduceat(doc_ids, group_offsets[:-1])
    return np.repeat(is_multi_doc, np.diff(group_offsets))


def _radix_sort(words: np.ndarray, runs: Runs, group_offsets: np.ndarray) -> np.ndarray:
    """Sort suffixes to the window depth and return the positions outside each group's lowest-id document.

    Each pass sorts on a 64-bit key of the group index and as many further bytes as fit. Single-document
    groups cannot contain a cross-document duplicate and are pruned.
    """
    positions = runs.positions()
    doc_ids = np.repeat(runs.doc_ids, runs.counts)
    depth = 0
    while depth < runs.window and len(positions):
        width = min(runs.window - depth, (64 - len(group_offsets).bit_length()) // 8)
        keys = np.repeat(
            np.arange(len(group_offsets) - 1, dtype=np.uint64) << 8 * width,
            np.diff(group_offsets),
        )
        keys |= words[positions + depth] >> (64 - 8 * width)
        order = np.argsort(keys)
        order = order[has_multiple_documents(run_offsets(keys[order]), doc_ids[order])]
        positions = positions[order]
        doc_ids = doc_ids[order]
        group_offsets = run_offsets(keys[order])
        depth += width
    return positions[
        doc_ids
        > np.repeat(
            np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
        )
    ]


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
