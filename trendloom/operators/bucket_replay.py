"""Bucket merge logic for a single counter within one task; see ``buckets`` for the full algorithm."""

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Each merge doubles a 64-bit value, so a merge cascade finishes within this many records.
WARMUP_RECORDS = 64

Bucket = tuple[int, int]


class ActiveBuckets:
    """The ``(value, second)`` buckets that can still be merged.

    Only buckets changed by the previous pass can form new equal pairs, so each pass starts just
    before the ``moving`` buckets. The stable ``resting`` buckets are evicted once a value with a
    different odd part follows. Zeros are never merged, which leaves the totals unchanged and lets
    them act as placeholders for values outside the run.
    """

    def __init__(self, window_seconds: int) -> None:
        self.span = window_seconds
        self.resting: deque[Bucket] = deque()
        self.moving: list[Bucket] = []
        self._rebooked: Counter[int] = Counter()

    def __iter__(self) -> Iterator[Bucket]:
        yield from self.resting
        yield from self.moving

    def extend(self, buckets: Iterable[Sequence[int]]) -> None:
        """Append buckets from another replay."""
        self.moving += map(tuple, buckets)

    def add(self, value: int, second: int, count: int) -> int:
        """Add ``count`` identical records in near-constant time.

        Returns the index of the first record that merges on arrival, or ``count`` if none does.
        Every second record after that one also merges on arrival.
        """
        first_merge, processed = count, 0
        while processed < count and (value or self.moving or not processed):
            if processed == 2 * WARMUP_RECORDS and count - processed > WARMUP_RECORDS:
                self._add_at_once(value, second, count - processed - WARMUP_RECORDS)
                processed = count - WARMUP_RECORDS
            if self._push(value, second) != value:
                first_merge = min(first_merge, processed)
            processed += 1
        return first_merge

    def settle(self) -> list[Bucket]:
        """Return and reset the net per-second adjustments made by merges since the last call."""
        adjustments, self._rebooked = self._rebooked, Counter()
        return [(amount, second) for second, amount in adjustments.items() if amount]

    def _push(self, value: int, second: int) -> int:
        cutoff = second - self.span
        while self.resting and self.resting[0][1] <= cutoff:
            self.resting.popleft()
        pending = [bucket for bucket in self.moving if bucket[1] > cutoff]
        self.moving = []
        unpaired = self.resting.pop() if self.resting else None
        for bucket in (*pending, (value, second)):
            if unpaired is not None and unpaired[0] == bucket[0] != 0:
                self.moving.append(self._merged(unpaired, bucket))
                unpaired = None
            else:
                self._leave(unpaired)
                unpaired = bucket
        self._leave(unpaired)
        return (self.moving or self.resting)[-1][0]

    def _add_at_once(self, value: int, second: int, count: int) -> None:
        """Bulk-add identical records using binary addition. After warm-up, carries stay in order."""
        stack: list[Bucket] = []

        def push_with_carry(bucket: Bucket) -> None:
            while stack and stack[-1][0] == bucket[0]:
                bucket = self._merged(stack.pop(), bucket)
            stack.append(bucket)

        for bucket in self:
            push_with_carry(bucket)
        while count:
            num_records = min(stack[-1][0] // value, 1 << count.bit_length() - 1)
            push_with_carry((num_records * value, second))
            count -= num_records
        self.resting, self.moving = deque(stack), []

    def _merged(self, older: Bucket, newer: Bucket) -> Bucket:
        self._rebooked[newer[1]] -= newer[0]
        self._rebooked[older[1]] += newer[0]
        return older[0] + newer[0], older[1]

    def _leave(self, bucket: Bucket | None) -> None:
        if bucket is None:
            return
        if self.moving:
            self.moving.append(bucket)
            return
        if self.resting and not 0 != _odd_part(self.resting[-1][0]) == _odd_part(
            bucket[0]
        ):
            self.resting.clear()
        self.resting.append(bucket)


def replay_counter(
    values: np.ndarray,
    seconds: np.ndarray,
    ticks: np.ndarray,
    is_group_start: np.ndarray,
    open_ranges: Sequence[tuple[int, int]],
    window_seconds: int,
) -> tuple[np.ndarray, list[tuple[int, int, int]], list[tuple[list, list]]]:
    """Replay the runs in a chunk, skipping the first run of each row range in ``open_ranges``.

    Returns a mask of the records that merge on arrival, the adjustments as ``(row, amount, second)``,
    and, for each open range, the skipped steps and the buckets still active at its end.
    """
    odd = _odd_part(values)
    continues_run = (
        np.concatenate([[False], (odd[1:] == odd[:-1]) & (odd[1:] != 0), [False]])
        & ~is_group_start
    )
    run_starts = np.flatnonzero(~continues_run)
    is_repeat = np.concatenate(
        [[False], (values[1:] == values[:-1]) & (np.diff(seconds) == 0), [False]]
    )
    changes = np.flatnonzero(~is_repeat | is_group_start)
    next_change = np.repeat(changes[1:], np.diff(changes))

    merge_mask = np.zeros(len(values), bool)
    adjustments = []
    buckets_by_end = {}
    row = 0
    multi_row_starts = run_starts[:-1][np.diff(run_starts) > 1]
    for run_start in np.setdiff1d(
        multi_row_starts, [start for start, _ in open_ranges]
    ).tolist():
        if run_start < row:
            continue
        buckets, row = ActiveBuckets(window_seconds), run_start
        while (
            row == run_start
            or (continues_run[row] or buckets.moving)
            and not is_group_start[row]
        ):
            stop = int(next_change[row])
            merge_mask[
                row
                + buckets.add(
                    int(values[row]), int(seconds[row]), stop - row
                ) : stop : 2
            ] = True
            row = stop
        adjustments += [(run_start, *entry) for entry in buckets.settle()]
        if is_group_start[row]:
            buckets_by_end[row] = list(buckets)

    boundaries = []
    for start, end in open_ranges:
        # Records after the first run only advance its merge cascades, so they are emitted as zeros.
        first_run_end = int(run_starts[np.searchsorted(run_starts, start, "right")])
        stop = min(end, first_run_end + WARMUP_RECORDS)
        step_starts = changes[
            np.searchsorted(changes, start) : np.searchsorted(changes, stop)
        ]
        step_values = values[step_starts] * (step_starts < first_run_end)
        counts = np.diff(step_starts, append=stop)
        steps = np.column_stack(
            [step_values, seconds[step_starts], counts, ticks[step_starts]]
        )
        default_buckets = (
            [(int(values[end - 1]), int(seconds[end - 1]))]
            if first_run_end < end
            else []
        )
        boundaries.append((steps.tolist(), buckets_by_end.get(end, default_buckets)))
    return merge_mask, adjustments, boundaries


def _odd_part(value):
    return value // ((value & -value) + (value == 0))
