"""Brute-force reference implementations of results that SQL cannot express. For small inputs only."""

import json
import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import accumulate, groupby

import numpy as np

from trendloom.schemas import COUNTERS, REPORT_FIELDS


def group_rows(
    rows: Iterable[dict], key: str, sort_key: Callable
) -> dict[object, list[dict]]:
    """Group rows by the ``key`` column, ordering each group by ``sort_key``."""
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        groups[row[key]].append(row)
    return groups


def second_of(row: dict) -> int:
    """Return the row's ``ingest_ts`` truncated to epoch seconds."""
    return int(row["ingest_ts"].replace(microsecond=0).timestamp())


def get_indexed_tags(row: dict) -> list[tuple[int, str]]:
    """Return ``(position, tag)`` for each non-null tag in a record."""
    return [
        (pos, tag)
        for pos, tag in enumerate(row.get("hashtags") or [])
        if tag is not None
    ]


def first_occurrences(records: Iterable[dict]) -> dict[str, dict]:
    """Return the first occurrence of each tag, in arrival order."""
    first_by_tag: dict[str, dict] = {}
    for row in sorted(records, key=lambda row: row["seq"]):
        for pos, tag in get_indexed_tags(row):
            occurrence = {
                "hashtag": tag,
                "seq": row["seq"],
                "pos": pos,
                "video_id": row["video_id"],
            }
            first_by_tag.setdefault(tag, occurrence)
    return first_by_tag


def bucket_estimates(
    values: Iterable[int], timestamps: Iterable[int], window_seconds: int = 3600
) -> list[int]:
    """Estimate the window sum after each value, keeping all unexpired buckets and merging equal-sized runs pairwise."""
    buckets: list[tuple[int, int]] = []
    estimates = []
    for event in zip(values, timestamps):
        unexpired = [
            bucket
            for bucket in [*buckets, event]
            if event[1] - bucket[1] < window_seconds
        ]
        runs = [
            list(run) for _, run in groupby(unexpired, key=lambda bucket: bucket[0])
        ]
        pairs = [run[i : i + 2] for run in runs for i in range(0, len(run), 2)]
        buckets = [(len(pair) * pair[0][0], pair[0][1]) for pair in pairs]
        *older_sizes, newest_size = (size for size, _ in buckets)
        estimates.append(sum(older_sizes) + newest_size // 2)
    return estimates


def trailing_sums(
    values: list[int], timestamps: list[int], window_seconds: int = 3600
) -> list[int]:
    """Return the exact sliding-window sum after each value. Timestamps must be non-decreasing."""
    prefix_sums = list(accumulate(values, initial=0))
    return [
        prefix_sums[i + 1] - prefix_sums[bisect(timestamps, ts - window_seconds)]
        for i, ts in enumerate(timestamps)
    ]


def parse_valid_videos(messages: Iterable[dict]) -> list[dict]:
    """Deduplicate messages by partition and offset, and return the valid ones with their payload fields."""
    videos = []
    for message in {(m["partition_id"], m["msg_offset"]): m for m in messages}.values():
        try:
            video = json.loads((message["payload"] or b"").decode())
        except ValueError:
            continue
        if isinstance(video, dict) and video.get("video_id") is not None:
            counters = [video.get(name) for name in COUNTERS]
            if all(
                type(value) is int and -(2**63) <= value < 2**63 for value in counters
            ):
                videos.append({**video, **message})
    return videos


def build_consumer_logs(messages: Iterable[dict], batch_size: int = 25) -> list[dict]:
    """Build the rows of all five consumer logs for a topic."""
    rows = []
    partitions = group_rows(
        parse_valid_videos(messages), "partition_id", lambda row: row["msg_offset"]
    )
    for partition_id, videos in partitions.items():
        running_max_ts = list(accumulate(map(second_of, videos), max))
        estimates = {
            c: bucket_estimates([video[c] for video in videos], running_max_ts)
            for c in COUNTERS
        }
        for batch_id, end in enumerate(range(batch_size, len(videos) + 1, batch_size)):
            logs = _build_leaderboards(videos[end - batch_size : end])
            logs["sliding_window_metrics"] = [
                {c: estimates[c][end - 1] for c in COUNTERS}
            ]
            batch_key = {"partition_id": partition_id, "batch_id": batch_id}
            rows += [
                {
                    **batch_key,
                    "log_name": name,
                    "row_no": row_no,
                    **dict.fromkeys(REPORT_FIELDS),
                    **entry,
                }
                for name, entries in logs.items()
                for row_no, entry in enumerate(entries, 1)
            ]
    return rows


def _build_leaderboards(batch: list[dict]) -> dict[str, list[dict]]:
    entries = [
        {name: video.get(name) for name in ("title", "category", *COUNTERS)}
        for video in batch
    ]
    views: Counter = Counter()
    for entry in entries:
        views[entry["category"]] += entry["views"]
    categories = sorted(views, key=lambda name: (-views[name], name is None, name))
    tags = [tag for video in batch for _, tag in get_indexed_tags(video)]
    valid_tags = [
        tag for tag in tags if tag.isascii() and tag.replace("_", "0").isalnum()
    ]
    return {
        "top_videos_by_likes": sorted(entries, key=lambda entry: -entry["likes"])[:10],
        "top_videos_by_views": sorted(entries, key=lambda entry: -entry["views"])[:10],
        "top_categories": [
            {"category": name, "views": views[name]} for name in categories
        ],
        "top_hashtags": [{"hashtag": tag} for tag in valid_tags[:10]],
    }


def tag_sets(records: Iterable[dict]) -> dict[str, set[str]]:
    """Return each video's set of lowercased tags across all of its records."""
    tags_by_video: dict[str, set[str]] = defaultdict(set)
    for row in records:
        tags_by_video[row["video_id"]].update(
            tag.lower() for _, tag in get_indexed_tags(row)
        )
    return tags_by_video


def tag_components(records: Iterable[dict]) -> list[dict]:
    """Find the connected components of videos that share tags, using breadth-first search."""
    tags_by_video = tag_sets(records)
    rows, unvisited = [], set(tags_by_video)
    while unvisited:
        members, frontier, tags = set(), {min(unvisited)}, set()
        while frontier:
            members |= frontier
            unvisited -= frontier
            tags.update(*(tags_by_video[video_id] for video_id in frontier))
            frontier = {
                video_id for video_id in unvisited if tags_by_video[video_id] & tags
            }
        summary = {"component_id": min(members), "component_size": len(members)}
        rows += [{"video_id": video_id, **summary} for video_id in members]
    return rows


def neighbour_distances(records: Iterable[dict]) -> dict[str, dict[str, float]]:
    """Return each video's neighbours at a distance below 0.999999, using the full cosine similarity matrix."""
    tags_by_video = tag_sets(records)
    video_ids = list(tags_by_video)
    doc_freq = Counter(tag for tags in tags_by_video.values() for tag in tags)
    tag_index = {tag: i for i, tag in enumerate(doc_freq)}
    vectors = np.zeros((len(video_ids), len(tag_index)))
    for vector, tags in zip(vectors, tags_by_video.values()):
        for tag in tags:
            vector[tag_index[tag]] = math.log(
                (len(video_ids) + 1) / (doc_freq[tag] + 1)
            )
        vector /= np.linalg.norm(vector) or 1
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    return {
        video_id: {
            video_ids[i]: row[i]
            for i in np.flatnonzero(row < 0.999999)
            if video_ids[i] != video_id
        }
        for video_id, row in zip(video_ids, distances)
    }


def fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimising logistic loss plus |w|^2/2, using undamped Newton steps."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    theta = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ theta))
        gradient = design.T @ (p - y) + penalty @ theta
        if np.abs(gradient).max() < 1e-8:
            return theta[:-1], theta[-1]
        theta -= np.linalg.solve(design.T * (p * (1 - p)) @ design + penalty, gradient)
    raise AssertionError("Newton's method did not converge")


def one_hot_tfidf(feature_indices: list[int]) -> np.ndarray:
    """Return a dense one-hot TF-IDF vector per occurrence, with IDF fitted on the same occurrences."""
    idf = np.log(
        (len(feature_indices) + 1) / (np.bincount(feature_indices, minlength=100) + 1)
    )
    return np.diag(idf)[feature_indices]
