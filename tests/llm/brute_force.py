"""Brute-force reference implementations of the corpus operators."""

import math
import re
import struct
import zlib
from collections import defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

STRICT_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def near_duplicate_groups(rows: list[dict], threshold_percent: int) -> list[dict]:
    shingle_sets = [shingles(row["text"]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    eligible_indices = [
        i for i, row in enumerate(rows) if shingle_sets[i] and row["doc_id"] is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if groups[a] is groups[b] or 100 * min_size < threshold_percent * max_size:
            continue
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 100 * intersection_size >= threshold_percent * (
            min_size + max_size - intersection_size
        ):
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    min_ids = [min(rows[member]["doc_id"] for member in group) for group in groups]
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingle_set),
            "component_id": min_id,
            "kept": min_id == row["doc_id"],
        }
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def remove_repeated_passages(rows: list[dict], window_size: int) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    doc_ids = [math.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    min_id_by_window = defaultdict(lambda: math.inf)
    for doc_id, text in sorted(zip(doc_ids, texts), reverse=True):
        min_id_by_window.update(
            (text[i : i + window_size], doc_id)
            for i in range(len(text) - window_size + 1)
        )

    results = []
    for row, doc_id, text in zip(rows, doc_ids, texts):
        removal_mask = [False] * len(text)
        for i in range(len(text) - window_size + 1):
            if min_id_by_window[text[i : i + window_size]] < doc_id:
                removal_mask[i : i + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(text),
                "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
                "kept": bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            }
        )
    return results


def find_strict_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in STRICT_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def source_targets(sizes: dict, weights: dict, scale: float, max_epochs: int) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        remaining_budget = scale * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | capped_targets
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}
