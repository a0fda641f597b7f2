"""Edge-case input tables. All IDs, names and texts, including malformed ones, are synthetic."""

import json
import math
import random

from tests.support import at, record
from trendloom.schemas import VIDEO_FIELDS

# A full-width and a supplementary letter sort differently by code point and by UTF-16 code unit.
EDGE_CASE_TAGS = [
    "none",
    "None",
    "music",
    "MUSIC",
    "café",
    "CAFÉ",
    "日本語",
    "x²",
    "a-b",
    "",
    "Ｚ",
    "𠀋",
    None,
]
SEEN_TAGS = ["t1", "t1", "T2", "old"]
CATEGORIES = [
    "Music",
    "Music",
    "music",
    "Unknown",
    "Café",
    "Ｚ",
    "𠀋",
    *(f"Kind {n}" for n in range(9)),
]
CHANNELS = ["Hot", "Hot", "Hot", "hot", "Hot ", "", None, None]
MALFORMED_JSON_BODIES = [
    None,
    "",
    "<p>busy</p>",
    "null",
    "7",
    '{"items": [',
    "{'items': []}",
    '{"items": []} and more',
    '{"items": []}{"items": []}',
    '{"items": []},{"items": []}',
    '{"items": []}]}',
    '[{"items": []}]',
    '{"items": []}}}',
    '{"items": []},"more":null',
]
BODIES_WITHOUT_ITEMS = [
    '{"error": {"code": 500}}',
    '{"items": null}',
    '{"items": []}',
    '{"items": [null]}',
    " {}\n",
]


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, with rows in random order."""
    tables = {
        "category_responses": category_responses(),
        "search_responses": search_responses(),
        "detail_responses": detail_responses(),
        "video_catalog": video_catalog(),
        "topic_messages": topic_messages(),
        "video_records": video_records(),
        "video_labels": [
            {"video_id": f"v{n}", "trended": [0, 1, 0, None, 2][n % 5]}
            for n in range(90)
        ],
        "seen_hashtags": [
            {"hashtag": tag, "seen_ts": at(-n)} for n, tag in enumerate(SEEN_TAGS)
        ],
        "report_archive": report_archive(),
        "saved_models": saved_models(),
        "embeddings": embeddings(),
    }
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return tables


def video_records(count: int = 463, seed: int = 1) -> list[dict]:
    """Build skewed records with bursts and gaps at window boundaries.

    One video, one tag and one channel each account for about a third of the rows.
    """
    rng = random.Random(seed)
    rows, elapsed_seconds = [], 0.0
    for n in range(count):
        elapsed_seconds += rng.choice(
            [0, 0, 0.25, 1, 1, 59, 300, 600] * 4 + [3599, 3600, 21_600]
        )
        tags = [
            f"t{int(rng.paretovariate(0.5)) % 150}" for _ in range(rng.randrange(4))
        ]
        tags += rng.sample(EDGE_CASE_TAGS, rng.randrange(2))
        if 50 <= n < 100 or rng.random() < 0.15:
            tags = rng.choice([None, [], [None]])
        elif 100 <= n < 150:
            tags = ["left", "right"]
        rows.append(
            record(
                n * 1_000_003 - 5_000_000,
                tags,
                elapsed_seconds - rng.choice([0] * 12 + [600, 600.000001, 100_000]),
                video_id=rng.choice(
                    ["live", f"v{rng.randrange(120)}", f"v{rng.randrange(120)}"]
                ),
                title=rng.choice(
                    [None, "", 'Two\nlines\r "quoted" \\   😀', f"Title {n}"]
                ),
                description=rng.choice([None, "", " padded "]),
                channel=rng.choice(CHANNELS),
                category=rng.choice(CATEGORIES),
                views=rng.choice([0, 5, 5, 10, rng.randrange(1000), 5_000_000_000]),
                likes=rng.choice([1, 1, 2, 4]),
                comments=rng.choice([0, 0, 1, 3]),
            )
        )
    return rows


def topic_messages() -> list[dict]:
    """Build valid, redelivered and malformed messages across three skewed partitions."""
    rng = random.Random(2)
    videos = [{name: row[name] for name in VIDEO_FIELDS} for row in video_records()]
    timestamps = [row["ingest_ts"] for row in video_records()]
    valid_json = json.dumps(videos[0])
    overrides = [
        {"video_id": None},
        {"category": None},
        {"views": -5},
        {"extra": {"a": [1]}},
    ]
    overrides += [
        {"likes": value} for value in (None, "7", 1.5, 2.0, 2**63, True, [1], "n/a")
    ]
    payloads = [
        json.dumps(video, ensure_ascii=n % 2).encode()
        for n, video in enumerate(videos[:420])
    ]
    payloads += [
        json.dumps({**videos[n], **override}).encode()
        for n, override in enumerate(overrides)
    ]
    payloads += [
        None if text is None else text.encode() for text in MALFORMED_JSON_BODIES
    ]
    payloads += [
        text.encode()
        for text in (
            f"[{valid_json}]",
            f"{valid_json} x",
            valid_json + valid_json,
            valid_json[:-1],
        )
    ]
    payloads += [
        json.dumps(videos[1], indent=1).encode(),
        b'{"video_id": "bare", "views": 1, "likes": 2, "comments": 3}',
        b'{"video_id": "short", "views": 1, "likes": 2}',
        b'{"video_id": "bytes", "title": "\xff\xfe", "views": 1, "likes": 2, "comments": 3}',
    ]
    rng.shuffle(payloads)
    rows = [
        {
            "partition_id": rng.choice([0, 0, 0, 0, 0, 1, 1, 7]),
            "msg_offset": 2**32 + 2 * n,
            "ingest_ts": timestamps[n],
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return rows + rows[40:70] + rows[-5:]


def response(seq: int, body: dict | str | None, **columns) -> dict:
    """Build a raw API response row."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"seq": seq, "ingest_ts": at(seq), "body": text, **columns}


def search_response(seq: int, *video_ids: str | None) -> dict:
    """Build a search response listing the given videos; None represents a playlist."""
    return response(
        seq, {"items": [{"id": {"videoId": v} if v else {}} for v in video_ids]}
    )


def detail_item(
    video_id: str | None, statistics: dict | None = None, **snippet
) -> dict:
    """Build a video detail item with valid defaults that the arguments can override."""
    required = {
        "title": "Title",
        "publishedAt": "2025-05-04T12:00:00Z",
        "channelTitle": "Channel",
    }
    return {
        "id": video_id,
        "snippet": {**required, **snippet},
        "statistics": statistics or {},
    }


def detail_response(seq: int, search_seq: int, video_id: str, **snippet) -> dict:
    """Build a valid detail response for one search hit."""
    body = {"items": [detail_item(video_id, **snippet)]}
    return response(seq, body, search_seq=search_seq, requested_id=video_id)


def category_responses() -> list[dict]:
    """Build responses with renamed, dropped, duplicate and incomplete categories."""

    def build_body(*pairs: tuple) -> dict:
        return {
            "items": [
                {"id": category_id, "snippet": {"title": title}}
                for category_id, title in pairs
            ]
        }

    first = response(
        1, build_body(("1", "Old"), ("2", "Dropped"), ("01", "Padded"), ("4", ""))
    )
    updated_body = build_body(
        ("1", "Draft"), ("1", "Music"), ("3", "Music"), ("2", None), (None, "X")
    )
    second = response(9, updated_body)
    return [
        first,
        first,
        second,
        response(20, second["body"].replace("Music", "Cut")[:-2]),
    ]


def search_responses() -> list[dict]:
    """Build search responses with overlapping hits, followed by malformed and empty ones."""
    rng = random.Random(3)
    ids = [None, *(f"v{n}" for n in range(40)), *["live"] * 20]
    rows = [search_response(10 * n, *rng.choices(ids, k=12)) for n in range(15)]
    return (
        rows
        + rows[:2]
        + [
            response(500 + n, body)
            for n, body in enumerate(MALFORMED_JSON_BODIES + BODIES_WITHOUT_ITEMS)
        ]
    )


def detail_responses() -> list[dict]:
    """Build zero to two detail responses per search hit, covering every kind of invalid body."""
    rng = random.Random(4)
    items = [
        {**detail_item("v1"), field: None} for field in ("id", "snippet", "statistics")
    ]
    items += [
        detail_item("v1", **{name: None})
        for name in ("title", "publishedAt", "channelTitle")
    ]
    like_counts = [
        "n/a",
        "1.5",
        "1,204",
        "",
        "1e3",
        "٣",
        "7\n",
        str(2**63),
        " +7 ",
        "-3",
        "007",
        None,
    ]
    items += [
        detail_item("v1", {"likeCount": text}, description="#spoilt")
        for text in like_counts
    ]
    edge_case_bodies = [
        *MALFORMED_JSON_BODIES,
        *BODIES_WITHOUT_ITEMS,
        *({"items": [item, detail_item("second")]} for item in items),
    ]
    descriptions = [
        None,
        "",
        "a#b ##c #d-e #_1 #",
        "#café #日本語 #x² #हिन्दी #a😀b",
        "#a #A #a",
    ]
    search_bodies = {
        row["seq"]: row["body"] for row in search_responses() if row["seq"] < 500
    }
    rows = []
    for search_seq, search_body in search_bodies.items():
        for video_id in filter(
            None, (hit["id"].get("videoId") for hit in json.loads(search_body)["items"])
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                item = detail_item(
                    video_id,
                    {"viewCount": str(rng.choice([0, 7, 7, 5_000_000_000]))},
                    title=rng.choice(["", 'A "quoted"\ntitle']),
                    description=rng.choice(
                        [*descriptions, f"#t{rng.randrange(20)} #b"]
                    ),
                    categoryId=rng.choice([None, "1", "01", "2", "3", "4", "99"]),
                )
                body = (
                    edge_case_bodies.pop()
                    if edge_case_bodies and rng.random() < 0.4
                    else {"items": [item]}
                )
                rows.append(
                    response(
                        3 * len(rows),
                        body,
                        search_seq=search_seq,
                        requested_id=video_id,
                    )
                )
    assert not edge_case_bodies
    return rows + rows[5:15]


def video_catalog() -> list[dict]:
    """Build catalog rows with duplicate videos, mixed regions and languages, and valid and invalid dates."""
    rng = random.Random(5)
    dates = [
        None,
        "",
        "soon",
        "2025-02-30T10:00:00Z",
        "2025-05-05T24:00:00Z",
        "2025-05-05T23:59:60Z",
    ]
    dates += [
        "2025-05-09T10:00:00",
        "2025-05-09 10:00:00Z",
        "2025-05-09T10:00:00.1234567Z",
    ]
    dates += [
        "2025-05-05T10:00:00Z",
        "2025-05-05T15:30:00+05:30",
        "2025-05-05T01:00:00.5-09:00",
    ]
    return [
        {
            "video_id": f"v{rng.randrange(400)}",
            "kind": rng.choice(["video"] * 12 + ["Video", "playlist", None]),
            "region_code": rng.choice(["US"] * 12 + ["us", None]),
            "lang": rng.choice(["en"] * 12 + ["en-GB", None]),
            "published_at": rng.choice(
                dates + [f"2025-05-06T0{rng.randrange(9)}:15:00Z"] * 9
            ),
        }
        for _ in range(700)
    ]


def report_archive() -> list[dict]:
    """Build report logs with missing and partial batches, duplicates, nulls and an unknown log name."""
    rng = random.Random(6)
    batch_sizes = {
        "sliding_window_metrics": [1, 1, 1, 0],
        "top_videos_by_likes": [10, 10, 0, 10],
        "top_videos_by_views": [10, 10, 10, 4],
        "top_categories": [3, 0, 6, 12],
        "top_hashtags": [10, 0, 7, 4],
        "scratch": [0, 2, 0, 0, 1],
    }
    rows = [
        {
            "batch_id": 100 * batch,
            "log_name": name,
            "row_no": row_no,
            "saved_ts": at(40_000 * batch),
            "title": rng.choice([None, "Title"]),
            "category": rng.choice([None, *CATEGORIES]),
            "hashtag": rng.choice([None, "music", "MUSIC", "CAFÉ", "café", "x"]),
            "views": rng.choice([None, 5, 5, 9]),
            "likes": rng.randrange(9),
            "comments": rng.randrange(9),
        }
        for name, counts in batch_sizes.items()
        for batch, count in enumerate(counts)
        for row_no in range(1, count + 1)
    ]
    return rows + rng.sample(rows, 30)


def saved_models() -> list[dict]:
    """Build two models; the newer one has zero and equal weights to produce ties."""
    rng = random.Random(7)
    return [
        {
            "model_id": model_id,
            "saved_ts": at(-model_id),
            "intercept": rng.gauss(0, 1),
            "weights": [rng.choice([0.0, 0.5, rng.gauss(0, 1)]) for _ in range(100)],
            "idf": [rng.choice([2.0, 4.0]) for _ in range(100)],
            "means": [rng.random() / 10 for _ in range(100)],
        }
        for model_id in (3, 12)
    ]


def embeddings() -> list[dict]:
    """Build loose clusters away from the origin, plus duplicate, extreme and invalid vectors."""
    rng = random.Random(8)
    centroids = [[rng.gauss(5, 0.5) for _ in range(64)] for _ in range(8)]
    vectors = [
        [x + rng.gauss(0, 0.085) for x in rng.choice(centroids)] for _ in range(200)
    ]
    vectors += [centroids[0]] * 100 + [
        [0.0] * 64,
        [-0.0] * 64,
        [1.0] + [0.0] * 63,
        [3e38] * 64,
    ]
    vectors += [None, [], [0.0] * 63, [0.0] * 65]
    vectors += [
        [invalid_value] + [0.0] * 63
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [{"vec_id": 3 * n, "embedding": vector} for n, vector in enumerate(vectors)]
