"""Pack tokenised documents into training sequences with little padding.

A document is split only if it is longer than a sequence. Chunks are counted by length, a linear
program chooses packing patterns for that histogram, and the n-th chunk of a length is assigned to the
n-th slot for that length. Only lengths are ranked; token ids are attached in a single final join.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, nested_literal
from trendloom.llm.corpus import materialize_to_parquet, unnest_columns, nest_columns
from trendloom.llm.cutting_stock import build_length_classes, plan_patterns
from trendloom.llm.tokens import token_ids
from trendloom.operators.ordering import Ordering

SEQUENCE_TOKENS = 4_096
LENGTH_CLASSES = 256
ID_BYTES = 4

PLACEMENTS_SCHEMA = "ARRAY<STRUCT<class INT, first BIGINT, last BIGINT, each BIGINT, first_sequence BIGINT>>"


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each row's ``text``, append ``end_id`` and split after every ``capacity`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``ids``, as 32-bit
    little-endian integers. A null or empty text gives one chunk containing only the end id. Every row
    is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    ids = token_ids(docs.sparkSession, "text", end_id, tokenizer_file, ID_BYTES)
    tokenised = docs.select("doc_id", ids.alias("all_ids"))
    chunk_bytes = capacity * ID_BYTES
    chunks = F.transform(
        F.sequence(F.lit(1), F.length("all_ids"), F.lit(chunk_bytes)),
        lambda position: F.substring("all_ids", position, chunk_bytes),
    )
    return tokenised.select(
        "doc_id",
        F.expr(f"length(all_ids) div {ID_BYTES}").alias("doc_tokens"),
        F.posexplode_outer(chunks).alias("piece", "ids"),
    ).select(
        "doc_id",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_classes: int = LENGTH_CLASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each chunk ``(doc_id, start, length, ...)`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. For planning,
    lengths are rounded up to at most ``max_classes`` distinct values. Chunks in a class are ranked by
    a seeded hash, so the result is deterministic. Duplicate rows are packed separately, and empty
    input gives empty output. Other columns pass through, unless their names collide with an output
    column. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "length")
    numbered = nest_columns(
        chunks,
        piece=F.monotonically_increasing_id(),
        length=F.col("length"),
        draw=chunk_hash,
    )
    numbered = materialize_to_parquet(numbered, "pieces")

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(numbered.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    lengths, counts = build_length_classes(histogram, max_classes)
    class_by_length = nested_literal(
        np.searchsorted(lengths, np.arange(capacity + 1)).tolist(), "ARRAY<INT>"
    )

    with_class = numbered.drop("row").withColumn(
        "class", class_by_length[F.col("length").cast("int")]
    )
    ordering = Ordering(
        with_class, ["draw", "piece"], by=["class"], size=int(counts.sum())
    )
    ranked = ordering.running(with_class, sums={"rank": F.lit(1)})

    # The number of placements depends only on the number of length classes.
    placements = nested_literal(
        _build_placements(plan_patterns(lengths, counts, capacity)), PLACEMENTS_SCHEMA
    )
    placements = chunks.sparkSession.range(1, numPartitions=1).select(
        F.inline(placements)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    layout = (
        ranked.join(F.broadcast(placements), "class")
        .filter("rank BETWEEN first AND last")
        .withColumn("sequence_id", F.expr("first_sequence + (rank - first) div each"))
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select("piece", "sequence_id", "offset")
    )
    return unnest_columns(numbered.join(layout, "piece"), "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and each chunk's end offset."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_BYTES, padding).alias("ids"),
            F.transform(
                "pieces", lambda chunk: chunk["offset"] + chunk["length"]
            ).alias("ends"),
        )
    )


def _build_placements(plan: list[tuple[np.ndarray, int]]) -> list[dict]:
    """Return the rank range and the number of chunks per sequence for each pattern and length class."""
    placements, last_ranks, first_sequence = [], {}, 0
    for pattern, num_sequences in plan:
        for class_id in np.flatnonzero(pattern).tolist():
            per_sequence = int(pattern[class_id])
            rank_offset = last_ranks.get(class_id, 0)
            last_ranks[class_id] = rank_offset + per_sequence * num_sequences
            rank_range = {"first": rank_offset + 1, "last": last_ranks[class_id]}
            placements.append(
                {
                    "class": class_id,
                    **rank_range,
                    "each": per_sequence,
                    "first_sequence": first_sequence,
                }
            )
        first_sequence += num_sequences
    return placements
