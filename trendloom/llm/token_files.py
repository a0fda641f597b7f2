"""Flat token files: little-endian token ids with an end id after each document, and no index.

To count the tokens per document, files are split into blocks at fixed offsets, and each block is
scanned for end ids independently. A prefix scan over each file's blocks then gives every block the
number of preceding documents and the end offset of the last one, which may be many blocks earlier.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.corpus import estimate_num_partitions
from trendloom.llm.tokens import token_ids
from trendloom.operators.ordering import Ordering
from trendloom.session import checkpoint
from trendloom.sources.files import escape_glob

BLOCK_TOKENS = 2**21

SCANNED_BLOCK_SCHEMA = (
    "file STRING, first BIGINT, ends ARRAY<INT>, is_cut_short BOOLEAN"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    tokenizer_file: str | None = None,
) -> None:
    """Tokenize ``text`` and write it to a new directory, one flat file per partition, in row order.

    ``end_id`` should be a special token so that no text encodes to it. Null text is treated as empty.
    """
    ids = token_ids(
        docs.sparkSession, "text", None, tokenizer_file, id_bytes, literal_specials=True
    )
    # The text writer copies bytes unchanged. Latin-1 allows arbitrary bytes as the line separator.
    separator = end_id.to_bytes(id_bytes, "little").decode("latin-1")
    docs.select(ids.cast("string")).write.option("encoding", "ISO-8859-1").text(
        path, "none", separator
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the flat token files at ``path``, which may be of any size.

    Returns ``file``, ``doc_no`` (0-based within the file), ``start`` (token offset in the file),
    ``n_tokens`` (including the end id) and ``terminated``. Two consecutive end ids delimit an empty
    document of one token. Ids after a file's last end id form an unterminated document. An empty
    file or directory yields no rows, and a file that ends with a partial id raises ``ValueError``.

    Blocks are read through pyarrow's file systems, which must support the URI scheme of ``path``.
    """
    files = spark.read.load(escape_glob(path), "binaryFile").select("path", "length")
    path_if_truncated = F.when(F.col("length") % id_bytes != 0, F.col("path"))
    total_bytes, truncated_path = files.agg(
        F.zeroifnull(F.sum("length")), F.min(path_if_truncated)
    ).first()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold a whole number of {id_bytes}-byte ids"
        )

    block_offsets = F.sequence(
        F.lit(0), F.expr(f"length div {id_bytes} - 1"), F.lit(block_tokens)
    )
    blocks = files.filter("length > 0").select(
        "path", F.explode(block_offsets).alias("first")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _scan_block(
                    block["path"], block["first"], block_tokens, end_id, id_bytes
                )

    blocks = blocks.repartition(
        estimate_num_partitions(spark, total_bytes // id_bytes, total_bytes),
        "path",
        "first",
    )
    return _resolve_document_boundaries(
        checkpoint(blocks.mapInArrow(scan_partition, SCANNED_BLOCK_SCHEMA))
    )


def _scan_block(
    file: str, offset: int, block_tokens: int, end_id: int, id_bytes: int
) -> pa.RecordBatch:
    """Find document end offsets relative to the block start. End of file also ends a document."""
    filesystem, path = FileSystem.from_uri(quote(file, safe=":/@"))
    with filesystem.open_input_file(path) as source:
        ids = np.frombuffer(
            source.read_at(block_tokens * id_bytes, offset * id_bytes), f"<u{id_bytes}"
        )
        is_unterminated = (offset + len(ids)) * id_bytes == source.size() and int(
            ids[-1]
        ) != end_id
    is_end = ids == end_id
    is_end[-1] |= is_unterminated
    ends = np.flatnonzero(is_end).astype(np.int32) + 1
    return pa.record_batch(
        {
            "file": [file],
            "first": [offset],
            "ends": [ends],
            "is_cut_short": [is_unterminated],
        }
    )


def _resolve_document_boundaries(scanned_blocks: DataFrame) -> DataFrame:
    """Convert per-block end offsets to one row per document. Blocks with no ends are mid-document."""
    blocks = scanned_blocks.filter(F.size("ends") > 0)
    block_offset = F.col("first")
    ends = F.col("ends")
    doc_index = F.col("n")
    blocks = Ordering(blocks, ["first"], by=["file"]).running(
        blocks,
        sums={"docs_so_far": F.size(ends)},
        previous={"open_since": block_offset + F.element_at(ends, -1)},
    )
    documents = F.transform(
        ends,
        lambda end, i: F.struct(
            F.coalesce(block_offset + F.get(ends, i - 1), "open_since", F.lit(0)).alias(
                "start"
            ),
            (block_offset + end).alias("stop"),
        ),
    )
    return blocks.select(
        "file",
        "docs_so_far",
        "is_cut_short",
        F.size(ends).alias("docs"),
        F.posexplode(documents).alias("n", "document"),
    ).select(
        "file",
        (F.col("docs_so_far") - F.col("docs") + doc_index).alias("doc_no"),
        "document.start",
        F.expr("document.stop - document.start").alias("n_tokens"),
        (~F.col("is_cut_short") | (doc_index < F.col("docs") - 1)).alias("terminated"),
    )
