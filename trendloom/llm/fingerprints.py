"""Threshold-scaled sketches: every shingle hash below a fixed fraction of the range of hashes.

Whether a hash is kept does not depend on the document (Broder, 1997; Irber et al., 2022). So a sketch
grows with its text, the sketch of a union is the union of the sketches, and the share of one sketch
that lies in another estimates containment, even of a paragraph in a book or in a whole corpus.

A shingle starts at every byte of a text, in lower case and with single spaces between its words. The
sketch of a short text is still too small to estimate from, so :func:`text_containment` and
:func:`text_containment_in` compare all its shingles.

Everything here is a built-in expression or a DataFrame operation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.corpus import WORD_PATTERN
from trendloom.llm.expressions import let
from trendloom.operators.joins import salted_join

SHINGLE_BYTES = 16
SKETCH_FRACTION = 1 / 8
HASH_RANGE = 2**63
# From so many hashes on, an estimate has a standard error of at most 1/16.
MIN_SKETCH_HASHES = 64


def sketch(text: Column | str, fraction: float = SKETCH_FRACTION) -> Column:
    """The distinct kept hashes of a whole text's shingles, ascending.

    A text shorter than a shingle is one shingle. A null or blank text has an empty sketch, and so may
    one of a few words.
    """
    greatest = min(HASH_RANGE, int(fraction * HASH_RANGE)) - 1
    hashes = _shingle_hashes(_normalize_text(text), F.lit(SHINGLE_BYTES))
    return F.sort_array(
        F.array_distinct(F.filter(hashes, lambda value: value <= greatest))
    )


def fingerprint(text: Column | str, text_sketch: Column | str) -> Column:
    """A text's sketch, or all its hashes if none was kept. Only a null or blank text has none."""
    return F.coalesce(
        F.when(F.size(text_sketch) == 0, sketch(text, fraction=1)), text_sketch
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has, from their sketches.

    An empty sketch tells nothing about its text, and gives null.
    """
    return F.try_divide(F.size(F.array_intersect(whole, part)), F.size(part))


def text_containment(
    part: Column | str,
    whole: Column | str,
    part_sketch: Column | str,
    whole_sketch: Column | str,
) -> Column:
    """The share of the shingles of the text ``part`` that occur in the text ``whole``, at any length.

    It is estimated from their sketches if that of ``part`` has enough hashes, and is otherwise exact.
    A null or blank text gives 1 against another such text, and 0 against any other.
    """

    def exact(small: Column) -> Column:
        width = _shingle_width(small)
        hashes = F.array_distinct(_shingle_hashes(small, width))
        share = let(
            hashes,
            lambda own: containment(
                own, _shingle_hashes(_normalize_text(whole), width)
            ),
        )
        return F.when(width > 0, share).otherwise(
            (F.length(_normalize_text(whole)) == 0).cast("double")
        )

    estimate = F.when(
        F.size(part_sketch) >= MIN_SKETCH_HASHES, containment(part_sketch, whole_sketch)
    )
    return estimate.otherwise(let(_normalize_text(part), exact))


def merge(left: Column | str, right: Column | str) -> Column:
    """The sketch of the shingles of two texts together."""
    return F.sort_array(F.array_union(left, right))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches_by_group(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``sketch`` column within each group, as one row per ``hash``, so groups may be huge."""
    return sketches.select(*by, F.explode("sketch").alias("hash")).distinct()


def corpus_sketch_containment(sketches: DataFrame, merged: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the ``containment`` of its ``sketch`` in the hashes of ``merged``.

    An empty or null sketch gives null. Rows of one id are pooled, and other columns are ignored.
    """
    known = merged.select("hash").distinct().withColumn("found", F.lit(1.0))
    hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    share = F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    return salted_join(hashes, known, ["hash"], "left").groupBy("doc_id").agg(share)


def corpus_text_containment(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the ``containment`` of its ``text`` in the texts of ``corpus``.

    Texts with too few hashes are looked up exactly, which hashes the corpus once for each width that
    their shingles have. A null or blank text gives 0. Rows of one id are pooled, and other columns are
    ignored.
    """
    probes = docs.select("doc_id", "text", sketch("text").alias("sketch"))
    is_short = F.size("sketch") < MIN_SKETCH_HASHES
    short = probes.filter(is_short).select(
        "text", sketch("text", fraction=1).alias("sketch")
    )
    # At most SHINGLE_BYTES rows.
    widths = short.select(
        _shingle_width(_normalize_text("text")).alias("width")
    ).distinct()
    every_hash = F.array_distinct(_shingle_hashes(F.col("bytes"), F.col("width")))
    found = (
        corpus.select(_normalize_text("text").alias("bytes"))
        .crossJoin(F.broadcast(widths.filter("width > 0")))
        .select(F.explode(every_hash).alias("hash"))
        .join(merge_sketches_by_group(short), "hash", "left_semi")
    )
    known = merge_sketches_by_group(
        corpus.select(sketch("text").alias("sketch"))
    ).union(found)
    hashes = F.when(is_short, sketch("text", fraction=1)).otherwise(F.col("sketch"))
    return corpus_sketch_containment(probes.withColumn("sketch", hashes), known).fillna(
        0.0, ["containment"]
    )


def _normalize_text(text: Column | str) -> Column:
    """A text as bytes, since finding each character of a UTF-8 string would take quadratic time."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return F.array_join(words, " ").cast("binary")


def _shingle_width(normalized: Column) -> Column:
    return F.least(F.length(normalized), F.lit(SHINGLE_BYTES))


def _shingle_hashes(normalized: Column, width: Column) -> Column:
    def hashes(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(data) - width + 1, F.lit(1)))
        return F.transform(
            F.when(F.length(data) > 0, starts).otherwise(F.array()),
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.substring(data, start, width)), 1
            ),
        )

    return let(normalized, hashes)
