"""Detect and redact PII: permissive patterns find candidate spans, and boosted trees classify them.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are always
accepted. Any other candidate is scored by the trees on format and context features, and accepted if
its calibrated probability reaches the threshold for its kind.

Detection and redaction use only built-in row-level expressions: no Python on executors, and no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, nested_literal, sigmoid
from trendloom.llm import pii_candidates as candidates
from trendloom.llm.boosting import BoostedTrees, calibrate, fit_trees, probability
from trendloom.llm.corpus import text_or_empty
from trendloom.llm.expressions import let, prefix_scan
from trendloom.llm.pii_candidates import PII_KINDS
from trendloom.llm.pii_examples import generate_labelled_examples

SAMPLE_CANDIDATES = 50_000
# One in this many candidates is held out from training, for calibration and threshold selection.
HOLDOUT_MODULUS = 3
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)

SPANS_SCHEMA = "ARRAY<STRUCT<start INT, end INT, kind STRING, certain BOOLEAN, probability DOUBLE>>"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, the linear calibration of their margins, and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, match: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return sigmoid(
            self.slope * let(candidates.features(match), self.trees.margin)
            + self.intercept
        )


def fit_detector(
    labelled: DataFrame,
    precision: float = 0.95,
    sample_candidates: int = SAMPLE_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> PiiDetector:
    """Train on rows of ``text`` and ground-truth ``spans``, structs of ``start``, ``end`` and ``kind``.

    A candidate is labelled positive if it overlaps a ground-truth span of the same kind. At most
    ``sample_candidates`` are used. A kind's threshold is the lowest of ``THRESHOLDS`` at which held-out
    candidates reach ``precision``, falling back to the highest. Raises ``ValueError`` if the texts
    contain too few candidates to train on.
    """
    match = F.col("match")
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == match["kind"])
        & (span["start"] < match["end"])
        & (match["start"] < span["end"]),
    )
    candidate_match = F.explode(
        candidates.find_matches(text_or_empty(), candidates.CANDIDATE_PATTERNS)
    )
    sample = (
        labelled.select("spans", candidate_match.alias("match"))
        .orderBy(F.xxhash64(F.lit(seed), match))
        .limit(sample_candidates)
        .select(
            match["kind"],
            candidates.features(match),
            F.coalesce(is_positive, F.lit(False)),
        )
        .collect()
    )
    if len(sample) < HOLDOUT_MODULUS:
        raise ValueError(f"the labelled texts hold only {len(sample)} candidates")
    kinds, features, labels = map(np.array, zip(*sample))

    is_held_out = np.arange(len(labels)) % HOLDOUT_MODULUS == 0
    trees = fit_trees(features[~is_held_out], labels[~is_held_out])
    kinds, labels = kinds[is_held_out], labels[is_held_out]
    margins = trees.margins(features[is_held_out])
    slope, intercept = calibrate(margins, labels)
    probabilities = probability(slope * margins + intercept)

    def select_threshold(kind: str) -> float:
        for threshold in THRESHOLDS:
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if accepted_labels.sum() >= precision * len(accepted_labels):
                break
        return threshold

    return PiiDetector(
        trees, slope, intercept, {kind: select_threshold(kind) for kind in PII_KINDS}
    )


def default_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on synthetic sentences. Training on your own labelled texts gives better results."""
    return fit_detector(generate_labelled_examples(spark))


def find_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Add the PII ``spans`` found in each row's full ``text``, replacing any column of that name.

    A span has ``start`` and ``end`` in code points (end exclusive), a ``kind``, a ``certain`` flag for
    strict format matches, and a ``probability``. Spans are sorted by start, then in ``PII_KINDS`` order.
    They may overlap, but an uncertain span is never nested within another span. Null is treated as
    empty text, and each row is searched independently.
    """
    detector = detector or default_detector(docs.sparkSession)
    return docs.withColumn("spans", _detect_spans(F.col("text"), detector))


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans collapse into the placeholder of the first span. Texts without spans, including
    nulls, are unchanged, as are all other columns.
    """
    detector = detector or default_detector(docs.sparkSession)
    return docs.withColumn(
        "text", redact_spans("text", _detect_spans(F.col("text"), detector))
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace ``spans`` in ``text`` with placeholders."""

    def replace_spans(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        parts = F.transform(
            sorted_spans,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.concat(
                    slice_text(max_ends[i], span["start"]),
                    F.format_string("[%S]", span["kind"]),
                ),
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.element_at(max_ends, -1), F.size(characters)),
        )

    def redact(sorted_spans: Column) -> Column:
        redacted = let(
            F.split(text, ""),
            lambda chars: let(
                _covered(sorted_spans),
                lambda max_ends: replace_spans(chars, sorted_spans, max_ends),
            ),
        )
        return F.coalesce(F.when(F.size(sorted_spans) > 0, redacted), text)

    return let(_sort_by_start_and_length(spans), redact)


def _detect_spans(text: Column, detector: PiiDetector) -> Column:
    thresholds = nested_literal(detector.thresholds, "MAP<STRING, DOUBLE>")

    def build_span(match: Column, certain: bool, score: Column) -> Column:
        match_fields = (match[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(
            *match_fields, F.lit(certain).alias("certain"), score.alias("probability")
        )

    valid_matches = F.filter(
        candidates.find_matches(text, candidates.STRICT_PATTERNS), candidates.is_valid
    )
    scored_spans = F.transform(
        candidates.find_matches(text, candidates.CANDIDATE_PATTERNS),
        lambda match: build_span(match, False, detector.probability(match)),
    )
    spans = F.concat(
        F.transform(valid_matches, lambda match: build_span(match, True, F.lit(1.0))),
        F.filter(
            scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
        ),
    )
    spans = _sort_spans_by(
        _drop_nested_spans(spans),
        lambda span: (
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
        ),
    )
    may_match = text.rlike("[0-9]") | text.rlike(candidates.EMAIL_HINT_PATTERN)
    return F.when(may_match, spans).otherwise(F.array().cast(SPANS_SCHEMA))


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        _sort_by_start_and_length(spans),
        lambda sorted_spans: let(
            _covered(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        ),
    )


def _sort_by_start_and_length(spans: Column | str) -> Column:
    return _sort_spans_by(
        spans,
        lambda span: (
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ),
    )


def _covered(sorted_spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(sorted_spans["end"], F.greatest)


def _sort_spans_by(
    spans: Column | str, key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    return F.sort_array(keyed)["span"]
