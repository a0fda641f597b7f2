"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All but the last return the ``documents`` columns and ignore any
others. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm import mixing, packing, pii, queries
from trendloom.llm.corpus import read_corpus, materialize_to_parquet, write_wide_parquet
from trendloom.llm.near_duplicates import drop_near_duplicates
from trendloom.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5, treating null text as empty. Keep all if there are no labels."""
    scored_df = queries.score_standard_quality(
        docs, read_corpus(spark, sf_dir, "labels")
    )
    return scored_df.filter("score >= 0.5").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one lowest-id row per group.

    Rows with no words or a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text are unchanged."""
    redacted_df = pii.redact_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its target weight."""
    mixed_df = queries.build_standard_mix(docs.select(*DOCUMENT_COLUMNS))
    return mixing.expand_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, including duplicates, with token ``ids`` and sequence positions."""
    return packing.pack_chunks(queries.build_standard_chunks(docs)).select(
        *queries.CHUNK_COLUMNS, "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences to a new Parquet folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(SparkSession.getActiveSession() or build_session(), args.data)
    write_wide_parquet(
        packing.assemble_sequences(chunks_df, queries.PACKING_END_ID),
        args.output,
        "zstd",
    )


if __name__ == "__main__":
    main()
