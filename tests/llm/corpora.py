"""Small test corpora. All texts, addresses and numbers are synthetic."""

import os
import random
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_arrow_table, create_df
from trendloom.llm.corpus import TABLE_SCHEMAS
from trendloom.llm.tokens import DEFAULT_TOKENIZER

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row rows size draw number cell rank count copies block bucket node component digest once piece "
    "class first offset ids score spans target values metadata code tile sketch hash _range a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_replacements):
        words[pos] = random_text(1_000 * seed + pos, 2).replace(" ", "")
    return " ".join(words)


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    """Build a row of the ``documents`` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the ``documents`` schema."""
    return create_df(spark, rows, TABLE_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that is not already present."""
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def edge_case_documents() -> list[dict]:
    """Build documents with nulls, blanks, a very long text, duplicate texts, rows and ids, and unusual characters."""
    base_text = random_text(1, 300)
    passage = random_text(2, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Two  words ^ 2^3",
        "a b c d e",
        base_text,
        base_text,
        base_text.upper(),
        replace_random_words(base_text, 1, 1),
        replace_random_words(base_text, 2, 30),
        f"{random_text(3, 40)} {passage}",
        f"{passage}\n{random_text(4, 40)}",
        random_text(5, 40_000),
        "ha " * 3_000,
        "ha " * 200,
        "x" * 5_000,
        "😀 İstanbul ΟΔΟΣ é ́a no break wide\x1cfile\x00nul ﻿中文 it's 'll",
        "before <|endoftext|> after<|startoftext|>",
        "😀 mail ann.lee@mail.example.com or +1 (202) 555-0143, card 4111 1111 1111 1111 from 10.0.0.7",
        *(random_text(seed, 5 + 7 * (seed % 30)) for seed in range(10, 70)),
    ]
    sources = ["web", "web", "books", None, "Äther", "web", "code"]
    rows = [
        document(3 * i - 6, text, sources[i % len(sources)])
        for i, text in enumerate(texts)
    ]
    null_row = dict.fromkeys(rows[0])
    return [
        *rows,
        rows[7],
        rows[30],
        null_row,
        document(None, base_text),
        document(rows[40]["doc_id"], passage),
    ]


def edge_case_embeddings() -> list[dict]:
    """Build embeddings with varying norms, duplicate vectors and ids, and every kind of invalid row."""
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(150, 16)) * rng.uniform(0.2, 3, size=(150, 1))).tolist()
    vectors[60:95] = [vectors[0]] * 35
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf")] * 16,
    ]
    rows = [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    rows += [
        {"vec_id": 200 + 20 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        {"vec_id": None, "embedding": vectors[1]},
        {"vec_id": -20, "embedding": [9.0]},
    ]
    return [*rows, rows[20]]


def edge_case_labels() -> list[dict]:
    """Build labels with nulls, a conflicting label and an unknown document id."""
    rows = [
        {"doc_id": 3 * i - 6, "quality": int(i not in (15, 16, 17))} for i in range(70)
    ]
    edge_cases = [(None, 1), (9, None), (12, 0), (10**12, 1)]
    return rows + [
        {"doc_id": doc_id, "quality": quality} for doc_id, quality in edge_cases
    ]


def write_corpus(data_dir: os.PathLike | str, **tables: list[dict]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of the named public tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Return reference token ids by encoding the whole text directly with the tokenizers library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))
