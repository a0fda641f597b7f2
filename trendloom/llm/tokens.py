"""Text tokenization. Each text's ids are packed into one binary value of little-endian unsigned integers."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendloom.llm.arrays import slice_by_bytes, pack_binary, split_words, unpack_binary

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_FORMATS = {2: "H", 4: "I"}

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_BATCH = 128
# A rare single-token word, used as a delimiter when encoding multiple words in one call.
WORD_SEPARATOR = b" ^ "
SPACING_PROBE = " It's 42,  words;\tand\n\nmore (Wörter) \r\n. "


def token_ids(
    spark: SparkSession,
    text: Column | str,
    end_id: int | None,
    tokenizer_file: str | None = None,
    id_bytes: int = 4,
    literal_specials: bool = False,
) -> Column:
    """Tokenize each text without truncation and append ``end_id`` if given. Null is treated as empty.

    ``tokenizer_file`` uses the tokenizers library format and is broadcast to the executors. It
    defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. An id that overflows ``id_bytes``
    fails the job. With ``literal_specials``, special token strings are encoded as ordinary text.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    id_format = ID_FORMATS[id_bytes]
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(
                state["definition"], end_id, id_format, literal_specials
            )
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield state["encoder"].encode(texts[chunk])

    return tokenize(text)


class _Encoder:
    """Encodes texts as token ids. If the tokenizer drops whitespace, each distinct word is encoded once."""

    def __init__(
        self,
        definition: str,
        end_id: int | None,
        id_format: str,
        literal_specials: bool,
    ) -> None:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = literal_specials
        self.id_format = id_format
        self.end = b"" if end_id is None else struct.pack(f"<{id_format}", end_id)
        self.known: dict[bytes, bytes] = {}
        probe = SPACING_PROBE.encode()
        drops_whitespace = self._encode_each([probe]) == [
            b"".join(self._encode_each(probe.split()))
        ]
        self.divider = np.frombuffer(
            self._encode_each([WORD_SEPARATOR])[0], f"<{id_format}"
        )
        self.by_word = drops_whitespace and len(self.divider) == 1

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
            return pa.array(
                [ids + self.end for ids in self._encode_each(raw_texts)], pa.binary()
            )
        words = split_words(texts)
        lookup = pa.array(
            [*self._encode_words(words.vocabulary), self.end], pa.binary()
        )
        content, offsets = unpack_binary(
            lookup.take(np.insert(words.ids, words.offsets[1:], len(lookup) - 1))
        )
        return pack_binary(
            content, offsets[words.offsets + np.arange(len(words.offsets))]
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_joined([words[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if (
                len(self.known) < WORD_CACHE_SIZE
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self.known[words[i]] = ids
        return encoded

    def _encode_joined(self, words: list[bytes]) -> Iterator[bytes]:
        id_bytes = self.divider.itemsize
        for offset in range(0, len(words), WORDS_PER_BATCH):
            batch = words[offset : offset + WORDS_PER_BATCH]
            (ids,) = self._encode_each([WORD_SEPARATOR.join([*batch, b""])])
            is_separator = np.frombuffer(ids, self.divider.dtype) == self.divider
            ends = (id_bytes * np.flatnonzero(is_separator)).tolist()
            if len(ends) == len(batch):
                yield from [
                    ids[start + id_bytes : end]
                    for start, end in zip([-id_bytes, *ends], ends)
                ]
            else:
                yield from self._encode_each(batch)

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}{self.id_format}", *encoding.ids)
            for encoding in encodings
        ]
