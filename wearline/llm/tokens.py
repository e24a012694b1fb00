"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wearline.llm.batches import slice_text_batches
from wearline.llm.tables import sanitize_text

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 512
_SEPARATOR = " | "

# Latin-1 letters (unchanged by Unicode normalization) and punctuation that cannot start a special
# token or contraction. Such words are lowercased and looked up separately from their punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*,.:;?'


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``max_tokens``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (token ids packed as little-endian uint32). A null or
    empty text yields a single piece containing ``eos_token_id``. Duplicate rows yield duplicate
    pieces, and empty input yields none. ``passthrough_cols`` are copied to every piece.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library; it is read on the driver and
    broadcast to the executors. Set ``by_word`` if the tokenizer lowercases, drops whitespace, and
    splits on whitespace and between letters and punctuation. Each worker then caches token ids per
    word, which produces the same ids many times faster.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    encode = make_shared_encoder(docs.sparkSession, tokenizer_file, by_word)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _pieces(
                batch.drop_columns("text"),
                encode(batch["text"]),
                max_tokens,
                eos_token_id,
            )

    texts = docs.select(col("doc_id").cast("long"), *passthrough_cols, sanitize_text())
    return texts.mapInArrow(
        tokenize, f"{texts.drop('text').schema.toDDL()}, {_PIECE_SCHEMA}"
    )


def make_shared_encoder(
    spark: SparkSession, tokenizer_file: str, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Broadcast the tokenizer and return a function that encodes texts as packed token ids."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_bytes()}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Cache the encoder in the broadcast value, which each worker reuses across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["file"])
        encoder = broadcast.value["encoder"]
        return encoder.by_word(texts) if by_word else encoder.whole(texts)

    return encode


class _CachingEncoder:
    """A tokenizer with a per-word cache of token ids, stored as bytes."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.separator = self._encode(_SEPARATOR)
        self.known = pa.array([], pa.string()), pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")

        part_tokens = self._remembered(pa.concat_arrays([stems, punctuation]))
        word_tokens = pc.binary_join_element_wise(
            part_tokens[: len(words)], part_tokens[len(words) :], b""
        )
        text_tokens = pa.ListArray.from_arrays(
            word_lists.offsets, word_tokens.take(dict_encoded.indices)
        )
        return pc.binary_join(text_tokens, b"")

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, tokenizing and caching the word on a cache miss."""
        cached_words, cached_ids = (values[:_MAX_CACHED_WORDS] for values in self.known)
        dict_encoded = words.dictionary_encode()
        codes = (
            pc.index_in(cached_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        batches = [
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([cached_ids, *map(self._each, batches)])
        self.known = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices).take(dict_encoded.indices)

    def _each(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, using one tokenizer call unless a word has the separator's id."""
        ids = self._encode(_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""]))
        ends = np.flatnonzero(ids == self.separator) if len(self.separator) == 1 else []
        if len(ends) != len(words):
            return self.whole(words)
        offsets = (
            np.append(0, ends - np.arange(len(ends))).astype(np.int32)
            * _TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _pieces(
    docs: pa.RecordBatch, encoded: pa.Array, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    eos_bytes = np.array(eos_token_id, _TOKEN_ID_DTYPE).tobytes()
    max_bytes = max_tokens * _TOKEN_ID_DTYPE.itemsize
    row_indices, piece_indices, ids = zip(
        *[
            (row_index, piece_index, sequence[start : start + max_bytes])
            for row_index, sequence in enumerate(
                token_bytes + eos_bytes for token_bytes in encoded.to_pylist()
            )
            for piece_index, start in enumerate(range(0, len(sequence), max_bytes))
        ]
    )
    return pa.record_batch(
        {
            **dict(zip(docs.column_names, docs.take(np.array(row_indices)).columns)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": np.array(piece_indices) * max_tokens,
            "length": [len(piece) // _TOKEN_ID_DTYPE.itemsize for piece in ids],
            "ids": pa.array(ids, pa.binary()),
        }
    )
