"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs about 100 times a text's size in memory, so long texts are encoded in overlapping
chunks. Tokens near a chunk boundary may be wrong because they lack context. However, the model
processes one pre-token at a time, so if two chunks start a pre-token at the same character, away
from both their boundaries, the left chunk is correct up to that point and the right one after it.
"""

import os
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    SPACE_AFTER_VISIBLE,
    byte_pair_mask,
    split_texts,
    sizes_to_offsets,
    slice_text_batches,
)
from tillhouse.llm.frames import text_or_empty, repartition_if_small
from tillhouse.llm.memory import map_batches

_WORD_ENDS = SPACE_AFTER_VISIBLE | byte_pair_mask(string.ascii_letters, ".,:;!?\n")
_BLOCK_BYTES = 2 << 20
_MAX_CACHED_FRAGMENTS = 1 << 19
_MAX_CACHED_FRAGMENT_LENGTH = 64
_TEXTS_PER_CALL = 64
# Minimum gap between a splice point and a chunk boundary; widened to fit the longest added token.
_MIN_MARGIN_CHARS = 16


class Token(NamedTuple):
    """A token and its character offset in the full text."""

    start: int
    id: int
    begins_word: bool


class _Chunk:
    """The encoding of ``text[start:end]`` without its surrounding context."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self._encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.ids = self._encoding.ids

    def _position(self, index: int) -> int:
        return self.start + self._encoding.token_to_chars(index)[0]

    def tokens_between(self, low: int, high: int) -> tuple[int, list[Token]]:
        """Return (first index, tokens) for tokens starting in character range ``[low, high)``."""
        indices = range(len(self.ids))
        first, last = (
            bisect_left(indices, bound, key=self._position) for bound in (low, high)
        )
        word_index = self._encoding.token_to_word
        return first, [
            Token(
                self._position(i),
                self.ids[i],
                i > 0 and word_index(i) != word_index(i - 1),
            )
            for i in range(first, last)
        ]


def _find_splice_point(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk at which they can be safely spliced, or ``None``.

    Token ids and offsets must match from a shared pre-token start to the end of the safe range.
    A second pre-token must also start in that span, which proves the first is complete.
    """
    safe_range = right.start + margin, left.end - margin
    left_first, left_tokens = left.tokens_between(*safe_range)
    right_first, right_tokens = right.tokens_between(*safe_range)
    word_starts = 0
    while (
        left_tokens
        and right_tokens
        and (token := left_tokens.pop()) == right_tokens.pop()
    ):
        word_starts += token.begins_word
        if word_starts == 2:
            return left_first + len(left_tokens), right_first + len(right_tokens)
    return None


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in consecutive segments.

    If two chunks do not align, their overlap is doubled until they do. A text with no safe
    boundary is therefore encoded whole rather than split at an unverified point.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = max([_MIN_MARGIN_CHARS, *(len(token.content) for token in added_tokens)])
    left = _Chunk(tokenizer, text, 0, chunk_chars + overlap_chars)
    emit_from = 0
    next_start = chunk_chars
    while left.end < len(text):
        right = _Chunk(tokenizer, text, next_start, left.end + chunk_chars)
        if splice := _find_splice_point(left, right, margin):
            yield left.ids[emit_from : splice[0]]
            left = right
            emit_from = splice[1]
            next_start = right.end - overlap_chars
        else:
            left = _Chunk(tokenizer, text, left.start, 2 * left.end - next_start)
    yield left.ids[emit_from:]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    """Load a tokenizer and its bounded fragment count cache, shared across a worker's tasks."""
    # Each task has one core, so the library's own threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _count_by_text(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    batches = (
        texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL)
    )
    encode = tokenizer.encode_batch_fast
    return [
        len(tokens)
        for batch in batches
        for tokens in encode(batch, add_special_tokens=False)
    ]


def _count_by_fragment(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, int]
) -> np.ndarray:
    """Split texts at word ends and sum the fragments' token counts, encoding only cache misses."""
    fragments, offsets = split_texts(texts, _WORD_ENDS)
    unique_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
    counts = np.array(
        [cache.get(fragment, -1) for fragment in unique_fragments], np.int64
    )
    is_cache_miss = counts < 0
    counts[is_cache_miss] = _count_by_text(
        tokenizer, unique_fragments[is_cache_miss].tolist()
    )
    if len(cache) < _MAX_CACHED_FRAGMENTS:
        new_entries = zip(
            unique_fragments[is_cache_miss], counts[is_cache_miss].tolist()
        )
        cache.update(
            item for item in new_entries if len(item[0]) <= _MAX_CACHED_FRAGMENT_LENGTH
        )
    return np.diff(sizes_to_offsets(counts[fragments.indices.to_numpy()])[offsets])


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 8192,
    overlap_chars: int = 128,
    splits_words: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and ``n_tokens``, as if its text were encoded whole.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that submits the job. No special
    tokens, truncation or padding are applied. Texts longer than ``chunk_chars`` are encoded in
    chunks. Set ``splits_words`` if the tokenizer always ends a pre-token where a space follows a
    visible character, or where a line break or one of ``.,:;!?`` follows a letter. Repeated words
    in shorter texts are then encoded only once.

    Null and empty texts count as 0, duplicate rows are each counted, and other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = _load_tokenizer(definition.value)
        for batch in slice_text_batches(batches, _BLOCK_BYTES):
            texts = batch["text"]
            counts = np.zeros(batch.num_rows, np.int64)
            is_short = pc.utf8_length(texts).to_numpy() <= chunk_chars
            for row in np.flatnonzero(~is_short):
                ids = encode_in_chunks(
                    tokenizer, texts[row].as_py(), chunk_chars, overlap_chars
                )
                counts[row] = sum(map(len, ids))
            if splits_words:
                counts[is_short] = _count_by_fragment(
                    tokenizer, texts.filter(is_short), cache
                )
            else:
                counts[is_short] = _count_by_text(
                    tokenizer, texts.filter(is_short).to_pylist()
                )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sized_df = repartition_if_small(df).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    schema = sized_df.drop("text").withColumn("n_tokens", F.col("n_bytes")).schema
    return map_batches(sized_df, add_token_counts, schema).withColumnRenamed(
        "id", id_column
    )
