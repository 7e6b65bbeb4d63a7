"""Byte-level BPE implemented with Spark expressions.

Merges are applied to a word's bytes with higher-order functions and a constant map of ranks.
Decoding concatenates binary pieces. Python only handles pre-tokenization.

Merging is expensive, so it runs on distinct words. Words that recur across the corpus are encoded
once and cached in a size-limited lexicon, which tasks read from shared storage via ``pyarrow.fs``.
Other words are encoded once per block of documents. Texts and token ids are never shuffled.
"""

import base64
import heapq
import json
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SPACE_AFTER_VISIBLE,
    byte_pair_mask,
    split_texts,
    sizes_to_offsets,
    ragged_range,
    slice_text_batches,
)
from tillhouse.llm.frames import (
    concat_bytes,
    freeing_shuffles,
    let,
    text_or_empty,
    repartition_if_small,
)
from tillhouse.llm.memory import map_batches, release_memory
from tillhouse.llm.zip_directory import resolve_filesystem
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize, new_scratch_path, scratch_scope

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# No GPT2_PATTERN match spans these byte pairs, and a _GPT2_PLAIN_WORD is always a single match.
_GPT2_BOUNDARIES = SPACE_AFTER_VISIBLE | byte_pair_mask(
    string.ascii_letters, string.digits + string.punctuation + string.whitespace
)
_GPT2_PLAIN_WORD = r"^ ?\pL+$"

# The merge expression is quadratic in word length, so longer words are merged with a heap.
LONGEST_FOLDED_WORD_CHARS = 256

_BLOCK_BYTES = 4 << 20
_RANK_BUCKETS = 16_381
_LEXICON = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})

# During merging, each piece is packed into a long. From high bits to low: the rank of its merge
# with the next piece, its position in the word, and its token id.
_ID_BITS, _RANK_SHIFT = 24, 39
_NO_ID = (1 << _ID_BITS) - 1
_POSITION_MASK = (1 << _RANK_SHIFT) - (1 << _ID_BITS)


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings mapped to their ranks (also their token ids), and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if not all(0 <= rank < _NO_ID for rank in self.ranks.values()):
            raise ValueError(f"ranks must be from 0 to {_NO_ID - 1}")

    @classmethod
    def read(cls, rank_file: str, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64 byte string and its rank per line."""
        fields = Path(rank_file).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, merged_rank)`` for every valid merge."""
        for piece, rank in self.ranks.items():
            for split in range(1, len(piece)):
                if piece[:split] in self.ranks and piece[split:] in self.ranks:
                    yield self.ranks[piece[:split]], self.ranks[piece[split:]], rank


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lexicon_bytes: int = 24 << 20,
) -> DataFrame:
    """Return each row's integer id and the ``token_ids`` of its full text, without special tokens.

    The lexicon caches the most common words, up to ``lexicon_bytes`` of word text; its size does
    not affect results. On equal ranks, the leftmost pair merges first. Null and empty texts produce
    no tokens, duplicate rows are preserved, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    ranks = sc.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern
    columns = F.col(id_column).cast("long").alias("id"), text_or_empty(
        text_column
    ).alias("text")
    texts = repartition_if_small(docs.select(*columns))
    rank_map = _rank_map(docs.sparkSession, vocabulary)
    release_memory()
    lexicon_path = _write_lexicon(texts, vocabulary, ranks, rank_map, lexicon_bytes)

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _read_lexicon(lexicon_path, ranks.value)
        release_memory()
        for block in slice_text_batches(batches, _BLOCK_BYTES):
            words, word_indices = _split_words(block["text"], pattern, ranks)
            matches = pc.index_in(lexicon["word"], words)
            lexicon_idx = np.full(len(words), -1)
            lexicon_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
                matches.is_valid()
            )
            ids = (
                lexicon["ids"]
                .take(pa.array(lexicon_idx, mask=lexicon_idx < 0))
                .combine_chunks()
            )
            documents = pa.StructArray.from_arrays(
                [block["id"], word_indices], ["id", "usage"]
            )
            lists = [
                pa.ListArray.from_arrays([0, len(x)], x)
                for x in (words, ids, documents)
            ]
            yield pa.record_batch(lists, ["words", "ids", "documents"])

    def fill_cache_misses(encode_word: Callable[[Column], Column]) -> Column:
        return F.zip_with(
            "ids", "words", lambda ids, word: F.coalesce(ids, encode_word(word))
        )

    def assemble_document(document: Column, ids_by_word: Column) -> Column:
        token_ids = F.flatten(
            F.transform(document["usage"], lambda index: ids_by_word[index])
        )
        return F.struct(document["id"].alias(id_column), token_ids.alias("token_ids"))

    blocks = map_batches(
        texts,
        look_up_words,
        "words array<binary>, ids array<array<int>>,"
        "documents array<struct<id: long, usage: array<int>>>",
    )
    encoded = let(
        _with_word_encoder(vocabulary, fill_cache_misses),
        lambda ids_by_word: F.transform(
            "documents", lambda doc: assemble_document(doc, ids_by_word)
        ),
    )
    return blocks.withColumn("rank_map", rank_map).select(F.inline(encoded))


def decode(
    token_ids: Column | str, vocabulary: Vocabulary, pieces: str | None = None
) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error.

    ``pieces`` may name a ``piece_table`` column, which keeps the vocabulary out of the query plan.
    """
    table = (
        F.col(pieces)
        if pieces
        else _parse_pieces(F.lit(_serialize_vocabulary(vocabulary)))
    )
    return _concat_pieces(token_ids, table)


def piece_table(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Return the vocabulary's pieces indexed by id, as a constant column to add for ``decode``."""
    return _subquery_constant(spark, _serialize_vocabulary(vocabulary), _parse_pieces)


def pack_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the format data loaders expect."""
    packed = {rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()}
    return _concat_pieces(token_ids, _parse_pieces(F.lit(_pieces_as_json(packed))))


def _subquery_constant(
    spark: SparkSession, text: str, parse: Callable[[Column], Column]
) -> Column:
    """Parse a large constant from text in a scalar subquery. Add it as a column before using it.

    A literal would be inlined in every query plan description, and Spark keeps those in memory
    long after the query has finished.
    """
    text_df = create_lookup_table(spark, [(text,)], "text string")
    return text_df.select(parse(F.col("text")).alias("constant")).scalar()


def _serialize_vocabulary(vocabulary: Vocabulary) -> str:
    return _pieces_as_json({rank: piece for piece, rank in vocabulary.ranks.items()})


def _pieces_as_json(pieces: dict[int, bytes]) -> str:
    by_id = [None] * (max(pieces) + 1)
    for token_id, piece in pieces.items():
        by_id[token_id] = base64.b64encode(piece).decode()
    return json.dumps(by_id, separators=(",", ":"))


def _parse_pieces(text: Column) -> Column:
    return F.from_json(text, "array<binary>").cast("array<string>")


def _concat_pieces(token_ids: Column | str, table: Column) -> Column:
    error = F.raise_error("a token id is not in the vocabulary")

    def concat(pieces: Column) -> Column:
        return concat_bytes(
            F.transform(token_ids, lambda i: F.coalesce(F.get(pieces, i), error))
        )

    return let(table, concat)


def _rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a lookup of merge ranks, keyed by the pair of token ids.

    Spark map lookups are linear scans, so entries are bucketed into an array of small maps by key
    modulo the bucket count.
    """
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for left, right, rank in vocabulary.merges():
        key = (left << _ID_BITS) + right
        buckets[key % _RANK_BUCKETS][key] = rank
    return _subquery_constant(
        spark,
        json.dumps(buckets, separators=(",", ":")),
        lambda text: F.from_json(text, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        ),
    )


def _with_word_encoder(
    vocabulary: Vocabulary, body: Callable[[Callable], Column]
) -> Column:
    """Call ``body`` with a function that encodes a binary word as token ids.

    The DataFrame must have the vocabulary's ``rank_map`` as a column.
    """
    byte_ranks = [vocabulary.ranks[bytes([byte])] for byte in range(256)]
    byte_ids = F.from_json(F.lit(json.dumps(byte_ranks)), "array<long>")

    def encode_word(buckets: Column, word: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            key = F.shiftleft(left, _ID_BITS).bitwiseOR(right)
            return buckets[(key % _RANK_BUCKETS).cast("int")][key]

        # Latin-1 maps each byte to one character whose code point equals the byte value.
        characters = F.split(F.decode(word, "ISO-8859-1"), "")
        return _apply_merges(
            F.transform(characters, lambda c: byte_ids[F.ascii(c)]), get_rank
        )

    return let(
        F.col("rank_map"), lambda buckets: body(lambda word: encode_word(buckets, word))
    )


def _apply_merges(
    byte_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges in rank order to a word's byte ids.

    The minimum packed value is the leftmost piece with the lowest merge rank. Each step merges it
    with the next piece and ranks the two new pairs. Both ends are padded with ``_NO_ID`` sentinels.
    """
    no_id = F.lit(_NO_ID).cast("long")

    def pack_piece(position: Column, token_id: Column, next_id: Column) -> Column:
        rank = F.coalesce(get_rank(token_id, next_id), no_id)
        return F.shiftleft(rank, _RANK_SHIFT).bitwiseOR(position).bitwiseOR(token_id)

    def init_pieces(ids: Column) -> Column:
        def pack_byte(token_id: Column, index: Column) -> Column:
            return pack_piece(
                F.shiftleft(index.cast("long"), _ID_BITS),
                token_id,
                F.get(ids, index + 1),
            )

        return F.transform(ids, pack_byte)

    def merge_pair(pieces: Column, best: Column) -> Column:
        merged_id = F.shiftright(best, _RANK_SHIFT)

        def splice(index: Column) -> Column:
            before = pieces[index - 1]
            after = pieces[index + 2]
            updated = F.array(
                pack_piece(
                    before.bitwiseAND(_POSITION_MASK),
                    before.bitwiseAND(no_id),
                    merged_id,
                ),
                pack_piece(
                    best.bitwiseAND(_POSITION_MASK), merged_id, after.bitwiseAND(no_id)
                ),
            )
            tail = F.slice(pieces, index + 3, F.size(pieces))
            return F.concat(F.slice(pieces, 1, index - 1), updated, tail)

        index = F.array_position(pieces, best).cast("int") - 1
        return F.when(merged_id == no_id, pieces).otherwise(let(index, splice))

    def unpack_ids(pieces: Column) -> Column:
        inner = F.slice(pieces, 2, F.size(pieces) - 2)
        return F.transform(inner, lambda piece: piece.bitwiseAND(no_id).cast("int"))

    def merge_all(ids: Column) -> Column:
        return F.aggregate(
            ids,
            let(F.concat(F.array(no_id), ids, F.array(no_id)), init_pieces),
            lambda pieces, _: let(
                F.array_min(pieces), lambda best: merge_pair(pieces, best)
            ),
            unpack_ids,
        )

    return let(byte_ids, merge_all)


def _write_lexicon(
    texts: DataFrame,
    vocabulary: Vocabulary,
    ranks: Broadcast,
    rank_map: Column,
    lexicon_bytes: int,
) -> str:
    """Write the words found in the most blocks (at least two) with their ids; return the path."""
    spark = texts.sparkSession
    pattern = vocabulary.pattern

    def get_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in slice_text_batches(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"word": _split_words(block["text"], pattern, ranks)[0]}
            )

    counts = (
        map_batches(texts, get_distinct_words, "word binary").groupBy("word").count()
    )
    # Log-scale bucketing gives at most 252 frequency levels, regardless of corpus size.
    level = F.floor(4 * F.log2("count")).alias("level")
    path = new_scratch_path(spark)
    with freeing_shuffles(spark), scratch_scope(spark):
        recurring = materialize(counts.filter(F.col("count") > 1).select("word", level))
        sizes = sorted(
            recurring.groupBy("level").agg(F.sum(F.length("word"))).collect()
        )
        while sum(size for _, size in sizes) > lexicon_bytes:
            sizes.pop(0)
        selected = recurring.filter(F.col("level").isin([row.level for row in sizes]))
        ids = _with_word_encoder(
            vocabulary, lambda encode_word: encode_word(F.col("word"))
        )
        repartitioned = selected.repartition(spark.sparkContext.defaultParallelism)
        repartitioned.withColumn("rank_map", rank_map).select(
            "word", ids.alias("ids")
        ).write.parquet(path)
    return path


def _read_lexicon(path: str, ranks: dict[bytes, int]) -> pa.Table:
    """Read the lexicon and add each vocabulary piece as one token, overriding its merge result."""
    filesystem, directory = resolve_filesystem(path)
    cached = pq.read_table(
        directory, filesystem=filesystem, schema=_LEXICON, use_threads=False
    )
    pieces = pa.table(
        [list(ranks), [[rank] for rank in ranks.values()]], schema=_LEXICON
    )
    cached = cached.filter(pc.invert(pc.is_in(cached["word"], pieces["word"])))
    return pa.concat_tables([pieces, cached]).combine_chunks()


def _split_words(
    texts: pa.Array, pattern: str, ranks: Broadcast
) -> tuple[pa.Array, pa.ListArray]:
    """Pre-tokenize texts, returning the distinct words and each text as a list of word indices."""
    if pattern == GPT2_PATTERN:
        fragments, offsets = split_texts(texts, _GPT2_BOUNDARIES)
        is_plain = pc.match_substring_regex(fragments.dictionary, _GPT2_PLAIN_WORD)
        is_short = pc.less_equal(
            pc.binary_length(fragments.dictionary), LONGEST_FOLDED_WORD_CHARS
        )
        is_word = np.asarray(pc.and_(is_plain, is_short))
    else:
        fragments = texts.dictionary_encode()
        offsets = np.arange(len(texts) + 1)
        is_word = np.zeros(len(fragments.dictionary), bool)
    compiled = regex.compile(pattern)

    def split_fragment(fragment: str) -> list[str | bytes]:
        words = []
        for match in compiled.finditer(fragment):
            if len(word := match[0]) > LONGEST_FOLDED_WORD_CHARS:
                words += _tokenize_long_word(word.encode(), ranks.value)
            elif word:
                words.append(word)
        return words

    plain_words = fragments.dictionary.filter(is_word).cast(pa.binary())
    remaining = fragments.dictionary.filter(~is_word).to_pylist()
    word_lists = pa.concat_arrays(
        [
            pa.ListArray.from_arrays(
                np.arange(len(plain_words) + 1, dtype=np.int32), plain_words
            ),
            pa.array(
                [split_fragment(fragment) for fragment in remaining],
                pa.list_(pa.binary()),
            ),
        ]
    )
    words = word_lists.flatten().dictionary_encode()
    list_offsets = word_lists.offsets.to_numpy()
    fragment_to_list = (
        np.where(is_word, np.cumsum(is_word), len(plain_words) + np.cumsum(~is_word))
        - 1
    )
    list_indices = fragment_to_list[fragments.indices.to_numpy()]
    sizes = np.diff(list_offsets)[list_indices]
    word_indices = words.indices.take(ragged_range(list_offsets[list_indices], sizes))
    text_offsets = sizes_to_offsets(sizes)[offsets].astype(np.int32)
    return words.dictionary, pa.ListArray.from_arrays(text_offsets, word_indices)


def _tokenize_long_word(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Split a word into the same vocabulary pieces as the Spark encoder, in O(n log n)."""
    if word in ranks:
        return [word]
    size = len(word)
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            push_pair(previous[start])
            push_pair(start)
    return [word[start:end] for start, end in enumerate(ends) if end]
