"""Byte-level BPE using the ranks in a ``.tiktoken`` file, with merges applied by Spark's higher-order functions.

Encoding runs in one stage without a shuffle. Each task splits its texts into words and dictionary-encodes them,
Spark folds the ranked merges over the bytes of every word that is new to the task, and the task then concatenates
the words' token ids. Joining every occurrence to one corpus-wide dictionary would fold fewer words, but would
shuffle several times the size of the corpus.
"""

from __future__ import annotations

import base64
import heapq
import json
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    shiftright,
    transform,
    when,
)

from periodgrid.llm.columns import let, text_or_empty
from periodgrid.llm.word_split import WordSplitter, too_new_for_tiktoken
from periodgrid.llm.workers import (
    ddl_to_arrow_schema,
    map_batches,
    map_rows,
    set_if_unset,
)

# Pre-tokenization regex of the public byte-level vocabularies; merges never cross a word boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The fold is quadratic in word length, so longer words use a heap-based merge that gives the same result.
MAX_FOLD_WORD_BYTES = 256
# Target input size per task, unless cores would sit idle. Larger tasks have a higher dictionary hit rate.
BYTES_PER_TASK = 128 << 20
# A task resets its word dictionary once it uses about this much memory.
DICTIONARY_BYTES = 160 << 20
BYTES_PER_ENTRY = 120
# The fold packs each piece into a long: token id in the low bits, rank of its merge with the next piece in the high bits.
ID_BITS = 32
NO_MERGE = 1 << 62
HASH_MULTIPLIER = 40_503
# Cap the plan string: it includes the whole rank map, and Spark retains it for every completed query.
PLAN_TEXT_SETTING = "spark.sql.maxPlanStringLength"
PLAN_TEXT_LENGTH = 256 << 10

INDEXED_WORDS_SCHEMA = (
    "doc_id long, fresh boolean, codes binary, new_words array<array<int>>"
)
ENCODED_SCHEMA = "doc_id long, token_ids array<int>, packed_ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from byte strings to ranks. A rank is both a token's id and the priority of the merge that produces it."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @property
    def slots(self) -> int:
        """The number of hash slots: the smallest power of two greater than every rank."""
        return 1 << max(self.ranks.values()).bit_length()

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) as ``token_ids``, and as ``packed_ids`` for training shards.

    Packed ids are little-endian unsigned 32-bit integers. Special token strings are treated as ordinary text.
    A word already in the vocabulary becomes a single token, and merges of equal rank are applied leftmost first.

    Null and empty texts yield no tokens; texts and words are never truncated. Each input row yields one output
    row regardless of its id, so duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """
    set_if_unset(docs.sparkSession, PLAN_TEXT_SETTING, PLAN_TEXT_LENGTH)
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    texts = docs.select(col("doc_id").cast("long"), make_valid_utf8(text_or_empty()))
    index_words = partial(
        _dictionary_encode_words,
        vocabulary.pattern,
        too_new_for_tiktoken(),
        ranks,
        DICTIONARY_BYTES,
    )
    indexed = map_rows(
        texts.coalesce(_estimate_task_count(docs)),
        index_words,
        INDEXED_WORDS_SCHEMA,
        read_first=True,
    )

    def merge_new_words(rank_map: Column) -> Column:
        def merge_word(word: Column) -> Column:
            already_merged = F.size(word) > MAX_FOLD_WORD_BYTES
            return when(already_merged, word).otherwise(
                merge_by_fold(word, rank_map, vocabulary.slots)
            )

        return transform("new_words", merge_word)

    merged = indexed.select(
        "doc_id",
        "fresh",
        "codes",
        let(build_rank_map_literal(vocabulary), merge_new_words).alias("new_ids"),
    )
    return map_batches(
        merged,
        partial(_assemble_token_ids, ddl_to_arrow_schema(ENCODED_SCHEMA)),
        ENCODED_SCHEMA,
        read_first=True,
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array yields null, and null or unknown ids are skipped."""
    pieces: list[str | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for piece, rank in vocabulary.ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
    # Casts between binary and string preserve the bytes, and array_join runs in linear time, unlike a fold of concat.
    lookup_table = from_json(lit(json.dumps(pieces)), "array<binary>").cast(
        "array<string>"
    )
    return array_join(
        transform(token_ids, lambda token_id: get(lookup_table, token_id)), ""
    ).cast("binary")


def build_rank_map_literal(vocabulary: Vocabulary) -> Column:
    """Build a single literal that holds the rank of every mergeable token pair.

    Spark map lookups are linear scans, so the pairs are hashed into an array of maps of about two entries each.
    A pair's slot and right token determine its left token, so the right token is sufficient as the key.
    """
    ranks = vocabulary.ranks
    num_slots = vocabulary.slots
    buckets: list[dict[int, int]] = [{} for _ in range(num_slots)]
    for piece, rank in ranks.items():
        for split_index in range(1, len(piece)):
            left = ranks.get(piece[:split_index])
            right = ranks.get(piece[split_index:])
            if left is not None and right is not None:
                buckets[(left * HASH_MULTIPLIER + right) % num_slots][right] = (
                    rank << ID_BITS
                )
    return from_json(
        lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string, long>>"
    )


def merge_by_fold(word: Column, rank_map: Column, num_slots: int) -> Column:
    """Apply BPE merges to a word, given as the token ids of its bytes, and return the merged ids.

    The piece with the smallest packed value has the highest-priority merge. Each step of the fold applies
    that merge and looks up only the two affected pairs.
    """

    def pack_piece(token_id: Column, next_id: Column) -> Column:
        rank = rank_map[
            (token_id * HASH_MULTIPLIER + next_id).bitwiseAND(num_slots - 1)
        ][next_id.cast("string")]
        return coalesce(rank, lit(NO_MERGE)) + token_id

    def unpack_id(piece: Column) -> Column:
        return piece.bitwiseAND((1 << ID_BITS) - 1)

    def merge_pair(pieces: Column, merge_index: Column) -> Column:
        merged_id = shiftright(pieces[merge_index], ID_BITS)

        def rebuild_piece(next_piece: Column, index: Column) -> Column:
            return (
                when(index > merge_index, next_piece)
                .when(index < merge_index - 1, pieces[index])
                .when(
                    index < merge_index, pack_piece(unpack_id(pieces[index]), merged_id)
                )
                .otherwise(
                    pack_piece(merged_id, unpack_id(get(pieces, merge_index + 2)))
                )
            )

        return transform(F.slice(pieces, 2, MAX_FOLD_WORD_BYTES), rebuild_piece)

    def apply_best_merge(pieces: Column, _: Column) -> Column:
        best_index = array_position(pieces, array_min(pieces)).cast("int") - 1
        return when(
            array_min(pieces) < NO_MERGE,
            let(best_index, lambda index: merge_pair(pieces, index)),
        ).otherwise(pieces)

    initial = transform(
        word,
        lambda byte_id, index: pack_piece(byte_id.cast("long"), get(word, index + 1)),
    )
    return aggregate(
        word,
        initial,
        apply_best_merge,
        lambda pieces: transform(pieces, lambda x: unpack_id(x).cast("int")),
    )


def merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the same token ids as `merge_by_fold` in O(n log n) time. Pieces are indexed by their start offset."""
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    candidates = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(candidates)
    while candidates:
        _, start, stop = heapq.heappop(candidates)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        for left, right in (
            (prev_starts[start], stop),
            (start, ends[stop] if stop < size else -1),
        ):
            if 0 <= left < right and word[left:right] in ranks:
                heapq.heappush(candidates, (ranks[word[left:right]], left, right))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def _estimate_task_count(docs: DataFrame) -> int:
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(
        max(
            size_bytes // BYTES_PER_TASK + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
        2**31 - 1,
    )


class _WordDictionary(dict):
    """Assigns each word a sequential code on first lookup, and buffers new words for the fold."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = [ranks[bytes([value])] for value in range(256)]
        self.new_words: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        word_bytes = word.encode()
        if word_bytes in self.ranks:
            self.new_words.append([self.ranks[word_bytes]])
        elif len(word_bytes) > MAX_FOLD_WORD_BYTES:
            self.new_words.append(merge_by_heap(word_bytes, self.ranks))
        else:
            self.new_words.append([self.byte_ids[value] for value in word_bytes])
        return code


def _dictionary_encode_words(
    pattern: str, too_new: str, ranks: Broadcast, memory: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each document's word codes and newly seen words. ``fresh`` marks the start of a new dictionary."""
    split_words = WordSplitter(pattern, too_new)
    used_bytes = memory
    for doc_id, text in rows:
        is_reset = used_bytes >= memory
        if is_reset:
            dictionary = _WordDictionary(ranks.value)
            used_bytes = 0
        words = split_words(text)
        codes = np.fromiter(map(dictionary.__getitem__, words), np.int32, len(words))
        new_words, dictionary.new_words = dictionary.new_words, []
        used_bytes += sum(map(len, new_words)) + BYTES_PER_ENTRY * len(new_words)
        yield doc_id, is_reset, codes.tobytes(), new_words


def _assemble_token_ids(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand word codes into token ids. Relies on `_dictionary_encode_words` row order, with no shuffle in between."""
    for batch in batches:
        reset_flags = batch["fresh"].to_pylist()
        starts = [
            index
            for index, is_reset in enumerate(reset_flags)
            if is_reset or index == 0
        ]
        for start, stop in pairwise([*starts, batch.num_rows]):
            if reset_flags[start]:
                token_buffer = _WordTokenBuffer()
            rows = batch[start:stop]
            token_buffer.extend(rows["new_ids"].flatten())
            packed_ids = list(map(token_buffer.packed, rows["codes"].to_pylist()))
            offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
            token_ids = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), "<i4"), layout[1].type
            )
            yield pa.record_batch(
                [rows["doc_id"], token_ids, pa.array(packed_ids, pa.binary())],
                schema=layout,
            )


class _WordTokenBuffer:
    """Contiguous buffer of the token ids of all dictionary words, with offsets indexed by word code."""

    def __init__(self) -> None:
        self.ids = array("i")
        self.bounds = array("q", [0])

    def extend(self, words: pa.ListArray) -> None:
        self.bounds.frombytes(
            (
                len(self.ids)
                + np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)
            ).tobytes()
        )
        self.ids.frombytes(words.flatten().to_numpy().tobytes())

    def packed(self, codes: bytes) -> bytes:
        word_codes = np.frombuffer(codes, np.int32)
        offsets = np.frombuffer(self.bounds, np.int64)
        ends = offsets[1:].take(word_codes)
        lengths = ends - offsets.take(word_codes)
        shifts = (ends - lengths.cumsum()).repeat(lengths)
        return (
            np.frombuffer(self.ids, np.int32)
            .take(shifts + np.arange(len(shifts)))
            .astype("<u4")
            .tobytes()
        )
