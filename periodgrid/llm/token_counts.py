"""Exact token counts from a compiled transducer, with long texts counted in parallel.

A long text is split into chunks at arbitrary offsets, and the chunks are distributed across the cluster. Each
yields a *state map*: a function from entry state to exit state and emitted tokens. Maps compose associatively,
so a prefix scan gives the cumulative token count at the end of every chunk. The last value is the total.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from periodgrid.llm.columns import text_or_empty
from periodgrid.llm.transducer import SPACE_MARKER, PieceModel, StateName, Transducer
from periodgrid.llm.workers import map_rows

Item = TypeVar("Item")

CHUNK_MAPS_SCHEMA = (
    "doc_id long, n_bytes long, text_hash long, chunk int, state_map string"
)
TOKEN_COUNTS_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, tokens_by_chunk array<long>"
)


class StateMap(NamedTuple):
    """A function from entry states to (exit state, tokens emitted), stored without enumerating the states.

    All states converge at the chunk's first reset point, usually its first space. The map therefore stores the
    ``head`` text before that point, whose result depends on the entry state, and the constant result of the
    remainder. A chunk with no reset point is stored entirely in ``head`` and has no ``exit``.
    """

    head: str
    emitted: int = 0
    exit: StateName | None = None


def count_tokens(
    docs_df: DataFrame, model: PieceModel, chunk_size: int = 16_384
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and tokens_by_chunk for each row of ``docs_df`` (doc_id, text).

    ``tokens_by_chunk`` holds the token counts of the text's first ``chunk_size``, 2 * ``chunk_size``, ...
    characters, for truncating it to a token budget. BOS and EOS tokens are not counted, and their literal strings
    are treated as ordinary text. Only texts longer than ``chunk_size`` bytes are shuffled.

    Null and empty texts have zero bytes and zero tokens. Each input row produces one output row regardless of
    its id, so duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """
    transducer = docs_df.sparkSession.sparkContext.broadcast(Transducer(model))
    text = make_valid_utf8(text_or_empty())
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    is_long = col("n_bytes") > chunk_size
    short_counts_df = map_rows(
        texts_df.filter(~is_long),
        partial(_count_unchunked_tokens, transducer),
        TOKEN_COUNTS_SCHEMA,
    )

    doc_key = ["doc_id", "n_bytes", "text_hash"]
    # Use a possessive quantifier: Java's greedy repetition recurses whenever the character width changes.
    chunk_texts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_size}}}+"), 0)
    chunks_df = (
        texts_df.filter(is_long)
        .withColumn("text_hash", xxhash64("text"))
        .select(*doc_key, posexplode_outer(chunk_texts).alias("chunk", "text"))
        .repartition(*doc_key, "chunk")
    )
    maps_df = map_rows(
        chunks_df, partial(_build_chunk_state_maps, transducer), CHUNK_MAPS_SCHEMA
    )
    deduped_df = maps_df.groupBy(*doc_key, "chunk").agg(
        count("*").alias("repeats"), F.min("state_map").alias("state_map")
    )
    sorted_maps = sort_array(collect_list(struct("chunk", "state_map")))["state_map"]
    doc_maps_df = deduped_df.groupBy(*doc_key, "repeats").agg(
        sorted_maps.alias("state_maps")
    )
    return short_counts_df.unionByName(
        map_rows(
            doc_maps_df.drop("text_hash"),
            partial(_scan_state_maps, transducer),
            TOKEN_COUNTS_SCHEMA,
        )
    )


def build_state_map(transducer: Transducer, chunk: str, is_first: bool) -> StateMap:
    """Build the state map of one chunk. A text's first chunk starts with a reset and the model's dummy prefix."""
    text, reset_pos = (
        (SPACE_MARKER + chunk, 0)
        if is_first
        else (chunk, transducer.first_reset(chunk))
    )
    if reset_pos is None:
        return StateMap(text)
    state, emitted = transducer.run(transducer.start(), text[reset_pos:])
    return StateMap(text[:reset_pos], emitted, transducer.name(state))


def compose(transducer: Transducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive text segments."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, emitted = transducer.run(transducer.restore(first.exit), second.head)
    if second.exit is None:
        return StateMap(first.head, first.emitted + emitted, transducer.name(state))
    return StateMap(
        first.head,
        first.emitted + emitted + state.pending + second.emitted,
        second.exit,
    )


def prefix_scan(
    items: Sequence[Item], combine: Callable[[Item, Item], Item]
) -> list[Item]:
    """Compute an inclusive prefix scan with the Ladner-Fischer algorithm (linear work, logarithmic depth)."""
    if len(items) < 2:
        return list(items)
    pair_prefixes = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = map(combine, pair_prefixes, items[2::2])
    return prefixes


def _count_unchunked_tokens(
    shared: Broadcast, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, n_bytes, text in rows:
        n_tokens = shared.value.count(text)
        yield doc_id, n_bytes, n_tokens, [n_tokens]


def _build_chunk_state_maps(
    shared: Broadcast, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for *doc_key, chunk_idx, text in rows:
        yield *doc_key, chunk_idx, json.dumps(
            build_state_map(shared.value, text, chunk_idx == 0), ensure_ascii=False
        )


def _scan_state_maps(shared: Broadcast, rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, n_bytes, n_copies, state_maps in rows:
        transducer = shared.value
        prefixes = prefix_scan(
            [StateMap(*json.loads(map_json)) for map_json in state_maps],
            partial(compose, transducer),
        )
        counts = [
            prefix.emitted + transducer.restore(prefix.exit).pending
            for prefix in prefixes
        ]
        yield from [(doc_id, n_bytes, counts[-1], counts)] * n_copies
