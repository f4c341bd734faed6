"""Near-duplicate document detection with bottom-k MinHash, without enumerating all pairs in a cluster.

1. Compute a sketch per document with a single hash function. Documents with identical shingle sets are
   collapsed into one representative.
2. Find candidates with an inverted index on the sketch values. A pair whose estimated similarity passes shares
   one of the rarest values of both sketches, so only those are indexed (prefix filtering). This keeps common
   passages from producing long posting lists.
3. Compare each candidate with its *anchor*, the document with the highest total value frequency on any of its
   posting lists. This resolves a cluster of near duplicates in linear time, regardless of its size.
4. Partition the candidates by anchor into bounded blocks. Two blocks that share a posting list are compared in
   one task, unless both are linked to the same anchor. Every candidate pair is thus compared or already connected.

Each comparison estimates similarity from the union sketch, then verifies passing pairs on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from periodgrid.llm.columns import pack_columns, text_or_empty, unpack_columns
from periodgrid.llm.components import connected_components
from periodgrid.llm.hot_keys import lookup, with_group_totals
from periodgrid.llm.sketches import Similarity
from periodgrid.llm.workers import map_rows
from periodgrid.storage import stage

# Approximate shingle capacity of a block. Each document counts as at least 1/256 of the capacity.
MAX_BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 256
# A block compared only with its anchor adds just one text, so it can be small to spread large clusters more evenly.
ANCHOR_BLOCK_DOCUMENTS = 32
SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, text_hash long, sketch array<long>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each document in ``docs`` (doc_id, text).

    The component id is the minimum doc_id in the connected component, and that document is kept. Words are split
    on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one shingle. The similarity
    threshold is inclusive. Texts are compared as 64-bit shingle hashes and are never truncated.

    Null texts and texts without words have no shingles, match nothing and are kept. Rows with the same id are
    treated as one document, using the text with the most shingles. Rows with a null id are dropped. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _assign_components(docs, similarity, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one full row per document kept by `find_near_duplicates`, plus all rows with a null id."""
    assignments = _assign_components(docs, similarity, MAX_BLOCK_SHINGLES)
    duplicates = assignments.filter(~col("kept") | (col("n_rows") > 1)).select(
        "doc_id", "kept", "text_hash"
    )
    duplicates = stage(duplicates, "duplicates")
    rows = pack_columns(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64(text_or_empty())
    )
    result = unpack_columns(
        lookup(rows, duplicates.select("doc_id"), ["doc_id"], "text_hash", "left_anti")
    )
    retained_keys = duplicates.filter("kept")
    if retained_keys.isEmpty():
        return result
    retained_rows = lookup(
        rows, retained_keys, ["doc_id", "text_hash"], "doc_id", "left_semi"
    )
    return result.union(unpack_columns(retained_rows.dropDuplicates(["doc_id"])))


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()),
        text_or_empty().cast("binary"),
    )
    texts = texts.toDF("doc_id", "text_hash", "text").filter(col("doc_id").isNotNull())
    sketches = stage(_compute_sketches(texts, similarity), "sketches")
    members = with_group_totals(
        sketches.drop("sketch"), ["fingerprint"], "doc_id", node=F.min("doc_id")
    )
    members = stage(members.drop("fingerprint"), "equal_sets")
    canonical_sketches = sketches.join(
        members.filter(col("doc_id") == col("node")), "doc_id", "left_semi"
    )

    candidates = _find_prefix_filter_candidates(
        canonical_sketches.select("doc_id", "sketch"), similarity
    )
    candidates = stage(
        candidates.join(members.select("doc_id", "text_hash", "n_shingles"), "doc_id"),
        "listed",
    )
    candidate_texts = lookup(
        texts,
        candidates.select("doc_id", "text_hash"),
        ["doc_id", "text_hash"],
        "doc_id",
        "left_semi",
    )
    candidate_texts = stage(candidate_texts.select("doc_id", "text"), "listed_texts")

    anchor_links = stage(
        _compare(
            _build_anchor_tasks(candidates, block_shingles), candidate_texts, similarity
        ),
        "anchor_links",
    )
    block_links = _compare(
        _build_block_pair_tasks(candidates, anchor_links, block_shingles),
        candidate_texts,
        similarity,
    )
    components = connected_components(anchor_links.unionByName(block_links))
    assignments = lookup(members, components, ["node"], "doc_id")
    assignments = assignments.withColumn(
        "component_id", coalesce("component_id", "node")
    )
    return assignments.withColumn("kept", col("doc_id") == col("component_id"))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = similarity.shingles(text)
            # Empty shingle sets must not match each other, so fingerprint the document id instead.
            fingerprint = xxh3_128_digest(
                shingles if len(shingles) else str(doc_id).encode()
            )
            yield doc_id, len(shingles), fingerprint, text_hash, shingles[
                : similarity.sketch_size
            ].copy()

    sketches = map_rows(texts, sketch_rows, SKETCHES_SCHEMA)
    largest = F.max(struct(*sketches.columns[1:])).alias("largest")
    return (
        sketches.groupBy("doc_id")
        .agg(largest, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "largest.*")
    )


def _find_prefix_filter_candidates(
    sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, lists, anchor) for documents that share one of their rarest sketch values with another."""
    size = F.size("sketch")
    min_overlap = ceil(size * similarity.needed_overlap / similarity.sketch_size).cast(
        "short"
    )
    postings = sketches.select(
        "doc_id", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    shared = with_group_totals(
        postings, ["value"], "doc_id", having=col("frequency") > 1, frequency=count("*")
    )
    by_frequency = shared.groupBy("doc_id", "needed").agg(
        sort_array(collect_list(struct("frequency", "value")))["value"].alias("values"),
        F.sum("frequency").alias("typicality"),
    )
    # Dropping a sketch's min_overlap - 1 most frequent values leaves at least one value of any qualifying overlap.
    prefix_length = greatest(F.size("values") - col("needed") + 1, lit(0))
    prefixes = by_frequency.select(
        "doc_id",
        "typicality",
        explode(F.slice("values", 1, prefix_length)).alias("value"),
    )
    anchor_key = F.max(struct("typicality", bitwise_not("doc_id").alias("earliness")))
    aggs = {"length": count("*"), "leader": anchor_key}
    index = with_group_totals(
        stage(prefixes, "rare_values"),
        ["value"],
        "doc_id",
        having=col("length") > 1,
        **aggs,
    )
    anchor = bitwise_not(F.max("leader")["earliness"])
    return index.groupBy("doc_id").agg(
        collect_list("value").alias("lists"), anchor.alias("anchor")
    )


def _build_anchor_tasks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Build tasks that each compare an anchor with one block of the documents assigned to it."""
    non_anchors = candidates.filter(col("doc_id") != col("anchor")).select(
        "doc_id", "anchor", "n_shingles"
    )
    blocks = stage(
        _assign_blocks(non_anchors, ["anchor"], block_shingles, ANCHOR_BLOCK_DOCUMENTS),
        "anchor_blocks",
    )
    anchors = blocks.select("block", col("anchor").alias("doc_id")).distinct()
    return (
        blocks.select("block", "doc_id", lit(False).alias("probes"))
        .unionByName(anchors.withColumn("probes", lit(True)))
        .select(
            col("block").alias("task"),
            "doc_id",
            "probes",
            (~col("probes")).alias("is_target"),
        )
    )


def _build_block_pair_tasks(
    candidates: DataFrame, anchor_links: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tasks for block pairs that share a posting list and are not already connected through one anchor."""
    linked = anchor_links.select(
        col("target").alias("doc_id"), lit(True).alias("linked")
    ).distinct()
    is_anchored = col("linked").isNotNull() | (col("doc_id") == col("anchor"))
    flagged = stage(
        candidates.join(linked, "doc_id", "left").withColumn("settled", is_anchored),
        "settled",
    )
    blocks = _assign_blocks(
        flagged, ["anchor", "settled"], block_shingles, BLOCK_DOCUMENTS
    )
    blocks = stage(blocks.select("doc_id", "block", "lists"), "blocks")

    # Self-join block groups first, so the many blocks linked to the same anchor are never paired with each other.
    group_key = struct(
        "block.anchor",
        "block.settled",
        when(~col("block.settled"), col("block.part")).alias("part"),
    )
    group_postings = blocks.select(
        group_key.alias("camp"), explode("lists").alias("value")
    ).distinct()
    group_pairs = group_postings.toDF("one", "value").join(
        group_postings.toDF("other", "value"), "value"
    )
    needs_comparison = (col("one") < col("other")) | (
        (col("one") == col("other")) & ~col("one.settled")
    )
    group_blocks = blocks.select(group_key, "block").distinct()
    pairs = (
        group_pairs.filter(needs_comparison)
        .select("one", "other")
        .distinct()
        .join(group_blocks.toDF("one", "probing"), "one")
        .join(group_blocks.toDF("other", "probed"), "other")
    )
    task_blocks = pairs.select(
        "probing",
        "probed",
        explode(array_distinct(array("probing", "probed"))).alias("block"),
    )
    return blocks.join(task_blocks, "block").select(
        struct("probing", "probed").alias("task"),
        "doc_id",
        (col("block") == col("probing")).alias("probes"),
        (col("block") == col("probed")).alias("is_target"),
    )


def _assign_blocks(
    docs: DataFrame, keys: list[str], block_shingles: int, block_documents: int
) -> DataFrame:
    total_size = F.sum(greatest("n_shingles", lit(block_shingles // block_documents)))
    sized = with_group_totals(
        docs, keys, "doc_id", n_parts=ceil(total_size / block_shingles)
    )
    return sized.withColumn(
        "block", struct(*keys, pmod(xxhash64("doc_id"), "n_parts").alias("part"))
    )


def _compare(tasks: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Run comparison tasks given as (task, doc_id, probes, is_target).

    Texts are shuffled instead of shingle sets because they are smaller.
    """
    grouped = tasks.join(texts, "doc_id").groupBy("task")
    return grouped.applyInArrow(
        lambda table: _verify_candidate_pairs(similarity, table),
        "probe long, target long",
    )


def _verify_candidate_pairs(similarity: Similarity, task: pa.Table) -> pa.Table:
    shingle_sets = [similarity.shingles(text) for text in task["text"].to_pylist()]
    probes, targets = (
        np.flatnonzero(task[flag_col].to_numpy())
        for flag_col in ("probes", "is_target")
    )
    ids = task["doc_id"].to_numpy()[
        np.array(similarity.links(shingle_sets, probes, targets), int).reshape(-1, 2)
    ]
    return pa.table({"probe": ids[:, 0], "target": ids[:, 1]})
