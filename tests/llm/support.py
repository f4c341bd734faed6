"""Test data helpers and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_folder, make_df

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "salt",
    "packed_row",
    "size",
    "draw",
    "site",
    "node",
    "kept",
    "score",
    "severity",
    "stratum",
    "text_hash",
    "component_id",
    "weight",
    "cell",
    "section",
    "sha1",
    "payload",
    "n_tokens",
    "right_doc_id",
    "a.b",
    "with space",
)
# Synthetic texts covering whitespace variants, special tokens, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "It's   two\n\n  lines, isn't it?  ",
    "<|endoftext|> <s></s> <unk> ▁x <0x41>",
    "naïve 漢字かな 😀😀 \U000e0041 \x00 \x1c\x85 ٣٤ İß",
    " " * 70 + "indented" + "=" * 90,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words with no repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_plan_string(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
