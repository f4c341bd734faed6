"""A two-level index from URL keys to the byte ranges of their WARC records.

Captures are sorted by SURT (reversed-host) key and stored as gzip blocks of text lines. A sparse directory holds
the first and last key of each block. A lookup binary-searches the directory, reads only the candidate blocks,
and binary-searches those. Blocks and directory are sharded, one shard per sort task, so that no process
ever holds the whole directory.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from periodgrid.llm.files import AtomicFileWriter, SharedFiles
from periodgrid.llm.urls import to_surt_key
from periodgrid.llm.workers import map_rows
from periodgrid.session import get_shuffle_partitions
from periodgrid.storage import Folder, stage, store

SHARDS_SCHEMA = "first_key string, last_key string, blocks string, directory string"
CAPTURES_SCHEMA = "url_key string, archive string, offset long, length long"
MAX_UNICODE_CHAR = "\U0010ffff"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder. The ``shards`` table is written last and is the manifest of valid files."""

    spark: SparkSession
    folder: str

    def build(self, captures: DataFrame, block_lines: int = 1024) -> None:
        """Index materialized ``captures``. Archive and offset break ties, so a hot URL also spreads across shards."""
        Folder(self.spark, self.folder).create()
        sort_cols = ["url_key", "archive", "offset"]
        partitioned_df = captures.select(*sort_cols, "length").repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_cols
        )
        shards_df = map_rows(
            partitioned_df.sortWithinPartitions(*sort_cols),
            partial(_write_shard, self._uri(), block_lines),
            SHARDS_SCHEMA,
        )
        store(shards_df, self.folder, "shards")

    def find(self, urls_df: DataFrame) -> DataFrame:
        """Return the captures matching the ``url`` column. Keys are deduplicated, so each capture appears once."""
        url_key = to_surt_key(col("url"))
        return self._between(
            urls_df.select(url_key.alias("low"))
            .distinct()
            .withColumn("high", col("low"))
        )

    def find_prefixes(self, prefixes_df: DataFrame) -> DataFrame:
        """Return captures by key ``prefix``: ``com,example)`` matches a host, ``com,example,`` its subdomains."""
        ranges_df = prefixes_df.select(
            col("prefix").alias("low"),
            concat("prefix", lit(MAX_UNICODE_CHAR)).alias("high"),
        )
        return self._between(ranges_df.dropna().distinct())

    def _between(self, ranges_df: DataFrame) -> DataFrame:
        """Look up each key range in the shards it overlaps. Requests are sorted to avoid rereading blocks in a task."""
        shards = sorted(
            map(
                tuple,
                self.spark.read.schema(SHARDS_SCHEMA)
                .parquet(f"{self.folder}/shards")
                .collect(),
            )
        )

        def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (shard_id, low, high)
                for low, high in rows
                for shard_id in _find_overlapping_spans(shards, low, high)
            )

        requests_df = stage(
            map_rows(ranges_df, route_to_shards, "shard int, low string, high string"),
            "index_requests",
        )
        partitioned_df = requests_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "shard", "low"
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("shard", "low"),
            partial(_search_shards, self._uri(), shards),
            CAPTURES_SCHEMA,
        )

    def _uri(self) -> str:
        return Folder(self.spark, self.folder).uri()


def _write_shard(
    uri: str, block_lines: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    folder = SharedFiles(uri)
    blocks_writer = None
    directory = []
    while block := list(islice(captures, block_lines)):
        blocks_writer = blocks_writer or AtomicFileWriter(folder)
        lines = "".join(" ".join(map(str, capture)) + "\n" for capture in block)
        directory.append(
            (
                block[0][0],
                block[-1][0],
                *blocks_writer.append(gzip.compress(lines.encode(), 6, mtime=0)),
            )
        )
    if directory:
        directory_writer = AtomicFileWriter(folder)
        directory_writer.append(json.dumps(directory).encode())
        yield directory[0][0], directory[-1][1], blocks_writer.publish(
            ".cdx.gz"
        ), directory_writer.publish(".directory.json")


def _search_shards(
    uri: str, shards: Sequence[tuple], requests: Iterator[tuple]
) -> Iterator[tuple]:
    folder = SharedFiles(uri)
    for shard_id, key_ranges in groupby(requests, itemgetter(0)):
        yield from _search_shard(folder, *shards[shard_id][2:], key_ranges)


def _search_shard(
    folder: SharedFiles, blocks_name: str, directory_name: str, key_ranges: Iterator
) -> Iterator[tuple]:
    with folder.open(directory_name) as directory_file, folder.open(
        blocks_name
    ) as blocks_file:
        directory = json.loads(directory_file.read())

        @lru_cache(maxsize=2)
        def read_block(block_index: int) -> list[list[str]]:
            *_, offset, length = directory[block_index]
            text = gzip.decompress(blocks_file.read_at(length, offset)).decode()
            return [line.split(" ") for line in text.split("\n")[:-1]]

        for _, low, high in key_ranges:
            for lines in map(read_block, _find_overlapping_spans(directory, low, high)):
                matches = lines[
                    bisect_left(lines, low, key=itemgetter(0)) : bisect_right(
                        lines, high, key=itemgetter(0)
                    )
                ]
                yield from (
                    (key, archive, int(offset), int(length))
                    for key, archive, offset, length in matches
                )


def _find_overlapping_spans(spans: Sequence[Sequence], low: str, high: str) -> range:
    """Return the indices of the sorted (first key, last key, ...) entries that overlap an inclusive key range."""
    return range(
        bisect_left(spans, low, key=itemgetter(1)),
        bisect_right(spans, high, key=itemgetter(0)),
    )
