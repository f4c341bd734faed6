"""WARC archives of web pages, with payload deduplication and an index for lookup by URL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct, unhex, when

from periodgrid.llm import warc_records
from periodgrid.llm.capture_index import CAPTURES_SCHEMA, CaptureIndex
from periodgrid.llm.columns import text_or_empty
from periodgrid.llm.files import AtomicFileWriter, SharedFiles
from periodgrid.llm.hot_keys import lookup, with_group_totals
from periodgrid.llm.urls import to_surt_key
from periodgrid.llm.warc_records import Capture
from periodgrid.llm.workers import map_rows
from periodgrid.session import get_shuffle_partitions
from periodgrid.storage import Folder, stage

RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string,"
    " payload_digest string, payload binary"
)


@dataclass(frozen=True)
class WarcCollection:
    """A folder containing ``archives`` and their ``index``. Only indexed records are part of the collection."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        archive_bytes: int = 256 << 20,
        block_lines: int = 1024,
    ) -> None:
        """Write and index one record per row of ``pages_df`` (page_id, url, html), dated ``captured_at`` in UTC.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id gets a response record
        and the rest get revisit records that refer to it. Writing again replaces the index but keeps old archives.

        Null html is an empty payload, and payloads are never truncated. A null or empty URL is written as
        ``urn:page:<id>`` and indexed as the empty URL. Null ids sort last, and ties on id go to the lowest URL.
        Duplicate rows produce duplicate records. Other columns are ignored, and empty input gives an empty index.
        """
        archive_dir = Folder(self.spark, self.folder) / "archives"
        archive_dir.create()
        payload = text_or_empty("html").cast("binary")
        payloads_df = pages_df.select(
            col("page_id").cast("long"),
            "url",
            unhex(F.sha1(payload)).alias("sha1"),
            octet_length(payload).alias("size"),
            payload.alias("payload"),
        )
        join_keys = list(Capture._fields)
        joined_df = lookup(
            payloads_df,
            _find_revisits(payloads_df.filter(col("size") >= min_revisit_bytes)),
            join_keys,
            "page_id",
        )
        response_payload = when(col("original").isNull(), col("payload"))
        records_df = joined_df.select(
            *join_keys, to_surt_key(col("url")), "size", "original", response_payload
        )
        write_partition = partial(
            _write_archives,
            archive_dir.uri(),
            f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            archive_bytes,
        )
        self.index.build(
            stage(map_rows(records_df, write_partition, CAPTURES_SCHEMA), "captures"),
            block_lines,
        )

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read the records at the byte ranges returned by the index. Adjacent ranges are read in order by one task."""
        ranges_df = stage(
            captures_df.select("archive", "offset", "length"), "record_ranges"
        )
        partitioned_df = ranges_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "archive", "offset"
        )
        read_partition = partial(
            _read_records, (Folder(self.spark, self.folder) / "archives").uri()
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("archive", "offset"),
            read_partition,
            RECORDS_SCHEMA,
        )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type, refers_to and url for each record.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the size and page id of the referenced response. Both
    are null if that response is not in ``records_df``.
    """
    size = octet_length("payload").cast("long")
    headers_df = stage(
        records_df.withColumn("size", size).drop("payload"), "record_headers"
    )
    headers_df = headers_df.withColumn(
        "response_id", coalesce("refers_to_record", "record_id")
    )
    is_response = col("record_type") == "response"
    response_aggs = {
        "payload_bytes": F.max("size"),
        "response_page": F.max(when(is_response, col("page_id"))),
    }
    refers_to = when(~is_response, col("response_page")).alias("refers_to")
    resolved_df = with_group_totals(
        headers_df, ["response_id"], "record_id", **response_aggs
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return captures that duplicate an earlier page's payload, with that ``original``. Payloads are not shuffled."""
    captures_df = stage(rows.select(*Capture._fields), "payload_digests")
    sort_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    with_original_df = with_group_totals(
        captures_df, ["sha1"], sort_key, original=F.min(sort_key)
    )
    return stage(
        with_original_df.filter(sort_key != col("original")).distinct(), "revisits"
    )


def _write_archives(
    uri: str, date: str, archive_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    folder = SharedFiles(uri)
    for first_row in rows:
        writer, index_entries = AtomicFileWriter(folder), []
        for page_id, url, sha1, surt_key, size, original, payload in chain(
            [first_row], rows
        ):
            capture = Capture(page_id, url, sha1)
            if original is None:
                member = warc_records.build_response_record(capture, date, payload)
            else:
                member = warc_records.build_revisit_record(
                    capture,
                    date,
                    size,
                    Capture(original["page_id"], original["url"], sha1),
                )
            index_entries.append((surt_key, *writer.append(member)))
            if writer.size >= archive_bytes:
                break
        archive_name = writer.publish(".warc.gz")
        yield from (
            (surt_key, archive_name, offset, length)
            for surt_key, offset, length in index_entries
        )


def _read_records(uri: str, places: Iterator[tuple]) -> Iterator[tuple]:
    folder = SharedFiles(uri)
    for archive_name, byte_ranges in groupby(places, itemgetter(0)):
        with folder.open(archive_name) as archive:
            yield from (
                warc_records.parse(archive.read_at(length, offset))
                for _, offset, length in byte_ranges
            )
