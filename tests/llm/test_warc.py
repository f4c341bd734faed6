"""Tests for WARC archiving and indexing. All URLs and pages in this module are synthetic."""

import base64
import gzip
import hashlib
import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from periodgrid.llm import warc_records
from periodgrid.llm.files import AtomicFileWriter, SharedFiles
from periodgrid.llm.queries import archived_pages
from periodgrid.llm.urls import to_surt_key
from periodgrid.llm.warc import WarcCollection, resolve_revisits
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import data_folder, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2024, 2, 29, 12)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_normalizes_urls_to_surt_keys(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.com.:443/A?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "http://example.com": "com,example)/",
        "example.com:8080/a b\n": "com,example:8080)/a%20b%20",
        "http://192.0.2.1/x?": "192.0.2.1)/x",
        "http://[::1]/": "[::1])/",
        "": ")/",
        None: ")/",
    }
    assert (
        dict(
            make_df(spark, "url string", zip(expected_keys))
            .select("url", to_surt_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    long_html = generate_text(1, 300_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (3, "http://a.example/", warc_like_html),
        (2, "http://b.example/\r\nWARC-Type: x", warc_like_html),
        (None, None, warc_like_html),
    ]
    rows += [
        (4, "", None),
        (5, "http://a.example/", ""),
        (6, "http://c.example/ü", long_html),
        (6, "http://c.example/ü", long_html),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, [*rows, rows[0]]))
    collection = WarcCollection(spark, str(tmp_path / "with space"))
    collection.write(pages_df, CRAWL_TIME)
    records_df = collection.read(collection.index.find(pages_df))
    assert collect_sorted_rows(
        records_df.dropna(subset="payload"), "page_id", "payload"
    ) == [
        (2, warc_like_html.encode()),
        (4, b""),
        (6, long_html.encode()),
        (6, long_html.encode()),
    ]
    assert collect_sorted_rows(resolve_revisits(records_df).drop("url")) == [
        (2, 18, digest(warc_like_html), "response", None),
        *[(3, 18, digest(warc_like_html), "revisit", 2)] * 2,
        (4, 0, digest(""), "response", None),
        (5, 0, digest(""), "revisit", 4),
        *[(6, len(long_html), digest(long_html), "response", None)] * 2,
        (None, 18, digest(warc_like_html), "revisit", 2),
    ]


def test_index_lookups_span_shards_and_read_only_matching_blocks(spark, tmp_path):
    rows = [
        (
            page_id,
            (
                "http://hot.example/"
                if page_id % 2
                else f"http://s{page_id % 10}.example/{page_id}"
            ),
            f"<p>{page_id % 300}",
        )
        for page_id in range(600)
    ]
    collection = WarcCollection(spark, str(tmp_path))
    collection.write(
        make_df(spark, PAGES_SCHEMA, rows),
        CRAWL_TIME,
        min_revisit_bytes=6,
        archive_bytes=20_000,
        block_lines=16,
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "archives").iterdir()
    ]
    assert len(archives) > 5 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )
    assert [
        b"".join(archives).count(b"WARC-Type: " + record_type)
        for record_type in (b"response", b"revisit")
    ] == [400, 200]

    def read_page_ids(captures_df):
        return [
            row[0]
            for row in collect_sorted_rows(collection.read(captures_df), "page_id")
        ]

    index = collection.index
    assert read_page_ids(
        index.find(make_df(spark, "url string", [("https://hot.example",)] * 2))
    ) == list(range(1, 600, 2))
    for path in (tmp_path / "index").glob("*.directory.json"):
        shard = (
            spark.read.parquet(f"{tmp_path}/index/shards")
            .filter(col("directory") == path.name)
            .first()
        )
        with (tmp_path / "index" / shard.blocks).open("r+b") as blocks_file:
            for first_key, last_key, offset, length in json.loads(path.read_text()):
                if last_key < "example,s4)" or first_key > "example,s5":
                    blocks_file.seek(offset)
                    blocks_file.write(b"\xff" * length)
    assert read_page_ids(
        index.find_prefixes(make_df(spark, "prefix string", [("example,s4)",)]))
    ) == list(range(4, 600, 10))
    assert read_page_ids(
        index.find(
            make_df(
                spark,
                "url string",
                [("s4.example/14",), ("s4.example/15",), ("z.test",)],
            )
        )
    ) == [14]


def test_empty_input_returns_no_rows(spark, tmp_path):
    collection = WarcCollection(spark, str(tmp_path))
    collection.write(make_df(spark, PAGES_SCHEMA, []), CRAWL_TIME)
    assert (
        resolve_revisits(
            collection.read(
                collection.index.find(make_df(spark, "url string", [("a",)]))
            )
        ).count()
        == 0
    )


def test_abandoned_and_retried_writes_publish_one_file(tmp_path):
    abandoned_writer, first_writer, retry_writer = (
        AtomicFileWriter(SharedFiles(f"file:{tmp_path}")) for _ in range(3)
    )
    for writer in (abandoned_writer, first_writer, retry_writer):
        writer.append(b"records")
    assert first_writer.publish(".warc.gz") == retry_writer.publish(".warc.gz")
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1


def test_parse_raises_on_payload_digest_mismatch():
    record = warc_records.build_response_record(
        warc_records.Capture(1, None, hashlib.sha1(b"right").digest()), "2024", b"wrong"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_records.parse(record)


def test_sample_pages_are_deduplicated_by_payload(spark):
    first_id_by_html, expected = {}, []
    for page in sorted(
        read_sample_rows("pages", "sf0.01"), key=lambda page: page["page_id"]
    ):
        original_id = first_id_by_html.setdefault(page["html"], page["page_id"])
        record_fields = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected.append(
            (
                page["page_id"],
                len(page["html"].encode()),
                digest(page["html"]),
                *record_fields,
            )
        )
    assert (
        collect_sorted_rows(archived_pages(spark, data_folder("sf0.01")).drop("url"))
        == expected
    )
