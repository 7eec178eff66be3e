import io
from datetime import datetime
from hashlib import sha1

import pyarrow as pa
import pytest
import zstandard

from ebbwatch.errors import InputError
from ebbwatch.llm import queries, queries_sql
from ebbwatch.llm.seekable_zstd import SeekableReader, SeekableWriter
from ebbwatch.llm.warc import WarcArchive
from ebbwatch.llm.warc_records import parse_records
from ebbwatch.operators import joins
from ebbwatch.runtime import create_local_df
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import sort_rows, generate_text, with_clashing_columns

# Synthetic pages. The last field is the expected refers_to page ID for revisit records.
PAGES = [
    (1, "http://a.example/1", "é" * 500, 3),
    (3, "http://a.example/3", "é" * 500, None),
    (None, "http://a.example/unnamed", "é" * 500, 3),
    (4, "http://a.example/4", "x" * 999, None),
    (5, "http://a.example/5", "x" * 999, None),
    (6, None, None, None),
    (7, "", "", None),
    (
        8,
        "http://a.example/ü x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        None,
    ),
    (9, "http://a.example/long", generate_text("long", 600_000), None),
    *[(10, "http://a.example/twice", "y" * 1000, None)] * 2,
    *[
        (
            number,
            f"http://b.example/{number}",
            "hot " * 300,
            None if number == 99 else 99,
        )
        for number in range(20, 100)
    ],
]


def pages(spark, rows):
    records = [{"page_id": row[0], "url": row[1], "html": row[2]} for row in rows]
    return with_clashing_columns(
        create_local_df(
            spark, records, "page_id long, url string, html string"
        ).repartition(2)
    )


def assert_archive_matches_pages(archive):
    def build_expected_record(page_id, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            *type_and_payload,
            len(payload),
            sha1(payload).hexdigest(),
            refers_to,
        )

    records_df = archive.read().select(
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    assert sort_rows(records_df.collect()) == sort_rows(
        build_expected_record(row[0], row[2], row[3]) for row in PAGES
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    archive = WarcArchive(spark, str(archive_dir))
    archive.write(
        pages(spark, PAGES),
        frame_bytes=3000,
        bundle_bytes=2000,
        captured_at=datetime(2025, 3, 4, 5, 6, 7),
    )
    return archive, archive_dir


def test_pages_round_trip_as_response_and_revisit_records(written):
    archive, archive_dir = written
    (archive_dir / "bundles" / "left-by-a-lost-executor.zst").write_bytes(
        b"half a file"
    )
    assert_archive_matches_pages(archive)
    metadata_by_page = {
        row.page_id: (row.url, row.captured_at)
        for row in archive.read().drop("payload").collect()
    }
    assert (
        metadata_by_page[6]
        == metadata_by_page[7]
        == ("about:blank", "2025-03-04T05:06:07Z")
    )
    assert (
        metadata_by_page[8][0] == "http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20forged"
    )


def test_pages_round_trip_without_broadcast_joins(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    archive = WarcArchive(spark, f"{tmp_path}/archive")
    archive.write(pages(spark, PAGES))
    assert_archive_matches_pages(archive)


def test_bundles_are_valid_zstandard_and_index_locates_each_record(written):
    archive, archive_dir = written
    bundle_paths = list(archive_dir.glob("bundles/*.warc.zst"))
    index_rows = archive.index().collect()
    streams = [
        zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=True
        )
        for path in bundle_paths
    ]
    assert len(bundle_paths) > 2 and sum(
        len(list(parse_records(stream.read()))) for stream in streams
    ) == len(PAGES)
    assert (
        max(row.frame for row in index_rows) > 0
        and max(row.offset for row in index_rows) > 0
    )
    for row in index_rows:
        frame = SeekableReader(
            pa.BufferReader((archive_dir / "bundles" / row.bundle).read_bytes())
        ).frame(row.frame)
        assert [
            record["record_id"]
            for record in parse_records(frame[row.offset :][: row.length])
        ] == [row.record_id]


def test_revisit_record_resolves_to_original_payload(written):
    archive, _ = written
    original_ids_df = (
        archive.read()
        .filter("page_id in (1, 20, 21)")
        .selectExpr("refers_to_record AS record_id")
    )
    fetched = archive.fetch(original_ids_df).select("page_id", "payload").collect()
    assert sort_rows(fetched) == [(3, "é".encode() * 500), (99, b"hot " * 300)]


def test_corruption_is_detected_and_intact_frames_remain_readable():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    assert [writer.add(record) for record in (b"first", b"next", b"a longer one")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    reader = SeekableReader(
        pa.BufferReader(stream.getvalue().replace(b"first", b"fixst"))
    )
    assert (reader.n_frames, reader.frame(1)) == (2, b"a longer one")
    with pytest.raises(InputError, match="damaged"):
        reader.frame(0)
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(InputError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, f"{tmp_path}/archive")
    archive.write(pages(spark, []))
    assert archive.read().count() == 0


def test_warc_round_trip_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir),
        run_duckdb_query(data_dir, queries_sql.WARC_ROUND_TRIP),
    )
