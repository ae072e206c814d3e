import gzip
import random
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quadrille.llm import capture_index, frames, jobs, warc
from quadrille.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from quadrille.llm.warc import (
    CAPTURE_COLUMNS,
    fetch_payloads,
    read_captures,
    write_archives,
)
from quadrille.workspace import create_local_df
from tests.llm.support import (
    assert_passed_through,
    assert_no_shuffle_or_broadcast,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def read_reference_records(archive_dir):
    """Yield each WARC record's headers and content block, independently of the reader under test."""
    for path in archive_dir.glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                yield headers, stream.read(int(headers["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=20))
def test_loser_tree_merge_is_stable(runs):
    assert list(loser_tree_merge(runs)) == sorted(
        (key, n) for n, run in enumerate(runs) for key in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://me@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[::1]/a", "[::1])/a"),
        ("http://www2.é.example.:443//?#x", "example,é:443)/"),
        ("not a url", "not a url"),
        ("/Relative/?b&&a", "/relative/?&a&b"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(spark, url, key):
    assert (
        create_local_df(spark, [(url,)], "url string").select(url_key("url")).first()[0]
        == key
    )


def test_archived_pages_match_brute_force(spark, corpus_dir, tmp_path):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(corpus_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (n, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_id_by_payload[payload] == n
            else ("revisit", max_id_by_payload[payload])
        )
        for n, payload in sorted(payloads.items())
    ]
    rows = (
        jobs.archived_pages(spark, corpus_dir, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert sorted(row[:5] for row in rows) == expected
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)

    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in read_reference_records(tmp_path)
    }
    stored_payloads = {
        int(headers["Page-ID"]): records[headers.get("WARC-Refers-To", record_id)][
            1
        ].partition(b"\r\n\r\n")[2]
        for record_id, (headers, _) in records.items()
        if headers["WARC-Type"] != "warcinfo"
    }
    assert stored_payloads == payloads


def test_archives_round_trip_edge_cases_and_detect_truncation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    long_text = random_text(0, 500_000)
    input_rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (None, "a\r\nb", "same"),
        (4, None, "same"),
        (4, None, "same"),
    ]
    pages = with_conflicting_columns(
        create_local_df(
            spark, [*input_rows, (5, "u", long_text)], jobs.SCHEMAS["pages"]
        ),
        "payload",
        "original",
    )
    timestamped_pages = pages.withColumn(
        "seen", F.timestamp_micros(1_700_000_000_000_001 - F.col("page_id"))
    )
    write_archives(
        timestamped_pages,
        str(tmp_path),
        min_shared_bytes=3,
        archive_bytes=1,
        captured_at="seen",
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 6

    captures = read_captures(spark, str(tmp_path))
    fetched_rows = (
        fetch_payloads(build_capture_histories(captures), captures, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert [
        (row.page_id, row.url, row.refers_to, row.payload.decode(), row.changed)
        for row in fetched_rows
    ] == [
        (None, "a%0D%0Ab", 4, "same", True),
        (4, "about:blank", None, "same", True),
        (4, "about:blank", None, "same", False),
        (5, "u", None, long_text, True),
        (2, "u", None, "ab", True),
        (1, "u", None, "ab", False),
    ]
    # Deliberately truncate one archive.
    truncated_path = next(tmp_path.glob("*.warc.gz"))
    truncated_path.write_bytes(truncated_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match=re.escape("ends inside the record")):
        read_captures(spark, str(tmp_path)).collect()


def test_write_does_not_shuffle_payloads_with_auto_broadcast_disabled(
    spark, corpus_dir, tmp_path, configure, monkeypatch
):
    def checked_map_batches(df, *args):
        assert_no_shuffle_or_broadcast(df, pages)
        return original_map_batches(df, *args)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = jobs.read_table(spark, corpus_dir, "pages")
    original_map_batches = warc.map_batches
    monkeypatch.setattr(warc, "map_batches", checked_map_batches)
    write_archives(pages, str(tmp_path))
    assert {
        headers["WARC-Type"] for headers, _ in read_reference_records(tmp_path)
    } == {"warcinfo", "response", "revisit"}


@pytest.mark.parametrize("most_ranges", [2, 1000])
def test_histories_continue_across_ranges_and_merged_blocks(
    spark, monkeypatch, most_ranges
):
    monkeypatch.setattr(capture_index, "_MAX_RANGES", most_ranges)
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 400 + [
        f"http://{rng.choice('agz')}.example/{n % 50}" for n in range(400)
    ]
    input_rows = [
        (
            n,
            url,
            datetime.fromtimestamp(rng.randint(-20, 20), UTC),
            "response",
            None,
            0,
            rng.choice("AAAB"),
        )
        for n, url in enumerate([*urls, None])
    ]
    captures = with_conflicting_columns(
        create_local_df(spark, input_rows, CAPTURE_COLUMNS),
        "range",
        "position",
        "digest",
    ).repartition(5)
    rows = (
        build_capture_histories(captures, rows_per_range=30)
        .orderBy("position")
        .collect()
    )

    url_keys = {
        url: re.sub(r"http://(\w+)\.example", r"example,\1)", url or "")
        for url in [*urls, None]
    }
    expected, previous = [], (None, 0, None)
    for page_id, url, _, _, _, _, digest in sorted(
        input_rows, key=lambda row: (url_keys[row[1]], row[2], row[0])
    ):
        capture_no = previous[1] + 1 if previous[0] == url_keys[url] else 0
        expected.append(
            (
                page_id,
                len(expected),
                capture_no,
                capture_no == 0 or digest != previous[2],
            )
        )
        previous = url_keys[url], capture_no, digest
    assert [
        (row.page_id, row.position, row.capture_no, row.changed) for row in rows
    ] == expected
    assert_passed_through(rows[0])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.archived_pages(spark, empty_dir).count() == 0
