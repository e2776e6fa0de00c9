import gzip
import io
import random
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql.functions import lit

from litsieve.llm import warc
from tests.support import values

SCHEMA = "page_id bigint, url string, html string"


def read_sequentially(archive: bytes) -> list[tuple]:
    """Read all WARC records sequentially, as a reader without the index would."""
    stream = io.BytesIO(gzip.decompress(archive))
    records = []
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        records.append((headers, stream.read(int(headers["Content-Length"]))))
        assert stream.read(4) == b"\r\n\r\n"
    return records


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    # The last HTML values and the second URL are crafted to resemble parts of a WARC record.
    hot_html = "é" * 50
    short_html = "x" * 99
    large_html = random.Random(1).randbytes(3_000_000).hex()
    htmls = [
        None,
        "",
        short_html,
        short_html,
        large_html,
        large_html,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *[hot_html] * 300,
    ]
    rows = [
        (n, [None, "http://a/ é\r\nWARC-Type: x"][n % 2], html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[7], rows[8], (None, None, hot_html)]
    pages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"offset": lit(1), "payload": lit("mine")}
    )
    index_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=4000)

    first_id_by_html = {hot_html: 7, large_html: 4}
    expected = []
    for page_id, url, html in rows:
        refers_to = (
            first_id_by_html[html]
            if html in first_id_by_html
            and page_id not in (None, first_id_by_html[html])
            else None
        )
        expected.append(
            (
                page_id,
                url,
                "revisit" if refers_to else "response",
                refers_to,
                (html or "").encode(),
            )
        )
    actual = warc.read_records(index_df, str(tmp_path)).collect()
    assert sorted(actual, key=lambda row: str(row[0])) == sorted(
        expected, key=lambda row: str(row[0])
    )

    records = [
        record
        for path in (tmp_path / "archives").iterdir()
        for record in read_sequentially(path.read_bytes())
    ]
    response_ids = {
        headers["WARC-Record-ID"]
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    }
    revisits = [
        (headers, block)
        for headers, block in records
        if headers.get_all("WARC-Type") == ["revisit"]
    ]
    assert (len(records), len(revisits)) == (len(rows), 301)
    assert all(
        headers["WARC-Refers-To"] in response_ids and block.endswith(b"\r\n\r\n")
        for headers, block in revisits
    )

    assert values(
        warc.read_records(index_df.filter("page_id = 20"), str(tmp_path)), "payload"
    ) == [(hot_html.encode(),)]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_coalesces_nearby_ranges_up_to_max_read_size():
    max_gap = warc.MAX_GAP_BYTES
    max_read = warc.MAX_READ_BYTES
    far_offset = 3 * max_gap
    reads = warc.coalesce_ranges(
        [0, 0, 10 + max_gap, far_offset, far_offset + 5, far_offset + 5],
        [10, 10, 10, 5, 2 * max_read, 2 * max_read],
    )
    oversized = (far_offset + 5, far_offset + 5 + 2 * max_read, range(4, 6))
    assert list(reads) == [
        (0, 20 + max_gap, range(3)),
        (far_offset, far_offset + 5, range(3, 4)),
        oversized,
    ]
    assert not list(warc.coalesce_ranges([], []))
