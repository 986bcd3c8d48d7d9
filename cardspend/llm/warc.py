"""Web archives: pages are written as WARC records and indexed by capture.

Archives are plain WARC 1.1 files in gzip, written and read by Spark. A payload
that several pages share is stored once; the others are revisit records that
refer to it. Each archive gives a run of captures sorted by URL key and time,
and a merge of these runs range by range puts the captures of all archives in
one order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspend.llm.merging import merge_runs
from cardspend.session import materialize, scratch_path

ARCHIVE_BYTES = 16 << 20
#: Captures that one task merges, about.
RANGE_ROWS = 20_000
#: Between two records; never within a header.
RECORD_END = "\r\n\r\n"
RECORD = re.compile(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", re.DOTALL)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: twenty bits at a time become four digits."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def utc_text(time: str) -> Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def url_key(url: str | None) -> str:
    """Key that sorts captures by site: host names from the top domain down,
    without "www", then the rest in lower case without the fragment."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of page_id, url, html and captured_at (a
    timestamp). Null html is an empty payload; null urls and times leave
    their header out. Of the pages with equal payloads, that with the
    smallest page_id is a response, and so are rows with the same id."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("captured_at").cast("timestamp"), payload.alias("payload"))
    digests = materialize(pages.select("page_id", sha1_base32(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Only pages whose payload occurs again and that are not its first one.
    revisits = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    size = digests.agg(F.sum("bytes")).first()[0] or 0

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1f]+", "")),
        line("WARC-Date", utc_text("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Profile", F.when(again, PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
        block,
    )
    archives = max(1, -(-size // ARCHIVE_BYTES))
    # Payloads are dealt to their archives once; the join finds them there.
    dealt = pages.repartition(archives, "page_id").join(revisits.repartition(archives, "page_id"), "page_id", "left")
    dealt.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_records(archive: bytes) -> Iterator[tuple]:
    """Captures of an archive: url key, date, page_id, payload bytes and
    digest, record type, page referred to, and the record's place. Payloads
    are taken out by length and hashed anew."""
    at = 0
    while head := RECORD.match(archive, at):
        fields = dict(x.split(b": ", 1) for x in head[1].split(b"\r\n"))
        block = archive[head.end() : head.end() + int(fields[b"Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"][5:].decode()
        if kind == "response":
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        else:
            size = int(http.rpartition(b" ")[2])
        page, first = (int(x[10:-1]) if (x := fields.get(name)) else None for name in (b"WARC-Record-ID", b"WARC-Refers-To"))
        url = fields.get(b"WARC-Target-URI")
        end = head.end() + len(block) + len(RECORD_END)
        yield (url_key(url.decode() if url else None), fields.get(b"WARC-Date", b"").decode(), page, size, digest, kind, first, at, end - at)
        at = end


CAPTURE = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, record_offset long, record_bytes long"
COLUMNS = [x.split()[0] for x in CAPTURE.split(", ")]
ARROW = pa.schema(list(zip(COLUMNS, [pa.int64() if x.endswith("long") else pa.string() for x in CAPTURE.split(", ")], strict=True)))


def capture_histories(archives: DataFrame, pages: DataFrame) -> DataFrame:
    """The captures of all archives in the order of URL key, time and page_id.

    ``archives`` has the columns path and content, as Spark's binaryFile
    reader gives them; ``pages`` (url, captured_at, page_id) is sampled for
    the limits of the ranges. ``history_range`` and ``history_place`` give the
    order over all rows. A URL with many captures may fill several ranges.
    """
    ranges = max(1, -(-pages.count() // RANGE_ROWS))
    share = int(min(1.0, 40 * ranges / max(1, ranges * RANGE_ROWS)) * (1 << 30)) if ranges > 1 else 0
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share).select("url", utc_text("captured_at"), "page_id").collect()
    keys = sorted((url_key(url), date or "", page) for url, date, page in drawn)
    limits = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_left

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = sorted(read_records(gzip.decompress(content.as_buffer())), key=lambda r: r[:3])
                edges = [0, *(bisect_left(rows, limit, key=lambda r: r[:3]) for limit in limits), len(rows)]
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    if a < b:
                        sink = pa.BufferOutputStream()
                        with pa.ipc.new_stream(sink, ARROW) as stream:
                            stream.write(pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows[a:b], strict=True), ARROW, strict=True)], schema=ARROW))
                        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([path.rpartition("/")[2]]), pa.array([sink.getvalue().to_pybytes()])], ["history_range", "archive", "run"])

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("archive")
        parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["run"]]
        first = np.cumsum([0, *map(len, parts)])
        ordered = merge_runs([iter(zip(p["url_key"].to_pylist(), p["captured_at"].to_pylist(), p["page_id"].to_pylist(), range(a, a + len(p)), strict=True)) for p, a in zip(parts, first[:-1].tolist(), strict=True)])
        rows, run = np.array([(item[3], run) for item, run in ordered], np.int64).T
        out = pa.concat_tables(parts).take(rows)
        out = out.append_column("archive", table["archive"].take(run)).append_column("history_range", pa.array(np.full(len(rows), table["history_range"][0].as_py()), pa.int32()))
        return out.append_column("history_place", pa.array(np.arange(len(rows)), pa.int64()))

    sorted_runs = archives.select("path", "content").mapInArrow(runs, "history_range int, archive string, run binary")
    return sorted_runs.groupBy("history_range").applyInArrow(merge, f"{CAPTURE}, archive string, history_range int, history_place long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the checkpoint folder, read these back
    and return their captures in order; see ``write_archives`` and
    ``capture_histories``. Without a column captured_at, the present is the
    time of all captures. An empty table gives no rows."""
    spark = pages.sparkSession
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.lit(datetime.now(UTC).replace(microsecond=0)))
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    return capture_histories(spark.read.format("binaryFile").load(path), pages)
