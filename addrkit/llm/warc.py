"""WARC archives: writing them, and normalizing whole-file gzip streams.

A WARC file compressed as one gzip stream can only be read from its start. The normalizer
inflates such a stream once, record by record, and rewrites every record as a gzip member
of its own. A sidecar index lists each record's file, offset and length, so a reader can
seek to one record and inflate nothing else.

All files are written and read by Spark's own sources, so they can lie in any store that
Spark reaches. Spark's text writer ends every row with a separator, and gzip members must
follow each other without a gap. The last byte of a member is the top byte of its
record's length, so that byte is left to the separator: the records are written in one
go for each value of it. Records under 16 MiB, usually all, share the value 0.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.session import new_output_path, saved
from addrkit.sources.tables import read_table

END = "\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"
# Pages with equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 0
LEVEL = 1
READ = 1 << 20

LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
INDEX = ("file string, offset long, length long, page_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits in base 32.
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, min_shared: int = MIN_SHARED_BYTES, date: str = DATE) -> DataFrame:
    """One WARC record per page as ``record``, without the blank lines that end it.

    Among pages with the same payload the one with the smallest id is a response, the
    others are revisits that refer to it and carry no payload of their own. Null pages
    have an empty payload. Rows without an id are always responses.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    firsts = (pages.filter("page_id is not null").groupBy(F.col("digest").alias("d"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("d", "first"))
    firsts = saved(firsts, "shared-payloads")
    size = F.octet_length("html")
    rows = pages.join(firsts, (F.col("digest") == F.col("d")) & (size >= min_shared), "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))
    target = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), page)), r"[\x00-\x20]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page, F.lit(">\r\nWARC-Target-URI: "), target,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END))
    return rows.select(F.concat(head, block).alias("record"))


def write_monolithic(record_table: DataFrame, path: str) -> None:
    """Write records as WARC files that are one gzip stream each, a file per partition."""
    record_table.write.option("compression", "gzip").option("lineSep", END).text(path)


def inflate(content: bytes) -> Iterator[bytes]:
    """The inflated bytes of all members of a gzip file, a piece at a time."""
    while content:
        stream = zlib.decompressobj(31)
        while not stream.eof and (piece := stream.decompress(content, READ)):
            yield piece
            content = stream.unconsumed_tail
        if not stream.eof:
            raise ValueError("the gzip stream ends early")
        content = stream.unused_data


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with the blank lines that end them, from a stream of inflated bytes."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while True:
            if not need and (head := held.find(b"\r\n\r\n")) >= 0:
                length = LENGTH.search(held, 0, head + 2)
                if not held.startswith(b"WARC/") or not length:
                    raise ValueError("not a WARC record")
                need = head + 4 + int(length[1]) + 4
            if not need or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the last WARC record is cut off")


def _member(record: bytes) -> bytes:
    c = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return c.compress(record) + c.flush()


def normalize(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the gzip WARC files in ``source`` with one member per record in ``target``.

    Takes any mix of members, so files that are already in order come out the same. A
    compressed input file may have up to 2 GB, which Spark reads as one value; the
    inflated side is never held whole.
    """
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in split_records(inflate(content)):
                    rows.append((_member(record), len(record) >> 24))
                    size += len(rows[-1][0])
                    if size > 16 * READ:
                        yield pd.DataFrame(rows, columns=["member", "top"])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["member", "top"])

    files = spark.read.format("binaryFile").load(source).select("content")
    out = saved(files.mapInPandas(members, "member binary, top int"), "warc-members")
    tops = {r.top for r in out.select("top").distinct().collect()}  # 128 values at most
    for top in sorted(tops | {0}):
        rows = out.filter(F.col("top") == top)
        body = F.expr("substring(member, 1, octet_length(member) - 1)").cast("string")
        rows.select(body).write.mode("append").option("lineSep", chr(top)).text(target)


def read_record(record: bytes) -> tuple:
    """Page id, type, page referred to, payload size and digest of one record.

    A response's figures come from its payload, a revisit's from its headers.
    """
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    if fields["WARC-Type"] == "revisit":
        size, digest = int(LENGTH.search(http + b"\r\n")[1]), fields["WARC-Payload-Digest"][5:]
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), size, digest


def build_index(spark: SparkSession, archives: str, path: str) -> DataFrame:
    """Write the sidecar index of normalized archives to ``path`` and return it."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, offset = [], 0
                view = memoryview(content)
                while offset < len(view):
                    stream = zlib.decompressobj(31)
                    parts, at = [], offset
                    while not stream.eof:
                        if at >= len(view):
                            raise ValueError(f"the last member of {name} is cut off")
                        parts.append(stream.decompress(view[at:at + READ]))
                        at += READ
                    end = min(at, len(view)) - len(stream.unused_data)
                    rows.append((name, offset, end - offset, *read_record(b"".join(parts))))
                    offset = end
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in INDEX.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    files.mapInPandas(entries, INDEX).write.parquet(path)
    return spark.read.parquet(path)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to WARC files under ``folder``, normalize them and return their index."""
    spark = pages.sparkSession
    write_monolithic(records(pages), f"{folder}/monolithic")
    normalize(spark, f"{folder}/monolithic", f"{folder}/warc")
    return build_index(spark, f"{folder}/warc", f"{folder}/index")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from them record by record.

    The archives and their index stay in a new folder under the cluster's shared one.
    """
    pages = read_table(spark, data_dir, "pages")
    index = archive_pages(pages, new_output_path(spark, "page-archive"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "file", "offset", "length")
