"""Web archives: WARC files of pages, and records read back by their boundary chain.

Each record says how long it is, and so where the next one starts. A reader finds
every place that looks like the start of a record, takes each one's successor, and
keeps what pointer jumping reaches from the start of the file. Text inside a page
that looks like a record is never reached.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 16 << 20
LEAST_REPEAT = 1000
BATCH_RECORDS = 500
END = "\r\n\r\n"
_START = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"(?im)^([\w-]+):[ \t]*(.*?)\r?$")


def _name(id_: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Writes a record for each row to gzipped WARC files in the new folder ``path``.

    Of rows with equal payloads of at least ``LEAST_REPEAT`` bytes, the one with the
    largest id is a response; the others are revisits, which name it and hold no
    payload. A null payload is empty. Rows with equal ids and payloads are alike.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha1(F.col("payload").cast("binary"))})
    repeated = (rows.where(F.col("size") >= LEAST_REPEAT).groupBy("digest")
                .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    mean = rows.agg(F.avg("size")).first()[0] or 1
    revisit = F.coalesce(F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _name(F.col("id"))),
        line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Payload-Length", F.col("size").cast("string")),
        F.when(revisit, line("WARC-Refers-To", _name(F.col("original")))).otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    (rows.join(repeated, "digest", "left").select(record.alias("value")).write
     .option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES // max(mean, 1)))).text(path))


def record_spans(data: bytes) -> list[tuple[int, int, int]]:
    """Start, start of content and end of content of each record on the chain from the first byte."""
    spans, after = [], []
    for found in _START.finditer(data):
        head = data.find(END.encode(), found.end() - 2)
        size = next((v for k, v in _FIELD.findall(data, found.end(), max(head, 0)) if k.lower() == b"content-length"), b"")
        if size.isdigit():
            spans.append((found.start(), head + len(END), head + len(END) + int(size)))
            after.append(spans[-1][2] + len(END))
    starts = np.array([s for s, _, _ in spans] + [len(data)])
    last = len(spans)
    place = np.minimum(np.searchsorted(starts, after), last)
    jump = np.append(np.where(starts[place] == after, place, last), last).astype(np.int64)
    reached = np.zeros(last + 1, bool)
    reached[0] = starts[0] == 0
    while (jump < last).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return [span for span, kept in zip(spans, reached[:-1], strict=True) if kept and span[2] <= len(data)]


def _records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for contents in files:
        for data in contents["content"]:
            data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            spans = record_spans(data)
            for at in range(0, len(spans), BATCH_RECORDS):
                some = spans[at:at + BATCH_RECORDS]
                heads = [{k.decode().lower(): v.decode(errors="replace") for k, v in _FIELD.findall(data, start, body)}
                         for start, body, _ in some]
                get = lambda name: [h.get(name) for h in heads]
                yield pd.DataFrame({
                    "record_id": get("warc-record-id"), "type": get("warc-type"), "url": get("warc-target-uri"),
                    "refers_to": get("warc-refers-to"), "digest": get("warc-payload-digest"),
                    "size": get("payload-length"), "payload": [data[body:end] for _, body, end in some]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, gzipped or not.

    Columns: record_id, type, url, refers_to, digest, size (header fields as text, null
    where a record lacks one) and payload (binary). A file is read by one task, so keep
    files to some hundred MB. What follows a record of wrong length is left out.
    """
    return (spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        _records, "record_id string, type string, url string, refers_to string, digest string, size string, payload binary"))


def record_number(name: Column) -> Column:
    """The id that a record's name was made from."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
