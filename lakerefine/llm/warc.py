"""WARC archives of web pages: writing with revisit and continuation records,
reading with reassembly.

Spark writes and reads the archives as text split at the version line that
starts every record, so both work on any file system Spark knows and a file
is read record by record.  The writer frames payloads in chunks and ends a
chunk inside any version that a payload happens to name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm.staging import staged
from lakerefine.tasks import ship_package

VERSION = "WARC/1.1\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, least_revisit: int = 1000, segment_chars: int = 16_000) -> None:
    """Write one record per page (page_id, url, html) to gzip files under `path`.

    Of pages with equal payloads of at least `least_revisit` bytes the one
    with the largest id is stored and the others refer to it.  Payloads longer
    than a segment go on in continuation records.  A null html is an empty
    payload, a null url an empty address; rows with a null id are left out,
    and equal payloads of one id count once.
    """
    ship_package()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("bytes"),
    )
    # Which pages refer to which is found without their texts; those then join
    # by page, so a very common page is spread over all tasks.
    large = staged(rows.where(F.col("bytes") >= least_revisit).select("page_id", "digest"), "warc-digests")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored"))
    others = large.join(stored, "digest").where("page_id != stored").distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                out = [r for row in batch.slice(start, 200).to_pylist() for r in page_records(row, segment_chars)]
                yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.string())})

    named = rows.join(others, ["page_id", "digest"], "left").dropDuplicates(["page_id", "digest"])
    lines = named.select("page_id", "url", "html", "digest", "stored").mapInArrow(records, "value string")
    lines.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def page_records(row: dict, segment_chars: int) -> Iterator[str]:
    """The WARC records of one page, each without its last line feed."""
    name = f"urn:page:{row['page_id']}:{row['digest']}"
    address = re.sub(r"\s+", "%20", row["url"]).replace("WARC/1.1", "WARC/1%2E1")
    fields = {"WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{row['digest']}"}
    if row["stored"] is not None and row["stored"] != row["page_id"]:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['stored']}:{row['digest']}>", "WARC-Profile": REVISIT}
        yield _record("revisit", name, fields, "")
        return
    block = HTTP + "".join(_chunks(row["html"]))
    parts = [block[i : i + segment_chars] for i in range(0, len(block), segment_chars)]
    for number, part in enumerate(parts, 1):
        own = dict(fields) if number == 1 else {"WARC-Segment-Origin-ID": f"<{name}>"}
        if len(parts) > 1:
            own["WARC-Segment-Number"] = str(number)
        if number == len(parts) > 1:
            own["WARC-Segment-Total-Length"] = str(len(block.encode()))
        yield _record("response" if number == 1 else "continuation", name if number == 1 else f"{name}:{number}", own, part)


def _chunks(text: str, size: int = 8_000) -> Iterator[str]:
    """Chunked transfer framing.  No chunk holds a whole version: with the line
    end after the chunk, or after the record, it would read as a version line."""
    for piece in re.split(r"(?<=WARC/)(?=1\.1)", text):
        for i in range(0, len(piece), size):
            part = piece[i : i + size]
            yield f"{len(part.encode()):x}\r\n{part}\r\n"
    yield "0\r\n\r\n"


def _record(kind: str, name: str, fields: dict[str, str], block: str) -> str:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **fields, "Content-Length": str(len(block.encode()))}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + f"\r\n{block}\r\n\r"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, url, record_type, payload, payload_digest, refers_to) of
    every page record under `path`.

    Continuation records are put behind their origin by segment number; the
    total length, the chunk framing and the length of every record are
    checked, and a damaged record raises.  A revisit has no payload of its
    own.  Only records with continuations are shuffled.
    """
    ship_package()
    kinds = "record_id string, number int, record_type string, url string, digest string, refers_to string, total long, block binary"
    names = [part.split()[0] for part in kinds.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [parsed(v.as_py()) for v in batch.column(0).slice(start, 500) if len(v.as_py())]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                kinds, parts = part.column("record_type").to_pylist(), part.column("parts").to_pylist()
                out = [None if k == "revisit" else payload_of(p) for k, p in zip(kinds, parts, strict=True)]
                at = part.schema.get_field_index("parts")
                yield part.set_column(at, "payload", pa.array(out, pa.binary()))

    lines = spark.read.option("lineSep", VERSION).text(path)
    continued = F.contains("value", F.lit("WARC-Segment-Number:"))
    whole, parts = (lines.where(c).select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, kinds) for c in (~continued, continued))
    first = F.col("number") == 1
    segments = F.struct("number", "total", "block")
    joined = (
        parts.groupBy("record_id")
        .agg(
            *(F.max(F.when(first, F.col(c))).alias(c) for c in ("url", "record_type", "digest", "refers_to")),
            F.sort_array(F.collect_set(segments)).alias("parts"),
        )
    )
    pages = joined.unionByName(whole.withColumn("parts", F.array(segments)).drop("number", "total", "block"))
    pages = pages.select("record_id", "url", "record_type", "parts", F.col("digest").alias("payload_digest"), "refers_to")
    return pages.mapInArrow(
        payloads, "record_id string, url string, record_type string, payload binary, payload_digest string, refers_to string"
    )


def parsed(record: bytes) -> tuple:
    """The fields of one record that reassembly needs."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n"))}
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not have the length it states")
    name = fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>")
    total = fields.get("warc-segment-total-length")
    return (
        name,
        int(fields.get("warc-segment-number", 1)),
        fields["warc-type"],
        fields.get("warc-target-uri"),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        int(total) if total else None,
        rest[:length],
    )


def payload_of(parts: list[dict]) -> bytes:
    """The payload of a response given as its segments in order."""
    block = b"".join(p["block"] for p in parts)
    numbers, total = [p["number"] for p in parts], parts[-1]["total"]
    if numbers != list(range(1, len(parts) + 1)) or (len(parts) > 1 and total != len(block)):
        raise ValueError(f"segments {numbers} with {len(block)} of {total} bytes are not a whole record")
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
