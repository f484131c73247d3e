"""Converting legacy ARC web archives to WARC.

ARC files start with a version block that says which fields a record's header
line has; the last field is the length of what follows.  The converter reads
records by these lines and lengths and makes up what WARC needs besides: a
record id, an ISO date, a record type and a payload digest.

Of records with the same payload of at least ``REVISIT_BYTES``, one keeps it and
the others become revisits that refer to it.

Archives are read whole, one file at a time, so keep them to some hundred
megabytes, as crawlers do.  Files may be gzipped.  Addresses and content types may
hold spaces.  Where a header line cannot be read, the next one that can follows, and
the part between is listed as skipped.  A record whose length does not lead to the
end of a record reaches to the next header line.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from incimart.session import materialize

REVISIT_BYTES = 1000
# Fields of a header line after the date, by version: type and length; in version 2 also
# status, checksum, location, offset and file between them.
FIELDS_AFTER_DATE = {b"1": 2, b"2": 7}
_ADDRESS_START = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:", re.M)
_IP = re.compile(rb"[0-9A-Fa-f.:]+|-")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CRLF = "\r\n"
ZIP_LEVEL = 4

_ARC_SCHEMA = ("file string, offset long, url string, ip string, date string, content_type string, "
               "http_header binary, payload binary")
_WARC_SCHEMA = ("record_id string, record_type string, date string, ip string, url string, refers_to string, payload_digest string, "
                "http_header binary, payload binary")


def _split_http(url: bytes, block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing empty line, and payload."""
    if url.startswith(b"http") and block.startswith(b"HTTP/"):
        end = re.search(rb"\r?\n\r?\n", block)
        return (block[:end.end()], block[end.end():]) if end else (block, b"")
    return b"", block


def _header(data: bytes, at: int, version: bytes) -> dict | None:
    """The header line at a place, None if it is none.  The date is looked for from
    the right, so that spaces in the address do no harm."""
    end = data.find(b"\n", at)
    values = data[at:end].split(b" ") if end > 0 else []
    if len(values) < 5 or not values[-1].strip().isdigit():
        return None
    if data.startswith(b"filedesc://", at):
        version = b"1" if len(values) == 5 else b"2"
    for date in range(len(values) - 1 - FIELDS_AFTER_DATE[version], 1, -1):
        if values[date].isdigit() and 8 <= len(values[date]) <= 17:
            after = len(values) - 1
            if version == b"2":  # the type ends before the status
                after = next((k for k in range(date + 2, after) if values[k] == b"-" or values[k].isdigit()), after)
            return {"url": b" ".join(values[:date - 1]), "ip": values[date - 1], "date": values[date],
                    "type": b" ".join(values[date + 1:after]), "length": int(values[-1]), "start": end + 1}
    return None


def _next_header(data: bytes, at: int, version: bytes) -> int:
    """Place of the first header line after a place, or the end of the data."""
    for m in _ADDRESS_START.finditer(data, at + 1):
        if (head := _header(data, m.start(), version)) and _IP.fullmatch(head["ip"]):
            return m.start()
    return len(data)


def arc_records(data: bytes) -> Iterator[dict]:
    """Records of one ARC file, the version block first.  A part that is no record
    gives its ``offset`` and, as ``skipped``, its length."""
    version, at = b"1", 0
    while at < len(data):
        if data[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        head = _header(data, at, version)
        if head is None:
            end = _next_header(data, at, version)
            yield {"offset": at, "skipped": end - at}
            at = end
            continue
        end = head["start"] + head["length"]
        if end > len(data) or data[end:end + 1] not in (b"", b"\n", b"\r") and not _header(data, end, version):
            end = _next_header(data, head["start"] - 1, version)
        block = data[head["start"]:end]
        if head["url"].startswith(b"filedesc://") and block[:1] in FIELDS_AFTER_DATE:
            version = block[:1]
        http, payload = _split_http(head["url"], block)
        yield {"offset": at, "url": head["url"].decode("utf-8", "replace"), "ip": head["ip"].decode("ascii", "replace"),
               "date": head["date"].decode("ascii", "replace"), "content_type": head["type"].decode("ascii", "replace"),
               "http_header": http, "payload": payload}
        at = end


def warc_records(data: bytes) -> Iterator[dict]:
    """Records of one WARC file."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split(CRLF)[1:])}
        length = int(head["content-length"])
        http, payload = _split_http(head.get("warc-target-uri", "").encode(), data[end + 4:end + 4 + length])
        yield {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "date": head["warc-date"],
               "ip": head.get("warc-ip-address"), "url": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
               "payload_digest": head.get("warc-payload-digest"), "http_header": http, "payload": payload}
        at = end + 4 + length + 4


def _read(spark: SparkSession, path: str, records: Callable[[bytes], Iterator[dict]], schema: str, per_batch: int = 8 << 20) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                # Not gzip.decompress: it copies what is left of the file for every member.
                data = gzip.GzipFile(fileobj=io.BytesIO(data)).read() if data[:2] == b"\x1f\x8b" else data
                rows, size = [], 0
                for record in records(data):
                    rows.append({"file": file.as_py()} | record)
                    size += len(record.get("payload", b""))
                    if size > per_batch:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder."""
    return _read(spark, path, lambda data: (r for r in arc_records(data) if "skipped" not in r), _ARC_SCHEMA)


def skipped_parts(spark: SparkSession, path: str) -> DataFrame:
    """Parts of the ARC files in a folder that are no records: file, offset and length."""
    parts = lambda data: ({"offset": r["offset"], "length": r["skipped"]} for r in arc_records(data) if "skipped" in r)
    return _read(spark, path, parts, "file string, offset long, length long")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder.  A revisit has no payload; its
    ``refers_to`` names the record that has it."""
    return _read(spark, path, warc_records, _WARC_SCHEMA)


def http_field(http_header: str, name: str) -> Column:
    """Value of one field of the HTTP header, null if absent or empty."""
    found = F.regexp_extract(F.col(http_header).cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def as_warc(records: DataFrame, order: Column | None = None) -> DataFrame:
    """WARC records for ARC records.  Among equal payloads, the record with the
    largest ``order`` (its archive date by default) keeps the payload, and so do
    others that tie with it; revisits refer to one of them."""
    order = F.col("date") if order is None else order
    name = F.sha1(F.concat_ws("|", "file", "offset"))
    uuid = F.concat_ws("-", F.substring(name, 1, 8), F.substring(name, 9, 4), F.concat(F.lit("5"), F.substring(name, 14, 3)),
                       F.concat(F.lit("8"), F.substring(name, 18, 3)), F.substring(name, 21, 12))
    # Parts that a short date lacks are zero.
    day = F.regexp_replace(F.rpad(F.substring("date", 1, 14), 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    kind = (F.when(F.col("url").startswith("filedesc://"), "warcinfo").when(F.octet_length("http_header") > 0, "response")
            .otherwise("resource"))
    rows = records.select(F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("record_id"), kind.alias("record_type"), day.alias("date"),
                          F.when(F.col("ip").rlike("[1-9A-Fa-f]"), F.col("ip")).alias("ip"), "url", "content_type", F.sha1("payload").alias("digest"), order.alias("order"), "http_header", "payload")
    large = (F.octet_length("payload") >= REVISIT_BYTES) & (F.col("record_type") == "response")
    keepers = (rows.where(large).groupBy("digest")
               .agg(F.max(F.struct("order", "record_id")).alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1")
               .select(F.col("digest").alias("shared"), "keeper"))
    # Stored first: if few payloads are shared, the records need no shuffle to meet them.
    joined = rows.join(materialize(keepers, "archives/keepers"), large & (F.col("digest") == F.col("shared")), "left")
    revisit = F.coalesce(~F.col("order").eqNullSafe(F.col("keeper.order")), F.lit(False)) & F.col("shared").isNotNull()
    return joined.select("record_id", F.when(revisit, "revisit").otherwise(F.col("record_type")).alias("record_type"), "date", "ip", "url",
                         "content_type", F.when(revisit, F.col("keeper.record_id")).alias("refers_to"),
                         F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "http_header",
                         F.when(~revisit, F.col("payload")).alias("payload"))


@F.arrow_udf(BinaryType())
def _zipped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each record as a gzip member of its own, without its last byte, which is always zero."""
    import zlib

    def member(data: bytes) -> bytes:
        pack = zlib.compressobj(ZIP_LEVEL, zlib.DEFLATED, 31)
        return pack.compress(data) + pack.flush()

    for batch in batches:
        found = [member(r.as_py()) for r in batch]
        # The last byte belongs to the length; after a record of 16 MB or more, an empty member gives the zero.
        yield pa.array([(m if m[-1] == 0 else m + member(b""))[:-1] for m in found], pa.binary())


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzipped files, one for each partition.  Every record is a gzip
    member of its own, so readers can start at any record."""
    block = F.concat("http_header", F.coalesce("payload", F.lit(b"")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    kind = F.when(F.octet_length("http_header") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))
    head = F.concat_ws(CRLF, F.lit("WARC/1.0"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
                       field("WARC-Date", F.col("date")), field("WARC-IP-Address", F.col("ip")), field("WARC-Target-URI", F.col("url")),
                       field("WARC-Refers-To", F.col("refers_to")), F.when(F.col("refers_to").isNotNull(), field("WARC-Profile", F.lit(REVISIT_PROFILE))),
                       field("WARC-Payload-Digest", F.col("payload_digest")), field("Content-Type", kind),
                       field("Content-Length", F.octet_length(block).cast("string")), F.lit(""), F.lit(""))
    record = F.concat(head.cast("binary"), block, F.lit(CRLF * 2).cast("binary"))
    # The text writer puts a separator after each value, which is here the member's last byte.
    records.select(_zipped.asNondeterministic()(record).cast("string").alias("value")).write.text(path, lineSep="\0")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> DataFrame:
    """Write the records of all ARC files in a folder as WARC files to a new one.
    Returns the parts skipped, which are looked for when this result is read."""
    write_warc(as_warc(read_arc(spark, arc_path), order), warc_path)
    return skipped_parts(spark, arc_path)
