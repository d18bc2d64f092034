"""A content-addressed archive of web pages in WARC files.

Every page gets a record.  The bytes of a payload are stored once, in the response record of the page with the smallest
identifier; pages with equal payloads get revisit records that consist of their exact header and refer to it.
Payloads are matched by SHA-256 and carry their SHA-1 in the header, which reading verifies.  Reading gives the headers
of all records apart from the payloads, and a join on the digest makes the original records whole again.

The files are WARC 1.1, compressed as a whole: a record ends with two line ends, which Spark's text writer puts after each row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_END = "\r\n\r\n"
_RECORD = re.compile(rb"WARC/1\.1\r\n(?:[^\r\n]+\r\n)*?Content-Length: (\d+)\r\n(?:[^\r\n]+\r\n)*\r\n")
_FIELD = re.compile(r"([^:\r\n]+): ([^\r\n]*)\r\n")
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, header string, payload binary, payload_bytes long"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each five hexadecimal digits are four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _header(date: str) -> Column:
    """The header of a record without the last empty line."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace(F.col("url"), "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", page(F.col("page_id"))), field("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNotNull(), field("WARC-Target-URI", url)).otherwise(""), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("record_type") == "revisit", F.concat(field("WARC-Refers-To", page(F.col("owner"))), field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "), F.coalesce(F.octet_length("body"), F.lit(0)).cast("string"),
    )


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", smallest: int = 0, date: str = "1970-01-01T00:00:00Z", per_file: int = 5000, compression: str = "gzip") -> None:
    """Write a record for every row of ``pages`` to new WARC files under ``path``.

    With ``compression`` "gzip" each file is one compressed stream, with "none" it is plain WARC.  A null payload is
    empty.  Payloads of fewer than ``smallest`` bytes are stored with each of their pages.  Of
    repeated rows, one holds the payload and the others revisit it.  Other columns are not read.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.sha2(body, 256).alias("sha256"), body.alias("body"))
    small = F.octet_length("body") < smallest
    slim = rows.select("page_id", "url", "sha256", base32_sha1(F.col("body")).alias("payload_digest"), small.alias("small")).groupBy("page_id", "url", "sha256", "payload_digest", "small").agg(F.count("*").alias("copies"))
    # nulls come after all numbers
    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id", F.col("url").alias("at"))
    owners = slim.groupBy("sha256").agg(F.min(order).alias("first"))
    each = slim.join(owners, "sha256").select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    owned = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.at")) & (F.col("copy") == 1)
    each = each.select("page_id", "url", "sha256", "payload_digest", F.col("first.page_id").alias("owner"), F.when(owned | F.col("small"), "response").otherwise("revisit").alias("record_type"))
    bodies = rows.groupBy(F.col("sha256").alias("of")).agg(F.first("body").alias("body"))
    whole = each.join(bodies, (F.col("sha256") == F.col("of")) & (F.col("record_type") == "response"), "left")
    record = F.concat(_header(date), F.lit(_END), F.coalesce("body", F.lit("")))
    whole.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path, compression=compression)


def parse_records(data: bytes) -> Iterator[tuple[str, bytes]]:
    """Header and payload of each record of a WARC file."""
    at = 0
    while at < len(data):
        head = _RECORD.match(data, at)
        if head is None:
            raise ValueError(f"no record at byte {at}")
        end = head.end() + int(head[1])
        if data[end : end + 4] != _END.encode():
            raise ValueError(f"the record at byte {at} has no end")
        yield head[0].decode(), data[head.end() : end]
        at = end + 4


def _number(urn: str | None) -> int | None:
    return int(n) if urn and (n := urn[len("<urn:page:") : -1]) else None


def _row(header: str, payload: bytes) -> tuple:
    fields = dict(_FIELD.findall(header))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} has other bytes than its digest says")
    whole = kind == "response"
    return _number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _number(fields.get("WARC-Refers-To")), digest, header, payload if whole else None, len(payload) if whole else None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: its header and the fields of that, and for responses the verified payload.

    A damaged record raises an error that says where it stands.
    """

    def parse(batches):
        for b in batches:
            for content in b.column("content"):
                rows, held = [], 0
                data = content.as_buffer().to_pybytes()
                for header, payload in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(_row(header, payload))
                    held += len(payload)
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _FIELDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in _FIELDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])


def restore_records(records: DataFrame) -> DataFrame:
    """All records with the payloads of their pages: a revisit gets that of the response with its digest."""
    payloads = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.first("payload").alias("payload"), F.first("payload_bytes").alias("payload_bytes"))
    return records.drop("payload", "payload_bytes").join(payloads, "payload_digest")
