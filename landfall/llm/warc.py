"""Write pages as WARC archives and read them back, reassembling segmented records.

Payloads are framed by chunked transfer coding, as a server sends them, and records
longer than a segment are continued in further records.  The reader groups
continuations by the record they originate from, orders them by segment number,
verifies the total length and decodes the framing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import saved

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
# A reader takes a file whole, so this and the segment size bound what one task holds.
RECORDS_PER_FILE = 1_000
# Pages carry no fetch time, and archives of equal pages are to be equal.
WARC_DATE = "1970-01-01T00:00:00Z"

RECORD_FIELDS = ("record_id string, record_type string, target_uri string, payload_digest string,"
                 " refers_to string, segment int, origin string, total_length long, block binary")


def revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """The pages (``revisit``) whose payload (``sha1``) equals that of a page with a larger id (``response``).

    Payloads under ``min_bytes`` are never revisits; null counts as empty.  Only digests
    are shuffled, and copies are counted inside each task first.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    digests = saved(pages.select(F.col(id_col).alias("revisit"), F.octet_length(payload).alias("n"),
                                 F.sha1(payload).alias("sha1")).filter(F.col("n") >= min_bytes), "payload-digests")
    groups = saved(digests.groupBy("sha1", "n").agg(F.max("revisit").alias("response"), F.count("*").alias("copies"))
                   .filter("copies > 1").drop("copies"), "payload-groups")
    return digests.join(groups, ["sha1", "n"]).filter("revisit < response").select("revisit", "sha1", "response").distinct()


def _uri(record_id: str) -> str:
    return f"<urn:page:{record_id}>"


def page_records(record_id: str, url: str, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The WARC records of one page, without the two line breaks that end each record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        chunks = [payload[i:i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
        block = b"".join([http, b"Transfer-Encoding: chunked\r\n\r\n",
                          *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])
    else:
        block = b"%bContent-Length: %d\r\n\r\n" % (http, len(payload))
    segments = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, segment in enumerate(segments, 1):
        first = number == 1
        fields = [("WARC-Type", "continuation" if not first else "response" if refers_to is None else "revisit"),
                  ("WARC-Record-ID", _uri(record_id if first else f"{record_id}:{number}")),
                  ("WARC-Date", WARC_DATE), ("WARC-Target-URI", " ".join(url.split())),
                  ("Content-Length", str(len(segment)))]
        if first:
            fields += [("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest}")]
            if refers_to is not None:
                fields += [("WARC-Refers-To", _uri(refers_to)),
                           ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        if len(segments) > 1:
            fields += [("WARC-Segment-Number", str(number))]
            if not first:
                fields += [("WARC-Segment-Origin-ID", _uri(record_id))]
            if number == len(segments):
                fields += [("WARC-Segment-Total-Length", str(len(block)))]
        head = "".join(f"{k}: {v}\r\n" for k, v in fields)
        yield b"WARC/1.1\r\n" + head.encode() + b"\r\n" + segment


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per page into a new folder of WARC files; copies become revisits.

    Null payloads and addresses count as empty.  Rows that repeat an id, or lack one, give a
    record each, whose name has a number after the id.
    """
    copies = saved(revisits(pages, id_col, payload_col, min_bytes), "page-revisits")
    repeated = saved(pages.groupBy(F.col(id_col).alias("shared")).agg(F.count("*").alias("sharing")).filter("sharing > 1"),
                     "repeated-page-ids")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    name = F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")),
                    F.when(F.col("sharing").isNull(), "").otherwise(F.concat(F.lit(":"), F.monotonically_increasing_id())))
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .join(copies, (F.col("id") == F.col("revisit")) & (F.sha1("payload") == F.col("sha1")), "left")
            .join(repeated, F.col("id").eqNullSafe(F.col("shared")), "left")
            .select(name.alias("id"), "url", "payload", F.col("response").cast("string").alias("refers_to")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = (record for row in batch.itertuples(index=False) for record in page_records(
                row.id, row.url if isinstance(row.url, str) else "",
                row.payload, row.refers_to if isinstance(row.refers_to, str) else None,
                segment_bytes, chunk_bytes))
            yield pd.DataFrame({"value": list(made)})

    # Spark's text writer puts the two line breaks that end a WARC record after each row.
    (rows.mapInPandas(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, in order; raises ValueError where it is damaged."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        head = data[at:end].decode().split("\r\n")
        if end < 0 or not head[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        block = data[end + 4:end + 4 + int(fields["content-length"])]
        at = end + 4 + len(block) + 4
        if len(block) < int(fields["content-length"]) or data[at - 4:at] != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest"),
               "refers_to": fields.get("warc-refers-to"), "segment": int(fields.get("warc-segment-number", 1)),
               "origin": fields.get("warc-segment-origin-id"),
               "total_length": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields
               else None, "block": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of WARC files as it stands in the files."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.split()[0] for f in RECORD_FIELDS.split(",")]
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(list(parse_records(content)), columns=columns).astype(
                    {"total_length": "Int64"})

    return (spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_FIELDS))


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response with chunked framing removed; None where it is damaged."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or len(body) < end + 2 + size:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def reassembled(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the segments of long records put together.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``payload_digest``,
    ``refers_to`` and ``block``, which is null when segments are missing or the total
    length does not match.  Only records with continuations are shuffled.
    """
    kept = ["record_type", "target_uri", "payload_digest", "refers_to"]
    parts = records.filter("origin is not null or total_length is not null or segment > 1")
    origins = saved(parts.select("origin").filter("origin is not null").distinct(), "segmented-records")
    whole = records.filter("origin is null").join(origins.withColumnRenamed("origin", "long"),
                                                  F.col("record_id") == F.col("long"), "left")
    key = F.coalesce("origin", "record_id")
    firsts = whole.filter("long is not null").select(*records.columns)
    segments = F.array_sort(F.collect_list(F.struct("segment", "block")))
    long = (firsts.union(parts.filter("origin is not null")).groupBy(key.alias("record_id"))
            .agg(*[F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in kept],
                 F.max("total_length").alias("total"), segments.alias("segments")))
    in_order = F.col("segments.segment") == F.sequence(F.lit(1), F.size("segments"))
    block = F.reduce("segments", F.lit("").cast("binary"), lambda a, s: F.concat(a, s["block"]))
    long = (long.withColumn("joined", F.when(in_order, block))
            .withColumn("block", F.when(F.octet_length("joined") == F.col("total"), F.col("joined"))))
    return (whole.filter("long is null").select("record_id", *kept, "block")
            .union(long.select("record_id", *kept, "block")))


def _decoded(blocks: pd.Series) -> pd.DataFrame:
    """Length, bare base32 SHA-1 and bytes of the payload in each HTTP response."""
    payloads = blocks.map(lambda b: None if b is None else http_payload(b))
    digests = payloads.map(lambda p: None if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode())
    return pd.DataFrame({"payload_bytes": payloads.map(lambda p: None if p is None else len(p)).astype("Int64"),
                         "payload_digest": digests, "payload": payloads})


def page_id_of(uri: Column) -> Column:
    return F.nullif(F.regexp_extract(uri, r"^<urn:page:([^:>]*)(:\d+)?>$", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of a folder of WARC files, one row per response or revisit.

    Returns ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` and ``payload``, null for revisits.  ``intact``
    is false where segments are missing, the length is wrong, the framing is broken or
    the payload does not have the digest that its record states.
    """
    records = reassembled(read_records(spark, path))
    stated = F.regexp_replace("payload_digest", "^sha1:", "")
    revisit = F.col("record_type") == "revisit"
    length = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\nContent-Length: *(\d+)", 1)
    decode = F.pandas_udf(_decoded, "payload_bytes long, payload_digest string, payload binary")
    read = records.withColumn("body", decode(F.when(~revisit, F.col("block"))))
    return read.select(
        page_id_of(F.col("record_id")).alias("page_id"), F.col("target_uri").alias("url"), "record_type",
        F.when(revisit, length.try_cast("long")).otherwise(F.col("body.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.col("body.payload_digest")).alias("payload_digest"),
        page_id_of(F.col("refers_to")).alias("refers_to"), F.col("body.payload").alias("payload"),
        F.coalesce(revisit | (F.col("body.payload_digest") == stated), F.lit(False)).alias("intact"))
