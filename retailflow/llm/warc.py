"""Write pages as WARC archives with an index, and read records back by byte range.

Archives are gzip files with one member per record, so a record can be read on
its own. A page whose payload another page already holds becomes a revisit
record, which stores headers only. Every task writes archives of its own names
and returns their index entries; an archive counts only through the saved
index, so what a lost or repeated task leaves behind is never read.

The archive folder can be anywhere that pyarrow's file systems reach from all
executors: a shared path, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, table
from retailflow.session import work_dir

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
INDEX = "page_id long, url string, record_type string, payload_digest string, refers_to long, file string, offset long, length long"
_READ = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _escaped(url: str) -> str:
    """`url` with what would end or change a header line percent-encoded."""
    return re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m.group()):02X}", url)


def _unescaped(text: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m.group(1), 16)), text)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit of page `refers_to`."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {_NO_DATE}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_escaped(url)}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's page, url, type, digest, reference, payload length and payload (null for revisits)."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http).group(1))
    revisit = fields["WARC-Type"] == "revisit"
    uri = fields.get("WARC-Target-URI")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": None if uri is None else _unescaped(uri), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload_bytes": size, "payload": None if revisit else payload}


def _frame(rows: list, schema: str) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")], dtype=object)
    return out.astype({"page_id": "Int64", "refers_to": "Int64"})


def with_references(pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest and refers_to of each page: the smallest page_id with an equal payload, if it is another.

    Only digests are compared across pages; html is dealt out once, by page_id.
    Pages without an id, and payloads under MIN_REVISIT_BYTES, refer to none.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    slim = saved(pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")), "page-digests")
    first = (slim.filter((F.col("size") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisits = saved(slim.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    return rows.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write every row of `pages` (page_id, url, html) as a WARC record under `folder`; returns the saved index.

    Null html is an empty payload. An empty table gives an empty index.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                page_id, refers_to = (None if x is None else int(x) for x in (page_id, refers_to))
                record = warc_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), digest, refers_to)
                member = zlib.compress(record, level, wbits=31)
                out.write(member)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", digest, refers_to, name, offset, len(member)))
                offset += len(member)
            yield _frame(rows, INDEX)
        if out is not None:
            out.close()

    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}  # pandas would turn longs beside nulls into doubles
    return saved(with_references(pages).withColumns(ids).mapInPandas(write, INDEX), "warc-index")


def byte_ranges(rows: pd.DataFrame, gap: int = 64 << 10, most: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """Split index rows, sorted by file and offset, into runs that one read each can fetch.

    A run stays in one file, skips at most `gap` bytes between records, and spans at most `most` bytes unless one record does.
    """
    begin = 0
    for i in range(1, len(rows) + 1):
        if i < len(rows):
            end = rows.offset.iat[i - 1] + rows.length.iat[i - 1]
            if (rows.file.iat[i] == rows.file.iat[begin] and rows.offset.iat[i] - end <= gap
                    and rows.offset.iat[i] + rows.length.iat[i] - rows.offset.iat[begin] <= most):
                continue
        yield rows.iloc[begin:i]
        begin = i


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that `index` (any selection of index rows) names, parsed from the archives in `folder`."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in byte_ranges(batch):
                first = int(run.offset.iat[0])
                with files.open_input_file(f"{root}/{run.file.iat[0]}") as archive:
                    data = archive.read_at(int(run.offset.iat[-1] + run.length.iat[-1]) - first, first)
                found = [parse_record(zlib.decompress(data[o - first:o - first + n], wbits=31)) for o, n in zip(run.offset, run.length, strict=True)]
                yield _frame(found, _READ)

    places = index.select("file", "offset", "length")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, _READ)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives; digests are taken anew from the payloads that were read."""
    folder = work_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_records(write_archives(table(spark, sf_dir, "pages"), folder), folder)
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    size = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    return records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to", "url")
