"""Web archives: write pages as WARC files, and make archives that can be read at any record.

Some tools compress a whole WARC file as one gzip stream, in which no record
can be reached without reading all before it. The normaliser inflates such a
stream once, writes every record again as a gzip member of its own, and writes
an index of the members' offsets beside the archive.

Nulls and odd rows: a null page body is an empty payload; a page without a
url is archived without a target; a page without an id gets no id back; an
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import run_folder, stored
from quayside.sources.files import file_system
from quayside.sources.tables import read_table

READ_BYTES = 1 << 20
ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a WARC response, or as a revisit of the page ``refers_to``, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<{ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url)
    if refers_to is None:
        http += payload
    else:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{ID}{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n"


def inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, piece by piece."""
    stream = zlib.decompressobj(31)
    for data in chunks:
        while data:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(data, READ_BYTES)
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
    if not stream.eof:
        raise ValueError("the gzip stream ends early")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each WARC record's header fields (names in lower case) and the whole record."""
    data = bytearray()

    def filled(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            data.extend(piece)
        return True

    while filled(lambda: b"\r\n\r\n" in data):
        end = data.index(b"\r\n\r\n") + 4
        head = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:] if line)
        head = {k.lower(): v for k, v in head.items()}
        whole = end + int(head["content-length"]) + 4
        if not filled(lambda: len(data) >= whole):
            raise ValueError("the archive ends within a record")
        yield head, bytes(data[:whole])
        del data[:whole]
    if data:
        raise ValueError("the archive ends within a record's header")


def _chunks(source) -> Iterator[bytes]:
    while data := source.read(READ_BYTES):
        yield data


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html, refers_to``) to WARC files under ``folder``, each one gzip stream.

    Returns the files' paths. Each attempt of a task writes a file of its own
    name, and only those of attempts that succeeded are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"{base}/{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(name, compression=None) as out:
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            for batch in batches:
                for page_id, url, html, to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    record = warc_record(_whole(page_id), url, (html or "").encode("utf-8", "replace"), _whole(to), date)
                    out.write(packer.compress(record))
            out.write(packer.flush())
        yield pd.DataFrame({"path": [name]})

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "path string"), "archives")


def _whole(x) -> int | None:
    return None if pd.isna(x) else int(x)


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives record by record under ``folder``, each with an index beside it.

    The index ``<archive>.idx`` has a JSON line for each record: its offset,
    length, id and type. Returns the new archives' paths.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        for path in (p for batch in batches for p in batch["path"]):
            name, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
            with (
                system.open_input_stream(path, compression=None) as source,
                system.open_output_stream(name, compression=None) as out,
                system.open_output_stream(f"{name}.idx", compression=None) as index,
            ):
                for head, record in records(inflated(_chunks(source))):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    line = {"offset": offset, "length": len(member), "id": head["warc-record-id"], "type": head["warc-type"]}
                    index.write(json.dumps(line).encode() + b"\n")
                    offset += len(member)
            yield pd.DataFrame({"path": [name]})

    return stored(files.repartition(max(1, files.count())).mapInPandas(rewrite, "path string"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read every record of normalised archives through their indexes.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``; revisits carry the length and digest of the payload they refer to.
    A payload that does not match its digest raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = file_system(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with system.open_input_stream(f"{path}.idx", compression=None) as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            with system.open_input_file(path) as archive:
                for i in range(0, len(entries), 256):
                    yield pd.DataFrame([parsed(archive.read_at(e["length"], e["offset"])) for e in entries[i : i + 256]], columns=columns)

    def parsed(member: bytes) -> tuple:
        head, record = next(records(iter([zlib.decompress(member, 31)])))
        _, _, block = record[:-4].partition(b"\r\n\r\n")
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
        if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        number = lambda x: int(x[len(ID) + 1 : -1]) if x and x.startswith(f"<{ID}") else None
        return number(head["warc-record-id"]), head.get("warc-target-uri"), kind, number(head.get("warc-refers-to")), length, digest, payload if kind == "response" else None

    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return files.repartition(max(1, files.count())).mapInPandas(read, schema)


def with_first_capture(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the page with the largest id among those of equal payload, null for that page itself.

    Payloads shorter than ``least_bytes`` are not shared.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.select("page_id", F.sha1(body).alias("digest"), F.octet_length(body).alias("bytes")).filter(
        (F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()
    )
    shared = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = prints.join(shared, "digest").filter("page_id <> refers_to").select("page_id", "refers_to", "digest")
    # An id may have several rows: each is matched by its own payload.
    digest = F.sha1(body)
    revisits = revisits.distinct().withColumnsRenamed({"page_id": "revisit_id", "refers_to": "first_id", "digest": "revisit_digest"})
    joined = pages.withColumn("own_digest", digest).join(
        revisits, (F.col("page_id") == F.col("revisit_id")) & (F.col("own_digest") == F.col("revisit_digest")), "left"
    )
    return joined.select(*[pages[c] for c in pages.columns if c != "refers_to"], F.col("first_id").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives, and report each record as read back."""
    root = run_folder(spark, "warc")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    written = write_archives(with_first_capture(pages), f"{root}/whole")
    found = read_archives(normalise_archives(written, f"{root}/by-record"), root)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
