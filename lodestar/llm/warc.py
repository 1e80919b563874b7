"""Derive metadata and plain-text records from the responses of a web archive."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.markup import read_page
from lodestar.llm.words import by_bytes

DERIVED = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
           "content_type string, block_digest string, content_length long, block string")
END = "\r\n"


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base32, as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_fields(header: str) -> tuple[str, list[tuple[str, str]]]:
    """The status line of an HTTP header, and its fields; folded lines are joined."""
    first, _, rest = re.sub(r"\r?\n[ \t]+", " ", header).partition("\n")
    fields = [line.partition(":") for line in rest.splitlines() if ":" in line]
    return first.strip(), [(name.strip(), value.strip()) for name, _, value in fields]


def payload_text(payload: bytes, media: str) -> str | None:
    """The visible text of an HTML or plain-text payload; None for other media types."""
    kind, _, rest = media.lower().partition(";")
    if kind.strip() not in ("text/html", "application/xhtml+xml", "text/plain", ""):
        return None
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", rest)
    try:
        charset = codecs.lookup(named[1]).name if named else "utf-8"
        text = payload.decode(charset, "replace")
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text if kind.strip() == "text/plain" else "\n".join(b.text for b in read_page(text).blocks)


def derive(record_id: str | None, uri: str | None, date: str | None, header: str | None,
           payload: bytes | None) -> list[dict]:
    """The metadata record of one response and, if it has text, its conversion record.

    New identifiers depend on the response's alone, so a repeated run gives the
    same ones. Both records refer to the response, and the metadata names the
    conversion and repeats the source's status, header fields and digest.
    """
    payload = payload or b""
    status, fields = header_fields(header or "")
    media = next((v for k, v in fields if k.lower() == "content-type"), "")
    text = payload_text(payload, media)
    names = {kind: uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} of {record_id or uri or ''}").urn
             for kind in ("metadata", "conversion")}
    about = [("source-status", status), ("source-payload-digest", digest(payload)),
             ("source-payload-length", str(len(payload))), *((f"source-header-{k.lower()}", v) for k, v in fields)]
    if text is not None:
        about.append(("conversion", f"<{names['conversion']}>"))
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}{END}" for k, v in about))]
    if text is not None:
        blocks.append(("conversion", "text/plain", text))
    return [{"warc_type": kind, "record_id": f"<{names[kind]}>", "refers_to": record_id, "target_uri": uri,
             "date": date, "content_type": content, "block_digest": digest(block.encode("utf-8", "replace")),
             "content_length": len(block.encode("utf-8", "replace")), "block": block}
            for kind, content, block in blocks]


def build_derivatives(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Metadata and conversion records of every response, beside its columns ``keep``.

    ``responses`` has record_id, target_uri, date, http_header and payload.
    A null payload counts as empty; a missing content type as HTML.
    """
    fields = ["record_id", "target_uri", "date", "http_header", "payload"]
    kinds = F.expr(f"from_json('{{}}', '{DERIVED}')")
    schema = responses.select(*keep, kinds.alias("made")).select(*keep, "made.*").schema

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "__payload"):
            rows, made = [], []
            for i, values in enumerate(zip(*(c.to_pylist() for c in batch.columns[len(keep):]))):
                records = derive(*values)
                rows += [i] * len(records)
                made += records
            kept = batch.take(pa.array(rows, pa.int64())).columns[:len(keep)]
            own = {c: [r[c] for r in made] for c in schema.names[len(keep):]}
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(v, pa.int64() if c == "content_length" else pa.string()) for c, v in own.items())],
                schema.names)

    return responses.select(*keep, *(F.col(c).alias(f"__{c}") for c in fields)).mapInArrow(build, schema)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped archive files in a new folder ``path``."""
    head = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
            ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
            ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit(END)) for name, c in head]
    (records.select(F.concat(F.lit(f"WARC/1.1{END}"), *(F.coalesce(v, F.lit("")) for v in lines), F.lit(END), "block"))
     .write.mode("errorifexists").option("lineSep", END * 2).option("compression", "gzip").text(path))
