"""Find credentials in texts: plain patterns, and encoded keys and signed tokens
that are reported only once their decoded structure is confirmed."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import by_bytes

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Candidates of the structural kinds.
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]*)-----END \1-----")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
# How a key begins in base64; its lines may go on after breaks, which JSON and settings files write with a backslash.
KEY_HEAD = re.compile(r"(?:M[A-I][A-Za-z0-9+/]{10}|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]*")
DER_HEAD = re.compile(rb"0(?:[\x1e-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\x00-\x03]", re.DOTALL)
LETTER = re.compile(r"[A-Za-z0-9+/]")
LINE_OR_BREAK = re.compile(r"([A-Za-z0-9+/]+)|(?:\\+[nrt]?|\s)+")
PADDING = re.compile(r"(?:=|\\+u003[dD]){0,2}")
ESCAPE = re.compile(r"\\+(?:u00([0-9A-Fa-f]{2})|[nrt])?")
ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")

KINDS = ("assign", "access", "hex", "key", "signed")
BASE = KINDS[:3]


def _decode(text: str) -> bytes | None:
    """The bytes of standard or URL-safe base64, padded or not; None if it isn't any.

    White space and escaped characters, as in JSON, may part it.
    """
    if "\\" in text:
        text = ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "", text)
    text = re.sub(r"\s", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, if its length fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 128:
        width = size - 128
        if not 1 <= width <= 4 or start + width > end or data[start] == 0:
            return None
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
        if size < 128:
            return None
    return (tag, start, start + size) if start + size <= end else None


def _container_end(data: bytes) -> int:
    """Where an OpenSSH container ends, after its public keys and the private part; 0 if it has none."""
    def skip(at: int, fields: int) -> int:
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at

    at = skip(15, 3)  # cipher, key derivation and its options, each after its length
    keys = int.from_bytes(data[at:at + 4], "big")
    return skip(at + 4, keys + 1) if 1 <= keys <= 16 else 0


def is_private_key(data: bytes | None) -> bool:
    """Whether bytes hold one private key: an OpenSSH container, or a DER sequence
    that its elements fill exactly, beginning with a small version number and
    holding a second number, an octet string or an algorithm with its key."""
    if not data:
        return False
    if data.startswith(b"openssh-key-v1\0"):
        at, size = 15, len(data)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            if at + 4 > size:
                return False
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= size and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    whole = _element(data, 0, len(data))
    if whole is None or whole[0] != 0x30 or whole[2] != len(data):
        return False
    parts, at = [], whole[1]
    while at < whole[2]:
        part = _element(data, at, whole[2])
        if part is None:
            return False
        parts.append(part)
        at = part[2]
    if len(parts) < 3 or parts[0][0] != 2 or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 3:
        return False
    tags = [p[0] for p in parts]
    return tags[1:3] == [0x30, 4] or tags[1] == 4 or len(tags) >= 6 and set(tags[:6]) == {2}


def is_signed_token(header: str, claims: str) -> bool:
    """Whether a three-part token has a JSON header naming its algorithm, and JSON claims."""
    try:
        head, body = (json.loads(_decode(part) or b"") for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def wrapped_key(text: str, start: int) -> int | None:
    """The end of the private key whose base64 begins at ``start`` and may go on over lines.

    The key's own length tells how many letters belong to it: they must end where a line does.
    """
    before = text[max(start - 2, 0):start]
    if LETTER.match(before[-1:]) and not (before[0] == "\\" and before[1] in "nrt"):
        return None
    head = _decode(text[start:start + 12]) or b""
    if head[:1] == b"0":
        if not DER_HEAD.match(head):
            return None
        width = max(head[1] - 128, 0)
        size = 2 + width + (int.from_bytes(head[2:2 + width], "big") if width else head[1])
        most = -(-size * 4 // 3)
    else:
        size, most = 0, len(text)
    lines, count, at = [], 0, start
    while count < most and (part := LINE_OR_BREAK.match(text, at)):
        at = part.end()
        if part[1]:
            count += len(part[1])
            lines.append((part[1], count, at))
    letters = "".join(line for line, _, _ in lines)
    data = _decode(letters[:count - (count % 4 == 1)]) or b""
    size = size or _container_end(data)
    end = next((end for _, count, end in lines if count == -(-size * 4 // 3)), None)
    if end is None or not is_private_key(data[:size]):
        return None
    return PADDING.match(text, end).end()


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind number, end), ordered; ends are exclusive code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    keys = {(m.start(), 3, m.end()) for m in ARMOUR.finditer(text) if is_private_key(_decode(m[2]))}
    keys |= {(m.start(), 3, end) for m in KEY_HEAD.finditer(text) if (end := wrapped_key(text, m.start()))}
    keys |= {(m.start(), 3, m.end()) for m in ENCODED.finditer(text) if is_private_key(_decode(m[0]))}
    keys |= {(m.start(), 3, m.end()) for m in ENCODED_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))}
    last = 0
    for start, kind, end in sorted(keys, key=lambda k: (k[0], -k[2])):
        if end > last:  # otherwise it is a part of the key before
            spans.append((start, kind, end))
            last = end
    spans += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(spans)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[removed]") -> str:
    """The text with every stretch that spans cover replaced by one ``mark``."""
    parts, at, end = [], 0, -1
    for start, _, stop in spans:
        if start > end:
            parts += [text[max(end, 0):start], mark]
        end = max(end, stop)
    return "".join([*parts, text[max(end, 0):]]) if spans else text


def scan_secrets(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, with the list of its secrets.

    ``secrets`` has (start, kind, end) in order of start, then of KINDS, and
    ``redacted`` the text without them. Null texts have no secrets and stay null.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "__text"):
            texts = batch.column(len(keep)).to_pylist()
            found = [find_secrets(text) if text else [] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans] for spans in found],
                          pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))),
                 pa.array([redact(t, s) if s else t for t, s in zip(texts, found)], pa.string())],
                [*keep, "secrets", "redacted"])

    schema = documents.select(*keep, F.expr(
        "cast(null as array<struct<start: bigint, kind: string, end: bigint>>)").alias("secrets"),
        F.lit(None).cast("string").alias("redacted")).schema
    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(scan, schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold credentials? Counts, and spans as text.

    ``base_sha256`` is a digest of the plain-pattern spans, to compare scans.
    """
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
