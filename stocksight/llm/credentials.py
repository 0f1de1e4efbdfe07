"""Secrets in texts, confirmed by their structure.

Patterns find assigned passwords, access key ids and long hexadecimal strings.
Base64 and hexadecimal candidates are also decoded: a span is reported if the
bytes are a private or public key whose nested lengths add up, or if a dotted
token starts with a header that names its signature algorithm. The line breaks
of a key may also be escapes, as in JSON, settings files and source code.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stocksight.llm import spans as span
from stocksight.llm.spans import SPANS, Span
from stocksight.llm.tables import read_documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "der_key", "ssh_key")

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
# A line break written as an escape, and the quotes between two string literals that follow it.
ESCAPED_BREAK = r"""\\+[nr](?:["'][\s+.]*["'])?"""
PEM = re.compile(
    rf"-----BEGIN ([A-Z ]{{0,40}})KEY-----((?:(?:\s|{ESCAPED_BREAK})*[A-Z][A-Za-z-]{{1,20}}: [^\r\n\\]++)*)"
    rf"((?:[A-Za-z0-9+/=\s]|\\+/|{ESCAPED_BREAK})+)-----END \1KEY-----"
)
NOT_KEY = re.compile(rf"{ESCAPED_BREAK}|[\s\\]+")
SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")


def decoded(candidate: str) -> bytes:
    """Bytes of a hexadecimal or base64 string (either alphabet), or nothing if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", candidate):
            return bytes.fromhex(candidate)
        plain = candidate.rstrip("=").translate(str.maketrans("-_", "+/"))
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """A private key in one of its usual layouts; public keys, certificates and signatures have others."""
    outer = der_elements(data) if len(data) >= 24 and data[0] == 0x30 else None
    inner = der_elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [0x30, 4]:  # an encrypted key: the algorithm's id, then the key
        return inner[0][1][:1] == b"\x06" and len(inner[1][1]) >= 16
    if inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    # After a version: the key itself, an algorithm and the key, or the key's numbers.
    return (tags[1] == 4 and len(inner[1][1]) >= 16) or tags[1:3] == [0x30, 4] or tags[1:6] == [2] * 5


def is_ssh_key(data: bytes) -> bool:
    """The marker of a private key file."""
    return data.startswith(b"openssh-key-v1\0")


def is_signed_header(part: str) -> bool:
    """A token header: a JSON object that names an algorithm."""
    try:
        header = json.loads(decoded(part))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def key_kind(candidate: str) -> str | None:
    """What kind of key an encoded string holds, also as a whole PEM file that was encoded again."""
    data = decoded(candidate)
    if data.startswith(b"-----BEGIN"):
        inner = PEM.search(data.decode("ascii", "replace"))
        return pem_kind(inner) if inner else None
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def pem_kind(block: re.Match) -> str | None:
    label, headers, body = block.groups()
    body = NOT_KEY.sub("", body)
    if "PRIVATE" in label and "ENCRYPTED" in headers:  # nothing inside can be read, but ciphers fill blocks
        data = decoded(body)
        return "der_key" if len(data) >= 32 and len(data) % 8 == 0 else None
    return key_kind(body)


def find_secrets(text: str) -> list[Span]:
    """All spans (kind, start, end), by start and then by the order of KINDS."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [("signed_token", m.start(), m.end()) for m in SIGNED.finditer(text) if is_signed_header(m[1])]
    blocks = []
    if "-----BEGIN" in text:
        for m in PEM.finditer(text):
            if kind := pem_kind(m):
                blocks.append((kind, m.start(), m.end()))
    for m in ENCODED.finditer(text):
        if not any(a <= m.start() < b for _, a, b in blocks) and (kind := key_kind(m[0])):
            blocks.append((kind, m.start(), m.end()))
    return sorted(found + blocks, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of every text; NULL counts as empty."""
    return span.to_arrow([find_secrets(t.as_py() or "") for t in texts])


@F.arrow_udf(StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    """Every text with its secrets replaced by [SECRET]; NULL stays NULL."""
    values = (t.as_py() for t in texts)
    return pa.array(
        [t if t is None else span.mask(t, [(a, b) for _, a, b in find_secrets(t)], "[SECRET]") for t in values],
        pa.string(),
    )


def scan_secrets(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """doc_id and ``spans`` of every row; other columns are ignored, repeated rows are each scanned."""
    return docs.select("doc_id", secret_spans(F.col(text) if isinstance(text, str) else text).alias("spans"))


def scan_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the whole corpus: counts by kind, a digest of the pattern matches, and all spans."""
    spans = F.col("spans")
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[span.count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span.rendered(span.only(spans, BASE_KINDS)), 256).alias("base_sha256"),
        span.rendered(spans).alias("spans"),
    )
