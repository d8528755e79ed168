"""Find secrets in texts, and prove encoded ones by their structure.

Assignments to password-like names, access key ids and long hexadecimal runs are
reported by their look. Other base64 or hexadecimal runs are reported only when the
decoded bytes parse: as a private key whose nested lengths add up, or as text that
holds such a secret in turn. Signed tokens count when their header decodes to a JSON
object that names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import slices
from snapkeep.tables import read

#: Spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "private_key", "signed_token", "encoded_secret")
BY_LOOK = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: No shorter run is decoded: the shortest private keys take more symbols.
_LEAST = 60
_LINE_END = r"(?:\r?\n|\\r\\n|\\n)"  # as such, or escaped as in JSON
_LINES = rf"(?:[A-Za-z0-9+/]{{{_LEAST},}}+{_LINE_END})++[A-Za-z0-9+/]*+"
_BASE64_RUN = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:{_LINES}|[A-Za-z0-9+/_-]{{{_LEAST},}}+)=*")
_HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}+")
_SYMBOL = re.compile(r"\\[rn]|\s|(.)")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[yw][A-Za-z0-9_-]{8,}+)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++")

_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_SSH_KEY = b"openssh-key-v1\0"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at ``at``; None unless it lies within ``data``."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4:
            return None
        size, start = int.from_bytes(data[start : start + width]), start + width
    return (data[at], start, start + size) if start + size <= len(data) else None


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[start:end]`` to the last byte, if their lengths do."""
    found = []
    while start < end:
        element = _element(data[:end], start)
        if element is None:
            return None
        found.append(element)
        start = element[2]
    return found


def _der_key_bytes(data: bytes) -> int:
    outer = _element(data, 0)
    fields = _elements(data, *outer[1:]) if outer and outer[0] == _SEQUENCE else None
    if not fields:
        return 0
    tags = [tag for tag, _, _ in fields]
    numbers = tags in ([_INTEGER] * 9, [_INTEGER] * 6)  # RSA and DSA
    curve = tags[:2] == [_INTEGER, _OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
    algorithm = next((_elements(data, a, b) for tag, a, b in fields[:2] if tag == _SEQUENCE), None)
    named = bool(algorithm) and algorithm[0][0] == _OID
    wrapped = named and tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
    encrypted = named and tags == [_SEQUENCE, _OCTETS] and [a[0] for a in algorithm] == [_OID, _SEQUENCE]
    return outer[2] if numbers or curve or wrapped or encrypted else 0


def _ssh_key_bytes(data: bytes) -> int:
    """Names of cipher and key derivation, its options, a count of keys, the public keys and the private part."""
    if not data.startswith(_SSH_KEY):
        return 0
    at, left, keys = len(_SSH_KEY), 3, 0
    while left:
        size = int.from_bytes(data[at : at + 4])
        at += 4 + size
        left -= 1
        if not left and not keys:
            keys = int.from_bytes(data[at : at + 4])
            at, left = at + 4, keys + 1
            if not 1 <= keys <= 100:
                return 0
        if at > len(data):
            return 0
    return at


def private_key_bytes(data: bytes) -> int:
    """The length of the private key that ``data`` begins with, or 0."""
    return _der_key_bytes(data) or _ssh_key_bytes(data)


def _from_base64(symbols: str) -> bytes:
    symbols = symbols.rstrip("=").replace("-", "+").replace("_", "/")
    symbols = symbols[: len(symbols) - (len(symbols) % 4 == 1)]
    return base64.b64decode(symbols + "=" * (-len(symbols) % 4))


def _is_signed_header(symbols: str) -> bool:
    try:
        header = json.loads(_from_base64(symbols))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _encoded_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets proven by what their runs of base64 or hexadecimal digits decode to."""
    found = [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if _is_signed_header(m[1])]
    for runs, decode, symbols_of in (
        (_BASE64_RUN, _from_base64, lambda size: -(-4 * size // 3)),
        (_HEX_RUN, bytes.fromhex, lambda size: 2 * size),
    ):
        for run in runs.finditer(text):
            raw = run[0]
            places = [m.start() for m in _SYMBOL.finditer(raw) if m[1]]
            data = decode("".join([raw[k] for k in places]))
            if size := private_key_bytes(data):
                end = run.start() + places[symbols_of(size) - 1] + 1
                while text[end : end + 1] == "=":
                    end += 1
                found.append(("private_key", run.start(), end))
            elif data.isascii() and _encoded_spans(data.decode()):
                found.append(("encoded_secret", *run.span()))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, in characters, ordered by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found + _encoded_spans(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``spans``) for each row: an array of (kind, start, stop), by start, then kind.

    Positions count characters from 0, the stop excluded; spans of different kinds may
    overlap. NULL and empty texts have no spans. Every row is judged by itself, so
    repeated rows and NULL ids stay as they are; other columns are not returned.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches):
        for batch in slices(batches):
            found = [secret_spans(t) for t in batch.column("text").to_pylist()]
            rows = [[{"kind": k, "start": a, "stop": b} for k, a, b in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, spans)], names=["id", "spans"])

    source = documents.select(F.col(doc_id).cast("string").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = source.mapInArrow(scan, "id string, spans array<struct<kind: string, start: long, stop: long>>")
    return found.select(F.col("id").cast(documents.schema[doc_id].dataType).alias(doc_id), "spans")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each visible kind it holds, their digest, and all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_look = F.filter("spans", lambda s: s["kind"].isin(*BY_LOOK))
    return found.select("doc_id", *map(count, BY_LOOK), F.sha2(listed(by_look), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
