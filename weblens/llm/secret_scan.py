"""Find credentials in texts, and confirm encoded keys by their structure.

Plain patterns find assignments such as ``token = ...``, access key ids and long
hexadecimal strings.  Strings that may hold an encoded key or a signed token are
decoded and parsed: the nested lengths of a key must add up and its fields must
be those of a private key, and a signed token must have a header that names its
algorithm.  Only what parses is reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from weblens.llm.batches import map_documents, texts_of

KINDS = ("assign", "access", "hex", "private_key", "ssh_key", "signed_token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_KEY = re.compile(r"30[0-9A-Fa-f]{62,}")
# Base64 of a nested key starts with M, that of a key in SSH form with b3Blb; either may run over several lines,
# which may be indented, or joined by line breaks written as a backslash and a letter.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
LINE_BREAK = re.compile(_BREAK)
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-Za-z]|b3Blb)[A-Za-z0-9+/]{30,}"
                        rf"(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
SSH_MAGIC = b"openssh-key-v1\0"
# A token starts no search inside another run of its letters, so long runs are read once.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*")


def _decoded(text: str) -> bytes | None:
    """Base64 in either alphabet, with or without padding and line breaks."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the fields that fill ``data`` exactly, or None if their lengths don't add up."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 128:
            size = length - 128
            if not 1 <= size <= 4:
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def is_private_key(data: bytes | None) -> bool:
    """Whether bytes are one sequence with the fields of a private key."""
    outer = _fields(data) if data and data[0] == 0x30 else None
    if not outer or len(outer) != 1 or not (inner := _fields(outer[0][1])) or inner[0][0] != 0x02:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:3] == [0x02, 0x30, 0x04]:  # version, algorithm, key
        algorithm = _fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01" or len(tags) >= 6 and set(tags[:6]) == {0x02}


def is_ssh_key(data: bytes | None) -> bool:
    """Whether bytes are a private key in SSH form: a magic text, then strings led by their lengths."""
    if not data or not data.startswith(SSH_MAGIC):
        return False
    at = len(SSH_MAGIC)
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1


def _claimed(data: bytes) -> int | None:
    """The length of the nested or SSH key at the start of ``data`` by its own lengths, or None if there is none."""
    if data.startswith(SSH_MAGIC):
        at, strings = len(SSH_MAGIC), 3  # cipher, key derivation, its options
        while strings and at < len(data):
            at, strings = at + 4 + int.from_bytes(data[at:at + 4], "big"), strings - 1
        strings, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4  # public keys, and the private part
        while strings and at < len(data):
            at, strings = at + 4 + int.from_bytes(data[at:at + 4], "big"), strings - 1
        return at
    size = max(0, data[1] - 128)
    if data[0] != 0x30 or size > 4 or data[2 + size] not in (0x02, 0x30):
        return None
    return 2 + size + (int.from_bytes(data[2:2 + size], "big") if size else data[1])


def _own_lines(encoded: str) -> str:
    """An encoded key without lines after its end, such as the next entry of a file."""
    plain = LINE_BREAK.sub("", encoded).rstrip("=")
    length = _claimed(base64.b64decode(plain[:len(plain) // 4 * 4]))
    if length is None:
        return encoded
    left, start = -(-4 * length // 3), 0
    for line_break in LINE_BREAK.finditer(encoded):
        left -= line_break.start() - start
        if left <= 0:
            return encoded[:line_break.start()]
        start = line_break.end()
    return encoded


def is_signed_token(text: str) -> bool:
    """Whether three dotted parts are a header that names an algorithm, claims and a signature."""
    header, claims, signature = text.split(".")
    try:
        header, claims = (json.loads(_decoded(part) or b"") for part in (header, claims))
    except ValueError:
        return False
    return (isinstance(header, dict) and isinstance(claims, dict) and isinstance(header.get("alg"), str)
            and (bool(signature) or header["alg"].lower() == "none"))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of :data:`KINDS`."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for match in HEX_KEY.finditer(text):
        if len(match[0]) % 2 == 0 and is_private_key(bytes.fromhex(match[0])):
            found.append(("private_key", *match.span()))
    at = 0
    while match := BASE64_KEY.search(text, at):
        encoded = _own_lines(match[0])
        data, at = _decoded(LINE_BREAK.sub("", encoded)), match.start() + len(encoded)
        if is_private_key(data) or is_ssh_key(data):
            found.append(("private_key" if data[0] == 0x30 else "ssh_key", match.start(), at))
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of every document: ``doc_id, secrets``, an array of (kind, start, end).

    Positions count code points, the end exclusive.  A null or empty text has
    none.  Repeated rows are scanned once each; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return map_documents(docs, ["doc_id", "text"], run,
                         "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
