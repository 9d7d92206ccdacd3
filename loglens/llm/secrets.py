"""Credentials inside texts: known shapes, and strings too novel to be words.

Three patterns find assignments (``password = ...``), access keys and long
hexadecimal strings. Beyond them, every long string with a digit that begins shortly after a
sensitive word is compressed with zstandard, primed with the surrounding text and a
dictionary of common identifiers. Names and words that the dictionary or the neighbourhood
already holds add few bytes; a random credential adds nearly its own length and
is reported as ``novel``.

Spans are code points, end exclusive, ordered by start and then by kind. NULL and
empty texts have none.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LEAST_SECRET = 6
KINDS = ["assign", "access", "hex", "novel"]

SENSITIVE = re.compile(r"(?i:passw|passphrase|pwd|secret|token|credential|private|bearer|auth|key)", re.ASCII)
VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
REACH = 48
LOOK_AHEAD = 64
NEIGHBOURHOOD = 400
LEAST_NOVELTY = 0.9

# Fragments that identifiers, paths and settings are commonly made of.
IDENTIFIERS = (
    "access account address admin api application authorization aws base64 bearer bucket cache certificate class "
    "client cluster com config connection container context credential data database default description "
    "development document email enabled endpoint environment error example export false file filename function "
    "getValue github google header host html http https id identifier image import index instance interface "
    "key language license localhost login message method module name namespace number object option org "
    "organization output package parameter passphrase password path port private production project property "
    "provider public query reference region repository request resource response return schema secret security "
    "server service session setting signature source ssh static status storage string subscription table "
    "template test timestamp token true type update url user username utf8 value variable version window "
    "0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 2020 2021 2022 2023 2024 2025 -01-01 00:00:00"
).encode()


def novelty(value: str, around: str) -> float:
    """Compressed bytes that ``value`` adds beside its surroundings, per byte."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_dict_id=False)
    data = value.encode()
    return (len(packer.compress(data)) - len(packer.compress(b""))) / len(data)


def novel_spans(text: str) -> set[tuple[int, int]]:
    """Incompressible strings that begin within ``REACH`` characters of a sensitive word."""
    measured: dict[tuple[int, int], bool] = {}
    for word in SENSITIVE.finditer(text):
        at, last = word.end(), word.end() + REACH
        while (near := VALUE.search(text, at, last + LOOK_AHEAD)) and near.start() <= last:
            found = VALUE.match(text, near.start())
            start, at = found.span()
            if (start, at) not in measured:
                around = text[max(0, start - NEIGHBOURHOOD):start] + text[at:at + NEIGHBOURHOOD]
                measured[start, at] = novelty(found[0], around.replace(found[0], " ")) >= LEAST_NOVELTY
    return {span for span, novel in measured.items() if novel}


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text."""
    if not text:
        return []
    spans = [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    if SENSITIVE.search(text):
        spans += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= LEAST_SECRET]
        known = list(spans)
        spans += [("novel", a, b) for a, b in novel_spans(text) if all(b <= start or end <= a for _, start, end in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_column(text: Column) -> Column:
    """All secrets of a text as an array of structs (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts], kind)

    return find(text)


def redact(text: str | None, mark: str) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def document_secrets(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each known kind, a digest of those
    spans, and all spans as text (``kind:start:end``, comma-joined)."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    known = KINDS[:3]
    listed = docs.select("doc_id", secrets_column(F.col("text")).alias("found"))
    return listed.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in known],
        F.sha2(written(of_kinds(*known)), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; ``n_chars``, where there
    is one, is counted anew."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py(), mark) for t in texts], pa.string())

    out = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
