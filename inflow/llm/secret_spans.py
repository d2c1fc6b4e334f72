"""Secret scans that also look inside encoded parts of a text.

A worklist starts with the text itself. Every layer is scanned, and each URL,
Unicode, base64 or compressed part in it becomes a layer of its own until nothing
is left to unwrap. What a layer holds is reported at the place of the encoded part.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.sources.catalog import read_table

#: Kinds in report order: pattern, group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64_CODED = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++)++={0,2}")
#: Escaped percent signs of several layers; all but the last can be unwrapped at once.
NESTED = re.compile(r"%(?:25){2,}")
#: Compressed layers are read in windows of so many bytes that share an overlap, so their size is no limit.
WINDOW, OVERLAP = 1 << 22, 1 << 14
#: What a code that is not complete at the end of a window may consist of.
CODED = bytes(range(33, 127)) + b"\r\n"

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Kind, start and end (exclusive) of the secrets that stand in ``text`` as they are."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _readings(data: bytes) -> Iterator[str]:
    """``data`` as UTF-8, and if it has zero bytes as UTF-16 of either byte order; what is invalid is replaced."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data:
        yield data.decode("utf-16-le", "replace")
        yield (data[1:] + b"\0").decode("utf-16-le", "replace")


def _compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """What all compressed members in ``chunks`` hold, and what follows them as it is."""
    inflate = zlib.decompressobj(wbits=47)
    try:
        for data in chunks:
            piece = b""
            while data or (len(piece) == WINDOW and not inflate.eof):
                if inflate.eof:
                    if len(data) < 3:
                        data += next(chunks, b"")
                    if not _compressed(data):
                        yield data
                        yield from chunks
                        return
                    inflate = zlib.decompressobj(wbits=47)
                piece = inflate.decompress(data, WINDOW)
                data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
                yield piece
    except zlib.error:
        pass


def _as_text(data: bytes) -> Iterator[str]:
    """The texts that decoded bytes may hold: their own, and what they inflate to, as
    often as that is compressed again and was not seen before. A code at the end of a
    window waits for the next one, so only the longest code must fit memory."""
    seen, depth = set(), 0
    while True:
        chunks = iter([data])
        for _ in range(depth):
            chunks = _inflated(chunks)
        digest, head, rest = sha256(), b"", b""
        for chunk in chunks:
            digest.update(chunk)
            head = head if len(head) > 2 else head + chunk[:3]
            rest += chunk
            if (end := len(rest.rstrip(CODED))) > OVERLAP:
                yield from _readings(rest[:end])
                rest = rest[end - OVERLAP :]
        yield from _readings(rest)
        if not _compressed(head) or digest.digest() in seen:
            return
        seen.add(digest.digest())
        depth += 1


def _base64_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of base64 codes: those within a line, and those wrapped into lines of equal length and a last one."""
    for part in BASE64_CODED.finditer(text):
        yield part.span()
    for run in BASE64_WRAPPED.finditer(text):
        lines = [(run.start() + m.start(), run.start() + m.end()) for m in re.finditer(r"[^\r\n]+", run[0])]
        sizes, first = [end - start for start, end in lines], 0
        while first < len(lines) - 1:
            last = first + 1
            while last < len(lines) - 1 and sizes[last + 1] == sizes[first + 1]:
                last += 1
            if last < len(lines) - 1 and sizes[last + 1] < sizes[last]:
                yield lines[first][0], lines[last + 1][1]
            else:
                yield lines[first][0], lines[last][1]
            first = last if sizes[first] == sizes[first + 1] else first + 1


def _unescape(match: re.Match[str]) -> str:
    return chr(int(match[1] or match[2], 16))


def encoded_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and decoded text of each part of ``text`` that is encoded in some way:
    words with URL codes, stretches of a line from its first Unicode escape to its
    last, and base64 codes, wrapped ones included."""
    if "%" in text:
        for part in re.finditer(r"\S+", text):
            if "%" in part[0] and (data := unquote_to_bytes(part[0])) != part[0].encode("utf-8", "replace"):
                for inner in _as_text(data):
                    yield *part.span(), inner
    if "\\" in text:
        for line in re.finditer(r"[^\n]+", text):
            if escapes := list(ESCAPE.finditer(line[0])):
                start = line[0].rfind(" ", 0, escapes[0].start()) + 1
                end = line[0].find(" ", escapes[-1].end())
                part = line[0][start : end if end >= 0 else None]
                inner = ESCAPE.sub(_unescape, part).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
                yield line.start() + start, line.start() + start + len(part), inner
    for start, end in _base64_runs(text):
        code = re.sub(r"[\r\n=]+", "", text[start:end]).translate({45: 43, 95: 47})
        code = code[:-1] if len(code) % 4 == 1 else code
        for inner in _as_text(base64.b64decode(code + "=" * (-len(code) % 4))):
            yield start, end, inner


def all_spans(text: str) -> list[Span]:
    """The base spans of ``text``, and spans of encoded parts that hold secrets.

    A secret found in a deeper layer is placed at the part of the original text
    that its layer came from. A layer seen there before is not unwrapped again, so
    texts that decode to themselves or to each other end.
    """
    found, seen = set(base_spans(text)), set()
    work = list(encoded_parts(text))
    while work:
        start, end, layer = part = work.pop()
        if part not in seen:
            seen.add(part)
            found.update((kind, start, end) for kind, *_ in base_spans(layer))
            work += ((start, end, inner) for _, _, inner in encoded_parts(NESTED.sub("%25", layer)))
    order = list(KINDS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0]), s[2]))


SPANS = "array<struct<kind: string, start: int, end: int>>"


def secret_spans(text: str | Column) -> Column:
    """Struct of ``base`` and ``found`` spans of each whole text; a null text has none."""

    @F.arrow_udf(f"struct<base: {SPANS}, found: {SPANS}>")
    def of_texts(texts: pa.Array) -> pa.Array:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = [(base_spans(t), all_spans(t)) for t in (x.as_py() for x in texts)]
        listed = (pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in rows], span) for i in (0, 1))
        return pa.StructArray.from_arrays(list(listed), ["base", "found"])

    return of_texts(F.coalesce(text, F.lit("")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` and ``found`` of every row of ``docs``: the secrets that stand
    in its text as they are, and those together with what its encoded parts hold."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("spans")).select(id_col, "spans.*")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain spans, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("found").alias("spans"))
