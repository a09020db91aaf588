"""Finds secrets in texts, also where they are encoded.

A text is searched for passwords and keys that are assigned to a name, for
access keys and for long hexadecimal numbers. Then whatever it holds in
URL escapes, Unicode escapes or base64, compressed or not, is unwrapped; each
such layer is searched and unwrapped in turn until nothing is left. What is
found there is reported at the place in the text that it came from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: A text's compressed parts are unpacked up to this many bytes in all, so that a
#: few bytes made to unpack without end cannot stop a job.
MOST_UNPACKED = 1 << 26

_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                       r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_LEAST_ASSIGNED = 8
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U00[0-9A-Fa-f]{6}|\\x[0-9A-Fa-f]{2})+")
_UNICODE_ONE = re.compile(r"\\[uUx]([0-9A-Fa-f]+?)(?=\\|$)")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{18,}")  # shorter ones hold no secret
_UNPACKERS = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"BZh": bz2.BZ2Decompressor,
              b"\xfd7zXZ": lzma.LZMADecompressor, b"\x78\x01": zlib.decompressobj,
              b"\x78\x5e": zlib.decompressobj, b"\x78\x9c": zlib.decompressobj,
              b"\x78\xda": zlib.decompressobj}
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("layers", pa.string())]))


class Layer(NamedTuple):
    """Text or bytes, each character or byte with its place (from, to) in the whole text."""

    content: str | bytes
    begins: np.ndarray
    ends: np.ndarray
    way: tuple[str, ...]


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in a text as they are."""
    for found in _ASSIGNED.finditer(text):
        if len(found[1]) >= _LEAST_ASSIGNED:
            yield "assign", *found.span()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for found in pattern.finditer(text):
            yield kind, *found.span()


def _as_text(data: Layer, errors: str = "surrogateescape") -> Layer:
    """Bytes read as UTF-8; a byte that is none becomes a character of its own."""
    text = data.content.decode(errors=errors)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    sizes[(codes >= 0xDC80) & (codes <= 0xDCFF)] = 1
    to = np.cumsum(sizes)
    return data._replace(content=text, begins=data.begins[to - sizes], ends=data.ends[to - 1])


def _url(escapes: str, begins: np.ndarray, ends: np.ndarray) -> Layer:
    return _as_text(Layer(bytes.fromhex(escapes.replace("%", "")), begins[::3], ends[2::3], ()))


def _unicode(escapes: str, begins: np.ndarray, ends: np.ndarray) -> Layer:
    found = [*_UNICODE_ONE.finditer(escapes)]
    codes = [min(int(x[1], 16), 0x10FFFF) for x in found]
    at = np.array([x.span() for x in found])
    units = [i for i, code in enumerate(codes) if not (
        i and 0xDC00 <= code < 0xE000 and 0xD800 <= codes[i - 1] < 0xDC00)]
    text = "".join(map(chr, codes)).encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "surrogatepass")  # joins the halves of a character
    lasts = [*(i - 1 for i in units[1:]), len(codes) - 1]
    return Layer(text, begins[at[units, 0]], ends[at[lasts, 1] - 1], ())


def _unescaped(layer: Layer, name: str, escapes: re.Pattern, read) -> Iterator[Layer]:
    """Each line that has escapes, without them: secrets do not go beyond a line."""
    text, to = layer.content, 0
    while first := escapes.search(text, to):
        at, to = text.rfind("\n", 0, first.start()) + 1, text.find("\n", first.end())
        to = len(text) if to < 0 else to
        parts = []
        for found in escapes.finditer(text, at, to):
            low, high = found.span()
            parts.append(Layer(text[at:low], layer.begins[at:low], layer.ends[at:low], ()))
            parts.append(read(found[0], layer.begins[low:high], layer.ends[low:high]))
            at = high
        parts.append(Layer(text[at:to], layer.begins[at:to], layer.ends[at:to], ()))
        yield Layer("".join(x.content for x in parts), np.concatenate([x.begins for x in parts]),
                    np.concatenate([x.ends for x in parts]), (*layer.way, name))


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for found in _BASE64.finditer(layer.content):
        digits, low = found[0].replace("-", "+").replace("_", "/"), found.start()
        digits = digits[: len(digits) - (len(digits) % 4 == 1)]
        data = base64.b64decode(digits + "=" * (-len(digits) % 4))
        at = np.arange(len(data))
        yield Layer(data, layer.begins[low + at * 4 // 3], layer.ends[low + (at * 8 + 7) // 6],
                    (*layer.way, "base64"))


def _unpacked(data: Layer, most: int) -> Layer | None:
    """What compressed bytes hold, as far as they can be read; None for other bytes."""
    unpacker = next((new() for start, new in _UNPACKERS.items()
                     if data.content.startswith(start)), None)
    if unpacker is None or most <= 0:
        return None
    try:
        content = unpacker.decompress(data.content, most)
    except (zlib.error, lzma.LZMAError, OSError, EOFError):
        return None
    whole = np.zeros(len(content), np.int64)
    return Layer(content, whole + data.begins[0], whole + data.ends[-1], (*data.way, "compressed"))


def _next_layers(layer: Layer, most: int) -> Iterator[Layer]:
    if isinstance(layer.content, str):
        yield from _unescaped(layer, "url", _URL, _url)
        yield from _unescaped(layer, "unicode", _UNICODE, _unicode)
        yield from _from_base64(layer)
    elif unpacked := _unpacked(layer, most):
        yield unpacked
    else:
        try:
            yield _as_text(layer, "strict")
        except UnicodeDecodeError:
            return  # no text, so no secret either


def find_secrets(text: str, most_unpacked: int = MOST_UNPACKED) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, layers) of all secrets, by start, kind as listed and end.

    Ends are exclusive. ``layers`` says how a secret was unwrapped, such as
    "url base64", and is empty for one that stands in the text as it is.
    """
    found = dict.fromkeys(find_plain(text), "")
    if "%" in text or "\\" in text or _BASE64.search(text):
        each = np.arange(len(text))
        left, seen = deque([Layer(text, each, each + 1, ())]), set()
        while left:
            layer = left.popleft()
            for new in _next_layers(layer, most_unpacked):
                if not new.content:
                    continue
                # Layers that unwrap to themselves, or the same in two ways, go on once.
                key = new.content, int(new.begins[0]), int(new.ends[-1])
                if key in seen:
                    continue
                seen.add(key)
                left.append(new)
                if new.way[-1] == "compressed" and isinstance(new.content, bytes):
                    most_unpacked -= len(new.content)
                if isinstance(new.content, str):
                    for kind, start, end in find_plain(new.content):
                        at = kind, int(new.begins[start]), int(new.ends[end - 1])
                        found.setdefault(at, " ".join(new.way))
    return sorted(((*at, way) for at, way in found.items()),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets(text: Column) -> Column:
    """All secrets of a text as an array of (kind, start, end, layers); see ``find_secrets``.

    Places count code points. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,layers:string>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((find_secrets(one.as_py() or "") for one in texts), _SPANS)

    return find(text)
