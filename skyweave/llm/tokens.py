"""Token ids of whole texts from a public tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: White space as the tokenizers' split patterns see it (Python's own class also holds \x1c-\x1f).
_SPACE = r"[^\S\x1c-\x1f]"
_CUT = re.compile(rf"(?:\S|[\x1c-\x1f])(?={_SPACE})")
#: Characters handled at once, and distinct units a worker remembers (about 200 bytes each).
SLICE, REMEMBERED = 1 << 21, 1_000_000


def _byte_kinds() -> np.ndarray:
    """Bits of each byte value. A text is cut between two bytes where the first one's bits meet the second one's, shifted by two.

    Every split pattern cuts between a word and the white space after it (bits 1 and 4),
    and between a letter and punctuation other than an apostrophe (bits 2 and 8). Bytes
    that may end white space beyond ASCII count as no end of a word: a missed cut only
    makes a longer unit.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:] = 1
    kinds[[0x7F, 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)]] = 0
    for byte in range(0x21, 0x7F):
        kinds[byte] |= 2 if chr(byte).isalpha() else 8 if not chr(byte).isdigit() and chr(byte) != "'" else 0
    kinds[[0x20, *range(0x09, 0x0E)]] = 4
    return kinds


_KINDS = _byte_kinds()


def split_units(texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Units of the texts that encode alike alone and within their text, and where each text's units begin and the last one's end."""
    parts = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    data = b"".join(parts)
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = kinds[:-1] & (kinds[1:] >> 2)
    begins[starts] = True
    offsets = np.flatnonzero(begins)
    units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return units, np.searchsorted(offsets, starts)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where a word ends."""
    start = 0
    while len(text) - start > size and (m := _CUT.search(text, start + size)):
        yield text[start : m.end()]
        start = m.end()
    yield text[start:]


def id_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class UnitEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids through ``encode`` of distinct units.

    ``encode`` maps a list of units to a list of id bytes. The memory for units is
    bounded: when full, only those of the current slice stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode, self._remembered, self._known = encode, remembered, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Id bytes of each text; null counts as empty."""
        out, group, size = [], [], 0
        for text in texts:
            text = text or ""
            if len(text) > SLICE:
                out += self._flush(group) + [b"".join(self._flush([part])[0] for part in slices(text))]
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > SLICE:
                out += self._flush(group)
                group, size = [], 0
        return out + self._flush(group)

    def _flush(self, texts: list[str]) -> list[bytes]:
        units, starts = split_units(texts)
        units = units.dictionary_encode()
        distinct = units.dictionary.to_pylist()
        new = [u for u in distinct if u not in self._known]
        if len(self._known) + len(new) > self._remembered:
            self._known = {u: self._known[u] for u in distinct if u in self._known}
        self._known.update(zip(new, self._encode([u.decode() for u in new]), strict=True))
        ids = pa.array([self._known[u] for u in distinct], pa.large_binary()).take(units.indices)
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[starts].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(at, at[1:], strict=False)]


@functools.cache
def library_encoder(path: str) -> UnitEncoder:
    """Encoder over a ``tokenizers`` file without special tokens; one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(units: list[str]) -> list[bytes]:
        return [id_bytes(e.ids) for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    return UnitEncoder(encode)
