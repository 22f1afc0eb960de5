"""Token ids of whole texts, with the ids of recurring words remembered.

The tokenizers split a text before they look up pieces, and never join across
white space, or from a letter to the signs that end its word. So the ids of a text
are those of its units between such places, one after the other, and each different
unit needs the tokenizer only once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainlens.llm.arrays import IS_SPACE, Flat, as_bytes, ramp, slices

# Bytes that a worker's remembered units may take, and what each takes besides its text and ids.
REMEMBERED = 3 << 25
_ENTRY = 130
# Bytes of the texts looked at together: the more, the more of their words are the same, but the more memory their arrays take.
_SLICE = 1 << 20
# Words of letters alone, up to Latin-1, after a space.
_WORD = re.compile(rb" (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_OTHER, _SIGN, _SPACE, _END = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _SIGN
_KIND[IS_SPACE] = _SPACE
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Lead bytes from here on may begin a mark that merges with the letter before it.
_MARKS = 0xCC


class Encoder:
    """Ids of texts as little-endian bytes of `dtype`, by the tokenizer file at `path`.

    `spaces` tells that a space belongs to the word after it (byte-level
    vocabularies); otherwise white space has no ids.
    """

    def __init__(self, path: str, dtype: str, spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._dtype, self._spaces = np.dtype(dtype), spaces
        # Units met lately, and those met before them, which go unless they are met again.
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._size = 0
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        normalizer = self._tokenizer.normalizer
        lowers = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        # Bytes that the tokenizer does not tell apart become the same.
        self._folded = _LOWER.copy() if lowers else np.arange(256, dtype=np.uint8)
        if not spaces:
            self._folded[IS_SPACE] = 32
        self._special = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, units: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)
        return [np.array(e.ids, self._dtype).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that follow a space, in one call: a bar stands after each and shows where it ends."""
        text = b" |".join([*words, b""]).decode()
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._dtype)
        ends = np.flatnonzero(ids == ids[-1]) * ids.itemsize
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *(ends[:-1] + ids.itemsize).tolist()], ends.tolist(), strict=True)]

    def _ids(self, units: list[bytes]) -> list[bytes]:
        """Ids of different units; those met for the first time are remembered."""
        if self._size > REMEMBERED // 2:
            self._older, self._known, self._size = self._known, {}, 0
        known, older = self._known, self._older
        new = [u for u in units if u not in known]
        found = {u: older[u] for u in new if u in older}
        words = [u for u in new if u not in found and _WORD.fullmatch(u)]
        if words:
            found.update(zip(words, self._encode_words(words), strict=True))
        others = [u for u in new if u not in found]
        found.update(zip(others, self._encode(others), strict=True))
        known.update(found)
        self._size += sum(_ENTRY + len(u) + len(ids) for u, ids in found.items())
        return [known[u] for u in units]

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a unit may start at each byte. Nothing before one of the `ends` reaches over it."""
        kind = _KIND[data]
        kind[ends] = _END
        cut = np.zeros(len(data) + 1, bool)
        run = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]])
        of = kind[run[:-1]]
        blank = np.flatnonzero(of == _SPACE)
        first, stop = run[blank], run[blank + 1]
        last = stop - 1
        if self._spaces:
            # The last white space of a run stands apart from the rest, which must be seen whole: other bytes may be white space too.
            sure = (data[first - 1] < 128) & (data[stop] < 128) & (kind[first - 1] != _END) & (kind[stop] != _END) & (first > 0)
            alone = (data[last] != 32) & (data[stop] < 128)
            cut[stop[alone & (sure | (first == last))]] = True
            first, last = first[sure | (first == last)], last[sure]
        cut[first] = cut[last] = True
        signs = np.flatnonzero((of[1:-1] == _SIGN) & (of[:-2] == _OTHER) & (of[2:] >= _SPACE)) + 1
        at = run[signs]
        before = data[at - 1]
        latin = (data[at - 2] == 0xC3) & (before != 0x97) & (before != 0xB7)
        cut[at[(_LOWER[before] >= 97) & (_LOWER[before] <= 122) | latin]] = True
        return cut

    def _encode_some(self, texts: list[bytes]) -> list[bytes]:
        flat = Flat(texts)
        data = flat.bytes
        search = _LOWER[data].tobytes()
        special = [(at, at + len(s)) for s in self._special for at in _places(search, s)]
        cut = self._cuts(data, np.concatenate([flat.ends, np.array([a for a, _ in special], np.int64)]))
        for a, b in special:
            cut[a + 1 : b] = False
        # The line feed after each text is a unit of its own.
        cut[flat.starts] = cut[flat.ends] = True
        folded = np.where(np.append(data[1:], np.uint8(0)) < _MARKS, self._folded[data], data)
        for a, b in special:
            folded[a:b] = data[a:b]
        edges = np.flatnonzero(cut)
        offsets = np.append(edges, len(data)).astype(np.int32)
        units = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(folded)]).dictionary_encode()
        ids = self._ids(units.dictionary.to_numpy(zero_copy_only=False).tolist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // self._dtype.itemsize
        code = units.indices.to_numpy()
        count = length[code]
        after = np.searchsorted(edges, flat.ends)
        count[after] = 0
        upto = np.cumsum(count)
        place = np.repeat((np.cumsum(length) - length)[code], count) + ramp(count)
        out = np.frombuffer(b"".join(ids), self._dtype)[place].tobytes()
        stops = (upto[after] * self._dtype.itemsize).tolist()
        return [out[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; null has none."""
        out: list[bytes] = []
        for a, b in slices([len(t or "") for t in texts], _SLICE):
            out += self._encode_some(as_bytes(texts[a:b]))
        return out

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text of an Arrow column, of which only a few texts and their ids are taken out at a time."""
        for a, b in slices(pc.binary_length(texts).fill_null(0).to_pylist(), _SLICE):
            yield from self._encode_some(as_bytes(texts[a:b].to_pylist()))


def _places(data: bytes, part: bytes):
    """Every place where `part` begins in `data`."""
    at = data.find(part)
    while at >= 0:
        yield at
        at = data.find(part, at + 1)


@functools.lru_cache(maxsize=4)
def shared_encoder(path: str, dtype: str, spaces: bool) -> Encoder:
    """The process's own encoder, which keeps what it remembers from task to task."""
    return Encoder(path, dtype, spaces)
