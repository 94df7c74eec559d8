"""Token ids of whole texts, with every distinct piece of text encoded once.

Tokenizers that split texts by a pattern never merge letters with the mark or
the space that follows them.  Cutting there gives pieces whose tokens, one
after the other, are those of the text; pieces repeat, so most are known.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a Python worker remembers over its tasks; it starts afresh beyond that.
REMEMBERED = 1_000_000
#: Bytes of text cut and looked up at a time.
BATCH_BYTES = 1 << 23

_SPACE, _SOLID, _LETTER, _MARK, _BREAK = (1 << k for k in range(5))


def _classes() -> bytes:
    """Per byte, what may be cut around it.

    SOLID bytes start a character that is no white space: printable ASCII and
    the lead bytes of U+00C0 to U+07FF.  Other bytes beyond ASCII have no
    class, so nothing is cut next to them.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0xC3:0xE0] = _SOLID
    for byte in range(0x21, 0x7F):
        kinds[byte] = _SOLID | (_LETTER if chr(byte).isalnum() else _MARK)
    kinds[0x20], kinds[0x0A] = _SPACE, _BREAK
    return kinds.tobytes()


_KINDS = _classes()


def cut_places(data: bytes) -> np.ndarray:
    """Per place in UTF-8 text, whether a piece may start there.

    Places are before a space that something solid follows, before a mark or
    line break after an ASCII letter, digit or mark (marks stay together), and
    after a single line break.
    """
    kind = np.frombuffer(data.translate(_KINDS), np.uint8)
    cut = np.zeros(len(kind), bool)
    if len(kind) > 2:
        now, after = kind[:-1], kind[1:]
        cut[:-1] = (now & _SPACE != 0) & (after & _SOLID != 0)
        plain = now & (_LETTER | _MARK) != 0
        cut[1:] |= ((now & _LETTER != 0) & (after & _MARK != 0)) | (plain & (after & _BREAK != 0))
        cut[2:] |= plain[:-1] & (now[1:] & _BREAK != 0) & (after[1:] & _SOLID != 0)
    return cut


class TextTokens:
    """A tokenizer of the ``tokenizers`` library that remembers the pieces it has seen.

    It must split texts into runs of letters, digits, marks and white space
    before merging, as byte-level and lower-casing word tokenizers do.
    """

    _open: dict[int, TextTokens] = {}

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        described = json.loads(vocabulary)
        self.special = [t["content"] for t in described.get("added_tokens") or []]
        normalizer = described.get("normalizer") or {}
        self.lowers = any(n.get("type") == "Lowercase" for n in normalizer.get("normalizers", [normalizer]))
        self._forget()

    @classmethod
    def of(cls, vocabulary: str) -> TextTokens:
        """The tokenizer of this worker for ``vocabulary``, kept from task to task."""
        key = zlib.crc32(vocabulary.encode())
        if key not in cls._open:
            cls._open = {key: cls(vocabulary)}
        return cls._open[key]

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _known(self, pieces: pa.StringArray) -> np.ndarray:
        """Places of ``pieces`` among the remembered ones, after encoding those that are new."""
        if len(self.pieces) > REMEMBERED:
            self._forget()
        at = pc.index_in(pieces, self.pieces)
        if at.null_count:
            new = pieces.filter(at.is_null())
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
            places = np.arange(len(self.pieces), len(self.pieces) + len(new))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = pa.concat_arrays([self.ids, pa.array(coded, pa.list_(pa.int32()))])
            found = at.fill_null(0).to_numpy().astype(np.int64)
            found[at.is_null().to_numpy(zero_copy_only=False)] = places
            return found
        return at.to_numpy().astype(np.int64)

    def _encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        whole = np.zeros(len(texts), bool)
        plain = pc.ascii_lower(texts) if self.lowers else texts
        for token in self.special:  # these are looked for in the text as it is
            whole |= pc.match_substring(plain, token).to_numpy(zero_copy_only=False)
        if whole.any():
            plain = pc.if_else(pa.array(whole), texts, plain)
        plain = pa.concat_arrays([plain, pa.array([""])])  # starts at the buffers' first byte
        bounds = np.frombuffer(plain.buffers()[1], np.int32)[:len(texts) + 1]
        cut = cut_places(plain.buffers()[2].to_pybytes()[:bounds[-1]] if plain.buffers()[2] else b"")
        for row in np.flatnonzero(whole):
            cut[bounds[row]:bounds[row + 1]] = False
        cut = np.append(cut, True)
        cut[bounds] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), plain.buffers()[2]).dictionary_encode()
        known = self._known(pieces.dictionary)
        listed = self.ids.take(pa.array(known)).take(pieces.indices)
        through = np.concatenate([[0], np.cumsum(pc.list_value_length(listed).to_numpy().astype(np.int64))])
        return listed.flatten().to_numpy(), np.diff(through[np.searchsorted(starts, bounds)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the number per text; null texts are empty."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        batch = (np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BATCH_BYTES)
        edges = np.append(np.flatnonzero(np.diff(batch, prepend=-1)), len(texts)).tolist()
        parts = [self._encode(texts.slice(a, b - a)) for a, b in zip(edges, edges[1:], strict=False)]
        ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
