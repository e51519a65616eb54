"""Token ids of texts, with whole words looked up instead of encoded again."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: White space that may join into one token with its neighbour, and the mark between pieces.
_JOINING = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(1, 0x3001)) if c.isspace() and c not in " \n")]
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
_CACHED_PIECES = 1_000_000


def _splits_at_spaces(text: str) -> bool:
    return not any(x in text for x in _JOINING)


class WordCachingEncoder:
    """Encodes texts with a byte-level BPE tokenizer whose tokens never cross a single space.

    Such a tokenizer splits a text before every lone space and around every
    lone line feed, and encodes the pieces independently. Pieces repeat, so
    their ids are kept as bytes and a text is a join of them. Texts with white
    space in runs are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces: plain words by the model alone, others many to a text between line feeds.

        A full stop or comma after a letter is a token of its own, so such a
        piece is its word's ids and the mark's.
        """
        marked = {p for p in new if p[-1:] in (".", ",") and p[-2:-1].isalpha()}
        needed = {p[:-1] for p in marked} | {p[-1] for p in marked} | (new - marked)
        needed = {p for p in needed if p not in self.pieces}
        plain = {p for p in needed if p.isascii() and p.removeprefix(" ").isalpha()}
        for piece in plain:
            self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(piece.replace(" ", _SPACE))])
        # Between line feeds, these would run together with them.
        feed, space = self._encode_whole(["\n", " "])
        self.pieces |= {"": b"", "\n": feed, " ": space}
        others = list(needed - plain - {"", "\n", " "})
        for k in range(0, len(others), 500):
            some = others[k : k + 500]
            ids = np.frombuffer(self._encode_whole(["\n".join(some)])[0], "<u4")
            ends = [*np.flatnonzero(ids == int.from_bytes(feed, "little")).tolist(), len(ids)]
            joined, start = ids.tobytes(), 0
            for piece, end in zip(some, ends, strict=True):
                self.pieces[piece] = joined[4 * start : 4 * end]
                start = end + 1
        for piece in marked:
            self.pieces[piece] = self.pieces[piece[:-1]] + self.pieces[piece[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > _CACHED_PIECES:
            self.pieces.clear()
        flat: list[str] = []
        ends = []
        whole = []
        for text in texts:
            if _splits_at_spaces(text):
                flat += text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
            else:
                whole.append(text)
            ends.append(len(flat))
        ids = list(map(self.pieces.get, flat))
        missing = [i for i, x in enumerate(ids) if x is None]
        self._learn({flat[i] for i in missing})
        for i in missing:
            ids[i] = self.pieces[flat[i]]
        others = iter(self._encode_whole(whole))
        starts = [0, *ends[:-1]]
        return [b"".join(ids[a:b]) if b > a else next(others) for a, b in zip(starts, ends)]
