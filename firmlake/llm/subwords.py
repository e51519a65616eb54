"""SentencePiece BPE encoding by backtracking, and decoding.

The library's encoder starts from single characters and merges neighbours,
best score first. Its result is the one way to cut a text into pieces in which
every two neighbours stay apart when their own text is merged again. So the
pieces are found from left to right: take the longest piece that starts here
and goes with the piece before it; where none does, step back and take a
shorter one there, and never come to the failed position again. One
Aho-Corasick pass finds all pieces in a stretch of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firmlake.llm.tables import text_slices

SPACE = "▁"
#: A stretch runs up to the next word or line; no piece goes beyond it.
_STRETCH = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
_CACHED_STRETCHES = 1_000_000
_CACHED_LENGTH = 64


class BacktrackingEncoder:
    """Encodes texts exactly as a SentencePiece BPE model with byte fallback does.

    The model must put one space before each text and change no characters.
    Its pieces may start with spaces or consist of them, but not hold one
    after another character, nor a line feed.
    """

    def __init__(self, model_file: str) -> None:
        self.library = library = SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("this model has pieces that go on after a space or line feed")
        if library.normalize("a  b ") != f"{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("this model changes the white space of texts")
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merged(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.stretches: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours from single characters on: best score first, then leftmost."""
        parts: list[str] = list(text)
        right = list(range(1, len(parts) + 1))
        left = list(range(-1, len(parts) - 1))
        scores = self.scores
        queue = [(-scores[x], i, x) for i in range(len(parts) - 1) if (x := parts[i] + parts[i + 1]) in scores]
        heapify(queue)
        while queue:
            _, i, piece = heappop(queue)
            j = right[i]
            if not parts[i] or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(piece) or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j], right[i] = piece, "", right[j]
            if right[j] < len(parts):
                left[right[j]] = i
                if (x := piece + parts[right[j]]) in scores:
                    heappush(queue, (-scores[x], i, x))
            if left[i] >= 0 and (x := parts[left[i]] + piece) in scores:
                heappush(queue, (-scores[x], left[i], x))
        return [p for p in parts if p]

    def _goes_with(self, before: str, piece: str) -> bool:
        pair = (before, piece)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) > 2_000_000:
                self.compatible.clear()
            known = self.compatible[pair] = self.merged(before + piece) == [before, piece]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text that holds no run of spaces, by backtracking."""
        lengths: list[list[int]] = [[1] for _ in text]
        for end, length in self.automaton.iter(text):
            lengths[end - length + 1].append(length)
        is_open = bytearray(b"\1") * (len(text) + 1)
        found: list[str] = []
        at, last = 0, ""
        while at < len(text):
            untried = lengths[at]
            while untried:
                to = at + untried.pop()
                if is_open[to]:
                    piece = text[at:to]
                    if not last or self._goes_with(last, piece):
                        found.append(piece)
                        at, last = to, piece
                        break
            else:
                is_open[at] = 0
                at -= len(found.pop())
                last = found[-1] if found else ""
        return found

    def _stretch_pieces(self, stretch: str) -> list[str]:
        """A run of spaces merges last, so the word after it takes its own space first."""
        spaces = len(stretch) - len(stretch.lstrip(SPACE))
        if spaces < 2:
            return self.pieces(stretch)
        word = self.pieces(stretch[spaces - 1 :])
        return self.merged(SPACE * spaces) + word[1:] if word[0] == SPACE else self.merged(SPACE * (spaces - 1)) + word

    def _stretch_ids(self, key: str) -> bytes:
        """Ids of a stretch; its key leaves out the first space, which all but new lines have."""
        stretch = key if key[:1] == "\n" else SPACE + key
        out = []
        for piece in self._stretch_pieces(stretch):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(out, "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, without begin or end marks."""
        if not text:
            return np.zeros(0, "<i4")
        if text[0] in " \n" or "  " in text or " \n" in text or SPACE in text:
            keys = [s[s[0] == SPACE :] for s in _STRETCH.findall(SPACE + text.replace(" ", SPACE))]
        else:
            keys = text.replace("\n", " \n").split(" ")
        found = list(map(self.stretches.get, keys))
        if None in found:
            if len(self.stretches) > _CACHED_STRETCHES:
                self.stretches.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    key = keys[i]
                    ids = found[i] = self.stretches.get(key) or self._stretch_ids(key)
                    if len(key) <= _CACHED_LENGTH:
                        self.stretches[key] = ids
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Texts of lists of ids, as the library gives them."""
        return self.library.decode(ids) if ids else []


_encoders: dict[str, BacktrackingEncoder] = {}


def encoder(model_file: str) -> BacktrackingEncoder:
    """The encoder of a model, made once in each Python process."""
    if model_file not in _encoders:
        _encoders[model_file] = BacktrackingEncoder(model_file)
    return _encoders[model_file]


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of every whole text, and their ``decoded`` text.

    Null and empty texts have no ids and decode to the empty text. The model
    file must be readable under the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model_file)
        for batch in text_slices(batches):
            ids = [tool.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            decoded = pa.array(tool.decode([x.tolist() for x in ids]), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, decoded], ["doc_id", "ids", "decoded"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
