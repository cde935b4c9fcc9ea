"""SentencePiece encoding and decoding by streaming Viterbi.

The encoder walks over a text and keeps, for each place, the last piece of the best path to it.
With a byte-pair vocabulary that is the one piece which would not have merged differently with
the piece before it, so the ids are those of the vocabulary's own encoder. Only places within the
longest piece of the current one can still be continued. Once all their paths go through one
boundary, the ids before it are final and leave the window; memory does not grow with the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from math import inf, nextafter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# Chunks seen before whose ids a worker keeps: at most 64 characters each, about 100 MB in all.
CHUNKS_KEPT = 400_000
CHUNK_CHARS = 64
CHECK_EVERY = 64
TAIL = 3
SHORT = range(TAIL - 1, 0, -1)

# Left part, right part, rank, and the next higher number.
Merge = tuple[str, str, float, float]


class PieceCoder:
    """Encoder and decoder for one vocabulary: piece texts with their ids and ranks, and ids of single bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], parts: dict[str, Merge] | None = None):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.ranks = {piece: -score for piece, (_, score) in pieces.items()}
        self.longest = max(map(len, pieces), default=1)
        # The last merge of each piece; a piece that merges never make has none.
        self.parts = {p: made for p in pieces if (made := self.last_merge(p))} if parts is None else parts
        # By its last characters, how long a piece can be, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.parts:
            sizes.setdefault(piece[-TAIL:], {*range(1, TAIL)}).add(len(piece))
        self.sizes = {tail: sorted(found, reverse=True) for tail, found in sizes.items() if len(tail) == TAIL}
        texts = {i: p.replace(SPACE, " ").encode() for p, (i, _) in pieces.items()} | {b: bytes([n]) for n, b in enumerate(byte_ids)}
        # The bytes of all pieces in the order of their ids, and where each id's bytes end; the last id stands for all without a piece.
        in_order = [texts.get(i, b"") for i in range(max(texts) + 2)]
        self.piece_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self.piece_sizes = np.array([len(t) for t in in_order])
        self.piece_ends = np.cumsum(self.piece_sizes)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @classmethod
    def load(cls, model_file: str) -> PieceCoder:
        """Read a byte-pair model with byte fallback from a ``.model`` file."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def last_merge(self, text: str) -> Merge | None:
        """The merge that completes ``text`` when the best neighbours are merged one by one; None if none does."""
        parts, made = list(text), None
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == inf:
                return None
            made = (parts[i], parts[i + 1], rank, nextafter(rank, inf))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return made

    def fits(self, before: str, piece: str) -> bool:
        """True if the two pieces would stay as they are beside each other.

        Their merges are undone from the latest on. Neither piece came about if, at any time, what
        stood on both sides of the boundary would have merged before the next merge on its own side.
        """
        rank, parts, until = self.ranks.get, self.parts.get, inf
        left, right = parts(before), parts(piece)
        while rank(before + piece, inf) >= until:
            if left and (not right or left[2] > right[2]):
                before, until = left[1], left[2]
                left = parts(before)
            elif right:
                # Of equal merges the one further left comes first, and that is the one across.
                piece, until = right[0], right[3]
                right = parts(piece)
            else:
                return True
        return False

    def _last_piece(self, text: str, end: int, last: dict[int, str | None]) -> str | None:
        """The last piece of the best path to ``end``, None if no path ends there; ``last`` keeps those of all places asked for."""
        parts = self.parts
        for size in self.sizes.get(text[end - TAIL : end] if end >= TAIL else text[:end], SHORT):
            start = end - size
            if start < 0:
                continue
            piece = text[start:end]
            if size == 1 or piece in parts:
                before = last[start] if start in last else self._last_piece(text, start, last)
                if before is not None and (start == 0 or self.fits(before, piece)):
                    last[end] = piece
                    return piece
        last[end] = None
        return None

    def segment(self, text: str) -> Iterator[str]:
        """The pieces of a text in which spaces are ``SPACE``; characters without a piece come alone."""
        done, last = 0, {0: ""}
        for end in range(CHECK_EVERY, len(text), CHECK_EVERY):
            # Paths that can go on end at most a piece's length back; their last common boundary is final.
            ends = range(max(done, end - self.longest + 1), end + 1)
            open_paths = {i for i in ends if (last[i] if i in last else self._last_piece(text, i, last)) is not None}
            while len(open_paths) > 1:
                i = max(open_paths)
                open_paths.remove(i)
                open_paths.add(max(done, i - len(last[i])))
            common = open_paths.pop()
            yield from self._path(last, done, common)
            done, last = common, {i: piece for i, piece in last.items() if i >= common}
        if len(text) not in last:
            self._last_piece(text, len(text), last)
        yield from self._path(last, done, len(text))

    @staticmethod
    def _path(last: dict[int, str | None], start: int, end: int) -> list[str]:
        path = []
        while end > start:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids, as 32-bit numbers, of a chunk: a word after one space, or what follows a line break."""
        text = chunk if chunk[:1] == "\n" else " " + chunk
        ids = []
        # The mark itself has no piece of its own here: as bytes it is told from a space.
        for part in re.split(f"({SPACE})", text) if SPACE in text else [text]:
            for piece in [part] if part == SPACE else self.segment(part.replace(" ", SPACE)):
                known = self.pieces.get(piece) if part != SPACE else None
                ids += [known[0]] if known else [self.byte_ids[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit numbers. A space is put before the text; an empty text has no ids."""
        if not text:
            return b""
        # No piece holds a line break, or a space after another character, so paths meet there.
        spaced = text.replace("\n", " \n")
        if "  " in spaced or spaced[0] in " \n" or spaced[-1] == " ":
            chunks = [c[1:] if c[0] == " " else c for c in re.findall(r"\n[^ \n]*| +[^ \n]*", " " + text)]
        else:
            chunks = spaced.split(" ")
        out = []
        for chunk in chunks:
            ids = self._recent.get(chunk)
            if ids is None:
                ids = self._older.get(chunk)
                if ids is None:
                    ids = self._chunk(chunk)
                if len(chunk) <= CHUNK_CHARS:
                    if len(self._recent) >= CHUNKS_KEPT // 2:
                        # Those not asked for since the last time go.
                        self._older, self._recent = self._recent, {}
                    self._recent[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that was put before it. Ids of no piece, such as markers, have no text."""
        none = len(self.piece_sizes) - 1
        ids = np.where((ids < 0) | (ids > none), none, ids)
        sizes = self.piece_sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(self.piece_ends[ids] - ends, sizes)
        return self.piece_bytes[places].tobytes()[1:].decode(errors="replace")


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model")
    return os.path.join(folder, "piece_bpe_32k.model")


_CODERS: dict[str, PieceCoder] = {}


def _coder(name: str, shared) -> PieceCoder:
    """One coder for each Python worker and model, so that chunks seen before are known to its later tasks."""
    if name not in _CODERS:
        _CODERS[name] = PieceCoder(*shared.value)
    return _CODERS[name]


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; null for a null text. Other columns are ignored."""
    name = model_file or default_model()
    coder = PieceCoder.load(name)
    shared = documents.sparkSession.sparkContext.broadcast((coder.pieces, coder.byte_ids, coder.parts))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _coder(name, shared)
        for batch in rows:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [None if t is None else own.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(f or b"") // 4 for f in found], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(f or b"" for f in found), dtype=np.int32)), mask=pa.array([f is None for f in found]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``; null for null. A column ``text`` is replaced."""
    name = model_file or default_model()
    coder = PieceCoder.load(name)
    shared = encoded.sparkSession.sparkContext.broadcast((coder.pieces, coder.byte_ids, coder.parts))
    rest = encoded.drop("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _coder(name, shared)
        for batch in rows:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [own.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else None for i in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(batches, f"{fields}, text string")
