"""SentencePiece encoding and decoding as shortest paths in a weighted transducer.

The model compiles to a transducer: a normaliser (leading space, spaces written
as U+2581), one path of characters per piece, and for characters without a piece
arcs that emit their UTF-8 bytes. Composing it with a text gives a lattice, whose
best path in the tropical semiring is the encoding. For a unigram model an arc
costs the piece's negated score. For a BPE model a piece costs nothing after a
piece that merging would leave beside it, and infinitely much after any other:
a sequence is the BPE encoding exactly if every two neighbours are. All finite
paths then cost nothing, so the first one that a depth-first search finds is best.
"""

from __future__ import annotations

import math
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNIGRAM, BPE = 1, 2
#: Most segments and neighbour pairs that a worker remembers before starting afresh.
REMEMBERED = 400_000
#: Texts that a worker turns into Python strings and piece ids at a time.
TEXTS_AT_ONCE = 256


class PieceTransducer:
    """A compiled model; ``encode`` and ``decode`` work on single texts and agree with the model's own library."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = type(proto.pieces[0]).Type
        self.bpe = proto.trainer_spec.model_type == BPE
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only unigram and BPE models with the identity normaliser are supported")
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.one_space = proto.normalizer_spec.remove_extra_whitespaces
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.piece in self.scores}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.outputs = [p.piece.replace(SPACE, " ").encode() if p.piece in self.ids else b"" for p in proto.pieces]
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        self.arcs: dict = {}  # character -> next state; a state in which a piece ends names it under ""
        for piece in self.ids:
            state = self.arcs
            for c in piece:
                state = state.setdefault(c, {})
            state[""] = piece
        self._shorter = {p: next(p[:k] for k in range(len(p) - 1, 0, -1) if k == 1 or p[:k] in self.ids)
                         for p in self.ids if len(p) > 1}
        self._worst = min(self.scores.values()) - 10
        self._segments = self._cutter()
        self._known: dict[str, bytes] = {}
        self._after: dict[str, dict[str, bool]] = {}
        self._pairs = 0

    def _cutter(self) -> re.Pattern:
        """Cuts a text where no piece reaches across, so that each segment has a best path of its own.

        That is before a run of spaces, around control characters without a
        piece, and between a letter and those marks that no piece holds after one.
        """
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile(r"(?s).+")
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids)) or "\0"
        joined = {c for p in self.ids for x, c in zip(p, p[1:], strict=False) if x.isalpha()}
        marks = re.escape("".join(c for c in string.punctuation if c not in joined)) or "\0"
        return re.compile(rf"{SPACE}*+[^\W\d_]++(?=[{marks}])|{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|[{alone}]")

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours while their concatenation is a piece, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1], -math.inf)
                if score > best:
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _weigh(self, before: str, piece: str) -> bool:
        """Whether a BPE piece costs nothing after another, or after an empty one at the start of a segment."""
        if self._pairs >= REMEMBERED:
            self._after.clear()
            self._pairs = 0
        self._pairs += 1
        kept = before + piece not in self.scores if before else True
        kept = kept and self._merge(before + piece) == [x for x in (before, piece) if x]
        self._after.setdefault(before, {})[piece] = kept
        return kept

    def _cheapest(self, segment: str) -> list[str]:
        """Pieces on the path of least total weight, position by position."""
        n = len(segment)
        cost, came = [0.0] + [math.inf] * n, [0] * (n + 1)
        for i in range(n):
            state = self.arcs
            for j in range(i, n):
                state = state.get(segment[j], {})
                if "" in state or i == j:
                    total = cost[i] - self.scores.get(segment[i:j + 1], self._worst)
                    if total < cost[j + 1]:
                        cost[j + 1], came[j + 1] = total, i
                if not state:
                    break
        out = []
        while n:
            out.append(segment[came[n]:n])
            n = came[n]
        return out[::-1]

    def _first_finite(self, segment: str) -> list[str]:
        """Pieces on the only path without an infinite weight, trying longer pieces first.

        A position from which no path goes on is never entered again.
        """
        n, shorter, after = len(segment), self._shorter, self._after
        out, dead, i, before, piece = [], set(), 0, "", self._longest(segment, 0)
        while True:
            finite = after.get(before) or {}
            while piece:
                ok = finite.get(piece)
                if ok is None:
                    ok = self._weigh(before, piece)
                if ok and i + len(piece) not in dead:
                    break
                piece = shorter.get(piece, "")
            if piece:
                out.append(piece)
                i += len(piece)
                if i == n:
                    return out
                before, piece = piece, self._longest(segment, i)
            else:
                dead.add(i)
                last = out.pop()
                i -= len(last)
                before, piece = out[-1] if out else "", shorter.get(last, "")

    def _longest(self, segment: str, i: int) -> str:
        """The longest piece at a position, or the character there if none starts with it."""
        state, piece = self.arcs, segment[i]
        for j in range(i, len(segment)):
            state = state.get(segment[j])
            if state is None:
                break
            piece = state.get("", piece)
        return piece

    def _encoded(self, segment: str) -> bytes:
        """Ids of a segment's best path as packed 32-bit integers, remembered for short segments."""
        ids = array("i")
        for piece in self._first_finite(segment) if self.bpe else self._cheapest(segment):
            i = self.ids.get(piece)
            if i is not None:
                ids.append(i)
            else:
                ids.extend([self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown])
        ids = ids.tobytes()
        if len(segment) <= 64:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[segment] = ids
        return ids

    def forget(self) -> None:
        """Drop what was remembered, so that an idle worker stays small."""
        self._known.clear()
        self._after.clear()
        self._pairs = 0

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as packed 32-bit integers."""
        if self.one_space:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return b""
        text = (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)
        known = self._known
        return b"".join([known.get(s) or self._encoded(s) for s in self._segments.findall(text)])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the leading space that encoding added; malformed UTF-8 becomes U+FFFD."""
        data = b"".join([self.outputs[i] for i in ids])
        return (data[1:] if self.dummy_prefix and data[:1] == b" " else data).decode(errors="replace")


def compile_model(spark: SparkSession, model_file: str):
    """Compile a SentencePiece model file, read on the driver, and hand it to the executors."""
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(PieceTransducer(f.read()))


def _lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts of a batch, few at a time; an empty batch is one empty slice."""
    for start in range(0, max(1, len(texts)), TEXTS_AT_ONCE):
        yield texts.slice(start, TEXTS_AT_ONCE)


def encode(text: Column, model, remember: bool = True) -> Column:
    """Piece ids of a text column as ``array<int>``; none for a null or empty text.

    Without ``remember``, workers forget the segments they met after each task:
    a little slower, but idle workers stay small beside other jobs.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for few in _slices(texts):
                yield _lists([model.value.encode(t) for t in few.fill_null("").to_pylist()])
        if not remember:
            model.value.forget()
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, "array<int>")(text)


def encode_and_restore(text: Column, model) -> Column:
    """``token_ids`` as from ``encode``, and whether ``decode`` turns them back into the very text.

    Both happen in one Python worker, which holds the model once.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, restored = [], []
            for text in texts.fill_null(""):
                text = text.as_py()
                ids.append(model.value.encode(text))
                restored.append(model.value.decode(array("i", ids[-1])) == text)
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    return F.arrow_udf(run, "token_ids array<int>, restored boolean").asNondeterministic()(text)


def decode(ids: Column, model) -> Column:
    """Text of an id column; null for null."""
    def run(arrays: pa.Array) -> pa.Array:
        return pa.array([None if not a.is_valid else model.value.decode(a.values.to_numpy())
                         for a in arrays], pa.string())

    return F.arrow_udf(run, "string")(ids)
