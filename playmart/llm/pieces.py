"""SentencePiece BPE models as weighted transducers: text to piece ids and back.

``PieceTransducer`` compiles three machines from a model file: the normaliser
(a leading space, spaces as U+2581), the vocabulary's pieces, and the byte
fallback for characters without a piece.  Encoding composes them with the text
and takes the shortest path in the tropical semiring.

A BPE model prefers pieces by the order of merges, not by a sum of scores, so
the weights sit on pairs: an arc costs nothing where BPE would keep the border
between a piece and the one before it, and infinitely much elsewhere.  For each
prefix exactly one path stays finite, and it is the BPE result.  Whether a
border is kept is read off both pieces' own merges.

No piece contains certain character pairs; the text is cut there, and the parts
are encoded once per worker and remembered.

Defined results: a null text gives null ids and text; an empty one gives none
and an empty text.  A text that holds U+2581 decodes with spaces there, as the
model cannot tell them apart.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NEVER = float("inf")
#: Parts remembered by each worker; when full, it starts anew.
REMEMBERED = 450_000


class PieceTransducer:
    def __init__(self, model_file: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback and no character map are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.surface = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[p.piece] = i
                self.cost[p.piece] = -p.score
        self.prefixes = {p[:i] for p in self.ids for i in range(1, len(p) + 1)}
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.spines: dict[str, tuple | None] = {}
        self.borders: dict[tuple[str, str], float] = {}
        self.parts: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def _merged(self, text: str) -> tuple[list[str], dict[str, tuple[str, str]]]:
        """The pieces that merging ``text`` step by step gives, and each piece's last merge."""
        symbols, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue, made = [], {}

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                both = symbols[i] + symbols[after[i]]
                if both in self.cost:
                    heapq.heappush(queue, (self.cost[both], i, both, after[i]))

        for i in range(len(text) - 1):
            offer(i)
        while queue:
            _, i, both, j = heapq.heappop(queue)
            if symbols[i] is None or after[i] != j or symbols[j] is None or symbols[i] + symbols[j] != both:
                continue
            made[both] = (symbols[i], symbols[j])
            symbols[i], symbols[j] = both, None
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s is not None], made

    def _spines(self, piece: str) -> tuple | None:
        """For a piece's left and right edge: the pieces that stood there, each with the cost of the merge that took it in.

        None if BPE never forms the piece.
        """
        if piece not in self.spines:
            result, made = self._merged(piece)
            edges = None
            if result == [piece]:
                edges = []
                for side in (0, 1):
                    at, until, edge = piece, _NEVER, []
                    while True:
                        edge.append((at, until))
                        if at not in made:
                            break
                        until, at = self.cost[at], made[at][side]
                    edges.append(edge)
                edges = tuple(edges)
            self.spines[piece] = edges
        return self.spines[piece]

    def _border_cost(self, left: str, right: str) -> float:
        """0 if BPE forms ``right`` and keeps the border between the two pieces, else infinite."""
        after = self._spines(right)
        cost = _NEVER if after is None else 0.0
        if after and left in self.ids:
            for a, a_until in self._spines(left)[1]:
                for b, b_until in after[0]:
                    joint = self.cost.get(a + b)
                    if joint is not None and joint < a_until and joint <= b_until:
                        cost = _NEVER
        if len(self.borders) > REMEMBERED:
            self.borders.clear()
        self.borders[left, right] = cost
        return cost

    def _shortest(self, part: str) -> list[str]:
        """The pieces on the cheapest path through ``part``; a character without a piece stands for its bytes."""
        if part == SPACE * len(part):
            return self._merged(part)[0]  # runs of spaces merge at equal cost, from the left
        n = len(part)
        ids, prefixes, borders = self.ids, self.prefixes, self.borders
        best, last = [0.0] + [_NEVER] * n, [""] * (n + 1)
        for i in range(n):
            so_far, before = best[i], last[i]
            if so_far == _NEVER:
                continue
            if part[i] not in ids:  # byte fallback: such a character never merges
                best[i + 1], last[i + 1] = so_far, part[i]
                continue
            for j in range(i + 1, n + 1):
                piece = part[i:j]
                if piece not in prefixes:
                    break
                if piece in ids and so_far < best[j]:
                    cost = borders.get((before, piece))
                    if cost is None:
                        cost = self._border_cost(before, piece)
                    if so_far + cost < best[j]:
                        best[j], last[j] = so_far + cost, piece
        if best[n] == _NEVER:
            return self._merged(part)[0]
        path = []
        while n:
            path.append(last[n])
            n -= len(last[n])
        return path[::-1]

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            ids = []
            for piece in self._shortest(part):
                ids.extend([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")])
            found = np.array(ids, "<i4").tobytes()
            if len(self.parts) > REMEMBERED:
                self.parts.clear()
            if len(part) <= 64:
                self.parts[part] = found
        return found

    def _unit(self, unit: str) -> bytes:
        """Cuts a word where no piece crosses and encodes the parts."""
        starts = [0] + [i + 1 for i in range(len(unit) - 1) if unit[i : i + 2] not in self.joined] + [len(unit)]
        found = b"".join([self._part(unit[a:b]) for a, b in zip(starts, starts[1:])])
        if len(self.units) > REMEMBERED // 2:
            self.units.clear()
        if len(unit) <= 64:
            self.units[unit] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The text's piece ids."""
        if not text:
            return np.empty(0, "<i4")
        known = self.units
        found = [known.get(u) or self._unit(u) for u in _UNIT.findall(self.prefix + text.replace(" ", SPACE))]
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_LOADED: dict[str, PieceTransducer] = {}


def transducer(model_file: str) -> PieceTransducer:
    """The compiled model, once for each worker."""
    if model_file not in _LOADED:
        _LOADED[model_file] = PieceTransducer(model_file)
    return _LOADED[model_file]


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` (the text's pieces) and ``decoded``, the text read back from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [None if t is None else machine.encode(t) for t in texts]
            sizes = [0 if i is None else len(i) for i in ids]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.concatenate([i for i in ids if i is not None] or [np.empty(0, "<i4")])
            lists = pa.ListArray.from_arrays(ends, pa.array(flat), mask=pa.array([t is None for t in texts]))
            yield pa.record_batch([batch.column(0), lists, pa.array([None if i is None else machine.decode(i) for i in ids], pa.string())], names=[id_col, "ids", "decoded"])

    chosen = docs.select(id_col, text_col)
    return chosen.mapInArrow(run, f"{id_col} {chosen.schema[0].dataType.simpleString()}, ids array<int>, decoded string")


def encoded_documents(spark, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's pieces and the text they decode to."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
