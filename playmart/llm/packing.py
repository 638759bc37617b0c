"""Documents as token sequences of a fixed capacity, packed into as few as possible.

Documents are tokenised whole; only one longer than the capacity is cut, into
pieces of exactly the capacity and a rest.  Which lengths share a sequence is
decided on the histogram of lengths alone, which has at most as many entries as
the capacity, however many documents there are:

1. The configuration linear program asks for the fewest sequences whose contents
   cover the histogram.  Multiplicative weights solve it: each length has a price
   that grows with the share of it that is not covered yet, and a knapsack dynamic
   program finds the contents worth most at these prices.
2. Each solution is rounded at once: its contents fill as many whole sequences as
   half of what is left of the scarcest length allows.
3. What is left over is packed by best fit, longest first, again on counts: equal
   sequences are handled as one group.

Rounds go on until the plan is within ``GAP`` of the tokens' lower bound, or until
they bring nothing more.

Each piece then takes a place by its number among the pieces of its length.  The
numbers are dealt in parallel, so a very frequent length is no single task's work.

Defined results: a null text is an empty one and becomes a sequence part of the
end token alone.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 4096
END_TOKEN = 1
#: Pricing rounds before the first look at the plan, and from one look to the next.
PRICE_ROUNDS = 200
#: Sequences a plan may have beyond the tokens' lower bound, as a share of it.
GAP = 0.008
#: Looks without a better plan after which the rounds end.
PATIENCE = 3
#: Lengths that a pricing round chooses from; twice as many where these leave room in a sequence.
PRICED_LENGTHS = 96
#: Share of the capacity that a sequence's contents may leave free before more lengths are priced.
FREE_SHARE = 0.001
#: How fast a length's price grows with its uncovered share.
PRICE_GROWTH = 0.3
#: Words remembered by each worker; those not used lately go first.
REMEMBERED = 300_000
_TEXTS_AT_ONCE = 250
_BEYOND_LATIN = regex.compile("[^\\x00-\\xff]").search
_NUMBERED_APART = 64


class WordTokenizer:
    """Encodes like the ``tokenizers`` file given, remembering the ids of words.

    Where the file's rules drop white space and cut words by a pattern, no token
    spans a word's end, so words can be encoded on their own.  Texts that spell
    a special token, and files with other rules, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.special = [t["content"] for t in rules.get("added_tokens") or []]
        first = ((rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        cuts = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        steps = [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers") or []]
        self.pattern = regex.compile(first["pattern"]["Regex"]) if cuts and steps == ["NFC", "Replace", "Lowercase"] else None
        suffix = rules["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        #: Ids by word; those of words not used lately are in ``older``.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encodes parts: many words cut by the pattern as one text, whose ids are cut where words end; all others on their own.

        Only words cut by the pattern have exactly one end each.
        """
        uncut = [bool(_BEYOND_LATIN(p)) for p in parts]
        if any(uncut):
            alone, joined = (iter(f([p for p, u in zip(parts, uncut) if u == k])) for k, f in ((True, self._encode), (False, self._encode_parts)))
            return [next(alone if u else joined) for u in uncut]
        out = []
        for at in range(0, len(parts), 256):
            some = parts[at : at + 256]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                out += [data[a:b] for a, b in zip([0, *ends], ends)]
            else:
                out += self._encode(some)
        return out

    def _parts(self, text: str) -> list[str]:
        """The words of a text, cut by the file's own pattern; a run with letters beyond Latin-1 stays whole."""
        if not _BEYOND_LATIN(text):
            return self.pattern.findall(text.lower())
        return [p for w in text.replace("\n", " ").split(" ") if w for p in ([w] if _BEYOND_LATIN(w) else self.pattern.findall(w.lower()))]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit numbers."""
        out = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = texts[at : at + _TEXTS_AT_ONCE]
            whole = [self.pattern is None or any(s in t for s in self.special) for t in some]
            cut = [[] if w else self._parts(t) for t, w in zip(some, whole)]
            parts = set().union(*cut)
            new = parts.difference(self.words)
            if len(self.words) + len(new) > REMEMBERED // 2:
                self.older, self.words, new = self.words, {}, parts
            known = new.intersection(self.older)
            self.words.update(zip(known, map(self.older.__getitem__, known)))
            new = list(new - known)
            self.words.update(zip(new, self._encode_parts(new)))
            ids = self.words.__getitem__
            out += [self._encode([t])[0] if w else b"".join(map(ids, own)) for t, w, own in zip(some, whole, cut)]
        return out


_LOADED: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32) for every document, and the token ``ids`` if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer_file not in _LOADED:
            _LOADED[tokenizer_file] = WordTokenizer(tokenizer_file)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            owner, rows, ids = [], [], []
            for at, tokens in enumerate(_LOADED[tokenizer_file].encode_batch(texts)):
                tokens += end
                for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                    own = tokens[4 * start : 4 * (start + capacity)]
                    owner.append(at)
                    rows.append((piece, start, len(own) // 4, zlib.crc32(own)))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<u4").astype(np.int32))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.record_batch(columns, names=names)

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _most_valuable(lengths: np.ndarray, copies: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack: how many of which lengths are worth most within the capacity (by position in ``lengths``)."""
    items = []
    for i in range(len(lengths)):
        most, times = min(int(copies[i]), capacity // int(lengths[i])), 1
        while most > 0:
            items.append((i, min(times, most)))
            most, times = most - times, times * 2
    value, with_item = np.zeros(capacity + 1), np.empty(capacity + 1)
    taken = np.zeros((len(items), capacity + 1), bool)
    for n, (i, times) in enumerate(items):
        size = int(lengths[i]) * times
        new, old = with_item[: capacity + 1 - size], value[size:]
        np.add(value[: capacity + 1 - size], prices[i] * times, out=new)
        np.greater(new, old, out=taken[n, size:])
        np.maximum(new, old, out=old)
    contents: dict[int, int] = {}
    room = capacity
    for n in range(len(items) - 1, -1, -1):
        if taken[n, room]:
            i, times = items[n]
            contents[i] = contents.get(i, 0) + times
            room -= int(lengths[i]) * times
    return contents


def _solve(counted: dict[int, int], capacity: int, rounds: int) -> list[tuple[tuple, int]]:
    """Whole sequences that hold every counted length: those of the linear program, then best fit for the rest."""
    lengths = np.array(sorted(counted))
    counts = np.array([counted[k] for k in lengths.tolist()])
    enough = (1 + GAP) * -(-int((lengths * counts).sum()) // capacity)
    left, plan, priced = counts.copy(), [], PRICED_LENGTHS
    best, best_size, looks = [], None, 0
    draw = np.random.default_rng(0)
    turn = 0
    while True:
        turn += 1
        if turn % rounds == 0 or not left.any():
            whole = plan + _best_fit({int(k): int(n) for k, n in zip(lengths, left) if n}, capacity)
            size, looks = sum(n for _, n in whole), looks + 1
            if best_size is None or size < best_size:
                best, best_size, looks = whole, size, 0
            if best_size <= enough or looks >= PATIENCE or not left.any():
                return best
        open_ = np.flatnonzero(left)
        worth = np.exp(PRICE_GROWTH * left[open_] / counts[open_])
        # Among lengths of about equal worth a token, all sizes are drawn.
        drawn = np.lexsort((draw.random(len(open_)), -np.round(worth, 2)))[:priced][::-1]
        at = open_[drawn]
        contents = _most_valuable(lengths[at], left[at], lengths[at] * worth[drawn], capacity)
        at, times = at[np.fromiter(contents, int)], np.fromiter(contents.values(), int)
        size = int((lengths[at] * times).sum())
        if size < (1 - FREE_SHARE) * capacity and priced < len(open_):
            priced *= 2
            continue
        priced = max(PRICED_LENGTHS, priced // 2)
        n = max(1, int((left[at] // times).min()) // 2)
        left[at] -= n * times
        plan.append((tuple(zip(lengths[at].tolist(), times.tolist())), n))


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple, int]]:
    """Best fit, longest first, for counts by length: (contents, number of sequences)."""
    open_: dict[int, list[tuple[tuple, int]]] = {}
    rooms: list[int] = []

    def put(room: int, contents: tuple, n: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((contents, n))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if count >= each:
                    put(capacity - each * length, ((length, each),), count // each)
                if count % each:
                    put(capacity - count % each * length, ((length, count % each),), 1)
                break
            room = rooms[at]
            contents, n = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            each = min(room // length, max(1, count // n))
            used = min(n, count // each)
            put(room - each * length, (*contents, (length, each)), used)
            if n > used:
                put(room, contents, n - used)
            count -= used * each
    return [group for groups in open_.values() for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = PRICE_ROUNDS) -> list[tuple[tuple, int]]:
    """(contents, number of sequences) that hold every counted length exactly once; contents are (length, times) pairs."""
    counted = {int(k): int(n) for k, n in histogram.items() if n}
    whole = [(((capacity, 1),), counted.pop(capacity))] if capacity in counted else []
    if not counted:
        return whole
    return whole + _solve(counted, capacity, rounds)


def pack(pieces: DataFrame, by: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length``; ``by`` names columns that tell the rows apart."""
    kept = pieces.checkpoint()
    histogram = {r[0]: r[1] for r in kept.groupBy("length").count().collect()}
    # Places by length: from the first piece on, so many in each sequence, from an offset on.
    places, sequences, next_piece = [], 0, dict.fromkeys(histogram, 0)
    for contents, n in plan_sequences(histogram, capacity):
        offset = 0
        for length, times in contents:
            places.append((length, next_piece[length], times, sequences, offset))
            next_piece[length] += n * times
            offset += length * times
        sequences += n
    places.sort()
    table = np.array(places or [(0, 0, 1, 0, 0)], np.int64).T
    keys = table[0] * (1 << 48) + table[1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, length * (1 << 48) + number, "right") - 1
        number = number - table[1][at]
        return pd.DataFrame({"sequence_id": table[3][at] + number // table[2][at], "offset": table[4][at] + number % table[2][at] * length})

    dealt = kept.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(_NUMBERED_APART)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*by)) - 1
    numbered = dealt.withColumn("_own", own).join(parts, ["length", "_part"])
    return numbered.withColumn("_place", place("length", F.col("_before") + F.col("_own"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )


def packed_documents(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path), ["doc_id", "piece"])
