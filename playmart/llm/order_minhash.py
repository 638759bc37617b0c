"""Order MinHash: text fingerprints whose likeness follows edit distance.

A text's k-mers are runs of ``WORDS`` words, numbered by occurrence, so a
repeated phrase counts as several k-mers.  Each of ``PERMUTATIONS`` hash orders
selects the ``PICKED`` smallest k-mers; they are put back in text order and
hashed together.  Two texts agree in such a value when they hold the same
selected k-mers in the same order, so moving, inserting or dropping text lowers
the share of equal values.

Every hash order ranks all k-mers of the text.  Ranks are drawn in rounds: in each
of the first ``PERMUTATIONS`` rounds a mixing hash deals every k-mer to one order,
in each of the following ones all k-mers go to the same order.  A k-mer's rank in
an order is the first round that deals it there, then its hash in that round.
Ranks of different k-mers are independent, so each order is a random order of all
of them.  K-mers not yet dealt to an order rank behind those that were, so the
rounds end once every order has its smallest; a long text needs only one.

Everything is one column expression; no row leaves the JVM.

Defined results: a null text is an empty one, and all texts without a word have
one fingerprint.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.columns import let

WORDS = 2
PERMUTATIONS = 64
PICKED = 2
#: K-mers dealt before looking whether every order has its smallest.
_DEALT = 12 * PERMUTATIONS
#: A k-mer is one number: its hash in the high bits, its position in the low ones.
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1
_HASH = (1 << (63 - _POSITION_BITS)) - 1
_DIGITS = 4
#: A dealt k-mer is one number, from the high bits on: order, round, hash, index in the text's array of k-mers.
_ORDER_SHIFT, _ROUND_SHIFT = 58, 51
_DRAWN = (1 << _ROUND_SHIFT) - 1 - _POSITION
_DRAWN_ORDER = _DRAWN - (1 << 63) + (31 << _ORDER_SHIFT)


def _hash(x: Column) -> Column:
    return F.shiftright(x, _POSITION_BITS)


def _with_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position)


def _numbered(kmers: Column) -> Column:
    """Numbers equal k-mers of a sorted array: each but the first gets a hash of its own."""
    same = lambda x, other: F.coalesce(_hash(x) == _hash(other), F.lit(False))
    repeated = lambda x, j: same(x, F.get(kmers, j - 1)) | same(x, F.get(kmers, j + 1))
    renumber = lambda x, nth: F.when(nth == 0, x).otherwise(_with_position(F.xxhash64(_hash(x), nth), x.bitwiseAND(F.lit(_POSITION))))

    def runs(found: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda j: ~same(F.get(found, j), F.get(found, j - 1)))
        end = lambda at, g: F.coalesce(F.get(at, g + 1), F.size(found))
        numbered = let(starts, lambda at: F.flatten(F.transform(at, lambda s, g: F.transform(F.slice(found, s + 1, end(at, g) - s), renumber))))
        return F.when(F.size(found) > 0, numbered).otherwise(found)

    return F.concat(F.filter(kmers, lambda x, j: ~repeated(x, j)), let(F.filter(kmers, repeated), runs))


def _dealt(kmers: Column, first: int, last: Column, drawn: int) -> Column:
    """All k-mers as dealt in the rounds from ``first`` to before ``last``; ``drawn`` are the bits that the hash decides."""
    # Later rounds name their order themselves.
    head = lambda i: F.shiftleft(i, _ROUND_SHIFT).bitwiseOR(F.shiftleft(F.greatest(i - PERMUTATIONS, F.lit(0)), _ORDER_SHIFT))
    deal = lambda h: F.transform(kmers, lambda x, at: F.xxhash64(_hash(x), h).bitwiseAND(F.lit(drawn)).bitwiseOR(h).bitwiseOR(at))
    rounds = F.filter(F.sequence(F.lit(first).cast("long"), F.lit(2 * PERMUTATIONS - 1).cast("long")), lambda i: i < last)
    return F.flatten(F.transform(F.transform(rounds, head), deal))


def _smallest(kmers: Column, rounds: Column) -> Column:
    """For each order that was dealt a k-mer, the indices of its ``PICKED`` smallest."""
    same_order = lambda x, other: F.shiftright(x.bitwiseXOR(other), _ORDER_SHIFT) == 0
    # The smallest may be dealt to an order again in every round.
    enough = (PICKED - 1) * rounds + 1

    def pick(dealt: Column) -> Column:
        # Numbers from 1 to beyond the end, so each one's index is the number before it.
        starts = F.concat(F.array(F.lit(0)), F.filter(F.sequence(F.lit(1), F.size(dealt)), lambda j, before: ~same_order(F.get(dealt, j), F.get(dealt, before))))
        own = lambda at, s, g: F.slice(dealt, s + 1, F.least(F.coalesce(F.get(at, g + 1), F.size(dealt)) - s, enough))
        index = lambda x: x.bitwiseAND(F.lit(_POSITION)).cast("int")
        return let(starts, lambda at: F.transform(at, lambda s, g: F.slice(F.array_distinct(F.transform(own(at, s, g), index)), 1, PICKED)))

    dealt = F.concat(_dealt(kmers, 0, F.least(rounds, F.lit(PERMUTATIONS)), _DRAWN_ORDER), _dealt(kmers, PERMUTATIONS, rounds, _DRAWN))
    return let(F.sort_array(dealt), pick)


def smallest_kmers(kmers: Column) -> Column:
    """For each hash order, the indices of its ``PICKED`` smallest among all k-mers of a text that has some."""
    every = F.lit(2 * PERMUTATIONS)
    rounds = F.least(F.ceil(F.lit(_DEALT) / F.size(kmers)), every).cast("int")
    complete = lambda some: F.size(F.flatten(some)) == PERMUTATIONS * F.least(F.size(kmers), F.lit(PICKED))
    or_else = lambda some, more: let(some, lambda s: F.when(complete(s), s).otherwise(more))
    return let(rounds, lambda r: or_else(_smallest(kmers, r), or_else(let(F.least(r * 3, every), lambda m: _smallest(kmers, m)), _smallest(kmers, every))))


def signature(text: Column) -> Column:
    """Array of ``PERMUTATIONS`` whole numbers."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def kmers(w: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(WORDS)])
        return F.sort_array(F.transform(w, lambda _, i: _with_position(run(i), i.cast("long"))))

    def values(found: Column) -> Column:
        # Position first, then hash: sorting puts the picked k-mers back in text order.
        turned = lambda x: F.shiftleft(x.bitwiseAND(F.lit(_POSITION)), 63 - _POSITION_BITS).bitwiseOR(_hash(x).bitwiseAND(F.lit(_HASH)))
        in_order = lambda picked: F.sort_array(F.transform(picked, lambda at: turned(F.get(found, at))))
        value = lambda picked: F.xxhash64(F.transform(in_order(picked), lambda x: x.bitwiseAND(F.lit(_HASH)))).bitwiseAND(F.lit(16**_DIGITS - 1)).cast("int")
        none = F.array_repeat(F.array().cast("array<int>"), PERMUTATIONS)
        return F.transform(F.when(F.size(found) > 0, smallest_kmers(found)).otherwise(none), value)

    return let(let(let(words, kmers), _numbered), values)


def as_text(signature_: Column) -> Column:
    """A signature as hexadecimal digits, four for each value."""
    return F.array_join(F.transform(signature_, lambda x: F.lower(F.lpad(F.hex(x), _DIGITS, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values of two signatures, 0 to 1."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)
