"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IP addresses, dates,
e-mail addresses and long hexadecimal secrets are found by pattern and checked:
a card number must pass the Luhn test, an address must have four bytes, a date
must exist.  Each is replaced by another value of its format.  The replacement
comes from a Feistel network keyed by a secret, which is a permutation: equal
values get equal pseudonyms in every document, and different values never meet.

- Digits stay digits and letters stay letters of their case, at their places.
- Of card and phone numbers only the digits are permuted, then put back between the
  separators, so one number has one pseudonym however it is written.
- A card number's last digit is computed anew, so it passes the Luhn test.
- An IP address moves among all IP addresses, a date among all dates from 1900
  to 2100.
- Of an e-mail address the part before the @ and the domain's first label change.
- A phone number keeps its country code; with and without one, the rest changes alike.

Who knows the key can reverse the pseudonyms.  Without a key of your own, each call
draws one and forgets it: values are then linked within the call's result only.

Cards often stand next to other numbers, such as an expiry date or an item number.
In a longer run of digits, every sequence of whole groups that has a card's layout is
tested, so its neighbours do not hide a card.

Numbers that fail their check stay as they are.  Everything is one column
expression; no row leaves the JVM.  Defined results: a null text stays null, a
text without personal data stays as it is.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import let

ROUNDS = 8
_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])"
_IP = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
_DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
_DATE_DMY = r"(?<![0-9./])(?:0[1-9]|[12][0-9]|3[01])[./](?:0[1-9]|1[0-2])[./](?:19|20)[0-9]{2}(?![0-9/]|\.[0-9])"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: Sizes of a card number's groups, the most common first; one separator throughout.
_CARD_GROUPS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 4, 4, 4, 2), (4, 4, 4, 4, 1), (6, 13), (4, 3, 3, 3)]
_CARD_LAYOUTS = ["[0-9]{13,19}", *(sep.join(f"[0-9]{{{n}}}" for n in sizes) for sizes in _CARD_GROUPS for sep in " -")]
#: A run of digits that is a card number as a whole may be grouped in any way.
_WHOLE_RUN = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
#: Country codes with a plus: one digit, two digits, else three.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: In order of preference where two could match at one place; a text's card numbers stand between the two.
_BEFORE_CARDS, _AFTER_CARDS = "|".join([_EMAIL, _SECRET, _IP, _DATE, _DATE_DMY, _SSN]), _PHONE

#: 270 x 271 days from this date on reach 2100-05-02.
_FIRST_DAY = "1900-01-01"
_DAY_PARTS = (270, 271)


def _digest(key: str, round_: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on all arguments."""
    return F.sha2(F.concat_ws("\n", F.lit(key), round_.cast("string"), value.cast("string")), 256)


def _draw(digest: Column, nth: Column | int, digits: int = 2) -> Column:
    start = (F.lit(nth) if isinstance(nth, int) else nth) * digits % (64 - digits + 1) + 1
    return F.conv(F.substring(digest, start, F.lit(digits)), 16, 10).cast("long")


def _feistel(left: Column, right: Column, step: Callable[[Column, Column, Column], Column]) -> Column:
    """Changes each half in turn by a function of the other; struct (l, r)."""

    def turn(s: Column, n: Column) -> Column:
        changed = let(step(s["l"], s["r"], n), lambda l: F.struct(l.alias("l"), step(s["r"], l, -n).alias("r")))
        return changed

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), turn)


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permute_text(value: Column, key: str, alphabets: tuple[str, ...] = (_DIGITS, _LOWER, _UPPER)) -> Column:
    """Permutes the characters of each alphabet within it; all others stay."""

    def shift(half: Column, other: Column, n: Column) -> Column:
        def moved(digest: Column) -> Column:
            def char(c: Column, i: Column) -> Column:
                out = c
                for alphabet in alphabets:
                    at = F.instr(F.lit(alphabet), c)
                    new = (at - 1 + _draw(digest, i, 4)) % len(alphabet) + 1
                    out = F.when((c != "") & (at > 0), F.substring(F.lit(alphabet), new.cast("int"), F.lit(1))).otherwise(out)
                return out

            return F.array_join(F.transform(F.split(half, ""), char), "")

        return let(_digest(key, n, other), moved)

    half = F.floor(F.length(value) / 2).cast("int")
    parts = _feistel(F.left(value, half), F.substring(value, half + 1, F.length(value)), shift)
    return let(parts, lambda p: F.concat(p["l"], p["r"]))


def _permute_numbers(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permutes pairs of numbers below ``sizes``; struct (l, r)."""
    # The second half of a round has a negative number.
    size = lambda n: F.when(n > 0, sizes[0]).otherwise(sizes[1])
    step = lambda own, other, n: (own + _draw(_digest(key, n, other), 0, 8)) % size(n)
    return _feistel(left.cast("long"), right.cast("long"), step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Digit sum of the Luhn test, where every second digit from the right counts twice, from the ``doubled``-th on."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == doubled % 2, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _is_card(value: Column) -> Column:
    return _luhn_sum(_digits(value), 2) % 10 == 0


def card_numbers(text: Column) -> Column:
    """The different card numbers of a text; of those that start at one place, the most common layout comes first."""
    # At the start of every group of digits, the longest run of whole groups that a card can have.
    runs = F.regexp_extract_all(text, F.lit(f"(?=({_CARD}))"), F.lit(1))
    layouts = lambda run: F.array(*[F.regexp_extract(run, f"^{layout}(?![0-9])", 0) for layout in _CARD_LAYOUTS])
    found = F.concat(F.flatten(F.transform(runs, layouts)), F.regexp_extract_all(text, F.lit(_WHOLE_RUN), F.lit(0)))
    return F.filter(F.array_distinct(F.filter(found, lambda v: v != "")), _is_card)


def _pattern(text: Column) -> Column:
    """The pattern of all personal values in a text, with its own card numbers spelt out."""
    spelt = lambda cards: F.when(F.size(cards) > 0, F.concat(F.lit(f"{_BEFORE_CARDS}|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(f")(?![0-9])|{_AFTER_CARDS}")))
    return F.coalesce(F.when(text.rlike(_CARD), let(card_numbers(text), spelt)), F.lit(f"{_BEFORE_CARDS}|{_AFTER_CARDS}"))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by ``digits``."""
    parts = F.zip_with(F.split(value, "[0-9]", -1), F.split(digits, ""), lambda s, d: F.concat(F.coalesce(s, F.lit("")), F.coalesce(d, F.lit(""))))
    return F.array_join(parts, "")


def _card(value: Column, key: str) -> Column:
    body = let(_digits(value), lambda d: permute_text(F.left(d, F.length(d) - 1), key, (_DIGITS,)))
    checked = let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 1) % 10) % 10).cast("string")))
    return F.when(_is_card(value), _with_digits(value, checked)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    def changed(code: Column) -> Column:
        return let(F.substring(value, F.length(code) + 1, F.length(value)), lambda rest: F.concat(code, _with_digits(rest, permute_text(_digits(rest), key, (_DIGITS,)))))

    return let(F.regexp_extract(value, _COUNTRY, 0), changed)


def _ip(value: Column, key: str) -> Column:
    pair = lambda b, i: F.get(b, i).cast("int") * 256 + F.get(b, i + 1).cast("int")
    moved = let(F.split(value, r"\."), lambda b: _permute_numbers(pair(b, 0), pair(b, 2), (65536, 65536), key))
    bytes_of = lambda n: [F.floor(n / 256).cast("string"), (n % 256).cast("string")]
    return let(moved, lambda p: F.concat_ws(".", *bytes_of(p["l"]), *bytes_of(p["r"])))


def _date(value: Column, form: str, key: str) -> Column:
    first = F.lit(_FIRST_DAY).cast("date")
    day = F.date_diff(F.try_to_date(value, form), first)
    moved = _permute_numbers(F.floor(day / _DAY_PARTS[1]), day % _DAY_PARTS[1], _DAY_PARTS, key)
    new = let(moved, lambda p: F.date_format(F.date_add(first, (p["l"] * _DAY_PARTS[1] + p["r"]).cast("int")), form))
    return F.when(day.isNull(), value).otherwise(new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found in a text."""
    domain = F.substring_index(value, "@", -1)
    tail = F.substring(domain, F.instr(domain, "."), F.length(domain))
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(permute_text(F.left(value, F.length(value) - F.length(tail)), key), tail))
        .when(value.rlike("^[0-9a-f]{32,}$"), permute_text(value, key, ("0123456789abcdef",)))
        .when(value.rlike("^[0-9A-F]{32,}$"), permute_text(value, key, ("0123456789ABCDEF",)))
        .when(is_a(_IP), _ip(value, key))
        .when(is_a(_DATE), _date(value, "yyyy-MM-dd", key))
        .when(is_a(_DATE_DMY) & value.contains("/"), _date(value, "dd/MM/yyyy", key))
        .when(is_a(_DATE_DMY), _date(value, "dd.MM.yyyy", key))
        .when(is_a(_SSN), permute_text(value, key))
        .when(is_a(_CARD), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(text: Column, key: str | None = None) -> Column:
    """``text`` with every personal value replaced."""
    key = key or secrets.token_hex(32)

    def put_back(found: Column, pattern: Column) -> Column:
        between = F.split(text, pattern, -1)
        parts = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)), lambda s, p: F.concat(s, F.coalesce(p, F.lit(""))))
        return F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)

    replaced = let(_pattern(text), lambda p: let(F.regexp_extract_all(text, p, F.lit(0)), lambda found: put_back(found, p)))
    return F.when(text.rlike("[0-9@]|[a-f]{32}|[A-F]{32}"), replaced).otherwise(text)


def pseudonymised_documents(spark, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymise(F.col("text"), key).alias("text"))
