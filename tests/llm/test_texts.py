"""Fingerprints, pseudonyms, chat formatting, page extraction and piece encoding, on made-up texts."""

import os
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import chat, maintext, order_minhash, pieces, pseudonyms


def _column(spark, texts, expression):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in sorted(frame.select("i", expression(F.col("t"))).collect())]


def test_order_minhash_follows_order_and_edits(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(300)]
    text = " ".join(words)
    edited = " ".join(words[:280] + ["new"] * 5 + words[285:])
    swapped = " ".join(words[150:] + words[:150])
    other = " ".join(rng.sample(words, 300))
    signs = _column(spark, [text, text, edited, swapped, other, None, "", " ", "one", "a " * 5000, "a " * 5001], order_minhash.signature)
    like = lambda a, b: sum(x == y for x, y in zip(signs[a], signs[b])) / len(signs[a])
    assert signs[0] == signs[1] and signs[5] == signs[6] == signs[7]
    assert all(len(s) == order_minhash.PERMUTATIONS for s in signs)
    assert like(0, 2) > 0.7 > like(0, 3) > like(0, 4)
    assert signs[8] != signs[5] and signs[9] != signs[8]


def _ranks(kmer_hash, order):
    """A k-mer's rank in an order by the definition: the first round that deals it there, then its hash in that round."""
    for i in range(2 * order_minhash.PERMUTATIONS):
        fixed = i - order_minhash.PERMUTATIONS
        head = i << 51 | max(fixed, 0) << 58
        head -= (head >> 63) << 64
        drawn = xxhash.xxh64_intdigest(struct.pack("<q", head), xxhash.xxh64_intdigest(struct.pack("<q", kmer_hash), 42))
        if (fixed if fixed >= 0 else drawn >> 58) == order:
            return i, drawn >> 24 & (1 << 27) - 1


@pytest.mark.parametrize("n", [1, 2, 9, 70, 900])
def test_every_hash_order_chooses_among_all_kmers(spark, n):
    hashes = random.Random(n).sample(range(-(1 << 39), 1 << 39), n)
    kmers = F.array(*[F.lit(h << 24 | i) for i, h in enumerate(hashes)])
    found = spark.range(1).select(order_minhash.smallest_kmers(kmers)).first()[0]
    orders = [*range(32, 64), *range(32)]
    assert found == [sorted(range(n), key=lambda i: _ranks(hashes[i], order))[:2] for order in orders]


def test_likeness_of_long_texts_is_as_steady_as_64_orders_allow(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    pairs = [(" ".join(a), " ".join(a[:1000] + words(500))) for a in (words(1500) for _ in range(150))]
    like = order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b")))
    found = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(like).collect()]
    # Half of all k-mers are shared, so two picks agree in a quarter of the orders.
    assert abs(sum(found) / len(found) - 0.25) < 0.025
    assert sum(x < 0.1 for x in found) <= 1


#: Made up: values that look like personal data.
PRIVATE = ["4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-7713", "10.0.0.1", "1999-12-31", "31/12/1999", "123-45-6789", "jo.doe7@mail7.example.com", "0123456789abcdef0123456789abcdef01234567", "AB" * 20]


def _luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = [f"x {v}, {v}! y" for v in PRIVATE] + [None, "", "no data here 12 345", "card 4111111111111112 invalid", "day 2021-02-30", "@ 5"]
    found = _column(spark, texts, lambda t: pseudonyms.pseudonymise(t, "key"))
    assert found[len(PRIVATE) :] == texts[len(PRIVATE) :]
    for value, text in zip(PRIVATE, found):
        first, second = text[2:-3].split(", ")
        assert first == second != value and text.startswith("x ") and text.endswith("! y")
        if "." not in value or "@" in value:
            assert [c.isdigit() for c in first] == [c.isdigit() for c in value] or "abcdef" in value or "AB" in value
    assert _luhn(found[0][2:21]) and _luhn(found[1][2:18])


def test_numbers_beside_a_card_do_not_hide_it(spark):
    # Made-up card numbers between other made-up numbers.
    spaced, whole, dashed, amex = "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"
    around = [("", spaced, " 12/27"), ("no 7 ", whole, ""), ("1234 ", spaced, " 123"), ("7-", dashed, " 99 5"), ("3 ", amex, " 1 2 3"), ("id 12 ", whole, " 10.x 5")]
    found = _column(spark, [a + card + b for a, card, b in around], lambda t: pseudonyms.pseudonymise(t, "key"))
    alone = _column(spark, [card for _, card, _ in around], lambda t: pseudonyms.pseudonymise(t, "key"))
    assert found == [a + new + b for (a, _, b), new in zip(around, alone)]
    assert all(new != card and _luhn(new) for (_, card, _), new in zip(around, alone))
    # The neighbours are personal data themselves.
    texts = [f"{whole} 10.0.0.1", f"{spaced} 31/12/1999", f"{whole} 5jo@mail.example.com", f"{spaced} 123-45-6789"]
    for text, new in zip(texts, _column(spark, texts, lambda t: pseudonyms.pseudonymise(t, "key"))):
        assert new.rpartition(" ")[0] in alone and new.rpartition(" ")[2] != text.rpartition(" ")[2]


def test_one_number_has_one_pseudonym_however_it_is_written(spark):
    # Made-up card and phone numbers.
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"]
    phones = ["(415) 555-0132", "415-555-0132", "415.555.0132", "+1 415 555 0132", "+1-415-555-0132"]
    new = _column(spark, cards + phones, lambda t: pseudonyms.pseudonymise(t, "key"))
    digits = ["".join(c for c in n if c.isdigit()) for n in new]
    assert len(set(digits[:3])) == 1 and _luhn(digits[0]) and digits[0] != cards[1]
    assert {d[-10:] for d in digits[3:]} == {digits[3]} != {"4155550132"}
    assert ["".join("0" if c.isdigit() else c for c in n) for n in new] == ["".join("0" if c.isdigit() else c for c in n) for n in cards + phones]
    assert new[6].startswith("+1 ") and new[7].startswith("+1-")


def test_pseudonyms_are_a_permutation(spark):
    numbers = [f"{n:03d}" for n in range(1000)]
    assert sorted(_column(spark, numbers, lambda t: pseudonyms.permute_text(t, "key"))) == numbers
    days = [str(r[0]) for r in spark.sql("select explode(sequence(date'1999-01-01', date'2001-12-31'))").collect()]
    moved = _column(spark, days, lambda t: pseudonyms.pseudonymise(t, "key"))
    assert len(set(moved)) == len(days) and all(len(d) == 10 for d in moved)


def test_long_words_do_not_slow_the_search(spark):
    assert _column(spark, ["1" + "a." * 100_000], lambda t: pseudonyms.pseudonymise(t, "key")) == ["1" + "a." * 100_000]


def test_conversations_come_back_exactly(spark):
    # Made-up turns that imitate control strings.
    said = ["<|user|>", "\\l<\\b|>", "<|>", "", None, "a\n<|assistant|>b", "\\", "</s>[INST] ok [/INST]"]
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", t) for n, t in enumerate(said)]
    turns += [(2, 1, "user", "b"), (2, 0, "user", "a"), (3, None, "a|b<", "x"), (None, 0, None, "y"), (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "assistant", "v")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in made.withColumn("back", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.trained_text(F.col("segments"))).collect()}
    assert [(t["role"], t["text"]) for t in rows[1]["back"]] == [(r, t or "") for _, _, r, t in turns[: len(said)]]
    assert rows[1]["loss"] == "".join(t or "" for t in said[1::2])
    assert [t["text"] for t in rows[2]["back"]] == ["a", "b"]
    assert [(t["role"], t["text"]) for t in rows[3]["back"]] == [("a|b<", "x")]
    assert [(t["role"], t["text"]) for t in rows[None]["back"]] == [("", "y")]
    assert {k: r["valid"] for k, r in rows.items()} == {1: True, 2: False, 3: False, None: False, 4: True}


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="wrap"><div class="content"><h1>Title &amp; more</h1><p>First   paragraph with <a href="x">a
link</a> and <b>bold</b>&nbsp;text, long enough to matter.<p>Second one, &#233;t&eacute; 1 &lt; 2.<ul><li>one<li>two</ul>
<table><tr><td>cell</td><td>next</td></tr></table><form><input>Search</form><div class="comments"><p>Nice comment that goes on for a long while, really.</p></div>
<p>Last paragraph after everything else.</div><aside>Aside text</aside></div><!-- <p>hidden</p> --><footer>Foot</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    expected = "Title & more\nFirst paragraph with a link and bold text, long enough to matter.\nSecond one, été 1 < 2.\none\ntwo\ncell\nnext\nLast paragraph after everything else."
    pages = [PAGE, None, "", "plain text", "<p>a<p>b", "<nav>x</nav>", "<div>" * 3000 + "deep" + "</div>" * 3000, "<p>open <b", "a < b and c > d"]
    found = _column(spark, pages, maintext.extracted_text)
    assert found[0] == expected
    assert found[1:7] == ["", "", "plain text", "a\nb", "", "deep"]


@pytest.mark.parametrize("name", ["elementor-widget-container", "social-policy", "market-share", "notice", "skip-target", "promo"])
def test_a_furniture_word_does_not_hide_the_article(name):
    lines = [f"Sentence number {i} of a made-up article with some words." for i in range(6)]
    body = "".join(f'<p class="{name}__line">{line}</p>' for line in lines)
    links = "".join(f'<li><a href="/{i}">Another page {i}</a></li>' for i in range(5))
    page = f'<div class="page"><div class="{name}">{body}<div class="related-widget"><ul>{links}</ul></div><div class="cookie-notice">We use cookies.</div></div></div>'
    assert maintext.main_text(page) == "\n".join(lines)


@pytest.mark.parametrize("blocks", [1, 3, 8])
@pytest.mark.parametrize("name", ["comment", "reader-comments", "sidebar", "cookie-consent", "newsletter", "site-footer", "ad-banner", "comments"])
def test_long_furniture_stays_out_of_a_short_article(name, blocks):
    # A made-up page.
    lines = [f"Sentence number {i} of a short article about nothing in particular." for i in range(6)]
    other = "".join(f'<div class="{name}"><p>{"Block %d goes on and on about something else entirely. " % i * 12}</p></div>' for i in range(blocks))
    page = f"<html><body><div class='page'><div class='post'>{''.join(f'<p>{line}</p>' for line in lines)}</div><div>{other}</div></div></body></html>"
    assert maintext.main_text(page) == "\n".join(lines)


def test_a_layout_named_after_its_sidebar_keeps_the_article():
    page = '<div class="content-sidebar"><main><p>The article of this made-up page.</p></main><div class="sidebar"><p>Something else.</p></div></div>'
    assert maintext.main_text(page) == "The article of this made-up page."
    assert maintext.main_text('<div class="disclaimer"><p>All that the page says.</p></div>') == "All that the page says."


def test_an_article_in_several_widgets_stays_whole():
    lines = [f"Sentence number {i} of a made-up article with some words." for i in range(6)]
    body = "".join(f'<div class="elementor-widget-container"><p>{line}</p></div>' for line in lines)
    page = f'<div>{body}<div class="ad-slot"><p>Buy this now, it is a made-up advert with many words.</p></div></div>'
    assert maintext.main_text(page) == "\n".join(lines)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = ["", " ", "   a  b ", "Hello, world! 123", "é日本 😀 \x00\n\n  x", "a" * 5000, " " * 3000, "<s> </s> <0x41>"]
    texts += ["".join(rng.choice("etaoin shrdlu.,\n0-é") for _ in range(rng.randint(1, 80))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string")
    rows = {r["doc_id"]: r for r in pieces.encode_and_decode(docs, path).collect()}
    assert [rows[i]["ids"] for i in range(len(texts))] == library.encode(texts)
    assert [rows[i]["decoded"] for i in range(len(texts))] == texts
    assert rows[len(texts)]["ids"] is None and rows[len(texts)]["decoded"] is None


def test_other_piece_models_are_refused(tmp_path):
    (tmp_path / "m").write_bytes(b"")
    with pytest.raises(ValueError):
        pieces.PieceTransducer(str(tmp_path / "m"))


def test_layout_flags_do_not_hide_the_article():
    body = "".join(f"<p>Sentence number {i} of a made-up article with some words.</p>" for i in range(6))
    page = f'<div class="page has-sidebar no-comments"><div class="text">{body}</div><div class="sidebar">Links</div><div class="comments"><p>Nice!</p></div></div>'
    assert maintext.main_text(page) == "\n".join(f"Sentence number {i} of a made-up article with some words." for i in range(6))
