"""Operators that judge or rewrite each text, against brute force and the tokenizer libraries. All texts are made up."""

import datetime
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.columns import ready
from courtside.llm.decontaminate import ItemAutomaton, add_leaks, remove_leaks
from courtside.llm.html_text import extract_text, main_text
from courtside.llm.pseudonyms import pseudonymise
from courtside.llm.quality import judge
from courtside.llm.sentencepiece_codec import Codec, decode_ids, encode_texts
from courtside.llm.token_count import WordCounts, count_tokens
from courtside.llm.url_filter import judge_urls

ODD = [None, "", " ", "\n\n", "a", "it's  12ab\t\n x \x1c\x85 é́ 日本 😀", "<|endoftext|> </s> <0x41> ▁x", "ab " * 3000, "x" * 5000, "a", "a"]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def table(spark, texts):
    """Texts with ids and columns that clash with names the operators add."""
    rows = [(i, t, None, "s", i) for i, t in enumerate(texts)]
    return ready(spark).createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int").selectExpr(
        "*", "'mine' AS fields", "'mine' AS kept", "'mine' AS host", "'mine' AS leaked"
    )


def test_token_counts_equal_the_library(spark):
    definition = vocabulary("byte_bpe_50k.json").decode()
    library, own = Tokenizer.from_str(definition), WordCounts(definition)
    pick = random.Random(1)
    texts = ["".join(chr(pick.choice([pick.randrange(128), pick.randrange(0x80, 0x3000), 32, 10])) for _ in range(50)) for _ in range(500)]
    assert [own.of_text(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    rows = count_tokens(table(spark, ODD), definition, 512).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert all(r.over_limit == (r.n_tokens > 512) and r.fields == "mine" for r in rows)


def test_sentencepiece_ids_equal_the_library_and_decode(spark):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = decode_ids(encode_texts(table(spark, ODD), model), model).collect()
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.parity
        assert row.decoded == text.replace("▁", " ")
        assert row.restored == (row.decoded == text)
    assert Codec(model).apart


def test_ids_come_from_the_rebuilt_tokenizer_and_parity_shows_a_difference():
    own = Codec(vocabulary("piece_bpe_32k.model"))
    want, library = own.original.encode("some words"), own.original
    assert own.encode(["some words"])[0][1:] == (True, True)
    own.known.clear()

    class Other:
        piece_to_id = library.piece_to_id

        def encode(self, texts):
            return [[*library.encode(text), 5] for text in texts]

    own.original = Other()
    ids, parity, restored = own.encode(["some words"])[0]
    assert np.frombuffer(ids, np.int32).tolist() == want and not parity and restored


def leaks(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        grams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in grams:
                hit.update(range(i, i + size))
                names.add(name)
    return sorted(hit), names


@pytest.mark.parametrize("seed", range(40))
def test_automaton_finds_what_brute_force_finds(seed):
    pick = random.Random(seed)
    items = [(str(i), [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(9))]) for i in range(6)]
    automaton = ItemAutomaton(items, 4)
    for _ in range(20):
        words = [pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(pick.randrange(40))]
        assert automaton.leaks(words) == leaks(words, items, 4)


def test_leaked_passages_are_cut_out(spark):
    item = "One two three, four FIVE six seven eight nine ten eleven."
    items = ready(spark).createDataFrame([(7, item), (7, item), (8, None), (None, "lone pair")], "item_id long, text string")
    docs = table(spark, ["Before. one two three four five six seven eight nine ten! After.", item, "one two three", "A lone pair.", None, ""])
    found = {r.doc_id: r for r in add_leaks(docs, items, 10).collect()}
    assert [len(found[i].leaked) for i in range(6)] == [10, 11, 0, 2, 0, 0]
    assert found[1].leaked_items == ["7"] and found[3].leaked_items == [""]
    assert {r.doc_id: r.text for r in remove_leaks(docs, items, 10).collect()} == {0: "Before. ! After.", 2: "one two three", 3: "A .", 4: None, 5: ""}
    assert add_leaks(docs, items.limit(0), 10).where("size(leaked) > 0").isEmpty()


def test_urls_follow_the_longest_rule_and_the_domain_list(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    domains = spark.createDataFrame([("bad.com",)], "host string")
    urls = {
        "http://A.org/x/1": ("a.org/x/", "block"), "http://b.a.org/y?q": ("org/", "allow"), "http://aa.org/x/": ("org/", "allow"), "http://org": (None, "allow"),
        "http://www.bad.com/": (None, "block"), "http://notbad.com/de": (None, "allow"), "x://bad.com/de/1#f": ("com/de/", "block"), "bad.com/de/": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls] * 2, "url string, keys string")
    judged = judge_urls(pages, rules, domains).collect()
    assert len(judged) == 2 * len(urls) and {r.url: (r.rule, r.verdict) for r in judged} == urls
    assert judge_urls(pages.limit(0), rules, domains).isEmpty()


def test_main_text_leaves_out_everything_around_the_article(spark):
    html = """<title>T</title><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="ad">Buy the best of it now.</div>
    <article><h1>Short &amp; plain</h1><p>One<br>two  <b>three</b>.<p>Be.</p><div class="comments"><p>I like it a lot.</p></div><script>"</p>"</script></article><footer>&copy; us</footer>"""
    assert main_text(html) == "Short & plain\nOne two three.\nBe."
    long = "<p>" + "This is the story of a man who was on the road for a year. " * 4 + "</p>"
    assert main_text(f"<div><a href=/>Home page</a></div><div>{long}<p>The end.</p></div><div>Login</div>").endswith("\nThe end.")
    rows = extract_text(ready(spark).createDataFrame([(1, None), (2, ""), (3, "<p"), (3, "<p")], "page_id long, html string")).collect()
    assert [(r.text, r.n_chars) for r in rows][:2] == [("", 0), ("", 0)]


def test_names_of_page_and_article_never_hide_the_main_text():
    html = """<body class="has-sidebar nav"><article class="post comments-open share"><div class="entry-header"><h1>Title</h1></div><div class="header">By me</div>
    <p>One two three.</p><div class="share"><p>Tell your friends.</p></div></article><div id="cookie-banner">We bake.</div></body>"""
    assert main_text(html) == "Title\nBy me\nOne two three."


def test_block_rules_hold_inside_and_outside_the_article():
    story = "This is the story of a man who was on the road for a year, and of all that he saw. " * 3
    teaser = "<article><h2><a href=/2>More to read</a></h2><p>It is new.</p></article>"
    assert main_text(f"<div><h1>Title</h1><p>{story}<p>The end.</div>{teaser}") == f"Title\n{story.strip()}\nThe end.\nMore to read\nIt is new."
    links = "<ul><li><a href=/3>Another story</a></li><li><a href=/4>One more &amp; the last</a></li></ul>"
    notice = "<div>We are on the road to a better site, and you can be a part of it with us.</div>"
    assert main_text(f"{notice}<article><h1><a href=/>Title</a></h1><p>{story}</p>{links}<p>The end.</p></article>") == f"Title\n{story.strip()}\nThe end."


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    card, other = "4111 1111 1111 1111", "4111 1111 1111 1112"
    texts = [f"Card {card}, not {other}.", f"{card} on 1984-02-29", "1984-02-30 or 10.0.0.256", "call +1 (212) 555-0123 from 10.0.0.1", "write me.you+x@mail.example.com", None, "", "no values", "1" * 4000]
    rows = {r.doc_id: r for r in pseudonymise(table(spark, texts), "key").collect()}
    new = re.search(r"\d{4} \d{4} \d{4} \d{4}", rows[0].text)[0]
    assert new != card and luhn(new.replace(" ", "")) and other in rows[0].text and rows[1].text.startswith(new)
    assert re.fullmatch(r"[\d ]{19} on (1[89]|2[01])\d\d-[01]\d-[0-3]\d", rows[1].text) and "1984-02-29" not in rows[1].text
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} from (\d{1,3}\.){3}\d{1,3}", rows[3].text) and "555-0123" not in rows[3].text
    assert rows[4].text.startswith("write user") and rows[4].text.endswith("@mail.example.com")
    assert [rows[i].n_replaced for i in range(9)] == [1, 2, 0, 2, 1, 0, 0, 0, 0]
    assert all(rows[i].text == texts[i] for i in (2, 5, 6, 7, 8))


def test_cards_beside_other_numbers_get_pseudonyms(spark):
    # Made-up values: test card numbers, and numbers that only look like personal ones.
    cards = ["4111111111111111", "5500 0000 0000 0004", "3782 822463 10005", "4111-1111-1111-1111", "6304 0000 0000 0000 000"]
    texts = [f"{a} {b}" for a in cards for b in cards]
    texts += [f"{before}{card}{after}" for card in cards[:4] for before, after in [("", " 123"), ("2 ", ""), ("123 ", " 5th"), ("12 34 ", " 5-star"), ("", " 10.0.0"), ("7 ", ".")]]
    rows = {r.doc_id: r for r in pseudonymise(table(spark, texts), "key").collect()}
    for i, text in enumerate(texts):
        assert rows[i].n_replaced == (2 if i < 25 else 1), text
        assert not any(card in rows[i].text for card in cards), text
        assert re.sub(r"\d", "0", rows[i].text) == re.sub(r"\d", "0", text)
    mixed = ["1984-02-29 12345", "078-05-1120 4111 1111 1111 1111 1984-02-29", "1 2 3 4 5 6 7 8 9 10 11 12", "4111 1111 1111 1111 10.0.0.1"]
    rows = {r.doc_id: r for r in pseudonymise(table(spark, mixed), "key").collect()}
    assert [rows[i].n_replaced for i in range(4)] == [1, 3, 0, 2] and rows[0].text.endswith(" 12345") and rows[2].text == mixed[2]


def test_quality_keeps_usual_and_rejects_odd_documents(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9))) for _ in range(500)]
    usual = [" ".join(pick.choice(words) for _ in range(pick.randrange(60, 400))) for _ in range(150)]
    odd = [" ".join(w + "%%%" for w in usual[0].split()), usual[1].upper(), "too short", "a b c d e f g h " * 20, None, ""]
    rows = {r.doc_id: r for r in judge(table(spark, usual + odd)).collect()}
    assert all(rows[i].kept for i in range(150))
    assert not any(rows[150 + i].kept for i in range(6))
    assert [rows[150 + i].base_failed for i in range(6)] == [False, False, True, True, True, True]
    assert judge(table(spark, ["x"]).limit(0)).isEmpty()


def test_social_numbers_and_dates_stay_valid_and_different(spark):
    # Made-up numbers and dates.
    pick = random.Random(2)
    socials = {f"{area:03}-{pick.randrange(1, 100):02}-{pick.randrange(1, 10000):04}" for area in range(1, 900) if area != 666}
    days = [datetime.date(1900, 1, 1) + datetime.timedelta(pick.randrange(60_000)) for _ in range(400)]
    values = [*socials, *(day.strftime(form) for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y") for day in days)]
    docs = table(spark, [f"see {value}." for value in values]).withColumn("found_values", F.lit(1))
    rows = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    new = [rows[i].text[4:-1] for i in range(len(values))]
    assert all(r.n_replaced == 1 and r.found_values == 1 for r in rows.values())
    assert len(set(new)) == len(set(values))
    for old, text in zip(values, new):
        if old in socials:
            assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text)
        else:
            form = "%Y-%m-%d" if "-" in old else "%d.%m.%Y" if "." in old else "%m/%d/%Y"
            assert datetime.datetime.strptime(text, form)
    odd = ["31.02.2001", "see 29/02/1984", "13/13/2000", "000-12-1234", "version 10.11.2012.4"]
    found = {r.doc_id: r for r in pseudonymise(table(spark, odd), "key").collect()}
    assert [found[i].n_replaced for i in range(5)] == [0, 1, 0, 0, 0]


def test_urls_equal_a_look_at_every_rule(spark):
    pick = random.Random(5)
    names = ["a", "b", "c.a", "org", "b.org", "x.b.org", "B.ORG"]
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("a", "/x/y", "block"), ("b.org", "/x/y", "allow")]
    listed = ["b", "c.a", "b.org"]
    urls = [None, "", "b.org/x", "http://", "http://b?x", *(f"http://{pick.choice(names)}{pick.choice(['', '/', '/x', '/x/y', '/x/yz?q', '#/x'])}" for _ in range(300))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, link string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame([(d,) for d in listed], "host string"), url="link")
    for row in found.collect():
        rest = row.link.split("://", 1)[1] if row.link and "://" in row.link else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected = max(fits)[2:] if fits else (None, "block" if any(f".{host}".endswith(f".{d}") for d in listed) else "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected)
