"""Operators that compare texts with each other, against brute force. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from courtside.llm.columns import ready
from courtside.llm.components import smallest_reachable
from courtside.llm.line_dedup import common_places, remove_repeated_blocks
from courtside.llm.repeated_bytes import remove_repeated
from courtside.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, segments


def table(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return ready(spark).createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS print", "'mine' AS places", "'mine' AS key", "'mine' AS fingerprint")


def random_text(pick, size, letters="abcde \n"):
    return "".join(pick.choice(letters) for _ in range(size))


def repeated(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        yield len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("seed", range(3))
def test_repeated_strings_equal_brute_force(spark, seed):
    pick = random.Random(seed)
    shared = [random_text(pick, n) for n in (15, 20, 21, 60)]
    texts = [random_text(pick, pick.randrange(40)) + pick.choice(shared) + random_text(pick, pick.randrange(40)) for _ in range(60)]
    texts += [None, "", "é" * 30, "ab" * 30, "x" * 19, "x" * 20, "x" * 21, texts[0], texts[0], random_text(pick, 5000, "ab")]
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated(table(spark, texts), 20).collect()}
    assert rows == dict(enumerate(repeated(texts, 20)))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick  brown fox\tjumps over THE lazy dog the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" ".join(words).encode(), 4) % 2**64 == want
    assert fingerprint(b"two words", 4) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert all(sum(width for _, width in segments(d)) == 64 for d in range(9))


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    base = [pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randrange(1, 5) for _ in range(400)]
    texts = [None, "", " \n"]
    for _ in range(60):  # near copies: a few words differ
        words = list(base)
        for _ in range(pick.randrange(3)):
            words[pick.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(pick.choice(base) for _ in range(50)) for _ in range(60)]
    prints = np.array([fingerprint((t or "").encode(), 4) for t in texts], np.int64).view(np.uint64)
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
    docs = table(spark, texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 4, 4).collect()} == dict(enumerate(component))
    kept = keep_one_of_each(docs.union(docs), 4, 4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
    assert near_duplicates(docs.limit(0), 4, 4).isEmpty()


def test_documents_of_one_id_count_each_in_their_own_component(spark):
    rows = [(1, "one text of its own with enough words"), (5, "one text of its own with enough words"), (5, "something else that nobody has written before"), (None, "no id here but words all the same"), (None, "no id here but words all the same")]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in keep_one_of_each(docs, 4, 4).collect()} == {rows[0], rows[2], rows[3]}
    assert keep_one_of_each(docs, 4, 4).count() == 3


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = smallest_reachable(ready(spark).createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_line_blocks_go_from_the_later_document(spark):
    passage = "\n".join(f"line {i} of a passage that several documents share" for i in range(4))
    short = "Read more."
    texts = [f"own start\n{passage}\n{short}", f"{short}\nother start\n\n{passage}\nother end\n{passage}", passage, f"{short}\nlast", None, "", passage.replace("line 2", "row 2")]
    rows = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_blocks(table(spark, texts), 15).collect()}
    assert rows[0] == (texts[0], 0) and rows[3] == (texts[3], 0) and rows[4] == (None, 0) and rows[5] == ("", 0)
    assert rows[1] == (f"{short}\nother start\n\nother end", 8)
    assert rows[2] == ("", 4)
    assert rows[6] == ("row 2 of a passage that several documents share\nline 3 of a passage that several documents share", 2)


def test_blank_lines_go_only_inside_deleted_blocks(spark):
    passage = "\n \n".join(f"line {i} of a passage that several documents share" for i in range(4))
    texts = [passage, f"\none\n\ntwo\n\n{passage}\n\nthree\n\n{passage}\n", f"\n\n{passage}"]
    rows = {r.doc_id: r.text for r in remove_repeated_blocks(table(spark, texts), 15).collect()}
    assert rows == {0: passage, 1: "\none\n\ntwo\n\n\nthree\n\n", 2: "\n"}


def blocks_by_brute_force(earlier, later, words, least_words):
    spans = [(i, j) for i in range(len(later)) for j in range(i + 1, len(later) + 1) if sum(words[i:j]) >= least_words]
    there = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
    return sorted({place for i, j in spans if tuple(later[i:j]) in there for place in range(i, j)})


@pytest.mark.parametrize("seed", range(20))
def test_common_blocks_of_repeated_lines_equal_brute_force(seed):
    pick = random.Random(seed)
    size = [pick.randrange(1, 9) for _ in range(8)]
    for _ in range(50):
        earlier, later = ([pick.randrange(8) for _ in range(pick.randrange(25))] for _ in range(2))
        sizes = [[size[line] for line in lines] for lines in (earlier, later)]
        assert common_places(earlier, sizes[0], later, sizes[1], 10) == blocks_by_brute_force(earlier, later, sizes[1], 10)


def test_block_goes_though_each_of_its_lines_came_first_elsewhere(spark):
    menu = [f"menu entry {i}" for i in range(8)]
    texts = [*(f"page {i} has\n{entry}" for i, entry in enumerate(menu)), "\n".join(["first", *menu]), "\n".join(["second", *menu, "end"])]
    rows = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_blocks(table(spark, texts), 20).collect()}
    assert rows == {i: (text, 0) for i, text in enumerate(texts[:9])} | {9: ("second\nend", 8)}
