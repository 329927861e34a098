"""Periodic runs against brute force. All texts are made up."""

import random

import pytest

from courtside.llm.columns import ready
from courtside.llm.periodic_runs import add_runs, lyndon_lengths, periodic_runs


def runs_by_brute_force(words, least_words, exponent):
    found, n = [], len(words)
    for period in range(1, n // exponent + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            smallest = not any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(least_words, exponent * period) and smallest:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    for _ in range(200):
        letters = [b"a", b"b", b"c", b"d"][: pick.randrange(1, 5)]
        words = []
        while len(words) < pick.randrange(80):
            block = [pick.choice(letters) for _ in range(pick.randrange(1, 9))]
            words += (block * pick.randrange(1, 8))[: pick.randrange(1, 50)]
        for least, exponent in ((6, 4), (1, 3), (20, 5)):
            assert periodic_runs(words, least, exponent) == runs_by_brute_force(words, least, exponent)


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    pick = random.Random(1)
    for _ in range(200):
        codes = [0, *(pick.randrange(1, 4) for _ in range(pick.randrange(40))), 0]
        want = [next(j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]) - i if codes[i] else 0 for i in range(len(codes))]
        assert lyndon_lengths(codes).tolist() == want


def test_repetitions_collapse(spark):
    loop = "and so on and on "
    texts = [None, "", " \n", "nothing here comes twice", "start " + loop * 4 + "end", "ha " * 7, "x " * 5, loop * 20_000]
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in add_runs(docs, 6, 4).collect()}
    assert [found[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], texts[3])]
    assert found[4] == ([(1, 20, 5)], "start and so on and on end")
    assert found[5] == ([(0, 7, 1)], "ha") and found[6] == ([], "x x x x x")
    assert found[7] == ([(0, 100_000, 5)], "and so on and on")
    assert add_runs(docs.limit(0), 6, 4).isEmpty() and add_runs(docs.union(docs), 6, 4).count() == 16
    with pytest.raises(ValueError):
        add_runs(docs, 6, 2)
