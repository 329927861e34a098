"""Near-duplicates by shingle sets against brute force. All texts are made up."""

import random

import pytest

from courtside.llm import lsh_forest
from courtside.llm.columns import ready
from courtside.llm.lsh_forest import similar_documents


def components_by_brute_force(texts, shingle, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    component = list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    for _ in texts:
        component = [min([component[i], *(component[j] for j in linked[i])]) for i in range(len(texts))]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def some_texts(seed):
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdefgh") for _ in range(3)) for _ in range(300)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Two\twords", "a b c d e f", "a b c d e f g"]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(pick.choice([8, 60, 200]))]
        for _ in range(pick.choice([1, 3, 30])):  # copies with some words changed
            copy = list(base)
            for _ in range(pick.randrange(max(2, len(base) // 40))):
                copy[pick.randrange(len(base))] = pick.choice(words)
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    return [*texts, *texts[:5], "long " * 50_000]


@pytest.mark.parametrize("seed, crowded, shingles", [(1, 20_000, 2_000_000), (2, 4, 500)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, seed, crowded, shingles):
    monkeypatch.setattr(lsh_forest, "CROWDED", crowded)
    monkeypatch.setattr(lsh_forest, "SHINGLES", shingles)
    texts = some_texts(seed)
    docs = ready(spark).createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 5, 85).collect()}
    assert found == components_by_brute_force(texts, 5, 85)


def test_repeated_unnamed_and_no_documents(spark):
    rows = [(4, "the very same words again and again"), (4, "the very same words again and again"), (None, "the very same words again and again"), (None, "nobody else wrote this down"), (2, None)]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, similar_documents(docs, 5, 85).collect()), key=str)
    assert found == sorted([(4, 3, 4), (4, 3, 4), (None, 3, 4), (None, 1, None), (2, 0, 2)], key=str)
    assert similar_documents(docs.limit(0), 5, 85).isEmpty()
