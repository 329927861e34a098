"""Hard negatives against brute force. All vectors are made up."""

import numpy as np
import pytest

from courtside.llm import hard_negatives
from courtside.llm.columns import ready
from courtside.llm.hard_negatives import mine_hard_negatives


def negatives_by_brute_force(rows, every, positives, negatives, least, most):
    rows = [(i, v, label) for i, v, label in rows if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, own, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(own, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and least * -score <= 100 * -s[0] <= most * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_equal_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "MEMBERS", 7)
    pick = np.random.default_rng(spread)
    centres = pick.integers(-spread, spread + 1, (6, 5))
    rows = [(i, (centres[i % 6] + pick.integers(-2, 3, 5)).astype(float).tolist(), int(pick.integers(4))) for i in range(600)]
    rows += [(600 + i, rows[0][1], 2) for i in range(40)]  # copies
    rows += [(700, None, 1), (705, [1.0, None, 1.0, 1.0, 1.0], 1), (710, [float("nan")] * 5, 1), (715, [float("inf")] * 5, 1), (720, [9.0] * 5, None), (725, [0.0] * 5, 1), (730, [3.0] * 5, 99)]
    table = ready(spark).createDataFrame([(*row, "mine") for row in rows], "vec_id long, embedding array<double>, label int, score string")
    found = mine_hard_negatives(table, "vec_id % 5 = 0", 5, 3, 50, 95)
    assert {tuple(r) for r in found.collect()} == negatives_by_brute_force(rows, 5, 5, 3, 50, 95)
    assert found.count() == len(set(found.collect()))
    assert mine_hard_negatives(table.limit(0), "vec_id % 5 = 0", 5, 3, 50, 95).isEmpty()
