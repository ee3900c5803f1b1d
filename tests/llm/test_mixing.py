"""The knapsack of source mixing against all sums that documents can reach."""

from __future__ import annotations

import random
import time

from ledgerlens.llm import mixing


def test_budgets_reach_the_best_sum():
    rng = random.Random(1)
    cases = [({24: 3, 27: 2, 25: 3, 2: 3}, 201)]
    for _ in range(1500):
        counts = {rng.randint(1, 30): rng.randint(1, 6) for _ in range(rng.randint(1, 6))}
        cases.append((counts, rng.randint(0, sum(n * k for n, k in counts.items()) + 5)))
    for counts, budget in cases:
        sums = {0}
        for length, count in counts.items():
            sums = {total + length * k for total in sums for k in range(count + 1)}
        taken = mixing.fit_budget(counts, budget)
        assert all(0 < k <= counts[length] for length, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(total for total in sums if total <= budget)


def test_large_budgets_are_met_quickly():
    rng = random.Random(2)
    counts = {length: rng.randint(1, 10**6) for length in range(3, 4000)} | {250_000: 3}
    budget = sum(n * k for n, k in counts.items()) * 2 // 3
    start = time.monotonic()
    taken = mixing.fit_budget(counts, budget)
    assert sum(n * k for n, k in taken.items()) == budget
    assert all(k <= counts[length] for length, k in taken.items())
    assert time.monotonic() - start < 20
