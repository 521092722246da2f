"""Product pairs, active customers, the fate of raw rows and their repair, on small invented orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from shopfloor.plans import activity, baskets
from tests.test_medallion_and_activity import DAY, order, orders_of


@pytest.mark.parametrize("share", [0.001, 0.1])
def test_pairs_equal_plain_counts_with_a_customer_who_buys_everything(spark, share):
    rng = random.Random(3)
    bought = {(c, p) for c in range(60) for p in rng.sample(range(30), rng.randrange(1, 6))}
    bought |= {(c, p) for c in (100, 101) for p in range(300)}
    rows = [order(i, customer=c, product=p) for i, (c, p) in enumerate(sorted(bought))]
    rows += [rows[0], order(9000, customer=None, product=1), order(9001, product=None), order(9002, customer=500, status="PENDING")]
    buyers = len({c for c, _ in bought})
    held = Counter(p for _, p in bought)
    both = Counter(pair for c in {c for c, _ in bought} for pair in combinations(sorted(p for d, p in bought if d == c), 2))
    expected = {(a, b, held[a], held[b], n) for (a, b), n in both.items() if n >= max(2, share * buyers)}
    found = baskets.bought_together(spark, orders_of(spark, rows), share).collect()
    assert len(found) == len(expected) and {tuple(r)[:5] for r in found} == expected
    assert all(abs(r["lift"] - r["customers_both"] * buyers / r["customers_a"] / r["customers_b"]) < 1e-9 for r in found)


def test_active_customers_equal_plain_windows(spark):
    rng = random.Random(5)
    rows = [order(i, rng.choice([0, 1, 2, 9, 40, 75]), customer=rng.randrange(6), region=rng.choice(["EU", None])) for i in range(40)]
    rows += [order(100, 28, customer=1), order(101, 7, customer=1), order(102, 90, customer=1, region="NA"), order(103, None)]
    kept = {(r[6 - 1], r[1], r[3]) for r in rows if r[3]}
    expected = set()
    for region in {r for r, _, _ in kept}:
        for n in range(91):
            day = (DAY + dt.timedelta(days=n)).date()
            seen = [len({c for g, c, d in kept if g == region and 0 <= (day - d).days < w}) for w in (1, 7, 28)]
            if seen[2]:
                expected.add((day, region, *seen))
    found = activity.rolling_active_customers(spark, orders_of(spark, rows)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
