"""Offers compare a few categories per purchase, not every pair of categories."""

from __future__ import annotations

from orderlens.plans import offers


def test_each_bought_category_brings_only_its_first_new_ones(spark):
    names = [f"c{i:02}" for i in range(12)]
    # Few different shares, so that many offers tie.
    share = {(a, b): float((i * 7 + j * 5) % 4) for i, a in enumerate(names) for j, b in enumerate(names)}
    bought = {f"u{i}": sorted({names[i % 12], names[i * i % 12], names[(i + 5) % 12]}) for i in range(24)}
    found = offers.new_categories(
        spark.createDataFrame(list(bought.items()), "customer_id string, bought array<string>"),
        spark.createDataFrame([(a, b, pct) for (a, b), pct in share.items()],
                              "category string, later_category string, pct_of_buyers double"), 3).collect()
    assert len(found) == 3 * sum(map(len, bought.values()))

    def first(rows):
        best = {}
        for offer, less, because_of in rows:
            best[offer] = min(best.get(offer, (less, because_of)), (less, because_of))
        return sorted((less, offer, because_of) for offer, (less, because_of) in best.items())[:3]

    for customer, own in bought.items():
        every = [(b, -share[a, b], a) for a in own for b in names if b not in own]
        assert first((r.offer, *r.reason) for r in found if r.customer_id == customer) == first(every)
