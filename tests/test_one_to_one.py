"""Tests for one-to-one matching against a sequential greedy reference implementation."""

from __future__ import annotations

import random

import pytest
from factmill.jobs.dispositions import rematch_dispositions_one_to_one
from factmill.operators.backward_matching import match_backwards
from factmill.operators.one_to_one import match_one_to_one
from tests.support import epoch, table, collect_sorted_tuples


def reference_greedy_match(pairs):
    """Yield (event, partner, ...) pairs in order, using each event and partner at most once."""
    matched_events, matched_partners = set(), set()
    for event, partner, *rest in pairs:
        if event not in matched_events and partner not in matched_partners:
            matched_events.add(event)
            matched_partners.add(partner)
            yield event, partner, *rest


def make_conflicting_pairs() -> list[tuple]:
    rng = random.Random(8)
    pairs = {
        (rng.randrange(2), ts, ts // 2 + rng.randrange(-3, 4))
        for ts in [*range(40)] * 8
    }
    return [(*pair, rng.randrange(5)) for pair in sorted(pairs)]


# A dependency chain: whether each pair matches depends on the previous pair's outcome.
CHAINED_PAIRS = [(0, n // 2, (n + 1) // 2, n) for n in range(30)]


@pytest.mark.parametrize(
    "pairs, block, pairs_per_task",
    [
        (make_conflicting_pairs(), 1000, 0),
        (make_conflicting_pairs(), 10, 0),
        (CHAINED_PAIRS, 6, 0),
        (CHAINED_PAIRS, 1, 100),
    ],
)
def test_matches_are_independent_of_block_size(spark, pairs, block, pairs_per_task):
    matched = match_one_to_one(
        table(spark, "g int, at int, partner int, cost int", pairs),
        group=["g"],
        event_time="at",
        partner="partner",
        preference="cost, partner desc, at",
        block=block,
        pairs_per_task=pairs_per_task,
    )
    sorted_pairs = sorted(pairs, key=lambda pair: (pair[3], -pair[2], pair[1]))
    expected = reference_greedy_match(
        ((g, ts), (g, partner), cost) for g, ts, partner, cost in sorted_pairs
    )
    assert collect_sorted_tuples(matched) == sorted(
        (*event, partner[1], cost) for event, partner, cost in expected
    )


@pytest.mark.parametrize("block", [1000, 7])
def test_backward_matching_selects_nearest_pairs_first(spark, block):
    rng = random.Random(2)
    events = sorted({(rng.randrange(2), rng.randrange(-100, 300)) for _ in range(300)})
    ends = [(rng.randrange(2), n, rng.randrange(-100, 400, 3)) for n in range(300)]
    intervals = [
        (g, n, end - rng.choice([-1, 0, 3, 20, 500]), end) for g, n, end in ends
    ]
    candidates = sorted(
        (end - ts, -n, (g, ts))
        for g, n, start, end in intervals
        for group, ts in events
        if group == g and start <= ts <= end
    )
    matched = match_backwards(
        table(spark, "g int, id int, first int, last int", intervals),
        table(spark, "g int, at int", events),
        group=["g"],
        seeker="id",
        earliest="first",
        latest="last",
        event_time="at",
        block=block,
    )
    expected = reference_greedy_match(
        (event, -negated_id) for _, negated_id, event in candidates
    )
    assert collect_sorted_tuples(matched, "g", "at", "id") == sorted(
        (*event, n) for event, n in expected
    )
