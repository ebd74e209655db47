"""Very long made-up texts: time in proportion to length, and results equal to plain versions."""

import random
import time
import tracemalloc

import numpy as np

from tarmac.llm.language import text_vector
from tarmac.llm.personal_data import PATTERNS, passes, reconcile


def plain_reconcile(known, proposed, text):
    """The highest total of every set of proposals that fit together."""
    fit = [
        (score, a, b)
        for score, (kind, a, b) in proposed
        if score > 0 and all(b <= x or a >= y for _, x, y in known) and PATTERNS[kind].fullmatch(text[a:b]) and passes(kind, text[a:b])
    ]
    best = 0.0
    for chosen in range(1 << len(fit)):
        spans = sorted((a, b, score) for i, (score, a, b) in enumerate(fit) if chosen >> i & 1)
        if all(one[1] <= two[0] for one, two in zip(spans, spans[1:], strict=False)):
            best = max(best, sum(s for *_, s in spans))
    return best


def test_reconciled_spans_have_the_highest_score():
    rng = random.Random(3)
    text = "1.2.3.4 " * 12
    for _ in range(300):
        known = [("phone", a, a + rng.randint(1, 12)) for a in (rng.randrange(80) for _ in range(rng.randint(0, 2)))]
        proposed = [(rng.choice([-1.0, 0.5, 1.0, 2.5]), ("ip", a, a + 7 - rng.randint(0, 1))) for a in rng.sample(range(80), 9)]
        proposed += [(rng.choice([1.0, 2.0]), ("ip", 8 * i, 8 * i + 7)) for i in range(4)]
        found = reconcile(known, proposed, text)
        score = {span: s for s, span in sorted(proposed)}
        taken = [s for s in found if s not in known]
        assert all(one[2] <= two[1] for one, two in zip(taken, taken[1:], strict=False))
        assert sum(score[s] for s in taken) == plain_reconcile(known, proposed, text)


def test_many_known_spans_take_time_in_proportion():
    text = "1.2.3.4 " * 60_000
    spans = [("ip", 8 * i, 8 * i + 7) for i in range(60_000)]
    start = time.monotonic()
    assert reconcile(spans[::2], [(1.0, s) for s in spans], text) == spans
    assert time.monotonic() - start < 20


def test_a_long_text_in_a_large_script_needs_little_memory():
    rng = np.random.default_rng(4)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 200_000)))
    text_vector("warm up")
    tracemalloc.start()
    vector = text_vector(text)
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    assert abs(float(np.linalg.norm(vector)) - 1) < 1e-3
