"""The mix of sources against plain Python on small tables made up for the tests."""

import collections

import pytest

from retail_segments.llm import mixing

#: Invented documents: one hot source, a tiny one, one without words, a null source, empty, null and repeated texts.
ROWS = ([(i, "word " * (i % 7 + 1), "hot") for i in range(600)] + [(600 + i, "a b c", "small") for i in range(9)]
        + [(700, "", "bare"), (701, None, "bare"), (702, " \n", "hot"), (703, "", None), (704, "x y", None)] + [(705, "same text", "tiny")] * 3)


def targets(sizes, weights, share, most=2.0):
    """Shares by weight; sources above ``most`` times their size give the excess to the rest, until none is above."""
    fixed = {}
    while True:
        left = share * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in sizes if s not in fixed]
        got = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if got[s] > most * sizes[s]}
        if not over:
            return fixed | got
        fixed |= over


@pytest.mark.parametrize("few", [100_000, 0])
def test_sources_come_near_their_targets(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_SOURCES", few)
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, source string, target string")
    drawn = mixing.draw_keys(docs)
    weights = {r.source: r.weight for r in mixing.cycled_weights(drawn).collect()}
    assert weights == {"bare": 5.0, "hot": 2.0, "small": 1.0, "tiny": 5.0, None: 2.0}
    sizes = collections.Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    want = targets(sizes, weights, 1.5)
    taken, longest = collections.Counter(), 7
    rows = mixing.plan_mix(drawn, mixing.cycled_weights(drawn)).collect()
    assert sum(r.n_rows for r in rows) == len(ROWS)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 and r.copies <= 2
        taken[r.source] += r.copies * r["size"] * r.n_rows
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)


def test_smallest_keys_come_first(spark):
    docs = spark.createDataFrame([(i, "a b", "s") for i in range(3000)], "doc_id long, text string, source string")
    drawn = mixing.draw_keys(docs)
    rows = sorted(mixing.plan_mix(drawn, mixing.cycled_weights(drawn), 0.4).collect(), key=lambda r: r.key)
    assert [r.copies for r in rows] == [1] * 1200 + [0] * 1800


def test_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect() == []
