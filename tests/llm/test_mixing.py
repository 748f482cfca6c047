from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from rollbook.llm import mixing
from rollbook.llm.mixing import capped_targets, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert capped_targets(Fraction(80), [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    assert capped_targets(Fraction(80), [5, 2, 1], [20, 30, 99]) == [20, 30, 30]
    assert capped_targets(Fraction(80), [1, 0, 1], [0, 99, 9]) == [0, 0, 9]


def test_source_proportions_match_weights_throughout_schedule(spark):
    rows = [
        (n, generate_text(n, 5 + n % 60), "en", "aaabbcd"[n % 7]) for n in range(700)
    ]
    mix = plan_mix(documents(spark, rows), {"a": 1, "b": 6, "c": 3}, block_words=16)
    usage = mix.usage().toPandas()
    pieces = mix.pieces.toPandas().sort_values(["slot", "offset"])
    by_source = usage.groupby("source").agg({"taken": "sum", "target": "first"})
    assert np.allclose(by_source.target / usage["size"].sum(), [0.1, 0.6, 0.3, 0])
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    epochs = (usage.taken / usage["size"]).groupby(usage.source)
    assert (epochs.max() - epochs.min()).max() <= 1

    assert (
        pieces.groupby("slot").n_words.cumsum() - pieces.n_words == pieces.offset
    ).all()
    slots = pieces.groupby(["slot", "source"]).n_words.sum().reset_index()
    assert slots.slot.is_unique and (slots.n_words != 16).sum() <= 3
    for source, weight in (("a", 0.1), ("b", 0.6), ("c", 0.3)):
        assert ((slots.source == source) - weight).cumsum().abs().max() < 4
    assert not pieces.doc_id[pieces.source == "a"].is_monotonic_increasing


def test_mix_handles_edge_cases_and_is_deterministic(odd_docs):
    mix = plan_mix(odd_docs)
    usage = mix.usage().collect()
    expected_sizes = Counter(
        (row[0], len(split_words(row[1])), row[3]) for row in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.size, row.source) for row in usage) == expected_sizes
    )
    # Only source "b", which contains the long text, stays below its cap.
    assert all(row.taken == 3 * row.size for row in usage if row.source != "b")
    assert sum(row.taken for row in usage) == sum(row.size for row in usage)
    assert Counter(plan_mix(odd_docs.repartition(3)).usage().collect()) == Counter(
        usage
    )

    mixed_df = mix.materialise(odd_docs)
    word_count_diff = Counter()
    assert mixed_df.columns == odd_docs.columns
    for row in mixed_df.collect():
        word_count_diff[row.doc_id] += len(split_words(row.text))
    for row in usage:
        word_count_diff[row.doc_id] -= row.taken
    assert set(word_count_diff.values()) == {0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "w " * 15, "en", source)
        for n, source in enumerate([None, "a", "B", "é", "a1"])
    ]
    targets = {
        row.source: row.target
        for row in plan_mix(documents(spark, rows)).usage().collect()
    }
    assert targets == {"B": 25, "a": 10, "a1": 5, "é": 25, None: 10}


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        plan_mix(odd_docs)
