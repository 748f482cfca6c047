"""Test generic operators against brute-force results, above and below their size thresholds."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, repeat

from rollbook.frames import create_arrow_dataframe
from rollbook.operators import keyed, merge, numbering, similarity
from rollbook.operators.components import connected_components
from rollbook.operators.snapshots import deduplicate_voters
from tests.support import FEB, JAN, to_multiset, settings, table, voter


def test_deduplicate_voters_breaks_ties_in_column_order(spark, either_size):
    rows = [
        voter("1", name_last="", gender="F"),
        voter("1", name_last=None, gender="M"),
        voter("1", FEB, gender="U"),
        voter("2", name_last="\U0001d40b", gender="F"),
        voter("2", name_last="Ｌ", gender="M"),
    ]
    assert to_multiset(
        deduplicate_voters(table(spark, "voter", rows), ["gender"])
    ) == to_multiset([("1", JAN, "M"), ("1", FEB, "U"), ("2", JAN, "M")])


def test_latest_rows_per_key_preserves_duplicates(spark, either_size):
    rows = [voter("1"), voter("1", FEB), voter("2"), voter("2")]
    assert to_multiset(
        merge.get_latest_rows_per_key(table(spark, "voter", rows), merge.VOTER_KEY)
    ) == to_multiset(rows[1:])


def test_rows_are_numbered_across_partitions(spark):
    words = [None, *sorted(f"{n * 7919 % 1000}" for n in range(1000))]
    df = create_arrow_dataframe(
        spark, zip(random.Random(0).sample(words, len(words))), "word string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert numbering.number_rows(df, ["word"]).collect() == list(
            enumerate(words, 1)
        )


def test_paginate_preserves_global_row_numbers(spark):
    pages_df = numbering.paginate(spark.range(100, 0, -1), ["id"], [0, 99, 500], 2)
    assert to_multiset(pages_df) == to_multiset([(1, 1), (2, 2), (100, 100)])


@pytest.mark.parametrize("count", [2, 1500])
def test_top_per_group(spark, count):
    df = spark.range(4000).withColumn("odd", col("id") % 2)
    top_df = keyed.top_per_group(df, ["odd"], ["id"], count, "place")
    assert to_multiset(top_df) == to_multiset(
        (n, n % 2, n // 2 + 1) for n in range(2 * count)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(600)]
    edges += [("hub", f"s{n}") for n in range(600)]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_arrow_dataframe(spark, edges, "a string, b string")
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def make_dense_block(spark, alphabet, lengths):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(400)}
    )
    return words, create_arrow_dataframe(
        spark, [(0, word) for word in words], "block int, value string"
    )


def test_one_edit_pairs_matches_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    words, block_df = make_dense_block(spark, "AÉÈ\U0001d40b", range(1, 7))
    expected = [(0, a, b) for a, b in combinations(words, 2) if is_one_edit_apart(a, b)]
    assert to_multiset(similarity.one_edit_pairs(block_df, ["block"])) == to_multiset(
        expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_trigram_pairs_matches_brute_force(spark, threshold):
    words, block_df = make_dense_block(spark, "AÉ ", range(3, 14))
    trigrams = {word: {word[n : n + 3] for n in range(len(word) - 2)} for word in words}
    scored_pairs = [
        (0, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(words, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[-1] >= threshold]
    assert expected
    assert to_multiset(
        similarity.trigram_pairs(block_df, ["block"], threshold)
    ) == to_multiset(expected)


def test_fits_broadcast_rejects_wide_rows_over_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 1000)
    narrow_df, wide_df = (
        spark.range(3).select(repeat(lit("é"), n).alias("key")) for n in (100, 200)
    )
    assert keyed.fits_broadcast(narrow_df) and not keyed.fits_broadcast(wide_df)
