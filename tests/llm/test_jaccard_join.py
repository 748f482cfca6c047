from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from rollbook.llm import jaccard_join
from rollbook.llm.count_tree import CountTree, count_vectors
from rollbook.llm.jaccard_join import similarity_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)


def brute_force(rows):
    shingles = []
    for _, text, *_ in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles.append({tuple(words[start : start + 5]) for start in starts})
    components = [{row} for row in range(len(rows))]
    links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            links.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (row[0], len(shingles[n]), min(ids[n], default=None), links[n])
        for n, row in enumerate(rows)
    )


def test_clusters_chains_ties_and_edge_cases_match_brute_force_across_many_tiles(spark):
    base = generate_text(1, 150)
    prefix = generate_text(2, 90)
    words = [f"w{i}" for i in range(400)]
    texts = [mutate_text(base, seed, seed % 5) for seed in range(70)]
    texts += [
        f"{prefix} {generate_text(seed % 25, seed % 40)}" for seed in range(100, 160)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    # Sharing 80 of 100 shingles meets the Jaccard threshold exactly; 79 falls below it.
    texts += [" ".join(f"x{n}" for n in range(size)) for size in (104, 84)]
    texts += [" ".join(f"y{n}" for n in range(size)) for size in (104, 83)]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, clashing=True)
    actual = similarity_classes(docs, tile_shingles=5000).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)
    links = {row.doc_id: row.n_links for row in actual}
    assert [links[99 + len(texts) - offset] for offset in range(4)] == [0, 0, 1, 1]
    assert links[-7] == 1 and links[2] == 0


def make_word_window(start):
    return " ".join(f"w{i}" for i in range(start, start + 104))


def test_clusters_connected_by_one_link_and_outliers_match_brute_force(spark):
    # Windows link if they start at most 11 words apart. At that distance, one extra word
    # drops the similarity below the threshold.
    texts = [
        f"{make_word_window(start)} own{start}-{n}"
        for start in (0, 11, 23)
        for n in range(110)
    ]
    texts += [make_word_window(start) for start in (0, 11, 23, 34, -11, -22, -34)]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, clashing=True)
    actual = similarity_classes(docs, tile_shingles=5000, count_links=False).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force(rows).elements()
    )
    sizes = Counter(row.component_id for row in actual)
    assert [size for _, size in sizes.most_common(2)] == [224, 112]


def test_deduplicates_multi_tile_cluster_with_two_tile_assignments_per_text(
    spark, monkeypatch
):
    assignment_counts = []
    original_search = jaccard_join._search

    def search_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_search(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    texts = sorted({mutate_text(generate_text(1, 200), seed, 1) for seed in range(900)})
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, texts), tile_shingles=5000
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert len(texts) > 400 and sum(assignment_counts) == 2 * len(texts)


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 1 << 40, (300, 200))
    shingles[150:, 20:] = shingles[:150, 20:]
    points = count_vectors(shingles.ravel(), np.arange(301) * 200)
    tree = CountTree(points, np.full(300, 200), np.arange(150))
    pairs = {
        pair for batch in tree.search(np.arange(150, 300), 80) for pair in zip(*batch)
    }
    assert pairs >= {(150 + row, row) for row in range(150)}
    assert len(pairs) < 200
