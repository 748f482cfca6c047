from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm.pitman_yor import Settings, score_documents
from rollbook.llm.queries import language_model_scores
from rollbook.llm.seating import sample_table_counts, log_stirling
from tests.llm.support import EDGE_CASE_ROWS, documents, split_words

SHORT_CHAIN = Settings(burn_in=0, samples=1)


def tokenize_text(text):
    return [*split_words(text, lower=True), None]


def test_stirling_numbers_equal_total_weight_of_seating_arrangements():
    seatings = [[]]
    for _ in range(6):
        at_existing_table = [
            [*s[:t], s[t] + 1, *s[t + 1 :]] for s in seatings for t in range(len(s))
        ]
        seatings = at_existing_table + [[*sizes, 1] for sizes in seatings]
    weights = np.zeros(7)
    for sizes in seatings:
        weights[len(sizes)] += math.prod(
            n - 0.3 for size in sizes for n in range(1, size)
        )
    assert np.allclose(np.exp(log_stirling(6, 0.3)[6]), weights)


@pytest.mark.parametrize(
    ("customers", "appeal"), product([2, 40, 256, 600], [0.05, 3, 100, 5000])
)
def test_sampled_table_counts_follow_exact_distribution(customers, appeal):
    log_weights = log_stirling(customers, 0.8)[customers] + np.arange(
        customers + 1
    ) * np.log(appeal)
    mean = np.average(
        np.arange(customers + 1), weights=np.exp(log_weights - log_weights.max())
    )
    rng = np.random.default_rng(0)
    samples = sample_table_counts(
        np.full(5000, customers), np.full(5000, appeal), 0.8, rng
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert 1 <= samples.min() and samples.max() <= customers


def test_predictions_sum_to_one_and_approximate_enumerated_posterior(spark):
    settings = Settings(0.5, 1.0, 0.5, 1.0, burn_in=1, samples=8)
    train_texts = ["a a a a b", "a b a b", "b b a"]
    counts = Counter(
        bigram
        for text in train_texts
        for bigram in pairwise([None, *tokenize_text(text)])
    )
    stirling = np.exp(log_stirling(4, 0.5))

    def rising_factorial(base, count, step):
        return math.prod(base + step * index for index in range(count))

    weights, probs = [], []
    for seating in product(*(range(1, count + 1) for count in counts.values())):
        tables, tables_by_context, tables_by_word = (
            dict(zip(counts, seating)),
            Counter(),
            Counter(),
        )
        for (context, word), count in tables.items():
            tables_by_context[context] += count
            tables_by_word[word] += count
        weights.append(
            math.prod(
                stirling[counts[bigram], count] for bigram, count in tables.items()
            )
            * math.prod(
                rising_factorial(1, count, 0.5) for count in tables_by_context.values()
            )
            * math.prod(
                rising_factorial(0.5, count - 1, 1) for count in tables_by_word.values()
            )
            / rising_factorial(1, sum(seating), 1)
        )
        parent_weights = [
            tables_by_word["a"] - 0.5,
            tables_by_word["b"] - 0.5,
            tables_by_word[None] - 0.5,
            1 + 0.5 * 3,
        ]
        discounted_counts = [
            counts[None, word] - 0.5 * tables.get((None, word), 0) for word in "ab"
        ] + [0, 0]
        backoff = np.array(parent_weights) / (1 + sum(seating))
        probs.append(
            [
                *(discounted_counts + (1 + 0.5 * tables_by_context[None]) * backoff)
                / (1 + 3),
                backoff[2],
            ]
        )
    *first_word_probs, end_after_unseen_prob = np.average(
        probs, axis=0, weights=weights
    )
    assert sum(first_word_probs) == pytest.approx(1)

    docs = documents(spark, [*train_texts, "", "unseen"])
    scored = score_documents(docs, col("doc_id") < 3, settings, cell_tokens=6).collect()
    actual = {row.doc_id: 10**row.score for row in scored}
    assert actual[3] == pytest.approx(first_word_probs[2], rel=0.2)
    assert actual[4] == pytest.approx(
        first_word_probs[3] * end_after_unseen_prob, rel=0.2
    )


def test_score_matches_closed_form_without_repeated_bigrams(spark):
    docs = documents(spark, ["a b c", "b a", "a c b new"])
    scored = score_documents(
        docs, col("doc_id") < 2, SHORT_CHAIN, cell_tokens=2, block_bytes=8
    )
    tables = {"a": 2, "b": 2, "c": 1, None: 2, "new": 0}
    expected = 0
    for context, word in pairwise([None, *tokenize_text("a c b new")]):
        backoff = (tables[word] - 0.7 if tables[word] else 1 + 0.7 * 4) / (1 + 7)
        discount = SHORT_CHAIN.discount
        concentration = SHORT_CHAIN.concentration
        discounted_count = (1 - discount) * ((context, word) == (None, "a"))
        weight = (
            discounted_count + (concentration + discount * tables[context]) * backoff
        )
        expected += math.log10(weight / (concentration + tables[context]))
    assert scored.where("doc_id = 2").first().score == pytest.approx(expected, rel=1e-6)


def test_edge_case_counts_and_base_scores_match_brute_force(odd_docs):
    is_train = col("lang") != "fr"
    scored = score_documents(
        odd_docs, is_train, SHORT_CHAIN, 10_000, block_bytes=100_000
    ).collect()
    train_rows = [row for row in EDGE_CASE_ROWS if row[2] not in (None, "fr")]
    counts = Counter(token for row in train_rows for token in tokenize_text(row[1]))
    expected = Counter()
    for row in EDGE_CASE_ROWS:
        freqs = [counts[token] for token in tokenize_text(row[1])]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        n_known = sum(count > 0 for count in freqs)
        expected[
            row[0],
            row in train_rows,
            len(freqs),
            n_known,
            counts.total(),
            round(base_score, 4),
        ] += 1
    assert Counter((*row[:5], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    scored = score_documents(
        documents(spark, ["a b", None]), lit(False), SHORT_CHAIN
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scored] == [
        (0, 0, 0)
    ] * 2
    assert score_documents(no_docs, lit(True), SHORT_CHAIN).collect() == []


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert held_out.score.sum() > 0.9 * held_out.base_score.sum()
