from __future__ import annotations

from collections import Counter

from rollbook.llm import quality_rules as rules
from rollbook.llm.queries import rule_verdicts
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def distinct_words(count, prefix="word"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "x\n\n \nx\nx\r\nx ",
        "<#> 🙂|",
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    metrics = rules.measure(documents(spark, rows, clashing=True)).collect()
    assert Counter(row[:6] for row in metrics) == Counter(
        (r[0], *brute_force(r[1])) for r in rows
    )
    assert {row.failed_bits for row in metrics if not row.n_words} == {
        rules.RULE_BITS["too_short"]
    }


def test_policies_and_ablations_use_stored_metrics(spark, store):
    phrase = distinct_words(15, "again")
    cases = {
        distinct_words(50): [],
        distinct_words(49): ["too_short"],
        f"{phrase} {distinct_words(30)} {phrase}": [],
        f"{phrase} {distinct_words(29)} {phrase}": ["repeated_phrases"],
        distinct_words(60, "#word"): ["symbol_heavy"],
        distinct_words(60, "#WORDS"): ["symbol_heavy", "shouting"],
        distinct_words(60, "1234"): ["few_real_words"],
        distinct_words(60, "muchtoolongaword"): ["odd_word_length"],
        "\n".join(f"- {generate_text(n, 8)}..." for n in range(9)): [
            "bullet_list",
            "trailing_off",
        ],
    }
    rules.write_ledger(documents(spark, list(cases)), store)
    metrics_df = store.read(rules.LEDGER)
    strict_rows = (
        rules.apply_policy(metrics_df, rules.STRICT).orderBy("doc_id").collect()
    )
    assert [row.failed_rules for row in strict_rows] == list(cases.values())

    def count_passing(enforced):
        return sum(not enforced & set(failed) for failed in cases.values())

    report = {
        (row.policy_version, row.rule): row
        for row in rules.ablations(metrics_df).collect()
    }
    for policy in rules.POLICIES:
        enforced = set(policy.rules)
        assert rules.apply_policy(metrics_df, policy).where(
            "kept"
        ).count() == count_passing(enforced)
        for rule in rules.RULES:
            row = report[policy.version, rule]
            assert (row.enforced, row.kept_docs) == (
                rule in enforced,
                count_passing(enforced),
            )
            assert row.decided_docs == abs(
                count_passing(enforced ^ {rule}) - count_passing(enforced)
            )
    assert report[1, "shouting"].always_with == rules.RULE_BITS["symbol_heavy"]


def test_handles_empty_input(no_docs, store):
    metrics_df = rules.write_ledger(no_docs, store)
    assert (
        rules.apply_policy(metrics_df).collect()
        == rules.ablations(metrics_df).collect()
        == []
    )


def test_plan_splits_and_sorts_once_without_python_udfs_or_shuffle(spark, sample_dir):
    metrics_df = rules.measure(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sort_array") == plan.count("split(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_drops_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    results = rule_verdicts(spark, sample_dir).join(labels, "doc_id").toPandas()
    assert results.kept[results.quality == 0].mean() < 0.05
    assert results.kept[(results.quality == 1) & ~results.base_failed].mean() > 0.98
