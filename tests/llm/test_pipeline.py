from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from rollbook.frames import create_arrow_dataframe
from rollbook.llm.mixing import plan_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)


def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch):
    clean = [generate_text(seed, 300) for seed in range(60)]
    passage = generate_text(99, 80)
    noisy = [
        " ".join(f"{word.upper()}###" for word in generate_text(n, 200).split())
        for n in range(60, 90)
    ]
    texts = [*clean, *noisy, clean[0], mutate_text(clean[1], 0, 1)]
    texts += [
        f"{generate_text(seed, 200)} {passage} {generate_text(seed + 9, 50)}"
        for seed in (200, 201)
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 4 == 3]) for doc_id, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 80)]
    labels = create_arrow_dataframe(spark, labels, "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    planned_usage = []

    def plan_mix_spy(docs):
        mix = plan_mix(docs)
        planned_usage.extend(mix.usage().collect())
        return mix

    monkeypatch.setattr(corpus_pipeline, "plan_mix", plan_mix_spy)
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = corpus_pipeline.ByteBPE.from_ranks().decode(result).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    output_ids = {row.doc_id for row in rows}
    assert (
        not output_ids & set(range(60, 92))
        and len(output_ids) > 55
        and output_ids & {92, 93}
    )
    assert not any(passage[50:150] in row.decoded_text for row in rows)
    assert (
        sum(row.decoded_text != texts[row.doc_id] for row in rows if row.doc_id < 60)
        == 0
    )
    words_by_source, expected = Counter(), Counter()
    for row in planned_usage:
        words_by_source[row.source] += row.taken
        expected[row.doc_id, row.source, row.size] = int(row.taken / row.size + 0.5)
    assert words_by_source["a"] / words_by_source["b"] == pytest.approx(5 / 2, rel=1e-3)
    actual = Counter(
        (row.doc_id, row.source, len(split_words(row.decoded_text))) for row in rows
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("sources", "expected"),
    [("aaaabbbbcc", {"a": 6, "b": 3, "c": 1}), ("abc", {"a": 2, "b": 1, "c": 1})],
)
def test_mix_stage_samples_whole_documents(spark, sample_dir, sources, expected):
    docs = documents(
        spark,
        [(n, generate_text(n, 40), "en", source) for n, source in enumerate(sources)],
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, sample_dir).collect()
    assert set(mixed_rows) <= set(docs.collect())
    assert Counter(row.source for row in mixed_rows) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, no_docs, sample_dir, name, stage):
    assert stage(spark, no_docs, sample_dir).collect() == []


def test_quality_stage_handles_edge_cases(spark, odd_docs, sample_dir):
    unlabelled_df = odd_docs.withColumn("doc_id", -odd_docs.doc_id - 100)
    filtered_df = corpus_pipeline.filter_quality(spark, unlabelled_df, sample_dir)
    assert Counter(filtered_df.collect()) == Counter(
        unlabelled_df.filter("text <> ''").collect()
    )


def test_near_duplicate_stage_handles_edge_cases(spark, odd_docs, sample_dir):
    docs = odd_docs.unionByName(
        documents(spark, [(None, generate_text(5, 70)), (2, "")], clashing=True)
    )
    deduplicated_df = corpus_pipeline.keep_one_per_group(spark, docs, sample_dir)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = {row[:2] for row in EDGE_CASE_ROWS if row[0] != 8}
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_passage_stage_handles_edge_cases_and_split_utf8_characters(
    spark, odd_docs, sample_dir
):
    passage = generate_text(0, 60)
    rows = [(20, f"1é{passage}é2"), (21, f"3©{passage}è4")]
    docs = odd_docs.unionByName(documents(spark, rows, clashing=True))
    result = corpus_pipeline.cut_repeated_passages(spark, docs, sample_dir)
    assert result.dtypes == odd_docs.dtypes
    repeated = (generate_text(4, 80), "a" * 3000)
    expected = [
        (doc_id, "" if text in repeated else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, len(row[1] or "")) for row in [*expected, (20, "12"), (21, "34")]
    ]
    assert Counter(result.select("doc_id", "text", "n_chars").collect()) == Counter(
        expected
    )


def test_mix_and_encode_stages_handle_edge_cases(spark, odd_docs, sample_dir):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, sample_dir)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert all(
        split_words(row.text) and row.n_chars == len(row.text)
        for row in mixed_df.collect()
    )
    encoded = corpus_pipeline.encode_tokens(spark, odd_docs, sample_dir).collect()
    assert len(encoded) == len(EDGE_CASE_ROWS) and all(
        row.round_trip for row in encoded
    )
