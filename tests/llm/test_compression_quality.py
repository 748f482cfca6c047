from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col, crc32, when

from rollbook.frames import create_arrow_dataframe
from rollbook.llm.calibration import fit_sigmoid
from rollbook.llm.compression_quality import fit_classifier
from rollbook.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_ROWS

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = quality_scores(spark, sample_dir)
    eval_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).mean() > 0.95
    assert (eval_pdf.predicted[eval_pdf.quality == 0] == 0).mean() > 0.9
    assert ((eval_pdf.score - eval_pdf.quality) ** 2).mean() < 0.04

    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scored_df.collect()
    )


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (4, 1),
        (4, 1),
        (11, 0),
        (11, 1),
        (1, 0),
        (None, 1),
        (9, None),
        (8, 7),
        (2**62, 1),
    ]
    classifier = fit_classifier(
        odd_docs, create_arrow_dataframe(spark, labels, LABELS_SCHEMA)
    )
    rows = classifier.classify(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.fold for row in rows} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0}
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_score_defaults_to_half_without_labels(spark, odd_docs, no_docs):
    classifier = fit_classifier(
        no_docs, create_arrow_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score for row in classifier.classify(odd_docs).collect() if row.text
    } == {0.5}
    assert classifier.classify(no_docs).collect() == []


def test_fit_sigmoid_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    coefficients = fit_sigmoid(
        margins, rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))
    )
    assert np.allclose(coefficients, (3, -1), atol=0.15)
