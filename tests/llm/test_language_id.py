from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, when, xxhash64

from rollbook.llm import language_id
from rollbook.llm.language_id import fit_identifier
from rollbook.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": ("sk", "or", "en", "hv", "ig", "øj"),
    "nb": ("sk", "or", "en", "hv", "ig", "øy"),
    "sv-FI": ("sk", "or", "en", "hv", "ig", "öj"),
    "es": ("la", "do", "que", "mi", "ra", "ción"),
    "pt": ("la", "do", "que", "mi", "ra", "ção"),
    "zz": ("жа", "ми", "ру"),
}


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = predicted_languages(spark, sample_dir).where("held_out")
    predictions = held_out_df.join(docs, "doc_id").toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() > 0.97
    assert predictions.score.between(0, 1).all() and predictions.score.mean() > 0.9


def test_distinguishes_languages_within_a_family(spark):
    def make_docs(seeds):
        rows = [
            (n, generate_text(n, 40, SYLLABLES[lang]), lang)
            for lang in SYLLABLES
            for n in seeds
        ]
        return documents(spark, rows)

    model = fit_identifier(make_docs(range(40)), sample_rows=25)
    assert model.families == [["da", "nb", "sv-FI"], ["es", "pt"], ["zz"]]
    assert [len(model.between), *map(len, model.within)] == [3, 3, 1, 0]
    assert all(
        row.lang_pred == row.lang
        for row in model.identify(make_docs(range(50, 60))).collect()
    )
    # The prediction must use the full text, not just a prefix.
    mixed_text = f"{generate_text(1, 2000, SYLLABLES['es'])} {generate_text(1, 200_000, SYLLABLES['da'])}"
    assert model.identify(documents(spark, [mixed_text])).first().lang_pred == "da"


def test_sample_is_complete_for_large_rare_and_heavily_duplicated_languages(spark):
    row_id = col("id")
    lang = when(row_id < 3, "rare").when(row_id < 20_000, "copied").otherwise("large")
    variant = when(lang == "copied", row_id % 40).otherwise(row_id)
    docs = spark.range(50_000).withColumns(
        {"lang": lang, "text": format_string("w%d", variant)}
    )
    hashes = docs.select("lang", xxhash64("text").alias("lot")).distinct().toPandas()
    expected = hashes.sort_values("lot").groupby("lang").head(30)
    sample = language_id._sample_per_language(docs, 30).select("lang", "lot").collect()
    assert sorted(map(tuple, sample)) == sorted(zip(expected.lang, expected.lot))


def test_identify_handles_edge_cases(spark, odd_docs):
    model = fit_identifier(odd_docs)
    rows = model.identify(
        odd_docs.unionByName(documents(spark, ["12 + 3!"], True))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and {row.record for row in rows} == {
        "extra"
    }
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in {"de", "en", "es", "fr"} and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    ("known", "predicted"), [("fr", {"fr", "und"}), ("none", {"und"})]
)
def test_handles_zero_or_one_training_language(odd_docs, no_docs, known, predicted):
    model = fit_identifier(odd_docs.where(odd_docs.lang == known))
    assert {row.lang_pred for row in model.identify(odd_docs).collect()} == predicted
    assert model.identify(no_docs).collect() == []


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        fit_identifier(odd_docs)
