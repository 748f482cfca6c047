"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams. A family's classifiers are trained
only on its own languages, so they learn the features that distinguish closely related languages.
Each classifier is trained in a separate task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    when,
    xxhash64,
)

from rollbook.frames import create_arrow_dataframe
from rollbook.llm import arrays, corpus
from rollbook.llm.calibration import Sigmoid, fit_sigmoid
from rollbook.operators.keyed import top_per_group
from rollbook.storage.scratch import drop_staged, stage

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

SAMPLE_ROWS = 1000

# Enforced limits on model size: the model is shipped to every task, at 32 KB per classifier.
MAX_LANGUAGES = 256
MAX_CLASSIFIERS = 4096

FEATURE_BITS = 13
NGRAM_BYTES = 4
EPOCHS = 12
PENALTY = 1.0

# Extra texts drawn on top of 2x oversampling, so that small samples don't fall short by chance.
_EXTRA_SAMPLES = 64

# Hold out every fifth sampled row of each language for score calibration.
_CALIBRATION_STEP = 5
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 512

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def extract_ngram_features(text: str) -> np.ndarray:
    """Return the L2-normalised square roots of a text's hashed n-gram counts."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    data = b" " + b" ".join(words) + b" " * NGRAM_BYTES
    ngrams = np.ndarray(len(data) - NGRAM_BYTES + 1, "<u4", data, strides=1)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    masks = np.array(
        [(1 << 8 * length) - 1 for length in range(1, NGRAM_BYTES + 1)], np.uint64
    )
    for start in range(0, len(ngrams), _BATCH_BYTES):
        hashes = (
            ngrams[start : start + _BATCH_BYTES].astype("u8") & masks[:, None]
        ) * arrays.GOLDEN_GAMMA
        buckets = (hashes >> 64 - FEATURE_BITS).view(np.int64).ravel()
        counts += np.bincount(buckets, minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(NGRAM_BYTES * len(ngrams)))


def train_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Train a class-balanced linear SVM with squared hinge loss and return its weights.

    Uses dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008).
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    diagonal = class_sizes / (PENALTY * len(labels))
    curvature = np.einsum("ij,ij->i", features, features) + diagonal
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (features[row] @ weights) - 1 + diagonal[row] * duals[row]
            )
            step = max(-gradient / curvature[row], -duals[row])
            if step:
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
    return weights


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each row's most-voted class and its minimum margin, which also breaks ties."""
    margins = np.full((len(features), size, size), np.inf)
    first, second = np.triu_indices(size, 1)
    margins[:, first, second] = np.einsum("if,mf->im", features, weights)
    margins[:, second, first] = -margins[:, first, second]
    votes = (margins > 0).sum(axis=2)
    min_margins = margins.min(axis=2)
    predictions = np.where(
        votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
    ).argmax(axis=1)
    return predictions, min_margins[np.arange(len(predictions)), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages grouped by family, with between- and within-family classifiers."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]
    curve: Sigmoid

    def _decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and its minimum margin across both stages."""
        family_ids, margins = _predict_one_vs_one(
            features, self.between, len(self.families)
        )
        languages = np.empty(len(features), object)
        for family_id in np.unique(family_ids):
            mask = family_ids == family_id
            members = np.array(self.families[family_id], object)
            member_ids, min_margins = _predict_one_vs_one(
                features[mask], self.within[family_id], len(members)
            )
            languages[mask], margins[mask] = members[member_ids], np.minimum(
                margins[mask], min_margins
            )
        return languages, np.nan_to_num(margins, posinf=1.0)

    def verdict(self) -> Column:
        """Return a struct of ``lang_pred``, ``margin`` and ``score`` for the full ``text``."""

        @arrow_udf("lang_pred string, margin double, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, object)
            margins = np.zeros(len(texts))
            scores = np.zeros(len(texts))
            valid_rows = (
                pc.indices_nonzero(texts.is_valid()).to_numpy() if self.families else []
            )
            for start in range(0, len(valid_rows), _BATCH_ROWS):
                rows = valid_rows[start : start + _BATCH_ROWS]
                features = np.stack(
                    [
                        extract_ngram_features(text)
                        for text in texts.take(rows).to_pylist()
                    ]
                )
                languages[rows], margins[rows] = self._decide(features)
                scores[rows] = self.curve(margins[rows])
            fields = [pa.array(languages, texts.type), margins, scores]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "margin", "score"])

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field.
        return identify_language.asNondeterministic()(
            when(_has_letter(), corpus.valid_text())
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the estimated probability that it is correct.

        Reads only ``text``, without truncation. Texts that are null or contain no letters get
        ``und`` and a score of 0, as do all texts if the model has no languages. Exact ties resolve
        to the first language in code order.
        """
        return corpus.with_struct_fields(docs, self.verdict(), ["lang_pred", "score"])


def _has_letter() -> Column:
    return corpus.valid_text().rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        groups.setdefault(
            family_by_code.get(language) or family_by_code.get(code, code), []
        ).append(language)
    return list(groups.values())


def _sample_per_language(docs: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes for each language.

    An approximate distinct count determines what fraction of the hash range holds enough texts,
    with a safety margin. Only that fraction is shuffled and ranked, however large the language is.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), corpus.valid_text().alias("text")
    )
    labelled_df = labelled_df.withColumn("lot", xxhash64("text"))
    fraction = (2 * size + _EXTRA_SAMPLES) / approx_count_distinct("lot")
    fractions = (
        labelled_df.groupBy("lang").agg(fraction).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    cutoffs_df = broadcast(
        create_arrow_dataframe(
            docs.sparkSession, fractions, "lang string, share double"
        )
    )
    sampled_df = labelled_df.join(cutoffs_df, "lang").filter(
        col("lot") / 2.0**64 + 0.5 <= col("share")
    )
    distinct_df = sampled_df.drop("share").dropDuplicates(["lang", "lot"])
    return top_per_group(distinct_df, ["lang"], ["lot"], size, "place")


def _train_pairwise_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("sign", "ascending"), ("rank", "ascending")])
    features = np.stack([arrays.unpack(packed)[0] for packed in rows["features"]])
    weights = train_linear_svm(features, rows["sign"].to_numpy())
    return pa.table({"duel": rows["duel"][:1], "weights": [weights]})


def _train_pairwise_svms(
    train_df: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], size: int
) -> np.ndarray:
    """Train one SVM per pair of language sets, using at most ``size`` rows from each set."""
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} machines are too many; put more languages into families"
        )

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [arrays.pack(extract_ngram_features(text)) for text in texts.to_pylist()]
        )

    label_rows = [
        (pair_id, label, language)
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    labels_df = create_arrow_dataframe(
        train_df.sparkSession, label_rows, "duel bigint, sign int, lang string"
    )
    features_df = train_df.select(
        "lang", "place", extract_packed_features("text").alias("features")
    )
    features_df = features_df.join(broadcast(labels_df), "lang")
    features_df = top_per_group(
        features_df, ["duel", "sign"], ["place", "lang"], size, "rank"
    )
    weights_df = features_df.groupBy("duel").applyInArrow(
        _train_pairwise_svm, "duel bigint, weights array<float>"
    )
    weights, _ = arrays.flatten_lists(weights_df.toArrow().sort_by("duel")["weights"])
    return weights.reshape(len(class_pairs), 1 << FEATURE_BITS)


def fit_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, using at most ``sample_rows`` texts per language.

    Every language with at least one usable text is included. Rows with a null language or no
    letters are ignored, and texts are deduplicated. Empty input produces a model with no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    corpus.limit_arrow_batch_size(docs)
    sample_df = stage(_sample_per_language(docs, sample_rows))
    languages = [
        row.lang for row in sample_df.filter(col("place") == 1).select("lang").collect()
    ]
    groups = _group_by_family(languages, families)
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    is_holdout = col("place") % _CALIBRATION_STEP == 0
    weights = _train_pairwise_svms(
        sample_df.filter(~is_holdout), sum(class_pairs, []), sample_rows
    )
    between, *within = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    model = LanguageIdentifier(groups, between, within, Sigmoid(1.0, 0.0))

    predictions_df = corpus.with_struct_fields(
        sample_df.filter(is_holdout), model.verdict(), ["lang_pred", "margin"]
    )
    outcomes = predictions_df.select(
        "margin", (col("lang_pred") == col("lang")).alias("right")
    )
    outcomes = outcomes.toArrow()
    drop_staged(sample_df)
    calibration_curve = fit_sigmoid(
        outcomes["margin"].to_numpy(), outcomes["right"].to_numpy()
    )
    return replace(model, curve=calibration_curve)
