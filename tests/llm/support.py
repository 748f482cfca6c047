"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from rollbook.frames import create_arrow_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key _key place record text_key spans score predicted lang_pred ids offsets kept_bytes size "
    "n_words words block lot first row row_no copies tokens trained taken fold good part rank"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ré", "sun", "ta", "vü", "or", "pe", "zi"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows, clashing=False):
    """Build a DataFrame from strings or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows]
    df = create_arrow_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, generate_text(4, 80), "en", "a"),
    (4, generate_text(4, 80), "en", "a"),
    (4, generate_text(5, 70), None, "b"),
    (None, generate_text(4, 80).upper(), "fr", None),
    (None, generate_text(6, 60), "fr", "b"),
    (-7, "one two", "de", ""),
    (8, "\tOne\n TWO ", "de", "É"),
    (9, "nul\0 no break line feed 🙂 12345 <|endoftext|>", "es", "a"),
    (2**62, generate_text(7, 60_000), "en", "b"),
    (11, "a" * 3000, "en", "c"),
]
