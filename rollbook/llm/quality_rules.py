"""Heuristic quality rules as a ledger of measurements and failure bits, in built-in functions only.

Texts are read once, to write the ledger. A *policy* is a mask of the rules that it enforces, so
changing the policy, or asking what each rule contributes, is bit arithmetic on a narrow table. Most
rules follow Rae et al., "Scaling language models" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_and,
    col,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from rollbook.llm import corpus
from rollbook.storage.store import Store

LEDGER = "quality_ledger"

# When each rule fails. A rule's place is its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "few_real_words": "100 * n_letterless_words > 20 * n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * line_chars",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


class Policy(NamedTuple):
    """A published choice of rules. A document is kept if it fails none of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def revised(self, *added: str) -> Policy:
        """The next version, which enforces further rules."""
        return Policy(self.version + 1, (*self.rules, *added))

    def failures(self) -> Column:
        """The bits of a ledger row that this policy holds against it."""
        return col("failed_bits").bitwiseAND(self.mask)


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = BASE.revised(
    "odd_word_length", "symbol_heavy", "few_real_words", "repeated_lines", "shouting"
)
STRICT = STANDARD.revised("too_long", "bullet_list", "trailing_off")
POLICIES = (BASE, STANDARD, STRICT)


def _sorted_windows(words: Column) -> Column:
    """Every three words in a row with their place, sorted so that equal windows are neighbours."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, step + 1, count).alias(name) for step, name in enumerate("abc")
    ]
    places = F.slice(sequence(lit(0), count), 1, count).alias("place")
    return sort_array(arrays_zip(*shifted, places))


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that equals one of its sorted neighbours."""

    def covered(this: Column, following: Column) -> Column:
        same = (
            (this.c == following.c) & (this.b == following.b) & (this.a == following.a)
        )
        places = [
            window.place + step for window in (this, following) for step in range(3)
        ]
        return when(same, array(*places))

    pairs = zip_with(windows, F.slice(windows, 2, size(windows)), covered)
    return size(array_distinct(flatten(array_compact(pairs))))


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: the id, all measurements and ``failed_bits``.

    Lines are split at line feeds and count only if they have a word. A null or empty text measures
    0 throughout and fails just ``too_short``. A value that equals its limit passes. Texts of any
    length are taken whole, and rows with null or repeated ids each get their entry. Other columns
    are ignored, and an empty table gives no rows.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def characters(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    split = (
        docs.select("doc_id", corpus.valid_text().alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(corpus.WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)),
        )
        .withColumns(
            {"windows": _sorted_windows(words), "unique": array_distinct(lines)}
        )
    )
    # A match runs from a word's first letter to its end.
    lettered_words = regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*"))
    measurements = {
        "n_words": size(words),
        "word_chars": characters(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size("unique"),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_letterless_words": size(words) - lettered_words,
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "line_chars": characters(lines),
        "dup_line_chars": characters(lines) - characters(col("unique")),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": lines_like(r"(\.\.\.|…)\s*\z"),
    }
    measured = split.select(
        "doc_id",
        *(value.cast("bigint").alias(name) for name, value in measurements.items()),
    )
    bits = [
        when(expr(fails), RULE_BITS[rule]).otherwise(0) for rule, fails in RULES.items()
    ]
    return measured.withColumn("failed_bits", reduce(add, bits).cast("bigint"))


def write_ledger(docs: DataFrame, store: Store) -> DataFrame:
    """Publish ``measure(docs)`` as the store's ledger, and return it as written."""
    return store.publish(LEDGER, measure(docs))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``kept``, the ``failed_rules`` that the policy enforces, and its ``policy_version``."""
    names = [
        when(policy.failures().bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": array_compact(array(*names)),
            "policy_version": lit(policy.version),
        }
    )


def ablations(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """For each policy and rule, what switching that one rule off or on would change.

    ``failed_docs`` fail the rule, and the policy keeps ``kept_docs``. ``decided_docs`` and
    ``decided_words`` fail this rule and no other of the policy: they would come back if an
    ``enforced`` rule were dropped, or go if another were added. ``always_with`` has the bits of
    the rules that fail whenever this one does. An empty ledger gives no rows.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    trials = [
        struct(*map(lit, (policy.version, policy.mask, rule, bit)))
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    tried = patterns.select(
        "*", inline(array(*trials)).alias("policy_version", "mask", "rule", "bit")
    )
    failed = col("failed_bits")
    mask = col("mask")
    bit = col("bit")
    fails = failed.bitwiseAND(bit) != 0
    decides = failed.bitwiseAND(mask.bitwiseOR(bit)) == bit

    def sum_where(condition: Column, amount: str) -> Column:
        return F.sum(when(condition, col(amount)).otherwise(0))

    enforced = (mask.bitwiseAND(bit) != 0).alias("enforced")
    return tried.groupBy("policy_version", "rule", enforced).agg(
        sum_where(failed.bitwiseAND(mask) == 0, "docs").alias("kept_docs"),
        sum_where(fails, "docs").alias("failed_docs"),
        sum_where(decides, "docs").alias("decided_docs"),
        sum_where(decides, "words").alias("decided_words"),
        zeroifnull(bit_and(when(fails, failed.bitwiseXOR(bit)))).alias("always_with"),
    )
