"""Perplexity under a hierarchical Pitman-Yor bigram model (Teh, 2006), fitted by Gibbs sampling.

In Chinese restaurant process terms, each context (previous word) is a restaurant whose customers
are the words that follow it. Each table contributes one customer to a parent restaurant shared by
all contexts, which has one table per word type.

Each sweep uses the table counts to sample a strength per restaurant and the parent's word
distribution. The seating arrangements of the word pairs are then conditionally independent and are
resampled in parallel. Words are partitioned into *stripes*, and word pairs into the *cells* of a
stripe-by-stripe grid. A cell needs the table counts of only two stripes, and even the most frequent
context is spread over a full row of cells. Pairs and words are never collected or broadcast.

Every random draw is seeded by sweep and grid position, so only the per-stripe counts are stored. A
cell's seating arrangement is recomputed deterministically on demand, including on task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from rollbook.llm import arrays, corpus, exchange, vocabulary
from rollbook.llm.seating import sample_table_counts
from rollbook.storage.scratch import drop_staged, stage, stage_bulk

CELL_TOKENS = 1 << 20

# Score against a subset of the cells in each pass to limit peak shuffle storage.
SCORING_PASSES = 3

_CONTEXTS, _WORDS, _PAIRS = range(3)
_PAIR_COUNT_DTYPE = np.dtype([("pair", "i8"), ("count", "u4")])
_STATE_SCHEMA = "owner int, kind bigint, sweep bigint, counts binary"
_STRIPE_COUNTS_SCHEMA = "kind bigint, stripe bigint, counts binary"


@dataclass(frozen=True)
class Settings:
    """Prior hyperparameters for the context and parent restaurants, and the Gibbs chain length."""

    discount: float = 0.8
    concentration: float = 20.0
    parent_discount: float = 0.7
    parent_concentration: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 <= self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(
                self.concentration,
                self.parent_concentration,
                self.samples,
                self.burn_in + 1,
            )
            <= 0
        ):
            raise ValueError(
                "concentrations and samples must be positive, burn_in not negative"
            )


class _ParentState(NamedTuple):
    """The parent's customer count, word type count and total sampled weight after a sweep."""

    customers: int
    types: int
    weight: float


@dataclass(frozen=True)
class _Grid:
    """Per-task grid operations. ``divmod(word_id, stripes)`` gives a word's offset and stripe."""

    stripes: int
    stripe_words: int
    settings: Settings

    def _random(self, sweep: int, kind: int, index: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, sweep, kind, index])

    def keys(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's cell and pair key. A text's first context is the end token."""
        offsets, stripes = np.divmod(tokens, self.stripes)
        cells = np.roll(stripes, 1) * self.stripes + stripes
        return (
            cells.astype(np.min_scalar_type(self.stripes**2)),
            np.roll(offsets, 1) << 32 | offsets,
        )

    def _word_weights(
        self, table_counts: np.ndarray, sweep: int, stripe: int
    ) -> np.ndarray:
        """Sample a stripe's unnormalised word weights from the parent's Dirichlet posterior."""
        shapes = np.maximum(table_counts - self.settings.parent_discount, 0)
        return self._random(sweep, _WORDS, stripe).standard_gamma(shapes)

    def _unseen_share(self, n_types: int) -> float:
        return (
            self.settings.parent_concentration + self.settings.parent_discount * n_types
        )

    def parent(self, sweep: int, stripes: Sequence) -> _ParentState:
        """Aggregate the word stripes and sample the total weight of unseen words."""
        n_types = sum(stripe.types for stripe in stripes)
        unseen_weight = self._random(sweep, _WORDS, self.stripes).standard_gamma(
            self._unseen_share(n_types)
        )
        total_weight = math.fsum(
            [unseen_weight, *(stripe.weight for stripe in stripes)]
        )
        return _ParentState(
            sum(stripe.tables for stripe in stripes), n_types, total_weight
        )

    def _counts(self, state: pa.Table, kind: int, sweep: int = 0) -> list[np.ndarray]:
        """Unpack a cell's pairs and their counts, or a stripe's table and customer counts."""
        mask = (state["kind"].to_numpy() == kind) & (state["sweep"].to_numpy() == sweep)
        if mask.any():
            return arrays.unpack(state["counts"][mask.argmax()])
        return [np.zeros(0 if kind == _PAIRS else self.stripe_words, np.int64)] * 2

    def _reseat(
        self,
        cell: int,
        pair_data: Sequence[np.ndarray],
        state: pa.Table,
        sweep: int,
        parent: _ParentState,
    ) -> np.ndarray:
        """Sample the table counts of a cell's pairs for the sweep after ``sweep``."""
        (row, column), (pairs, pair_counts) = divmod(cell, self.stripes), pair_data
        discount = self.settings.discount
        shapes = (
            self.settings.concentration / discount
            + self._counts(state, _CONTEXTS, sweep)[0]
        )
        strengths = discount * self._random(sweep, _CONTEXTS, row).standard_gamma(
            shapes
        )
        weights = self._word_weights(
            self._counts(state, _WORDS, sweep)[0], sweep, column
        )
        new_table_weights = (
            strengths[pairs >> 32] * weights[pairs & 0xFFFFFFFF] / parent.weight
        )
        return sample_table_counts(
            pair_counts, new_table_weights, discount, self._random(sweep, _PAIRS, cell)
        )

    def sweep_cell(self, state: pa.Table, parents: Sequence[_ParentState]) -> pa.Table:
        """Run the next sweep for one cell and sum its table counts by context and by word."""
        cell = state["owner"][0].as_py()
        pairs, pair_counts = pair_data = self._counts(state, _PAIRS)
        if parents:
            table_counts = self._reseat(
                cell, pair_data, state, len(parents) - 1, parents[-1]
            )
        else:
            table_counts = np.ceil(pair_counts**self.settings.discount)

        def sum_and_pack(offsets: np.ndarray, *count_arrays: np.ndarray) -> bytes:
            sums = [
                np.bincount(offsets, counts, self.stripe_words)
                for counts in count_arrays
            ]
            return arrays.pack(*(counts.astype(np.int64) for counts in sums))

        # Customer counts per context never change, so compute them only in the first sweep.
        context_counts = sum_and_pack(
            pairs >> 32, table_counts, *([] if parents else [pair_counts])
        )
        return pa.table(
            {
                "kind": [_CONTEXTS, _WORDS],
                "stripe": divmod(cell, self.stripes),
                "counts": [
                    context_counts,
                    sum_and_pack(pairs & 0xFFFFFFFF, table_counts),
                ],
            }
        )

    def sum_stripe(self, cell_counts: pa.Table, sweep: int) -> pa.Table:
        """Sum a stripe's partial counts over one row or column of cells."""
        sums = reduce(
            np.add,
            (np.stack(arrays.unpack(packed)) for packed in cell_counts["counts"]),
        )
        weights = self._word_weights(sums[0], sweep, cell_counts["stripe"][0].as_py())
        summary = {
            "counts": [arrays.pack(*sums)],
            "tables": [sums[0].sum()],
            "types": [np.count_nonzero(sums[0])],
            "weight": [weights.sum()],
        }
        return pa.table(
            {
                "kind": cell_counts["kind"][:1],
                "stripe": cell_counts["stripe"][:1],
                **summary,
            }
        )

    def predict(
        self,
        query_pairs: np.ndarray,
        cell: int,
        state: pa.Table,
        parents: Sequence[_ParentState],
    ) -> np.ndarray:
        """Return log10 of each query pair's mean probability over the sweeps after burn-in."""
        settings = self.settings
        query_pairs, _, inverse_indices = arrays.sum_by_key(
            query_pairs, np.ones(len(query_pairs), bool)
        )
        contexts = query_pairs >> 32
        words = query_pairs & 0xFFFFFFFF
        pairs, pair_counts = pair_data = self._counts(state, _PAIRS)
        pair_indices = np.searchsorted(pairs, query_pairs)
        pair_indices[np.append(pairs, -1)[pair_indices] != query_pairs] = len(pairs)
        numerators = np.zeros(len(query_pairs))
        for sweep in range(settings.burn_in + 1, len(parents)):
            table_counts = self._reseat(
                cell, pair_data, state, sweep - 1, parents[sweep - 1]
            )
            parent_counts = self._counts(state, _WORDS, sweep)[0]
            unseen_mass = self._unseen_share(parents[sweep].types)
            backoff = np.where(
                parent_counts > 0, parent_counts - settings.parent_discount, unseen_mass
            )
            backoff = backoff / (
                settings.parent_concentration + parents[sweep].customers
            )
            context_table_counts = self._counts(state, _CONTEXTS, sweep)[0]
            backoff_weights = (
                settings.concentration + settings.discount * context_table_counts
            )
            numerators += np.append(pair_counts - settings.discount * table_counts, 0)[
                pair_indices
            ]
            numerators += backoff_weights[contexts] * backoff[words]
        denominators = (
            settings.concentration + self._counts(state, _CONTEXTS)[1][contexts]
        )
        return np.log10(numerators / denominators / settings.samples).astype(
            np.float32
        )[inverse_indices]


def _emit_block_pairs(
    batches: Iterator[pa.RecordBatch], grid: _Grid, cells: range | None
) -> Iterator[pa.RecordBatch]:
    """Yield messages containing each block's distinct pairs.

    Emits all pairs in ``cells``, or the training pairs and their counts if ``cells`` is ``None``.
    """
    for batch in batches:
        for block, tokens, docs in zip(
            batch["block"].to_pylist(), batch["tokens"], batch["docs"]
        ):
            doc_indices = arrays.lengths_to_segment_ids(
                docs.values.field("n_tokens").to_numpy()
            )
            cell_ids, pairs = grid.keys(arrays.unpack(tokens)[0])
            if cells is None:
                mask = docs.values.field("trained").to_numpy(zero_copy_only=False)[
                    doc_indices
                ]
            else:
                mask = (cell_ids >= cells.start) & (cell_ids < cells.stop)
            order = np.flatnonzero(mask)[np.lexsort((pairs[mask], cell_ids[mask]))]
            run_offsets = arrays.find_run_offsets(cell_ids[order], pairs[order])
            first_indices = order[run_offsets[:-1]]
            counts = np.diff(run_offsets)
            if cells is None:
                records = np.rec.fromarrays(
                    [pairs[first_indices], counts], _PAIR_COUNT_DTYPE
                )
                yield exchange.build_messages(block, records, cell_ids[first_indices])
            else:
                metadata = arrays.pack(block, counts, doc_indices[order])
                yield exchange.build_messages(
                    block, pairs[first_indices], cell_ids[first_indices], metadata
                )


def _count_pairs(mail: pa.Table) -> pa.Table:
    records = exchange.decode_records(mail, _PAIR_COUNT_DTYPE)
    pairs, pair_counts, _ = arrays.sum_by_key(records["pair"], records["count"])
    counts = [arrays.pack(pairs, pair_counts)]
    return pa.table(
        {"owner": mail["owner"][:1], "kind": [_PAIRS], "sweep": [0], "counts": counts}
    )


def _sum_scores(
    scores: np.ndarray, block: int, counts: np.ndarray, holders: np.ndarray
) -> pa.Table:
    sums = np.bincount(holders, np.repeat(scores, counts)).astype(float)
    doc_indices = np.arange(len(sums))
    return pa.table(
        {"block": np.full(len(sums), block), "place": doc_indices, "score": sums}
    )


class _GibbsChain:
    """Gibbs sampler state: the pair counts per cell and the stripe counts after each sweep."""

    def __init__(self, blocks: DataFrame, grid: _Grid):
        self.blocks, self.grid = blocks, grid
        messages_df = blocks.mapInArrow(
            partial(_emit_block_pairs, grid=grid, cells=None), exchange.MESSAGE_SCHEMA
        )
        self.cells = stage_bulk(
            exchange.group_by_owner(messages_df).applyInArrow(
                _count_pairs, _STATE_SCHEMA
            )
        )
        self.sweeps: list[DataFrame] = []
        self.parents: list[_ParentState] = []

    def _stock(self, sweeps: Sequence[int]) -> DataFrame:
        """Return each cell's pairs and the counts of its two stripes for the given sweeps."""
        n_stripes = self.grid.stripes
        stripe = col("stripe")
        other_stripe = col("other")
        context_cell = when(col("kind") == _CONTEXTS, stripe * n_stripes + other_stripe)
        cell = context_cell.otherwise(other_stripe * n_stripes + stripe).cast("int")
        replicated_dfs = [
            self.sweeps[sweep]
            .withColumn(
                "other", explode(sequence(lit(0).cast("bigint"), lit(n_stripes - 1)))
            )
            .select(cell, "kind", lit(sweep), "counts")
            for sweep in sweeps
        ]
        return reduce(DataFrame.union, replicated_dfs, self.cells)

    def sweep(self) -> None:
        """Resample all table counts. The first call only initialises the state."""
        grid = self.grid
        parents = tuple(self.parents)
        sweep_index = len(self.parents)
        state_by_cell = self._stock([sweep_index - 1] if sweep_index else []).groupBy(
            "owner"
        )
        counts_df = state_by_cell.applyInArrow(
            lambda state: grid.sweep_cell(state, parents), _STRIPE_COUNTS_SCHEMA
        )
        stripes_df = counts_df.groupBy("kind", "stripe").applyInArrow(
            lambda cell_counts: grid.sum_stripe(cell_counts, sweep_index),
            f"{_STRIPE_COUNTS_SCHEMA}, tables bigint, types bigint, weight double",
        )
        self.sweeps.append(stage_bulk(stripes_df))
        word_stats_df = self.sweeps[-1].filter(col("kind") == _WORDS).drop("counts")
        self.parents.append(grid.parent(sweep_index, word_stats_df.collect()))

    def score(self, cells: range) -> DataFrame:
        """Return partial document scores for tokens in ``cells``, by ``block`` and ``place``."""
        required_sweeps = sorted(
            {0, *range(self.grid.settings.burn_in, len(self.sweeps))}
        )
        state_df = self._stock(required_sweeps).filter(
            col("owner").between(cells[0], cells[-1])
        )
        emit_queries = partial(_emit_block_pairs, grid=self.grid, cells=cells)
        predict = partial(self.grid.predict, parents=tuple(self.parents))
        messages_df = self.blocks.mapInArrow(emit_queries, exchange.MESSAGE_SCHEMA)
        replies = exchange.answer_messages(
            messages_df, np.dtype(np.int64), predict, state_df
        )
        schema = "block bigint, place bigint, score double"
        return exchange.read_replies(replies, np.dtype(np.float32), _sum_scores, schema)


def score_documents(
    docs: DataFrame,
    train: Column,
    settings: Settings = Settings(),
    cell_tokens: int = CELL_TOKENS,
    block_bytes: int = vocabulary.BLOCK_BYTES,
) -> DataFrame:
    """Fit the model on the rows where ``train`` is true, then score all rows.

    Texts are tokenised into ASCII-lowercased words plus one end token. Each output row has
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (the log10 probability of the full text), ``perplexity`` and ``base_score`` (an
    add-one unigram baseline). Both models treat all unseen words as a single outcome.

    A null or empty text consists of just the end token. Rows with null or duplicate ids are counted
    and scored individually, and a null ``train`` is treated as false. Without training data, every
    token is unseen and scores are 0. Columns other than ``doc_id`` and ``text`` are ignored unless
    ``train`` references them. Empty input produces no rows.
    """
    blocks = vocabulary.encode_corpus(docs, train, block_bytes)
    doc_stats_df = blocks.select(
        "block", "highest", posexplode("docs").alias("place", "doc")
    )
    doc_stats_df = doc_stats_df.select("block", "highest", "place", "doc.*")
    max_word_id, total_tokens, train_tokens = doc_stats_df.agg(
        zeroifnull(F.max("highest")),
        zeroifnull(F.sum("n_tokens")),
        zeroifnull(F.sum(when(col("trained"), col("n_tokens")))),
    ).first()
    n_stripes = math.isqrt(corpus.shares(total_tokens, cell_tokens) - 1) + 1
    chain = _GibbsChain(
        blocks, _Grid(n_stripes, max_word_id // n_stripes + 1, settings)
    )
    for _ in range(1 + settings.burn_in + settings.samples):
        chain.sweep()

    cells = range(n_stripes**2)
    step = corpus.shares(n_stripes**2, SCORING_PASSES)
    partial_scores = [
        stage_bulk(chain.score(cells[start : start + step])) for start in cells[::step]
    ]
    scores = reduce(DataFrame.union, partial_scores).groupBy("block", "place")
    scores = scores.agg(F.sum("score").alias("score"))
    log_total = math.log10(train_tokens + chain.parents[0].types + 1)
    scored_df = stage(
        doc_stats_df.join(scores, ["block", "place"]).select(
            "doc_id",
            "trained",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )
    )
    drop_staged(blocks, chain.cells, *chain.sweeps, *partial_scores)
    return scored_df
