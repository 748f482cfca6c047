"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Texts are partitioned into *tiles* that each fit in one task. A count-vector R-tree per tile finds
candidate pairs, and those verified against the shingles become *links*. The preceding steps only
determine which texts are compared in which tile:

1. Compute each shingle's document frequency. A shingle unique to one document cannot be in any
   intersection, so it is dropped from the set but still counts towards the set's size.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles, their *prefix*.
   Each text is indexed in a tile of its most frequent prefix shingle, which co-locates near
   duplicates. Exact duplicates count as one text, and a hot shingle is split across many tiles.
3. A tile's texts probe its own tree and the trees of higher-ranking tiles that share one of its
   prefix shingles, so every candidate pair is examined once.

Each task returns a spanning forest and link counts rather than the full edge list.

Counting links in a large cluster of near duplicates requires comparing all pairs of its tiles, but
finding connected components does not. When counts are not needed, a sampling pass assigns the
cluster's texts to random tiles twice, and each large component it finds is labelled in the ``clan``
field. Tiles of the same component are compared with all other tiles but not with each other, so
the cost is linear rather than quadratic in the cluster size, and the components are unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from rollbook.llm import arrays, corpus, exchange
from rollbook.llm.count_tree import CountTree, count_vectors, is_similar
from rollbook.operators.components import component_roots
from rollbook.operators.keyed import null_safe_join
from rollbook.storage.scratch import drop_staged, stage, stage_bulk

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Target number of shingles per tile. A minimum weight for short texts bounds the texts per tile.
TILE_SHINGLES = 1 << 18
_MIN_WEIGHT = 256

# Once a shingle spans about this many tiles, sampling is cheaper than comparing all tile pairs.
_HOT_SHINGLE_TILES = 4

_BLOCK_BYTES = 5 << 20

_SHINGLE_SET_SCHEMA = "doc_id bigint, text_key binary, n_shingles bigint, shared array<bigint>, prefix array<bigint>"


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and source text index of every shingle, in text order."""
    words = arrays.tokenize_lowercase(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.spellings), np.uint64)
    # Zero-pad each text so that one with fewer than ``width`` words still yields a single shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + width * arrays.lengths_to_segment_ids(
        words.per_text
    )
    padded[positions] = hashes[words.codes]
    counts = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
    text_indices = arrays.lengths_to_segment_ids(counts)
    skip_offsets = arrays.lengths_to_offsets(words.per_text + width - counts)
    starts = np.arange(len(text_indices)) + skip_offsets[text_indices]
    fingerprints = np.zeros(len(starts), np.uint64)
    for word_offset in range(width):
        arrays.absorb(fingerprints, padded[word_offset:][starts])
    return fingerprints >> 64 - exchange.FINGERPRINT_BITS, text_indices


def _emit_shingle_counts(
    batches: Iterator[pa.RecordBatch], width: int, owners: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        b[rows]
        for b in batches
        for rows in arrays.bounded_slices(b["text"], _BLOCK_BYTES)
    )
    for block_id, texts in exchange.assign_block_ids(blocks):
        fingerprints, text_indices = _hash_shingles(texts["text"], width)
        order = np.argsort(fingerprints, kind="stable")
        order = order[arrays.is_run_start(fingerprints[order], text_indices[order])]
        offsets = arrays.find_run_offsets(fingerprints[order])
        distinct = fingerprints[order[offsets[:-1]]]
        counts = np.diff(offsets)
        metadata = arrays.pack(texts.drop_columns("text"), counts, text_indices[order])
        yield exchange.build_frequency_messages(
            block_id, distinct, counts, owners, metadata
        )


def _build_sets(
    answers: np.ndarray,
    docs: pa.RecordBatch,
    counts: np.ndarray,
    holders: np.ndarray,
    percent: int,
) -> pa.Table:
    """Build each document's ``shared`` and ``prefix`` shingle lists, sorted from rare to frequent.

    Both are empty if the document shares too few shingles to reach the similarity threshold.
    """
    shingles = np.repeat(answers, counts)
    sizes = np.bincount(holders, minlength=docs.num_rows)
    n_shared = np.bincount(holders[shingles > 0], minlength=docs.num_rows)
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    keep_mask = (shingles > 0) & (n_prefix > 0)[holders]
    shingles = shingles[keep_mask]
    holders = holders[keep_mask]
    order = np.lexsort((shingles, holders))
    shingles = shingles[order]
    holders = holders[order]
    offsets = arrays.lengths_to_offsets(np.where(n_prefix > 0, n_shared, 0))
    in_prefix = np.arange(len(shingles)) - offsets[holders] < n_prefix[holders]
    return (
        pa.table(docs)
        .append_column("n_shingles", pa.array(sizes))
        .append_column("shared", arrays.list_array(shingles, offsets))
        .append_column(
            "prefix",
            arrays.list_array(shingles[in_prefix], arrays.lengths_to_offsets(n_prefix)),
        )
    )


def _compute_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    corpus.limit_arrow_batch_size(docs)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        corpus.text_key().alias("text_key"),
        corpus.text_bytes().alias("text"),
    )
    n_owners = exchange.choose_owner_count(
        texts, corpus.total(texts, length("text")), _BLOCK_BYTES
    )
    messages = texts.sortWithinPartitions("text_key", "doc_id").mapInArrow(
        partial(_emit_shingle_counts, width=width, owners=n_owners),
        exchange.MESSAGE_SCHEMA,
    )
    return exchange.read_frequencies(
        messages, partial(_build_sets, percent=percent), _SHINGLE_SET_SCHEMA
    )


def _build_postings(linkable: DataFrame) -> DataFrame:
    """Build an inverted index of the prefix shingles shared by two or more distinct texts.

    The ``crowd`` column holds the length of each shingle's posting list.
    """
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    texts = linkable.select("text_key", weight, "prefix").dropDuplicates(["text_key"])
    postings = texts.select("text_key", "weight", explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(count("*").alias("crowd"))
    return null_safe_join(
        postings, shingle_counts.filter(col("crowd") > 1), ["shingle"]
    )


def _assign_buckets(texts: DataFrame, key: str, capacity: int) -> DataFrame:
    """Salt ``key`` with a bucket id, ``hand``, targeting a weight of ``capacity`` per bucket."""
    bucket_counts = texts.groupBy(key).agg(
        ceil(F.sum("weight") / capacity).alias("hands")
    )
    bucket_id = pmod(xxhash64("text_key", lit(key)), col("hands"))
    return null_safe_join(texts, bucket_counts, [key]).withColumn("hand", bucket_id)


def _assign_sampling_tiles(hot_postings: DataFrame, capacity: int) -> DataFrame:
    """Assign each text to two tiles: one for its most frequent shingle and one for a random one."""
    selected_shingles = hot_postings.groupBy("text_key", "weight").agg(
        max_by("shingle", struct("crowd", "shingle")).alias("busiest"),
        min_by("shingle", xxhash64("text_key", "shingle")).alias("drawn"),
    )

    def assign_by(shingle_col: str) -> DataFrame:
        tile_key = struct(
            lit(shingle_col).alias("choice"), col(shingle_col).alias("shingle")
        )
        return _assign_buckets(selected_shingles, shingle_col, capacity).select(
            "text_key", tile_key.alias("host"), "hand"
        )

    return (
        assign_by("busiest").union(assign_by("drawn")).withColumn("indexed", lit(True))
    )


def _with_large_components(
    texts: DataFrame, roots: DataFrame, capacity: int
) -> DataFrame:
    """Add ``home.clan``: the component's root if its weight exceeds ``capacity``, else null."""
    with_roots = texts.join(roots.toDF("text_key", "clan"), "text_key")
    component_weights = with_roots.groupBy("clan").agg(F.sum("weight").alias("total"))
    members = null_safe_join(
        with_roots,
        component_weights.filter(col("total") > capacity),
        ["clan"],
        "left_semi",
    )
    labelled = texts.join(members.select("text_key", "clan"), "text_key", "left")
    return labelled.withColumn("home", struct("home.*", "clan"))


def _assign_tiles(
    postings: DataFrame, roots: DataFrame | None, capacity: int
) -> DataFrame:
    """Assign each text to exactly one tile. Tiles of more frequent shingles rank higher.

    If ``roots`` of known connected components are given, each large component gets its own tiles.
    """
    keyed_texts = postings.groupBy("text_key", "weight").agg(
        F.max(struct("crowd", "shingle")).alias("home")
    )
    if roots is not None:
        keyed_texts = _with_large_components(keyed_texts, roots, capacity)
    tile = struct("home.*", "hand").alias("tile")
    return _assign_buckets(keyed_texts, "home", capacity).select(
        "text_key", "weight", tile
    )


def _find_tile_pairs(shingle_tiles: DataFrame, has_components: bool) -> DataFrame:
    """Find (``tile``, ``host``) pairs that share a shingle, except within a known component."""
    index_tiles = shingle_tiles.toDF("shingle", "host")
    if not has_components:
        return null_safe_join(shingle_tiles, index_tiles, ["shingle"])
    index_tiles = index_tiles.withColumn("clan", col("host.clan"))
    candidates = null_safe_join(
        shingle_tiles, index_tiles.select("shingle", "clan").distinct(), ["shingle"]
    )
    candidates = candidates.filter(coalesce(col("clan") != col("tile.clan"), lit(True)))
    return null_safe_join(candidates, index_tiles, ["shingle", "clan"])


def _assign_tasks(
    postings: DataFrame, tiles: DataFrame, capacity: int, has_components: bool
) -> DataFrame:
    """Assign texts to join tasks, keyed by indexed tile (``host``) and probe bucket (``hand``).

    Bucket -1 is the tile's self-join and has no separate probe side.
    """
    shingle_tiles = null_safe_join(postings.drop("weight"), tiles, ["text_key"]).select(
        "shingle", "tile"
    )
    tile_pairs = _find_tile_pairs(shingle_tiles.distinct(), has_components)
    tile_pairs = (
        tile_pairs.filter(col("tile") < col("host")).select("tile", "host").distinct()
    )
    probe_side = _assign_buckets(
        null_safe_join(tiles, tile_pairs, ["tile"]), "host", capacity
    )
    index_side = tiles.select(
        "text_key", col("tile").alias("host"), lit(True).alias("indexed")
    )
    self_join_texts = (
        index_side.filter(col("host.clan").isNull()) if has_components else index_side
    )
    return (
        probe_side.select("text_key", "host", "hand", lit(False).alias("indexed"))
        .unionByName(
            null_safe_join(
                index_side, probe_side.select("host", "hand").distinct(), ["host"]
            )
        )
        .unionByName(self_join_texts.withColumn("hand", lit(-1)))
    )


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that appear in at least two of the sets."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[codes]
    bits = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    bitsets = np.zeros((len(offsets) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
    set_indices = arrays.lengths_to_segment_ids(np.diff(offsets))[is_shared]
    np.bitwise_or.at(
        bitsets,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitsets


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of linked nodes in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_tile(texts: pa.Table, percent: int) -> pa.Table:
    """Return each matched text's local component ``root`` and the number of rows it links to."""
    shingles, offsets = arrays.flatten_lists(texts["shared"])
    sizes, copies, indexed = (
        texts[c].to_numpy() for c in ("n_shingles", "copies", "indexed")
    )
    tree = CountTree(count_vectors(shingles, offsets), sizes, np.flatnonzero(indexed))
    bitsets = _build_bitsets(shingles, offsets)
    roots = np.arange(len(sizes))
    n_links = np.zeros(len(sizes), np.int64)
    is_self_join = indexed.all()
    for left, right in tree.search(np.flatnonzero(indexed == is_self_join), percent):
        if is_self_join:
            left, right = left[left < right], right[left < right]
        overlap = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        is_match = is_similar(overlap, sizes[left], sizes[right], percent)
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _union_trees(roots, left, right)
    keys = texts["text_key"]
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "text_key": keys.take(linked),
            "root": keys.take(roots[linked]),
            "links": n_links[linked],
        }
    )


def _search(seats: DataFrame, linkable: DataFrame, percent: int) -> DataFrame:
    """Join the shingle sets to the task assignments in ``seats`` and find links in each task."""
    texts = linkable.groupBy("text_key", "n_shingles").agg(
        count("*").alias("copies"), first("shared").alias("shared")
    )
    tasks = seats.join(texts, "text_key").groupBy("host", "hand")
    return tasks.applyInArrow(
        lambda tile: _link_tile(tile.sort_by("text_key"), percent),
        "text_key binary, root binary, links bigint",
    )


def _find_component_roots(forest: DataFrame) -> DataFrame:
    return component_roots(
        forest.select(col("text_key").alias("a"), col("root").alias("b"))
    )


def _build_spanning_forest(
    linkable: DataFrame, percent: int, capacity: int, count_links: bool
) -> DataFrame:
    """Build trees spanning the similarity graph. ``links`` sums are exact only with ``count_links``."""
    postings = stage(_build_postings(linkable))
    hot_postings = postings.filter(
        col("crowd") * col("weight") > _HOT_SHINGLE_TILES * capacity
    )
    sampled_forests, roots = [], None
    if not count_links and not hot_postings.isEmpty():
        sampled_forests.append(
            stage_bulk(
                _search(
                    _assign_sampling_tiles(hot_postings, capacity), linkable, percent
                )
            )
        )
        roots = _find_component_roots(sampled_forests[0])
    tiles = stage(_assign_tiles(postings, roots, capacity))
    main_forest = _search(
        _assign_tasks(postings, tiles, capacity, bool(sampled_forests)),
        linkable,
        percent,
    )
    forest = stage(reduce(DataFrame.union, sampled_forests, main_forest))
    drop_staged(
        postings, tiles, *sampled_forests, *([roots] if sampled_forests else [])
    )
    return forest


def _compute_similarity_classes(
    docs: DataFrame, width: int, percent: int, capacity: int, count_links: bool
) -> DataFrame:
    """Return each document's component and ``text_key``, flagging representatives as ``first``."""
    if not (width > 0 and 0 < percent <= 100):
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    shingle_sets = stage_bulk(_compute_shingle_sets(docs, width, percent))
    linkable = shingle_sets.filter(size("prefix") > 0)
    forest = _build_spanning_forest(linkable, percent, capacity, count_links)
    roots = _find_component_roots(forest)

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    texts = (
        linkable.groupBy("text_key")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("head"))
        .join(
            forest.groupBy("text_key").agg(F.sum("links").alias("links")),
            "text_key",
            "left",
        )
        .join(roots.toDF("text_key", "root"), "text_key", "left")
        .withColumn("root", coalesce("root", "text_key"))
    )
    representatives = texts.groupBy("root").agg(F.min("head").alias("head"))
    texts = null_safe_join(texts.drop("head"), representatives, ["root"])
    representative = coalesce("head", sort_key)
    components = stage(
        null_safe_join(shingle_sets, texts, ["text_key"], "left").select(
            "doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            "text_key",
            (representative == sort_key).alias("first"),
        )
    )
    drop_staged(shingle_sets, forest, roots)
    return components


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text forms a single shingle. Two rows are linked if their similarity is at
    least ``min_percent`` (inclusive). ``component_id`` is the smallest id in the component, and
    ``n_links`` is the number of directly linked rows. Shingles are compared by 56-bit fingerprint.
    Disabling ``count_links`` omits ``n_links`` and is much cheaper for large clusters of near
    duplicates.

    Texts that are null or contain no words are never linked. Duplicate rows link to each other. A
    null id is used as ``component_id`` only if the component has no other id. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    components = _compute_similarity_classes(
        docs, shingle_words, min_percent, tile_shingles, count_links
    )
    return components.drop("text_key", "first", *([] if count_links else ["n_links"]))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` component, with all columns.

    Null ids sort last. Texts with no words are all kept, except that rows with the same id and
    text are always deduplicated.
    """
    components = _compute_similarity_classes(
        docs, shingle_words, min_percent, tile_shingles, count_links=False
    )
    representatives = components.filter("first").select(
        struct("doc_id", "text_key").alias("row")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        corpus.text_key().alias("text_key"),
    )
    return corpus.join_on_key(docs, join_key, representatives, "left_semi", once=True)
