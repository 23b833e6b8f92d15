"""Group near-duplicate documents by SimHash, using bit-sliced Hamming distance comparisons.

Fingerprints within the Hamming radius match exactly on some bands of bits (Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling", 2007), so only fingerprints in the same bucket are compared. Each task transposes
its fingerprints into bit planes, where one machine word holds the same bit of 64 fingerprints. Carry-save adders then
accumulate 64 distances in parallel, and a block is pruned as soon as all of its distances exceed the radius.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    iter_bounded_slices,
    byte_lengths,
    concat_index_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_lengths,
    small_batches,
)
from feedwright.llm.forest import union_edges
from feedwright.llm.frames import (
    select_texts_with_id,
    write_durable_checkpoint,
    limit_arrow_batch_size,
    working_tables,
)
from feedwright.llm.words import split_words
from feedwright.operators.graph import connected_components
from feedwright.operators.lookup import lookup
from feedwright.scratch import written_out
from feedwright.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
ALL_LANES_MASK = ~np.uint64(0)
HASH_SEED = 42
ROWS_PER_CALL = 50_000
BLOCKS_PER_BATCH = 16_384
# Scan bit planes with a stride, because the adjacent bits of a band are identical within its bucket.
PLANE_STRIDE = 8


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each ``doc_id`` in ``documents`` (``doc_id``, ``text``).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives. A
    component's id is its smallest ``doc_id``. Fingerprints are deduplicated before comparison, and buckets with more
    than ``tile_size`` distinct fingerprints are split across tasks.

    Null and empty texts have fingerprint zero, which is matched like any other. Rows with a null id are dropped. Rows
    that share an id are treated as one document with their minimum fingerprint. Empty input produces empty output.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    with working_tables(documents.sparkSession):
        doc_fingerprints = (
            fingerprints(documents, shingle_words)
            .groupBy("doc_id")
            .agg(F.min("fingerprint").alias("fingerprint"))
        )
        with limit_arrow_batch_size(documents.sparkSession):
            doc_fingerprints = written_out(doc_fingerprints, "simhash")
        nodes = written_out(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
            "distinct-simhash",
        )
        components = connected_components(
            _build_similarity_edges(nodes, max_distance, tile_size), "node", "root"
        )
        component_ids = nodes.join(components, "node", "left").selectExpr(
            "fingerprint", "coalesce(component, node) AS component_id"
        )
        groups = lookup(
            doc_fingerprints, component_ids, ["fingerprint"], spread_by="doc_id"
        )
        return write_durable_checkpoint(
            groups.select("doc_id", "fingerprint", "component_id"), "simhash-groups"
        )


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each group from ``simhash_groups``.

    Ties between rows with that id are broken by the smallest text hash. Only tied rows are aggregated, so no other
    text is shuffled as long as Spark can broadcast the ids to drop.
    """
    groups = simhash_groups(documents, shingle_words, max_distance)
    dropped_ids = write_durable_checkpoint(
        groups.filter("doc_id <> component_id").select("doc_id"), "near-duplicates"
    )
    rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    retained_rows = rows.join(dropped_ids, "doc_id", "left_anti")
    tied_ids = write_durable_checkpoint(
        retained_rows.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if tied_ids.isEmpty():
        return retained_rows.select("row.*")
    tied_rows = retained_rows.join(tied_ids, "doc_id", "left_semi")
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return (
        retained_rows.join(tied_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words forms
    a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            simhashes = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": simhashes})

    return select_texts_with_id(documents).mapInArrow(
        compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(texts)
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(words)], words),
        pa.scalar(b" ", words.type),
    )
    joined, byte_offsets = joined[0].as_py(), lengths_to_offsets(
        byte_lengths(words) + 1
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_words = concat_index_ranges(
        lengths_to_offsets(word_counts)[:-1], shingle_counts
    )
    stop_words = start_words + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    bounds = zip(
        byte_offsets[start_words].data, (byte_offsets[stop_words] - 1).data, strict=True
    )
    hash_fn = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (hash_fn(joined[start:end], HASH_SEED) for start, end in bounds),
            "<u8",
            len(start_words),
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    byte_to_bits = _unpack_bits(np.arange(256, dtype=np.uint8)).astype(float)
    bin_offsets = lengths_to_parent_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, 8 * values.itemsize
    )


def build_band_masks(
    max_distance: int, fingerprint_count: int, tile_size: int
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Each mask combines more bands as the fingerprint count grows, so that the average bucket still fits in one tile.
    """
    n_bands = max_distance + 1
    while (
        n_bands < FINGERPRINT_BITS
        and fingerprint_count
        >> (FINGERPRINT_BITS * (n_bands - max_distance) // n_bands)
        > tile_size
    ):
        n_bands += 1
    band_masks = [
        (1 << FINGERPRINT_BITS * (band + 1) // n_bands)
        - (1 << FINGERPRINT_BITS * band // n_bands)
        for band in range(n_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, n_bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_similarity_edges(
    nodes: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance``."""
    n_nodes = nodes.count()
    masks = build_band_masks(max_distance, n_nodes, tile_size)
    bucket_exprs = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = nodes.selectExpr(
        "node", "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    skewed_buckets = written_out(slice_counts.filter("slices > 1"), "crowded-buckets")

    # Split skewed buckets into slices and compare each pair of slices in its own tile.
    tiled = (
        lookup(bucketed, skewed_buckets, ["bucket"], spread_by="fingerprint")
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "node",
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "own <= other AS asks",
            "own >= other AS answers",
        )
    )
    n_groups = max(
        n_nodes * len(masks) // ROWS_PER_CALL,
        4 * get_shuffle_partitions(nodes.sparkSession),
    )
    grouped = tiled.withColumn("call", F.pmod("tile", F.lit(n_groups))).groupBy("call")
    return grouped.applyInArrow(
        lambda rows: _build_spanning_edges(rows, max_distance),
        "node bigint, root bigint",
    )


def _build_spanning_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    rows = rows.sort_by([("tile", "ascending"), ("answers", "ascending")])
    tiles, is_query, is_candidate = (
        rows[name].to_numpy() for name in ("tile", "asks", "answers")
    )
    tile_sizes = run_lengths(tiles)
    offsets = lengths_to_offsets(tile_sizes)
    stops = np.repeat(offsets[1:], tile_sizes)
    first_candidate = stops - np.repeat(
        np.add.reduceat(is_candidate.astype(np.int64), offsets[:-1]), tile_sizes
    )
    starts = np.where(
        is_query, np.maximum(first_candidate, np.arange(len(rows)) + 1), stops
    )

    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in iter_pairs_within_radius(
        rows["fingerprint"].to_numpy(), starts, stops, max_distance
    ):
        union_edges(roots, node_indices[left], node_indices[right])
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def iter_pairs_within_radius(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs (i, j) with ``starts[i] <= j < stops[i]`` and Hamming distance <= ``radius``."""
    padded = np.pad(values, (0, -len(values) % FINGERPRINT_BITS))
    planes = (
        np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
        .view("<u8")
        .reshape(FINGERPRINT_BITS, -1)
    )
    block_counts = np.where(
        starts < stops,
        (stops - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    for batch_slice in iter_bounded_slices(block_counts, BLOCKS_PER_BATCH):
        queries = (
            lengths_to_parent_indices(block_counts[batch_slice]) + batch_slice.start
        )
        blocks = concat_index_ranges(
            starts[batch_slice] // FINGERPRINT_BITS, block_counts[batch_slice]
        )
        skip_low = np.maximum(starts[queries] - blocks * FINGERPRINT_BITS, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * FINGERPRINT_BITS - stops[queries], 0
        ).astype(np.uint64)
        lanes = (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high)
        queries, blocks, lanes = _filter_lanes_within_radius(
            planes, values, queries, blocks, lanes, radius
        )
        match_indices, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield queries[match_indices], blocks[
            match_indices
        ] * FINGERPRINT_BITS + lane_indices


def _filter_lanes_within_radius(
    planes: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block, and return those within the Hamming radius."""
    # Bias the bit-sliced counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lanes), ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    for offset in range(PLANE_STRIDE):
        query_values = values[queries]
        diffs = [
            planes[bit][blocks] ^ (-(query_values >> bit & 1)).view(np.uint64)
            for bit in range(offset, FINGERPRINT_BITS, PLANE_STRIDE)
        ]
        for a, b in zip(diffs[::2], diffs[1::2], strict=True):
            half_sum = a ^ b
            counters[0], carry = counters[0] ^ half_sum, (a & b) | (
                counters[0] & half_sum
            )
            for i in range(1, counter_bits):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        queries, blocks, lanes, *counters = (
            array[active] for array in (queries, blocks, lanes, *counters)
        )
    return queries, blocks, lanes
