"""Count the words and word pairs (bigrams) of a corpus, and join statistics about them back to their occurrences.

The texts are encoded once into *chunks* of whole documents. Word pairs are partitioned into a square grid of *tiles*
by the hashes of their two words. Each chunk pre-aggregates its pairs, so a very frequent pair costs one record per
chunk, and the pairs of a very frequent word are spread over a whole row or column of tiles. The arrays that one task
sends to another are shuffled as a single compressed payload (the ``parcel`` column).

Words are identified by 63-bit hashes. With a billion distinct words, the probability of any collision is 5%.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import lengths_to_offsets, run_lengths, small_batches
from feedwright.llm.parcels import serialize_arrays, deserialize_arrays
from feedwright.llm.words import hash_distinct_words, split_words
from feedwright.scratch import written_out

# End-of-document token. It also serves as the context of a document's first token.
END = 0
HASH_RANGE = 1 << 63
PAIR_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
TEXT_BYTES_PER_CHUNK = 12 << 20
TOKENS_PER_TILE = 2_000_000
MIN_GRID_SIDE = 4

CHUNK_SCHEMA = """doc_ids array<bigint>, learned array<boolean>, n_tokens bigint,
    words array<bigint>, counts array<bigint>, tokens binary"""
TILE_SCHEMA = "tile bigint, pairs binary, chunks array<bigint>, pointers array<binary>"
RESPONSE_SCHEMA = "chunk bigint, sender bigint, about_pairs boolean, parcel binary"


@dataclass(frozen=True)
class RepeatedPairs:
    """The pairs of a tile that occur more than once in the training documents.

    ``context`` (the first word) and ``dish`` (the target word that follows it) are indices into the sorted ``words``.
    """

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table) -> "RepeatedPairs":
        """Deserialize the pairs from a single-row tile table."""
        return cls(*deserialize_arrays(tile["pairs"][0].as_py()))


@dataclass(frozen=True)
class EnrichedChunk:
    """A chunk's distinct words and pairs with their statistics, and the index of the pair ending at each token."""

    doc_ids: pa.Array
    learned: pa.Array
    lengths: np.ndarray
    pair_of_token: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    word_facts: list[np.ndarray]
    pair_facts: list[np.ndarray]

    def per_document(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum a per-pair value over the tokens of each document."""
        return np.add.reduceat(
            pair_values[self.pair_of_token], lengths_to_offsets(self.lengths)[:-1]
        )


class CorpusCounts:
    """Word and pair counts for ``texts_df`` (``doc_id``, ``text``, ``learned``).

    Only training rows, where ``learned`` is true, are counted. ``vocabulary`` holds each training ``word`` with its
    ``count``, and ``tiles`` holds each ``tile`` with its ``pairs``.
    """

    def __init__(self, texts_df: DataFrame) -> None:
        chunks_df = texts_df.mapInArrow(_encode_chunks, CHUNK_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
        self._chunks = written_out(chunks_df, "chunks")
        token_count = self._chunks.agg(F.sum("n_tokens")).first()[0] or 0
        self._side = grid_side = max(
            math.ceil(math.sqrt(token_count / TOKENS_PER_TILE)), MIN_GRID_SIDE
        )

        counts_df = self._chunks.selectExpr(
            "inline(arrays_zip(words, counts)) AS (word, count)"
        ).filter("count > 0")
        self.vocabulary = written_out(
            counts_df.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
        )
        requests_df = self._chunks.select(
            "chunk", "learned", "words", "tokens"
        ).mapInArrow(
            lambda batches: (
                _build_pair_requests(chunk, grid_side) for chunk in _rows(batches)
            ),
            "tile bigint, chunk bigint, parcel binary",
        )
        self.tiles = written_out(
            requests_df.groupBy("tile").applyInArrow(_aggregate_tile, TILE_SCHEMA),
            "tiles",
        )

    def in_word_ranges(self, words_df: DataFrame) -> DataFrame:
        """Add the hash ``range`` of each ``word``. There are as many ranges as tiles, so each fits in one task."""
        return words_df.withColumn(
            "range", F.expr(f"word DIV {_range_width(self._side)}")
        )

    def map_chunks(
        self,
        word_stats_df: DataFrame,
        pair_stats_df: DataFrame,
        func: Callable[[EnrichedChunk], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to every chunk, enriched with the statistics of its words and pairs.

        ``word_stats_df`` has a ``word`` and any number of integer columns, which default to 0 for missing words.
        ``pair_stats_df`` has ``tile``, ``fact`` (the sort order of the statistics) and a ``parcel`` with one value
        per repeated pair. In ``EnrichedChunk.pair_facts`` these statistics come after the pair's count, and they
        equal that count for a pair seen at most once in training.
        """
        grid_side = self._side
        requests_df = self._chunks.select("chunk", "words").mapInArrow(
            lambda batches: (
                _build_word_requests(chunk, grid_side) for chunk in _rows(batches)
            ),
            "range bigint, chunk bigint, parcel binary",
        )
        word_groups = requests_df.groupBy("range").cogroup(
            self.in_word_ranges(word_stats_df).groupBy("range")
        )
        pair_groups = self.tiles.groupBy("tile").cogroup(pair_stats_df.groupBy("tile"))
        word_responses_df = written_out(
            word_groups.applyInArrow(_build_word_responses, RESPONSE_SCHEMA),
            "word-answers",
        )
        pair_responses_df = written_out(
            pair_groups.applyInArrow(_build_pair_responses, RESPONSE_SCHEMA),
            "pair-answers",
        )
        chunk_groups = self._chunks.select(
            "chunk", "doc_ids", "learned", "tokens"
        ).groupBy("chunk")
        cogrouped = chunk_groups.cogroup(
            word_responses_df.unionByName(pair_responses_df).groupBy("chunk")
        )
        return cogrouped.applyInArrow(
            lambda chunk, responses: func(_enrich_chunk(chunk, responses, grid_side)),
            schema,
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _range_width(grid_side: int) -> int:
    return HASH_RANGE // grid_side**2 + 1


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into chunks: ``words`` holds the sorted distinct hashes, and ``tokens`` indexes them."""
    for batch in small_batches(batches, TEXT_BYTES_PER_CHUNK):
        raw_words, word_counts = split_words(batch["text"])
        hashes, token_to_hash = hash_distinct_words(raw_words)
        hashes = np.maximum(hashes >> 1, END + 1).astype(np.int64)
        words, hash_to_word = np.unique(np.append(hashes, END), return_inverse=True)
        tokens = np.insert(hash_to_word[token_to_hash], np.cumsum(word_counts), 0)
        lengths = word_counts + 1
        is_training = batch["learned"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": [batch["doc_id"].to_numpy()],
                "learned": [is_training],
                "n_tokens": [len(tokens)],
                "words": [words],
                "counts": [
                    np.bincount(
                        tokens[np.repeat(is_training, lengths)], minlength=len(words)
                    )
                ],
                "tokens": [serialize_arrays(lengths, tokens)],
            }
        )


def _distinct_pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and target word of each distinct pair in sorted order, and each token's pair index."""
    keys, token_to_pair = np.unique(
        np.roll(tokens, 1) << 32 | tokens, return_inverse=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, token_to_pair


def _build_payloads(
    chunk: pa.StructScalar,
    partition_col: str,
    partition_ids: np.ndarray,
    *columns: np.ndarray,
) -> pa.RecordBatch:
    """Serialize the columns into one payload per destination partition. ``partition_ids`` must be sorted."""
    offsets = lengths_to_offsets(run_lengths(partition_ids))
    payloads = [
        serialize_arrays(*(column[start:stop] for column in columns))
        for start, stop in pairwise(offsets)
    ]
    chunk_ids = pa.repeat(chunk["chunk"], len(payloads))
    return pa.record_batch(
        {
            partition_col: partition_ids[offsets[:-1]],
            "chunk": chunk_ids,
            "parcel": payloads,
        }
    )


def _build_word_requests(chunk: pa.StructScalar, grid_side: int) -> pa.RecordBatch:
    words = chunk["words"].values.to_numpy()
    return _build_payloads(chunk, "range", words // _range_width(grid_side), words)


def _build_pair_requests(chunk: pa.StructScalar, grid_side: int) -> pa.RecordBatch:
    words, (lengths, tokens) = chunk["words"].values.to_numpy(), deserialize_arrays(
        chunk["tokens"].as_py()
    )
    context, target, token_to_pair = _distinct_pairs(tokens)
    is_training = np.repeat(
        chunk["learned"].values.to_numpy(zero_copy_only=False), lengths
    )
    counts = np.bincount(token_to_pair[is_training], minlength=len(context))
    tiles, order = _sort_pairs_by_tile(
        words // _range_width(grid_side), grid_side, context, target
    )
    return _build_payloads(
        chunk, "tile", tiles, words[context[order]], words[target[order]], counts[order]
    )


def _sort_pairs_by_tile(
    word_ranges: np.ndarray, grid_side: int, context: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given each word's hash range, return the sorted tile IDs of the pairs and the permutation that sorts them."""
    grid_coords = word_ranges // grid_side
    tiles = grid_coords[context] * grid_side + grid_coords[target]
    order = np.argsort(tiles.astype(np.min_scalar_type(grid_side**2)), kind="stable")
    return tiles[order], order


def _aggregate_tile(requests: pa.Table) -> pa.Table:
    """Sum the pair counts of a tile.

    Each chunk gets one pointer per pair it sent: the pair's total count if that is 0 or 1, otherwise 2 plus its
    index among the repeated pairs.
    """
    decoded = [
        deserialize_arrays(payload) for payload in requests["parcel"].to_pylist()
    ]
    context, target, partial_counts = map(np.concatenate, zip(*decoded, strict=True))
    _, record_to_pair = np.unique(
        context * PAIR_HASH_MULTIPLIER + target, return_inverse=True
    )
    counts = np.bincount(record_to_pair, partial_counts).astype(np.int64)
    pair_to_record = np.empty(len(counts), np.int64)
    pair_to_record[record_to_pair] = np.arange(len(record_to_pair))

    is_repeated = counts > 1
    records = pair_to_record[is_repeated]
    words, indices = np.unique(
        np.concatenate([context[records], target[records]]), return_inverse=True
    )
    pointers = np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)[record_to_pair]
    split_points = np.cumsum([len(columns[0]) for columns in decoded])[:-1]
    return pa.table(
        {
            "tile": requests["tile"][:1],
            "pairs": [
                serialize_arrays(words, *np.split(indices, 2), counts[is_repeated])
            ],
            "chunks": [requests["chunk"].to_numpy()],
            "pointers": [
                [
                    serialize_arrays(chunk_pointers)
                    for chunk_pointers in np.split(pointers, split_points)
                ]
            ],
        }
    )


def _build_response_table(
    chunk_ids: pa.Array,
    sender: pa.Scalar,
    is_pair_response: bool,
    payloads: Sequence[bytes],
) -> pa.Table:
    senders = pa.repeat(sender, len(payloads))
    pair_flags = pa.repeat(is_pair_response, len(payloads))
    return pa.table(
        {
            "chunk": chunk_ids,
            "sender": senders,
            "about_pairs": pair_flags,
            "parcel": payloads,
        }
    )


def _build_word_responses(requests: pa.Table, facts: pa.Table) -> pa.Table:
    facts = facts.sort_by("word")
    known_words = facts["word"].to_numpy()
    words_with_sentinel = np.append(known_words, -1)
    columns = [
        np.append(column.to_numpy(), 0)
        for column in facts.drop_columns(["word", "range"]).columns
    ]

    def build_response(payload: bytes) -> bytes:
        (words,) = deserialize_arrays(payload)
        indices = np.searchsorted(known_words, words)
        indices[words_with_sentinel[indices] != words] = len(known_words)
        return serialize_arrays(*(column[indices] for column in columns))

    return _build_response_table(
        requests["chunk"],
        requests["range"][0],
        False,
        list(map(build_response, requests["parcel"].to_pylist())),
    )


def _build_pair_responses(tile: pa.Table, facts: pa.Table) -> pa.Table:
    repeated_stats = [RepeatedPairs.of(tile).counts]
    repeated_stats += [
        deserialize_arrays(payload)[0]
        for payload in facts.sort_by("fact")["parcel"].to_pylist()
    ]
    columns = [np.concatenate([[0, 1], column]) for column in repeated_stats]
    pointers = (
        deserialize_arrays(payload)[0] for payload in tile["pointers"][0].as_py()
    )
    payloads = [
        serialize_arrays(*(column[chunk_pointers] for column in columns))
        for chunk_pointers in pointers
    ]
    return _build_response_table(
        tile["chunks"][0].values, tile["tile"][0], True, payloads
    )


def _enrich_chunk(
    chunk: pa.Table, responses: pa.Table, grid_side: int
) -> EnrichedChunk:
    """Attach word and pair statistics to a chunk. Responses preserve request order, so no join keys are needed."""
    responses = responses.sort_by("sender")
    is_pair_response = responses["about_pairs"].to_numpy()
    word_ranges, word_stats = _concat_responses(responses.filter(~is_pair_response))
    _, pair_stats = _concat_responses(responses.filter(is_pair_response))
    lengths, tokens = deserialize_arrays(chunk["tokens"][0].as_py())
    context, target, token_to_pair = _distinct_pairs(tokens)
    _, order = _sort_pairs_by_tile(word_ranges, grid_side, context, target)
    for stat in pair_stats:
        stat[order] = stat.copy()
    doc_ids = chunk["doc_ids"][0].values
    is_training = chunk["learned"][0].values
    return EnrichedChunk(
        doc_ids,
        is_training,
        lengths,
        token_to_pair,
        context,
        target,
        word_stats,
        pair_stats,
    )


def _concat_responses(responses: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sender of each record in the payloads, and the concatenated payload columns."""
    decoded = [
        deserialize_arrays(payload) for payload in responses["parcel"].to_pylist()
    ]
    senders = np.repeat(
        responses["sender"].to_numpy(), [len(columns[0]) for columns in decoded]
    )
    return senders, [np.concatenate(arrays) for arrays in zip(*decoded, strict=True)]
