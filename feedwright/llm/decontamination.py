"""Detect benchmark passages in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). In each
window of words, the k-gram with the smallest hash is selected as a fingerprint. The selection depends only on the
window, so a document and a benchmark item that share a window also share a fingerprint within it. Both sides are
joined on fingerprint, and each match is extended word by word. Words are compared as text, so the result is exact.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    to_list_array,
    concat_index_ranges,
    lengths_to_offsets,
    small_batches,
)
from feedwright.llm.frames import select_texts_with_id, limit_arrow_batch_size
from feedwright.llm.words import NON_ALPHANUMERIC, hash_distinct_words, split_words
from feedwright.operators.lookup import lookup
from feedwright.scratch import written_out

# Each fingerprint stores its k-gram's context words, nearest first, so extending a match rereads neither text.
FINGERPRINT_SCHEMA = """window_words int, fingerprint bigint, position bigint,
    gram array<string>, before array<string>, after array<string>"""
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


class Contamination:
    """Matches of ``benchmark`` (``item_id``, ``text``) windows in ``documents`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. ``gram_words`` and
    ``filter_bits`` affect only performance: a bit set of ``filter_bits`` bits filters out most fingerprints that
    are absent from the benchmark before the join.

    Null and empty texts have no words and never match. Rows with a null id are dropped on both sides. Duplicate
    document rows each get their own result, and items that share an id count as one item. If the benchmark is
    empty, every document is clean.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window_words: int = 10,
        gram_words: int = 7,
        filter_bits: int = 1 << 26,
    ) -> None:
        if window_words < 1 or gram_words < 1:
            raise ValueError("Windows and grams need at least one word.")
        self._documents = documents
        item_fingerprints_df = written_out(
            _fingerprint_benchmark(benchmark, window_words, gram_words),
            "item-fingerprints",
        )
        widths = sorted(
            width
            for (width,) in item_fingerprints_df.select("window_words")
            .distinct()
            .collect()
        )
        fingerprinted_df = _fingerprint_documents(
            documents,
            widths or [window_words],
            gram_words,
            _broadcast_bit_set(item_fingerprints_df, filter_bits),
        )
        with limit_arrow_batch_size(documents.sparkSession):
            self._marked = written_out(fingerprinted_df, "fingerprints")
        self._hits = _extend_matches(
            self._marked.select(*DOCUMENT_KEY_COLUMNS, F.inline("marks")),
            item_fingerprints_df,
        )

    def spans(self) -> DataFrame:
        """Return each item's merged match spans: ``doc_id``, ``item_id`` and word offsets ``start`` and ``end``."""
        window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "item_id").orderBy(
            "start", "end"
        )
        is_span_start = F.coalesce(
            F.col("start") > _max_preceding_end(window_spec), F.lit(True)
        )
        numbered_df = self._hits.withColumn("opens", is_span_start).withColumn(
            "span", F.count_if("opens").over(window_spec)
        )
        merged_df = numbered_df.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id", "span").agg(
            F.min("start"), F.max("end")
        )
        return merged_df.drop("text_hash", "span").toDF(
            "doc_id", "item_id", "start", "end"
        )

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words) and ``item_ids`` (sorted strings) for each row."""
        window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
        newly_covered_words = F.greatest(
            F.col("end") - F.greatest("start", _max_preceding_end(window_spec)),
            F.lit(0),
        )
        totals_df = (
            self._hits.withColumn("fresh", newly_covered_words)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(
                F.sum("fresh").alias("n_hit"),
                F.expr("sort_array(collect_set(string(item_id))) AS item_ids"),
            )
        )
        return self._marked.join(totals_df, DOCUMENT_KEY_COLUMNS, "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def clean_documents(self) -> DataFrame:
        """Return the document rows whose ``doc_id`` has no benchmark match, keeping all columns."""
        contaminated_df = written_out(
            self._hits.select("doc_id").distinct(), "contaminated"
        )
        documents_df = self._documents.filter("doc_id IS NOT NULL")
        return documents_df.join(
            contaminated_df,
            documents_df["doc_id"] == contaminated_df["doc_id"],
            "left_anti",
        )


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-gram in each window of ``width`` words, the rightmost on ties."""
    gram_hashes = np.zeros(max(len(hashes) - gram + 1, 0), np.uint64)
    for offset in range(gram):
        gram_hashes = (
            gram_hashes * HASH_MULTIPLIER + hashes[offset : offset + len(gram_hashes)]
        )
    num_windows = max(len(hashes) - width + 1, 0)
    min_hashes = gram_hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, width - gram + 1):
        candidates = gram_hashes[offset : offset + num_windows]
        min_hashes, min_offsets = np.minimum(min_hashes, candidates), np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions].view(np.int64)


class _TokenizedBatch:
    """A batch of texts tokenized into words, with a hash for each word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words, self.counts = split_words(texts, NON_ALPHANUMERIC)
        self.offsets = lengths_to_offsets(self.counts)
        hashes, indices = hash_distinct_words(self.words)
        self.hashes = hashes[indices]

    def marks(
        self,
        masks_by_width: dict[int, np.ndarray],
        gram_words: int,
        bit_set: np.ndarray | None = None,
    ) -> pa.ListArray:
        """Return each text's fingerprints for every window width whose mask includes that text."""
        results = []
        for width, mask in masks_by_width.items():
            starts = concat_index_ranges(
                self.offsets[:-1][mask], self.counts[mask] - width + 1
            )
            positions, fingerprints = winnow(
                self.hashes, starts, width, min(gram_words, width)
            )
            if bit_set is not None:
                bit_indices = fingerprints % (64 * len(bit_set))
                passes_filter = (
                    bit_set[bit_indices >> 6] >> (bit_indices & 63)
                ) & 1 == 1
                positions = positions[passes_filter]
                fingerprints = fingerprints[passes_filter]
            results.append(
                np.stack([positions, fingerprints, np.full(len(positions), width)])
            )
        results = np.concatenate(results, axis=1)
        return self._with_neighbours(*results[:, np.argsort(results[0])], gram_words)

    def _with_neighbours(
        self,
        positions: np.ndarray,
        fingerprints: np.ndarray,
        widths: np.ndarray,
        gram_words: int,
    ) -> pa.ListArray:
        def take_words(
            starts: np.ndarray, lengths: np.ndarray, step: int = 1
        ) -> pa.ListArray:
            return to_list_array(
                self.words.take(
                    step * concat_index_ranges(step * starts, lengths)
                ).cast(pa.string()),
                lengths,
            )

        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        gram_lengths = np.minimum(widths, gram_words)
        local_positions = positions - self.offsets[text_indices]
        fields = {
            "window_words": widths.astype(np.int32),
            "fingerprint": fingerprints,
            "position": local_positions,
            "gram": take_words(positions, gram_lengths),
            "before": take_words(
                positions - 1,
                np.minimum(widths - gram_lengths, local_positions),
                step=-1,
            ),
            "after": take_words(
                positions + gram_lengths,
                np.minimum(widths, self.counts[text_indices] - local_positions)
                - gram_lengths,
            ),
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(text_indices, minlength=len(self.counts)),
        )


def _fingerprint_benchmark(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokenized = _TokenizedBatch(batch["text"])
            widths = np.minimum(tokenized.counts, window_words)
            fingerprints = tokenized.marks(
                {width: widths == width for width in range(1, window_words + 1)},
                gram_words,
            )
            yield pa.record_batch({"item_id": batch["item_id"], "marks": fingerprints})

    items_df = benchmark.select("item_id", "text").filter("item_id IS NOT NULL")
    fingerprinted_df = items_df.mapInArrow(
        fingerprint_batches,
        f"item_id {items_df.dtypes[0][1]}, marks array<struct<{FINGERPRINT_SCHEMA}>>",
    )
    return (
        fingerprinted_df.select("item_id", F.inline("marks"))
        .drop("position")
        .distinct()
    )


def _broadcast_bit_set(item_fingerprints_df: DataFrame, num_bits: int) -> Broadcast:
    bit_set = np.zeros(max(num_bits // 64, 1), np.int64)
    bit_indices_df = item_fingerprints_df.selectExpr(
        f"pmod(fingerprint, {64 * len(bit_set)}) AS slot"
    )
    bitmasks = (
        bit_indices_df.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bit_set[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return item_fingerprints_df.sparkSession.sparkContext.broadcast(bit_set)


def _fingerprint_documents(
    documents: DataFrame, widths: Sequence[int], gram_words: int, bit_set: Broadcast
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokenized = _TokenizedBatch(batch["text"])
            fingerprints = tokenized.marks(
                {width: tokenized.counts >= width for width in widths},
                gram_words,
                bit_set.value,
            )
            yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                "n_words", pa.array(tokenized.counts)
            ).append_column("marks", fingerprints)

    hashed_df = select_texts_with_id(documents).withColumn(
        "text_hash", F.xxhash64("text")
    )
    return hashed_df.mapInArrow(
        fingerprint_batches,
        f"doc_id bigint, text_hash bigint, n_words bigint, marks array<struct<{FINGERPRINT_SCHEMA}>>",
    )


def _extend_matches(
    document_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Extend each shared fingerprint in both directions and keep the matches that span at least a full window."""

    def common_prefix_length_sql(side: str) -> str:
        equality_sql = (
            f"zip_with({side}, item_{side}, (ours, theirs) -> ours <=> theirs)"
        )
        return f"(array_position(array_append({equality_sql}, false), false) - 1)"

    items_df = item_fingerprints_df.withColumnsRenamed(
        {name: f"item_{name}" for name in ("gram", "before", "after")}
    )
    candidates_df = lookup(
        document_fingerprints_df,
        items_df,
        ["fingerprint", "window_words"],
        spread_by="doc_id",
        how="inner",
    )
    extended_df = candidates_df.filter("gram = item_gram").withColumns(
        {
            "start": F.expr(f"position - {common_prefix_length_sql('before')}"),
            "end": F.expr(
                f"position + size(gram) + {common_prefix_length_sql('after')}"
            ),
        }
    )
    return extended_df.filter("`end` - start >= window_words").select(
        *DOCUMENT_KEY_COLUMNS, "item_id", "start", "end"
    )


def _max_preceding_end(order: Window) -> Column:
    return F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
