"""Encode batches of texts using a Hugging Face ``tokenizers`` tokenizer file."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedwright.llm.arrays import (
    to_binary_array,
    byte_lengths,
    concat_index_ranges,
    lengths_to_offsets,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_PIECES = 1_000_000
PIECES_PER_CALL = 256
# The byte-level pre-tokenizer never splits a match. These Latin and Cyrillic ranges are letters in Unicode 5.0+.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a local tokenizer file to the executors. Defaults to the byte-level BPE in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Encodes texts to token IDs without adding special tokens, truncating or padding. Nulls are treated as empty."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            (token_id for encoding in encodings for token_id in encoding.ids), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end code point offsets within its text, and the token count per text."""
        encodings = self._tokenizer.encode_batch(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        ).reshape(-1, 2)
        return spans[:, 0], spans[:, 1], np.fromiter(map(len, encodings), np.int64)


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that returns the same IDs as ``Encoder`` several times faster by caching each word.

    Byte-level BPE never merges across the end of a word, so texts can be split there into pieces. The tokens cover
    every byte, so spans are derived from token lengths. A token containing part of a character spans all of it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._alphabet = _build_byte_alphabet()
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = np.zeros(0, np.uint32)
        self._piece_offsets = np.zeros(1, np.int64)

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether splitting texts at word boundaries leaves this tokenizer's IDs unchanged."""
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
            and not any(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(
                token["content"].isascii()
                and not token["content"].isalpha()
                and set(token["content"]).isdisjoint(" \n.,")
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config.get("added_tokens", [])
            )
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        cache_indices = self._numbers_of(to_binary_array(data, boundaries))
        starts = self._piece_offsets[cache_indices]
        lengths = self._piece_offsets[cache_indices + 1] - starts
        counts = np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )
        return self._piece_ids[concat_index_ranges(starts, lengths)], counts

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts = self.ids(texts)
        data, offsets = to_utf8_buffer(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        text_starts = np.repeat(char_offsets[offsets[:-1]], counts)
        return (
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[token_offsets[1:]] - text_starts,
            counts,
        )

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and caching any missing pieces first."""
        if len(self._pieces) > MAX_REMEMBERED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            self._pieces = self._pieces[: MAX_REMEMBERED_PIECES // 2]
            self._piece_offsets = self._piece_offsets[: len(self._pieces) + 1]
            self._piece_ids = self._piece_ids[: self._piece_offsets[-1]]
        dict_array = pieces.dictionary_encode()
        # Build the hash table on the batch's distinct pieces and probe it with the larger cache to keep it small.
        batch_indices = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        texts = dict_array.dictionary.take(misses).cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = self._encode_words(texts.filter(is_word)) + self._encode_each(
            texts.filter(~is_word)
        )
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(dict_array.dictionary.take(misses), np.array(ids, np.uint32))
        return cache_indices[dict_array.indices.to_numpy()]

    def _remember(self, pieces: pa.Array, ids: np.ndarray) -> None:
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), np.cumsum(byte_lengths(pieces))
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._piece_offsets = np.concatenate(
            [self._piece_offsets, len(self._piece_ids) + ends]
        )
        self._piece_ids = np.concatenate([self._piece_ids, ids])

    def _encode_words(self, words: pa.Array) -> list[int]:
        """Encode plain words directly with the BPE model, skipping preprocessing that costs more than the merges."""
        data, offsets = to_utf8_buffer(words)
        mapped_text = self._alphabet[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            token.id
            for start, stop in pairwise(offsets.tolist())
            for token in tokenize(mapped_text[start:stop])
        ]

    def _encode_each(self, pieces: pa.Array) -> list[int]:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(texts), PIECES_PER_CALL):
            batch = [texts[start : start + PIECES_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return ids


def create_encoder(tokenizer_json: str) -> Encoder:
    """Return the fastest encoder that exactly reproduces this tokenizer's output."""
    return (
        ByteLevelEncoder
        if ByteLevelEncoder.suits(json.loads(tokenizer_json))
        else Encoder
    )(tokenizer_json)


def _build_byte_alphabet() -> np.ndarray:
    """Map each byte to a code point: its own value if in the byte-level alphabet, else the next unused one from 256."""
    code_points = np.arange(256, dtype="<u2")
    is_unprintable = ~np.isin(code_points, list(map(ord, ByteLevel.alphabet())))
    code_points[is_unprintable] = 256 + np.arange(is_unprintable.sum())
    return code_points


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split.

    These are the text boundaries, any space or line feed after a visible character, and any ``.`` or ``,`` after a-z.
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No two-byte whitespace character has a UTF-8 lead byte in this range.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (after == ord(" ")) | (after == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
