"""Tokenize a batch of texts into words and word n-grams, represented as 64-bit hashes."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from policymill.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
# Character class of each byte: uppercase, lowercase or non-ASCII, digit, or whitespace. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[list(string.whitespace.encode())] = ord(" ")


@dataclass(frozen=True)
class Tokens:
    """A ragged array of tokens for a batch of texts. The tokens of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        """Return the tokens of the text at `text_index`."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def where(self, mask: np.ndarray) -> "Tokens":
        """Return the tokens for which `mask` is true."""
        indices = np.flatnonzero(mask)
        return Tokens(self.values[indices], np.searchsorted(indices, self.offsets))

    def first(self, counts: np.ndarray) -> "Tokens":
        """Return the first `counts[i]` tokens of each text i."""
        return Tokens(
            self.values[concat_ranges(self.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-token `weights` for each text."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(weights, np.int64))
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def as_sets(self) -> "Tokens":
        """Return each text's distinct tokens in ascending order."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values), bool)
        is_new[1:] = values[1:] != values[:-1]
        is_new[self.offsets[:-1][self.counts > 0]] = True
        return Tokens(values, self.offsets).where(is_new)

    def ngrams(self, size: int, keep_short: bool = False) -> "Tokens":
        """Hash the n-grams of `size` tokens. With `keep_short`, a shorter non-empty text counts as a single n-gram."""
        counts = self.counts
        hashes = self.values.copy()
        for step in range(1, size):
            short_text_starts = self.offsets[:-1][(counts > 0) & (counts <= step)]
            short_text_hashes = hashes[short_text_starts]
            hashes[:-step] = splitmix64(hashes[:-step]) + self.values[step:]
            hashes[short_text_starts] = short_text_hashes
        min_counts = np.minimum(counts, 1) if keep_short else 0
        return Tokens(hashes, self.offsets).first(
            np.maximum(counts - size + 1, min_counts)
        )


def split_words(texts: pa.Array, loosely: bool = False) -> Tokens:
    """Split texts on ASCII whitespace, lowercase A-Z and hash each word. Null is treated as empty text.

    With `loosely`, also lowercase non-ASCII letters and strip leading, trailing and standalone punctuation.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
        if loosely
        else encoded.dictionary
    )
    as_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes))
    is_word = pc.binary_length(vocabulary).to_numpy() > 0
    indices = encoded.indices.to_numpy()
    return Tokens(hashes[indices], word_lists.offsets.to_numpy()).where(
        is_word[indices]
    )


def word_shapes(texts: pa.Array, words: Tokens) -> Tokens:
    """Encode the shape of each word in `split_words(texts)`.

    A shape holds the character classes of the first and last bytes, and whether the word repeats the previous one.
    """
    buffer, offsets = to_byte_buffer(texts)
    classes = np.insert(_BYTE_CLASSES[buffer], offsets, ord(" "))
    boundaries = np.flatnonzero(np.diff(classes != ord(" ")))
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.offsets[:-1][words.counts > 0]] = False
    first = classes[boundaries[::2] + 1].astype(np.uint64)
    last = classes[boundaries[1::2]].astype(np.uint64)
    return Tokens(first << 9 | last << 1 | is_repeat, words.offsets)


def word_prefixes(texts: pa.Array, sizes: Sequence[int]) -> Tokens:
    """Hash one prefix per size for each word in `split_words(texts)`.

    Sizes are in bytes, up to 8. A word shorter than the size is hashed whole.
    """
    buffer, offsets = to_byte_buffer(pc.ascii_lower(texts))
    padded = np.insert(
        buffer, np.concatenate([offsets, np.full(8, offsets[-1])]), ord(" ")
    )
    boundaries = np.flatnonzero(np.diff(_BYTE_CLASSES[padded] != ord(" "))) + 1
    starts = boundaries[::2]
    lengths = (boundaries[1::2] - boundaries[::2]).astype(np.uint64)
    prefixes = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)[starts].astype(
        np.uint64
    )
    hashes = [
        splitmix64(splitmix64(prefixes >> (64 - 8 * np.minimum(lengths, size))) + size)
        for size in sizes
    ]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Tokens(np.stack(hashes, axis=1).ravel(), word_offsets * len(sizes))
