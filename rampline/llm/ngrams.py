"""Hash the words and n-grams in a block of texts and assign them to shards."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rampline.llm.arrays import iter_run_slices
from rampline.llm.count_filter import expected_counts, mix64
from rampline.llm.terms import WHITE_SPACE, split_terms

# The empty string marks the end of a text and also serves as the context of its first token.
_END_TOKEN = b""


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(n_shards) >> 32


class NgramBlock:
    """A block of tokenized texts, each consisting of its words followed by an end token.

    A word is identified by a 64-bit hash. An n-gram is identified by its shard and a 32-bit key
    within the shard. The key collision rate is below the Bloom filter's false positive rate.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int, n_shards: int):
        terms = split_terms(texts, WHITE_SPACE)
        vocabulary = [*terms.vocabulary.cast(pa.binary()).to_pylist(), _END_TOKEN]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self.words, inverse = np.unique(hashes, return_inverse=True)
        self._end = inverse[-1]
        word_ids = inverse.astype(np.int32)[terms.codes]
        self.tokens = np.insert(word_ids, np.cumsum(terms.lengths), self._end)
        self.lengths = terms.lengths + 1
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._order, self._n_shards = order, n_shards

    @cached_property
    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        keys = [self._keys(hashes[is_valid]) for hashes, is_valid in self._by_order()]
        return np.unique(np.concatenate(keys), return_counts=True)

    @property
    def ngrams(self) -> np.ndarray:
        """The keys of the distinct n-grams of all orders, sorted by shard."""
        return self._distinct[0].astype("<u4")

    @property
    def ngram_counts(self) -> np.ndarray:
        """The occurrence count for each key in ``ngrams``."""
        return self._distinct[1]

    def by_shard(self) -> Iterator[tuple[int, slice, slice]]:
        """Yield each non-empty shard with its slices of ``words`` and ``ngrams``."""
        shard_ids = _assign_shards(self.words, self._n_shards), self._distinct[0] >> 32
        word_slices, ngram_slices = (
            {int(ids[run.start]): run for run in iter_run_slices(ids)}
            for ids in shard_ids
        )
        for shard in sorted(word_slices.keys() | ngram_slices.keys()):
            yield shard, word_slices.get(shard, slice(0)), ngram_slices.get(
                shard, slice(0)
            )

    def sum_per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, self._starts)

    def probabilities(
        self, levels: np.ndarray, unigram_mass: float, pseudo_count: float, prior: float
    ) -> np.ndarray:
        """Return each token's conditional probability, using the ``levels`` of ``ngrams``.

        Each order uses the next lower order as its Dirichlet prior. An n-gram's frequency is capped
        at that of its prefix and suffix, which corrects most Bloom filter false positives.
        """

        def lookup_levels(hashes: np.ndarray) -> np.ndarray:
            keys, inverse = np.unique(self._keys(hashes), return_inverse=True)
            return levels[np.searchsorted(self._distinct[0], keys)][inverse]

        word_levels = lookup_levels(self.words)
        ngram_levels = word_levels[self.tokens]
        probs = np.minimum(
            (expected_counts(ngram_levels) + pseudo_count) / unigram_mass, 1.0
        )
        for hashes, is_valid in self._by_order(first=2):
            context_levels = self._before(ngram_levels, word_levels[self._end])
            ngram_levels = np.minimum(
                lookup_levels(hashes), np.minimum(context_levels, ngram_levels)
            )
            smoothed_counts = expected_counts(ngram_levels) + prior * probs
            np.divide(
                smoothed_counts,
                expected_counts(context_levels) + prior,
                out=probs,
                where=is_valid,
            )
        return probs

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return _assign_shards(hashes, self._n_shards) << 32 | hashes & 0xFFFFFFFF

    def _before(self, token_values: np.ndarray, fill_value: object) -> np.ndarray:
        shifted = np.roll(token_values, 1)
        shifted[self._starts] = fill_value
        return shifted

    def _by_order(self, first: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield hashes of the n-grams ending at each token and an in-bounds mask."""
        hashes = unigrams = self.words[self.tokens]
        is_valid = np.ones(len(unigrams), np.bool_)
        for order in range(1, self._order + 1):
            if order > 1:
                hashes = mix64(
                    mix64(self._before(hashes, self.words[self._end])) + unigrams
                )
                is_valid = self._before(is_valid, order == 2)
            if order >= first:
                yield hashes, is_valid
