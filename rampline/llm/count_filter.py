"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count c is quantised to level 1 + floor(log2 c), and its key is inserted once for each level up to
that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of overestimating by d decays as the d-th power of the
false-positive rate.
"""

import numpy as np

# All bits of an entry share one 64-bit word. These settings give a false-positive rate of 1 in 200.
BITS_PER_ENTRY = 16
BITS_SET_PER_ENTRY = 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1].astype(np.uint8)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def compute_filter_bytes(n_entries: int | np.ndarray) -> int | np.ndarray:
    """Return the size in bytes of a filter whose levels sum to ``n_entries``."""
    return 8 * -(-n_entries * BITS_PER_ENTRY // 64)


def _compute_word_masks(
    keys: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key at ``level``."""
    hashes = mix64(keys.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64), masks


def build_filter(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build a serialized filter from distinct unsigned 32-bit ``keys`` and their ``levels``."""
    words = np.zeros(compute_filter_bytes(int(levels.sum())) // 8, "<u8")
    for level in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(words, *_compute_word_masks(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words.tobytes()


def probe_levels(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in a serialized filter, returning 0 for keys not found."""
    words = np.frombuffer(filter_bytes, "<u8")
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys) if filter_bytes else 0)
    for level in range(1, 64):
        if not len(active_indices):
            break
        word_indices, masks = _compute_word_masks(
            keys[active_indices], level, len(words)
        )
        active_indices = active_indices[words[word_indices] & masks == masks]
        levels[active_indices] = level
    return levels
