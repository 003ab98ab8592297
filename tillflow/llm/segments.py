"""Per-set pigeonhole filter for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by the bit length of their size. Each band hash-partitions the shingle
universe into its own number of segments. If two sets differ in at most ``d`` shingles and ``d + 1``
units are allocated to the segments, then they are equal in some segment with one unit, or differ by
at most one shingle in some segment with two. A pair is compared in the band of its smaller set.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

Shingle = tuple[bytes, ...]

# Constants from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity, in percent, for a match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, words: list[bytes]) -> list[Shingle]:
        """Return the shingles in order, with duplicates. Too few words form one short shingle."""
        return list(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return one hash per distinct shingle, even if hashes collide. Needs at least one word."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(1, len(words) - self.shingle_words + 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, len(words) - n_shingles + 1):
            hashes = hashes * _STEP + word_hashes[offset : offset + n_shingles]
        sorted_hashes = np.sort(hashes)
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if len(duplicates):
            is_duplicate = (
                duplicates.take(np.searchsorted(duplicates, hashes), mode="clip")
                == hashes
            )
            duplicate_indices = np.flatnonzero(is_duplicate).tolist()
            index_by_shingle = {
                tuple(words[i : i + self.shingle_words]): i for i in duplicate_indices
            }
            hashes = np.concatenate(
                [hashes[~is_duplicate], hashes[list(index_by_shingle.values())]]
            )
        return _mix_bits(hashes)

    def max_distance(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> range:
        """Return the bands in which a set may find a match. The last is its own size band."""
        min_match_size = -(-size * self.percent // 100)
        return (
            range(min_match_size.bit_length(), size.bit_length() + 1)
            if size
            else range(0)
        )

    def reach(self, size: int, band: int) -> int:
        """Return the maximum distance from a set to a match of any size compared in ``band``."""
        is_own_band = band == size.bit_length()
        return self.max_distance(
            size, size * 100 // self.percent if is_own_band else (1 << band) - 1
        )

    def units_to_probe(self, size: int, band: int) -> int:
        """Return the units needed to find all matches of equal or smaller size in ``band``."""
        return self.max_distance(size, min(size, (1 << band) - 1)) + 1

    def segment_count(self, band: int) -> int:
        """Return 25% more segments than the band's largest set needs, so it can skip common ones."""
        return 5 * (1 << band) * (100 - self.percent) // (4 * self.percent) + 4

    def partition(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index of each shingle and the sum of the hashes in each segment."""
        n_segments = self.segment_count(band)
        segments = ((hashes >> 32) * n_segments >> 32).astype(np.intp)
        sums = np.zeros(n_segments, np.uint64)
        np.add.at(sums, segments, hashes)
        return segments, sums


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def empty_signatures(band: int, segments: np.ndarray) -> np.ndarray:
    """Return each segment's signature when empty. Adding a subset's hashes gives its signature."""
    return _mix_bits(segments.astype(np.uint64) * 64 + band)


def allocate_units(
    equal_costs: np.ndarray, neighbour_costs: np.ndarray, units: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 units to each segment, taking the cheapest available unit first.

    A segment's first unit costs the number of sets that match it exactly. Its second is available
    only after the first, and costs the number of sets that differ by one shingle in that segment.
    """
    unit_costs = np.concatenate([equal_costs, np.maximum(equal_costs, neighbour_costs)])
    selected = np.argsort(unit_costs, kind="stable")[:units]
    return np.bincount(selected % len(equal_costs), minlength=len(equal_costs))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
