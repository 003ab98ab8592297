"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

Classic Re-Pair replaces only the most frequent pair in each pass. This variant replaces all
frequent pairs at once and resolves overlaps by higher frequency, so a shard needs few passes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillflow.llm.workers import to_list_array, lengths_to_offsets

# Storing a rule and its length costs as much as four symbols.
_MIN_PAIR_FREQUENCY = 4
# Stop once a pass shrinks the sequence by less than this fraction.
_MIN_COMPRESSION_GAIN = 0.02
# With more distinct ids than this, 16-bit symbols would leave too little room for rules.
_MAX_NARROW_TERMINALS = 48 << 10
_SLOT_BITS = 19
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to token ids.

    A symbol ``s < len(terminals)`` encodes the token id ``terminals[s]``. Higher symbols are
    nonterminals that encode the pairs in ``rules``, with expanded lengths in ``rule_lengths``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress ``ids`` by pair replacement until the gain is too small or symbols run out."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        symbol_dtype = (
            np.uint16 if len(terminals) <= _MAX_NARROW_TERMINALS else np.uint32
        )
        sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
        rules = np.zeros((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > _MIN_PAIR_FREQUENCY:
            prev_length = len(sequence)
            sequence, new_rules = _replace_frequent_pairs(
                sequence, first_free=len(lengths)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if len(sequence) > prev_length * (1 - _MIN_COMPRESSION_GAIN):
                break
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    def expand(self) -> np.ndarray:
        """Decompress all ids. Each symbol is expanded once, then copied to every occurrence."""
        bounds = lengths_to_offsets(self._lengths)
        expansions = self._descend(
            np.arange(len(self._lengths)), bounds[:-1], bounds[-1]
        )
        return to_list_array(expansions, bounds).take(self.sequence).values.to_numpy()

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)`` without decompressing the rest."""
        first = np.searchsorted(self._bounds, start, side="right") - 1
        last = np.searchsorted(self._bounds, stop)
        offsets = self._bounds[first:last] - start
        return self._descend(
            self.sequence[first:last].astype(np.int64), offsets, stop - start
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def _descend(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Expand ``symbols`` at their output ``offsets``, skipping ids outside ``[0, size)``."""
        ids = np.empty(size, np.uint32)
        while len(symbols):
            in_range = (offsets < size) & (offsets + self._lengths[symbols] > 0)
            symbols = symbols[in_range]
            offsets = offsets[in_range]
            is_rule = symbols >= len(self.terminals)
            ids[offsets[~is_rule]] = self.terminals[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.terminals)].T
            symbols = np.concatenate([left, right], dtype=np.int64)
            offsets = np.concatenate(
                [offsets[is_rule], offsets[is_rule] + self._lengths[left]]
            )
        return ids


def _replace_frequent_pairs(
    sequence: np.ndarray, first_free: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    pairs <<= bits
    pairs |= sequence[1:]
    frequent = _find_frequent_pairs(pairs)[: (1 << bits) - first_free]
    ranks = _lookup_pair_ranks(pairs, frequent)

    # All pairs in a run of one symbol have the same rank, so break ties towards even positions.
    priority = ranks * 2
    priority[1::2] += 1
    is_selected = ranks < len(frequent)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks.take(positions)
    is_rule = (
        np.bincount(selected_ranks, minlength=len(frequent)) >= _MIN_PAIR_FREQUENCY
    )
    should_replace = is_rule.take(selected_ranks)
    positions = positions[should_replace]
    selected_ranks = selected_ranks[should_replace]

    replaced = sequence.copy()
    replaced[positions] = (
        (first_free + np.cumsum(is_rule) - 1)
        .astype(sequence.dtype)
        .take(selected_ranks)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    rules = np.stack([frequent[is_rule] >> bits, frequent[is_rule]], axis=1).astype(
        sequence.dtype
    )
    return replaced.compress(keep_mask), rules


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur often enough for a rule, by descending frequency."""
    sorted_pairs = np.sort(pairs)
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_pairs[1:] != sorted_pairs[:-1]])
    )
    counts = np.diff(starts, append=len(sorted_pairs))
    frequent_idx = np.flatnonzero(counts >= _MIN_PAIR_FREQUENCY)
    return sorted_pairs[
        starts[frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent``, or ``len(frequent)`` if it is not found.

    On a hash collision between two frequent pairs, the rarer one is deferred to the next pass.
    """
    bits = 8 * pairs.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * pairs.dtype.type(_GOLDEN_RATIO >> (64 - bits)) >> (
            bits - _SLOT_BITS
        )

    missing_rank = len(frequent)
    hash_table = np.full(1 << _SLOT_BITS, missing_rank, np.int32)
    np.minimum.at(
        hash_table, hash_to_slots(frequent), np.arange(missing_rank, dtype=np.int32)
    )
    ranks = hash_table.take(hash_to_slots(pairs).astype(np.intp))
    is_mismatch = np.append(frequent, pairs[:1]).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.int32(missing_rank))
