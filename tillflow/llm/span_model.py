"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A line is split into entities, each scored by the features of its whole span, and single tokens
outside any entity, which score zero. Each pair of adjacent labels adds a transition score.
"""

import heapq
import random
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, count, groupby
from typing import NamedTuple

import numpy as np

from tillflow.llm.pii_patterns import KINDS, Span
from tillflow.llm.span_features import (
    Lattice,
    FeatureGroup,
    distinct,
    length_feature_hashes,
)

# Entity labels are indices into KINDS; the outside label comes after them.
OUTSIDE_LABEL = len(KINDS)

_TOKENS_PER_STEP = 1 << 17
_CHARS_PER_LATTICE = 1 << 19
_INDEX_BITS = 20
_EXAMPLES_PER_UPDATE = 50
# A feature absent from all gold entities must occur in this many candidates to get weights.
_MIN_FEATURE_COUNT = 8
# Few segments are entities, so training starts from roughly these log odds.
_PRIOR = -7.0


class Example(NamedTuple):
    """A text annotated with all of its entity spans, which do not overlap."""

    text: str
    spans: Sequence[Span]


class Segment(NamedTuple):
    """An inclusive token range with a label and its score."""

    first: int
    last: int
    label: int
    score: float


@dataclass
class SpanModel:
    """A CRF with a ``weights`` row for each of the sorted ``features`` and a zero row for unknown ones."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], epochs: int = 4, learning_rate: float = 0.5
    ) -> "SpanModel":
        """Maximise the conditional likelihood of the examples' segmentations with AdaGrad."""
        examples, batch_size = (
            random.Random(0).sample(examples, len(examples)),
            _EXAMPLES_PER_UPDATE,
        )
        # A Batch takes hundreds of times the memory of its text, so rebuild it on each use.
        minibatches = [
            examples[start : start + batch_size]
            for start in range(0, len(examples), batch_size)
        ]
        features = _select_features(map(Batch, minibatches))
        weights = np.zeros((len(features) + 1, OUTSIDE_LABEL))
        transitions = np.zeros((OUTSIDE_LABEL + 1,) * 2)
        model = cls(features, weights, transitions)
        weights[model.rows_of(length_feature_hashes())] = _PRIOR
        weights[-1] = 0
        weight_sq_sums = np.full_like(weights, 0.1)
        transition_sq_sums = np.full_like(transitions, 0.1)
        for batch in map(Batch, minibatches * epochs):
            rows, weight_grads, transition_grads = batch.gradient(model)
            weight_sq_sums[rows] += weight_grads**2
            weights[rows] += (
                learning_rate * weight_grads / np.sqrt(weight_sq_sums[rows])
            )
            transition_sq_sums += transition_grads**2
            transitions += (
                learning_rate * transition_grads / np.sqrt(transition_sq_sums)
            )
        return model

    def find(self, text: str) -> list[Span]:
        """Return the entity spans in the highest-scoring segmentation of ``text``."""
        return self.find_in_each([text])[0]

    def find_in_each(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of each text. Much faster than calling ``find`` on each one."""
        joined = "\n".join(texts)
        spans = [[] for _ in texts]
        begin = 0
        offsets = [0, *accumulate(len(text) + 1 for text in texts)]
        while begin < len(joined):
            stop = _find_line_end(joined, begin + _CHARS_PER_LATTICE)
            for kind, start, end in self._decode(Lattice(joined[begin:stop])):
                text_index = bisect_right(offsets, begin + start) - 1
                shift = begin - offsets[text_index]
                spans[text_index].append(Span(kind, start + shift, end + shift))
            begin = stop + 1
        return spans

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the ``weights`` row index for each feature hash."""
        rows = self._first_rows.take(
            (keys >> np.uint64(64 - _INDEX_BITS)).view(np.int64)
        )
        needs_search = self.features.take(rows, mode="clip") < keys
        rows[needs_search] = np.searchsorted(self.features, keys[needs_search])
        return np.where(
            self.features.take(rows, mode="clip") == keys, rows, len(self.features)
        )

    def best_path(self, segments: Iterator[Segment]) -> list[Segment]:
        """Run Viterbi search over ``segments``, which must be sorted by first token."""
        transitions = self.transitions.tolist()
        tiebreaker = count()
        # Track the best path in the outside state, the best path per label that ends just before the
        # current token, and a heap of paths that end later. A path is (score, label, backpointers).
        outside = (0.0, OUTSIDE_LABEL, None)
        adjacent = {}
        pending = []
        position = None
        for segment in segments:
            if segment.first != position:
                position = segment.first
                ended = list(adjacent.values())
                adjacent = {}
                while pending and pending[0][0] < position:
                    last, _, path = heapq.heappop(pending)
                    if last < position - 1:
                        ended.append(path)
                    elif path[1] not in adjacent or path[0] > adjacent[path[1]][0]:
                        adjacent[path[1]] = path
                outside = _best_transition(
                    [outside, *ended], OUTSIDE_LABEL, transitions
                )
            score, label, backpointers = _best_transition(
                [outside, *adjacent.values()], segment.label, transitions
            )
            path = (score + segment.score, label, (segment, backpointers))
            heapq.heappush(pending, (segment.last, next(tiebreaker), path))

        remaining = (path for _, _, path in pending)
        _, _, backpointers = _best_transition(
            [outside, *adjacent.values(), *remaining], OUTSIDE_LABEL, transitions
        )
        best_segments = []
        while backpointers:
            segment, backpointers = backpointers
            best_segments.append(segment)
        return best_segments[::-1]

    @cached_property
    def _first_rows(self) -> np.ndarray:
        """Index from the leading bits of a hash to its search start position in ``features``."""
        prefixes = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << np.uint64(
            64 - _INDEX_BITS
        )
        return np.searchsorted(self.features, prefixes).astype(np.int32)

    def _decode(self, lattice: Lattice) -> Iterator[Span]:
        line_ids = np.cumsum(lattice.is_break)
        for _, segments in groupby(
            self._promising(lattice), lambda segment: line_ids[segment.first]
        ):
            for first, last, label, _ in self.best_path(segments):
                yield Span(
                    KINDS[label], int(lattice.starts[first]), int(lattice.ends[last])
                )

    def _promising(self, lattice: Lattice) -> Iterator[Segment]:
        """Yield segments, pruning those that cannot outscore outside tokens in any context."""
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
            transitions - transitions[OUTSIDE_LABEL]
        ).max(axis=1)
        for begin in range(0, len(lattice), _TOKENS_PER_STEP):
            stop = min(begin + _TOKENS_PER_STEP, len(lattice))
            yield from sorted(
                self._scoring_above(-max_gain[:OUTSIDE_LABEL], lattice, begin, stop)
            )

    def _scoring_above(
        self, thresholds: np.ndarray, lattice: Lattice, begin: int, stop: int
    ) -> Iterator[Segment]:
        """Yield segments that start in ``[begin, stop)`` and score above their label's threshold."""
        start_scores = [
            (group.variants, self._scores(group))
            for group in lattice.openings(begin, stop)
        ]
        end_scores = [
            (group.variants, self._scores(group))
            for group in lattice.closings(begin, stop)
        ]
        max_start_score = sum(
            _max_scores(scores)[variants] for variants, scores in start_scores
        )
        max_end_score = sum(
            _max_scores(scores)[variants] for variants, scores in end_scores
        )
        for end_offset, (pattern, in_line) in enumerate(lattice.forms(begin, stop)):
            pattern_scores = self._scores(pattern)
            # The sum of each feature group's maximum score is an upper bound for every label.
            bound = np.where(
                in_line, _max_scores(pattern_scores - thresholds), -np.inf
            )[pattern.variants]
            candidates = np.flatnonzero(
                bound + max_start_score + max_end_score[end_offset:][: len(bound)] > 0
            )
            totals = pattern_scores[pattern.variants[candidates]]
            totals += sum(
                scores[variants[candidates]] for variants, scores in start_scores
            )
            totals += sum(
                scores[variants[candidates + end_offset]]
                for variants, scores in end_scores
            )
            indices, labels = np.nonzero(totals > thresholds)
            first = begin + candidates[indices]
            columns = (first, first + end_offset, labels, totals[indices, labels])
            yield from map(Segment, *(column.tolist() for column in columns))

    def _scores(self, group: FeatureGroup) -> np.ndarray:
        """Return a feature group's score contribution for each variant and label."""
        return _sum_feature_weights(self.weights, self.rows_of(group.keys))


class Batch:
    """A minibatch of examples as one lattice, with gold labels for its candidate segments."""

    def __init__(self, examples: Sequence[Example]):
        lattice = Lattice("\n".join(example.text for example in examples))
        self.first, self.last, groups = lattice.candidates()
        keys = np.concatenate([group.keys.ravel() for group in groups])
        self._key_places, unique_indices = distinct(keys)
        self.keys = keys[unique_indices]
        # Replace each group's feature hashes with indices into the deduplicated keys.
        chunks = np.split(
            self._key_places, np.cumsum([group.keys.size for group in groups])
        )
        self._parts = [
            FeatureGroup(group.variants, chunk.reshape(group.keys.shape))
            for group, chunk in zip(groups, chunks)
        ]
        self._is_break = lattice.is_break
        positions = np.arange(len(lattice))
        line_starts = np.where(np.roll(lattice.is_break, 1), positions, 0)
        timesteps = positions - np.maximum.accumulate(line_starts)
        # Vectorise across lines: a step holds the tokens and segments that start at one in-line position.
        self._steps = [
            (
                np.flatnonzero(timesteps == timestep),
                np.flatnonzero(timesteps[self.first] == timestep),
            )
            for timestep in range(timesteps.max() + 1)
        ]

        self._true_segments = np.zeros((len(self.first), OUTSIDE_LABEL), np.int8)
        from_labels, to_labels = np.full((2, len(lattice) + 1), OUTSIDE_LABEL)
        starts = lattice.starts[self.first]
        ends = lattice.ends[self.last]
        offset = 0
        for text, spans in examples:
            for kind, start, end in spans:
                is_match = (starts == offset + start) & (ends == offset + end)
                self._true_segments[is_match, KINDS.index(kind)] = 1
                to_labels[self.first[is_match]] = from_labels[
                    self.last[is_match] + 1
                ] = KINDS.index(kind)
            offset += len(text) + 1
        self._true_moves = np.zeros((OUTSIDE_LABEL + 1,) * 2)
        np.add.at(self._true_moves, (from_labels, to_labels), 1)

    def key_counts(self) -> np.ndarray:
        """Count the segments that have each feature in ``keys``."""
        return self._sums_by_key(np.ones(len(self.first)))

    def true_keys(self) -> np.ndarray:
        """Return the feature hashes of the gold entities."""
        is_gold = self._true_segments.any(axis=1)
        return self.keys[
            np.vstack(
                [group.keys[:, group.variants[is_gold]] for group in self._parts]
            ).T
        ]

    def gradient(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient as (weight rows, weight gradients, transition gradients)."""
        rows = model.rows_of(self.keys)
        weights = model.weights[rows]
        scores = sum(
            _sum_feature_weights(weights, group.keys).take(group.variants, 0)
            for group in self._parts
        )
        marginals, expected_transitions = self.expectations(scores, model.transitions)
        weight_grads = [
            self._sums_by_key(error)
            for error in (self._true_segments - marginals).T.copy()
        ]
        transition_grads = self._true_moves - expected_transitions
        transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        known = np.flatnonzero(rows < len(model.features))
        return (
            rows[known],
            np.transpose([grad[known] for grad in weight_grads]),
            transition_grads,
        )

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute labelled segment marginals and expected transition counts with forward-backward."""
        # Log weights by token and label. Forward (alpha): paths up to the token that end with the label
        # or transition into it. Backward (beta): paths from the token that start with it or follow it.
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, len(self._is_break) + 1, OUTSIDE_LABEL + 1), -np.inf
        )
        for timestep, (tokens, segments) in enumerate(self._steps):
            alpha_end[tokens, OUTSIDE_LABEL] = (
                alpha_start[tokens - 1, OUTSIDE_LABEL] if timestep else 0
            )
            alpha_start[tokens] = _log_matmul(alpha_end[tokens], transitions)
            prefix_scores = (
                alpha_start[self.first[segments], :OUTSIDE_LABEL] + scores[segments]
            )
            targets = self.last[segments] + 1, slice(OUTSIDE_LABEL)
            alpha_end[targets] = np.logaddexp(alpha_end[targets], prefix_scores)
        for tokens, segments in reversed(self._steps):
            at_end = self._is_break[tokens]
            log_z = alpha_start[tokens, OUTSIDE_LABEL]
            beta_start[tokens, OUTSIDE_LABEL] = np.where(
                at_end, -log_z, beta_end[tokens + 1, OUTSIDE_LABEL]
            )
            suffix_scores = (
                scores[segments] + beta_end[self.last[segments] + 1, :OUTSIDE_LABEL]
            )
            first_tokens, group_starts = np.unique(
                self.first[segments], return_index=True
            )
            beta_start[first_tokens, :OUTSIDE_LABEL] = _segmented_logsumexp(
                suffix_scores, group_starts
            )
            beta_end[tokens] = _log_matmul(beta_start[tokens], transitions.T)

        log_marginals = (
            alpha_start[self.first, :OUTSIDE_LABEL]
            + scores
            + beta_end[self.last + 1, :OUTSIDE_LABEL]
        )
        scale = alpha_end[:-1].max(axis=1, keepdims=True)
        pair_weights = np.exp(alpha_end[:-1] - scale).T @ np.exp(
            beta_start[:-1] + scale
        )
        return np.exp(log_marginals), pair_weights * np.exp(transitions)

    def _sums_by_key(self, values: np.ndarray) -> np.ndarray:
        """For each feature in ``keys``, sum ``values`` over the segments that have it."""
        sums = []
        for variants, key_indices in self._parts:
            sums += [np.bincount(variants, values, key_indices.shape[1])] * len(
                key_indices
            )
        return np.bincount(self._key_places, np.concatenate(sums))


def _select_features(batches: Iterator[Batch]) -> np.ndarray:
    """Return the sorted hashes of features that are frequent or occur in a gold entity."""
    seen = np.empty(0, np.uint64)
    totals = np.empty(0, np.min_scalar_type(_MIN_FEATURE_COUNT))
    for batch in batches:
        order = np.argsort(batch.keys)
        keys = batch.keys[order]
        counts = batch.key_counts()[order]
        indices = np.searchsorted(seen, keys)
        is_new = indices == np.searchsorted(seen, keys, side="right")
        seen = np.insert(seen, indices[is_new], keys[is_new])
        totals = np.insert(totals, indices[is_new], 0)
        indices = np.searchsorted(seen, keys)
        # Cap counts at the threshold, since only reaching it matters.
        totals[indices] = np.minimum(totals[indices] + counts, _MIN_FEATURE_COUNT)
        totals[np.searchsorted(seen, batch.true_keys())] = _MIN_FEATURE_COUNT
    return seen[totals == _MIN_FEATURE_COUNT]


def _sum_feature_weights(
    weights: np.ndarray, rows_by_feature: np.ndarray
) -> np.ndarray:
    scores = np.zeros((rows_by_feature.shape[1], OUTSIDE_LABEL))
    for rows in rows_by_feature:
        scores += weights.take(rows, axis=0)
    return scores


def _max_scores(scores: np.ndarray) -> np.ndarray:
    # Several times faster than max(axis=1) on rows this short.
    return reduce(np.maximum, scores.T)


def _segmented_logsumexp(log_values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    scale = np.maximum.reduceat(log_values, starts)
    scaled = np.exp(
        log_values - np.repeat(scale, np.diff(starts, append=len(log_values)), axis=0)
    )
    return np.log(np.add.reduceat(scaled, starts)) + scale


def _log_matmul(log_values: np.ndarray, log_matrix: np.ndarray) -> np.ndarray:
    scale = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - scale) @ np.exp(log_matrix)) + scale


def _best_transition(
    paths: list[tuple], label: int, transitions: list[list[float]]
) -> tuple:
    extended = (
        (score + transitions[prev_label][label], label, backpointers)
        for score, prev_label, backpointers in paths
    )
    return max(extended, key=lambda path: path[0])


def _find_line_end(text: str, position: int) -> int:
    end = text.find("\n", position)
    return len(text) if end < 0 else end
