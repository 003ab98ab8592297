"""Candidate segment generation and segment-level feature extraction.

A token is a run of letters and digits, or any other visible character. Every run of up to
``MAX_TOKENS`` tokens within a line is a candidate. Its features are split into groups that many
candidates share: start boundary, end boundary and span pattern. The word lists below only provide
features.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillflow.llm.pii_patterns import BASE_KINDS, base_spans

MAX_TOKENS = 16

# Gazetteers of entity words and context cues in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Frau Mme Monsieur Madame Sr Sra Señor Señora".split()
GIVEN_NAMES = """
    Ahmed Alejandro Alice Amanda Andrew Anthony Barbara Brian Camille Carmen Catherine Charlotte
    Christopher Daniel David Diego Elizabeth Emily Emma Fatima Francisco François George Isabel
    Jacques James Javier Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Katharina Kevin
    Klaus Laura Linda Lisa Lucía Lukas Manuel Margaret Maria María Mary Matthew Michael Miguel
    Mohammed Monika Nathalie Nicolas Olivia Pablo Patricia Paul Philippe Pierre Priya Richard Robert
    Sabine Sarah Sophie Stefan Steven Susan Sylvie Thomas Ursula William Wolfgang Yuki
""".split()
MONTHS = """
    January February March April May June July August September October November December
""".split()
STREETS = (
    "Street Road Avenue Lane Drive Boulevard Straße Weg Platz Rue Calle Avenida".split()
)
CUES = {
    "birth": "born birth birthday birthdate dob geboren geburtsdatum naissance nacimiento nacido",
    "call": "phone tel telephone mobile cell call fax telefon téléphone teléfono móvil",
    "identity": "ssn passport security tax insurance ausweis passeport pasaporte dni",
    "bank": "iban account konto compte cuenta",
    "secret": "password passwd pwd token secret key apikey bearer passwort contraseña",
    "name": "dear hi hello thanks regards sincerely signed name author liebe lieber cher hola",
}

_CLASSES = {
    **dict.fromkeys(TITLES, "title"),
    **dict.fromkeys(GIVEN_NAMES, "given name"),
    **dict.fromkeys(MONTHS, "month"),
    **dict.fromkeys([*STREETS, "rue", "calle"], "street"),
    **{word: word.lower() for word in ("at", "dot", "AT", "DOT")},
    **dict.fromkeys(["com", "org", "net", "edu"], "domain"),
}
# Bit flags for patterns that occur at any position in a segment.
_AT, _DOT, _TWO_PLAIN_WORDS = 1, 2, 4
_CUE_NUMBERS = {
    word: cue_id
    for cue_id, words in enumerate(CUES.values(), 1)
    for word in words.split()
}
_CUE_DISTANCE = 4
_LONG_TOKEN_CHARS = 16
_PREFIX_LENGTH = 4
_PRIME = np.uint64(0x9E3779B97F4A7C55)
_PRIME_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_MARGIN = 2


class FeatureGroup(NamedTuple):
    """Dictionary-encoded features: a variant id per segment and a hash per (feature, variant)."""

    variants: np.ndarray
    keys: np.ndarray


class Lattice:
    """The tokens and candidate segments of a text, with a newline token after each line."""

    def __init__(self, text: str):
        tokens = _Tokens("\n" * _MARGIN + text + "\n" * _MARGIN)
        self.starts = tokens.starts - _MARGIN
        self.ends = tokens.ends - _MARGIN
        self.is_break = tokens.initials == ord("\n")
        self._is_word = tokens.is_word
        self._word, self._shape, self._fine, self._digits, cues = (
            _extract_token_attributes(tokens)
        )

        self._glued = self.starts == np.roll(self.ends, 1)
        is_at = (tokens.initials == ord("@")) | (self._shape == _hash("at"))
        is_dot = self._shape == _hash("dot")
        is_plain = self._is_word & ~is_at & ~is_dot
        self._marks = (
            _AT * is_at
            + _DOT * is_dot
            + _TWO_PLAIN_WORDS * (is_plain & np.roll(is_plain, 1))
        )
        positions = np.arange(len(self))
        last_cue = np.maximum.accumulate(
            np.where((cues > 0) | self.is_break, positions, 0)
        )
        self._cue = np.where(positions - last_cue < _CUE_DISTANCE, cues[last_cue], 0)
        self._checked_extra, self._checked_kind = np.zeros((2, len(self)), np.int32)
        for span in base_spans(text):
            first = np.searchsorted(self.starts, span.start)
            last = np.searchsorted(self.ends, span.end)
            if self.ends[last] == span.end:
                self._checked_extra[first] = last - first
                self._checked_kind[first] = 1 + BASE_KINDS.index(span.kind)

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self) -> tuple[np.ndarray, np.ndarray, list[FeatureGroup]]:
        """Return the first token indices, last token indices and features of all segments, in order."""
        patterns, in_line = zip(*self.forms(0, len(self)))
        offsets = np.cumsum([0, *map(len, in_line[:-1])])
        variant_grid = (
            np.column_stack([pattern.variants for pattern in patterns]) + offsets
        )
        first, end_offset = np.nonzero(np.concatenate(in_line)[variant_grid])
        groups = [
            FeatureGroup(
                variant_grid[first, end_offset],
                np.hstack([pattern.keys for pattern in patterns]),
            )
        ]
        for boundary_fn, tokens in (
            (self.openings, first),
            (self.closings, first + end_offset),
        ):
            groups += [
                FeatureGroup(variants[tokens], keys)
                for variants, keys in boundary_fn(0, len(self))
            ]
        return first, first + end_offset, groups

    def openings(self, begin: int, stop: int) -> list[FeatureGroup]:
        """Return start-boundary features for each token in ``[begin, stop)``."""
        first = np.arange(begin, stop)
        shape = self._shape[first]
        prev_word = self._word[first - 1]
        cue = self._cue[first - 1]
        left_context = (self._shape[first - 1], self._glued[first])
        in_line = ~self.is_break[first - 1]
        context = (
            left_context,
            (
                *left_context,
                self._glued[first - 1] & in_line,
                self._is_word[first - 2] & in_line,
            ),
            (*left_context, shape),
            (*left_context, cue, self._fine[first]),
            (cue,),
        )
        return _parts(
            100, context, ((prev_word,), (prev_word, shape)), ((self._word[first],),)
        )

    def closings(self, begin: int, stop: int) -> list[FeatureGroup]:
        """Return end-boundary features for each token in ``[begin, stop + MAX_TOKENS)``."""
        tokens = self._reach(begin, stop + 2)
        last = tokens[:-2]
        next_token = tokens[1:-1]
        after_next = tokens[2:]
        shape = self._shape[last]
        next_word = self._word[next_token]
        right_context = (self._shape[next_token], self._glued[next_token])
        in_line = ~self.is_break[next_token]
        context = (
            right_context,
            (
                *right_context,
                self._glued[after_next] & in_line,
                self._is_word[after_next] & in_line,
            ),
            (*right_context, shape),
        )
        return _parts(200, context, ((next_word,), (next_word, shape)))

    def forms(self, begin: int, stop: int) -> Iterator[tuple[FeatureGroup, np.ndarray]]:
        """Yield span-pattern features for segments starting in ``[begin, stop)``, one length at a time.

        Each group comes with a mask of the variants that stay within one line.
        """
        tokens = self._reach(begin, stop)
        n_starts = stop - begin
        token_attrs = (self._fine[tokens], self._glued[tokens], self._digits[tokens])
        token_types, type_indices = distinct(_combine_hashes(0, token_attrs))
        # The patterns form a trie, with a root for each cue and an edge for each additional token.
        variants = self._cue[tokens[:n_starts] - 1]
        cue = np.arange(len(CUES) + 1)
        coarse_shape, fine_shape, n_digits = np.zeros((3, len(cue)), np.uint64)
        in_line = np.ones(len(cue), bool)
        flags = np.zeros_like(cue)
        for end_offset in range(MAX_TOKENS):
            base_kind = self._checked_kind[begin:stop] * (
                self._checked_extra[begin:stop] == end_offset
            )
            edges = (
                variants * len(type_indices)
                + token_types[end_offset : end_offset + n_starts]
            )
            children, indices = distinct(
                edges + base_kind * np.int64(len(cue) * len(type_indices))
            )
            parents = variants[indices]
            variants = children
            last = tokens[indices + end_offset]
            is_adjacent = self._glued[last] & (end_offset > 0)
            coarse_shape = (
                coarse_shape[parents] + self._shape[last] + is_adjacent
            ) * _PRIME
            fine_shape = (fine_shape[parents] + self._fine[last] + is_adjacent) * _PRIME
            n_digits = n_digits[parents] + self._digits[last]
            in_line = in_line[parents] & ~self.is_break[last]
            flags = flags[parents] | (
                self._marks[last] & (~0 if end_offset else ~_TWO_PLAIN_WORDS)
            )
            cue, base_kind = cue[parents], base_kind[indices]
            end_offsets = np.full(len(indices), end_offset)
            features = (
                (end_offsets,),
                (coarse_shape,),
                (fine_shape,),
                (n_digits,),
                (coarse_shape, base_kind),
                (base_kind,),
                (self._fine[begin + indices], end_offsets > 0),
                (self._fine[last], end_offsets > 0),
                (cue, coarse_shape),
                (cue, n_digits),
                (flags,),
                (flags, self._shape[begin + indices], self._shape[last]),
            )
            keys = np.array(
                [_combine_hashes(*feature) for feature in enumerate(features)]
            )
            yield FeatureGroup(variants, keys), in_line

    def _reach(self, begin: int, stop: int) -> np.ndarray:
        return np.minimum(np.arange(begin, stop + MAX_TOKENS), len(self) - 1)


def length_feature_hashes() -> np.ndarray:
    """Return the hashes of the segment length features. Every segment has exactly one of them."""
    return _combine_hashes(0, (np.arange(MAX_TOKENS),))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``. Return each key's code and the index of one occurrence per code."""
    if (table_size := int(keys.max()) + 1) < 32 * len(keys):
        # For small keys, a direct-address table is faster than hashing.
        is_present = np.zeros(table_size, bool)
        table = np.empty(table_size, np.int32)
        is_present[keys], table[keys] = True, np.arange(len(keys), dtype=np.int32)
        unique_keys = np.flatnonzero(is_present)
        indices = table[unique_keys].astype(np.intp)
        table[unique_keys] = np.arange(len(unique_keys))
        return table.take(keys).astype(np.intp), indices
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    indices = np.empty(len(encoded.dictionary), np.intp)
    indices[codes] = np.arange(len(keys))
    return codes, indices


def _parts(template_id: int, *feature_sets: tuple) -> list[FeatureGroup]:
    groups = []
    for features in feature_sets:
        keys = [
            _combine_hashes(*feature) for feature in enumerate(features, template_id)
        ]
        variants, indices = distinct(_combine_hashes(0, keys))
        groups.append(FeatureGroup(variants, np.array([key[indices] for key in keys])))
        template_id += len(features)
    return groups


def _combine_hashes(template_id: int, components: Sequence[np.ndarray]) -> np.ndarray:
    key = np.full(len(components[0]), _hash(str(template_id)))
    for component in components:
        key += component.astype(np.uint64, copy=False)
        key *= _PRIME
    return key


def _hash(name: str) -> np.uint64:
    return np.uint64(xxh3_64_intdigest(name))


class _Tokens:
    """The tokens of a text, including newlines. The text must start and end with whitespace."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
        in_word = _char_property_table("isalnum")[self.codes]
        is_standalone = ~(in_word | _char_property_table("isspace")[self.codes]) | (
            self.codes == ord("\n")
        )
        self.starts = np.flatnonzero(is_standalone | (in_word & ~np.roll(in_word, 1)))
        self.ends = (
            np.flatnonzero(is_standalone | (in_word & ~np.roll(in_word, -1))) + 1
        )
        self.initials, self.is_word = self.codes[self.starts], in_word[self.starts]
        self._powers = np.cumprod(np.full(len(text), _PRIME))
        self._shifts = np.cumprod(np.full(len(text), _PRIME_INVERSE))[self.starts - 1]

    def count(self, test: str) -> np.ndarray:
        """Count the characters in each token that satisfy a predicate such as ``isdigit``."""
        prefix_sums = np.cumsum(_char_property_table(test)[self.codes], dtype=np.int32)
        return prefix_sums[self.ends - 1] - prefix_sums[self.starts - 1]

    def hashes(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a polynomial hash of ``codes`` from each token's start to its offset in ``ends``."""
        prefix_sums = np.cumsum(codes.astype(np.uint64) * self._powers)
        return (prefix_sums[ends - 1] - prefix_sums[self.starts - 1]) * self._shifts


def _extract_token_attributes(tokens: _Tokens) -> tuple[np.ndarray, ...]:
    """Return each token's word hash, coarse and fine shape hashes, digit count and cue id."""
    length = tokens.ends - tokens.starts
    n_digits, n_upper, n_lower = map(tokens.count, ("isdigit", "isupper", "islower"))
    token_hash = tokens.hashes(tokens.codes, tokens.ends)
    is_upper = (n_upper > 0) & (n_lower == 0)
    word_class = _lookup_by_hash(
        token_hash, {word: _hash(name) for word, name in _CLASSES.items()}
    )
    shape_rules = (
        (word_class > 0, word_class),
        (~tokens.is_word, token_hash),
        (n_digits == length, _hash("number")),
        ((n_digits > 0) & is_upper, _hash("CODE")),
        (n_digits > 0, _hash("code")),
        (is_upper & (length == 1), _hash("initial")),
        (is_upper, _hash("CAPITALS")),
        (n_upper > 2, _hash("mIxEd")),
        (_char_property_table("isupper")[tokens.initials], _hash("Capitalised")),
    )
    shape = np.select(*zip(*shape_rules), _hash("word"))
    is_long = length >= _LONG_TOKEN_CHARS
    length_bucket = np.where(
        (n_digits == length) & (length < 20), length, np.minimum(length // 8, 4)
    )
    fine_shape = np.where(
        is_long | (n_digits > 0), _combine_hashes(0, (shape, length_bucket)), shape
    )
    # Hash only the prefix of long tokens: they rarely repeat, but API key prefixes do.
    ends = np.where(is_long, tokens.starts + _PREFIX_LENGTH, tokens.ends)
    word = np.where(
        n_digits > 0,
        fine_shape,
        tokens.hashes(_lowercase_table()[tokens.codes], ends) + fine_shape * is_long,
    )
    return (
        word,
        shape,
        fine_shape,
        n_digits.astype(np.uint64),
        _lookup_by_hash(word, _CUE_NUMBERS),
    )


def _lookup_by_hash(hashes: np.ndarray, values_by_word: dict) -> np.ndarray:
    """Map each word hash to its value, or to zero if the word is not found."""
    words = _Tokens(f" {' '.join(values_by_word)} ")
    indices = pc.index_in(hashes, pa.array(words.hashes(words.codes, words.ends)))
    return np.pad(list(values_by_word.values()), (0, 1))[
        indices.fill_null(-1).to_numpy()
    ]


@cache
def _char_property_table(test: str) -> np.ndarray:
    """Return a lookup table, indexed by code point, for a predicate such as ``isdigit``."""
    return getattr(np.char, test)(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )


@cache
def _lowercase_table() -> np.ndarray:
    """Return a lookup table from each code point to its lowercase code point."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_upper = _char_property_table("isupper")
    codes[is_upper] = [ord(chr(code).lower()[0]) for code in codes[is_upper]]
    return codes
