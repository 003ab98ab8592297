"""SentencePiece text normalization that tracks the source offset of each output byte."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class AlignedText(NamedTuple):
    """Normalized UTF-8 text. ``origins`` holds each byte's source offset, plus the end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled replacement rules, with ``protected`` symbols exempt from replacement.

    The binary layout is the size of a double-array trie, the trie's 32-bit units, and the
    null-terminated replacement strings. An empty map replaces nothing.
    """

    def __init__(self, charsmap: bytes, protected: Iterable[bytes] = ()):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack each unit's bit fields: byte label, child offset, end-of-rule flag, leaf value.
        self._labels = units & 0x800000FF
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) != 0
        self._values = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]
        pattern = b"|".join(map(re.escape, sorted(protected, key=len, reverse=True)))
        self._protected = re.compile(b"(?=(%s))" % pattern) if pattern else None

    def matches(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for each non-overlapping leftmost-longest match."""
        longest = self._longest_rules(source) if len(self._labels) else {}
        if self._protected:
            longest |= {
                m.start(): (m.end(1), m[1]) for m in self._protected.finditer(source)
            }
        pos = 0
        for start in sorted(longest):
            if start >= pos:
                pos, replacement = longest[start]
                yield start, pos, replacement

    def _longest_rules(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        """Find the longest rule at each character with a vectorized, byte-wise trie traversal."""
        data = np.frombuffer(source + b"\xff", np.uint8)
        starts = np.flatnonzero((data[:-1] & 0xC0) != 0x80)
        nodes = np.full(len(starts), self._jumps[0])
        longest, depth = {}, 0
        while len(starts):
            byte = data[starts + depth]
            has_child = self._labels[nodes ^ byte] == byte
            starts = starts[has_child]
            children = (nodes ^ byte)[has_child]
            nodes = children ^ self._jumps[children]
            depth = depth + 1
            is_match = self._ends_rule[children]
            for start, offset in zip(
                starts[is_match].tolist(), self._values[nodes[is_match]].tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                longest[start] = (start + depth, replacement)
        return longest


@dataclass(frozen=True)
class Normalizer:
    """Normalizes text before segmentation. ``SPACE_MARK`` is emitted as a plain space."""

    character_map: CharacterMap
    adds_space: bool
    space_goes_last: bool
    squeezes_spaces: bool

    def normalize(self, source: bytes) -> AlignedText:
        """Normalize ``source``. All bytes of a character or replacement map to its start offset."""
        text, origins = self._replaced(source)
        if self.squeezes_spaces:
            is_space = np.frombuffer(b" " + text + b".", np.uint8) == _SPACE
            text, origins = _drop_bytes(text, origins, is_space[1:] & is_space[:-1])
        if not source or not text and self._is_blank(source):
            return AlignedText(b"", origins[-1:])
        if SPACE_MARK in text:
            text = text.replace(SPACE_MARK, b" \xff\xff")
            text, origins = _drop_bytes(
                text, origins, np.frombuffer(text + b".", np.uint8) == 0xFF
            )
        if self.adds_space and not self.space_goes_last:
            start = self._first_not_space(source) if self.squeezes_spaces else 0
            text = b" " + text
            origins = np.concatenate([np.array([start], np.int32), origins])
        if self.squeezes_spaces:
            text = text.rstrip(b" ")
            origins = origins[: len(text) + 1]
        if self.adds_space and self.space_goes_last:
            text = text + b" "
            origins = np.concatenate([origins, origins[-1:]])
        return AlignedText(text, origins)

    def _replaced(self, source: bytes) -> AlignedText:
        starts = np.arange(len(source) + 1, dtype=np.int32)
        if not source.isascii():
            continuation_idx = np.flatnonzero(
                (np.frombuffer(source, np.uint8) & 0xC0) == 0x80
            )
            for _ in range(3):
                starts[continuation_idx] = starts[continuation_idx - 1]
        parts, origins, pos = [], [], 0
        for start, end, replacement in self.character_map.matches(source):
            parts += [source[pos:start], replacement]
            origins += [starts[pos:start], np.full(len(replacement), start, np.int32)]
            pos = end
        return AlignedText(
            b"".join([*parts, source[pos:]]), np.concatenate([*origins, starts[pos:]])
        )

    def _is_blank(self, source: bytes) -> bool:
        return self.squeezes_spaces and self._first_not_space(source) == len(source)

    def _first_not_space(self, source: bytes) -> int:
        """Return the offset after any leading spaces or characters that normalize to a space."""
        pos = 0
        for start, end, replacement in self.character_map.matches(source):
            if replacement != b" " or source[pos:start].strip(b" "):
                break
            pos = end
        return len(source) - len(source[pos:].lstrip(b" "))


def _drop_bytes(text: bytes, origins: np.ndarray, drop_mask: np.ndarray) -> AlignedText:
    return AlignedText(
        np.frombuffer(text, np.uint8)[~drop_mask[:-1]].tobytes(), origins[~drop_mask]
    )
