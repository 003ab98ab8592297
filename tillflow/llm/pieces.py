"""SentencePiece encoding with source byte offsets for each token, and decoding.

Normalisation is done here so that the alignment to the source can be tracked. The sentencepiece
library only tokenizes, with its normaliser disabled. Token offsets are then mapped to the source.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillflow.llm.corpus import select_id_and_text
from tillflow.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from tillflow.llm.tokenizing import Tokens, WordwiseEncoder, broadcast_vocabulary
from tillflow.llm.workers import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    kept_by_worker,
    map_batches,
    encode_utf8,
)

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_USER_DEFINED, _BYTE = 4, 6
_BPE_MODEL_TYPE = 2
# Serialized normaliser spec with an empty character map, no dummy prefix and no whitespace removal.
# Appending it overrides the model's settings, because later protobuf fields take precedence.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece model that encodes batches of texts into token ids and byte offsets."""

    def __init__(self, content: bytes):
        fields = list(_fields(content))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_texts = [piece[_PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        piece_types = np.array([piece.get(_PIECE_TYPE, 0) for piece in pieces])
        if not normalizer_spec.get(_ESCAPE_SPACES, True) or b" " not in piece_texts:
            raise ValueError(
                "the model must write a space as U+2581 and have a piece for it"
            )

        user_symbols = [
            pieces[i][_PIECE_TEXT] for i in np.flatnonzero(piece_types == _USER_DEFINED)
        ]
        self.normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), user_symbols),
            adds_space=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            space_goes_last=bool(trainer_spec.get(_SPACE_AS_SUFFIX)),
            squeezes_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        self._decoder = SentencePieceProcessor(model_proto=content)
        self._cutter = SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALIZER_SPEC
        )
        self._widths = np.where(
            piece_types == _BYTE, 1, list(map(len, piece_texts))
        ).astype(np.int32)
        self._encoder = WordwiseEncoder(
            self._cut_words, _separators(piece_texts, trainer_spec)
        )

    def encode(
        self, sources: list[bytes], add_end: bool
    ) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return the token ids of ``sources`` and each token's start and end byte offsets."""
        texts, alignments = zip(*map(self.normalizer.normalize, sources))
        tokens = self._encoder.encode(pa.array(texts, pa.binary()))
        ids, offsets = tokens_with_eos = tokens.ended_with(self._cutter.eos_id())
        eos_indices = offsets[1:] - 1

        widths = self._widths.take(ids)
        unk_indices = np.flatnonzero(ids == self._cutter.unk_id())
        for row in np.unique(np.searchsorted(eos_indices, unk_indices)):
            surfaces = self._cutter.encode(texts[row].decode(), out_type=str)
            byte_lengths = [
                len(surface.encode().replace(SPACE_MARK, b" ")) for surface in surfaces
            ]
            widths[offsets[row] : eos_indices[row]] = byte_lengths
        # Give EOS a width of 1 to skip the end-of-text entry in each alignment.
        widths[eos_indices] = 1
        starts = np.concatenate(alignments).take(lengths_to_offsets(widths)[:-1])
        ends = np.roll(starts, -1)
        if not add_end:
            return tokens, np.delete(starts, eos_indices), np.delete(ends, eos_indices)
        starts[eos_indices] = ends[eos_indices] = list(map(len, sources))
        return tokens_with_eos, starts, ends

    def decode(self, tokens: Tokens) -> pa.StringArray:
        """Decode each row of token ids to text."""
        rows = np.split(tokens.ids, tokens.bounds)[1:-1]
        return pa.array(
            [self._decoder.decode(ids) if len(ids) else "" for ids in rows], "string"
        )

    def _cut_words(self, words: list[str]) -> pa.ListArray:
        ids = self._cutter.encode(words, num_threads=1)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return to_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))


def encode_pieces(
    docs: DataFrame, model_path: str, add_end: bool = True, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text in full, returning ``doc_id``, ``ids``, ``starts`` and ``ends``.

    Spans are end-exclusive byte offsets into the original UTF-8 text. When a character is split
    into byte pieces, the last piece gets its span and the others get empty spans, as does EOS. A
    null or empty text yields only EOS. ``with_decoded`` adds the decoded ids as column ``decoded``.
    Each input row yields one output row, even with a null ``doc_id``; other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            model = _model(vocabulary.value)
            tokens, starts, ends = model.encode(encode_utf8(batch["text"]), add_end)
            flat_columns = {"ids": tokens.ids, "starts": starts, "ends": ends}
            columns = {
                name: to_list_array(values, tokens.bounds)
                for name, values in flat_columns.items()
            }
            if with_decoded:
                columns["decoded"] = model.decode(tokens)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return map_batches(
        select_id_and_text(docs),
        encode_batches,
        schema + ", decoded string" * with_decoded,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``.

    Null token ids are skipped, and a null array is treated as empty.
    """
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            tokens = Tokens(
                batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            )
            texts = _model(vocabulary.value).decode(tokens)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    input_df = encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return map_batches(input_df, decode_batches, "doc_id long, text string")


@kept_by_worker
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _separators(piece_texts: list[bytes], trainer_spec: dict) -> bytes:
    """Return the separator bytes that no piece crosses, so words can be tokenized independently."""
    if trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
        return b""
    candidates = b" \n" if trainer_spec.get(_BYTE_FALLBACK) else b" "
    interior_bytes = b"".join(text.lstrip(b" \n") for text in piece_texts)
    return bytes(byte for byte in candidates if byte not in interior_bytes)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
