"""SentencePiece encoding and decoding for text columns.

Each task splits its normalized texts into words, keeping the boundary markers, at positions that no
piece can span. Only distinct words are segmented by `piece_search`, and their token IDs are then
looked up for every occurrence.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from stowage.llm.batches import decode_texts, iter_slices, to_utf8_bytes
from stowage.llm.piece_model import WORD_BOUNDARY_MARKER, PieceType, PieceModel
from stowage.llm.piece_search import Segmenter

# Bytes of text whose words share one trie, and the number of tries that share a segmenter's cache.
_TRIE_BYTES = 12 << 20
_TRIES_PER_SEGMENTER = 8


class PieceTokenizer:
    """Column functions for a SentencePiece model. Only the driver needs access to the file."""

    def __init__(self, path: str | Path):
        self._data = Path(path).read_bytes()
        self._model = model = PieceModel.parse(self._data)
        self._cuttable = _find_splittable_byte_pairs(model.ids_of(PieceType.NORMAL))
        self._surfaces = pa.array(map(model.surface, model.pieces), pa.large_binary())

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs, without BOS or EOS. Null or empty text gives an empty array.

        Ties between unigram paths are broken in favor of the longest final piece.
        """

        @arrow_udf("ARRAY<INT>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in self._encoded(batches))

        return encode_pieces(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text. A null array gives ''.

        Null and out-of-range IDs decode as the unknown token. The result matches the original text
        except for changes made by the model's normalizer and for U+2581, the word boundary marker,
        which decodes to a space.
        """

        @arrow_udf("STRING")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._decoded(batch[span])
                for batch in batches
                for span in iter_slices(batch)
            )

        return decode_pieces(ids)

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and `round_trips`, true if they decode to the input."""

        @arrow_udf("STRUCT<token_ids ARRAY<INT>, round_trips BOOLEAN>")
        def encode_and_verify_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, ids in self._encoded(batches):
                round_trips = pc.equal(self._decoded(ids).cast(texts.type), texts)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["token_ids", "round_trips"]
                )

        return encode_and_verify_pieces(to_utf8_bytes(text))

    def _encoded(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield (texts, token IDs) for each slice of the input batches."""
        model, normalize = self._model, self._normalizer()
        trie_batches = (
            batch[span] for batch in batches for span in iter_slices(batch, _TRIE_BYTES)
        )
        for batch_index, texts in enumerate(trie_batches):
            if batch_index % _TRIES_PER_SEGMENTER == 0:
                segmenter = Segmenter(model)
            chunks = [texts[span] for span in iter_slices(texts)]
            normalized = (map(normalize, decode_texts(chunk)) for chunk in chunks)
            words, word_offsets = zip(
                *(_split_into_words(chunk, self._cuttable) for chunk in normalized)
            )
            words = pa.chunked_array(words).dictionary_encode().combine_chunks()
            ids = _encode_words(words.dictionary, segmenter)
            indices = words.indices
            for chunk, offsets in zip(chunks, word_offsets):
                yield chunk, _concat_word_ids(
                    ids.take(indices[: offsets[-1]]), offsets, model.unknown_id
                )
                indices = indices[offsets[-1] :]

    def _decoded(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = self._model.unknown_id
        dummy_prefix = b" " * self._model.marks_first_word
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        _, piece_offsets, data = self._surfaces.take(
            np.where(in_vocab, flat_ids, unknown_id)
        ).buffers()
        token_counts = ids.value_lengths().fill_null(0).to_numpy()
        offsets = np.frombuffer(piece_offsets, np.int64)[
            np.cumsum([0, *token_counts])
        ].tolist()
        texts = (
            bytes(data[start:end]).removeprefix(dummy_prefix)
            for start, end in pairwise(offsets)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _normalizer(self) -> Callable[[str], str]:
        if self._model.rewrites_text or not self._model.marks_first_word:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._data
            ).normalize
        return lambda text: text and f" {text}"


def tokenize(documents: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Tokenize each document and verify that it decodes back to the original text.

    Returns `doc_id`, `token_ids`, `n_tokens` and `round_trips`. There is no shuffle, and null IDs,
    duplicate IDs and duplicate rows are all preserved.
    """
    encoded = documents.select(
        "doc_id", tokenizer.encode_and_verify("text").alias("pieces")
    )
    n_tokens = size("pieces.token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "pieces.token_ids", n_tokens, "pieces.round_trips")


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs whose second byte starts a character and that are in no piece."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        splittable[pair] = False
    return splittable.ravel()


def _split_into_words(
    texts: Iterable[str], splittable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offset into that array."""
    encoded = [text.replace(WORD_BOUNDARY_MARKER, " ").encode() for text in texts]
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = splittable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _encode_words(words: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    """Return the token IDs of each distinct word, in input order."""
    order = pc.sort_indices(words)
    ids = array("i")
    offsets = array("i", [0])
    for word_ids in segmenter.walk(words.take(order).to_numpy(zero_copy_only=False)):
        ids.fromlist(word_ids)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.array(offsets), np.array(ids)).take(
        pc.sort_indices(order)
    )


def _concat_word_ids(
    word_ids: pa.ListArray, word_offsets: np.ndarray, unknown_id: int
) -> pa.ListArray:
    """Concatenate the token IDs of each text's words, collapsing consecutive unknown tokens."""
    ids = word_ids.flatten().to_numpy()
    offsets = word_ids.offsets.to_numpy()[word_offsets]
    repeated_unknowns = (
        np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1
    )
    repeated_unknowns = np.setdiff1d(repeated_unknowns, offsets)
    offsets = (offsets - np.searchsorted(repeated_unknowns, offsets)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, repeated_unknowns))
