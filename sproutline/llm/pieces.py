"""SentencePiece document encoding and decoding that produces the same token ids as the library.

The library is only used to load the model file. Each task splits its texts into words, encodes each distinct
word once using vectorised merges, and reuses the result for every occurrence. The vocabulary is serialised
with the job, so executors do not need the model file.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from sproutline.llm.frames import add_struct_fields, utf8_bytes
from sproutline.llm.merges import MergeRules
from sproutline.llm.portions import batch_by_size

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
_MAX_BATCH_CHARS = 1 << 19
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_PROBE_TEXT = "  The ﬁrst  Test,\tof 2024:\n語 <s> \U0001f9ec "


class BpeTokenizer:
    """Tokenizer for BPE models with byte fallback and no text normalisation. Other models are rejected.

    If no path is given, the default model is loaded from the directory set in ``TOKENIZER_DIR``.
    """

    def __init__(self, model_path: str | None = None):
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(len(model)))
        pieces = model.id_to_piece(ids)
        scores = model.get_score(ids)
        self._is_control = np.array(model.is_control(ids))
        is_byte = np.array(model.is_byte(ids))
        is_normal = ~(
            self._is_control | is_byte | model.is_unknown(ids) | model.is_unused(ids)
        )
        vocab = {pieces[token_id]: token_id for token_id in ids if is_normal[token_id]}
        pieces_within_words = all(
            _SPACE_SYMBOL not in piece.lstrip(_SPACE_SYMBOL)
            and set(piece) <= vocab.keys()
            for piece in vocab
        )
        if is_byte.sum() != 256 or not pieces_within_words:
            raise ValueError(
                "The model must have byte fallback, and pieces that stay within words"
            )

        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        splits = (
            (piece[:pos], piece[pos:], token_id)
            for piece, token_id in vocab.items()
            for pos in range(1, len(piece))
        )
        self._rules = MergeRules(
            {
                (vocab[a], vocab[b]): (ranks[token_id], token_id)
                for a, b, token_id in splits
                if a in vocab and b in vocab
            },
            {(vocab[a], vocab[b]) for piece in vocab for a, b in pairwise(piece)},
        )
        self._characters = pd.Series(
            {
                ord(piece): token_id
                for piece, token_id in vocab.items()
                if len(piece) == 1
            }
        )
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        self._frame = [model.bos_id(), model.eos_id()]
        self._opens_word = is_normal & [
            piece.startswith(_SPACE_SYMBOL) for piece in pieces
        ]
        token_bytes = {
            token_id: piece.replace(_SPACE_SYMBOL, " ").encode()
            for piece, token_id in vocab.items()
        }
        token_bytes |= {
            token_id: bytes([value]) for value, token_id in enumerate(self._bytes)
        }
        self._surfaces = np.array(
            [
                token_bytes.get(token_id) or model.decode([token_id]).encode()
                for token_id in ids
            ],
            object,
        )
        if self.encode([_PROBE_TEXT]).to_pylist() != model.encode(
            [_PROBE_TEXT], add_bos=True, add_eos=True
        ):
            raise ValueError(
                "The model must be of type BPE and must not normalise text"
            )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, adding the BOS and EOS ids."""
        escaped_texts = [
            _SPACE_SYMBOL + text.replace(" ", _SPACE_SYMBOL) if text else ""
            for text in texts
        ]
        code_points = np.frombuffer("".join(escaped_texts).encode("utf-32-le"), "<i4")
        text_starts = np.cumsum([0, *map(len, escaped_texts)])
        is_space = code_points == ord(_SPACE_SYMBOL)
        is_word_start = np.zeros(len(code_points) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        buffers = [
            None,
            pa.py_buffer(word_starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts) - 1, buffers
        ).dictionary_encode()
        word_tokens = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False)
        ).take(words.indices)
        text_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_starts, text_starts)
        ]
        token_ids = np.insert(
            word_tokens.values.to_numpy(),
            np.repeat(text_offsets, 2)[1:-1],
            self._frame * len(texts),
        )
        return pa.ListArray.from_arrays(
            text_offsets + 2 * np.arange(len(text_offsets)), token_ids
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping control tokens and replacing invalid UTF-8 bytes with U+FFFD."""
        is_control = self._is_control[ids]
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[run]))
            for run in np.split(ids, np.flatnonzero(is_control))
        )
        return text[1:] if self._opens_word[ids[~is_control][:1]].any() else text

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        code_points = np.frombuffer(b"".join(words), "<i4")
        word_ids = np.repeat(
            np.arange(len(words)),
            np.fromiter(map(len, words), int) // code_points.itemsize,
        )
        char_indices = self._characters.index.get_indexer(code_points)
        is_unknown = char_indices < 0
        # Out-of-vocabulary characters fall back to their one to four UTF-8 bytes, which are never merged.
        widths = np.where(
            is_unknown,
            np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"),
            1,
        )
        symbols = np.repeat(self._characters.to_numpy()[char_indices], widths)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        symbols[np.repeat(is_unknown, widths)] = self._bytes[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        symbols, word_ids = self._rules.apply(symbols, np.repeat(word_ids, widths))
        return pa.ListArray.from_arrays(
            np.searchsorted(word_ids, np.arange(len(words) + 1)),
            symbols.astype(np.int32),
        )


def encode_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, decode_again: bool = False
) -> DataFrame:
    """Encode each full text and add ``token_ids``, ``n_tokens`` and ``ids_sha256``, without a shuffle.

    The digest is computed over the ids as little-endian 32-bit integers, the format used in training token
    files. With ``decode_again``, also add the round-tripped ``decoded`` text in the same pass. Null or empty
    text produces only the BOS and EOS ids. Rows are encoded independently, so document ids may be null or
    duplicated. Empty input returns an empty DataFrame.
    """
    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string"
        + ", decoded string" * decode_again
    )

    def encode_batch(texts: list[str]) -> pa.StructArray:
        token_ids = tokenizer.encode(texts)
        ids_per_text = np.split(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:-1]
        )
        columns = {
            "token_ids": token_ids,
            "n_tokens": pa.array(map(len, ids_per_text)),
            "ids_sha256": pa.array(
                hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in ids_per_text
            ),
        }
        if decode_again:
            columns["decoded"] = pa.array(map(tokenizer.decode, ids_per_text))
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            decoded = (_decode_utf8(text.as_py()) for text in texts)
            yield from map(encode_batch, batch_by_size(decoded, len, _MAX_BATCH_CHARS))

    return add_struct_fields(docs, encode(utf8_bytes()))


def decode_ids(token_ids: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Decode an array of token ids to text. A null array returns an empty string, and null ids are skipped."""

    @arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.decode(ids.values.to_numpy()) for ids in arrays], pa.string()
        )

    return decode(coalesce(array_compact(token_ids), array().cast("array<int>")))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
