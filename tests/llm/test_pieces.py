"""Tests for BPE encoding and decoding against the sentencepiece library."""

import os
import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sproutline.llm import pieces, queries
from sproutline.llm.frames import read_documents
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)

# IDs of control tokens, spaces, and the three UTF-8 bytes of the whitespace marker (U+2581).
SPECIAL_IDS = [0, 1, 2, 35, 259, 28705, 229, 153, 132]
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        " " * 15,
        "▁",
        "the",
        "ing",
        "aa",
        "==",
        "\n",
        "\r",
        "<s>",
        "<0x41>",
        "語",
        "1",
    ]
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True, num_threads=1
    )


@pytest.fixture(scope="module")
def codec():
    return pieces.BpeTokenizer()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(SPECIAL_IDS) | st.integers(0, 300) | st.integers(0, 31_999)
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, int)) == library.decode(ids)


def test_encode_matches_sentencepiece_on_full_vocabulary_and_long_words(codec, library):
    letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000))
    texts = [
        letters,
        letters[:511],
        letters[:512],
        "a" * 20_001,
        " " * 5003 + "x",
        "=-" * 900,
        "語😀" * 900,
    ]
    texts += library.id_to_piece(list(range(len(library))))
    assert codec.encode(texts).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 250_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)]),
        "token_ids",
        "N_TOKENS",
    )
    encoded = pieces.encode_documents(docs, codec).withColumn(
        "decoded", pieces.decode_ids("token_ids", codec)
    )
    expected = [
        (text or "", ids := library.encode(text or ""), len(ids)) for text in texts
    ]
    assert collect_sorted_rows(encoded, "decoded", "token_ids", "n_tokens") == sorted(
        expected
    )


def test_handles_null_token_ids_and_empty_input(spark, codec):
    token_ids = make_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([None, 264],)]
    )
    assert collect_sorted_rows(
        token_ids.select(pieces.decode_ids("ids", codec).alias("text"))
    ) == [("",), ("",), ("a",)]
    assert pieces.encode_documents(documents(spark, []), codec).collect() == []


def test_report_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, sample_dir), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(tokens),
            sha256(np.array(tokens, "<u4").tobytes()),
            sha256(library.decode(tokens)),
        )
        for doc_id, tokens in zip(ids, library.encode(list(texts)))
    ]
    assert collect_sorted_rows(queries.sentence_pieces(spark, sample_dir)) == expected
