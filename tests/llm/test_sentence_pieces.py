"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfcast import InputError
from shelfcast.llm import queries
from shelfcast.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from shelfcast.llm.tables import tokenizer_file
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, table, words
from tests.support import make_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        " " * 17,
        "\n",
        "the",
        "tion",
        "aaaa",
        "====",
        "▁",
        "<s>",
        "<0x41>",
        "漢",
        "12",
    ]
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def build_unigram_model(pieces):
    """Serialize a synthetic unigram model from (text, score, type) tuples."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    ]
    return b"".join(encode_field(1, entry) for entry in entries)


def test_query_token_ids_match_sentencepiece(spark, larger_folder, library):
    docs = table(larger_folder, "documents")
    expected = [
        (doc["doc_id"], ids := library.encode(doc["text"]), len(ids), True)
        for doc in docs
    ]
    assert sorted(queries.sentence_piece_ids(spark, larger_folder).collect()) == sorted(
        expected
    )


def test_edge_case_texts_round_trip(spark, path):
    texts = EDGE_CASE_TEXTS * 2
    decoded_df = decode_pieces(encode_pieces(documents(spark, texts), path), path)
    assert sorted(decoded_df.collect()) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert encode_pieces(make_df(spark, [], DOCS_SCHEMA), path).collect() == []


def test_decodes_edge_case_token_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = enumerate(
        [None, [], [1, word_id, word_id, 2], [word_id, None, 10**6], [lead_byte_id]]
    )
    decoded_df = decode_pieces(
        make_df(spark, rows, "doc_id BIGINT, ids ARRAY<INT>"), path
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "the the",
        "the ⁇  ⁇ ",
        "\ufffd",
    ]


def test_arbitrary_text_encoding_matches_reference_bpe(path, library):
    model = PieceModel(Path(path).read_bytes())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), max_size=4))
    def assert_matches_reference(texts):
        for text, ids in zip(texts, model.encode(texts)):
            assert ids.tolist() == library.encode(text)
            assert model.decode(ids) == library.decode(ids.tolist())

    assert_matches_reference()


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(10)
    vocab = {rng.choice(["", "▁"]) + word[:3] for word in words(rng, 900)} | set(
        "▁aeioubdfgklmn"
    )
    # sentencepiece sums in single precision. These scores sum exactly, so rounding cannot affect tie-breaking.
    model_proto = build_unigram_model(
        [
            ("<unk>", 0, 2),
            *[(text, -rng.randint(64, 576) / 64, 1) for text in sorted(vocab)],
        ]
    )
    sentences = [
        " ".join(words(rng, 6)) + rng.choice(["", "??\n!"]) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(sentences)
    assert [
        ids.tolist() for ids in PieceModel(model_proto).encode(sentences)
    ] == expected


def test_common_prefix_is_scored_once(path, monkeypatch):
    model = PieceModel(Path(path).read_bytes())
    calls = []
    original_extend = model._extend
    monkeypatch.setattr(
        model, "_extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    model.encode(["packer packing", "packed packing"])
    assert len(calls) == len("▁pack" + "ed" + "r" + "ing")


@pytest.mark.parametrize("piece", [("a▁b", -1, 1), ("<mask>", 0, 4)])
def test_rejects_models_incompatible_with_word_splitting(piece):
    with pytest.raises(InputError):
        PieceModel(build_unigram_model([("<unk>", 0, 2), ("a", -1, 1), piece]))
