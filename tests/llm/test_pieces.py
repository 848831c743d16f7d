"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from spinmart.llm import jobs
from spinmart.llm.arrays import WordCache
from spinmart.llm.piece_model import PieceModel
from spinmart.llm.pieces import DEFAULT_MODEL, Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_prose,
    make_texts_df,
)
from tests.support import physical_plan, read_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model(library):
    return PieceModel.parse(library.serialized_model_proto())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def build_unigram_model(scores, squeeze_spaces=False):
    """Return a serialized unigram model with the given piece scores."""

    def encode_field(tag, content):
        return bytes([tag, len(content)]) + content

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    byte_fallback_spec = encode_field(0x12, b"\x18\x01\x98\x02\x01")
    return (
        b"".join(entries)
        + byte_fallback_spec
        + encode_field(0x1A, bytes([0x20, squeeze_spaces]))
    )


def test_corpus_token_ids_match_sentencepiece(spark, sample_dir, library):
    encoded_df = jobs.encode_documents(spark, sample_dir)
    assert "Exchange" not in physical_plan(encoded_df)
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (ids, len(ids), True)
        for ids in library.encode([texts[n] for n in sorted(texts)])
    ]
    assert collect_in_id_order(encoded_df, "ids", "n_tokens", "round_trip") == expected


def test_edge_case_long_and_repeated_texts_round_trip(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        " " * 77 + "deep",
        "=" * 101,
        generate_prose(1, 500_000),
    ]
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_texts_df(spark, texts).coalesce(1))
    )
    expected = [
        (None if text is None else library.encode(text), text) for text in texts
    ]
    assert collect_in_id_order(decoded_df, "ids", "decoded") == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aeinrst .-=é音\n", min_size=1, max_size=40), max_size=8))
def test_word_tokenization_matches_reference_bpe(model, library, words):
    token_ids = model.split_sorted(f" {word}" for word in sorted(words))
    assert list(token_ids) == [library.encode(word) for word in sorted(words)]


def test_shared_prefix_is_computed_once(model, monkeypatch):
    prefixes = []
    original_best_step = PieceModel._best_step

    def spy_best_step(self, word, end, path):
        prefixes.append(word[:end])
        return original_best_step(self, word, end, path)

    monkeypatch.setattr(PieceModel, "_best_step", spy_best_step)
    list(model.split_sorted([" inter", " internal", " internet", " into"]))
    assert len(prefixes) == len(set(prefixes)) == 12


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(2)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
    vocabulary = [prefix + piece for piece in sorted(pieces) for prefix in ("", "▁")]
    scores = {piece: -rng.randint(4, 80) / 8 for piece in vocabulary}
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model({"▁": -3.0, **scores}))
    texts = ["".join(rng.choices("aabbcc é", k=30)) for _ in range(200)]
    encoded_df = Tokenizer(spark, str(path)).encode(make_texts_df(spark, texts))
    assert collect_in_id_order(encoded_df, "ids") == SentencePieceProcessor(
        str(path)
    ).encode(texts)


def test_rejects_model_with_text_normalization():
    with pytest.raises(ValueError, match="normalise"):
        PieceModel.parse(build_unigram_model({"a": -1.0}, squeeze_spaces=True))


def test_literal_word_boundary_marker_fails_round_trip_check(spark, tokenizer, library):
    verified_df = tokenizer.encode_and_verify(make_texts_df(spark, ["a▁b", None]))
    expected = [(library.encode("a▁b"), False), (None, True)]
    assert collect_in_id_order(verified_df, "ids", "round_trip") == expected


def test_decodes_special_and_invalid_token_ids(spark, tokenizer, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [lead_byte_id],
        [],
        None,
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id int, ids array<int>"
    )
    decoded = collect_in_id_order(tokenizer.decode(ids_df), "decoded")
    assert decoded == ["word", "word" + " ⁇ " * 3, "�", "", None]


def test_overwrites_colliding_columns_and_handles_empty_input(spark, tokenizer):
    texts_df = make_texts_df(spark, ["a"]).withColumns(
        {"ids": lit("old"), "a.b": lit(1)}
    )
    assert tokenizer.decode(tokenizer.encode(texts_df)).first()[3:] == (1, "a")
    assert tokenizer.encode(texts_df.limit(0)).collect() == []


def test_word_cache_resets_when_full():
    calls = []

    def compute_lengths(words):
        calls.append(words.to_pylist())
        return pa.array(map(len, calls[-1]), pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    results = [
        cache(pa.array(words)).to_pylist()
        for words in (["a", "a"], ["bb", "a", "c"], ["a"])
    ]
    assert results == [[1, 1], [2, 1, 1], [1]] and calls == [["a"], ["bb", "c"], ["a"]]


def test_piece_merges_are_cached_across_adjacent_pairs(library):
    model = PieceModel.parse(library.serialized_model_proto())
    rng = random.Random(3)
    words = sorted("".join(rng.choices("aeinrst", k=12)) for _ in range(5000))
    assert list(model.split_sorted(f" {word}" for word in words)) == library.encode(
        words
    )
    assert (
        model._stages_of.cache_info().misses < model._may_follow.cache_info().misses / 5
    )
