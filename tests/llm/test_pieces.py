"""Tests for tokenizer parity with the SentencePiece library and lossless round trips."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fairstream.llm import pieces, queries
from fairstream.llm.pieces import (
    DEFAULT_MODEL,
    Tokenizer,
    decode,
    encode,
    load_piece_model,
)
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, frame

TEXT_FRAGMENTS = [
    " ",
    "     ",
    "\n",
    "\t",
    "the",
    "ing",
    "a",
    "A",
    "==",
    "-",
    "_",
    "'s",
    "7",
    "é",
    "ст",
    "<s>",
]
ANY_CHAR = st.characters(codec="utf-8", exclude_characters=pieces.SPACE_MARK)
MIXED_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS) | ANY_CHAR, max_size=30).map(
    "".join
)


def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def both(request, tmp_path_factory) -> tuple[Tokenizer, SentencePieceProcessor]:
    """Return our tokenizer and the SentencePiece reference, both using the public vocabulary.

    The unigram variants use synthetic log probabilities.
    """
    proto = ModelProto.FromString(model_file().read_bytes())
    rng = random.Random(0)
    if request.param != "bpe":
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for entry in proto.pieces:
            entry.score = -rng.randrange(64, 640) / 64
    if request.param == "unigram without bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / "pieces.model"
    path.write_bytes(proto.SerializeToString())
    return Tokenizer(load_piece_model(str(path))), SentencePieceProcessor(
        model_file=str(path)
    )


@settings(deadline=None, max_examples=500)
@given(text=MIXED_TEXT)
def test_encode_and_decode_match_sentencepiece(both, text):
    tokenizer, reference = both
    ids = tokenizer.encode(text).tolist()
    assert ids == reference.encode(text)
    assert tokenizer.decode(ids) == reference.decode(ids)


def test_concatenated_pieces_match_sentencepiece_when_cache_is_full(both, monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_ENTRIES", 100)
    (tokenizer, reference), rng = both, random.Random(1)
    vocabulary = list(load_piece_model().ids)
    for _ in range(300):
        text = "".join(rng.choices(vocabulary, k=20))
        assert tokenizer.encode(text).tolist() == reference.encode(text)


def test_query_matches_sentencepiece(spark):
    reference = SentencePieceProcessor(model_file=str(model_file()))
    rows_by_id = collect_by_id(queries.sentencepiece_tokens(spark, data_dir("sf0.001")))
    for doc in load_sample_table("documents"):
        ids = reference.encode(doc["text"])
        assert rows_by_id.pop(doc["doc_id"])[1:] == (ids, len(ids), True)
    assert not rows_by_id


def test_edge_case_texts_round_trip_exactly(spark):
    texts = [None, "", " ", "  a  ", "▁a ▁", "\0\r\n🦜", "a" * 300_000, " " * 50_000]
    texts += [generate_text(random.Random(2), 100_000, "ru"), "same", "same"]
    model = load_piece_model()
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts], TEXTS_SCHEMA)
    )
    actual = decode(encode(docs_df, model).drop("text"), model).collect()
    assert [row.text for row in actual] == texts
    assert [row.round_trip for row in actual] == [None] + [True] * (len(texts) - 1)
    assert [row.token_ids for row in actual[:2]] == [None, []]
    assert_conflicting_columns_preserved(actual)


def test_decode_skips_control_null_and_out_of_range_ids(spark):
    model = load_piece_model()
    ids = [1, None, *Tokenizer(model).encode("a b").tolist(), -5, 10**6, 2]
    assert (
        decode(frame(spark, [(ids,)], "token_ids array<int>"), model).first().text
        == "a b"
    )


def test_rejects_model_with_normalisation(tmp_path):
    proto = ModelProto.FromString(model_file().read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        load_piece_model(str(tmp_path / "other.model"))
