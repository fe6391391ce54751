"""Tests for SentencePiece tokenization, compared with the reference library and brute force."""

import os
import random
import struct

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from stowage.llm import queries
from stowage.llm.piece_model import PieceType, PieceModel
from stowage.llm.piece_search import Segmenter
from stowage.llm.pieces import PieceTokenizer, tokenize
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, read_rows
from tests.support.compare import assert_rows_equal, get_executed_plan

# A synthetic unigram vocabulary. Its scores are exact in binary, so sums don't depend on precision.
SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3.25,
    "ab": -4.125,
    "ba": -4.5,
    "▁a": -4.0625,
    "aba": -8,
}
SCORES |= {"bb": -7, "▁bab": -6.03125, "a▁b": -5.015625}


def build_model_proto(scores, piece_type=PieceType.NORMAL):
    def encode_field(field_number, data):
        return bytes([field_number << 3 | 2, len(data)]) + data

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, PieceType.UNKNOWN),
        *(encode_piece(*entry, piece_type) for entry in scores.items()),
    ]
    return b"".join(pieces)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


def test_corpus_token_ids_match_sentencepiece_without_shuffle(
    spark, sample_dir, library
):
    expected_ids = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    encoded_df = queries.tokenize_documents(spark, sample_dir)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, token_ids, len(token_ids), True)
            for doc_id, token_ids in expected_ids.items()
        ],
    )
    assert "Exchange" not in get_executed_plan(encoded_df.limit(1))


def test_edge_case_texts_match_sentencepiece_and_round_trip(frame, library):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  aet\n\r;)é東\U0001f699\ufffd0", k=60))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<s> <0x41> <unk>",
        " " * 99 + "x",
        "ab" * 30_000,
        "a▁b",
    ]
    expected = [(None, library.encode(text or ""), text != "a▁b") for text in texts]
    df = frame(DOCUMENT_SCHEMA, *((None, text) for text in texts)).coalesce(2)
    assert_rows_equal(
        tokenize(df, queries.load_piece_tokenizer()).drop("n_tokens"), expected
    )


def test_random_piece_sequences_match_sentencepiece(frame, library):
    rng = random.Random(3)
    pieces = library.id_to_piece(list(range(259, library.vocab_size())))
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=200))
        for _ in range(200)
    ]
    df = frame("text string", *zip(texts)).coalesce(1)
    encoded_df = df.select("text", queries.load_piece_tokenizer().encode("text"))
    assert_rows_equal(encoded_df, [(text, library.encode(text)) for text in texts])


def test_unigram_model_matches_sentencepiece_and_merges_consecutive_unknowns(
    frame, tmp_path
):
    (tmp_path / "model").write_bytes(build_model_proto(SCORES))
    processor = SentencePieceProcessor(str(tmp_path / "model"))
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabbb ?", k=rng.randrange(20))) for _ in range(300)]
    token_ids = PieceTokenizer(tmp_path / "model").encode("text")
    encoded_df = frame("text string", *zip(texts)).coalesce(1).select("text", token_ids)
    assert_rows_equal(encoded_df, [(text, processor.encode(text)) for text in texts])


def test_segmenter_finds_optimal_segmentation_and_scores_shared_prefix_once():
    def brute_force_score(word):
        ends = (end for end in range(1, len(word) + 1) if word[:end] in SCORES)
        return max(
            (SCORES[word[:end]] + brute_force_score(word[end:]) for end in ends),
            default=0,
        )

    class SpyWord(str):
        """A string that records the slices the segmenter takes for scoring."""

        def __getitem__(self, key):
            scored_suffixes.append(str(self)[key])
            return scored_suffixes[-1]

    model = PieceModel.parse(build_model_proto(SCORES))
    segmenter = Segmenter(model)
    words = [f"{i:b}"[1:].translate({48: "a", 49: "b"}) for i in range(2, 512)]
    for word, token_ids in zip(
        sorted(words), segmenter.walk(sorted(words)), strict=True
    ):
        assert "".join(model.pieces[token_id].text for token_id in token_ids) == word
        assert sum(
            model.pieces[token_id].score for token_id in token_ids
        ) == brute_force_score(word)
    scored_suffixes = []
    list(segmenter.walk(map(SpyWord, ["ab", "aba", "abba", "b"])))
    assert scored_suffixes == ["ab", "a", "ba", "b"]


def test_invalid_token_ids_decode_as_unknown(frame, library):
    word_ids = library.encode("word")
    id_lists = [None, [], [1, *word_ids, 2], [*word_ids, -1, None, 10**6], [3 + 0xFF]]
    df = frame("ids array<int>", *zip(id_lists)).coalesce(1)
    decoded_df = df.select(queries.load_piece_tokenizer().decode(col("ids")))
    assert_rows_equal(decoded_df, zip(["", "", "word", "word" + 3 * " ⁇ ", "\ufffd"]))


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(build_model_proto(SCORES, PieceType.USER_DEFINED))
