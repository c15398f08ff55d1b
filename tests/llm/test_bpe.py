"""Test BPE encoding against tiktoken, and decoding with round trips."""

from itertools import pairwise, product
from random import Random
from string import ascii_letters

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    generate_text,
)
from tillproof.errors import InputError
from tillproof.llm import bpe
from tillproof.llm.bpe import (
    decode,
    encode,
    with_decoded_bytes,
    with_token_count,
    with_token_ids,
)
from tillproof.llm.vocabulary import build_vocabulary, read_vocabulary

ALL_BYTES = [bytes([byte]) for byte in range(256)]

TEXT_FRAGMENTS = [
    *"'stmdrevlS  \n\t.1é²中\u00a0\u2003\x85\x1c\x00\u0301\U0001f600",
    "'re",
    "'ll",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    "".join
)


@settings(deadline=None, max_examples=600)
@given(texts=st.lists(edge_case_text_strategy | st.text(), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, tokenizer, texts):
    ids = encode(pa.array(["skipped '", *texts])[1:], vocabulary)
    assert ids.to_pylist() == [tokenizer.encode_ordinary(text) for text in texts]
    assert decode(ids, vocabulary.tokens).to_pylist() == [
        text.encode() for text in texts
    ]


def test_encoding_matches_tiktoken_within_and_beyond_bucket_widths(
    vocabulary, tokenizer
):
    rng = Random(3)
    lengths = [
        *range(1, 35),
        63,
        64,
        65,
        256,
        257,
        511,
        512,
        513,
        1023,
        1024,
        1025,
        5000,
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "=-", "etaonsé")
    ]
    assert encode(pa.array(texts), vocabulary).to_pylist() == [
        tokenizer.encode_ordinary(text) for text in texts
    ]


def assert_encoded_like_tiktoken(texts, merged_tokens):
    tokens = [*ALL_BYTES, *merged_tokens]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "letters", pat_str=r"\p{L}+", mergeable_ranks=ranks, special_tokens={}
    )
    assert encode(pa.array(texts), build_vocabulary(tokens)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(6))
def test_matrix_row_boundaries_do_not_affect_encoding_with_random_ranks(
    monkeypatch, seed
):
    monkeypatch.setattr(bpe, "_BUCKET_WIDTHS", (2, 5 + 2 * seed))
    monkeypatch.setattr(bpe, "_MATRIX_CELLS", 100)
    rng = Random(seed)
    candidates = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 120)]
    texts += [
        prefix + pattern * 40
        for prefix in ("", "a", "b")
        for pattern in ("a", "ab", "aab")
    ]
    assert_encoded_like_tiktoken(texts, rng.sample(candidates, 45))


def test_last_character_can_change_tokens_in_all_earlier_matrix_rows(monkeypatch):
    monkeypatch.setattr(bpe, "_BUCKET_WIDTHS", (4,))
    right_to_left_merges = [bytes(pair) for pair in pairwise(ascii_letters.encode())][
        ::-1
    ]
    assert_encoded_like_tiktoken(
        [ascii_letters[:length] for length in (48, 49)], right_to_left_merges
    )


def test_matrix_size_is_bounded_for_long_pieces(vocabulary, tokenizer, monkeypatch):
    shapes, merge_rows = [], bpe._merge_rows
    monkeypatch.setattr(
        bpe,
        "_merge_rows",
        lambda ids, pairs: shapes.append(ids.shape) or merge_rows(ids, pairs),
    )
    monkeypatch.setattr(bpe, "_MATRIX_CELLS", 10 * 512)
    texts = [
        " " + "ab" * 10_000,
        "".join(Random(4).choices(ascii_letters + "中文", k=20_000)),
    ]
    assert encode(pa.array(texts), vocabulary).to_pylist() == [
        tokenizer.encode_ordinary(text) for text in texts
    ]
    assert [max(axis_sizes) for axis_sizes in zip(*shapes)] == [10, 513]


def test_merges_lowest_rank_first_then_leftmost():
    small_vocabulary = build_vocabulary([*ALL_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    encoded = encode(
        pa.array(["abc", "aaa", "xyz", "xyzz"]), small_vocabulary
    ).to_pylist()
    assert encoded == [[ord("a"), 256], [258, ord("a")], [259], list(b"xyzz")]


def test_edge_case_and_long_texts_round_trip_in_spark(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 500_000), "z" * 50_000]
    encoded_df = with_token_count(
        with_token_ids(create_documents(spark, texts), vocabulary), vocabulary
    )
    rows = collect_by_doc_id(with_decoded_bytes(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == tokenizer.encode_ordinary(text or "")
        assert rows[doc_id].n_tokens == len(rows[doc_id].token_ids)
        assert rows[doc_id].decoded == (text or "").encode()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, tokenizer):
    # The corrupted text is synthetic test data.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert with_token_ids(corrupt_df, vocabulary).select("token_ids").first()[
        0
    ] == tokenizer.encode_ordinary("a\ufffdb")


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [104, 105], [104, None], [-1], [256], [0xC3]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id LONG, token_ids ARRAY<INT>"
    )
    decoded = (
        with_decoded_bytes(df, build_vocabulary(ALL_BYTES)).orderBy("doc_id").collect()
    )
    assert [row.decoded for row in decoded] == [
        b"",
        b"",
        b"hi",
        None,
        None,
        None,
        b"\xc3",
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [("YQ== 0\nYg== 2\n", "count up"), ("YQ== 0\n", "256 bytes")],
)
def test_rejects_invalid_rank_file(spark, tmp_path, content, complaint):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(InputError, match=complaint):
        read_vocabulary(spark, str(tmp_path / "ranks"))
