"""Test suffix-array repetition metrics against a brute-force enumeration of all word n-grams."""

from collections import defaultdict
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    generate_text,
    tokenize_words,
)
from tillproof.llm.repetition import measure_repeats, with_repetition_verdict


def reference_repetition_metrics(text, shortest):
    words = tokenize_words(text)
    spans_by_ngram = defaultdict(list)
    for start in range(len(words)):
        for end in range(start + shortest, len(words) + 1):
            spans_by_ngram[tuple(words[start:end])].append((start, end))
    repeats = [spans for spans in spans_by_ngram.values() if len(spans) > 1]
    covered = {
        pos for spans in repeats for start, end in spans for pos in range(start, end)
    }
    padded = [*words, None]
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[pos]) for pos in covered),
        "longest_repeat": max(
            (spans[0][1] - spans[0][0] for spans in repeats), default=0
        ),
        "n_maximal_repeats": sum(
            len({padded[start - 1] for start, _ in spans}) > 1
            and len({padded[end] for _, end in spans}) > 1
            for spans in repeats
        ),
        "repeat_spans": [
            {"start": start, "end": end} for start, end in zip(starts, ends)
        ],
    }


def generate_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number:04}" for number in range(count))


repetitive_text_strategy = st.lists(
    st.sampled_from(["a ", "a\n", "bé ", "c\t", " "]), max_size=40
).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(repetitive_text_strategy, min_size=1, max_size=4), st.integers(1, 5))
def test_repeats_match_brute_force_and_do_not_cross_text_boundaries(texts, shortest):
    sliced = pa.array(["a a a", *texts])[1:]
    assert measure_repeats(sliced, shortest).to_pylist() == [
        reference_repetition_metrics(text, shortest) for text in texts
    ]


def test_edge_case_metrics_match_reference_in_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 60), "1 2 3 4 5 x 1 2 3 4 5"]
    rows = collect_by_doc_id(with_repetition_verdict(create_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = reference_repetition_metrics(text, 5)
        assert {name: rows[doc_id].asDict(True)[name] for name in expected} == expected
    assert [doc_id for doc_id, row in rows.items() if row.kept] == [
        len(EDGE_CASE_TEXTS)
    ]


def test_counts_symbols_and_duplicate_lines(spark):
    row = with_repetition_verdict(
        create_documents(spark, ["a#*\n \n \n$%&|<>!\na#*\na#* \na#*"])
    ).first()
    assert (row.n_symbols, row.n_dup_lines) == (14, 2)


def test_thresholds_are_inclusive(spark):
    def repeat_around_filler(phrase, n_filler_words):
        return f"{phrase} {generate_numbered_words('other', n_filler_words)} {phrase}"

    expected = {
        generate_numbered_words("w", 9): (True, False),
        generate_numbered_words("w", 10): (False, True),
        repeat_around_filler(generate_numbered_words("", 10), 80): (False, True),
        repeat_around_filler(generate_numbered_words("", 10), 79): (True, False),
        repeat_around_filler(generate_numbered_words("again", 15), 170): (False, True),
        repeat_around_filler(generate_numbered_words("again", 15), 169): (False, False),
        repeat_around_filler(generate_numbered_words("again", 100), 3000): (
            False,
            True,
        ),
        repeat_around_filler(generate_numbered_words("again", 101), 3000): (
            False,
            False,
        ),
    }
    rows = with_repetition_verdict(create_documents(spark, list(expected))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected


def test_long_texts_are_measured_without_truncation(spark):
    texts = [
        "spam " * 300_000,
        f"{generate_numbered_words('w', 400_000)} {generate_numbered_words('w', 7)}",
    ]
    rows = collect_by_doc_id(
        with_repetition_verdict(create_documents(spark, texts)).drop("text")
    )
    assert (rows[0].n_repeat_words, rows[0].longest_repeat) == (300_000, 299_999)
    assert rows[1].repeat_spans == [(0, 7), (400_000, 400_007)]
