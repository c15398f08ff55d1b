"""Helpers for building small synthetic test corpora."""

import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "ÄB\u00a0c\u2003d \U0001f600\x1c\x85 \x00 İ",
    "a\r\nb\r\n\r\na\r\n",
]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vor",
    "ne",
    "di",
    "pal",
    "o",
    "est",
    "bu",
    "fi",
    "gan",
)
_SHORT_WORDS = ("the", "of", "a", "and", "to", "in")


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words):
    """Generate ``n_words`` synthetic words with random punctuation and line breaks."""

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def create_documents(spark, texts, ids=None):
    """Create one document per text, numbered from 0 unless ``ids`` is given. All other columns are null."""
    ids = range(len(texts)) if ids is None else ids
    return create_dataframe(
        spark,
        DOCUMENTS,
        ({"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)),
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
