"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollmatch.llm.corpus import SCHEMAS
from tests.helpers import frame

CLASHING_COLUMNS = (
    "key row digest size copies origin node ids spans rules doc_key label toxic score host path class chunk n_bytes"
).split()

# Tokenizer edge cases: whitespace, punctuation, contractions, accents, non-Latin scripts and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"ab A  \n\t\r.,!=-*'0<|>",
    *(
        "'s",
        "'ll",
        "th",
        " the",
        "ing",
        "é",
        "e\u0301",
        "ß",
        "İ",
        "Σ",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
        "\u3000",
    ),
    *(
        "😀",
        "中文",
        "ｆ",
        "▁",
        "\ufeff",
        "\U000e0001",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ),
]


def make_edge_case_texts(count: int, max_fragments: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def make_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = (
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents(long_words: int = 30_000) -> list[dict]:
    """Build rows covering nulls in every column, empty, blank and long texts, duplicates, and one ID with two texts."""
    duplicate_row = {
        "doc_id": 5,
        "text": make_prose(60, 1),
        "lang": "en",
        "source": "b",
        "n_chars": 1,
    }
    return [
        {"doc_id": 1, "text": None, "lang": "en", "source": "a"},
        {"doc_id": 2, "text": "", "source": "a", "n_chars": 0},
        {"doc_id": 3, "text": " \n\t", "lang": "de"},
        {"doc_id": -4, "text": make_prose(long_words, 2), "lang": "en", "source": "a"},
        *[duplicate_row] * 3,
        {"doc_id": 6, "text": make_prose(50, 3), "source": "b"},
        {"doc_id": 6, "text": "Grüße 😀 " + make_prose(70, 4), "source": "b"},
        {"doc_id": None, "text": make_prose(80, 5), "source": ""},
        {"doc_id": 2**62, "text": "one"},
        {},
    ]


def make_document_rows(texts: Iterable[str | None], start_id: int = 100) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, start_id)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    docs_df = frame(spark, SCHEMAS["documents"], rows).repartition(3)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def ids_and_texts(rows: list[dict]) -> list[tuple[int | None, str]]:
    return [(row.get("doc_id"), row.get("text") or "") for row in rows]
