import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm import syncmers
from rollmatch.llm.syncmers import (
    Fingerprint,
    Syncmers,
    compare_texts,
    fingerprint_documents,
)
from tests.helpers import to_multiset
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_edge_case_documents,
    make_prose,
    make_edge_case_texts,
)

SCHEME = Syncmers()


def match(text: str, other: str) -> syncmers.Match:
    return SCHEME.match(SCHEME.fingerprint(text), SCHEME.fingerprint(other))


@pytest.mark.parametrize(
    "scheme", [SCHEME, Syncmers(5, 4), Syncmers(9, 1), Syncmers(40, 8)]
)
def test_anchors_are_kmers_whose_minimum_smer_is_first_or_last(scheme):
    for text in [make_prose(80, 0), "a" * 100, "".join(make_edge_case_texts(20, 40))]:
        kmers = (
            np.array(list(map(ord, text[pos : pos + scheme.k])), np.uint32)
            for pos in range(len(text) - scheme.k + 1)
        )
        smer_hashes = map(scheme.inner_hashes, kmers)
        expected = [
            pos
            for pos, hashes in enumerate(smer_hashes)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert scheme.fingerprint(text).positions.tolist() == expected
        assert np.diff(expected).max() <= scheme.k - scheme.s


def test_chunking_and_serialization_preserve_fingerprint(monkeypatch):
    expected = SCHEME.fingerprint(make_prose(3000, 0))
    monkeypatch.setattr(syncmers, "_CHARS_AT_ONCE", 100)
    parsed = Fingerprint.parse(str(SCHEME.fingerprint(make_prose(3000, 0))))
    assert (parsed.hashes.tolist(), parsed.positions.tolist()) == (
        expected.hashes.tolist(),
        expected.positions.tolist(),
    )


def test_moved_passage_is_located_in_both_texts():
    passage, prefix, other_prefix = (
        make_prose(100, 1),
        make_prose(300, 2) + "#",
        make_prose(40, 3) + "😀",
    )
    [(start, other_start, length)] = match(
        prefix + passage, other_prefix + passage + "!" + make_prose(90, 4)
    ).passages
    assert 0 <= start - len(prefix) == other_start - len(other_prefix) < SCHEME.k
    assert len(passage) - 2 * SCHEME.k < length <= len(passage)


def test_likeness_approximates_jaccard_similarity():
    text = make_prose(900, 1)
    other = make_prose(900, 2)
    for shared_fraction in (0.25, 0.5, 0.9):
        prefix_length = int(shared_fraction * len(text))
        modified = text[:prefix_length] + other[: len(text) - prefix_length]
        assert match(text, modified).likeness == match(modified, text).likeness
        assert match(text, modified).likeness == pytest.approx(
            shared_fraction / (2 - shared_fraction), abs=0.05
        )
    assert [
        match(text, text).likeness,
        match("", "").likeness,
        match("short", "short").likeness,
    ] == [1, 1, 1]
    assert [
        match(text, other).likeness,
        match("", text).likeness,
        match("short", "other").likeness,
    ] == [0, 0, 0]


def test_edge_case_documents(spark):
    rows = make_edge_case_documents(long_words=100_000)
    expected = [
        (doc_id, str(SCHEME.fingerprint(text))) for doc_id, text in ids_and_texts(rows)
    ]
    assert to_multiset(fingerprint_documents(documents(spark, rows))) == to_multiset(
        expected
    )

    pairs_df = documents(spark, rows).withColumns(
        {"same": col("text"), "missing": lit(None).cast("string")}
    )
    similarity_df = compare_texts(pairs_df, ["same", "missing"]).select(
        "doc_id", "same.likeness", "missing.likeness"
    )
    assert to_multiset(similarity_df.collect()) == to_multiset(
        (doc_id, 1.0, float(not text)) for doc_id, text in ids_and_texts(rows)
    )


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
