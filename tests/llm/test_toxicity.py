"""The "toxic" words and phrases in this file are harmless synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollmatch.llm import jobs
from rollmatch.llm.corpus import SCHEMAS
from rollmatch.llm.kneser_ney import ClassLanguageModels, hash_words
from rollmatch.llm.model_tables import ModelTable
from rollmatch.llm.toxicity import ToxicityModel
from tests.helpers import to_multiset, frame, read_rows
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_document_rows,
    make_edge_case_documents,
    make_prose,
)


def make_toxic_text(seed: int, expression: str) -> str:
    rng = random.Random(seed)
    words = make_prose(80, seed).split()
    for pos in rng.sample(range(80), 4):
        words[pos] = expression
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a toxic word, a toxic bigram of two non-toxic words, and many duplicates of one toxic text."""
    toxic = [
        *(
            make_toxic_text(n, "grumblewort" if n % 2 else "go away")
            for n in range(120)
        ),
        *[make_toxic_text(1, "go away")] * 100,
    ]
    non_toxic = [
        f"go {make_prose(40, n)} away {make_prose(40, -n)} go" for n in range(200, 900)
    ]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    labels += [(None, 1, 1), (0, None, None), (1, None, 1), (10**9, 1, 1)]
    return ToxicityModel.fit(
        documents(spark, make_document_rows(toxic + non_toxic, 0)),
        frame(spark, SCHEMAS["labels"], labels),
    )


def test_probabilities_match_hand_computed_values(spark):
    rows = [(f"m{n} bad", True) for n in range(8)] + [
        (f"o{n} fine", False) for n in range(72)
    ]
    models = ClassLanguageModels.fit(
        frame(spark, "text string, label boolean", rows), max_expressions=1000
    )
    (context_hash, bad_hash, fine_hash), _ = hash_words(pa.array(["m0 bad fine"]))
    p_class = 7.25 / 16
    p_shared_bad = 7.25 / 160
    p_shared_fine = 71.25 / 160
    expected = [
        [p_shared_bad, p_class + (1 - p_class) * p_shared_bad],
        [p_shared_fine, (1 - p_class) * p_shared_fine],
    ]
    assert models.probabilities(
        np.array([context_hash, context_hash]), np.array([bad_hash, fine_hash])
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", ["go", "grumblewort", "the", "unheard"])
def test_each_distribution_sums_to_one(model, context):
    vocab, ((context_hash, oov_hash), _) = (
        model.languages.shared_words.keys,
        hash_words(pa.array([f"{context} unseen"])),
    )
    probs = model.languages.probabilities(
        np.full(len(vocab) + 1, context_hash), np.append(vocab, oov_hash)
    )
    assert probs[:-1].sum(axis=0) + probs[-1] * (2**32 - len(vocab)) == pytest.approx(
        [1, 1]
    )


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    sanitized_text = make_toxic_text(1, "go away").replace("go away", "the")
    texts = [
        make_toxic_text(5000, "Grumblewort!"),
        make_toxic_text(5001, "go away"),
        f"away {make_prose(80, 5002)} go",
        sanitized_text,
    ]
    scored = (
        model.score(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score > 0.5 for row in scored] == [True, True, False, False]


def test_flags_unseen_inflections_by_stem_but_not_words_with_similar_prefix(spark):
    toxic = [
        f"{make_prose(30, n)} grümb{n}el {make_prose(30, -n)}" for n in range(1, 100)
    ]
    non_toxic = [
        f"{make_prose(30, n)} {'grün' * (n % 20 == 0)} {make_prose(30, -n)}"
        for n in range(200, 900)
    ]
    labels_df = frame(
        spark,
        SCHEMAS["labels"],
        [(n, None, int(n < len(toxic))) for n in range(len(toxic + non_toxic))],
    )
    inflection_model = ToxicityModel.fit(
        documents(spark, make_document_rows(toxic + non_toxic, 0)), labels_df
    )
    texts = [
        f"{make_prose(60, 5000)} {word}"
        for word in ("Grümbissimo", "grün", "grüße", "gr")
    ]
    scored = (
        inflection_model.score(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score > 0.5 for row in scored] == [True, False, False, False]


def fit_model(
    spark, toxic: list[str], non_toxic: list[str], **options
) -> ToxicityModel:
    labels_df = frame(
        spark,
        SCHEMAS["labels"],
        [(n, None, int(n < len(toxic))) for n in range(len(toxic + non_toxic))],
    )
    return ToxicityModel.fit(
        documents(spark, make_document_rows(toxic + non_toxic, 0)), labels_df, **options
    )


@pytest.mark.parametrize(
    "max_expressions",
    [2, 500],
    ids=["no table fits", "only the vocabulary does not fit"],
)
def test_scores_are_independent_of_in_memory_table_limit(
    spark, eager_splitting, no_broadcasts, max_expressions
):
    expressions = [
        "grumblewort",
        "snarkle",
        "pifflex",
        "go away",
        "be off",
        "clear out",
        "zörk{}",
        "quib{}",
        "yarp{}",
    ]
    toxic = [make_toxic_text(n, expressions[n % 9].format(n)) for n in range(90)]
    toxic += [
        f"{make_prose(30, n)} {expressions[6 + n % 3].format(n)}"
        for n in range(100, 190)
    ]
    non_toxic = [
        f"{make_prose(30, n)} away go off be out clear {make_prose(30, 1000 + n)}"
        for n in range(200, 900)
    ]
    texts = [
        *(
            make_toxic_text(5000 + n, template.format("issimo"))
            for n, template in enumerate(expressions)
        ),
        non_toxic.pop(),
    ]
    docs_df = documents(
        spark, [*make_document_rows(texts), *make_edge_case_documents(long_words=3000)]
    )

    def collect_scores(model: ToxicityModel) -> np.ndarray:
        return np.array(
            model.score(docs_df).orderBy("doc_id", "ordinary").collect(), float
        )

    bounded_model = fit_model(spark, toxic, non_toxic, max_expressions=max_expressions)
    actual = collect_scores(bounded_model)
    expected = collect_scores(fit_model(spark, toxic, non_toxic))
    assert [score > 0.5 for doc_id, *_, score in actual if 100 <= doc_id < 110] == [
        True
    ] * 9 + [False]
    assert actual[:, :-1] == pytest.approx(expected[:, :-1], rel=1e-12, nan_ok=True)
    assert actual[:, -1] == pytest.approx(expected[:, -1], abs=1e-6)
    assert len(bounded_model.languages.shared_words.keys) == max_expressions


def test_model_table_returns_nan_for_uncached_keys_and_resolves_them_by_join(
    spark, no_broadcasts
):
    rows = [
        (-(2**63), 1, 1.0),
        (-1, 5, 2.0),
        (0, 5, 3.0),
        (63, 5, 4.0),
        (2**63 - 1, 9, 5.0),
    ]
    entries_df = frame(spark, "k bigint, n bigint, v double", rows)
    table = ModelTable.of(
        entries_df, entries_df.k, {"v": entries_df.v}, entries_df.n, max_held=2
    )
    lookup_keys = [*(key for key, _, _ in rows), 7]
    assert table.get(np.array(lookup_keys), 0)[:, 0] == pytest.approx(
        [np.nan, 2, np.nan, np.nan, 5, 0], nan_ok=True
    )
    joined_df = table.attach(
        frame(spark, "k bigint", [(key,) for key in lookup_keys]), "k", "found"
    ).select("k", "found.v")
    assert to_multiset(joined_df) == to_multiset(
        [*((key, value) for key, _, value in rows), (7, None)]
    )


def test_edge_case_documents(spark, model):
    rows = make_edge_case_documents()
    scored = model.score(documents(spark, rows)).collect()
    expected = [(doc_id, not text.strip()) for doc_id, text in ids_and_texts(rows)]
    assert to_multiset(
        (row.doc_id, row.toxic is None and row.score == 0) for row in scored
    ) == to_multiset(expected)
    assert all(0 <= row.score < 0.3 for row in scored)


def test_empty_labels_and_documents(spark):
    model = ToxicityModel.fit(documents(spark, []), frame(spark, SCHEMAS["labels"], []))
    assert model.score(documents(spark, [])).collect() == []
    assert (
        model.score(documents(spark, make_document_rows(["some words"]))).first().score
        == 0.5
    )


def test_job_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }
    held_out = jobs.toxicity_scores(spark, large_sample_dir).where("held_out").collect()
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
