import math
import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from rollmatch.llm import jobs, similarity_links, tf_idf
from rollmatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from rollmatch.llm.similarity_links import find_linked_groups
from rollmatch.llm.weighted_minhash import consistent_weighted_samples
from rollmatch.llm.words import split_words
from tests.helpers import to_multiset, frame, read_rows
from tests.llm.samples import (
    documents,
    replace_random_words,
    ids_and_texts,
    make_document_rows,
    make_edge_case_documents,
    make_prose,
)


def brute_force_classes(rows: list[dict]) -> list[tuple[int, int]]:
    counts = {}
    for _, text in ids_and_texts(rows):
        words = re.findall(r"[^\W_]+", text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    postings = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            postings[shingle].append(text)

    def tf_idf_weight(text: str, shingle: tuple) -> float:
        return (1 + math.log(counts[text][shingle])) * (
            2 - math.log(len(postings[shingle]), len(counts) + 1)
        )

    totals = {
        text: sum(tf_idf_weight(text, shingle) for shingle in shingles)
        for text, shingles in counts.items()
    }
    classes = {text: {text} for text in counts}
    for left, right in {
        pair
        for texts in set(map(tuple, postings.values()))
        for pair in combinations(texts, 2)
    }:
        overlap = sum(
            min(tf_idf_weight(left, s), tf_idf_weight(right, s))
            for s in counts[left].keys() & counts[right].keys()
        )
        if overlap >= 0.8 * (totals[left] + totals[right] - overlap):
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(ids_and_texts(rows), reverse=True)
    }
    return [
        (doc_id, min(map(min_id_by_text.get, classes[text])))
        for doc_id, text in ids_and_texts(rows)
    ]


def test_split_words_ignores_case_and_punctuation_and_respects_text_boundaries():
    texts = [
        "Größe, “extraordinarily”—long\xa0x",
        "",
        "GRÖßE extraordinarily long",
        "x",
        "?!",
        "extraordinarilx",
    ]
    words = split_words(pa.array(texts))
    original, empty, case_variant, single_word, punctuation, typo = (
        words.hashes[a:b].tolist() for a, b in pairwise(words.offsets)
    )
    assert (
        original == case_variant + single_word
        and len(set(original + typo)) == 5
        and empty == punctuation == []
    )
    assert np.diff(words.shingles(3)[1]).tolist() == [2, 0, 1, 1, 0, 1]


@pytest.mark.parametrize("factor", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(factor):
    rng = np.random.default_rng(0)
    features = rng.integers(2**63, size=600).astype(np.uint64)
    weights = rng.uniform(1, 4, 600)
    left = np.where(np.arange(600) < 550, weights, 0)
    right = np.where(np.arange(600) >= 30, factor * weights, 0)
    samples = [
        consistent_weighted_samples(features[vector > 0], vector[vector > 0], 4000)
        for vector in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.025)


def test_classes_match_brute_force_on_chains_and_near_misses(
    spark, monkeypatch, eager_splitting, no_broadcasts
):
    monkeypatch.setattr(tf_idf, "BLOCK_BYTES", 20_000)
    chain = [make_prose(200, 1)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 3, seed))
    variants = [
        replace_random_words(make_prose(200, 2), 1 + seed % 5, 100 + seed)
        for seed in range(60)
    ]
    shared_footer_texts = [
        make_prose(60, seed) + " " + make_prose(150, 3) for seed in range(10, 30)
    ]
    rows = make_document_rows(
        [
            *chain,
            *variants,
            *shared_footer_texts,
            *[make_prose(30, 4)] * 60,
            make_prose(30, 4).upper(),
            "a b",
            "A, b!",
            "a c",
        ]
    )
    expected = brute_force_classes(rows)
    assert to_multiset(
        near_duplicate_classes(documents(spark, rows)).drop("class_size")
    ) == to_multiset(expected)
    assert 25 < len({class_id for _, class_id in expected}) < 80


def test_finds_all_links_between_non_pivot_documents(
    spark, monkeypatch, eager_splitting
):
    monkeypatch.setattr(similarity_links, "TILE_WEIGHT", 150)
    rng = random.Random(0)
    sets = [
        frozenset(range(start, start + rng.randint(30, 50)))
        for start in rng.choices(range(1, 300), k=150)
    ]
    doc_freq = Counter(feature for features in sets for feature in features)
    rows = []
    for n, members in enumerate(map(sorted, sets)):
        features, weights = np.array(members, np.int64), np.ones(
            len(members), np.float32
        )
        prefix_indices, heaviest = tf_idf.select_prefix_shingles(
            weights, np.array([doc_freq[member] for member in members]), 0.8 - 1e-9
        )
        serialized = features.tobytes(), weights.tobytes()
        rows.append(
            (
                bytes([n]),
                len(members),
                n,
                *serialized,
                [7],
                features[prefix_indices],
                heaviest,
            )
        )

    expected = {n: frozenset([n]) for n in range(len(sets))}
    for left, right in combinations(expected, 2):
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right]):
            expected |= dict.fromkeys(
                merged := expected[left] | expected[right], merged
            )
    actual = defaultdict(set)
    for digest, group in find_linked_groups(
        frame(spark, tf_idf.VECTOR_SCHEMA, rows), 0.8 - 1e-9
    ).collect():
        actual[group[0]].add(digest[0])
    assert set(map(frozenset, actual.values())) == {
        group for group in expected.values() if len(group) > 1
    }
    assert len(actual) > 10


def test_large_groups_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    row_counts = []
    for name in ("_verified", "_links_in_tiles"):
        original = getattr(similarity_links, name)
        counting_spy = partial(
            lambda func, df, *args: row_counts.append(df.count()) or func(df, *args),
            original,
        )
        monkeypatch.setattr(similarity_links, name, counting_spy)
    near_duplicates = [
        replace_random_words(make_prose(150, 0), 1, seed) for seed in range(1000)
    ]
    paired_texts = [
        f"{make_prose(40, n)} {make_prose(100, 9999)} {suffix}"
        for n in range(1, 1001)
        for suffix in "ab"
    ]
    classes = near_duplicate_classes(
        documents(spark, make_document_rows(near_duplicates + paired_texts))
    ).collect()
    assert Counter(row.class_size for row in classes) == {1000: 1000, 2: 2000}
    n_pairs, n_probes = row_counts
    assert n_pairs < 30_000 and n_probes < 300


def test_deduplication_keeps_one_row_per_class_on_edge_case_documents(spark):
    rows = make_edge_case_documents()
    docs_df = documents(
        spark,
        [*rows, {"doc_id": 9, "text": replace_random_words(rows[3]["text"], 100, 0)}],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (-4,), (5,), (6,), (6,), (None,), (2**62,)]
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_classes(read_rows(sample_dir, "documents"))
    assert to_multiset(jobs.duplicate_classes(spark, sample_dir)) == to_multiset(
        expected
    )
