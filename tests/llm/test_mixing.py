import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollmatch.llm import jobs
from rollmatch.llm.corpus import read_corpus_table
from rollmatch.llm.mixing import MixConfig, mix_documents, pivotal_round, plan_mix
from tests.helpers import to_multiset, frame, explain_plan, read_rows
from tests.llm.samples import documents, make_edge_case_documents, make_prose


def count_words(row: dict) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", row.get("text") or ""))


def compute_reference_targets(rows: list[dict]) -> dict[str | None, float]:
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += count_words(row)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and weights[s] * words_per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: weights[source] * words_per_weight for source in sizes
            } | capped
        capped |= over_cap


def test_pivotal_rounding_is_unbiased_and_preserves_weighted_sum():
    rng = random.Random(0)
    fractions = [0.3, 0.0, 0.9, 0.5, 0.25, 0.6]
    sizes = [50, 7, 3, 20, 20, 1]
    trials = np.array(
        [
            pivotal_round(fractions, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert trials @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert ((0 < trials) & (trials < 1)).sum(axis=1).max() == 1
    assert trials.mean(axis=0) == pytest.approx(fractions, abs=0.015)


def test_multi_level_rounding_meets_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["é", "😀", "\uffff", "Z", None]
    rows = [
        {"doc_id": n + 10, "text": make_prose(5 + n % 40, n), "source": sources[n % 11]}
        for n in range(600)
    ]
    rows += make_edge_case_documents(long_words=100)
    config = MixConfig(weights=(1, 2, 3), fan_in=8)
    plan = plan_mix(documents(spark, rows), config).collect()
    assert to_multiset(row[:3] for row in plan) == to_multiset(
        (row.get("doc_id"), row.get("source"), count_words(row)) for row in rows
    )
    assert to_multiset(
        plan_mix(documents(spark, rows[::-1]).repartition(7), config)
    ) == to_multiset(plan)

    for source, target in compute_reference_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row.copies - target / row.source_size) < 1 and row.copies <= 3
            for row in source_rows
            if row.size
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixed_documents_match_plan_with_weights_table(spark):
    docs_df = documents(spark, make_edge_case_documents())
    config = MixConfig(
        frame(spark, "source string, weight int", [("b", 5), (None, 1), ("absent", 9)]),
        share=0.02,
    )
    mixed_df = mix_documents(docs_df, config)
    planned_copies = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_copies[row.doc_id] += row.copies
    sampled_rows = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and set(sampled_rows) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in sampled_rows) == +planned_copies
    assert {row.source for row in sampled_rows} == {"b", None}


def test_mixing_shuffles_the_documents_once(spark, sample_dir, no_broadcasts):
    plan = explain_plan(
        mix_documents(read_corpus_table(spark, sample_dir, "documents"), MixConfig()),
        "simple",
    )
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}]])
def test_plan_samples_nothing_from_empty_input_or_null_text(spark, rows):
    assert to_multiset(plan_mix(documents(spark, rows), MixConfig())) == to_multiset(
        (1, None, 0, 0, 0.0, 0) for _ in rows
    )


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    targets = compute_reference_targets(list(docs_by_id.values()))
    sampled_words = defaultdict(int)
    for row in jobs.source_mix(spark, sample_dir).collect():
        document = docs_by_id.pop(row.doc_id)
        assert (row.size, row.target) == (
            count_words(document),
            pytest.approx(targets[document["source"]]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[document["source"]] += row.taken
    assert not docs_by_id
    assert sum(
        abs(sampled_words[source] - target) for source, target in targets.items()
    ) < 0.02 * sum(targets.values())
