"""Compare jobs whose exact results are hard to express in SQL with brute-force Python implementations."""

import math
import re
from collections import Counter, defaultdict

import pytest

from rollmatch.operators import breakdowns
from rollmatch.plans.breakdowns import company_move_rank
from rollmatch.plans.comparison import cosmetic_job_differences
from rollmatch.plans.learned import agreement_weights
from rollmatch.plans.linking import similar_name_links
from rollmatch.plans.reconciliation import reconcile_trial_run
from rollmatch.schema import PERSON_FIELDS, SHARED_ATTRIBUTES
from tests.helpers import to_multiset, edit_distance, read_rows


def brute_force_join(data_dir, join_key):
    """Inner join feed and roster rows on a non-null join key. Birthdates are compared and returned as strings."""
    roster_by_key = defaultdict(list)
    for row in read_rows(data_dir, "roster"):
        row["birthdate"] = row["birthdate"] and row["birthdate"].isoformat()
        roster_by_key[row[join_key]].append(row)
    feed_rows = (
        row for row in read_rows(data_dir, "feed_people") if row[join_key] is not None
    )
    return [
        (feed_row, roster_row)
        for feed_row in feed_rows
        for roster_row in roster_by_key[feed_row[join_key]]
    ]


def clean(text):
    return re.sub("[ \t\r\n]+", " ", (text or "").lower()).strip(" ")


def within_two_edits(left, right):
    return abs(len(left) - len(right)) <= 2 and edit_distance(left, right) <= 2


def test_cosmetic_job_differences_match_brute_force(spark, data_dir):
    precedence = ["identical", "cosmetic", "typo", "different", "unknown"]

    def classify_difference(left, right):
        if not clean(left) or not clean(right):
            return "unknown"
        if clean(left) == clean(right):
            return "identical" if left == right else "cosmetic"
        return "typo" if within_two_edits(clean(left), clean(right)) else "different"

    labels_by_key = defaultdict(list)
    for feed, roster in brute_force_join(data_dir, "emd5"):
        labels_by_key[feed["emd5"]].append(
            classify_difference(feed["job"], roster["job"])
        )
    expected = [
        (key, min(labels, key=precedence.index))
        for key, labels in labels_by_key.items()
    ]
    assert to_multiset(cosmetic_job_differences(spark, data_dir)) == to_multiset(
        expected
    )


def test_similar_name_links_match_brute_force(spark, data_dir):
    shares_key = defaultdict(bool)
    for feed, roster in brute_force_join(data_dir, "birthdate"):
        names = clean(feed["name"]), clean(roster["name"])
        if (
            feed["birthdate"] != "1900-01-01"
            and not {"", "unknown"} & set(names)
            and edit_distance(*names) in (1, 2)
        ):
            same_key = feed["emd5"] is not None and feed["emd5"] == roster["emd5"]
            shares_key[feed["birthdate"], *names, edit_distance(*names)] |= same_key
    actual = [
        (row.birthdate.isoformat(), *row[1:])
        for row in similar_name_links(spark, data_dir).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (*link, shared) for link, shared in shares_key.items()
    )


def test_employer_rank_matches_brute_force(spark, data_dir):
    assert_employer_rank_is_exact(spark, data_dir)


@pytest.mark.parametrize("tables", ["small_sample_dir", "awkward_dir"])
def test_employer_rank_matches_brute_force_without_edge_expansion(
    spark, request, monkeypatch, tables
):
    monkeypatch.setattr(breakdowns, "FEW_EMPLOYERS", 1)
    assert_employer_rank_is_exact(spark, request.getfixturevalue(tables))


def assert_employer_rank_is_exact(spark, data_dir):
    moves = {
        (feed["emd5"], feed["company"], roster["company"])
        for feed, roster in brute_force_join(data_dir, "emd5")
    }
    edges = Counter(
        (src, dst) for _, src, dst in moves if None not in (src, dst) and src != dst
    )
    moves_in, moves_out = Counter(), Counter()
    for (src, dst), weight in edges.items():
        moves_out[src] += weight
        moves_in[dst] += weight
    companies = {*moves_in, *moves_out}
    scores = {company: 1 / len(companies) for company in companies}
    for _ in range(20):
        dangling_mass = sum(
            score for company, score in scores.items() if not moves_out[company]
        )
        contributions = {
            company: dangling_mass / len(companies) for company in companies
        }
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / moves_out[src]
        scores = {
            company: 0.15 / len(companies) + 0.85 * contributions[company]
            for company in companies
        }

    actual = company_move_rank(spark, data_dir).collect()
    assert {row.company: row.score for row in actual} == pytest.approx(
        scores, rel=1e-10
    )
    assert to_multiset(
        (row.company, row.moves_in, row.moves_out) for row in actual
    ) == to_multiset(
        (company, moves_in[company], moves_out[company]) for company in companies
    )


def test_agreement_weights_match_brute_force(spark, data_dir):
    agreement_vectors = [
        [
            feed[name] is not None and feed[name] == roster[name]
            for name in SHARED_ATTRIBUTES
        ]
        for feed, roster in brute_force_join(data_dir, "emd5")
    ]
    actual = agreement_weights(spark, data_dir).collect()
    if not agreement_vectors:
        assert not actual
        return

    def likelihood(vector, probs):
        return math.prod(
            prob if agrees else 1 - prob
            for agrees, prob in zip(vector, probs, strict=True)
        )

    def clamp(value):
        return min(max(value, 0.0001), 0.9999)

    def estimate_rates(weights):
        return [
            clamp(math.sumprod(weights, column) / sum(weights))
            for column in zip(*agreement_vectors, strict=True)
        ]

    prior, m_probs, u_probs = 0.5, [0.9] * 4, [0.1] * 4
    for _ in range(20):
        joint_probs = [
            (
                prior * likelihood(vector, m_probs),
                (1 - prior) * likelihood(vector, u_probs),
            )
            for vector in agreement_vectors
        ]
        posteriors = [
            p_match / (p_match + p_non_match) for p_match, p_non_match in joint_probs
        ]
        prior, m_probs, u_probs = (
            clamp(sum(posteriors) / len(posteriors)),
            estimate_rates(posteriors),
            estimate_rates([1 - prob for prob in posteriors]),
        )
    assert [row.attribute for row in actual] == list(SHARED_ATTRIBUTES)
    for row, expected in zip(actual, zip(m_probs, u_probs, strict=True), strict=True):
        assert row[1:] == pytest.approx((*expected, prior), rel=1e-8)


@pytest.mark.parametrize("limit", [100, 0])
def test_trial_run_matches_only_sampled_rows(spark, data_dir, limit):
    sampled_rows = reconcile_trial_run(spark, data_dir, limit=limit).collect()
    for side, table in (("feed", "feed_people"), ("roster", "roster")):
        source_rows = to_multiset(
            [row[name] for name in PERSON_FIELDS] for row in read_rows(data_dir, table)
        )
        side_rows = [row for row in sampled_rows if row.side == side]
        assert len(side_rows) == min(source_rows.total(), limit or math.inf)
        assert to_multiset(row[1:5] for row in side_rows) <= source_rows
        other_keys = {row.emd5 for row in sampled_rows if row.side != side}
        for row in side_rows:
            expected = "both" if row.emd5 in other_keys else f"{side}_only"
            assert row.presence == (None if row.emd5 is None else expected)
