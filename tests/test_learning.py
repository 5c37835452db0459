"""Tests for the ML jobs: held-out accuracy, data leakage and synthetic cases. All names are fictional."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rollmatch.learning import blocking, matcher
from rollmatch.learning.classifier import Classifier
from rollmatch.learning.person_features import (
    with_pair_features,
    with_person_attributes,
)
from rollmatch.plans import learned
from rollmatch.sources.dataset import read_sources, read_table
from rollmatch.sources.tables import Store
from tests.helpers import to_multiset, frame, people, read_rows, write_tables


def area_under_roc(scores_and_labels):
    negatives = sorted(score for score, label in scores_and_labels if label is False)
    positives = [score for score, label in scores_and_labels if label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir):
    """Train on the large sample and return the review scores and the store containing the model."""
    store = Store(spark)
    reviews_df = read_table(spark, large_sample_dir, "link_reviews")
    return (
        matcher.score_reviews(
            reviews_df, *read_sources(spark, large_sample_dir), store
        ).collect(),
        store,
    )


def test_pair_scores_meet_held_out_auc_threshold(large_sample_dir, trained):
    scores, store = trained
    labels = {
        row["review_id"]: row["same_person"]
        for row in read_rows(large_sample_dir, "link_reviews")
    }
    auc = area_under_roc(
        [(row.score, labels[row.review_id]) for row in scores if row.held_out]
    )
    assert auc > 0.95
    assert store.table("quality").read().first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_held_out_labels_and_keys_do_not_affect_scores(
    spark, large_sample_dir, trained
):
    reviews_df = read_table(spark, large_sample_dir, "link_reviews")
    flipped_df = reviews_df.withColumn(
        "same_person", col("same_person") != (col("row_id") % 5 == 0)
    )
    blank_key_dfs = (
        df.withColumn("emd5", lit("")) for df in read_sources(spark, large_sample_dir)
    )
    scores = {
        row.review_id: row.score
        for row in matcher.score_reviews(
            flipped_df, *blank_key_dfs, Store(spark)
        ).collect()
    }
    assert scores == pytest.approx(
        {row.review_id: row.score for row in trained[0]}, abs=1e-4
    )


def test_every_review_with_both_records_is_scored_once(spark, data_dir):
    feed_ids = {row["id"] for row in read_rows(data_dir, "feed_people")}
    row_ids = {row["row_id"] for row in read_rows(data_dir, "roster")}
    reviews = read_rows(data_dir, "link_reviews")
    valid_reviews = [
        row
        for row in reviews
        if row["feed_id"] in feed_ids and row["row_id"] in row_ids
    ]
    actual = learned.learned_pair_scores(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (row["review_id"], row["row_id"] % 5 == 0) for row in valid_reviews
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_single_class_training_gives_neutral_scores_and_no_links(spark, tmp_path):
    person = dict(name="Ann Lee", job="Cook", company="Oak")
    data_dir = write_tables(
        tmp_path,
        feed_people=[person | dict(id="1", emd5="a")],
        roster=[person | dict(row_id=1, emd5="a"), person | dict(row_id=5, emd5="b")],
        link_reviews=[(1, "1", 1, True, None), (2, "1", 5, False, None)],
    )
    assert to_multiset(learned.learned_pair_scores(spark, data_dir)) == to_multiset(
        [(1, False, 0.5), (2, True, 0.5)]
    )
    assert learned.learned_link_unmatched(spark, data_dir).isEmpty()
    assert to_multiset(learned.learned_job_change_risk(spark, data_dir)) == to_multiset(
        [("a", False, False, 0.5)]
    )


def get_validated_links(spark, data_dir):
    """Validate the proposed links and return three mappings: row id to feed id, feed id to keys, row id to key."""
    feed_keys = defaultdict(set)
    for row in read_rows(data_dir, "feed_people"):
        feed_keys[row["id"]].add(row["emd5"])
    roster_keys = {row["row_id"]: row["emd5"] for row in read_rows(data_dir, "roster")}
    links = learned.learned_link_unmatched(spark, data_dir).collect()
    assert len({link.row_id for link in links}) == len(links)
    for row_id, feed_id, score in links:
        assert feed_id is not None and 0.5 <= score <= 1
        assert any(
            key is None or key != roster_keys[row_id] for key in feed_keys[feed_id]
        )
    return {link.row_id: link.feed_id for link in links}, dict(feed_keys), roster_keys


def test_links_exclude_pairs_already_matched_by_key(spark, data_dir):
    get_validated_links(spark, data_dir)


def test_links_have_high_recall_and_few_false_positives_on_held_out_reviews(
    spark, large_sample_dir
):
    links, feed_keys, roster_keys = get_validated_links(spark, large_sample_dir)
    predictions_by_label = defaultdict(list)
    for review in read_rows(large_sample_dir, "link_reviews"):
        feed_id = review["feed_id"]
        row_id = review["row_id"]
        keys = feed_keys.get(feed_id, set()) - {None}
        if (
            row_id % 5 == 0
            and feed_id in feed_keys
            and row_id in roster_keys
            and roster_keys[row_id] not in keys
        ):
            is_linked = row_id in links and (
                links[row_id] == feed_id or bool(keys & feed_keys[links[row_id]])
            )
            predictions_by_label[review["same_person"]].append(is_linked)
    assert sum(predictions_by_label[True]) / len(predictions_by_label[True]) > 0.7
    assert sum(predictions_by_label[False]) / len(predictions_by_label[False]) < 0.05


def search(model, feed_df, roster_df):
    roster_attrs_df = with_person_attributes(roster_df, "roster", "row_id", "emd5")
    return matcher.select_best_links(
        model,
        matcher.build_candidate_features(feed_df, roster_attrs_df),
        roster_attrs_df,
    )


def test_true_match_with_typos_ranks_first_for_any_block_size(spark, trained):
    model = Classifier.load(trained[1])
    feed = []
    roster = []
    for block_size, year in ((16, 1960), (17, 1970), (600, 1980)):
        person, birthdate = dict(name=f"Ann{block_size} Lee{block_size}"), date(
            year, 1, 2
        )
        positions = {
            n: dict(job=f"job {n}" * (1 + n % 3), company=f"firm {n % 50}")
            for n in range(1, block_size)
        }
        positions[block_size // 2] = dict(
            job="harbour pilod", company="Northwater Fleed"
        )
        positions[0] = dict(job="harbour pilot", company="Northwater Fleet")
        feed += [
            dict(
                person,
                id=f"{block_size}-{n}",
                emd5=f"k{n}",
                birthdate=str(birthdate),
                **position,
            )
            for n, position in positions.items()
        ]
        # The exact match has the same key as the roster row, so it is excluded from the candidates.
        for n in range(16):
            roster.append(
                dict(
                    person,
                    row_id=1000 * block_size + n,
                    emd5=f"k{n % 7}",
                    birthdate=birthdate,
                    **positions[n],
                )
            )
    feed = frame(spark, "feed_people", feed)
    roster = frame(spark, "roster", roster)
    links = search(model, feed, roster).collect()
    assert {link.feed_id for link in links if link.row_id % 1000 == 0} == {
        "16-8",
        "17-8",
        "600-300",
    }

    blocking_condition = " OR ".join(
        " AND ".join(f"feed.{name} = roster.{name}" for name in rule)
        for rule in blocking.BLOCKING_RULES
    )
    feed_attrs_df = with_person_attributes(feed, "feed", col("emd5").alias("feed_key"))
    pairs_df = feed_attrs_df.join(
        with_person_attributes(roster, "roster", "row_id", "emd5"),
        expr(blocking_condition),
    ).where("feed_key != emd5")
    best_scores_df = (
        model.score(with_pair_features(pairs_df), "score")
        .groupBy("row_id")
        .agg(F.max("score").alias("score"))
    )
    assert to_multiset((link.row_id, link.score) for link in links) == to_multiset(
        best_scores_df.where("score >= 0.5")
    )


@pytest.mark.usefixtures("eager_splitting")
def test_records_with_identical_attributes_are_scored_once_and_linked_across_keys(
    spark, trained
):
    rows = [
        dict(id=str(n), row_id=n, emd5=str(n), name="Ann Lee", job="Cook", company="X")
        for n in range(600)
    ]
    feed_df = frame(
        spark, "feed_people", [dict(row, birthdate="1980-01-02") for row in rows]
    )
    roster_df = frame(
        spark, "roster", [dict(row, birthdate=date(1980, 1, 2)) for row in rows]
    )
    assert (
        matcher.build_candidate_features(
            feed_df, with_person_attributes(roster_df, "roster")
        ).count()
        == 1
    )
    links = search(Classifier.load(trained[1]), feed_df, roster_df).collect()
    assert len(links) == 600 and all(link.feed_id != str(link.row_id) for link in links)


def test_change_risk_labels_every_feed_key(spark, data_dir):
    jobs_by_table = {name: defaultdict(set) for name in ("feed_people", "roster")}
    for name, jobs_by_key in jobs_by_table.items():
        for row in read_rows(data_dir, name):
            jobs_by_key[row["emd5"]] |= {row["job"]} - {None}
    expected = [
        (
            key,
            (
                not feed_jobs & jobs_by_table["roster"][key]
                if feed_jobs and jobs_by_table["roster"][key]
                else None
            ),
            key.endswith(("0", "1", "2")),
        )
        for key, feed_jobs in jobs_by_table["feed_people"].items()
        if key is not None
    ]
    actual = learned.learned_job_change_risk(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert all(0 <= row.risk <= 1 for row in actual)


def test_change_risk_meets_held_out_auc_threshold(spark, large_sample_dir):
    held_out_df = learned.learned_job_change_risk(spark, large_sample_dir).where(
        "held_out"
    )
    assert area_under_roc(held_out_df.select("risk", "job_differs").collect()) > 0.67


def test_job_title_groups_ignore_word_order_typos_abbreviations_and_qualifiers(
    spark, tmp_path
):
    variants = {
        "Kiln technician": [
            "Technician, kiln",
            "KILN TECH",
            "Kiln tecnhician",
            "Sr. Kiln technician",
        ],
        "Dairy manager": ["Dairy mgr.", "Dairy manager (nights)", "Sr. Dairy manager"],
        "Dairy technician": [
            'Dairy technician "acting"',
            "Dairy tech",
            "Sr. Dairy technician",
        ],
        "Café clerk": ["Cafe clerk\n", "Cafe\u0301 clerk"],
    }
    canonical_rows = [
        (f"{title} {n}", title, "X") for title in variants for n in range(15)
    ]
    variant_rows = [
        (f"{title} {n}", text, "X")
        for title, texts in variants.items()
        for n, text in enumerate(texts)
    ]
    job_change_rows = [
        ("Café clerk 9", "Kiln technician", "X"),
        ("Café clerk 8", "Café clerk", "X"),
    ]
    edge_case_rows = [
        (None, None, None),
        ("x", "", None),
        ("x", "!!", None),
        ("y", "(vacant)", None),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_people=people(*canonical_rows),
        roster=people(*variant_rows, *job_change_rows, *edge_case_rows),
    )

    actual = {
        row.job: row
        for row in learned.learned_job_title_groups(spark, data_dir).collect()
    }
    expected = {
        text: title for title, texts in variants.items() for text in (title, *texts)
    } | {"(vacant)": "(vacant)"}
    assert {job: row.occupation for job, row in actual.items()} == expected
    clerk_row = actual["Café clerk"]
    assert (
        clerk_row.matched_keys,
        clerk_row.different_job_percent,
        clerk_row.different_occupation_percent,
    ) == (4, 75, 25)


def test_company_aliases_require_shared_employees_not_just_similar_names(
    spark, tmp_path
):
    move_counts = {
        ("Harwick Freight Ltd", "Harwick Freight Ltd"): 40,
        ("Harwick Fregiht Ltd", "Harwick Freight Ltd"): 2,
        ("HARWICK FREIGHT, LTD.", "Harwick Freight Ltd"): 1,
        ("Harwick", "Harwick Freight Ltd"): 3,
        ("Marwick Freight Ltd", "Marwick Freight Ltd"): 12,
        ("Marwick Freight Ltd", "Harwick Freight Ltd"): 1,
        ("Olden Mills", "Novatex"): 8,
        ("Bellhop Inc", "Bellhop Inc"): 60,
        ("Bellhop Inc", "Novatex"): 4,
        (None, "?!"): 1,
    }
    pairs = [pair for pair, n_people in move_counts.items() for _ in range(n_people)]
    feed, roster = (
        people(*((str(n), "Cook", pair[side]) for n, pair in enumerate(pairs)))
        for side in (0, 1)
    )
    aliases_df = learned.learned_company_aliases(
        spark, write_tables(tmp_path, feed_people=feed, roster=roster)
    )
    assert to_multiset(
        aliases_df.where("reason <> 'canonical'").select(
            "company", "canonical_company", "reason"
        )
    ) == to_multiset(
        [
            ("Harwick Fregiht Ltd", "Harwick Freight Ltd", "misspelled"),
            ("HARWICK FREIGHT, LTD.", "Harwick Freight Ltd", "spelling"),
            ("Harwick", "Harwick Freight Ltd", "shortened"),
            ("Olden Mills", "Novatex", "renamed"),
        ]
    )
    assert aliases_df.count() == 8


@pytest.mark.parametrize(
    "job, column, group",
    [
        (learned.learned_job_title_groups, "job", "occupation"),
        (learned.learned_company_aliases, "company", "canonical_company"),
    ],
)
def test_every_spelling_maps_to_one_canonical_group_member(
    spark, data_dir, job, column, group
):
    values = {
        row[column] or ""
        for name in ("feed_people", "roster")
        for row in read_rows(data_dir, name)
    }
    actual = job(spark, data_dir).select(column, group).collect()
    assert sorted(value for value, _ in actual) == sorted(
        value for value in values if any(map(str.isalnum, value))
    )
    group_by_value = dict(actual)
    assert all(group_by_value[name] == name for name in group_by_value.values())
