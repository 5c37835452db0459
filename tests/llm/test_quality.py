import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, length, lit

from rollmatch.llm import jobs
from rollmatch.llm.corpus import SCHEMAS
from rollmatch.llm.quality import (
    combine_with_site_rates,
    filter_by_quality_score,
    score_quality,
    parse_host_and_path,
)
from tests.helpers import to_multiset, frame, read_rows
from tests.llm.samples import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    make_prose,
)

OBSERVATION_SCHEMA = "host string, path string, logit double, good double"


def site_columns() -> dict:
    return {"host": col("source"), "path": col("lang")}


def test_parses_host_and_path_from_url(spark):
    urls_df = frame(
        spark,
        "url string",
        zip(["https://WWW.Example.org/blog/1?x", "http://a.example/x", "::", None]),
    )
    assert list(map(tuple, urls_df.select(*parse_host_and_path("url")).collect())) == [
        ("example.org", "blog"),
        ("a.example", ""),
        (None, None),
        (None, None),
    ]


def test_shrinkage_recovers_beta_prior_of_host_rates(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(7, 3, 1500)
    rows = [
        (f"h{n}", "", 0.0, float(rng.random() < rate))
        for n, rate in enumerate(rates)
        for _ in range(20)
    ]
    rows += [
        ("lone", "", 0.0, 0.0),
        *[("few", "", 0.0, 0.0)] * 3,
        *[("many", "", 0.0, 0.0)] * 41,
    ]
    combined_df = combine_with_site_rates(frame(spark, OBSERVATION_SCHEMA, rows))
    posterior = dict(
        combined_df.where("host NOT LIKE 'h%'").select("host", "host_rate").collect()
    )
    assert posterior == pytest.approx(
        {"lone": 7 / 10, "few": 7 / 12, "many": 7 / 50}, abs=0.025
    )


def test_site_rates_decide_borderline_predictions_but_not_confident_ones(
    spark, eager_splitting, no_broadcasts
):
    site_rates = {
        ("hot", "news"): 0.95,
        ("hot", "tags"): 0.05,
        ("spam", "a"): 0.05,
        ("fine", "a"): 0.95,
    }
    rows = [
        (*site, 9.0, float(n < 100 * rate))
        for site, rate in site_rates.items()
        for n in range(100)
    ]
    rows += [
        (*site, logit, 0.5)
        for site in [*site_rates, ("spam", "new"), ("fine", "new")]
        for logit in (0.0, -8.0)
    ]
    combined = combine_with_site_rates(frame(spark, OBSERVATION_SCHEMA, rows)).collect()
    assert len(combined) == len(rows)
    accepted_sites = {
        (row.host, row.path) for row in combined if row.logit == 0 and row.score > 0.5
    }
    assert accepted_sites == {("hot", "news"), ("fine", "a"), ("fine", "new")}
    assert all((row.score > 0.5) == (row.logit > 0) for row in combined if row.logit)


def test_filter_drops_low_quality_text_and_preserves_edge_case_documents(spark):
    low_quality = [
        make_prose(60, n).upper().replace(" ", "!! ") if n % 2 else "again " * (n + 20)
        for n in range(60)
    ]
    high_quality = [make_prose(40 + 7 * n, n) for n in range(200)]
    labels = [(n, int(n >= 160), None) for n in range(100, 360) if n % 4 < 2] + [
        (None, 1, 1),
        (102, None, 0),
    ]
    docs_df = documents(
        spark,
        make_document_rows(low_quality + high_quality) + make_edge_case_documents(),
    )
    filtered_df = filter_by_quality_score(
        docs_df, frame(spark, SCHEMAS["labels"], labels * 2), **site_columns()
    )
    is_prose = (length("text") > 100) & ~coalesce(
        col("doc_id").between(100, 159), lit(False)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.where(length("text") > 100)) == to_multiset(
        docs_df.where(is_prose)
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    scored_df = score_quality(
        documents(spark, rows), frame(spark, SCHEMAS["labels"], []), **site_columns()
    )
    assert to_multiset(scored_df.select("doc_id", "score")) == to_multiset(
        (row.get("doc_id"), 0.5) for row in rows
    )


def test_job_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_sample_dir, "labels")
    }
    held_out = jobs.quality_scores(spark, large_sample_dir).where("held_out").collect()
    confusion = to_multiset(
        (labels[row.doc_id], row.keep) for row in held_out if row.doc_id in labels
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )
