import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from rollmatch.llm import repeats
from rollmatch.llm.corpus import SCHEMAS
from rollmatch.llm.mixing import MixConfig, mix_documents, plan_mix
from rollmatch.llm.quality import score_quality
from rollmatch.llm.repeats import repeat_rows
from tests.helpers import to_multiset, frame, explain_plan
from tests.llm.samples import documents, make_edge_case_documents

COUNTS = [("a", 1), (None, 10), ("c", 11), ("hot", 2001)]
COPIES = [
    (name, times, copy_index) for name, times in COUNTS for copy_index in range(times)
]


@pytest.fixture
def short_runs(monkeypatch):
    monkeypatch.setattr(repeats, "RUN_LENGTH", 10)


def test_small_repeat_counts_avoid_shuffle(spark):
    repeated_df = repeat_rows(
        frame(spark, "name string, times bigint", COUNTS), "times"
    )
    assert to_multiset(repeated_df) == to_multiset(COPIES)
    assert "Exchange" not in explain_plan(repeated_df)


def test_large_repeat_counts_are_spread_across_partitions(spark, short_runs):
    repeated_df = repeat_rows(
        frame(spark, "name string, times bigint", COUNTS), "times"
    )
    assert to_multiset(repeated_df) == to_multiset(COPIES)
    assert (
        max(to_multiset(repeated_df.select(spark_partition_id())).values())
        < len(COPIES) / 3
    )


def test_mixing_and_scoring_preserve_count_of_heavily_duplicated_row(spark, short_runs):
    docs_df = documents(
        spark,
        [*make_edge_case_documents(long_words=100), *[{"text": "page not found"}] * 95],
    )
    # With a single source, mixing samples each document exactly once.
    docs_df = docs_df.withColumn("source", lit("web"))
    non_blank_df = docs_df.where(col("text").rlike(r"\w"))
    assert to_multiset(mix_documents(docs_df, MixConfig())) == to_multiset(non_blank_df)
    assert to_multiset(
        plan_mix(docs_df, MixConfig()).where("copies = 1").select("doc_id")
    ) == to_multiset(non_blank_df.select("doc_id"))
    scored_df = score_quality(
        docs_df, frame(spark, SCHEMAS["labels"], []), col("source"), col("lang")
    )
    assert to_multiset(scored_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )
