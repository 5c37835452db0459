import re
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES, drop_copies, mix_sources, run
from rollmatch.llm.byte_bpe import decode_ids
from rollmatch.llm.corpus import SCHEMAS, read_documents, get_tokenizer_path
from rollmatch.llm.jobs import (
    BYTE_RANKS_FILE,
    duplicate_classes,
    source_mix,
    token_records,
)
from rollmatch.workspace import materialize
from tests.helpers import to_multiset, frame, read_rows
from tests.llm.samples import documents, make_edge_case_documents, make_prose
from tests.test_reruns import losing_shuffle_output


def test_pipeline_applies_each_stage_and_encodes_remaining_documents(spark, sample_dir):
    stage_dfs = [read_documents(spark, sample_dir)]
    for _, stage in STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, filtered, deduplicated, redacted, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    filtered_by_id = dict(filtered)
    confusion = Counter(
        (label["quality"], label["doc_id"] in filtered_by_id)
        for label in read_rows(sample_dir, "labels")
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )
    assert set(raw) > set(filtered) > set(deduplicated) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated) > 0.85 * len(filtered)

    secret_pattern = re.compile(
        r"[0-9a-f]{24}|AKIA[A-Z0-9]{16}|(?i:password|token|api_?key) *[:=] *\W?\w{6}"
    )
    assert dict(deduplicated).keys() == dict(redacted).keys() and not any(
        secret_pattern.search(text) for _, text in redacted
    )
    assert (
        set(deduplicated) - set(redacted)
        == {row for row in deduplicated if secret_pattern.search(row.text)}
        != set()
    )

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert to_multiset(
        decode_ids(run(spark, sample_dir), get_tokenizer_path(BYTE_RANKS_FILE))
    ) == to_multiset(mixed)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, small_sample_dir, no_broadcasts, name, stage
):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = stage(spark, docs_df, small_sample_dir)
    assert (
        set()
        < {row.doc_id for row in result_df.collect()}
        <= {row.get("doc_id") for row in make_edge_case_documents()}
    )
    assert result_df.dtypes == docs_df.dtypes or name == STAGES[-1][0]
    assert stage(spark, documents(spark, []), small_sample_dir).collect() == []


@pytest.mark.parametrize("stage", [drop_copies, mix_sources])
def test_ties_on_id_and_text_are_broken_independently_of_row_order(
    spark, small_sample_dir, stage
):
    def run_stage(langs: list[str | None]) -> list:
        rows = [
            {"doc_id": 1, "text": make_prose(30, 0), "lang": lang} for lang in langs
        ]
        docs_df = frame(spark, SCHEMAS["documents"], rows).coalesce(1)
        return stage(
            spark,
            docs_df.withColumn("tags", create_map(lit("lang"), "lang")),
            small_sample_dir,
        ).collect()

    assert run_stage(["de", None, "en"]) == run_stage(["en", "de", None]) != []


def test_lost_shuffle_output_does_not_change_results(
    spark, small_sample_dir, no_broadcasts
):
    jobs = duplicate_classes, source_mix, token_records
    baseline = [to_multiset(job(spark, small_sample_dir)) for job in jobs]
    with losing_shuffle_output(spark):
        assert [to_multiset(job(spark, small_sample_dir)) for job in jobs] == baseline
