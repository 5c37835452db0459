"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256

import pytest

from rollmatch.llm import jobs
from rollmatch.llm.secret_scan import (
    RULES,
    find_candidate_docs,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from rollmatch.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    Query,
    required_trigrams,
)
from tests.helpers import to_multiset, explain_plan, read_rows
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_document_rows,
    make_edge_case_documents,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "Secret",
        "token",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ),
    *(
        "abc",
        "hunter22",
        HEX,
        HEX[:23],
        ACCESS,
        ACCESS[:19],
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "ftp://me:pw@",
    ),
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    f"eyJ{'a' * 8}.eyJ{'b' * 8}.{'c' * 16}",
    "Authorization: Bearer " + "z" * 20,
]


def brute_force_scan(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (RULES[rule_idx].kind, start, end) for start, rule_idx, end in sorted(matches)
    ]


def holds(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_required_trigrams_for_simple_patterns():
    assert required_trigrams("AKIA[A-Z0-9]+") == AllOf(frozenset(["aki", "kia"]))
    assert required_trigrams(r"(abc|xy[zw])\d+") == AnyOf(
        frozenset(["abc", "xyz", "xyw"])
    )
    assert required_trigrams("abcd?") == "abc"
    assert [
        rule.kind for rule in RULES if required_trigrams(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", "[^a]bc", r"\p{L}abc", "[a[b]]cd", r"a\vb", "éèê"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert required_trigrams(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives_on_random_patterns():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        atoms = ["a", "b", "C", "ab", "bca", "[ab]", "[^a]", ".", r"\b", "(?=a)"]
        atoms += (
            [f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"] * 3
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "?", "{0,2}", "{2}", "{1,4}"]
        return "".join(
            f"(?:{atom}){rng.choice(quantifiers)}"
            for atom in rng.choices(atoms, k=rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("abcC ", k=rng.randrange(14))) for _ in range(300)]
    n_selective = 0
    for pattern in (rng.choice(["", "(?i)"]) + generate_pattern(1) for _ in range(500)):
        query = required_trigrams(pattern)
        n_selective += query != MATCH_ALL
        assert all(
            holds(query, text) for text in texts if re.search(pattern, text)
        ), pattern
    assert n_selective > 100


def test_only_documents_with_all_trigrams_of_an_alternative_are_candidates(spark):
    docs_df = documents(
        spark,
        make_document_rows(["TOKEN", "tok oke", "tok oke ken", "secret", "nothing"]),
    )
    candidates_df = find_candidate_docs(
        build_trigram_index(docs_df),
        {0: required_trigrams("token|secret"), 1: required_trigrams("secret")},
    )
    assert sorted(row.rules for row in candidates_df.collect()) == [[0], [0], [0, 1]]


@pytest.mark.parametrize("full_index", [False, True])
def test_indexed_scan_matches_full_scan(spark, no_broadcasts, full_index):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)
    ]
    rows = (
        make_edge_case_documents()
        + make_document_rows([*texts, "token: token: abcdefg", f"😀 {HEX}" * 20_000])
        * 2
    )
    docs_df = documents(spark, rows)
    secrets_df = find_secrets(
        docs_df, index=build_trigram_index(docs_df) if full_index else None
    )
    expected = [
        (doc_id, *brute_force_scan(text)) for doc_id, text in ids_and_texts(rows)
    ]
    assert to_multiset(
        (doc_id, *spans) for doc_id, spans in secrets_df.collect()
    ) == to_multiset(expected)
    assert {kind for _, *spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }


def test_redaction_replaces_only_secrets(spark):
    redactions = {
        f'😀 token = "{HEX}" é': '😀 [SECRET]" é',
        ACCESS: "[SECRET]",
        f"\ufeff{HEX}{ACCESS}\ufeff and {HEX}": "\ufeff[SECRET]\ufeff and [SECRET]",
        f"{HEX}api_key=hunter22 stays": "[SECRET] stays",
    }
    redacted_df = redact_secrets(
        documents(spark, make_edge_case_documents() + make_document_rows(redactions)),
        length_column="n_chars",
    )
    expected = [
        row | {"n_chars": len(row["text"])}
        for row in make_document_rows(redactions.values())
    ]
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, make_edge_case_documents() + expected)
    )
    assert redacted_df.dtypes == documents(spark, []).dtypes


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_job_reports_spans_without_python_udfs(spark, sample_dir):
    expected = []
    for doc_id, text in ids_and_texts(read_rows(sample_dir, "documents")):
        spans = [f"{kind}:{start}:{end}" for kind, start, end in brute_force_scan(text)]
        base_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        counts = map(base_spans.count, ["assign", "access", "hex"])
        expected.append(
            (doc_id, *counts, sha256(base_spans.encode()).hexdigest(), ",".join(spans))
        )
    report_df = jobs.secret_report(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(report_df))
