"""Score document quality with hierarchical empirical Bayes, combining a text classifier with host and path priors.

Each host's rate of high-quality documents is drawn from a beta distribution centered on the global rate, and each
path's rate from one centered on its host's rate. Every document contributes evidence: its label if it has one,
otherwise the text classifier's probability. The prior strength is estimated across all sites, so a site with few
documents is shrunk toward its parent, and differences explained by sampling noise have no effect. A document's
posterior odds are its path's leave-one-out odds times its text's likelihood ratio.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    coalesce,
    col,
    count,
    exp,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    xxhash64,
)

from rollmatch.llm.corpus import to_keyed_rows, whole_text
from rollmatch.llm.repeats import repeat_rows
from rollmatch.llm.tasks import map_rows
from rollmatch.llm.text_quality import TextClassifier
from rollmatch.llm.training import sample_labelled_texts, majority_vote_labels
from rollmatch.skew.joins import lookup_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.workspace import materialize

PRIOR_STRENGTHS = (2.0, 1e9)
"""Lower and upper bounds on the prior strength, as a pseudo-count of documents."""


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host, without "www.", and its top-level directory. Both are null if the URL cannot be parsed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return each document's ``text_score``, ``host_rate``, ``path_rate`` and combined ``score``, all in [0, 1].

    ``labels`` has ``doc_id`` and ``quality``; null labels are ignored and duplicates are resolved by majority vote.
    The text classifier trains on at most ``max_labelled`` of them, while the rates use all documents and labels. A
    null host or path is treated as its own site. Null text is scored as empty, and duplicate rows are all returned
    but counted once. With no labels, every score is 0.5.
    """
    scored = repeat_rows(_score(docs, labels, host, path, max_labelled), "n_rows")
    return scored.select("key.doc_id", "text_score", "host_rate", "path_rate", "score")


def filter_by_quality_score(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the documents whose :func:`score_quality` score is at least ``min_score``."""
    rejected = materialize(
        _score(docs, labels, host, path).where(col("score") < min_score).select("key")
    )
    rows = to_keyed_rows(docs, *_identity_columns(host, path))
    prefilter = Prefilter.of(rejected, "key", for_wide_rows=True)
    return (
        prefilter.apart(rows)
        .union(prefilter.near(rows).join(rejected, "key", "left_anti"))
        .select("row.*")
    )


def _identity_columns(host: Column, path: Column) -> list[Column | str]:
    return [
        "doc_id",
        xxhash64("text").alias("text_hash"),
        host.alias("host"),
        path.alias("path"),
    ]


def _score(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return the scores of each distinct document, with its ``key`` and ``n_rows``."""
    classifier = TextClassifier.fit(
        sample_labelled_texts(docs, labels, "quality", max_labelled)
    )
    texts = docs.select(
        struct(*_identity_columns(host, path)).alias("key"), whole_text()
    )
    logits = map_rows(
        texts,
        lambda batch: [classifier.logits(batch["text"])],
        "logit double",
        keep=["key"],
    )
    distinct_docs = logits.groupBy("key").agg(
        F.max("logit").alias("logit"), count("*").alias("n_rows")
    )
    with_labels = distinct_docs.join(
        materialize(majority_vote_labels(labels, "quality")),
        col("key.doc_id") == col("doc_id"),
        "left",
    )
    observations = with_labels.select(
        "key",
        "n_rows",
        "logit",
        struct("key.host").alias("host"),
        struct("key.path").alias("path"),
        coalesce(col("label").cast("double"), _sigmoid(col("logit"))).alias("good"),
    )
    return combine_with_site_rates(materialize(observations))


def combine_with_site_rates(observations: DataFrame) -> DataFrame:
    """Add score columns to rows with a non-null ``host`` and ``path``, a text ``logit`` and a soft label ``good``."""
    paths = materialize(
        observations.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("good").alias("n_good")
        )
    )
    hosts = materialize(
        paths.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("n_good").alias("n_good")
        )
    )
    n, n_good = (total or 0 for total in hosts.agg(F.sum("n"), F.sum("n_good")).first())
    global_rate = (n_good + 1) / (n + 2)
    host_strength = _estimate_prior_strength(
        hosts.withColumns({"parent_n": lit(n), "parent_good": lit(n_good)})
    )
    paths = materialize(
        lookup_join(paths, hosts.toDF("host", "parent_n", "parent_good"), ["host"])
    )
    path_strength = _estimate_prior_strength(paths)

    def leave_one_out_rate(
        good_col: str, count_col: str, prior: Column | float, strength: float
    ) -> Column:
        return (col(good_col) - col("good") + strength * prior) / (
            col(count_col) - 1 + strength
        )

    host_rate = leave_one_out_rate(
        "parent_good", "parent_n", global_rate, host_strength
    )
    path_rate = leave_one_out_rate("n_good", "n", host_rate, path_strength)
    # The classifier's odds already include the global rate as a prior, so replace it with the path's rate.
    site_logit = F.round(
        2 * atanh(2 * path_rate - 1) - math.log(global_rate / (1 - global_rate)), 9
    )
    return lookup_join(observations, paths, ["host", "path"]).select(
        *observations.columns,
        _sigmoid(col("logit")).alias("text_score"),
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        _sigmoid(col("logit") + site_logit).alias("score"),
    )


def _estimate_prior_strength(sites: DataFrame) -> float:
    """Estimate the beta prior's strength by the method of moments, from overdispersion relative to a binomial."""
    n = col("n")
    parent_rate = try_divide("parent_good", "parent_n")
    # Finite population correction: the larger a site's share of its parent, the less it can deviate from it.
    # A parent's only site contributes no information.
    correction = 1 - n / col("parent_n")
    binomial_var = parent_rate * (1 - parent_rate) * correction
    excess_var, max_excess_var = sites.agg(
        F.sum((col("n_good") - n * parent_rate) ** 2 / n - binomial_var),
        F.sum(binomial_var * (n - 1)),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    return (
        min(max(max_excess_var / excess_var - 1, min_strength), max_strength)
        if max_excess_var and excess_var > 0
        else max_strength
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
