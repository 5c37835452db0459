"""Group near-duplicate documents into classes using weighted MinHash over word shingles.

Identical texts are deduplicated first. Each text is then converted to a :mod:`tf_idf` vector and assigned to LSH
buckets by :mod:`weighted_minhash`, and :mod:`similarity_links` links sufficiently similar texts within each bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, octet_length, struct

from rollmatch.llm.corpus import (
    to_keyed_rows,
    deduplicate_keyed_rows,
    text_digest,
    whole_text,
)
from rollmatch.llm.similarity_links import find_linked_groups
from rollmatch.llm.tf_idf import build_shingle_vectors
from rollmatch.llm.weighted_minhash import LshBanding
from rollmatch.skew.groups import with_group_totals
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.workspace import materialize, prompt_shuffle_cleanup

_ROUNDING_TOLERANCE = 1e-6
"""Weights are single-precision, and rounding error must not exclude pairs that are exactly at the threshold."""


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return each document's ``class_id`` (the smallest ``doc_id`` in its class) and ``class_size`` in rows.

    Case and punctuation are ignored. A text shorter than ``shingle_words`` forms a single shingle. A text with no
    words matches only its exact duplicates, and null is treated as empty. Duplicate rows are all returned, and rows
    that share an id are grouped by their own text. A class containing only null ids has a null ``class_id``.
    """
    members = _assign_duplicate_classes(docs, threshold, shingle_words, banding)
    with_stats = with_group_totals(
        members, ["class"], class_id=F.min("doc_id"), class_size=count("*")
    )
    return with_stats.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) from each of the :func:`near_duplicate_classes`.

    Ties are broken by text digest and then by a hash of the other columns, never by row order.
    """
    members = _assign_duplicate_classes(
        docs, threshold, shingle_words, banding
    ).withColumn("key", struct("doc_id", "digest"))
    with_stats = with_group_totals(
        members,
        ["class"],
        size=count("*"),
        first=F.min(struct(isnull("doc_id"), "key")),
    )
    duplicates = materialize(
        with_stats.where("size > 1").select(
            "key", (col("key") != col("first.key")).alias("goes")
        )
    )
    rows = to_keyed_rows(docs, "doc_id", text_digest())
    prefilter = Prefilter.of(duplicates, "key", for_wide_rows=True)
    deduplicated = deduplicate_keyed_rows(prefilter.near(rows)).join(
        duplicates.where("goes").distinct(), "key", "left_anti"
    )
    return prefilter.apart(rows).union(deduplicated).select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, threshold: float, shingle_words: int, banding: LshBanding
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``class``, which is the digest of one member of the class."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    threshold *= 1 - _ROUNDING_TOLERANCE
    with prompt_shuffle_cleanup(docs.sparkSession):
        digests = materialize(
            docs.select(
                "doc_id", text_digest(), octet_length(whole_text()).alias("n_bytes")
            )
        )
        n_texts, n_bytes = (
            digests.select("digest", "n_bytes")
            .distinct()
            .agg(count("*"), F.sum("n_bytes"))
            .first()
        )
        hot_keys, texts = find_hot_keys(digests, ["digest"]), docs.select(
            text_digest(), whole_text()
        )
        if hot_keys:
            texts = texts.where(~hot_keys.is_hot()).union(
                texts.where(hot_keys.is_hot()).distinct()
            )
        vectors = materialize(
            build_shingle_vectors(
                texts, n_texts, n_bytes or 0, shingle_words, threshold, banding
            )
        )
        groups = find_linked_groups(vectors, threshold)
        with_groups = lookup_join(digests, groups, ["digest"], "left", hot_keys)
        return materialize(
            with_groups.select(
                "doc_id", "digest", coalesce("group", "digest").alias("class")
            )
        )
