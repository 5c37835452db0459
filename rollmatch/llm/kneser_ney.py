"""Two interpolated Kneser-Ney bigram models, one per text class, that back off to counts shared by both::

    P(w | h, class) = max(n(h w, class) - D, 0) / n(h •, class)         + rest(h, class) * P(w | class)
    P(w | class)    = max(contexts(w, class) - D, 0) / bigrams(class)   + rest(class)    * P(w)
    P(w)            = max(contexts(w) - D, 0) / bigrams                 + rest           / number of word hashes

``contexts`` is the continuation count, i.e. the number of distinct words preceding ``w``. Each ``rest`` is the backoff
weight that normalizes its distribution. The class models are pruned to *discriminative* words and bigrams: those
significantly overrepresented in the positive class. The pruned probability mass goes to the backoff weight, so pruned
n-grams are smoothed by the shared counts and add no noise to a likelihood ratio. Words too rare to be discriminative
individually are pooled into a stem if they are discriminative together with other words that share the prefix.

Tables are never truncated to a size limit. Tasks score the words they can resolve from their in-memory entries. The
remaining *unresolved* words (the ``open`` column) are joined to the full tables, so the in-memory limit affects only
where a probability is computed, not its value.

In two-column arrays, the negative class (``ordinary``) comes first and the positive class (``marked``) second.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    shiftleft,
    try_divide,
    when,
    zeroifnull,
)

from rollmatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    row_sums,
)
from rollmatch.llm.model_tables import ModelTable, join_with_bounded_broadcast
from rollmatch.llm.stems import Stems, candidate_stems
from rollmatch.llm.tasks import Columns, map_partitions, map_rows
from rollmatch.llm.words import split_words
from rollmatch.workspace import materialize, prompt_shuffle_cleanup

DISCOUNT = 0.75

MIN_RATIO = 8
MIN_G_STATISTIC = 10.83
"""A discriminative n-gram is at least ``MIN_RATIO`` times as frequent in the positive class, with p <= 0.001."""

_CLASSES = ("ordinary", "marked")
_WORD_COUNTS = (*_CLASSES, "shared")
_BIGRAM_COLUMNS = ["context", "word"]
_TEXT_START = 0

_PARTIAL_SCORES_SCHEMA = (
    "n_words bigint, ordinary double, marked double, "
    "open array<struct<context int, context_head bigint, word int, head bigint>>"
)


@dataclass(frozen=True)
class ClassLanguageModels:
    """The discounted probabilities and backoff weights for each of the three model levels, plus the stems."""

    bigrams: ModelTable
    context_rests: ModelTable
    words: ModelTable
    class_rests: list[float]
    shared_words: ModelTable
    shared_rest: float
    stems: Stems

    @classmethod
    def fit(cls, labelled: DataFrame, max_expressions: int) -> Self:
        """Fit on all bigrams in the texts. Tasks keep at most ``max_expressions`` entries per table in memory."""
        windows = map_partitions(
            labelled.select("text", "label"), _extract_windows, _WINDOW_SCHEMA
        )
        with prompt_shuffle_cleanup(labelled.sparkSession):
            bigrams = materialize(
                windows.groupBy(*_BIGRAM_COLUMNS).agg(*_class_counts())
            )
            continuation_counts = [
                count_if(col(name) > 0).alias(name) for name in _CLASSES
            ]
            words = materialize(
                bigrams.groupBy("word").agg(
                    *continuation_counts, F.count("*").alias("shared")
                )
            )
            n_tokens, (*n_bigrams, n_shared) = _sum_columns(
                bigrams, *_CLASSES
            ), _sum_columns(words, *_WORD_COUNTS)
            stems, words = _pool_rare_words(words, labelled, n_bigrams, max_expressions)

        # Duplicates of a positive text inflate its bigram counts, but not the number of distinct preceding words.
        candidates = materialize(_filter_discriminative(bigrams, n_tokens))
        trigrams = join_with_bounded_broadcast(
            windows, candidates, _BIGRAM_COLUMNS, "left_semi", max_expressions
        ).distinct()
        confirmed = _filter_discriminative(
            trigrams.groupBy(*_BIGRAM_COLUMNS).agg(*_class_counts()), n_bigrams
        )
        discriminative = materialize(
            candidates.join(confirmed, _BIGRAM_COLUMNS, "left_semi")
        )

        bigram_table, context_backoffs = _build_bigram_tables(
            discriminative, bigrams, max_expressions
        )
        class_totals = dict(zip(_CLASSES, n_bigrams, strict=True))
        unigram_table, class_backoffs = _build_unigram_table(
            _filter_discriminative(words, n_bigrams), class_totals, max_expressions
        )
        shared_table, (shared_backoff,) = _build_unigram_table(
            words, {"shared": n_shared}, max_expressions
        )
        return cls(
            bigram_table,
            context_backoffs,
            unigram_table,
            class_backoffs,
            shared_table,
            shared_backoff,
            stems,
        )

    @property
    def is_held_whole(self) -> bool:
        tables = (
            self.bigrams,
            self.context_rests,
            self.words,
            self.shared_words,
            self.stems,
        )
        return all(table.is_held_whole for table in tables)

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each class, or NaN where the in-memory entries cannot resolve it."""
        shared_probs = self.shared_words.get(words, 0) + self.shared_rest / 2**32
        unigram_probs = self.words.get(words, 0) + shared_probs * self.class_rests
        return (
            self.bigrams.get(_bigram_keys(contexts, words), 0)
            + self.context_rests.get(contexts, 1) * unigram_probs
        )

    def mean_log_likelihoods(self, texts: DataFrame, keep: list[str]) -> DataFrame:
        """Return the ``keep`` columns and each class's mean log-likelihood per word (null for texts with no words)."""
        sums = map_rows(texts, self._settle, _PARTIAL_SCORES_SCHEMA, keep)
        if not self.is_held_whole:
            # Materialize so that both sides of the join see the same row ids.
            sums = materialize(sums.withColumn("row", monotonically_increasing_id()))
            sums = sums.join(
                self._open_sums(sums.select("row", inline("open"))), "row", "left"
            )
            sums = sums.withColumns(
                {name: col(name) + zeroifnull(f"open_{name}") for name in _CLASSES}
            )
        return sums.select(
            *keep, *(try_divide(name, "n_words").alias(name) for name in _CLASSES)
        )

    def _settle(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's word count, per-class log-likelihood of its resolved words, and unresolved words."""
        words = split_words(batch["text"])
        word_ids, prefixes = self.stems.pool(words.hashes.astype(np.int32), words.heads)
        contexts = _previous_words(word_ids, words.offsets)
        context_prefixes = _previous_words(prefixes, words.offsets)
        log_probs = np.log(self.probabilities(contexts, word_ids))
        is_unresolved = (
            np.isnan(log_probs[:, 0]) | (prefixes != 0) | (context_prefixes != 0)
        )
        log_probs[is_unresolved] = 0
        fields = {
            "context": contexts,
            "context_head": context_prefixes,
            "word": word_ids,
            "head": prefixes,
        }
        unresolved = pa.StructArray.from_arrays(
            [field[is_unresolved] for field in fields.values()], list(fields)
        )
        sums = (row_sums(column, words.offsets) for column in log_probs.T)
        return [
            np.diff(words.offsets),
            *sums,
            to_list_array(unresolved, lengths_to_offsets(is_unresolved)[words.offsets]),
        ]

    def _open_sums(self, words: DataFrame) -> DataFrame:
        """Sum the per-class log-likelihood of each ``row``'s unresolved words by joining to the full tables."""
        words = self.stems.pool_open(
            self.stems.pool_open(words, "word", "head"), "context", "context_head"
        )
        words = words.withColumn("bigram", _bigram_key())
        terms = self.bigrams.attach(words, "bigram", "paired")
        terms = self.context_rests.attach(terms, "context", "rest", words)
        terms = self.words.attach(terms, "word", "single", words)
        terms = self.shared_words.attach(terms, "word", "common", words)
        shared_prob = zeroifnull("common.shared") + self.shared_rest / 2**32

        def sum_log_likelihood(name: str, class_backoff: float) -> Column:
            unigram_prob = zeroifnull(f"single.{name}") + shared_prob * class_backoff
            prob = (
                zeroifnull(f"paired.{name}")
                + coalesce(f"rest.{name}", lit(1)) * unigram_prob
            )
            # Sum as decimals so that the result does not depend on row order.
            return (
                F.sum(log(prob).cast("decimal(18,14)"))
                .cast("double")
                .alias(f"open_{name}")
            )

        return terms.groupBy("row").agg(
            *map(sum_log_likelihood, _CLASSES, self.class_rests)
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words and return the 32-bit word hashes with per-text offsets."""
    words = split_words(texts)
    return words.hashes.astype(np.int32), words.offsets


def _build_bigram_tables(
    discriminative: DataFrame, bigrams: DataFrame, max_held: int
) -> tuple[ModelTable, ModelTable]:
    """Build tables of the discriminative bigrams' discounted probabilities and their contexts' backoff weights."""
    retained = materialize(
        discriminative.groupBy("context").agg(
            *(F.sum(_discounted_count(n)).alias(f"own_{n}") for n in _CLASSES)
        )
    )
    by_context = join_with_bounded_broadcast(
        bigrams, retained, ["context"], "left_semi", max_held
    ).groupBy("context")
    contexts = materialize(
        retained.join(
            by_context.agg(*(F.sum(n).alias(f"all_{n}") for n in _CLASSES)), "context"
        )
    )
    bigram_stats = materialize(
        join_with_bounded_broadcast(
            discriminative, contexts, ["context"], "inner", max_held
        )
    )
    totals = {name: greatest(f"all_{name}", lit(1)) for name in _CLASSES}
    probs = {name: _discounted_count(name) / total for name, total in totals.items()}
    backoffs = {name: 1 - col(f"own_{name}") / total for name, total in totals.items()}
    return (
        ModelTable.of(
            bigram_stats,
            _bigram_key(),
            probs,
            col("ordinary") + col("marked"),
            max_held,
        ),
        ModelTable.of(
            contexts,
            col("context"),
            backoffs,
            col("all_ordinary") + col("all_marked"),
            max_held,
        ),
    )


def _build_unigram_table(
    words: DataFrame, totals: dict[str, int], max_held: int
) -> tuple[ModelTable, list[float]]:
    """Return a table of discounted word probabilities and a backoff weight for each entry in ``totals``."""
    totals = {name: max(total, 1) for name, total in totals.items()}
    probs = {name: _discounted_count(name) / total for name, total in totals.items()}
    retained_counts = _sum_columns(words, *map(_discounted_count, totals))
    backoffs = [
        1 - retained / total
        for retained, total in zip(retained_counts, totals.values(), strict=True)
    ]
    return ModelTable.of(words, col("word"), probs, col("shared"), max_held), backoffs


def _pool_rare_words(
    words: DataFrame, texts: DataFrame, totals: list[int], max_held: int
) -> tuple[Stems, DataFrame]:
    """Find discriminative prefixes of non-discriminative words, and return them with the counts pooled by stem.

    Each word is assigned to its most discriminative prefix. A prefix that is discriminative only because of a longer
    one is therefore left with just the neutral words.
    """

    def build_strength_table(discriminative: DataFrame, key: str) -> ModelTable:
        return ModelTable.of(
            discriminative,
            col(key),
            {"strength": col("strength")},
            col("shared"),
            max_held,
        )

    prefixes = map_partitions(
        texts.select("text"), _extract_word_prefixes, "word int, head bigint"
    ).groupBy("word")
    with_prefix = materialize(
        words.join(prefixes.agg(F.max("head").alias("head")), "word")
    )
    discriminative_words = materialize(_filter_discriminative(words, totals))
    sums = [F.sum(n).alias(n) for n in _WORD_COUNTS]
    rare_words = join_with_bounded_broadcast(
        with_prefix, discriminative_words, ["word"], "left_anti", max_held
    )
    stem_counts = (
        rare_words.withColumn("stem", explode(candidate_stems(col("head"))))
        .groupBy("stem")
        .agg(*sums)
    )
    stems = Stems(
        build_strength_table(
            materialize(_filter_discriminative(stem_counts, totals)), "stem"
        ),
        build_strength_table(discriminative_words, "word"),
    )

    def pool_batch(batch: pa.RecordBatch) -> Columns:
        return stems.pool(batch["word"].to_numpy(), batch["head"].to_numpy())

    pooled = stems.pool_open(
        map_rows(with_prefix, pool_batch, "word int, head bigint", keep=_WORD_COUNTS),
        "word",
        "head",
    )
    return stems, materialize(pooled.groupBy("word").agg(*sums))


def _extract_word_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words = split_words(batch["text"])
        hashes, first_indices = np.unique(words.hashes, return_index=True)
        yield [hashes.astype(np.int32), words.heads[first_indices]]


_WINDOW_SCHEMA = "before int, context int, word int, label boolean"


def _extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words, offsets = hash_words(batch["text"])
        contexts = _previous_words(words, offsets)
        yield [
            _previous_words(contexts, offsets),
            contexts,
            words,
            batch["label"].take(row_indices(offsets)),
        ]


def _previous_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.insert(words, 0, _TEXT_START)
    shifted[offsets] = _TEXT_START
    return shifted[:-1]


def _class_counts() -> list[Column]:
    return [
        count_if(~col("label")).alias("ordinary"),
        count_if("label").alias("marked"),
    ]


def _sum_columns(counts: DataFrame, *columns: Column | str) -> list[float]:
    return [total or 0 for total in counts.agg(*map(F.sum, columns)).first()]


def _filter_discriminative(counts: DataFrame, totals: list[int]) -> DataFrame:
    """Keep rows significantly overrepresented in the positive class, adding Dunning's G-statistic as ``strength``."""
    base_rate = (totals[1] + 1) / (sum(totals) + 2)
    negative, positive = map(col, _CLASSES)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / (negative + positive) / expected_share)
        ).otherwise(0)

    g_stat = 2 * (
        g_test_term(positive, base_rate) + g_test_term(negative, 1 - base_rate)
    )
    significant = counts.where(
        (positive / base_rate >= MIN_RATIO * negative / (1 - base_rate))
        & (g_stat >= MIN_G_STATISTIC)
    )
    return significant.withColumn("strength", g_stat)


def _discounted_count(count: str) -> Column:
    return greatest(col(count) - DISCOUNT, lit(0.0))


def _bigram_key() -> Column:
    return shiftleft(col("context").cast("long"), 32) + col("word").cast(
        "long"
    ).bitwiseAND(2**32 - 1)


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.int64) << 32) + words.astype(np.uint32)
