"""Read and write a corpus as length-delimited binary records of token ids, with shard I/O on the executors.

A corpus folder contains shards in the :mod:`record_files` format and a Parquet ``manifest`` that records their order.
Each task attempt writes to unique file names, and only shards listed in the manifest belong to the corpus, so failed
and retried tasks are safe.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from rollmatch import files
from rollmatch.llm.corpus import whole_text
from rollmatch.llm.json_tokenizers import batch_encoder
from rollmatch.llm.record_files import (
    Record,
    read_records_at_offsets,
    read_index,
    scan_shard,
    write_shard,
)
from rollmatch.llm.segments import BATCH_BYTES
from rollmatch.llm.tasks import Columns, map_partitions
from rollmatch.skew.hot_keys import get_shuffle_partitions, repartition_for_fanout
from rollmatch.skew.timeline import with_exclusive_prefix_sum
from rollmatch.workspace import materialize, prompt_shuffle_cleanup

_IDS_PER_BATCH = 1 << 20


def write_token_records(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each document with a ``.json`` tokenizer, append ``end_id`` and write the records in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Long texts are not split, and duplicate rows are preserved. Ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last. ``folder`` must not already contain a corpus,
    and must be on a file system accessible to both Spark and pyarrow.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token records")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = batch_encoder(tokenizer_path)
        records = (
            Record(doc_id, np.append(ids.values.to_numpy(), end_id))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            )
        )
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex
        for shard_idx, first_record in enumerate(records):
            shard = f"shard-{partition_id:06d}-{shard_idx:04d}-{attempt_id}"
            n_records, n_ids = write_shard(
                f"{folder}/{shard}", chain([first_record], records), shard_bytes
            )
            yield [[partition_id], [shard_idx], [shard], [n_records], [n_ids]]

    # Sort before tokenizing so that the range partitioner's sampling pass does not also run the tokenizer.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    texts = docs.select("doc_id", whole_text())
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "part int, number int, shard string, n_records bigint, n_ids bigint"
    with prompt_shuffle_cleanup(spark):
        shards = materialize(
            map_partitions(
                sorted_df.select("doc_id", "text"), write_partition, schema, BATCH_BYTES
            )
        )
    manifest = with_exclusive_prefix_sum(
        shards, "start", col("n_ids"), ["part", "number"]
    )
    manifest.drop("part", "number").write.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id``, ``ids`` and ``start``, the number of token ids in all preceding records.

    If ``packed`` is true, ``ids`` is a binary column of little-endian uint32 values, ready to load into a tensor,
    instead of an array. All checksums are verified; a corrupt or truncated file raises an error.
    """
    folder = files.qualify_path(spark, folder)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Record]]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for record in scan_shard(f"{folder}/{shard['shard']}", shard["n_records"]):
                yield start, record
                start += len(record.ids)

    return _read_sequences(_read_manifest(spark, folder), scan_shards, packed)


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the rows of :func:`read_token_records` in a pseudorandom order determined by ``seed``.

    Only index entries are shuffled. Each record is then fetched by its offset.
    """
    folder = files.qualify_path(spark, folder)

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = read_index(f"{folder}/{shard['shard']}", shard["n_records"])
            for entries in np.array_split(index, 1 + len(index) // 100_000):
                yield [
                    [shard["shard"]] * len(entries),
                    entries["offset"],
                    shard["start"] + entries["ids_before"],
                ]

    def fetch_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Record]]:
        for batch in batches:
            for shard, entries in groupby(batch.to_pylist(), itemgetter("shard")):
                offsets = {entry["start"]: entry["offset"] for entry in entries}
                yield from zip(
                    offsets,
                    read_records_at_offsets(
                        f"{folder}/{shard}", list(offsets.values())
                    ),
                    strict=True,
                )

    index = map_partitions(
        _read_manifest(spark, folder),
        read_entries,
        "shard string, offset bigint, start bigint",
    )
    sort_keys = [xxhash64(lit(seed), "start"), "start"]
    shuffled = index.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return _read_sequences(shuffled, fetch_records, packed)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished token records")
    return repartition_for_fanout(spark.read.parquet(f"{folder}/manifest"), "shard")


def _read_sequences(
    requests: DataFrame,
    read_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, Record]]],
    packed: bool,
) -> DataFrame:
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        requests, lambda batches: _batch_records(read_fn(batches), packed), schema
    )


def _batch_records(
    records: Iterator[tuple[int, Record]], packed: bool
) -> Iterator[Columns]:
    """Group ``(start, record)`` pairs into columnar batches of bounded size."""
    for first in records:
        doc_ids, starts, sequences, n_ids = [], [], [], 0
        for start, record in chain([first], records):
            doc_ids.append(record.doc_id)
            starts.append(start)
            sequences.append(record.ids)
            n_ids += len(record.ids)
            if n_ids >= _IDS_PER_BATCH or len(starts) >= 10_000:
                break
        if packed:
            yield [doc_ids, starts, [ids.astype("<u4").tobytes() for ids in sequences]]
        else:
            yield [doc_ids, starts, [ids.astype(np.int32) for ids in sequences]]
