"""Pack documents into fixed-length sequences, each with a target mixture of sources.

Each source is a token queue, and deficit round-robin fills every sequence from all queues.
Documents are tokenized once, and cumulative token counts give their offsets within their queues.
The schedule determines which range of each queue a shard of consecutive sequences (``stretch``)
consumes, so a single shuffle routes the tokens. Shards are equally sized regardless of source skew.
"""

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.round_robin import DeficitRoundRobin
from tallyhouse.llm.tasks import (
    map_batches,
    map_groups,
    map_rows,
    settle,
    iter_text_slices,
)
from tallyhouse.llm.vocabulary import CHUNKED_BYTES, Vocabulary
from tallyhouse.operators.lookup import lookup_join

TOKEN_ID_DTYPE = np.dtype("<u4")

_DOCUMENT_FIELDS = "doc_id long, source string, doc_tokens long"
_QUEUED_SCHEMA = f"lane int, queue int, position long, {_DOCUMENT_FIELDS}, ids binary"
_ROUTED_SCHEMA = f"stretch long, queue int, position long, {_DOCUMENT_FIELDS}, start long, ids binary"
_PIECE_TYPE = f"struct<{_DOCUMENT_FIELDS}, start long, length long, offset long>"
_SEQUENCE_SCHEMA = (
    f"sequence_id long, n_tokens int, ids binary, pieces array<{_PIECE_TYPE}>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Sequences hold ``length`` token ids, with ``end_id`` after each document and ``pad_id`` as padding.

    ``weights`` sets the target proportion of each source. The key None covers all unlisted sources,
    which are otherwise packed last. Without weights, every sequence follows the mixture of the whole
    corpus: the top ``max_sources`` sources by document count get dedicated queues, and the rest share one.

    ``stretch`` is the number of sequences per shard, which a task packs at once. It does not affect
    the result.
    """

    length: int = 1024
    end_id: int = 0
    pad_id: int = 0
    weights: Mapping[str | None, float] | None = None
    max_sources: int = 32
    stretch: int = 512

    def __post_init__(self):
        if self.length < 1 or min((self.weights or {}).values(), default=0) < 0:
            raise ValueError("the length must be positive, and no weight negative")


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack ``(doc_id, source, text)`` rows into sequences numbered from 0, splitting documents as needed.

    Each output row has ``sequence_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers) and
    ``pieces``. Only the last sequence can be partial; it is padded unless its length is a power of
    two. Until a queue is exhausted, each source stays within a few tokens of its target share in every
    sequence and every range of consecutive sequences. Each queue preserves document read order.

    Every row is packed without truncation, including duplicates and rows with a null id. A null text
    produces only the end id, and a null source is treated as unlisted. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    docs = docs.select(
        F.make_valid_utf8("text"),
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
    )
    sources = _get_queue_sources(docs, packing)
    queue_map = F.create_map(
        *(F.lit(value) for pair in zip(sources, range(len(sources))) for value in pair)
    )
    queue_id = F.coalesce(
        queue_map.cast("map<string, int>")[F.col("source")], F.lit(len(sources))
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )
    enqueue = partial(_tokenize_and_enqueue, vocabulary, packing.end_id)
    queued_df = settle(
        map_batches(docs.withColumn("queue", queue_id), enqueue, _QUEUED_SCHEMA)
    )

    # "lane" is the tokenizing task's partition id, so this table has one row per partition and queue.
    queue_window = Window.partitionBy("queue").orderBy("lane")
    offsets_df = queued_df.groupBy("queue", "lane").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    offsets_df = settle(
        offsets_df.withColumn(
            "before", F.sum("tokens").over(queue_window) - F.col("tokens")
        )
    )
    queue_sizes = dict(offsets_df.groupBy("queue").sum("tokens").collect())
    totals = [queue_sizes.get(index, 0) for index in range(len(sources) + 1)]
    schedule = DeficitRoundRobin(
        totals, [(packing.weights or {}).get(name, 0) for name in (*sources, None)]
    )

    positioned_df = lookup_join(queued_df, offsets_df, ["queue", "lane"]).selectExpr(
        "queue", "before + position", "doc_id", "source", "doc_tokens", "ids"
    )
    id_type = vocabulary.value.id_type
    routed_df = map_rows(
        positioned_df,
        partial(_route_to_shards, schedule, packing, id_type),
        _ROUTED_SCHEMA,
    )
    pack_shard = partial(_pack_shard, schedule, packing, id_type)
    return map_groups(
        routed_df, ["stretch"], ["queue", "position"], pack_shard, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``length`` ids from ``start`` in a document, at ``offset`` in a sequence."""
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, n_bytes = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.withColumn(
        "ids", F.substring("ids", byte_offset + 1, n_bytes)
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _get_queue_sources(docs: DataFrame, packing: PackingConfig) -> list[str]:
    """Return the sources with dedicated queues, largest first to keep rounding errors small."""
    if packing.weights:
        return sorted(
            packing.weights.keys() - {None},
            key=lambda name: (-packing.weights[name], name),
        )
    counts_df = docs.filter("source IS NOT NULL").groupBy("source").count()
    return [
        row.source
        for row in counts_df.orderBy(F.desc("count"), "source").take(
            packing.max_sources
        )
    ]


def _tokenize_and_enqueue(
    vocabulary: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    offsets = Counter()
    end_token = np.array(end_id, vocabulary.value.id_type).tobytes()
    for batch in batches:
        for texts, *columns in iter_text_slices(batch.columns, CHUNKED_BYTES):
            for ids, doc_id, source, queue_id in zip(
                vocabulary.value.encode(texts), *columns
            ):
                yield partition_id, queue_id, offsets[queue_id], doc_id, source, len(
                    ids
                ) + 1, ids.tobytes() + end_token
                offsets[queue_id] += len(ids) + 1


def _route_to_shards(
    schedule: DeficitRoundRobin,
    packing: PackingConfig,
    id_type: np.dtype,
    docs: Iterable[tuple],
) -> Iterator[tuple]:
    """Split each document at shard boundaries and tag each part with its shard id."""
    shard_tokens = packing.stretch * packing.length
    shard_ids = range(-(-schedule.size // shard_tokens))

    @lru_cache(maxsize=1 << 14)
    def get_end_offset(queue_id: int, shard_id: int) -> int:
        return schedule.served((shard_id + 1) * shard_tokens)[queue_id]

    for queue_id, position, doc_id, source, doc_tokens, data in docs:
        ids, start = np.frombuffer(data, id_type), 0
        while start < doc_tokens:
            shard_id = bisect_right(
                shard_ids, position + start, key=partial(get_end_offset, queue_id)
            )
            end = get_end_offset(queue_id, shard_id) - position
            yield shard_id, queue_id, position, doc_id, source, doc_tokens, start, ids[
                start:end
            ].tobytes()
            start = end


def _pack_shard(
    schedule: DeficitRoundRobin,
    packing: PackingConfig,
    id_type: np.dtype,
    key: tuple,
    parts: Iterable[tuple],
) -> Iterator[tuple]:
    queues: list[deque] = [deque() for _ in range(schedule.n_queues)]
    for queue_id, _, *doc_fields, start, data in parts:
        queues[queue_id].append(
            (
                doc_fields,
                start,
                np.frombuffer(data, id_type).astype(TOKEN_ID_DTYPE).data,
            )
        )
    shard_tokens = packing.stretch * packing.length
    rounds = schedule.rounds(
        key[0] * shard_tokens, (key[0] + 1) * shard_tokens, packing.length
    )
    for sequence_id, sequence_rounds in groupby(rounds, itemgetter(0)):
        ids, pieces = _dequeue(
            queues, [allocations for _, allocations in sequence_rounds]
        )
        n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
        padding = 0 if n_tokens.bit_count() == 1 else packing.length - n_tokens
        yield sequence_id, n_tokens, ids + np.full(
            padding, packing.pad_id, TOKEN_ID_DTYPE
        ).tobytes(), pieces


def _dequeue(
    queues: Sequence[deque], rounds: Iterable[Sequence[int]]
) -> tuple[bytes, list[tuple]]:
    """Dequeue the tokens allocated to one sequence and return its ids and pieces."""
    chunks, pieces, offset = [], [], 0
    for allocations in rounds:
        for queue, remaining in zip(queues, allocations):
            while remaining:
                doc_fields, start, ids = queue.popleft()
                length = min(remaining, len(ids))
                if length < len(ids):
                    queue.appendleft((doc_fields, start + length, ids[length:]))
                chunks.append(ids[:length])
                pieces.append((*doc_fields, start, length, offset))
                offset = offset + length
                remaining = remaining - length
    return b"".join(chunks), pieces
