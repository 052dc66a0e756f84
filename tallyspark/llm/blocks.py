"""Documents packed into blocks, and exchanges of fingerprints between blocks.

Comparing every window of every text takes more fingerprints than rows can
carry, so they travel as sorted, delta-coded arrays: each block of documents
sends one array per range of fingerprints, one task per range compares them,
and each block gets an answer per fingerprint back in the order it sent them.
The blocks are stored bucketed by their number, so that answers return to the
texts without moving the texts again.

Rows sent are blocks times ranges, so both should be large; working on a text
takes far more memory than its fingerprints do.  A block therefore consists of
parts: they are worked on one by one, and their fingerprints travel together.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.memory import return_free_memory
from tallyspark.session import new_work_dir

KEYS_PER_RANGE = 1_000_000
SENT = "range int, block long, sizes binary, keys binary, places binary"
ANSWER = "range int, block long, sizes binary, answer binary"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; sorted integers should be passed as deltas."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.empty(0, dtype)
    raw = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, dtype) -> np.ndarray:
    return np.cumsum(unpack(data, dtype), dtype=dtype)


@dataclass(frozen=True)
class Blocks:
    """A stored table (block, rows, n_bytes), rows being an Arrow stream with a batch per part."""

    table: DataFrame
    schema: T.StructType
    n_bytes: int
    id_column: str
    text_column: str

    def ranges(self, keys_per_byte: float) -> int:
        """How many ranges to deal fingerprints into, by the size of all texts."""
        return max(8, round(self.n_bytes * keys_per_byte / KEYS_PER_RANGE))


@dataclass(frozen=True)
class Texts:
    """The texts of one part in the order of their ids, as one byte array."""

    rows: pa.Table
    data: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


def write_blocks(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str,
                 part_bytes: int = 1_000_000, parts: int = 8) -> Blocks:
    """Store documents in blocks of ``parts`` parts with about ``part_bytes`` of text each.

    A text is never split over parts.  Peak memory of a task is about fifty times
    the larger of ``part_bytes`` and its longest text, and five times its block.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]).sort_by(id_column).combine_chunks()
            sizes = pc.fill_null(pc.binary_length(table[text_column]), 0)
            ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
            part = ends // part_bytes
            last = np.flatnonzero(np.diff(part, append=-1)) + 1
            for _, cuts in groupby(zip([0, *last.tolist()], last.tolist()), lambda cut: part[cut[0]] // parts):
                cuts, sink = list(cuts), pa.BufferOutputStream()
                start, end = cuts[0][0], cuts[-1][1]
                with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(
                        compression="zstd")) as stream:
                    for first, stop in cuts:
                        stream.write_table(table.slice(first, stop - first))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()]),
                    pa.array([int(ends[end - 1] - (ends[start - 1] if start else 0))])],
                    ["block", "rows", "n_bytes"])
                number += 1
        return_free_memory()

    name = f"text_blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(blocks, "block long, rows binary, n_bytes long").write.format("parquet")
     .option("path", f"{new_work_dir(spark, 'text-blocks')}/{name}").option("compression", "none")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name))
    table = spark.table(name)
    total = table.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return Blocks(table, docs.schema, total, id_column, text_column)


def open_block(data: bytes, id_column: str, text_column: str) -> Iterator[Texts]:
    """The parts of a block."""
    for part in pa.ipc.open_stream(data):
        yield as_texts(pa.Table.from_batches([part]), id_column, text_column)


def as_texts(rows: pa.Table, id_column: str, text_column: str) -> Texts:
    rows = rows.combine_chunks()
    texts = pa.concat_arrays(rows[text_column].chunks) if rows[text_column].num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ids = pc.fill_null(rows[id_column].cast(pa.int64()), np.iinfo(np.int64).max)
    return Texts(rows, data, ends[1:] - ends[0], ids.to_numpy())


def send(block: int, parts: Iterable[tuple[np.ndarray, np.ndarray | None]], ranges: int) -> pa.RecordBatch:
    """Rows for one block, one per range that has any keys.

    Each part has sorted, distinct keys and, where the comparison needs it, a number for each.
    """
    keys, places = zip(*parts)
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.array([np.concatenate([[0], np.searchsorted(k, edges), [len(k)]]) for k in keys], np.int64)
    sizes = np.diff(cuts).astype(np.int32)
    used = np.flatnonzero(sizes.any(axis=0))

    def joined(arrays: tuple[np.ndarray, ...], k: int) -> np.ndarray:
        return np.concatenate([a[start:end] for a, start, end in zip(arrays, cuts[:, k], cuts[:, k + 1])])

    return pa.RecordBatch.from_arrays([
        pa.array(used, pa.int32()), pa.array(np.full(len(used), block), pa.int64()),
        pa.array([sizes[:, k].tobytes() for k in used], pa.binary()),
        pa.array([pack_sorted(joined(keys, k)) for k in used], pa.binary()),
        pa.array([None if places[0] is None else pack(joined(places, k)) for k in used], pa.binary())],
        ["range", "block", "sizes", "keys", "places"])


def compared(sent: DataFrame, answer: Callable) -> DataFrame:
    """Compare the blocks' keys range by range.

    ``answer(keys, places)`` gets the keys of all blocks in one range and the
    number sent with each (None if not sent), and returns one uint8 per key.
    """
    def answers(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        arrays = [unpack_sorted(k, np.uint64) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(a) for a in arrays])
        places = None
        if table["places"].null_count == 0:
            places = np.concatenate([unpack(p, np.int64) for p in table["places"].to_pylist()])
        flags = answer(np.concatenate(arrays), places).astype(np.uint8)
        return pa.table({"range": table["range"], "block": table["block"], "sizes": table["sizes"],
                         "answer": pa.array([pack(p) for p in np.split(flags, ends[:-1])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        made = answers(table)
        return_free_memory()
        return made

    return sent.groupBy("range").applyInArrow(compare, ANSWER)


def _with_answers(blocks: Blocks, answers: list[DataFrame],
                  use: Callable[[int, Iterator[tuple]], pa.Table], schema) -> DataFrame:
    """Run ``use(block, parts)`` for every block; a part is its texts and one array per
    entry of ``answers``, each in the order of the keys that the part sent."""
    id_column, text_column, n = blocks.id_column, blocks.text_column, len(answers)

    def parts(data: bytes, answered: pa.Table) -> Iterator[tuple]:
        flags = defaultdict(lambda: [np.empty(0, np.uint8)])
        for row in answered.sort_by([("step", "ascending"), ("range", "ascending")]).to_pylist():
            flat, start = unpack(row["answer"], np.uint8), 0
            for part, size in enumerate(np.frombuffer(row["sizes"], np.int32).tolist()):
                flags[row["step"], part].append(flat[start:start + size])
                start += size
        for part, texts in enumerate(open_block(data, id_column, text_column)):
            yield texts, *[np.concatenate(flags.pop((k, part), flags.default_factory())) for k in range(n)]
            del texts
            return_free_memory()

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        made = use(left["block"][0].as_py(), parts(left["rows"][0].as_py(), right))
        return_free_memory()
        return made

    steps = [a.withColumn("step", F.lit(k)) for k, a in enumerate(answers)]
    return (blocks.table.groupBy("block").cogroup(reduce(DataFrame.union, steps).groupBy("block"))
            .applyInArrow(apply, schema))


def with_answers(blocks: Blocks, answers: list[DataFrame],
                 use: Callable[..., pa.Table], schema) -> DataFrame:
    """Run ``use(texts, *answers)`` for every part, with one array per entry of
    ``answers``, each in the order of the keys that the part sent."""
    return _with_answers(blocks, answers, lambda block, parts: pa.concat_tables([use(*part) for part in parts]), schema)


def sent_keys(blocks: Blocks, answers: list[DataFrame], keys: Callable[..., tuple], ranges: int) -> DataFrame:
    """What every block sends: ``keys(texts, *answers)`` returns the sorted, distinct
    keys of a part and a number for each, or None."""
    if answers:
        return _with_answers(blocks, answers, lambda block, parts: pa.Table.from_batches(
            [send(block, (keys(*part) for part in parts), ranges)]), SENT)
    id_column, text_column = blocks.id_column, blocks.text_column

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = open_block(batch["rows"][row].as_py(), id_column, text_column)
                yield send(batch["block"][row].as_py(), map(keys, parts), ranges)
                return_free_memory()

    return blocks.table.mapInArrow(each, SENT)


def repeated_elsewhere(keys: np.ndarray, places: None) -> np.ndarray:
    """1 where another part has the same key."""
    at = np.argsort(keys)
    ranked = keys[at]
    same = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), bool)
    flags[at[1:][same]] = True
    flags[at[:-1][same]] = True
    return flags


def first_elsewhere(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """1 where the key also occurs under a smaller id in another part."""
    at = np.lexsort((ids, keys))
    ranked = keys[at]
    flags = np.zeros(len(keys), bool)
    flags[at[1:][ranked[1:] == ranked[:-1]]] = True
    return flags
