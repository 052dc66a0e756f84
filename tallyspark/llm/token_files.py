"""Token ids of a corpus as compact files that a training job can read in order.

Frequent ids get small ranks.  A rank takes one to four bytes; how many is kept
in a separate stream of control bytes, two bits a rank, so that decoding is a
table lookup per control byte instead of a loop over tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyspark.llm.bpe import Tokenizer as WordRules
from tallyspark.llm.chunk_tokens import ChunkTokens, Encoded, flat, slices
from tallyspark.llm.memory import return_free_memory
from tallyspark.session import new_work_dir

SEGMENT_TOKENS = 1 << 20
WIDE = "[\u3000-\U0010ffff]"
wide = re.compile(WIDE).search
normal = WordRules.normal
SEGMENTS = "part int, before long, n_tokens long, doc_ids array<long>, sizes array<long>, control binary, data binary"
# For each control byte, which of the four bytes of each of its four ranks are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None] & 3)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4, 4)[STORED[control]].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    stored = STORED[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(stored.shape, np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return ranks.reshape(-1).view("<u4")[:n]


class WordTokens(ChunkTokens):
    """A vocabulary that drops white space and letter case, through the tokenizers library.

    Chunks that are new are cut into words by the vocabulary's own pattern, as
    their words are often known; the library's model encodes the words that aren't.
    Chunks with a special token, and those with characters that the two Unicode
    tables may class differently, go through the whole library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        super().__init__(self.encode_new, most_chunks=1_000_000)
        self.library = Tokenizer.from_str(definition)
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(pattern).findall
        self.special = [t.content.lower() for t in self.library.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([*map(re.escape, self.special), WIDE]), re.IGNORECASE).search
        single = Tokenizer(self.library.model)
        single.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = ChunkTokens(partial(self.alone, single))

    def chunks(self, text: str | None) -> list[str]:
        """A text cut at ordinary white space; anything rarer is left to the library.

        Letters are lowered, but for chunks that would then look like a special token.
        """
        plain = normal(text or "")
        if any(token in plain for token in self.special):
            return [c if self.odd(c) else normal(c) for c in cut_at_space(text)]
        return cut_at_space(plain)

    @staticmethod
    def alone(encoder: Tokenizer, texts: list[str]) -> Encoded:
        return flat(texts, (e.ids for e in encoder.encode_batch_fast(texts, add_special_tokens=False)))

    def encode_new(self, chunks: list[str]) -> Encoded:
        together = "".join(chunks)
        lowered = together.lower()
        odd = self.odd if any(token in lowered for token in self.special) else wide
        whole = list(filter(odd, chunks)) if odd(together) else []
        plain = list(filterfalse(set(whole).__contains__, chunks)) if whole else chunks
        ids, ends = self.words(list(map(self.cut, plain)))
        rest, more, sizes = self.alone(self.library, whole)
        return plain + rest, np.concatenate([ids, more]), np.concatenate([np.diff(ends, prepend=0), sizes])


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def cut_at_space(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").split(" ")


def id_type(definition: str, end_id: int | None) -> str:
    """The smaller of two integer types that holds all ids."""
    most = max([end_id or 0, *Tokenizer.from_str(definition).get_vocab().values()])
    return "<u2" if most < 1 << 16 else "<u4"


def encoded(docs: DataFrame, definition: str, end_id: int | None, kind: str) -> DataFrame:
    """(doc_id, row, ids) with the ids as an array of ``kind``."""
    definition = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([] if end_id is None else [end_id], kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                ids, ends = tokens(list(map(tokens.chunks, texts[part])))
                made = [np.concatenate([x, end]).astype(kind).tobytes() for x in np.split(ids, ends[:-1])]
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["row"], pa.array(made, pa.binary())],
                                                 ["doc_id", "row", "ids"])
        return_free_memory()

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(encode, "doc_id long, row long, ids binary")


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in ``tokens(ids)``, summed up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:  # a count is as long as the vocabulary, so there is one a batch, not one a document
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, vocabulary_file: str,
                      end_id: int | None = None) -> None:
    """Encode ``docs(doc_id, text)`` and store the ids under ``path`` by doc_id.

    ``path/segments`` holds about a million ids a row, whole documents only, and
    ``path/ranks`` the ids by falling frequency.  ``end_id`` closes each document.
    The vocabulary must drop white space.  Only the table of ids, which is as
    long as the vocabulary, goes through the driver.

    A null or empty text has no ids but the closing one; a null doc_id comes
    first; rows that share a doc_id stay separate, in the order they were read;
    other columns are dropped.
    """
    work = new_work_dir(spark, "token-ids")
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    kind = id_type(definition, end_id)
    encoded(docs.select("doc_id", "text"), definition, end_id, kind).write.parquet(work)
    tokens = spark.read.parquet(work)
    by_rank = [r.id for r in id_counts(tokens, kind).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(by_rank,)], "ids array<long>").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def segment(part: int, before: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(texts)
        control, data = pack_ranks(ranks.value[ids])
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([before]), pa.array([len(ids)]), pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([control]), pa.array([data])],
            ["part", "before", "n_tokens", "doc_ids", "sizes", "control", "data"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, doc_ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_py(), kind))
                held += len(texts[-1])
                if held >= SEGMENT_TOKENS:
                    yield segment(part, before, doc_ids, texts)
                    before, held, doc_ids, texts = before + held, 0, [], []
        if doc_ids:
            yield segment(part, before, doc_ids, texts)
        return_free_memory()

    (tokens.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(f"{path}/segments"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads them.
    """
    by_rank = spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{path}/ranks").first().ids, "<u4"))
    stored = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    # One row for each task that wrote, however many tokens there are.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    placed = stored.join(F.broadcast(parts), "part").withColumn("start", F.col("first") + F.col("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids = by_rank.value[unpack_ranks(row["control"][0].as_py(), row["data"][0].as_py(), row["n_tokens"][0].as_py())]
                sizes = row["sizes"].flatten().to_numpy()
                ends = np.cumsum(sizes)
                data = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].flatten(), pa.array(row["start"][0].as_py() + ends - sizes), pa.array(sizes),
                    data.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
        return_free_memory()

    return placed.select("start", "n_tokens", "doc_ids", "sizes", "control", "data").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from its files."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
