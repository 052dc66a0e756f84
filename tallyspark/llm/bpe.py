"""Byte-pair encoding and decoding with a word-level vocabulary file."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.memory import return_free_memory

WORD_END = "</w>"
CACHED_CHUNKS, KEPT_CHUNKS = 200_000, 30_000
LONG_WORD = 500
ODD_SPACE = re.compile("[\x1c-\x1f]")
NO_RANK = 1 << 30
PER_CALL = 200


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Chunks(dict):
    """Text between white space -> its number; the tokens of all lie in one list."""

    def __init__(self, words, merge):
        self.words_of, self.merge = words, merge
        self.tokens, self.ends = array("i"), array("q", [0])

    def shorten(self, size: int) -> None:
        """Keep the chunks met first, which are mostly the frequent ones."""
        if len(self) > size:
            first = dict(islice(self.items(), size))
            self.clear()
            self.update(first)
            self.tokens, self.ends = self.tokens[:self.ends[size]], self.ends[:size + 1]

    def __missing__(self, chunk: str) -> int:
        words = self.words_of(chunk)
        if words == [chunk]:
            self.tokens.extend(self.merge(chunk))
        else:
            known = [self[word] for word in words]
            self.tokens.extend([t for n in known for t in self.tokens[self.ends[n]:self.ends[n + 1]]])
        self.ends.append(len(self.tokens))
        self[chunk] = number = len(self.ends) - 2
        return number


class Tokenizer:
    """Encodes texts as the vocabulary's own library would, without added marks."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        vocabulary = made["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in made["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocabulary[a + b] for a, b in merges]
        letters = byte_letters()
        self.inner, self.last = [vocabulary[c] for c in letters], [vocabulary[c + WORD_END] for c in letters]
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        strings = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        self.strings = np.array([strings.get(i, "") for i in range(max(strings) + 1)], object)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.find = regex.compile(made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.chunks = Chunks(lambda chunk: [chunk] if chunk in self.special else self.find(chunk), self.merge)

    def merge(self, word: str) -> list[int]:
        """Join a word's parts, lowest-ranked adjacent pair first.

        ``ranks[i]`` belongs to the boundary between parts i and i + 1.  A merge
        deletes its boundary and refreshes the two beside it.  Pairs that hold a
        new part rank after the merge that made it, so all boundaries of the
        lowest rank go in one scan.
        """
        if word in self.special:
            return [self.special[word]]
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        look = self.ranks.get
        ranks = list(map(look, zip(parts, parts[1:]), repeat(NO_RANK)))
        while ranks and (low := min(ranks)) < NO_RANK:
            at, made = ranks.index(low), self.made[low]
            while True:
                parts[at:at + 2] = [made]
                del ranks[at]
                if at:
                    ranks[at - 1] = look((parts[at - 1], made), NO_RANK)
                if at < len(ranks):
                    ranks[at] = look((made, parts[at + 1]), NO_RANK)
                if low not in ranks:
                    break
                at = ranks.index(low)
        return parts

    def merge_long(self, parts: list[int | None]) -> list[int]:
        """The same merges in the same order, from a heap of boundaries: a scan for
        each would take time with the square of a word's length."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        look = self.ranks.get
        heap = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := look(pair)) is not None]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            other = after[at]
            if other == len(parts) or look((parts[at], parts[other])) != rank:
                continue  # one of its parts has changed since
            parts[at], parts[other], after[at] = self.made[rank], None, after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for k in (before[at], at):
                if k >= 0 and after[k] < len(parts) and (rank := look((parts[k], parts[after[k]]))) is not None:
                    heappush(heap, (rank, k))
        return [part for part in parts if part is not None]

    def split(self, text: str) -> list[str]:
        """The chunks of a text; no word reaches over white space.

        A special string is a chunk of its own.  The separators 1C to 1F count as
        white space in Python but not in the vocabulary's rules.
        """
        if "<|" in text:
            return [w for k, part in enumerate(self.cut.split(text)) for w in ([part] if k % 2 else self.split_plain(part))]
        return self.split_plain(text)

    def split_plain(self, text: str) -> list[str]:
        text = self.normal(text)
        return self.find(text) if ODD_SPACE.search(text) else text.split()

    @staticmethod
    def normal(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # Each character is lowered by itself: a final sigma is no special case.
        return "".join(c.lower() for c in text) if "Σ" in text else text.lower()

    def encode_all(self, texts: list[str | None]) -> pa.Array:
        """A list of ids per text."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.shorten(KEPT_CHUNKS)
        numbers, sizes = [np.empty(0, np.int64)], []
        for text in texts:
            found = self.split(text or "")
            numbers.append(np.fromiter(map(self.chunks.__getitem__, found), np.int64, len(found)))
            sizes.append(len(found))
        number, ends = np.concatenate(numbers), np.array(self.chunks.ends, np.int64)
        first, size = ends[number], ends[number + 1] - ends[number]
        stops = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(first - stops[:-1], size) + np.arange(stops[-1])
        ids = np.array(self.chunks.tokens, np.int32)[at] if len(at) else np.empty(0, np.int32)
        offsets = stops[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings joined by a space; ids out of range are left out."""
        return " ".join(self.strings[ids[(ids >= 0) & (ids < len(self.strings))]])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def decoded(tokenizer: Tokenizer, ids: pa.Array) -> pa.Array:
    return pa.array([tokenizer.decode(x.values.fill_null(-1).to_numpy(zero_copy_only=False)) if x.is_valid else None
                     for x in ids], pa.string())


def in_parts(tokenizer: Tokenizer, columns: Iterator[pa.Array], kind: pa.DataType,
             made: Callable[[list[str | None]], pa.Array]) -> Iterator[pa.Array]:
    """``made`` for a few texts at a time; the worker then keeps a small memory of words."""
    for column in columns:
        parts = [made(column.slice(k, PER_CALL).to_pylist()) for k in range(0, len(column), PER_CALL)]
        yield pa.concat_arrays(parts) if parts else pa.array([], kind)
        del parts
        return_free_memory()
    tokenizer.chunks.shorten(KEPT_CHUNKS)
    return_free_memory()


class Codec:
    """Column functions for one vocabulary file, which the tasks get by broadcast."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """The ids of a text as array<int>; a null text has none."""
        definition = self.definition

        def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            return in_parts(tokenizer, columns, pa.list_(pa.int32()), tokenizer.encode_all)

        return F.arrow_udf(ids, "array<int>")(text)

    def encode_rows(self, rows: DataFrame, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
        """``rows`` with the ids of their text in its place, as the last column.

        The same ids as from ``encode``, which has to hold those of a whole batch; here
        they leave the worker a few texts at a time.
        """
        definition = self.definition
        others = [c for c in rows.columns if c != text_column]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _tokenizer(definition.value)
            for batch in batches:
                for k in range(0, batch.num_rows, PER_CALL):
                    part = batch.slice(k, PER_CALL)
                    ids = tokenizer.encode_all(part[text_column].to_pylist())
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in others), ids], [*others, ids_column])
                del batch, part, ids
                return_free_memory()
            tokenizer.chunks.shorten(KEPT_CHUNKS)
            return_free_memory()

        kept = rows.select(*others).schema
        return rows.mapInArrow(encode, T.StructType([*kept.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))]))

    def round_trip(self, text: Column | str) -> Column:
        """A text's ids and what they decode to, as one struct (ids, decoded)."""
        definition = self.definition

        def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)

            def coded(texts: list[str | None]) -> pa.Array:
                ids = tokenizer.encode_all(texts)
                return pa.StructArray.from_arrays([ids, decoded(tokenizer, ids)], ["ids", "decoded"])

            return in_parts(tokenizer, columns, pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]), coded)

        return F.arrow_udf(both, "ids array<int>, decoded string")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that an array of ids stands for; null stays null."""
        definition = self.definition

        def texts(column: pa.Array) -> pa.Array:
            return decoded(_tokenizer(definition.value), column)

        return F.arrow_udf(texts, "string")(ids)


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary_file: str,
                     text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, both new or replaced.

    White space and letter case don't survive this vocabulary, so ``decoded``
    shows the text as a model sees it.  An empty or null text has no ids.
    """
    coded = Codec(spark, vocabulary_file).round_trip(text_column)
    return docs.withColumns({"token_ids": coded["ids"], "decoded": coded["decoded"]})


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
