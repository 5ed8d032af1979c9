"""Token ids in binary shards with keyed access through a minimal perfect hash."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import arrow
from tessera.llm.bpe import Encoder

SHARD_BYTES = 8 << 20


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    x = keys.astype("u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class KeyIndex:
    """A minimal perfect hash over different integer keys: n keys, slots 0 to n - 1.

    Level by level, each key that is hashed to a bit alone keeps that bit and
    the rest go on to the next level; a key's slot is the number of bits set
    before its own. A stored fingerprint tells keys that were never added.
    """

    def __init__(self, levels: list[int], bits: np.ndarray, prints: np.ndarray):
        self.levels, self.bits, self.prints = levels, bits, prints
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, bits, left = [], [], keys
        while len(left):
            levels.append(max(8, 2 * len(left)))
            at = (mix(left, len(levels)) % np.uint64(levels[-1])).astype("i8")
            alone = np.bincount(at, minlength=levels[-1]) == 1
            bits.append(alone)
            left = left[~alone[at]]
        index = cls(levels, np.concatenate([*bits, np.zeros(0, bool)]).astype("i8"), np.zeros(len(keys), "u4"))
        index.prints[index._slots(keys)] = mix(keys, 0).astype("u4")
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, size in enumerate(self.levels, 1):
            at = (mix(keys[left], number) % np.uint64(size)).astype("i8") + start
            found = self.bits[at] == 1
            slots[left[found]] = self.before[at[found]]
            left, start = left[~found], start + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that aren't in the index."""
        slots = self._slots(keys)
        if len(self.prints):
            slots[self.prints[slots] != mix(keys, 0).astype("u4")] = -1
        return slots

    def dump(self) -> bytes:
        head = np.array([len(self.levels), len(self.prints), *self.levels], "<i8")
        return head.tobytes() + self.prints.astype("<u4").tobytes() + np.packbits(self.bits.astype("u1")).tobytes()

    @classmethod
    def load(cls, raw: bytes) -> KeyIndex:
        n, keys = np.frombuffer(raw, "<i8", 2).tolist()
        levels = np.frombuffer(raw, "<i8", n, 16).tolist()
        at = 16 + 8 * n
        bits = np.unpackbits(np.frombuffer(raw, "u1", offset=at + 4 * keys), count=sum(levels))
        return cls(levels, bits.astype("i8"), np.frombuffer(raw, "<u4", keys, at))


class LibraryEncoder(Encoder):
    """Leaves the encoding of pieces that it hasn't seen to the tokenizers library."""

    def __init__(self, text: str):
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.known, self.limit = {}, 300_000

    def _learn(self, new: list[str]) -> None:
        # one call for all pieces: its word numbers tell which ids belong to which
        found = self.library.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids, piece = np.array(found.ids, "<i4"), np.array(found.word_ids, "i8")
        ends = np.cumsum(np.bincount(piece, minlength=len(new))) * 4
        flat = ids.tobytes()
        self.known |= zip(new, (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())))


@lru_cache(maxsize=2)
def _encoder(text: str) -> LibraryEncoder:
    return LibraryEncoder(text)


SHARD = ("part int, number int, first_key long, last_key long, documents int, start long, tokens long, "
         "width int, keys binary, ends binary, key_index binary, rows binary, ids binary")


def _shard(part: int, number: int, start: int, keys: list[int | None], ids: list[np.ndarray], width: int) -> dict:
    """One shard. Rows are ordered by key, null keys first; the index maps a
    key to the first of its rows."""
    nulls = keys.count(None)
    known = np.array(keys[nulls:], "i8")
    different, first = np.unique(known, return_index=True)
    index = KeyIndex.build(different)
    rows = np.zeros(len(different), "<i4")
    rows[index.find(different)] = first + nulls
    ends = np.cumsum([*map(len, ids)], dtype="<i8")
    return {"part": part, "number": number, "first_key": int(known[0]) if len(known) else None,
            "last_key": int(known[-1]) if len(known) else None, "documents": len(keys), "start": start,
            "tokens": int(ends[-1]), "width": width, "keys": known.astype("<i8").tobytes(), "ends": ends.tobytes(),
            "key_index": index.dump(), "rows": rows.tobytes(), "ids": np.concatenate(ids).astype(f"<u{width}").tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
                      text: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Encode all texts and write their ids, each followed by ``end_id``, in
    ascending order of ``key`` to Parquet files under ``path``.

    A row of the files is a shard: raw little-endian ids of about
    ``shard_bytes`` (2 bytes an id if the vocabulary allows, else 4), where
    each document ends, and a hash index from keys to documents with
    fingerprints. A null text has the end id only. Null keys come first and
    are read by position; repeated keys stay side by side.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    spec = docs.sparkSession.sparkContext.broadcast(content)
    vocabulary = json.loads(content)
    largest = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
    width = 2 if largest < 1 << 16 else 4
    schema = pa.schema([pa.field(f.split()[0], {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for f in SHARD.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(spec.value), TaskContext.get().partitionId()
        keys, ids, size, start, number = [], [], 0, 0, 0
        end = np.array([end_id], "i4")
        for whole in batches:
            for batch in arrow.slices(whole):
                found, bounds = encoder.encode(batch.column(1))
                for row, doc in enumerate(batch.column(0).to_pylist()):
                    keys.append(doc)
                    ids.append(np.concatenate([found[bounds[row]:bounds[row + 1]], end]))
                    size += len(ids[-1])
                    if size * width >= shard_bytes:
                        yield pa.RecordBatch.from_pylist([_shard(part, number, start, keys, ids, width)], schema)
                        keys, ids, size, start, number = [], [], 0, start + size, number + 1
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, start, keys, ids, width)], schema)

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    ordered.sortWithinPartitions("key").mapInArrow(run, SHARD).write.parquet(path)


def _documents(shard: dict, keys: np.ndarray | None = None) -> Iterator[tuple]:
    """key, ids before the document in this part, and raw ids; of the given
    keys, or of all rows, which are found through the index as well."""
    ends = np.frombuffer(shard["ends"], "<i8")
    own, rows = np.frombuffer(shard["keys"], "<i8"), np.frombuffer(shard["rows"], "<i4")
    nulls, begins = len(ends) - len(own), np.concatenate([[0], ends[:-1]]).astype("i8")
    ids, index = np.frombuffer(shard["ids"], f"<u{shard['width']}"), KeyIndex.load(shard["key_index"])
    wanted = np.unique(own if keys is None else keys)
    slots = index.find(wanted)
    wanted, first = wanted[slots >= 0], rows[slots[slots >= 0]]
    sure = own[first - nulls] == wanted
    wanted, first = wanted[sure], first[sure]
    after = np.searchsorted(own, wanted, "right") + nulls
    for row in range(nulls if keys is None else 0):
        yield None, shard["start"] + int(begins[row]), ids[begins[row]:ends[row]]
    for key, a, b in zip(wanted.tolist(), first.tolist(), after.tolist()):
        for row in range(a, b):
            yield key, shard["start"] + int(begins[row]), ids[begins[row]:ends[row]]


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents in token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers).
    With ``keys``, only these, from the shards whose key range holds one."""
    shards = spark.read.parquet(path)
    # Parts follow each other in order of their keys; a running sum over one row a part gives their starts.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    wanted = None if keys is None else np.array(sorted(set(keys)), "i8")
    if keys is not None:
        ranges = F.lit(False)
        for key in wanted.tolist():
            ranges = ranges | F.lit(key).between(F.col("first_key"), F.col("last_key"))
        shards = shards.where(ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(whole.num_rows):
                shard = whole.slice(row, 1).to_pylist()[0]
                found = [*_documents(shard, wanted)]
                for at in range(0, len(found), 1000):
                    some = found[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard["part"]] * len(some), pa.int32()), pa.array([x[0] for x in some], pa.int64()),
                        pa.array([x[1] for x in some], pa.int64()), pa.array([len(x[2]) for x in some], pa.int64()),
                        pa.array([x[2].astype("<u4").tobytes() for x in some], pa.binary())],
                        names=["part", "doc_id", "start", "n_tokens", "ids"])

    docs = shards.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
