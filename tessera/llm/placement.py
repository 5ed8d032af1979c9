"""Placing documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot, the index of its shard.

    Every shard has its own order of preference for the slots, given by a
    start and a step that follow from its name. Shards take turns and claim
    the first free slot of their order. ``slots`` is a prime, so that each
    step visits every slot; shares differ by one slot at most, and when a
    shard leaves, few slots of the others change.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("shards need different names, and slots a prime that isn't smaller than their number")
    names = [hashlib.blake2b(s.encode(), digest_size=16).digest() for s in shards]
    at = [int.from_bytes(n[:8], "little") % slots for n in names]
    step = [int.from_bytes(n[8:], "little") % (slots - 1) + 1 for n in names]
    table = np.full(slots, -1, "i4")
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The slot is the key's hash; rows with a null key are spread by all their
    columns instead. The table has ``slots`` rows whatever the input, so it
    is broadcast. Repeated keys go to the same shard.
    """
    names = np.array(shards, object)[fill_table(shards, slots)]
    table = docs.sparkSession.createDataFrame(pd.DataFrame({"slot": np.arange(slots), "shard": names}),
                                              "slot long, shard string")
    kept = docs.drop("slot", "shard")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*kept.columns)).otherwise(F.xxhash64(key))
    return kept.withColumn("slot", F.pmod(hashed, F.lit(slots))).join(F.broadcast(table), "slot").select(
        *kept.columns, "slot", "shard")
