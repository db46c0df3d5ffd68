"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns claiming the first free slot of their order, so
each ends with an equal share (one slot more or less), and adding or removing a
shard moves few slots besides those it gains or loses. Placing a row is one
lookup: hash the key to a slot, read the slot's shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.sources.tables import read_table

TABLE_SIZE = 65_537
DOCUMENT_SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the shard that owns each slot; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if size <= len(shards) or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    start = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    owner, at, left = np.full(size, -1, np.int32), list(start), size
    while True:
        for k in range(len(shards)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % size
            owner[at[k]] = k
            left -= 1
            if not left:
                return owner


def place(df: DataFrame, keys: Sequence[str], shards: Sequence[str] = DOCUMENT_SHARDS,
          size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    Rows with equal keys share a shard. A NULL key column is left out of the
    hash, so a row whose keys are all NULL goes to one fixed slot: name more
    columns in ``keys`` where many rows lack one. Columns of ``df`` named
    ``slot`` or ``shard`` are replaced. The table that is broadcast has
    ``size`` rows whatever the data.
    """
    owner = lookup_table(shards, size)
    table = df.sparkSession.createDataFrame([(i, shards[k]) for i, k in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(size)).cast("int")
    return df.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by id and text length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "n_chars")
    return place(docs, ["doc_id", "n_chars"]).select("doc_id", "slot", "shard")
