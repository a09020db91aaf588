"""Moves sorted arrays of 64-bit keys from blocks of documents to ranges of keys.

A row per word is dear to shuffle. Here a block of documents sends each range
of keys one row that holds all of the block's keys in it, so that equal keys of
all blocks meet in one task. Keys are hashes: ranges are alike in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW, BLOCK, PART = "_row", "_block", "_part"


def parts_of(docs: DataFrame) -> int:
    """Into how many blocks, and ranges, the session's shuffles cut the data."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """Whole rows as one column beside the block, given by a hash of the key and a null's too."""
    block: Column = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.select(block.alias(BLOCK), row.alias(ROW))


def answered(docs: DataFrame, added: str) -> T.StructType:
    """The type of the blocks' rows with further columns beside them."""
    return T.StructType([docs.schema[ROW], *T.StructType.fromDDL(added)])


def beside(out: DataFrame, columns: list[str], added: str) -> DataFrame:
    """Rows as columns again; an added column replaces one of the same name."""
    names = T.StructType.fromDDL(added).names
    return out.select(*(f"{ROW}.`{c}`" for c in columns if c not in names), *names)


def column(rows: pa.Table, name: str) -> pa.Array:
    """A column of the documents in a block."""
    return rows[ROW].combine_chunks().field(name)


def ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """(range, where its keys lie) for each range that holds some of the sorted keys."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if high > low:
            yield part, slice(low, high)


def arrays(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """What each row's binary value holds."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def dense(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers by place value, all lowest bytes first.

    High bytes are mostly zero and stand together, so that shuffles can compress them.
    """
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def undense(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]
