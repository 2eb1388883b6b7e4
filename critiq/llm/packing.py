"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.tables import with_results
from critiq.llm.tokens import Encoder
from critiq.session import stored


RESULTS = ["piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"]


class OpenBins:
    """Best fit over a fixed number of open bins.

    A bit set has bit ``f`` on while some open bin has ``f`` places free, so the
    tightest bin for an item is the lowest bit at or above its length. When all
    bins are open and none fits, the fullest one is closed for good.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        bin_ = self.free[free].pop()
        if not self.free[free]:
            self.present ^= 1 << free
        return bin_

    def place(self, length: int) -> tuple[int, int]:
        """The bin that gets an item of ``length`` and the item's offset there."""
        fitting = self.present >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_ = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.present & -self.present).bit_length() - 1)
                self.open -= 1
            free, bin_ = self.capacity, self.made
            self.made += 1
            self.open += 1
        left = free - length
        if left:
            self.free[left].append(bin_)
            self.present |= 1 << left
        else:
            self.open -= 1
        return bin_, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer: str, text: str, length: int, end_id: int) -> DataFrame:
    """``docs`` with one row per piece instead of its text: ``piece``, ``start``, ``length``, ``ids``, ``ids_crc32``.

    A document's tokens are its text's ids followed by ``end_id``; only
    documents of over ``length`` tokens have more than one piece. ``ids`` are the
    piece's own tokens, and ``ids_crc32`` is their checksum as little-endian
    unsigned 32-bit integers.
    """

    def start():
        encoder = Encoder.load(tokenizer)
        end = encoder.packed([end_id])

        def cut(texts):
            pieces, sums = [], []
            for value in texts:
                ids = encoder.ids((value or "").encode()) + end
                parts = [ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)]
                pieces.append([np.frombuffer(part, "<i4") for part in parts])
                sums.append([zlib.crc32(part) for part in parts])
            return pieces, sums

        return cut

    cut = with_results(docs, text, "_ids array<array<int>>, _sums array<bigint>", start).drop(text)
    pieces = cut.select("*", F.posexplode("_ids").alias("piece", "ids"))
    return pieces.withColumns({
        "start": F.col("piece").cast("bigint") * length, "length": F.size("ids").cast("bigint"),
        "ids_crc32": F.col("_sums")[F.col("piece")],
    }).drop("_ids", "_sums")


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    length: int = 2048,
    end_id: int = 0,
    most_open: int = 1024,
    group_pieces: int = 50_000,
) -> DataFrame:
    """Every piece of every document with its token ``ids``, its ``sequence_id`` and its ``offset`` there.

    The ``ids`` of a sequence's pieces in order of ``offset`` are the training sequence.
    Pieces are tokenized once and stored, then dealt at random into groups of
    about ``group_pieces`` rows, and each group is packed by :class:`OpenBins`.
    Pieces in a sequence do not overlap and leave no gap between them. A NULL
    text counts as empty and gives one piece holding ``end_id`` alone; repeated
    rows are packed once each. Other columns of ``docs`` are kept, but for those with a result's name.
    """
    pieces = stored(
        token_pieces(docs.drop(*RESULTS), tokenizer, text, length, end_id)
        .withColumn("_row", F.monotonically_increasing_id()),
        "pieces",
    )
    groups = pieces.count() // group_pieces + 1
    group = F.pmod(F.xxhash64("_row"), F.lit(groups))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        rows = rows.iloc[pd.util.hash_array(rows["_row"].to_numpy()).argsort(kind="stable")]
        bins = OpenBins(length, most_open)
        placed = [bins.place(n) for n in rows["length"].tolist()]
        return pd.DataFrame({
            "_row": rows["_row"].to_numpy(),
            "sequence_id": [(int(key[0]) << 32) + bin_ for bin_, _ in placed],
            "offset": [offset for _, offset in placed],
        })

    places = pieces.select("_row", "length", group.alias("_group")).groupBy("_group").applyInPandas(
        pack, "_row bigint, sequence_id bigint, offset bigint"
    )
    return pieces.join(places, "_row").drop("_row")
