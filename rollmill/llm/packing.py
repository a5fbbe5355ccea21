"""Packing documents into training sequences of several permitted lengths.

Lengths are counted in UTF-8 bytes, the tokens of a byte-level model. Texts longer than
the longest sequence are cut into pieces of that length; the rest of a text is a piece too.

Pieces go into sequences by best fit, longest first: into the open sequence whose free
space they fill best. Where none has room, a sequence of that permitted length is opened
which costs least for each byte that the remaining pieces would fill in it. Pieces that
fill one sequence aren't counted on for the next, and when they run out, the length is
chosen anew. At the end,
each sequence shrinks to the shortest permitted length that holds its contents.

Pieces of one length are alike, so the plan needs only how many there are of each (in
steps of ``LENGTH_STEP`` bytes, which bounds the plan whatever the number of documents).
The plan gives runs of equally filled sequences to runs of equally long pieces; each piece
finds its sequence from its rank among the pieces of its length.

Null and empty texts have no pieces. Repeated rows are packed each. Every byte of every
text is in exactly one sequence. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, text_or_empty, write_working_table

#: Permitted sequence lengths, and what a sequence of each costs.
COSTS = {2048: 2048.0, 4096: 4096.0, 8192: 8192.0}
LENGTH_STEP = 16
#: Groups into which the pieces of one length are dealt for ranking.
RANK_PARTS = 1024


def _contents(space: int, lengths: list[int], free: dict[int, int]) -> dict[int, int]:
    """How many pieces of each of the ``lengths`` (ascending) a greedy choice among the ``free`` ones puts into ``space``."""
    contents, at = {}, len(lengths)
    while at := bisect_right(lengths, space, 0, at):
        at -= 1
        length = lengths[at]
        contents[length] = min(space // length, free[length])
        space -= length * contents[length]
    return contents


def plan_packing(counts: dict[int, int], costs: dict[int, float]) -> np.ndarray:
    """Rows of (length, first rank, first sequence): where the pieces from a rank on go."""
    placed: list[tuple[int, int, int]] = []
    #: Runs of open sequences by their free space; and the spaces in order.
    runs: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    opened = 0

    def add(space: int, first: int, count: int) -> None:
        if space not in runs:
            runs[space] = []
            insort(spaces, space)
        runs[space].append((first, count))

    #: Pieces that no open sequence counts on, and their lengths in order.
    free, lengths = dict(counts), sorted(counts)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                free[length] = left
                shorter = lengths[: bisect_left(lengths, length)]
                fillings = {size: _contents(size, [*shorter, length], free) for size in costs if size >= length}
                size = min(fillings, key=lambda s: (costs[s] / sum(n * k for n, k in fillings[s].items()), s))
                # As many sequences as can be filled alike.
                needed = min(free[n] // k for n, k in fillings[size].items())
                for n, k in fillings[size].items():
                    free[n] -= k * needed
                lengths = [n for n in shorter if free[n]]
                add(size, opened, needed)
                opened += needed
                continue
            space = spaces[at]
            first, count = runs[space].pop()
            if not runs[space]:
                del runs[space], spaces[at]
            taken = min(left, count)
            if taken < count:
                add(space, first + taken, count - taken)
            if space > length:
                add(space - length, first, taken)
            placed.append((length, rank, first))
            rank, left = rank + taken, left - taken
    return np.array(sorted(placed), np.int64).reshape(-1, 3)


def split_documents(documents: DataFrame, longest: int) -> DataFrame:
    """The pieces of every text: ``doc_id``, ``text_hash``, ``start`` and ``length`` in bytes."""
    size = F.octet_length(text_or_empty())
    return (
        documents.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), size.alias("size"))
        .filter("size > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(longest))))
        .select("doc_id", "text_hash", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length"))
    )


def assign_sequences(pieces: DataFrame, costs: dict[int, float] = COSTS) -> DataFrame:
    """``pieces`` (any columns with ``length``) with the ``sequence`` that each goes to.

    ``length`` may count anything, such as another tokenizer's tokens, up to the largest size.
    """
    step = LENGTH_STEP if all(size % LENGTH_STEP == 0 for size in costs) else 1
    rounded = (F.ceil(F.col("length") / step) * step).alias("rounded")
    columns = pieces.columns
    dealt = write_working_table(
        pieces.select("*", rounded, F.pmod(F.xxhash64(*columns), F.lit(RANK_PARTS)).alias("part")), "packing-pieces"
    )
    sizes = dealt.groupBy("rounded", "part").agg(F.count(F.lit(1)).alias("pieces"))
    # One row for each length: at most the largest size divided by the step.
    counts = {r.rounded: r.total for r in sizes.groupBy("rounded").agg(F.sum("pieces").alias("total")).collect()}
    plan = dealt.sparkSession.sparkContext.broadcast(plan_packing(counts, costs))

    before = Window.partitionBy("rounded").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("rounded", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("offset"))
    in_part = F.row_number().over(Window.partitionBy("rounded", "part").orderBy(*columns))
    ranked = dealt.withColumn("rank", in_part).join(offsets, ["rounded", "part"])

    @F.pandas_udf("long")
    def sequence(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        length, first_rank, first = plan.value.T
        starts = (length << 40) + first_rank
        for lengths, ranks in batches:
            at = np.searchsorted(starts, (lengths.to_numpy() << 40) + ranks.to_numpy(), "right") - 1
            yield pd.Series(first[at] + ranks.to_numpy() - first_rank[at])

    rank = F.col("offset") + F.col("rank") - 1
    return ranked.select(*columns, sequence(F.col("rounded").cast("long"), rank.cast("long")).alias("sequence"))


def _capacity(used, costs: dict[int, float]):
    """The shortest permitted length that holds ``used``."""
    return F.array_min(F.filter(F.array(*map(F.lit, sorted(costs))), lambda size: size >= used))


def pack_documents(documents: DataFrame, costs: dict[int, float] = COSTS) -> DataFrame:
    """One row per sequence: its ``capacity``, the bytes ``used`` and its ``pieces`` in order.

    A piece has ``doc_id``, ``start`` and ``length``; ``doc_ids`` lists the documents.
    """
    assigned = assign_sequences(split_documents(documents, max(costs)), costs)
    piece = F.struct("doc_id", "start", "length")
    return (
        assigned.groupBy("sequence")
        .agg(F.sum("length").alias("used"), F.array_sort(F.collect_list(piece)).alias("pieces"))
        .select("sequence", _capacity(F.col("used"), costs).alias("capacity"), "used", F.col("pieces.doc_id").alias("doc_ids"), "pieces")
    )


def pack_texts(documents: DataFrame, costs: dict[int, float] = COSTS) -> DataFrame:
    """Like ``pack_documents``, with the ``content`` of each sequence: its pieces' bytes, joined."""
    assigned = assign_sequences(split_documents(documents, max(costs)), costs)
    # Repeated rows share a key, so each of their pieces lists all the sequences it goes to.
    key = [F.xxhash64("doc_id", "text_hash").alias("key"), "text_hash"]
    places = assigned.select(*key, F.struct("start", "length", "sequence").alias("place")).groupBy("key", "text_hash").agg(F.collect_list("place").alias("places"))
    text = text_or_empty()
    texts = documents.select(
        F.col("doc_id"), F.xxhash64("doc_id", F.xxhash64(text)).alias("key"), F.xxhash64(text).alias("text_hash"), F.encode(text, "UTF-8").alias("bytes")
    ).dropDuplicates(["key", "text_hash"])
    pieces = texts.join(places, ["key", "text_hash"]).select("doc_id", "bytes", F.explode("places").alias("place")).select(
        F.col("place.sequence"),
        F.struct("doc_id", "place.start", "place.length", F.substring("bytes", F.col("place.start") + 1, F.col("place.length")).alias("bytes")).alias("piece"),
    )
    return (
        pieces.groupBy("sequence")
        .agg(F.sum("piece.length").alias("used"), F.array_sort(F.collect_list("piece")).alias("pieces"))
        .select(
            "sequence",
            _capacity(F.col("used"), costs).alias("capacity"),
            "used",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.aggregate("pieces.bytes", F.lit(b""), lambda all_bytes, b: F.concat(all_bytes, b)).alias("content"),
        )
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """The documents packed into training sequences of 2,048 to 8,192 bytes."""
    return pack_documents(read_table(spark, input_dir, "documents"))
