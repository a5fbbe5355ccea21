"""Exact search for the vectors with the largest inner products, by distance to pivots.

Components are turned into integers (``floor(SCALE * x)``), so scores are exact. One more
component gives all vectors the same length; then the largest inner product is the least
distance. Every vector is keyed by its nearest pivot and its distance from it, and sorted
by this key into rings: up to ``RING`` vectors of one pivot at similar distances.

A query's own ring gives a first bound on its k-th score. By the triangle inequality, no
vector in a ring can beat the bound if the ring's distances from the pivot all differ from
the query's by more than the bound's distance. The search widens to the rings that remain,
compares each with the queries that reach it and keeps the best k of every ring.

Vectors that are null or have null or non-finite components take no part; shorter
vectors count as ending in zeros. Rows with a query's own id are not its results. An id
whose row is repeated is searched once, with its smallest vector; a repeated match is listed
as often as it occurs. Ties go
to the smaller id. Scores are exact below 2**53. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, write_working_table

SCALE = 64
TOP = 20
RING = 1024
#: Pivots are the centres of this many clusters in a sample of so many vectors.
PIVOTS, SAMPLE = 32, 4000
#: Queries compared with one copy of a ring in a task.
QUERY_PART = 2048


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Centres of clusters in the sample, after a few rounds of k-means."""
    pivots = sample[:: max(1, len(sample) // PIVOTS)][:PIVOTS].copy()
    for _ in range(5 if len(sample) else 0):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for p in np.unique(nearest):
            pivots[p] = sample[nearest == p].mean(axis=0)
    return pivots


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With a component that brings every vector to the length of the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the integer components of those that take part."""
    x = F.col("embedding").cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * SCALE).cast("double"))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The k best matches in ``vectors`` (``vec_id``, ``embedding``) of those that ``is_query`` picks.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = write_working_table(
        integer_vectors(vectors).withColumn("query", F.coalesce(is_query, F.lit(False))), "vector-integers"
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c)
    size, longest = usable.agg(F.max(F.size("vector")), F.max(square)).first()
    size, longest = size or 1, longest or 0.0

    def matrix(rows: pd.Series) -> np.ndarray:
        out = np.zeros((len(rows), size))
        for i, row in enumerate(rows):
            out[i, : len(row)] = row
        return out

    sample = usable.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).select("vector").toPandas()["vector"]
    pivots = choose_pivots(_lengthened(matrix(sample), longest))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            distances = _distances(_lengthened(matrix(rows["vector"]), longest), pivots)
            nearest = distances.argmin(axis=1) if len(rows) else np.zeros(0, int)
            yield rows.assign(pivot=nearest, distance=distances[np.arange(len(rows)), nearest])

    keyed = usable.mapInPandas(key, "vec_id long, vector array<double>, query boolean, pivot int, distance double")

    def cut_rings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pivot, own in rows.groupby("pivot"):
                for at in range(0, len(own), RING):
                    ring = own.iloc[at : at + RING]
                    members, ids = matrix(ring["vector"]), ring["vec_id"].to_numpy(float, na_value=np.nan)
                    asked = np.flatnonzero(ring["query"].to_numpy(bool))
                    scores = members[asked] @ members.T
                    scores[ids[asked][:, None] == ids] = -np.inf
                    bounds = np.partition(scores, -k, axis=1)[:, -k] if len(ring) >= k else np.full(len(asked), -np.inf)
                    yield pd.DataFrame(
                        {
                            "pivot": [pivot],
                            "nearest": [ring["distance"].min()],
                            "farthest": [ring["distance"].max()],
                            "ids": [ring["vec_id"].to_numpy()],
                            "members": [members.tobytes()],
                            "queries": [asked],
                            "bounds": [bounds],
                        }
                    )

    schema = "pivot int, nearest double, farthest double, ids array<long>, members binary, queries array<int>, bounds array<double>"
    in_order = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    rings = write_working_table(
        in_order.mapInPandas(cut_rings, schema).withColumn("ring", F.monotonically_increasing_id()), "vector-rings"
    )

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query and pivot the distances from the pivot that a better match can have."""
        for rows in batches:
            for row in rows.itertuples():
                if not len(row.queries):
                    continue
                asked = np.frombuffer(row.members).reshape(-1, size)[row.queries]
                # The query's last component is zero, which keeps inner products as they are.
                query = np.column_stack((asked, np.zeros(len(asked))))
                bounds = np.asarray(row.bounds, float)
                radius = np.sqrt(np.maximum((asked**2).sum(axis=1) + longest - 2 * bounds, 0))
                distances = _distances(query, pivots)
                slack = 1e-6 * (1 + distances)  # for rounding
                yield pd.DataFrame(
                    {
                        "query_id": np.asarray(row.ids)[row.queries],
                        "bound": bounds,
                        "vector": [q.tobytes() for q in asked],
                        "from": list(distances - radius[:, None] - slack),
                        "to": list(distances + radius[:, None] + slack),
                    }
                )

    queries = rings.select("ids", "members", "queries", "bounds").mapInPandas(
        reach, "query_id long, bound double, vector binary, from array<double>, to array<double>"
    )
    # A repeated row may have found several bounds, all of them valid.
    one = F.min(F.struct("vector", "bound", "from", "to")).alias("one")
    queries = write_working_table(queries.groupBy("query_id").agg(one).select("query_id", "one.*"), "vector-queries")
    spans = queries.select("query_id", "bound", "vector", F.posexplode(F.arrays_zip("from", "to")).alias("pivot", "span"))
    distances = rings.select("ring", "pivot", "nearest", "farthest")
    visits = spans.join(distances, "pivot").filter("nearest <= span.to AND farthest >= span.from")
    # A ring that many queries visit is compared in several parts, so that each holds about QUERY_PART.
    shares = visits.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / QUERY_PART).alias("parts"))
    shares = write_working_table(shares, "vector-visits")
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).alias("part")
    visits = visits.join(shares, "ring").select("ring", part, "query_id", "bound", "vector")

    def compare(key, rings_: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for ring in rings_.itertuples():
            members, ids = np.frombuffer(ring.members).reshape(-1, size), np.asarray(ring.ids)
            for at in range(0, len(asked), QUERY_PART):
                some = asked.iloc[at : at + QUERY_PART]
                scores = np.frombuffer(b"".join(some["vector"])).reshape(-1, size) @ members.T
                for query, bound, own in zip(some["query_id"], some["bound"], scores):
                    places = np.flatnonzero((own >= bound) & (ids != query))
                    places = places[_best(own[places], ids[places], k)]
                    found.append((np.full(len(places), query), ids[places], own[places]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns))).astype("int64")

    parts = rings.join(shares, "ring").select(
        F.col("ring").alias("at_ring"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("at_part"),
        "ids",
        "members",
    )
    matches = parts.groupBy("at_ring", "at_part").cogroup(visits.groupBy("ring", "part")).applyInPandas(
        compare, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_products(read_table(spark, input_dir, "embeddings"), F.col("vec_id") % 20 == 0)
