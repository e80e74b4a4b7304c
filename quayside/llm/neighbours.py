"""Approximate nearest neighbours by a neighbour graph (NN-descent).

A vertex's neighbours are likely to be neighbours of each other. Starting from
rough neighbours found by random projections, and from a few random ones so that
outlying vertices are linked too, each round brings every vertex's
neighbours, and those it is a neighbour of, together, compares them, and keeps
for each vertex the best ones found, until little changes. A query then walks
the graph greedily: it looks at the neighbours of the best vertices that it has
seen, until none of these is left to look at.

For graph and walk, vectors travel as one byte per component; the vertices
found are ranked by the original vectors in double precision.

Nulls and odd rows: vectors that are null, zero, or hold null or non-finite
components take no part; equal vectors share a vertex, so any number of copies
does no harm; an empty table gives an empty result. All vectors have one length.
Components may be of any finite size, but a vector over 2**100 times smaller
than the largest one finds neighbours in no particular order of nearness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import group_starts, whole_groups
from quayside.session import stored
from quayside.sources.tables import read_table

#: Neighbours that each vertex keeps, and reverse neighbours that it is given.
DEGREE = 24
#: Vertices that a query keeps in view.
BREADTH = 256
#: Sets of random projections that the graph starts from, and vertices in a bucket of theirs, on average.
PROJECTIONS, BUCKET = 4, 64
#: Vertices that are compared at once; larger buckets are split first.
WHOLE = 512
#: Rounds end when fewer than this share of all neighbours are new.
SETTLED = 0.02
ROUNDS = 12
CANDIDATES = "id long, other long, score float"


def packed(vectors: pd.Series) -> pd.Series:
    """Each vector as a scale (4 bytes) and a byte for each component."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 1))
    scale = np.abs(rows).max(axis=1, initial=1e-300) / 127
    codes = np.rint(rows / scale[:, None]).astype(np.int8)
    return pd.Series([np.float32(s).tobytes() + c.tobytes() for s, c in zip(scale, codes)])


def unpacked(codes) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * raw[:, :4].copy().view(np.float32)


def compared_within(groups: DataFrame, most: int) -> DataFrame:
    """Compare the vertices of each ``owner`` (``owner, id, code, bar``) with each other.

    Returns for each vertex up to ``most`` others whose score is above its ``bar``.
    A group is compared whole, in blocks of rows.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["owner"]):
            vectors, ids, bars = unpacked(rows["code"].to_numpy()), rows["id"].to_numpy(), rows["bar"].to_numpy()
            starts = np.append(group_starts(rows, ["owner"]), len(rows))
            found = []
            for begin, end in zip(starts, starts[1:]):
                for a in range(begin, end if end - begin > 1 else begin, WHOLE):
                    b = min(end, a + WHOLE)
                    scores = vectors[a:b] @ vectors[begin:end].T
                    scores[np.arange(b - a), np.arange(a, b) - begin] = -np.inf
                    if end - begin > most:
                        least = np.partition(scores, -most, axis=1)[:, -most]
                        scores[scores < least[:, None]] = -np.inf
                    i, j = np.nonzero(scores > bars[a:b, None])
                    found.append((ids[a + i], ids[begin + j], scores[i, j]))
            if found:
                yield pd.DataFrame(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found)))))

    rows = groups.select("owner", "id", "code", "bar").repartition("owner").sortWithinPartitions("owner")
    return rows.mapInPandas(compare, CANDIDATES)


def _best(candidates: DataFrame, key: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), other)
    return candidates.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def split_buckets(buckets: DataFrame, most: int = WHOLE, seed: int = 12) -> DataFrame:
    """``buckets`` (``id, code, owner``) with those of more than ``most`` vertices split until none is larger.

    Each step halves the large buckets at the medians of three random
    projections, so vertices that point nearly the same way are told apart too.
    """
    done, step = [], 0
    while True:
        large = buckets.groupBy("owner").agg(F.count("*").alias("size")).filter(F.col("size") > most).select("owner")
        large = stored(large, "large-buckets")
        if not large.limit(1).count():
            break
        done.append(buckets.join(large, "owner", "left_anti").select("id", "code", "owner"))
        step += 1

        def project(batches: Iterator[pd.DataFrame], step: int = step) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    vectors = unpacked(rows["code"].to_numpy()).astype(np.float64)
                    places = vectors @ np.random.default_rng([seed, step]).normal(size=(vectors.shape[1], 3))
                    # Vertices with equal codes are told apart by their ids.
                    noise = pd.util.hash_array(rows["id"].to_numpy(np.int64)).astype(np.float64) / 2.0**64
                    places += 1e-9 * np.linalg.norm(vectors, axis=1)[:, None] * noise[:, None]
                    yield rows.assign(x=places[:, 0], y=places[:, 1], z=places[:, 2])

        placed = buckets.join(large, "owner", "left_semi").select("id", "code", "owner")
        placed = stored(placed.mapInPandas(project, "id long, code binary, owner long, x double, y double, z double"), "projected")
        medians = placed.groupBy("owner").agg(*[F.percentile_approx(c, 0.5).alias(f"{c}_half") for c in "xyz"])
        side = [(F.col(c) > F.col(f"{c}_half")).cast("long") for c in "xyz"]
        buckets = placed.join(medians, "owner").select("id", "code", F.xxhash64("owner", F.lit(step), *side).alias("owner"))
        buckets = stored(buckets, "buckets")
    for part in done:
        buckets = buckets.unionByName(part)
    return buckets


def neighbour_graph(codes: DataFrame, degree: int = DEGREE, seed: int = 11) -> DataFrame:
    """``id, other, score``: for each vertex of ``codes`` (``id, code``) about the ``degree`` nearest others."""
    count = codes.count()
    bits = max(0, int(np.log2(max(1, count) / BUCKET)))

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors = unpacked(rows["code"].to_numpy())
                planes = np.random.default_rng(seed).normal(size=(PROJECTIONS, vectors.shape[1], bits))
                for i, plane in enumerate(planes):
                    bucket = ((vectors @ plane > 0) << np.arange(bits)).sum(axis=1).astype(np.int64)
                    yield rows.assign(owner=bucket * PROJECTIONS + i)

    buckets = split_buckets(stored(codes.mapInPandas(scatter, "id long, code binary, owner long"), "buckets"))
    # Random groups link every vertex, also one that is alone in all its buckets.
    groups = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, count // BUCKET)))
    buckets = buckets.unionByName(codes.select("id", "code", (-1 - groups).alias("owner")))
    start = compared_within(buckets.withColumn("bar", F.lit(float("-inf")).cast("float")), degree)
    start = start.groupBy("id", "other").agg(F.max("score").alias("score"))
    graph = stored(_best(start, "id", "other", degree).select("id", "other", "score", F.lit(True).alias("new")), "graph")
    for _ in range(ROUNDS):
        # Of the vertices that name it as a neighbour, each takes the nearest ones.
        named = _best(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "score", "new"), "id", "other", degree)
        both = graph.select("id", "other", "new").unionByName(named.select("id", "other", "new"))
        both = both.groupBy(F.col("id").alias("owner"), F.col("other").alias("id")).agg(F.max("new").alias("new"))
        moving = both.groupBy("owner").agg(F.max("new").alias("moving")).filter("moving").select("owner")
        bars = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).cast("float").alias("bar"))
        members = both.join(moving, "owner", "left_semi").join(codes.join(bars, "id", "left"), "id")
        members = members.withColumn("bar", F.coalesce("bar", F.lit(float("-inf")).cast("float")))
        found = compared_within(members, degree).withColumn("new", F.lit(True))
        merged = graph.withColumn("new", F.lit(False)).unionByName(found).groupBy("id", "other")
        merged = merged.agg(F.max("score").alias("score"), F.min("new").alias("new"))
        graph = stored(_best(merged, "id", "other", degree).drop("place"), "graph")
        new, edges = graph.agg(F.count_if("new"), F.count("*")).first()
        if new <= SETTLED * edges:
            break
    return graph.select("id", "other", "score")


def graph_search(codes: DataFrame, graph: DataFrame, queries: DataFrame, breadth: int = BREADTH, degree: int = DEGREE) -> DataFrame:
    """``query, id``: about the ``breadth`` vertices nearest to each of ``queries`` (``id``), which are vertices too."""
    back = _best(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "score"), "id", "other", 2 * degree).drop("place")
    links = graph.unionByName(back).select("id", "other").distinct()
    beside = links.join(codes.withColumnRenamed("id", "other"), "other").groupBy("id")
    beside = stored(beside.agg(F.collect_list(F.struct("other", "code")).alias("beside")), "links")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                lengths = rows["others"].str.len().to_numpy()
                mine = np.repeat(unpacked(rows["code"].to_numpy()), lengths, axis=0)
                scores = np.einsum("ij,ij->i", mine, unpacked([c for x in rows["codes"] for c in x]))
                better = scores > np.repeat(rows["bar"].to_numpy(), lengths)
                query, ids = np.repeat(rows["query"].to_numpy(), lengths), np.concatenate(rows["others"].to_numpy())
                yield pd.DataFrame({"query": query[better], "id": ids[better], "score": scores[better]})

    seen = queries.select(F.col("id").alias("query"), "id", F.lit(float("inf")).cast("float").alias("score"), F.lit(False).alias("looked"))
    seen = stored(seen, "walk")
    while seen.filter("not looked").limit(1).count():
        # What a query sees no longer enters its view once that is full of better vertices.
        bars = seen.groupBy("query").agg(F.when(F.count("*") >= breadth, F.min("score")).otherwise(float("-inf")).cast("float").alias("bar"))
        front = seen.filter("not looked").select("query", "id").join(bars, "query").join(codes.withColumnRenamed("id", "query"), "query")
        front = front.join(beside, "id").select("query", "code", "bar", F.col("beside.other").alias("others"), F.col("beside.code").alias("codes"))
        found = front.mapInPandas(look, "query long, id long, score float").withColumn("looked", F.lit(False))
        merged = seen.withColumn("looked", F.lit(True)).unionByName(found).groupBy("query", "id")
        merged = merged.agg(F.max("score").alias("score"), F.max("looked").alias("looked"))
        seen = stored(_best(merged, "query", "id", breadth).drop("place"), "walk")
    return seen.select("query", "id", "score")


def within_reach(walked: DataFrame, vertices: DataFrame, most: int) -> DataFrame:
    """``query, id`` of all in ``walked`` that may be among the ``most`` best by the original vectors.

    Rounding a component to a byte moves it by half a step at most, which
    bounds how far a score can be off.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    step = F.array_max(F.transform("embedding", F.abs)) / 127
    sizes = vertices.select("id", norm.alias("norm"), (0.51 * step * F.sqrt(F.size("embedding"))).alias("off"))
    asked = sizes.select(F.col("id").alias("query"), F.col("norm").alias("query_norm"), F.col("off").alias("query_off"))
    error = F.col("query_off") * F.col("norm") + (F.col("query_norm") + F.col("query_off")) * F.col("off")
    bounded = walked.join(sizes, "id").join(asked, "query").select("query", "id", (F.col("score") - error).alias("score"), (F.col("score") + error).alias("top"))
    placed = bounded.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    bar = F.min(F.when(F.col("place") <= most, F.col("score"))).over(Window.partitionBy("query"))
    return placed.withColumn("bar", bar).filter("top >= bar").select("query", "id")


def common_factor(vertices: DataFrame) -> float:
    """The power of two that brings the largest component between 1/2 and 1, so that scores of codes can't overflow."""
    largest = vertices.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0]
    return 2.0 ** min(1023, -int(np.frexp(largest or 1.0)[1]))


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20, breadth: int = BREADTH) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` vectors with the largest inner products found for each query.

    ``vectors`` has ``vec_id, embedding``; ``queries`` the ``vec_id`` of those to search for. A
    vector is not its own neighbour; ties go to the smaller id.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and exists(embedding, x -> x <> 0) "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    first = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"))
    first = stored(first, "vertices")
    # Of equal vectors only the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    owners = stored(usable.join(first, "embedding").select("vec_id", "id"), "copies")
    copies = owners.withColumn("place", place).filter(F.col("place") <= most + 1).drop("place")
    scaled = first.withColumn("embedding", F.transform("embedding", lambda x: x * F.lit(common_factor(first))))
    codes = stored(scaled.select("id", F.pandas_udf(packed, "binary")("embedding").alias("code")), "codes")
    asked = owners.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "query_id")
    walked = graph_search(codes, neighbour_graph(codes), asked.select("id").distinct(), breadth)
    # A query's own vertex is in view too, before all others.
    close = within_reach(walked, scaled, 2 * most + 2)
    product = F.aggregate(F.zip_with("mine", "embedding", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    exact = close.join(first.select(F.col("id").alias("query"), F.col("embedding").alias("mine")), "query").join(first, "id")
    exact = _best(exact.select("query", "id", product.alias("score")), "query", "id", 2 * most + 1).select("query", "id", "score")
    pairs = asked.withColumnRenamed("id", "query").join(exact, "query").join(copies, "id").filter("query_id <> vec_id")
    return _best(pairs, "query_id", "vec_id", most).select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for one in twenty of all, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
