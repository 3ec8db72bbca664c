"""Near duplicates among embeddings, found with small-world graphs.

Vectors are dealt to shards, and each shard gets a graph. Every two shards are compared once:
the vectors of one are searched for in the graph of the other. Cosines are verified in double precision, and linked vectors are
united. A vector with more links than a beam holds is compared with its shard in full, and
so are all vectors if the shard's graph misses links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.llm.frames import runs_of, stored
from goldrecord.llm.graphs import Graph, build_graph, stars
from goldrecord.operators.graph import connected_components
from goldrecord.session import read_table, shared_root

THRESHOLD = 0.9
#: Most vectors of a shard, and most bytes of them in double precision. A task holds two shards.
SHARD_ROWS, SHARD_BYTES = 16_384, 1 << 26
QUERIES = 1024
#: Single precision decides except this close to the threshold.
ROUNDING = 1e-4

GRAPH = "dim int, shard int, beam int, ids binary, vectors binary, layers array<binary>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def shard_graphs(vectors: DataFrame) -> DataFrame:
    """One row per shard with its vectors (double precision) and graph."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, 2):
            group = group.combine_chunks()
            dim, shard = group["dim"][0].as_py(), group["shard"][0].as_py()
            values = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            graph = build_graph(_unit(values), THRESHOLD)
            yield pa.RecordBatch.from_pylist([{
                "dim": dim, "shard": shard, "beam": graph.beam, "ids": group["id"].to_numpy().tobytes(),
                "vectors": values.tobytes(), "layers": [x.tobytes() for x in graph.layers]}], schema)

    schema = pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("beam", pa.int32()), ("ids", pa.binary()),
                        ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))])
    return vectors.repartition("dim", "shard").sortWithinPartitions("dim", "shard", "id").mapInArrow(run, GRAPH)


def links_in_graph(graph: Graph, exact: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) with a cosine of at least THRESHOLD, some queries at a time."""
    length = np.linalg.norm(exact, axis=1)
    for at in range(0, len(queries), QUERIES):
        block = queries[at:at + QUERIES]
        unit = _unit(block)
        # A beam of width 0 is full of links for every vector.
        found, near = graph.search(unit, min(graph.beam, len(exact))) if graph.beam else (np.zeros((len(unit), 0), np.int64),) * 2
        full = (near >= THRESHOLD - ROUNDING).all(axis=1)
        q, place = np.nonzero((near >= THRESHOLD - ROUNDING) & ~full[:, None])
        parts = [(q, found[q, place])]
        for some in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // 128) or 1):
            q, node = np.nonzero(unit[some] @ graph.vectors.T >= THRESHOLD - ROUNDING)
            parts.append((some[q], node))
        for q, node in parts:
            for i in range(0, len(q), 1 << 17):
                a, b = q[i:i + (1 << 17)], node[i:i + (1 << 17)]
                cosine = np.einsum("ij,ij->i", block[a], exact[b]) / np.linalg.norm(block[a], axis=1) / length[b]
                yield a[cosine >= THRESHOLD] + at, b[cosine >= THRESHOLD]


def search_graphs(pairs: DataFrame) -> DataFrame:
    """Search each row's `query_vectors` in its graph: `id`, `links`, and `root`, a vector it is connected to.

    Links between two shards count for both vectors. Within a shard each vector is searched for, and counts its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                own, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, exact = (np.frombuffer(row[c]).reshape(-1, row["dim"]) for c in ("query_vectors", "vectors"))
                layers = [np.frombuffer(x, np.int32).reshape(len(ids), -1) for x in row["layers"]]
                every, number = np.unique(np.concatenate([own, ids]), return_inverse=True)
                links = np.zeros(len(every), np.int64)
                u = v = np.zeros(0, np.int64)
                for q, node in links_in_graph(Graph(_unit(exact), layers, row["beam"]), exact, queries):
                    other = own[q] != ids[node]
                    a, b = number[q[other]], number[len(own) + node[other]]
                    links += np.bincount(a, minlength=len(every))
                    if row["own"] != row["shard"]:
                        links += np.bincount(b, minlength=len(every))
                    u, v = np.concatenate([u, a]), np.concatenate([v, b])
                    if len(u) > 4 * len(every):
                        u, v = stars(u, v, len(every))
                u, v = stars(u, v, len(every))
                some = links > 0
                yield pa.record_batch([
                    pa.array(np.concatenate([every[some], every[u]])), pa.array(np.concatenate([links[some], u * 0])),
                    pa.array(np.concatenate([every[some], every[v]]))], ["id", "links", "root"])

    return pairs.mapInArrow(run, "id bigint, links bigint, root bigint")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of 0.9 or more.

    `vectors` has `vec_id` and `embedding`. Returns one row per input row: `vec_id`, `n_links`,
    `component_id` (smallest id that links lead to) and `kept` (whether that is its own). A
    vector that is null, empty or zero, or holds a null or non-finite number, links with
    nothing; so do vectors of different lengths with each other. `vec_id` should be unique:
    rows that share one are not linked with each other.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    finite = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                    "and exists(vector, x -> x <> 0)")
    usable = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("dim", F.size("vector"))
    shards = usable.groupBy("dim").agg(
        F.ceil(F.count("*") * F.greatest(F.lit(1 / SHARD_ROWS), F.col("dim") * 8 / SHARD_BYTES)).alias("shards"))
    dealt = usable.join(shards, "dim").withColumn("shard", F.expr("cast(pmod(xxhash64(id), shards) as int)"))
    graphs = stored(shard_graphs(dealt.select("dim", "shard", "id", "vector")), "graphs")
    queries = graphs.select("dim", F.col("shard").alias("own"), F.col("ids").alias("query_ids"),
                            F.col("vectors").alias("query_vectors")) \
        .withColumn("shard", F.explode(F.expr("sequence(0, own)")))
    pairs = queries.join(graphs, ["dim", "shard"]).repartition("dim", "own", "shard")
    found = stored(search_graphs(pairs), "vector-links")
    components = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return vectors.select("vec_id").join(links.withColumnRenamed("id", "vec_id"), "vec_id", "left") \
        .join(components.withColumnsRenamed({"node": "vec_id", "component": "component_id"}), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
