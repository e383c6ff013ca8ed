"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots in order, and is added to each pivot's inverted file
along with that pivot's position. A query reads the files of its own nearest pivots and ranks vectors
by Spearman's footrule distance between the two permutations. The top candidates are reranked by
exact cosine similarity.

A subset of the pivots also partitions the space into regions, each with its own inverted files.
Large regions are sharded by id hash, so dense clusters do not skew file or task sizes. A query probes
a region unless its lag is too large: the gap between the query's cosine similarity to the nearest
region's pivot and to that region's pivot.

The maximum lag and the reranking depth are tuned per search. A sample of the queries is searched by
brute force, and both are set to reach the target recall. A query therefore reads only a few shards
when vectors are clustered, and most shards when they are uniformly distributed.

Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are
ignored. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded. A
query never matches its own id, ties go to the smaller id, and empty inputs return no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    lit,
    percentile,
    row_number,
    xxhash64,
)

from tabwright.functions import sql
from tabwright.functions.frames import column
from tabwright.llm.batches import sizes_to_offsets, concat_ranges
from tabwright.llm.model_files import load_model, save_model
from tabwright.llm.tables import hash_bucket, explode_buckets, materialize

_VECTOR_BATCH_SIZE = 512

# Extra candidates to rerank in each shard per requested neighbour, on top of the measured depth.
_CANDIDATE_MARGIN = 10

# Floating-point tolerance for cosine similarities computed against identical pivots.
_ROUNDING_TOLERANCE = 1e-9

_INVERTED_FILE_SCHEMA = (
    "region int, shard int, pivot long, members array<int>, positions array<short>"
)
_ROUTE_SCHEMA = "pivots array<int>, regions array<int>, lags array<double>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double, depth double, lag double"


class _ProbeSettings(NamedTuple):
    """The maximum ``lag`` of a probed region, and the fraction of each shard to rerank."""

    lag: float = math.inf
    depth: float = 1.0


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters: ``n_pivots`` sampled pivots, with the nearest ``prefix`` stored per vector.

    A task searches up to about ``shard_size`` vectors for up to about ``block_size`` queries. An
    average region fills half a shard, until the number of regions reaches the number of pivots.
    """

    n_pivots: int = 2048
    prefix: int = 64
    shard_size: int = 8192
    block_size: int = 4096
    key: str = "vec_id"
    vector: str = "embedding"


@dataclass(frozen=True)
class PermutationIndex:
    """The vectors and inverted files of all shards. The leading pivots are the region centres."""

    vectors: DataFrame
    files: DataFrame
    pivots: np.ndarray
    region_sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load a previously saved index."""
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("vectors", "files"))
        return cls(*tables, *load_model(spark, f"{path}/pivots.json"))

    @classmethod
    def build(cls, df: DataFrame, settings: IndexSettings = IndexSettings()) -> Self:
        """Build an index over all valid rows."""
        vectors = _prepare_vectors(df, settings)
        sample = (
            _sample(vectors, settings.n_pivots).toArrow()["vector"].combine_chunks()
        )
        pivots = _as_matrix(sample, _max_dimension(sample))
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        centres = pivots[: 2 * vectors.count() // settings.shard_size + 1]

        @arrow_udf("int")
        def nearest_centre(batch: pa.Array) -> pa.Array:
            return pa.array(_permutations(batch, centres, 1).ravel())

        def index_shard(shard: pa.Table) -> pa.Table:
            return _build_inverted_files(shard, pivots, settings.prefix)

        vectors = materialize(vectors.withColumn("region", nearest_centre("vector")))
        region_sizes = _count_by_region(vectors, len(centres))
        n_shards = _n_parts(region_sizes, settings.shard_size)
        vectors = vectors.withColumn("shard", hash_bucket(n_shards, "id", lit("shard")))
        inverted_files = materialize(
            vectors.groupBy("region", "shard").applyInArrow(
                index_shard, _INVERTED_FILE_SCHEMA
            )
        )
        return cls(vectors, inverted_files, pivots, region_sizes, settings)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.vectors.write.parquet(f"{path}/vectors")
        self.files.write.parquet(f"{path}/files")
        metadata = self.pivots, self.region_sizes, self.settings
        save_model(self.vectors.sparkSession, metadata, f"{path}/pivots.json")

    def search(
        self, queries: DataFrame, k: int = 5, recall: float = 0.98, n_probes: int = 256
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``.

        The search is tuned to reach ``recall`` on a sample of ``n_probes`` queries. The error budget
        is split evenly between regions that are not probed and vectors that are not reranked.
        """
        query_vectors = _prepare_vectors(queries, self.settings)
        ground_truth = self._nearest(
            _sample(query_vectors, n_probes), k, _ProbeSettings()
        )
        thresholds = ground_truth.agg(
            *(percentile(name, (1 + recall) / 2) for name in _ProbeSettings._fields)
        )
        probe_settings = _ProbeSettings(*(value or 0.0 for value in thresholds.first()))
        return self._nearest(query_vectors, k, probe_settings).drop(
            *_ProbeSettings._fields
        )

    def search_exactly(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the exact top ``k`` by brute force, as ground truth for ``compute_recall``."""
        return self._nearest(
            _prepare_vectors(queries, self.settings), k, _ProbeSettings()
        ).drop(*_ProbeSettings._fields)

    def _visits(self, queries: DataFrame, k: int, max_lag: float) -> DataFrame:
        """Return one row per query and probed region, with the query's nearest pivots."""
        pivots = self.pivots
        prefix_length = self.settings.prefix
        region_sizes = self.region_sizes

        @arrow_udf(_ROUTE_SCHEMA)
        def route(vectors: pa.Array) -> pa.Array:
            regions, lags = zip(
                *_select_probe_regions(vectors, pivots, region_sizes, k, max_lag)
            )
            routes = {
                "pivots": pa.array(
                    [*_permutations(vectors, pivots, prefix_length)],
                    pa.list_(pa.int32()),
                ),
                "regions": pa.array(regions, pa.list_(pa.int32())),
                "lags": pa.array(lags, pa.list_(pa.float64())),
            }
            return pa.record_batch(routes).to_struct_array()

        routed = materialize(queries.withColumn("route", route("vector")))
        return routed.selectExpr(
            *("id AS query_id", "vector AS query", "route.pivots"),
            "inline(arrays_zip(route.regions, route.lags)) AS (region, lag)",
        )

    def _nearest(
        self, queries: DataFrame, k: int, probe_settings: _ProbeSettings
    ) -> DataFrame:
        """Search each shard with each query block routed to its region, and merge the results."""

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, k, probe_settings.depth)

        probes = self._visits(queries, k, probe_settings.lag)
        queries_per_region = _count_by_region(probes, len(self.region_sizes))
        n_blocks = _n_parts(queries_per_region, self.settings.block_size)
        n_shards = _n_parts(self.region_sizes, self.settings.shard_size)
        query_blocks = probes.withColumn(
            "block", hash_bucket(n_blocks, "query_id", lit("block"))
        )
        query_blocks = query_blocks.withColumn("shard", explode_buckets(n_shards))
        entries = self.vectors.unionByName(self.files, allowMissingColumns=True)
        entries = entries.filter(n_blocks > 0).withColumn(
            "block", explode_buckets(n_blocks)
        )

        group_keys = "region", "shard", "block"
        cogrouped = entries.groupBy(*group_keys).cogroup(
            query_blocks.groupBy(*group_keys)
        )
        shard_results = cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window).alias("rank")
        ranked = shard_results.select(
            "query_id", rank, "vec_id", "score", *_ProbeSettings._fields
        )
        return ranked.filter(col("rank") <= k)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found by a search, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    n_true, n_found = joined.agg(count("*"), count("rank")).first()
    return n_found / n_true if n_true else 1.0


def _prepare_vectors(df: DataFrame, settings: IndexSettings) -> DataFrame:
    vector_type = (
        "array<float>"
        if (settings.vector, "array<float>") in df.dtypes
        else "array<double>"
    )
    typed_columns = column(settings.key).cast("long"), column(settings.vector).cast(
        vector_type
    )
    is_valid = """id IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    valid_vectors = df.select(*typed_columns).toDF("id", "vector").filter(is_valid)
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    """Sample by id hash, prefiltering so that each task does not send ``size`` rows of its own."""
    prefiltered = vectors.filter(
        hash_bucket(max(vectors.count() // (2 * size), 1), "id") == 0
    )
    return prefiltered.orderBy(xxhash64("id"), "id").limit(size)


def _count_by_region(df: DataFrame, n_regions: int) -> np.ndarray:
    counts = dict(df.groupBy("region").count().collect())
    return np.array([counts.get(region, 0) for region in range(n_regions)], np.int64)


def _n_parts(counts: np.ndarray, partition_size: int) -> Column:
    """Return the number of partitions of ``partition_size`` needed for each row's ``region``."""
    partition_counts = (-(-counts // partition_size)).tolist() or [0]
    return expr(f"{sql.array(map(str, partition_counts))}[region]")


def _max_dimension(*vectors: pa.Array) -> int:
    return max(pc.max(array.value_lengths()).as_py() or 1 for array in vectors)


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to avoid overflow and preserve cosines."""
    values = pc.list_slice(vectors, 0, dimension, return_fixed_size_list=True).flatten()
    matrix = (
        values.fill_null(0).to_numpy().astype(float).reshape(len(vectors), dimension)
    )
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _distances(vectors: pa.Array, pivots: np.ndarray) -> Iterator[np.ndarray]:
    """Yield negated cosine similarities between vectors and pivots in bounded batches of rows."""
    matrix = _as_matrix(vectors, pivots.shape[1])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=_ROUNDING_TOLERANCE
    )
    for batch in np.array_split(matrix, len(matrix) // _VECTOR_BATCH_SIZE + 1):
        yield -batch @ pivots.T


def _select_probe_regions(
    queries: pa.Array,
    pivots: np.ndarray,
    region_sizes: np.ndarray,
    k: int,
    max_lag: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's regions and lags, exceeding ``max_lag`` until it has enough candidates."""
    non_empty_regions = np.flatnonzero(region_sizes).astype(np.int32)
    for batch in _distances(queries, pivots[non_empty_regions]):
        for distances, order in zip(batch, np.argsort(batch, kind="stable")):
            regions = non_empty_regions[order]
            lags = distances[order] - distances[order[:1]]
            should_probe = (lags <= max_lag + _ROUNDING_TOLERANCE) | (
                sizes_to_offsets(region_sizes[regions])[:-1] <= _CANDIDATE_MARGIN * k
            )
            yield regions[should_probe], lags[should_probe]


def _permutations(
    vectors: pa.Array, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return one row per vector with the indices of its nearest pivots, nearest first."""
    prefix_length = min(prefix_length, len(pivots))
    permutations = []
    for distances in _distances(vectors, pivots):
        nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
        order = np.argsort(np.take_along_axis(distances, nearest, 1), kind="stable")
        permutations.append(np.take_along_axis(nearest, order, 1))
    return np.concatenate(permutations).astype(np.int32)


def _build_inverted_files(
    shard: pa.Table, pivots: np.ndarray, prefix_length: int
) -> pa.Table:
    """Build each pivot's postings: vector indices in id order, and its position in each permutation."""
    permutations = _permutations(
        shard.sort_by("id")["vector"].combine_chunks(), pivots, prefix_length
    )
    members, positions = np.divmod(
        np.argsort(permutations.ravel(), kind="stable"), permutations.shape[1]
    )
    offsets = sizes_to_offsets(np.bincount(permutations.ravel(), minlength=len(pivots)))
    return pa.table(
        {
            **{
                key: pa.repeat(shard[key][0], len(pivots))
                for key in ("region", "shard")
            },
            "pivot": np.arange(len(pivots)),
            "members": pa.ListArray.from_arrays(offsets, members.astype(np.int32)),
            "positions": pa.ListArray.from_arrays(offsets, positions.astype(np.int16)),
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, depth: float
) -> pa.Table:
    """Return each query's top ``k`` in one shard.

    A result's ``depth`` is the fraction of the shard ranked ahead of it by footrule distance.
    """
    vector_rows = shard.filter(shard["id"].is_valid()).sort_by("id")
    inverted_files = shard.filter(shard["pivot"].is_valid()).sort_by("pivot")
    members, positions = (
        pc.list_flatten(inverted_files[x]).to_numpy() for x in ("members", "positions")
    )
    ids = vector_rows["id"].to_numpy()
    sizes = pc.list_value_length(inverted_files["members"]).to_numpy()
    offsets = sizes_to_offsets(sizes)

    arrays = (
        vector_rows["vector"].combine_chunks(),
        query_block["query"].combine_chunks(),
    )
    vectors, queries = (_as_matrix(array, _max_dimension(*arrays)) for array in arrays)
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    query_ids = query_block["query_id"].to_pylist()
    lags = query_block["lag"].to_pylist()
    for query_id, lag, query, pivots in zip(
        query_ids, lags, queries, query_block["pivots"]
    ):
        eligible = np.flatnonzero(ids != query_id)
        if not len(eligible):
            continue
        # A pivot missing from a permutation is ranked just past its end. The footrule distance is
        # then a constant minus twice the sum, over shared pivots, of (prefix length - max position).
        query_pivots = pivots.values.to_numpy()
        posting_indices = concat_ranges(offsets[query_pivots], sizes[query_pivots])
        max_positions = np.maximum(
            positions[posting_indices],
            np.repeat(np.arange(len(query_pivots)), sizes[query_pivots]),
        )
        overlap_scores = np.bincount(
            members[posting_indices], len(query_pivots) - max_positions, len(ids)
        )
        footrule = len(query_pivots) * (len(query_pivots) + 1) - 2 * overlap_scores

        sorted_footrule = np.sort(footrule[eligible])
        cutoff = sorted_footrule[
            min(
                math.ceil(depth * len(eligible)) + _CANDIDATE_MARGIN * k,
                len(eligible) - 1,
            )
        ]
        candidates = eligible[footrule[eligible] <= cutoff]
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query)
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        depths = sorted_footrule.searchsorted(footrule[candidates[top_k]]) / len(
            eligible
        )
        results += [
            (query_id, *neighbour, lag)
            for neighbour in zip(ids[candidates[top_k]], scores[top_k], depths)
        ]
    id_fields = [("query_id", pa.int64()), ("vec_id", pa.int64())]
    result_type = pa.struct(
        [*id_fields, *((name, pa.float64()) for name in ("score", "depth", "lag"))]
    )
    return pa.Table.from_struct_array(pa.array(results, result_type))
