"""Approximate nearest neighbour search using a few Gaussian projections, indexed by a kd-tree.

Under a Gaussian (2-stable) projection to m dimensions, a pair's squared projected distance divided by
its squared true distance is chi-square with m degrees of freedom. The search therefore visits points in
order of projected distance and computes their true distance. It stops early once any point closer than
the current k-th best would almost surely have been visited already (Sun et al., VLDB 2015).

The top levels of the tree partition the rows into cells, and the lower levels are built inside the tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode_outer,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from matchlake.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from matchlake.llm.frames import CheckpointStore, stored, cogroup_blocks
from matchlake.operators.ordering import top_k_per_group

LEAF_ROWS = 128
VERIFY_BATCH_SIZE = 512
QUERIES_PER_TASK = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``confidence`` is the minimum probability of finding each true neighbour.

    The cells are fitted to at most ``sample_rows`` rows, sampled by hash, and every row is then indexed.
    A task holds about ``block_rows`` rows: larger cells, such as those with many duplicates, are split.
    """

    confidence: float = 0.98
    projections: int = 16
    sample_rows: int = 65_536
    block_rows: int = 16_384
    seed: int = 0


class KdTree:
    """A balanced tree that splits ``points`` at the median of the highest-variance axis, ``depth`` times."""

    def __init__(self, points: np.ndarray, depth: int):
        self.leaves = [np.arange(len(points))]
        self.splits = []
        self.lows, self.highs = (
            np.full((1, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        for _ in range(min(depth, len(points).bit_length() - 1)):
            axes = np.array([points[rows].var(axis=0).argmax() for rows in self.leaves])
            sorted_leaves = (
                rows[points[rows, axis].argsort()]
                for rows, axis in zip(self.leaves, axes)
            )
            self.leaves = [
                half for rows in sorted_leaves for half in np.array_split(rows, 2)
            ]
            medians = points[[rows[0] for rows in self.leaves[1::2]], axes]
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(axes))
            self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
                medians
            )
            self.splits.append((axes, medians))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, medians in self.splits:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= medians[nodes]
            )
        return nodes

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the distance from ``point`` to each leaf's bounding box."""
        return _lengths(point - point.clip(self.lows, self.highs))

    def nearest_first(
        self, points: np.ndarray, point: np.ndarray
    ) -> Iterator[tuple[float, np.ndarray]]:
        """Yield row batches, nearest to ``point`` first, each with a lower bound on all remaining distances."""
        leaf_distances = self.gaps(point)
        leaf_order, n_visited = leaf_distances.argsort(), 0
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while n_visited < len(leaf_order):
            yield leaf_distances[leaf_order[n_visited]], rows[:0]
            new_rows = np.concatenate(
                [
                    self.leaves[leaf]
                    for leaf in leaf_order[n_visited : 2 * n_visited + 1]
                ]
            )
            rows = np.append(rows, new_rows)
            distances = np.append(distances, _lengths(points[new_rows] - point))
            n_visited = 2 * n_visited + 1
            is_ready = distances <= (
                leaf_distances[leaf_order[n_visited]]
                if n_visited < len(leaf_order)
                else np.inf
            )
            ready_indices = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            for start in range(0, len(ready_indices), VERIFY_BATCH_SIZE):
                yield distances[ready_indices[start]], rows[
                    ready_indices[start : start + VERIFY_BATCH_SIZE]
                ]
            rows = rows[~is_ready]
            distances = distances[~is_ready]


@dataclass(frozen=True)
class _ProjectedSpace:
    """A random projection and a probabilistic upper bound on how much it scales a distance."""

    directions: np.ndarray
    stretch: float

    def read(
        self, embeddings: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ragged = RaggedArray.from_arrow(embeddings)
        vectors = np.zeros((len(ragged), len(self.directions)))
        vectors[ragged.owners, ragged.positions] = ragged.values
        return vectors, vectors @ self.directions

    def reach(self, radius: float, projected: np.ndarray) -> float:
        """Return the projected distance beyond which the search can stop, with a rounding tolerance."""
        return self.stretch * radius + 1e-9 * np.abs(projected).max()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors: ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id, ties go to the smaller
    id, and with fewer than ``k`` candidates all are returned. Rows are ignored if the id is null or the
    vector is null, zero, or contains a null or non-finite value. Short vectors are zero-padded. Rows that
    share an id count as one item, scored by their minimum distance.
    """
    with CheckpointStore() as checkpoints:
        vectors, queries = checkpoints.store(
            _filter_valid_vectors(vectors)
        ), checkpoints.store(_filter_valid_vectors(queries))
        n_dims = vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
        directions = np.random.default_rng(config.seed).normal(
            size=(n_dims, config.projections)
        )
        space = _ProjectedSpace(
            directions,
            math.sqrt(chi_square_quantile(config.confidence, config.projections)),
        )
        cells, block_offsets, index = _build_index(checkpoints, vectors, space, config)

        def probe_cells(query_df: DataFrame, probe_own_cell: bool) -> DataFrame:
            blocks = explode_outer(
                _blocks_to_probe(space, cells, block_offsets, probe_own_cell)
            )
            probes = checkpoints.store(query_df.withColumn("block", blocks))
            return cogroup_blocks(
                checkpoints,
                index,
                probes,
                lit(1 / QUERIES_PER_TASK),
                lambda block, block_queries: _search_block(
                    space, block, block_queries, k
                ),
                "query_id long, vec_id long, score double",
            )

        # Search each query's own cell first to get a radius for pruning distant cells.
        own_cell_matches = checkpoints.store(
            _rank_top_k(
                probe_cells(queries.withColumn("radius", lit(math.inf)), True), k
            )
        )
        radii = own_cell_matches.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS radius"
        )
        other_cell_matches = probe_cells(
            queries.join(radii, "vec_id", "left").fillna({"radius": math.inf}), False
        )
        return stored(
            _rank_top_k(
                own_cell_matches.drop("rank").unionByName(other_cell_matches), k
            )
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the inverse CDF of the chi-square distribution at ``probability``."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        log_terms = (
            power * math.log(value / 2) - value / 2 - math.lgamma(power + 1)
            for power in powers
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select("vec_id", "embedding").distinct()


def _build_index(
    checkpoints: CheckpointStore,
    vectors: DataFrame,
    space: _ProjectedSpace,
    config: SearchConfig,
) -> tuple[KdTree, np.ndarray, DataFrame]:
    """Return the kd-tree of cells, each cell's block offset, and the vectors with their assigned ``block``."""
    row_hash = xxhash64("vec_id", "embedding", lit(config.seed))

    def project(embeddings: pa.Array) -> pa.Array:
        points = space.read(embeddings)[1]
        return RaggedArray(
            points.ravel(), np.arange(len(points) + 1) * points.shape[1]
        ).to_arrow()

    n_rows = vectors.count()
    sampled_df = vectors.where(
        pmod(row_hash, lit(n_rows // config.sample_rows + 1)) == 0
    )
    point = arrow_udf(project, "array<double>")("embedding")
    sampled_df = checkpoints.store(
        sampled_df.select(point.alias("point"), row_hash.alias("draw"))
    )
    sample = sampled_df.orderBy("draw").limit(config.sample_rows).toArrow()["point"]
    points = RaggedArray.from_arrow(sample).values.reshape(-1, config.projections)
    cells = KdTree(points, (n_rows // config.block_rows).bit_length())

    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(cells.leaf_of(space.read(embeddings)[1]))

    assigned_vectors = checkpoints.store(
        vectors.withColumn("cell", arrow_udf(assign_cell, "long")("embedding"))
    )
    blocks_per_cell = np.zeros(len(cells.leaves), np.int64)
    for cell, count in assigned_vectors.groupBy("cell").count().collect():
        blocks_per_cell[cell] = math.ceil(count / config.block_rows)
    block_offsets = sizes_to_offsets(blocks_per_cell)

    def assign_block(cell: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            block_offsets[cell.to_numpy()]
            + hashes.to_numpy() % blocks_per_cell[cell.to_numpy()]
        )

    block = arrow_udf(assign_block, "long")("cell", row_hash).alias("block")
    return cells, block_offsets, assigned_vectors.select("vec_id", "embedding", block)


def _blocks_to_probe(
    space: _ProjectedSpace,
    cells: KdTree,
    block_offsets: np.ndarray,
    probe_own_cell: bool,
) -> Column:
    def find_blocks(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
        points, block_ids = space.read(embeddings)[1], []
        for point, own_cell, radius in zip(
            points, cells.leaf_of(points), radii.to_numpy()
        ):
            candidate_cells = np.flatnonzero(
                cells.gaps(point) <= space.reach(radius, point)
            )
            candidate_cells = candidate_cells[
                (candidate_cells == own_cell) == probe_own_cell
            ]
            block_ids.append(
                concat_ranges(
                    block_offsets[candidate_cells], block_offsets[candidate_cells + 1]
                )
            )
        return pa.array(block_ids, pa.list_(pa.int64()))

    return arrow_udf(find_blocks, "array<long>")("embedding", "radius")


def _search_block(
    space: _ProjectedSpace, block: pa.Table, queries: pa.Table, k: int
) -> list:
    block = block.sort_by("vec_id")
    ids, (vectors, points) = np.asarray(block["vec_id"]), space.read(block["embedding"])
    tree = KdTree(points, (len(points) // LEAF_ROWS).bit_length())
    matches = []
    query_columns = (
        queries["vec_id"].to_pylist(),
        queries["radius"].to_pylist(),
        *space.read(queries["embedding"]),
    )
    for query_id, radius, vector, point in zip(*query_columns):
        top_k: dict[int, float] = {}
        for lower_bound, rows in tree.nearest_first(points, point):
            if lower_bound > space.reach(radius, point):
                break
            distances = _lengths(vectors[rows] - vector)
            is_candidate = (distances <= radius) & (ids[rows] != query_id)
            if is_candidate.any():
                for vec_id, distance in zip(
                    ids[rows[is_candidate]].tolist(), distances[is_candidate].tolist()
                ):
                    top_k[vec_id] = min(distance, top_k.get(vec_id, distance))
                top_k = dict(sorted(top_k.items(), key=lambda item: item[::-1])[:k])
                radius = max(top_k.values()) if len(top_k) == k else radius
        matches += [(query_id, *neighbour) for neighbour in top_k.items()]
    return list(zip(*matches)) or [[], [], []]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    min_scores = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_k_per_group(min_scores, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _lengths(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(differences).sum(axis=1))
