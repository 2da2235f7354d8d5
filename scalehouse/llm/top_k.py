"""Exact maximum inner product search, pruned by Cauchy-Schwarz bounds (Li et al., 2017).

Vectors are sorted by norm and partitioned into bands. Each query first searches the highest-norm band to get a score
threshold, then probes only the bands whose norms could reach that threshold. Within a band, vectors are projected onto
the dataset's leading singular vectors. The inner product of the projections, plus the product of the residual norms,
is an upper bound on the score; exact integer scores are computed only for pairs whose bound reaches the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    transform,
    xxhash64,
)

from scalehouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from scalehouse.llm.tasks import (
    Columns,
    columns_of,
    map_batches,
    map_groups,
    concat_batches,
    take,
)
from scalehouse.operators.ordering import number_rows
from scalehouse.runtime import reliable_checkpoint

BAND_VECTORS = 1 << 13
BLOCK_QUERIES = 1 << 10
VECTORS_PER_STEP = 1 << 9
SVD_ENERGY_RATIO = 0.8

# Bounds are relaxed by this fraction of the maximum possible score to allow for floating-point error.
_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, where ``vector`` is ``embedding`` multiplied by ``scale`` and floored.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda x: F.abs(x) < np.inf
    )
    vector = transform("embedding", lambda x: floor(scale * x.cast("double")))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs use the output format of :func:`quantise_embeddings`. A query never matches its own id, and ties go to
    the smaller id. Vectors with fewer dimensions are zero-padded. Duplicate ids keep their highest score. Scores are
    clamped to the int64 range. Other columns are ignored. The result is empty if either input is empty.
    """
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    ).alias("length")
    ranked = number_rows(
        vectors.select("vec_id", "vector", norm),
        [desc("length"), "vec_id"],
        "place",
        after=-1,
    )
    bands = ranked.selectExpr(
        "vec_id", "vector", "length", f"place DIV {BAND_VECTORS} AS band"
    )
    queries = reliable_checkpoint(queries.select("vec_id", "vector", norm))
    band_stats = sorted(
        bands.groupBy("band").agg(F.max("length"), F.max(F.size("vector"))).collect()
    )
    max_norms = lit(np.array([max_norm for _, max_norm, _ in band_stats] or [0.0]))
    width = max([1, *(size for _, _, size in band_stats)])

    n_blocks = queries.count() // BLOCK_QUERIES + 1
    search = partial(_search_tile, basis=_compute_svd_basis(bands, width), k=k)

    def search_bands(probes: DataFrame) -> DataFrame:
        probes = probes.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        candidates = bands.join(probes.select("band", "block").distinct(), "band")
        return map_groups(
            probes.unionByName(candidates, allowMissingColumns=True),
            ["band", "block"],
            search,
            _HITS_SCHEMA,
        )

    initial_hits = reliable_checkpoint(
        _rank_top_k(
            search_bands(queries.withColumns({"band": lit(0), "floor": lit(-np.inf)})),
            k,
        )
    )
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    with_threshold = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(-np.inf))
    )
    candidate_norms = F.filter(
        max_norms,
        lambda max_norm: max_norm * col("length") * (1 + _TOLERANCE) >= col("floor"),
    )
    remaining_probes = (
        with_threshold.select("*", posexplode(candidate_norms).alias("band", "most"))
        .filter("band > 0")
        .drop("most")
    )
    return _rank_top_k(
        initial_hits.drop("rank").unionByName(search_bands(remaining_probes)), k
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``width`` columns."""
    sizes = vectors.value_lengths().to_numpy()
    rows = segment_ids(lengths_to_offsets(sizes))
    columns = concat_ranges(0, sizes)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _compute_svd_basis(vectors: DataFrame, width: int) -> np.ndarray:
    """Return, as columns, the right singular vectors covering ``SVD_ENERGY_RATIO`` of the Gram matrix's energy."""

    def compute_partial_gram(batches: Iterator[Columns]) -> Iterator[Columns]:
        matrices = (
            _to_matrix(batch["vector"], width).astype(float) for batch in batches
        )
        gram = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        ).ravel()
        yield {"cell": np.flatnonzero(gram), "value": gram[gram != 0]}

    partial_sums = map_batches(
        vectors.select("vector"), compute_partial_gram, "cell long, value double"
    )
    cells = columns_of(
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    singular_vectors, energies, _ = np.linalg.svd(
        np.bincount(cells["cell"], cells["value"], width**2).reshape(width, width)
    )
    return singular_vectors[
        :, : np.searchsorted(energies.cumsum(), SVD_ENERGY_RATIO * energies.sum()) + 1
    ]


def _project_with_residual_norm(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project rows onto ``basis`` and append the residual norm, so their inner products upper-bound the exact ones."""
    projected = matrix @ basis
    return np.column_stack(
        [projected, np.linalg.norm(matrix - projected @ basis.T, axis=1)]
    )


def _search_tile(
    batches: Iterator[Columns], basis: np.ndarray, k: int
) -> Iterator[Columns]:
    """Find the top ``k`` hits for one block of queries in one band, scanning its vectors by descending norm."""
    tile = concat_batches(batches)
    thresholds = pa.array(tile.pop("floor")).to_numpy(zero_copy_only=False)
    queries = take(tile, np.flatnonzero(~np.isnan(thresholds)))
    vectors = take(tile, np.flatnonzero(np.isnan(thresholds)))
    vectors = take(vectors, np.lexsort((vectors["vec_id"], -vectors["length"])))
    thresholds = thresholds[~np.isnan(thresholds)]
    query_matrix = _to_matrix(queries["vector"], len(basis))
    vector_matrix = _to_matrix(vectors["vector"], len(basis))
    projected_queries = _project_with_residual_norm(query_matrix, basis)
    projected_vectors = _project_with_residual_norm(vector_matrix, basis)

    top_hits = {name: np.zeros(0, np.int64) for name in ("query", "vec_id", "score")}
    start = 0
    while start < len(vector_matrix):
        # Start with small steps, because nothing can be pruned until there are score thresholds.
        end = start + min(start + 2 * k, VECTORS_PER_STEP)
        max_scores = queries["length"] * vectors["length"][start]
        active = np.flatnonzero(max_scores * (1 + _TOLERANCE) >= thresholds)
        if not len(active):
            break
        upper_bounds = projected_queries[active] @ projected_vectors[start:end].T
        is_candidate = (
            upper_bounds >= (thresholds - _TOLERANCE * max_scores)[active, None]
        )
        is_candidate &= queries["vec_id"][active, None] != vectors["vec_id"][start:end]
        columns, rows = np.nonzero(is_candidate.T)
        offsets = run_offsets(columns)
        step_vectors = vector_matrix[start:end].astype(
            object if max_scores.max() > _INT64_LIMITS.max / 2 else np.int64
        )
        products = [
            query_matrix[active[rows[low:high]]] @ step_vectors[columns[low]]
            for low, high in zip(offsets, offsets[1:])
        ]
        if products:
            scores = (
                np.hstack(products)
                .clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
                .astype(np.int64)
            )
            new_hits = {
                "query": active[rows],
                "vec_id": vectors["vec_id"][start + columns],
                "score": scores,
            }
            top_hits, kth_rows = _select_top_k(concat_batches([top_hits, new_hits]), k)
            thresholds[top_hits["query"][kth_rows]] = np.maximum(
                thresholds[top_hits["query"][kth_rows]], top_hits["score"][kth_rows]
            )
        start = end
    yield {"query_id": queries["vec_id"][top_hits.pop("query")], **top_hits}


def _select_top_k(hits: Columns, k: int) -> tuple[Columns, np.ndarray]:
    """Return each query's top ``k`` hits, deduplicated by vector id, and the indices of the rows ranked k-th."""
    hits = take(hits, np.lexsort((-hits["score"], hits["vec_id"], hits["query"])))
    hits = take(hits, run_offsets(hits["query"], hits["vec_id"])[:-1])
    hits = take(hits, np.lexsort((-hits["score"], hits["query"])))
    ranks = concat_ranges(1, np.diff(run_offsets(hits["query"])))
    return take(hits, np.flatnonzero(ranks <= k)), np.flatnonzero(
        ranks[ranks <= k] == k
    )
