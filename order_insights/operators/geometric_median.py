"""Distributed geometric median per group, without collecting any group into a single task.

Each iteration joins a few candidate centres to a group's points and aggregates the mean distance,
plus the gradient and Hessian of a slightly smoothed mean distance. The next candidates are derived
from the best one. The same aggregates give a lower bound on the optimum, so convergence is based
on the optimality gap rather than on the step size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.errors import ConvergenceError
from order_insights.operators.joins import join_lookup
from order_insights.operators.shaping import union_all
from order_insights.sources.storage import materialize, releases_scratch

MAX_ITERATIONS = 100

# Fractions of the Newton step, evaluated in a single pass instead of running a line search.
NEWTON_STEP_SIZES = (1.0, 0.5, 0.1)

# Smoothing radius as a multiple of tolerance * mean distance. Smoothing loosens the lower bound
# by at most 0.3 times the radius, which still allows convergence within the tolerance.
SMOOTHING = 2.0

_GROUP_COLUMNS = ("key", "origin_x", "origin_y")


@releases_scratch
def geometric_medians(
    points: DataFrame, key: str, x: str, y: str, tolerance: float = 9e-4
) -> DataFrame:
    """Return ``n_points``, the centre (``x``, ``y``) and ``mean_distance`` per non-null ``key``.

    The mean distance is at most ``1 + tolerance`` times the optimum. Coordinates must be finite.
    Converged groups are pruned whenever they account for at least half of the scanned points.
    """
    weighted_points = materialize(
        points.groupBy(
            F.col(key).alias("key"), F.col(x).alias("px"), F.col(y).alias("py")
        ).agg(F.count("*").alias("weight"))
    )
    candidates = _initialize_candidates(weighted_points, tolerance)
    is_converged = F.col("distance") <= F.col("bound") * (1 + tolerance)
    converged_dfs, n_scanned = [], 0
    for _ in range(MAX_ITERATIONS):
        best_df = materialize(_select_best_candidates(weighted_points, candidates))
        converged_dfs.append(best_df.filter(is_converged))
        n_points = F.col("n_points")
        n_evaluated, n_remaining = best_df.agg(
            F.sum(n_points), F.sum(F.when(~is_converged, n_points))
        ).first()
        if not n_remaining:
            centre = [F.col("origin_x") + F.col("x"), F.col("origin_y") + F.col("y")]
            centres = union_all(converged_dfs).select(
                "key", "n_points", *centre, "distance"
            )
            return centres.toDF(key, "n_points", x, y, "mean_distance")
        candidates = _generate_next_candidates(best_df.filter(~is_converged), tolerance)
        n_scanned = n_scanned or n_evaluated
        if n_remaining <= n_scanned / 2:
            weighted_points = materialize(
                join_lookup(weighted_points, candidates, "key", "left_semi")
            )
            n_scanned = n_remaining
    raise ConvergenceError(
        f"Some geometric medians are not proven after {MAX_ITERATIONS} passes"
    )


def _initialize_candidates(weighted_points: DataFrame, tolerance: float) -> DataFrame:
    """Initialize each group at its centroid, clamped to the bounding box of its points.

    Clamping makes the result exact when all points coincide. Candidates are stored as offsets
    from this origin to preserve precision in tightly clustered groups.
    """

    def clamped_mean(axis: str) -> Column:
        return F.greatest(
            F.least(_weighted_mean(F.col(axis)), F.max(axis)), F.min(axis)
        )

    bbox_diagonal = F.hypot(F.max("px") - F.min("px"), F.max("py") - F.min("py"))
    return materialize(
        weighted_points.groupBy("key").agg(
            clamped_mean("px").alias("origin_x"),
            clamped_mean("py").alias("origin_y"),
            F.array(_candidate_struct(F.lit(0.0), F.lit(0.0))).alias("candidates"),
            (tolerance * bbox_diagonal).alias("radius"),
            F.lit(0.0).alias("bound"),
        )
    )


def _select_best_candidates(
    weighted_points: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidate with the lowest smoothed mean distance in each group."""
    dx, dy = (
        F.col(f"p{axis}") - F.col(f"origin_{axis}") - F.col(axis) for axis in "xy"
    )
    squared_dist = dx * dx + dy * dy
    smoothed_dist = F.sqrt(squared_dist + F.col("radius") * F.col("radius"))
    inv_dist = F.coalesce(F.try_divide(F.lit(1.0), smoothed_dist), F.lit(0.0))
    inv_dist_cubed = inv_dist * inv_dist * inv_dist
    mean_terms = {
        "distance": F.sqrt(squared_dist),
        "smoothed": smoothed_dist,
        "reach": squared_dist * inv_dist,
        "offset_x": dx,
        "offset_y": dy,
        "pull": inv_dist,
        "pull_x": inv_dist * dx,
        "pull_y": inv_dist * dy,
        "bend": inv_dist_cubed,
        "bend_x": inv_dist_cubed * dx,
        "bend_y": inv_dist_cubed * dy,
        "bend_xx": inv_dist_cubed * dx * dx,
        "bend_xy": inv_dist_cubed * dx * dy,
        "bend_yy": inv_dist_cubed * dy * dy,
    }
    candidate_stats = (
        join_lookup(weighted_points, candidates, "key", "inner")
        .select("*", F.inline("candidates"))
        .groupBy(*_GROUP_COLUMNS, "bound", "x", "y")
        .agg(
            F.sum("weight").alias("n_points"),
            *(_weighted_mean(term).alias(name) for name, term in mean_terms.items()),
        )
    )
    # Weak duality: the direction vectors to the points, centred to sum to zero and scaled to at
    # most unit length, give a lower bound on the mean distance from any centre.
    centring_correction = F.col("pull_x") * F.col("offset_x") + F.col("pull_y") * F.col(
        "offset_y"
    )
    lower_bound = (F.col("reach") - centring_correction) / (
        1 + F.hypot("pull_x", "pull_y")
    )
    best_df = candidate_stats.groupBy(*_GROUP_COLUMNS).agg(
        F.max(F.greatest("bound", lower_bound)).alias("bound"),
        F.min_by(F.struct("n_points", "x", "y", *mean_terms), "smoothed").alias("best"),
    )
    return best_df.select(*_GROUP_COLUMNS, "bound", "best.*")


def _generate_next_candidates(best_df: DataFrame, tolerance: float) -> DataFrame:
    mean_inv_dist, neg_grad_x, neg_grad_y = map(F.col, ("pull", "pull_x", "pull_y"))
    # Regularize the diagonal so the Hessian stays invertible for collinear points.
    h_xx, h_yy = (
        mean_inv_dist * (1 + 1e-9) - F.col(name) for name in ("bend_xx", "bend_yy")
    )
    h_xy = -F.col("bend_xy")
    determinant = h_xx * h_yy - h_xy * h_xy
    newton_df = best_df.withColumns(
        {
            "step_x": (h_yy * neg_grad_x - h_xy * neg_grad_y) / determinant,
            "step_y": (h_xx * neg_grad_y - h_xy * neg_grad_x) / determinant,
        }
    )
    # The median is never farther away than twice the mean distance.
    max_step = 2 * F.col("distance")
    damping = max_step / F.greatest(F.hypot("step_x", "step_y"), max_step)
    steps = [
        # The Weiszfeld step always improves the objective, so the search cannot stall.
        (neg_grad_x / mean_inv_dist, neg_grad_y / mean_inv_dist),
        # Step to the nearest data point, which is often the median of a small group.
        (F.col("bend_x") / F.col("bend"), F.col("bend_y") / F.col("bend")),
        *(
            (
                step_size * damping * F.col("step_x"),
                step_size * damping * F.col("step_y"),
            )
            for step_size in NEWTON_STEP_SIZES
        ),
    ]
    candidates = [
        _candidate_struct(F.col("x") + dx, F.col("y") + dy) for dx, dy in steps
    ]
    return newton_df.select(
        *_GROUP_COLUMNS,
        F.array_distinct(F.array(*candidates)).alias("candidates"),
        (SMOOTHING * tolerance * F.col("distance")).alias("radius"),
        "bound",
    )


def _candidate_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _weighted_mean(term: Column) -> Column:
    return F.sum(F.col("weight") * term) / F.sum("weight")
