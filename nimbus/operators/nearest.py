"""Exact nearest-neighbour join through a grid equi-join.

For each left row, find the right row at the smallest distance (ties to the
smallest ``order_col``).  Both sides are bucketed into grid cells of size
``c``.

1. Each left row is joined with the right rows of its own and the adjacent
   cells (a 3x3 block in the plane, 3x3x3 on the unit sphere).  Any right row
   outside that block is at least ``c`` away, so a best distance below ``c``
   is exact.
2. Left rows far from everything are first compared with the occupied cells,
   a table bounded by the grid whatever the number of right rows.  The
   nearest cell limits how far the nearest right row can be; only the right
   rows of cells within that limit are joined.

Each step is a plain equi-join on integer cell ids.  The pending left rows
times their cells are few and are broadcast (after a size check), so the
right side (a gazetteer of any size) is streamed through the join without
being shuffled; a dense cell only lengthens the task that streams it.  Beyond
the size bound the join is a shuffle join on the cell ids.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.joins import broadcast_if_small
from nimbus.runtime import checkpoint_root
from nimbus.functions.geo import EARTH_RADIUS_KM, great_circle_km, planar_distance, unit_vector

# Size of the grid's cells for few right rows, then of the ever larger blocks
# in which occupied cells are searched.  Planar: degrees; the last (512) exceeds
# any latitude/longitude span.  Sphere: chord length on the unit sphere; the
# last (4.0) exceeds the diameter 2.
PLANAR_CELLS = (32.0, 128.0, 512.0)
SPHERE_CELLS = (0.01, 0.08, 0.64, 4.0)
# Area of the domain, and the right rows that an evenly filled cell should hold.
DOMAIN_AREA = {"planar": 180.0 * 360.0, "sphere": 4 * math.pi}
ROWS_PER_CELL = 3


def cell_sizes(metric: str, right_rows: int) -> tuple[float, ...]:
    """Size of the grid's cells, then of ever larger blocks in which occupied cells are searched.

    More right rows get smaller cells, so a left row meets about as many right
    rows as before and the pairs don't grow with the product of both sides.
    """
    usual = PLANAR_CELLS if metric == "planar" else SPHERE_CELLS
    sizes = [math.sqrt(ROWS_PER_CELL * DOMAIN_AREA[metric] / max(1, right_rows))]
    if sizes[0] >= usual[0]:
        return usual
    while sizes[-1] < usual[-1]:
        sizes.append(min(usual[-1], 8 * sizes[-1]))
    return tuple(sizes)


def _offsets(dims: int) -> Column:
    combos = itertools.product((-1, 0, 1), repeat=dims)
    return F.array(*[F.array(*[F.lit(d) for d in combo]) for combo in combos])


def nearest_neighbour(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    metric: str,
    order_col: str,
    right_cols: Sequence[str],
    cells: Sequence[float] | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Nearest right row for every left row with non-null coordinates.

    Both sides have ``lat`` and ``lon`` columns.  ``metric`` is ``"planar"``
    (sqrt of squared degree differences, no wrap) or ``"sphere"``
    (great-circle kilometres).  Returns ``left_key``, ``distance`` and
    ``right_cols``; with ``with_ties`` also ``tied`` (sorted ``order_col``
    values of every right row at exactly the smallest distance).
    """
    if metric not in ("planar", "sphere"):
        raise ValueError(f"unknown metric: {metric}")
    dims = 2 if metric == "planar" else 3
    carry = [order_col] + [c for c in right_cols if c != order_col]

    lhs = left.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col(left_key).alias("_lk"), F.col("lat").alias("_llat"), F.col("lon").alias("_llon")
    )
    rhs = right.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("lat").alias("_rlat"), F.col("lon").alias("_rlon"), *carry
    )
    sizes = tuple(cells or cell_sizes(metric, rhs.count()))
    if metric == "sphere":
        lx, ly, lz = unit_vector(F.col("_llat"), F.col("_llon"))
        lhs = lhs.select("*", lx.alias("_l0"), ly.alias("_l1"), lz.alias("_l2"))
        rx, ry, rz = unit_vector(F.col("_rlat"), F.col("_rlon"))
        rhs = rhs.select("*", rx.alias("_r0"), ry.alias("_r1"), rz.alias("_r2"))
        lcoords = ["_l0", "_l1", "_l2"]
        rcoords = ["_r0", "_r1", "_r2"]
    else:
        lcoords = ["_llat", "_llon"]
        rcoords = ["_rlat", "_rlon"]

    order_type = dict(rhs.dtypes)[order_col]
    checkpoint_root(left.sparkSession)
    grid = [f"_c{i}" for i in range(dims)]
    rcells = rhs.select("*", *[F.floor(F.col(c) / sizes[0]).alias(g) for c, g in zip(rcoords, grid)])
    pending = lhs.checkpoint(eager=True)
    settled: list[DataFrame] = []
    left_over = not pending.isEmpty()
    for near in (True, False):
        if not left_over:
            break
        if near:
            lcells = _block(pending, lcoords, sizes[0], grid)
        else:
            occupied = rcells.select(*grid).distinct().checkpoint(eager=True)
            lcells = cells_in_reach(pending, occupied, lcoords, sizes).checkpoint(eager=True)
        best = _nearest_in_cells(pending, rcells, lcells, grid, metric, carry, sizes[0] if near else None, with_ties, order_type)
        # One row per pending left row: small.  Checkpointing it cuts the
        # lineage so the second step and the final union do not recompute it.
        done = best.checkpoint(eager=True).filter(F.col("_exact"))
        settled.append(done)
        pending = pending.join(done.select("_lk"), "_lk", "left_anti").checkpoint(eager=True)
        left_over = not pending.isEmpty()
    # left rows without any right row at all (empty right side), or an
    # empty left side: rows with no match, keeping the result's schema
    if left_over or not settled:
        settled.append(
            pending.select(
                "*",
                F.lit(None).cast(_best_type(rhs, carry)).alias("_best"),
                F.lit(True).alias("_exact"),
                F.lit(None).cast(f"array<{order_type}>").alias("_tied"),
            )
        )

    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    out = result.select(
        F.col("_lk").alias(left_key),
        F.col("_best.distance").alias("distance"),
        *[F.col(f"_best.{c}").alias(c) for c in carry],
        "_tied",
    )
    if with_ties:
        return out.withColumnRenamed("_tied", "tied")
    return out.drop("_tied")


def _best_type(rhs: DataFrame, carry: list[str]) -> str:
    types = dict(rhs.dtypes)
    fields = ", ".join(f"{c}: {types[c]}" for c in carry)
    return f"struct<distance: double, {fields}>"


def _block(rows: DataFrame, coords: list[str], size: float, names: list[str]) -> DataFrame:
    """Every row with the ids of its own and the adjacent cells."""
    ids = [(F.floor(F.col(c) / size) + F.col("_off")[i]).alias(names[i]) for i, c in enumerate(coords)]
    return rows.select("*", F.explode(_offsets(len(coords))).alias("_off")).select(*rows.columns, *ids)


def cells_in_reach(pending: DataFrame, occupied: DataFrame, coords: list[str], sizes: Sequence[float]) -> DataFrame:
    """Left rows with the occupied cells that can hold their nearest right row.

    A right row is at most half a cell diagonal from its cell's centre.  So
    the nearest one lies in a cell whose centre is at most a whole diagonal
    farther than the nearest centre.  Centres are searched in blocks of
    growing size; the last size covers the whole domain.
    """
    grid = occupied.columns
    diagonal = sizes[0] * math.sqrt(len(coords))
    blocks = [f"_b{i}" for i in range(len(coords))]
    centres = [(F.col(g) + 0.5) * sizes[0] for g in grid]
    found = None
    for size in sizes[1:]:
        cells = occupied.select("*", *[F.floor(c / size).alias(b) for c, b in zip(centres, blocks)])
        away = F.sqrt(sum((F.col(x) - c) * (F.col(x) - c) for x, c in zip(coords, centres)))
        pairs = cells.join(broadcast_if_small(_block(pending, coords, size, blocks)), blocks).withColumn("_away", away)
        limit = pairs.groupBy("_lk").agg((F.min("_away") + diagonal * (1 + 1e-9)).alias("_limit"))
        if size != sizes[-1]:
            limit = limit.filter(F.col("_limit") < size)
        limit = limit.checkpoint(eager=True)
        part = pairs.join(limit, "_lk").filter(F.col("_away") <= F.col("_limit")).select(*pending.columns, *grid)
        found = part if found is None else found.unionByName(part)
        pending = pending.join(limit.select("_lk"), "_lk", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
    return found


def _nearest_in_cells(
    pending: DataFrame,
    rcells: DataFrame,
    lcells: DataFrame,
    grid: list[str],
    metric: str,
    carry: list[str],
    size: float | None,
    with_ties: bool,
    order_type: str,
) -> DataFrame:
    """Best right row in the given cells of every left row.

    With ``size``, the cells are the block around the left row, and the
    answer is exact only when nothing outside that block can be closer.
    """
    cand = rcells.join(broadcast_if_small(lcells), grid)
    if metric == "planar":
        dist = planar_distance(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon"))
        reach = size
    else:
        dist = great_circle_km(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon"))
        # arc length of a chord of length `size` on the sphere
        reach = size and 2 * EARTH_RADIUS_KM * math.asin(min(size, 2.0) / 2)
    cand = cand.withColumn("_dist", dist)
    hit = F.struct(F.col("_dist").alias("distance"), *[F.col(c) for c in carry])
    best = cand.groupBy(*pending.columns).agg(F.min(hit).alias("_best"))
    exact = F.lit(True) if size is None else F.coalesce(F.col("_best.distance") < reach, F.lit(False))
    best = best.withColumn("_exact", exact)
    if not with_ties:
        return best.withColumn("_tied", F.lit(None).cast(f"array<{order_type}>"))
    # right rows at exactly the best distance, for tie reports
    ties = (
        cand.join(
            best.select("_lk", F.col("_best.distance").alias("_dist")), ["_lk", "_dist"], "left_semi"
        )
        .groupBy("_lk")
        .agg(F.array_sort(F.collect_set(carry[0])).alias("_tied"))
    )
    return best.join(ties, "_lk", "left")


def nearest_k(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other points of every point on the sphere, ties by name.

    ``points`` has ``station`` (unique), ``lat`` and ``lon``.  Returns
    ``station``, ``neighbour`` and ``distance`` (km); fewer rows per station
    where there are fewer others.

    Points at the same place share one search, and no more than ``k + 1`` of
    them can be anybody's neighbours, so a crowded place adds no pairs.  Places
    search the adjacent cells of a grid that fits the number of places; those
    whose ``k`` nearest may lie farther away search again with larger cells.
    """
    points = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station", "lat", "lon")
    checkpoint_root(points.sparkSession)
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("station"))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    named = points.withColumn("at", first).filter(F.col("at") <= k + 1).select("*", x.alias("x"), y.alias("y"), z.alias("z")).checkpoint()
    pending = named.filter("at = 1").select("lat", "lon", "x", "y", "z")
    size = min(SPHERE_CELLS[-1], 2 * math.sqrt((k + 1) / max(1, pending.count())))
    grid, found = ["cx", "cy", "cz"], None
    while True:
        last = size >= SPHERE_CELLS[-1]
        theirs = named.select(
            "station", F.col("lat").alias("their_lat"), F.col("lon").alias("their_lon"),
            *[F.floor(F.col(c) / size).alias(g) for c, g in zip("xyz", grid)],
        )
        away = great_circle_km(F.col("lat"), F.col("lon"), F.col("their_lat"), F.col("their_lon"))
        pairs = theirs.join(broadcast_if_small(_block(pending, ["x", "y", "z"], size, grid)), grid).withColumn("distance", away)
        order = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("distance", "station"))
        near = pairs.withColumn("order", order).filter(F.col("order") <= k + 1).groupBy("lat", "lon").agg(
            F.sort_array(F.collect_list(F.struct("distance", "station"))).alias("near")
        )
        if not last:
            reach = 2 * EARTH_RADIUS_KM * math.asin(min(size, 2.0) / 2)
            near = near.filter((F.size("near") == k + 1) & (F.element_at("near", -1)["distance"] < reach))
        near = near.checkpoint()
        found = near if found is None else found.unionByName(near)
        if last:
            break
        pending = pending.join(near, ["lat", "lon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size = min(SPHERE_CELLS[-1], 4 * size)
    others = F.slice(F.filter("near", lambda n: n["station"] != F.col("station")), 1, k)
    return points.join(found, ["lat", "lon"]).select("station", F.explode(others).alias("n")).select(
        "station", F.col("n.station").alias("neighbour"), F.col("n.distance").alias("distance")
    )
