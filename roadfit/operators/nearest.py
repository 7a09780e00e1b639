"""Nearest items without a distance limit, and matches within one, as equi-joins.

Unlimited search (``nearest_items``)
    Items lie in square cells, these in cells 8 times as wide, and so on. Each occupied
    cell knows the box around its items. Something lies in every box, so a point's nearest
    item is no farther than the far corner of any box, and boxes that start beyond the best
    such bound are left out. A point goes from the widest cells to the smallest, each time
    into the few cells that stay, and meets only the items in the last of them. The list of
    cells in a wider cell has 64 entries at most, whatever the number of items.

Search within a limit (``any_within``)
    Points are copied to the cells around them that the limit reaches, and join the items
    there. Rows of cells follow the latitude, and their width in degrees grows towards the poles.

Both take columns ``on`` that points and items must share, such as a calendar day. Equal
points are searched once, so a place that holds a third of all points costs one search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfit.functions.geo import METRES_PER_DEGREE, equirect_distance_m

#: Cells are 2 to these powers wide, in feet and in degrees.
FEET_LEVELS = (17, 14, 11, 8)
DEGREE_LEVELS = (0, -3, -6, -9)
#: Items whose distances differ by less are equally near; the least id is taken.
SAME_DISTANCE = 1e-6


def _cells(items: DataFrame, on: list[str], levels: Sequence[int]) -> list[DataFrame]:
    """For each level, widest first, the occupied cells within each cell of the level before."""
    box = [F.min("x0").alias("x0"), F.min("y0").alias("y0"), F.max("x1").alias("x1"), F.max("y1").alias("y1")]
    lists, boxes = [], items.groupBy(*on, "cx", "cy").agg(*box)
    for i in range(len(levels) - 1, -1, -1):
        above = levels[i - 1] - levels[i] if i else 0
        parent = [F.shiftright(c, above).alias(f"p{c}") for c in ("cx", "cy")] if i else []
        in_parent = boxes.groupBy(*on, *parent)
        lists.append(in_parent.agg(F.collect_list(F.struct("cx", "cy", "x0", "y0", "x1", "y1")).alias("cells"), *box))
        boxes = lists[-1].withColumnsRenamed({"pcx": "cx", "pcy": "cy"}).drop("cells")
    return [cells.drop("x0", "y0", "x1", "y1") for cells in reversed(lists)]


def nearest_items(points: DataFrame, items: DataFrame, distance: Column, on: Sequence[str] = (), keep: Sequence[str] = (),
                  levels: Sequence[int] = FEET_LEVELS, scale: Callable[[Column], Sequence[Column | float]] = lambda cell: (1.0, 1.0, 1.0)) -> DataFrame:
    """``(on, px, py, distance, keep)``: the nearest item of every distinct point that has any.

    ``points`` has ``px`` and ``py``, ``items`` the box ``x0, y0, x1, y1`` of each item, and
    ``distance`` is an expression over both. ``scale`` turns differences into the unit of the
    distance: for the items of a cell, the least and the largest factor of x and the factor
    of y. Of items equally near, the one with the least ``keep`` is taken.
    """
    on = list(on)
    points = points.select(*on, "px", "py").where("px is not null and py is not null").distinct()
    leaf = float(2.0 ** levels[-1])
    items = items.withColumns({"cx": F.floor((F.col("x0") + F.col("x1")) / 2 / leaf).cast("long"),
                               "cy": F.floor((F.col("y0") + F.col("y1")) / 2 / leaf).cast("long")})

    def beyond(cell: Column) -> Column:
        aside = [F.greatest(cell[f"{c}0"] - F.col(f"p{c}"), F.col(f"p{c}") - cell[f"{c}1"], F.lit(0.0)) for c in "xy"]
        least, _, up = scale(cell)
        return F.hypot(aside[0] * least, aside[1] * up)

    def far_corner(cell: Column) -> Column:
        across = [F.greatest(F.abs(cell[f"{c}0"] - F.col(f"p{c}")), F.abs(cell[f"{c}1"] - F.col(f"p{c}"))) for c in "xy"]
        _, most, up = scale(cell)
        return F.hypot(across[0] * most, across[1] * up)

    point = [*on, "px", "py"]
    searched = points.withColumn("bound", F.lit(float("inf")))
    for i, cells in enumerate(_cells(items, on, levels)):
        if i:
            searched = searched.withColumnsRenamed({"cx": "pcx", "cy": "pcy"})
        keys = [*on, *(["pcx", "pcy"] if i else [])]
        joined = searched.join(cells, keys) if keys else searched.crossJoin(F.broadcast(cells))  # one row
        # Only the bound needs the whole list; each cell is compared with it as a row of its own.
        bounded = joined.withColumn("bound", F.least("bound", F.array_min(F.transform("cells", far_corner))))
        if i:
            bounded = bounded.withColumn("bound", F.min("bound").over(Window.partitionBy(*point)))
        # A little slack keeps rounding from leaving out the cell of the nearest item.
        searched = (bounded.select(*on, "px", "py", "bound", F.explode("cells").alias("cell"))
                    .where(beyond(F.col("cell")) <= F.col("bound") * (1 + 1e-9) + SAME_DISTANCE).select(*on, "px", "py", "bound", "cell.cx", "cell.cy"))
    met = searched.join(items, [*on, "cx", "cy"]).select(*point, distance.alias("distance"), *keep)
    if not keep:
        return met.groupBy(*point).agg(F.min("distance").alias("distance"))
    least = F.min("distance").over(Window.partitionBy(*point))
    near = met.where("distance is not null").withColumn("least", least).where(F.col("distance") <= F.col("least") + SAME_DISTANCE)
    best = near.groupBy(*point).agg(F.min(F.struct(*keep, "distance")).alias("best"))
    return best.select(*point, "best.distance", *[f"best.{name}" for name in keep])


def any_within(points: DataFrame, items: DataFrame, limit_m: float, on: Sequence[str]) -> DataFrame:
    """The distinct ``(on, px, py)`` of points in degrees with an item ``(on, x, y)`` within
    ``limit_m``, measured with the cosine of the point's latitude."""
    on, height = list(on), limit_m * (1 + 1e-9) / METRES_PER_DEGREE

    def width(row: Column) -> Column:
        return height / F.greatest(F.cos(F.radians(F.least(F.abs(row * height), F.lit(90.0)))), F.lit(1e-3))

    row = F.floor(F.col("y") / height).cast("long")
    items = items.where("x is not null and y is not null").select(*on, "x", "y", row.alias("row")).withColumn(
        "cell", F.floor(F.col("x") / width(F.col("row"))).cast("long")).distinct()
    own, side = F.floor(F.col("py") / height).cast("long"), F.least(height / F.greatest(F.cos(F.radians("py")), F.lit(1e-9)), F.lit(360.0))
    near = (points.select(*on, "px", "py").where("px is not null and py is not null").distinct()
            .select("*", F.explode(F.sequence(own - 1, own + 1)).alias("row"))
            .select("*", F.explode(F.sequence(F.floor((F.col("px") - side) / width(F.col("row"))).cast("long"),
                                              F.floor((F.col("px") + side) / width(F.col("row"))).cast("long"))).alias("cell")))
    distance = equirect_distance_m(F.col("x"), F.col("y"), F.col("px"), F.col("py"))
    # Spark takes the copies for as small as the points' files and would send them all through the driver.
    return near.hint("merge").join(items, [*on, "row", "cell"]).where(distance <= limit_m).select(*on, "px", "py").distinct()
