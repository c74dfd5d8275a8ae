"""Point-in-box and box-overlap spatial joins, implemented as equi-joins on a multi-level grid.

No single cell size suits both very small and very large bounding boxes. Each box is therefore
indexed at the finest level whose cells are at least as large as the box, where it intersects at
most four cells. The other side of the join probes every level in use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from beatmart.functions.geometry import BBOX_COLUMNS
from beatmart.operators.joins import salt_hot_keys, hint_sort_merge_join

MAX_CELLS_PER_BOX = 4
_CELL_GROWTH_FACTOR = 4.0
_FINEST_LEVEL = -8
_CELL_KEY = ["_column", "_row", "level"]


def box_level() -> Column:
    """Return the grid level for a row's ``BBOX_COLUMNS``. Cells at level n are 4^n degrees wide."""
    extent = greatest(col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat"))
    return greatest(ceil(log(_CELL_GROWTH_FACTOR, extent)), lit(_FINEST_LEVEL))


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / F.pow(lit(_CELL_GROWTH_FACTOR), "level"))


def _explode_levels(levels: Sequence[int]) -> Column:
    return explode(lit(sorted(levels)).cast("array<long>"))


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per grid cell it intersects at its ``level``."""
    min_col, min_row, max_col, max_row = (
        _cell_index(col(name)) for name in BBOX_COLUMNS
    )
    with_grid_column = boxes.withColumn("_column", explode(sequence(min_col, max_col)))
    return with_grid_column.withColumn("_row", explode(sequence(min_row, max_row)))


def join_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    levels: Sequence[int],
    broadcast_boxes: bool,
    same: Sequence[str] = (),
) -> DataFrame:
    """Join each point (``lon``, ``lat``) exactly once to every box that contains it.

    ``boxes`` must have ``BBOX_COLUMNS`` and ``level``. ``levels`` lists the boxes' grid levels, and
    ``same`` lists additional join keys. Set ``broadcast_boxes`` if the boxes' measured size is
    small enough to broadcast. Otherwise points are counted per cell first, so that hot cells can
    be salted across several tasks.
    """
    lon = col("lon")
    lat = col("lat")
    join_keys = [*_CELL_KEY, *same]
    probes = points.withColumn("level", _explode_levels(levels)).withColumns(
        {"_column": _cell_index(lon), "_row": _cell_index(lat)}
    )
    if broadcast_boxes:
        candidates = probes.join(broadcast(_explode_to_cells(boxes)), join_keys)
    else:
        probes, box_cells, join_keys = salt_hot_keys(
            probes,
            _explode_to_cells(boxes),
            probes.groupBy(join_keys).count(),
            "count",
            xxhash64(lon, lat),
        )
        candidates = probes.join(hint_sort_merge_join(box_cells), join_keys)
    return (
        candidates.where(lon.between(col("min_lon"), col("max_lon")))
        .where(lat.between(col("min_lat"), col("max_lat")))
        .drop(*_CELL_KEY, "_salt")
    )


def join_overlapping_boxes(
    boxes: DataFrame,
    other_boxes: DataFrame,
    levels: Sequence[int],
    same: Sequence[str] = (),
) -> DataFrame:
    """Join each box exactly once to every box in ``other_boxes`` it overlaps with positive area.

    Columns of ``other_boxes`` are prefixed with ``other_``, except for the join keys in ``same``.
    Pairs are joined at the larger box's level, so small boxes are never compared in a coarse cell.
    """

    def explode_to_own_and_coarser_cells(df: DataFrame) -> DataFrame:
        with_levels = df.withColumnRenamed("level", "_own").withColumn(
            "level", _explode_levels(levels)
        )
        return _explode_to_cells(with_levels.where(col("level") >= col("_own")))

    is_own_level = col("level") == col("_own")
    # ``_hosts`` flags whether the left box is at its own level; if not, the right box must be.
    left = (
        explode_to_own_and_coarser_cells(boxes)
        .withColumn("_hosts", is_own_level)
        .drop("_own")
    )
    matching_flags = when(is_own_level, lit([True, False])).otherwise(lit([True]))
    right = (
        explode_to_own_and_coarser_cells(other_boxes)
        .withColumn("_hosts", explode(matching_flags))
        .drop("_own")
    )
    right = right.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in other_boxes.columns
            if name not in ("level", *same)
        }
    )

    west = greatest("min_lon", "other_min_lon")
    east = least("max_lon", "other_max_lon")
    south = greatest("min_lat", "other_min_lat")
    north = least("max_lat", "other_max_lat")
    in_corner_cell = (_cell_index(west) >= col("_column")) & (
        _cell_index(south) >= col("_row")
    )
    candidates = left.join(hint_sort_merge_join(right), [*_CELL_KEY, "_hosts", *same])
    return candidates.where((west < east) & (south < north) & in_corner_cell).drop(
        *_CELL_KEY, "_hosts"
    )
