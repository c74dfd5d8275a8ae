"""Proximity joins between points on the sphere.

Coordinates are converted to 3D Cartesian points, where Euclidean distance orders pairs the same way
as great-circle distance. A cubic grid then needs no special case for the poles or the antimeridian.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, explode, floor, lit, radians, sequence, sin

from beatmart.functions.geometry import EARTH_RADIUS_M
from beatmart.operators.columns import add_other_prefix
from beatmart.operators.joins import hint_sort_merge_join

AXES = ("x", "y", "z")
_BITS_PER_AXIS = 21
_SMALLEST_RADIUS_M = 11
# With blocks n radii wide, a point is replicated to (1 + 2 / n) ** 3 blocks on average.
_BLOCK_IN_RADII = 5
_SPARSE_BLOCK_IN_RADII = 10


def is_valid_position() -> Column:
    """Check that ``lon`` and ``lat`` are in range and not the (0, 0) placeholder for unknown."""
    lon, lat = col("lon"), col("lat")
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def with_cartesian_coords(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, in metres from the Earth's centre."""
    lon, lat = radians("lon"), radians("lat")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return points.withColumns(
        {axis: EARTH_RADIUS_M * v for axis, v in zip(AXES, unit_vector)}
    )


def _cube_id(indices: Sequence[Column]) -> Column:
    return sum(
        index * (1 << _BITS_PER_AXIS * axis) for axis, index in enumerate(indices)
    )


@dataclass(frozen=True)
class ProximityPredicate:
    """Matches points at most ``radius_m`` apart. Inputs need ``with_cartesian_coords`` applied."""

    radius_m: float

    def __post_init__(self):
        if self.radius_m < _SMALLEST_RADIUS_M:
            raise ValueError(
                f"Cube ids need a radius of at least {_SMALLEST_RADIUS_M} m"
            )

    @property
    def chord(self) -> float:
        """The radius as a straight-line (chord) distance."""
        return 2 * EARTH_RADIUS_M * math.sin(self.radius_m / EARTH_RADIUS_M / 2)

    @property
    def cell_side(self) -> float:
        """The side length of a cubic cell in which any two points are within the radius."""
        return self.chord / math.sqrt(3)

    def cell(self) -> Column:
        """Return the row's cell id in a grid with side length ``cell_side``."""
        return _cube_id([floor(col(axis) / self.cell_side) for axis in AXES])

    def spans(self, offsets: Sequence[Column]) -> Column:
        """Check whether a vector of x, y and z offsets is within the radius."""
        return sum(offset * offset for offset in offsets) <= self.chord**2

    def holds(self) -> Column:
        """Check whether the two points of a joined pair are within the radius."""
        return self.spans([col(axis) - col(f"other_{axis}") for axis in AXES])

    def join(
        self,
        points: DataFrame,
        others: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
        condition: Column | bool = True,
        sparse: bool = False,
    ) -> DataFrame:
        """Join points to ``others`` within the radius, whose columns get the prefix ``other_``.

        Each row of ``others`` is replicated to the few grid blocks within its radius, so a pair
        matches only once. Callers must bound the pair count by thinning dense areas of ``points``.

        Use ``sparse`` when shuffling the points costs more than pairing them, as when
        ``extra_keys`` are highly selective. Blocks are then wider, and both sides are shuffled with
        ``lon`` and ``lat`` instead of the three Cartesian coordinates.
        """
        block_size = (
            _SPARSE_BLOCK_IN_RADII if sparse else _BLOCK_IN_RADII
        ) * self.chord
        for axis in AXES:
            bounds = (
                floor((col(axis) + offset) / block_size)
                for offset in (-self.chord, self.chord)
            )
            others = others.withColumn(f"_{axis}", explode(sequence(*bounds)))
        index_cols = [f"_{axis}" for axis in AXES]
        right = others.withColumn(
            "_block", _cube_id([col(c) for c in index_cols])
        ).drop(*index_cols)
        left = points.withColumn(
            "_block", _cube_id([floor(col(axis) / block_size) for axis in AXES])
        )

        join_keys = ["_block", *extra_keys]
        if sparse:
            left, right = (
                with_cartesian_coords(df.drop(*AXES).repartition(*join_keys))
                for df in (left, right)
            )
        key_conditions = [col(key) == col(f"other_{key}") for key in join_keys]
        pairs = left.join(
            hint_sort_merge_join(add_other_prefix(right)),
            [*key_conditions, lit(condition), self.holds()],
            how,
        )
        return pairs.drop("_block", *(f"other_{key}" for key in join_keys))
