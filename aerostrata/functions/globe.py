"""Geospatial expressions on unit vectors, which need no special handling at the antimeridian or the poles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, expr, floor, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_unit_vector(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude in degrees to an (x, y, z) struct on the unit sphere."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return expr(
        f"struct(cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z)"
    )


def norm(template: str) -> Column:
    """Return the Euclidean norm of the vector built by substituting each axis for ``{0}`` in ``template``."""
    components = [template.format(axis) for axis in AXES]
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two points, in Earth radii."""
    return norm(f"{a}.{{0}} - {b}.{{0}}")


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length in Earth radii."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance, numerically stable for both nearby and antipodal points."""
    return atan2(chord_distance(a, b), norm(f"{a}.{{0}} + {b}.{{0}}")) * (
        2 * EARTH_RADIUS_KM
    )


def grid_cell(point: str, cell_size: Column | float) -> Column:
    """Return the index of the cell containing a point, in a 3D grid with edge length ``cell_size``."""
    return struct(
        *(floor(col(f"{point}.{axis}") / cell_size).alias(axis) for axis in AXES)
    )


def z_order(point: str, bits: int = 21) -> Column:
    """Return a point's Z-order (Morton) code by interleaving the bits of its quantized coordinates."""
    quantized_coords = {
        axis: f"CAST(({point}.{axis} + 1) * {2 ** (bits - 1) - 1} AS bigint)"
        for axis in AXES
    }
    octant = " + ".join(
        f"getbit({coord}, bit) * {2**i}"
        for i, coord in enumerate(quantized_coords.values())
    )
    return expr(
        f"aggregate(sequence({bits - 1}, 0), 0L, (code, bit) -> code * 8 + {octant})"
    )
