"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve is implemented as a state machine that consumes one bit of each coordinate per step. Its transition table
follows the rules in Hamilton, "Compact Hilbert Indices" (2006).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import array_literal, let

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the bigint index of integer ``coordinates`` below ``2 ** bits``. Consecutive indexes are adjacent cells."""
    dimensions = len(coordinates)
    if not (1 <= dimensions <= MAX_DIMENSIONS and 1 <= bits <= 62 // dimensions):
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 62 bits in all"
        )
    n_corners = 2**dimensions
    transitions = array_literal(_build_transition_table(dimensions), "array<int>")

    def make_acc(index: Column, state: Column) -> Column:
        return F.struct(
            index.cast("bigint").alias("index"), state.cast("int").alias("state")
        )

    def encode_point(point: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], level) * 2**axis for axis in range(dimensions)
            )
            transition = transitions[acc["state"] * n_corners + corner]
            return make_acc(
                acc["index"] * n_corners + transition % n_corners,
                F.shiftright(transition, dimensions),
            )

        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)),
            make_acc(F.lit(0), F.lit(0)),
            encode_level,
        )["index"]

    return let(F.array(*coordinates), encode_point)


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a flat table mapping each (state, corner) to ``next_state * n_corners + curve_index``.

    A state encodes the corner at which the curve enters a cube and the axis along which it exits.
    """
    n_corners = 2**dimensions
    gray_codes = [curve_index ^ curve_index >> 1 for curve_index in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= dimensions
        return (corner << shift | corner >> dimensions - shift) % n_corners

    transitions = []
    for entry_corner, axis, corner in product(
        range(n_corners), range(dimensions), range(n_corners)
    ):
        curve_index = gray_codes.index(rotate_left(corner ^ entry_corner, -axis - 1))
        even_index = max(curve_index - 1, 0) // 2 * 2
        inner_axis = (
            ((even_index + 1) ^ (even_index + 2)).bit_length() - 1 if curve_index else 0
        )
        next_state = (
            entry_corner ^ rotate_left(gray_codes[even_index], axis + 1)
        ) * dimensions + (axis + inner_axis + 1) % dimensions
        transitions.append(next_state * n_corners + curve_index)
    return transitions
