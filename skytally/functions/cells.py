"""Encode square grid cells as integer ids that sort by x index and then by y index."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, shiftright

# Id stride between adjacent cells along x. The stride along y is 1.
X_STEP = 2**32

_Y_OFFSET = X_STEP // 2


def encode_cell_id(lon: str, lat: str, cells_per_degree: int) -> Column:
    return (
        floor(col(lon) * cells_per_degree) * X_STEP
        + floor(col(lat) * cells_per_degree)
        + _Y_OFFSET
    )


def decode_cell_id(cell_col: str, prefix: str = "cell") -> tuple[Column, Column]:
    """Decode a cell id into the index columns `<prefix>_x` and `<prefix>_y`."""
    return (
        shiftright(cell_col, 32).cast("int").alias(f"{prefix}_x"),
        (pmod(cell_col, lit(X_STEP)) - _Y_OFFSET).cast("int").alias(f"{prefix}_y"),
    )
