"""Square tiles padded with a halo of neighbouring cells, for domain decomposition solvers.

Each task solves its tile and halo together, using the halo's outermost *ring* as the boundary
condition. Those values come from the tiles that own the ring's cells, so only rings are exchanged
between iterations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shorecount.operators.spatial.tiles import TILE_KEYS

TILE_CELL_SCHEMA = "tile_x bigint, tile_y bigint, spot bigint"


@dataclass(frozen=True)
class Tiling:
    """Tiles ``side`` cells wide, padded by a ``halo``. ``spot`` is a flat index into a padded tile."""

    side: int = 512
    halo: int = 16

    def __post_init__(self) -> None:
        if min(self.side, self.halo) < 1:
            raise ValueError("tiles and halos are at least one cell wide")

    @property
    def width(self) -> int:
        """The tile width in cells, including the halo."""
        return self.side + 2 * self.halo

    def spread(self, cells: DataFrame) -> DataFrame:
        """Replicate each cell to every padded tile that covers it, adding its ``spot`` index."""
        local_coords = []
        for axis in "xy":
            coord_sql = f"bigint(grid_{axis})"
            first_tile, last_tile = (
                f"floor(({coord_sql} {sign} {self.halo}) / {self.side})"
                for sign in "-+"
            )
            cells = cells.withColumn(
                f"tile_{axis}", expr(f"explode(sequence({first_tile}, {last_tile}))")
            )
            local_coords.append(
                expr(f"{coord_sql} + {self.halo} - tile_{axis} * {self.side}")
            )
        return cells.withColumn("spot", local_coords[0] * self.width + local_coords[1])

    def depth(self, indices: np.ndarray) -> np.ndarray:
        """Return each cell's distance from the outer ring: 0 on it, at least ``halo`` in the tile."""
        x, y = np.divmod(indices, self.width)
        return np.minimum.reduce([x, y, self.width - 1 - x, self.width - 1 - y])

    def ring(self) -> np.ndarray:
        """Return the flat indices of the halo's outer ring."""
        return np.flatnonzero(self.depth(np.arange(self.width**2)) == 0)

    def handed_over(
        self, tile_key: tuple[int, int], values: np.ndarray, value_col: str
    ) -> pa.Table:
        """Build halo exchange rows for the tile's own cells that lie on other tiles' rings.

        ``values`` is indexed by ``spot``. Non-finite values are dropped.
        """
        ring = self.ring()
        owner_x, owner_y = (
            (coord - self.halo) // self.side for coord in np.divmod(ring, self.width)
        )
        ring_values = values[ring - self.side * (owner_x * self.width + owner_y)]
        rows = pa.table(
            [tile_key[0] - owner_x, tile_key[1] - owner_y, ring, ring_values],
            [*TILE_KEYS, "spot", value_col],
        )
        return rows.filter(np.isfinite(ring_values))
