"""Jobs that preprocess the land grid once for use by all downstream jobs."""

from pyspark.sql import DataFrame

from shorecount.errors import SetupError
from shorecount.operators.flooding import filling
from shorecount.plans.reports import publish_report
from shorecount.session import stored
from shorecount.sources.bucketed import BucketSpec, read_bucket_spec, publish_bucketed
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import get_latest_version, publish

# Each bucket is sorted in memory by a single task; this many cells take about 200 MB.
ROWS_PER_BUCKET = 2_000_000


def bucket_grid(inputs: Inputs, output: str, buckets: int | None = None) -> DataFrame:
    """Publish the grid and flood layers with the same bucketing so they join without a shuffle.

    By default, ``buckets`` is derived from the larger table's row count and the cluster size.
    """
    cells = inputs.read("cells")
    if buckets is None:
        parallelism = inputs.spark.sparkContext.defaultParallelism
        max_buckets = int(
            inputs.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        row_count = max(cells.count(), inputs.read("flooded").count())
        buckets = min(max(row_count // ROWS_PER_BUCKET + 1, parallelism), max_buckets)
    if buckets < 1:
        raise SetupError("the grid needs at least one bucket")
    published = publish_bucketed(
        cells, f"{output}/cells", BucketSpec("cell_id", buckets)
    )
    bucket_layers(inputs, output)
    return published


def bucket_layers(inputs: Inputs, output: str) -> DataFrame:
    """Publish new flood layers bucketed like the grid under --output, without rewriting the grid."""
    grid_version = get_latest_version(inputs.spark, f"{output}/cells")
    bucket_spec = grid_version and read_bucket_spec(inputs.spark, grid_version)
    if not bucket_spec:
        raise SetupError(f"there is no bucketed grid under {output}")
    return publish_bucketed(inputs.read("flooded"), f"{output}/flooded", bucket_spec)


def use_bucketed_grid(inputs: Inputs, output: str) -> Inputs:
    """Return a copy of ``inputs`` that reads the bucketed grid and flood layers from ``output``."""
    bucketed_paths = {name: f"{output}/{name}" for name in ("cells", "flooded")}
    return Inputs(inputs.spark, inputs.folder, {**inputs.locations, **bucketed_paths})


def is_bucketed(inputs: Inputs) -> bool:
    """Return whether the input grid was published by ``bucket_grid``."""
    grid_version = get_latest_version(inputs.spark, inputs.path("cells"))
    return bool(grid_version and read_bucket_spec(inputs.spark, grid_version))


def fill_elevations(inputs: Inputs, output: str) -> DataFrame:
    """Publish the grid with missing elevations imputed from the surrounding terrain."""
    cells = inputs.read("cells")
    filled = stored(filling.filled_elevations(cells), "filled")
    unfilled = filled.filter("filled_m IS NULL").select("cell_id", "geoid", "people")
    publish_report(unfilled, output, "unfilled_cells")
    return publish(
        filling.with_filled_elevations(cells, filled), f"{output}/filled_cells"
    )
