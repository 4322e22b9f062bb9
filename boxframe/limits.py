"""Size thresholds at which operators switch from a simple plan to a more distributed one.

Each is a Spark session config. They only select between equivalent, exact plans and never affect results.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# An image is partitioned into grid cells once its work exceeds an N x N box comparison, where N is this value.
HOT_KEY_ROWS = Limit("spark.boxframe.crowdRows", 1_000)

# Minimum number of rows per input slice in an ordered scan.
SLICE_ROWS = Limit("spark.boxframe.sliceRows", 100_000)

# A lookup table with more rows than this is not broadcast.
BROADCAST_ROWS = Limit("spark.boxframe.broadcastRows", 100_000)

# Maximum number of keys (hot image keys, run names) inlined in a plan as literals; larger sets use a join.
MAX_INLINE_KEYS = Limit("spark.boxframe.listedKeys", 1_000)

# Approximate extent size, in bytes, for reading back a large file.
EXTENT_BYTES = Limit("spark.boxframe.extentBytes", 1 << 20)

# A label export larger than this is parsed in chunks of about this many bytes.
JSON_PART_BYTES = Limit("spark.boxframe.jsonPartBytes", 2 << 20)

# A file larger than this many bytes is assembled from parts sorted by multiple tasks.
LARGE_FILE_BYTES = Limit("spark.boxframe.longFileBytes", 16 << 20)

# A connected component of a crowded image's overlap graph is resolved in one task if it has at most this many edges.
MAX_COMPONENT_EDGES = Limit("spark.boxframe.tangleLinks", 1_000_000)

# Target rows per partition of the ground truth that a stream scores against.
TRUTH_PARTITION_ROWS = Limit("spark.boxframe.truthPartRows", 500_000)

# Target rows per bucket or shard for tables that are bucketed or sharded by image.
TABLE_PARTITION_ROWS = Limit("spark.boxframe.tablePartRows", 2_000_000)
