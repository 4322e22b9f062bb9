"""CSV cache of the flattened annotation table, partitioned by split, for tools that don't read Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from boxframe.schemas import CONDITIONS
from boxframe.sinks.tables import StoredTable

# Strings that DataFrame libraries treat as null when reading CSV.
NULL_TOKENS = ("NA", "None", "")

CATEGORICAL_COLUMNS = (*CONDITIONS, "category", "traffic_light_color")

# RFC 4180 quoting, preserving whitespace and line breaks. Multiline CSV is not splittable, so cap the rows per file.
_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


class CsvCache:
    """CSV annotation cache. Both splits are committed atomically, so an existing cache is always complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, "csv", _OPTIONS)

    def load_or_write(
        self,
        annotations: DataFrame,
        null_tokens: Sequence[str] = NULL_TOKENS,
        force: bool = False,
    ) -> DataFrame:
        """Return the cached rows with their types. `annotations` is computed only on a cache miss or with `force`."""
        if force or not self._table.exists():
            self._table.replace(annotations, ["split"])
        cached = self._table.read()
        string_cols = {
            name: coalesce(name, lit("")) for name in ("image_id", "image_path")
        }
        string_cols |= {
            name: when(~col(name).isin(*null_tokens), col(name))
            for name in CATEGORICAL_COLUMNS
        }
        return cached.withColumns(string_cols)
