"""Config defaults scoped to a block or a DataFrame do not leak into the caller's session."""

from boxframe.session import defaults_for_now, with_session_defaults
from tests.support import settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_defaults_apply_to_lazy_dataframe_unless_caller_overrides(spark):
    def get_batch_sizes(input_df) -> list[int]:
        counts_df = input_df.mapInPandas(
            lambda batches: (batch.count().to_frame("n") for batch in batches),
            "n BIGINT",
        )
        return [n for (n,) in counts_df.collect()]

    df = spark.range(5, numPartitions=1)
    assert get_batch_sizes(with_session_defaults(df, {ARROW_BATCH_SIZE_KEY: "2"})) == [
        2,
        2,
        1,
    ] and get_batch_sizes(df) == [5]
    with settings(spark, {ARROW_BATCH_SIZE_KEY: 3}):
        assert get_batch_sizes(
            with_session_defaults(df, {ARROW_BATCH_SIZE_KEY: "2"})
        ) == [3, 2]


def test_temporary_defaults_are_unset_on_context_exit(spark):
    with defaults_for_now(spark, {ARROW_BATCH_SIZE_KEY: "2"}):
        assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == "2"
    assert spark.conf.get(ARROW_BATCH_SIZE_KEY, None) is None
