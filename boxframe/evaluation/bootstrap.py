"""Bootstrap confidence intervals for F1, computed by resampling images."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, percentile

from boxframe.frames import materialize, spread_by
from boxframe.operators.sampling import DEFAULT_SEED

_RESAMPLES_PER_TASK = 250


def bootstrap_f1_intervals(
    image_counts: DataFrame,
    level: float = 0.95,
    n_resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each run's micro-averaged F1 and bootstrap confidence interval from per-image `tp`, `fp` and `fn`.

    Images with equal counts are interchangeable. Sampling n images with replacement is therefore one
    multinomial draw over the distinct counts, so the cost of a resample is independent of the number of images.
    """
    histogram_df = materialize(
        image_counts.selectExpr("run_name", "tp", "2 * tp + fp + fn AS n_boxes")
        .where("n_boxes > 0")
        .groupBy("run_name", "tp", "n_boxes")
        .agg(count("*").alias("n"))
    )

    def resample(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        run_name, task = key
        tp, n_boxes, n = (
            counts.sort_values(["tp", "n_boxes"])[["tp", "n_boxes", "n"]].to_numpy().T
        )
        rng = np.random.default_rng([seed, zlib.crc32(run_name.encode()), task])
        draws = (
            rng.multinomial(n.sum(), n / n.sum()) for _ in range(_RESAMPLES_PER_TASK)
        )
        return pd.DataFrame(
            {
                "run_name": run_name,
                "f1": [2 * (draw @ tp) / (draw @ n_boxes) for draw in draws],
            }
        )

    n_tasks = -(-n_resamples // _RESAMPLES_PER_TASK)
    tail_prob = (1 - level) / 2
    intervals = (
        spread_by(
            histogram_df.withColumn("task", explode(lit(list(range(n_tasks))))),
            "run_name",
            "task",
        )
        .groupBy("run_name", "task")
        .applyInPandas(resample, "run_name STRING, f1 DOUBLE")
        .groupBy("run_name")
        .agg(
            percentile("f1", tail_prob).alias("f1_low"),
            percentile("f1", 1 - tail_prob).alias("f1_high"),
        )
    )
    observed = histogram_df.groupBy("run_name").agg(
        F.sum("n").alias("n_images"), expr("2 * sum(n * tp) / sum(n * n_boxes) AS f1")
    )
    return observed.join(intervals, "run_name")
