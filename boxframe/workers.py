"""Cache shared models and tables in Python workers for reuse across tasks."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerCache(Generic[T]):
    """An object that is broadcast once per executor and deserialized once per Python worker.

    Anything the object loads or caches is reused by the job's later tasks on that worker. Unlike a plain broadcast,
    it serializes its class definitions too, so executors don't need the package installed.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
            del cache["packed"]
        return cache["unpacked"]
