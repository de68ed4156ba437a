"""Broadcast objects whose classes the executors cannot import."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class BroadcastValue(Generic[Value]):
    """A value of bounded size, serialized with its code and broadcast once to each executor."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        """Deserialize a copy of the value for the current task."""
        return cloudpickle.loads(self._pickled.value)

    def destroy(self) -> None:
        """Destroy the broadcast. No pending computation may depend on the value."""
        self._pickled.destroy()
