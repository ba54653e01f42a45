"""Job metrics collected with Spark observations, without an extra pass over the data."""

from threading import Thread

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from planfold.functions.columns import alias_columns

WAIT_SECONDS = 60


class RunMetrics:
    """Named aggregates over intermediate DataFrames, available once an action has evaluated them.

    Use them for reporting only: metrics observed before a shuffle can double-count rows that
    are recomputed after an executor is lost.
    """

    def __init__(self) -> None:
        self._observed: list[tuple[Observation, list[str]]] = []

    def count(self, df: DataFrame, name: str) -> DataFrame:
        return self.measure(df, {name: F.count("*")})

    def measure(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        observation = Observation()
        self._observed.append((observation, list(aggregates)))
        return df.observe(observation, *alias_columns(aggregates))

    def values(self) -> dict[str, object]:
        """Return the metrics received within `WAIT_SECONDS`; a busy cluster may drop their events.

        Spark skips stages that turn out to be empty, so their metrics default to 0.
        """
        metrics = {}

        def fetch_metrics() -> None:
            for observation, names in self._observed:
                metrics.update(dict.fromkeys(names, 0) | observation.get)

        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(WAIT_SECONDS)
        return dict(metrics)
