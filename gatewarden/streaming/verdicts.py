"""Live verdicts by rules, isolation forest and rolling z-score.

The rolling z-score compares a window with the client's windows before it. On a
stream these may have closed long ago, so the request counts of each client's last
windows are kept in state. The state is a few numbers for each client and lies in
the checkpoint, so a restarted detector judges as if it had never stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from gatewarden import schemas
from gatewarden.functions import labels
from gatewarden.operators import hybrid, windows
from gatewarden.operators.forest import ForestArrays
from gatewarden.settings import DEFAULTS, DetectorSettings
from gatewarden.sources.warehouse import VERDICTS
from gatewarden.streaming.jobs import StreamPaths, start_loads, watermarked_events

# Executors get these functions with their code and need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR = T.StructType().add("n_prior", "long").add("prior_mean", "double").add("prior_stddev", "double")


def prior_statistics(counts: np.ndarray, known: int, samples: int) -> dict[str, np.ndarray]:
    """Number, mean and sample deviation of up to `samples` counts before each one.

    The first `known` counts are earlier ones and get no row of their own.
    """
    padded = np.concatenate([np.full(samples, np.nan), counts])
    prior = np.lib.stride_tricks.sliding_window_view(padded, samples)[known : len(counts)]
    number = np.minimum(np.arange(known, len(counts)), samples)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.nansum(prior, axis=1) / number
        spread = np.sqrt(np.nansum((prior - mean[:, None]) ** 2, axis=1) / (number - 1))
    return {"n_prior": number, "prior_mean": mean, "prior_stddev": np.where(number > 1, spread, np.nan)}


class PriorWindows(StatefulProcessor):
    """Adds the statistics of a client's previous windows to those that closed now."""

    def __init__(self, samples: int):
        self.samples = samples

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_counts", "counts array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        # Windows close in the order of their ends, so those of a micro-batch follow all earlier ones.
        closed = pd.concat(list(rows)).sort_values("window_start", ignore_index=True)
        before = self.last.get()  # one call to the state server, as each costs a round trip
        before = list(before[0]) if before else []
        counts = np.concatenate([before, closed["total_requests"].to_numpy()])
        self.last.update((counts[-self.samples :].astype("int64").tolist(),))
        yield closed.assign(**prior_statistics(counts, len(before), self.samples))

    def close(self) -> None:
        pass


def verdict_stream(messages: DataFrame, forest: ForestArrays, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Every closed window with its measures and the verdict of `hybrid_classify`."""
    metrics = windows.window_metrics(watermarked_events(messages, settings), settings)
    schema = T.StructType(schemas.WINDOW_METRICS.fields + PRIOR.fields)
    known = metrics.groupBy("client_ip").transformWithStateInPandas(
        statefulProcessor=PriorWindows(settings.z_samples), outputStructType=schema, outputMode="Append", timeMode="None"
    )
    return hybrid.classify(hybrid.scored(known, forest, settings), settings, keep=schemas.WINDOW_METRICS.names)


def start_verdicts(
    messages: DataFrame, forest: ForestArrays, paths: StreamPaths, settings: DetectorSettings = DEFAULTS, trigger: dict | None = None
) -> StreamingQuery:
    """Store the verdict of every closed window, and those that are not NONE as alerts.

    A client needs state for its last windows as long as the stream runs, about 300
    bytes each, kept in RocksDB.
    """
    spark, warehouse = messages.sparkSession, paths.warehouse

    def store(batch: DataFrame, load: str) -> None:
        warehouse.append_verdicts(batch, load)
        stored = warehouse.verdicts(spark, load)  # read back, so that the batch is computed once
        warehouse.append_alerts(stored.where(F.col("attack_type") != labels.NO_ATTACK), load)

    return start_loads(verdict_stream(messages, forest, settings), store, paths.checkpoint(VERDICTS), trigger)
