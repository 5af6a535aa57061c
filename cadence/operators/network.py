"""Training the ensemble's neural network on large tables.

Every step needs the slope of the loss over all training rows.  The rows are kept as blocks of
numbers, each task works out the slope over its blocks with NumPy's matrix products, and only the sums,
as large as the network, reach the driver.  There L-BFGS turns them into the next weights.  The network,
its loss and its starting weights are those of ``MultilayerPerceptronClassifier``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

_CHUNK = 1_000


def unpack(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix (inputs by outputs) and offsets of each layer, as views of ``weights``."""
    parts, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        parts.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return parts


def loss_and_slope(weights: np.ndarray, rows: np.ndarray, labels: np.ndarray,
                   layers: Sequence[int]) -> tuple[float, np.ndarray]:
    """Summed cross-entropy of the rows and its derivative by each weight."""
    loss, total = 0.0, np.zeros(len(weights))
    # Single precision halves the work; the sums over all chunks are in double precision.
    net, slopes = unpack(weights.astype(np.float32), layers), unpack(total, layers)
    for first in range(0, len(rows), _CHUNK):
        values, wanted = [rows[first:first + _CHUNK]], labels[first:first + _CHUNK]
        for matrix, offsets in net[:-1]:
            values.append(1 / (1 + np.exp(np.minimum(-(values[-1] @ matrix + offsets), 80))))
        raw = values[-1] @ net[-1][0] + net[-1][1]
        raw -= raw.max(axis=1, keepdims=True)
        error = np.exp(raw)
        sums = error.sum(axis=1, keepdims=True)
        each = np.arange(len(wanted))
        loss += float((np.log(sums[:, 0]) - raw[each, wanted]).sum(dtype=np.float64))
        error /= sums
        error[each, wanted] -= 1
        for i in range(len(net) - 1, -1, -1):
            slopes[i][0][:] += values[i].T @ error
            slopes[i][1][:] += error.sum(axis=0)
            if i:
                error = (error @ net[i][0].T) * values[i] * (1 - values[i])
    return loss, total


def minimize(value_and_slope: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             max_iter: int, tolerance: float = 1e-6, memory: int = 10) -> np.ndarray:
    """L-BFGS: stops after ``max_iter`` steps, or when the value hardly moved in the last ten."""
    x, (value, slope) = start, value_and_slope(start)
    values, past = [value], []
    for _ in range(max_iter):
        step, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ step / (moved @ turned))
            step = step - shares[-1] * turned
        if past:
            moved, turned = past[-1]
            step = step * (moved @ turned / (turned @ turned))
        for (moved, turned), share in zip(past, reversed(shares)):
            step = step + (share - turned @ step / (moved @ turned)) * moved
        size, fall = 1.0 if past else 1 / max(1.0, np.linalg.norm(slope)), slope @ step
        for _ in range(20):
            new_value, new_slope = value_and_slope(x + size * step)
            if new_value <= value + 1e-4 * size * fall:
                break
            size /= 2
        else:
            break  # no step is small enough to help: the precision is used up
        moved, turned = size * step, new_slope - slope
        if moved @ turned > 1e-10 * (turned @ turned):
            past = [*past, (moved, turned)][-memory:]
        x, value, slope = x + moved, new_value, new_slope
        values.append(value)
        if len(values) > 10 and abs(value - np.mean(values[-10:])) <= tolerance * abs(values[0]):
            break
    return x


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"rows": [np.stack(batch["features"]).astype(np.float32).tobytes()],
                                "labels": [batch["label"].to_numpy(np.int32).tobytes()]})


def train_weights(network: MultilayerPerceptronClassifier, prepared: DataFrame) -> np.ndarray:
    """The weights that ``network`` takes on the rows of ``prepared``, in the order it keeps them."""
    context, layers = prepared.sparkSession.sparkContext, network.getLayers()
    # The starting weights come from the seed alone.
    start = network.copy({network.maxIter: 0}).fit(prepared.limit(1)).weights.toArray()
    blocks = (prepared.select(vector_to_array("features").alias("features"), "label")
              .mapInPandas(_blocks, "rows binary, labels binary").rdd
              .map(lambda b: (bytes(b.rows), bytes(b.labels))).persist())
    n_rows = blocks.map(lambda b: len(b[1]) // 4).sum()

    def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = context.broadcast(weights)

        def part(held: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[float, np.ndarray]]:
            loss, slope = 0.0, np.zeros(len(sent.value))
            for rows, labels in held:
                more, turn = loss_and_slope(sent.value, np.frombuffer(rows, np.float32).reshape(-1, layers[0]),
                                            np.frombuffer(labels, np.int32), layers)
                loss, slope = loss + more, slope + turn
            yield loss, slope

        # Collected in the order of the partitions, so that every run adds up alike.
        parts = blocks.mapPartitions(part).collect()
        sent.destroy()
        return sum(p[0] for p in parts) / n_rows, sum(p[1] for p in parts) / n_rows

    try:
        return minimize(mean_loss, start, network.getMaxIter(), network.getTol())
    finally:
        blocks.unpersist()
