"""Training in epochs of small batches, spread over the cluster.

Each epoch sends the network to the tasks.  A task goes over its own rows once,
in small batches with the Adam rule, and returns the network it arrives at; their
mean, weighted by rows, starts the next epoch.  What travels is one small network
a task, never a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.operators.models import SentimentModel, TokenVectors, pool_embeddings
from aerosent.session import work_dir

#: Rows for which another task pays, and the most networks that are averaged.
ROWS_PER_TASK, MOST_TASKS = 20_000, 256


class Network:
    """One hidden layer of sigmoids and a softmax; all weights lie in one vector, each layer's by columns, then its biases."""

    def __init__(self, layers: tuple[int, int, int], weights: np.ndarray):
        n, hidden, labels = layers
        cuts = np.cumsum([n * hidden, hidden, hidden * labels])
        w1, self.b1, w2, self.b2 = np.split(weights, cuts)
        self.w1, self.w2 = w1.reshape(n, hidden), w2.reshape(hidden, labels)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and label probabilities."""
        hidden = 1 / (1 + np.exp(-np.clip(x @ self.w1 + self.b1, -60, 60)))
        score = hidden @ self.w2 + self.b2
        p = np.exp(score - score.max(axis=1, keepdims=True))
        return hidden, p / p.sum(axis=1, keepdims=True)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        hidden, p = self.forward(x)
        p[np.arange(len(y)), y] -= 1
        p /= len(y)
        back = p @ self.w2.T * hidden * (1 - hidden)
        return np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), (hidden.T @ p).ravel(), p.sum(axis=0)])


def train_by_epochs(posts: DataFrame, vectors: DataFrame, text: str = "text", label: str = "airline_sentiment",
                    epochs: int = 10, learning_rate: float = 0.001, hidden: int = 32, batch_size: int = 16, seed: int = 7) -> SentimentModel:
    """Fit the classifier on every row with a text and a label, ``epochs`` times over.

    The model's training_log has a row per epoch: posts, training_loss (the mean
    of -ln of the probability of a row's own label) and accuracy, both over all
    rows with the network as it stands after the epoch.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import IndexToString
    from pyspark.ml.functions import array_to_vector

    if epochs < 1 or learning_rate <= 0:
        raise ValueError("epochs and learning_rate must be positive")
    spark = posts.sparkSession
    rows = posts.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, F.col(label).cast("string").alias("label"))
    counts = rows.groupBy("label").count().orderBy(F.desc("count"), "label").collect()
    if not counts:
        raise ValueError("no row has a text and a label")
    labels, total = [r["label"] for r in counts], sum(r["count"] for r in counts)
    loaded = TokenVectors(vectors)
    y = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    folder = work_dir(spark, "training_rows")
    tasks = min(MOST_TASKS, total // ROWS_PER_TASK + 1)
    pool_embeddings(rows, loaded, text=text, out="x").select("x", y.cast("int").alias("y")).repartition(tasks).write.parquet(folder)
    data = spark.read.parquet(folder).coalesce(tasks)

    spread = data.agg(F.array(*[F.avg(F.col("x")[i]) for i in range(loaded.dim)]).alias("mean"),
                      F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(loaded.dim)]).alias("std")).first()
    mean, scale = np.array(spread["mean"]), np.maximum(spread["std"], 1e-6)
    layers, random = (loaded.dim, hidden, len(labels)), np.random.default_rng(seed)
    start = np.concatenate([random.normal(0, loaded.dim ** -0.5, loaded.dim * hidden), np.zeros(hidden),
                            random.normal(0, hidden ** -0.5, hidden * len(labels)), np.zeros(len(labels))])
    state, steps, log = np.stack([start, np.zeros_like(start), np.zeros_like(start)]), 0.0, []

    for epoch in range(epochs + 1):
        shared = spark.sparkContext.broadcast((state, steps))

        def run(batches: Iterator[pa.RecordBatch], epoch=epoch, shared=shared) -> Iterator[pa.RecordBatch]:
            (weights, first, second), step = shared.value[0].copy(), shared.value[1]
            before, order = Network(layers, shared.value[0][0]), np.random.default_rng(seed + epoch)
            seen = hits = 0
            loss = 0.0
            for batch in batches:
                x = (batch.column(0).flatten().to_numpy().reshape(len(batch), -1) - mean) / scale
                own = batch.column(1).to_numpy()
                p = before.forward(x)[1]
                seen += len(own)
                hits += int((p.argmax(axis=1) == own).sum())
                loss -= float(np.log(np.maximum(p[np.arange(len(own)), own], 1e-300)).sum())
                mixed = order.permutation(len(own)) if epoch < epochs else own[:0]
                for i in range(0, len(mixed), batch_size):
                    some = mixed[i: i + batch_size]
                    slope = Network(layers, weights).gradient(x[some], own[some])
                    step += 1
                    first = 0.9 * first + 0.1 * slope
                    second = 0.999 * second + 0.001 * slope ** 2
                    weights = weights - learning_rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            if seen:
                yield pa.RecordBatch.from_pylist([{"state": np.concatenate([weights, first, second]).tolist(), "step": float(step),
                                                   "seen": seen, "hits": hits, "loss": loss}])

        parts = data.mapInArrow(run, "state array<double>, step double, seen long, hits long, loss double").collect()
        if epoch:
            log.append((epoch, total, sum(p["loss"] for p in parts) / total, sum(p["hits"] for p in parts) / total))
        if epoch < epochs:
            share = np.array([p["seen"] for p in parts]) / total
            state = (share @ np.array([p["state"] for p in parts])).reshape(3, -1)
            steps = float(share @ np.array([p["step"] for p in parts]))

    # Spark's perceptron has the same form; with no iterations it takes the weights as they are
    net = Network(layers, state[0])
    w1 = net.w1 / scale[:, None]
    weights = np.concatenate([w1.ravel(), net.b1 - mean @ w1, net.w2.ravel(), net.b2])
    one_each = spark.createDataFrame([([0.0] * loaded.dim, float(i)) for i in range(len(labels))], "x array<double>, y double")
    perceptron = MultilayerPerceptronClassifier(featuresCol="features", labelCol="y", predictionCol="_yhat", layers=list(layers),
                                                maxIter=0, initialWeights=[float(w) for w in weights])
    fitted = perceptron.fit(one_each.select(array_to_vector("x").alias("features"), "y"))
    fitted.setRawPredictionCol("").setProbabilityCol("")
    classifier = PipelineModel(stages=[fitted, IndexToString(inputCol="_yhat", outputCol="_label", labels=labels)])
    table = spark.createDataFrame(log, "epoch int, posts long, training_loss double, accuracy double")
    return SentimentModel(vectors, classifier, labels, loaded.dim, table)
