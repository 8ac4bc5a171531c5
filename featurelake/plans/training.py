"""Training the digit network on Spark: sharded Adam with weight averaging.

Mini-batch Adam is sequential, and one task stepping through every row
would put the whole training set through one process.  Instead the epoch's
batches are dealt to shards of ``BATCHES_PER_SHARD`` batches and the shards to
rounds.  In a round every shard runs Adam over its own batches from common
weights (1.7 MB, fixed by the architecture), and the shards' weights and Adam
moments are averaged by row count, whole tensors at a time in a tree of
bounded groups (federated averaging, McMahan et al., 2017).  With one shard
this is plain mini-batch Adam; with more it is an approximation of it.

Batches, shards and rounds follow from the number of rows alone, so any
cluster trains the same way.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import network, sampling, scoring
from featurelake.operators.images import augmented, normalized
from featurelake.plans import digits
from featurelake.plans.weights import WeightsStore
from featurelake.session import ensure_checkpoint_dir, run_folder, ship_package
from featurelake.sources.tables import read_table

BATCH = 64
BATCHES_PER_SHARD = 50
ROUNDS = 4
# Shards whose tensors one task averages (about 5 MB each).
AVERAGED_TOGETHER = 16
LEARNING_RATE = 1e-3
SEED = 42

SHARD_RESULT = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("values", T.ArrayType(T.FloatType())),
        T.StructField("m", T.ArrayType(T.FloatType())),
        T.StructField("v", T.ArrayType(T.FloatType())),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_batches", T.LongType()),
        T.StructField("last_loss", T.DoubleType()),
    ]
)


def _shard_trainer(shared, step: int):
    """A mapInPandas function running Adam over each shard's rows in order."""

    def train(batches):
        state = None

        def finish(st):
            for name, w in st["weights"].items():
                yield {
                    "shard": st["shard"], "name": name, "values": w.ravel(),
                    "m": st["adam"].m.get(name, np.zeros_like(w)).ravel(),
                    "v": st["adam"].v.get(name, np.zeros_like(w)).ravel(),
                    "n_rows": st["rows"], "n_batches": st["batches"], "last_loss": st["loss"],
                }

        def step_on(st, xs, ys):
            loss, grads = network.gradients(st["weights"], xs, ys)
            st["adam"].step(st["weights"], grads)
            st["rows"] += len(ys)
            st["batches"] += 1
            st["loss"] = loss

        for pdf in batches:
            for shard, part in pdf.groupby("shard", sort=False):
                if state is not None and state["shard"] != shard:
                    if len(state["pending_y"]):
                        step_on(state, np.stack(state["pending_x"]), np.array(state["pending_y"]))
                    yield pd.DataFrame(list(finish(state)))
                    state = None
                if state is None:
                    start = shared.value
                    weights = {k: v.copy() for k, v in start["weights"].items()}
                    adam = network.Adam(LEARNING_RATE, state={"m": {k: v.copy() for k, v in start["m"].items()},
                                                             "v": {k: v.copy() for k, v in start["v"].items()},
                                                             "t": step})
                    state = {"shard": int(shard), "weights": weights, "adam": adam, "rows": 0, "batches": 0,
                             "loss": float("nan"), "pending_x": [], "pending_y": []}
                xs = list(np.stack(part["values"].to_numpy()).astype(np.float32).reshape(-1, 28, 28))
                ys = part["label"].to_list()
                state["pending_x"].extend(xs)
                state["pending_y"].extend(ys)
                while len(state["pending_y"]) >= BATCH:
                    bx, by = state["pending_x"][:BATCH], state["pending_y"][:BATCH]
                    del state["pending_x"][:BATCH], state["pending_y"][:BATCH]
                    step_on(state, np.stack(bx), np.array(by))
        if state is not None:
            if len(state["pending_y"]):
                step_on(state, np.stack(state["pending_x"]), np.array(state["pending_y"]))
            yield pd.DataFrame(list(finish(state)))

    return train


MEANS = "name string, part bigint, n_rows bigint, values array<float>, m array<float>, v array<float>"


def _mean_tensor(shards: pa.Table) -> pa.Table:
    """One tensor's mean over some shards, weighted by their rows."""
    rows = shards["n_rows"].to_numpy().astype(np.float64)
    means = []
    for column in ("values", "m", "v"):
        stacked = shards[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        means.append(pa.array([(rows @ stacked / rows.sum()).astype(np.float32)], pa.list_(pa.float32())))
    first = [shards["name"][:1].combine_chunks(), shards["part"][:1].combine_chunks(), pa.array([int(rows.sum())])]
    return pa.Table.from_arrays([*first, *means], names=["name", "part", "n_rows", "values", "m", "v"])


def average_shards(results: DataFrame, n_shards: int) -> dict[str, dict[str, np.ndarray]]:
    """Row-weighted means of ``values``, ``m`` and ``v`` by tensor name, over shards numbered from 0."""
    means = results.select("name", F.col("shard").cast("bigint").alias("part"), "n_rows", "values", "m", "v")
    while True:
        n_shards = math.ceil(n_shards / AVERAGED_TOGETHER)
        means = means.withColumn("part", F.floor(F.col("part") / AVERAGED_TOGETHER)).groupBy("name", "part").applyInArrow(_mean_tensor, MEANS)
        if n_shards <= 1:
            break
    # One row per tensor, sized by the architecture: the driver gets one model.
    table = means.toArrow()
    return {
        column: {
            name: np.array(cells.values, dtype=np.float32).reshape(network.TENSOR_SHAPES[name])
            for name, cells in zip(table["name"].to_pylist(), table[column])
        }
        for column in ("values", "m", "v")
    }


class Trained(NamedTuple):
    """Weights by tensor name, the epoch's batches, its final batch's loss, and a row for each shard and round."""

    weights: dict[str, np.ndarray]
    n_batches: int
    last_loss: float
    shard_losses: DataFrame


def train_network(spark: SparkSession, rows: DataFrame, n_rows: int, seed: int = SEED, rounds: int = ROUNDS) -> Trained:
    """Train from fresh weights for one epoch on ``rows`` (number, label, values).

    ``number`` runs from 0 to n_rows - 1.  Each shard's rows and last batch
    loss, taken before that batch's step, are kept in a table.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    n_batches = math.ceil(n_rows / BATCH)
    n_shards = math.ceil(n_batches / BATCHES_PER_SHARD)
    rounds = min(rounds, n_shards)
    # Shards of one round are neighbours, so the epoch's final batch is in the last round.
    begins = [-(-r * n_shards // rounds) for r in range(rounds + 1)]
    shard = F.floor(F.col("place") / (BATCH * BATCHES_PER_SHARD)).cast("int")
    root = run_folder(spark, "training")
    # The rows are written once, split by round, in the run's shared folder, so the
    # work that produced them (augmentation) runs once and each round reads one part.
    (
        rows.withColumn("place", sampling.shuffled_place("number", n_rows))
        .select("label", "values", "place", shard.alias("shard"))
        .withColumn("round", F.floor(F.col("shard") * rounds / n_shards).cast("int"))
        .write.partitionBy("round")
        .parquet(f"{root}/staged")
    )
    staged = spark.read.parquet(f"{root}/staged")
    weights = network.initial_weights(seed)
    zeros = {k: np.zeros_like(v) for k, v in weights.items()}
    state = {"values": weights, "m": zeros, "v": zeros}
    for r, (begin, end) in enumerate(zip(begins, begins[1:])):
        shared = spark.sparkContext.broadcast({"weights": state["values"], "m": state["m"], "v": state["v"]})
        part = (
            staged.where(F.col("round") == r)
            .withColumn("shard", F.col("shard") - begin)
            .repartitionById(end - begin, F.col("shard"))
            .sortWithinPartitions("shard", "place")
        )
        results = part.select("shard", "label", "values").mapInPandas(_shard_trainer(shared, r * BATCHES_PER_SHARD), SHARD_RESULT)
        # Cut lineage in the shared folder: losses and averaging both read the shard results.
        results = results.checkpoint(eager=True)
        losses = results.where(F.col("name") == "fc2.bias").select((F.col("shard") + begin).alias("shard"), "n_rows", "n_batches", "last_loss")
        losses.write.parquet(f"{root}/losses/round={r}")
        state = average_shards(results, end - begin)
        shared.unpersist()
    losses = spark.read.parquet(f"{root}/losses")
    last = losses.where(F.col("shard") == n_shards - 1).first()["last_loss"]
    return Trained(state["values"], n_batches, float(last), losses)


def training_sets(spark: SparkSession, folder: str, seed: int = SEED):
    """(augmented replicated training rows, their number, normalised test rows, copies) from the valid images."""
    ship_package(spark)
    valid = digits.valid_images(spark, folder)
    split = sampling.exact_split(valid, digits.KEY, 0.8, seed, keep_rank=True)
    train_src = split.where("in_train").drop("in_train")
    test = split.where(~F.col("in_train")).drop("in_train")
    replicated, copies = sampling.replicate(train_src, digits.REPLICATE_TARGET, keys=digits.KEY)
    numbered = replicated.withColumn("number", (F.col("rank") - 1) * copies + F.col("copy"))
    n_rows = train_src.count() * copies
    if copies == 1:
        # Augmented rows are four times the stored ones, and are sorted by round: no task may hold too many.
        numbered = sampling.spread(numbered, n_rows, digits.KEY, sampling.ROWS_PER_COPY_PARTITION)
    train_rows = augmented(numbered.withColumn("epoch", F.lit(0)), seed, [*digits.KEY, "copy", "epoch"])
    test_rows = digits.with_int_pixels(test).select(*digits.KEY, "label", normalized("pixels").alias("values"))
    return train_rows.select("number", "label", "values"), n_rows, test_rows, copies


def store_weights(spark: SparkSession, folder: str, trained: dict, root: str) -> tuple[WeightsStore, int]:
    """Append trained tensors to a weights store seeded with the given table's versions."""
    store = WeightsStore(spark, f"{root}/weights")
    store.import_versions(read_table(spark, folder, "cnn_weights"))
    rows = [(n, list(trained[n].shape), trained[n].ravel().tolist()) for n in network.TENSOR_SHAPES]
    tensors = spark.createDataFrame(rows, "name string, shape array<int>, values array<float>")
    return store, store.append(tensors)


def cnn_train(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of training; stores the weights as a new version and reports the epoch."""
    train_rows, n_rows, _, _ = training_sets(spark, folder)
    trained = train_network(spark, train_rows, n_rows)
    store_weights(spark, folder, trained.weights, run_folder(spark, "cnn_train"))
    return spark.createDataFrame([(0, trained.n_batches, trained.last_loss)], "epoch int, n_batches bigint, last_batch_loss double")


def round_losses(shard_losses: DataFrame) -> DataFrame:
    """Shards, rows and row-weighted mean of the last batch losses of each training round."""
    return shard_losses.groupBy("round").agg(
        F.count("*").alias("n_shards"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum(F.col("last_loss") * F.col("n_rows")) / F.sum("n_rows")).alias("mean_loss"),
    )


def training_round_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Train one epoch and report how the loss went down from round to round."""
    train_rows, n_rows, _, _ = training_sets(spark, folder)
    return round_losses(train_network(spark, train_rows, n_rows).shard_losses)


def image_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split, replicate, augment, train one epoch, store the weights, score the held-out images."""
    train_rows, n_rows, test_rows, copies = training_sets(spark, folder)
    trained = train_network(spark, train_rows, n_rows)
    store, version = store_weights(spark, folder, trained.weights, run_folder(spark, "image_training"))
    reloaded = scoring.load_weights(store.load(version), version)
    scored = test_rows.select("label", scoring.argmax(scoring.logits_column(spark, reloaded, "values")).alias("predicted"))
    acc = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("test_accuracy"),
    ).first()
    return spark.createDataFrame(
        [(n_rows // copies, acc["n_test"], n_rows, trained.last_loss, acc["test_accuracy"], version)],
        "n_train_source bigint, n_test bigint, n_train_rows bigint, last_batch_loss double, "
        "test_accuracy double, weights_version int",
    )
