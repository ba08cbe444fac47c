"""A small convolutional network trained by data-parallel gradient descent.

Network: 5x5 convolution (16 filters, same padding, ReLU), 2x2 max pool,
5x5 convolution (32 filters, same padding, ReLU), 2x2 max pool, and a dense
layer from 7*7*32 = 1568 inputs to 10 raw outputs. The loss is the mean
squared error between the outputs and one-hot labels.

Training is synchronous data-parallel: each step is one Spark job whose tasks
compute the gradient of their shares of the step's batch with NumPy, and the
driver sums the partial gradients (a fixed 28,938 numbers) and updates the
weights. The images are dealt to the steps' tasks once, before the first step,
so a step reads its own batch only, however many images there are. Training
rows never leave the executors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import features

log = logging.getLogger(__name__)

SIDE = 28
N_CLASSES = 10
SHAPES = {
    "w1": (5, 5, 1, 16), "b1": (16,),
    "w2": (5, 5, 16, 32), "b2": (32,),
    "w3": (7 * 7 * 32, N_CLASSES), "b3": (N_CLASSES,),
}
ORDER = ["w1", "b1", "w2", "b2", "w3", "b3"]
MIN_SHARE = 8  # images; a task with fewer takes longer to start than to compute


def init_params(seed: int = 42) -> dict[str, np.ndarray]:
    """Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    p = {}
    for k in ORDER:
        shape = SHAPES[k]
        if k.startswith("w"):
            field_size = int(np.prod(shape[:-2])) if len(shape) == 4 else 1
            limit = np.sqrt(6.0 / (shape[-2] * field_size + shape[-1] * field_size))
            p[k] = rng.uniform(-limit, limit, size=shape)
        else:
            p[k] = np.zeros(shape)
    return p


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in ORDER])


def unflatten(v: np.ndarray) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for k in ORDER:
        n = int(np.prod(SHAPES[k]))
        out[k] = v[i:i + n].reshape(SHAPES[k])
        i += n
    return out


def _im2col(x: np.ndarray) -> np.ndarray:
    """(N, H, W, C) -> (N*H*W, 25*C) patches of a 5x5 same-padded convolution."""
    n, h, w, c = x.shape
    xp = np.pad(x, ((0, 0), (2, 2), (2, 2), (0, 0)))
    win = np.lib.stride_tricks.sliding_window_view(xp, (5, 5), axis=(1, 2))  # N,H,W,C,5,5
    return win.transpose(0, 1, 2, 4, 5, 3).reshape(n * h * w, 25 * c)


def _col2im(dcols: np.ndarray, shape: tuple[int, int, int, int]) -> np.ndarray:
    n, h, w, c = shape
    d = dcols.reshape(n, h, w, 5, 5, c)
    dxp = np.zeros((n, h + 4, w + 4, c))
    for i in range(5):
        for j in range(5):
            dxp[:, i:i + h, j:j + w, :] += d[:, :, :, i, j, :]
    return dxp[:, 2:2 + h, 2:2 + w, :]


def _conv(x, w, b):
    n, h, wd, _ = x.shape
    cols = _im2col(x)
    out = cols @ w.reshape(-1, w.shape[-1]) + b
    return out.reshape(n, h, wd, w.shape[-1]), cols


def _pool(x):
    n, h, w, c = x.shape
    r = x.reshape(n, h // 2, 2, w // 2, 2, c).transpose(0, 1, 3, 5, 2, 4).reshape(n, h // 2, w // 2, c, 4)
    idx = np.argmax(r, axis=-1)
    return np.take_along_axis(r, idx[..., None], axis=-1)[..., 0], idx


def _unpool(d, idx, shape):
    n, h, w, c = shape
    z = np.zeros((n, h // 2, w // 2, c, 4))
    np.put_along_axis(z, idx[..., None], d[..., None], axis=-1)
    return z.reshape(n, h // 2, w // 2, c, 2, 2).transpose(0, 1, 4, 2, 5, 3).reshape(n, h, w, c)


def forward(p: dict[str, np.ndarray], x: np.ndarray):
    """Scores (N, 10) and the intermediate values needed for the gradient."""
    a1, c1 = _conv(x, p["w1"], p["b1"])
    r1 = np.maximum(a1, 0.0)
    p1, i1 = _pool(r1)
    a2, c2 = _conv(p1, p["w2"], p["b2"])
    r2 = np.maximum(a2, 0.0)
    p2, i2 = _pool(r2)
    flat = p2.reshape(len(x), -1)
    out = flat @ p["w3"] + p["b3"]
    return out, (x, a1, c1, r1, p1, i1, a2, c2, r2, i2, flat)


def gradient(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, total: int):
    """Gradient of the batch loss (mean over ``total`` rows x 10 outputs) from this shard."""
    out, (x, a1, c1, r1, p1, i1, a2, c2, r2, i2, flat) = forward(p, x)
    target = np.eye(N_CLASSES)[y]
    diff = out - target
    loss_sum = float((diff ** 2).sum())
    d_out = 2.0 * diff / (total * N_CLASSES)
    g = {"w3": flat.T @ d_out, "b3": d_out.sum(axis=0)}
    d_p2 = (d_out @ p["w3"].T).reshape(r2.shape[0], r2.shape[1] // 2, r2.shape[2] // 2, r2.shape[3])
    d_a2 = _unpool(d_p2, i2, r2.shape) * (a2 > 0)
    d2 = d_a2.reshape(-1, d_a2.shape[-1])
    g["w2"] = (c2.T @ d2).reshape(SHAPES["w2"])
    g["b2"] = d2.sum(axis=0)
    d_p1 = _col2im(d2 @ p["w2"].reshape(-1, 32).T, p1.shape)
    d_a1 = _unpool(d_p1, i1, r1.shape) * (a1 > 0)
    d1 = d_a1.reshape(-1, d_a1.shape[-1])
    g["w1"] = (c1.T @ d1).reshape(SHAPES["w1"])
    g["b1"] = d1.sum(axis=0)
    correct = int((np.argmax(out, axis=1) == y).sum())
    return g, loss_sum, correct


def _pixels(batch: pa.RecordBatch, col: str) -> np.ndarray:
    arr = batch.column(col)
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(arr), SIDE, SIDE, 1)


@dataclass
class TrainResult:
    params: dict[str, np.ndarray]
    log_rows: list[tuple[int, float, float]] = field(default_factory=list)


def deal_batches(
    images: DataFrame, pixels: str, label: str, id_col: str, steps: int, batch: int, seed: int, shares: int
) -> tuple[DataFrame, int]:
    """The images of every step, and how many a step has.

    Images are numbered in a seeded random order; step ``s`` uses the ``batch``
    images that follow step ``s-1``'s, wrapping around, or all images if there
    are fewer. Partition ``s * shares + i`` holds share ``i`` of step ``s``, and
    the shares of a step differ by one image at most. Only ids are sorted, and
    at most ``steps * batch`` of them are broadcast to pick the images, so images
    that no step reaches are not shuffled.
    """
    keys = images.select(F.xxhash64(F.col(id_col), F.lit(seed)).alias("_h"), F.col(id_col).alias("_id"))
    order = features.numbered(keys, F.col("_h"), F.col("_id")).select("_id", (F.col("position") - 1).alias("idx"))
    n = order.count()
    size = min(batch, n)
    uses = F.sequence(F.col("idx"), F.lit(steps * size - 1), F.lit(n).cast("long"))
    step, place = F.floor(F.col("use") / size), F.col("use") % size
    dealt = (
        images.select(F.col(id_col).alias("_id"), F.col(pixels).alias("x"), F.col(label).cast("int").alias("y"))
        .join(F.broadcast(order.where(F.col("idx") < steps * size)), "_id")
        .select(F.explode(uses).alias("use"), "x", "y")
        .repartitionById(steps * shares, (step * shares + place % shares).cast("int"))
        .sortWithinPartitions("use")
    )
    return dealt, size


def train(
    images: DataFrame,
    pixels: str = "pixels",
    label: str = "digit",
    id_col: str = "image_id",
    steps: int = 600,
    batch: int = 200,
    rate: float = 0.5,
    seed: int = 42,
    log_every: int = 50,
) -> TrainResult:
    """Plain gradient descent, ``steps`` steps of ``batch`` training images.

    Every epoch visits each image once, in a seeded random order. The loss and
    the running accuracy over all training batches so far are logged every
    ``log_every`` steps.
    """
    sc = images.sparkSession.sparkContext
    shares = max(1, min(sc.defaultParallelism, batch // MIN_SHARE))
    dealt, size = deal_batches(images, pixels, label, id_col, steps, batch, seed, shares)
    rows = dealt.select("x", "y").rdd
    params = init_params(seed)
    seen = correct_total = 0
    log_rows = []
    for s in range(steps):

        def share(part, params=params):
            found = list(part)
            if found:
                x = np.array([r["x"] for r in found], dtype=np.float64).reshape(-1, SIDE, SIDE, 1)
                g, loss, correct = gradient(params, x, np.array([r["y"] for r in found]), size)
                yield flatten(g), loss, correct, len(found)

        # Only this step's partitions run; the shuffled images stay on the executors' disks.
        grads, losses, corrects, counts = zip(*sc.runJob(rows, share, list(range(s * shares, (s + 1) * shares))))
        loss = sum(losses) / (size * N_CLASSES)
        seen += sum(counts)
        correct_total += sum(corrects)
        params = unflatten(flatten(params) - rate * np.sum(grads, axis=0))
        if (s + 1) % log_every == 0 or s == 0:
            log_rows.append((s + 1, float(loss), correct_total / max(seen, 1)))
            log.info("cnn step %d: loss %.5f, running accuracy %.4f", s + 1, loss, correct_total / max(seen, 1))
    return TrainResult(params=params, log_rows=log_rows)


SCORE_SCHEMA = "image_id long, scores array<float>, prediction int"


def score(images: DataFrame, params: dict[str, np.ndarray], pixels: str = "pixels", id_col: str = "image_id") -> DataFrame:
    """Ten raw scores per image and the first best class, per Arrow batch."""
    flat = flatten(params)

    def run(batches):
        p = unflatten(flat)
        for b in batches:
            if b.num_rows == 0:
                continue
            out, _ = forward(p, _pixels(b, pixels))
            yield pa.RecordBatch.from_pydict({
                "image_id": b.column(id_col).to_numpy(zero_copy_only=False).astype(np.int64),
                "scores": [list(map(float, r)) for r in out.astype(np.float32)],
                "prediction": np.argmax(out, axis=1).astype(np.int32),
            }, schema=pa.schema([("image_id", pa.int64()), ("scores", pa.list_(pa.float32())),
                                 ("prediction", pa.int32())]))

    return images.select(id_col, pixels).mapInArrow(run, SCORE_SCHEMA)
