"""The digit network in NumPy: forward pass, gradients and Adam steps.

Two 3x3 convolution blocks (32 then 64 channels, ReLU, 2x2 max-pool) and two
dense layers (3136 -> 128 -> 10).  Convolutions are matrix products over
image patches, batched over a whole Arrow batch of images, so a Python worker
makes a handful of large NumPy calls per batch, never a call per pixel.
"""

from __future__ import annotations

import numpy as np

# The network's tensors: name -> shape.
TENSOR_SHAPES = {
    "conv1.weight": (32, 1, 3, 3),
    "conv1.bias": (32,),
    "conv2.weight": (64, 32, 3, 3),
    "conv2.bias": (64,),
    "fc1.weight": (128, 3136),
    "fc1.bias": (128,),
    "fc2.weight": (10, 128),
    "fc2.bias": (10,),
}
FAN_IN = {"conv1": 9, "conv2": 288, "fc1": 3136, "fc2": 128}


def initial_weights(seed: int) -> dict[str, np.ndarray]:
    """Uniform values in +-1/sqrt(fan_in) for every tensor."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in TENSOR_SHAPES.items():
        bound = 1.0 / np.sqrt(FAN_IN[name.split(".")[0]])
        out[name] = rng.uniform(-bound, bound, size=shape).astype(np.float32)
    return out


def _patches(x: np.ndarray) -> np.ndarray:
    """(n, h, w, c) -> (n*h*w, 9*c) zero-padded 3x3 patches."""
    n, h, w, c = x.shape
    padded = np.zeros((n, h + 2, w + 2, c), x.dtype)
    padded[:, 1:-1, 1:-1] = x
    out = np.empty((n, h, w, 9, c), x.dtype)
    for k in range(9):
        out[:, :, :, k] = padded[:, k // 3 : k // 3 + h, k % 3 : k % 3 + w]
    return out.reshape(n * h * w, 9 * c)


def _kernel(weight: np.ndarray) -> np.ndarray:
    """(out, in, 3, 3) -> (9*in, out), in the order of a patch."""
    return weight.transpose(2, 3, 1, 0).reshape(-1, weight.shape[0])


def _block(x: np.ndarray, weight: np.ndarray, bias: np.ndarray):
    """Convolution, 2x2 max-pool, bias and ReLU; the last two commute with the pool and so touch a quarter of the values."""
    n, h, w, _ = x.shape
    cols = _patches(x)
    z = (cols @ _kernel(weight)).reshape(n, h // 2, 2, w // 2, 2, -1)
    top = np.maximum(np.maximum(z[:, :, 0, :, 0], z[:, :, 0, :, 1]), np.maximum(z[:, :, 1, :, 0], z[:, :, 1, :, 1]))
    return np.maximum(top + bias, 0), (cols, z, top)


def forward(weights: dict[str, np.ndarray], images: np.ndarray, keep: bool = False):
    """Logits (n, 10) for images (n, 28, 28) of normalised floats."""
    p1, b1 = _block(images[..., None].astype(np.float32), weights["conv1.weight"], weights["conv1.bias"])
    p2, b2 = _block(p1, weights["conv2.weight"], weights["conv2.bias"])
    flat = p2.transpose(0, 3, 1, 2).reshape(len(p2), -1)
    z3 = flat @ weights["fc1.weight"].T + weights["fc1.bias"]
    a3 = np.maximum(z3, 0)
    logits = a3 @ weights["fc2.weight"].T + weights["fc2.bias"]
    if not keep:
        return logits
    return logits, dict(p1=p1, b1=b1, p2=p2, b2=b2, flat=flat, z3=z3, a3=a3)


def softmax_loss(logits: np.ndarray, labels: np.ndarray):
    """Mean cross-entropy and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_z = np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    log_p = shifted - log_z
    n = logits.shape[0]
    loss = float(-log_p[np.arange(n), labels].mean())
    grad = np.exp(log_p)
    grad[np.arange(n), labels] -= 1.0
    return loss, grad / n


def _unpool(grad: np.ndarray, z: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Route pooled gradients to the maximum of each 2x2 window (first on ties, row by row)."""
    out = np.empty(z.shape, grad.dtype)
    left = grad.copy()
    for dy, dx in ((0, 0), (0, 1), (1, 0), (1, 1)):
        part = left * (z[:, :, dy, :, dx] == top)
        out[:, :, dy, :, dx] = part
        left -= part
    return out.reshape(-1, grad.shape[-1])


def _block_back(grad: np.ndarray, kept, weight: np.ndarray):
    """Gradients of a block's weight and bias, and of its convolution's output, from that of its pooled sums."""
    cols, z, top = kept
    spread = _unpool(grad, z, top)
    dw = (cols.T @ spread).reshape(3, 3, weight.shape[1], weight.shape[0]).transpose(3, 2, 0, 1)
    return dw, grad.sum(axis=(0, 1, 2)), spread


def _input_gradient(spread: np.ndarray, weight: np.ndarray, shape) -> np.ndarray:
    n, h, w, c = shape
    patches = (spread @ _kernel(weight).T).reshape(n, h, w, 9, c)
    padded = np.zeros((n, h + 2, w + 2, c), spread.dtype)
    for k in range(9):
        padded[:, k // 3 : k // 3 + h, k % 3 : k % 3 + w] += patches[:, :, :, k]
    return padded[:, 1:-1, 1:-1]


def gradients(weights: dict[str, np.ndarray], images: np.ndarray, labels: np.ndarray):
    """(mean loss, gradient of every tensor) for one mini-batch."""
    logits, k = forward(weights, images, keep=True)
    loss, d = softmax_loss(logits, labels)
    g = {}
    g["fc2.weight"] = d.T @ k["a3"]
    g["fc2.bias"] = d.sum(axis=0)
    d3 = (d @ weights["fc2.weight"]) * (k["z3"] > 0)
    g["fc1.weight"] = d3.T @ k["flat"]
    g["fc1.bias"] = d3.sum(axis=0)
    n, h, w, c = k["p2"].shape
    d2 = (d3 @ weights["fc1.weight"]).reshape(n, c, h, w).transpose(0, 2, 3, 1) * (k["p2"] > 0)
    g["conv2.weight"], g["conv2.bias"], spread = _block_back(d2, k["b2"], weights["conv2.weight"])
    d1 = _input_gradient(spread, weights["conv2.weight"], k["p1"].shape) * (k["p1"] > 0)
    g["conv1.weight"], g["conv1.bias"], _ = _block_back(d1, k["b1"], weights["conv1.weight"])
    return loss, {n: np.ascontiguousarray(v, np.float32) for n, v in g.items()}


class Adam:
    """Adam with bias correction, over a dict of tensors."""

    def __init__(self, lr: float = 1e-3, betas=(0.9, 0.999), eps: float = 1e-8, state=None):
        self.lr, self.b1, self.b2, self.eps = lr, betas[0], betas[1], eps
        self.m = state["m"] if state else {}
        self.v = state["v"] if state else {}
        self.t = state["t"] if state else 0

    def step(self, weights: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for n, g in grads.items():
            m = self.m.get(n, np.zeros_like(g))
            v = self.v.get(n, np.zeros_like(g))
            m = self.b1 * m + (1 - self.b1) * g
            v = self.b2 * v + (1 - self.b2) * g * g
            self.m[n], self.v[n] = m, v
            mh = m / (1 - self.b1**self.t)
            vh = v / (1 - self.b2**self.t)
            weights[n] = (weights[n] - self.lr * mh / (np.sqrt(vh) + self.eps)).astype(np.float32)
