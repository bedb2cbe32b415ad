"""A small causal self-attention language model over subword ids, in numpy.

One attention head with learnt distances reads a context window; a linear layer then gives the
probability of each frequent subword and of "any other", which is shared out by how often the others
occur. Texts are read in windows that overlap by half: the second half of a window is scored, the first is
context, so every subword is scored once and with at least ``SCORED`` subwords before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

SCORED = 16  # subwords scored per window, and at least as many before them as context
WINDOW = 2 * SCORED
KNOWN_IDS = 2046  # subwords with vectors of their own; the rest share one
CLASSES = 192  # subwords with a probability of their own, one less
WIDTH = 24
_WINDOWS_AT_ONCE = 64  # few enough for their arrays to stay in the processor's cache
_START, _OTHER = 0, 1
LEARNT = ("query", "key", "value", "own", "near", "out", "bias")  # the arrays that training changes

Encode = Callable[[str], np.ndarray]


class AttentionModel:
    """The model's arrays; ``parts`` is a plain dictionary that can travel between machines."""

    def __init__(self, parts: dict[str, np.ndarray]) -> None:
        self.parts = parts

    @classmethod
    def fit(cls, texts: Sequence[np.ndarray], counts: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 7) -> AttentionModel:
        """Train on sequences of subword ids; an end (the last id of ``counts``) is added to each.

        ``counts`` says how often each id occurs in the whole corpus, of which ``texts`` may be a part.
        """
        rng = np.random.default_rng(seed)
        counts = counts + 0.01
        n_ids = len(counts) - 1
        by_count = np.argsort(-counts, kind="stable")
        inputs, classes = np.full(n_ids + 1, _OTHER, np.int32), np.zeros(n_ids + 1, np.int32)
        inputs[by_count[:KNOWN_IDS]] = np.arange(2, KNOWN_IDS + 2)[: n_ids + 1]
        classes[by_count[: CLASSES - 1]] = np.arange(1, CLASSES)[: n_ids + 1]
        others = np.where(classes == 0, counts, 0)
        within = np.where(classes == 0, np.log(np.maximum(others, 1e-9) / max(others.sum(), 1e-9)), 0)
        start = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        p = {k: start(KNOWN_IDS + 2, WIDTH) for k in ("query", "key", "value", "own")}
        p |= {"near": np.zeros(WINDOW, np.float32), "out": start(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
        p["bias"] += np.log(np.bincount(classes, weights=counts, minlength=CLASSES) + 1e-3).astype(np.float32)
        model = cls(p | {"inputs": inputs, "classes": classes, "within": within.astype(np.float32)})
        windows, targets, wanted, _ = model._windows(texts)
        trainer = Trainer(model)
        for t in range(1, steps + 1 if len(windows) else 1):
            pick = rng.integers(0, len(windows), batch)
            trainer.step(windows[pick], targets[pick], wanted[pick], 0.01 * min(1, 2 * (1 - t / (steps + 1))))
        return model

    def _windows(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input windows, targets of their second halves, which targets are real, and each window's text."""
        end = len(self.parts["inputs"]) - 1
        blocks = [len(t) // SCORED + 1 for t in texts]  # the end is a target too
        size = (sum(blocks) + len(texts)) * SCORED
        read, target = np.zeros(size, np.int32), np.full(size, -1, np.int64)
        at = 0
        starts = []
        for text, n in zip(texts, blocks, strict=True):
            at += SCORED  # an empty context comes before each text
            read[at + 1 : at + len(text) + 1] = self.parts["inputs"][text][: n * SCORED - 1]
            target[at : at + len(text)] = text
            target[at + len(text)] = end
            starts.append(at + SCORED * np.arange(n))
            at += n * SCORED
        first = np.concatenate(starts) if starts else np.zeros(0, int)
        x = read[first[:, None] + np.arange(-SCORED, SCORED)]
        y = target[first[:, None] + np.arange(SCORED)]
        return x, np.maximum(y, 0), y >= 0, np.repeat(np.arange(len(texts)), blocks)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention weights, hidden vectors and the logits of the classes, for the second halves."""
        p = self.parts
        distance = np.arange(SCORED, WINDOW)[:, None] - np.arange(WINDOW)
        second = x[:, SCORED:]
        q, k, v = p["query"].take(second, axis=0), p["key"].take(x, axis=0), p["value"].take(x, axis=0)
        a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        a *= np.float32(WIDTH**-0.5)
        a += np.where(distance >= 0, p["near"][np.maximum(distance, 0)], np.float32(-1e9))  # nothing from the future
        itself = a[:, :, SCORED:].diagonal(axis1=1, axis2=2)
        if a.size and (a.max() > 80 or itself.min() < -80):  # beyond what exp() can take
            a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= (a.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(-1, SCORED, 1)
        h = a @ v
        h += p["own"].take(second, axis=0)
        z = h.reshape(-1, WIDTH) @ p["out"]
        z += p["bias"]
        if z.size and (z.max() > 80 or z.min() < -80):
            z -= z.max(axis=1, keepdims=True)
        return q, k, v, a, h, z

    def _slopes(self, x: np.ndarray, classes: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood."""
        scale, back = np.float32(WIDTH**-0.5), np.ascontiguousarray(self.parts["out"].T)
        share = wanted / np.float32(max(1, wanted.sum()))
        out = {"out": np.zeros_like(self.parts["out"]), "bias": np.zeros_like(self.parts["bias"])}
        total = np.zeros((SCORED, WINDOW), np.float32)
        slopes = {k: np.empty((len(x), n, WIDTH), np.float32) for k, n in (("own", SCORED), ("query", SCORED), ("key", WINDOW), ("value", WINDOW))}
        for at in range(0, len(x), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            q, k, v, a, h, e = self._forward(x[part])
            weight = share[part].ravel()
            np.exp(e, out=e)
            e *= (weight / (e @ np.ones(CLASSES, np.float32)))[:, None]
            e[np.arange(len(e)), classes[part].ravel()] -= weight
            out["out"] += h.reshape(-1, WIDTH).T @ e
            out["bias"] += np.ones(len(e), np.float32) @ e
            dh = np.matmul(e, back).reshape(h.shape)
            da = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
            da -= np.einsum("ijk,ijk->ij", da, a)[:, :, None]
            da *= a
            total += da.sum(axis=0)
            da *= scale
            slopes["own"][part] = dh
            np.matmul(da, k, out=slopes["query"][part])
            np.matmul(da.transpose(0, 2, 1), q, out=slopes["key"][part])
            np.matmul(a.transpose(0, 2, 1), dh, out=slopes["value"][part])
        for r, names in ((x[:, SCORED:], ("own", "query")), (x, ("key", "value"))):
            places = (r.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
            for name in names:
                sums = np.bincount(places, weights=slopes[name].ravel(), minlength=self.parts[name].size)
                out[name] = sums.reshape(-1, WIDTH).astype(np.float32)
        out["near"] = np.array([np.trace(total, SCORED - d) for d in range(WINDOW)], np.float32)
        return out

    def log10_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """The log10 probability of each id sequence with its end."""
        x, y, wanted, text = self._windows(texts)
        scores, ones = np.zeros(len(texts)), np.ones(CLASSES, np.float32)
        for at in range(0, len(x), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            z = self._forward(x[part])[-1]
            chosen = z[np.arange(len(z)), self.parts["classes"][y[part]].ravel()]
            found = (chosen - np.log(np.exp(z, out=z) @ ones)).reshape(-1, SCORED) + self.parts["within"][y[part]]
            scores += np.bincount(text[part], weights=(found * wanted[part]).sum(axis=1), minlength=len(texts))
        return scores / np.log(10)


class Trainer:
    """Improves a model in steps, each on some windows, with Adam's running means of the gradients."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.n_windows, self._t = model, 0, 0
        self._p = {k: model.parts[k].copy() for k in LEARNT}
        self._mean = {k: np.zeros_like(v) for k, v in self._p.items()}
        self._square = {k: np.zeros_like(v) for k, v in self._p.items()}
        model.parts = model.parts | self._p

    def step(self, windows: np.ndarray, targets: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        self._t += 1
        self.n_windows += len(windows)
        for k, g in self.model._slopes(windows, self.model.parts["classes"][targets], wanted).items():
            mean, square = self._mean[k], self._square[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self._p[k] -= rate * (mean / (1 - 0.9**self._t)) / (np.sqrt(square / (1 - 0.99**self._t)) + 1e-8)

    def read_once(self, texts: Sequence[np.ndarray], rate: float, batch: int = 512) -> None:
        """Learn from every window of ``texts`` once, in mixed order."""
        windows, targets, wanted, _ = self.model._windows(texts)
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for pick in np.array_split(order, -(-len(order) // batch)) if len(order) else []:
            self.step(windows[pick], targets[pick], wanted[pick], rate)
