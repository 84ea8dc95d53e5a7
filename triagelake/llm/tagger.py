"""A character tagger in numpy: a bidirectional LSTM whose scores feed a chain of tag transitions (CRF)."""

from __future__ import annotations

import numpy as np

CLASSES = 131  # ASCII, other letters, other characters, and padding
PADDING = 130


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.array([c.isalpha() for c in text]) if codes.size and codes.max() > 127 else np.zeros(len(codes), bool)
    return np.where(codes < 128, codes, np.where(letters, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for inputs of (time, batch, size), and what the way back needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), x.dtype)
    own = x @ w[:x.shape[2]] + w[-1]
    states, kept = np.empty((*x.shape[:2], size), x.dtype), []
    for t in range(len(x)):
        z = own[t] + h @ w[x.shape[2]:-1]
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before, c = c, f * c + i * new
        out = np.tanh(c)
        kept.append((h, before, i, f, o, new, out))
        h = states[t] = o * out
    return states, kept


def _lstm_back(x: np.ndarray, w: np.ndarray, kept: list, dstates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the weights."""
    dw, dx, e = np.zeros_like(w), np.empty_like(x), x.shape[2]
    dh = dc = 0.0
    for t in reversed(range(len(x))):
        h, before, i, f, o, new, out = kept[t]
        dh = dh + dstates[t]
        dc = dc + dh * o * (1 - out**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        dw[:e] += x[t].T @ dz
        dw[e:-1] += h.T @ dz
        dw[-1] += dz.sum(axis=0)
        dx[t], dh, dc = dz @ w[:e].T, dz @ w[e:-1].T, dc * f
    return dx, dw


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores tags for windows of characters; ``decode`` finds the best tags of a whole text part."""

    def __init__(self, tags: int, embedding: int = 12, hidden: int = 16, seed: int = 1):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"embed": draw(CLASSES, embedding) * 3, "left": draw(embedding + hidden + 1, 4 * hidden),
                  "right": draw(embedding + hidden + 1, 4 * hidden), "out": draw(2 * hidden + 1, tags),
                  "moves": np.zeros((tags, tags), np.float32)}

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """(window, place, tag) for windows of character classes."""
        return self._forward(windows)[0].transpose(1, 0, 2)

    def _forward(self, windows: np.ndarray) -> tuple:
        p, x = self.p, self.p["embed"][windows.T]
        left, a = _lstm(x, p["left"])
        right, b = _lstm(x[::-1], p["right"])
        both = np.concatenate([left, right[::-1]], axis=2)
        return both @ p["out"][:-1] + p["out"][-1], x, both, a, b

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags."""
        p, (n, length) = self.p, windows.shape
        s, x, both, a, b = self._forward(windows)
        moves = p["moves"]
        ahead, behind = np.empty_like(s), np.zeros_like(s)
        ahead[0] = s[0]
        for t in range(1, length):
            ahead[t] = s[t] + _logsum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _logsum(moves + (s[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        ds = np.exp(ahead + behind - total[:, None])
        pair = np.exp(ahead[:-1, :, :, None] + moves + (s[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        at, row = np.arange(length)[:, None], np.arange(n)
        ds[at, row, tags.T] -= 1
        np.subtract.at(pair, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        ds /= n
        dboth, half = ds @ p["out"][:-1].T, both.shape[2] // 2
        dx, dleft = _lstm_back(x, p["left"], a, dboth[:, :, :half])
        dr, dright = _lstm_back(x[::-1], p["right"], b, dboth[::-1, :, half:])
        dembed = np.zeros_like(p["embed"])
        np.add.at(dembed, windows.T, dx + dr[::-1])
        dout = np.concatenate([np.tensordot(both, ds, ((0, 1), (0, 1))), ds.sum(axis=(0, 1))[None]])
        return {"embed": dembed, "left": dleft, "right": dright, "out": dout, "moves": pair / n}

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
        """Fit by Adam; the same data and seed give the same tagger."""
        r = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = r.integers(0, len(windows), min(batch, len(windows)))
            for k, g in self._gradients(windows[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.p[k] -= (rate * min(1.0, 2 * (1 - step / (steps + 1))) * change).astype(np.float32)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for scores of (place, tag)."""
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, None] + self.p["moves"]
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags
