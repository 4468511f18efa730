"""A small gated recurrent language model in plain numpy.

Token ids below ``words`` are single words; each id from there on stands for a
group of rarer words.  The output is factored: a softmax over classes, and one
over the words of the class.  Every word group is a class of its own, and
``CLASS`` words of similar frequency share one.
"""

from __future__ import annotations

import numpy as np

CLASS = 64
HIDDEN = 24
WIDTH = 16
# Errors are followed back over this many tokens; scoring carries the state on.
WINDOW = 24
LANES = 64
# Short inputs take fewer lanes, so that they still give this many updates.
UPDATES = 100
RATE = 0.004
# What is handled at once fits a processor's cache: parameters of an update,
# documents that are scored together, and about so many of their tokens.
PART = 16_384
TOGETHER = 500
RATED = 4000

Params = dict[str, np.ndarray]


def fresh(counts: np.ndarray, words: int, seed: int = 0) -> Params:
    """Parameters that start from the frequencies of all ids.

    ``words`` is a multiple of ``CLASS``; ids that no word has count 0.
    """
    rng = np.random.default_rng(seed)
    singles = counts[:words].reshape(-1, CLASS) + 1e-9
    classes = np.concatenate([singles.sum(axis=1), counts[words:] + 0.5])
    shapes = {"embed": (len(counts), WIDTH), "enter": (WIDTH, 3 * HIDDEN), "turn": (HIDDEN, 3 * HIDDEN),
              "pick": (HIDDEN, len(classes)), "name": (words // CLASS, HIDDEN, CLASS)}
    scale = {"embed": 0.3, "enter": 0.25, "turn": 0.15, "pick": 0.02, "name": 0.02}
    out = {k: rng.normal(0, scale[k], shape) for k, shape in shapes.items()}
    out |= {"gate": np.zeros(3 * HIDDEN), "pick0": np.log(classes / classes.sum()),
            "name0": np.log(singles / singles.sum(axis=1, keepdims=True))}
    return {k: v.astype("f4") for k, v in out.items()}


def class_of(ids: np.ndarray, words: int) -> np.ndarray:
    return np.where(ids < words, ids // CLASS, ids - words + words // CLASS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _step(p: Params, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next state and the turned state; ``x`` becomes both gates and the proposal.

    Rows are documents.  Memory holds one feature of all rows after another, so
    that each gate is a few long runs of numbers.
    """
    turned = (p["turn"].T @ h.T).T
    gates, new = x[:, :2 * HIDDEN], x[:, 2 * HIDDEN:]
    gates += turned[:, :2 * HIDDEN]
    _sigmoid(gates)
    new += gates[:, HIDDEN:] * turned[:, 2 * HIDDEN:]
    np.tanh(new, out=new)
    after = h - new
    after *= gates[:, :HIDDEN]
    after += new
    return after, turned


def _softmax(x: np.ndarray, own: np.ndarray, weight: float) -> np.ndarray:
    """Log probability of each row's own choice.

    States lie within (-1, 1), so scores are small enough to do without a shift.
    Afterwards ``x`` holds the gradients of the loss, times ``weight``, unless that is 0.
    """
    rows = np.arange(len(x))
    chosen = x[rows, own]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    if weight:
        x *= (weight / total)[:, None]
        x[rows, own] -= weight
    return chosen - np.log(total)


def log_chances(p: Params, h: np.ndarray, ids: np.ndarray, grads: Params | None = None):
    """Natural log probability of each id after state ``h``.

    With ``grads``, gradients of the mean loss are added there, and the
    gradient of the states is returned too.
    """
    words = p["name"].shape[0] * CLASS
    classes, weight = class_of(ids, words), 0.0 if grads is None else 1 / len(ids)
    error = h @ p["pick"]
    error += p["pick0"]
    out = _softmax(error, classes, weight)
    # Rows of one class stand together, so that each class takes one product.
    single = np.flatnonzero(ids < words)
    single = single[np.argsort(classes[single].astype("u2"), kind="stable")]
    own, inner = classes[single], h.take(single, axis=0)
    firsts = np.flatnonzero(np.diff(own, prepend=-1))
    present, cuts = own[firsts], [*firsts.tolist(), len(own)]
    parts = [(c, slice(*cut)) for c, *cut in zip(present.tolist(), cuts, cuts[1:])]
    named = np.empty((len(single), CLASS), error.dtype)
    for c, part in parts:
        np.matmul(inner[part], p["name"][c], out=named[part])
    named += p["name0"].take(own, axis=0)
    out[single] += _softmax(named, ids[single] % CLASS, weight)
    if grads is None:
        return out
    grads["pick"] += h.T @ error
    grads["pick0"] += np.ones(len(error), error.dtype) @ error
    back, flow = error @ p["pick"].T, np.empty_like(inner)
    for c, part in parts:
        grads["name"][c] += inner[part].T @ named[part]
        np.matmul(named[part], p["name"][c].T, out=flow[part])
    if parts:
        grads["name0"][present] += np.add.reduceat(named, firsts)
    back[single] += flow
    return out, back


def gradients(p: Params, inputs: np.ndarray, ids: np.ndarray, starts: np.ndarray, h: np.ndarray,
              grads: Params | None = None):
    """Gradients over one window of (steps, lanes), its mean loss and the last state.

    ``starts`` marks tokens that begin a document, where the state is cleared.
    Gradients are added to ``grads``, if given.
    """
    grads = grads or {k: np.zeros_like(v) for k, v in p.items()}
    steps, lanes = ids.shape
    kept, cleared = (~starts).astype(h.dtype), starts.any(axis=1).tolist()
    # From here on arrays are (steps, features, lanes).
    embedded = p["embed"].take(inputs, axis=0).transpose(0, 2, 1)
    x = p["enter"].T @ embedded
    x += p["gate"][:, None]
    states, turned = np.empty((steps + 1, HIDDEN, lanes), x.dtype), np.empty((steps, HIDDEN, lanes), x.dtype)
    states[0] = h.T
    for t in range(steps):
        h, own = _step(p, x[t].T, h * kept[t][:, None] if cleared[t] else h)
        states[t + 1], turned[t] = h.T, own.T[2 * HIDDEN:]
    logs, back = log_chances(p, states[1:].transpose(0, 2, 1).reshape(-1, HIDDEN), ids.ravel(), grads)
    back = np.ascontiguousarray(back.reshape(steps, lanes, HIDDEN).transpose(0, 2, 1))
    before = states[:-1]
    before *= kept[:, None]
    # What a change of the state does to the proposal, and by it to the gates and the turned state.
    keep, reset, new = (x[:, at:at + HIDDEN] for at in range(0, 3 * HIDDEN, HIDDEN))
    d_new = (1 - keep) * (1 - new * new)
    slopes = np.empty((steps, 3, HIDDEN, lanes), x.dtype)
    np.multiply(before - new, keep - keep * keep, out=slopes[:, 0])
    np.multiply(d_new, reset, out=slopes[:, 2])
    np.multiply(slopes[:, 2], turned * (1 - reset), out=slopes[:, 1])
    turn, flow = p["turn"], np.zeros_like(back[0])
    for t in range(steps - 1, -1, -1):
        now, slope = back[t], slopes[t]
        now += flow
        slope *= now
        flow = turn @ slope.reshape(3 * HIDDEN, lanes)
        flow += now * keep[t]
        if cleared[t]:
            flow *= kept[t]
    dx = slopes.reshape(x.shape)
    grads["turn"] += (before @ dx.transpose(0, 2, 1)).sum(axis=0)
    np.multiply(back, d_new, out=slopes[:, 2])
    grads["enter"] += (embedded @ dx.transpose(0, 2, 1)).sum(axis=0)
    grads["gate"] += dx.sum(axis=2).sum(axis=0)
    cells = inputs[..., None] * WIDTH + np.arange(WIDTH)
    np.add.at(grads["embed"].reshape(-1), cells.ravel(), (dx.transpose(0, 2, 1) @ p["enter"].T).ravel())
    return grads, -float(logs.mean()), h


def _joined(p: Params) -> tuple[np.ndarray, Params]:
    """A copy of all parameters in one array, and each of them as a part of it."""
    flat = np.concatenate([v.ravel() for v in p.values()])
    parts = np.split(flat, np.cumsum([v.size for v in p.values()])[:-1])
    return flat, {k: part.reshape(v.shape) for (k, v), part in zip(p.items(), parts)}


def train(p: Params, tokens: np.ndarray, starts: np.ndarray, end: int) -> Params:
    """One pass of Adam over documents laid end to end, read in parallel lanes."""
    lanes = max(1, min(LANES, len(tokens) // (UPDATES * WINDOW)))
    steps = len(tokens) // lanes
    before = np.concatenate([[end], tokens[:-1]])
    inputs, ids, starts = (x[:steps * lanes].reshape(lanes, steps).T for x in (before, tokens, starts))
    values, p = _joined(p)
    slopes, grads = _joined(p)
    # Sums over all updates, the older the less: 10 and 100 times the usual means.
    sums, squares = np.zeros_like(values), np.zeros_like(values)
    parts = [[x[at:at + PART] for x in (values, slopes, sums, squares)] for at in range(0, len(values), PART)]
    h = np.zeros((lanes, HIDDEN), "f4")
    for n, at in enumerate(range(0, steps, WINDOW), 1):
        window = slice(at, at + WINDOW)
        slopes[:] = 0
        _, _, h = gradients(p, inputs[window], ids[window], starts[window], h, grads)
        shrink = min(1.0, 1.0 / (float(np.sqrt(slopes @ slopes)) + 1e-9))
        spread = (1 - 0.99 ** n) ** 0.5
        for value, slope, total, square in parts:
            slope *= shrink
            total *= 0.9
            total += slope
            slope *= slope
            square *= 0.99
            square += slope
            np.sqrt(square, out=slope)
            slope += 1e-5 * spread
            np.divide(total, slope, out=slope)
            slope *= RATE * spread / (1 - 0.9 ** n)
            value -= slope
    return p


def scores(p: Params, docs: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log probability of each whole document, none of them empty."""
    order = np.argsort([-len(d) for d in docs], kind="stable")
    table = p["embed"] @ p["enter"] + p["gate"]
    out = np.empty(len(docs))
    for at in range(0, len(docs), TOGETHER):
        group = order[at:at + TOGETHER]
        out[group] = _advanced(p, table, [docs[i] for i in group], end)
    return out


def _advanced(p: Params, table: np.ndarray, docs: list[np.ndarray], end: int) -> np.ndarray:
    """Scores of documents that advance together, longest first, until each ends."""
    sizes, tokens = np.array([len(d) for d in docs]), np.concatenate(docs).astype(np.int64)
    begins, total = np.cumsum(sizes) - sizes, np.zeros(len(docs))
    h, last, passed, waiting = np.zeros((len(docs), HIDDEN), "f4"), np.full(len(docs), end), [], 0
    # How many documents have a token at each step.
    lives = np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
    for t, live in enumerate(lives):
        h = _step(p, np.asfortranarray(table.take(last[:live], axis=0)), h[:live])[0]
        last = tokens[begins[:live] + t]
        passed.append((h, last))
        waiting += live
        if waiting >= RATED or t + 1 == len(lives):
            states, ids = (np.concatenate(x) for x in zip(*passed))
            logs, at = log_chances(p, np.ascontiguousarray(states), ids), 0
            for n in lives[t + 1 - len(passed):t + 1]:
                total[:n] += logs[at:at + n]
                at += n
            passed, waiting = [], 0
    return total
