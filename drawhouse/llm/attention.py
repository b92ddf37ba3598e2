"""A small causal self-attention model over subword ids, as tasks train and apply it.

One block: embeddings, masked attention that favours near positions (Press, Smith and Lewis, 2022),
and a feed-forward layer, both residual. The next id is predicted by the turns on its path through a
Huffman tree (Morin and Bengio, 2005), which is exactly normalised and costs about ten small dot
products, where a softmax would cost fifty thousand.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from drawhouse.llm.arrays import concat_ranges

_TRAINING_WINDOWS = 64
_SCORING_WINDOWS = 192
_DISTANCE_PENALTY = 0.4
_LOGIT_LIMIT = 30.0
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Architecture:
    """Windows hold `context` ids and advance by `stride`; what they overlap only gives context."""

    width: int = 8
    hidden: int = 16
    context: int = 32
    stride: int = 28


class Windows(NamedTuple):
    """A row per window: the ids seen, the ids that follow, which of those count, and the text."""

    inputs: np.ndarray
    targets: np.ndarray
    is_scored: np.ndarray
    owners: np.ndarray


class Tree(NamedTuple):
    """Id i is reached by `depths[i]` turns from `starts[i]` on, to the side `signs` at `nodes`.

    In the order of their `ranks`, ids lie ever less deep, and those below any node lie together.
    """

    starts: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray
    biases: np.ndarray
    ranks: np.ndarray


class Turns(NamedTuple):
    """The turns that lead to a batch's scored ids, level by level from the deepest.

    The ids lie at `places` of the batch, and a level concerns the first `levels[i]` of them. Equal
    turns follow one another, so they are listed once: `uses` times to the side `signs` at `nodes`.
    """

    places: np.ndarray
    levels: list[int]
    nodes: np.ndarray
    signs: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, windows: Windows, tree: Tree) -> "Turns":
        places = np.flatnonzero(windows.is_scored)
        places = places.take(
            tree.ranks.take(windows.targets.take(places)).argsort(kind="stable")
        )
        targets = windows.targets.take(places)
        firsts = _run_starts(targets)
        distinct = targets.take(firsts)
        bounds = np.append(firsts, len(targets))

        reaching = np.bincount(tree.depths.take(distinct))[:0:-1].cumsum()
        sizes = bounds.take(reaching)
        paths = tree.starts.take(distinct)
        turns = _concat_prefixes(paths, reaching) + np.arange(len(reaching))[
            ::-1
        ].repeat(reaching)
        starts = _concat_prefixes(firsts, reaching) + (sizes.cumsum() - sizes).repeat(
            reaching
        )
        nodes = tree.nodes.take(turns)
        signs = tree.signs.take(turns)
        new = _run_starts(2 * nodes + (signs > 0))
        uses = np.diff(np.concatenate([starts.take(new), sizes.sum(keepdims=True)]))
        return cls(places, sizes.tolist(), nodes.take(new), signs.take(new), uses)


def build_huffman_tree(counts: np.ndarray) -> Tree:
    """Frequent ids get short paths. The biases alone predict each id by its count plus one.

    The tree is canonical: on each level the nodes come before the ids, and neighbours are siblings.
    """
    depths = _huffman_depths(counts + 1)
    positions = np.zeros_like(depths)
    first_nodes = np.zeros(depths.max(), np.int64)
    totals, odds = counts[:0], []
    for level in reversed(range(depths.max())):
        leaves = np.flatnonzero(depths == level + 1)
        leaves = leaves[counts[leaves].argsort(kind="stable")]
        positions[leaves], first_nodes[level] = len(totals) + np.arange(
            len(leaves)
        ), len(odds)
        left, right = np.concatenate([totals, counts[leaves] + 1]).reshape(-1, 2).T
        totals = left + right
        odds.extend(right / left)

    levels = concat_ranges(np.zeros_like(depths), depths)
    passed = positions.repeat(depths) >> (depths.repeat(depths) - 1 - levels)
    ranks = np.lexsort((positions, -depths)).argsort()
    return Tree(
        starts=np.cumsum(depths) - depths,
        depths=depths,
        nodes=(first_nodes[levels] + passed // 2).astype(np.int32),
        signs=(passed % 2 * 2 - 1).astype(np.float32),
        biases=np.log(odds).astype(np.float32),
        ranks=ranks.astype(np.min_scalar_type(len(ranks))),
    )


def _huffman_depths(counts: np.ndarray) -> np.ndarray:
    size = len(counts)
    heap = sorted(zip(counts.tolist(), range(size)))
    parents = {}
    for parent in range(size, 2 * size - 1):
        (less, minor), (more, major) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, (less + more, parent))
        parents[minor] = parents[major] = parent
    depths = [0] * (2 * size - 1)
    for child, parent in reversed(parents.items()):
        depths[child] = depths[parent] + 1
    return np.array(depths[:size])


@dataclass(frozen=True)
class AttentionModel:
    """All `weights` are rows of one matrix: the ids', the tree nodes', then the five layers'."""

    architecture: Architecture
    tree: Tree
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture
    ) -> "AttentionModel":
        """A model that predicts by the counts of the ids alone. The last id ends a text."""
        size, width = len(counts), architecture.width
        rows = 2 * size - 1 + 3 * width + 2 * architecture.hidden
        weights = np.random.default_rng(0).normal(0, 0.6 / width**0.5, (rows, width))
        weights[size : 2 * size - 1] = 0
        return cls(architecture, build_huffman_tree(counts), weights.astype(np.float32))

    def log10_probabilities(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of each text, given the ids of all texts in a row and how many each has."""
        totals = np.zeros(len(sizes))
        for windows in self.batches(ids, sizes):
            turns = Turns.of(windows, self.tree)
            *_, margins = self._margins(self._states(windows.inputs)[-1], turns)
            surprises = _sum_prefixes(np.log(1 + np.exp(-margins)), turns.levels)
            owners = windows.owners.take(turns.places // self.architecture.context)
            np.subtract.at(totals, owners, surprises.astype(float))
        return totals / np.log(10)

    def trained(self, ids: np.ndarray, sizes: np.ndarray) -> "AttentionModel":
        """A copy after one pass of Adagrad over the shuffled windows of some texts."""
        model = replace(self, weights=self.weights.copy())
        squares = np.ones_like(model.weights)
        for windows in self.batches(ids, sizes, training=True):
            rows, gradient = model.gradient(windows)
            squares[rows] = seen = squares.take(rows, axis=0) + gradient * gradient
            step = _LEARNING_RATE * gradient / np.sqrt(seen)
            model.weights[rows] = model.weights.take(rows, axis=0) - step
        return model

    def batches(self, ids: np.ndarray, sizes: np.ndarray, training: bool = False):
        """Overlapping `Windows`, none across two texts, in which every id is scored once."""
        context = self.architecture.context
        stride = self.architecture.stride
        counts = 1 + np.maximum(0, -((context - sizes) // stride))
        owners = np.repeat(np.arange(len(sizes)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * stride
        order = np.arange(len(owners))
        size = _TRAINING_WINDOWS if training else _SCORING_WINDOWS
        if training:
            np.random.default_rng(0).shuffle(order)

        starts = np.cumsum(sizes) - sizes
        columns = np.arange(context)
        for first in range(0, len(order), size):
            chosen = order[first : first + size]
            texts = owners[chosen]
            offset = offsets[chosen, None]
            is_new = (offset == 0) | (columns >= context - stride)
            is_scored = is_new & (offset + columns < sizes[texts, None])
            # Before a text's first id lies the end of another text, or of the last one.
            places = starts[texts, None] + offset + columns
            inputs = ids.take(places - 1, mode="wrap")
            targets = ids.take(places, mode="wrap")
            yield Windows(inputs, targets, is_scored, texts)

    def gradient(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the weights that the windows touch, and the gradient of -ln p there."""
        to_query, to_key, to_value, widen, narrow = self._layers
        seen, queries, values, shares, totals, mixed, active, states = self._states(
            windows.inputs
        )
        turns = Turns.of(windows, self.tree)
        asked, vectors, signs, margins = self._margins(states, turns)

        d_logits = _repeat_last_axis(
            -signs / (1 + np.exp(margins)), self.architecture.width
        )
        vectors *= d_logits
        asked *= d_logits
        d_states = np.zeros_like(states)
        _flatten_batch(d_states)[turns.places] = _sum_prefixes(vectors, turns.levels)
        d_active = _apply_linear(d_states, narrow.T) * (active > 0)
        d_mixed = d_states + _apply_linear(d_active, widen)

        # The shares are not normalised; the much smaller gradient is divided by their totals.
        d_summed = d_mixed / totals
        d_scores = d_summed @ values.mT
        d_scores -= _row_sums(d_summed * (mixed - seen))[..., None]
        d_scores *= shares
        d_queries = d_scores @ seen
        d_values = shares.mT @ d_summed
        d_seen = d_mixed + d_scores.mT @ queries
        d_seen += _apply_linear(d_queries, to_key @ to_query.T) + _apply_linear(
            d_values, to_value.T
        )

        size = len(self.tree.depths)
        products = [
            (seen, d_queries),
            (seen, d_values),
            (d_active, mixed),
            (active, d_states),
        ]
        d_both, *later = (_flatten_batch(a).T @ _flatten_batch(b) for a, b in products)
        layers = [d_both @ to_key, d_both.T @ to_query, *later]
        id_rows, d_ids = _sum_by_row(windows.inputs.ravel(), _flatten_batch(d_seen))
        firsts = _run_starts(turns.nodes)
        d_nodes = _sum_runs(asked, (turns.uses.cumsum() - turns.uses).take(firsts))
        node_rows = size + turns.nodes.take(firsts)
        rows = [id_rows, node_rows, np.arange(2 * size - 1, len(self.weights))]
        return np.concatenate(rows), np.concatenate([d_ids, d_nodes, *layers])

    @property
    def _layers(self) -> list[np.ndarray]:
        width = self.architecture.width
        hidden = self.architecture.hidden
        layers = self.weights[2 * len(self.tree.depths) - 1 :]
        attention = layers[: 3 * width]
        feed_forward = layers[3 * width :]
        return [
            *attention.reshape(3, width, width),
            *feed_forward.reshape(2, hidden, width),
        ]

    @cached_property
    def _visible(self) -> np.ndarray:
        """The causal mask and the penalty for distance, as factors on the attention shares."""
        places = np.arange(self.architecture.context, dtype=self.weights.dtype)
        return np.tril(np.exp(-_DISTANCE_PENALTY * np.abs(places[:, None] - places)))

    def _states(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the block computes for a batch of windows, step by step; the last is its output."""
        to_query, to_key, to_value, widen, narrow = self._layers
        seen = self.weights.take(inputs, axis=0)
        # With the keys' layer folded into the queries', the embeddings serve as keys.
        queries = _apply_linear(seen, to_query @ to_key.T)
        values = _apply_linear(seen, to_value)

        shares = queries @ seen.mT
        np.exp(shares.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=shares), out=shares)
        shares *= self._visible
        totals = _repeat_last_axis(_row_sums(shares), self.architecture.width)
        mixed = shares @ values
        mixed /= totals
        mixed += seen
        active = _apply_linear(mixed, widen.T).clip(0, np.inf)
        states = _apply_linear(active, narrow) + mixed
        return seen, queries, values, shares, totals, mixed, active, states

    def _margins(self, states: np.ndarray, turns: Turns) -> tuple[np.ndarray, ...]:
        """For every use of a turn, the operands, and last the logit of the side that it takes."""
        asked = _concat_prefixes(
            _flatten_batch(states).take(turns.places, axis=0), turns.levels
        )
        vectors = self.weights[len(self.tree.depths) :].take(turns.nodes, axis=0)
        vectors = vectors.repeat(turns.uses, axis=0)
        signs = turns.signs.repeat(turns.uses)
        margins = _row_sums(asked * vectors)
        margins += self.tree.biases.take(turns.nodes).repeat(turns.uses)
        margins *= signs
        return (
            asked,
            vectors,
            signs,
            margins.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=margins),
        )


def _concat_prefixes(values: np.ndarray, sizes) -> np.ndarray:
    """The first `sizes[0]` values, then the first `sizes[1]`, and so on."""
    return np.concatenate([values[:size] for size in sizes])


def _sum_prefixes(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Add up the places that `_prefixes` fills from one value. The last prefix is the longest."""
    totals, start = values[-sizes[-1] :].copy(), 0
    for size in sizes[:-1]:
        totals[:size] += values[start : start + size]
        start += size
    return totals


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]]).nonzero()[0]


def _apply_linear(batch: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """`batch @ layer` as one product instead of one per window."""
    product = _flatten_batch(batch) @ np.ascontiguousarray(layer)
    return product.reshape(*batch.shape[:-1], *layer.shape[1:])


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """`batch.sum(axis=-1)`, which is slow over short rows."""
    return _apply_linear(batch, np.ones(batch.shape[-1], batch.dtype))


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _repeat_last_axis(values: np.ndarray, width: int) -> np.ndarray:
    """Each value `width` times along a new last axis; broadcasting is slow over short rows."""
    ones = np.ones((1, width), values.dtype)
    return np.dot(values.reshape(-1, 1), ones).reshape(*values.shape, width)


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sums of the rows from each start on. Two columns add fastest as one complex number."""
    if values.shape[1] % 2:
        return np.add.reduceat(values, starts, axis=0)
    pairs = values.view(np.result_type(values.dtype, np.complex64))
    return np.add.reduceat(pairs, starts, axis=0).view(values.dtype)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # A stable sort of narrow integers is a radix sort.
    order = np.argsort(rows.astype(np.min_scalar_type(rows.max())), kind="stable")
    rows = rows.take(order)
    starts = _run_starts(rows)
    return rows[starts], _sum_runs(values.take(order, axis=0), starts)
