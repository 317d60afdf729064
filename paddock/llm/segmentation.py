"""Sample distinct SentencePiece segmentations of texts, for subword regularisation, and decode them.

The segmentations of a text are the paths through a lattice of vocabulary pieces. A path is as likely as
the product of its pieces' weights. Sampling ``k`` of them without replacement is finding the ``k`` paths
of greatest log-probability plus Gumbel noise. The search is best first: a heap holds sets of paths, each
"as a known path up to one of some places, then another piece than there", with the greatest perturbed
value in the set, drawn under the limit that its parent set gives. The best set is opened, its best path
completed, and what remains of it goes back on the heap. The next value on the heap afterwards gives
each sample's probability of being included.

No piece reaches across the start of a word, so the lattice of a word is built once and shared by all its
occurrences, and the words of many texts advance together in numpy. All noise comes from a hash of the
row's key and the place in its text: results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import os
import re
from heapq import heappop, heappush
from itertools import chain
from math import exp, expm1, log, log1p
from random import Random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import words as W
from paddock.llm.store import free_name
from paddock.llm.token_counts import SPACE, Pieces

# Lattice edges that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 3_000_000
# Where less than this leaves a path, its log-probability is too close to 0 to tell how much.
SURE = 1e-3


class Vocabulary:
    """Pieces with ids and weights, and the tree of their beginnings. A piece of rank r weighs ``r ** -power``.

    ``steps`` has, in order, a key for each state of the tree and character that leads on, and ``next_state``
    where it leads; ``piece`` is the id of the piece that a state completes, or -1.
    """

    def __init__(self, model_file: str, power: float = 1.0):
        ranks = Pieces(model_file)
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids = {piece: model.piece_to_id(piece) for piece in ranks}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.log_weight = np.zeros(model.vocab_size())
        states, steps = {"": 0}, {}
        for piece, rank in ranks.items():
            self.log_weight[self.ids[piece]] = -power * np.log(2 + min(rank, len(ranks)))
            for n in range(1, len(piece) + 1):
                state = states.setdefault(piece[:n], len(states))
                steps[states[piece[:n - 1]] << 21 | ord(piece[n - 1])] = state
        self.steps = np.array(sorted(steps), np.int64)
        self.next_state = np.array([steps[key] for key in self.steps.tolist()], np.int32)
        self.piece = np.array([self.ids.get(beginning, -1) for beginning in states], np.int32)
        stop = "" if any("\n" in piece for piece in ranks) else "\n"
        self.pattern = f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + (f"|{stop}" if stop else "")


def _edges(vocabulary: Vocabulary, code: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in words given by their characters: start, length and id. ``left`` counts characters to a word's end."""
    at, state, found = np.arange(len(code)), np.zeros(len(code), np.int64), []
    length = 0
    while len(at):
        key = state << 21 | code[at + length]
        place = np.minimum(np.searchsorted(vocabulary.steps, key), len(vocabulary.steps) - 1)
        on = vocabulary.steps[place] == key
        at, state, length = at[on], vocabulary.next_state[place[on]].astype(np.int64), length + 1
        piece = vocabulary.piece[state]
        whole = piece >= 0
        found.append((at[whole], np.full(int(whole.sum()), length), piece[whole]))
        more = left[at] > length
        at, state = at[more], state[more]
    return tuple(np.concatenate(x) for x in zip(*found))


class Lattice(dict):
    """The first node of each known word; nodes are its characters, and its edges the pieces from there.

    The edges of node n are ``first[n]`` to ``first[n + 1]``. ``upto`` is the share of the node's paths that
    take an edge or one before it, ``log_rest`` the log-share of those that take another edge, and ``to`` the
    next node, or -1 at the end of a word.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.cut = vocabulary, re.compile(vocabulary.pattern).findall
        self.first, self.upto, self.log_share = np.zeros(1, np.int64), np.zeros(0, np.float32), np.zeros(0, np.float32)
        self.log_rest, self.piece, self.to = np.zeros(0, np.float32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def learn(self, words: list[str]) -> None:
        """Build the lattices of new words, all at once."""
        if not words:
            return
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words])
        end = np.cumsum(size)
        left = np.repeat(end, size) - np.arange(len(code))
        start, length, piece = _edges(self.vocabulary, code, left)
        weight = self.vocabulary.log_weight[piece]
        # Characters outside the vocabulary are spelled in bytes: the edge leads on, its bytes are put in later.
        known = np.zeros(len(code), bool)
        known[start[length == 1]] = True
        odd = np.flatnonzero(~known)
        start, length = np.concatenate([start, odd]), np.concatenate([length, np.ones(len(odd), np.int64)])
        piece, weight = np.concatenate([piece, -code[odd] - 1]), np.concatenate([weight, np.zeros(len(odd))])
        # Log-weight of all paths from each character on, the last characters first.
        paths = np.zeros(len(code) + 1)
        order = np.argsort(left[start], kind="stable")
        cuts = np.searchsorted(left[start][order], np.arange(1, int(size.max()) + 2))
        ended = np.zeros(len(code) + 1, bool)
        ended[end] = True
        for a, b in zip(cuts, cuts[1:]):
            e = order[a:b]
            node, target = start[e], start[e] + length[e]
            base = np.where(ended[node + 1], 0.0, paths[node + 1])
            part = np.exp(weight[e] + np.where(ended[target], 0.0, paths[target]) - base)
            nodes, number = np.unique(node, return_inverse=True)
            paths[nodes] = np.log(np.bincount(number, part)) + np.where(ended[nodes + 1], 0.0, paths[nodes + 1])
        target = start + length
        share = weight + np.where(ended[target], 0.0, paths[target]) - paths[start]
        order = np.lexsort((-share, start))  # likely edges first
        start, share, piece, target = start[order], share[order], piece[order], target[order]
        first = np.searchsorted(start, np.arange(len(code) + 1))
        part = np.exp(share)
        total = np.concatenate([[0.0], np.cumsum(part)])
        upto = total[1:] - total[first[start]]
        upto[first[1:] - 1] = 2.0  # the last edge takes what rounding leaves
        # What other edges take is added up from them: next to a likely edge, 1 less its share is rounded away.
        likely = first[start]
        later = likely < np.arange(len(start))
        rest = np.bincount(start, np.where(later, part, 0.0))[start]
        rest[later] += part[likely[later]] - part[later]
        with np.errstate(divide="ignore"):
            log_rest = np.log(rest).astype(np.float32)
        sure = ~later & (rest < 0.5)
        share[sure] = np.log1p(-rest[sure])
        nodes = len(self.first) - 1
        self.update(zip(words, (nodes + end - size).tolist()))
        self.to = np.concatenate([self.to, np.where(ended[target], -1, target + nodes).astype(np.int32)])
        self.first = np.concatenate([self.first, first[1:] + self.first[-1]])
        self.upto = np.concatenate([self.upto, upto.astype(np.float32)])
        self.log_share = np.concatenate([self.log_share, np.minimum(share, 0).astype(np.float32)])
        self.log_rest = np.concatenate([self.log_rest, log_rest])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])

    def __missing__(self, word: str) -> int:
        return -1

    def starts(self, texts: list[str | None]) -> list[np.ndarray]:
        """The first nodes of the words of each text."""
        if len(self.piece) > REMEMBERED:
            self.clear()
            self.__init__(self.vocabulary)
        cut = [self.cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = list(chain.from_iterable(cut))
        nodes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        new = np.flatnonzero(nodes < 0).tolist()
        self.learn(list({words[i] for i in new}))
        nodes[new] = [self[words[i]] for i in new]
        return np.split(nodes, np.cumsum([len(w) for w in cut])[:-1])

    def pieces(self, edges: np.ndarray) -> np.ndarray:
        """The piece ids of a path, with the bytes of characters outside the vocabulary."""
        ids = self.piece[edges]
        odd = np.flatnonzero(ids < 0)
        if not len(odd):
            return ids
        spelled = [self.vocabulary.bytes[list(chr(-i - 1).encode())] for i in ids[odd].tolist()]
        size = np.ones(len(ids), np.int64)
        size[odd] = [len(x) for x in spelled]
        out = np.repeat(ids, size)
        out[out < 0] = np.concatenate(spelled)
        return out


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from hashes."""
    return ((W.mix(x) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def _below(mass: float, limit: float, u: float) -> float:
    """The greatest perturbed value of a set with this log mass, given that it is under ``limit``."""
    return mass - log(exp(min(mass - limit, 700)) - log(u))


def _walk(lattice: Lattice, node: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Random paths from all nodes to their words' ends: edges in order, and how many each path has."""
    length = np.zeros(len(node), np.int64)
    active, steps = np.flatnonzero(node >= 0), []
    at = node[active]
    while len(active):
        u = _uniform(noise[active] + np.uint64(len(steps) + 1))
        edge = lattice.first[at]
        later = np.flatnonzero(lattice.upto[edge] < u)
        while len(later):
            edge[later] += 1
            later = later[lattice.upto[edge[later]] < u[later]]
        steps.append((active, edge))
        length[active] += 1
        at = lattice.to[edge]
        active, at = active[at >= 0], at[at >= 0]
    first = np.cumsum(length) - length
    out = np.zeros(int(length.sum()), np.int64)
    for k, (who, edge) in enumerate(steps):
        out[first[who] + k] = edge
    return out, length


class _Text:
    """The search state of one text: its samples so far, at most ``most``, and the heap of sets still to open.

    A set holds the paths that leave a sample at a position from ``low`` to before ``high``. One value is drawn
    for all of it; the position is picked only when the set is opened.
    """

    def __init__(self, seed: np.uint64, starts: np.ndarray, most: int):
        self.seed, self.starts, self.most = seed, starts, most
        self.bits = Random(int(seed)).getrandbits
        self.samples: list[tuple] = []  # (edges, word of each edge, negative log-probability before each edge and in all)
        self.heap: list[tuple] = []  # (-value, sample, low, high, edges known to be taken at low)

    def uniform(self) -> float:
        return (self.bits(52) + 0.5) / (1 << 52)

    def add(self, lattice: Lattice, edges, word, fresh: int, value: float) -> None:
        """Keep a sample; put the paths that leave it from position ``fresh`` on the heap."""
        spent = np.zeros(len(edges) + 1)
        np.cumsum(-lattice.log_share[edges], out=spent[1:], dtype=float)
        self.samples.append((edges, word, spent))
        self._push(lattice, len(self.samples) - 1, fresh, len(edges), value)

    def _parts(self, lattice: Lattice, sample: int, low: int, high: int) -> np.ndarray:
        """What leaves the sample at each position, as shares of the paths that reach ``low``."""
        edges, _, spent = self.samples[sample]
        return np.exp(spent[low] - spent[low:high] + lattice.log_rest[edges[low:high]])

    def _push(self, lattice: Lattice, sample: int, low: int, high: int, limit: float) -> None:
        spent = self.samples[sample][2]
        kept = float(spent[low] - spent[high])  # close to 0, what leaves is added up, as it would be rounded away
        left = -expm1(kept) if kept < -SURE else float(self._parts(lattice, sample, low, high).sum())
        if left > 0:
            value = _below(log(left) - float(spent[low]), limit, self.uniform())
            heappush(self.heap, (-value, sample, low, high, ()))

    def _place(self, lattice: Lattice, sample: int, low: int, high: int) -> int:
        """A position from ``low`` to before ``high``, by what leaves the sample there."""
        edges, _, spent = self.samples[sample]
        kept = float(spent[low] - spent[high])
        if kept < -SURE:
            place = int(np.searchsorted(spent, spent[low] - log1p(self.uniform() * expm1(kept)), "right")) - 1
        else:
            parts = self._parts(lattice, sample, low, high).cumsum()
            place = low + int(np.searchsorted(parts, self.uniform() * parts[-1], "right"))
        place = min(place, high - 1)
        while lattice.log_rest[edges[place]] == -np.inf:  # only by rounding
            place -= 1
        return place

    def branch(self, lattice: Lattice) -> tuple:
        """Open the best set: take another edge where it branches, and return what is to be walked from there."""
        value, parent, low, high, taken = heappop(self.heap)
        edges, _, spent = self.samples[parent]
        position = low
        if not taken:
            position = self._place(lattice, parent, low, high)
            taken = (int(edges[position]),)
            self._push(lattice, parent, low, position, -value)
            self._push(lattice, parent, position + 1, high, -value)
        node = int(np.searchsorted(lattice.first, taken[0], "right")) - 1
        options = np.array([e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in taken])
        share = np.exp(lattice.log_share[options].astype(float))
        pick = min(int(np.searchsorted(np.cumsum(share), self.uniform() * share.sum())), len(options) - 1)
        edge = int(options[pick])
        if len(options) > 1:
            mass = float(np.log(np.delete(share, pick).sum()) - spent[position])
            heappush(self.heap, (-_below(mass, -value, self.uniform()), parent, position, position + 1, (*taken, edge)))
        return -value, parent, position, edge


def _sample(lattice: Lattice, seeds: np.ndarray, texts: list[str | None], k: list[int]) -> list[_Text]:
    """Up to ``k[i]`` distinct segmentations of text ``i``; a text without characters has one, without pieces."""
    found = [_Text(*state) for state in zip(W.mix(seeds), lattice.starts(texts), k)]
    value = -np.log(-np.log(_uniform(~W.mix(seeds))))
    tasks = [(text, float(v), None, 0, None) for text, v in zip(found, value)]
    for number in range(max(k, default=0)):
        nodes, noise = [], []
        for text, _, parent, position, edge in tasks:
            word = 0 if edge is None else int(text.samples[parent][1][position])
            rest = text.starts if edge is None else np.concatenate([[lattice.to[edge]], text.starts[word + 1:]])
            nodes.append(rest)
            place = np.arange(word, word + len(rest)).astype(np.uint64) + np.uint64(number << 40)
            noise.append(place * np.uint64(1 << 20) + text.seed)
        if not nodes:
            break
        edges, length = _walk(lattice, np.concatenate(nodes), np.concatenate(noise))
        last = np.cumsum([len(n) for n in nodes])
        ends = np.concatenate([[0], np.cumsum(length)])
        for (text, value_, parent, position, edge), end, rest in zip(tasks, last, nodes):
            own, lengths = edges[ends[end - len(rest)]:ends[end]], length[end - len(rest):end]
            word = np.repeat(np.arange(len(text.starts) - len(rest), len(text.starts)), lengths)
            if edge is not None:
                before = text.samples[parent]
                at = int(before[1][position])
                own = np.concatenate([before[0][:position], [edge], own])
                word = np.concatenate([before[1][:position], [at], word])
            text.add(lattice, own, word, 0 if edge is None else position + 1, value_)
        tasks = [(text, *text.branch(lattice)) for text, *_ in tasks if text.heap and number + 1 < text.most]
    return found


def sample_segmentations(df: DataFrame, key: str, text: str, model_file: str, k: int | Column = 2,
                         power: float = 1.0) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, drawn without replacement.

    Returns (``key``, sample, log_probability, log_inclusion, n_pieces, pieces) with samples from 1 on.
    ``k`` is one number, from 1 on, or a column with that of each text.
    ``log_inclusion`` is the log-probability that the segmentation is among the ``k``. ``power`` weighs the
    pieces: 0 makes all paths of as many pieces equally likely, large values prefer common pieces. A text
    with fewer segmentations has fewer rows, each included for certain; null and empty texts have one
    without pieces. Rows with equal keys and texts get equal samples.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(model_file, power))
    names = [key, "sample", "log_probability", "log_inclusion", "n_pieces", "pieces"]

    def sampled(batches):
        lattice = Lattice(vocabulary.value)
        for batch in batches:
            for piece in W.slices(batch, 1):
                found = _sample(lattice, piece.column(2).to_numpy().view(np.uint64), piece.column(1).to_pylist(),
                                piece.column(3).to_pylist())
                rows, number, probability, inclusion, parts = [], [], [], [], []
                for row, one in enumerate(found):
                    limit = -one.heap[0][0] if one.heap else -np.inf
                    for n, (edges, _, spent) in enumerate(one.samples, 1):
                        total = -float(spent[-1])
                        rows.append(row)
                        number.append(n)
                        probability.append(total)
                        inclusion.append(total - limit)
                        parts.append(lattice.pieces(edges))
                over = np.exp(np.minimum(inclusion, 700.0))
                with np.errstate(divide="ignore"):
                    inclusion = np.where(over < 1e-12, inclusion, np.log(-np.expm1(-over)))
                size = np.array([len(p) for p in parts])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                                 pa.array(np.concatenate(parts), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(probability, pa.float64()),
                     pa.array(inclusion, pa.float64()), pa.array(size, pa.int64()), lists], names)

    kind = df.schema[key].dataType.simpleString()
    seeded = df.select(key, text, F.xxhash64(F.col(key).cast("string")).alias("seed"), F.lit(k).cast("int").alias("k"))
    return seeded.mapInArrow(sampled, f"`{key}` {kind}, sample int, log_probability double, log_inclusion double, "
                                      "n_pieces long, pieces array<int>")


def decode(df: DataFrame, pieces: str, model_file: str, name: str = "text") -> DataFrame:
    """``df`` with the text of each array of piece ids in a new column; null stays null.

    The column is called ``name``, with underscores before it if ``df`` has that already. Begin and end marks and ids
    outside the vocabulary give nothing, the unknown piece gives a double question mark.
    """
    vocabulary = Vocabulary(model_file)
    unknown = sentencepiece.SentencePieceProcessor(model_file=model_file).unk_id()
    table = {unknown: "⁇".encode()} | {i: p.encode() for p, i in vocabulary.ids.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes.tolist())}
    spelled = df.sparkSession.sparkContext.broadcast(table)

    @F.udf("string")
    def joined(ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        return b"".join(spelled.value.get(i, b"") for i in ids).decode(errors="replace").replace(SPACE, " ")[1:]

    return df.withColumn(free_name(df, name), joined(pieces))


def document_segmentations(spark: SparkSession, sf_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Two segmentations of every document, to train on other pieces in each of two epochs."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return sample_segmentations(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], model))
