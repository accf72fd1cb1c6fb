"""Score documents with a language model that sums over all ways to spell each word.

A word's probability has two parts, mixed by how often the corpus shows a new word
(Witten-Bell: ``V / (N + V)`` for ``N`` training tokens with ``V`` distinct ones):

* how often the word occurs in the training documents;
* how likely a subword vocabulary spells it. The vocabulary is an existing one; the scores
  it comes with rank its pieces, and Zipf's law turns ranks into probabilities. All
  segmentations of the word into pieces form a lattice, and a forward recursion in log
  space adds up their probabilities. Single bytes are pieces too, so any word has one.

A document's score is the log10 probability of its words and of one end mark. Words are runs
of anything but ASCII white space, with A to Z lower-cased.

Word counts are unbounded, so they never sit in one place: ``packs`` splits the words by
hash, and each distinct word is counted and spelled once. A null or empty text has only its end mark.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.packs import (
    arrays,
    buckets_for,
    by_bucket,
    column_bytes,
    pack_of,
    rows_of,
    text_bytes,
)
from dealcraft.llm.words import END, Words, numbered

ASK = "pack long, bucket int, words binary, counts binary"
ANSWER = "pack long, bucket int, counts binary, spelled binary, distinct long, tokens long"
RESULT = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def vocabulary_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of the pieces of a sentencepiece model; a word starts with a blank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    weights: dict[bytes, float] = defaultdict(float)
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i):
            continue
        if model.is_byte(i):
            piece, rank = bytes([int(model.id_to_piece(i)[3:5], 16)]), model.get_piece_size()
        else:
            piece = model.id_to_piece(i).lower().replace("▁", " ").encode()
            rank = -model.get_score(i)
        if piece.rfind(b" ") <= 0:  # words hold no blanks
            weights[piece] += 1 / (rank + 2)
    total = np.log(sum(weights.values()))
    return {piece: float(np.log(w) - total) for piece, w in weights.items()}


class Lattice:
    """Marginal log probabilities of many words at once."""

    def __init__(self, scores: dict[bytes, float]):
        nodes: dict[bytes, int] = {b"": 0}
        steps = []
        for piece in scores:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    steps.append(nodes[piece[: n - 1]] * 256 + piece[n - 1])
        self.steps = pd.Index(np.array(steps, np.int64))  # step i leads to node i + 1
        self.scores = np.full(len(nodes), -np.inf)
        for piece, score in scores.items():
            self.scores[nodes[piece]] = score

    def _pieces(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and score of every piece found in the words, by length."""
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        found = []
        while len(at):
            inside = at + depth < ends[at]
            at, node = at[inside], node[inside]
            node = self.steps.get_indexer(node * 256 + text[at + depth]) + 1
            at, node, depth = at[node > 0], node[node > 0], depth + 1
            piece = np.isfinite(self.scores[node])
            found.append((at[piece], np.full(int(piece.sum()), depth), self.scores[node[piece]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """In parts whose arrays fit the processor's cache."""
        parts = [self._marginals(words[i : i + 4096]) for i in range(0, len(words), 4096)]
        return np.concatenate([np.empty(0), *parts])

    def _marginals(self, words: list[bytes]) -> np.ndarray:
        text = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        last = np.cumsum(sizes)
        # A word has one more position than bytes: the one before its first byte.
        before = np.repeat(last - sizes, sizes)
        place = np.arange(len(text)) + np.repeat(np.arange(len(words)), sizes)
        total = np.full(len(text) + len(words), -np.inf)
        total[last - sizes + np.arange(len(words))] = 0.0
        starts, lengths, scores = self._pieces(text, np.repeat(last, sizes))
        reached = starts - before[starts] + lengths
        kind = np.uint16 if reached.max() < 1 << 16 else np.int64
        order = np.argsort(reached.astype(kind), kind="stable")  # then by length, as found
        starts, lengths, scores, reached = (x[order] for x in (place[starts], lengths, scores, reached))
        new = (reached[1:] != reached[:-1]) | (lengths[1:] != lengths[:-1])
        cuts = np.flatnonzero(np.append(True, new))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(reached)], strict=True):
            start = starts[a:b]
            stop = start + lengths[a]
            total[stop] = np.logaddexp(total[stop], total[start] + scores[a:b])
        return total[last + np.arange(len(words))]


def _add_up(table: pa.Table, lattice: Lattice) -> pa.Table:
    """Corpus count and spelling of the words of each pack, in the order asked."""
    words = [w.split(b" ") for w in table["words"].to_pylist()]
    counts = np.concatenate(arrays(table["counts"], np.int64))
    each, distinct = numbered(words)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, np.concatenate(each), counts)
    spelled = lattice.log_probabilities(distinct).astype(np.float32)
    once = [(int((total > 0).sum()), int(total.sum()))] + [(0, 0)] * (len(words) - 1)
    packs, buckets = table["pack"].to_pylist(), table["bucket"].to_pylist()
    rows = zip(packs, buckets, each, once, strict=True)
    return rows_of(ANSWER, [(p, b, total[x].tobytes(), spelled[x].tobytes(), *o) for p, b, x, o in rows])


def score_documents(
    docs: DataFrame, key: str, text: str, training: Column, scores: dict[bytes, float]
) -> DataFrame:
    """Score every document with a model of those where ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (add-half smoothing of whole words, for comparison) and score.
    """
    total = text_bytes(docs, text)
    buckets = buckets_for(total)
    texts = docs.select(
        pack_of(F.col(key), total).alias("pack"),
        F.col(key).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    ).groupBy("pack")

    def ask(table: pa.Table) -> pa.Table:
        words = Words(column_bytes(table["text"]))
        counts = words.counted(table["training"].to_pylist())
        number, distinct = table["pack"][0].as_py(), np.array(words.distinct, object)
        split = by_bucket(words.names, buckets)
        return rows_of(ASK, [(number, b, b" ".join(distinct[i]), counts[i].tobytes()) for b, i in split])

    lattice = Lattice(scores)
    asked = texts.applyInArrow(ask, ASK).groupBy("bucket")
    counted = asked.applyInArrow(lambda table: _add_up(table, lattice), ANSWER).checkpoint()
    known, tokens = counted.agg(
        F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))
    ).first()

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows_of(RESULT, [])
        words = Words(column_bytes(table["text"]))
        seen, spelled = np.zeros(len(words.distinct)), np.zeros(len(words.distinct))
        counts, spellings = arrays(told["counts"], np.int64), arrays(told["spelled"], np.float32)
        answers = dict(zip(told["bucket"].to_pylist(), zip(counts, spellings, strict=True), strict=True))
        for b, places in by_bucket(words.names, buckets):
            seen[places], spelled[places] = answers[b]
        base = np.log10((seen + 0.5) / (tokens + 0.5 * (known + 1)))
        if tokens:
            with np.errstate(divide="ignore"):
                mixed = np.logaddexp(np.log(seen), np.log(known) + spelled)
            own = (mixed - np.log(tokens + known)) / np.log(10)
        else:
            own = spelled / np.log(10)  # nothing to learn from but the vocabulary
        rows = [
            (i, len(c), int((seen[c] > 0).sum()), float(base[c].sum()), float(own[c].sum()))
            for i, c in zip(table["doc_id"].to_pylist(), words.codes, strict=True)
        ]
        return rows_of(RESULT, rows)

    scored = texts.cogroup(counted.groupBy("pack")).applyInArrow(score, RESULT)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
