"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first letters of longer words, so inflected forms
share a term. Besides a weight for each term, the model has a short vector for each, whose
products weigh pairs of terms: an insult next to the mention of a group can count for more
than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.llm.texts import as_bytes, hash_words, letter_words, map_batches

#: Slots for hashed terms.
SLOTS = 1 << 18
#: Labelled texts that the model is fitted on at most. They are the first by hash of their id.
MAX_TRAINING_TEXTS = 16_000
#: Terms that say nothing alone and are tried in pairs. Their table of pairs takes 8 bytes a pair.
PAIR_TERMS = 1500
#: Letters of the beginnings that are terms of their own.
BEGINNINGS = (4, 5)


def term_slots(text: bytes) -> np.ndarray:
    """The slots of the distinct terms of a text, sorted."""
    words = set(letter_words(text))
    terms = set(words)
    letters = [w.decode("utf-8", "replace") for w in words]
    for size in BEGINNINGS:
        terms.update(b"%d-%s" % (size, w[:size].encode()) for w in letters if len(w) >= size)
    return np.unique(hash_words(list(terms)) % np.uint64(SLOTS)).astype(np.int64)


def telling_pairs(texts: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, *, min_texts: int = 20,
                  min_deviation: float = 7.0) -> np.ndarray:
    """Those of ``terms`` that say something about the label together with another one.

    Compares for each pair the toxic texts that have both with what chance gives.
    """
    place = np.full(SLOTS, -1)
    place[terms] = np.arange(len(terms))
    both, toxic = (np.zeros((len(terms), len(terms)), np.float32) for _ in range(2))
    for at in range(0, len(texts), 2000):
        block = np.zeros((min(2000, len(texts) - at), len(terms)), np.float32)
        for row, slots in enumerate(texts[at:at + 2000]):
            held = place[slots]
            block[row, held[held >= 0]] = 1
        marked = block[labels[at:at + 2000] == 1]
        both += block.T @ block
        toxic += marked.T @ marked
    share = labels.mean()
    deviates = np.abs(toxic - both * share) >= min_deviation * np.sqrt(np.maximum(both, 1) * share * (1 - share))
    deviates &= both >= min_texts
    np.fill_diagonal(deviates, False)
    return terms[deviates.any(1)]


@dataclass
class FactorizationMachine:
    """Weights of a fitted model. Slots that no training text used often have weight 0."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of texts whose slots lie end to end; each text has at least one slot."""
        vectors = self.factors[slots]
        sums = np.add.reduceat(vectors, starts)
        squares = np.add.reduceat((vectors ** 2).sum(1), starts)
        return self.bias + np.add.reduceat(self.weights[slots], starts) + 0.5 * ((sums ** 2).sum(1) - squares)

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray, *, factors: int = 4, epochs: int = 30,
            rate: float = 0.1, penalty: float = 2e-5, min_texts: int = 4, min_deviation: float = 4.0,
            batch: int = 128, seed: int = 11) -> FactorizationMachine:
        """Fit by gradient steps that adapt to each weight. Slot 0 of a text stands for the text itself.

        Left out are terms of fewer than ``min_texts`` texts, and those whose toxic texts are
        within ``min_deviation`` standard deviations of what chance gives, unless they tell
        something in a pair. Pairs are sought among the ``PAIR_TERMS`` most frequent of them. One
        class alone gives its share as the score of every text.
        """
        rng = np.random.default_rng(seed)
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
        model = cls(float(np.log(share / (1 - share))), np.zeros(SLOTS + 1), np.zeros((SLOTS + 1, factors)))
        if not len(labels) or labels.min() == labels.max():
            return model
        total = np.bincount(np.concatenate(texts), minlength=SLOTS)
        toxic = np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y]), minlength=SLOTS)
        spread = np.sqrt(np.maximum(total, 1) * share * (1 - share))
        common = (total >= min_texts) & (np.abs(toxic - total * share) >= min_deviation * spread)
        others = np.argsort(np.where(common, 0, -total), kind="stable")[:PAIR_TERMS]
        common[telling_pairs(texts, labels, others[total[others] >= min_texts])] = True
        texts = [np.r_[SLOTS, t[common[t]]] for t in texts]
        used = np.flatnonzero(common)
        model.factors[used] = rng.normal(0, 0.01, (len(used), factors))
        seen_w, seen_v = np.full(SLOTS + 1, 1e-6), np.full((SLOTS + 1, factors), 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                sizes = np.array([len(texts[r]) for r in rows])
                slots, starts = np.concatenate([texts[r] for r in rows]), np.r_[0, np.cumsum(sizes)[:-1]]
                error = 1 / (1 + np.exp(-np.clip(model.margins(slots, starts), -30, 30))) - labels[rows]
                owner = np.repeat(np.arange(len(rows)), sizes)
                sums = np.add.reduceat(model.factors[slots], starts)
                own, place = np.unique(slots, return_inverse=True)
                step_w = np.bincount(place, error[owner], len(own)) / len(rows)
                pull = error[owner, None] * (sums[owner] - model.factors[slots])
                step_v = np.stack([np.bincount(place, pull[:, k], len(own)) for k in range(factors)], 1) / len(rows)
                step_w += penalty * model.weights[own] * (own != SLOTS)
                step_v += 5 * penalty * model.factors[own]
                step_v[own == SLOTS] = 0
                seen_w[own] += step_w ** 2
                seen_v[own] += step_v ** 2
                model.weights[own] -= rate * step_w / np.sqrt(seen_w[own])
                model.factors[own] -= 0.3 * rate * step_v / np.sqrt(seen_v[own])
        return model

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        slots = [np.r_[SLOTS, term_slots(t)] for t in texts]
        starts = np.r_[0, np.cumsum([len(s) for s in slots])[:-1]]
        return 1 / (1 + np.exp(-np.clip(self.margins(np.concatenate(slots), starts), -30, 30)))


def score_toxicity(docs: DataFrame, labelled: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_training_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on) to ``docs``.

    ``labelled`` has ids and labels (0 or 1) to learn from. At most ``max_training_texts`` of
    them are used, so the join sends a list of that size to the scan of ``docs`` and one task
    fits the model. Ids that are labelled both ways count as toxic; missing ids and labels are
    ignored. Without any usable label every text scores 0.5. A missing text is scored as an
    empty one. Columns of ``docs`` with the name of a result are replaced.
    """
    chosen = (labelled.filter(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{label}`").isNotNull())
              .groupBy(F.col(f"`{id_column}`").alias("_id")).agg(F.max(F.col(f"`{label}`").cast("int")).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_training_texts))
    # The list has a fixed largest size; a repeated id in docs would give its text more weight.
    training = (docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
                .join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]))

    def features():
        return lambda batch: {"slots": [term_slots(t) for t in as_bytes(batch.column("_text"))]}

    terms = map_batches(training, features, {"slots": "array<long>"}, ["_id", "_label"])

    def fit(rows):
        known = pa.Table.from_batches(rows, schema=None) if (rows := list(rows)) else None
        texts = [np.array(x, np.int64) for x in known.column("slots").to_pylist()] if known else []
        labels = np.array(known.column("_label").to_pylist() if known else [], float)
        model = FactorizationMachine.fit(texts, labels)
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.bias]), pa.array([used.tolist()]), pa.array([model.weights[used].tolist()]),
             pa.array([model.factors[used].ravel().tolist()])], names=["bias", "slots", "weights", "factors"])

    # In a fixed order, so that a repeated run fits the same model.
    fitted = terms.repartition(1).sortWithinPartitions("_id").mapInArrow(
        fit, "bias double, slots array<long>, weights array<double>, factors array<double>").first()
    if fitted is None:  # Spark starts no task for a table that it knows to be empty
        fitted = Row(bias=0.0, slots=[], weights=[], factors=[])

    def start():
        weights, used = np.zeros(SLOTS + 1), np.array(fitted.slots, np.int64)
        width = max(1, len(fitted.factors) // max(1, len(used)))
        factors = np.zeros((SLOTS + 1, width))
        weights[used] = fitted.weights
        factors[used] = np.array(fitted.factors).reshape(len(used), width)
        model = FactorizationMachine(fitted.bias, weights, factors)
        return lambda batch: {"score": model.score(as_bytes(batch.column(text)))}

    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")])
    return map_batches(source, start, {"score": "double"}, source.columns).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
