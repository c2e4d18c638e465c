"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored

# Terms are whole words and the beginnings of words, so inflected forms share some.
BEGINNINGS = (4, 5, 6)
STRIPPED = ".,;:!?\"'()[]{}*#$%&|<>-_"
TERM_SPACE = 1 << 22
REMEMBERED = 1 << 17
PENALTY = 0.01  # on large weights and factors, so that terms that tell nothing stay near zero


class Terms(dict):
    """Maps a word to the hashes of its terms, or of those among ``wanted``."""

    def __init__(self, wanted: dict[int, int] | None = None):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        bare = word.strip(STRIPPED)
        terms = {bare + "$", *(bare[:n] for n in BEGINNINGS if len(bare) >= n)}
        hashes = {xxhash.xxh3_64_intdigest(t.encode()) % TERM_SPACE for t in terms}
        if self.wanted is not None:
            hashes = {self.wanted[h] for h in hashes if h in self.wanted}
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = tuple(hashes)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The different terms of a whole text."""
        words = set((text or "").lower().split())
        return np.fromiter(set(chain.from_iterable(map(self.__getitem__, words))), np.int64)


@dataclass
class FactorizationMachine:
    """Weights of terms and factors whose products weigh pairs of terms; ``index`` places hashes in both."""

    index: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def table(self) -> np.ndarray:
        """For every term its factors, and its weight less half their squares: a text needs the sum of its rows only."""
        return np.column_stack([self.factors, self.weights - (self.factors**2).sum(axis=1) / 2])

    def score(self, sums: np.ndarray) -> float:
        """The probability that a text is toxic whose terms' rows of :meth:`table` have these ``sums``."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + sums[-1] + sums[:-1] @ sums[:-1] / 2, -30, 30))))


def choose_terms(pos: np.ndarray, neg: np.ndarray, n_pos: int, n_neg: int, least_share: float = 0.05) -> np.ndarray:
    """The hashes of the terms to learn: those in at least ``least_share`` of all texts, and those that tell by themselves.

    ``pos`` and ``neg`` have for every hash the number of texts with it, of ``n_pos`` toxic and ``n_neg`` other ones.
    A term as common under both labels may still be half of a telling pair, so common ones are kept whatever they
    tell, but for those that nearly all texts hold. Rarer ones have too few pairs to learn from and are kept if their
    frequency differs between the labels.
    """
    n_pos, n_neg, texts = max(n_pos, 1), max(n_neg, 1), pos + neg
    share = (texts + 1) / (n_pos + n_neg + 2)
    z = np.abs(pos / n_pos - neg / n_neg) / np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_neg))
    least, most = least_share * (n_pos + n_neg), (1 - least_share) * (n_pos + n_neg)
    return np.flatnonzero((texts >= 3) & ((z > 3) | (texts >= least) & (texts <= most)))


def term_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """In how many toxic and other texts every term occurs, and how many of both there are.

    Whole texts count, and there are at most ``TERM_SPACE`` sums, whatever their length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts themselves.
        terms, counts = Terms(), np.zeros((2, TERM_SPACE + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                counts[int(toxic.as_py() == 1), np.r_[terms.of(text.as_py()), TERM_SPACE]] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"term": pa.array(found), "neg": pa.array(counts[0, found]), "pos": pa.array(counts[1, found])})

    sums = texts.mapInArrow(scan, "term long, neg long, pos long").groupBy("term").agg(F.sum("neg"), F.sum("pos")).toArrow()
    counts = np.zeros((2, TERM_SPACE + 1), np.int64)
    counts[:, sums[0].to_numpy()] = sums[1].to_numpy(), sums[2].to_numpy()
    return counts[1, :-1], counts[0, :-1], int(counts[1, -1]), int(counts[0, -1])


def fit(
    active: list[np.ndarray], toxic: np.ndarray, chosen: np.ndarray, rank: int = 4, passes: int = 20, seed: int = 7
) -> FactorizationMachine:
    """A machine fitted to texts, given as places of their terms in ``chosen``, and their labels.

    Stochastic gradient steps adapt to each weight (Adagrad). Without rows of both labels the score is the same for
    every text.
    """
    index = {int(h): i for i, h in enumerate(chosen)}
    random = np.random.default_rng(seed)
    mean = (toxic.sum() + 1) / (len(toxic) + 2)
    bias, weights = float(np.log(mean / (1 - mean))), np.zeros(len(chosen))
    factors = random.normal(0, 0.01, (len(chosen), rank))
    sums = [1e-6, np.full(len(chosen), 1e-6), np.full((len(chosen), rank), 1e-6)]
    machine = FactorizationMachine(index, bias, weights, factors)
    for _ in range(passes):
        for i in random.permutation(len(active)):
            a = active[i]
            own = factors[a]
            total = own.sum(axis=0)
            error = machine.score(np.append(total, weights[a].sum() - (own * own).sum() / 2)) - toxic[i]
            sums[0] += error**2
            machine.bias -= 0.1 * error / np.sqrt(sums[0])
            if len(a):
                step = error + PENALTY * weights[a]
                sums[1][a] += step**2
                weights[a] -= 0.1 * step / np.sqrt(sums[1][a])
                step = error * (total - own) + PENALTY * own
                sums[2][a] += step**2
                factors[a] -= 0.02 * step / np.sqrt(sums[2][a])
    return machine


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> FactorizationMachine:
    """A machine learned from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``most_rows`` labelled rows are used, those with the smallest hash
    of their id. The terms are chosen by counts over the whole texts, and only
    those reach the driver, so that is bounded at every size of the input.
    A document with several labels is toxic if one of them says so; repeated
    documents are each a sample of their own.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    terms = choose_terms(*term_counts(texts))
    places = {int(h): i for i, h in enumerate(terms)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen_terms = Terms(places)
        for batch in batches:
            found = [np.sort(chosen_terms.of(t.as_py())).astype(np.int32) for t in batch.column("text")]
            toxic = batch.column("toxic").cast(pa.int32())
            yield pa.record_batch({"toxic": toxic, "terms": pa.array([f.tobytes() for f in found], pa.binary())})

    rows = texts.mapInArrow(scan, "toxic int, terms binary").toArrow()
    # A fixed order makes equal inputs give equal machines.
    rows = sorted(zip(rows["terms"].to_pylist(), rows["toxic"].to_pylist()))[:most_rows]
    return fit([np.frombuffer(t, np.int32) for t, _ in rows], np.array([y == 1 for _, y in rows], bool), terms)


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is toxic.

    Null and empty texts have no terms and get the score of the bias alone. A column named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, table = Terms(machine.index), machine.table()
        for texts in batches:
            yield pd.Series([machine.score(table[terms.of(t)].sum(axis=0)) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least_score``, with their columns as they are."""
    scored = toxicity_scores(docs.select(F.struct("*").alias("row"), "text"), machine)
    return scored.where(F.col("score") < least_score).select("row.*")
