"""Toxic spans and document scores from a linear-chain conditional random field.

Two hidden labels, clean and toxic, run along the words of a document. A word's
evidence is the strongest log-odds among its own form and its beginnings in the
documents labelled toxic; the chain learns how far to trust that evidence and how
labels follow each other. Forward-backward marginals give every word's
probability of being toxic. Words above one half are the offending spans. The
expected number of toxic words, their evidence and the highest marginal make up
the document's score, weighed by a logistic regression on the labels: one
doubtful word among many clean ones need not condemn a document.

Words without evidence all act alike, so the chain is only walked at the words
that have some; the stretches between them are powers of one 2 x 2 matrix.

Labels exist for documents only. For training, a word with evidence counts as
toxic in a toxic document and as clean in a clean one. Training reads at most
``MAX_LABELLED`` labelled documents, chosen by the hash of their id.

Null and empty texts score like texts without evidence. Repeated rows get equal scores.
Extra columns are kept by ``drop_toxic`` whatever their names. Labels that are
null or lack a document are ignored; without any toxic label every score is near 0.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import distinct, ranges, small_batches, split_words
from claimflow.session import materialize

MAX_LABELLED = 8000
THRESHOLD = 0.5
BEGINNINGS = (4, 5, 6, 7, 8)
MIN_LOG_ODDS = 1.5
# Log-likelihood ratio, in nats, from which a form's share of toxic documents is no accident.
MIN_SURPRISE = 12.0
SEGMENT = 32
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def word_forms(word: str) -> list[str]:
    """The word in lower case without signs around it, and its beginnings, marked by a dash."""
    word = word.lower().strip(string.punctuation)
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)] if word else []


@dataclass
class ToxicChain:
    """A trained chain: log-odds by word form, the emission weights and the transition scores."""

    evidence: dict[str, float]
    bias: float = -4.0
    trust: float = 1.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document_weights: np.ndarray = field(default_factory=lambda: np.array([-8.0, 0.0, 0.0, 0.0]))

    def document_scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document_weights[0] + features @ self.document_weights[1:], -30, 30)))

    def word_evidence(self, words: list[str]) -> np.ndarray:
        get = self.evidence.get
        return np.array([max((get(f, 0.0) for f in word_forms(w)), default=0.0) for w in words])

    def emissions(self, evidence: np.ndarray) -> np.ndarray:
        """Potentials of both labels; the clean one is 1."""
        return np.stack([np.ones_like(evidence), np.exp(np.minimum(self.bias + self.trust * evidence, 30))], axis=-1)

    def event_marginals(self, evidence: np.ndarray, gaps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Toxic marginal of each word with evidence.

        Documents are rows. ``gaps`` holds the plain words before each of its events and, after the last
        one, those to its end; ``lengths`` its number of events. Unused cells are ignored.
        """
        plain = np.exp(self.steps) * self.emissions(np.zeros(1))[0]  # step to a word without evidence
        powers = self._powers(plain)
        step, emitted = np.exp(self.steps), self.emissions(evidence)
        docs, most = evidence.shape
        every = np.arange(docs)
        # before[e]: weight of the labels of the word before event e's own step; starts are free.
        forward = np.empty((docs, most, 2))
        first = self.emissions(np.zeros(1))[0] @ powers[np.clip(gaps[:, 0] - 1, 0, len(powers) - 1)]
        state = np.where((gaps[:, 0] > 0)[:, None], first @ step, 1.0) * emitted[:, 0]
        forward[:, 0] = state / state.sum(axis=1, keepdims=True)
        for e in range(1, most):
            state = np.einsum("di,dij->dj", forward[:, e - 1], powers[np.minimum(gaps[:, e], len(powers) - 1)]) @ step
            state = state * emitted[:, e]
            forward[:, e] = state / state.sum(axis=1, keepdims=True)
        tail = powers[np.minimum(gaps[every, lengths], len(powers) - 1)].sum(axis=2)
        backward, marginals = tail, np.zeros((docs, most))
        for e in range(most - 1, -1, -1):
            last = lengths - 1 == e
            backward = np.where(last[:, None], tail, backward)
            joint = forward[:, e] * backward
            marginals[:, e] = joint[:, 1] / joint.sum(axis=1)
            if e:
                back = (emitted[:, e] * backward) @ step.T
                back = np.einsum("dij,dj->di", powers[np.minimum(gaps[:, e], len(powers) - 1)], back)
                backward = back / back.sum(axis=1, keepdims=True)
        return marginals

    @staticmethod
    def _powers(matrix: np.ndarray) -> np.ndarray:
        """Scaled powers 0, 1, ... of a matrix, up to where they no longer change."""
        powers = [np.eye(2)]
        while len(powers) < 4096:
            following = powers[-1] @ matrix
            following /= following.sum()
            if len(powers) > 1 and np.abs(following - powers[-1]).max() < 1e-15:
                break
            powers.append(following)
        return np.array(powers)


def form_counts(texts: DataFrame) -> DataFrame:
    """How many toxic and clean documents of ``text, toxic`` hold each word form."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, toxic = split_words(batch.column("text")), batch.column("toxic").to_numpy() > 0
            known: dict[str, int] = {}
            forms = [[known.setdefault(f, len(known)) for f in word_forms(w)] for w in words.distinct.to_pylist()]
            counts = np.array([len(f) for f in forms], np.int64)
            flat = np.fromiter((code for own in forms for code in own), np.int64, int(counts.sum()))
            # Every document's distinct words, then their distinct forms.
            doc, word = np.divmod(distinct(words.doc_of_word * len(forms) + words.codes), max(len(forms), 1))
            own = flat[ranges((np.cumsum(counts) - counts)[word], counts[word])]
            doc, form = np.divmod(distinct(np.repeat(doc, counts[word]) * len(known) + own), max(len(known), 1))
            t, c = (np.bincount(form[toxic[doc] == label], minlength=len(known)) for label in (True, False))
            yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(t), pa.array(c)],
                                             names=["form", "toxic", "clean"])

    return texts.mapInArrow(count, "form string, toxic long, clean long").groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_evidence(texts: DataFrame) -> dict[str, float]:
    """Log-odds of the word forms that are found in toxic documents beyond accident."""
    n_toxic, n_clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return {}
    t, c, share = F.col("toxic"), F.col("clean"), n_toxic / (n_toxic + n_clean)
    own_share = t / (t + c)
    surprise = (t * F.log(F.greatest(own_share, F.lit(1e-9)) / share)
                + c * F.log(F.greatest(1 - own_share, F.lit(1e-9)) / (1 - share)))
    odds = F.log((t + 0.5) / (n_toxic + 1)) - F.log((c + 0.5) / (n_clean + 1))
    found = form_counts(texts).where((own_share > share) & (surprise >= MIN_SURPRISE) & (odds >= MIN_LOG_ODDS)).select(
        "form", odds.alias("odds")).toArrow().to_pydict()
    return dict(zip(found["form"], found["odds"]))


def training_segments(texts: DataFrame, chain: ToxicChain) -> DataFrame:
    """Stretches of ``SEGMENT`` words as their ``evidence``, their document's label and how often they occur.

    All stretches without evidence are one row.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, toxic = split_words(batch.column("text")), batch.column("toxic").to_numpy()
            evidence, doc = chain.word_evidence(words.distinct.to_pylist())[words.codes], words.doc_of_word
            place = np.arange(len(doc)) - words.offsets[doc]
            most = int(place.max(initial=0)) // SEGMENT + 1
            segment, told = doc * most + place // SEGMENT, evidence > 0
            telling, row = np.unique(segment[told], return_inverse=True)
            segments = np.zeros((len(telling) + 1, SEGMENT))
            segments[row, place[told] % SEGMENT] = evidence[told]
            times = np.append(np.ones(len(telling), np.int64), len(distinct(segment)) - len(telling))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(segments), pa.list_(pa.float64())), pa.array(np.append(toxic[telling // most], 0), pa.int32()),
                 pa.array(times)], names=["evidence", "toxic", "times"])

    return texts.mapInArrow(cut, "evidence array<double>, toxic int, times long").groupBy("evidence", "toxic").agg(
        F.sum("times").alias("times"))


def document_features(texts: DataFrame, chain: ToxicChain) -> DataFrame:
    """What the chain says of every document of ``text, toxic``, with its label."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features = mark_batch(chain, batch.column("text"))[0]
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())), batch.column("toxic")],
                                             names=["features", "toxic"])

    return texts.mapInArrow(mark, "features array<double>, toxic int")


def train_chain(texts: DataFrame, rounds: int = 100) -> ToxicChain:
    """Fit the chain's weights to labelled documents (``text, toxic``) by ascent on the penalised log-likelihood.

    Texts are read by the tasks; only word forms that tell, stretches with evidence and features come back.
    """
    chain = ToxicChain(learn_evidence(texts))
    if not chain.evidence:
        return chain
    found = training_segments(texts, chain).toArrow()
    x = found["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, SEGMENT)
    y = ((x > 0) & (found["toxic"].to_numpy() > 0)[:, None]).astype(np.int64)
    weight = found["times"].to_numpy() / found["times"].to_numpy().sum()
    theta, slope, square = np.array([-4.0, 1.0, 0.0, 0.0, 0.0]), np.zeros(5), np.zeros(5)
    for n in range(1, rounds + 1):
        gradient = _gradient(theta, x, y, weight) - 1e-4 * theta
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.2 * (slope / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    chain.bias, chain.trust = float(theta[0]), float(theta[1])
    chain.steps = np.array([[0.0, theta[2]], [theta[3], theta[4]]])
    marked = document_features(texts, chain).toArrow()
    features = marked["features"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    chain.document_weights = _logistic_weights(features, marked["toxic"].to_numpy().astype(float))
    return chain


def _logistic_weights(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the first weight is the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge, weights = 0.1 * np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
    return weights


def _gradient(theta: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Observed minus expected features: toxic words, their evidence, and the three steps that touch a toxic word."""
    step = np.exp(np.array([[0.0, theta[2]], [theta[3], theta[4]]]))
    emitted = np.stack([np.ones_like(x), np.exp(np.minimum(theta[0] + theta[1] * x, 30))], axis=-1)
    n, length = x.shape
    forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
    forward[:, 0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
    for i in range(1, length):
        state = forward[:, i - 1] @ step * emitted[:, i]
        forward[:, i] = state / state.sum(axis=1, keepdims=True)
    for i in range(length - 2, -1, -1):
        state = (emitted[:, i + 1] * backward[:, i + 1]) @ step.T
        backward[:, i] = state / state.sum(axis=1, keepdims=True)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * step * (emitted * backward)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    expected = np.stack([single[..., 1].sum(1), (single[..., 1] * x).sum(1), *(
        pairs[:, :, a, b].sum(1) for a, b in ((0, 1), (1, 0), (1, 1)))], axis=1)
    observed = np.stack([y.sum(1), (y * x).sum(1), *(
        ((y[:, :-1] == a) & (y[:, 1:] == b)).sum(1) for a, b in ((0, 1), (1, 0), (1, 1)))], axis=1)
    return weight @ (observed - expected)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicChain:
    """Train on at most ``max_labelled`` of the labelled documents (``labels``: doc_id, toxic)."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # At most max_labelled rows of two numbers, so the sample is broadcast and the texts are not shuffled.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic"))
    return train_chain(materialize(texts, "labelled-texts"))


def mark_batch(chain: ToxicChain, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """What the score is made of, and the toxic character spans, of every text.

    The features are the highest marginal and, as log(1 + x), the sums of marginals and of evidence weighed by them.
    """
    words = split_words(texts)
    evidence = chain.word_evidence(words.distinct.to_pylist())[words.codes] if chain.evidence else np.zeros(len(words.codes))
    at = np.flatnonzero(evidence > 0)
    docs, lengths = np.unique(words.doc_of_word[at], return_counts=True)
    features, spans = np.zeros((len(texts), 3)), [[] for _ in range(len(texts))]
    ends = np.cumsum(lengths)
    # Documents with like numbers of events are walked together.
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(np.log2(lengths[order] + 1).astype(int))) + 1):
        if not len(group):
            continue
        most = int(lengths[group].max())
        cells = np.minimum(np.arange(most), lengths[group][:, None] - 1)
        events = at[(ends - lengths)[group][:, None] + cells]
        begin, end = words.offsets[docs[group]], words.offsets[docs[group] + 1]
        gaps = np.zeros((len(group), most + 1), np.int64)
        gaps[:, 0] = events[:, 0] - begin
        gaps[:, 1:most] = np.maximum(np.diff(events, axis=1) - 1, 0)
        gaps[np.arange(len(group)), lengths[group]] = end - events[:, -1] - 1
        marginals = chain.event_marginals(evidence[events], gaps, lengths[group])
        marginals[np.arange(most) >= lengths[group][:, None]] = 0
        features[docs[group]] = np.stack([marginals.max(axis=1), np.log1p(marginals.sum(axis=1)),
                                          np.log1p((marginals * evidence[events]).sum(axis=1))], axis=1)
        for row in np.flatnonzero(marginals.max(axis=1) >= THRESHOLD):
            doc = int(docs[group[row]])
            toxic = set((events[row][marginals[row] >= THRESHOLD] - begin[row]).tolist())
            spans[doc] = [{"start": m.start(), "end": m.end()}
                          for n, m in enumerate(WORD.finditer(texts[doc].as_py())) if n in toxic]
    return features, spans


def score_toxicity(docs: DataFrame, chain: ToxicChain) -> DataFrame:
    """Per row of ``docs``: doc_id, ``score`` (0 to 1) and ``spans`` of toxic words, in characters."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # the forms of a bounded sample

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features, spans = mark_batch(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.document_scores(features)), pa.array(spans, SPAN_TYPE)], names=["doc_id", "score", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def toxic_text(chain: ToxicChain, docs: DataFrame, text: str = "text") -> Column:
    """Whether a text scores as toxic, as a column expression for filters."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("boolean")
    def is_toxic(texts):
        import pandas as pd

        parts = [shared.value.document_scores(mark_batch(shared.value, b.column("text"))[0])
                 for b in small_batches([pa.record_batch([pa.array(texts, pa.string())], names=["text"])])]
        return pd.Series(np.concatenate(parts) >= THRESHOLD if parts else np.empty(0, bool))

    return is_toxic(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(docs: DataFrame, chain: ToxicChain) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic."""
    return docs.where(~toxic_text(chain, docs))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of their id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a chain trained on the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    chain = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
