"""Find toxic passages with a linear-chain conditional random field and score documents.

Words and word beginnings that labelled toxic documents use far more often than
clean ones give a token its evidence.  A two-tag chain (clean, toxic) is fitted to
labelled tokens: those with evidence in toxic documents are toxic, all others clean.
Forward-backward marginals then tag the tokens of any text, and their sum and maximum
give the document's score.

Tokens without evidence share one transfer matrix, so a run of them is one matrix
power, and only tokens with evidence are visited one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.shared import prepare_workers, saved, text_words

#: Lengths of the word beginnings used as features besides the word itself.
BEGINNINGS = (4, 5, 6)
#: Labelled documents of each class that the word evidence is counted over, and that the chain is fitted to.
EVIDENCE_DOCS, CHAIN_DOCS = 8_000, 500
#: Words in a passage that the chain is fitted to.
PASSAGE = 256
#: Evidence from which a word or beginning is a feature, and marks tokens of toxic documents as toxic.
STRONG = 1.0
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-"


def _features(words):
    """Lower-case words without punctuation at their edges, and their beginnings marked by ``~``."""
    bare = F.filter(F.transform(words, lambda w: F.btrim(F.lower(w), F.lit(EDGES))), lambda w: w != "")
    bare = F.array_distinct(bare)
    starts = [
        F.transform(F.filter(bare, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("~")))
        for n in BEGINNINGS
    ]
    return F.array_distinct(F.concat(bare, *starts))


class Evidence(dict):
    """Evidence of words as they stand in a text, remembered word by word up to a bound."""

    def __init__(self, weights: dict[str, float], remembered: int = 1_000_000):
        super().__init__()
        self.weights, self.remembered = weights, remembered

    def __missing__(self, word: str) -> float:
        bare = word.lower().strip(EDGES)
        found = [self.weights.get(bare, 0.0)]
        found += [self.weights.get(bare[:n] + "~", 0.0) for n in BEGINNINGS if len(bare) > n]
        if len(self) >= self.remembered:
            self.clear()
        self[word] = value = max(found)
        return value


class Labelled:
    """Marked tokens of many documents as padded tables, the most marks first."""

    def __init__(self, sample: list[tuple[np.ndarray, np.ndarray, int, np.ndarray]]):
        self.sample = sorted(sample, key=lambda s: -len(s[0]))
        self.marks = np.array([len(s[0]) for s in self.sample])
        self.tokens = np.array([s[2] for s in self.sample], float)
        widest = int(self.marks.max(initial=0))
        self.gaps = np.zeros((len(sample), widest + 1), np.int64)
        self.evidence = np.zeros((len(sample), widest))
        for row, (places, evidence, tokens, _) in enumerate(self.sample):
            self.gaps[row, : len(places) + 1] = np.diff([-1, *places, tokens]) - 1
            self.evidence[row, : len(places)] = evidence


@dataclass
class Chain:
    """Weights of the chain: evidence, a token's bias, and entering, leaving and staying toxic."""

    evidence: float = 1.0
    bias: float = -1.0
    enter: float = -2.0
    leave: float = 0.0
    stay: float = 0.0

    def __post_init__(self):
        self.moves = np.exp([[0.0, self.enter], [self.leave, self.stay]])
        plain = self.moves * [1.0, np.exp(self.bias)]
        values, vectors = np.linalg.eig(plain)
        self.scale = values.max()
        self.values, self.vectors, self.back = values / self.scale, vectors, np.linalg.inv(vectors)

    def runs(self, lengths: np.ndarray) -> np.ndarray:
        """Transfer matrices of runs of tokens without evidence, without their common scale."""
        powers = self.values[None, :] ** np.asarray(lengths)[:, None]
        return (self.vectors[None] * powers[:, None, :]) @ self.back

    def marginals(self, places: np.ndarray, evidence: np.ndarray, tokens: int) -> np.ndarray:
        """Probability of the toxic tag at each token with evidence."""
        gaps = self.runs(np.diff([-1, *places, tokens]) - 1)
        lift = np.exp(np.minimum(self.evidence * evidence + self.bias, 50.0))
        steps = [gap @ self.moves * [1.0, up] for gap, up in zip(gaps[:-1], lift)]
        forward, ahead = np.array([1.0, 0.0]), []
        for step in steps:
            forward = forward @ step
            ahead.append(forward := forward / forward.sum())
        backward = gaps[-1] @ np.ones(2)
        found = np.empty(len(places))
        for i in range(len(places) - 1, -1, -1):
            both = ahead[i] * backward
            found[i] = both[1] / both.sum()
            backward = steps[i] @ backward
            backward /= backward.sum()
        return found

    def log_sums(self, docs: Labelled) -> np.ndarray:
        """Log partition sums of many documents at once, those with the most evidence first."""
        gaps = self.runs(docs.gaps.ravel()).reshape(*docs.gaps.shape, 2, 2)
        lift = np.exp(np.minimum(self.evidence * docs.evidence + self.bias, 50.0))
        forward = np.tile([1.0, 0.0], (len(gaps), 1))
        sums = (docs.tokens - docs.marks) * np.log(self.scale)
        for i in range(docs.evidence.shape[1]):
            n = int((docs.marks > i).sum())
            step = (forward[:n, None, :] @ gaps[:n, i])[:, 0] @ self.moves
            step[:, 1] *= lift[:n, i]
            total = step.sum(1)
            sums[:n] += np.log(total)
            forward[:n] = step / total[:, None]
        last = gaps[np.arange(len(gaps)), docs.marks].sum(2)
        return sums + np.log((forward * last).sum(1))

    def path_score(self, places: np.ndarray, evidence: np.ndarray, tokens: int, toxic: np.ndarray) -> float:
        """Score of the labelled tags; tokens without evidence are clean."""
        at, lift = places[toxic], np.minimum(self.evidence * evidence[toxic] + self.bias, 50.0)
        stays = int((np.diff(at) == 1).sum())
        entered = len(at) - stays
        left = entered - int(len(at) > 0 and at[-1] == tokens - 1)  # nothing follows the last token
        return float(lift.sum() + entered * self.enter + left * self.leave + stays * self.stay)


@dataclass
class ToxicityModel:
    """Evidence weights, the fitted chain and the weights of the document score."""

    weights: dict[str, float]
    chain: Chain
    score: tuple[float, float, float]

    def document(self, found: np.ndarray) -> float:
        bias, total, most = self.score
        x = bias + total * np.log1p(found.sum()) + most * found.max(initial=0.0)
        return float(1 / (1 + np.exp(-x)))


def _marked(words: list[str], evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    values = np.fromiter(map(evidence.__getitem__, words), np.float64, len(words))
    places = np.flatnonzero(values)
    return places, values[places]


def _fit_chain(sample: list[tuple], shares: np.ndarray) -> Chain:
    """Gradient ascent on the penalised log-likelihood of the labelled tokens, passages weighted by ``shares``."""
    order = sorted(range(len(sample)), key=lambda i: -len(sample[i][0]))
    docs, shares = Labelled([sample[i] for i in order]), shares[order]

    def loss(x: np.ndarray) -> float:
        chain = Chain(*x)
        total = shares @ chain.log_sums(docs)
        total -= sum(w * chain.path_score(p, e, n, t) for w, (p, e, n, t) in zip(shares, docs.sample) if t.any())
        return total / shares.sum() + 0.005 * float(x @ x)

    x, rate = np.array([1.0, -1.0, -2.0, 0.0, 0.0]), 1.0
    now = loss(x)
    for _ in range(12):
        slope = np.array([(loss(x + 1e-4 * d) - now) / 1e-4 for d in np.eye(5)])
        while rate > 1e-4 and (new := loss(x - rate * slope)) >= now:
            rate /= 2
        if rate <= 1e-4:
            break
        x, now, rate = x - rate * slope, new, rate * 2
    return Chain(*x)


def _fit_score(found: list[np.ndarray], toxic: np.ndarray, shares: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the sum and maximum of the marginals, documents weighted by ``shares``."""
    x = np.array([[1.0, np.log1p(f.sum()), f.max(initial=0.0)] for f in found])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (shares * p * (1 - p))) @ x + 0.05 * np.eye(3), x.T @ (shares * (p - toxic)) + 0.05 * w)
    return tuple(float(v) for v in w)


def fit_toxicity(labelled: DataFrame, evidence_docs: int = EVIDENCE_DOCS, chain_docs: int = CHAIN_DOCS) -> ToxicityModel:
    """Fit to rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows without a label are left out.

    Evidence is counted over about ``evidence_docs`` documents of each class, copies once,
    and the chain fitted to about ``chain_docs`` of each, chosen by a hash of their id and
    weighted back to the classes' true shares.  Without toxic or without clean rows the
    model scores every text near the share of toxic rows.
    """
    rows = labelled.filter("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, bad = counts.get(0, 0), counts.get(1, 0)
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000_000))
    part = lambda n, size: F.lit(int(1_000_000_000 * min(1.0, n / max(1, size))))
    take = lambda n: place < F.when(F.col("toxic") == 1, part(n, bad)).otherwise(part(n, clean))
    ids = rows.filter(take(max(evidence_docs, chain_docs))).select(F.col("doc_id").alias("drawn_id")).distinct()
    # a short list of ids reaches the texts before any other join moves them
    rows = rows.join(F.broadcast(saved(ids, "drawn")), F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")
    known = saved(
        rows.filter(take(evidence_docs))
        .withColumn("copy", F.xxhash64("text"))
        .dropDuplicates(["toxic", "copy"])  # copies of a document count once
        .select("toxic", _features(text_words(F.col("text"))).alias("features")),
        "evidence",
    )
    distinct = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    per_class = (
        known.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
        .filter("bad > 1")
    )
    ratio = F.log((F.col("bad") + 0.5) / (distinct.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (distinct.get(0, 0) + 1))
    doubt = 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = per_class.select("feature", (ratio - doubt).alias("weight")).filter(F.col("weight") >= STRONG)
    weights = {r["feature"]: r["weight"] for r in best.collect()}  # bounded by the documents drawn

    evidence, passages, whole, labels, parts = Evidence(weights), [], [], [], []
    for row in rows.filter(take(chain_docs)).toLocalIterator():
        words = (row["text"] or "").split()
        whole.append((*_marked(words, evidence), len(words)))
        labels.append(row["toxic"])
        parts.append(-(-len(words) // PASSAGE))
        for at in range(0, len(words), PASSAGE):
            part = words[at : at + PASSAGE]
            places, values = _marked(part, evidence)
            passages.append((places, values, len(part), np.full(len(places), row["toxic"] == 1)))
    if not passages:
        return ToxicityModel(weights, Chain(), (-3.0, 0.0, 0.0))
    toxic = np.array(labels, float)
    drawn = np.where(toxic == 1, toxic.sum(), len(toxic) - toxic.sum())
    shares = np.where(toxic == 1, bad, clean) / drawn
    shares *= len(shares) / shares.sum()
    chain = _fit_chain(passages, np.repeat(shares, parts))
    found = [chain.marginals(*doc) for doc in whole]
    return ToxicityModel(weights, chain, _fit_score(found, toxic, shares))


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: a text's ``score`` and its toxic ``spans`` (start, end, probability)."""
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
    result = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        evidence = Evidence(model.weights)
        for batch in batches:
            found = [_score_text(text.as_py() or "", model, evidence) for text in batch]
            yield pa.array([{"score": score, "spans": spans} for score, spans in found], result)

    return F.arrow_udf(scored, "score double, spans array<struct<start:int,end:int,probability:double>>")


def _score_text(text: str, model: ToxicityModel, evidence: Evidence) -> tuple[float, list[dict]]:
    words = text.split()
    places, values = _marked(words, evidence)
    found = model.chain.marginals(places, values, len(words)) if len(places) else np.empty(0)
    toxic = dict(zip(places[found >= 0.5].tolist(), found[found >= 0.5].tolist()))
    at = enumerate(re.finditer(r"\S+", text)) if toxic else ()
    return model.document(found), [
        {"start": m.start(), "end": m.end(), "probability": toxic[i]} for i, m in at if i in toxic
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``spans`` (start, end, probability) of toxic words.

    Scores whole texts.  Null, empty and blank texts get the score of a text without
    evidence; null and repeated ids are kept; further columns are ignored.
    """
    prepare_workers(docs)
    toxicity = toxicity_of(docs.sparkSession, model)
    rows = docs.select(F.col("doc_id").cast("long"), toxicity(F.col("text").cast("string")).alias("found"))
    return rows.select("doc_id", "found.score", "found.spans")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Each row is judged by its own text where it lies, so null and repeated ids need no care.
    """
    prepare_workers(docs)
    toxicity = toxicity_of(docs.sparkSession, model)
    return docs.filter(toxicity(F.col("text").cast("string"))["score"] < threshold)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out fifth: those whose id's checksum isn't divisible by five."""
    known = labels.select(F.col("doc_id"), "toxic").filter(~held_out("doc_id"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(column: str):
    """Whether a document belongs to the held-out fifth."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0
