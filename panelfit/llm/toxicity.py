"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words; words that labelled texts show to be
telling weigh more.  A text's nearest labelled examples by exact cosine vote on it, each with its
cosine as weight, and a logistic curve fitted on held-back votes turns the vote into a
probability.  The examples lie in an inverted index.  A text's rarer words are looked up there;
for the common ones, which say little, each example and each block of examples has a bound.  Blocks, and
examples within them, whose bound stays below the nearest found so far are never scored in full.

Bounds: at most ``EXAMPLES`` labelled texts and ``CALIBRATION`` votes are used.  Word
frequencies are counted over all documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.tasks import map_batches
from panelfit.session import cut_lineage

EXAMPLES, CALIBRATION = 4096, 2048
#: How many examples vote, and how many share a block of the index.
NEIGHBOURS, BLOCK = 15, 128
#: Words in more than one of so many examples are common: kept as full columns, and bounded before they are scored.
COMMON = 8
#: Blocks that are scored in full at first, to have a floor for the others.
FIRST_BLOCKS = 8
#: A telling word is in more toxic examples than chance explains, by so many standard deviations, and in three at least.
TELLING, LEAST_TEXTS = 5.0, 3
#: How many times its TF-IDF a telling word weighs.
EMPHASIS = 3.0
#: Distinct words that a task gathers before it hands on their counts.
GATHERED = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


class BlockMaxIndex:
    """Unit vectors of labelled examples by word, in blocks of ``BLOCK``."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], words: int):
        # Similar examples side by side keep the blocks' bounds tight.
        order = sorted(range(len(ids)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), float(-vectors[i][1].max()), ids[i]))
        self.ids, self.labels = np.array([ids[i] for i in order], np.int64), np.array([labels[i] for i in order], np.float64)
        self.places = -(-len(order) // BLOCK) * BLOCK
        terms, weights = (np.concatenate([vectors[i][part] for i in order] or [np.zeros(0, kind)]) for part, kind in ((0, np.int32), (1, np.float32)))
        places = np.repeat(np.arange(len(order), dtype=np.int32), [len(vectors[i][0]) for i in order])
        common = np.flatnonzero(np.bincount(terms, minlength=words) * COMMON > len(order))
        # Columns of the common words; -1 for the others, which have postings.
        self.column = np.full(words, -1, np.int32)
        self.column[common] = np.arange(len(common))
        full = self.column[terms] >= 0
        self.common = np.zeros((self.places, len(common)), weights.dtype)
        self.common[places[full], self.column[terms[full]]] = weights[full]
        #: The length of each example's common part, a little more than less, and the greatest of each block.
        self.reach = np.sqrt((self.common.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-6)
        self.most = self.reach.reshape(-1, BLOCK).max(axis=1)
        by_term = np.flatnonzero(~full)
        by_term = by_term[np.argsort(terms[by_term], kind="stable")]
        self.starts = np.searchsorted(terms[by_term], np.arange(words + 1))
        self.posted, self.weights = places[by_term].astype(np.int64), weights[by_term].astype(np.float64)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(examples, cosines) of the ``k`` nearest with a word in common, nearest first, equal ones by id, for each text's (terms, weights)."""
        return [self._nearest(terms, weights, k) for terms, weights in texts]

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        full = self.column[terms] >= 0
        rare = self._posted(terms[~full], weights[~full])
        asked = np.zeros(self.common.shape[1], self.common.dtype)
        asked[self.column[terms[full]]] = weights[full]
        reach = float(np.sqrt((asked**2).sum())) * (1 + 1e-5)
        # Two common parts have at most the product of their lengths in common.
        bounds = rare.reshape(-1, BLOCK).max(axis=1) + reach * self.most
        first = np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]
        own = (first[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        scores = rare[own] + self.common[own] @ asked
        floor = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        bounds[first] = -1.0
        others = (np.flatnonzero(bounds >= max(floor, 0.0))[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        others = others[rare[others] + reach * self.reach[others] >= floor]
        own, scores = np.concatenate([own, others]), np.concatenate([scores, rare[others] + self.common[others] @ asked])
        shown = np.flatnonzero((scores > 0) & (scores >= floor) & (own < len(self.ids)))
        own, scores = own[shown], scores[shown]
        best = np.lexsort((self.ids[own], -scores))[:k]
        return own[best], scores[best]

    def _posted(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What a text's rarer words add to the cosine of each example."""
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        ends = sizes.cumsum()
        # The postings of all words in a row.
        at = np.arange(ends[-1] if len(ends) else 0) + (first - ends + sizes).repeat(sizes)
        return np.bincount(self.posted[at], weights.astype(np.float64).repeat(sizes) * self.weights[at], self.places)


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Coefficients of a lightly damped logistic regression, the constant last."""
    x, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
    return beta


def name_of(*arrays: np.ndarray) -> bytes:
    """A short name that only equal arrays share."""
    return hashlib.blake2b(b"".join(a.tobytes() for a in arrays), digest_size=16).digest()


class Voter:
    """Scores texts by the vote of their nearest examples.

    ``numbers`` has the words that an example shares with another document, ``weights`` what each
    weighs, ``telling`` whether it is telling.  A text's other words are in no example: they change
    its length, and so all its cosines by one factor, but neither their order nor the vote."""

    def __init__(self, index: BlockMaxIndex, numbers: dict[str, int], weights: np.ndarray, telling: np.ndarray, curve: np.ndarray):
        self.index, self.numbers, self.weights, self.telling, self.curve = index, numbers, weights, telling, curve
        self.seen: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def vectors(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        counted = [count_words(t, self.numbers)[:2] for t in texts]
        return [(terms, unit((1 + np.log(counts)) * self.weights[terms])) for terms, counts in counted]

    def vote(self, vectors: list[tuple[np.ndarray, np.ndarray]], owns: list[int] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """(vote, ids of the voters) for each text's (terms, weights).

        For calibration, ``owns`` names the example that each text is, which then does not vote.

        Copies of a text are looked up once."""
        if len(self.seen) > 50_000:
            self.seen.clear()
        keys = [name_of(*v) if len(v[0]) else b"" for v in vectors]
        new = {key: v for key, v in zip(keys, vectors) if key and key not in self.seen}
        self.seen.update(zip(new, self.index.nearest(list(new.values()), NEIGHBOURS + 1)))
        votes, voters = np.zeros(len(vectors)), [np.zeros(0, np.int64)] * len(vectors)
        for i, key in enumerate(keys):
            if key:
                found, cosines = self.seen[key]
                if owns:
                    others = self.index.ids[found] != owns[i]
                    found, cosines = found[others], cosines[others]
                found, cosines = found[:NEIGHBOURS], cosines[:NEIGHBOURS]
                votes[i] = cosines @ self.index.labels[found] / cosines.sum() if len(found) else 0.0
                voters[i] = self.index.ids[found]
        return votes, voters

    def score(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack([votes, np.ones(len(votes))]) @ self.curve, -30, 30)))


def unit(weights: np.ndarray, beside: float = 0.0) -> np.ndarray:
    """``weights`` over the length of the whole vector, whose other weights have the sum of squares ``beside``."""
    return (weights / (np.sqrt((weights**2).sum() + beside) or 1.0)).astype(np.float32)


def count_words(text: str | None, numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers of the text's words, ascending, how often each occurs, how often each word without a number occurs)."""
    words = Counter(LETTERS.findall((text or "").lower()))
    terms, counts = np.array([numbers.get(w, -1) for w in words], np.int32), np.array(list(words.values()), np.int32)
    order = np.argsort(terms)
    terms, counts = terms[order], counts[order]
    first = np.searchsorted(terms, 0)
    return terms[first:], counts[first:], counts[:first]


def shared_words(docs: DataFrame, picked: DataFrame) -> pa.Table:
    """(word, texts): in how many documents each word occurs that an example shares with another document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, shown = Counter(), set()

        def gathered() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64()), pa.array([w in shown for w in texts], pa.bool_())], names=["word", "texts", "shown"])

        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(LETTERS.findall((text or "").lower()))
                texts.update(words)
                if label is not None:
                    shown |= words
                if len(texts) > GATHERED:
                    yield gathered()
                    texts.clear(), shown.clear()
        yield gathered()

    marked = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left").select("text", "label")
    counts = map_batches(marked, count, "word string, texts long, shown boolean").groupBy("word").agg(F.sum("texts").alias("texts"), F.max("shown").alias("shown"))
    # As many rows as at most EXAMPLES texts have words.
    return counts.where("shown and texts > 1").select("word", "texts").toArrow().sort_by("word")


def telling_words(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], words: int) -> np.ndarray:
    """Whether each word sets the toxic examples apart; copies of a text are one example, toxic if any of them is."""
    distinct: dict[bytes, tuple[np.ndarray, int]] = {}
    for (terms, counts), label in zip(texts, labels):
        name = name_of(terms, counts)
        distinct[name] = terms, max(label, distinct.get(name, (terms, 0))[1])
    rate = sum(label for _, label in distinct.values()) / max(1, len(distinct))
    if not 0 < rate < 1:
        return np.zeros(words, bool)
    shown, toxic = np.zeros(words), np.zeros(words)
    for terms, label in distinct.values():
        shown[terms] += 1
        toxic[terms] += label
    return (toxic >= LEAST_TEXTS) & (toxic - rate * shown > TELLING * np.sqrt(shown * rate * (1 - rate)))


def fit_voter(docs: DataFrame, labels: DataFrame) -> Voter:
    """The voter that ``labels``, as in :func:`score_toxicity`, teach."""
    picked = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(EXAMPLES)
    # At most EXAMPLES rows of two numbers.
    picked = cut_lineage(picked.groupBy("doc_id").agg(F.max("label").cast("int").alias("label")))
    vocabulary = shared_words(docs, picked)
    numbers = {w: i for i, w in enumerate(vocabulary.column("word").to_pylist())}
    total = docs.count()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_words(t, numbers) for t in batch.column("text").to_pylist()]
            # Words without a number are in this document only.
            alone = [float(((1 + np.log(c)) ** 2).sum()) * np.log(1 + total) ** 2 for *_, c in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)), pa.array(alone, pa.float64())],
                names=["doc_id", "label", "terms", "counts", "alone"],
            )

    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = map_batches(examples, count, "doc_id long, label int, terms binary, counts binary, alone double").toArrow()  # at most EXAMPLES texts
    rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "terms", "counts")])
    ids, toxic, alone = (rows.column(c).to_pylist() for c in ("doc_id", "label", "alone"))
    texts = [tuple(np.frombuffer(x.as_buffer(), np.int32) for x in pair) for pair in zip(rows.column("terms"), rows.column("counts"))]
    telling = telling_words(texts, toxic, len(numbers))
    weights = np.log(1 + total / np.maximum(1, vocabulary.column("texts").to_numpy())) * np.where(telling, EMPHASIS, 1.0)
    vectors = [(terms, unit((1 + np.log(counts)) * weights[terms], beside)) for (terms, counts), beside in zip(texts, alone)]
    del rows, texts
    shown = [i for i, (terms, _) in enumerate(vectors) if len(terms)]
    index = BlockMaxIndex([ids[i] for i in shown], [toxic[i] for i in shown], [vectors[i] for i in shown], len(numbers))
    voter = Voter(index, numbers, weights, telling, np.array([0.0, -5.0]))
    if shown:
        tried = np.unique(np.linspace(0, len(vectors) - 1, CALIBRATION).astype(int)).tolist()
        voter.curve = fit_logistic(voter.vote([vectors[i] for i in tried], [ids[i] for i in tried])[0][:, None], np.array([toxic[i] for i in tried], float))
        voter.seen.clear()
    return voter


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted, neighbours, words) of every document.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null is no label) of the rows to learn
    from.  ``score`` is the probability of label 1, ``predicted`` is 1 from 0.5 on;
    ``neighbours`` are the examples that voted, nearest first, and ``words`` the telling words of the text.
    All texts that share no word with an example, null and empty ones too, have the same low
    score.  Equal texts have equal scores, whatever their ids.  Without any label 1 all scores are the same and below 0.5.  Repeated rows are scored each."""
    voter = fit_voter(docs, labels)
    words = {i: w for w, i in voter.numbers.items() if voter.telling[i]}

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = voter.vectors(batch.column("text").to_pylist())
            votes, voters = voter.vote(vectors)
            scores = voter.score(votes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(voters, pa.list_(pa.int64())), pa.array([[words[i] for i in t[voter.telling[t]].tolist()] for t, _ in vectors], pa.list_(pa.string()))],
                names=["doc_id", "score", "predicted", "neighbours", "words"],
            )

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int, neighbours array<long>, words array<string>")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`score_toxicity` predicts to be toxic, all columns as they were."""
    voter = fit_voter(docs, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, _ = voter.vote(voter.vectors(batch.column("text").to_pylist()))
            yield batch.filter(pa.array(voter.score(votes) < 0.5))

    return map_batches(docs, keep, docs.schema)
