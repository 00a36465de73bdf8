"""Toxicity by weak supervision: many weak voters, a label model, and a linear classifier.

Voters are a lexicon of insults, two text patterns, and word stems that turn up
mostly in texts labelled toxic. A generative label model estimates how often
each voter fires on toxic and on other texts and how strongly voters repeat each
other, and gives every training text a posterior label, which also corrects some
wrong labels. A linear classifier on the voters learns from these posteriors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import rolling, slice_hashes, split_words, take_slices, text_slices

#: Insults that count wherever a word begins with them.
LEXICON = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "worthless", "pathetic", "disgusting", "dumb", "vermin", "filth", "imbecile",
)
#: Patterns over the whole text: shouting, and letters masked by asterisks.
PATTERNS = (re.compile(rb"!!"), re.compile(rb"[A-Za-z]\*{2,}[A-Za-z]"))
STEM_LENGTHS = (4, 5, 6)
TRAINING_ROWS = 60_000
LEARNED_STEMS = 100
#: Correlation within a class from which two voters count as repeating each other.
DEPENDENT = 0.2
#: Assumed share of other and of toxic texts that are labelled toxic.
LABELLED_TOXIC = (0.01, 0.95)


@dataclass
class Voters:
    """The stems that vote, and the weights of the classifier: one each, one for each pattern, and a constant."""

    stems: list[bytes]
    weights: np.ndarray | None = None

    def table(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sorted hashes of the stems and their numbers, by length."""
        out = {}
        for n in {len(s) for s in self.stems}:
            ids = np.array([k for k, s in enumerate(self.stems) if len(s) == n])
            buffer = np.frombuffer(b"".join(self.stems[k] for k in ids), np.uint8)
            ends = np.arange(1, len(ids) + 1) * n
            hashes = slice_hashes(rolling(buffer), ends - n, ends)
            order = np.argsort(hashes)
            out[n] = hashes[order], ids[order]
        return out

    def votes(self, table: dict, texts: list[bytes]) -> np.ndarray:
        """Which voters (columns) fire on which texts (rows); the last column is always 1."""
        words = split_words(texts)
        prefix, size, owner = rolling(words.buffer), words.ends - words.starts, words.owner
        out = np.zeros((len(texts), len(self.stems) + len(PATTERNS) + 1), np.float32)
        for n, (hashes, ids) in table.items():
            long = np.flatnonzero(size >= n)
            found = slice_hashes(prefix, words.starts[long], words.starts[long] + n)
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[at] == found
            out[owner[long[hit]], ids[at[hit]]] = 1
        for k, pattern in enumerate(PATTERNS):
            out[:, len(self.stems) + k] = [pattern.search(t) is not None for t in texts]
        out[:, -1] = 1
        return out


def _stem_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word stem occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            words = split_words(texts)
            toxic = part.column("toxic").to_numpy()
            prefix, size, owner = rolling(words.buffer), words.ends - words.starts, words.owner
            for n in STEM_LENGTHS:
                long = np.flatnonzero(size >= n)
                hashes = slice_hashes(prefix, words.starts[long], words.starts[long] + n)
                _, once = np.unique(hashes + owner[long].astype(np.uint64), return_index=True)
                keys, at, back = np.unique(hashes[once], return_index=True, return_inverse=True)
                n_toxic = np.bincount(back, toxic[owner[long[once]]], len(keys)).astype(np.int64)
                starts = words.starts[long[once[at]]]
                yield pa.record_batch(
                    {"stem": take_slices(words.buffer, starts, starts + n), "n": np.bincount(back, minlength=len(keys)), "toxic": n_toxic}
                )

    found = rows.mapInArrow(run, "stem binary, n long, toxic long")
    return found.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def learn_stems(rows: DataFrame, most: int = LEARNED_STEMS) -> list[bytes]:
    """Stems whose presence tells most about ``toxic``, at least three times as frequent in toxic texts."""
    texts, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return []
    counts = _stem_counts(rows).where((F.col("toxic") >= 3) & (F.col("toxic") * (texts - toxic) >= 3 * (F.col("n") - F.col("toxic")) * toxic))
    rate = (F.col("toxic") + 0.5) / (F.col("n") + 1)
    gain = F.col("toxic") * F.log(rate / (toxic / texts))
    chosen: list[bytes] = []
    for (stem,) in counts.orderBy(gain.desc(), F.length("stem"), "stem").limit(20 * most).select("stem").collect():
        stem = bytes(stem)
        if len(chosen) < most and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from its votes and its possibly wrong label.

    Expectation maximisation over how often each voter fires on toxic and on
    other texts; a voter that does not fire abstains. The label is a voter of
    fixed accuracy, which keeps the two classes what the labels mean. Voters
    that agree beyond what the class explains share their weight, in proportion
    to their correlations within the classes.
    """
    seen = votes.astype(float)
    marked = np.where(labels == 1, np.log(LABELLED_TOXIC[1] / LABELLED_TOXIC[0]), np.log((1 - LABELLED_TOXIC[1]) / (1 - LABELLED_TOXIC[0])))
    belief = np.where(labels == 1, 0.9, 0.1)
    for _ in range(rounds):
        rates = [(seen.T @ b + 0.5) / (b.sum() + 1) for b in (1 - belief, belief)]
        spread = np.zeros((seen.shape[1], seen.shape[1]))
        for b, rate in zip((1 - belief, belief), rates):
            spread += ((seen - rate) * b[:, None]).T @ (seen - rate)
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        alike = spread / np.outer(scale, scale)
        share = 1 / np.maximum(np.where(alike > DEPENDENT, alike, 0).sum(axis=1), 1)
        prior = np.log((belief.sum() + 0.5) / ((1 - belief).sum() + 0.5))
        logit = prior + marked + seen @ (np.log(rates[1] / rates[0]) * share)
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method, with a ridge penalty on all but the constant."""
    x, weights = features.astype(float), np.zeros(features.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (target - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Voters:
    """Learn voters and classifier from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    At most about ``most_rows`` labelled rows are used, drawn by a hash of the
    id. Without labels of both kinds, the lexicon alone decides.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The drawn labels are few by the limit above, so the texts need not be shuffled.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic"), "labelled")
    lexicon = [w.encode() for w in LEXICON]
    voters = Voters([*lexicon, *[s for s in learn_stems(rows) if not any(w.startswith(s) or s.startswith(w) for w in lexicon)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = voters.table()
        for part, texts in text_slices(batches):
            packed = np.packbits(voters.votes(table, texts).astype(bool), axis=1)
            yield pa.record_batch({"votes": pa.array([r.tobytes() for r in packed], pa.binary()), "toxic": part.column("toxic")})

    patterns = rows.mapInArrow(run, "votes binary, toxic int").toArrow()
    width = len(voters.stems) + len(PATTERNS) + 1
    known = patterns["toxic"].to_numpy().astype(float)
    if 0 < known.sum() < len(known):
        votes = np.unpackbits(np.frombuffer(b"".join(patterns["votes"].to_pylist()), np.uint8).reshape(len(known), -1), axis=1)[:, :width]
        voters.weights = fit_linear(votes, posterior_labels(votes[:, :-1], known))
    else:
        voters.weights = np.concatenate([np.full(len(lexicon), 3.0), np.zeros(len(PATTERNS)), [-2.0]])
    return voters


def score_toxicity(docs: DataFrame, voters: Voters) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted`` (1 from 0.5 on).

    NULL and empty texts get the score of a text on which no voter fires.
    Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = voters.table()
        for part, texts in text_slices(batches):
            score = 1 / (1 + np.exp(-np.clip(voters.votes(table, texts) @ voters.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(score.astype(float)), pa.array((score >= 0.5).astype(np.int32))], [*kept, "score", "predicted"]
            )

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType.fromDDL("score double, predicted int")]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = read_corpus(spark, source_dir, "labels")
    voters = train_toxicity(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, voters).drop("text")
