"""Language identification with character language models.

For each language, an interpolated Kneser-Ney model gives the probability of a
letter after the letters before it in its word.  A text is assigned to the
language whose model has the lowest cross-entropy per letter.  It is rejected
if even that model predicts it worse than practically any text it was
calibrated on, or if there is nothing to judge.

The models are stored together: for each context length, a sorted array of
hashes of letter groups, and beside it each language's log-probability of the
group's last letter.  Words are scored once and remembered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.common import free_name, made_once, stored

UNKNOWN = "und"
#: Letters in a group: the one predicted and those before it.
ORDER = 5
#: Different labelled texts that a model is fitted on at most, for each language and on average, chosen by a hash.
TRAINING_TEXTS = 4_000
_DISCOUNT = 0.75
_REMEMBERED = 250_000
_WORD = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case; numerals such as ``½`` are no letters."""
    words = _WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for word in words for c in [*word, " "]).split()


class Models(NamedTuple):
    """``hashes[k]`` and ``logs[k]`` hold the groups of ``k + 1`` letters; ``logs`` has a column for each language."""

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: np.ndarray
    worst: np.ndarray
    sharpness: float


NO_MODELS = Models([], [], [], [], np.empty(0), np.empty(0), 1.0)


def group_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` letters that end at each place from ``size - 1`` on."""
    n = len(letters) - size + 1
    hashes = np.full(n, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ letters[i:i + n].astype(np.uint64)) * _STEP
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for language, text in zip(*(c.to_pylist() for c in batch.columns)):
            words[language].update(words_of(text))
    for language, counted in words.items():
        groups: Counter = Counter()
        for word, times in counted.items():
            padded = " " * (ORDER - 1) + word + " "
            for i in range(len(word) + 1):
                groups[padded[i:i + ORDER]] += times
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(groups)), pa.array(list(groups), pa.string()), pa.array(list(groups.values()))],
            ["language", "letters", "times"])


def _fitted(groups: list[tuple[str, str, int]]) -> Models:
    """Interpolated Kneser-Ney models of ``(language, letters, times)``."""
    languages = sorted({g[0] for g in groups})
    column = {language: i for i, language in enumerate(languages)}
    counts: list[dict] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(ORDER)]
    for language, letters, times in groups:
        counts[-1][letters][column[language]] += times
    for k in range(ORDER - 1, 0, -1):  # a shorter group counts the different letters seen before it
        for letters, times in counts[k].items():
            counts[k - 1][letters[1:]] += times > 0
    n_letters = len(counts[0]) + 1
    lower = {"": np.full(len(languages), 1 / n_letters)}
    hashes, logs, backoffs = [], [], []
    left_over = {}
    for k, level in enumerate(counts):
        totals, kinds = defaultdict(lambda: np.zeros(len(languages))), defaultdict(lambda: np.zeros(len(languages)))
        for letters, times in level.items():
            totals[letters[:-1]] += times
            kinds[letters[:-1]] += times > 0
        seen = {c: np.maximum(totals[c], 1) for c in totals}
        left_over = {c: np.where(totals[c] > 0, _DISCOUNT * kinds[c] / seen[c], 1.0) for c in totals}
        now = {}
        for letters, times in level.items():
            context = letters[:-1]
            below = lower[letters[1:]] if k else lower[""]
            now[letters] = np.maximum(times - _DISCOUNT, 0) / seen[context] + left_over[context] * below
        for table, values in ((hashes, now), (backoffs, left_over)):
            keys = list(values)
            codes = np.array([[ord(c) for c in key] for key in keys], np.uint64).reshape(len(keys), -1)
            found = np.full(len(keys), codes.shape[1], np.uint64)
            for i in range(codes.shape[1]):
                found = (found ^ codes[:, i]) * _STEP
                found ^= found >> np.uint64(32)
            order = np.argsort(found)
            rates = np.log(np.array([values[key] for key in keys])[order]).astype(np.float32)
            if table is hashes:
                hashes.append(found[order])
                logs.append(rates)
            else:
                backoffs.append((found[order], rates))
        lower = now
    floor = np.full(len(languages), -np.log(n_letters), np.float32)
    return Models(languages, hashes, logs, backoffs, floor, np.full(len(languages), np.inf), 1.0)


class LanguageIdentifier:
    """Scores texts with fitted models; made once in each Python worker."""

    def __init__(self, models: Models):
        self.models = models
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, len(models.languages) + 1))

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word, its log-probability in every language and its number of letters (and the end)."""
        m = self.models
        text = "".join(" " * (ORDER - 1) + w + " " for w in words)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes + ORDER - 1) - sizes
        of_word = np.repeat(np.arange(len(words)), sizes)
        places = np.arange(len(of_word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of_word]
        logs = np.zeros((len(places), len(m.languages)), np.float32)
        waiting = np.arange(len(places))
        for k in range(ORDER - 1, -1, -1):
            wanted = group_hashes(letters, k + 1)[places[waiting] - k]
            at = np.minimum(np.searchsorted(m.hashes[k], wanted), len(m.hashes[k]) - 1)
            known = m.hashes[k][at] == wanted
            logs[waiting[known]] += m.logs[k][at[known]]
            waiting = waiting[~known]
            if not len(waiting):
                break
            if k:  # fall back to a shorter context, at its price
                contexts, prices = m.backoffs[k]
                wanted = group_hashes(letters, k)[places[waiting] - k]
                at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
                known = contexts[at] == wanted
                logs[waiting[known]] += prices[at[known]]
        else:
            logs[waiting] += m.unseen + m.backoffs[0][1][0]
        sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes, axis=0)
        return np.column_stack([sums, sizes])

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per letter of each text in each language; NaN where there are no letters."""
        split = [words_of(t or "") for t in texts]
        if len(self.places) > _REMEMBERED:
            self.places.clear()
        new = list({w for words in split for w in words if w not in self.places})
        first = len(self.places)
        if first + len(new) > len(self.scores):
            grown = np.zeros((2 * (first + len(new)), self.scores.shape[1]))
            grown[:first] = self.scores[:first]
            self.scores = grown
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            self.scores[first + i:first + i + len(part)] = self.score_words(part)
        self.places.update(zip(new, range(first, first + len(new))))
        sums = np.full((len(texts), self.scores.shape[1]), np.nan)
        for i, words in enumerate(split):
            if words:
                sums[i] = self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return -sums[:, :-1] / sums[:, -1:]

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and acceptance of each text."""
        entropies = self.cross_entropies(texts)
        judged = ~np.isnan(entropies[:, 0])
        best = np.argmin(np.where(judged[:, None], entropies, 0), axis=1)
        lowest = entropies[np.arange(len(texts)), best]
        odds = np.exp(-self.models.sharpness * (np.nan_to_num(entropies) - np.nan_to_num(lowest)[:, None]))
        names = [self.models.languages[b] if ok else UNKNOWN for b, ok in zip(best, judged)]
        accepted = judged & (np.nan_to_num(lowest) <= self.models.worst[best])
        return names, np.where(judged, 1 / odds.sum(axis=1), 0.0), accepted


def fit_models(labelled: DataFrame, language: str = "lang", text: str = "text") -> Models:
    """Fit one model for each language in ``labelled``; rows without text or language are left out.

    Copies of a text count once.  A language with more than ``TRAINING_TEXTS``
    different texts is fitted on a sample that a hash of the text chooses, so
    equal inputs give equal models; any other is fitted on all its texts.  The
    rejection limit and the sharpness of scores are calibrated on the same
    sample.  If no labelled text has a letter, there are no models.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    different = rows.select("language", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r[0]: r[1] for r in different.groupBy("language").count().collect()}  # one number for each language
    if not sizes:
        return NO_MODELS
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, TRAINING_TEXTS / n)]), F.col("language"))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate * (1 << 30))
    sample = stored(chosen.distinct(), "language-sample")
    groups = (
        sample.mapInArrow(_count_groups, "language string, letters string, times bigint")
        .groupBy("language", "letters").agg(F.sum("times").alias("times"))).toArrow()
    if not groups.num_rows:
        return NO_MODELS
    models = _fitted(list(zip(*(groups[c].to_pylist() for c in ("language", "letters", "times")))))
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([shared.value.languages.index(x) if x in shared.value.languages else -1
                            for x in batch.column(0).to_pylist()])
            entropies = made_once(shared, LanguageIdentifier).cross_entropies(batch.column(1).to_pylist())
            good = (own >= 0) & ~np.isnan(entropies[:, 0])
            lowest = entropies[good, own[good]]
            others = np.where(np.arange(entropies.shape[1]) == own[good][:, None], np.inf, entropies[good])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[good]), pa.array(lowest), pa.array(others.min(axis=1) - lowest)], ["own", "lowest", "gap"])

    measured = sample.select("language", "text").mapInArrow(measure, "own bigint, lowest double, gap double")
    limits = measured.groupBy("own").agg(
        F.percentile_approx("lowest", F.array(F.lit(0.5), F.lit(0.99))), F.percentile_approx("gap", 0.1)).collect()
    worst = models.worst.copy()
    for own, (middle, high), _ in limits:
        worst[own] = high + 2 * (high - middle) + 1.0
    gaps = [gap for *_, gap in limits if gap and np.isfinite(gap) and gap > 0]
    # Nine texts in ten have a score of 0.95 or more for their own language.
    return models._replace(worst=worst, sharpness=float(np.log(19) / min(gaps)) if gaps else 1.0)


def with_language(docs: DataFrame, models: Models, text: str = "text", found: str = "language") -> DataFrame:
    """Add the struct ``found`` with ``lang``, ``score`` and ``accepted`` of each whole text.

    A null text, or one without letters, is ``und`` with score 0, not accepted; so
    is every text if there are no models.
    """
    if not models.languages:
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return docs.withColumn(found, unknown)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang string, score double, accepted boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [np.empty(0)], [np.empty(0, bool)]
        for i in range(0, len(texts), 500):
            part = made_once(shared, LanguageIdentifier).identify(texts[i:i + 500].to_pylist())
            names += part[0]
            scores.append(part[1])
            accepted.append(part[2])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))],
            ["lang", "score", "accepted"])

    return docs.withColumn(found, identify(F.col(text)))


def held_out(identity: Column) -> Column:
    """A quarter of the documents, by the checksum of their identity, on which models are judged only."""
    return F.coalesce(F.crc32(identity.cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have an identity and are not held out."""
    return docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, by models fitted on their own labels."""
    found = free_name(docs.columns, "language")
    judged = with_language(docs, fit_models(training_rows(docs)), found=found)
    return judged.where(F.col(f"{found}.accepted")).drop(found)
