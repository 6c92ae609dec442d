"""Language identification with interpolated Kneser-Ney character models.

One model per language counts the character n-grams of bounded training text.
All models share one sorted array of n-gram hashes; beside each hash stands the
probability of the n-gram's last character in every language.  A text goes to
the language with the lowest cross-entropy per character.  How far that lies
below the second best, and how well the language fits at all, is turned into a
score that was calibrated on training rows the models did not count; texts
below the rejection limit that this gives are marked.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.llm.batches import text_blocks

# Tasks that count the n-grams of the sample.
COUNTING_TASKS = 6
ORDER = 4
UNDETERMINED = "und"
SCHEMA = "doc_id long, language string, cross_entropy double, score double, accepted boolean"

_GAPS = re.compile(r"[\W\d_]+")
_LETTER = re.compile(r"[^\W\d_]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def characters(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, everything but letters as one space, and each text's length.

    Every text begins with a space and, if it has letters, ends with one.
    """
    plain = [" " + _GAPS.sub(" ", text).strip().lower() + " " for text in texts]
    points = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return points, np.array([len(text) for text in plain], np.int64)


def gram_hashes(points: np.ndarray, order: int) -> np.ndarray:
    """A hash for the ``order`` characters that begin at each position."""
    size = max(len(points) - order + 1, 0)
    mixed = np.full(size, order, np.uint64)
    for at in range(order):
        mixed = (mixed ^ points[at:at + size]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the character n-grams of the highest order by language, in time that grows with the texts' length."""
    for rows, texts in text_blocks(batches):
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(rows.column("lang").to_pylist(), texts):
            plain = " " * ORDER + _GAPS.sub(" ", text).strip().lower() + " "
            counts[lang].update(map("".join, zip(*(plain[at:] for at in range(ORDER)))))
        found = [(lang, gram, count) for lang, grams in counts.items() for gram, count in grams.items()]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["lang", "gram", "count"])


def _log_probabilities(counts: pd.Series, discount: float = 0.75) -> dict[int, pd.DataFrame]:
    """Interpolated Kneser-Ney log-probability of every counted n-gram of one language.

    ``counts`` is indexed by n-grams as text.  Returns for each order a frame
    with ``log_p`` and ``back_off``, the log of the weight that the order below gets after
    the n-gram as a context.
    """
    result, current = {}, {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # below the top, count the different characters before an n-gram
        current[order] = current[order + 1].groupby(current[order + 1].index.str[1:]).size()
    lower = None
    for order in range(1, ORDER + 1):
        count = current[order]
        contexts = count.groupby(count.index.str[:-1]).agg(["sum", "size"])
        at = contexts.loc[count.index.str[:-1]]
        kept = np.maximum(count.to_numpy() - discount, 0) / at["sum"].to_numpy()
        left = discount * at["size"].to_numpy() / at["sum"].to_numpy()
        below = 1e-6 if lower is None else np.exp(lower["log_p"].reindex(count.index.str[1:]).to_numpy())
        frame = pd.DataFrame({"log_p": np.log(kept + left * below)}, index=count.index)
        if lower is not None:
            lower["back_off"] = np.log(discount * contexts["size"] / contexts["sum"]).reindex(lower.index).fillna(0.0)
        result[order] = lower = frame
    lower["back_off"] = 0.0
    return result


@dataclass(frozen=True)
class LanguageModels:
    """Sorted n-gram hashes of each order and, for every language, log-probabilities and back-off weights."""

    languages: tuple[str, ...]
    hashes: dict[int, np.ndarray]
    log_p: dict[int, np.ndarray]
    back_off: dict[int, np.ndarray]
    unseen: float = -14.0
    slope: tuple[float, ...] = (0.0, 0.0, 0.0)
    reject_below: float = 0.0

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Mean negative log2-probability of a character, a row per text and a column per language."""
        points, lengths = characters(texts)
        points = np.concatenate([np.full(ORDER - 1, 32, np.uint64), points])
        # Different n-grams are few, so each is looked up once.
        which, grams = pd.factorize(gram_hashes(points, ORDER))
        first = np.zeros(len(grams), np.int64)
        first[which] = np.arange(len(which))
        table = self._look_up(grams, points, first)
        starts = np.cumsum(lengths) - lengths
        sums = np.stack([np.add.reduceat(column[which], starts) for column in table.T], axis=1) if len(which) else \
            np.zeros((len(texts), len(self.languages)))
        return -sums / lengths[:, None] / np.log(2)

    def _look_up(self, grams: np.ndarray, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probabilities of the characters that end the n-grams at the positions ``at``."""
        windows = points[at[:, None] + np.arange(ORDER)]
        total = np.zeros((len(grams), len(self.languages)))
        open_ = np.ones(total.shape, bool)
        for order in range(ORDER, 0, -1):
            found = self._rows(order, windows[:, ORDER - order:])
            value = np.where(found[:, None] >= 0, self.log_p[order][found], np.nan)
            hit = open_ & ~np.isnan(value)
            total[hit] += value[hit]
            open_ &= ~hit
            if order > 1:
                context = self._rows(order - 1, windows[:, ORDER - order:-1])
                weight = np.where(context[:, None] >= 0, np.nan_to_num(self.back_off[order - 1][context]), 0.0)
                total[open_] += weight[open_]
        total[open_] += self.unseen
        return total

    def _rows(self, order: int, windows: np.ndarray) -> np.ndarray:
        """Where the n-grams stand in the sorted array of their order, -1 if nowhere."""
        wanted = gram_hashes(windows.ravel(), order)[::order] if len(windows) else np.zeros(0, np.uint64)
        table = self.hashes[order]
        found = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return np.where(table[found] == wanted, found, -1)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, its cross-entropy, a score from 0 to 1, and whether that reaches the rejection limit."""
        entropy = self.cross_entropies(texts)
        rows, order = np.arange(len(texts)), np.argsort(entropy, axis=1, kind="stable")
        best = entropy[rows, order[:, 0]]
        lead = entropy[rows, order[:, 1]] - best if len(self.languages) > 1 else np.ones(len(texts))
        constant, by_lead, by_fit = self.slope
        score = 1 / (1 + np.exp(-np.clip(constant + by_lead * lead + by_fit * best, -30, 30)))
        letters = np.array([_LETTER.search(text) is not None for text in texts], bool)
        names = np.where(letters, np.array(self.languages, object)[order[:, 0]], UNDETERMINED)
        return pd.DataFrame({"language": names, "cross_entropy": np.where(letters, best, np.nan),
                             "score": np.where(letters, score, 0.0), "accepted": letters & (score >= self.reject_below)})


def _fit_logistic(inputs: np.ndarray, right: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a small logistic regression, by Newton's method."""
    design, weights = np.column_stack([np.ones(len(inputs)), inputs]), np.zeros(inputs.shape[1] + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (right - chance) - penalty * weights
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curvature, gradient)
    return tuple(weights.tolist())


def fit(labelled: DataFrame, rows_per_language: int = 300,
        rejected_share: float = 0.005) -> LanguageModels | None:
    """Learn the models from ``text`` and ``lang``; None if there is nothing to learn from.

    Every language is learnt, from at most ``rows_per_language`` of its texts, chosen
    by a hash.  A quarter of them sets
    the score: a logistic regression on the lead over the second-best language
    and on the fit of the best.  ``reject_below`` is the score that this share
    of those rows stays under.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    # Salted, so that no task sorts all rows of a frequent language.
    ranked = usable.select("text", "lang", F.xxhash64("text").alias("mark"))
    marks = (ranked.groupBy("lang", F.pmod(F.col("mark"), F.lit(64)).alias("salt"))
             .agg(F.slice(F.sort_array(F.collect_set("mark")), 1, rows_per_language).alias("marks"))
             .groupBy("lang").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("marks")))), 1, rows_per_language).alias("marks"))
             .select("lang", F.explode("marks").alias("mark")))
    chosen = ranked.join(F.broadcast(marks), ["lang", "mark"]).dropDuplicates(["lang", "mark"])
    # The sample is small, and a few tasks find most n-grams of a language together.
    counted = (chosen.where(F.pmod("mark", F.lit(4)) != 0).select("lang", "text").coalesce(COUNTING_TASKS).mapInArrow(_count_grams, "lang string, gram string, count long")
               .groupBy("lang", "gram").agg(F.sum("count").alias("count")).orderBy("lang", "gram").toPandas())
    tables = {lang: _log_probabilities(rows.set_index("gram")["count"]) for lang, rows in counted.groupby("lang")}
    names = tuple(tables)
    if not names:
        return None
    hashes, log_p, back_off = {}, {}, {}
    for order in range(1, ORDER + 1):
        both = pd.concat({lang: tables[lang][order] for lang in names}, axis=1)
        points = np.frombuffer("".join(both.index).encode("utf-32-le"), np.uint32).astype(np.uint64)
        marked = gram_hashes(points, order)[::order]
        by_mark = np.argsort(marked)
        hashes[order] = marked[by_mark]
        log_p[order] = both.xs("log_p", axis=1, level=1)[list(names)].to_numpy()[by_mark]
        back_off[order] = both.xs("back_off", axis=1, level=1)[list(names)].to_numpy()[by_mark]
    models = LanguageModels(names, hashes, log_p, back_off)

    held = chosen.where(F.pmod("mark", F.lit(4)) == 0).select("lang", "text").toPandas()
    if len(held) < 10:
        return LanguageModels(names, hashes, log_p, back_off, slope=(0.0, 10.0, 0.0))
    entropy = np.sort(np.concatenate([models.cross_entropies([text]) for text in held["text"]]), axis=1)  # one by one: some are long
    lead = entropy[:, 1] - entropy[:, 0] if len(names) > 1 else np.ones(len(held))
    right = np.array([models.predict([text])["language"][0] for text in held["text"]]) == held["lang"].to_numpy()
    slope = _fit_logistic(np.column_stack([lead, entropy[:, 0]]), right)
    models = LanguageModels(names, hashes, log_p, back_off, slope=slope)
    limit = float(np.quantile([models.predict([text])["score"][0] for text in held["text"]], rejected_share))
    return LanguageModels(names, hashes, log_p, back_off, slope=slope, reject_below=limit)


def identify(frame: DataFrame, models: LanguageModels | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text, one row for each input row.

    Returns ``doc_id``, ``language``, ``cross_entropy`` in bits a character,
    ``score`` and ``accepted``.  A text that is null or has no letter gets
    ``und`` and the score 0, and so does every text without ``models``.
    """
    rows = frame.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    if models is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("language"), F.lit(None).cast("double").alias("cross_entropy"),
                           F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = frame.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, block_chars=1_000_000):
            found = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[name]) for name in found)], ["doc_id", *found])

    return rows.mapInArrow(predict, SCHEMA)
