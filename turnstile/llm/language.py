"""Language of a text by its words, with character n-grams for words never seen."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST = 4
#: Words remembered by a worker between texts.
REMEMBERED = 300_000
#: Row numbers of words or n-grams, and the table with those rows: an array for each would take several times the memory.
Entries = tuple[dict[str, int], np.ndarray]


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class Model:
    """Per-language log frequencies of words and of character n-grams of 4 letters down to 1.

    Each entry holds one number per language, less their mean, so that entries
    of different frequency weigh alike. Fitted on word counts per language.
    """

    def __init__(self, counts: Mapping[str, Mapping[str, int]], least: int = 3):
        """``counts``: language -> word -> occurrences. Words seen under ``least`` times count as unseen."""
        self.languages = sorted(counts)
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(self.languages)))
        grams: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(self.languages))) for _ in range(LONGEST)]
        for k, language in enumerate(self.languages):
            for word, n in counts[language].items():
                words[word][k] += n
                for size in range(LONGEST):
                    for gram in _grams(word, size + 1):
                        grams[size][gram][k] += n
        self.words = self._logs(words, least)
        self.grams = [self._logs(g, least) for g in grams]

    @staticmethod
    def _logs(found: dict[str, np.ndarray], least: int) -> Entries:
        if not found:
            return {}, np.zeros((0, 0), np.float32)
        table = np.stack(list(found.values()))
        logs = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(table)))
        logs = (logs - logs.mean(1, keepdims=True)).astype(np.float32)
        kept = table.sum(1) >= least
        return {key: i for i, key in enumerate(compress(found, kept))}, logs[kept]

    def word(self, word: str) -> np.ndarray:
        """The word's entry; for an unseen word the mean entry of its longest n-grams of which any is known."""
        at, logs = self.words
        if (known := at.get(word)) is not None:
            return logs[known]
        for size in range(LONGEST, 0, -1):
            at, logs = self.grams[size - 1]
            if found := [i for gram in _grams(word, size) if (i := at.get(gram)) is not None]:
                return logs[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class Scorer(dict):
    """Row numbers of words in a growing table of their entries; row 0 stands for 'no letter'."""

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.used = model, 0
        self.rows = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            self[word] = 0
            return 0
        at = self.used = self.used + 1
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.word(word)
        self[word] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the total likelihood; 'und' and 0 without a letter."""
        if len(self) > REMEMBERED:
            self.clear()
            self.used = 0
        found = np.fromiter(map(self.__getitem__, WORD.findall((text or "").lower())), np.int64)
        if not found.any() or not self.model.languages:
            return UNKNOWN, 0.0
        scores = self.rows[found].sum(0, dtype=np.float64)
        shares = np.exp(scores - scores.max())
        return self.model.languages[int(scores.argmax())], float(shares.max() / shares.sum())


def fit(df: DataFrame, text_col: str, lang_col: str, most_texts: int = 2000) -> Model:
    """Learn from labelled texts; rows whose text or language is null teach nothing.

    From each language about ``most_texts`` texts are taken, chosen by a hash of
    the text, so the model's size depends on that number and not on the table's.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    labelled = df.where(text.isNotNull() & lang.isNotNull()).select(text.alias("text"), lang.alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    counts: dict[str, dict[str, int]] = {language: {} for language in sizes}
    if sizes:
        parts = 1_000_000
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(parts, parts * most_texts // n))])
        taken = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share[F.col("lang")])
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
        found = taken.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
        for r in found.toLocalIterator():
            counts[r["lang"]][r["word"]] = r["count"]
    return Model(counts)


def predict(df: DataFrame, text_col: str, model: Model) -> Column:
    """A column (lang, score) with the language of each whole text.

    ``lang`` is one of the learned ones, or 'und' with score 0 if the text is
    null, has no letter, or no language was learned.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            # One text at a time becomes a Python string: a whole batch of them may take hundreds of MB.
            found = [scorer.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return language(F.col(f"`{text_col}`"))
