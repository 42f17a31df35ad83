"""Language identification of texts that may mix languages.

Every word is scored for every language by its letter n-grams. The script of a word
narrows the candidates: a language whose training texts don't use a script can't claim
its words. The best path through a text, where each change of language costs a fixed
penalty, divides the text into spans of one language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

# Texts of each language that the model learns from.
TRAINING_TEXTS = 2_000
HASHES = 1 << 30
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
# Share of a language's words that must be in a script for the language to be a candidate there.
LEAST_SCRIPT_SHARE = 0.001
# Probability that stands for n-grams never seen.
UNSEEN = 1e-6
SWITCH_PENALTY = 12.0
# Characters of text looked at together.
GROUP_CHARS = 1 << 22

# First and last character of each script's ranges; letters elsewhere count as Latin.
SCRIPTS = {
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF)],
    "Indic": [(0x0900, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

# Per code point: its lower-case letter, 0 if it is no letter; and its script, 0 for Latin.
_LETTERS = np.zeros(sys.maxunicode + 1, np.uint32)
_SCRIPT = np.zeros(sys.maxunicode + 1, np.uint8)
for _code in range(0x33480):
    if chr(_code).isalpha():
        _LETTERS[_code] = ord(chr(_code).lower()[0])
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        _SCRIPT[_first : _last + 1] = _number


@dataclass
class Words:
    """The words of several texts: runs of letters, with their places in the joined text."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words of each text
    offsets: np.ndarray  # where each text starts

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        joined = "\n".join(["", *texts, "", "", ""])  # no n-gram reaches beyond the edges
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _LETTERS[codes]
        edges = np.flatnonzero(np.diff((letters > 0).astype(np.int8)))
        offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(letters, starts, ends, np.diff(np.searchsorted(starts, offsets)), offsets)

    def scripts(self) -> np.ndarray:
        return _SCRIPT[self.letters[self.starts]]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of the n-grams at all places, and each word's first and last place; word edges count as letters."""
        size = len(self.letters) - n + 1
        total = np.full(size, n, np.uint32)
        for i in range(n):
            total = (total ^ self.letters[i : i + size]) * np.uint32(0x9E3779B1)
            total ^= total >> np.uint32(15)
        return (total & np.uint32(BUCKETS - 1)).astype(np.intp), self.starts - 1, np.maximum(self.ends + 2 - n, self.starts - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language how often each n-gram occurs, and as bucket -1 - s the words in script s."""
    for batch in batches:
        texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            words = Words.of([t for t, own in zip(texts, langs, strict=True) if own == lang])
            counts = np.zeros(BUCKETS, np.int64)
            for n in GRAMS:
                buckets, first, last = words.grams(n)
                inside = np.zeros(len(buckets) + 1, np.int64)
                np.add.at(inside, first, 1)
                np.add.at(inside, last, -1)
                counts += np.bincount(buckets[np.cumsum(inside)[:-1] > 0], minlength=BUCKETS)
            scripts = np.bincount(words.scripts(), minlength=len(SCRIPTS) + 1)
            values = np.concatenate([counts, scripts])
            numbers = np.concatenate([np.arange(BUCKETS), -1 - np.arange(len(scripts))])
            held = np.flatnonzero(values)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(held), pa.string()), "bucket": numbers[held], "n": values[held]}
            )


@dataclass
class LanguageModel:
    """Scores of n-grams and admitted scripts for each language."""

    langs: list[str]
    scores: np.ndarray  # language x bucket: log of the probability against the mean of all languages
    admitted: np.ndarray  # script x language

    @classmethod
    def fit(cls, labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
        """Learn from text and lang; of each language from about so many rows, chosen by a hash of the whole row."""
        known = labelled.where("text is not null and lang is not null")
        share = F.lit(0.0)
        for lang, rows in known.groupBy("lang").count().collect():
            share = F.when(F.col("lang") == lang, texts_per_language / rows).otherwise(share)
        chosen = F.pmod(F.xxhash64(*known.columns), F.lit(HASHES)) < share * HASHES
        sample = known.where(chosen).select("text", "lang")
        counts = sample.mapInArrow(_count_grams, "lang string, bucket long, n long")
        found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
        langs = sorted(set(found["lang"].to_pylist()))
        numbers = {lang: i for i, lang in enumerate(langs)}
        table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(langs)))
        rows = found["bucket"].to_numpy()
        columns = np.array([numbers[lang] for lang in found["lang"].to_pylist()], np.int64)
        table[np.where(rows < 0, BUCKETS - 1 - rows, rows), columns] = found["n"].to_numpy()
        shares = table[:BUCKETS] / np.maximum(table[:BUCKETS].sum(0), 1) + UNSEEN
        scripts = table[BUCKETS:] / np.maximum(table[BUCKETS:].sum(0), 1)
        scores = np.log(shares / shares.mean(1, keepdims=True)) if langs else shares
        return cls(langs, np.ascontiguousarray(scores.T, np.float32), scripts >= LEAST_SCRIPT_SHARE)

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word (rows) for every language; that of languages that don't use its script is -inf.

        A word in a script that no language uses says nothing about the language.
        """
        total = np.zeros((len(words.starts), len(self.langs)))
        for n in GRAMS:
            buckets, first, last = words.grams(n)
            sums = np.zeros(len(buckets) + 1)
            for column, scores in enumerate(self.scores):
                np.cumsum(scores.take(buckets), out=sums[1:], dtype=np.float64)
                total[:, column] += (sums[last] - sums[first]) / len(GRAMS)
        admitted = self.admitted[words.scripts()]
        total[~admitted & admitted.any(1, keepdims=True)] = -np.inf
        return total


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through its text; all texts go side by side.

    ``scores`` has the words of all texts one after the other, ``counts`` the words of each.
    """
    order = np.argsort(-counts, kind="stable")
    begins, counts = (np.cumsum(counts) - counts)[order], counts[order]
    came_from = np.zeros(scores.shape, np.int32)
    value = np.zeros((len(counts), scores.shape[1]))
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(steps), "left")  # texts with more words than the step's number
    stay = np.arange(scores.shape[1])
    for step, texts in enumerate(active):
        now, places = value[:texts], begins[:texts] + step
        best = now.argmax(1)
        switched = now[np.arange(texts), best][:, None] - penalty
        came_from[places] = np.where(now >= switched, stay, best[:, None])
        value[:texts] = np.maximum(now, switched) + scores[places]
    path = np.zeros(len(scores), np.int64)
    at = value.argmax(1)
    for step, texts in zip(range(steps - 1, -1, -1), active[::-1], strict=True):
        places = begins[:texts] + step
        path[places] = at[:texts]
        at[:texts] = came_from[places, at[:texts]]
    return path


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.langs, "und"], object)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
    for batch in batches:
        langs, shares, spans = [], [], []
        for texts in _groups([t if t and model.langs else "" for t in batch["text"].to_pylist()]):
            words = Words.of(texts)
            path = best_paths(model.word_scores(words), words.counts) if len(words.starts) else np.zeros(0, np.int64)
            text = np.repeat(np.arange(len(texts)), words.counts)
            letters = np.zeros((len(texts), len(names)))
            np.add.at(letters, (text, path), words.ends - words.starts)
            sums = letters.sum(1)
            winner = np.where(sums > 0, letters.argmax(1), len(names) - 1)
            langs += names[winner].tolist()
            shares += (letters[np.arange(len(texts)), winner] / np.maximum(sums, 1)).tolist()
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
            ends = np.append(new[1:], len(path))[: len(new)] - 1
            own = [
                {"start": a, "end": b, "lang": lang}
                for a, b, lang in zip(
                    (words.starts[new] - words.offsets[text[new]]).tolist(),
                    (words.ends[ends] - words.offsets[text[new]]).tolist(),
                    names[path[new]].tolist(),
                    strict=True,
                )
            ]
            bounds = np.searchsorted(text[new], np.arange(len(texts) + 1))
            spans += [own[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(shares, pa.float64()),
                "spans": pa.array(spans, spans_type),
            }
        )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, and of each of its parts.

    ``docs`` has doc_id and text. Returns doc_id, lang_pred (the language with the most
    letters), score (its share of the letters) and spans (start, end, lang) of whole
    words in characters of the text, end exclusive. A text that is null, empty or without
    letters has lang_pred ``und``, score 0 and no spans, as has every text if the model
    knows no language. Texts of any length count whole; repeated rows each give a row.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_identify, model=model),
        "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
    )


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, takes no part in learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labels of those not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = LanguageModel.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
