"""Language identification by cross-parsing.

Each language is a sample of its text, held as a suffix automaton: a graph in which
every substring of the sample is a path from the root. A document is parsed against
each language into phrases, each the longest match that continues from where the last
ended. A longer sample has longer matches, about in proportion to its length's
logarithm, so phrases count that much: the language with the lowest product wins.

The automata are built on the driver from at most ``SAMPLE_CHARACTERS`` characters a
language, taken from anywhere in documents outside the held-out quarter, and become tables that
the executors step through for many texts at once. The commonest characters are one symbol each there,
all other characters of the samples a few, so large scripts keep every character apart. Long texts are cut into pieces of
``PIECE`` characters for that; each cut costs at most one phrase.

The score is how far the winner is ahead: 1 - product of the winner / product of the
runner-up. Texts without a letter, and null texts, get the language ``und`` and the
score 0. Ties go to the language that sorts first. If there are no labelled texts,
all documents are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, ship_package

SAMPLE_CHARACTERS = 30_000
# Documents a language's sample is taken from, and the most characters of each that may go into it.
SAMPLE_DOCUMENTS, FROM_EACH = 100, 2_000
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 4, 2
UNKNOWN = "und"
# 0 stands for characters of no sample, the last DIGITS symbols write the less common ones.
SYMBOLS, DIGITS = 64, 24
PIECE = 512


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings: one row per state, a column per symbol, 0 where none."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    table = np.zeros((len(moves), SYMBOLS), np.int32)
    for state, found in enumerate(moves):
        table[state, list(found)] = list(found.values())
    return table


class LanguageModel:
    """The automata of all languages in one table, and the symbols that characters stand for."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        codes = np.concatenate([_codes(samples[x]) for x in self.languages]) if samples else np.zeros(0, np.uint32)
        found, times = np.unique(codes, return_counts=True)
        single = SYMBOLS - 1 if len(found) < SYMBOLS else SYMBOLS - 1 - DIGITS
        self.characters, self.width = found, 1
        while DIGITS**self.width < len(found) - single:
            self.width += 1
        rank = np.empty(len(found), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(found))
        # A row per character: its symbols, -1 where it has fewer. The last row is for characters of no sample.
        self.spelling = np.full((len(found) + 1, self.width), -1, np.int16)
        self.spelling[:, 0] = np.append(rank + 1, 0)
        for digit in range(self.width):
            self.spelling[:-1, digit][rank >= single] = SYMBOLS - DIGITS + (rank[rank >= single] - single) // DIGITS**digit % DIGITS
        tables, self.roots, self.weights = [], [], []
        for language in self.languages:
            sample = self.symbols(_codes(samples[language]))[0]
            self.weights.append(np.log(len(sample) + 1))
            table = suffix_automaton(sample.tolist())
            self.roots.append(sum(map(len, tables)))
            tables.append(np.where(table > 0, table + self.roots[-1], -1).astype(np.int32))
        self.table = np.concatenate(tables).ravel() if tables else None

    def symbols(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that spell some characters, and how many each character has."""
        if not len(self.characters):
            return np.zeros(len(codes), np.int16), np.ones(len(codes), np.int64)
        place = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        spelled = self.spelling[np.where(self.characters[place] == codes, place, len(self.characters))]
        used = spelled >= 0
        return spelled[used], used.sum(axis=1)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases each (non-empty) text is parsed into, a column per language."""
        codes = [_codes(text) for text in texts]
        spelled, widths = self.symbols(np.concatenate(codes))
        sizes = np.add.reduceat(widths, np.cumsum([0, *map(len, codes[:-1])]))
        pieces = -(-sizes // PIECE)
        lanes = np.full((pieces.sum(), PIECE), -1, np.int16)
        for symbols, at in zip(np.split(spelled, np.cumsum(sizes)[:-1]), np.cumsum(pieces) - pieces, strict=True):
            lanes[at:].reshape(-1)[: len(symbols)] = symbols
        order = np.argsort(-(lanes >= 0).sum(axis=1), kind="stable")  # the longest first: finished pieces drop off the end
        steps = np.ascontiguousarray(lanes[order].T)
        roots = np.array(self.roots)[:, None] * SYMBOLS
        state = np.repeat(roots, len(order), axis=1)
        count = np.ones(state.shape, np.int64)
        for symbols in steps:
            n = int((symbols >= 0).sum())
            if not n:
                break
            here = symbols[:n]
            following = self.table[state[:, :n] + here]
            ended = following < 0
            count[:, :n] += ended
            again = np.maximum(self.table[roots + here], roots // SYMBOLS)
            state[:, :n] = np.where(ended, again, following).astype(np.int64) * SYMBOLS
        by_piece = np.empty_like(count)
        by_piece[:, order] = count
        return np.add.reduceat(by_piece, np.cumsum(pieces) - pieces, axis=1).T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and self.languages and any(map(str.isalpha, text))]
        for begin in range(0, len(known), 500):
            part = known[begin : begin + 500]
            counts = self.phrases([texts[i].lower() for i in part]) * np.array(self.weights)
            ranked = np.sort(counts, axis=1)
            best = counts.argmin(axis=1)
            for row, i in enumerate(part):
                languages[i] = self.languages[best[row]]
                scores[i] = float(1 - ranked[row, 0] / ranked[row, 1]) if ranked.shape[1] > 1 else 1.0
        return languages, scores


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _remainder() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_MODULUS


def fit(docs: DataFrame) -> LanguageModel:
    """Build the automata from a bounded sample of the labelled documents that aren't held out."""
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & (_remainder() != HELD_OUT_REMAINDER))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    draw = F.xxhash64("doc_id")
    begin = F.pmod(draw, F.greatest(F.length("text") - FROM_EACH + 1, F.lit(1))).cast("int") + 1
    drawn = usable.select("lang", "doc_id", draw.alias("draw"), F.substring("text", begin, F.lit(FROM_EACH)).alias("text"))
    rows = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_DOCUMENTS).orderBy("lang", "rank").collect()
    samples: dict[str, str] = {}
    for row in rows:
        samples[row.lang] = (samples.get(row.lang, "") + row.text.lower() + "\n")[:SAMPLE_CHARACTERS]
    return LanguageModel(samples)


def identify_table(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a column ``language``: struct of lang_pred and score."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: two states per sampled character

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            languages, scores = shared.value.predict(part.tolist())
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("language", language("text"))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: held_out, predicted language and score."""
    docs = read_table(spark, folder, "documents")
    found = identify_table(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", (_remainder() == HELD_OUT_REMAINDER).alias("held_out"), "language.*")
