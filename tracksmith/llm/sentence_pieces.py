"""Texts as ids of SentencePiece models of the merge type, and back.

Such a model joins the best neighbouring pair of pieces again and again. Two facts allow the
result to be found from left to right instead. The pieces of a text's beginning end with one
certain piece, whatever follows. And a piece is that last one exactly if it stays apart from the last piece
before it when both are joined as a text of their own. So a table keeps the last piece of every
beginning: an automaton names the pieces that end at a character, and the one that is compatible with
the table's entry at its start is entered. Read backwards from the end, the table gives all pieces.

White space begins pieces and never follows a letter within one, so a text's words have tables of their
own, and the ids of words seen before are remembered.

Scale notes: no shuffle; every task encodes the texts it reads, in batches of bounded size.

Odd input: null text counts as empty, which has no ids. Repeated rows each have a result. Characters that the
model doesn't know become bytes. Columns named ``ids`` or ``decoded`` are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracksmith.llm.tables import read_table, ship_package

SPACE = "▁"
# Words and pairs of pieces that a worker remembers; longer words are encoded afresh. Beyond it the memory starts anew.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 64
# The score of pairs that don't merge.
NEVER = -float("inf")
# Characters of text in a batch that leaves a worker.
BATCH_CHARACTERS = 2_000_000


class _Memory(dict):
    """Values of a function by argument, as many as are allowed."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts as the model's own library does, without sampling and without ids for begin and end."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte)
        ordinary = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError(f"{model_file} has pieces that go on after a word's end")
        # A text falls into words before white space and around line breaks, unless pieces hold these.
        breaks = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+" + "|\n" * len(breaks))
        self.endings = ahocorasick.Automaton()
        for piece in self.ids:
            self.endings.add_word(piece, (piece, len(piece)))
        self.endings.make_automaton()
        self.merges = _Memory(self._merges)
        self.apart = _Memory(self._stay_apart)
        self.words = _Memory(self._encode_word)

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece from its characters: score, then first and last part after it. None if they don't.

        Of equal scores the first pair is merged first.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces, joined as a text, are cut into just these two.

        Both are built by their own merges, the better one first, unless at some time a merge across their border is better.
        """
        left, right = self.merges[pair[0]], self.merges[pair[1]]
        if left is None or right is None:
            return False
        i, j, before, after = 0, 0, pair[0][-1], pair[1][0]
        while True:
            next_left = left[i][0] if i < len(left) else NEVER
            next_right = right[j][0] if j < len(right) else NEVER
            across = self.scores.get(before + after, NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                before, i = left[i][2], i + 1
            else:
                after, j = right[j][1], j + 1

    def _encode_word(self, word: str) -> tuple[int, ...]:
        # The last piece of the word's first so many characters. Characters that are no piece stand for themselves if none ends there.
        last = [None] * (len(word) + 1) if self.ids.keys() >= set(word) else [None, *(None if c in self.ids else c for c in word)]
        found, merges, apart = -1, self.merges, self.apart
        for at, (piece, size) in self.endings.iter(word):
            if at != found:
                before = last[at + 1 - size]
                if apart[before, piece] if before else at + 1 == size and merges[piece] is not None:
                    last[at + 1], found = piece, at
        ids, end = [], len(word)
        while end:
            piece = last[end]
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.model.piece_to_id(f"<0x{b:02X}>") for b in reversed(piece.encode())])
            end -= len(piece)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return list(chain.from_iterable(map(self.words.__getitem__, self.word.findall(self.model.normalize(text)))))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_table(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, those of the column ``text``, and ``decoded``, the text that they give back."""
    ship_package(docs.sparkSession)
    kept = [name for name in docs.columns if name not in ("ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            ids, decoded, start, size = [], [], 0, 0
            for row, text in enumerate(batch["text"], 1):
                found = encoder.encode(text.as_py() or "")
                ids.append(pa.array(found, pa.int32()))
                decoded.append(encoder.decode(found))
                size += len(decoded[-1])
                if size > BATCH_CHARACTERS or row == batch.num_rows:
                    offsets = pa.array([0, *_running(map(len, ids))], pa.int32())
                    columns = [*(batch[name][start:row] for name in kept), pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids)), pa.array(decoded)]
                    yield pa.RecordBatch.from_arrays(columns, [*kept, "ids", "decoded"])
                    ids, decoded, start, size = [], [], row, 0

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept).mapInArrow(encode, ", ".join([*fields, "ids array<int>", "decoded string"]))


def _running(numbers: Iterator[int]) -> Iterator[int]:
    total = 0
    for number in numbers:
        total += number
        yield total


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per row of the ``documents`` table the number of its ids, and checksums of them and of the text they give back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_table(read_table(spark, folder, "documents").select("doc_id", "text"), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
