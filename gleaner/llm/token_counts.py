"""Count the tokens that a unigram tokenizer makes of each text, without making them.

The best segmentation of a text has the highest sum of piece scores.  An
Aho-Corasick automaton lists all vocabulary pieces that end at each character,
longest first; a Viterbi pass keeps only the best score and its number of pieces.
No piece reaches over the start of a word, so words are counted on their own
and remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 500_000


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model with unigram scores.

    A unigram model has log-probabilities of its own.  Other models have merge
    ranks, which are whole numbers; their pieces are in order of frequency, so a
    piece's log-probability follows from its rank by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = [model.get_score(i) for i in range(len(model))]
    if any(score % 1 for score in scores):
        return [(model.id_to_piece(i), score) for i, score in enumerate(scores)]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(model))))
    return [(model.id_to_piece(i), -math.log(i + 1) - total) for i in range(len(model))]


class TokenCounter:
    """Counts pieces of the best segmentation under ``pieces``.

    Spaces become space signs, and a text that starts with none gets one.

    Ties go to the longest last piece, then to what was found first, as in the
    usual unigram tokenizers.  A character in no piece counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        import ahocorasick

        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of a word, which starts with its space signs."""
        scores, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        for end, pieces in enumerate(ends):
            for length, score in pieces:
                new = scores[end + 1 - length] + score
                if new > scores[end + 1]:
                    scores[end + 1], counts[end + 1] = new, counts[end + 1 - length] + 1
            if not pieces or pieces[-1][0] > 1:
                new = scores[end] + self.unknown
                if new > scores[end + 1]:
                    scores[end + 1], counts[end + 1] = new, counts[end] + len(word[end].encode())
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a text; an empty one has none."""
        if not text:
            return 0
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            text = text.replace(" ", SPACE)
            words = re.findall(f"{SPACE}+[^{SPACE}]*", text if text[0] == SPACE else SPACE + text)
        else:
            words = text.split(" ")  # kept without the one space sign before each
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count_word(word if word[:1] == SPACE else SPACE + word)
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                if len(word) < 100:
                    known[word] = n
            total += n
        return total


def token_counts(docs: DataFrame, pieces: Sequence[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text (null: 0)."""

    def run(batches):
        counter = TokenCounter(pieces)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array([counter.count(t or "") for t in batch.column("text").to_pylist()], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long")
