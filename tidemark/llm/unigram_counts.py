"""Token counts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word; a Viterbi pass
over their ends carries the best score and its number of pieces. Equal scores keep
the piece that starts first, as the ``tokenizers`` library does. White space splits
a text into words that no piece crosses, so each distinct word is scored once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Added to the lowest score for each character outside the vocabulary.
UNKNOWN_PENALTY = -10.0
#: Characters of distinct words whose counts a task keeps, each with its entry's share, before it starts afresh.
KEPT_CHARS = 20_000_000
#: What an entry takes besides its word, in characters.
ENTRY_CHARS = 40


class Counter:
    """Counts tokens for (piece, score) pairs; characters without a piece count their UTF-8 bytes."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {x for x, _ in pieces if len(x) == 1}
        self.unknown = min(score for _, score in pieces) + UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}
        self.kept = 0

    def word(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation of one word."""
        best = [0.0] + [float("-inf")] * len(word)
        count = [0] * (len(word) + 1)
        missing = [i for i, x in enumerate(word) if x not in self.single]
        found = self.automaton.iter(word)
        match = next(found, None)
        ends = iter([*missing, len(word)])
        gap = next(ends)
        for end in range(len(word)):
            while match and match[0] == end:
                length, score = match[1]
                start = end + 1 - length
                if score + best[start] > best[end + 1]:
                    best[end + 1] = score + best[start]
                    count[end + 1] = count[start] + 1
                match = next(found, None)
            if gap == end:
                if self.unknown + best[end] > best[end + 1]:
                    best[end + 1] = self.unknown + best[end]
                    count[end + 1] = count[end] + len(word[end].encode())
                gap = next(ends)
        return count[-1], best[-1]

    def text(self, text: str | None) -> tuple[int, float]:
        """Number of pieces and score of a whole text."""
        if not text:
            return 0, 0.0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        known = self.known
        if self.kept > KEPT_CHARS:
            known.clear()
            self.kept = 0
        for word in set(words).difference(known):
            known[word] = self.word(SPACE + word)
            self.kept += len(word) + ENTRY_CHARS
        counts, scores = zip(*map(known.__getitem__, words), strict=True)
        return sum(counts), sum(scores)


@functools.cache
def sentencepiece_counter(path: str) -> Counter:
    """A counter for the pieces and scores of a ``sentencepiece`` model file, kept per process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return Counter([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())])


def _count(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    counter = sentencepiece_counter(model)
    for batch in batches:
        found = [counter.text(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "n_tokens", "score"])


def token_counts(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score`` of every whole text's best segmentation.

    ``model`` is a ``sentencepiece`` file whose pieces and scores serve as the unigram
    vocabulary. A null or empty text has no tokens.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _count(x, model), "doc_id long, n_tokens long, score double")
