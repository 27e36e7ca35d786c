"""Count tokens without making them: the best segmentation's size under a unigram vocabulary."""

from __future__ import annotations

import os

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leasebook.llm.texts import id_and_text, map_rows

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Text pieces of a SentencePiece model with their scores; control and byte pieces left out."""
    model = SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Counter(dict):
    """Word to (piece count, score) of its best segmentation; each word is solved once."""

    LIMIT = 500_000

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        text = SPACE + word
        scores: list[float | None] = [0.0] + [None] * len(text)
        counts = [0] * (len(text) + 1)
        matches = self.pieces.iter(text)
        end, piece = next(matches, (len(text), None))
        for at, char in enumerate(text):
            best, count, single = None, 0, False
            # Matches that end here come longest first, so of equal scores the earliest start stays.
            while end == at:
                size, score = piece
                total = scores[at + 1 - size] + score
                if best is None or total > best:
                    best, count = total, counts[at + 1 - size] + 1
                single = single or size == 1
                end, piece = next(matches, (len(text), None))
            if not single and (best is None or scores[at] + self.unknown > best):
                best, count = scores[at] + self.unknown, counts[at] + len(char.encode())
            scores[at + 1], counts[at + 1] = best, count
        self[word] = counts[-1], scores[-1]
        return self[word]

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        if len(self) > self.LIMIT:
            self.clear()
        text = text.replace(SPACE, " ")
        words = [self[word] for word in text.removeprefix(" ").split(" ")]
        return sum(n for n, _ in words), float(sum(score for _, score in words))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokens of each whole text under a unigram vocabulary: ``doc_id, n_tokens, score``.

    Among all ways to cut a text into pieces the best sum of scores counts; of equal sums, the
    one whose last piece starts first, as unigram tokenizers decide. A space opens a new word, and so does the start;
    a character without a piece falls back to one token per UTF-8 byte. One row per input row,
    repeated or not; a null or empty text has no tokens; other columns are ignored.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def make():
        counter = Counter(vocabulary)
        return lambda doc_id, text: [(doc_id, *counter.count(text))]

    return map_rows(id_and_text(docs), make, "doc_id long, n_tokens long, score double")
