"""Token counts of a unigram tokenizer, without building its tokens."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_cache import WordCache

# What an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0
WORD_START = "▁"
# White space beyond ASCII, by which no text is split before.
OTHER_BLANKS = re.compile("[\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def zipf_vocabulary(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces of a SentencePiece file with unigram log-probabilities.

    A file of merge ranks states an order and no probabilities; the piece of
    rank r then scores -log(r + 1), as frequencies fall by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i))]
    return tuple((model.IdToPiece(i), -math.log(rank + 1)) for rank, i in enumerate(pieces, 1))


class UnigramCounter:
    """Counts the pieces of the best segmentation of a word.

    The rules are those of the usual unigram tokenizers: the highest sum of
    scores wins; of equal sums, the one whose last piece starts first. A
    character that is no piece itself may stand for its UTF-8 bytes, each of
    which is one token.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        score, pieces = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        done = 0

        def unmatched(until: int) -> None:
            for end in range(done + 1, until + 1):
                score[end] = score[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))

        best, count, single = -math.inf, 0, False
        at = 0
        # Matches come by their end, the longest first.
        for last, (length, value) in self.matches.iter(word):
            if last + 1 != at:
                if at:
                    self._close(word, at, best, count, single, score, pieces)
                    done = at
                unmatched(last)
                done = last
                at, best, count, single = last + 1, -math.inf, 0, False
            start = at - length
            if value + score[start] > best:
                best, count = value + score[start], pieces[start] + 1
            single |= length == 1
        if at:
            self._close(word, at, best, count, single, score, pieces)
            done = at
        unmatched(len(word))
        return pieces[-1]

    def _close(self, word, end, best, count, single, score, pieces) -> None:
        if not single and score[end - 1] + self.unknown > best:
            best = score[end - 1] + self.unknown
            count = pieces[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
        score[end], pieces[end] = best, count


@lru_cache(maxsize=1)
def _counts(vocabulary: tuple[tuple[str, float], ...]) -> WordCache:
    counter = UnigramCounter(vocabulary)

    def count(word: bytes) -> int:
        parts = OTHER_BLANKS.split(word.decode("utf-8", "surrogatepass"))
        return sum(counter.count(WORD_START + part) for part in parts if part)

    return WordCache(lambda words: [count(w) for w in words])


def count_tokens(
    docs: DataFrame, vocabulary: tuple[tuple[str, float], ...] | None = None, text_col: str = "text", out_col: str = "n_tokens"
) -> DataFrame:
    """Add the number of unigram tokens of every whole text.

    ``vocabulary`` holds (piece, log-probability) pairs and defaults to
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names. White space,
    as Unicode defines it, separates words and is no token; a null or empty text has none. A column
    named ``out_col`` is replaced.

    No row leaves its partition.
    """
    vocabulary = vocabulary or zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _counts(vocabulary)
        for texts in batches:
            yield pd.Series([sum(counts) for counts in words.look_up(texts)], dtype="int64")

    return docs.withColumn(out_col, count(F.col(text_col)))
