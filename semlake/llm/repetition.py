"""Quality rules on how much of a text repeats itself.

Rolling hashes of word windows of several lengths find every window that a text has more than
once. What counts is the share of characters inside such windows, and inside repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of characters in repeated windows, by their length in words (later occurrences only).
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines equal to an earlier one.
LINE_LIMIT = 0.20
#: Fewest words, and largest percentage of words in windows of five that occur twice or more.
FEWEST_WORDS, MOST_REPEATED_PERCENT = 10, 20

SYMBOLS, BLANKS = b"#*$%&|<>", " \t\n\v\f\r"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "repeated_line_share": "double", "repeated_window_shares": "array<double>", "base_failed": "boolean", "kept": "boolean",
}


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Words inside any of the windows that begin at ``starts``."""
    change = np.zeros(words + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return change.cumsum()[:-1] > 0


def _window_repeats(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window length, the words in all and in the later occurrences of repeated windows.

    Ends with the first length of which no window repeats, as then no longer one does.
    """
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling, factor = values, np.uint64(1)
    for length in range(2, min(max(WINDOW_LIMITS), len(words)) + 1):
        factor = factor * MULTIPLIER
        rolling = rolling[:-1] + values[length - 1:] * factor
        if length not in WINDOW_LIMITS:
            continue
        order = rolling.argsort(kind="stable")
        equal = rolling[order[1:]] == rolling[order[:-1]]
        if not equal.any():
            return
        later = order[1:][equal]
        every = np.union1d(later, order[:-1][equal])
        yield length, _covered(every, length, len(words)), _covered(later, length, len(words))


def measure(text: str) -> tuple:
    """The values of ``MEASURES`` for one text."""
    data = text.encode()
    words = data.split()  # bytes: ASCII white space only
    word_chars = len(text) - sum(text.count(blank) for blank in BLANKS)
    seen, repeated_lines, repeated_chars = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            if line in seen:
                repeated_lines += 1
                repeated_chars += len(line)
            seen.add(line)
    shares = dict.fromkeys(WINDOW_LIMITS, 0.0)
    repeat_words = 0
    sizes = None
    with np.errstate(over="ignore"):
        for length, every, later in _window_repeats(words):
            if sizes is None:
                sizes = np.fromiter((len(word.decode()) for word in words), np.int64, len(words))
                repeat_words = int(every.sum())
            shares[length] = float(sizes[later].sum() / word_chars)
    line_share = repeated_chars / max(len(text), 1)
    failed = len(words) < FEWEST_WORDS or 100 * repeat_words > MOST_REPEATED_PERCENT * len(words)
    kept = not failed and line_share <= LINE_LIMIT and all(shares[n] <= limit for n, limit in WINDOW_LIMITS.items())
    return (len(words), word_chars, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines, repeat_words,
            line_share, list(shares.values()), failed, kept)


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Per document, its counts, its shares of repeated characters, and whether it passes.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs without ASCII white space. ``base_failed`` marks texts
    with fewer than ten words or with over a fifth of their words in repeated windows of five; ``kept`` also asks
    for each limit on repeated characters. A null or empty text has no words and fails. Repeated rows are
    measured alike.
    """
    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in MEASURES.items()))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text) for text in texts], columns=list(MEASURES))

    return docs.select("doc_id", measured(F.coalesce("text", F.lit(""))).alias("measures")).select("doc_id", "measures.*")
