"""Find stretches of words that repeat with a period, and keep one period of each.

On a diagonal, words are compared with those a fixed lag before them; a run is
a long match there. A frequent word has far too many earlier occurrences to
follow each one's diagonal, so blocks of words take the place of words: a block
that is two to three periods long has its latest earlier occurrence exactly one
period before, everywhere in the run and nowhere around it. Neighbouring blocks
with one lag are the run's diagonal, and its end emits the run. Blocks grow
step by step, and places whose block occurs once in the document drop out, so
ordinary text is done after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tables import small_batches

MIN_WORDS = 6
MIN_PERIODS = 4
#: Text bytes whose words are compared at a time; a longer text is taken alone.
_PART_BYTES = 4_000_000
_RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _renamed(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose name occurs again, in order of name and place; dense names; and the lag to the latest earlier one (0: none)."""
    order = np.argsort(names, kind="stable")
    names, at = names[order], at[order]
    same = np.zeros(len(names) + 1, dtype=bool)
    same[1:-1] = names[1:] == names[:-1]
    lag = np.where(same[:-1], np.diff(at, prepend=0), 0)
    dense = np.cumsum(~same[:-1])
    kept = same[:-1] | same[1:]
    return at[kept], dense[kept], lag[kept]


def find_runs(words: np.ndarray, docs: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, end and period of every run, as columns; `words` are numbers and `docs`, in rising order, tells whose they are.

    A run has at least `min_words` words and four of its smallest period, and
    can't be extended. Runs don't cross documents.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    at, name, lag = _renamed(docs * (int(words.max(initial=0)) + 1) + words, np.arange(len(words)))
    size, target, least = 1, 2, 1  # a block's words, those to reach, and the smallest period not looked for yet
    names = np.zeros(len(words), dtype=np.int64)
    while len(at):
        step = min(size, target - size)
        names[:] = 0
        names[at] = name
        at = np.sort(at)
        at = at[at + step < len(words)]
        at = at[(names[at + step] > 0) & (docs[at] == docs[at + step])]
        at, name, lag = _renamed(names[at] * (len(words) + 1) + names[at + step], at)
        size += step
        if size < target:
            continue
        on = (lag >= least) & (lag <= size // 2)
        order = np.argsort(at[on])
        place, period = at[on][order], lag[on][order]
        edge = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        if len(edge):
            last = np.append(edge[1:], len(place)) - 1
            runs = np.stack((place[edge] - period[edge], place[last] + size, period[edge]), axis=1)
            length = runs[:, 1] - runs[:, 0]
            found.append(runs[(length >= MIN_PERIODS * runs[:, 2]) & (length >= min_words)])
        least = size // 2 + 1
        target = 3 * least
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[bytes]) -> Iterator[tuple[list[dict], str]]:
    """Runs of each text, and its words without repeated periods."""
    split = [t.split() for t in texts]  # of bytes: at ASCII white space only
    sizes = np.array([len(w) for w in split])
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in split for w in ws), dtype=np.int64, count=int(sizes.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(split)), sizes))
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins + sizes, runs[:, 0], side="right")
    edges = np.searchsorted(owner, np.arange(len(split) + 1))
    for i, (own, begin) in enumerate(zip(split, begins, strict=True)):
        mine = runs[edges[i]:edges[i + 1]] - [begin, begin, 0]
        if len(mine):
            change = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield [{"start": a, "length": b - a, "period": q} for a, b, q in mine.tolist()], b" ".join(own).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` of `docs`, runs and collapsed, for every row of `docs` (text).

    `runs` are ordered by start and period and count words from 0. `collapsed`
    is the text's words, joined by one space, without those that a run holds
    after its first period. Null and empty texts have no runs and an empty one.
    """

    @F.pandas_udf(_RESULT)
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, part, size = [], [], 0
            for text in batch:
                part.append((text or "").encode("utf-8", "surrogatepass"))
                size += len(part[-1])
                if size >= _PART_BYTES:
                    rows += _collapsed(part)
                    part, size = [], 0
            yield pd.DataFrame([*rows, *_collapsed(part)], columns=["runs", "collapsed"])

    found = small_batches(docs).select(*keep, collapse("text").alias("_found"))
    return found.select(*keep, "_found.runs", "_found.collapsed")
