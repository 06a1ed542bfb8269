"""Benchmark items that leaked into training text.

Test items form a BM25 inverted index with block maxima, and every passage of
every document is a query.  An item's scores are divided by what it would
score against itself, so 1 means that the passage has all of it.  Passages
whose words cannot add up to the threshold are passed over at once.  For the
others, block-max WAND skips blocks of items that cannot reach it.  A hit
counts when the passage also overlaps both the item's question and its answer,
or holds nearly all of the item's words in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import small_batches, staged, texts

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
K1, B = 1.2, 0.75
OUTLINE_CELLS = 4_000_000
KEPT_TOKENS = 250_000
#: Share of an item's words that may be missing or changed when its answer is not found.
WHOLE_EDITS = 0.15
#: Words such as "the answer is" that may stand between a question and its answer.
ANSWER_GAP = 5
LEAKS = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def runs(words: list[str], length: int = 5) -> set[tuple[str, ...]]:
    """Runs of ``length`` words, or the whole if it is shorter."""
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def closest(part: list[str], words: list[str]) -> tuple[int, list[int]]:
    """Fewest word edits that turn some stretch of ``words`` into ``part``, and where such stretches end.

    Columns of the edit table are kept as bits of two integers (Myers 1999),
    so the time hardly depends on the length of ``part``.
    """
    places: dict[str, int] = {}
    for at, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << at
    full, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    more, less, edits = full, 0, len(part)
    least, ends = edits, [0]
    for end, word in enumerate(words, 1):
        equal = places.get(word, 0)
        down = equal | less
        across = ((equal & more) + more ^ more) | equal
        up, drop = less | full & ~(across | more), more & across
        edits += bool(up & last) - bool(drop & last)
        up, drop = up << 1 & full, drop << 1 & full
        more, less = drop | full & ~(down | up), up & down
        if edits < least:
            least, ends = edits, []
        if edits == least:
            ends.append(end)
    return least, ends


class _TokenTerms(dict):
    """The term of each token between white space; -1 if it isn't exactly one word."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, token: str) -> int:
        words = WORD.findall(token)
        term = self.terms.get(words[0], len(self.terms)) if len(words) == 1 else -1
        if len(self) >= KEPT_TOKENS:
            self.clear()
        self[token] = term
        return term


class WordUse(NamedTuple):
    """How many items there are, their mean length in words, and how many hold each word."""

    items: int
    mean: float
    spread: dict[str, int]


def word_use(texts_words: list[list[str]]) -> WordUse:
    return WordUse(len(texts_words), sum(map(len, texts_words)) / max(1, len(texts_words)),
                   Counter(word for words in texts_words for word in set(words)))


class ItemIndex:
    """BM25 postings of test items, in blocks with the highest score of each.

    An item is its id and text.  Its last sentence is taken as the answer and
    all before it as the question; a single sentence is both.  ``use`` is the
    word use of all items if these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str]], block: int = 8, use: WordUse | None = None):
        self.block = block
        found = [(name, text, words_of(text)) for name, text in items]
        found = [item for item in found if item[2]]
        self.names = [name for name, _, _ in found]
        self.longest = max((len(words) for _, _, words in found), default=0)
        self.parts = []
        for _, text, words in found:
            sentences = [s for s in SENTENCE_END.split(text.strip()) if words_of(s)]
            answer = words_of(sentences[-1])
            self.parts.append((words[:-len(answer)] or words, answer))
        self.words = [words for _, _, words in found]
        count, mean, spread = use or word_use(self.words)
        self.terms = {word: at for at, word in enumerate(dict.fromkeys(chain.from_iterable(self.words)))}
        self.tokens = _TokenTerms(self.terms)
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for at, (_, _, words) in enumerate(found):
            scores = {word: math.log(1 + (count - spread[word] + 0.5) / (spread[word] + 0.5))
                      * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                      for word, n in Counter(words).items()}
            total = sum(scores.values())
            for word, score in scores.items():
                postings[self.terms[word]].append((at, score / total))
        self.postings = postings
        self.most = np.array([max(s for _, s in row) for row in postings] + [0.0])
        self.block_most = []
        for row in postings:
            best: dict[int, float] = {}
            for at, score in row:
                best[at // block] = max(best.get(at // block, 0.0), score)
            self.block_most.append(best)

        # highest scores again, for runs of items few enough to be summed at once
        width = -(-len(found) // max(1, min(64, OUTLINE_CELLS // max(1, len(postings))))) or 1
        self.outline = np.zeros((len(postings) + 1, -(-len(found) // width) or 1), np.float32)
        for term, row in enumerate(postings):
            for at, score in row:
                self.outline[term, at // width] = max(self.outline[term, at // width], score)

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for ``terms`` reaches ``threshold``, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        found = []

        def advance(cursor: list[int], item: int) -> None:
            row, at = self.postings[cursor[2]], cursor[1]
            while at < len(row) and row[at][0] < item:
                at += 1
            cursor[0], cursor[1] = (row[at][0] if at < len(row) else len(self.names)), at

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.names))
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += self.most[cursor[2]]
                if bound >= threshold - 1e-9:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            upto = [c for c in cursors if c[0] <= pivot]
            block = pivot // self.block
            if sum(self.block_most[c[2]].get(block, 0.0) for c in upto) < threshold - 1e-9:
                # no item can do it before the block ends or another term joins in
                after = min([(block + 1) * self.block, *(c[0] for c in cursors[len(upto):])])
                for cursor in upto:
                    advance(cursor, max(after, pivot + 1))
            elif cursors[0][0] == pivot:
                score = sum(self.postings[c[2]][c[1]][1] for c in upto)
                if score >= threshold - 1e-9:
                    found.append((pivot, score))
                for cursor in upto:
                    advance(cursor, pivot + 1)
            else:
                for cursor in upto:
                    advance(cursor, pivot)

    def _passages(self, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of passages whose terms add up to the threshold for some run of items.

        Each half of a passage counts a term once.
        """
        half, size = max(1, self.longest), len(self.terms)
        known = np.flatnonzero(terms < size)
        halves, distinct = np.divmod(np.unique(known // half * size + terms[known]), max(1, size))
        count = max(1, -(-len(terms) // half))
        sums = np.zeros((count + 1, self.outline.shape[1]))
        if len(known):
            firsts = np.flatnonzero(np.diff(halves, prepend=-1))
            sums[halves[firsts]] = np.add.reduceat(self.outline[distinct], firsts, axis=0)
        starts = np.arange(max(1, count - 1)) * half
        starts = starts[(sums[:-1] + sums[1:]).max(axis=1)[:len(starts)] >= threshold - 1e-4]
        return starts, np.minimum(starts + 2 * half, len(terms))

    def _holds(self, item: int, words: list[str], held: dict[int, set[tuple[str, ...]]],
               overlap: float) -> bool:
        """Whether a passage, with its runs by length, has an item's question and answer.

        One changed word breaks every run of a short answer, so an answer also
        counts by its words right after the question.  Without the answer, the
        item as a whole must be there but for a few words.
        """
        def by_runs(part: list[str]) -> bool:
            found = runs(part)
            return len(found & held[min(5, len(part))]) >= overlap * len(found)

        question, answer = self.parts[item]
        if by_runs(question):
            if by_runs(answer):
                return True
            wanted = Counter(answer)
            for end in closest(question, words)[1]:
                near = Counter(words[end:end + len(answer) + ANSWER_GAP])
                if (wanted & near).total() >= overlap * len(answer):
                    return True
        whole = self.words[item]
        return closest(whole, words)[0] <= WHOLE_EDITS * len(whole)

    def leaks(self, text: str, threshold: float, overlap: float) -> list[tuple[int, float, int, int]]:
        """Items found in a text: id, best score, and the passage's first and last word.

        Passages are twice as long as the longest item and overlap by half, so
        each item lies whole within one of them.
        """
        tokens = text.lower().split()
        terms = np.fromiter(map(self.tokens.__getitem__, tokens), np.int64, len(tokens))
        if len(terms) and terms.min() >= 0 and not len(self._passages(terms, threshold)[0]):
            return []  # every token is one word, and no passage of them can reach the threshold
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int64, len(words))
        best: dict[int, tuple[int, float, int, int]] = {}
        for start, end in zip(*self._passages(terms, threshold)):
            distinct, held = np.unique(terms[start:end]), None
            if self.outline[distinct].sum(axis=0).max() < threshold - 1e-4:
                continue
            for item, score in self.search(set(distinct.tolist()) - {len(self.terms)}, threshold):
                held = held or {n: runs(words[start:end], n) for n in range(1, 6)}
                if self._holds(item, words[start:end], held, overlap):
                    if item not in best or best[item][1] < score:
                        best[item] = (self.names[item], score, int(start), int(end) - 1)
        return list(best.values())


def _stored_use(items: DataFrame) -> DataFrame:
    """``word, items, words``: how many items hold each word; the empty word counts
    all items that have words, and their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [words for words in map(words_of, texts(batch)) if words]
            spread = word_use(found).spread
            yield pa.RecordBatch.from_arrays(
                [pa.array(["", *spread], pa.string()), pa.array([len(found), *spread.values()], pa.int64()),
                 pa.array([sum(map(len, found)), *repeat(0, len(spread))], pa.int64())],
                ["word", "items", "words"])

    return staged(items.select("text").mapInArrow(count, "word string, items bigint, words bigint")
                  .groupBy("word").agg(F.sum("items").alias("items"), F.sum("words").alias("words")), "word-use")


def _use_of_words(use: DataFrame, block: list[tuple[int, str]]) -> WordUse:
    """The stored word use for the words of a block of items."""
    own = pa.table({"word": pa.array(["", *{word for _, text in block for word in words_of(text)}])})
    found = {row["word"]: row for row in use.join(use.sparkSession.createDataFrame(own), "word").collect()}
    total = found.pop("")
    return WordUse(total["items"], total["words"] / max(1, total["items"]),
                   {word: row["items"] for word, row in found.items()})


def find_leaks(docs: DataFrame, items: DataFrame, *, threshold: float = 0.6, overlap: float = 0.6,
               block_items: int = 20_000) -> DataFrame:
    """One row per document and test item found in its text, best passage first.

    ``items`` has ``item_id`` and ``text``.  Every document is searched for
    every item.  Items are indexed ``block_items`` at a time, which bounds what
    each worker holds; more items mean more passes with the same scores.  Null or empty texts and
    items never match.  Repeated documents each give their own rows.
    """
    def pass_over(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                rows = [(name, *leak) for name, text in zip(batch.column("doc_id").to_pylist(), texts(batch))
                        for leak in shared.value.leaks(text, threshold, overlap)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[at] for row in rows], kind) for at, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "score", "first_word", "last_word"])
            shared.value.tokens.clear()  # the worker keeps broadcast values after the task

        found = staged(docs.select("doc_id", "text").mapInArrow(search, LEAKS), "leaks")
        shared.destroy()  # workers drop the index with their next task
        return found

    known = items.where("text is not null").select("item_id", "text")
    rows = ((r["item_id"], r["text"]) for r in known.toLocalIterator())
    block, after = list(islice(rows, block_items)), list(islice(rows, block_items))
    if not after:
        return pass_over(ItemIndex(block))
    use, found = _stored_use(known), None
    while block:
        more = pass_over(ItemIndex(block, use=_use_of_words(use, block)))
        found = more if found is None else found.union(more)
        block, after = after, list(islice(rows, block_items))
    return found
