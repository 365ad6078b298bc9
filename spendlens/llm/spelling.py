"""Spelling variants: words one edit apart, grouped under their most frequent form.

The vocabulary is a minimised acceptor.  Composed with a transducer that makes one
edit, and with the acceptor again, it accepts exactly the pairs of words that differ
by one inserted, deleted or replaced letter.  Two such words share their first half or
their second half, so the composition runs once for every shared half, from the state
that reading this half leads to.  Each of these partitions is a task's small automaton,
and every pair is accepted in exactly one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
DEEPEST = 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))


def fold_run(run: Column) -> Column:
    """A run of Latin letters with only A to Z in lower case.  The built-in ``lower`` is much faster where it does the same."""
    return F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, _UPPER, _UPPER.lower()))


class Acceptors:
    """Minimised acceptors that share their states; a state is known by its ending and its arcs."""

    def __init__(self) -> None:
        self._known: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.common = cache(self._common)
        self.replaced = cache(self._replaced)
        self.inserted = cache(self._inserted)

    def add(self, words: list[str], depth: int = 0) -> int:
        """First state of the acceptor of ``words``, which are sorted, distinct and share ``depth`` letters."""
        final = len(words[0]) == depth
        by_letter = defaultdict(list)
        for word in words[final:]:
            by_letter[word[depth]].append(word)
        arcs = {letter: self.add(rest, depth + 1) for letter, rest in by_letter.items()}
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self._known[key]

    def _common(self, p: int, q: int) -> list[str]:
        """Endings accepted from both states."""
        other = self.arcs[q]
        found = [letter + end for letter, to in self.arcs[p].items() if letter in other for end in self.common(to, other[letter])]
        return ["", *found] if self.final[p] and self.final[q] else found

    def _replaced(self, p: int) -> list[tuple[str, str]]:
        """Pairs of endings from one state that differ in one letter."""
        arcs = list(self.arcs[p].items())
        found = [(a + u, a + v) for a, to in arcs for u, v in self.replaced(to)]
        return found + [(a + end, b + end) for i, (a, s) in enumerate(arcs) for b, t in arcs[i + 1 :] for end in self.common(s, t)]

    def _inserted(self, p: int, q: int) -> list[tuple[str, str]]:
        """Pairs of an ending from ``p`` and one from ``q`` that has one letter more, taken as the last of equal ones."""
        own = self.arcs[p]
        found = [(a + u, a + v) for a, to in self.arcs[q].items() if a in own for u, v in self.inserted(own[a], to)]
        return found + [(end, a + end) for a, to in self.arcs[q].items() for end in self.common(p, to) if end[:1] != a]


def one_edit_pairs(short: list[str], long: list[str]) -> list[tuple[str, str]]:
    """Pairs within ``short`` that differ in one letter, and pairs of ``short`` and ``long`` with one letter more.

    Both lists are sorted and distinct; the words of each have one length, ``long`` one letter more.
    Very long words are cut at their halves again, so that no automaton is deeper than ``DEEPEST``.
    """
    if not short:
        return []
    size = len(short[0])
    if size <= DEEPEST:
        automaton = Acceptors()
        start = automaton.add(short)
        return automaton.replaced(start) + (automaton.inserted(start, automaton.add(long)) if long else [])
    found = []
    for first in (True, False):
        cut = size // 2 - (0 if first else size)
        parts = defaultdict(lambda: ([], []))
        for i, words in enumerate((short, long)):
            for word in words:
                parts[word[:cut] if first else word[cut:]][i].append(word[cut:] if first else word[:cut])
        for half, (s, t) in parts.items():
            if len(s) + len(t) > 1:
                found += [(half + u, half + v) if first else (u + half, v + half) for u, v in one_edit_pairs(s, t) if first or v[:-1] != u]
    return found


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each partition: how many near words it has there, and the most frequent of them."""
    for batch in batches:
        out: dict[str, list] = {"word": [], "near": [], "form_n": [], "form": []}
        for part in batch.to_pylist():
            size, first = part["size"], part["first"]
            here = {m["rest"]: m["n"] for m in part["words"]}
            rests = sorted(here)
            low = size // 2 if not first else size - size // 2
            whole = (lambda rest: part["half"] + rest) if first else (lambda rest: rest + part["half"])
            best: dict[str, list] = {}
            for u, v in one_edit_pairs([r for r in rests if len(r) == low], [r for r in rests if len(r) > low]):
                if not first and v[:-1] == u:
                    continue  # these share their first half as well
                for word, near in ((u, v), (v, u)):
                    n, seen = here[near], best.setdefault(word, [0, 0, ""])
                    seen[0] += 1
                    if n > seen[1] or n == seen[1] and whole(near) < seen[2]:
                        seen[1:] = n, whole(near)
            for rest, (near, n, form) in best.items():
                for name, value in zip(out, (whole(rest), near, n, form)):
                    out[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(out["word"], pa.string()), pa.array(out["near"], pa.int64()), pa.array(out["form_n"], pa.int64()), pa.array(out["form"], pa.string())], names=list(out))


def near_words(counts: DataFrame) -> DataFrame:
    """For every word of ``counts`` (word, n) with a near word: ``n_near`` and the most frequent one, ``near`` with ``near_n``.

    Of equally frequent near words the first in code-point order counts.
    """
    size = F.length("word")

    def shared(shorter: Column, first: bool) -> Column:
        """The half that a word may share with others when the shorter of two has ``shorter`` letters."""
        head = F.floor(shorter / 2).cast("int")
        cut = head if first else size - (shorter - head)
        left, right = F.substring("word", F.lit(1), cut), F.substring("word", cut + 1, size)
        return F.struct(shorter.alias("size"), F.lit(first).alias("first"), (left if first else right).alias("half"), (right if first else left).alias("rest"))

    halves = F.explode(F.array(*[shared(size - less, first) for less in (0, 1) for first in (True, False)]))
    parts = (
        counts.select("n", halves.alias("h")).groupBy("h.size", "h.first", "h.half")
        .agg(F.collect_list(F.struct("h.rest", "n")).alias("words"), F.min(F.length("h.half") + F.length("h.rest")).alias("least")).where((F.size("words") > 1) & (F.col("least") == F.col("size")))
    )
    found = parts.mapInArrow(_compose, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.  Every pass doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        steps = further.select("word", "root")
        if not further.where("moved").head(1):
            return steps


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 5, min_uses: int = 3, min_ratio: int = 2) -> DataFrame:
    """Every word with its near words and the form it is probably a variant of.

    ``words`` has a row per occurrence.  Words of at least ``min_letters`` code points and
    ``min_uses`` occurrences count; null and shorter ones are left out, and an empty table
    gives an empty result.  Other columns are not read.  Returns word, ``form`` (its most
    frequent near word if that is at least ``min_ratio`` times as frequent, else null),
    ``root`` (the last form reached from it, or the word), ``n``, ``n_near`` and ``form_n``.
    Near words are told apart by exact code points, whatever their length.
    """
    counts = words.where(F.length(word_col) >= min_letters).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_uses)
    counts = stored(counts, "vocabulary")
    near = counts.join(near_words(counts), "word", "left")
    is_form = F.col("near_n") >= min_ratio * F.col("n")
    named = stored(near.select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
