"""Passages that repeat across documents, removed from all but the first.

Documents are read as overlapping lines of ``LINE`` words, one starting at every
word, so a repeated passage is found wherever it begins.  Winnowing keeps the
smallest line hash of every ``WINDOW`` neighbouring lines: any passage of
``LINE + WINDOW - 1`` words that two documents share is sure to leave the same
fingerprint in both.  Each fingerprint is joined to its first occurrence only, so
a passage that a third of the corpus holds makes one match per copy.  Matches are
then extended word by word in both directions, and the later copies are deleted.

The lines of the text itself, from one line break to the next, are matched as well if
they have at least ``PROSE`` words that begin with a letter: such a line is deleted
whatever stands around it.  Shorter ones carry meaning where they repeat, as the last
lines of two programs do, and go only as part of a longer passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import stored
from spendlens.llm.words import Words, slices, span_hashes, split_words, word_hashes

LINE, WINDOW, PROSE = 26, 25, 8
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_SLOTS = 1 << 25


def fingerprints(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, line hash) of the lines that winnowing selects."""
    n = np.maximum(np.diff(words.first) - LINE + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    first = np.cumsum(n) - n
    line = np.arange(len(text)) - first[text]
    start = line + words.first[text]
    value = span_hashes(hashes, start, start + LINE)
    # Of equal lines in a row, as in one word repeated, only every WINDOW-th competes.
    fresh = np.ones(len(text), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (line[1:] == 0)
    rank = value.copy()
    rank[(np.arange(len(text)) - np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))) % WINDOW != 0] = np.iinfo(np.uint64).max
    if len(rank) < WINDOW:
        picked = np.array([rank[first[i] : first[i] + n[i]].argmin() + first[i] for i in np.flatnonzero(n)], np.int64)
    else:
        picked = np.lib.stride_tricks.sliding_window_view(rank, WINDOW).argmin(axis=1)
        picked += np.arange(len(picked))
        inside = text[: len(picked)] == text[WINDOW - 1 :]
        few = [rank[first[i] : first[i] + n[i]].argmin() + first[i] for i in np.flatnonzero((n > 0) & (n < WINDOW))]
        picked = np.concatenate([picked[inside], np.array(few, np.int64)])
    picked = np.unique(picked)
    return text[picked], line[picked], value[picked]


def text_lines(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, line hash, words) of the lines between line breaks that are matched by themselves."""
    breaks = np.flatnonzero((words.data == 0x0A) | (words.data == 0x0D))
    row = np.searchsorted(breaks, words.start)
    opens = np.ones(len(row), bool)
    opens[1:] = row[1:] != row[:-1]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(row))[: len(start)]
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data[words.start]])])
    prose = letters[end] - letters[start] >= PROSE
    start, end = start[prose], end[prose]
    text = np.searchsorted(words.first, start, side="right") - 1
    return text, start - words.first[text], span_hashes(hashes, start, end), end - start


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            hashes = word_hashes(words)
            runs, own = fingerprints(words, hashes), text_lines(words, hashes)
            text, at, value = (np.concatenate(c) for c in zip(runs, own))
            size = np.concatenate([np.zeros(len(runs[0]), np.int32), own[3].astype(np.int32)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(text)), part.column("key").take(pa.array(text)), pa.array(at.astype(np.int32)), pa.array(value.view(np.int64)), pa.array(size)], names=["id", "key", "at", "line", "size"]
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes before and after the asked places of a text."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes = word_hashes(words := split_words(part.column("text"))).view(np.int64)
            rows = []
            for i, places in enumerate(part.column("places").to_pylist()):
                low, high = words.first[i], words.first[i + 1]
                key = part.column("key")[i].as_py()
                rows += [(key, p, hashes[max(low, low + p - WINDOW) : low + p].tobytes(), hashes[low + p : min(high, low + p + WINDOW)].tobytes()) for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.binary(), pa.binary())], names=["key", "place", "before", "after"])


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    return int(different[0]) if len(different) else n


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            runs = part.column("runs").to_pylist()
            texts = part.column("text").to_pylist()
            removed = np.zeros(len(texts), np.int64)
            todo = [i for i, r in enumerate(runs) if r]
            words = split_words(part.column("text").take(pa.array(todo, pa.int64())))
            hashes = word_hashes(words).view(np.int64)
            for k, i in enumerate(todo):
                low, high = int(words.first[k]), int(words.first[k + 1])
                gone = np.zeros(high - low + 1, bool)
                for run in runs[i]:
                    a, b = low + run["start"], low + run["end"]
                    a -= _same(hashes[low:a][::-1], np.frombuffer(run["before"], np.int64)[::-1])
                    b += _same(hashes[b:high], np.frombuffer(run["after"], np.int64))
                    gone[a - low : b - low] = True
                removed[i] = gone.sum()
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
                kept, at, end = [], int(words.bounds[k]), int(words.bounds[k + 1])
                for a, b in (low + edges).reshape(-1, 2):
                    kept.append(words.data[at : words.start[a]].tobytes())
                    at = int(words.start[b]) if b < high else end
                texts[i] = b"".join([*kept, words.data[at:end].tobytes()]).decode()
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(removed)], names=["row", "text", "removed"])


def _marked(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: false only where ``keyed`` has no row of that key.

    A bit table of fixed size tells which texts cannot match, so those need not be
    shuffled; where two keys share a bit, a text is shuffled in vain.
    """
    slot = F.pmod(F.col("key"), F.lit(_SLOTS))
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    table = keyed.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return docs.withColumn("word", word).join(F.broadcast(table), "word", "left").withColumn("marked", marked).drop("word", "bits")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the text, and ``removed_words``.

    Passages are runs of words that span lines or begin inside them, found for sure from 50
    words on, and single lines with at least ``PROSE`` words.  The copy in the smallest (id, place) stays; null ids come last.  Rows that repeat
    both id and text count as one document.  A whole copied text becomes empty; null
    texts stay null, and an empty table stays empty.  Very long texts are read whole.  A column already named ``removed_words`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_words"]
    others = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in columns if c != text_col])
    source = docs.select(others.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    kind = dict(source.dtypes)["id"]
    lines = stored(source.select("id", "key", "text").mapInArrow(_select, f"id {kind}, key long, at int, line long, size int"), "lines")

    place = F.struct(F.col("id").isNull().alias("last"), "id", "key", "at")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join reads two plain shuffles and Spark can split a hot line.
    firsts = stored(firsts.select("line", F.col("first.key").alias("from"), F.col("first.at").alias("from_at")), "firsts")
    matches = stored(lines.select("line", "key", "at", "size").join(firsts, "line").where("key <> from or at <> from_at").drop("line"), "matches")
    # A line of the text is deleted as it is; only word runs (size 0) are extended.
    whole = matches.where("size > 0").select("key", F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"), F.lit(b"").alias("before"), F.lit(b"").alias("after")).alias("run"))

    # Matches of one pair of texts at one distance, at most a line apart, are one run.
    pair = Window.partitionBy("key", "from", "shift").orderBy("at")
    matches = matches.where("size = 0").withColumn("shift", F.col("at") - F.col("from_at"))
    new = F.coalesce((F.col("at") - F.lag("at").over(pair) > LINE).cast("int"), F.lit(1))
    runs = matches.withColumn("new", new).withColumn("run", F.sum("new").over(pair)).groupBy("key", "from", "shift", "run").agg(F.min("at").alias("start"), (F.max("at") + LINE).alias("end"))
    runs = runs.select("key", "start", "end", F.struct("from", (F.col("start") - F.col("shift")).alias("place")).alias("left"), F.struct("from", (F.col("end") - F.col("shift")).alias("place")).alias("right"))

    # Runs of a text that touch become one, and only its outer ends are extended.
    row = Window.partitionBy("key").orderBy("start", "end")
    apart = F.coalesce((F.col("start") > F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(1))
    runs = runs.withColumn("apart", apart).withColumn("run", F.sum("apart").over(row)).groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("left", "start").alias("left"), F.max_by("right", "end").alias("right")
    )
    runs = stored(runs, "runs")

    asked = runs.select(F.explode(F.array("left", "right")).alias("end")).groupBy("end.from").agg(F.collect_set("end.place").alias("places"))
    asked = stored(asked.withColumnRenamed("from", "key"), "places")
    around = _marked(source.select("key", "text"), asked).where("marked").join(asked, "key").select("key", "text", "places")
    around = around.mapInArrow(_surroundings, "key long, place int, before binary, after binary").groupBy("key", "place").agg(F.first("before").alias("before"), F.first("after").alias("after"))
    around = stored(around, "surroundings")
    left = around.select(F.struct(F.col("key").alias("from"), "place").alias("left"), "before")
    right = around.select(F.struct(F.col("key").alias("from"), "place").alias("right"), "after")
    extended = runs.join(left, "left").join(right, "right").select("key", F.struct("start", "end", "before", "after").alias("run"))
    extents = extended.unionByName(whole).groupBy("key").agg(F.collect_list("run").alias("runs"))
    extents = stored(extents, "extents")
    marked = _marked(source, extents)
    cut = marked.where("marked").join(extents, "key", "left").select("row", "text", "runs")
    row = cut.schema["row"].dataType.simpleString()
    done = cut.mapInArrow(_delete, f"row {row}, text string, removed long")
    done = done.unionByName(marked.where("not marked").select("row", "text", F.lit(0).cast("long").alias("removed")))
    return done.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in columns], F.col("removed").alias("removed_words"))

