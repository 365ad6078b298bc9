"""Personal data, and the words of the corpus that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern and check.
A word of the same text, wherever it stands, can reveal such a value even when the
value itself is masked.  How strongly is measured over all texts: the share of the
value's information content that the word supplies,

    1 + ln p(value | word) / -ln p(value),

is 1 when the word never occurs without the value and 0 when it says nothing.
Words at or above the threshold are reported for removal next to the value.

A value seen once or twice is too rare to learn from, so words are scored in the same
way against each kind of value: a word that mostly occurs in texts with e-mail addresses
gives away that one was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import small, stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats match the same text as plain ones here, without deep recursion on long runs.
# A match begins at the edge of a run or where the last one ended: within a run, any later
# beginning fails where the first did, and trying them all takes hours on a long one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that every text with a match passes.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Edges of a word: not those of a part of an address.
BEFORE_WORD = r"""(?<![^\s("'\[«“„‘])"""
AFTER_WORD = r"""(?![^\s.,;:!?)"'\]»”“’])(?![A-Za-z0-9._%+-]*+@[A-Za-z0-9])"""
_SPAN = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches with their positions in characters."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(end.isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    return F.aggregate(steps, none, add)["found"]


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def personal_data(text: Column, kind: str) -> Column:
    """Spans (start, end, value) of one kind; a match that fails its check is dropped."""
    found = F.when(text.rlike(HINTS[kind]), located(text, PATTERNS[kind])).otherwise(F.array().cast(_SPAN))
    return F.filter(found, lambda span: _valid(kind, span["value"]))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 60, min_contexts: int = 3, threshold: float = 0.9) -> DataFrame:
    """One row per document: id, ``email``, ``ip``, ``card``, ``phone`` (arrays of spans) and ``term``.

    ``term`` holds the words, anywhere in a text with a value, that reveal it or its kind.
    Such a word must occur with it in texts with at least ``min_contexts`` different
    surroundings of the value (``reach`` characters on each side), so that copies of one
    text prove nothing.  A kind in texts with more than half of all words is not scored,
    since no word can tell much about it.  A null text counts as empty.  Repeated ids stay
    separate rows; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    spans = base.select("id", "text", *[personal_data(F.col("text"), k).alias(k) for k in KINDS])

    def surrounded(span: Column, kind: str) -> Column:
        low = F.greatest(span["start"] - reach, F.lit(0))
        before = F.substring(F.col("text"), low + 1, span["start"] - low)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(reach))
        return F.struct(F.lit(kind).alias("kind"), span["value"].alias("value"), F.xxhash64(before, after).alias("context"))

    def all_surrounded(kind: str) -> Column:
        return F.transform(kind, lambda span: surrounded(span, kind))

    near = F.concat(*map(all_surrounded, KINDS))
    found = spans.select("id", F.monotonically_increasing_id().alias("row"), *KINDS, near.alias("near"), "text")
    # Only texts with a value are kept, and their words.
    text = F.when(F.size("near") > 0, F.col("text"))
    forms = F.array_distinct(F.regexp_extract_all(text, F.lit(BEFORE_WORD + r"\p{L}{4,}+" + AFTER_WORD), F.lit(0)))
    found = stored(found.select("id", "row", *KINDS, "near", text.alias("text"), forms.alias("forms")), "personal")
    spoken = F.array_distinct(F.transform("forms", F.lower))

    # All counts are of texts, copies included.
    uses = base.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word") >= 4).groupBy("word").agg(F.count("*").alias("uses"))
    uses = stored(uses, "uses")
    # Each value counts for itself and, as an empty value, for its kind.
    around = found.select("row", F.size(spoken).alias("words"), F.explode("near").alias("n")).select("row", "words", "n.kind", F.explode(F.array("n.value", F.lit(""))).alias("value"), "n.context")
    around = around.groupBy("row", "kind", "value").agg(F.min("context").alias("context"), F.first("words").alias("words"))
    all_uses = uses.agg(F.sum("uses")).first()[0] or 1
    share = F.when(F.col("value") == "", F.sum("words") / F.lit(all_uses)).otherwise(F.count("*") / F.lit(found.count() + 1))
    known = around.groupBy("kind", "value").agg(share.alias("share"), F.count("*").alias("texts"), F.count_distinct("context").alias("contexts"))
    known = known.where((F.col("contexts") >= min_contexts) & (F.col("share") > 0) & ((F.col("value") != "") | (F.col("share") <= 0.5)))
    # The share of a word's texts that must hold the value; a word in more texts than ``most`` can't reach it.
    needed = F.pow("share", F.lit(1 - threshold))
    known = small(stored(known.select("kind", "value", needed.alias("needed"), (F.col("texts") / needed).alias("most")), "known"))

    words = found.select("row", F.explode(spoken).alias("word")).join(uses, "word")
    met = around.join(known, ["kind", "value"]).join(words, "row").where(F.col("uses") <= F.col("most") + 1e-6)
    met = stored(met.select("row", "kind", "value", "word", "context", "uses", "needed"), "met")
    # Many texts may hold a kind: one more use without it is assumed, so that a rare word doesn't pass by chance.
    spare = F.when(F.col("value") == "", 1).otherwise(0)
    together = met.groupBy("kind", "value", "word", "uses", "needed").agg(F.count("*").alias("together"), F.count_distinct("context").alias("contexts"))
    revealing = together.where((F.col("contexts") >= min_contexts) & (F.col("together") / (F.col("uses") + spare) >= F.col("needed") - 1e-9))
    revealing = small(stored(revealing.select("kind", "value", "word"), "revealing"))
    terms = met.join(revealing, ["kind", "value", "word"]).groupBy("row").agg(F.collect_set("word").alias("told"))
    told = F.filter("forms", lambda form: F.array_contains("told", F.lower(form)))
    pattern = F.concat(F.lit(BEFORE_WORD + "(?:"), F.array_join(told, "|"), F.lit(")" + AFTER_WORD))
    term = F.transform(located(F.col("text"), pattern), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value")))
    term = F.when(F.col("told").isNotNull(), term).otherwise(F.array().cast(_SPAN))
    return found.join(terms, "row", "left").select(F.col("id").alias(id_col), *KINDS, term.alias("term"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[…]``; overlapping spans become one mark."""
    none = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        gap = span["start"] - state["at"]
        out = F.when(gap >= 0, F.concat(state["out"], F.substring(text, state["at"] + 1, gap), F.lit("[…]"))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(F.array_sort(spans), none, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
