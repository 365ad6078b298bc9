"""The text operators against plain Python versions, on small rows built here."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import decontamination, disclosure, exact_duplicates, language, near_duplicates, quality, repeated_lines, sharding

SYLLABLES = ["ka", "lo", "mi", "ter", "san", "vu", "pre", "don", "ix", "qua", "el", "for"]


def prose(rng: np.random.Generator, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, repeated rows and ids, and columns named like results."""
    rng = np.random.default_rng(5)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 90, 60)]
    near = [t.rsplit(" ", 1)[0] + " kamika" for t in texts[:25]]
    texts += near + texts[:10] + [t.replace(" ", "\n\t", 3) for t in texts[10:20]] + [None, None, "", " \n", "Ä", "x" * 5000, " ".join(["ka"] * 900)]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (7, "another text with a used id", "kept", 1), (None, texts[2], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row long")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, kept string, row long")


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(odd_docs, no_docs):
    rows = odd_docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[root(i)] = root(j)
    low = defaultdict(list)
    for i, r in enumerate(rows):
        low[root(i)].append(r.doc_id)
    smallest = {g: min((x for x in ids if x is not None), default=None) for g, ids in low.items()}
    expected = Counter((r.doc_id, p, smallest[root(i)]) for i, (r, p) in enumerate(zip(rows, prints)))
    got = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.group) for r in got) == expected
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_bit_sliced_links_equal_all_pairs():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 6, np.uint64)
    members = np.unique(np.concatenate([centre, *(centre[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (6, 60), np.uint64)))]))
    bucket = np.sort(rng.integers(0, 3, len(members)))
    a, b = near_duplicates.links(members, bucket, 2)
    expected = {(i, j) for j in range(len(members)) for i in range(j) if bucket[i] == bucket[j] and np.bitwise_count(members[i] ^ members[j]) <= 2}
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist())} == expected
    assert len(a) == len(expected)


def test_exact_duplicates_keep_the_smallest_id(odd_docs, no_docs):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd_docs.collect()]
    ids = defaultdict(list)
    for r, text in zip(odd_docs.collect(), normal):
        ids[text].append(r.doc_id)
    expected = Counter(
        (r.doc_id, min((i for i in ids[t] if i is not None), default=None), len(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(odd_docs.collect(), normal)
    )
    got = exact_duplicates.exact_duplicates(odd_docs, hash_all=True).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys((hashlib.sha256(t.encode()).hexdigest() for t in ids), 1)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    only_needed = exact_duplicates.exact_duplicates(odd_docs).collect()
    assert all((r.text_sha256 is None) <= (r.group_size == 1) for r in only_needed)
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0


def test_shards_hold_every_row_once_in_exact_sizes(odd_docs, no_docs):
    got = sharding.shuffle_into_shards(odd_docs.repartition(7), 8, block_rows=4).collect()
    key = lambda r: (r.doc_id, r.text, r.kept, r.row)
    assert Counter(map(key, got)) == Counter(map(key, odd_docs.collect()))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {s: sorted(x) for s, x in slots.items()} == {s: list(range(len(x))) for s, x in slots.items()}
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.shuffle_into_shards(no_docs, 8).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(3)
    for good, bad, drawn in ((30, 70, 20), (5 * 10**9, 3 * 10**10, 10**6)):
        values = np.array([sharding.hypergeometric(good, bad, drawn, rng) for _ in range(3000)])
        total = good + bad
        mean = drawn * good / total
        spread = (mean * bad / total * (total - drawn) / (total - 1)) ** 0.5
        assert abs(values.mean() - mean) < 5 * spread / 3000**0.5
        assert abs(values.std() / spread - 1) < 0.08


def plain_spans(text: str, kind: str) -> list[tuple[int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [m.span() for m in re.finditer(patterns[kind], text) if valid(m[0])]


def test_personal_data_spans_equal_plain_matching(spark, no_docs):
    # Made-up addresses and numbers.
    texts = [
        "é 𝒳 write to a.b@c.de or x@y, x_1@mail.example.org!", "hosts 10.0.0.1, 300.1.1.1.1.1 and 1.2.3.4.5.6.7.8", "card 4012 8888 8888 1881 and 4012-8888-8888-1882",
        "call +44 (20) 7946.0958 or +1 2", "4012888888881881 a@b.c a@b.c@d.ef_x@g.hi", None, "", "7" * 30000, "1.1.1.1 " * 300, "+" + "1 " * 40,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in disclosure.find_disclosures(docs).collect():
        for kind in disclosure.KINDS:
            assert [(s.start, s.end) for s in r[kind]] == plain_spans(texts[r.doc_id] or "", kind), (r.doc_id, kind)
    assert disclosure.find_disclosures(no_docs).count() == 0


def test_words_that_give_a_value_away_are_reported(spark):
    # Made-up people: "Zorvath" occurs only beside one address, "office" beside all of them.
    rows = [(i, f"Report {i} says that Zorvath wrote from zed@mail.org about item{i} today.") for i in range(6)]
    rows += [(10 + i, f"Report {i} says that someone wrote from p{i % 7}@mail.org about things today.") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: [s.value for s in r.term] for r in disclosure.find_disclosures(docs).collect()}
    assert all(got[i] == ["zorvath"] for i in range(6))
    assert not any(got[10 + i] for i in range(60))


def test_copies_and_rare_values_do_not_hide_revealing_words(spark):
    # Made-up people: "Zorvath" stands beside one address in three texts of 20 copies each, "inbox" beside addresses seen once.
    rng = np.random.default_rng(12)
    rows = [(i, f"Report {i % 3} says that Zorvath wrote from zed@mail.org about item{i % 3} today.") for i in range(60)]
    rows += [(100 + i, f"{prose(rng, 30)} inbox p{i}@mail.org {prose(rng, 30)}") for i in range(8)]
    rows += [(200 + i, f"{prose(rng, 300)} that says today about wrote from") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: {s.value for s in r.term} for r in disclosure.find_disclosures(docs).collect()}
    assert all("zorvath" in got[i] for i in range(60))
    assert all("inbox" in got[100 + i] for i in range(8))
    assert not any(got[200 + i] for i in range(80))


def test_revealing_words_are_found_anywhere_in_the_text(spark):
    # Made-up people: "Zorvath" opens texts, stands in brackets and ends them, far from the one address.
    rng = np.random.default_rng(13)
    rows = [(i, f"Zorvath {prose(rng, 60)} zed@mail.org {prose(rng, 60)} (Zorvath) {prose(rng, 20)} ZORVATH") for i in range(6)]
    rows += [(100 + i, f"{prose(rng, 150)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.term if s.value == "zorvath"] for r in disclosure.find_disclosures(docs).collect()}
    assert got == {i: [m.span() for m in re.finditer("zorvath", text, re.I)] for i, text in rows}


def test_benchmark_passages_are_found_and_clean_documents_left(spark, no_docs):
    rng = np.random.default_rng(9)
    items = [(i, prose(rng, 30 + i)) for i in range(12)] + [(20, None), (21, ""), (22, "just three words")]
    clean = [(100 + i, prose(rng, 200)) for i in range(20)] + [(150, None), (151, ""), (152, "there are just three words here")]
    planted = [(i, f"{prose(rng, 50)} {t.upper()} {prose(rng, 40)}") for i, t in items[:12]]
    partial = [(50, f"{prose(rng, 10)} {' '.join(items[0][1].split()[:28])} {prose(rng, 9)}"), (51, "Just three  words")]
    docs = spark.createDataFrame(clean + planted + partial, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (16_000_000, 500):
        got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench, block_bytes=size).collect()}
        assert got == {(i, i) for i in range(12)} | {(50, 0), (51, 22), (152, 22)}
    assert decontamination.contaminated(no_docs, bench).count() == 0
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_multi_index_finds_every_item_within_the_radius():
    rng = np.random.default_rng(2)
    index = decontamination.BenchmarkIndex([prose(rng, 40) for _ in range(200)], 5)
    for p in index.prints[:40]:
        for flips in (0, 10, 20):
            asked = p ^ np.bitwise_or.reduce(np.uint64(1) << rng.permutation(64)[:flips].astype(np.uint64)) if flips else p
            near = np.flatnonzero(np.bitwise_count(index.prints ^ asked) <= decontamination.RADIUS)
            assert set(index.within_radius(asked).tolist()) == set(index.filled[near].tolist())


def test_repeated_passages_stay_in_their_first_document_only(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    passage, other = prose(rng, 60), prose(rng, 50)
    own = [prose(rng, 120) for _ in range(6)]
    rows = [(i, f"{own[i]} {passage}\n{own[i][::-1]}", "x") for i in range(4)] + [(4, f"{other} {own[4]}", "x"), (5, f"{own[5]}  {other}", "x"), (6, own[5], "x"), (7, None, None), (8, own[0][:200], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_words string")
    got = {r.doc_id: r for r in repeated_lines.remove_repeats(docs).collect()}
    assert got[0].text == rows[0][1] and got[4].text == rows[4][1]
    for i in (1, 2, 3):
        assert got[i].text == f"{own[i]} {own[i][::-1]}" and got[i].removed_words == 60
    assert got[5].text == f"{own[5]}  " and got[6].text == "" and got[7].text is None
    assert got[8].text in ("", rows[8][1])
    everything = repeated_lines.remove_repeats(odd_docs).collect()
    assert len(everything) == odd_docs.count()
    assert repeated_lines.remove_repeats(no_docs).count() == 0


def test_long_lines_go_and_short_ones_stay(spark):
    rng = np.random.default_rng(14)
    notice = "This text may be copied freely by all who read it."
    own = [prose(rng, 12) for _ in range(5)]
    rows = [(i, f"{a}\n{notice}\r\nAll rights reserved.") for i, a in enumerate(own)]
    # Two made-up programs that end alike.
    programs = [f"int {name}(int n) {{\n    for (int i = 0; i < n; i++) {{\n        {name}_step(i);\n    }}\n    return 0;\n}}\n" for name in ("load", "save")]
    rows += [(10 + i, text) for i, text in enumerate(programs)]
    got = {r.doc_id: r for r in repeated_lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert [got[10].text, got[11].text] == programs and got[0].text == rows[0][1]
    for i in range(1, 5):
        assert got[i].text == f"{own[i]}\nAll rights reserved." and got[i].removed_words == 11


def test_removed_words_are_exactly_those_of_long_repeats(spark):
    rng = np.random.default_rng(21)
    shared = [prose(rng, n).split() for n in (52, 60, 90, 30)]
    texts = []
    for _ in range(40):
        parts = [shared[rng.integers(4)][: rng.integers(25, 91)] if rng.random() < 0.5 else prose(rng, 30).split() for _ in range(5)]
        texts.append(sum(parts, []))
    got = {r.doc_id: r for r in repeated_lines.remove_repeats(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)).collect()}
    seen: dict[tuple, tuple[int, int]] = {}
    places = [(i, at) for i, t in enumerate(texts) for at in range(len(t))]

    def repeated(size):
        """Words inside a run of ``size`` words that stands earlier."""
        seen.clear()
        found = set()
        for i, at in places:
            run = tuple(texts[i][at : at + size])
            if len(run) == size and seen.setdefault(run, (i, at)) != (i, at):
                found |= {(i, at + k) for k in range(size)}
        return found

    sure, possible = repeated(50), repeated(26)
    for i, text in enumerate(texts):
        removed = len(text) - len(got[i].text.split())
        assert removed == got[i].removed_words
        assert sum(d == i for d, _ in possible) >= removed
        assert removed >= 0.7 * sum(d == i for d, _ in sure)


def test_language_of_held_out_and_mixed_text(spark, no_docs):
    rng = np.random.default_rng(8)
    endings = {"aa": "ix", "bb": "um", "cc": "ey"}

    def text(lang, n):
        return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) + endings[lang] for _ in range(n))

    langs = list(endings)
    model = language.fit([text(x, 60) for x in langs * 20], langs * 20, steps=25)
    mixed = pa.array([text("aa", 12) + " " + text("bb", 12)])
    _, chance = language.label_words(model, mixed)
    assert [model.languages[i] for i in chance.argmax(axis=1)] == ["aa"] * 12 + ["bb"] * 12
    rows = [(i, text(langs[i % 3], 1 + i), "old") for i in range(30)] + [(90, None, None), (91, "12 % 7", None), (92, "", None)]
    got = language.identify(spark.createDataFrame(rows, "doc_id int, text string, lang_pred string"), model).collect()
    assert [r.lang_pred for r in sorted(got)] == [langs[i % 3] for i in range(30)] + ["und"] * 3
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert language.identify(no_docs, model).count() == 0
    unnamed = spark.createDataFrame([(None, text(langs[i % 3], 20), langs[i % 3]) for i in range(600)], "doc_id long, text string, lang string")
    assert language.train(unnamed, F.lit(True), per_language=30).languages == langs


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(6)
    near, change = rng.random((5, 2)), rng.random((2, 2))
    got, _ = language.forward_backward(near, change, np.array([0, 3, 3, 5]))
    for a, b in ((0, 3), (3, 5)):
        total = np.zeros((b - a, 2))
        for path in np.ndindex(*[2] * (b - a)):
            p = np.prod([near[a + i, y] for i, y in enumerate(path)]) * np.prod([change[x, y] for x, y in zip(path, path[1:])])
            for i, y in enumerate(path):
                total[i, y] += p
        assert np.allclose(got[a:b], total / total.sum(axis=1, keepdims=True))


def test_grades_follow_the_ratings(spark, no_docs):
    # Made-up text: "grim" words make a grade worse, "fine" words better.
    rng = np.random.default_rng(7)

    def text(grade):
        return prose(rng, 40) + " grim" * (2 - grade) * 2 + " fine" * grade

    rows = [(i, text(i % 3), i % 3) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id int, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(5, None), (None, 1)], "doc_id int, grade int")
    model = quality.train(docs, ratings)
    got = {r.doc_id: r for r in quality.grade(docs, model, at_least=2).collect()}
    right = sum(round(got[i].expected_grade) == g for i, _, g in rows[600:])
    assert right > 170 and got[900].expected_grade == 0 and got[901].tail_probability == 0
    assert quality.train(docs, ratings.limit(0)) is None
    for missing, best in ((2, 1), (1, 2), (0, 2)):
        part = quality.grade(docs, quality.train(docs, ratings.where(ratings.grade != missing)), at_least=2)
        of = {r.doc_id: r for r in part.collect()}
        assert sum(of[i].expected_grade > best - 0.5 for i, _, g in rows if g == best) > 200
        assert all((r.tail_probability == 0) == (missing == 2 or r.doc_id >= 900) for r in of.values())
    assert quality.grade(docs, None, at_least=2).where("expected_grade is null").count() == docs.count()
    assert quality.grade(no_docs, model, at_least=2).count() == 0


def test_a_long_run_beside_an_at_sign_ends_soon(spark):
    # Made up: an encoded image next to an address, and digits without an end.
    run = "A1b2" * 250_000
    rows = [(1, f"{run} @ me.you@example.org"), (2, run), (3, "7" * 1_000_000 + ".1.2.3"), (4, f"x@{run}"), (5, "a@b.com_c@d.org%e@f.net 1.2.3.4.5.6.7.8.9")]
    got = {r.doc_id: r for r in disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [len(got[i].email) for i in range(1, 6)] == [1, 0, 0, 0, 3] and [len(got[i].ip) for i in range(1, 6)] == [0, 0, 0, 0, 2]


def test_shuffle_draws_do_not_repeat_in_other_partitions(spark):
    # The same draws as the shuffle's two permutations.
    drawn = spark.range(0, 400, 1, 4).select(F.rand(11).alias("leave"), F.rand(11 + sharding._APART).alias("arrive")).collect()
    assert not {r.leave for r in drawn} & {r.arrive for r in drawn}
