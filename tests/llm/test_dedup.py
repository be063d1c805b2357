"""Duplicate search on whole texts, lines, shingles and passages, against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from factline.llm import substring_dedup
from factline.llm.components import connected_groups
from factline.llm.exact_dedup import exact_duplicates
from factline.llm.line_dedup import MIN_CHARS, segments, within_edits, without_repeated_lines
from factline.llm.minhash_dedup import marks, near_duplicates, shingle_set, shingles
from factline.llm.substring_dedup import without_repeated_passages
from factline.llm.words import codes


def test_exact_duplicates(odd_documents):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_documents).collect()}
    assert got[1] == (1, 3, True) and got[4] == got[10] == (1, 3, False)
    assert got[2] == (2, 2, True) and got[3] == (2, 2, False)  # NULL counts as empty
    assert got[7] == (7, 1, True)  # one space isn't empty
    assert exact_duplicates(odd_documents.where("false")).count() == 0


def test_near_duplicates(odd_documents):
    got = {r.doc_id: r.keep_id for r in near_duplicates(odd_documents).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 1, 5: 5, 6: 6, 7: 2, 8: 1, 9: 9, 10: 1}
    assert near_duplicates(odd_documents.where("false")).count() == 0


def test_connected_groups_follow_chains(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 2), (3, 3), (2, 50)]
    groups = {r.id: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == {i: 10 for i in range(10, 41)} | {2: 2, 3: 2, 50: 2}


def test_edit_distance_agrees_with_the_built_in_one(spark):
    texts = ["", "a", "ab", "ba", "abab", "babab", "abba", "aabba", "bbaab", "x" * 30 + "ab", "x" * 30 + "b"]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for edits in (1, 2):
        assert df.where(within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_repeated_lines_go_but_for_the_first(spark):
    long = "a line that is long enough"
    rows = [(1, f"{long}\nab\n\nab"), (2, f"{long}s\nac\n{long}er"), (3, None), (4, long)]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: f"{long}\nab\n", 2: f"ac\n{long}er", 3: "", 4: ""}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_longer_lines_may_differ_by_more_edits(spark):
    rng, lines = random.Random(5), []
    for size in [20, 39, 40, 41, 59, 60, 62, 79, 80, 83, 100, 159, 160, 161, 322, 640] * 3:
        line = "".join(rng.choice("abcdefgh ") for _ in range(size))
        lines.append(line)
        for edits in range(1, 6):
            other = line
            for _ in range(edits):
                at = rng.randrange(len(other))
                other = other[:at] + rng.choice(["", "X", "Y" + other[at]]) + other[at + 1 :]
            lines.append(other)
    near = lambda a, b: abs(len(a) - len(b)) < 5 and edit_distance(a, b) <= min(len(a) // 20, len(b) // 20, 4) and min(len(a), len(b)) >= 20
    family = lambda i: range(i // 6 * 6, i)
    left = [b for i, b in enumerate(lines) if not any(a == b or near(a, b) for a in (lines[j] for j in family(i)))]
    out = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r.text for r in out.where("text != ''").orderBy("doc_id").collect()] == left


def test_few_lookups_find_every_line_within_four_edits(spark):
    def keys(lines, moved):
        found = [[] for _ in lines]
        for r in segments(spark.createDataFrame(list(enumerate(lines)), "id long, line string"), moved).collect():
            found[r.id].append(r.key)
        return found

    counts = [len(k) for k in keys(["x" * n for n in (MIN_CHARS + 10, 50, 70, 90, 200, 80, 160)], moved=True)]
    assert counts == [2, 5, 8, 13, 13, 8 + 13, 13 + 13]  # the last two may also be near lines of the size class below
    rng, early, late = random.Random(8), [], []
    for size in [80, 99, 100, 103, 160, 300] * 40:
        line = other = "".join(rng.choice("abcdefgh é漢") for _ in range(size))
        for _ in range(4):
            at = rng.randrange(len(other) + 1)
            other = other[:at] + rng.choice(["", "X", "Y" + other[at : at + 1]]) + other[at + 1 :]
        if len(other) >= 80:
            early += [line, other]
            late += [other, line]
    assert all(set(a) & set(b) for a, b in zip(keys(early, moved=False), keys(late, moved=True)))


def test_lines_that_share_most_of_their_text(spark):
    start = "the same long start of many lines, number "
    lines = [f"{start}{n * 37 % 1000:03d}{'x' * (n % 3)}" for n in range(400)]
    near = lambda a, b: edit_distance(a, b) <= min(len(a), len(b)) // 20
    left = [b for i, b in enumerate(lines) if not any(near(a, b) for a in lines[:i])]
    out = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert sorted(r.text for r in out.where("text != ''").collect()) == sorted(left)


def test_near_duplicates_lose_no_link_in_a_family(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:at] + [f"new{n}"] * (n % 4) + base[at:]) for n in range(120) for at in [n * 7 % 60]]
    shingled = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(shingled[a] & shingled[b]) >= 0.8 * len(shingled[a] | shingled[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.keep_id for r in got.orderBy("doc_id").collect()] == group


def test_near_duplicates_that_repeat_a_passage_unequally(spark):
    rows = []
    for n in range(8):
        words = [f"w{n}_{i}" for i in range(500)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words + words[100:154] * 30))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.keep_id for r in got.orderBy("doc_id").collect()] == [i // 2 * 2 for i in range(16)]


def test_marks_never_differ_more_than_the_shingles():
    words = [f"w{i}" for i in range(300)]
    sets = [shingle_set(shingles(" ".join(words[a:b]))) for a, b in [(0, 0), (0, 3), (0, 90), (1, 90), (10, 120), (0, 300), (200, 300)]]
    for a in sets:
        for b in sets:
            assert np.unpackbits((marks(a) ^ marks(b)).view(np.uint8)).sum() <= len(np.setxor1d(a, b))


def without_repeated_windows(texts: list[str]) -> list[str]:
    """Each text without the words in a window of 35 that also starts elsewhere."""
    words = [t.split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    covered = [{j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)} for w in words]
    return [" ".join(x for i, x in enumerate(w) if i not in c) for w, c in zip(words, covered)]


@pytest.mark.parametrize("group", [50_000, 3, 1])
def test_repeated_passages_of_any_prefix_length(spark, monkeypatch, group):
    """Frequent prefixes go other ways than rare ones; all must give the same."""
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", group)
    rng = random.Random(group)
    passage = [f"p{i}" for i in range(90)]
    texts = []
    for n in range(24):
        start = rng.randrange(60)
        shared = passage[start : start + rng.choice([20, 35, 36, 60])]
        texts.append(" ".join([f"a{n}_{i}" for i in range(rng.randrange(40))] + shared * rng.choice([1, 1, 2]) + [f"b{n}_{i}" for i in range(rng.randrange(40))]))
    texts += texts[:3] + ["", "short text", "short text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [" ".join(r.text.split()) for r in without_repeated_passages(docs).orderBy("doc_id").collect()]
    assert got == without_repeated_windows(texts)


def test_passages_that_differ_in_words_of_similar_codes_stay(spark):
    """The two words share the 32 low bits of their codes, so only the whole codes tell their passages apart."""
    one, other = codes([b"item37169", b"item45696"])
    assert one != other and np.uint32(one & np.uint64(2**32 - 1)) == np.uint32(other & np.uint64(2**32 - 1))
    texts = [" ".join([f"w{i}" for i in range(17)] + [w] + [f"v{i}" for i in range(17)]) for w in ("item37169", "item45696")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in without_repeated_passages(docs).orderBy("doc_id").collect()] == texts


def test_repeated_passages(odd_documents):
    texts = {r.doc_id: (r.text or "").split() for r in odd_documents.collect()}
    seen = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    out = without_repeated_passages(odd_documents)
    assert out.columns == odd_documents.columns
    for row in out.collect():
        words = texts[row.doc_id]
        covered = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row.text.split() == [w for i, w in enumerate(words) if i not in covered]
    assert without_repeated_passages(odd_documents.where("false")).count() == 0
