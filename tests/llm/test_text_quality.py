"""Quality rules, licence notices and the text of web pages."""

import re
import textwrap

from factline.llm.html_text import Blocks, labels, page_text, trained, training_pages
from factline.llm.license_scan import CUES, TEMPLATES, license_notices, notice, notices, wordings
from factline.llm.quality_rules import host_rates, quality_verdicts


def test_counts_and_base_rules(spark):
    rows = [(1, "a b c a b c\n a b c a b c\n#x\n#x", "h"), (2, None, None), (3, " ".join(f"word{i}" for i in range(60)), "h")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (14, 16, 2, 1, 12)
    assert (got[2].n_words, got[2].base_failed, got[2].kept) == (0, True, False)
    assert (got[3].n_repeat_words, got[3].base_failed, got[3].kept) == (0, False, True)


def test_small_hosts_are_judged_by_what_is_usual(spark):
    rows = [("big", i < 10) for i in range(200)] + [("bad", i < 190) for i in range(200)] + [("new", True)]
    rates = {r.host: r.fail_rate for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["big"] < 0.1 and rates["bad"] > 0.9 and rates["big"] < rates["new"] < 1


def test_notices_differ_by_wording(spark):
    assert notice("This file is licensed under the GNU General Public License, version 3.")["license"] == "GPL-3.0"
    assert notice("Licensed under CC BY-NC 4.0.")["license"] == "CC-BY-NC-4.0"
    assert notice("Ask for a license to fish at the town hall.") is None
    rows = [(1, "Text.\nReleased under the MIT License. All rights reserved."), (2, None), (3, "")]
    got = dict(license_notices(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", "licenses").collect())
    assert got == {1: ["MIT", "proprietary"], 2: [], 3: []}


def test_every_wording_is_found_in_wrapped_comments(spark):
    rows, expected = [], []
    for name, wording in TEMPLATES:
        for width in (12, 30, 70, 500):
            lines = textwrap.wrap(f"This program, v. 1, is here. It is {wording.replace('_', '3-Clause')} More text.", width, break_long_words=False)
            for before, after in (("", ""), (" * ", ""), ("// ", ""), ("# ", " #"), ("REM ", "")):
                rows.append((len(rows), "Title\n\n" + "\n".join(before + line + after for line in lines)))
                expected.append([name])
    got = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == expected


def test_notices_in_other_words_are_found():
    terms = next(text for name, text in TEMPLATES if name == "MIT" and "person" in text)
    said = {
        "This tool is distributed under the MIT License.": ["MIT"], "Licensed under the terms of the MIT license": ["MIT"], "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        terms.replace("person", "individual"): ["MIT"], "Made available under the Apache License, Version 2.0.": ["Apache-2.0"], "Photos are shared under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["LGPL"], "Licensed under CC BY ND 4.0.": [],
        "The article compares the MIT License with the Apache License, Version 2.0.": [], "A licence to use the software is permitted under two conditions.": [],
    }
    assert {text: [n["license"] for n in notices(text)] for text in said} == said


def test_no_notice_within_the_tolerance_lacks_a_cue():
    for wording in wordings():
        cues = [fixed for word, fixed in zip(wording.words, wording.fixed) if re.search(CUES, word)]
        assert any(cues) or len(cues) > wording.tolerance, wording.words


def test_notices_anywhere_in_a_long_paragraph():
    for before in range(0, 140, 7):
        text = " ".join(["word"] * before + ["Released under the MIT License."] + ["more"] * 90 + ["text. All rights reserved."])
        assert [n["license"] for n in notices(text)] == ["MIT", "proprietary"]


def test_sentence_of_a_wrapped_notice():
    (found,) = notices("/* Title\n * Source code subject to the terms of the\n * Mozilla Public License, v. 2.0. See below.\n */")
    assert found["sentence"] == "Source code subject to the terms of the Mozilla Public License, v. 2.0." and found["extra_words"] == 2
    assert notices("Licensed under the BSD rules. Ask for a License.") == []


def test_labels_of_pages_not_trained_on():
    model, right, total = trained(), 0, 0
    weights, moves = model
    for page in training_pages(200, seed=99):
        blocks = [own for own, _ in page]
        score = [sum(weights.get(f, 0.0) for f in own) > 0 for own in blocks]
        right += sum(s == bool(label) for s, (_, label) in zip(score, page))
        total += len(page)
    assert right / total > 0.95


def test_page_text_of_broken_markup():
    html = "<title>T</title><script>var t='</p>'</script><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p><b>One\n two.<br><p>Three is a longer sentence, with a comma.</article><footer>&copy; x"
    assert page_text(trained())(html) == "A & B\n\nOne two.\n\nThree is a longer sentence, with a comma."
    assert page_text(trained())("") == "" and labels([], *trained()) == []
    assert [b[0] for b in Blocks("<p>a<p>b<ul><li>c<li>d</ul>").found] == ["a", "b", "c", "d"]


def test_pages_without_an_end_of_the_head():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>no</noscript><script>var a</script>\n"
    for start in (f"{head}<body>", head, f"{head}<noscript>never closed<body>"):
        assert [b[0] for b in Blocks(f"{start}<p>One.<p>Two.").found] == ["One.", "Two."]
    assert [b[0] for b in Blocks(f"{head}Text at once.<p>Two.").found] == ["Text at once.", "Two."]
    sentence = "This is a longer sentence, with a comma."
    assert page_text(trained())(f"{head}<body><article><h1>A</h1><p>{sentence}</article>") == f"A\n\n{sentence}"
