"""Licence notices in texts, ranked by conditional compression and confirmed by their words.

A passage that says what a template says compresses better once the compressor has seen
the template. Texts are taken in blocks of about a template's length, and each block is
compressed with every template as raw zstandard dictionary. The templates are then
compared with the block word by word, the one that saves most first, and of those that
fit the same words it names the licence. Up to one word in ``WORDS_PER_DIFFERENCE`` may be
another, missing or added, but not a licence's name or version. Line breaks and comment
marks don't count.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual wordings of licence notices; _ stands for any words, such as a holder's name or years.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Licensed under the terms of the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Licensed under the BSD _ License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "licensed under the GNU General Public License v2.0."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "licensed under the GNU General Public License v3.0."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL", "licensed under the GNU Lesser General Public License _"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License _"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0."),
    ("proprietary", "All rights reserved."),
]

#: Identifiers in lines such as "SPDX-License-Identifier: MIT", by licence.
IDENTIFIERS = {
    "Apache-2.0": ["Apache-2.0"], "MIT": ["MIT"], "ISC": ["ISC"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "MPL-2.0": ["MPL-2.0"], "CC0-1.0": ["CC0-1.0"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"], "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"], "AGPL-3.0": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
}
TEMPLATES += [(name, f"SPDX-License-Identifier: {one}") for name, own in IDENTIFIERS.items() for one in own]

WORDS_PER_DIFFERENCE = 5

CUES = r"(?i)licen[sc]e|\bcc(?:0|\b)|reserved|software|redistribution|binary|modification|permitted|conditions|permission|modify|distribute|hereby"
"""Words of which a notice has one, whichever of its words differ; text without them isn't compressed."""

MARKS = r"\s#*/%;|<>!=-"
"""White space and the characters that mark comments, for use in a regular expression's set."""
PARAGRAPH_END = re.compile(rf"\n[{MARKS}]*\n")
LINE_START = re.compile(rf"(?m)^[{MARKS}]*(?:(?:rem|dnl)\b[{MARKS}]*)?", re.IGNORECASE)
LINE_BREAK = re.compile(r"[\s*#/|]*\n\s*")
HYPHEN_BREAK = re.compile(r"(?<=\w-)[\s*#/|]*\n\s*(?=\w)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")

NOTICES = "array<struct<license: string, sentence: string, saved: double, extra_words: int>>"


def _word(text: str) -> str:
    return text.strip(".,;:()\"'*#/").lower()


def _words(text: str) -> list[str]:
    return [w for w in map(_word, text.split()) if w]


class Wording(NamedTuple):
    """A template's words; ``fixed``: names and versions, which may not differ; ``open``: words after which any others may stand."""

    words: list[str]
    fixed: list[bool]
    open: list[bool]

    @property
    def tolerance(self) -> int:
        return len(self.words) // WORDS_PER_DIFFERENCE

    @property
    def reach(self) -> int:
        """Words that a notice may take up, as the next power of two."""
        return 1 << (len(self.words) + self.tolerance - 1).bit_length()


@lru_cache(maxsize=1)
def wordings() -> list[Wording]:
    found = []
    for _, text in TEMPLATES:
        parts = text.removesuffix("_").split()
        kept = [i for i, part in enumerate(parts) if part != "_"]
        fixed = [i > 0 and re.search(r"[A-Z0-9]", parts[i]) is not None for i in kept]
        found.append(Wording([_word(parts[i]) for i in kept], fixed, [parts[i + 1 : i + 2] == ["_"] for i in kept]))
    return found


@lru_cache(maxsize=1)
def _compressors() -> tuple:
    plain = zstandard.ZstdCompressor(level=9)
    kind = zstandard.DICT_TYPE_RAWCONTENT
    seen = [zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=kind)) for _, text in TEMPLATES]
    return plain, seen


@lru_cache(maxsize=1 << 12)
def _saved(block: str, reach: int) -> list[tuple[int, int]]:
    """(bytes saved, template): by how much each template of that ``reach`` makes ``block`` compress better, the most first."""
    plain, seen = _compressors()
    data = block.encode()
    size = len(plain.compress(data))
    saved = [(size - len(seen[i].compress(data)), i) for i, wording in enumerate(wordings()) if wording.reach == reach]
    return sorted(saved, key=lambda s: -s[0])


def _share_saved(sentence: str, template: int) -> float:
    plain, seen = _compressors()
    return 1 - len(seen[template].compress(sentence.encode())) / len(plain.compress(sentence.encode()))


def places(wording: Wording, words: list[str], ends: list[bool]) -> list[tuple[int, int, int]]:
    """(differences, first, last) of the places in ``words`` that say the wording within its tolerance.

    ``ends`` marks words that end a sentence. Only words of the wording itself may do so
    within a notice. No word may stand between two fixed ones.
    """
    n, most, found, there = len(wording.words), wording.tolerance, [], set(words)
    missing = [fixed for own, fixed in zip(wording.words, wording.fixed) if own not in there]
    if any(missing) or len(missing) > most:
        return []
    never = (most + 1, 0)
    before = [never] * (n + 1)  # by number of words of the template so far: (differences, first word)
    for at, word in enumerate(words):
        before[0], now = (0, at), [never] * (n + 1)
        for i, own in enumerate(wording.words):
            if word == own:
                best = never if wording.open[i] and ends[at] else before[i]
            elif wording.fixed[i] or ends[at]:
                best = never
            else:
                best = (before[i][0] + 1, before[i][1])
            if i + 1 < n and not ends[at]:
                if wording.open[i]:
                    best = min(best, before[i + 1])
                elif not (wording.fixed[i] and wording.fixed[i + 1]):
                    best = min(best, (before[i + 1][0] + 1, before[i + 1][1]))
            if i and not wording.fixed[i]:
                best = min(best, (now[i][0] + 1, now[i][1]))
            now[i + 1] = best
        if now[n][0] <= most:
            found.append((*now[n], at))
        before = now
    return found


def notices(paragraph: str) -> list[dict]:
    """The licences that ``paragraph`` declares, in order, each with the sentence around its wording.

    A sentence also ends with its line, except within the wording. ``saved`` is the share
    of the sentence's compressed size that knowing the template saves.
    """
    text = HYPHEN_BREAK.sub("", LINE_START.sub("", paragraph))
    tokens = [(w, m.start(), m.end()) for m in re.finditer(r"\S+", text) if (w := _word(m[0]))]
    words, ends = [w for w, _, _ in tokens], [text[end - 1] in ".!?" for _, _, end in tokens]
    cue, found, opened = re.compile(CUES), [], {}
    for reach in sorted({w.reach for w in wordings()}):
        for start in range(0, len(words), reach):  # a notice that starts in the first half of a block ends in it
            own, own_ends = words[start : start + 2 * reach], ends[start : start + 2 * reach]
            block = LINE_BREAK.sub(" ", text[tokens[start][1] : tokens[start + len(own) - 1][2]])
            if not cue.search(block):
                continue
            for saved, i in _saved(block, reach):
                if any(wordings()[i].open):  # may reach beyond the block
                    opened[i] = max(saved, opened.get(i, 0))
                else:
                    found += [(differences, -saved, start + first, start + last, i) for differences, first, last in places(wordings()[i], own, own_ends) if first < reach]
    for i, saved in opened.items():
        found += [(differences, -saved, first, last, i) for differences, first, last in places(wordings()[i], words, ends)]
    chosen = []
    for differences, _, first, last, i in sorted(found, key=lambda f: (f[1], f[0])):
        if all(last < a or first > b for a, b, _ in chosen):
            ends_before = SENTENCE_END.finditer(text, 0, tokens[first][1])
            begin = max((m.end() for m in ends_before), default=0)
            end = SENTENCE_END.search(text, tokens[last][2])
            sentence = LINE_BREAK.sub(" ", text[begin : end.start() if end else len(text)])
            chosen.append((first, last, {"license": TEMPLATES[i][0], "sentence": sentence, "saved": _share_saved(sentence, i), "extra_words": len(_words(sentence)) - len(wordings()[i].words)}))
    return [one for _, _, one in sorted(chosen, key=lambda f: f[0])]


def notice(sentence: str) -> dict | None:
    """The first licence that ``sentence`` declares, or None."""
    return next(iter(notices(sentence)), None)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, licenses (sorted, each once) and notices, every passage that declares one with its sentence.

    The whole text is searched, paragraph by paragraph; line breaks and comment
    marks count as spaces. Texts without notices, NULL and empty ones too, have
    empty lists; repeated rows are returned each.
    """
    cue = re.compile(CUES)

    @F.arrow_udf(NOTICES)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("sentence", pa.string()), ("saved", pa.float64()), ("extra_words", pa.int32())]))
        return pa.array([[n for p in PARAGRAPH_END.split(text.as_py()) if cue.search(p) for n in notices(p)] for text in texts], kind)

    text = F.when(F.col(text_col).rlike(CUES), F.col(text_col)).otherwise("")
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("searched")).select("doc_id", find("searched").alias("notices"))
    return found.select("doc_id", F.sort_array(F.array_distinct("notices.license")).alias("licenses"), "notices")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences it declares."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
