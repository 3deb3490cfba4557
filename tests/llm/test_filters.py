"""Line rules, line templates, benchmark passages and licences."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import contamination, licences, line_rules, line_templates
from tests.llm.conftest import prose


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {j for i, r in enumerate(runs) if times[r] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_line_counts(odd_docs, odd_texts, no_docs):
    rows = line_rules.clean_lines(odd_docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *counts(t)) for i, t in odd_texts)
    assert {r.doc_id for r in rows if r.kept} == {1, 2, 6, 7, 11, None}
    assert {r["shard"] for r in rows} == {"mine"}
    assert line_rules.clean_lines(no_docs).count() == 0


@pytest.mark.parametrize(("line", "stays"), [
    ("An ordinary sentence ends here.", True), ("No end to this one", False), ("Home | News | Sport | More. ", False),
    ("Log in. Sign up. Search.", False), ("We use care. All Rights Reserved.", False), ("Stop!! It!! Now!! Please!!", False), ("", True),
])
def test_line_rules(spark, line, stays):
    text = prose(5, 60) + "\n" + line
    row = line_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.clean_text == (text if stays else prose(5, 60)) and row.kept


def test_recurring_lines_stay_in_the_first_document(spark, no_docs):
    shared = prose(6, 55).replace("\n", " ")
    words = shared.split()
    edited = " ".join([*words[:-2], "changed", words[-1]])
    texts = [
        (1, f"Own words of the first one here.\n{shared}"), (2, f"{shared}\nOwn words of the second one here."), (3, f"Own words of the third one here.\n{edited}"),
        (4, "Joined to its own words of the fourth. " + shared), (5, "Served on 2020-01-02 in 15 ms today."), (6, "Served on 2021-11-12 in 7 ms today."),
        (7, "Yes.\nYes."), (8, "Yes."), (9, None), (None, "Nobody has this line of text."),
        *((i, f"Served on 2022-02-{i} in {i} ms today.") for i in range(21, 24)),
    ]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert {i: r.clean_text for i, r in got.items()} == {
        1: texts[0][1], 2: "Own words of the second one here.", 3: "Own words of the third one here.", 4: "Joined to its own words of the fourth.",
        5: texts[4][1], 6: "", 7: "Yes.\nYes.", 8: "Yes.", 9: "", None: texts[9][1], 21: "", 22: "", 23: "",
    }
    assert (got[2].n_words, got[2].n_dropped_words) == (62, 55)
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_lines_that_differ_in_their_figures_stay(spark):
    texts = [(1, "Profit rose to 5 million in 2019."), (2, "Profit rose to 900 million in 2023."), *((i, f"{i} {i + 1} 3.5 -{i} 7 {i}%") for i in range(10, 20))]
    rows = line_templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.clean_text for r in rows} == dict(texts)


def test_copies_of_one_document_can_stay_whole(spark):
    """Made-up documents: a copy with one edit, and one put together from two."""
    a, b = (". ".join(prose(i, 9) + f" w{chr(97 + j)}" for j, i in enumerate(range(k, k + 20))) + "." for k in (100, 200))
    near, both = a.replace("wc.", "edited."), a[: len(a) // 2] + "\n" + b[: len(b) // 2]
    docs = spark.createDataFrame([(1, a), (2, b), (3, near), (4, both), (5, a)], "doc_id bigint, text string")
    whole = {r.doc_id: r.clean_text for r in line_templates.drop_recurring_lines(docs, keep_copies=50).collect()}
    assert {i: whole[i] for i in (1, 2, 3, 5)} == {1: a, 2: b, 3: near, 5: a} and len(whole[4]) < len(both) / 5


@pytest.mark.parametrize("line", ["यह एक साधारण वाक्य है।", "یہ ایک عام جملہ ہے۔", "هل هذه جملة عادية؟", "Սա սովորական նախադասություն է։", "这是一个普通的句子。", "นี่คือประโยคธรรมดา"])
def test_prose_in_any_script_is_kept(spark, line):
    text = "\n".join(f"{line[:-1]} {i}x {i}y {i}z{line[-1]}" for i in range(20))
    row = line_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.clean_text == text and row.kept is not None


def test_recurring_lines_of_odd_rows(odd_docs, odd_texts):
    rows = line_templates.drop_recurring_lines(odd_docs).collect()
    assert len(rows) == len(odd_texts) and {r["row"] for r in rows} == {"r"}
    left = {r.doc_id: r.clean_text for r in rows if r.doc_id}
    assert left[1] and left[2] == "" and left[11] == prose(4, 90)  # both rows of 11 are one document


def brute_hits(texts, items, window=10):
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        words = fold(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[i : i + window]), set()).add(item)
    out = Counter()
    for i, text in texts:
        words, hit, found = fold(text), set(), set()
        for n in {len(p) for p in phrases}:
            for a in range(len(words) - n + 1):
                if (phrase := tuple(words[a : a + n])) in phrases:
                    hit |= set(range(a, a + n))
                    found |= phrases[phrase]
        out[i, len(words), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    return out


def test_benchmark_passages(spark, odd_docs, odd_texts, no_docs):
    items = [(1, prose(2, 40)), (2, "a b c"), (10, prose(1, 60)[30:]), (None, prose(4, 30)), (3, None), (4, "..."), (2, "a b c"), (5, "É é")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_chars in (20_000_000, 200):  # in one pass, in several
        rows = contamination.find_benchmark(odd_docs, benchmark, block_chars=block_chars).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == brute_hits(odd_texts, items)
    assert contamination.find_benchmark(no_docs, benchmark).count() == 0
    assert {r.n_hit for r in contamination.find_benchmark(odd_docs, benchmark.limit(0)).collect()} == {0}


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, f"Before it, {prose(2, 20)} After é it.")], "doc_id int, text string")
    found = contamination.find_benchmark(docs, spark.createDataFrame([(1, prose(2, 20))], "item_id int, text string"))
    assert found.select(contamination.without_spans(F.col("text"), F.col("spans"))).first()[0] == "Before it, \n. After é it."


MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


@pytest.mark.parametrize(("text", "found"), [
    (MIT, ["MIT"]), (MIT.split("\n\n")[1], []), ("Some text.\nThis tool is licensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
    ("Released under the MIT License. All rights reserved.", ["MIT", "all rights reserved"]), ("A licence to print money.", []), (None, []), ("", []),
])
def test_licences(spark, text, found):
    row = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.licences == found


GNU_HEADER = """Copyright (C) 2020 Someone

This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1} General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version."""

BSD = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """ Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
BSD_ADVERT = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Someone.
"""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("comment", ["", "# ", " * "])
def test_standard_headers(spark, comment):
    texts = {
        GNU_HEADER.format(";", "", ";", "2"): ["GPL-2.0"], GNU_HEADER.format(":", "", ",", "3"): ["GPL-3.0"], GNU_HEADER.format(";", "", ";", "3"): ["GPL-3.0"],
        GNU_HEADER.format(";", "Library", ";", "2"): ["LGPL-2.0"], GNU_HEADER.format(";", "Lesser", ";", "2.1"): ["LGPL-2.1"],
        GNU_HEADER.format(":", "Lesser", ",", "3"): ["LGPL-3.0"], GNU_HEADER.format(":", "Affero", ",", "3"): ["AGPL-3.0"],
        MPL: ["MPL-2.0"], APACHE: ["Apache-2.0"], ISC: ["ISC"], MIT: ["MIT"], BSD: ["BSD-2-Clause"],
        BSD + "3." + BSD_NAMES.format("the copyright holder"): ["BSD-3-Clause"],
        BSD + "3." + BSD_NAMES.format("Example Inc."): ["BSD-3-Clause"],
        BSD + BSD_ADVERT + "4." + BSD_NAMES.format("the University"): ["BSD-4-Clause"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.": ["CC-BY-SA-4.0"],
    }
    rows = [(i, "\n".join((comment + line).rstrip() for line in text.split("\n"))) for i, text in enumerate(texts)]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


@pytest.mark.parametrize(("text", "found"), [
    ("Texts licensed under CC BY 4.0\nSee below for the code\n\n" + MIT, ["MIT", "CC-BY-4.0"]),
    ("Texts licensed under CC BY 4.0\nFonts licensed under the ISC License\nData released under CC0\n" + MIT, ["MIT", "ISC", "CC0-1.0", "CC-BY-4.0"]),
    ("Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + BSD, ["BSD-2-Clause", "all rights reserved"]),
    (BSD + "3." + BSD_NAMES.format("Someone") + "\n\nParts of it:\n\n" + BSD, ["BSD-2-Clause", "BSD-3-Clause"]),
])
def test_notices_and_licence_texts_in_one_document(spark, text, found):
    row = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert row.licences == found


def test_licence_tags_and_short_names(spark):
    # Made-up notices for the test.
    texts = {
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR bsd-3-clause */": ["GPL-2.0", "BSD-3-Clause"],
        "# spdx-license-identifier: Zlib and more text": ["Zlib"],
        "# SPDX-License-Identifier: LGPL-2.1+.\n# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "SPDX-License-Identifier: NONE\nSPDX-License-Identifier:\nMIT": [],
        "Licensed under the MIT License.\nSPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "This program is licensed under GPLv3.": ["GPL-3.0"],
        "License: GNU GPL v2 or later": ["GPL-2.0"],
        "Released under the LGPL-2.1.": ["LGPL-2.1"],
        "Text available under the Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "Pictures are licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "We compared GPLv3 with other licences.": [],
    }
    docs = spark.createDataFrame([(i, t, "mine", "r", "n") for i, t in enumerate(texts)], "doc_id int, text string, _row string, row string, Licences string")
    found = licences.find_licences(docs)
    assert found.columns == ["doc_id", "text", "_row", "row", "licence_sentences", "licences"]
    rows = found.orderBy("doc_id").collect()
    assert [r.licences for r in rows] == list(texts.values())
    assert {(r["_row"], r["row"]) for r in rows} == {("mine", "r")}
    assert rows[0].licence_sentences == ["spdx:MIT"]


def test_licences_of_long_repeated_and_no_texts(spark, odd_docs, no_docs):
    assert licences.find_licences(no_docs).collect() == []
    assert {tuple(r.licences) for r in licences.find_licences(odd_docs).collect()} == {()}
    long = "Some words of a long text. " * 50_000 + "\n" + MIT
    rows = licences.find_licences(spark.createDataFrame([(1, long), (1, long)], "doc_id int, text string")).collect()
    assert [r.licences for r in rows] == [["MIT"], ["MIT"]]


def test_licence_sentences_are_in_the_form_that_texts_are_brought_to(spark):
    forms = [(form,) for forms in licences.SENTENCES.values() for form in forms]
    found = spark.createDataFrame(forms, "form string").select("form", licences.sentences(F.col("form")).alias("parts"), licences.plain(F.col("form")).alias("plain"))
    assert [r.form for r in found.collect() if r.parts != [r.form] or r.plain != r.form] == []


def test_every_licence_sentence_has_a_hint_and_a_rule():
    for name, forms in licences.SENTENCES.items():
        assert all(any(h in form for h in licences.HINTS) for form in forms), name
    assert {x for rules in licences.RULES.values() for rule in rules for x in rule} == set(licences.SENTENCES)
