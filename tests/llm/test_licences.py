"""Licence notices in made-up texts."""

from __future__ import annotations

from nimbus.llm.licences import RULES, SENTENCES, document_licences, with_licences
from nimbus.sources.tables import read_table


def found(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, body string").selectExpr("*", "1 as text", "2 as licences")
    rows = {r["id"]: (r["sentence_ids"], r["licences"], r["unmatched"]) for r in with_licences(frame.drop("licences"), "body").collect()}
    return [rows[k] for k in range(len(texts))]


def test_every_rule_over_wrapped_lines(spark):
    texts = ["\n".join(["Some words before."] + [SENTENCES[s][0].replace(" ", "\n # ", 3) + "." for s in used] + ["And after."]) for _, used in RULES]
    for (licence, used), got in zip(RULES, found(spark, texts)):
        assert got == (used, [licence], [])


def test_every_form_of_every_sentence(spark):
    forms = [(name, form) for name, known in SENTENCES.items() for form in known]
    for text in ("{}", "{}.", "Some code\n// {}\nint x;", "/* {} */\n\nAnd after.", "Some words. {}. And after."):
        got = found(spark, [text.format(form) for _, form in forms])
        assert [ids for ids, _, _ in got] == [[name] for name, _ in forms]


def test_identifier_before_other_words(spark):
    got = found(spark, ["SPDX-License-Identifier: MIT License", "SPDX-License-Identifier: MIT-0", "spdx-license-identifier:  mit"])
    assert [licences for _, licences, _ in got] == [["MIT"], [], ["MIT"]]


def test_headers_in_comment_blocks(spark):
    # made-up owner
    name = lambda s: SENTENCES[s][0].replace(" ", "\n", 3)
    mit = ["mit-grant", "mit-notice", "no-warranty"]
    apache = ["apache-named", "apache-comply", "apache-copy", "apache-warranty"]
    address = SENTENCES["apache-copy"][0].replace(" http", "\n\n    http")
    notices = [
        f"Copyright (c) 2015 Foo Bar\n\n{name('mit-grant')}:\n\n{name('mit-notice')}.\n\n{name('no-warranty')}.",
        f"Copyright 2015 Foo Bar\n\n{SENTENCES['apache-named'][1]};\n{name('apache-comply')}.\n{address}\n\n{name('apache-warranty')}.",
    ]
    for mark in ("", " * ", "# ", "//", "-- "):
        got = found(spark, ["\n".join((mark + line).rstrip() for line in notice.split("\n")) for notice in notices])
        assert got == [(mit, ["MIT"], []), (apache, ["Apache-2.0"], [])]


def test_free_software_headers(spark):
    # the usual header, in which semicolons separate the sentences
    header = """
 * This {0} is free software; you can redistribute it and/or modify it under
 * the terms of the GNU {1}General Public License as published by the Free
 * Software Foundation; either version {2} of the License, or (at your option)
 * any later version.
 """
    got = found(spark, [header.format(*x) for x in (("program", "", "2"), ("library", "Lesser ", "2.1"), ("program", "", "3"), ("program", "Other ", "2"))])
    assert [licences for _, licences, _ in got] == [["GPL-2.0-or-later"], ["LGPL-2.1-or-later"], ["GPL-3.0-or-later"], []]


def test_columns_of_the_same_names_are_replaced(spark):
    frame = spark.createDataFrame([("MIT License", 1, 2, 3)], "text string, licences int, sentence_ids int, unmatched int")
    [row] = with_licences(frame).collect()
    assert row.asDict() == {"text": "MIT License", "licences": ["MIT"], "sentence_ids": ["mit-named"], "unmatched": []}


def test_notice_with_wide_margins(spark):
    grant, notice, warranty = (SENTENCES[s][0].replace(" ", "\n" + " " * 200 + "* ") for s in ("mit-grant", "mit-notice", "no-warranty"))
    assert found(spark, [f"{grant}:\n{notice}.\n{warranty}."]) == [(["mit-grant", "mit-notice", "no-warranty"], ["MIT"], [])]


def test_order_repeats_and_odd_texts(spark):
    name = lambda s: SENTENCES[s][0]
    got = found(spark, [
        None, "", "nothing here", "word " * 100_000,
        f"{name('mit-notice')}. {name('mit-grant')}. {name('no-warranty')}.",
        f"{name('cc-by-4-named')}.\n{name('mit-named')}.\n{name('cc-by-4-named')}.",
        f"no full stop before\n{name('mit-named')}\nnor after",
        f"We are {name('mit-named')}.",
    ])
    none = ([], [], [])
    assert got[:4] == [none] * 4
    assert got[4] == (["mit-notice", "mit-grant", "no-warranty"], [], ["mit-notice", "mit-grant", "no-warranty"])
    assert got[5] == (["cc-by-4-named", "mit-named", "cc-by-4-named"], ["MIT", "CC-BY-4.0", "CC-BY-4.0"], [])
    assert got[6] == (["mit-named"], ["MIT"], [])
    assert got[7] == none


def test_documents(spark, sf001, odd):
    notices = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    for folder in (sf001, odd):
        texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
        got = {r["doc_id"]: set(r["licences"]) for r in document_licences(spark, folder).collect()}
        assert got.keys() == texts.keys()
        for notice, licence in notices.items():
            assert {d for d, t in texts.items() if f"\n{notice}" in t} <= {d for d, x in got.items() if licence in x}
