"""Licence sentences and the rules that read them."""

from __future__ import annotations

import re
import textwrap

from stockyard.llm.licenses import CUES, RULES, SENTENCES, scan_licenses
from tests.llm.samples import documents, made_up_texts


def test_every_rule_is_met_by_its_own_sentences(spark):
    texts = [" ".join(SENTENCES[name][-1] for name in names) for _, names in RULES]
    wrapped = [f"Some words before.\n{re.sub('((?:[^ ]+ ){6})', lambda m: m[0].strip() + chr(10), text)}\nand after"
               for text in texts]
    rows = scan_licenses(documents(spark, texts + wrapped)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [[license_id] for license_id, _ in RULES] * 2


def test_order_matters_and_other_text_is_left_alone(spark):
    grant, notice = SENTENCES["mit-grant"][0], SENTENCES["mit-notice"][0]
    texts = [f"{notice} {grant}", f"{grant} Something else. {notice}", "Your driving licence expired. Licensed.",
             "no full stop before\nLICENSED   under CC BY-NC 4.0.\nMore"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [[], ["MIT"], [], ["CC-BY-NC-4.0"]]


def licence_file(heading: str, *paragraphs: str) -> str:
    """A licence file as it is usually laid out, with a made-up holder."""
    return "\n\n".join([heading, "Copyright (c) 2020 Jane Doe", *(textwrap.fill(p, 75) for p in paragraphs)]) + "\n"


def test_whole_licence_files_with_copyright_lines(spark):
    def sentence(name: str) -> str:
        return SENTENCES[name][0]

    bsd = [sentence("bsd-intro"), f"1. {sentence('bsd-source')}", f"2. {sentence('bsd-binary')}"]
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
    files = {
        "MIT": licence_file("MIT License", sentence("mit-grant"), sentence("mit-notice"), warranty),
        "ISC": licence_file("ISC License", sentence("isc-grant"), warranty),
        "BSD-2-Clause": licence_file("BSD 2-Clause License", *bsd, warranty),
        "BSD-3-Clause": licence_file("BSD 3-Clause License", *bsd, f"3. {sentence('bsd-endorse')}", warranty),
        "GPL-3.0-or-later": licence_file("A program", f"{sentence('gpl-program')} {sentence('gpl-terms')}", warranty),
    }
    tight = [re.sub("\n+", "\n", text) for text in files.values()]
    commented = [re.sub("(?m)^", " * ", text) for text in files.values()]
    rows = scan_licenses(documents(spark, [*files.values(), *tight, *commented])).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [[license_id] for license_id in files] * 3


def test_several_licences_each_laid_out_in_its_own_way(spark):
    bsd = "\n".join(textwrap.fill(SENTENCES[name][0], 75) for name in ("bsd-intro", "bsd-source", "bsd-binary"))
    texts = [f"Text and pictures\nLicensed under CC BY 4.0.\n{bsd}", f"{bsd}\n\nFonts\nLicensed under CC0 1.0\nAll else"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [["BSD-2-Clause", "CC-BY-4.0"], ["BSD-2-Clause", "CC0-1.0"]]
    assert [row.sentence_ids[0] for row in rows] == ["cc-by-4-name", "bsd-intro"]


def test_a_longer_licence_hides_a_shorter_one_only_where_it_stands(spark):
    names = ("bsd-intro", "bsd-source", "bsd-binary", "bsd-endorse")
    two, three = (" ".join(SENTENCES[name][0] for name in names[:size]) for size in (3, 4))
    begun, rest = SENTENCES["bsd-intro"][0], " ".join(SENTENCES[name][0] for name in names[1:3])
    texts = [f"{three} {two}", f"{two} {three}", f"{three} {three}", f"{begun} {three} {rest}"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [["BSD-2-Clause", "BSD-3-Clause"]] * 2 + [["BSD-3-Clause"]] * 2


def test_notices_of_the_affero_and_lesser_licences(spark):
    def notice(what: str, kind: str, mark: str, version: str) -> str:
        return licence_file("A file", (
            f"This {what} is free software{':' if mark == ',' else mark} you can redistribute it and/or modify it under "
            f"the terms of the GNU {kind} General Public License as published by the Free Software Foundation{mark} "
            f"either version {version} of the License, or (at your option) any later version."))

    texts = [notice("program", "Affero", ",", "3"), notice("program", "Lesser", ",", "3"),
             notice("library", "Lesser", ";", "3"), notice("library", "Lesser", ";", "2.1")]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [
        ["AGPL-3.0-or-later"], ["LGPL-3.0-or-later"], ["LGPL-3.0-or-later"], ["LGPL-2.1-or-later"]]


def test_odd_texts_have_no_licence(spark):
    texts = made_up_texts(20)
    rows = scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and all(row.licenses == row.sentence_ids == [] for row in rows)


def test_every_known_sentence_has_a_cue():
    assert all(re.search(CUES, text.lower()) for texts in SENTENCES.values() for text in texts)
