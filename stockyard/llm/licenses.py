"""Recognise licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences.  What remains of a text is a short sequence of identifiers, which
ordered rules turn into licences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as they stand in the public licence texts and notices.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.",
                 "This project is licensed under the MIT License.", "The MIT License (MIT)"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies."],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0.",
                      "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-2-use": ["you may not use this file except in compliance with the License."],
    "gpl-2-name": ["This work is licensed under the GNU General Public License, version 2."],
    "gpl-3-name": ["This work is licensed under the GNU General Public License, version 3."],
    "agpl-3-name": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "lgpl-3-name": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "gpl-program": ["This program is free software:", "This library is free software:"],
    "gpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version."],
    "gpl-2-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation;"],
    "gpl-2-later": ["either version 2 of the License, or (at your option) any later version."],
    "agpl-3-terms": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                     "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                     "option) any later version."],
    "lgpl-3-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                     "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                     "option) any later version."],
    "agpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                   "as published by the Free Software Foundation;"],
    "lgpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation;"],
    "gnu-2.1-later": ["either version 2.1 of the License, or (at your option) any later version."],
    "gnu-3-later": ["either version 3 of the License, or (at your option) any later version."],
    "bsd-intro": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission."],
    "mpl-2-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-4-name": ["Licensed under CC BY 4.0.",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4-name": ["Licensed under CC BY-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa-4-name": ["Licensed under CC BY-NC-SA 4.0.",
                           "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                           "International License."],
    "cc-by-nd-4-name": ["Licensed under CC BY-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc0-name": ["Licensed under CC0 1.0."],
    "unlicense-release": ["This is free and unencumbered software released into the public domain."],
    "boost-name": ["Distributed under the Boost Software License, Version 1.0."],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
}

#: Licences (by SPDX identifier) and the sentences that must follow each other to give them.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-2.0-only", ["gpl-2-name"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl-2-terms", "gpl-2-later"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl-terms"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl-2-terms", "gnu-3-later"]),
    ("AGPL-3.0-only", ["agpl-3-name"]),
    ("AGPL-3.0-or-later", ["gpl-program", "agpl-3-terms"]),
    ("AGPL-3.0-or-later", ["gpl-program", "agpl-terms", "gnu-3-later"]),
    ("LGPL-3.0-only", ["lgpl-3-name"]),
    ("LGPL-3.0-or-later", ["gpl-program", "lgpl-3-terms"]),
    ("LGPL-3.0-or-later", ["gpl-program", "lgpl-terms", "gnu-3-later"]),
    ("LGPL-2.1-or-later", ["gpl-program", "lgpl-terms", "gnu-2.1-later"]),
    ("BSD-2-Clause", ["bsd-intro", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-intro", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4-name"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("Unlicense", ["unlicense-release"]),
    ("BSL-1.0", ["boost-name"]),
    ("Zlib", ["zlib-grant"]),
]

#: Every known sentence has one of these words; texts without them need no closer look.
CUES = "licen|permission|redistribut|free software|later version|unencumbered"


def plain_words(sentence: str) -> list[str]:
    return re.findall("[a-z0-9]+", sentence.lower())


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between words; line breaks stay.

    An E stands where a sentence ends: at a mark before white space, but not at "v. 2".
    """
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<!\bv)[.;:!?]\s+", "E"), r"[^a-z0-9\nE]+", " ")


def known_sentences(text: Column, known: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A line break may begin or end a sentence, as in lists and headings, or only wrap it.  So a
    known sentence may run over line breaks, and has a line break or another sentence's end, or
    nothing, on either side.
    """
    sentences = sorted((plain_words(s) for own in SENTENCES.values() for s in own), key=len, reverse=True)
    either = "|".join(r"[ \n]++".join(words) for words in sentences)
    found = F.regexp_extract_all(normalised(text), F.lit(rf"(?:^|[\nE]) ?({either}) ?(?=[\nE]|\z)"), F.lit(1))
    return F.transform(found, lambda sentence: F.element_at(known, F.regexp_replace(sentence, r"[ \n]+", " ")))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licenses``, both empty where a text has none.

    A rule holds when its sentences follow each other among a text's known
    sentences; other text may lie between.  Where a longer rule holds that begins
    with the same sentences, the shorter one gives way at that place alone.
    """
    known = F.create_map(*(F.lit(value) for name, sentences in SENTENCES.items() for sentence in sentences
                           for value in (" ".join(plain_words(sentence)), name)))
    none = F.array().cast("array<string>")
    text = F.col(text_col).cast("string")
    found = docs.withColumn("sentence_ids", F.when(F.lower(text).rlike(CUES), known_sentences(text, known))
                            .otherwise(none))
    sequence = F.array_join(F.transform("sentence_ids", lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "")

    def pattern(names: list[str]) -> Column:
        return F.lit("".join(f"<{name}>" for name in names))

    licenses = []
    for license_id, names in RULES:
        rest = sequence
        for _, other in RULES:
            if len(other) > len(names) and other[:len(names)] == names:
                rest = F.replace(rest, pattern(other), F.lit("<>"))
        licenses.append(F.when(F.contains(rest, pattern(names)), F.lit(license_id)))
    held = F.array_sort(F.array_distinct(F.array_compact(F.array(*licenses))))
    return found.withColumn("licenses", F.when(F.size("sentence_ids") > 0, held).otherwise(none))
