"""Licence recognition from sentences.

Each normalised sentence of a text is looked up among known licence
sentences; the sequence of what was found is then matched against ordered
rules, the most specific first.  Built-in column expressions only.
"""

from __future__ import annotations

from re import escape, finditer, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.sources.tables import read_table

# Known sentences of licence notices, by what they say.
SENTENCES = {
    "apache-named": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")', "SPDX-License-Identifier: Apache-2.0"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "apache-warranty": ['Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'],
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)", "MIT License", "SPDX-License-Identifier: MIT"],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "no-warranty": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT'],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "gpl-2-named": ["This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "gpl-3-named": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-3-or-later": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "cc-by-4-named": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4-named": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4-named": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "mpl-2-named": ["If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/", "SPDX-License-Identifier: MPL-2.0"],
    "bsd-3-named": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "bsd-2-named": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "version-2-or-later": ["either version 2 of the License, or (at your option) any later version"],
    "version-2-1-or-later": ["either version 2.1 of the License, or (at your option) any later version"],
    "version-3-or-later": ["either version 3 of the License, or (at your option) any later version"],
    "gpl-2-or-later-named": ["Licensed under the GNU General Public License, version 2 or later", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "lgpl-2-1-only-named": ["Licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1-only"],
    "lgpl-2-1-or-later-named": ["Licensed under the GNU Lesser General Public License, version 2.1 or later", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "lgpl-3-or-later": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "agpl-3-or-later": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "agpl-3-named": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "free-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "author-disclaims": ['THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS'],
    "isc-named": ["Licensed under the ISC License", "ISC License", "SPDX-License-Identifier: ISC"],
    "cc0-dedication": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide", "Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "epl-2-terms": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/", "Licensed under the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
}

# A licence is recognised where these sentences follow each other; what a rule has used, later rules don't see.
RULES = [
    ("Apache-2.0", ["apache-named", "apache-comply", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-named"]),
    ("MIT", ["mit-named", "mit-grant", "mit-notice", "no-warranty"]),
    ("MIT", ["mit-grant", "mit-notice", "no-warranty"]),
    ("MIT", ["mit-named"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-3.0-only", ["gpl-3-named"]),
    ("GPL-2.0-only", ["gpl-2-named"]),
    ("CC-BY-4.0", ["cc-by-4-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
    ("MPL-2.0", ["mpl-2-named"]),
    ("BSD-3-Clause", ["bsd-3-named"]),
    ("BSD-2-Clause", ["bsd-2-named"]),
    ("GPL-2.0-or-later", ["gpl-grant", "version-2-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later-named"]),
    ("GPL-3.0-or-later", ["gpl-grant", "version-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "version-2-1-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2-1-or-later-named"]),
    ("LGPL-2.1-only", ["lgpl-2-1-only-named"]),
    ("LGPL-3.0-or-later", ["lgpl-grant", "version-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("AGPL-3.0-only", ["agpl-3-named"]),
    ("ISC", ["isc-named", "isc-grant", "author-disclaims"]),
    ("ISC", ["isc-grant", "author-disclaims"]),
    ("ISC", ["isc-named"]),
    ("0BSD", ["free-grant", "author-disclaims"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Unlicense", ["unlicense"]),
    ("EPL-2.0", ["epl-2-terms"]),
]


def normalised(text: Column) -> Column:
    """Lower case, with one blank for everything between letters and digits."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


# Lines without letters and digits, except between "at" and the web address that it announces.
SEPARATOR = r"\n(?!(?=[^\p{L}\p{N}]{0,200}https?://)(?<=\bat[^\p{L}\p{N}]{1,40}))[^\p{L}\p{N}]*\n"


def _unbroken(forms: list[str]) -> str:
    """Pattern for the blanks inside a known sentence that would otherwise end it, as after ``SPDX-License-Identifier:``."""
    inside = [f"(?<={escape(s[:m.start()])})\\s+{escape(s[m.end():])}" for s in forms for m in finditer(r"(?<=[.:;!?])\s+", s)]
    return f"(?i:{'|'.join(['(?!)', *inside])})(?=[.:;!?]\\s|[^\\p{{L}}\\p{{N}}\\n]*(?:\\n|\\z))"


def with_licences(docs: DataFrame, text: str = "text", sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``docs`` with the licence notices found in each text.

    A sentence ends at a full stop, colon, semicolon, exclamation or question
    mark before a blank, at a line without letters and digits (empty, or only
    comment marks) or at the end, but not inside a known sentence.  A sentence
    may run over several lines; each of its lines counts as well where the
    whole isn't known.  Adds ``sentence_ids`` (known
    sentences in order), ``licences`` (one per match of a rule, by the order
    of the rules) and ``unmatched`` (known sentences that no rule used).  All
    are empty for null, empty and other texts.  Columns of ``docs`` with these
    names are replaced.
    """
    known = {sub("[^a-z0-9]+", " ", s.lower()).strip(): name for name, forms in sentences.items() for s in forms}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = lambda s: F.try_element_at(table, normalised(s))

    def ids(sentence: Column) -> Column:
        lines = F.when(F.contains(sentence, F.lit("\n")), F.transform(F.split(sentence, "\n"), found)).otherwise(F.array(F.lit(None).cast("string")))
        whole = found(sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    unbroken = _unbroken([s for forms in sentences.values() for s in forms])
    parts = F.split(F.col(text), rf"(?<=[.:;!?])(?!{unbroken})\s+|{SEPARATOR}")
    names = F.array_compact(F.flatten(F.transform(parts, ids)))
    sequence = F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(","))
    patterns = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f",{s}," for s in used)).alias("used")) for licence, used in rules])
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        pieces = F.split(state["left"], F.concat(F.lit("\\Q"), rule["used"], F.lit("\\E")), -1)
        return F.when(
            F.contains(state["left"], rule["used"]),
            F.struct(F.array_join(pieces, ",|,").alias("left"), F.concat(state["found"], F.array_repeat(rule["licence"], F.size(pieces) - 1)).alias("found")),
        ).otherwise(state)

    matched = F.when(F.size("sentence_ids") > 0, F.aggregate(patterns, start, apply))
    none = F.array().cast("array<string>")
    left = F.filter(F.split("__matched.left", "[,|]+"), lambda s: s != "")
    return (
        docs.withColumn("sentence_ids", F.coalesce(names, none))
        .withColumn("__matched", matched)
        .withColumn("licences", F.coalesce("__matched.found", none))
        .withColumn("unmatched", F.coalesce(left, none))
        .drop("__matched")
    )


def document_licences(spark, data_dir: str) -> DataFrame:
    """Per document: the licences that its text names."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_licences(docs).drop("text")
