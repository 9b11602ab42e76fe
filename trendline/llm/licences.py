"""Licence scans: recognise licence notices by their sentences.

Comment markers are taken off the lines.  The text is cut into sentences, which are
lower-cased and stripped of punctuation.  Known licence sentences become identifiers, all
others drop out, and what remains is matched against ordered rules: a licence is found
where its sentences follow each other.  Where one notice is part of a longer one, as
BSD-2-Clause is of BSD-3-Clause, the longer one counts.  Licences that a text declares in
``SPDX-License-Identifier`` lines are added by the names given there.

Everything runs as SQL expressions on the row's own text.  Null text counts as empty and
has no licence; repeated rows are scanned each on their own, an empty table gives an empty
result, and other columns are ignored, whatever their names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SOURCE_KEPT = ("Redistributions of source code must retain the above copyright notice, this list of conditions and "
                "the following disclaimer")
_BINARY_KEPT = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                "and the following disclaimer in the documentation and/or other materials provided with the "
                "distribution")
_ENDORSE = "endorse or promote products derived from this software without specific prior written permission"
_ADVERTISE = "All advertising materials mentioning features or use of this software must display the following acknowledgement"


def _gnu_rules() -> list[tuple[str, list[str]]]:
    """File headers of the GNU licences, with commas or semicolons between their parts."""
    rules = []
    for short, name, version in (
            ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
            ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")):
        spdx = f"{short}-{version if '.' in version else version + '.0'}"
        start = "you can redistribute it and/or modify it under the terms of the GNU "
        terms = f"{start}{name} Public License as published by the Free Software Foundation"
        later = f"either version {version} of the License, or (at your option) any later version"
        only = f"version {version} of the License"
        rules += [(f"{spdx}-or-later", [f"{terms}, {later}"]), (f"{spdx}-or-later", [terms, later]),
                  (f"{spdx}-only", [f"{terms}, {only}"]), (f"{spdx}-only", [terms, only]),
                  (f"{spdx}-only", [f"{start}{name} Public License version {version} as published by the Free Software Foundation"])]
    return rules


def _creative_commons_rules() -> list[tuple[str, list[str]]]:
    rules = []
    for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for verb in ("Licensed under", "This work is licensed under"):
            rules += [(f"CC-{short}-4.0", [f"{verb} {rest}"]) for rest in (
                f"CC {short} 4.0", f"a Creative Commons {name} 4.0 International License",
                f"the Creative Commons {name} 4.0 International License")]
    return rules


# Licences and the sentences of their notices, in order.  A licence may have several notices.
RULES = (
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", ['Licensed under the Apache License, Version 2.0 (the "License")',
                    "you may not use this file except in compliance with the License"]),
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["The above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the Software",
             'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
             "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    ("BSD-2-Clause", [_SOURCE_KEPT, _BINARY_KEPT]),
    ("BSD-3-Clause", [_SOURCE_KEPT, _BINARY_KEPT, _ENDORSE]),
    ("BSD-4-Clause", [_SOURCE_KEPT, _BINARY_KEPT, _ADVERTISE, _ENDORSE]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v.2.0"]),
    ("proprietary", ["All rights reserved"]),
    *_gnu_rules(),
    *_creative_commons_rules(),
)
# The clause on endorsement names the holder, so only its end is compared.
_HOLDER = f"^.*{_ENDORSE.replace('specific ', '(?:specific )?')}$"
# A colon ends a sentence at a line's end, and in "... is free software: you can redistribute it".
_SENTENCE_END = r"[.;!?]+(?=\s|$)|:(?=[ \t\r]*\n)|(?<=software):|\n\s*\n"
# Signs before a line's first letter or digit, such as " * ", "# " or "// "; or a marker that is a word.
_LINE_START = r"(?m)^(?:[^\p{L}\p{N}\n]+|(?:@?REM|dnl)(?:[ \t]+|$))"
# A licence expression after its tag: names joined by AND, OR or WITH, perhaps in brackets.
_NAME = "[A-Za-z0-9][A-Za-z0-9.+-]*"
_DECLARED = rf"SPDX-License-Identifier:[ \t]*(\(*{_NAME}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_NAME}\)*)*)"


def _plain(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


SENTENCES = tuple(dict.fromkeys(_plain(s) for _, notice in RULES for s in notice))


def sentence_ids(text: Column) -> Column:
    """Places in ``SENTENCES``, from 1, of the text's known sentences in order.

    A line break ends a sentence only where the next line doesn't go on with it, so
    both the lines and the sentences across lines are looked up.
    """
    known = F.array(*map(F.lit, SENTENCES))

    def ids(part: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " "))
        return F.array_position(known, F.regexp_replace(plain, _HOLDER, _ENDORSE)).cast("int")

    def found(sentence: Column) -> Column:
        lines = F.when(F.contains(sentence, F.lit("\n")), F.split(sentence, "\n")).otherwise(F.array().cast("array<string>"))
        return F.filter(F.transform(F.concat(F.array(sentence), lines), ids), lambda i: i > 0)

    likely = text.rlike("(?i)licen[cs]e|copyright|all rights reserved|permission notice|as is|free software")
    return F.when(likely, F.flatten(F.transform(F.split(F.regexp_replace(text, _LINE_START, ""), _SENTENCE_END), found))).otherwise(F.array().cast("array<int>"))


def declared_licences(text: Column) -> Column:
    """Licence names in the text's ``SPDX-License-Identifier`` lines, without the exceptions after ``WITH``."""
    declared = F.regexp_extract_all(text, F.lit(_DECLARED), F.lit(1))
    names = F.transform(declared, lambda d: F.regexp_extract_all(F.regexp_replace(d, r"\s+WITH\s+\S+", ""), F.lit(_NAME), F.lit(0)))
    found = F.filter(F.flatten(names), lambda name: ~name.isin("AND", "OR", "NONE", "NOASSERTION"))
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), found).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, sentence_ids, licences`` of every row; licences are distinct and sorted by name.

    ``proprietary`` stands alone: notices of open licences reserve all rights as well.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    line =F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit(","), i.cast("string"), F.lit(","))), "")
    wanted = [(name, "".join(f",{SENTENCES.index(_plain(s)) + 1}," for s in notice)) for name, notice in RULES]
    hits = []
    for name, ids in wanted:
        rest = line
        for _, longer in wanted:
            if ids != longer and ids in longer:
                rest = F.replace(rest, F.lit(longer), F.lit(",0,"))
        hits.append(F.when(F.contains(rest, F.lit(ids)), F.lit(name)))
    found = docs.select(F.col(key).alias("key"), sentence_ids(text).alias("sentence_ids"), declared_licences(text).alias("declared"))
    found = found.withColumn("licences", F.array_distinct(F.concat("declared", F.array_compact(F.array(*hits)))))
    other = F.array_remove("licences", "proprietary")
    return found.select(F.col("key").alias(key), "sentence_ids", F.array_sort(
        F.when(F.size(other) > 0, other).otherwise(F.col("licences"))).alias("licences"))
