"""Licence scans by sentence rules.

A text is cut into sentences, each sentence is normalised and looked up among the sentences that licence
notices are known to consist of, and the sequence of sentence identifiers is matched against ordered
rules, the most specific first. A text that quotes half a notice is therefore reported by the sentences
it has, not by a word that happens to occur in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence notices by identifier, in their published wording. {name} stands for any program or holder.
LICENSE_SENTENCES = [
    (
        "ApacheComply",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    ("ApacheCopy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("ApacheCopy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    (
        "ApacheAsIs",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    (
        "ApacheLimits",
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    (
        "MITGrant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions",
    ),
    (
        "MITNotice",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    (
        "GPLNoWarranty",
        "{name} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    ),
    (
        "BSDRedistribute",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSDSource",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    (
        "BSDBinary",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    (
        "BSDEndorse",
        "Neither the name of {name} nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ),
    ("CC0Ref", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("MPL2Ref", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "ISCGrant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "ISCGrant",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "0BSDGrant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("UnlicenseRef", "This is free and unencumbered software released into the public domain"),
    (
        "BoostGrant",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
        "third-parties to whom the Software is furnished to do so, all subject to the following",
    ),
    (
        "EPL2Ref",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0",
    ),
    (
        "EPL1Ref",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at "
        "http://www.eclipse.org/legal/epl-v10.html",
    ),
]

#: GNU licences by identifier: the words of their name and their versions.
GNU = [
    ("GPL", "General", ("2", "3")),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("LGPL", "Library General", ("2",)),
    ("AGPL", "Affero General", ("3",)),
]
for _name, _kind, _versions in GNU:
    for _version in _versions:
        _terms = f"{{name}} is free software; you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License"
        LICENSE_SENTENCES += [
            (
                f"{_name}Redistribute{_version}+",
                f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at "
                "your option) any later version",
            ),
            (f"{_name}Redistribute{_version}", f"{_terms} version {_version} as published by the Free Software Foundation"),
        ]

#: Names by which a text refers to a licence, as in "Foo is released under the MIT License".
LICENSE_NAMES = [
    ("ApacheRef", "Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"]),
    ("MITRef", "MIT", ["MIT License", "MIT"]),
    ("BSD3Ref", "BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License"]),
    ("BSD2Ref", "BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License"]),
    ("GPL3Ref", "GPL-3.0-only", ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL-3.0"]),
    ("GPL2Ref", "GPL-2.0-only", ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL-2.0"]),
    ("LGPL3Ref", "LGPL-3.0-only", ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"]),
    ("LGPL2.1Ref", "LGPL-2.1-only", ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"]),
    ("AGPL3Ref", "AGPL-3.0-only", ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"]),
    ("MPL2Ref", "MPL-2.0", ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"]),
    ("EPL2Ref", "EPL-2.0", ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"]),
    ("ISCRef", "ISC", ["ISC License"]),
    ("BoostRef", "BSL-1.0", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    ("UnlicenseRef", "Unlicense", ["Unlicense"]),
    ("CCBYNC4Ref", "CC-BY-NC-4.0", ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"]),
    ("CCBY4Ref", "CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"]),
    ("CCBYSA4Ref", "CC-BY-SA-4.0", ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"]),
]
LICENSE_SENTENCES += [(ref, f"{{licensed}} {name}") for ref, _, names in LICENSE_NAMES for name in names]

#: Licence by the sentence identifiers that must follow each other; longer rules come first, and a
#: sentence that a rule has used is not matched again.
LICENSE_RULES = [
    ("Apache-2.0", ["ApacheComply", "ApacheCopy", "ApacheAsIs", "ApacheLimits"]),
    ("BSD-3-Clause", ["BSDRedistribute", "BSDSource", "BSDBinary", "BSDEndorse"]),
    ("BSD-2-Clause", ["BSDRedistribute", "BSDSource", "BSDBinary"]),
    ("MIT", ["MITGrant", "MITNotice"]),
    ("Apache-2.0", ["ApacheComply"]),
    ("MIT", ["MITGrant"]),
    ("CC0-1.0", ["CC0Ref"]),
    ("ISC", ["ISCGrant"]),
    ("0BSD", ["0BSDGrant"]),
    ("BSL-1.0", ["BoostGrant"]),
    ("EPL-1.0", ["EPL1Ref"]),
    *[
        (f"{name}-{version if '.' in version else version + '.0'}-{kind}", [f"{name}Redistribute{version}{mark}"])
        for name, _, versions in GNU
        for version in versions
        for mark, kind in (("+", "or-later"), ("", "only"))
    ],
    *[(spdx, [ref]) for ref, spdx, _ in LICENSE_NAMES],
]

#: Every known sentence holds one of these; texts without any have no licence sentence.
ANCHORS = ["licen", "permission", "redistribut", "copyright", "warrant", "public domain", "under"]

SENTENCE_END = r"[.!?](?=\s)|\n"
NOT_WORD = r"[^\p{L}\p{N}\n]+"

#: What placeholders match in a normalised text: a name may be wrapped, but not begin on an earlier line.
PLACEHOLDERS = {
    "{name}": r"\S+(?: \S+){0,7}?(?:\n\S+(?: \S+){0,4}?)?",
    "{program}": r"\S+(?: \S+){0,7}?",
    "{licensed}": r"(?:\S+(?: \S+){0,7}? (?:is|are)\s)?(?:licensed|released|distributed|available|provided|published)\sunder"
    r"(?:\sthe\sterms\sof)?(?:\s(?:the|an?))?",
}


def sentence_pattern(sentence: str) -> str:
    """Regular expression of a known sentence in a normalised text, over however many lines it is wrapped."""
    if sentence.startswith("{name}"):
        sentence = sentence.replace("{name}", "{program}", 1)
    parts = re.split(r"(\{\w+\})", sentence)
    words = [x for part in parts for x in ([PLACEHOLDERS[part]] if part in PLACEHOLDERS else re.findall(r"[^\W_]+", part.lower()))]
    see = r"(?:\ssee\s\S+(?:\s\S+){0,9}?)?" if "{licensed}" in parts else ""
    return r"\s".join(words) + see


def _sentence_ids(text: Column, sentences: list[tuple[str, str]]) -> Column:
    """Identifiers of the known sentences of ``text`` in order.

    Notices are wrapped, indented and often lack full stops, so a known sentence may cover any run of whole
    lines and sentences; where several begin, the longest one counts.
    """
    known = sorted(((sentence_pattern(sentence), name) for name, sentence in sentences), key=lambda x: -len(x[0].split(r"\s")))
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, "\n"), NOT_WORD, " ")
    plain = F.regexp_replace(plain, r" *\n[ \n]*", "\n")
    found = F.regexp_extract_all(F.trim(plain), F.lit(f"(?m)^(?:{'|'.join(x for x, _ in known)})$"), F.lit(0))
    patterns = F.array(*[F.struct(F.lit(rf"\A(?:{x})\z").alias("pattern"), F.lit(name).alias("name")) for x, name in known])
    return F.transform(found, lambda x: F.filter(patterns, lambda p: F.regexp_like(x, p["pattern"]))[0]["name"])


def _marked(sequence: list[str]) -> str:
    return "".join(f"<{x}>" for x in sequence)


def licenses(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    sentences: list[tuple[str, str]] = LICENSE_SENTENCES,
    rules: list[tuple[str, list[str]]] = LICENSE_RULES,
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``sentences`` recognised in order and the ``licenses`` found.

    ``licenses`` is sorted and holds each licence once. Null, empty and licence-free texts have two empty
    arrays; repeated rows give repeated results and an empty table an empty result. Other columns are
    not read. The work is done row by row, so neither a hot source nor a repeated notice meets in a task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.lower(text)
    anchored = F.lit(False)
    for anchor in ANCHORS:
        anchored = anchored | lower.contains(anchor)
    ids = F.when(anchored, _sentence_ids(text, sentences)).otherwise(F.array().cast("array<string>"))
    found = docs.select(F.col(id_col).alias("_id"), ids.alias("_sentences"))

    # Each rule in turn replaces what it matches by a mark, which later rules can't match or bridge.
    rest = F.array_join(F.transform("_sentences", lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    for k, (_, sequence_of_rule) in enumerate(rules):
        rest = F.replace(rest, F.lit(_marked(sequence_of_rule)), F.lit(f"[{k}]"))
    names = F.array(*[F.lit(name) for name, _ in rules])
    hits = F.transform(F.regexp_extract_all(rest, F.lit(r"\[(\d+)\]"), 1), lambda k: names[k.cast("int")])
    return found.select(F.col("_id").alias(id_col), F.col("_sentences").alias("sentences"), F.array_sort(F.array_distinct(hits)).alias("licenses"))
