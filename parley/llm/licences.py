"""Licence notices in documents, recognised sentence by sentence.

Texts are cut into sentences and each is brought to plain words.  Known licence
sentences map to identifiers, the rest is dropped, and a licence is found where
the identifiers of its rule follow each other in order.  So text between the
sentences, line breaks, comment signs and punctuation don't matter.  All of it
is column expressions on one row: no join and no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by identifier; colons, semicolons and `v.` end one too.
SENTENCES: dict[str, str] = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl3-licensed": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "library-free": "This library is free software",
    "lgpl2.1-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl2.1-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "library-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl2-later": "either version 2 of the License, or (at your option) any later version",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-full": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-full": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-full": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd-full": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-sa-full": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "zlib": "This software is provided 'as-is', without any express or implied warranty",
    "boost": "Distributed under the Boost Software License, Version 1.0",
    "epl2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "spdx": "SPDX-License-Identifier",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}

#: The sentences of each licence, in their order.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("GPL-3.0", ["gpl3-licensed"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms", "gpl2-later", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["library-free", "lgpl2.1-terms", "lgpl2.1-later", "library-warranty"]),
    ("LGPL-3.0-or-later", ["library-free", "lgpl3-terms", "library-warranty"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-terms", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-terms", "gpl-warranty"]),
    ("MPL-2.0", ["mpl2"]),
    ("Zlib", ["zlib"]),
    ("BSL-1.0", ["boost"]),
    ("EPL-2.0", ["epl2"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-4.0", ["cc-by-full"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-full"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-full"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-full"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-full"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Names that only tags give, besides those of the rules.
TAGGED = ["0BSD", "Artistic-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "WTFPL"]
# A tag is followed by a licence's name, which is a sentence here since a colon ends one.
for _name in sorted({name for name, _ in RULES if name != "all-rights-reserved"} | set(TAGGED)):
    SENTENCES[f"name:{_name}"] = _name
    RULES.append((_name, ["spdx", f"name:{_name}"]))


#: Every known sentence has one of these words, so other texts needn't be cut up.
_HINT = "(?i)licen[sc]e|software|warranty|redistribution|copyright|rights reserved"
_MARKS = "\"'`,;:()[]{}<>/*#-_|%"


def sentences(text: Column, lines: bool) -> Column:
    """The text's sentences in lower case without punctuation; `lines`: a line end is a sentence end too."""
    ends = r"[.!?:;]+(?=\s|$)" + ("|\n" if lines else r"|\n\s*\n")
    marked = F.regexp_replace(F.lower(text), ends, "§")
    return F.split(F.translate(marked, "\n\t\r" + _MARKS, "   "), " *§ *")


def _plain(sentence: str) -> str:
    return sentence.lower().translate(str.maketrans("", "", _MARKS))


def _known(text: Column, lines: bool) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    names = {_plain(sentence): name for name, sentence in SENTENCES.items()}
    single = lambda s: F.trim(F.regexp_replace(s, "  +", " "))
    found = F.filter(F.transform(sentences(text, lines), single), lambda s: s.isin(list(names)))
    return F.transform(found, lambda s: F.try_element_at(F.create_map(*[F.lit(x) for x in chain(*names.items())]), s))


def find_licences(documents: DataFrame) -> DataFrame:
    """Add `licences` (sorted names, each once) and `licence_sentences` to rows with a `text`.

    Null and empty texts have none; two empty arrays result.  Sentences are looked
    for both across line ends and within lines, since notices are wrapped as well
    as put between unfinished lines.  Columns of these two names are replaced.
    """
    text = F.col("text")
    known = lambda lines: F.when(text.rlike(_HINT), _known(text, lines)).otherwise(F.array().cast("array<string>"))
    read = documents.withColumns({"_wrapped": known(False), "_lines": known(True)})
    told = lambda rule: f" {' '.join(rule)} "

    def follow(column: str, rule: list[str]) -> Column:
        """Whether the rule's sentences follow each other, other than as a part of a longer rule's."""
        every = F.concat(F.lit(" "), F.array_join(column, " "), F.lit(" "))
        for _, longer in RULES:
            if len(longer) > len(rule) and told(rule) in told(longer):
                every = F.replace(every, F.lit(told(longer)), F.lit(" | "))
        return every.contains(told(rule))

    matched = [F.when(follow("_wrapped", rule) | follow("_lines", rule), F.lit(name)) for name, rule in RULES]
    return read.withColumns({
        "licences": F.array_sort(F.array_distinct(F.array_compact(F.array(*matched)))),
        "licence_sentences": F.array_distinct(F.concat("_wrapped", "_lines")),
    }).drop("_wrapped", "_lines")
