"""Licence scans: known sentences in known order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and notices, by name. Any name of up to 16 words may stand for [HOLDER].
SENTENCES = {
    "apache-notice": 'Licensed under the Apache License, Version 2.0.',
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": 'You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "apache-copy-https": 'You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0',
    "mit-notice": 'Released under the MIT License.',
    "mit-notice-licensed": 'Licensed under the MIT License.',
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep-notice": 'The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    "gpl3-notice": 'This work is licensed under the GNU General Public License, version 3.',
    "gpl-grant": 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.',
    "gpl-no-warranty": 'This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.',
    "cc-by-nc-notice": 'Licensed under CC BY-NC 4.0.',
    "cc-by-notice": 'Licensed under CC BY 4.0.',
    "cc-by-sa-notice": 'Licensed under CC BY-SA 4.0.',
    "bsd-grant": 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:',
    "bsd-source": 'Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.',
    "bsd-binary": 'Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.',
    "bsd-no-endorsement": 'Neither the name of [HOLDER] nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.',
    "gpl2-grant": 'This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.',
    "lgpl21-grant": 'This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.',
    "agpl3-grant": 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.',
    "mpl2-notice": 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.',
    "isc-grant": 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.',
    "boost-notice": 'Distributed under the Boost Software License, Version 1.0.',
    "unlicense": 'This is free and unencumbered software released into the public domain.',
    "apache-title": 'Apache License Version 2.0, January 2004 http://www.apache.org/licenses/',
    "gpl3-title": 'GNU General Public License Version 3, 29 June 2007',
    "gpl2-title": 'GNU General Public License Version 2, June 1991',
    "lgpl3-title": 'GNU Lesser General Public License Version 3, 29 June 2007',
    "lgpl21-title": 'GNU Lesser General Public License Version 2.1, February 1999',
    "agpl3-title": 'GNU Affero General Public License Version 3, 19 November 2007',
    "mpl2-title": 'Mozilla Public License Version 2.0',
    "boost-title": 'Boost Software License - Version 1.0 - August 17th, 2003',
    "epl2-title": 'Eclipse Public License - v 2.0',
}

# A rule holds when its sentences follow each other among a text's known sentences.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("Apache-2.0", ["apache-grant", "apache-copy-https"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl-grant", "gpl-no-warranty"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("GPL-2.0", ["gpl2-grant", "gpl-no-warranty"]),
    ("LGPL-2.1", ["lgpl21-grant"]),
    ("AGPL-3.0", ["agpl3-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("Unlicense", ["unlicense"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0", ["gpl3-title"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("LGPL-3.0", ["lgpl3-title"]),
    ("LGPL-2.1", ["lgpl21-title"]),
    ("AGPL-3.0", ["agpl3-title"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("EPL-2.0", ["epl2-title"]),
]

# Every known sentence has one of these words.
CUE = "(?i)licen[sc]|permission|redistribut|copyright|warranty|contributors|unencumbered"
HOLDER = r"[a-z0-9.]+(?:[ \n][a-z0-9.]+){0,15}?"
LINE_MARKS = r"(?m)^[ \t#*/;%-]*+(?:\(?[0-9a-z][.)][ \t]+)?"
# Where a sentence may end; a known one may also go on there, as wrapped lines and set-off addresses do.
SENTENCE_END = r"(?<=[.!?:;])\s+(?=[A-Z])|\n\s*\n|\n(?=[A-Z][a-z])"


def normalised(sentence: Column) -> Column:
    """Lower case, with one blank for anything but letters, digits and inner full stops."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^a-z0-9.]|\.(?![a-z0-9]))+", " "))


def scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``doc_id`` with the known ``sentences`` of its text, in order, and the ``licenses`` whose rules they meet.

    Texts are freed of comment marks, list numbers, case, punctuation and line breaks. A known sentence counts where
    it stands between two possible sentence ends. A rule
    inside a longer rule that also holds is not reported. A text without any, null or empty has two empty lists.
    Repeated rows are scanned each; other columns are ignored.
    """
    known = docs.sparkSession.range(1).select(*(normalised(F.lit(s)).alias(k) for k, s in sentences.items())).first().asDict()
    names = F.create_map(*(F.lit(x) for k, s in known.items() for x in (s, k)))
    lines = F.regexp_replace("text", LINE_MARKS, "")
    plain = F.regexp_replace(F.lower(F.regexp_replace(lines, SENTENCE_END, "\x01")), r"[^a-z0-9.\x01]+|\.(?![a-z0-9])", " ")
    plain = F.concat(F.lit("\n"), F.regexp_replace(F.regexp_replace(plain, r" *\x01[ \x01]*", "\n"), " +", " "), F.lit("\n"))
    longest_first = sorted(known.values(), key=len, reverse=True)
    gaps = {k for k, s in sentences.items() if "[HOLDER]" in s}
    like = {s: s.replace(".", r"\.").replace(" ", r"[ \n]").replace("holder", HOLDER if k in gaps else "holder") for k, s in known.items()}
    pattern = r"(?<=\n ?)(?:" + "|".join(like[s] for s in longest_first) + r")(?= ?\n)"

    def name(s: Column) -> Column:
        return F.coalesce(F.try_element_at(names, F.translate(s, "\n", " ")), *(F.when(s.rlike(f"^{like[known[k]]}$"), F.lit(k)) for k in sorted(gaps)))

    found = F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), name)
    rows = docs.select("doc_id", F.when(F.col("text").rlike(CUE), found).otherwise(F.array().cast("array<string>")).alias("sentences"))
    order = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    marks = [f",{','.join(names)}," for _, names in rules]
    # A rule counts where it is left once the longer rules that contain it are taken out.
    hits = []
    for (name, _), mark in zip(rules, marks):
        rest = order
        for longer in (m for m in marks if m != mark and mark in m):
            rest = F.replace(rest, F.lit(longer), F.lit(","))
        hits.append(F.when(F.contains(rest, F.lit(mark)), F.lit(name)))
    return rows.withColumn("licenses", F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull())))
