"""Recognise licences in documents by their sentences.

Texts are cut into sentences, each reduced to its lower-case words and looked up
among known licence sentences. A licence is found where its rule's sentences
follow one another, apart from unknown ones between them, or where a sentence
says that something is under it.
Everything runs as Spark expressions within a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of widely used licences and notices, as published, each up to its first full stop.
SENTENCES = {
    1: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    2: "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    3: "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    4: "Released under the MIT License",
    5: "Licensed under the MIT License",
    6: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    7: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    8: "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    9: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    10: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    11: "Licensed under the Apache License, Version 2.0",
    12: "Licensed under the Apache License, Version 2.0 (the \"License\")",
    13: "you may not use this file except in compliance with the License",
    14: "This work is licensed under the GNU General Public License, version 3",
    15: "This program is free software",
    16: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    17: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    18: "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    19: "This is free and unencumbered software released into the public domain",
    20: "Licensed under CC BY-NC 4.0",
    21: "Licensed under CC BY 4.0",
    22: "Licensed under CC BY-SA 4.0",
    23: "This work is licensed under a Creative Commons Attribution 4.0 International License",
    24: "All rights reserved",
    25: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    26: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    27: "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    28: "either version 2 of the License, or (at your option) any later version",
    29: "either version 2.1 of the License, or (at your option) any later version",
    30: "either version 3 of the License, or (at your option) any later version",
    31: "version 2 of the License",
    32: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    33: "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    34: "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    35: "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    36: "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    37: "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    38: "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    39: "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    40: "Mozilla Public License Version 2.0",
    41: "Eclipse Public License - v 1.0",
    42: "Eclipse Public License - v 2.0",
    43: "CC0 1.0 Universal",
    44: "Boost Software License - Version 1.0 - August 17th, 2003",
    45: "Business Source License 1.1",
    46: "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    47: "Creative Commons Attribution 4.0 International Public License",
    48: "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    49: "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    50: "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    51: "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License",
    52: "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License",
}

# Each licence with the sentences that make it up, in order.
RULES = (
    ("MIT", (1, 2, 3)),
    ("MIT", (4,)),
    ("MIT", (5,)),
    ("ISC", (6,)),
    ("BSD-3-Clause", (7, 8, 9, 10)),
    ("BSD-2-Clause", (7, 8, 9)),
    ("Apache-2.0", (11,)),
    ("Apache-2.0", (12, 13)),
    ("GPL-3.0", (14,)),
    ("GPL-3.0-or-later", (15, 16)),
    ("GPL-2.0-or-later", (15, 17)),
    ("MPL-2.0", (18,)),
    ("Unlicense", (19,)),
    ("CC-BY-NC-4.0", (20,)),
    ("CC-BY-4.0", (21,)),
    ("CC-BY-4.0", (23,)),
    ("CC-BY-SA-4.0", (22,)),
    ("all-rights-reserved", (24,)),
    ("GPL-2.0-or-later", (25, 28)),
    ("GPL-3.0-or-later", (25, 30)),
    ("GPL-2.0", (25, 31)),
    ("LGPL-2.1-or-later", (26, 29)),
    ("LGPL-3.0-or-later", (26, 30)),
    ("LGPL-3.0-or-later", (32,)),
    ("AGPL-3.0-or-later", (27, 30)),
    ("AGPL-3.0-or-later", (33,)),
    ("GPL-2.0", (34,)),
    ("GPL-3.0", (35,)),
    ("LGPL-2.1", (36,)),
    ("LGPL-3.0", (37,)),
    ("AGPL-3.0", (38,)),
    ("Apache-2.0", (39,)),
    ("MPL-2.0", (40,)),
    ("EPL-1.0", (41,)),
    ("EPL-2.0", (42,)),
    ("CC0-1.0", (43,)),
    ("BSL-1.0", (44,)),
    ("BUSL-1.1", (45,)),
    ("Zlib", (46,)),
    ("CC-BY-4.0", (47,)),
    ("CC-BY-SA-4.0", (48,)),
    ("CC-BY-NC-4.0", (49,)),
    ("CC-BY-ND-4.0", (50,)),
    ("CC-BY-NC-SA-4.0", (51,)),
    ("CC-BY-NC-ND-4.0", (52,)),
)

# Names of licences within a sentence of lower-case words, by the id that a notice with the name gets.
_V = "(?: licen[sc]e)?(?: version)? ?v? ?"
_LATER = "(?: 0)?(?: or(?: at your option)?(?: any)? later)"
_GNU = {"GPL": "(?:general public license|gpl)", "LGPL": "(?:lesser general public license|lgpl)", "AGPL": "(?:affero general public license|agpl)"}
_CC = {
    "BY-NC-SA": "(?:by nc sa|attribution non ?commercial share ?alike)", "BY-NC-ND": "(?:by nc nd|attribution non ?commercial no ?deriv[a-z]*)",
    "BY-SA": "(?:by sa|attribution share ?alike)", "BY-NC": "(?:by nc|attribution non ?commercial)", "BY-ND": "(?:by nd|attribution no ?deriv[a-z]*)", "BY": "(?:by|attribution)",
}
NOTICES = dict(enumerate((
    *((x, f"(?:(?<=(?:licensed|released) under ){x.lower()}|{x.lower()}(?= licen[sc]e| and | or |$))") for x in ("MIT", "ISC")), ("Zlib", "zlib"), ("Unlicense", "unlicense"), ("CC0-1.0", "cc0"),
    ("BSD-3-Clause", "(?:(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause)"),
    ("BSD-2-Clause", "(?:(?:2|two) clause bsd|simplified bsd|bsd (?:2|two) clause)"),
    ("Apache-2.0", f"apache(?: software)?{_V}2"), ("MPL-2.0", f"(?:mozilla public license|mpl){_V}2"),
    ("EPL-1.0", f"(?:eclipse public license|epl){_V}1"), ("EPL-2.0", f"(?:eclipse public license|epl){_V}2"),
    ("BSL-1.0", "(?:boost software license|bsl 1 0)"), ("BUSL-1.1", "(?:business source license|busl)"),
    *((f"{name}-{v}{later}", f"{spelled}{_V}{v.removesuffix('.0').replace('.', ' ')}{_LATER if later else f'(?!{_LATER})'}")
      for name, spelled in _GNU.items() for v in (("2.1", "3.0") if name == "LGPL" else ("2.0", "3.0") if name == "GPL" else ("3.0",)) for later in ("", "-or-later")),
    *((f"CC-{name}-{v}", f"{spelled} {v.replace('.', ' ')}") for name, spelled in _CC.items() for v in ("3.0", "4.0")),
), 101))
_ANY = "|".join(name for _, name in NOTICES.values())
# A name counts after "under" or an SPDX tag, also as one of several.
_UNDER = f"\\b(?:under|spdx license identifier) (?:(?:{_ANY}|the|an?|either|both|and|or|terms|conditions|of|gnu|creative commons|cc|0|licen[sc]e) )*"

SENTENCE_END = r"(?<!spdx-license-identifier)[.!?;:]+(?=\s|$)|\n\s*\n"


def _normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _sentence_ids(text: Column) -> Column:
    """The ids of the known sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for i, sentence in SENTENCES.items() for x in (_normal(sentence), i)])
    normal = lambda s: F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))
    lengths = [len(s) for s in SENTENCES.values()]
    likely = F.filter(F.split(F.lower(text), SENTENCE_END), lambda s: F.length(s) >= min(lengths) // 2)
    named = lambda s: F.array_compact(F.array(*[F.when(s.rlike(f"{_UNDER}{name}\\b"), F.lit(i)) for i, (_, name) in NOTICES.items()]))
    notices = lambda s: F.when(s.rlike(f"{_UNDER}(?:{_ANY})\\b"), named(s))
    ids = lambda s: F.coalesce(F.when(F.map_contains_key(known, s), F.array(F.try_element_at(known, s))), notices(s))
    return F.flatten(F.filter(F.transform(F.transform(likely, normal), ids), lambda i: i.isNotNull()))


def _in_a_row(ids: tuple[int, ...]) -> str:
    """A pattern for the ids in a list, unless they are only the beginning of a longer rule's."""
    further = [f"{other[len(ids)]}," for _, other in RULES if len(other) > len(ids) and other[: len(ids)] == ids]
    return f",{','.join(map(str, ids))}," + (f"(?!{'|'.join(further)})" if further else "")


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, licence, sentence_ids`` for each licence found in each row.

    ``sentence_ids`` are the known sentences and notices of the document in order. Line
    breaks, comment signs, case and punctuation do not matter. Null and empty
    texts and texts without a complete rule give no row; repeated rows give
    theirs each. Other columns are ignored.
    """
    found = documents.select("doc_id", _sentence_ids(F.col("text")).alias("sentence_ids"))
    sentences = F.filter("sentence_ids", lambda i: i <= max(SENTENCES)).cast("array<string>")
    held = [F.when(F.col("joined").rlike(_in_a_row(ids)), F.lit(name)) for name, ids in RULES]
    held += [F.when(F.array_contains("sentence_ids", i), F.lit(name)) for i, (name, _) in NOTICES.items()]
    return (
        found.withColumn("joined", F.concat(F.lit(","), F.array_join(sentences, ","), F.lit(",")))
        .withColumn("licence", F.explode_outer(F.array_distinct(F.array(*held))))  # outer: else Spark scans texts twice
        .where("licence is not null").select("doc_id", "licence", "sentence_ids")
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"))
