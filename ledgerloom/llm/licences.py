"""Licences named in texts, recognised by their sentences.

Texts are cut into sentences, each is normalised and looked up among known licence
sentences, and the sequence of identifiers found is matched against ordered rules: a
licence whose notice spans several sentences is recognised only when they come in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, normalised: lower case, letters, digits and dots in
# numbers kept, everything else a single space.
SENTENCES = {
    "apache-header": "licensed under the apache license version 2.0",
    "apache-long": "licensed under the apache license version 2.0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-release": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software and associated documentation files the software to deal in the software "
                 "without restriction",
    "mit-grant-full": "permission is hereby granted free of charge to any person obtaining a copy of this "
                      "software and associated documentation files the software to deal in the software "
                      "without restriction including without limitation the rights to use copy modify merge "
                      "publish distribute sublicense and or sell copies of the software and to permit persons "
                      "to whom the software is furnished to do so subject to the following conditions",
    "isc-release": "licensed under the isc license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without "
                 "fee is hereby granted provided that the above copyright notice and this permission notice "
                 "appear in all copies",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies "
                  "or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including "
                    "but not limited to the warranties of merchantability fitness for a particular purpose and "
                    "noninfringement",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-release": "licensed under the mozilla public license version 2.0",
    "gpl3-work": "licensed under the gnu general public license version 3",
    "gpl2-work": "licensed under the gnu general public license version 2",
    "gpl-free": "this program is free software",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 3 of the license or at your option "
                  "any later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 2 of the license or at your option "
                  "any later version",
    "gpl-published": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                     "published by the free software foundation",
    "lgpl-published": "you can redistribute it and or modify it under the terms of the gnu lesser general public "
                      "license as published by the free software foundation",
    "version2-later": "either version 2 of the license or at your option any later version",
    "version21-later": "either version 2.1 of the license or at your option any later version",
    "version3-later": "either version 3 of the license or at your option any later version",
    "gpl-library": "this library is free software",
    "lgpl3-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license "
                   "as published by the free software foundation either version 3 of the license or at your option "
                   "any later version",
    "lgpl21-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license "
                    "as published by the free software foundation either version 2.1 of the license or at your option "
                    "any later version",
    "agpl3-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license "
                   "as published by the free software foundation either version 3 of the license or at your option "
                   "any later version",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are "
                 "permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of "
                  "conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of "
                  "conditions and the following disclaimer in the documentation and or other materials "
                  "provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to "
                "endorse or promote products derived from this software without specific prior written "
                "permission",
    "bsd-style": "use of this source code is governed by a bsd style license that can be found in the license file",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "to the extent possible under law has waived all copyright and related or neighboring rights to",
    "cc0-deed": "the person who associated a work with this deed has dedicated the work to the public domain by waiving "
                "all of his or her rights to the work worldwide under copyright law including all related and "
                "neighboring rights to the extent allowed by law",
    "cc0-release": "released under cc0 1.0",
    "cc0-licensed": "licensed under cc0 1.0",
    "boost-notice": "distributed under the boost software license version 1.0",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license the software to use reproduce "
                   "display distribute execute and transmit the software and to prepare derivative works of the "
                   "software and to permit third parties to whom the software is furnished to do so all subject to "
                   "the following",
    "epl1-notice": "this program and the accompanying materials are made available under the terms of the eclipse "
                   "public license v1.0",
    "epl2-notice": "this program and the accompanying materials are made available under the terms of the eclipse "
                   "public license 2.0",
    "epl2-notice-v": "this program and the accompanying materials are made available under the terms of the eclipse "
                     "public license v2.0",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial "
                  "applications and to alter it and redistribute it freely subject to the following restrictions",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2.1 february 1999",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "apache-title": "apache license version 2.0 january 2004 http www apache org licenses",
    "mpl-title": "mozilla public license version 2.0",
    "reserved": "all rights reserved",
}

# Licence, and the sentences that state it in this order.  Longer rules are tried first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("Apache-2.0", ["apache-long", "apache-comply", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant-full", "mit-notice", "mit-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms"]),
    ("GPL-2.0-or-later", ["gpl-published", "version2-later"]),
    ("GPL-3.0-or-later", ["gpl-published", "version3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-published", "version21-later"]),
    ("LGPL-3.0-or-later", ["lgpl-published", "version3-later"]),
    ("LGPL-3.0-or-later", ["gpl-library", "lgpl3-terms"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-terms"]),
    ("LGPL-2.1-or-later", ["gpl-library", "lgpl21-terms"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl21-terms"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-terms"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant-full", "mit-notice"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-long"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-release"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("MPL-2.0", ["mpl-release"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-2.0-only", ["gpl2-work"]),
    ("BSD-style", ["bsd-style"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-deed"]),
    ("CC0-1.0", ["cc0-release"]),
    ("CC0-1.0", ["cc0-licensed"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-notice-v"]),
    ("Zlib", ["zlib-grant"]),
    # The text of a licence names no later versions.
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("All-Rights-Reserved", ["reserved"]),
]


def _add(licence: str, name: str, sentence: str) -> None:
    SENTENCES[name] = sentence
    RULES.append((licence, [name]))


# Creative Commons licences by their short and long names.
for _kind, _long in {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial",
    "by-nd": "attribution noderivatives", "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}.items():
    for _version, _area in {"2.0": "generic", "2.5": "generic", "3.0": "unported", "4.0": "international"}.items():
        _licence, _name = f"CC-{_kind.upper()}-{_version}", f"cc-{_kind}-{_version}"
        _add(_licence, _name, f"licensed under cc {_kind.replace('-', ' ')} {_version}")
        _add(_licence, f"{_name}-long", f"licensed under a creative commons {_long} {_version} {_area} license")
        _add(_licence, f"{_name}-plain", f"licensed under a creative commons {_long} {_version} license")

# "SPDX-License-Identifier:" tags of all these licences.
for _licence in sorted({licence for licence, _ in RULES} - {"All-Rights-Reserved", "BSD-style"}):
    _add(_licence, f"spdx-{_licence.lower()}", f"spdx license identifier {_licence.lower().replace('-', ' ')}")

# Every known sentence holds one of these words.
MARKS = ["licens", "permi", "warrant", "redistribut", "rights", "free", "cc0"]


# A sentence ends after . ; : ! ? and white space, at a blank line, and at the end of a line
# that doesn't run on (one that ends in neither a letter, a digit, a comma nor a bracket).
# An SPDX tag is a sentence of its own.
_ENDS = (r"""(?<=[.;:!?])(?<!(?i:spdx-license-identifier):)\s+|\n\s*\n|(?<=[^\p{L}\p{N}\s,()"'-])[ \t]*\n"""
         r"""|\n(?=[^\p{L}\p{N}\n]{0,8}(?i:spdx-license-identifier):)"""
         r"""|\n(?<=(?i:spdx-license-identifier):[ \t]{0,3}[\w.-]{1,40}\s{1,3})""")


# What a notice is about, before "licensed under", who waives rights to what, and where it sends the reader.
_ASIDE = (r"^(?:this|the) [\p{L}\p{N}]+ is (?=(?:licensed|released) under )|(?<=license) see the .{1,30} for details$"
          r"|(?<=^to the extent possible under law) .{1,100}(?= has waived all )|(?<= or neighboring rights to) .+$"
          r"|(?<=eclipse public license v?[12]\.0) which .+$")


def _normal(sentence):
    kept = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")
    return F.regexp_replace(F.trim(F.regexp_replace(kept, " +", " ")), _ASIDE, "")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in each text, one row per document with any known licence sentence.

    Returns ``id_col``, ``licences`` (sorted, distinct; empty if the sentences fit no rule),
    ``sentences`` (identifiers in text order) and ``positions`` (their sentence numbers from 0).
    Null and empty texts state nothing.  Ids may be null or repeat.  Other columns are ignored.
    """
    text = F.col(text_col)
    lowered = F.lower(text)
    marked = reduce(lambda a, b: a | b, [lowered.contains(m) for m in MARKS])
    known = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (s, name)])
    found = docs.filter(marked).select(F.col(id_col), F.filter(
        F.transform(F.split(text, _ENDS), lambda s, i: F.struct(
            F.element_at(known, _normal(s)).alias("sentence"), i.alias("position"))),
        lambda s: s["sentence"].isNotNull()).alias("found")).filter(F.size("found") > 0)
    # Identifiers as "<a><b>"; at each place the longest rule that fits takes its sequence.
    sequences = {"<" + "><".join(names) + ">": licence for licence, names in sorted(RULES, key=lambda r: -len(r[1]))}
    stated = F.create_map(*[F.lit(x) for pair in sequences.items() for x in pair])
    matches = F.regexp_extract_all(F.concat(F.lit("<"), F.array_join("found.sentence", "><"), F.lit(">")),
                                   F.lit("(" + "|".join(sequences) + ")"), F.lit(1))
    licences = F.transform(matches, lambda m: F.element_at(stated, m))
    return found.select(
        F.col(id_col), F.array_sort(F.array_distinct(licences)).alias("licences"),
        F.col("found.sentence").alias("sentences"), F.col("found.position").alias("positions"))
