"""Licence notices in order, out of order, and text that only resembles them."""

from ledgerloom.llm import licences

MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction. The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_notices(spark):
    rows = [
        (1, "Prose.\nReleased under the MIT License.\nMore, all rights reserved."),
        (2, MIT), (3, GPL),
        (4, "Some ###\nLicensed under the Apache License, Version 2.0. Next licence: Licensed under CC BY-NC 4.0."),
        (5, "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
        (6, "We are licensed under the stars."), (7, None), (8, ""), (None, "All rights reserved"),
        (9, "This work is licensed under the GNU General Public License, version 3."),
    ]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, found string, licences int")
    found = {r["doc_id"]: r for r in licences.scan(table).collect()}
    assert {i: r["licences"] for i, r in found.items()} == {
        1: ["MIT"], 2: ["MIT"], 3: ["GPL-3.0-or-later"], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: [],
        None: ["All-Rights-Reserved"], 9: ["GPL-3.0-only"]}
    assert found[2]["sentences"] == ["mit-grant", "mit-notice", "mit-warranty"]
    assert licences.scan(table.limit(0)).count() == 0


def test_every_sentence_is_scanned_for():
    assert all(any(m in s for m in licences.MARKS) for s in licences.SENTENCES.values())
    assert {n for _, names in licences.RULES for n in names} == set(licences.SENTENCES)


FULL_MIT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
GPL2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
AGPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_unshortened_notices(spark):
    texts = {
        "MIT": FULL_MIT, "ISC": ISC, "LGPL-2.1-or-later": LGPL, "GPL-2.0-or-later": GPL2, "AGPL-3.0-or-later": AGPL, "MPL-2.0": MPL,
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows = [*texts.items(), ("file", "This project is licensed under the MIT License - see the LICENSE.md file for details.")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {**{n: [n] for n in texts}, "file": ["MIT"]}


ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented."""
EPL = """This program and the accompanying materials
are made available under the terms of the Eclipse Public License v1.0
which accompanies this distribution, and is available at
http://www.eclipse.org/legal/epl-v10.html"""
GPL_TEXT = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""


def test_short_notices_and_tags(spark):
    # Names of people and works are made up for the test.
    rows = {
        "// Copyright 2020 Somebody\n// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\n#include <a.h>": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "The SPDX-License-Identifier: tag names a licence.": None,
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
        "To the extent possible under law, Ann Other has waived all copyright and related or neighboring rights to "
        "Some Work. This work is published from: Norway.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Text licensed under CC BY-SA 3.0.": None,
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)": ["BSL-1.0"],
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": ["BSD-style"],
        EPL: ["EPL-1.0"], ZLIB: ["Zlib"], GPL_TEXT: ["GPL-3.0-only"],
    }
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan(table).collect()}
    assert found == {i: names for i, names in enumerate(rows.values()) if names}
