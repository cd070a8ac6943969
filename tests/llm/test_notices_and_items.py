"""Published licence notices, short benchmark items with replaced words, and the shape of bands."""

from __future__ import annotations

from itertools import combinations

import pytest

from linecut.llm.decontamination import find_leaks
from linecut.llm.licenses import find_licenses
from linecut.llm.near_duplicates import band_shape

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """This {} is free software{} you can redistribute it and/or
modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation{} either
version {} of the License, or (at your option) any later version.
"""
NOTICES = [
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + NAMES.format("the copyright holder")),
    ("BSD-3-Clause", BSD + NAMES.format("the University of Westmere, Inc.,")),
    ("GPL-2.0-or-later", GNU.format("program", ";", "General", ";", "2")),
    ("LGPL-2.1-or-later", GNU.format("library", ";", "Lesser General", ";", "2.1")),
    ("LGPL-3.0-or-later", GNU.format("program", ":", "Lesser General", ",", "3")),
    ("AGPL-3.0-or-later", GNU.format("program", ":", "Affero General", ",", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain\nworldwide. This software is distributed without any warranty."),
]


def test_published_notices_are_found(spark):
    docs = spark.createDataFrame([(k, f"Some code.\n\n{text}\nMore of it.") for k, (_, text) in enumerate(NOTICES)], "doc_id int, text string")
    found = [(r.doc_id, r.license) for r in find_licenses(docs).collect()]
    assert sorted(found) == [(k, name) for k, (name, _) in enumerate(NOTICES)]


def test_short_items_are_found_with_every_accepted_replacement(spark):
    docs, want = [], set()
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(1, 14)]
    for n, text in items:
        for wrong in range(n // 3 + 2):
            for places in combinations(range(n), min(wrong, n)):
                words = ["other" if k in places else w for k, w in enumerate(text.split())]
                if n > 2 and 100 * (n - len(places)) >= 80 * n:
                    want.add((len(docs), n))
                docs.append((len(docs), f"before it {' '.join(words)} and after"))
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


@pytest.mark.parametrize("percent", [60, 80, 85, 95, 100])
def test_bands_miss_few_pairs(percent):
    bands, rows = band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands < 1e-6
    assert bands * rows <= 320 or rows == 1
