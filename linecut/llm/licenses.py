"""Recognise licences from the order of their sentences.

Every sentence of a text is normalised and looked up among known licence
sentences, which turns the text into a sequence of identifiers. Licences are
ordered rules over such sequences: the first rule that fits claims its
identifiers, then the rest is matched again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from linecut.session import ship_code

#: Known sentences by identifier, as published in the licences. A colon, a semicolon or "v." ends a sentence here as in the texts. * stands for a name.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-by": "Licensed under the Apache License, Version 2.0",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-2-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-header": "This program is free software",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-header": "This library is free software",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "2-or-later": "either version 2 of the License, or (at your option) any later version",
    "2.1-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-2-by": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "epl-2-by": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "epl-2-by-v": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "gpl-3-by": "This work is licensed under the GNU General Public License, version 3",
    "mit-by": "Released under the MIT License",
    "mit-by-2": "Licensed under the MIT License",
    "cc-by-nc-4-by": "Licensed under CC BY-NC 4.0",
    "cc-by-4-by": "Licensed under CC BY 4.0",
    "cc-by-sa-4-by": "Licensed under CC BY-SA 4.0",
    "all-rights": "All rights reserved",
}
#: Licences in the order in which they are tried: a licence and its sentences, one after the other.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-header", "apache-2-use", "apache-copy")),
    ("Apache-2.0", ("apache-2-header", "apache-2-use")),
    ("Apache-2.0", ("apache-2-by",)),
    ("GPL-3.0-or-later", ("gpl-header", "gpl-3-later")),
    ("GPL-2.0-or-later", ("gpl-header", "gpl-terms", "2-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-header", "lgpl-3-later")),
    ("LGPL-3.0-or-later", ("gpl-header", "lgpl-3-later")),
    ("LGPL-2.1-or-later", ("lgpl-header", "lgpl-terms", "2.1-or-later")),
    ("AGPL-3.0-or-later", ("gpl-header", "agpl-3-later")),
    ("MPL-2.0", ("mpl-2-by",)),
    ("EPL-2.0", ("epl-2-by",)),
    ("EPL-2.0", ("epl-2-by-v",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("GPL-3.0-only", ("gpl-3-by",)),
    ("MIT", ("mit-by",)),
    ("MIT", ("mit-by-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-by",)),
    ("CC-BY-4.0", ("cc-by-4-by",)),
    ("all-rights-reserved", ("all-rights",)),
)
#: A text without any of these words holds no known sentence.
HINT = r"(?i)licen[sc]e|permission|redistribut|rights reserved|without warranty|public domain"

#: A sentence without any of these words isn't a known one.
_HINT = re.compile(HINT + "|copy|free software|neither the name")
_STOP = re.compile(r"[.!?:;](?=\s|$)")
_URL = re.compile(r"(?i)(?<!\S)\W*https?://\S+")


def normalised(sentence: str) -> str:
    """Lower case, British spelling of licence and list numbers removed, and only letters, digits and single spaces left."""
    plain = sentence.lower().replace("licence", "license")
    return " ".join(re.sub(r"^\W*(\d+[.)]|\([a-z]\)|[*-])\s|[^\w\s]+", " ", plain).split())


_KNOWN = {normalised(s): name for name, s in SENTENCES.items() if "*" not in s}
_WITH_NAMES = [(*(normalised(part) for part in s.split("*")), name) for name, s in SENTENCES.items() if "*" in s]


def known_sentence(sentence: str) -> str | None:
    """The identifier of a sentence, if it is a known one."""
    plain = normalised(sentence)
    if name := _KNOWN.get(plain):
        return name
    return next((name for before, after, name in _WITH_NAMES if plain.startswith(f"{before} ") and plain.endswith(f" {after}")), None)


def sentence_ids(text: str) -> list[tuple[int, str]]:
    """Number of the sentence and identifier, for every known licence sentence of the text, in order.

    A sentence may begin in the middle of a line or run over several. Where the
    line before doesn't end in a full stop, the sentence is also tried without it.
    What stands before a URL and after it is looked up by itself.
    """
    out, start = [], 0
    stops = [m.start() for m in _STOP.finditer(text)]
    for number, stop in enumerate([*stops, len(text)]):
        whole, start = text[start:stop], stop + 1
        if not _HINT.search(whole):
            continue
        for sentence in _URL.split(whole):
            while sentence:
                if name := known_sentence(sentence):
                    out.append((number, name))
                    break
                sentence = sentence.partition("\n")[2]
    return out


def match_rules(found: list[tuple[int, str]]) -> list[tuple[str, int, int]]:
    """Licence, number of its first sentence and number of sentences, for every rule that fits; each sentence counts once."""
    out, left = [], list(found)
    for licence, names in RULES:
        at = 0
        while at + len(names) <= len(left):
            part = left[at : at + len(names)]
            if tuple(name for _, name in part) == names:
                out.append((licence, part[0][0], len(names)))
                del left[at : at + len(names)]
            else:
                at += 1
    return sorted(out, key=lambda x: x[1])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or contained in texts: ``doc_id``, ``license``, ``first_sentence``, ``n_sentences``.

    One row for each place, ``first_sentence`` counting from 0. ``docs`` needs
    ``doc_id`` and ``text``. Texts without a known licence, empty and null ones give
    no row, and repeated rows repeat theirs.
    """
    ship_code()
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *place)
                for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                for place in match_rules(sentence_ids(text.as_py()))
            ]
            ids, names, firsts, lengths = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.record_batch(
                [
                    pa.array([i.as_py() for i in ids], batch.schema.field("doc_id").type),
                    pa.array(names, pa.string()),
                    pa.array(firsts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                ],
                ["doc_id", "license", "first_sentence", "n_sentences"],
            )

    schema = f"doc_id {key}, license string, first_sentence bigint, n_sentences bigint"
    return docs.select("doc_id", "text").where(docs["text"].rlike(HINT)).mapInArrow(run, schema)
