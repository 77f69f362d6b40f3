"""Licence notices in documents, recognised sentence by sentence.

Sentences are normalised and mapped to the identifiers of known licence
sentences, which may run over several lines.  A licence rule is an ordered list of identifiers; it holds where
these follow each other in a document, with no other sentence between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import let
from portolan.sources.tables import read_source

# Wordings of known sentences by identifier, as they are after normalisation.
SENTENCES = {
    "mit-release": ["released under the mit license"],
    "mit-licensed": ["licensed under the mit license"],
    "apache-2": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "the asf licenses this file to you under the apache license version 2 0 the license",
    ],
    "gpl-3-work": ["this work is licensed under the gnu general public license version 3"],
    "gpl-3": ["licensed under the gnu general public license version 3"],
    "cc-by-nc-4": ["licensed under cc by nc 4 0"],
    "cc-by-4": ["licensed under cc by 4 0"],
    "cc0-1": ["released under cc0 1 0"],
    "rights-reserved": ["all rights reserved"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all"
        " copies or substantial portions of the software",
    ],
    "as-is": [
        "the software is provided as is without warranty of any kind",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement",
    ],
    "isc-grant": [
        f"permission to use copy modify and {way}distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies"
        for way in ("", "or ")
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met"
    ],
    "bsd-style": [
        f"use of this source code is governed by a bsd style license that can be found in the license {file}"
        for file in ("file", "file in the root directory of this source tree")
    ],
    "bsd-3-names": [
        f"neither the name of the {holder} nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission"
        for holder in ("copyright holder", "copyright holders", "author", "organization", "university")
    ],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc0-dedication": [
        "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to"
        " this software to the public domain worldwide"
    ],
}
# Licence and the sentences that state it, in order; longer rules come first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("Apache-2.0", ["apache-2", "as-is"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0", ["gpl-3-work"]),
    ("GPL-3.0", ["gpl-3"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC0-1.0", ["cc0-1"]),
    ("all-rights-reserved", ["rights-reserved"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-grant"]),
    ("BSD", ["bsd-style"]),
    ("BSD-3-Clause", ["bsd-3-names"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC0-1.0", ["cc0-dedication"]),
]

# The usual header of the GNU licences, in one sentence or parted by semicolons.
for _name, _kind, _versions in (
    ("GPL", "general", ("2", "3")),
    ("LGPL", "lesser general", ("2.1", "3")),
    ("LGPL", "library general", ("2",)),
    ("AGPL", "affero general", ("3",)),
):
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind} public license"
    _id = f"{_kind.replace(' ', '-')}-terms"
    SENTENCES[_id] = [f"{_terms} as published by the free software foundation"]
    for _version in _versions:
        _number = _version.replace(".", " ")
        _later = f"either version {_number} of the license or at your option any later version"
        _whole = f"{_terms} as published by the free software foundation {_later}"
        _licence = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        SENTENCES[f"version-{_version}-or-later"] = [_later]
        SENTENCES[f"{_id}-{_version}"] = [
            _whole,
            *[f"this {work} is free software {_whole}" for work in ("program", "library", "file", "software")],
            f"{_terms} version {_number} as published by the free software foundation",
        ]
        RULES += [(_licence, [_id, f"version-{_version}-or-later"]), (_licence, [f"{_id}-{_version}"])]

# The Creative Commons licences by their full names.
for _id, _kind in {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-ND": "attribution noderivatives",
    "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}.items():
    for _version, _area in (("4.0", "international"), ("3.0", "unported")):
        _full = f"licensed under {{}}creative commons {_kind} {_version.replace('.', ' ')} {_area} license"
        _name = f"CC-{_id}-{_version}"
        SENTENCES[f"{_name.lower()}-full"] = [
            start + _full.format(article) for start in ("", "this work is ") for article in ("a ", "the ")
        ]
        RULES.append((_name, [f"{_name.lower()}-full"]))

# Texts without any of these words hold no notice: each rule has a sentence with one.
_HINT = "licen[sc]e|permi|rights|cc0"
_END = "\x01"


def sentences(text: Column, known: dict[str, list[str]]) -> Column:
    """Normalised sentences: lower case, letters and digits parted by single spaces.

    A sentence ends at a line break or at ``.``, ``!``, ``?`` or ``;`` before
    white space, but a ``known`` one may be wrapped over lines.  The ``.`` of
    "v. 2" ends none.
    """
    plain = F.lower(F.translate(F.coalesce(text, F.lit("")), _END, " "))
    plain = F.regexp_replace(plain, r"(?:(?<!\bv)\.|[!?;])[.!?;]*(?:\s+|$)", _END)
    plain = F.regexp_replace(plain, rf"[^\p{{L}}\p{{N}}\r\n{_END}]+", " ")
    plain = F.regexp_replace(plain, rf" *{_END}[ \r\n{_END}]*", _END)
    plain = F.btrim(F.regexp_replace(plain, r" *[\r\n][ \r\n]*", "\n"), F.lit(f" \n{_END}"))
    wordings = sorted((w for ways in known.values() for w in ways), key=len, reverse=True)
    wrapped = "|".join(w.replace(" ", "[ \n]") for w in wordings)
    found = F.regexp_extract_all(plain, F.lit(rf"(?<![^\n{_END}])(?:{wrapped})(?![^\n{_END}])|[^\n{_END}]+"), F.lit(0))
    return F.transform(found, lambda s: F.translate(s, "\n", " "))


def licence_matches(text: Column, known: dict[str, list[str]], rules: list[tuple[str, list[str]]]) -> Column:
    """An array of ``licence``, ``rule`` (its identifiers) and ``sentence`` (place of the first).

    At each place the first rule of the longest kind that holds is taken.
    """
    ids = F.create_map(*[F.lit(x) for name, ways in known.items() for way in ways for x in (way, name)])
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))

    def at(found: Column, i: Column) -> Column:
        value = F.lit(None).cast("struct<licence:string,rule:string>")
        for licence, sequence in reversed(ordered):
            holds = F.lit(True)
            for k, name in enumerate(sequence):
                holds = holds & F.coalesce(F.get(found, i + k) == name, F.lit(False))
            value = F.when(holds, F.struct(F.lit(licence).alias("licence"), F.lit(" ".join(sequence)).alias("rule"))).otherwise(value)
        return value

    found = F.transform(sentences(text, known), lambda s: F.try_element_at(ids, s))
    return let(
        found,
        lambda f: F.filter(
            F.transform(f, lambda x, i: F.when(x.isNotNull(), F.struct(at(f, i).alias("match"), i.alias("sentence")))),
            lambda m: m["match"].isNotNull(),
        ),
    )


def licensed_documents(documents: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``licence``, ``rule`` and ``sentence``.

    Documents without a notice, NULL and empty texts have no row.  A notice
    inside a longer one (a one-sentence rule at the second sentence of a
    longer rule) is reported at its own place too.
    """
    return documents.where(F.lower("text").rlike(_HINT)).select(
        "doc_id", F.explode(licence_matches(F.col("text"), SENTENCES, RULES)).alias("m")
    ).select("doc_id", "m.match.licence", "m.match.rule", "m.sentence")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of the ``documents`` table."""
    return licensed_documents(read_source(spark, root, "documents", ["doc_id", "text"]))
