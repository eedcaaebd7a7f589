"""Find licence statements in texts by their sentences.

A text is normalised (lower case, punctuation and line wraps gone), and
sentences of the catalogue get their identifier wherever they stand in it, also
inside a longer sentence; they count as sentences of their own.  A rule
names a licence by the ordered identifiers of its sentences; it matches where
they follow one another in a text.  Rules are ordered: where two matches share
a sentence, the earlier rule wins, so a full BSD 3-clause text is not also
reported as BSD 2-clause.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of well-known licences and of their notices, by identifier.  A part in <> stands for any words, such as
# a holder's name.  Identifiers that differ only after a slash are wordings of the same sentence.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-grant/on": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation on the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-notice/next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software,',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant/and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "hpnd-grant": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose <and without fee> is hereby granted",
    "hpnd-sell-grant": "Permission to use, copy, modify, distribute, and sell this software and its documentation for any purpose is hereby granted without fee",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-source/short": "Redistributions of source code must retain the copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-binary/short": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.",
    "bsd-credit": "All advertising materials mentioning features or use of this software must display the following acknowledgement: <This product includes software developed by the organization.> may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-credit/not": "All advertising materials mentioning features or use of this software must display the following acknowledgement: <This product includes software developed by the organization.> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names": "Neither the name of <the copyright holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names/any": "Neither the <names of the copyright holders nor the names of contributors> may be used to endorse or promote products derived from this software without <specific prior> written permission.",
    "bsd-names/author": "The name of <the author> may not be used to endorse or promote products derived from this software without <specific prior> written permission.",
    "bsd-names/contributors": "The names of <the contributors> may not be used to endorse or promote products derived from this software without <specific prior> written permission.",
    "apache-2-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "gpl-free": "This program is free software:",
    "gpl-free/any": "is free software:",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2",
    "lgpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "agpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2-title": "GNU Library General Public License Version 2, June 1991",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    # The forms to fill in at the end of these licences license nothing; no rule names them.
    "gpl-form": "one line to give the <program's name and a brief idea of what it does. Copyright (C) year name of author.> is free software: you can redistribute it and/or modify it <under the terms of the GNU General Public License, either this version or> any later version.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl-2/v": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    "epl-1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "Creative Commons Legal Code CC0 1.0 Universal",
    "ofl-1.1": "SIL Open Font License Version 1.1",
    "reserved": "All rights reserved.",
}

# Names of licences in notices such as "This project is licensed under the MIT License", as patterns over lower-case words.
_V = "(?: version| v)?(?: v?|v)"
_LATER = r"(?:(?: or(?: at your option)?(?: any)? (?:later|newer)(?: version)?)|\+)"
_GPL = r"(?:gnu )?(?:gpl|general public licen[cs]e(?: gpl)?)"
_LGPL = r"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[cs]e(?: lgpl)?)"
_AGPL = r"(?:gnu )?(?:agpl|affero general public licen[cs]e(?: agpl)?)"
_CC = "(?:cc|creative commons)"
_BY, _SA, _NC, _ND = "(?: by| attribution)", "(?: sa| share ?alike)", "(?: nc| non ?commercial)", "(?: nd| no ?deriv(?:ative)?s?)"
NAMES = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": rf"apache(?: software)?(?: licen[cs]e)?{_V}2(?:\.0)?",
    **{f"{name}-{n}-{kind}": rf"(?:{words}{_V}{v}|version {v} of the {words}){later}"
       for name, words, versions in [("GPL", _GPL, ["2.0", "3.0"]), ("LGPL", _LGPL, ["2.0", "2.1", "3.0"]), ("AGPL", _AGPL, ["3.0"])]
       for n in versions for v in [n.replace(".0", r"(?:\.0)?").replace(".1", r"\.1")]
       for kind, later in [("or-later", _LATER), ("only", "(?: only)?")]},
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)",
    "0BSD": "(?:0bsd|zero clause bsd|bsd zero clause)",
    "ISC": "isc",
    "MPL-2.0": rf"(?:mpl|mozilla public licen[cs]e(?: mpl)?){_V}2(?:\.0)?",
    "EPL-2.0": rf"(?:epl|eclipse public licen[cs]e(?: epl)?){_V}2(?:\.0)?",
    "EPL-1.0": rf"(?:epl|eclipse public licen[cs]e(?: epl)?){_V}1(?:\.0)?",
    "BSL-1.0": rf"(?:bsl|boost(?: software)?(?: licen[cs]e)?){_V}1(?:\.0)?",
    "Zlib": "zlib",
    "Unlicense": "unlicen[cs]e",
    **{f"CC-{kind}-{v}": f"{_CC}{words}(?: licen[cs]e)?{_V}{re.escape(v)}(?: international| unported)?" for v in ["4.0", "3.0"]
       for kind, words in [("BY", _BY), ("BY-SA", _BY + _SA), ("BY-NC", _BY + _NC), ("BY-ND", _BY + _ND),
                           ("BY-NC-SA", _BY + _NC + _SA), ("BY-NC-ND", _BY + _NC + _ND)]},
    "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero)(?: 1\.0)?(?: universal)?",
}

# (licence, identifiers in order); earlier rules win over later ones.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-credit"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-comply"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-later"]),
    ("GPL-3.0-only", ["gpl-free", "gpl-3-only"]),
    ("GPL-2.0-only", ["gpl-free", "gpl-2-only"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl-3-later"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl-2.1-later"]),
    ("LGPL-2.0-or-later", ["gpl-free", "lgpl-2-later"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl-3-later"]),
    ("GPL-3.0-only", ["gpl-3-title"]),
    ("GPL-2.0-only", ["gpl-2-title"]),
    ("LGPL-3.0-only", ["lgpl-3-title"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]),
    ("LGPL-2.0-only", ["lgpl-2-title"]),
    ("AGPL-3.0-only", ["agpl-3-title"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("HPND", ["hpnd-grant"]),
    ("HPND-sell-variant", ["hpnd-sell-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-1.0", ["epl-1"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-title"]),
    ("OFL-1.1", ["ofl-1.1"]),
    ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("All rights reserved", ["reserved"]),
]

# Starts a sentence in normalised text.
BREAK = "\u2029"
GAP = f"[ {BREAK}]+"
WORD_END = f"(?![^ {BREAK}])"
# Holds right after the sentence found before.
FURTHER = rf"(?<=\G[ {BREAK}]{{1,3}})"
# Words that are spelt in several ways, or are exchanged without a change of meaning.
SPELLINGS = {
    "program": "(?:program|library|software|file|package)", "license": "licen[cs]e", "licensed": "licen[cs]ed", "sublicense": "sublicen[cs]e", "its": "(?:its|their|his|her|any|other|the)",
    "noninfringement": f"non(?:{GAP})?infringement", "acknowledgement": "acknowledge?ment",
}
# Numbers and letters of a list count as no sentence.
LABEL = r"^ *(?:[0-9.]{1,4}|[a-z]|i{2,3}|iv)? *$"


def normalised(text: Column) -> Column:
    """Lower-case words and numbers, each after blanks, or after ``BREAK`` where a sentence starts.

    A sentence ends at a closing mark before white space and at a blank line.
    Line wraps, comment signs and other punctuation are gone; dots stay inside
    numbers only, and a plus sign after them.
    """
    cut = F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), r"[.!?:;][\"'*)\]]*\s|\n[^\p{L}\p{N}\n]*\n", BREAK)
    return F.regexp_replace(cut, rf"[^\p{{L}}\p{{N}}.+{BREAK}]+|\.(?![0-9])|(?<![0-9])\+", " ")


def _pattern(wording: str) -> str:
    """Matches ``wording`` in normalised text, also where that is cut into sentences inside the wording."""
    parts = re.split(r"(<[^>]*>)", wording.lower())
    words = [w for p in parts for w in (["\0"] if p.startswith("<") else re.sub(r"[^\w.]+|_|\.(?![0-9])", " ", p).split())]
    return GAP.join(r"[^\n]{1,300}?" if w == "\0" else SPELLINGS.get(w, re.escape(w)) for w in words)


def _notice(name: str) -> str:
    """Matches a notice that puts something under the licence called ``name``, or names it after "or" in such a notice."""
    under = (r"(?:(?:(?:re)?licen[cs]ed|released|(?:re)?distributed|available|published|provided) under|(?:covered|bound) by)"
             r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?)?|spdx licen[cs]e identifier")
    words = rf"(?:{under}|FURTHER(?:and|or))(?: the| an?| this)? {name}(?: public)?(?: licen[cs]e)?"
    notice = re.sub(" ([?]?)", lambda m: f"(?:{GAP})?" if m[1] else GAP, words)
    return f"(?<![ {BREAK}]not[ {BREAK}]{{1,3}}){notice}"


def _statements(text: Column, pattern: str) -> Column:
    """Array of (at, words) of the catalogue sentences in a text; ``at`` counts its sentences from 0."""
    marked = F.regexp_replace(normalised(text), f"{GAP}({pattern}){WORD_END}", "\n$1=\n")
    parts = F.transform(F.split(marked, "\n"), lambda p: F.when(p.endswith("="), F.array(p)).otherwise(F.split(p, BREAK)))
    sentences = F.filter(F.flatten(parts), lambda p: ~p.rlike(LABEL))
    numbered = F.transform(sentences, lambda p, i: F.struct(i.alias("at"), p.alias("words")))
    return F.filter(numbered, lambda s: s["words"].endswith("="))


def _constant(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few constant rows as a plan of literals."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def license_matches(docs: DataFrame, key: str, text: str, sentences: dict[str, str] | None = None,
                    rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per licence statement: key, licence, first_sentence, n_sentences.

    ``first_sentence`` counts the sentences of the text from 0.  Missing and
    empty texts have no match.  Rows that repeat a key are scanned as one
    document and equal matches in them count once.  The catalogue and the rules
    are constants of a few dozen rows and are broadcast; texts are never
    shuffled, only the sentences found.
    """
    names = {} if sentences or rules else NAMES
    sentences = sentences or SENTENCES
    rules = [*(rules or RULES), *[(name, [name]) for name in names]]
    spark = docs.sparkSession
    # Of sentences that start alike the longest is tried first.
    patterns = {name: _pattern(sentences[name]) for name in sorted(sentences, key=lambda n: -len(sentences[n]))}
    either = "|".join([*patterns.values(), *([_notice(f"(?:{'|'.join(names.values())})").replace("FURTHER", FURTHER)] if names else [])])
    patterns |= {name: _notice(words).replace("FURTHER", "") for name, words in names.items()}
    steps = _constant(spark, [(n, name, len(ids), i, s) for n, (name, ids) in enumerate(rules) for i, s in enumerate(ids)],
                      ["rule", "licence", "n_sentences", "step", "sentence_id"])
    sentence_id = F.coalesce(*[F.when(F.col("words").rlike(f"^(?:{p})=$"), name.split("/")[0]) for name, p in patterns.items()])
    found = (docs.select(F.col(key).alias("_key"), F.explode_outer(_statements(F.col(text), either)).alias("s"))
             .filter("s IS NOT NULL").select("_key", "s.*").select("_key", "at", sentence_id.alias("sentence_id")))
    matches = (found.join(F.broadcast(steps), "sentence_id")
               .groupBy("_key", "rule", "licence", "n_sentences", (F.col("at") - F.col("step")).alias("first_sentence"))
               .agg(F.countDistinct("step").alias("n"))
               .filter(F.col("n") == F.col("n_sentences")).drop("n"))
    covered = matches.withColumn("at", F.explode(F.expr("sequence(first_sentence, first_sentence + n_sentences - 1)")))
    winner = covered.groupBy("_key", "at").agg(F.min("rule").alias("winner"))
    return (covered.join(winner, ["_key", "at"])
            .groupBy("_key", "rule", "licence", "first_sentence", "n_sentences")
            .agg(F.min(F.col("winner") == F.col("rule")).alias("wins")).filter("wins")
            .select(F.col("_key").alias(key), "licence", F.col("first_sentence").cast("bigint").alias("first_sentence"),
                    F.col("n_sentences").cast("int").alias("n_sentences")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return license_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
