"""Licence recognition from the sentences of a text.

Sentences are normalised and looked up among known licence sentences.  The
resulting sequence of sentence identifiers is matched against ordered rules;
an earlier rule takes its sentences away from the later ones.  All work is
done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, as written in licence notices.
SENTENCES = {
    "mit-short": ["Released under the MIT License.", "Licensed under the MIT License.",
                  "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files (the \"Software\"), to deal in the Software without "
                  "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                  "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                  "Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written "
                    "permission."],
    "apache-2-short": ["Licensed under the Apache License, Version 2.0.",
                       "Released under the Apache License, Version 2.0."],
    "apache-2-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-2-comply": ["you may not use this file except in compliance with the License."],
    "gpl-3-short": ["This work is licensed under the GNU General Public License, version 3.",
                    "Licensed under the GNU General Public License, version 3."],
    "gpl-2-short": ["This work is licensed under the GNU General Public License, version 2.",
                    "Licensed under the GNU General Public License, version 2."],
    "gpl-program": ["This program is free software:"],
    "gpl-3-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version."],
    "gpl-2-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 2 of the License, or (at your option) "
                    "any later version."],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation;"],
    "gpl-3-later": ["either version 3 of the License, or (at your option) any later version."],
    "gpl-2-later": ["either version 2 of the License, or (at your option) any later version."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights": ["All rights reserved."],
}

# Ordered: longer sequences first, so a full licence is not read as a shorter one.
RULES = [
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["apache-2-grant", "apache-2-comply"], "Apache-2.0"),
    (["isc-grant"], "ISC"),
    (["apache-2-short"], "Apache-2.0"),
    (["mit-short"], "MIT"),
    (["gpl-program", "gpl-3-grant"], "GPL-3.0-or-later"),
    (["gpl-program", "gpl-grant", "gpl-3-later"], "GPL-3.0-or-later"),
    (["gpl-program", "gpl-2-grant"], "GPL-2.0-or-later"),
    (["gpl-program", "gpl-grant", "gpl-2-later"], "GPL-2.0-or-later"),
    (["gpl-3-short"], "GPL-3.0-only"),
    (["gpl-2-short"], "GPL-2.0-only"),
    (["cc-by-nc"], "CC-BY-NC-4.0"),
    (["cc-by-sa"], "CC-BY-SA-4.0"),
    (["cc-by"], "CC-BY-4.0"),
    (["mpl-2"], "MPL-2.0"),
    (["all-rights"], "All-Rights-Reserved"),
]

# A sentence ends at its mark or at an empty line, but not after "v." for version
# or within a name ("Example Inc. nor ...").
SENTENCE_END = r"(?<=[.;:!?])(?<!\bv\.)\s++(?!nor\b)|\n\s*\n"
# A line that starts with a capitalised word may be a sentence of its own.
LINE_END = r"\n(?=\s*\p{Lu}\p{Ll})"
# The organisation that a notice names in place of the copyright holder.
NAMED = r"^neither the name of .+ nor the names of (its )?contributors"
UNNAMED = "neither the name of the copyright holder nor the names of its contributors"


def normalised(sentence: Column) -> Column:
    """Letters and digits in lower case, everything else one space; no named organisation."""
    words = F.btrim(F.lower(F.regexp_replace(sentence, r"[^A-Za-z0-9]+", " ")))
    return F.when(words.startswith("neither the name of "), F.regexp_replace(words, NAMED, UNNAMED)).otherwise(words)


def _sentences(text: Column) -> Column:
    """Sentences in text order, each followed by its lines if these may be sentences too."""
    return F.flatten(F.transform(F.split(text, SENTENCE_END), lambda s: F.when(
        s.rlike(LINE_END), F.concat(F.array(s), F.split(s, LINE_END))).otherwise(F.array(s))))


def _matched(identifiers: Column) -> Column:
    """Licences of a sentence sequence, and the identifiers no rule took."""
    rules = F.array(*[F.struct(F.lit(f" {'  '.join(ids)} ").alias("ids"), F.lit(name).alias("licence"))
                      for ids, name in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("licences"))
    return F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["rest"], rule["ids"]),
        F.struct(F.replace(state["rest"], rule["ids"], F.lit(" # ")).alias("rest"),
                 F.array_append(state["licences"], rule["licence"]).alias("licences"))).otherwise(state))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in each row of ``docs``.

    Returns ``doc_id``, ``sentences`` (identifiers in text order),
    ``licences`` (in rule order, each once) and ``unmatched`` (identifiers
    that no rule took).

    Defined results: a null or empty text, or one without a licence sentence,
    has empty arrays; rows that repeat a ``doc_id`` are read as one document;
    other columns are not read.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(s, name) for name, forms in SENTENCES.items() for s in forms],
                                  "sentence string, identifier string") \
        .select(normalised(F.col("sentence")).alias("sentence"), "identifier").distinct()
    found = (
        docs.select("doc_id", F.posexplode(_sentences(F.col("text"))).alias("at", "sentence"))
        .select("doc_id", "at", normalised(F.col("sentence")).alias("sentence"))
        .join(F.broadcast(known), "sentence")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("at", "identifier"))).alias("found"))
        .select("doc_id", F.transform("found", lambda x: x["identifier"]).alias("sentences"))
        .select("doc_id", "sentences", _matched(F.col("sentences")).alias("state")))
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("sentences", none).alias("sentences"),
        F.coalesce("state.licences", none).alias("licences"),
        F.coalesce(F.filter(F.split(F.btrim("state.rest"), " +"), lambda x: ~x.isin("#", "")), none).alias("unmatched"))
