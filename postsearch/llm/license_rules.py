"""Recognise licences by their sentences.

Texts are cut into sentences and normalised. Known licence sentences become
identifiers; the identifiers of a text, in order, are matched against rules. A rule
names the sentences that a licence consists of, in their order; other known
sentences may stand between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence sentences by identifier, in normal form: lower case, runs of anything but
#: letters and digits as one space. None goes on over a ';' or ':', where sentences end.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license",
                 "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files the software to deal in the software "
                  "without restriction including without limitation the rights to use copy modify merge "
                  "publish distribute sublicense and or sell copies of the software and to permit persons "
                  "to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies "
                   "or substantial portions of the software"],
    "apache-2-name": ["licensed under the apache license version 2 0",
                      "licensed under the apache license version 2 0 the license"],
    "apache-2-use": ["you may not use this file except in compliance with the license"],
    "gpl-3-name": ["this work is licensed under the gnu general public license version 3",
                   "licensed under the gnu general public license version 3",
                   "you can redistribute it and or modify it under the terms of the gnu general public "
                   "license as published by the free software foundation version 3"],
    "gpl-modify": ["you can redistribute it and or modify it under the terms of the gnu general public "
                   "license as published by the free software foundation either version 3 of the license "
                   "or at your option any later version"],
    "cc-by-nc-4-name": ["licensed under cc by nc 4 0",
                        "this work is licensed under cc by nc 4 0",
                        "this work is licensed under a creative commons attribution noncommercial 4 0 "
                        "international license",
                        "this work is licensed under the creative commons attribution noncommercial 4 0 "
                        "international license"],
    "cc-by-4-name": ["licensed under cc by 4 0", "this work is licensed under cc by 4 0",
                     "this work is licensed under a creative commons attribution 4 0 international license",
                     "this work is licensed under the creative commons attribution 4 0 international license"],
    "cc-by-sa-4-name": ["licensed under cc by sa 4 0", "this work is licensed under cc by sa 4 0",
                        "this work is licensed under a creative commons attribution sharealike 4 0 "
                        "international license",
                        "this work is licensed under the creative commons attribution sharealike 4 0 "
                        "international license"],
    "cc0-dedication": ["to the extent possible under law the author s have dedicated all copyright and related "
                       "and neighboring rights to this software to the public domain worldwide"],
    "agpl-3-modify": ["you can redistribute it and or modify it under the terms of the gnu affero general "
                      "public license as published by the free software foundation either version 3 of the "
                      "license or at your option any later version"],
    "lgpl-3-modify": ["you can redistribute it and or modify it under the terms of the gnu lesser general "
                      "public license as published by the free software foundation either version 3 of the "
                      "license or at your option any later version"],
    "lgpl-modify": ["you can redistribute it and or modify it under the terms of the gnu lesser general "
                    "public license as published by the free software foundation"],
    "gpl-2-modify": ["you can redistribute it and or modify it under the terms of the gnu general public "
                     "license as published by the free software foundation"],
    "either-2-1": ["either version 2 1 of the license or at your option any later version"],
    "either-2": ["either version 2 of the license or at your option any later version"],
    "only-2": ["version 2 of the license", "version 2"],
    "mpl-2-name": ["this source code form is subject to the terms of the mozilla public license v"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or "
                  "without fee is hereby granted provided that the above copyright notice and this permission "
                  "notice appear in all copies"],
    "bsd-redistribution": ["redistribution and use in source and binary forms with or without modification "
                           "are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of "
                   "conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of "
                   "conditions and the following disclaimer in the documentation and or other materials "
                   "provided with the distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used "
                    "to endorse or promote products derived from this software without specific prior "
                    "written permission"],
    "all-rights": ["all rights reserved"],
}
#: Ordered rules: a licence and its sentences. A rule that matches uses up its sentences,
#: so what a longer rule has explained is not read again as a shorter licence.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-name", "apache-2-use"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("AGPL-3.0-or-later", ["agpl-3-modify"]),
    ("LGPL-3.0-or-later", ["lgpl-3-modify"]),
    ("LGPL-2.1-or-later", ["lgpl-modify", "either-2-1"]),
    ("GPL-3.0-or-later", ["gpl-modify"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-2.0-or-later", ["gpl-2-modify", "either-2"]),
    ("GPL-2.0-only", ["gpl-2-modify", "only-2"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("All rights reserved", ["all-rights"]),
]
#: Every known sentence holds one of these; other texts are not cut up.
HINT = "(?i)licen[sc]e|reserved|permission|redistribut|public domain"


#: A sentence stands between two of these or line breaks; a '.' within a number is none.
END = r"[;:]|\.(?=\s|$)"
#: What may stand between two words of a sentence: no END and no empty line.
GAP = r"(?:[^\p{L}\p{N}\n;:.]|\.(?!\s|$)|\n(?!\s*\n))++"


def sentence_pattern() -> str:
    """A regular expression for the known sentences in a text in lower case.

    A single line break may end a sentence or stand within one that is wrapped.
    """
    forms = sorted((form for forms in SENTENCES.values() for form in forms), key=len, reverse=True)
    before = rf"(?:^|\n|{END})(?:[^\p{{L}}\p{{N}}\n;:.]|\.(?!\s|$))*+"
    after = rf"(?=[^\p{{L}}\p{{N}}\n;:.]*+(?:\.(?!\s|$)[^\p{{L}}\p{{N}}\n;:.]*+)*+(?:\n|{END}|$))"
    return f"{before}({'|'.join(form.replace(' ', GAP) for form in forms)}){after}"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence ends at a line break, at '. ', ';' or ':', or at the end. It may be
    wrapped over several lines.
    """
    known = F.create_map(*[F.lit(value) for name, forms in SENTENCES.items()
                           for form in forms for value in (form, name)])
    found = F.regexp_extract_all(F.lower(text), F.lit(sentence_pattern()), F.lit(1))
    return F.transform(found, lambda sentence: F.try_element_at(
        known, F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")))


def licences_of(docs: DataFrame) -> DataFrame:
    """One row per document and licence found: ``doc_id, licence, sentences``.

    Every licence whose sentences stand in the text is found, in the order of RULES.
    ``sentences`` are all licence sentences of the document in order. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    licence; repeated rows are reported each; an empty table gives an empty result.
    """
    marked = (docs.select("doc_id", F.when(F.col("text").rlike(HINT), F.col("text")).alias("text"))
              .select("doc_id", sentence_ids(F.col("text")).alias("sentences")))
    # Each rule in turn takes its sentences out of what the earlier ones have left.
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(_pattern(sentences)).alias("pattern"),
                               F.lit(" " + "".join(f"${at}" for at in range(1, len(sentences)))).alias("left"))
                      for name, sentences in RULES])
    trail = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    start = F.struct(trail.alias("trail"), F.array().cast("array<string>").alias("found"))
    found = F.aggregate(rules, start, lambda so_far, rule: F.struct(
        F.regexp_replace(so_far["trail"], rule["pattern"], rule["left"]).alias("trail"),
        F.when(F.rlike(so_far["trail"], rule["pattern"]), F.array_append(so_far["found"], rule["licence"]))
        .otherwise(so_far["found"]).alias("found")))["found"]
    return (marked.where(F.size("sentences") > 0)
            .select("doc_id", F.explode(F.array_distinct(found)).alias("licence"), "sentences"))


def _pattern(sentences: list[str]) -> str:
    """Finds the sentences in their order and captures what stands between them."""
    return "(.*?)".join(f" {name} " for name in sentences)
