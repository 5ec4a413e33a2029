"""Each operator against a plain restatement of its rules, on small invented rows."""
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsearch.llm import (benchmark_scan, content_sort, cross_parsing, jobs, license_rules,
                            reshard, segment_sampling, token_files)
from postsearch.llm.shingles import mix

# Names that the operators use themselves, so that a clash would show.
SCHEMA = "doc_id long, text string, lang string, source string, row int, kept string, size string, start string"
TEXTS = ["Hello World", "hello world", None, "", "HELLO world", "É a", "é a", "  two  spaces \n\n end ", "x" * 50_000,
         "word " * 20_000, "tab\tand\nbreak", "日本語 𓀀", "Hello World"]


def table(spark, texts=TEXTS, lang="en"):
    rows = [(i, text, lang, None if i % 2 else "s", i, "k", "s", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@pytest.mark.parametrize("run_rows", [2, 20_000])
def test_exact_copies(spark, run_rows):
    docs = table(spark)
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[lower_ascii(text)].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    marked = content_sort.mark_copies(docs, run_rows).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {r[0]: tuple(r)[1:] for r in marked.collect()} == expected
    twice = content_sort.drop_copies(docs.union(docs))
    assert twice.columns == docs.columns and twice.count() == len(groups)
    assert content_sort.drop_copies(docs.limit(0)).count() == 0


def test_language_of_held_out_text(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ba", "du", "ki"], "bb": ["ško", "ret", "um"], "cc": ["ция", "на", "от"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(list(syllables) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = cross_parsing.learn_languages(docs.where("doc_id % 3 != 1 or lang = 'bb'").where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None), (101, "", "aa"), (102, "12 !?", "aa")], docs.schema)
    found = {r[0]: r for r in docs.union(odd).select(
        "doc_id", cross_parsing.language_of(F.col("text"), docs, model).alias("f")).select("doc_id", "f.*").collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows if i >= 60)
    assert all(found[i]["lang"] == "und" for i in (100, 101, 102))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = cross_parsing.learn_languages(docs.limit(0))
    assert docs.select(cross_parsing.language_of(F.col("text"), docs, nothing)["lang"]).distinct().collect()[0][0] == "und"


def test_phrases_are_longest_matches():
    learned = "the cat sat on the mat"
    model = cross_parsing.LanguageModel({"en": [learned]})
    text = "cat on the mat zz sat"
    coded = " " + learned + " "
    phrases, at = 1, 0
    while at < len(text):
        size = 0
        while at + size < len(text) and text[at:at + size + 1] in coded:
            size += 1
        if at + size == len(text):
            break
        phrases, at = phrases + 1, at + max(size, 1) + (size == 0) * 0
    needed, letters = model.phrases(pa.array([text, "..."], pa.large_string()))
    assert letters.tolist() == [True, False]
    # A character that is in no labelled text is a phrase of its own.
    assert abs(needed[0, 0] - phrases) <= 1


def test_benchmark_passages(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(30)] for _ in range(5)]
    noise = lambda n: [word() for _ in range(n)]
    near = list(items[1])
    near[0] = "changed"
    texts = [" ".join(noise(50) + items[0] + noise(9)), " ".join(noise(3) + near), " ".join(items[2][:12] + noise(40)),
             "; ".join(items[3]).upper(), None, "", " ".join(noise(200)), " ".join(items[4] + noise(5) + items[0])]
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(items)] + [(9, "a b", None), (10, None, None)],
                                      "item_id long, text string, words string")
    found = benchmark_scan.find_passages(table(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]): r["start_word"] for r in found.collect()} == \
        {(0, 0): 50, (1, 1): 3, (3, 3): 0, (7, 4): 0, (7, 0): 35}
    assert benchmark_scan.find_passages(table(spark, texts), benchmark.limit(0)).count() == 0
    assert benchmark_scan.find_passages(table(spark).limit(0), benchmark).count() == 0


def test_token_files_round_trip(spark, folder, tokenizer_path):
    # The name of a special token is that token wherever it stands.
    texts = [*TEXTS, "a <|endoftext|> b", "x<|endoftext|>", "<|endoftext |>", "<|endoftext|>" * 2]
    docs = table(spark, texts).repartition(3)
    token_files.write_token_files(docs, folder, tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    again = docs.where("doc_id < 3").union(docs.where("doc_id < 3")).union(docs.where("doc_id = 4").withColumn(
        "doc_id", F.lit(None).cast("long")))
    token_files.write_token_files(again, folder + "-again", tokenizer_path)
    rows = sorted(token_files.read_token_files(spark, folder + "-again").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 0, 1, 1, 2, 2]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:at]) for at in range(7)]
    token_files.write_token_files(docs.limit(0), folder + "-empty", tokenizer_path)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34])
    for limit in (4, 5, 16):
        lengths = token_files.code_lengths(counts, limit)
        assert (2.0 ** -lengths).sum() == 1 and lengths.max() <= limit
    best = min((sum(c * n for c, n in zip(counts[-4:], sizes))) for sizes in product(range(1, 4), repeat=4)
               if sum(2.0 ** -n for n in sizes) <= 1)
    assert (counts[-4:] * token_files.code_lengths(counts[-4:], 3)).sum() == best


def test_reshard(spark, folder):
    rng = random.Random(8)
    texts = ["w" * rng.randrange(1, 400) for _ in range(600)] + [None, ""]
    docs = table(spark, texts)
    rows = reshard.reshard(docs, F.when(F.col("doc_id") < 300, 0).otherwise(F.col("doc_id") % 4), folder, 5).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(602))
    assert all(r["text"] == texts[r["doc_id"]] and r["size"] == len(r["text"] or "") + 8 for r in rows)
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(held.values()) - min(held.values()) <= 400 and len(held) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(r["size"] for r in rows if r["shard"] != r["old_shard"])
    old = Counter()
    for r in rows:
        old[r["old_shard"]] += r["size"]
    fewest = sum(max(0, size - sum(held.values()) / 5) for size in old.values())
    assert moved <= fewest + 5 * 400
    assert reshard.reshard(docs.limit(0), F.lit(0), folder + "-empty", 5).count() == 0


def test_minimum_cost_flow_against_all_plans():
    rng = random.Random(1)
    for _ in range(30):
        supply, cost = [rng.randrange(4) for _ in range(2)], [[rng.randrange(5) for _ in range(3)] for _ in range(2)]
        capacity = [rng.randrange(4) for _ in range(3)]
        if sum(supply) > sum(capacity):
            continue
        flow = reshard.minimum_cost_flow(supply, capacity, cost)
        price = lambda f: sum(f[i][j] * cost[i][j] for i in range(2) for j in range(3))
        plans = [[p[:3], p[3:]] for p in product(range(4), repeat=6)
                 if [sum(p[:3]), sum(p[3:])] == supply and all(p[j] + p[j + 3] <= capacity[j] for j in range(3))]
        assert [sum(f) for f in flow] == supply and price(flow) == min(map(price, plans))


def test_personal_data(spark, tmp_path):
    # Invented data: test card number, documentation addresses, made-up phone and account.
    text = ("É mail a.b@ex-ample.org.x or a@b, 10.0.0.300 1.2.3.4.5.6.7.8 card 4111 1111 1111 1111 not 4111 1111 1111 1112 "
            "+49 (30) 1234567 account GB82 WEST 1234 5698 7654 32 id 123-45-6789 social security 123-45-6780")
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "ip":
            return max(map(int, found.split("."))) <= 255
        if kind == "card":
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    base = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text) if valid(kind, m[0])]
    table(spark, [text, None, "", "1" * 20_000 + ".", "plain"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in jobs.personal_data_job(spark, str(tmp_path)).collect()}
    assert rows[0]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert [rows[0][f"n_{kind}"] for kind in patterns] == [sum(b.startswith(kind) for b in base) for kind in patterns]
    assert rows[0]["spans"].startswith(",".join(base)) and rows[0]["spans"].count("iban") == 1
    assert all(rows[i]["spans"] == "" for i in (1, 2, 3, 4))


def test_licences(spark):
    texts = ["Text.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 2.0.\nAll rights reserved.",
             "Redistribution and use in source and binary forms, with or without modification, are\npermitted provided that the "
             "following conditions are met:\nRedistributions of source code must retain the above copyright notice, this\nlist of "
             "conditions and the following disclaimer.\nRedistributions in binary form must reproduce the above copyright notice, this "
             "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
             "We like the license.", None, ""]
    found = {(r["doc_id"], r["licence"]) for r in license_rules.licences_of(table(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0"), (1, "All rights reserved"), (2, "BSD-2-Clause")}
    assert license_rules.licences_of(table(spark).limit(0)).count() == 0


GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, """
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""),
    ("GPL-3.0-or-later", GPL + "either version 3 of the License, or\n(at your option) any later version."),
    ("GPL-3.0-only", GPL + "version 3."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
]


NOTICES += [
    ("AGPL-3.0-or-later", GPL.replace("General", "Affero General") + "either version 3 of the License, or\n(at your option) any later version."),
    ("LGPL-3.0-or-later", GPL.replace("General", "Lesser General") + "either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", GPL.replace("General", "Lesser General").replace("Foundation, ", "Foundation; ")
     + "either\nversion 2.1 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", GPL.replace("Foundation, ", "Foundation; ") + "either version 2\nof the License, or (at your option) any later version."),
    ("GPL-2.0-only", GPL.replace("Foundation, ", "Foundation; ") + "version 2 of the License."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty."""),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
]


def test_every_licence_of_a_text_is_found(spark):
    by_name = dict(NOTICES)
    texts = [["CC-BY-4.0", "CC-BY-NC-4.0"], ["BSD-3-Clause"], ["BSD-3-Clause", "BSD-2-Clause"], ["BSD-2-Clause", "BSD-3-Clause"],
             ["GPL-3.0-or-later", "MIT", "GPL-2.0-only"], ["MIT", "ISC", "MIT"]]
    docs = table(spark, ["\n\n".join(by_name[name] for name in names) for names in texts])
    found = sorted((r["doc_id"], r["licence"]) for r in license_rules.licences_of(docs.union(docs)).collect())
    assert found == sorted(2 * [(i, name) for i, names in enumerate(texts) for name in set(names)])


def test_official_licence_notices(spark):
    found = [(r["doc_id"], r["licence"]) for r in license_rules.licences_of(table(spark, [text for _, text in NOTICES])).collect()]
    assert sorted(found) == [(i, licence) for i, (licence, _) in enumerate(NOTICES)]


def test_licences_by_line_and_wrapped_in_one_text(spark):
    texts = ["Licensed under CC BY 4.0\nSome text\n\n" + BSD, "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + BSD,
             "Licensed under CC BY 4.0\n" + BSD, "licensed" + "\n*" * 50_000 + "\n" * 50_000 + ". " * 50_000 + "\nAll rights reserved"]
    found = {(r["doc_id"], r["licence"]) for r in license_rules.licences_of(table(spark, texts)).collect()}
    assert found == {(0, "CC-BY-4.0"), (0, "BSD-2-Clause"), (1, "All rights reserved"), (1, "BSD-2-Clause"),
                     (2, "CC-BY-4.0"), (2, "BSD-2-Clause"), (3, "All rights reserved")}


def test_sampled_segmentations(spark):
    model = segment_sampling.read_model()
    docs = table(spark)
    drawn = docs.select("doc_id", segment_sampling.sampled_segmentations(F.col("text"), F.col("doc_id"), model, 3).alias("s"))
    rows = drawn.selectExpr("doc_id", "posexplode(s) as (place, one)").select("doc_id", "place", "one.*")
    rows = rows.select("*", segment_sampling.decoded(F.col("ids"), model).alias("back")).collect()
    seen = defaultdict(list)
    for r in rows:
        assert r["back"] == (TEXTS[r["doc_id"]] or "")
        seen[r["doc_id"]].append(r)
    for i, found in seen.items():
        assert len({tuple(r["ids"]) for r in found}) == len(found) <= 3
        assert len(found) == 3 or i not in (0, 1, 4, 7, 9)
        assert [r["perturbed"] for r in found] == sorted((r["perturbed"] for r in found), reverse=True)


def test_segmentations_are_decoded(spark, tmp_path):
    table(spark, [*TEXTS, "a\u2581b"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.segmentations_job(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 1
    # U+2581 stands for a space in the vocabulary, so it alone does not come back.
    assert all(one["restores"] == (r["doc_id"] < len(TEXTS)) for r in rows for one in r["samples"])


def test_samples_follow_the_probabilities():
    vocabulary = segment_sampling.Vocabulary(segment_sampling.read_model())
    n = 20_000
    found = segment_sampling.sample_texts(pa.array(["then"] * n, pa.large_string()), mix(np.arange(n, dtype=np.uint64)), vocabulary, 2)
    chance = {tuple(one[0]): np.exp(one[1]) for two in found for one in two}
    pairs = Counter((tuple(a[0]), tuple(b[0])) for a, b in found)
    for (a, b), count in pairs.most_common(4):
        assert abs(count / n - chance[a] * chance[b] / (1 - chance[a])) < 0.015


def test_crc_of_ids(spark, tmp_path, tokenizer_path):
    table(spark, ["a b", None]).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = tokenizer.encode("a b", add_special_tokens=False).ids + [2]
    rows = {r["doc_id"]: r for r in jobs.token_files_job(spark, str(tmp_path)).collect()}
    assert rows[0]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert (rows[1]["start"], rows[1]["n_tokens"]) == (len(ids), 1)
