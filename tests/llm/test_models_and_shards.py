"""Quality rules, licence notices, mixing rates, shards and the pipeline on invented rows."""

from __future__ import annotations

import random
import string
import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from shopfloor.operators.layout import materialize
from shopfloor.llm import licences, mixing, quality, sharding
from shopfloor.session import scratch_path
from tests.llm.conftest import invented_words

DOCS = "doc_id long, text string, id string, label string, n int"


def doc(i, text):
    return (i, text, "x", None, 1)


def test_statistics_of_whole_texts():
    rows = quality.statistics(["Ab ab ab cd!", "", None, " \n", "12 é"])
    by_name = dict(zip(quality.STATISTICS, rows.T, strict=True))
    assert by_name["size"].tolist() == [12, 0, 0, 2, 5]
    assert by_name["upper_share"].tolist() == [1 / 12, 0, 0, 0, 0]
    assert by_name["repeat_share"].tolist() == [0.5, 0, 0, 0, 0]
    assert by_name["distinct_share"].tolist() == [0.5, 0, 0, 0, 1]
    assert np.isclose(by_name["digit_share"][4], 0.4)


def test_tree_paths_are_read_from_the_printed_form():
    printed = "\n".join([
        "  Tree 0 (weight 1.0):", "    If (feature 0 <= 1.5)", "     If (feature 1 <= 2.0)", "      Predict: 0.0",
        "     Else (feature 1 > 2.0)", "      Predict: 1.0", "    Else (feature 0 > 1.5)", "     Predict: 1.0",
    ])
    a, b = ("a", True, 1.5), ("a", False, 1.5)
    assert quality.tree_paths(printed, ["a", "b"]) == {
        frozenset({a}), frozenset({a, ("b", True, 2.0)}), frozenset({a, ("b", False, 2.0)}), frozenset({b}),
    }


def test_quality_is_learned_and_holds_on_unseen_texts(spark):
    rng = random.Random(3)
    good = [doc(i, " ".join(invented_words(rng, 60))) for i in range(150)]
    bad = [doc(1000 + i, " ".join(w + "$$$" for w in invented_words(rng, 60))) for i in range(150)]
    odd = [doc(5000, None), doc(5001, ""), doc(None, "word"), doc(5002, "a " * 50_000)]
    labels = [(d[0], int(d[0] < 1000), "x") for d in good[:100] + bad[:100]] + [(7000, None, "x"), (None, 1, "x")]
    docs = spark.createDataFrame(good + bad + odd, DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(spark, docs, known).collect()}
    assert len(scores) == 304
    assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores[d[0]] for d in good[100:]) > 0.7 > 0.3 > max(scores[d[0]] for d in bad[100:])
    assert quality.score_quality(spark, docs.limit(0), known).count() == 0
    assert {r["score"] for r in quality.score_quality(spark, docs.limit(3), known.limit(0)).collect()} == {0.5}


def test_licence_notices_are_found_and_named(spark):
    rng = random.Random(6)
    rows = [doc(i, " ".join(invented_words(rng, 80)) + "\n" + " ".join(invented_words(rng, 9))) for i in range(120)]
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows += [
        doc(500, "Some text here\nReleased under the MIT License."), doc(501, mit), doc(502, "Licensed under CC BY-NC 4.0."),
        doc(503, "The driver lost the license under the seat."), doc(504, None), doc(505, "\n\n"), doc(None, "Released under the MIT License."),
    ]
    found = licences.licence_notices(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["line"], r["family"]) for r in found) == [
        (0, 0, "mit"), (500, 1, "mit"), (501, 0, "mit"), (502, 0, "cc-by-nc"),
    ]


def test_licence_notices_inside_long_lines(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(invented_words(rng, n))
    rows = [doc(i, words(80)) for i in range(120)]
    rows += [
        doc(500, f"{words(250)} Released under the MIT License. {words(250)}"),
        doc(501, f"{words(200)}. Licensed under CC BY-NC 4.0. {words(90)} Licensed under the BSD 3-Clause License. {words(9)}"),
        doc(502, f"{words(200)} under the terms of the agreement {words(200)}"),
    ]
    found = licences.licence_notices(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"], r["notice"]) for r in found) == [
        (500, 0, "mit", "Released under the MIT License."), (501, 0, "bsd", "Licensed under the BSD 3-Clause License."),
        (501, 0, "cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ]


def test_every_text_teaches_the_licence_classifier(spark, monkeypatch):
    texts = [f"own{i} words" + " under the terms of" * (i % 2) + " and more" * (i % 9) for i in range(2500)]
    seen, train = [], licences.train

    def counted(spark, kinds, *rest):
        seen.extend(kinds.collect())
        return train(spark, kinds, *rest)

    monkeypatch.setattr(licences, "train", counted)
    docs = spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)], DOCS)
    assert licences.licence_notices(spark, docs).count() == 0
    assert sum(r["times"] for r in seen) == sum(-(-len(t.split()) // licences.WINDOW) for t in texts)
    assert sum(r["times"] for r in seen if "the terms" in r["shared"]) == 1250


def test_licence_notices_in_other_words(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(invented_words(rng, n))
    # Made up for the test: none of them is a template.
    notices = {
        "Distributed under the Apache 2.0 licence.": "apache-2.0", "The code is available under the Apache License, Version 2.0": "apache-2.0",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0", "This project is published under the MIT licence.": "mit",
        "You may use it under the terms of the MIT License": "mit", "# SPDX-License-Identifier: MIT": "mit",
        "Distributed under the GNU General Public License version 3": "gpl", "Published under GPL v3": "gpl",
        "* SPDX-License-Identifier: GPL-2.0-only": "gpl", "Available under the GNU Lesser General Public License, version 3": "lgpl",
        "Distributed under the BSD 3-Clause licence": "bsd", "The library is published under the BSD 2-Clause License": "bsd",
        "Available under the Mozilla Public License version 2.0": "mpl-2.0", "Distributed under the ISC licence": "isc",
        "Permission to use, copy, modify and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Photos are shared under a Creative Commons Attribution 4.0 International licence": "cc-by", "Text available under CC BY 4.0": "cc-by",
        "Shared under a Creative Commons Attribution-ShareAlike 4.0 International licence": "cc-by-sa", "Published under CC BY-SA 4.0": "cc-by-sa",
        "Images published under CC BY-NC 4.0": "cc-by-nc",
    }
    rows = [doc(i, words(80)) for i in range(120)]
    for i, notice in enumerate(notices):
        rows += [doc(1000 + i, notice), doc(2000 + i, f"{words(100)}. {notice}. {words(60)}")]
    rows += [doc(1000, list(notices)[0]), doc(3000, ""), doc(3001, words(9) + " under the terms of the lease")]
    found = licences.licence_notices(spark, spark.createDataFrame(rows, DOCS)).collect()
    got = Counter((r["doc_id"], r["family"]) for r in found)
    assert got[1000, "apache-2.0"] == 2
    for base in (1000, 2000):
        missed = [n for i, (n, family) in enumerate(notices.items()) if not got[base + i, family]]
        assert len(missed) <= 0.1 * len(notices), missed
    wrong = [k for k in got if k[0] < 1000 or k[0] >= 3000 or k[1] != list(notices.values())[k[0] % 1000]]
    assert not wrong
    assert licences.licence_notices(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_rates_meet_the_targets(spark):
    rng = random.Random(9)
    texts = {"a": "aeiou", "b": "bdfgk"}
    rows, labels = [], []
    for i in range(300):
        domain = "a" if i % 4 else "b"
        text = " ".join("".join(rng.choice(texts[domain]) for _ in range(5)) for _ in range(rng.randrange(5, 80)))
        rows.append(doc(i, text))
        labels.append((i, domain, "x"))
    rows += [doc(900, None), doc(901, ""), doc(None, "aeiou aeiou")]
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels[::2], "doc_id long, domain string, text string")
    for keep_all in (False, True):
        got = mixing.mixing_rates(spark, docs, known, {"a": 0.4, "b": 0.6}, keep_all=keep_all).collect()
        tokens = np.array([np.array(r["posteriors"]) * r["n_tokens"] * r["rate"] for r in got]).sum(0)
        assert np.allclose(tokens / tokens.sum(), [0.4, 0.6], atol=1e-3)
        assert min(r["rate"] for r in got) >= (1 if keep_all else 0)
        assert all(abs(r["copies"] - r["rate"]) < 1 for r in got)
        assert len(got) == len(rows)
    assert mixing.mixing_rates(spark, docs.limit(0), known, {"a": 1, "b": 1}).count() == 0


def test_shards_are_even_and_stay_put(spark):
    rng = random.Random(1)
    rows = [doc(i, "é" * int(rng.paretovariate(1.3) * 20)) for i in range(3000)] + [doc(i, "same") for i in range(5000, 6000)]
    rows += [doc(7000, None), doc(7001, ""), doc(None, "no id"), doc(7002, "twice"), doc(7002, "twice")]
    path = scratch_path(spark, "test-map")
    got = sharding.assign_shards(spark, spark.createDataFrame(rows, DOCS), path, shards=8, slots=512).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (d[0] or -1, len((d[1] or "").encode()) + 16, zlib.crc32((d[1] or "").encode())) for d in rows
    )
    loads = Counter()
    for r in got:
        loads[r["shard"]] += r["size"]
    assert max(loads.values()) - min(loads.values()) <= 0.001 * sum(loads.values()) / 8 + 100
    for shard in range(8):
        places = sorted(r["place"] for r in got if r["shard"] == shard)
        assert places == list(range(len(places)))
    more = spark.createDataFrame(rows + [doc(i, "é" * 40) for i in range(8000, 8100)], DOCS)
    later = {r["doc_id"]: r for r in sharding.assign_shards(spark, more, path, shards=8, slots=512).collect()}
    assert {r["map_version"] for r in later.values()} == {2}
    assert sum(later[r["doc_id"]]["shard"] != r["shard"] for r in got) < len(got) / 5
    assert sharding.assign_shards(spark, more.limit(0), scratch_path(spark, "test-map")).count() == 0


def test_exchanges_even_out_uneven_slots():
    rng = random.Random(2)
    sizes = {s: rng.randrange(1, 10_000) for s in range(400)}
    home = sharding.rebalanced(sizes, 7)
    loads = [sum(sizes[s] for s in home if home[s] == k) for k in range(7)]
    assert max(loads) - min(loads) <= 30
    assert sharding.rebalanced(sizes, 7, home) == home
    assert sharding.rebalanced({}, 3) == {}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    letters = {"en": "etaoin", "de": "ßäüchk", "es": "ñórlas", "fr": "éèêuxq"}
    rows = []
    for i in range(240):
        lang = ["en", "en", "en", "de", "es", "fr"][i % 6]
        words = ["".join(rng.choice(letters[lang]) for _ in range(6)) for _ in range(60)]
        rows.append((i, " ".join(w + "%%%" for w in words) if i % 5 == 0 else " ".join(words), lang, "s", 1))
    changed = rows[1][1].split(" ")
    changed[30] = "changed"
    rows += [(300, rows[1][1], "en", "s", 1), (301, " ".join(changed), "en", "s", 1), (302, None, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 != 0), 0) for i in range(0, 240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in got.select("doc_id").collect()}
    assert ids - {302} == {i for i in range(240) if i % 5}
    assert "token_ids" in got.columns


def test_pipeline_stages_take_repeated_rows_and_further_columns(spark, tmp_path):
    rng = random.Random(13)
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string, component_id long"
    rows = [(i, " ".join(rng.choice(string.ascii_lowercase) * 5 + str(rng.randrange(99)) for _ in range(50)), "en", "s", 1, "x", 1) for i in range(30)]
    rows += [(30, rows[3][1] + " more", "en", "s", 1, None, None), (30, "Another text of the same id", "de", "s", 1, None, None)]
    rows += [(None, "Nobody's text", "fr", None, None, None, None), (None, None, None, None, None, None, None)]
    rows += [(31, "long" + " word" * 200_000 + " end", "en", "s", 1, "x", 1)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, own in (("twice", rows + rows[:20] * 3 + rows[-3:]), ("none", [])):
        docs = spark.createDataFrame(own, schema)
        for stage, function in corpus_pipeline.STAGES[:4]:
            docs, _ = materialize(spark, function(spark, docs, str(tmp_path)), stage)
            assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
            found = [(r["doc_id"], r["text"]) for r in docs.collect()]
            if own:
                # Without labels no language is known, so nothing is repeated.
                left = {(r[0], r[1]) for r in rows} - ({(30, rows[30][1])} if stage in ("similar_documents", "mixing") else set())
                assert sorted(found, key=str) == sorted(left, key=str)
            else:
                assert not found
    assert corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).count() == 0
