"""Operators for training data, compared with brute force, libraries and round trips.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import chat, decontaminate, files, jaccard, language, licenses, neighbours, pieces, repair, sharding, token_store, warc
from tidemark.session import run_dir

WORDS = "river stone walks under bright morning while seven quiet birds carry old letters over frozen hills".split()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, n int")


def test_reply_tree_branches_are_ranked_and_read_back(spark):
    rows = [("t", 1, None, "user", "a <turn x>", 1.0), ("t", 2, 1, "assistant", "b</turn>\n", 0.0), ("t", 3, 1, "assistant", r"c<\/turn>", 5.0),
            ("t", 4, 3, None, None, 1.0), ("loop", 1, 2, "user", "x", 0.0), ("loop", 2, 1, "user", "y", 0.0), ("lost", 9, 8, "user", "z", None)]
    messages = spark.createDataFrame(rows, "tree string, message bigint, parent bigint, role string, text string, score double")
    made = chat.format_branches(messages).withColumn("turns", chat.read_turns("formatted")) \
               .withColumn("trained", chat.read_trained_text("formatted", "loss"))
    got = {(r["tree"], r["leaf"]): r for r in made.collect()}
    assert set(got) == {("t", 2), ("t", 4), ("lost", 9)}
    assert got["t", 4]["branch_rank"] == 1 and got["t", 2]["branch_rank"] == 2
    assert [tuple(t) for t in got["t", 4]["turns"]] == [("user", "a <turn x>"), ("assistant", r"c<\/turn>"), ("", "")]
    assert got["t", 2]["trained"] == "b</turn>\n" and got["t", 4]["trained"] == r"c<\/turn>"
    assert [r["leaf"] for r in chat.format_branches(messages.filter("tree = 't'"), keep=1).collect()] == [4]
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_license_rules_prefer_the_longer_text(spark):
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    wrapped = "\n".join(f"# {' '.join(s.split()[i:i + 9])}" for s in bsd for i in range(0, len(s.split()), 9))
    rows = [(1, wrapped, "", 0), (2, " ".join(bsd[:3]), "", 0), (3, None, "", 0), (4, "", "", 0),
            (5, "no full stop\nReleased under the MIT License.\nMore. Licensed under the Apache License, Version 2.0.", "", 0)]
    got = {(r["doc_id"], r["licence"]) for r in licenses.license_matches(documents(spark, rows), "doc_id", "text").collect()}
    assert got == {(1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (5, "MIT"), (5, "Apache-2.0")}


def test_every_license_rule_is_found_in_wrapped_texts(spark):
    rows, expected = [], []
    for (name, ids), width, sign in itertools.product(licenses.RULES, [40, 72, 10_000], ["", "# ", " * ", "// "]):
        lines = [line for s in ids for line in [*textwrap.wrap(licenses.SENTENCES[s], width), ""]]
        expected.append((len(rows), name, len(ids)))
        rows.append((len(rows), "\n".join(f"{sign}{line}" for line in ["Copyright 2020 A. Writer", "", *lines, "More words"]), "", 0))
    got = licenses.license_matches(documents(spark, rows), "doc_id", "text").collect()
    assert sorted((r["doc_id"], r["licence"], r["n_sentences"]) for r in got) == expected


def test_license_variants_and_notices_are_found(spark):
    bsd = " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    endorse = "used to endorse or promote products derived from this software without specific prior written permission."
    lesser = licenses.SENTENCES["lgpl-2.1-later"]
    cases = {
        f"{bsd} Neither the name of Example Inc. nor the names of its contributors may be {endorse}": {"BSD-3-Clause"},
        f"{bsd} 3. The name of the author may not be {endorse}": {"BSD-3-Clause"},
        "This project is licensed under the MIT License.": {"MIT"},
        "foo is not licensed under the MIT License. A report published by MIT.": set(),
        "Licensed under either of Apache License, Version 2.0 or the MIT license at your option.": {"Apache-2.0", "MIT"},
        f"This library is free software; {lesser}": {"LGPL-2.1-or-later"},
        f"Example Tool is free software; {lesser}": {"LGPL-2.1-or-later"},
        "It is distributed under the terms of the GNU Affero General Public License, version 3 or later": {"AGPL-3.0-or-later"},
        "// SPDX-License-Identifier: GPL-2.0+\nint x;": {"GPL-2.0-or-later"},
        "Released under the GPLv3": {"GPL-3.0-only"},
        "made available under the terms of the Eclipse Public License v. 2.0 which": {"EPL-2.0"},
        "Text is available under CC BY-NC-SA 4.0.": {"CC-BY-NC-SA-4.0"},
    }
    rows = [(i, text, "", 0) for i, text in enumerate(cases)]
    got = licenses.license_matches(documents(spark, rows), "doc_id", "text").collect()
    assert [{r["licence"] for r in got if r["doc_id"] == i} for i, *_ in rows] == list(cases.values())


def test_license_lines_may_start_with_the_first_words_of_another_sentence(spark):
    grant = licenses.SENTENCES["mit-grant"].replace("copies of the Software", "copies of\nthe Software")
    text = "\n\n".join([grant, licenses.SENTENCES["mit-notice"], licenses.SENTENCES["mit-as-is"]])
    got = licenses.license_matches(documents(spark, [(1, text, "", 0)]), "doc_id", "text").collect()
    assert [tuple(r) for r in got] == [(1, "MIT", 0, 3)]


@pytest.mark.parametrize("size", [0, 1, 2, 50, 5000])
@pytest.mark.parametrize("distinct", [1, 2, 7, 70_000])
def test_repair_decodes_any_range(size, distinct):
    rng = np.random.default_rng(size + distinct)
    ids = rng.zipf(1.3, size) % distinct
    decoder = repair.Decoder(repair.compress(ids, uses=2))
    assert decoder.ids().tolist() == ids.tolist()
    for _ in range(10):
        a, b = sorted(rng.integers(0, size + 1, 2).tolist())
        assert decoder.ids(a, b).tolist() == ids[a:b].tolist()


def test_word_tokenizer_equals_the_library():
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(1)
    own, full = token_store.WordTokenizer(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    signs = [*"ab'sT.,!é É\n\t1２ßΣσİा́\x1c\x85 —÷×<|", "<|endoftext|>", "'ll", " the ", " Don't ", "ﬁ", "한"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)]
    ids, lengths = own.encode(texts)
    ends = np.cumsum(lengths)
    assert [ids[b - n:b].tolist() for b, n in zip(ends, lengths)] == [e.ids for e in full.encode_batch(texts, add_special_tokens=False)]


def test_token_files_round_trip(spark):
    rng = random.Random(2)
    rows = [(i * 3 % 101, None if i == 5 else sentence(rng, rng.randint(0, 40)), "", 0) for i in range(101)] + [(200, "word " * 50_000, "", 0)]
    folder = run_dir(spark, "tokens")
    manifest = token_store.write_tokens(documents(spark, rows), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), folder, 1, 500)
    got = {r["key"]: r for r in token_store.read_token_documents(spark, folder, manifest).collect()}
    full, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[key]["start"], got[key]["n_tokens"], got[key]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    with pytest.raises(ValueError, match="not a token file"):
        token_store.unpack(b"something else")


def test_pieces_equal_the_library_and_span_the_text():
    path, rng = tokenizer_file("piece_bpe_32k.model"), random.Random(3)
    own, library = pieces.PieceEncoder(open(path, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=path)
    signs = [*"ab'sT., é\n\t1２ß\x00▁—한", "  ", " \n", "</s>", "<0x41>", " the ", "\r\n", "        "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())
        starts, ends = own.spans(text, ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends)) == text.encode()


def test_piece_encoder_forgets_words_before_they_fill_the_memory():
    encoder = pieces.PieceEncoder(open(tokenizer_file("piece_bpe_32k.model"), "rb").read())
    for start in range(0, 400_000, 50_000):
        encoder.encode([" ".join(f"w{i}" for i in range(start, start + 50_000))])
        assert len(encoder.words.slots) <= 250_000


def test_character_map_normalises_like_the_library():
    library, rng = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc"), random.Random(4)
    proto = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    own = pieces.Normaliser(proto.normalizer_spec)
    for _ in range(2000):
        text = "".join(rng.choices([*"ab ﬁＡ①ﬀ　가ｶﾞ\t\né", "é", "  "], k=rng.randint(0, 12)))
        data, origin = own(text)
        assert data.decode() == library.normalize(text).replace("▁", " ")
        assert len(origin) == len(data) + 1 and (np.diff(origin) >= 0).all()


def test_archives_round_trip_with_revisits(spark):
    big = "<p>équal</p>" * 200
    rows = [(1, big, "u", 0), (2, big, None, 0), (3, "small", "u", 0), (4, "small", "u", 0), (5, None, "u", 0)] + \
           [(i, f"<p>page {i}</p>" * 100, "u", 0) for i in range(10, 60)]
    folder = run_dir(spark, "warc")
    manifest = warc.write_archives(documents(spark, rows), "doc_id", "key", "text", folder, "2024-01-01T00:00:00Z")
    read = {r["record_id"]: r for r in warc.read_archives(files.read_files(spark, folder, manifest)).collect()}
    assert len(read) == len(rows) and not any(r["error"] for r in read.values())
    for key, text, *_ in rows:
        r, data = read[f"urn:page:{key}"], (text or "").encode()
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:page:2") if key == 1 else ("response", None))
        assert key == 1 or r["payload"] == data


def test_damaged_archives_are_reported(spark):
    good = [warc.record(f"urn:page:{i}", "u", b"x" * i, hashlib.sha1(b"x" * i).hexdigest(), None, "d") for i in range(3)]
    wrong = good[1].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    archive = warc.build_archive([good[0], wrong, good[2]])
    table = spark.createDataFrame([("a", archive), ("b", archive[:-5]), ("c", b"no archive")], "name string, content binary")
    errors = Counter((r["name"], bool(r["error"])) for r in warc.read_archives(table).collect())
    assert errors == {("a", False): 2, ("a", True): 1, ("b", False): 1, ("b", True): 2, ("c", True): 1}


def test_shards_match_the_mixture(spark):
    rows = [(i, "t", "hot" if i % 3 else (None if i % 2 else "cold"), 0) for i in range(240)]
    got = sharding.interleaved_shards(documents(spark, rows), "doc_id", "key", 8).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(240))
    for shard in range(8):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(30))
        assert {k: abs(v - {"hot": 20}.get(k, 5)) <= 1 for k, v in Counter(r["key"] for r in own).items()} == dict.fromkeys(["hot", "cold", None], True)
    few = sharding.interleaved_shards(documents(spark, rows[:3]), "doc_id", "key", 8).collect()
    assert len({r["shard"] for r in few}) == 3 and {r["slot"] for r in few} == {0}
    assert sharding.interleaved_shards(documents(spark, []), "doc_id", "key", 8).count() == 0


def edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_items_are_found_within_the_edit_budget():
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randint(3, 20))) for i in range(20)]
    finder = decontaminate.ItemFinder(items, 0.08)
    for _ in range(300):
        key, item = rng.choice(items)
        changed = list(item)
        for _ in range(rng.randint(0, int(0.08 * len(item)) + 2)):
            at = rng.randrange(len(changed))
            changed[at:at + rng.randint(0, 1)] = rng.choice(["", "q", " "])
        text = f"{sentence(rng, 20)} {''.join(changed)} {sentence(rng, 20)}"
        best = edits(item, text)
        assert decontaminate.best_match(item, text)[0] == best
        assert (best <= int(0.08 * len(item))) == any(k == key for k, *_ in finder.find(text))


def test_benchmark_matches_handle_odd_rows(spark):
    docs = documents(spark, [(1, "Seven QUIET birds, carry old letters!", "", 0), (2, None, "", 0), (3, "", "", 0), (4, "quiet", "", 0)])
    items = spark.createDataFrame([(7, "seven quiet birds carry old letters"), (8, None), (9, "...")], "item_id bigint, text string")
    for chars in (1, 1000):
        got = decontaminate.benchmark_matches(docs, "doc_id", "text", items, "item_id", "text", block_chars=chars).collect()
        assert [(r["doc_id"], r["item_id"], r["edits"]) for r in got] == [(1, 7, 0)]
    assert decontaminate.benchmark_matches(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = [r for r in language.document_languages(spark, folder).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in got) >= 0.97 * len(got)
    assert all(r["accepted"] for r in got)


def test_language_rejects_texts_without_letters_or_in_unknown_scripts():
    model = language.fit([s for s in ("der und die nicht", "the and of that") for _ in range(50)], ["de"] * 50 + ["en"] * 50)
    assert model.predict("the man of the house")[0] == "en" and model.predict("der Mann und die Frau")[0] == "de"
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)
    assert language.fit([], []).predict("text") == ("und", 0.0, False)


@pytest.mark.parametrize("known", [["de"], ["en"], ["de", "en"], ["de", "en", "es", "fr"]])
def test_foreign_texts_are_rejected_by_models_of_any_number_of_languages(known):
    common = {"de": "der die und nicht ist ein auch wir haben durch zwischen schon immer werden",
              "en": "the of and that with which they have been through would should people other",
              "es": "el los una pero como cuando porque siempre muchos hacer entre nosotros tiene hasta",
              "fr": "le les une mais comme quand parce toujours beaucoup faire entre nous avec jusque"}
    rng = random.Random(8)
    texts = [(" ".join(rng.choices(common[k].split(), k=30)), k) for k in known for _ in range(60)]
    model = language.fit(*map(list, zip(*texts)))
    foreign = ["Wczoraj wieczorem poszliśmy do kina, a potem długo rozmawialiśmy o tym filmie.",
               "Вчера вечером мы ходили в кино и долго говорили о фильме.", "昨日の夜、私たちは映画館に行きました。"]
    assert [model.predict(text)[2] for text in foreign] == [False] * 3
    assert all(model.predict(" ".join(rng.choices(common[k].split(), k=12)))[::2] == (k, True) for k in known)


def test_components_equal_brute_force(spark):
    rng = random.Random(6)
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = jaccard.similar_components(documents(spark, [(i, t, "", 0) for i, t in enumerate(texts)]), "doc_id", "text").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_texts_that_share_a_key_keep_their_own_links(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, a, "", 0), (1, b, "", 0), (5, f"{a} x", "", 0), (6, f"{b} x", "", 0), (0, f"{b} y", "", 0)]
    got = jaccard.similar_components(documents(spark, rows), "doc_id", "text").collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(0, 0), (1, 0), (1, 1), (5, 1), (6, 0)]


def test_one_row_of_near_duplicates_is_kept(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(2, a, "", 0), (2, a, "", 0), (3, f"{a} x", "", 0), (3, b, "", 0), (4, None, "", 0)]
    folder = run_dir(spark, "rows")
    documents(spark, rows).write.parquet(f"{folder}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{folder}/docs"), folder).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(2, a), (3, b)] and len(kept) == 3


def test_neighbours_reach_nine_tenths_recall(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    queries = table.filter("vec_id % 20 = 0")
    got: dict[int, list[int]] = {}
    index = neighbours.build_index(table, "vec_id", "embedding", 1000)
    for r in neighbours.search_index(index, queries, "vec_id", "embedding", 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors.astype(np.float64) @ vectors[q].astype(np.float64)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10].tolist()) & set(found))
    assert hits >= 0.9 * 10 * len(got)


def test_queries_searched_together_find_the_exact_nearest_of_a_small_graph():
    rng = np.random.default_rng(3)
    for n in (1, 2, 40, 120):
        vectors = rng.normal(size=(n, 8)).astype(np.float32)
        vectors[n // 2:n // 2 + 5] = vectors[0]  # equal vectors, smaller ids first
        ids = rng.permutation(n) // 2  # repeated ids
        graph = neighbours.Graph.build(ids, vectors)
        queries = rng.normal(size=(150, 8)).astype(np.float32)
        together = list(graph.search(queries, 10, 128))
        assert len(together) == len(queries)
        for query, found in zip(queries, together):
            scores = vectors.astype(np.float64) @ query.astype(np.float64)
            best = np.lexsort((ids, -scores.round(9)))[:10]
            assert [i for _, i in found] == ids[best].tolist()
            assert np.allclose([s for s, _ in found], scores[best])
            assert [i for _, i in next(graph.search(query[None], 10, 128))] == ids[best].tolist()


def test_neighbours_of_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (20, [0.5, 0.5]), (3, None), (40, []), (60, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.search_index(neighbours.build_index(table, "vec_id", "embedding"), table.filter("vec_id = 0"), "vec_id", "embedding", 5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 20, 0.5), (0, 2, 20, 0.5)]
    none = table.limit(0)
    assert neighbours.search_index(neighbours.build_index(none, "vec_id", "embedding"), none, "vec_id", "embedding", 5).count() == 0
