"""Fingerprint groups, collocations and vector codes, compared with brute force.

All texts and vectors in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tidemark.llm import phrases, simhash, vector_codes

WORDS = "river stone walks under bright morning while seven quiet birds carry old letters over frozen hills".split()
ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "one two", "Éa éa b   c", "a. b! c; d, e", "..." * 50, "x " * 5000]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_codewords_near_a_segment_include_one_near_every_neighbour():
    rng = np.random.default_rng(5)
    segments = rng.integers(0, 1 << 22, 3000)
    flips = (1 << rng.integers(0, 22, 3000)) | (1 << rng.integers(0, 22, 3000))
    sets = [[set(c[u].tolist()) for c, u in zip(*simhash.near_codewords(s))] for s in (segments, segments ^ flips)]
    assert all(a & b for a, b in zip(*sets))


def test_fingerprints_within_four_bits_meet_in_a_bucket():
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(3000)]
    moved = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in prints]
    keys = []
    for side in (prints, moved):
        found = defaultdict(dict)
        for row, key, own in zip(*(c.tolist() for c in simhash.bucket_keys(np.array(side, np.uint64)))):
            found[row][key] = found[row].get(key, False) or own
        keys.append(found)
    assert all(any(own or keys[1][i].get(key) for key, own in keys[0][i].items() if key in keys[1][i]) for i in range(3000))


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = rng.choices(WORDS, k=300)
        for _ in range(8):
            words[rng.randrange(300)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += texts[-3:]
    rows = [(i, t, "print", i) for i, t in enumerate(texts)] + [(5, "river", "bucket", 1)]  # a repeated key
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component string, print int")
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = [r[0] for r in rows]
    changed = True
    while changed:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        changed, group = new != group, new
    got = simhash.fingerprint_components(docs, "doc_id", "text").collect()
    assert Counter((r["doc_id"], r["print"] % (1 << 64), r["component_id"]) for r in got) == Counter(zip((r[0] for r in rows), prints, group))
    assert len(set(group)) < len(set(prints))
    assert simhash.fingerprint_components(docs.limit(0), "doc_id", "text").count() == 0


def test_large_buckets_are_connected_like_small_ones():
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 40, 900).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 40, 900).astype(np.uint64)))
    links = simhash.spanning_links(prints, np.arange(len(prints)) < 300)
    assert len(links) == len(prints) - 1  # every link connects something new
    assert all(int(prints[a] ^ prints[b]).bit_count() <= 4 and min(a, b) < 300 for a, b in links)


def plain_counts(rows, longest=4):
    found, total = defaultdict(Counter), Counter()
    for group, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[group or "und"] += len(words)
            for k in range(1, longest + 1):
                found[group or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return found, total


def plain_collocations(rows, least, top):
    counts, total = plain_counts(rows)
    out = []
    for group, n in counts.items():
        frequent = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * frequent[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(group, i, p.decode(), -a, left, right, total[group], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("share", [1, 3, 50])
def test_collocations_equal_brute_force_whatever_the_sample(spark, share):
    rng = random.Random(4)
    texts = [" ".join(w + rng.choice(["", "", "", ".", ",\n"]) for w in rng.choices(WORDS[:6] + ["Old", "Éa"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(rng.choice(["en", "fr", None]), t) for t in texts + ODD_TEXTS + texts[:40]]
    docs = spark.createDataFrame([(i, t, g, "clash") for i, (g, t) in enumerate(rows)], "doc_id bigint, text string, lang string, phrase string")
    counts = phrases.frequent_phrases(docs, "doc_id", "text", "lang", least=20, share=share)
    got = sorted(tuple(r) for r in phrases.collocations(counts, top=40).collect())
    assert got == plain_collocations(rows, 20, 40) and len(got) > 60
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0), "doc_id", "text", "lang")).count() == 0


def window_counts(text, spelled):
    words, _, piece = phrases.split_words([text.encode()])
    batches = phrases.count_window(words, np.zeros(len(words), np.int64), pa.array(["en"]), piece, len(words), 4, phrases.Proposed(), None, spelled)
    return pa.Table.from_batches(batches).to_pydict()


def test_every_phrase_has_one_hash_wherever_it_stands():
    text = "é b c a b c dd"
    hashed, spelled = window_counts(text, False), window_counts(text, True)
    assert len(set(hashed["hash"])) == len(set(spelled["phrase"])) == len(spelled["phrase"])
    assert sorted(hashed["n"]) == sorted(spelled["n"])
    assert set(hashed["hash"]) <= set(window_counts("other words dd first. " + text, False)["hash"])


def test_phrases_over_window_ends_are_counted_once():
    words, _, piece = phrases.split_words([b"a b a b c. a b a", b"b a b"])
    assert words.to_pylist() == "a b a b c a b a b a b".split()
    total = Counter()
    for i in range(0, len(words), 2):
        part = slice(i, i + 2 + 3)
        for batch in phrases.count_window(words[part], np.zeros(len(words[part]), np.int64), pa.array(["en"]), piece[part], 2, 4, phrases.Proposed(), None, True):
            total.update(dict(zip(batch.column("phrase").to_pylist(), batch.column("n").to_pylist())))
    counts, _ = plain_counts([("en", "a b a b c. a b a\nb a b")])
    assert total == {" ".join(p): n for p, n in counts["en"].items()}


def test_transform_keeps_scaled_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(0)
    x, y = rng.integers(-900, 900, (50, 11)), rng.integers(-900, 900, (50, 11))
    a, b = vector_codes.walsh_hadamard(x), vector_codes.walsh_hadamard(y)
    assert a.shape == (50, 16) and (((a - b) ** 2).sum(axis=1) == 16 * ((x - y) ** 2).sum(axis=1)).all()
    basis = np.sign(vector_codes.walsh_hadamard(np.eye(16, dtype=np.int64)))
    assert [(c[1:] != c[:-1]).sum() for c in basis.T] == list(range(16))


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(400, 12)), 1)
    vectors[50:60] = vectors[0]  # ties and repeats
    rows = [(int(i), v.tolist(), "n") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 11, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [None] + [0.0] * 11, [1e300] * 12]
    data = spark.createDataFrame(rows + [(-i - 1, v, None) for i, v in enumerate(odd[:2] + odd[3:])] + [(1000, odd[2], None)],
                                 "vec_id bigint, vector array<double>, code string").repartition(5)
    # The smallest key whose components are all finite has a vector too large for exact sums, but of the right length.
    books = vector_codes.fit_codebooks(data, "vec_id", "vector", parts=4, entries=16, rounds=3)
    cut = np.floor(vectors * 1024).astype(np.int64).reshape(400, 4, 3)
    plain = cut[:16].transpose(1, 0, 2).copy()
    for _ in range(3):
        for part in range(4):
            nearest = ((cut[:, part, None] - plain[part]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in np.unique(nearest):
                plain[part, entry] = cut[nearest == entry, part].sum(axis=0) // (nearest == entry).sum()
    assert (books == plain).all()
    distance = ((cut[:, :, None] - plain[None]) ** 2).sum(axis=3)
    want = {i: (bytes(d.argmin(axis=1).tolist()).hex(), int(d.min(axis=1).sum())) for i, d in enumerate(distance)}
    got = {r["key"]: (r["code"], r["error"]) for r in vector_codes.encode_vectors(data, "vec_id", "vector", books, group="code").collect()}
    assert got == want
    assert vector_codes.codebook_digest(books) == hashlib.sha256(",".join(str(x) for x in plain.ravel()).encode()).hexdigest()
    none = vector_codes.fit_codebooks(data.limit(0), "vec_id", "vector")
    assert none.size == 0 and vector_codes.encode_vectors(data, "vec_id", "vector", none).count() == 0
