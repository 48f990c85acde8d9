"""Corpus operators against brute-force versions and exact round trips, on small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    embedding_neighbours,
    folds,
    language_id,
    linking,
    minhash_dedup,
    secret_scan,
    sequence_packing,
    source_mix,
    spot_signatures,
    token_counts,
    tokenizing,
    toxicity,
    warc_archive,
)
from starmart.operators import connected_components

VOCABULARY = {
    "en": "the house stands on a green hill and water runs under the old bridge while people walk to market".split(),
    "de": "der alte hund schläft nicht unter dem großen tisch und die kinder spielen heute wieder im garten".split(),
}
DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, size string, kept string, _part string"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts in two languages, with copies, edited copies, odd texts and null columns."""
    rng = random.Random(5)
    texts = [sentence(rng, VOCABULARY[lang], rng.randint(8, 150)) for lang in ("en", "de") for _ in range(30)]
    for i in range(8):
        words = texts[i * 3].split()
        words[len(words) // 2] = "altered"
        texts += [texts[i * 3], " ".join(words)]
    texts += ["", None, None, "?!", "one two", "one two", "x" * 5000, "12 34", "word " * 6000, "é ﬁ ☃ 日本"]
    out = [(i, t, "en" if i < 30 else "de" if i < 60 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y", "z")
           for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_token_ids_equal_the_tokenizers_own(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokenizing.WordTokenizer(path)
    odd = ["don't we'll 'the ''s x'ss 'll's", "ÉCOLE's İstanbul ΑΣ ẞ", "１２ ²½ x2y", "<|endoftext|> a", "éa \x1c b\x85c", "“q” — d’un"]
    odd += ["Η ΟΔΟΣ ΤΟΥ ΝΗΣΙΟΥ ΕΙΝΑΙ ΜΑΚΡΥΣ", "ΟΔΟΣ", "Οδός ΣΑΣ'S Σ"]
    texts = [r[1] for r in rows] + odd
    ids, bounds = encoder.encode(texts)
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [e.ids for e in whole]


def test_the_tokenizer_remembers_common_words_and_few_others(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 100)
    encoder = tokenizing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learnt = []
    monkeypatch.setattr(encoder, "_learn", lambda words, learn=encoder._learn: (learnt.extend(words), learn(words)))
    for n in range(20):
        rare = " ".join(f"w{chr(97 + n)}{chr(97 + i)}x" for i in range(26))
        text = f"the common words {rare} of the text"
        ids, _ = encoder.encode([text])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 100 + 31
    assert learnt.count("common") == 1 and len(learnt) == 20 * 26 + 5


def test_token_totals_follow_signed_changes_once(spark, scratch, docs, no_docs):
    counts = token_counts.count_tokens(docs).cache()
    location = f"{scratch}/totals"
    assert token_counts.token_totals(spark, location).count() == 0
    insert = token_counts.signed_changes(None, counts)
    assert token_counts.commit_batch(spark, location, "first", insert)
    assert not token_counts.commit_batch(spark, location, "first", insert)
    gone, revised = counts.where("doc_id % 5 = 1"), counts.where("doc_id % 5 = 2")
    new = revised.withColumn("tokens", F.col("tokens") + 7)
    assert token_counts.commit_batch(spark, location, "second", token_counts.signed_changes(gone.union(revised), new))
    left = counts.where("doc_id % 5 not in (1, 2)").union(new)
    want = Counter()
    for r in left.collect():
        want[r["source"], r["lang"]] += r["tokens"]
    got = {(r["source"], r["lang"]): r["tokens"] for r in token_counts.token_totals(spark, location).collect()}
    assert got == dict(want)
    assert token_counts.count_tokens(no_docs).count() == 0


def test_secrets_are_those_of_plain_searches():
    rng = random.Random(3)
    body = "".join(rng.choice("abcXYZ0189") for _ in range(30))  # credentials here are made up
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secret_scan._DIGITS[digit] + digits
    bits = ["token = ", "Token:", '"secret": "', "api_key=", "APIKEY = '", "password", "é", "ſecret=abcdefghi", " ", "abcdefgh12", "ab",
            "AKIA", "AKIAABCDEFGH12345", "0123456789abcdef" * 2, "deadbeef", "F" * 33, "ghp_" + body + digits, "ghp_" + body + "000000", "\n"]
    for _ in range(400):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))
        want = [(m.start(), 0, m.end()) for m in secret_scan._ASSIGN.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = secret_scan.find_secrets(text)
        assert [tuple(s) for s in found if s.kind != secret_scan.CHECKED] == sorted(want)
        assert all(text[s.start : s.end] == "ghp_" + body + digits for s in found if s.kind == secret_scan.CHECKED)
    assert secret_scan.mask_secrets("a token=abcdefgh1 b", secret_scan.find_secrets("a token=abcdefgh1 b")) == "a [secret] b"


def test_masking_keeps_all_documents(docs, no_docs):
    out = secret_scan.mask_documents(docs)
    assert out.schema == docs.schema
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert secret_scan.scan_documents(docs).where("size(spans) > 0").count() == 0
    assert secret_scan.mask_documents(no_docs).count() == 0


def test_fingerprints_follow_the_order_of_ids(docs, rows, no_docs):
    got = {r["doc_id"]: r for r in spot_signatures.fingerprint_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        text, following = row[1] or "", rows[(i + 1) % len(rows)][1] or ""
        changed = spot_signatures.edited(text, following)
        a, b, c = spot_signatures.spot_sets([text, changed, following])
        r = got[row[0]]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (spot_signatures.fingerprint(a), spot_signatures.fingerprint(b))
        union, both = len({*a, *b}), len({*a} & {*b})
        assert r["near_edited"] == pytest.approx(both / union if union else 1.0)
        assert r["near_next"] == spot_signatures.likeness(a, c)
    assert spot_signatures.fingerprint_documents(no_docs).count() == 0
    one = spot_signatures.fingerprint_documents(docs.where("doc_id = 3")).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1.0


def test_spots_chain_content_words():
    same = ["The old house and the hill stand", "the, OLD house! and (the) hill: stand"]
    a, b = spot_signatures.spot_sets(same)
    assert a.tolist() == b.tolist() and len(a) == 4  # the beginning, the, and, the
    assert spot_signatures.likeness(a, a[:1], least=0.5) == 0.0


def test_spots_cover_texts_without_common_words():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    text, other = sentence(rng, words, 200), sentence(rng, words, 200)
    a, b, c = spot_signatures.spot_sets([text, spot_signatures.edited(text, other), " ".join(text.split()[:2] + other.split())])
    assert len(a) > 200 / spot_signatures.STRETCH
    assert 0.4 < spot_signatures.likeness(a, b) < 0.8
    assert spot_signatures.likeness(a, c) < 0.1


def _groups(ids, pairs):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_match_a_search(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    want = {i: g for i, g in _groups({x for p in pairs for x in p}, pairs).items() if i != g}
    assert {r["id"]: r["component"] for r in found} == want


def test_keys_of_any_size_give_linear_pairs(spark):
    members = [(1, i) for i in range(2000)] + [(2, 5), (2, 9), (2, 11), (3, 1)]
    pairs = {tuple(r) for r in linking.neighbour_pairs(spark.createDataFrame(members, "key bigint, id bigint")).collect()}
    assert {(5, 9), (5, 11), (9, 11)} <= pairs
    assert len(pairs) < 3 * 2000
    assert set(_groups(range(2000), pairs).values()) == {0}


def test_keys_and_pairs_of_several_groups(spark):
    members = [(key, i) for key, ids in {1: range(9), 2: range(4), 3: range(5, 20), 4: (4, 5)}.items() for i in ids]
    component = {i: 0 if i < 5 else 5 for i in range(12)}
    groups = spark.createDataFrame([(i, c) for i, c in component.items() if i != c], "id bigint, component bigint")
    mixed = linking.members_of_mixed_keys(spark.createDataFrame(members, "key bigint, id bigint"), groups, above=3)
    wanted = {(key, i, component.get(i, i)) for key, i in members if key in (1, 3)}
    assert {(r["key"], r["id"], r["component"]) for r in mixed.collect()} == wanted
    pairs = list(combinations(range(14), 2))
    found = linking.pairs_between_groups(spark.createDataFrame(pairs, "a bigint, b bigint"), groups)
    assert {tuple(r) for r in found.collect()} == {(a, b) for a, b in pairs if component.get(a, a) != component.get(b, b)}


def test_similar_sets_share_one_of_their_rarest_shingles(spark):
    rng = np.random.default_rng(3)
    sets = []
    for i in range(60):
        own = rng.choice(5000, 40, replace=False) + 100 if i % 3 == 0 else rng.permutation(own)[:rng.integers(33, 41)]
        hashes = np.unique(np.concatenate([np.arange(30), own])).astype(np.uint32)
        sets.append((i, hashes.tobytes(), rng.uniform(1, 1.2, len(hashes)).astype(np.float32).tobytes()))
    table = spark.createDataFrame([(i, bytearray(h), bytearray(w)) for i, h, w in sets], "id bigint, hashes binary, weights binary")
    by_key = defaultdict(set)
    for key, i in minhash_dedup.rarest_shingles(table, 0.8).collect():
        by_key[key].add(i)
    candidates = {pair for ids in by_key.values() for pair in combinations(sorted(ids), 2)}
    similar = {(a[0], b[0]) for a, b in combinations(sets, 2) if minhash_dedup.weighted_jaccard(a[1:], b[1:]) >= 0.8}
    assert similar and similar <= candidates and len(candidates) < 100


def test_near_duplicates_match_all_pairs(docs, rows, no_docs):
    sets = {}
    for row in rows:
        found = minhash_dedup.elements([row[1]])
        sets[row[0]] = dict(zip(found.hashes.tolist(), found.weights.tolist(), strict=True))
    pairs = []
    for (i, a), (j, b) in combinations(sets.items(), 2):
        total = sum(max(a.get(k, 0), b.get(k, 0)) for k in {*a, *b})
        if (rows[i][1] or "") == (rows[j][1] or "") or total and sum(min(a[k], b[k]) for k in a.keys() & b) / total >= 0.8:
            pairs.append((i, j))
    got = minhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == _groups(range(len(rows)), pairs)
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in got)
    assert minhash_dedup.near_duplicates(no_docs).count() == 0


def test_copies_edited_apart_join_their_original(spark):
    rng = random.Random(8)  # an original and copies that are like it but not like each other, made up here
    original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(original)]
    for _ in range(1500):
        words = list(original)
        for at in rng.sample(range(400), 8):
            words[at] = f"w{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    found = minhash_dedup.elements(texts)
    keys = minhash_dedup.band_keys(minhash_dedup.signatures(found, len(texts)))
    meets = set(np.flatnonzero((keys == keys[0]).any(axis=1)).tolist())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    group = {r["doc_id"]: r["group_id"] for r in minhash_dedup.near_duplicates(table).collect()}
    assert len(meets) > 1490 and {group[i] for i in meets} == {0}


def test_similar_sets_are_those_of_single_comparisons():
    rng = np.random.default_rng(5)
    base = np.sort(rng.choice(10**6, 60, replace=False)).astype(np.uint32)
    sets = []
    for _ in range(40):
        own = base[rng.random(60) < 0.93]
        sets.append((own.tobytes(), (1 + np.log(rng.integers(1, 4, len(own)))).astype(np.float32).tobytes()))
    sets.append((b"", b""))
    want = [[minhash_dedup.weighted_jaccard(a, b) >= 0.7 for b in sets[15:]] for a in sets[:15]]
    got = minhash_dedup.similar_sets(sets[:15], sets[15:], 0.7)
    assert got.tolist() == want and 0 < got.sum() < got.size


def test_signatures_agree_as_often_as_weights_overlap():
    hashes = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    a, b = np.linspace(0.2, 3, 300), np.linspace(0.2, 3, 300)[::-1]
    found = minhash_dedup.Elements(np.repeat([0, 1], 300), np.concatenate([hashes] * 2), np.concatenate([a, b]))
    x, y = minhash_dedup.signatures(found, 2, 4000)
    assert np.mean(x == y) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((500, 16))
    x[100:220] = x[0] + 0.05 * rng.standard_normal((120, 16))
    x[300:320] = x[1:21] * 3
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors += [(500, None), (501, [0.0] * 16), (502, [float("nan")] + [1.0] * 15), (503, [None] + [1.0] * 15), (504, []), (505, [1e200] * 16)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_neighbours.link_embeddings(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = _groups(range(506), [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i < j])
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert [got[i]["n_links"] for i in range(500)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 for i in range(500, 506))
    assert embedding_neighbours.link_embeddings(table.limit(0)).count() == 0


def test_tight_clumps_are_linked_to_each_other(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((700, 32))
    for i in range(0, 300, 30):  # two clumps of 15: 0.99 alike within, 0.96 between
        one, two = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        for j in range(30):
            centre = one if j < 15 else 0.97 * one + np.sqrt(1 - 0.97**2) * two
            x[i + j] = centre + 0.012 * rng.standard_normal(32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_neighbours.link_embeddings(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = _groups(range(700), [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i < j])
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert [want[i] for i in range(0, 300, 15)] == [i - i % 30 for i in range(0, 300, 15)]
    assert [got[i]["n_links"] for i in range(700)] == (near.sum(axis=1) - 1).tolist()


def test_audits_go_on_until_they_meet_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_neighbours, "AUDITED", 100)
    x = np.random.default_rng(3).standard_normal((400, 32))
    x[399] = x[0] + 0.01
    rows = [(i, bytearray((v / np.linalg.norm(v)).tobytes()), i) for i, v in enumerate(x)]
    units = spark.createDataFrame(rows, "id bigint, unit binary, component bigint")
    for seed in range(2):
        reached, missed = embedding_neighbours._audit(units, 400, 0.95, seed)
        assert reached == 0 and {frozenset(r) for r in missed.collect()} == {frozenset((0, 399))}


def _level(sizes, weights, most):
    """Targets by giving out the excess again and again."""
    total, capped = float(sum(sizes)), set()
    while True:
        left = total - sum(most * sizes[i] for i in capped)
        free = [i for i in range(len(sizes)) if i not in capped]
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > most * sizes[i]}
        if not over:
            return [share.get(i, most * sizes[i]) for i in range(len(sizes))]
        capped |= over


def test_mix_reaches_its_targets(docs, rows, no_docs):
    got = source_mix.words_taken(*source_mix.mix_documents(docs, block_words=64)).collect()
    words, sums, taken = {}, defaultdict(int), defaultdict(int)
    for r in rows:
        words[r[0]] = len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
        sums[r[3]] += words[r[0]]
    order = sorted(sums, key=lambda s: (s is None, s))
    want = dict(zip(order, _level([sums[s] for s in order], [1, 2, 3, 1], 3), strict=True))
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sums[r["source"]])
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    assert source_mix.words_taken(*source_mix.mix_documents(no_docs)).count() == 0
    assert {r["doc_id"]: r["taken"] for r in source_mix.words_taken(*source_mix.mix_documents(docs.repartition(2), block_words=64)).collect()} == {
        r["doc_id"]: r["taken"] for r in got
    }
    assert source_mix.resample(docs).schema == docs.schema


def test_any_stretch_of_the_mix_is_near_the_weights(docs):
    known, pieces = source_mix.mix_documents(docs.where("source is not null"), block_words=16)
    slots = pieces.groupBy("slot").agg(F.sum("words").alias("words")).orderBy("slot").collect()
    assert all(r["words"] <= 16 for r in slots)
    owners = dict(map(tuple, pieces.join(known, "row_id").select("slot", "source").distinct().collect()))
    order = [owners[slot] for slot in sorted(owners)]
    assert len(order) == len(slots)
    share = {s: n / len(order) for s, n in Counter(order).items()}
    assert len(share) == 3
    for length in (64, 256):  # any so many slots in a row hold every source almost as often as the whole mix does
        for start in range(0, len(order) - length, 7):
            held = Counter(order[start : start + length])
            assert all(abs(held[s] - share[s] * length) <= 2 * math.log2(length) for s in share)


def test_mixed_documents_come_in_the_order_of_the_schedule(spark):
    words = sentence(random.Random(8), VOCABULARY["en"], 40)
    rows = [(i, words, "abc"[i % 3], i, -i, "x") for i in range(240)] + [(900, None, "a", 1, 2, "y"), (901, "", None, 3, 4, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _id int, _use int, first_slot string")
    mixed = source_mix.resample(docs)
    assert mixed.schema == docs.schema
    found = [tuple(r) for r in mixed.collect()]
    assert set(found) <= set(rows) and {900, 901} <= {r[0] for r in found}
    taken = {r["doc_id"]: r for r in source_mix.words_taken(*source_mix.mix_documents(docs)).collect()}
    uses = Counter(r[0] for r in found)
    assert all(uses[i] == (round(r["taken"] / r["size"]) if r["size"] else 1) for i, r in taken.items())
    slots = [taken[r[0]]["first_slot"] for r in found if r[1] and uses[r[0]] == 1]
    assert slots == sorted(slots) and len(set(slots)) > 3


def test_archives_return_every_page(spark, scratch):
    pages = [(i, f"http://a.example/{i}?q=ü x\r\ny", f"<p>{i % 4} é</p>\r\n\r\n" * (i % 4)) for i in range(20)]
    pages += [(20, None, None), (21, "http://b.example/", ""), (22, "u", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    index = warc_archive.write_archives(table, f"{scratch}/archives", file_bytes=1000)
    got = {r["page_id"]: r for r in warc_archive.read_records(index).collect()}
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    for i, _, html in pages:
        payload, r = (html or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), warc_archive.payload_digest(payload))
        original = first[html or ""]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert r["payload"] == (payload if original == i else None)
    some = warc_archive.read_records(index.where("page_id in (3, 22)")).collect()
    assert {r["page_id"] for r in some} == {3, 22}
    assert warc_archive.read_records(warc_archive.write_archives(table.limit(0), f"{scratch}/none")).count() == 0


def test_plans_hold_every_piece_without_gaps():
    rng = random.Random(4)
    for _ in range(200):
        capacity = rng.choice([7, 10, 33, 100])
        counts = {k: rng.randint(0, 9) for k in rng.sample(range(1, capacity + 1), rng.randint(1, capacity))}
        held, used = defaultdict(list), Counter()
        for p in sequence_packing.plan_sequences(counts, capacity):
            assert p.first == used[p.length]
            used[p.length] = p.last
            for nth in range(p.last - p.first):
                held[p.sequence + nth // p.each].append((p.offset + nth % p.each * p.length, p.length))
        assert +used == +Counter(counts)
        for pieces in held.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_pieces_spell_the_documents(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokenizing.word_tokenizer(path).tokenizer
    got = defaultdict(list)
    for r in sequence_packing.pack(sequence_packing.tokenise(docs, capacity=512), 512).collect():
        got[r["doc_id"]].append(r)
    for row in rows:
        pieces = sorted(got[row[0]], key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*encoder.encode(row[1] or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 512))
    assert sequence_packing.pack(sequence_packing.tokenise(no_docs)).count() == 0


def test_languages_of_texts_held_out(docs, no_docs):
    model = language_id.train(docs.where(~folds.held_out()))
    got = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    known = [r for r in docs.where(folds.held_out() & F.col("lang").isNotNull()).collect()]
    assert known and all(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in known)
    for r in docs.where("text is null or not text rlike '\\\\p{L}'").collect():
        assert (got[r["doc_id"]]["lang_pred"], got[r["doc_id"]]["rejected"]) == ("und", True)
    kept = language_id.keep_known(docs, model)
    assert kept.schema == docs.schema and kept.count() == sum(not r["rejected"] for r in got.values())
    signs = ["☀️", "❤️ 12", "\u0301\u0301", "\U000e0041 \U000f0000", "12:30"]
    assert language_id.classify([*signs, "\U00020000"], model).langs[:5] == ["und"] * 5
    assert language_id.train(no_docs) is None
    assert language_id.predict(docs, None).where("lang_pred <> 'und' or score <> 0").count() == 0


def test_texts_far_from_all_languages_are_rejected():
    rng = random.Random(9)
    texts = [sentence(rng, VOCABULARY[lang], rng.randint(8, 150)) for lang in ("en", "de") for _ in range(60)]
    langs = ["en"] * 60 + ["de"] * 60
    model = language_id.fit_centroids(language_id.ngram_counts(texts[::2]), langs[::2])
    assert not language_id.classify(texts[1::2], model).rejected.any()
    finnish = "tämä vanha talo seisoo vihreällä mäellä ja lapset leikkivät pihalla kun aurinko paistaa järven yli".split()
    russian = "старый дом стоит на зелёном холме и дети играют во дворе пока светит солнце".split()
    letters = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    strange = [sentence(rng, words, n) for words in (finnish, russian, letters) for n in (30, 100, 400)]
    assert language_id.classify(strange, model).rejected.all()


def test_toxic_texts_held_out_are_found(spark):
    rng = random.Random(6)
    texts = []
    for i in range(600):
        words = sentence(rng, VOCABULARY["en"], 60).split()
        toxic = i % 8 == 0
        if toxic:  # made-up insults
            words[rng.randrange(60)] = rng.choice(["grumblehead", "nitwort"])
        texts.append((i, " ".join(words), int(toxic)))
    texts += [(600, None, 0), (601, "", None)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table, table.where(~folds.held_out()))
    got = toxicity.score(table, model).join(table, "doc_id").where(folds.held_out() & F.col("toxic").isNotNull()).collect()
    assert all(r["predicted"] == r["toxic"] for r in got)
    assert toxicity.train(table, table.limit(0)) is None and toxicity.score(table, None).where("score <> 0").count() == 0


def test_rare_toxic_texts_are_all_learned_from(spark):
    rng = random.Random(2)
    texts = [(i, sentence(rng, VOCABULARY["en"], 30) + " nitwort" * (i % 200 == 7), int(i % 200 == 7)) for i in range(800)]  # a made-up insult
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, toxicity.train(table, table, fit_rows=80)).collect()}
    assert min(scores[i] for i, _, toxic in texts if toxic) > max(scores[i] for i, _, toxic in texts if not toxic)
