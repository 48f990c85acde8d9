"""Vector codes, ranked search and address rules against brute-force versions, on small tables made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import duckdb
import numpy as np
import pytest
from compare import compare

from starmart.llm import lexical_search, queries, reference_sql, url_filter, vector_codes

# ---------------------------------------------------------------- address rules

LABELS, SEGMENTS = ["a", "b", "net", "x-y"], ["en", "english", "e", "", "de"]


def random_rules(rng, n):
    rules = {}
    for _ in range(n):
        host = ".".join(rng.choices(LABELS, k=rng.randint(1, 3)))
        path = rng.choice(["", "/"]) + "/".join(rng.choices(SEGMENTS, k=rng.randint(0, 2)))
        rules[host, path] = rng.choice(["allow", "block"])
    return [(action, host, path) for (host, path), action in rules.items()]


def expected_verdict(url, rules, otherwise="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h + p), len(h), action == "block", h + p, action)
        for action, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, otherwise)))


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(3)
    made = [
        f"http://{'.'.join(rng.choices(LABELS, k=rng.randint(1, 4)))}{rng.choice(['', '/'])}"
        f"{'/'.join(rng.choices(SEGMENTS, k=rng.randint(0, 3)))}{rng.choice(['', '?q=/en/', '#a/b'])}"
        for _ in range(400)
    ]
    odd = [None, "", "no scheme/en", "http://", "://A.NET/En/", "https://net?x://b.net/en/", "http://É.Net/en/\nde", made[0], "ftp://x//en//"]
    return made + odd + ["http://a.net/" + "en/" * 20_000]


@pytest.mark.parametrize("trie_rules", [1000, 0])
def test_longest_rule_decides(spark, urls, trie_rules):
    rules = random_rules(random.Random(4), 60)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    table = spark.createDataFrame([*rules, ("allow", None, "/"), (None, "net", "/"), ("allow", "", "/")], url_filter.RULES)
    found = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, table, trie_rules=trie_rules).collect()}
    assert found == {i: expected_verdict(u, rules) for i, u in enumerate(urls)}


def test_a_rule_in_both_lists_blocks(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id int, url string")
    for order in (["allow", "block"], ["block", "allow"]):
        rules = spark.createDataFrame([(action, "net", "/") for action in order], url_filter.RULES)
        for most in (10, 0):
            assert url_filter.judge_urls(pages, rules, trie_rules=most).first()["verdict"] == "block"


def test_allowed_pages_keep_their_columns(spark):
    rows = [(1, "http://a.net/x", "h", "r"), (2, "http://a.org/x", None, "r"), (3, None, "h", None)]
    pages = spark.createDataFrame(rows, "row int, url string, host string, rule string")
    rules = spark.createDataFrame([("block", "net", "/")], url_filter.RULES)
    assert sorted(map(tuple, url_filter.keep_allowed(pages, rules).collect())) == rows[1:]
    assert url_filter.keep_allowed(pages.limit(0), rules.limit(0)).columns == pages.columns


# ---------------------------------------------------------------- ranked search


def terms_of(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", folded)


def expected_ranks(docs, items, top=20):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for (doc, counts), n in zip(held, sizes, strict=True):
            if doc is None or not n:
                continue
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms_of(text)
                if t in counts
            )
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "日本", "e\u0301", "A1"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, 40))) for _ in range(250)]
    texts += [texts[3]] * 45 + [" ".join(reversed(texts[3].split()))] * 3  # copies, and the same words in another order
    texts += [None, "", "?! --", "w1" * 10, "w1_w2,w3\x7fw4", "w5 " * 30 + "w6"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(5000, "w1 w2"), (5000, "w1 w2"), (None, "w1 w9")]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(50, texts[3]), (51, None), (52, "unheard"), (53, "w1 w1 W1")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [1 << 20, 150])
def test_search_equals_scoring_every_document(spark, corpus, item_bytes):
    docs, items = corpus
    rows = [(i, t, "x", 1) for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, bag string, score int").repartition(5)
    wanted = spark.createDataFrame([(*i, 2) for i in items] + [(*items[0], 2)], "item_id bigint, text string, rank int")
    found = [tuple(r) for r in lexical_search.search(table, wanted, item_bytes=item_bytes).collect()]
    assert set(found) == expected_ranks(docs, items)
    assert len({r[:2] for r in found}) == len(found)


def test_search_of_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string")
    items = spark.createDataFrame(corpus[1], "item_id bigint, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_terms_of_a_text_longer_than_a_slice():
    text = "ab cd," * 400_000 + "é" * 10 + " " + "z" * 3_000_000 + " ab"
    total, counts = lexical_search.count_terms(text.encode(), {b"ab": 0, "é".encode() * 10: 1})
    assert (total, counts) == (800_003, {0: 400_001, 1: 1})


def test_scores_do_not_depend_on_slices(monkeypatch):
    rng = np.random.default_rng(1)
    held = [{int(t): int(rng.integers(1, 4)) for t in rng.choice(30, 6, replace=False)} for _ in range(9)]
    index = lexical_search._index(held, rng.integers(1, 10**4, 30))
    bags = [np.array(sorted((int(t), int(rng.integers(1, 9))) for t in rng.choice(30, 5, replace=False)), "<i4").tobytes() for _ in range(40)]
    norms = rng.integers(75, 300, 40)
    whole = np.concatenate([s for _, s in lexical_search.class_scores(index, bags, norms)])
    monkeypatch.setattr(lexical_search, "CELLS", 20)
    parts = list(lexical_search.class_scores(index, bags, norms))
    assert len(parts) > 10
    assert [start for start, _ in parts] == np.cumsum([0] + [len(s) for _, s in parts[:-1]]).tolist()
    assert (np.concatenate([s for _, s in parts]) == whole).all()


# ---------------------------------------------------------------- vector codes


def expected_codes(rows, rounds=2, parts=16):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    points = [[math.floor(256 * x) for x in r[1]] for r in kept]
    width = len(points[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in points]
    books = [[list(v[p]) for v in cut[:64]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            near = defaultdict(list)
            for v in cut:
                near[nearest(p, v[p])[1]].append(v[p])
            for i, held in near.items():
                books[p][i] = [sum(c) // len(held) for c in zip(*held, strict=True)]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    codes = [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found]
    by_label = Counter()
    for r, (_, error) in zip(kept, codes, strict=True):
        by_label[r[2]] += error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return sorted((r[0], c, e, by_label[r[2]]) for r, (c, e) in zip(kept, codes, strict=True)), digest


def compressed(spark, rows):
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id bigint, embedding array<float>, label int, code int").repartition(3)
    coded, books = vector_codes.compress(table)
    found = vector_codes.with_label_errors(coded).select("id", "code", "error", "label_error").collect()
    return sorted(map(tuple, found)), vector_codes.codebook_digest(books)


def test_codes_equal_comparing_all_points_with_all_entries(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.2, (20, 32))
    vectors = (centres[rng.integers(0, 20, 700)] + rng.normal(0, 0.02, (700, 32))).astype(np.float32).tolist()
    rows = [(i * 3 % 2003, v, None if i % 11 == 0 else i % 4) for i, v in enumerate(vectors)]
    rows += [(9000, None, 1), (9001, [], 1), (9002, [float("nan"), *vectors[0][1:]], 2), (9003, [float("-inf"), *vectors[0][1:]], 2)]
    rows += [(9004, [None, *vectors[0][1:]], 3), (9005, vectors[5], 1), (9005, vectors[5], 1), (9006, [0.0] * 32, None), (9007, [40.0] * 32, 2)]
    assert compressed(spark, rows) == expected_codes(rows)


def test_few_vectors_have_small_codebooks(spark):
    rows = [(i, [float(i)] * 16, 1) for i in range(5)]
    assert compressed(spark, rows) == expected_codes(rows)
    assert compressed(spark, [(1, None, 1)]) == ([], hashlib.sha256(b"").hexdigest())


def test_vectors_of_different_lengths_are_refused(spark):
    for rows in ([(1, [1.0] * 16, 1), (2, [1.0] * 32, 1)], [(1, [1.0] * 20, 1)]):
        with pytest.raises(ValueError, match="components"):
            compressed(spark, rows)


@pytest.mark.parametrize(("dims", "bits"), [(1, 6), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    grid = np.array(list(product(range(1 << bits), repeat=dims)))
    keys = vector_codes.hilbert_keys(grid, bits)
    assert sorted(keys.tolist()) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(2)
    points, entries = rng.integers(-60, 60, (50, 20, 3)), rng.integers(-60, 60, (30, 3))
    points[:25] //= 6
    listed = vector_codes.shortlists(points.min(1), points.max(1), entries)
    for block, names in zip(points, listed, strict=True):
        assert names[vector_codes.nearest_entries(block, entries)[0]].all()
    assert listed.mean() < 0.8


# ---------------------------------------------------------------- the queries over whole tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [(queries.ranked_documents, reference_sql.RANKED_DOCUMENTS_SQL), (queries.judged_pages, reference_sql.JUDGED_PAGES_SQL)],
)
def test_queries_match_reference_sql(spark, data_dir, folder, query, sql):
    con = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{table}.parquet')")
    assert compare(query(spark, f"{data_dir}/{folder}"), con, sql) is None


def test_embedding_codes_of_a_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    found = queries.compressed_embeddings(spark, f"{data_dir}/odd").collect()
    codes, digest = expected_codes([tuple(r) for r in rows])
    assert sorted(tuple(r)[:4] for r in found) == codes
    assert {r["codebooks_sha256"] for r in found} == {digest}
