"""Near-duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from dailymart.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(codes, limit=4):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= limit:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {c: find(c) for c in root}


def made_up_texts(rng, n=60):
    """Texts of invented words: originals, copies with one word changed, and odd ones."""
    texts = [None, "", " \n\t", "one", "Two WORDS", "Ünï çödé 漢字 text here", "a b c d"]
    for _ in range(n):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_fingerprint_matches_the_definition():
    for text in made_up_texts(random.Random(1)):
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)
    long = " ".join(str(i % 977) for i in range(70_000))
    assert simhash.fingerprint(long.encode()) == plain_fingerprint(long)


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    texts = made_up_texts(rng)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, code string")
    codes = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = plain_components(set(codes.values()))
    smallest = {}
    for i, c in codes.items():
        smallest[root[c]] = min(i, smallest.get(root[c], i))
    got = {r.doc_id: (r.code & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (c, smallest[root[c]]) for i, c in codes.items()}
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted(smallest.values())


def test_crowded_nodes_are_cut_until_they_fit(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    codes = {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 9))}) for _ in range(400)}
    codes |= {rng.getrandbits(64) for _ in range(100)}
    signed = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in signed], "code bigint")
    links = simhash.hamming_links(table, node_rows=16).collect()
    root = plain_components(codes)
    joined = {c: c for c in codes}

    def find(c):
        while joined[c] != c:
            c = joined[c]
        return c

    for a, b in links:
        a, b = a & (2**64 - 1), b & (2**64 - 1)
        assert root[a] == root[b]
        x, y = find(a), find(b)
        joined[max(x, y)] = min(x, y)
    assert {c: find(c) for c in codes} == root


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(5, "same text"), (5, "same text"), (None, "same text"), (None, None), (9, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, -1), (-1, 5), (5, 5), (5, 5), (9, 9)]
    assert sorted(r.doc_id or -1 for r in simhash.drop_near_duplicates(docs).collect()) == [-1, -1, 5, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
