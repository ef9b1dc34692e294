import numpy as np
import xxhash

from alphapanel.llm import simhash
from alphapanel.llm.components import connected_components


def _plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _plain_components(values, ids, radius):
    roots = list(range(len(values)))

    def find(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= radius:
                a, b = find(i), find(j)
                roots[max(a, b)] = min(a, b)
    groups = {}
    for i, doc in enumerate(ids):
        groups.setdefault(find(i), []).append(doc)
    return {doc: min(group) for group in groups.values() for doc in group}


def test_fingerprint_matches_plain_version():
    for text in (None, "", " \n", "One", "One two Three", "É A b c d É a B c d", "a b c d e\tf g\x0bh i\x1cj " * 30):
        assert simhash.fingerprint(text) == _plain_fingerprint(text)


def test_bit_sliced_links_equal_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = [int(c) for c in centres]
    for _ in range(400):
        v = values[rng.integers(len(values))]
        for k in rng.integers(0, 64, rng.integers(0, 6)):
            v ^= 1 << int(k)
        values.append(v)
    values = np.array(sorted(set(values)), np.uint64)
    a, b = simhash.link_buckets(np.zeros(len(values), np.int64), values)
    roots = {int(v): int(v) for v in values}
    expected = _plain_components([int(v) for v in values], [int(v) for v in values], 4)

    def find(v):
        while roots[v] != v:
            v = roots[v]
        return v

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = find(x), find(y)
        roots[max(x, y)] = min(x, y)
    assert {v: find(v) for v in roots} == expected
    assert len(a) < len(values)


def test_components_equal_brute_force_even_in_crowded_buckets(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(12)]
    for _ in range(150):
        parts = texts[rng.integers(12)].split()
        parts[rng.integers(60)] = f"x{rng.integers(9)}"
        texts.append(" ".join(parts))
    texts += [None, "", "   ", texts[0], texts[0]]
    rows = [(1000 - i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    values = [_plain_fingerprint(t) for t in texts]
    expected = _plain_components(values, [r[0] for r in rows], 4)
    assert {d: r.component_id for d, r in found.items()} == expected
    assert found[1000].fingerprint == f"{values[0]:016x}"
    distinct = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in set(values)], "bits long")
    few = connected_components(simhash.near_fingerprints(distinct, bucket_rows=5))
    many = connected_components(simhash.near_fingerprints(distinct))
    assert sorted(few.collect()) == sorted(many.collect())


def test_empty_table(spark):
    assert simhash.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id a", "id + 1 b").unionAll(spark.sql("select 1000L a, 1001L b"))
    found = connected_components(chain).collect()
    assert {r.component for r in found if r.node <= 60} == {0}
    assert {r.component for r in found if r.node > 60} == {1000}
    assert len(found) == 63
