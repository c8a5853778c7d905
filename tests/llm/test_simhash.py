"""SimHash groups against fingerprints and links computed one by one."""

import random

import xxhash

from demandseries.llm.components import connected_components
from demandseries.llm.simhash import fingerprint_links, simhash_near_duplicates


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_links_equal_brute_force(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        for _ in range(4):
            flipped = base
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"))
    wanted = {(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    assert {tuple(sorted(r, reverse=True)) for r in links.collect()} == wanted


def test_groups_and_fingerprints(spark):
    texts = ["The quick brown fox jumps", "the QUICK brown\tfox jumps", "two words", "", None, "Ünï code STAYS as it is"]
    rows = [(i + 1, t, 0) for i, t in enumerate(texts)] + [(3, "two words", 0), (None, "two words", 0), (None, "x", 0)]
    found = simhash_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int"))
    groups = sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found.collect()), key=str)
    first = {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}
    wanted = [(i, f"{plain_fingerprint(t or ''):016x}", first.get(i, 3 if t == "two words" else None))
              for i, t, _ in rows]
    assert groups == sorted(wanted, key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_table_is_sent_to_all_executors_through_the_driver(spark, capsys):
    # Made-up texts, so few that Spark would broadcast them by itself.
    docs = spark.createDataFrame([(i, f"made up text {i // 2}") for i in range(8)], "doc_id long, text string")
    groups = simhash_near_duplicates(docs)
    assert groups.count() == 8
    groups.explain()
    links = fingerprint_links(groups.selectExpr("doc_id as node", "doc_id as fingerprint"))
    links.explain()
    assert "SortMergeJoin" in (plans := capsys.readouterr().out) and "Broadcast" not in plans
