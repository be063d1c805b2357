"""Fingerprints and their near neighbours against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factline.llm import simhash_dedup as sd


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over pairs within two bits."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_fingerprints_equal_plain_python(monkeypatch):
    monkeypatch.setattr(sd, "CHUNK", 7)
    for text in (None, "", " \t", "One", "one TWO", "a b c", "a b É é\n\tx y z " * 9, "a b c a b c a b c", "x" * 100_000):
        assert sd.fingerprint(text) == plain_fingerprint(text)


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000)
    codeword = words ^ sd.ERRORS[np.bitwise_xor.reduce((words[:, None] >> np.arange(23) & 1) * sd.REMAINDERS, axis=1)]
    assert np.bitwise_count(words ^ codeword).max() == 3
    assert (sd.codeword_index(codeword) == codeword >> 11).all()


def test_fingerprints_within_two_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        one, other = sd.search_keys(pa.array(np.array([a, b], np.uint64).view(np.int64)))
        assert set(one.as_py()) & set(other.as_py())


def test_links_also_under_crowded_keys(spark, monkeypatch):
    rng = random.Random(2)
    start, prints = rng.getrandbits(64), set()
    for _ in range(60):  # chains of small steps, and fingerprints far from all others
        start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        prints |= {start, start ^ 1, rng.getrandbits(64)}
    by_id = dict(enumerate(sorted(prints)))
    want = plain_components(by_id)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    for crowded in (1, 128):
        monkeypatch.setattr(sd, "CROWDED", crowded)
        links = [(r.a % 2**64, r.b % 2**64) for r in sd.linked_fingerprints(rows).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        of = {p: i for i, p in by_id.items()}
        found = dict(zip(by_id, by_id))
        for _ in by_id:
            for a, b in links:
                found[of[a]] = found[of[b]] = min(found[of[a]], found[of[b]])
        assert found == want


def test_odd_rows(spark, odd_documents):
    docs = odd_documents.union(odd_documents.where("doc_id = 1")).withColumn("print", F.lit("x")).withColumn("component_id", F.lit(None).cast("int"))
    got = sd.fingerprint_groups(docs).collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in odd_documents.collect()}
    want = plain_components(prints)
    assert sorted((r.doc_id, r.print % 2**64, r.component_id) for r in got) == sorted((i, prints[i], want[i]) for i in [*prints, 1])
    assert sd.fingerprint_groups(docs.where("false")).count() == 0


def test_query_columns(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in sd.document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows[2].fingerprint == "0" * 16 and rows[3].component_id == rows[7].component_id == 2
    assert rows[1].fingerprint == f"{plain_fingerprint(' '.join(f'word{i}' for i in range(60))):016x}"
