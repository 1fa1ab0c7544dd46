import random
import re
import tracemalloc

import xxhash

from strata.llm.components import components
from strata.llm.simhash import (fingerprint, near_duplicates, near_links,
                                shingles)


def slow_fingerprint(text, k=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = ([" ".join(words[i:i + k]) for i in range(len(words) - k + 1)]
                or [" ".join(words)])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64)
               if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(bits, radius=4):
    """Smallest id reachable, by repeated search over all pairs."""
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= radius \
                        and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_odd_documents_match_brute_force(odd_docs):
    got = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    bits = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {
        i: f"{b:016x}" for i, b in bits.items()}
    assert {i: r.component_id for i, r in got.items()} == slow_groups(bits)


def test_links_join_the_same_groups_when_slices_are_cut(spark):
    rng = random.Random(3)
    bits = {}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            value = centre
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
            if value not in bits.values():
                bits[len(bits)] = value
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()]
    classes = spark.createDataFrame(rows, "node long, bits long")
    want = {i: g for i, g in slow_groups(bits).items() if i != g}
    for tile in (7, 4096):
        found = components(near_links(classes, tile=tile)).collect()
        assert {r.node: r.component for r in found} == want


def test_components_of_chains_stars_loops_and_repeats(spark):
    links = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
             + [(7, 7), (300, 299), (299, 300), (None, 5)])
    got = components(spark.createDataFrame(links, "u long, v long")).collect()
    want = ({i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
            | {300: 299})
    assert {r.node: r.component for r in got} == want


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_fewer_words_than_a_shingle():
    assert fingerprint(b"One  two", 4) % 2**64 == slow_fingerprint("one two")


def test_pieces_of_a_text_hold_all_its_shingles():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 200):
        text = "".join(rng.choice(["a", "Bc", "def" * 20]) + rng.choice(
            [" ", "\n", " \t "]) for _ in range(n)).encode()
        whole = [s for some in shingles(text, 4, 10 ** 6) for s in some]
        for piece in (1, 7, 90):
            assert [s for some in shingles(text, 4, piece)
                    for s in some] == whole
        assert len(whole) == (max(n - 3, 1) if n else 0)


def test_memory_does_not_grow_with_the_text():
    text = b"some words of a very long text " * 400_000      # 12 MB
    tracemalloc.start()
    fingerprint(text, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
