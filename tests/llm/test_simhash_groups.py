"""SimHash fingerprints and their groups against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from featurelake.llm import simhash_groups as module
from featurelake.llm.simhash_groups import _find_links, _links_of_large, fingerprints, probe_masks, simhash_groups


def plain_fingerprint(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """The least place reachable from each over marks at most four bits apart."""
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if bin(a ^ marks[j]).count("1") <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_family(rng, size, flips):
    centre = rng.getrandbits(64)
    return [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips + 1))) for _ in range(size)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    family, out = draw(300), []
    for _ in range(60):
        text = list(family)
        for at in rng.sample(range(300), rng.randrange(4)):
            text[at] = "Ä" + text[at]
        out.append(" ".join(text))
    out += [rng.choice([" ", "\t", "\n  "]).join(draw(rng.randrange(1, 30))) for _ in range(80)]
    return out + [None, "", " \n", "One", "one two", "ONE TWO three", "a b c D", "a b c d", "\x85é ü x y z", out[0], out[0]]


def test_fingerprints_equal_the_definition(texts):
    assert fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]
    assert fingerprints(pa.array(texts).slice(60, 9)).tolist() == [plain_fingerprint(t) for t in texts[60:69]]


def test_every_close_pair_agrees_under_a_mask():
    rng = random.Random(4)
    sample = np.array([rng.getrandbits(64) for _ in range(200)] + near_family(rng, 60, 3), np.uint64)
    plans = set()
    for rows in (10, 10**5, 10**8, 10**10):
        masks = probe_masks(sample, rows)
        plans.add(len(masks))
        for _ in range(3000):
            apart = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
            assert any(apart & m == 0 for m in masks)
    assert len(plans) > 1


def test_large_buckets_are_connected_like_all_their_pairs():
    rng = random.Random(6)
    for flips in (2, 3, 5, 8):
        marks = sorted({m for _ in range(3) for m in near_family(rng, 80, flips)})
        a, b = _links_of_large(np.array(marks, np.uint64), 4)
        assert all(bin(marks[i] ^ marks[j]).count("1") <= 4 for i, j in zip(a, b)) and len(a) < len(marks)
        group = list(range(len(marks)))
        for i, j in zip(a, b):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
        assert group == plain_groups(marks)


def test_links_do_not_depend_on_batches():
    rng = random.Random(7)
    marks = np.array(sorted(near_family(rng, 50, 3)), np.uint64)
    rows = [(c, m) for c in range(4) for m in marks.view(np.int64).tolist()[: 10 * c + 5]]
    columns = [pa.array([c for c, _ in rows]), pa.array([m for _, m in rows]), pa.array(range(len(rows)))]
    whole = pa.RecordBatch.from_arrays(columns, names=["cell", "mark", "id"])
    pairs = lambda batches: {(a, b) for out in _find_links(4)(batches) for a, b in zip(*(c.to_pylist() for c in out.columns))}
    assert pairs([whole]) == pairs([whole.slice(i, 7) for i in range(0, len(rows), 7)])


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_groups_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_MEMBERS", block)
    rows = [(1000 - i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "lost", "x", 1)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, mark string, id int")).collect()
    rows = sorted(rows[:-1])
    marks = [plain_fingerprint(r[1]) for r in rows]
    expected = [(r[0], f"{m:016x}", rows[g][0]) for r, m, g in zip(rows, marks, plain_groups(marks))]
    assert sorted(tuple(r) for r in got) == expected
    assert len({g for *_, g in expected}) > 20


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
