"""Phrase counts and scores against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from featurelake.llm.collocations import TABLE_BITS, _longest_runs, collocations


def plain_collocations(rows, least, percent, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    folded = set()
    for (lang, longer), n in candidates.items():
        for k in range(2, len(longer)):
            for i in range(len(longer) - k + 1):
                inner = (lang, longer[i : i + k])
                if 100 * n >= percent * candidates[inner]:
                    folded.add(inner)
    out = {}
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) not in folded:
            cuts = [(k, counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, l, r in cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    common = ["der", "the", "The", "of", "é", "É", "new york city", "new york", "in the middle of", "\x0bx", "a b", "\U0001f600", "~"]
    rows = []
    for i in range(500):
        parts = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 30))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", " \t ", ", ", ".", "\n"]) for p in parts)
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    return rows + [("en", None), (None, ""), ("xx", " . ,"), ("fr", "one two three"), ("en", "of the " * 3000)] + rows[:20]


@pytest.mark.parametrize("least, percent, top", [(5, 80, 2000), (30, 80, 7), (2, 50, 40)])
def test_equals_plain_counting(spark, texts, least, percent, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "lang string, text string, n int, phrase string")
    got = sorted(tuple(r) for r in collocations(docs.repartition(5), least, percent, top).collect())
    expected = plain_collocations(texts, least, percent, top)
    assert got == expected and len(got) > 10


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_runs_of_a_long_text_are_spelled_in_parts():
    # A made-up text in which no word repeats.
    text = " ".join(f"w{i}" for i in range(150_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    every_pair = SimpleNamespace(value=np.full(1 << (TABLE_BITS - 6), 2**64 - 1, np.uint64))
    parts = list(_longest_runs(every_pair)([batch]))
    assert max(part.num_rows for part in parts) <= 70_000
    runs = {run for part in parts for run in part.column("run").to_pylist()}
    words = text.split()
    assert runs == {" ".join(words[i : i + 4]) for i in range(len(words))}
