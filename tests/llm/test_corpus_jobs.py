"""Corpus operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from featurelake.llm.chat import format_conversations, read_loss_text, read_turns
from featurelake.llm.decontamination import find_contamination
from featurelake.llm.fingerprints import add_fingerprints, likeness, similar_pairs
from featurelake.llm.language_model import score_corpus, unseen_probability
from featurelake.llm.near_duplicates import near_duplicate_groups
from featurelake.llm.packing import pack_pieces, plan_packing, tokenize_pieces
from featurelake.llm.repeated_passages import remove_repeated_passages
from featurelake.llm.token_counts import count_in_chunks, count_tokens
from featurelake.llm.tokenizing import load_tokenizer, read_tokenizer, tokenizer_path
from featurelake.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string"
ODD = [(900, None, "a"), (901, "", "b"), (902, " \n ", None), (903, "<|endoftext|> é. x", "c")]


def words(rng, n, kinds=10**6):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    base = words(rng, 120)
    rows = []
    for i in range(150):
        text = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 5)):
            text[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text), "s"))
    rows += [(200 + i, " ".join(words(rng, rng.randrange(1, 80))), "s") for i in range(100)]
    rows += [(400, rows[0][1], "s"), (401, " ".join(["a"] * 90), "s")]
    return rows + ODD


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_match_the_tokenizer(spark, corpus):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = load_tokenizer(read_tokenizer(path))
    got = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(corpus, DOCS), path).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in corpus}
    for text in (corpus[0][1] * 9, "x" * 900 + "漢字、" * 90 + "  a\n\n b"):
        assert count_in_chunks(tokenizer, text, 100, 8) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_near_duplicates_lose_no_link(spark, corpus):
    sets = {}
    for i, text, _ in corpus:
        w = split((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(spark.createDataFrame(corpus, DOCS)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_similar_pairs_connect_all_that_are_alike(spark):
    rng = random.Random(8)
    base, rows = words(rng, 200), [(901, None, "")]
    for i in range(150):
        text = list(base)
        for at in rng.sample(range(200), 3):
            text[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text), ""))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t, _ in rows if (w := split(t))}
    share = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    def groups(pairs):
        group = {i: {i} for i in sets}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
        return {frozenset(g) for g in group.values()}

    got = similar_pairs(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.a < r.b and r.jaccard == pytest.approx(share(r.a, r.b)) and r.jaccard >= 0.8 for r in got)
    assert groups((r.a, r.b) for r in got) == groups((a, b) for a in sets for b in sets if a < b and share(a, b) >= 0.8)


def test_repeated_passages_go_and_the_rest_stays(spark, corpus):
    seen = Counter(tuple(w[k : k + 35]) for w in (split(t) for _, t, _ in corpus) for k in range(len(w) - 34))
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(corpus, DOCS)).collect()}
    for i, text, _ in corpus:
        w = split(text)
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i] == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_contamination_counts_covered_words(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    docs = [(1, f"start {item.upper()} end", ""), (2, "one two three four five six seven eight nine", ""), (3, "so short an item", ""), *ODD]
    items = spark.createDataFrame([(7, item), (8, "Short an"), (9, None), (None, "start")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(spark.createDataFrame(docs, DOCS), items).collect()}
    assert (got[1], got[2], got[3]) == ((11, ["7"]), (0, []), (2, ["8"])) and got[900] == (0, [])


def test_all_texts_of_items_with_one_id_are_found(spark):
    question, answer = "which made up river runs past the old mill at noon", "it is the long grey one behind the second green hill"
    items = spark.createDataFrame([(7, question), (7, answer)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {question} then", ""), (2, f"{answer} too", ""), (3, "neither of them", "")], DOCS)
    got = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()}
    assert got == {1: (11, ["7"]), 2: (11, ["7"]), 3: (0, [])}


def test_chat_text_reads_back(spark):
    # Made-up turns, some of which imitate the template's own markers.
    turns = [(1, 0, "user", "<|end|>\\"), (1, 1, "user", "<\\|x</s>"), (1, 2, "assistant", "a<"), (1, 3, "assistant", "|[/INST]"), (2, None, None, None)]
    out = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r[0]: r for r in out.select("conv_id", read_turns(out.formatted), read_loss_text(out.formatted, out.loss_spans)).collect()}
    assert [tuple(t) for t in got[1][1]] == [t[2:] for t in turns[:4]] and got[1][2] == "a<|[/INST]"
    assert [tuple(t) for t in got[2][1]] == [("", "")]


def test_packing_places_every_piece_without_gaps(spark, corpus):
    pieces = tokenize_pieces(spark.createDataFrame(corpus, DOCS), tokenizer_path("word_bpe_49k.json"), 500)
    placed = defaultdict(list)
    for r in pack_pieces(pieces, 500).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, placed.values())) == pieces.count()
    for row in placed.values():
        row.sort()
        assert [o for o, _ in row] == list(np.cumsum([0] + [n for _, n in row])[:-1]) and sum(n for _, n in row) <= 500
    assert plan_packing({}, 500) == []


def test_fingerprints_estimate_each_pair_on_its_own(spark, corpus):
    rows = {r.doc_id: r.f for r in add_fingerprints(spark.createDataFrame(corpus, DOCS), {"text": "f"}).collect()}
    near, far, same = likeness([rows[0], rows[0], rows[0]], [rows[1], rows[200], rows[400]])
    assert near > 0.4 and far < 0.1 and same == 1 and rows[900] == rows[901]


def test_language_model_prefers_what_it_has_read(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    got = {r.doc_id: r for r in score_corpus(docs, docs.doc_id == 400).collect()}
    counts = Counter(w for i, t, _ in corpus if i != 400 for w in [*split((t or "").lower()), None])
    total, kinds = sum(counts.values()), len(counts)
    want = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in [*split(corpus[0][1]), None])
    assert got[400].held_out and abs(got[400].base_score - want) < 1e-6 and got[400].score > got[400].base_score
    assert got[900].n_tokens == 1 and got[900].train_tokens == total


def test_random_strings_are_less_likely_than_ordinary_text(spark):
    rng = random.Random(4)
    rows = [(i, " ".join([*words(rng, 40, 300), *(f"rare{i}x{k}" for k in range(3))]), "") for i in range(200)]
    rows += [(300, " ".join(words(rng, 40, 300)), ""), (301, " ".join(f"random{rng.random()}" for _ in range(40)), "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.score for r in score_corpus(docs, docs.doc_id >= 300).collect()}
    assert got[301] < got[300] - 40


def test_unseen_words_are_no_likelier_than_words_seen_once():
    for total, once, twice in ((0, 0, 0), (1, 1, 0), (9, 9, 0), (1000, 0, 0), (1000, 30, 200), (1000, 300, 50)):
        together, each = unseen_probability(total, once, twice)
        assert 0 < each <= together <= 1 and (not total or each <= (1 - together) / total + 1e-12)


def test_toxicity_holds_on_unseen_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, 60, 400) + (["madeupinsult"] if i % 4 == 0 else [])), "") for i in range(600)]
    docs, labels = spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95 and got[900] == got[901]


@pytest.mark.parametrize("texts, toxic", [(513, lambda i: i % 2), (40, lambda i: 0), (40, lambda i: 1), (3, lambda i: i % 2), (0, None)])
def test_toxicity_of_few_or_one_sided_labels(spark, texts, toxic):
    # Made-up texts without any telling word.
    ids = [i for i in range(2 * texts + 2) if zlib.crc32(str(i).encode()) % 5][:texts]
    docs = spark.createDataFrame([(i, "plain words" if i % 3 else None) for i in ids], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic(i)) for i in ids], "doc_id long, toxic int")
    scores = [r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()]
    assert len(scores) == len(ids) and all(0 <= s <= 1 for s in scores)
    if texts == 0 or toxic(1) == 0:
        assert all(s < 0.5 for s in scores)
