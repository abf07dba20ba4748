"""The training-data operators on small rows, most against brute-force versions.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contentlens.llm import (
    components, decontamination, huffman, jaccard_join, mixing, neighbours, passages, quality, token_counts,
    token_files, toxicity, url_rules,
)
from contentlens.llm.automaton import SuffixAutomaton
from contentlens.llm.count_tree import CountTree

DOCS = "doc_id long, text string, source string, n_hit string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Originals, exact and near copies, a shared passage, and odd texts."""
    rng = random.Random(7)
    rows: list[str | None] = [None, "", "  \n ", "one", "one", "One TWO three", "é 　 \U0001f600 x"]
    shared = sentence(rng, 60)
    for i in range(40):
        words = sentence(rng, rng.randint(20, 150))
        rows.append(" ".join(words))
        if i % 3 == 0:
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            rows += [" ".join(copy), " ".join(words).upper()]
        if i % 5 == 0:
            rows.append(" ".join([*sentence(rng, 9), *shared, *sentence(rng, 7)]))
    rows.append(" ".join(sentence(rng, 20_000)))
    return [(i, x, None if i % 7 == 0 else f"s{i % 4}", "clash") for i, x in enumerate(rows)]


def test_automaton_matches_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        words = [b"a", b"b", b"c"][: rng.choice([2, 3])]
        window = rng.choice([2, 3, 4])
        items = [(str(i), rng.choices(words, k=rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        text = rng.choices([*words, b"z"], k=rng.randint(0, 25))
        hit, names = set(), set()
        for name, run in items:
            size = min(window, len(run))
            for i in range(len(run) - size + 1 if run else 0):
                for j in range(len(text) - size + 1):
                    if text[j : j + size] == run[i : i + size]:
                        hit.update(range(j, j + size))
                        names.add(name)
        spans, found = SuffixAutomaton(items, window).matches(text)
        assert {x for a, b in spans for x in range(a, b)} == hit
        assert found == names


def test_leaks_are_found_and_cut(spark):
    leak = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    docs = spark.createDataFrame([(1, f"Clean start, {leak.upper()}! and a clean end of this text that goes on and on and on", "s", "x"),
                                  (2, "all clean", "s", "x"), (3, leak, "s", "x"), (4, None, None, None)], DOCS)
    items = spark.createDataFrame([(7, leak), (8, None), (None, leak), (9, "")], "item_id long, text string")
    found = {r.doc.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert [found[i]["items"] for i in (1, 2, 3, 4)] == [["7"], [], ["7"], []]
    kept = {r.doc_id: r for r in decontamination.remove_leaks(docs, items).collect()}
    assert set(kept) == {1, 2, 4}  # a document that is all leak goes
    assert "w5" not in kept[1].text.lower() and kept[1].text.startswith("Clean start, ") and kept[1].n_hit == "x"
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_several_automata_find_what_one_finds(spark, monkeypatch):
    rng = random.Random(2)
    items = [(i, " ".join(sentence(rng, 60))) for i in range(8)]
    docs = spark.createDataFrame([(i, "x " + t[10:200] + " y", "s", "x") for i, t in items], DOCS)
    table = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc.doc_id: r["items"] for r in decontamination.find_leaks(docs, table).collect()}
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 200)
    assert {r.doc.doc_id: r["items"] for r in decontamination.find_leaks(docs, table).collect()} == once
    assert all(once[i] == [str(i)] for i, _ in items)


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "p long, q long")).collect()}
    assert found == {k: v for k, v in root.items() if k != v}


def test_count_tree_loses_no_pair():
    rng = np.random.default_rng(4)
    points = rng.poisson(3, (300, 16))
    points[150:] = np.maximum(points[:150] + rng.integers(-1, 2, (150, 16)) * (rng.random((150, 16)) < 0.1), 0)
    size = points.sum(axis=1)
    overlap = np.minimum(points[:, None], points[None]).sum(axis=2)
    expected = set(zip(*np.nonzero(overlap * 180 >= 80 * (size[:, None] + size[None]))))
    assert set(zip(*CountTree(points, 80).pairs(points))) == expected


def test_similar_documents_match_brute_force(spark, texts):
    sets, root = {}, {}
    for i, text, *_ in texts:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if words else set()
        root[i] = i
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in range(5):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(texts, DOCS)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.group_similar(docs).collect()}
    assert found == {(i, len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.group_similar(docs.limit(0)).count() == 0


def test_shared_passages_are_found_and_clean_texts_left(spark, texts):
    found = passages.find_repeats(spark.createDataFrame(texts, DOCS)).collect()
    windows: dict[tuple, set] = {}
    for i, text, *_ in texts:
        words = (text or "").lower().split()
        for j in range(len(words) - 49):
            windows.setdefault(tuple(words[j : j + 50]), set()).add(i)
    repeated = {i for where in windows.values() if len(where) > 1 for i in where}
    near = {r.doc_id for r in found} - repeated
    assert repeated <= {r.doc_id for r in found} and len(near) <= 6  # near copies with a change in each 50 words
    assert all(r.end_word - r.first_word >= 50 for r in found)
    assert Counter(r.passage for r in found if not r.remove).most_common(1)[0][1] == 1


def spans_of(spark, rows: list[list[str]]) -> dict[int, list[tuple[int, int, int]]]:
    """Passages found in made-up texts: first word, end and group, by doc_id."""
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id long, text string")
    found: dict[int, list] = {}
    for r in passages.find_repeats(docs).orderBy("doc_id", "first_word").collect():
        found.setdefault(r.doc_id, []).append((r.first_word, r.end_word, r.passage))
    return found


def test_passage_of_frequent_phrases_is_found_between_any_documents(spark):
    """All phrases of the passage also stand in the first and the last documents, never two in the same order."""
    rng = random.Random(11)
    phrases = [sentence(rng, 12) for _ in range(5)]

    def apart(order: list[int]) -> list[str]:
        return [w for i in order for w in [*sentence(rng, 40), *phrases[i]]] + sentence(rng, 40)

    passage = [w for x in phrases for w in x]
    # The passage's own phrase borders are frequent too, each with other words around it.
    borders = [w for i in range(0, 60, 4) for w in [*sentence(rng, 40), *passage[max(i - 6, 0) : i + 12]]]
    more = [w for i in range(0, 60, 4) for w in [*sentence(rng, 40), *passage[max(i - 6, 0) : i + 12]]]
    rows = [borders, apart([3, 1, 4, 0, 2])]
    rows += [[*sentence(rng, 70), *passage, *sentence(rng, 70)] for _ in range(2)]
    found = spans_of(spark, [*rows, apart([2, 0, 4, 1, 3]), more])
    assert set(found) == {2, 3} and all(abs(x[0][0] - 70) <= 2 and x[0][2] == 2 for x in found.values())


def test_short_runs_of_a_repeated_word_are_not_aligned_with_all_others(monkeypatch):
    """Only runs of a passage's length can match; shorter ones between other words (all made up) are told apart before."""
    rng = np.random.default_rng(5)
    around = np.repeat(rng.permutation(np.arange(10, 610, dtype="<u2"))[:, None], 2 * passages.PASSAGE, axis=1)
    long = np.arange(600) % 2 == 0
    for row, run in zip(around, np.where(long, passages.PASSAGE, passages.PASSAGE - 4)):
        row[passages.PASSAGE : passages.PASSAGE + run] = 7
    align, compared = passages._align, []
    monkeypatch.setattr(passages, "_align", lambda one, two: compared.append(len(one)) or align(one, two))
    one, two, _ = passages._compare_blocks(np.array([0, 600]), np.arange(600), around)
    assert set(one) | set(two) == set(np.flatnonzero(long))
    assert sum(compared) < 10_000


def test_passage_with_inserted_and_dropped_words_is_found(spark):
    rng = random.Random(12)
    rows = []
    for _ in range(10):
        passage = sentence(rng, 60)
        for copy in (passage, [*passage[:30], "more", *passage[30:]], [*passage[:25], *passage[26:]]):
            rows.append([*sentence(rng, 60), *copy, *sentence(rng, 60)])
    found = spans_of(spark, rows)
    assert set(found) == set(range(30))
    assert all(len(x) == 1 and x[0][2] == i - i % 3 and x[0][1] - x[0][0] >= 57 for i, x in found.items())


def test_every_occurrence_within_a_document_is_found(spark):
    rng = random.Random(13)
    rows = []
    for _ in range(12):
        passage = sentence(rng, 60)
        rows.append([*sentence(rng, 70), *passage, *sentence(rng, 150), *passage, *sentence(rng, 70)])
        rows.append([*sentence(rng, 80), *passage, *sentence(rng, 80)])
    found = spans_of(spark, [*rows, sentence(rng, 90) * 3])
    assert {i: len(x) for i, x in found.items()} == {i: 2 - i % 2 for i in range(24)}


def test_places_of_a_frequent_key_are_all_compared():
    """More places than are compared pair by pair: groups of equal surroundings among many that differ."""
    rng = np.random.default_rng(14)
    around = rng.integers(1, 65536, (300, 2 * passages.PASSAGE)).astype("<u2")
    around[100:140], around[[50, 299]] = around[100], around[50]
    one, two, _ = passages._compare_blocks(np.array([0, 300]), np.arange(300), around)
    assert {*one, *two} == {50, 299, *range(100, 140)}


def test_mix_meets_targets(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    rows = mixing.plan_mix(docs, mixing.word_count(F.col("text")), mixing.MixTargets()).select("source", "mixed.*").collect()
    taken, total = Counter(), Counter()
    for r in rows:
        taken[r.source] += r.taken
        total[r.source] += r["size"]
        assert r.taken in (0, r["size"], 2 * r["size"])
    targets = {r.source: r.target for r in rows}
    largest = {s: max(r["size"] for r in rows if r.source == s) for s in targets}
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 and targets[s] <= 2 * total[s] + 1e-6 for s in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(total.values())) < 1e-3
    mixed = mixing.repeat_documents(docs, mixing.MixTargets())
    assert mixed.columns == docs.columns
    whole, words = {(i, text) for i, text, *_ in texts}, Counter()
    for r in mixed.collect():
        assert (r.doc_id, r.text) in whole
        words[r.source] += len(re.findall(r"[^ \t-\r]+", r.text))
    assert words == +taken  # the corpus holds what the plan says
    assert mixing.repeat_documents(docs.limit(0), mixing.MixTargets()).count() == 0


def test_huffman_round_trip():
    rng = np.random.default_rng(5)
    for counts in ([0, 5], [1, 1], rng.zipf(1.3, 5000) % 10**9, 2 ** np.arange(40)):
        counts = np.array(counts, np.int64)
        lengths = huffman.code_lengths(counts)
        assert lengths.max() <= huffman.MAX_BITS and (2.0 ** -lengths[counts > 0].astype(float)).sum() <= 1
        ids = rng.choice(np.flatnonzero(counts), 1001).astype(np.uint32)
        for part in (ids, ids[:1], ids[:128], ids[:0]):
            data, checkpoints = huffman.Encoder(lengths)(part)
            assert (huffman.Decoder(lengths)(data, checkpoints, len(part)) == part).all()


@needs_tokenizers
def test_token_files_hold_the_tokenizers_ids(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    rows = [*texts, (1000, "It's a.b, <|endoftext|> é.   D'RE...", "s", "x")]
    folder = token_files.write_token_files(spark.createDataFrame(rows, DOCS), path, 2)
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for i, text, *_ in rows:
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(found[i].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_length_histogram(spark):
    lengths = [0, 3, 3, 10, 500]
    found = token_counts.length_histogram(spark.createDataFrame([(x,) for x in lengths], "length long")).collect()
    assert {r.length: r.tokens_truncated for r in found} == {c: sum(min(x, c) for x in lengths) for c in set(lengths)}
    assert {r.length: r.documents_over for r in found} == {c: sum(x > c for x in lengths) for c in set(lengths)}


def test_url_rules(spark):
    rules = url_rules.rule_table(spark, [("org", "/", "allow"), ("a.org", "/x", "block"), ("b.org", "/x", "allow")])
    urls = {
        "http://A.org/xy?q": ("a.org/x", "block"), "https://m.a.org/y": ("org/", "allow"), "http://ba.org/x": ("org/", "allow"),
        "http://a.org": (None, "allow"), "a.org/x": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] * 2, "page_id int, url string, key string")
    found = url_rules.judge_urls(pages, rules).select("url", "judged.*").collect()
    assert len(found) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.url] for r in found)


def test_ratings_generalise(spark):
    """Three grades by how many bad words a text has; half of the rows are held out."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        grade = i % 3
        words = sentence(rng, 60) + ["vile", "nasty", "awful", "rotten"][: 2 * grade]
        rng.shuffle(words)
        rows.append((i, " ".join(words), "s", "x", grade))
    rows += [(9000, None, "s", "x", None), (9001, "", "s", "x", None)]
    table = spark.createDataFrame(rows, DOCS + ", grade int")
    docs, ratings = table.drop("grade"), table.where("doc_id % 2 = 0").select("doc_id", "grade")
    held_out = {r[0]: r[4] for r in rows if r[0] % 2 and r[4] is not None}
    rated = {r.doc_id: r.rated for r in toxicity.rate_toxicity(docs, ratings).collect()}
    assert np.mean([round(rated[i].severity) == g for i, g in held_out.items()]) > 0.95
    kept = {r.doc_id: r.rated.keep for r in quality.rate_quality(docs, ratings).collect()}
    assert np.mean([kept[i] == (g > 0) for i, g in held_out.items()]) > 0.95 and not kept[9000] and not kept[9001]
    unrated = quality.rate_quality(docs, ratings.limit(0)).where("rated.keep").count()
    assert unrated == 600


def test_neighbours_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:760] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(np.float64)
    exact /= np.sqrt((exact**2).sum(axis=1, keepdims=True))
    hits = 0
    for i in range(0, 1500, 50):
        scores = exact @ exact[i]
        scores[i] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores.round(12)))[:5]) & set(found[i]))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert found[700] == [701, 702, 703, 704, 705]
