"""Language scores, conversation repair and whitening on small made-up rows, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contentlens.llm import suffix_tree, whitening
from contentlens.llm.conversation_repair import repair
from contentlens.llm.edit_tables import EditTables


def plain_scores(rows, held, options):
    """Base and tree scores of every text, with the whole tree in dictionaries."""
    texts = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for _, t in rows]
    count, next_to = Counter(), defaultdict(int)
    for words, out in zip(texts, held):
        for i in range(len(words)):
            for size in range(min(i, options.depth) + 1):
                count[tuple(words[i - size : i + 1])] += not out
    total, distinct = sum(n for k, n in count.items() if len(k) == 1), sum(n > 0 for k, n in count.items() if len(k) == 1)

    def chance(context, word, less=0):
        if not context:
            return max(count[(word,)], 1) / (total + distinct) if less else (count[(word,)] + 1) / (total + distinct + 1)
        seen, here = max(count[context] - less, 0), max(count[(*context, word)] - less, 0)
        return (here + options.weight * chance(context[1:], word, less)) / (seen + options.weight)

    for words, out in zip(texts, held):
        for i in range(0 if not out else len(words), len(words)):
            for size in range(1, min(i, options.depth) + 1):
                context = tuple(words[i - size : i])
                next_to[context] += math.log(chance(context, words[i], 1) / chance(context[1:], words[i], 1))
    for words in texts:
        base = score = 0
        for i, word in enumerate(words):
            contexts = [tuple(words[i - n : i]) for n in range(min(i, options.depth) + 1)]
            state = [c for c in contexts if not c or next_to[c] >= options.least_gain][-1]
            base, score = base + math.log10(chance((), word)), score + math.log10(chance(state, word))
        yield len(words), sum(count[(w,)] > 0 for w in words), total, base, score


@pytest.mark.parametrize("block_words", [40, 1_000_000])
def test_language_scores_equal_a_plain_tree(spark, block_words):
    rng = random.Random(5)
    phrases = [" ".join(rng.choices("abcdefgh", k=6)) for _ in range(5)]
    texts = [None, "", "  \n", "A b", *(" ".join(rng.choices([*phrases, "x", "Y é", "\tz"], k=rng.randint(1, 12))) for _ in range(60))]
    texts.append(" ".join(rng.choices(phrases, k=400)))
    rows = list(enumerate(texts))
    options = suffix_tree.TreeOptions(depth=3, weight=2.0, least_gain=1.0, block_words=block_words)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    got = {int(r[0]): r[1:] for r in suffix_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") % 7 == 2, options).collect()}
    for (i, _), want in zip(rows, plain_scores(rows, [i % 7 == 2 for i, _ in rows], options)):
        assert got[i] == pytest.approx(want, rel=1e-9)
    assert suffix_tree.score_texts(docs.limit(0), "doc_id", "text", F.lit(False)).count() == 0


def test_repeated_and_unnamed_texts_are_scored_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    got = suffix_tree.score_texts(docs, "doc_id", "text", F.lit(None).cast("boolean")).collect()
    assert Counter(r.id for r in got) == {"1": 2, None: 1} and {r.train_tokens for r in got} == {8}


def test_edits_are_cheapest_and_first_in_the_alphabet():
    tables, rng = EditTables(), random.Random(3)

    def search(kinds):
        found = []

        def go(i, roles, audit, cost, inserted):
            if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
            if inserted < 3:
                for role in "ua":
                    go(i, roles + role, audit + "I", cost + 3, inserted + 1)
            if i < len(kinds):
                go(i + 1, roles, audit + "D", cost + 4, inserted)
                if kinds[i] not in "0123":
                    extra = 3 * kinds[i].isupper()
                    go(i + 1, roles + kinds[i].lower(), audit + "K", cost + extra, inserted)
                    for role in "ua":
                        go(i + 1, roles + role, audit + "R", cost + 3 + extra, inserted)

        go(0, "", "", 0, 0)
        return min(found)

    for _ in range(120):
        kinds = "".join(rng.choices("suaoSUAO0123uaua", k=rng.randint(0, 5)))
        cost, edits = tables.repair(kinds.encode())
        assert (cost, "".join(e[::2] for e in edits)) == search(kinds)


def test_conversations_are_repaired(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And now?"),
        (2, None, None, None), (3, 0, "assistant", "Yes."), (None, 0, "user", "Lost."),
        *((4, i, "ua"[i % 2] + "x", f"Line {i}.") for i in range(300)),
    ]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    summary, turns = repair(messages)
    got = {r.conv_id: r for r in summary.collect()}
    assert tuple(got[1]) == (1, 2, 0, 1, 0, 1, 7, "KKDKI")
    assert tuple(got[2]) == (2, 0, 1, 0, 0, 0, 4, "D")
    assert (got[3].cost, got[3].audit) == (3, "IK") and got[4].audit == "K" * 300 and set(got) == {1, 2, 3, 4}
    first = [(r.role, r.text) for r in turns.where("conv_id = 1").orderBy("part", "place", "step").collect()]
    assert first == [("user", "Hello."), ("assistant", "Hi!"), ("user", "And now?"), ("assistant", "")]
    assert all(df.count() == 0 for df in repair(messages.limit(0)))


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    values = np.round(rng.standard_normal((200, 6)) * [9, 7, 5, 3, 2, 0] * 100) / 8
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*((i % 150, v) for i, v in enumerate(values.tolist())), *odd], "vec_id long, v array<double>")
    vector = whitening.whole_numbers(F.col("v"), 8, 1_000_000)
    rows = whitening.whiten(table, "vec_id", vector, components=6, together=2).collect()
    whole = np.floor(values * 8) + 1_000_000
    centred = whole - whole.sum(axis=0) / 200
    variance, directions = np.linalg.eigh(centred.T @ centred / 200)
    variance, directions = variance[:0:-1], directions[:, :0:-1]  # one entry never varies
    assert len(rows) == 1000 and {r.n for r in rows} == {200} and rows[0].identity_error < 1e-9
    got = sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in rows)
    want = np.abs(centred @ directions / np.sqrt(variance))
    assert got == sorted((i % 150, c + 1, round(float(want[i, c]), 6)) for i in range(200) for c in range(5))
    assert {r.component: r.explained for r in rows} == pytest.approx(dict(enumerate(variance / variance.sum(), 1)))
    sums = [int(s) for s in whole.sum(axis=0)]
    exact = Counter(sum((200 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in whole for _ in range(5))
    assert Counter(r.deviation for r in rows) == exact


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], "vec_id long, v array<long>")
    assert whitening.whiten(table, "vec_id", F.col("v")).count() == 0
    assert whitening.whiten(table.limit(0), "vec_id", F.col("v")).count() == 0
