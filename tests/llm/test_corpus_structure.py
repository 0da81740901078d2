"""Repeated passages, conversation prefix trees and source divergence against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import conversation_prefixes, repeated_passages, source_divergence
from tillroll.llm.word_codes import word_codes, word_digests

WORDS = re.compile("[^\x20\x09-\x0d]+")
TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---- repeated passages -----------------------------------------------------------


def repeats(rows, k):
    """For each distinct (id, text): words, removed words and the digest of the rest."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - k + 1):
            window = tuple(words[at : at + k])
            if window in seen:
                gone[at : at + k] = [True] * k
            seen.add(window)
        out[(doc, len(words))] = (sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def passages():
    # made up for the test: few words, so that windows repeat by chance, in and across documents
    dice = random.Random(5)
    texts = [" ".join(dice.choice(["a", "b", "é", "Ab"]) for _ in range(dice.randrange(60))) for _ in range(120)]
    rows = [(k, text) for k, text in enumerate(texts)]
    rows += [(500, texts[3] + " " + texts[4]), (501, "x " * 3000), (502, None), (503, ""), (504, " \n\t "), (None, texts[5] + " end")]
    return rows


@pytest.mark.parametrize("least_words", [1, 5, 20])
def test_repeated_passages(spark, passages, least_words):
    rows = passages + [passages[7]]  # a repeated row gets the result of the first
    schema = "doc_id long, text string, id string, tie string, marks string, spans string"
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], schema)
    found = repeated_passages.without_repeats(docs, least_words=least_words).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_words): (r.n_removed, sha(r.kept_text)) for r in found} == repeats(rows, least_words)
    for r in found:
        assert sum(s["end"] - s["start"] for s in r.spans) == r.n_removed
        assert all(a["end"] < b["start"] for a, b in zip(r.spans, r.spans[1:]))


def test_a_large_cell_is_split_by_a_longer_prefix(spark, passages, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", 50)
    docs = spark.createDataFrame(passages, "doc_id long, text string")
    found = repeated_passages.without_repeats(docs, least_words=5).collect()
    assert {(r.doc_id, r.n_words): (r.n_removed, sha(r.kept_text)) for r in found} == repeats(passages, 5)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_are_told_apart_by_their_bytes():
    import pyarrow as pa

    # two words of 1,024 letters that polynomial hashes modulo 2^64 confuse: a Thue-Morse word and its complement
    bits = np.array([bin(k).count("1") & 1 for k in range(1024)])
    one, other = ("".join("ab"[b] for b in x) for x in (bits, 1 - bits))
    numbers, distinct, _ = word_codes(pa.array([f"{one} {other} {one}"]))
    assert numbers.tolist()[0] == numbers.tolist()[2] != numbers.tolist()[1]
    assert len(set(word_digests(distinct)[numbers].tolist())) == 2


# ---- conversation prefixes ---------------------------------------------------------


def tree(conversations: dict):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORDS.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            len(children[node]),
            leaves[node],
            saved[node],
            sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))),
        )
        for node, convs in members.items()
    }


@pytest.mark.parametrize("most_bits", [27, 6, 3])  # a small sketch takes single prefixes for shared ones
def test_prefix_tree(spark, most_bits):
    dice = random.Random(7)
    # chat turns made up for the test
    turn = lambda: (dice.choice(["user", "assistant"]), dice.choice(["hi", "yes or no", "", "tell me more"]))
    conversations = {k: [turn() for _ in range(dice.randrange(6))] for k in range(1, 200)}
    conversations |= {k: [("user", "same for all"), ("assistant", "ok then")] for k in range(3000, 4500)}
    conversations[200] = [("user", f"turn {k}") for k in range(400)]
    rows = [
        (conv, at if at else None, role, text or None, "x")
        for conv, turns in conversations.items()
        for at, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string")
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = [tuple(r) for r in conversation_prefixes.prefix_tree(turns, everyone, most_bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == tree(conversations)


def test_prefix_tree_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_prefixes.prefix_tree(turns).count() == 0


# ---- source divergence -----------------------------------------------------------------


def divergence(rows, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = TERMS.findall((text or "").translate(LOWER))
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def prices(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (size + len(kept)) for t in kept}

        own = {s: prices(counts[lang, s]) for s in names}
        usual = prices(sum((counts[lang, s] for s in names), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-apart(own[s][t], usual[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_joint_divergences_in_small_blocks(monkeypatch):
    for name, value in (("BLOCK_TERMS", 7), ("BLOCK_LEVELS", 5), ("SLAB_SOURCES", 2)):
        monkeypatch.setattr(source_divergence, name, value)
    dice = np.random.default_rng(1)
    absent = np.array([3, 5, 2, 9, 4])
    prices = np.where(dice.random((40, 5)) < 0.5, dice.integers(10, 20, (40, 5)), absent)
    prices[:, 0] = 50  # every term occurs somewhere
    terms, sources = np.nonzero(prices != absent)
    sums = np.vstack([s for _, s in source_divergence.joint_divergences(absent, terms, sources, prices[terms, sources])])
    for a in range(5):
        for b in range(5):
            assert sums[a, b] == sum((p - q) ** 2 // q for p, q in zip(prices[:, a].tolist(), prices[:, b].tolist()))


def test_source_divergence(spark):
    dice = random.Random(3)
    letters = ["Wort", "wort", "über", "a1b", "x-y", "Ünder", "zz", "c'est", *[f"t{chr(97 + k)}" for k in range(26)]]
    rows = [
        (
            dice.choice(["en", "de", None]),
            dice.choice(["s1", "s2", "s3", "", None]),
            " ".join(dice.choice(letters[: dice.randrange(1, len(letters))]) for _ in range(dice.randrange(40))),
        )
        for _ in range(150)
    ]
    rows += [("fr", "only", "trois"), ("it", "a", "uno"), ("it", "b", None), ("en", "wordless", " 12 "), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    found = [tuple(r) for r in source_divergence.source_divergence(docs, top_terms=5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == divergence(rows, 5)


def test_source_divergence_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(docs).count() == 0
