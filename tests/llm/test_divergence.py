"""Distances between sources equal those of a term-by-term computation."""

import random
import re
from collections import Counter, defaultdict

from tidewater.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, source string, text string, value string"


def term_by_term(rows, least, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text, _ in rows:
        group = (lang or "", source or "")
        groups.add(group)
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[group].update(terms)
        documents[group[0]].update(set(terms))
    result = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def prices(*members, kept=kept, lang=lang):
            n = {t: sum(counts[lang, s][t] for s in members) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        def ranked(part, items, group=(lang, source)):
            return [(*group, part, i, v, r + 1) for r, (v, i) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode())))]

        others = sorted(s for l, s in groups if l == lang)
        p, q = prices(source), prices(*others)
        result += ranked("pair", [(sum((p[t] - o[t]) ** 2 // o[t] for t in kept), s) for s in others if s != source for o in [prices(s)]])
        result += ranked("term", [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]])[:top]
    return sorted(result)


def test_equals_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "COUNT_BYTES", 500)
    rnd = random.Random(2)
    # made-up words with capitals, accents, a digit and signs inside
    words = [a + b for a in ("Ka", "lo", "É", "mi9", "x_y", "東") for b in ("ra", "TO", "ß", "-n", " ", "e")]
    rows = [(rnd.choice(["en", "en", "de", None]), rnd.choice(["web", "web", "news", "", None, "Ärzte"]),
             " ".join(words[int(rnd.paretovariate(1)) % len(words)] for _ in range(rnd.randint(0, 60))), "x") for _ in range(120)]
    rows += [rows[0]] * 3 + [("en", "silent", None, None), ("fr", "a", "one time", None), ("fr", "b", "", None), ("en", "web", "ra " * 50_000, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == term_by_term(rows, 3, 5)


def test_wide_matrix_in_column_blocks(spark, monkeypatch):
    rnd = random.Random(6)
    rows = [("en", f"s{i % 7}", " ".join(["ab" * (j + 1) for j in range(12) for _ in range(rnd.randint(0, 9))]), None) for i in range(40)]
    monkeypatch.setattr(divergence, "BLOCK_LEVELS", 3)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == term_by_term(rows, 3, 200)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
