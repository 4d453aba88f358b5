"""Figures of the text operators recomputed text by text, and copies and clashing names in their tables."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.test_text_operators import prose, table, words
from tidewater.llm import bpe, decontamination, language_id, language_model, quality, secrets, simhash


@pytest.fixture(scope="module")
def texts():
    line = " ".join(prose(31, 12))
    return {
        1: None, 2: "", 3: " \n\t", 4: "a b c d e a b c d e", 5: f"{line}\n{line}\n\n{line} #", 6: "Ünï $5 <b>«»</b> 世界\r\nx | y\n", 7: "ab " * 40,
        8: " ".join(prose(32, 300)), 9: "One two", 10: "one TWO", 11: " ".join(prose(32, 300)) + " more",
    }


def test_quality_measures(spark, texts):
    got = {r.doc_id: r.v for r in quality.judged(table(spark, texts), "v").collect()}
    for i, text in texts.items():
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[a : a + 5]) for a in range(len(w) - 4)]
        times = Counter(windows)
        repeated = {p for a, window in enumerate(windows) if times[window] > 1 for p in range(a, a + 5)}
        want = (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality.MEASURES) == want
        assert got[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_fingerprints(spark, texts):
    got = {r.doc_id: r.fingerprint for r in simhash.near_duplicate_groups(table(spark, texts), 4, 4).collect()}
    for i, text in texts.items():
        w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in words(text)]
        shingles = [" ".join(w[a : a + 4]) for a in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i] % 2**64 == want


def test_base_score_of_the_language_model(spark, texts):
    def tokens(text):
        return [w.lower() for w in words(text)]

    for training, learnt in (("doc_id % 2 = 0", [t for i, t in texts.items() if i % 2 == 0]), ("false", [])):
        counts = Counter(w for t in learnt for w in tokens(t)) + Counter({None: len(learnt)})
        n, v = counts.total(), len(counts)
        for r in language_model.scored(table(spark, texts), training).collect():
            every = [*tokens(texts[r.doc_id]), None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(every), sum(counts[w] > 0 for w in every), n)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in every), abs=1e-9)


def test_block_index_finds_all_within_the_radius():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**63, (300, 4), np.uint64)
    flipped = np.unpackbits(items.view(np.uint8), axis=1)
    for row in range(len(flipped)):
        flipped[row, rng.choice(256, 40 + row % 30, replace=False)] ^= 1
    windows = np.concatenate((np.packbits(flipped, axis=1).view(np.uint64), items[:5]))
    apart = np.bitwise_count(windows[:, None] ^ items).sum(axis=2)
    asked, row = decontamination.BlockIndex(items).near(windows)
    assert np.stack((asked, row), axis=1).tolist() == np.argwhere(apart <= decontamination.MAX_BITS).tolist()


def test_short_benchmark_items_match_word_by_word(spark):
    documents = table(spark, {1: "So the answer is Forty-two, indeed", 2: "forty two", 3: "forty and two", 4: "two forty", 5: None, 6: "yes yes", 7: "forty"})
    benchmark = spark.createDataFrame([(1, "forty two"), (2, "Yes!"), (3, "forty  two."), (4, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert got == {(1, 1, 4, 2), (1, 3, 4, 2), (2, 1, 0, 2), (2, 3, 0, 2), (6, 2, 0, 1)}


def test_languages_learnt_from_copies(spark):
    sentences = {"en": "the house and the garden of this town", "de": "das haus und der garten dieser stadt", "fr": "la maison et le jardin de cette ville"}
    labelled = spark.range(60_000).selectExpr("id % 3 AS n").join(
        spark.createDataFrame([(n, t, lang) for n, (lang, t) in enumerate(sentences.items())], "n long, text string, lang string"), "n")
    documents = spark.createDataFrame(list(enumerate(sentences.values())), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identified(documents, labelled).collect()}
    assert [got[i] for i in range(3)] == list(sentences)


def test_secrets_learnt_from_copies(spark):
    # All keys and numbers are made up for the test.
    rng = random.Random(12)
    documents = spark.createDataFrame(
        [(1, f'token = "{rng.getrandbits(160):040x}" now', "a.py"), (2, f"order {rng.randrange(10**15, 10**16)} now", "b.py")], "doc_id long, text string, source string")
    labelled = secrets.candidates(documents).selectExpr("*", "doc_id = 1 AS is_secret").crossJoin(spark.range(30_000)).drop("id")
    got = {r.doc_id: r for r in secrets.secret_findings(documents, labelled).collect()}
    assert got[1].probability > got[2].probability and got[1].is_secret and not got[2].is_secret


def test_columns_with_the_names_of_helpers(spark, texts):
    documents = table(spark, texts).selectExpr("doc_id", "text", "1 AS first", "2 AS _first", "3 AS ids", "4 AS owner")
    kept = simhash.without_near_duplicates(documents, 4, 4)
    assert kept.columns == documents.columns and kept.count() < len(texts)
    ranks = bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert bpe.tokenized(documents, ranks).columns == [*documents.columns, "ids_"]
