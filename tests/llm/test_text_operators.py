"""Text operators against brute force on small made-up rows, odd ones included."""

import base64
import os
import random
import re

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, language_id, language_model, lines, quality, secrets, simhash, substrings, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, key string, verdict int, owner string"
SYLLABLES = "ra to mi sel ko ban du fir ge lom pa vex".split()


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    shared = prose(99, 60)
    near = prose(1, 400)
    return {
        1: " ".join(near), 2: " ".join(near), 3: " ".join([*near[:200], "changed", *near[201:]]),
        4: " ".join(prose(2, 30) + shared + prose(3, 30)), 5: " ".join(prose(4, 9) + shared + shared),
        6: None, 7: "", 8: " \n\t ", 9: "one\n\none\r\nOne", 10: "word " * 3000, 11: "x" * 5000, 12: "Ünï Straße\x1c « 123² »",
    }


def table(spark, texts):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", None, "k", 0, "o") for i, t in texts.items()], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_substring_dedup_is_exact(spark, texts):
    first = {}
    for i, text in texts.items():
        w = words(text)
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), i)
    got = {r.doc_id: r for r in substrings.without_repeats(table(spark, texts)).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        w = words(text)
        gone = {p for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < i for p in range(at, at + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for p, x in enumerate(w) if p not in gone)
        assert sum(s.last - s.first + 1 for s in got[i].spans) == len(gone)


@pytest.mark.parametrize("max_bits", [3, 4])
def test_crowded_fingerprints_keep_every_link(spark, max_bits):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    prints = {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for _ in range(60)} | {rng.getrandbits(63) for _ in range(20)}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    pairs = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}

    def groups(links):
        root = {p: p for p in prints}
        for a, b in links:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    for crowd in (2, 1000):
        links = {(r.src, r.dst) for r in simhash.fingerprint_links(df, max_bits, crowd).collect()}
        assert all((a ^ b).bit_count() <= max_bits for a, b in links)
        assert groups(links) == groups(pairs)


def test_near_duplicates(spark, texts):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table(spark, texts), 4, 4).collect()}
    assert got.keys() == texts.keys()
    assert got[2] == got[3] == 1 and got[4] == 4
    assert got[6] == got[7] == got[8] == 6  # no words: fingerprint 0
    kept = simhash.without_near_duplicates(table(spark, texts), 4, 4)
    assert kept.columns == table(spark, texts).columns and {1, 4, 6} <= {r.doc_id for r in kept.collect()}


def test_similar_lines_keep_one(spark):
    line = " ".join(prose(8, 30))
    documents = spark.createDataFrame(
        [(1, line + "\n\nshort", "a"), (2, line.upper() + "\nother " + " ".join(prose(9, 20)), "b"), (3, line + " more", "c"), (4, None, "d"), (5, "", "e")],
        "doc_id long, text string, gone string")
    kept = {r.doc_id: r for r in lines.without_repeated_lines(documents).collect()}
    assert kept[1].text == line + "\n\nshort" and kept[1].gone == "a"
    assert kept[2].text.startswith("other ") and kept[3].text == "" and kept[4].text is None and kept[5].text == ""


def test_short_similar_lines_meet_in_a_class(spark):
    rng = random.Random(6)

    def shingles(line):
        return {line[i : i + 5] for i in range(len(line) - 4)}

    texts = ["subscribe", "subscribe!"]
    for n in range(1500):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8 + n % 53))
        texts += [line, line + "".join(rng.choices("0123456789", k=1 + n % 4))]
    similar = [i for i in range(0, len(texts), 2)
               if 5 * len(shingles(texts[i]) & shingles(texts[i + 1])) >= 4 * len(shingles(texts[i]) | shingles(texts[i + 1]))]
    first = {r.doc_id: r.first_doc_id for r in lines.line_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    found = [i for i in similar if first[i + 1] == i]
    assert len(similar) > 1000 and len(found) >= 0.99 * len(similar) and first[1] == 0
    assert all(first[i + 1] == i + 1 for i in range(0, len(texts), 2) if i not in set(similar))


def test_bands_are_dealt_over_more_groups_than_partitions(spark):
    """A task holds a whole group, so there are several per shuffle partition."""
    texts = [" ".join(prose(i // 2, 30)) + "!" * (i % 2) for i in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shared = lines._banded(lines.document_lines(documents)).selectExpr("bucket >> 32 AS part").distinct().count()
    assert shared > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_quality_rules(spark, texts):
    clean = {100 + i: " ".join(prose(50 + i, 80)) for i in range(120)}
    junk = {500: " ".join(w + "$$$" for w in prose(7, 80))}
    verdicts = {r.doc_id: r.verdict_ for r in quality.judged(table(spark, texts | clean | junk), "verdict_").collect()}
    assert all(verdicts[i].kept for i in clean) and not verdicts[500].kept and not verdicts[500].base_failed
    assert verdicts[6].base_failed and verdicts[10].base_failed and verdicts[9].n_dup_lines == 0
    assert quality.well_formed(table(spark, clean)).columns == table(spark, clean).columns


def test_text_steps_need_one_python_worker_per_task(spark, monkeypatch, capsys):
    """Each further Python step of a task has a worker of its own, with its own memory."""
    measured = table(spark, {1: "a b"}).select(quality.measured(F.col("text")).alias("m")).where("m.n_words > 1").select("m.*")
    monkeypatch.setattr(lines, "joined_forests", lambda links: links)
    links = lines.similar_lines(lines.document_lines(table(spark, {1: "one line\none line!"})))
    capsys.readouterr()
    for rows, step in ((measured, "ArrowEvalPython"), (links, "InArrow")):
        rows.explain()
        assert capsys.readouterr().out.count(step) == 1


def test_benchmark_items_are_found(spark):
    item, other = prose(20, 40), prose(21, 25)
    edited = [*item[:20], "new", *item[21:]]
    documents = table(spark, {
        1: " ".join(prose(22, 50) + item + prose(23, 50)), 2: ", ".join(w.upper() for w in item), 3: " ".join(prose(24, 300)),
        4: " ".join(prose(25, 20) + other), 5: None, 6: "", 7: " ".join(prose(26, 9) + edited)})
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(documents, benchmark, similarity=0.7).collect()}
    assert found.keys() == {(1, 1), (2, 1), (4, 2), (7, 1)}
    assert found[1, 1].similarity == 1 and found[1, 1].first_word == 50 and found[1, 1].n_words == 40
    assert {r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()} == {3, 5, 6, 7}


def test_texts_shorter_than_their_benchmark_item(spark):
    item = prose(27, 40)
    documents = table(spark, {1: " ".join(item[:-2]), 2: " ".join(item[1:]), 3: " ".join(item[:20]), 4: " ".join(item[:33]), 5: " ".join(item[:32])})
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.similarity, r.first_word, r.n_words) for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert found == {1: (34 / 36, 0, 38), 2: (35 / 36, 0, 39), 4: (29 / 36, 0, 33)}


def test_items_with_a_changed_word_are_found(spark):
    items = {i: prose(1000 + i, 49) for i in range(1500)}
    documents = table(spark, {i: " ".join([*item[:20], "changed", *item[21:]]) for i, item in items.items()})
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert found == {(i, i): 0.8 for i in items}


@pytest.fixture(scope="module")
def ranks():
    return bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def test_pieces_are_the_matches_of_the_split_pattern():
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "é", "7", "½", "!", "世", "😀", "\x1c", "\x85"]
    choose = random.Random(5)
    texts = [None, "", *("".join(choose.choices(parts, k=n % 12)) for n in range(20_000))]
    pieces, first = bpe.split_pieces(pa.array(texts))
    found = [piece.decode() for piece in pieces.to_pylist()]
    matches = regex.compile(bpe.SPLIT_PATTERN).findall
    assert [found[a:b] for a, b in zip(first, first[1:])] == [matches(text or "") for text in texts]


def test_bpe_equals_the_library_and_round_trips(spark, texts, ranks, reference):
    rows = bpe.tokenized(table(spark, texts), ranks).select("doc_id", "ids", bpe.decoded(bpe.F.col("ids"), ranks).alias("back")).collect()
    for r in rows:
        assert r.ids == reference.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")


def test_counts_follow_edits(spark, texts, ranks, reference):
    rng = random.Random(4)
    edits = []
    for i, text in texts.items():
        at = rng.randint(0, len(text or ""))
        edits.append((i, at, at + rng.randint(0, 9), rng.choice([None, " ", "new words", "\n", "'s"])))
    edits += [(999, 0, 1, "unknown"), (1, None, 2, "no place")]
    changes = spark.createDataFrame(edits, "doc_id long, first int, last int, put string")
    got = token_counts.recounted(token_counts.counted(table(spark, texts), ranks), changes, ranks).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        _, first, last, put = next(e for e in edits if e[0] == r.doc_id)
        after = text[:first] + (put or "") + text[last:]
        assert r.text == after and r.n_before == len(reference.encode_ordinary(text)) and r.n_after == len(reference.encode_ordinary(after))
    assert next(r for r in got if r.doc_id == 10).n_encoded < 2000


def test_language_model_beats_word_frequencies(spark, texts):
    pattern = {100 + i: " ".join(("ra", "to", "mi", "sel")[j % 4] for j in range(i, i + 40)) for i in range(60)}
    got = {r.doc_id: r for r in language_model.scored(table(spark, texts | pattern), "doc_id % 10 != 0").collect()}
    assert got.keys() == (texts | pattern).keys() and got[6].n_tokens == got[7].n_tokens == 1
    held_out = [got[i] for i in pattern if i % 10 == 0]
    assert all(r.score > r.base_score and r.n_known == 41 for r in held_out)


def test_language_is_predicted(spark):
    sentences = {"en": "the house and the garden of this town", "de": "das haus und der garten dieser stadt",
                 "fr": "la maison et le jardin de cette ville", "es": "la casa y el jardín de esta ciudad"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(sentences[lang].split(), k=12)), lang) for i, lang in enumerate(list(sentences) * 30)]
    labelled = spark.createDataFrame(rows[:80] + [(900, None, "en"), (901, "text", None)], "doc_id long, text string, lang string")
    documents = spark.createDataFrame(rows[80:] + [(902, None, "en"), (903, "12 !", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identified(documents, labelled).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[80:])
    assert got[902].lang_pred == got[903].lang_pred == "und"


def test_secrets_are_told_from_other_codes(spark):
    # All keys and numbers are made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(80):
        key, number = f"{rng.getrandbits(160):040x}", f"{rng.randrange(10**16):016d}"
        rows.append((i, f'set token = "{key}" and order {number} now', f"src/app{i}.py"))
    documents = spark.createDataFrame([*rows, (100, None, None), (101, "", "x")], "doc_id long, text string, source string")
    found = secrets.candidates(documents)
    assert found.count() == 160
    labelled = found.where("doc_id < 40").withColumn("is_secret", secrets.F.length("candidate") == 40)
    got = secrets.secret_findings(documents, labelled).where("doc_id >= 40").collect()
    assert len(got) == 80 and all(r.is_secret == (len(r.candidate) == 40) for r in got)
    assert {r.is_secret for r in secrets.secret_findings(documents, labelled.limit(0)).collect()} == {None}


def test_secrets_right_after_an_equals_sign(spark):
    # All keys are made up for the test.
    values = {
        1: ("API_KEY=", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c", ""), 2: ("get url?token=", "abcd1234efgh5678ijkl", "&page=2"),
        3: ("export AWS_SECRET_ACCESS_KEY=", "wJalr7XUtnFEMI/K7MDENG/bPxRfiCYmadeupKEY", "\n"),
        4: ("key: ", "bWFkZSB1cCBmb3IgdGhlIHRlc3Q1", "=="), 5: ("KEY=", "bWFkZSB1cCBmb3IgdGhlIHRlc3Q1", "=\nNEXT=1")}
    rows = [(i, "".join(parts), "app.env") for i, parts in values.items()] + [(6, "A_LONG_VARIABLE_NAME=1", "app.env")]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, (r.before, r.candidate, r.after)) for r in found) == sorted(values.items())


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substrings.without_repeats(none), simhash.near_duplicate_groups(none), lines.line_classes(none), quality.well_formed(none),
        decontamination.benchmark_matches(none, items), bpe.tokenized(none, ranks), token_counts.counted(none, ranks),
        language_id.identified(none, none), language_model.scored(none, "true"),
    ):
        assert result.count() == 0
