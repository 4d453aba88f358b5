"""Language of a text in two steps: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.packing import unpacked

#: Closely related languages by ISO code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne or pa ur",
    "turkic": "az kk ky tr tt uz",
    "finnic": "et fi",
    "semitic": "am ar he mt",
}
FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

BINS = 4096
UNKNOWN = "und"

LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def profiles(texts: pa.Array) -> np.ndarray:
    """A row per text: square roots of the shares of its two- and three-byte sequences, hashed to BINS columns.

    Letters count in lower case, and everything else as a blank. Rows have length 1, or 0 without letters.
    """
    data, offsets = W.text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    size = len(offsets) - 1
    codes = np.where(LETTERS[data], data, 32).astype(np.uint64)
    text = np.repeat(np.arange(size), np.diff(offsets))
    counts = np.zeros(size * BINS)
    for n in (2, 3):
        if len(codes) < n:
            continue
        gram = sum(codes[i : len(codes) - n + 1 + i] << np.uint64(8 * i) for i in range(n))
        whole = (text[n - 1 :] == text[: len(text) - n + 1]) & (gram != np.uint64(int.from_bytes(b" " * n)))
        bins = W.mixed(gram[whole] + np.uint64(n << 32)) % np.uint64(BINS)
        counts += np.bincount(text[: len(text) - n + 1][whole] * BINS + bins.astype(np.int64), minlength=size * BINS)
    counts = counts.reshape(size, BINS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1, by dual coordinate descent; the last is the bias."""
    x = np.hstack((x, np.ones((len(x), 1))))
    norms = (x**2).sum(axis=1)
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (weights @ x[i]) - 1) / norms[i], 0), cost)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


def duels(languages: list[str]) -> list[tuple[str, str, str]]:
    """All models to fit: the group they decide in (empty for the families), and the two labels that compete."""
    members: dict[str, list[str]] = {}
    for language in sorted(languages):
        members.setdefault(FAMILY.get(language, language), []).append(language)
    groups = {"": sorted(members)} | members
    return [(group, a, b) for group, labels in groups.items() for a, b in combinations(labels, 2)]


def fit(labelled: DataFrame, per_language: int = 500) -> tuple[list[str], dict[tuple[str, str, str], np.ndarray]]:
    """Languages of the labelled texts (text, lang), and the weights of every duel.

    Each duel is fitted in a task of its own, on about per_language different
    texts of every language, picked by a hash of the text; copies count once.
    """
    different = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    sizes = {row["lang"]: max(row["n"], 1) for row in different.collect()}
    languages = sorted(sizes)
    models = duels(languages)
    if not models:
        return languages, {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    sample = picked.dropDuplicates(["text", "lang"])  # copies are picked together, and teach nothing more than one

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.slices(batch):
                x = profiles(piece.column("text")).astype(np.float32)
                langs = piece.column("lang").to_pylist()
                for model, (group, a, b) in enumerate(models):
                    label = [FAMILY.get(lang, lang) if group == "" else lang for lang in langs]
                    own = [i for i, name in enumerate(label) if name in (a, b)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([model] * len(own), pa.int32()), pa.array([1 if label[i] == a else -1 for i in own], pa.int32()),
                         pa.array([x[i].tobytes() for i in own], pa.binary())], ["model", "side", "profile"])

    def one(rows: pa.Table) -> pa.Table:
        x = unpacked(rows, "profile", np.float32).reshape(-1, BINS).astype(np.float64)
        order = np.lexsort((*x[:, :8].T, x.sum(axis=1)))  # the same model whatever order the rows arrive in
        weights = fit_svm(x[order], rows.column("side").to_numpy()[order])
        return pa.table({"model": rows.column("model")[:1], "weights": pa.array([weights.tobytes()], pa.binary())})

    fitted = sample.mapInArrow(rows, "model int, side int, profile binary").groupBy("model").applyInArrow(
        one, "model int, weights binary").collect()
    return languages, {models[row["model"]]: np.frombuffer(row["weights"]) for row in fitted}


def winners(x: np.ndarray, labels: list[str], group: str, models: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each row the label that does best in the duels of a group, and its confidence from 0 to 1."""
    points, least = np.zeros((len(x), len(labels))), np.full((len(x), len(labels)), np.inf)
    for i, j in combinations(range(len(labels)), 2):
        weights = models.get((group, labels[i], labels[j]))
        margin = np.zeros(len(x)) if weights is None else x @ weights[:-1] + weights[-1]
        for place, side in ((i, margin), (j, -margin)):
            points[:, place] += np.clip(side, -1, 1)
            least[:, place] = np.minimum(least[:, place], side)
    best = points.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * np.clip(least[np.arange(len(x)), best], -50, 50)))


def identified(documents: DataFrame, labelled: DataFrame, per_language: int = 500) -> DataFrame:
    """doc_id, lang_pred and score of every document, learnt from the labelled texts.

    documents: doc_id and text; labelled: text and lang, of which rows without
    either are ignored; other columns are not used. One-versus-one linear
    support vector machines choose among the language families and then among
    the languages of the family. score, from 0 to 1, is the product of both
    confidences; of equally good labels the first by name wins. Copies of a text
    teach as much as one. A null text or one without any letter is ``und`` with score 0,
    and so is every text if nothing was learnt.
    """
    languages, models = fit(labelled.select("text", "lang").dropna(), per_language)
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(FAMILY.get(language, language), []).append(language)
    families = sorted(members)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.slices(batch, size=W.SLICE_BYTES // 2):
                texts = piece.column("text")
                names = np.full(len(texts), UNKNOWN, object)
                scores = np.zeros(len(texts))
                lettered = np.flatnonzero(pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False))
                if families and len(lettered):
                    x = profiles(texts.take(pa.array(lettered)))
                    family, sure = winners(x, families, "", models)
                    for number, name in enumerate(families):
                        rows = np.flatnonzero(family == number)
                        language, surer = winners(x[rows], members[name], name, models)
                        names[lettered[rows]] = np.array(members[name], object)[language]
                        scores[lettered[rows]] = sure[rows] * surer
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter is held out from learning and marked."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    found = identified(documents, documents.where(f"NOT ({held_out})"))
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score")
