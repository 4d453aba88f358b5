"""Credentials left in texts: a broad pattern finds candidates, and a random forest removes false positives."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize

#: A run of 16 or more key characters with a digit among them. It may follow a "=", as in KEY=value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"

#: Words near a credential, words near other long codes, and paths of made-up values.
CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|auth|credential|private|bearer"
OTHER_WORDS = "commit|sha|md5|hash|checksum|uuid|order|phone|card|account|invoice|isbn|version"
SAMPLE_PATHS = "test|example|sample|mock|fixture|doc|demo"

CONTEXT = 40

#: A part of a candidate is a dictionary word if this many words of the texts equal it.
LEAST_WORDS = 5

#: A label with fewer different findings than this is taken whole to train the forest.
LEAST_OF_LABEL = 1000


def candidates(documents: DataFrame) -> DataFrame:
    """doc_id, path, place (from 0), candidate, and the text before and after it, of every candidate."""
    found = documents.select(
        F.col("doc_id").cast("long"), F.col("source").alias("path"), F.split("text", CANDIDATE).alias("gaps"),
        F.posexplode(F.regexp_extract_all("text", F.lit(CANDIDATE), 0)).alias("place", "candidate"))
    # Gap n ends where candidate n starts.
    return found.select(
        "doc_id", "path", "place", "candidate",
        F.right(F.get("gaps", F.col("place")), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("gaps", F.col("place") + 1), F.lit(CONTEXT)).alias("after"))


def word_parts(candidate: Column) -> Column:
    """Letter runs of three or more in lower case, parted at inner capitals too."""
    return F.transform(F.regexp_extract_all(candidate, F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), 0), F.lower)


def dictionary(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Those parts of candidates that the texts use as words (column word)."""
    parts = found.select(F.explode(word_parts(F.col("candidate"))).alias("word")).distinct()
    words = documents.select(F.explode(F.split("text", r"[\s\p{Punct}]+")).alias("word")).select(F.lower("word").alias("word"))
    used = words.join(materialize(parts), "word", "left_semi").groupBy("word").count()
    return used.where(F.col("count") >= LEAST_WORDS).select("word")


def with_features(found: DataFrame, known: DataFrame) -> tuple[DataFrame, list[str]]:
    """The findings with their features, and the features' names. known: dictionary words."""
    size = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    def says(column: str, pattern: str) -> Column:
        return F.coalesce(F.lower(column).rlike(pattern).cast("double"), F.lit(0.0))

    features = {
        "length": size.cast("double"),
        "digit_share": share("[0-9]"),
        "letter_digit_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "vowel_changes": share("(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])"),
        "sign_share": share("[+/_=-]"),
        "sample_path": says("path", SAMPLE_PATHS),
        "credential_word": says("before", CREDENTIAL_WORDS),
        "other_word": says("before", OTHER_WORDS),
        "assigned": says("before", "[=:]\\s*[\"']?$"),
        "quoted": says("before", "[\"']$") * says("after", "^[\"']"),
    }
    parts = found.select("candidate").distinct().select("candidate", F.explode(word_parts(F.col("candidate"))).alias("word"))
    coverage = parts.join(known, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("in_words"))
    rows = found.join(coverage, "candidate", "left").withColumns(features)
    return rows.withColumn("dictionary_share", F.coalesce(F.col("in_words") / size, F.lit(0.0))).drop("in_words"), [*features, "dictionary_share"]


def secret_findings(documents: DataFrame, labelled: DataFrame, trees: int = 30, depth: int = 6, sample: int = 20_000) -> DataFrame:
    """All candidates in the documents, with the probability that each is a real credential.

    documents: doc_id, text and source (the path). labelled: findings that were
    reviewed, with candidate, before, after, path and is_secret; about
    ``sample`` different ones, picked by a hash, train the forest, and rows
    without a label are ignored. Copies count once, and a rare label gives at
    least LEAST_OF_LABEL findings if it has them. It looks at a candidate's length, its changes between
    kinds of characters, the share that dictionary words cover, its path and
    the words next to it. If all labels agree, so does every probability;
    without labels it is null. Null and empty texts have no candidates; copies
    of a document are scored alike.
    Returns doc_id, place (number of the candidate in its text, from 0),
    candidate, before, after, probability and is_secret (0.5 or more).
    """
    found = materialize(candidates(documents))
    labelled = labelled.where("is_secret IS NOT NULL AND candidate IS NOT NULL")
    mark = F.xxhash64("candidate", "before")
    sizes = {row["is_secret"]: max(row["n"], 1) for row in labelled.groupBy("is_secret").agg(F.approx_count_distinct(mark).alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("is_secret") == label, max(sample / sum(sizes.values()), LEAST_OF_LABEL / n)).otherwise(share)
    picked = labelled.where(F.pmod(mark, F.lit(1_000_000)) < 1_000_000 * share)
    picked = materialize(picked.select("candidate", "before", "after", "path", F.col("is_secret").cast("double").alias("label")).distinct())
    labels = [row["label"] for row in picked.select("label").distinct().collect()]
    if len(labels) < 2:
        probability = F.lit(labels[0] if labels else None).cast("double")
        scored = found.withColumn("probability", probability)
    else:
        known = materialize(dictionary(documents, reduce(DataFrame.unionByName, [found.select("candidate"), picked.select("candidate")])))
        rows, features = with_features(picked, known)
        vector = VectorAssembler(inputCols=features, outputCol="features")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(vector.transform(rows))
        forest.setPredictionCol("").setRawPredictionCol("")  # only the probability is used
        rows, _ = with_features(found, known)
        scored = forest.transform(vector.transform(rows)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "place", "candidate", "before", "after", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
