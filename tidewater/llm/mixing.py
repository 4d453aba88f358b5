"""Mix sources to target weights: equal blocks of words, dealt to sources and shards by highest quotients.

The mix is as long as all documents together. It is cut into blocks of equal
length, and the blocks are apportioned to the sources by the Sainte-Laguë
method: each next block goes to the source with the highest quotient of its
target and 2 s + 1, where s is what it has. A source's documents lie in shards
of about a million words; its blocks are apportioned to them in the same way,
and each shard's quota picks blocks of its documents by a seeded rule.

Only tables of sources and shards are ranked. All work runs in Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm.quality import free_name
from tidewater.operators.ranking import global_rank

WORDS = r"[^\x20\x09-\x0D]+"

#: Words (and documents) that a shard holds about.
SHARD_WORDS = 1_000_000

#: Largest table of sources that is sent to every executor.
BROADCAST_ROWS = 100_000

#: A prime above the number of blocks of any shard: multiples of it visit each block once.
STEP = 2**31 - 1


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_copies: int = 3) -> DataFrame:
    """Each source (columns source, source_size) with its place by code point and its target.

    Sources weigh ``weights`` in turn, a null source last, and share the sum of
    all sizes. A target stops at most_copies times the source's size; what is
    over goes to the others by weight, until none is above.
    """
    placed = global_rank(sources, [F.col("source").asc_nulls_last()], name="place")
    table = F.array(*(F.lit(float(w)) for w in weights))
    placed = materialize(placed.withColumn("weight", F.get(table, (F.col("place") - 1) % len(weights))))
    limit = F.col("source_size") * most_copies
    level, full = 0.0, -1
    while True:
        above = limit < F.col("weight") * level
        found = placed.agg(
            F.count_if(above), F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(F.when(above, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if found[0] == full or not found[3]:
            return placed.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("weight")
        full, level = found[0], (found[1] - found[2]) / found[3]


def apportioned(parties: DataFrame, election: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """The parties with a column ``quota``: their seats by the Sainte-Laguë method.

    Each election deals its number of ``seats`` to its parties by the highest
    quotients weight / 1, weight / 3, weight / 5 and so on; of equal quotients
    the smaller party number wins. Rounded shares come first. They are off by
    at most half a seat a party, so only the few quotients that can make up the
    difference are ranked: in all about three times the number of parties.
    """
    among = Window.partitionBy(*election)
    share = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(among)), F.lit(0.0))
    rounded = parties.withColumns({
        "_first": F.floor(share * F.col(seats) + 0.5),
        "_near": F.floor(share * F.count("*").over(among) / 2).cast("long") + 2,
    }).withColumn("_open", F.col(seats) - F.sum("_first").over(among))
    near = F.when(F.col("_open") > 0, F.sequence(F.col("_first") + 1, F.col("_first") + F.col("_near"))).when(
        (F.col("_open") < 0) & (F.col("_first") > 0), F.sequence(F.greatest(F.col("_first") - F.col("_near") + 1, F.lit(1)), F.col("_first")))
    sign = F.signum("_open")
    asked = rounded.select("*", F.explode_outer(near).alias("_seat"))
    rank = F.row_number().over(among.orderBy(
        F.col("_seat").isNull(), -sign * F.col(weight) / (2 * F.col("_seat") - 1), sign * F.col(party)))
    changed = asked.withColumn("_changed", F.col("_seat").isNotNull() & (rank <= F.abs("_open")))
    return changed.groupBy(*parties.columns).agg(
        (F.max("_first") + F.max(sign).cast("long") * F.count_if("_changed")).alias("quota"))


def mixed(
    documents: DataFrame, keep: list[str], weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_copies: int = 3,
    block_words: int = 32, seed: int = 1,
) -> DataFrame:
    """What the mix takes of each document: columns ``keep`` and a struct ``mix``.

    The struct holds the document's size in words, source_size, target (of the
    source) and takes, an array of (first word, words, copies) for the blocks
    that are taken; no word is taken more than most_copies times. A source's
    taken words differ from its target by about half a block, and half a block
    for each of its shards. A null or empty text has size 0 and gives nothing.
    A null source is a source. Repeated rows are documents of their own. The
    result depends on the columns ``keep``, the sizes and the seed alone, so
    another run takes the same. An empty table gives an empty result. A long
    text is cut like others. If ``keep`` has a column ``mix``, the struct gets
    underscores added to its name.
    """
    name = free_name(documents.select(*keep), "mix")
    rows = materialize(documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("d"), "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in keep)).alias("lot")))
    sources = with_targets(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, most_copies)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    sources = materialize(apportioned(sources.withColumn("blocks", blocks), [], "place", "target", "blocks").select(
        F.col("source").alias("of_source"), "place", "source_size", "target", F.col("quota").alias("source_quota"),
        (1 + F.floor((F.col("source_size") + F.col("documents")) / SHARD_WORDS)).alias("shards")))
    if sources.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        sources = F.broadcast(sources)
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("shard", F.pmod("lot", "shards"))
    shards = dealt.groupBy("place", "shard").agg(
        F.ceil(F.sum("size") / block_words).alias("n"), F.first("source_quota").alias("source_quota"))
    quotas = apportioned(shards, ["place"], "shard", "n", "source_quota").select("place", "shard", "n", "quota")
    before = Window.partitionBy("place", "shard").orderBy("lot", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(quotas, ["place", "shard"]).withColumn("end", F.sum("size").over(before)).withColumns({
        "start": F.col("end") - F.col("size"), "turn": F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest("n", F.lit(1)))})
    takes = F.expr(f"""
        filter(transform(sequence(start div {block_words}, (end - 1) div {block_words}), b -> named_struct(
            'first', greatest(b * {block_words} - start, 0L),
            'words', least((b + 1) * {block_words}, end) - greatest(b * {block_words}, start),
            'copies', least({most_copies}L, quota div n + if((b * {STEP} + turn) % n < quota % n, 1L, 0L)))),
          t -> t.copies > 0)""")
    none = F.array().cast("array<struct<first: bigint, words: bigint, copies: bigint>>")
    return placed.select("d.*", F.struct(
        "size", "source_size", "target", F.when(F.col("size") > 0, takes).otherwise(none).alias("takes")).alias(name))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' columns, once per taken block and copy, with the block's words as text."""
    taken = mixed(documents, documents.columns, **options)
    mix = taken.columns[-1]
    piece, copy = free_name(taken, "piece"), free_name(taken, "copy")
    cut = F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)), (F.col(f"{piece}.first") + 1).cast("int"), F.col(f"{piece}.words").cast("int")), " ")
    pieces = taken.select("*", F.explode(f"{mix}.takes").alias(piece))
    pieces = pieces.select("*", F.explode(F.sequence(F.lit(1), F.col(f"{piece}.copies"))).alias(copy))
    return pieces.withColumn("text", cut).select(*documents.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, to review the mix before it is written."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = F.expr("aggregate(mix.takes, 0L, (sum, t) -> sum + t.words * t.copies)")
    return mixed(documents, ["doc_id"]).select(
        F.col("doc_id").cast("long"), "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))
