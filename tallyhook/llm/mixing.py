"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is due the same number of copies, usually a fraction.
The whole part is certain; the rest is a probability.  Rounding each document on
its own would leave a source's size to chance, so documents settle it in pairs:
one hands words' worth of probability to the other, in a random direction, until
one of the two is certain to be taken or left out.  The other one goes on to the
next pair.  A source's expected number of words never changes on the way.  Pairs
meet in blocks of bounded size; what is left of each block meets again in the next
round, until one document a source remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhook.session import materialize
from tallyhook.sources.tables import read_table

BLOCK = 512
WORD = r"[^\x20\x09-\x0D]+"
_UNIT = "struct<size:bigint,doc_id:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Add each source's ``target``: its weight's share of all sizes, ``most_copies`` times its size at most.

    ``sizes`` has one row per source: source and source_size.  Weights go round
    the sources in code point order, null last.  What a full source can't take is
    shared among the others by weight: all of these get the same size a weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1)
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_copies)
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (caps.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
            .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _duel(state: Column, unit: Column) -> Column:
    """The carried document meets ``unit``; one of them is settled, the other carried on."""
    mine, theirs = state["carried"], unit
    ratio = theirs["size"] / mine["size"]
    odds = F.struct(F.least(1 - mine["p"], theirs["p"] * ratio).alias("up"),
                    F.least(mine["p"], (1 - theirs["p"]) * ratio).alias("down"))
    chance = F.pmod(F.xxhash64(mine["doc_id"], theirs["doc_id"], mine["p"]), F.lit(2**40)) / F.lit(float(2**40))

    def move(o):
        gain = F.when(chance * (o["up"] + o["down"]) < o["down"], o["up"]).otherwise(-o["down"])
        return _let(gain, lambda g: F.struct((mine["p"] + g).alias("mine"), (theirs["p"] - g / ratio).alias("theirs")))

    def settle(p):
        mine_left = F.least(p["mine"], 1 - p["mine"]) > F.least(p["theirs"], 1 - p["theirs"])
        of = lambda u, q: F.struct(u["size"].alias("size"), u["doc_id"].alias("doc_id"), q.alias("p"))
        kept = F.when(mine_left, of(mine, p["mine"])).otherwise(of(theirs, p["theirs"]))
        done = F.when(mine_left, of(theirs, F.round(p["theirs"]))).otherwise(of(mine, F.round(p["mine"])))
        return F.struct(kept.cast(_UNIT).alias("carried"), F.concat(state["settled"], F.array(done.cast(_UNIT))).alias("settled"))

    return _let(_let(odds, move), settle)


def _round(units: DataFrame) -> DataFrame:
    """Let the documents of each block meet, largest first; one row per block with those settled and the one left."""
    unit = F.struct("size", "doc_id", "p").cast(_UNIT)
    blocks = units.groupBy("source", "block").agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
    start = F.struct(F.col("units")[0].alias("carried"), F.array().cast(f"array<{_UNIT}>").alias("settled"))
    met = F.aggregate(F.slice("units", 2, F.size("units")), start, _duel)
    return blocks.select("source", met.alias("met"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Choose how often the mix takes each document, so that each source comes near its target.

    ``documents`` has doc_id, source and text; other columns are ignored.  A
    document's size is its number of words.  Returns one row per row: doc_id,
    source, size, source_size, target (both of its source), copies and taken (size
    times copies).  Each source's taken words differ from its target by less than
    one document; reruns choose the same copies.

    Null and empty texts have size 0 and are taken 0 times.  A null source is a
    source of its own.  Repeated rows count and are chosen each for itself.
    """
    sized = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                         F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(per_source, weights, most_copies), "targets")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.select(F.col("source").alias("s"), "source_size", "target",
                            F.floor(due + 1e-12).alias("whole"), F.greatest(due - F.floor(due + 1e-12), F.lit(0.0)).alias("p"))
    given = sized.join(shares, F.col("source").eqNullSafe(F.col("s"))).drop("s")

    # The first blocks hold documents of similar size, so that little is left to the last.
    open_units = given.filter("size > 0 and p > 1e-12").withColumn("class", F.floor(F.log2("size") * 4))
    counts = open_units.groupBy("source", "class").agg(F.count("*").alias("n")).select(
        F.col("source").alias("s"), F.col("class").alias("c"), "n")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK))
    units = (open_units.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
             .select("source", "size", "doc_id", "p", F.struct("class", block.alias("part")).cast("string").alias("block")))
    rounds = []
    while True:
        met = materialize(_round(units), "rounds")
        rounds.append(met.select("source", F.explode("met.settled").alias("unit")))
        left = met.select("source", "met.carried.*")
        most = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            break
        units = left.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(-(-most // BLOCK))).cast("string"))
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(2**40)) / F.lit(float(2**40))
    chosen = left.select("source", "size", "doc_id", (chance < F.col("p")).cast("long").alias("extra"))
    for settled in rounds:
        chosen = chosen.union(settled.select("source", "unit.size", "unit.doc_id", F.col("unit.p").cast("long")))
    chosen = chosen.join(shares, F.col("source").eqNullSafe(F.col("s")))
    certain = given.filter("size = 0 or p <= 1e-12").withColumn("extra", F.lit(0).cast("long"))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "extra"]
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long")
    return (chosen.select(columns).union(certain.select(columns)).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all stored documents, sources weighing 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
