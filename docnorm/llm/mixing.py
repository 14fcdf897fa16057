"""Mix sources to target weights by repeating or leaving out whole documents.

A source whose target is ``r`` times its size takes each document ``r`` times on average:
``floor(r)`` times for certain, and once more with probability ``r - floor(r)``.  Pivotal
rounding settles those fractions together.  Two documents of a source meet, words are moved
at random from one's expected share to the other's until one of them is wholly in or out,
and the other goes on.  Expected copies stay as they were and the source's expected words
never change, so only the last document's rounding makes the words taken miss the target.
Documents that met on the last two levels then change sides where that brings them nearer.

The meetings form a tree: documents are dealt into small groups, each group hands its one
undecided document to the next level, and every level is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table, text_hash, word_count

#: Documents that meet in one group of the reduction tree, on average.
GROUP = 32


def source_targets(sizes: DataFrame, weights: list[int], most: float = 3.0) -> DataFrame:
    """``source, source_size, target, n`` from ``source, size`` rows: the words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words
    of all sources.  No target exceeds ``most`` times its source's size; what is cut off
    goes to the others by weight.  The last steps sort one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # Sources reach their limit in the order of limit / weight. If the first k are at theirs,
    # the others share what is left at one level per unit of weight. That level rises while
    # k falls short of the true number and sinks beyond it.
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * most
    fills = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(fills))
    share = F.max("level").over(everything) * F.col("weight")
    return sources.select("source", "source_size", F.least(limit, share).alias("target"), "n")


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(a: Column, b: Column, seed: int) -> Column:
    """``settled`` (now wholly in or out) and ``open`` after words move between documents a and b."""
    room = lambda x: (1 - x["part"]) * x["size"]
    held = lambda x: x["part"] * x["size"]
    doc = lambda x, part: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["draw"].alias("draw"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"), x["text_hash"].alias("text_hash"))
    result = lambda settled, open_: F.struct(settled.alias("settled"), open_.alias("open"))
    zero, one = F.lit(0.0), F.lit(1.0)

    def moved(to: Column, from_: Column) -> Column:
        return F.when(
            room(to) <= held(from_), result(doc(to, one), doc(from_, from_["part"] - room(to) / from_["size"]))
        ).otherwise(result(doc(from_, zero), doc(to, to["part"] + held(from_) / to["size"])))

    gain, loss = F.least(room(a), held(b)), F.least(held(a), room(b))
    return F.when(_uniform(F.lit(seed), a["draw"], b["draw"]) * (gain + loss) < loss, moved(a, b)).otherwise(moved(b, a))


def _rounded(group: Column, seed: int) -> Column:
    """``done`` and ``open`` of an array of documents that met one after the other."""
    start = F.struct(F.slice(group, 1, 0).alias("done"), F.element_at(group, 1).alias("open"))

    def step(state: Column, item: Column) -> Column:
        met = F.transform(F.array(_meet(state["open"], item, seed)), lambda m: F.struct(
            F.concat(state["done"], F.array(m["settled"])).alias("done"), m["open"].alias("open")
        ))
        return F.element_at(met, 1)

    return F.aggregate(F.slice(group, 2, F.greatest(F.size(group) - 1, F.lit(0))), start, step)


def _evened(done: Column, last: Column) -> Column:
    """``done`` and the undecided ``last`` document, all wholly in or out, with the words taken as near as they come.

    ``last`` goes to the nearer side.  From the longest on, the others change sides if that
    brings the words taken nearer to the target.
    """
    doc = lambda x, part: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["draw"].alias("draw"), part.alias("part"), x["text_hash"].alias("text_hash"))
    longest_first = F.sort_array(F.transform(done, lambda x: F.struct((-x["size"]).alias("shorter"), x.alias("doc"))))
    start = F.struct(F.array(doc(last, F.round(last["part"]))).alias("docs"), ((last["part"] - F.round(last["part"])) * last["size"]).alias("missing"))

    def step(state: Column, item: Column) -> Column:
        x, missing = item["doc"], state["missing"]
        turn = F.when((x["part"] == 0) & (missing * 2 > x["size"]), 1.0).when((x["part"] == 1) & (missing * -2 > x["size"]), -1.0).otherwise(0.0)
        return F.struct(F.concat(state["docs"], F.array(doc(x, x["part"] + turn))).alias("docs"), (missing - turn * x["size"]).alias("missing"))

    return F.aggregate(longest_first, start, step)["docs"]


def mixing_plan(docs: DataFrame, weights: list[int] = [1, 2, 3], most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id, source, text_hash, size, source_size, target, copies``.  ``size`` counts words
    between ASCII white space; a null text has none, and a document without words is never
    taken.  Rows without ``source`` form a source of their own.  Repeated rows are decided
    one by one.  The result depends only on the rows and ``seed``, other columns are
    ignored, and an empty table gives no rows.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), text_hash(), word_count().alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, most), "targets")
    rate = F.col("target") / F.col("source_size")
    rows = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("int"))
        .withColumn("part", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
    )
    # Equal rows are numbered, so that they draw different groups.
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id", "source", "text_hash").orderBy("size")))
    about = ["source", "source_size", "target", "whole"]
    result = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    plan = rows.where("part = 0").select(*result, F.col("whole").alias("copies"))

    draw = F.xxhash64(F.lit(seed), "doc_id", "size", "text_hash", "nth")
    left = targets.agg(F.ceil(F.max("n") / GROUP)).first()[0] or 0
    level = rows.where("part > 0").withColumn("groups", F.ceil(F.col("n") / GROUP))
    level = level.withColumn("group", F.floor(_uniform(draw) * F.col("groups")).cast("long"))
    level = level.select(*about, "groups", "group", F.struct("doc_id", "size", draw.alias("draw"), "part", "text_hash").alias("doc"))
    level = level.withColumn("met", F.slice(F.array("doc"), 1, 0))
    while True:
        met = level.groupBy(*about, "groups", "group").agg(F.sort_array(F.collect_list("doc")).alias("docs"), F.flatten(F.collect_list("met")).alias("met"))
        met = met.withColumn("r", _rounded(F.col("docs"), seed)).select(*about, "groups", "group", F.concat("met", "r.done").alias("done"), "r.open")
        met = stored(met, "rounded")
        # A source with few groups left takes its settled documents, at most GROUP * GROUP or so, to the last level.
        few = F.col("groups") <= GROUP
        settled = met.where(~few).select(*about, F.explode("done").alias("doc")) if left > 1 else met.select(*about, F.explode(_evened(F.col("done"), F.col("open"))).alias("doc"))
        plan = plan.union(settled.select("doc.doc_id", "source", "doc.text_hash", "doc.size", "source_size", "target", (F.col("whole") + F.col("doc.part").cast("int"))))
        if left <= 1:
            return plan
        level, left = met.select(
            *about, F.ceil(F.col("groups") / GROUP).alias("groups"), F.floor(F.col("group") / GROUP).alias("group"), F.col("open").alias("doc"),
            F.when(few, F.col("done")).otherwise(F.slice("done", 1, 0)).alias("met"),
        ), -(-left // GROUP)


def mixed_documents(docs: DataFrame, weights: list[int] = [1, 2, 3], most: float = 3.0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as planned, with all their columns."""
    row = ["_doc_id", "_source", "_text_hash"]
    plan = mixing_plan(docs, weights, most).groupBy("doc_id", "source", "text_hash").agg(F.sum("copies").alias("copies"), F.count("*").alias("n"))
    plan = stored(plan.where("copies > 0").toDF(*row, "_copies", "_n"), "copies")

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))  # keeps its columns apart from the plan's

    def planned(rows: DataFrame) -> DataFrame:
        same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("_doc_id")) & F.col("doc.source").cast("string").eqNullSafe(F.col("_source"))
        return whole.join(rows, same & (F.xxhash64(F.col("doc.text").cast("string")) == F.col("_text_hash")))

    taken, equal = planned(plan.where("_n = 1")), plan.where("_n > 1")
    if not equal.isEmpty():  # equal rows share their copies out: none gets two more than another
        nth = F.row_number().over(Window.partitionBy(*row).orderBy(F.lit(0)))
        share = F.floor(F.col("_copies") / F.col("_n")) + (F.col("_nth") <= F.col("_copies") % F.col("_n")).cast("long")
        taken = taken.union(planned(equal).withColumn("_nth", nth).withColumn("_copies", share).where("_copies > 0").drop("_nth"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words taken from every document when sources weigh 1, 2 and 3 in turn."""
    plan = mixing_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
