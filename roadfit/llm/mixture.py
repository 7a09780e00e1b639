"""Mixing sources to target weights with dependent rounding.

A source's target says how often each of its documents is wanted on average, such as 1.3
times. Every document is taken the whole number of times, and the fraction is rounded by
the pivotal method: two documents with open fractions meet, and words move from one to the
other until one of them is taken fully or not at all. The direction is drawn so that the
expected share of both stays as it was, and the words taken of the source stay exactly
constant. The document left open goes on to the next meeting. Meetings run in small
groups, whose remainders meet again a level higher, so a source of any size is a tree of
bounded tasks. In the end one document of each source is open; it is rounded to the nearer
side, so a source misses its target by half of that document at most.

The draws are hashes of the ids, so a rerun gives the same mix.

Defined cases: a null or empty text has no words and is never taken. A null source is a
source of its own and comes last. Repeated ids are rounded one by one. Sources without
words have a target of 0.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfit.llm.tables import ROW_KEY, growing, read_table, text_or_empty, with_row_keys, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents or remainders that meet in one group, on average.
GROUP = 128
#: No document is taken more often than this.
MOST_COPIES = 2

# One meeting of the open document ``s`` with the next one ``x``. ``mass`` is the number of
# words that a document is still to give on average. ``give`` may move from s to x, ``get``
# from x to s; the draw makes the expected move zero.
_GIVE, _GET = "least(s.mass, x.size - x.mass)", "least(x.mass, s.size - s.mass)"
_DRAW = "(shiftrightunsigned(xxhash64(s.id, x.id, s.size), 11) / 9007199254740992D)"
_TO_X = f"({_GIVE} + {_GET} <= 0 or {_DRAW} * ({_GIVE} + {_GET}) < {_GET})"
_SUM = "s.mass + x.mass"


def _meeting(stays: str, mass: str, done: str, extra: int) -> str:
    return (f"named_struct('id', {stays}.id, 'size', {stays}.size, 'whole', {stays}.whole, 'mass', {mass}, 'done', "
            f"array_append(s.done, named_struct('id', {done}.id, 'size', {done}.size, 'copies', {done}.whole + {extra})))")


ROUND_GROUP = f"""aggregate(slice(items, 2, size(items)),
    named_struct('id', items[0].id, 'size', items[0].size, 'whole', items[0].whole, 'mass', items[0].mass,
                 'done', cast(array() as array<struct<id: bigint, size: bigint, copies: int>>)),
    (s, x) -> case
        when {_TO_X} and s.mass <= x.size - x.mass then {_meeting('x', _SUM, 's', 0)}
        when {_TO_X} then {_meeting('s', f'{_SUM} - x.size', 'x', 1)}
        when x.mass <= s.size - s.mass then {_meeting('s', _SUM, 'x', 0)}
        else {_meeting('x', f'{_SUM} - s.size', 's', 1)} end)"""


def _words(text_column: str) -> Column:
    return F.regexp_count(text_or_empty(text_column).cast("string"), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float) -> DataFrame:
    """``(source, source_size, n, target)`` for ``sizes (source, size)``.

    ``budget`` is the size of the mix as a share of all words. Sources in code-point order
    get the ``weights`` in turn and share the budget by them. A target ends at twice its
    source, and the rest is shared again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_COPIES)))
    # Sources that reach their limit first come first. ``level`` is the words per weight if
    # all sources before this one are at their limit; the first that stays below sets it.
    ranked = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    after = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    leveled = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level")))
    return (leveled.withColumn("level", shared.over(everything)["level"])
            .select("source", "source_size", "n", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """For every row its id, ``size``, ``source``, ``source_size``, ``target``, ``copies`` and
    ``taken``, the words that the mix takes of it."""
    sizes = written(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                                _words(text_column).alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, budget), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    groups = F.greatest(F.ceil(F.col("n") / GROUP), F.lit(1)).cast("long")
    items = (sizes.join(targets, same_source).drop(targets["source"]).withColumn("share", share)
             .select("source", F.pmod(F.xxhash64("id", "size"), groups).alias("group"),
                     F.struct("size", "id", F.floor("share").cast("int").alias("whole"),
                              ((F.col("share") - F.floor("share")) * F.col("size")).alias("mass")).alias("item")))
    most = targets.agg(F.max("n")).first()[0] or 0
    groups_left = -(-most // GROUP)
    rounded = None
    while True:
        # Large documents first: those that follow are small enough to settle them.
        level = items.groupBy("source", "group").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
        level = written(level.select("source", "group", F.expr(ROUND_GROUP).alias("out")), "rounded")
        done = level.select("source", F.explode("out.done").alias("d")).select("source", "d.*")
        rounded = done if rounded is None else rounded.unionByName(done)
        if groups_left <= 1:
            break
        groups_left = -(-groups_left // GROUP)
        items = level.select("source", F.floor(F.col("group") / GROUP).alias("group"),
                             F.struct("out.size", "out.id", "out.whole", "out.mass").alias("item"))
    last = F.col("out.whole") + F.when((F.col("out.mass") * 2 >= F.col("out.size")) & (F.col("out.size") > 0), 1).otherwise(0)
    rounded = rounded.unionByName(level.select("source", "out.id", "out.size", last.cast("int").alias("copies")))
    return (rounded.join(targets, rounded["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .select(F.col("id").alias(id_column), "size", "source", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix takes every document, with 1.5 times the words of the corpus in all."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    Rows without words are not part of a mix.
    """
    keyed = with_row_keys(docs)
    alike = ["id", "source", "size"]
    number = lambda order: F.row_number().over(Window.partitionBy(*alike).orderBy(order))
    rows = keyed.select(ROW_KEY, F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"), _words("text").alias("size"))
    rows = rows.where("size > 0").withColumn("number", number(ROW_KEY))
    taken = mix_sources(docs, weights, budget).where("size > 0").withColumnRenamed("doc_id", "id").withColumn("number", number("copies"))
    same = functools.reduce(lambda a, b: a & b, [rows[c].eqNullSafe(taken[c]) for c in (*alike, "number")])
    copies = written(rows.join(growing(taken), same).where("copies > 0").select(ROW_KEY, "copies"), "copies")
    whole = keyed.select(ROW_KEY, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return whole.join(growing(copies), ROW_KEY).select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
