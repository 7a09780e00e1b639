"""Quality rules whose thresholds follow the data.

Fixed limits such as "at most 10 % symbols" suit one language and one kind of source. Here
each signal of a text gets its limits from the texts beside it: quantile sketches are kept
for every language and source, and a text is rejected if a signal lies far outside the
middle half of its group. Sketches merge, so a language's sketch is the merger of its
sources'. The fewer texts a source has, the more its language's quantiles count beside its
own and the wider its limits are; the corpus as a whole does the same for small languages.
Everything runs as built-in SQL expressions.

Two base rules hold everywhere: a text needs a least number of words, and at most a given
share of them may lie in repeated 5-word windows.

Defined cases: a null or empty text, or one without words, fails the base rules. A null
language or source is a group of its own. Extra columns and repeated rows change nothing
but the group's quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.llm.tables import growing, read_table, text_or_empty, written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Texts with which a source's or a language's own quantiles count as much as the wider ones.
EVEN_TEXTS = 10
#: How many times the spread of the middle half a signal may lie outside it.
REACH = 10.0
#: The signals, and the least spread each is taken to have: in groups of nearly equal texts
#: the middle half is so narrow that ordinary texts would lie outside.
SIGNALS = {"symbol_share": 0.005, "mark_share": 0.01, "capital_share": 0.01, "repeated_share": 0.02,
           "repeated_line_share": 0.05, "word_length": 0.3}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a 5-word window found twice or more in the text, the first included."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, (i + k).cast("int")) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted; their places, sorted again, give the words covered.
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, i, other: F.coalesce(F.get(rows, other)["h"] == F.get(rows, i)["h"], F.lit(False))
        places = _bound(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda x, i: same(rows, i, i - 1) | same(rows, i, i + 1)), lambda x: x["i"])))
        steps = _bound(places, lambda at: F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_bound(hashes, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, beside the counts and signals of every text."""
    words_of = lambda text: F.filter(F.split(text, SPACE), lambda w: w != "")
    has_word = lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_or_empty(text_column).cast("string").alias("text"))
    parts = row.select("row", "text", words_of(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), has_word).alias("lines"),
                       F.translate("text", " \t\n\x0b\f\r", "").alias("letters"))
    counts = parts.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length("letters").cast("long").alias("word_chars"),
        (F.length("letters") - F.length(F.translate("letters", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"),
        F.length(F.translate("letters", "!?.,;:-_=+~/\\()[]{}\"'@^`" + SYMBOLS, "")).alias("n_plain"),
        F.length(F.translate("letters", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")).alias("n_small"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return counts.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("word_chars") - F.col("n_plain"), F.col("word_chars")).alias("mark_share"),
        share(F.col("word_chars") - F.col("n_small"), F.col("word_chars")).alias("capital_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_share"),
        share(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_share"),
        share(F.col("word_chars"), F.col("n_words")).alias("word_length"))


BASE_FAILED = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"


def adaptive_limits(signals: DataFrame) -> DataFrame:
    """``(lang, source, limits)`` from ``signals (lang, source, <signals>)``: for each signal
    the least and the greatest value that is accepted."""
    names = list(SIGNALS)
    by_source = written(signals.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in names]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in names]]
    by_lang = by_source.groupBy("lang").agg(*merged)
    overall = by_source.agg(*merged)
    as_level = lambda df, name, *keys: df.select(*keys, F.struct("n", *names).alias(name))
    levels = (as_level(by_source, "own", "lang", "source").join(as_level(by_lang, "wider", F.col("lang").alias("l")), F.col("lang").eqNullSafe(F.col("l")))
              .crossJoin(as_level(overall, "all")))
    trust = lambda level: F.col(f"{level}.n") / (F.col(f"{level}.n") + EVEN_TEXTS)

    def quantile(name: str, q: float) -> Column:
        whole, wider, own = (F.kll_sketch_get_quantile_double(F.col(level)[name], F.lit(q)) for level in ("all", "wider", "own"))
        wider = whole + trust("wider") * (wider - whole)
        return wider + trust("own") * (own - wider)

    def limits(name: str) -> Column:
        low, high = quantile(name, 0.25), quantile(name, 0.75)
        reach = REACH * (2 - trust("own")) * F.greatest(high - low, F.lit(SIGNALS[name]))
        return F.struct((low - reach).alias("least"), (high + reach).alias("most")).alias(name)

    return levels.select("lang", "source", F.struct(*map(limits, names)).alias("limits"))


def judged(texts: DataFrame, limits: DataFrame) -> DataFrame:
    """``texts (lang, source, ...)`` with ``base_failed`` and ``kept``."""
    within = F.lit(True)
    for name in SIGNALS:
        within = within & F.col(name).between(F.col(f"limits.{name}.least"), F.col(f"limits.{name}.most"))
    limits = limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return (texts.join(limits, same).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & within).drop("limit_lang", "limit_source", "limits"))


def _signals(docs: DataFrame) -> DataFrame:
    """The counts and signals of every text, written once, without the texts."""
    return written(measured(docs).select("row.doc_id", "row.lang", "row.source", F.xxhash64("row.text").alias("text_hash"), "*").drop("row"),
                   "signals")


def _verdicts(docs: DataFrame) -> DataFrame:
    signals = _signals(docs)
    return judged(signals, written(adaptive_limits(signals), "limits"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts behind the quality rules and the verdict, for every document."""
    return _verdicts(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *SIGNALS)


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules accept. Rows are told apart by id and text,
    so rows with a null id are judged one by one as well."""
    rejected = written(_verdicts(docs).where("not kept").select(F.col("doc_id").alias("rejected_id"), "text_hash"), "rejected")
    same = docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (F.xxhash64(docs["text"]) == rejected["text_hash"])
    return docs.join(growing(rejected), same, "left_anti")
