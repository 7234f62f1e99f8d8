"""Quality rules whose cutoffs provably spare good texts.

A rule rejects texts whose signal lies above a cutoff.  For each stratum (the
text's language) labelled good texts show how many of them a cutoff would
reject, and an exact binomial test decides whether the true share can be above
the limit.  The strictest cutoff that passes is taken.  The chance of error is
divided among all rules and strata, the limit among the rules, so with the stated
confidence no stratum loses more than the limit.  A rule without enough labelled
texts rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm.stored import stored

#: Largest share of a stratum's good texts that all rules together may reject.
FALSE_REJECTIONS = 0.02
#: Chance that any stratum loses more than that.
ERROR = 0.05
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 1000
#: signal: the strictest cutoff that the rule may ever take.
RULES = {"symbol_share": 0.05, "capital_share": 0.3, "repeat_share": 0.2, "duplicate_line_share": 0.2, "odd_mark_share": 0.02}

_PLACE_BITS = 26


def with_repeated_words(split: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: ``words`` in windows of three found twice or more, the first included.

    Window hashes and places are sorted as one number each, so equal windows are
    neighbours; the words themselves confirm it.  Each step is a column of its own,
    which Spark computes once.
    """
    place = F.lit((1 << _PLACE_BITS) - 1)
    windows = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"), F.slice("words", 3, F.size("words")).alias("c"))

    def numbered(window: Column, k: Column) -> Column:
        return F.xxhash64(window["a"], window["b"], window["c"]).bitwiseAND(~((1 << _PLACE_BITS) - 1)).bitwiseOR(k.cast("bigint"))

    def neighbours(a: Column, b: Column) -> Column:
        return F.when(a.bitwiseXOR(b).between(0, place), F.array(a.bitwiseAND(place), b.bitwiseAND(place)))

    def same_words(pair: Column) -> Column:
        return pair.isNotNull() & (F.slice("words", pair[0].cast("int") + 1, 3) == F.slice("words", pair[1].cast("int") + 1, 3))

    def step(a: Column, b: Column) -> Column:
        return F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))

    ordered = split.withColumn("ordered", F.sort_array(F.slice(F.transform(windows, numbered), 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    twice = F.filter(F.zip_with("ordered", F.slice("ordered", 2, F.size("ordered")), neighbours), same_words)
    placed = ordered.withColumn("places", F.sort_array(F.array_distinct(F.flatten(twice)))).drop("ordered")
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")), step)
    return placed.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)).drop("places")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts behind the rules, ``base_failed`` and one column for each signal."""
    text = spaced = F.coalesce("text", F.lit(""))
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    split = docs.select("doc_id", "lang", text.alias("text"), spaced.alias("spaced"))
    # Splitting at one plain character is several times faster than at a pattern.
    split = split.withColumn("words", F.array_remove(F.split("spaced", " "), ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = with_repeated_words(split).withColumn("lines", lines).select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        F.regexp_count("text", F.lit(r"[!@^_=~{}\\]")).alias("odd_marks"),
        F.size("lines").alias("lines"),
    )
    characters, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "symbol_share": F.col("n_symbols") / characters,
            "capital_share": F.col("capitals") / characters,
            "repeat_share": F.col("n_repeat_words") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("lines", F.lit(1)),
            "odd_mark_share": F.col("odd_marks") / characters,
        }
    )


def chance_of_at_most(k: Column, n: Column, share: Column) -> Column:
    """P(X <= k) for X binomial(n, share), added up in logarithms; 1 where k is at least n * share."""
    start = n * F.log1p(-share)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * share / (1 - share))
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.expr("cast(array() as array<bigint>)"))
    total = F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(total)


def calibrated_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """The strictest safe cutoff of each rule: (lang, one column for each rule, NULL where none is safe).

    ``labelled`` holds the signals of good texts.  Counts by cutoff step are all
    that is kept of them.
    """
    signals = F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(F.least(F.col(name), F.lit(1.0)) * STEPS).alias("step"), F.lit(round(floor * STEPS)).alias("floor")) for name, floor in RULES.items()])
    steps = labelled.select("lang", F.inline(signals)).groupBy("lang", "rule", "floor", F.greatest("step", "floor").alias("step")).count()
    # A cutoff at a step rejects what lies on higher steps; each rule's floor is a candidate too.
    floors = steps.select("lang", "rule", "floor").distinct().select("lang", "rule", "floor", F.col("floor").cast("bigint").alias("step"), F.lit(0).cast("bigint").alias("count"))
    steps = steps.union(floors).groupBy("lang", "rule", "step").agg(F.sum("count").alias("count"))
    group = Window.partitionBy("lang", "rule")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tested = steps.select("lang", "rule", "step", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("rejected"), F.sum("count").over(group).alias("n"))
    tests = steps.select(F.struct("lang", "rule").alias("test")).agg(F.count_distinct("test").alias("tests"))
    tested = tested.join(F.broadcast(tests))  # one row
    safe = tested.where(chance_of_at_most(F.col("rejected"), F.col("n"), F.lit(false_rejections / len(RULES))) <= error / F.col("tests"))
    return safe.groupBy("lang").pivot("rule", list(RULES)).agg(F.min("step") / STEPS)


def apply_rules(docs: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality) calibrates the rules: documents that all their
    labels call 1 are good.  NULL texts have no words, and texts under 50 words or
    mostly of repeated windows fail in any case.  Repeated rows get equal results;
    a NULL language is a stratum of its own.
    """
    counts = stored(measured(docs), "text_signals")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    cutoffs = stored(calibrated_cutoffs(counts.where("not base_failed").join(good, "doc_id", "left_semi"), false_rejections, error), "cutoffs")
    limits = cutoffs.select(F.col("lang").alias("stratum"), *[F.col(name).alias(f"{name}_limit") for name in RULES])
    judged = counts.join(limits, counts.lang.eqNullSafe(limits.stratum), "left")
    rejected = F.lit(False)
    for name in RULES:
        rejected = rejected | F.coalesce(F.col(name) > F.col(f"{name}_limit"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), *RULES
    )
