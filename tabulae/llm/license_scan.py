"""Licences named or quoted in texts, by ordered signature rules.

A rule is a pattern over a text's words in lower case, a keyword without which it
isn't tried, and a priority.  Rules come from a table of licences and a table of
phrasings, and from sentences that only one licence has.  Where the places of two
detections overlap entirely, the one of higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.llm.word_columns import in_blocks, matches, plain_words, with_value

#: Phrases whose places are always reported: words and label.
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

#: label: keyword and name, as it is written without punctuation.
LICENCES = {
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public licen[sc]e(?: version 3| v3)?"),
    "apache-1.1": ("apache", r"apache(?: software)? licen[sc]e (?:version |v)?1 1"),
    "apache-2.0": ("apache", r"apache licen[sc]e (?:version |v)?2(?: 0)?"),
    "artistic-2.0": ("artistic", r"artistic licen[sc]e (?:version |v)?2(?: 0)?"),
    "boost-1.0": ("boost", r"boost software licen[sc]e(?: version 1 0)?"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd) licen[sc]e"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[sc]e"),
    "cc-by-4.0": ("attribution", r"creative commons attribution 4 0(?: international)?(?: public)?(?: licen[sc]e)?"),
    "cc-by-sa-4.0": ("sharealike", r"creative commons attribution sharealike 4 0(?: international)?(?: public)?(?: licen[sc]e)?"),
    "cc0-1.0": ("cc0", r"cc0 1 0(?: universal)?(?: public domain dedication)?"),
    "cddl-1.0": ("distribution", r"common development and distribution licen[sc]e(?: version 1 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public licen[sc]e (?:version |v)?2(?: 0)?"),
    "eupl-1.2": ("european", r"european union public licen[sc]e(?: (?:version |v)?1 2)?"),
    "gfdl": ("documentation", r"(?:gnu )?free documentation licen[sc]e"),
    "gpl-2.0": ("general", r"(?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v)2"),
    "gpl-3.0": ("general", r"(?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v)3"),
    "isc": ("isc", r"isc licen[sc]e"),
    "lgpl-2.1": ("lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)2 1"),
    "lgpl-3.0": ("lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)3"),
    "mit": ("mit", r"mit licen[sc]e"),
    "mpl-2.0": ("mozilla", r"mozilla public licen[sc]e (?:version |v)?2(?: 0)?"),
    "ofl-1.1": ("font", r"(?:sil )?open font licen[sc]e(?: (?:version |v)?1 1)?"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e"),
}
#: Names that lack their licence's keyword: label, keyword and name.
OTHER_NAMES = [
    ("bsd-2-clause", "freebsd", r"freebsd licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
]
#: How a licence is referred to ({} is its name), priority and how sure that makes its use.
PHRASINGS = [
    (r"{}", 1, 0.5),
    (r"see (?:the )?{} for (?:more )?details", 2, 0.6),
    (r"a copy of the {}", 2, 0.7),
    (r"terms (?:and conditions )?of (?:the )?{}", 3, 0.8),
    (r"available under (?:the )?(?:terms of the )?{}", 4, 0.9),
    (r"distributed under (?:the )?(?:terms of the )?{}", 4, 0.9),
    (r"released under (?:the )?(?:terms of the )?{}", 4, 0.9),
    (r"licen[sc]ed under (?:the )?(?:terms of the )?{}", 5, 0.95),
    (r"may not use this file except in compliance with (?:the )?{}", 5, 0.95),
]
#: Sentences of the licences themselves: label, keyword, words.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-2-clause", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software"),
]
#: Every name above has one of these, so other texts aren't looked at.
KEYWORD = r"(?i)licen[sc]e|cc0|creative|hereby|endorse|redistributions|misrepresented|unencumbered|spdx"


def rules() -> list[tuple[str, str, str, int, float]]:
    """All rules: label, keyword, pattern, priority, score."""
    names = [*[(label, key, name) for label, (key, name) in LICENCES.items()], *OTHER_NAMES]
    named = [(label, key, phrasing.format(name), priority, score) for label, key, name in names for phrasing, priority, score in PHRASINGS]
    tagged = [(label, "spdx", "spdx licen[sc]e identifier " + label.replace("-", " ").replace(".", " "), 6, 1.0) for label in LICENCES]
    quoted = [(label, key, words, 6, 1.0) for label, key, words in SENTENCES]
    return [(label, f" {key} ", rf"(?<= ){pattern}(?= )", priority, score) for label, key, pattern, priority, score in [*named, *tagged, *quoted]]


def _detections(line: Column) -> Column:
    """Surviving detections in a text's words, put in one line with a space before and after each."""
    table = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("label", "keyword", "pattern", "priority", "score"), rule)]) for rule in rules()])

    def found(rule: Column) -> Column:
        return F.transform(matches(line, rule["pattern"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), *[rule[n].alias(n) for n in ("label", "priority", "score")]))

    return F.flatten(F.transform(F.filter(table, lambda rule: F.contains(line, rule["keyword"])), found))


_DETECTIONS = "cast(array() as array<struct<start:int,end:int,label:string,priority:int,score:double>>)"


def _unsuppressed(found: Column) -> Column:
    """Detections without those inside another of higher priority, or of the same and more words.

    In order of start, longer and more important ones first, whatever lies around a
    detection comes before it and is still open there.
    """
    rank = F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("least_end"), (-d["priority"]).alias("rank"), d.alias("d")))
    ordered = F.transform(F.array_sort(rank), lambda r: r["d"])

    def step(so_far: Column, one: Column) -> Column:
        def outranks(other: Column) -> Column:
            longer = (other["end"] - other["start"]) > (one["end"] - one["start"])
            return (one["end"] <= other["end"]) & ((other["priority"] > one["priority"]) | ((other["priority"] == one["priority"]) & longer))

        still_open = F.filter(so_far["open"], lambda other: other["end"] > one["start"])
        kept = F.when(F.exists(so_far["open"], outranks), so_far["kept"]).otherwise(F.concat(so_far["kept"], F.array(one)))
        return F.struct(F.concat(still_open, F.array(one)).alias("open"), kept.alias("kept"))

    def block_step(so_far: Column, block: Column) -> Column:
        start = F.struct(so_far["open"].alias("open"), F.expr(_DETECTIONS).alias("kept"))
        return with_value(F.aggregate(block, start, step), lambda after: F.struct(after["open"].alias("open"), F.concat(so_far["kept"], F.array(after["kept"])).alias("kept")))

    blocks = F.expr(f"named_struct('open', {_DETECTIONS}, 'kept', cast(array() as array<array<struct<start:int,end:int,label:string,priority:int,score:double>>>))")
    return with_value(ordered, lambda every: F.flatten(F.aggregate(in_blocks(every), blocks, block_step)["kept"]))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, ``places`` (first word and label of each of the
    ``PHRASES``, words counted from 0) and ``detections`` (start, end, label,
    priority, score; characters of the lower-case words in a line).  NULL is an
    empty text, without words.  Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = docs.select("doc_id", plain_words(text).alias("words"), text.rlike(KEYWORD).alias("looked_at"))
    # Only ASCII capitals are folded: others could turn into ASCII letters.
    folded = F.translate(F.array_join("words", " "), capitals, small)
    lines = split.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.when(F.col("looked_at"), folded).alias("line"))
    lines = lines.withColumn("line_words", F.split("line", " ")).withColumn("line", F.concat(F.lit(" "), "line", F.lit(" ")))

    def phrase_at(word: Column, k: Column) -> Column:
        label = F.lit(None).cast("string")
        for words, name in PHRASES.items():
            same = word == words[0]
            for i, other in enumerate(words[1:], 1):
                same = same & (F.get("line_words", k + i) == other)
            label = F.when(same, F.lit(name)).otherwise(label)
        return F.struct(k.cast("bigint").alias("word"), label.alias("label"))

    places = F.filter(F.transform("line_words", phrase_at), lambda p: p["label"].isNotNull())
    none = F.expr("cast(array() as array<struct<word:bigint,label:string>>)")
    found = lines.select("doc_id", "n_words", F.coalesce(places, none).alias("places"), F.when(F.col("line").isNotNull(), _detections(F.col("line"))).alias("found"))
    return found.select("doc_id", "n_words", "places", F.coalesce(_unsuppressed(F.col("found")), F.expr(_DETECTIONS)).alias("detections"))
