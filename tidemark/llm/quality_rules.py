"""Quality rules on document statistics, with SQL functions only.

A document is measured by simple counts and by two histograms: shares of
character classes and of common words.  Each histogram is compared with the
usual one of each language by the Jensen-Shannon distance; a document far from
every language is rejected.  The common words are learned from the documents of
each language, and the usual shares are medians over them, so a minority of bad
documents does not move either.  Copies and near copies count as one document
there, however many there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A language is known by so many of its most common words.
COMMON_WORDS = 10
# The most common words of a language are short ones; longer ones are not counted.
LONGEST = 6
# Languages with fewer documents than this have no reference.
MIN_DOCUMENTS = 20
# Documents are dealt into so many parts, near copies into the same one; a common word is common in most parts.
PARTS = 5
# Character classes as Java patterns; the rest, small letters mostly, is a class too.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"""[.,;:!?'"()\-]""", r"[#*$%&|<>]"]
_SMALL_LETTERS = "[a-zß-öø-ÿ]+"

MIN_WORDS = 50
# Distances run from 0 (equal) to 1 (nothing in common).
# Histograms of few words scatter, so short documents may lie further off:
# by SCATTER over the square root of their number of words.
MAX_CHARACTER_DISTANCE = 0.08
MAX_WORD_DISTANCE = 0.18
SCATTER = 1.5
# Hashed passages by which near copies are known; they share at least one.
MARKS = 8

_SPACE = r"[ \t-\r]+"

CommonWords = dict[str, list[str]]


def common_words(docs: DataFrame, min_words: int = MIN_WORDS) -> CommonWords:
    """Language -> its most common short words, by the median of their shares in ``PARTS`` parts of its documents."""
    sizes = docs.where("lang is not null").groupBy("lang").count().where(F.col("count") >= MIN_DOCUMENTS)
    languages = [r.lang for r in sizes.select("lang").collect()]  # one row per language in use
    words = docs.where(F.col("lang").isin(languages)).select("lang", F.array_remove(F.split("text", _SPACE), "").alias("words"))
    # Near copies share most long words, and so mostly the least hash of them.
    least = F.array_min(F.transform("words", lambda w: F.when(F.length(w) >= LONGEST, F.xxhash64(w))))
    dealt = words.where(F.size("words") >= min_words).withColumn("part", F.coalesce(F.pmod(least, F.lit(PARTS)), F.lit(0)))
    each = dealt.select("lang", "part", F.explode("words").alias("word")).where(F.length("word") <= LONGEST)
    top = each.groupBy("lang", "part").agg(
        F.expr(f"approx_top_k(word, {5 * COMMON_WORDS}, 20000)").alias("top"), F.count("*").alias("n")
    )
    shares = top.select("lang", "n", F.inline("top")).groupBy("lang", "item").agg(F.sort_array(F.collect_list(F.col("count") / F.col("n")), False).alias("shares"))
    median = F.get("shares", F.lit(PARTS // 2))
    ranked = shares.select("lang", F.struct((-median).alias("less"), "item").alias("word")).where(F.col("word.less").isNotNull() & F.col("item").rlike(r"\p{L}"))
    best = ranked.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list("word")), 1, COMMON_WORDS).alias("words"))
    return {r.lang: [w.item for w in r.words] for r in best.collect()}


def _vocabulary(common: CommonWords) -> list[str]:
    return sorted({w for words in common.values() for w in words})


def _length_of(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a one-character pattern."""
    others = f"[^{pattern[1:-1]}]+" if pattern.startswith("[") else f"[^{pattern}]+"
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _shares(counts: list[Column], total: Column) -> Column:
    """The counts and what is left of ``total``, each as a share of it."""
    rest = F.greatest(total - sum(counts, F.lit(0)), F.lit(0))
    return F.array(*(F.coalesce(F.try_divide(c, total), F.lit(0.0)) for c in [*counts, rest]))


def with_histograms(docs: DataFrame, common: CommonWords) -> DataFrame:
    """``docs`` with its words and counts in ``q_`` columns, and the shares ``q_classes`` and ``q_common``."""
    text, vocabulary = F.coalesce(F.col("text"), F.lit("")), _vocabulary(common)
    # All that is counted by class is in the short rest without small letters.
    docs = docs.withColumns({
        "q_words": F.array_remove(F.split(text, _SPACE), ""),
        "q_rest": F.regexp_replace(text, _SMALL_LETTERS, ""),
    })
    docs = docs.withColumns({
        "q_signs": F.regexp_replace("q_rest", _SPACE, ""),
        "q_matched": F.filter("q_words", lambda w: w.isin(vocabulary)),
    })
    docs = docs.withColumns({
        "q_word_chars": (F.length(text) - F.length("q_rest") + F.length("q_signs")).cast("long"),
        "q_counts": F.array(*(_length_of(F.col("q_signs"), c) for c in CHARACTER_CLASSES)),
    })
    classes = [F.col("q_counts")[i] for i in range(len(CHARACTER_CLASSES))]
    times = [F.size("q_matched") - F.size(F.array_remove("q_matched", w)) for w in vocabulary]
    return docs.withColumns({
        "q_symbols": classes[-1],
        "q_classes": _shares(classes, F.col("q_word_chars")),
        "q_common": _shares(times, F.size("q_words")),
    }).drop("q_counts", "q_matched", "q_rest", "q_signs")


def language_references(measured: DataFrame, common: CommonWords, min_words: int = MIN_WORDS) -> dict[str, dict[str, list[float]]]:
    """Language -> usual shares of character classes and common words, over its different documents.

    ``measured`` is the result of ``measure`` with the same common words on
    documents with a column ``lang``.  Languages without common words or with
    fewer than ``MIN_DOCUMENTS`` different documents have no reference.
    Of documents that share a mark only the first by text hash can count.
    """
    sizes = {"q_classes": len(CHARACTER_CLASSES) + 1, "q_common": len(_vocabulary(common)) + 1}
    medians = [
        F.percentile_approx(F.col(name)[i], 0.5, 1000).alias(f"{name}_{i}") for name, n in sizes.items() for i in range(n)
    ]
    known = measured.where(F.col("lang").isin(list(common)) & (F.col("n_words") >= min_words))
    known = known.select("lang", F.col("q_digest").alias("digest"), "q_marks", *sizes)
    # The outer form adds no filter on the marks, which would compute them again for every word.
    mark = F.explode_outer("q_marks").alias("mark")
    marks = known.select("lang", F.struct("digest", F.size("q_marks").alias("n")).alias("owner"), mark)
    owners = marks.groupBy("lang", "mark").agg(F.min("owner").alias("owner")).groupBy("lang", "owner").count()
    first = owners.where("count = owner.n").select("lang", "owner.digest")
    different = known.drop("q_marks").dropDuplicates(["lang", "digest"]).join(first, ["lang", "digest"], "left_semi")
    found = {}
    usual_shares = different.groupBy("lang").agg(F.count("*").alias("documents"), *medians)
    for row in usual_shares.where(F.col("documents") >= MIN_DOCUMENTS).collect():  # one row per language in use
        found[row.lang] = {}
        for name, n in sizes.items():
            usual = [row[f"{name}_{i}"] for i in range(n)]
            found[row.lang][name] = [x / (sum(usual) or 1) for x in usual]
    return found


def jensen_shannon(shares: Column, usual: list[float]) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        left = F.when(p > 0, p * F.log(p / middle)).otherwise(0.0)
        return left + F.when(q > 0, q * F.log(q / middle)).otherwise(0.0)

    both = F.zip_with(shares, F.array(*map(F.lit, usual)), part)
    total = F.aggregate(both, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / (2 * math.log(2)))


def _repeated_words() -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    return F.expr(f"""
        aggregate(
            array_sort(transform(
                filter(q_windows, (x, i) -> x.h = get(q_windows, i - 1).h OR x.h = get(q_windows, i + 1).h),
                x -> x.i)),
            named_struct('n', 0L, 'covered', 0),
            (a, i) -> named_struct('n', a.n + i + 3 - greatest(a.covered, i), 'covered', i + 3),
            a -> a.n)""")


def measure(docs: DataFrame, common: CommonWords) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the histograms, ``q_digest`` and ``q_marks``.

    ``q_digest``: the text's hash.  ``q_marks``: that and the least hashes of its nine-word passages.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    hashes = F.expr("""
        transform(slice(q_words, 1, greatest(size(q_words) - 2, 0)),
            (w, i) -> xxhash64(w, get(q_words, i + 1), get(q_words, i + 2)))""")
    docs = with_histograms(docs, common).withColumns({"q_hashes": hashes, "q_lines": lines})
    # Sorting brings equal windows together; texts without any skip it.
    docs = docs.withColumn("q_windows", F.expr("""
        CASE WHEN size(array_distinct(q_hashes)) < size(q_hashes)
        THEN sort_array(transform(q_hashes, (h, i) -> named_struct('h', h, 'i', i))) END"""))
    passages = F.expr("transform(q_hashes, (h, i) -> xxhash64(h, get(q_hashes, i + 3), get(q_hashes, i + 6)))")
    least = F.slice(F.sort_array(passages), 1, MARKS)
    return docs.withColumns({
        "q_digest": F.xxhash64("text"),
        "q_marks": F.array_distinct(F.concat(F.array(F.xxhash64("text")), least)),
        "n_words": F.size("q_words").cast("long"),
        "word_chars": F.col("q_word_chars"),
        "n_symbols": F.col("q_symbols"),
        "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words(), F.lit(0)).cast("long"),
    }).drop("q_words", "q_word_chars", "q_symbols", "q_hashes", "q_lines", "q_windows")


def judge(measured: DataFrame, references: dict[str, dict[str, list[float]]], min_words: int = MIN_WORDS) -> DataFrame:
    """``measured`` documents with ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows.  ``kept``: not that, and close enough to some
    language in both histograms.  Documents of fewer than ``min_words`` words
    are not judged by distance, nor are those whose ``lang`` has no reference.

    Defined cases: a null text has no words and fails; equal rows are judged
    alike; an empty table gives no rows.  Columns with the names of the new
    ones are replaced.
    """
    near = [
        F.struct(
            jensen_shannon(F.col("q_common"), usual["q_common"]).alias("word"),
            jensen_shannon(F.col("q_classes"), usual["q_classes"]).alias("character"),
        )
        for _, usual in sorted(references.items())
    ]
    nearest = F.array_min(F.array(*near)) if near else F.struct(F.lit(0.0).alias("word"), F.lit(0.0).alias("character"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scatter = SCATTER / F.sqrt(F.greatest("n_words", F.lit(1)))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE + scatter) | (
        F.col("word_distance") > MAX_WORD_DISTANCE + scatter
    )
    known = F.col("lang").isNull() | F.col("lang").isin(list(references))
    return (
        measured.withColumn("q_nearest", nearest)
        .withColumns({
            "character_distance": F.col("q_nearest.character"),
            "word_distance": F.col("q_nearest.word"),
            "base_failed": failed,
        })
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | ~known | ~far))
        .drop("q_nearest", "q_common", "q_classes", "q_digest", "q_marks")
    )
