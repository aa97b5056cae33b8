"""Language of web pages by Bayesian fusion of evidence.

For each language the log-likelihood of the page's text (letter trigrams) is
added to what three other signs say: the language that the markup declares,
the last part of the host's name, and how common the language is on the host.
How far each sign can be trusted is learned from the pages themselves, by
grouped sums of what the texts alone say.  Host priors are smoothed by those
of the site that the host belongs to, and these by the shares over all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.page_text import host_of
from tidemark.llm.storage import stored

BUCKETS = 1 << 16
# Trigrams overlap and repeat, so they count less than independent evidence would.
TEXT_WEIGHT = 0.2
# Pages that a prior of the next level up counts for.
STRENGTH = 10.0
_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^>]*>|&#?\w+;", re.IGNORECASE | re.DOTALL)


def trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams of a text in small letters, with one space between words."""
    letters = np.frombuffer(" ".join(re.findall(r"[^\W\d_]+", text.lower())).encode("utf-32-le"), np.uint32)
    if len(letters) < 3:
        return np.zeros(0, dtype=np.uint32)
    mixed = (letters[:-2] * np.uint32(961) + letters[1:-1] * np.uint32(31) + letters[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def train(docs: DataFrame, sample: int = 8_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram in each, from ``text`` and ``lang``.

    Learns from at most ``sample`` documents, chosen by a hash of their texts.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    total = known.count()
    share = min(1.0, sample / max(total, 1))
    some = known.where(F.pmod("h", F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else known

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.bincount(np.concatenate([trigrams(t) for t in rows.text]), minlength=BUCKETS)
        return pd.DataFrame({"lang": rows.lang.iloc[:1], "counts": [found.tolist()]})

    part = F.pmod("h", F.lit(16))
    sums: dict[str, np.ndarray] = {}
    for row in some.groupBy("lang", part).applyInPandas(count, "lang string, counts array<long>").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 1.0) + np.array(row.counts)
    names = sorted(sums)
    return names, np.array([np.log(sums[n] / sums[n].sum()) for n in names]).reshape(len(names), BUCKETS)


def _evidence(pages: DataFrame, table: np.ndarray) -> DataFrame:
    """page_id, url, the signs of each page and its text's log-likelihood by language."""
    sent = pages.sparkSession.sparkContext.broadcast(table.astype(np.float32))  # fixed size a language

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column("html"):
                grams = trigrams(_MARKUP.sub(" ", html.as_py() or ""))
                found.append(TEXT_WEIGHT * sent.value[:, grams].sum(axis=1, dtype=np.float64))
            likely = pa.array([(x - x.max()).tolist() for x in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], likely], ["page_id", "url", "declared", "host", "likely"])

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-zA-Z]+)""", 1))
    signs = pages.select(F.col("page_id").cast("long"), "url", declared.alias("declared"), host_of(F.col("url")).alias("host"), "html")
    found = signs.mapInArrow(weigh, "page_id long, url string, declared string, host string, likely array<double>")
    return found.withColumn("site", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))


def _normal(logs: Column) -> Column:
    """Probabilities from their logarithms plus any constant."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """page_id, url, lang and probability of every page.

    Defined cases: a null or empty html has no text evidence, so the other
    signs decide; a missing declaration or url is a sign of its own; rows that
    repeat a page_id are judged one by one; without languages, lang and
    probability are null; an empty table gives no rows.
    """
    if not languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    n = len(languages)
    found = stored(_evidence(pages, table).withColumn("alone", _normal(F.col("likely"))), "language-evidence")
    sums = [F.sum(F.col("alone")[i]).alias(f"s{i}") for i in range(n)]
    each = F.array(*(F.col(f"s{i}") for i in range(n)))
    overall = found.agg(*sums).first()
    pages_seen = sum(x or 0.0 for x in overall) + n
    shares = F.array(*(F.lit(((x or 0.0) + 1) / pages_seen) for x in overall))

    def smoothed(counts: Column, prior: Column) -> Column:
        """Shares of the languages, where ``prior`` counts for STRENGTH pages."""
        total = F.aggregate(counts, F.lit(STRENGTH), lambda a, b: a + b)
        return F.zip_with(counts, prior, lambda c, p: (c + STRENGTH * p) / total)

    hosts = found.groupBy("host", "site").agg(*sums).select("host", "site", each.alias("on_host"))
    sites = found.groupBy("site").agg(*sums).select("site", smoothed(each, shares).alias("on_site"))
    priors = hosts.join(sites, "site").select("host", smoothed(F.col("on_host"), F.col("on_site")).alias("prior"))
    judged = found.join(priors, "host")
    for sign in ("declared", "suffix"):
        # How much more common the sign is with a language than the language's share of pages explains.
        lift = F.zip_with(smoothed(each, shares), shares, lambda a, b: F.log(a / b))
        judged = judged.join(found.groupBy(sign).agg(*sums).select(sign, lift.alias(f"by_{sign}")), sign)
    logs = F.transform("prior", lambda p: F.log(p))
    for more in ("likely", "by_declared", "by_suffix"):
        logs = F.zip_with(logs, F.col(more), lambda a, b: a + b)
    judged = judged.withColumn("logs", logs).withColumn("sure", _normal(F.col("logs")))
    best = F.array_max("sure")
    names = F.array(*map(F.lit, languages))
    return judged.select(
        "page_id", "url", F.get(names, (F.array_position("sure", best) - 1).cast("int")).alias("lang"), best.alias("probability")
    )
