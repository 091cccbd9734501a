"""The language of web pages, from several kinds of evidence.

A page's text, the language its markup declares, its address suffix and its
host each speak for some languages.  Bayes' rule multiplies them.  What a
declaration, suffix or host is worth is counted over all pages, each page
adding the chances that its text gives to each language.  Hosts with few pages
lean on their domain, and domains on the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockyard.llm.blocks import LOWER, SPACE, flat, with_columns
from stockyard.llm.scratch import saved

BINS = 1 << 14
#: Neighbouring trigrams share letters, so a page's trigrams count less than independent ones would.
TEXT_WEIGHT = 0.3
#: A parent speaks as loudly as so many pages of the host or domain below it.
PARENT_PAGES = 5.0
SALTS = 16


def trigram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of each run of three bytes, lower-cased, with white space as one kind."""
    data, offsets = flat(texts)
    data = np.where(SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    if data.size < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bins = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(18)
    text = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    whole = text[:-2] == text[2:]
    return text[:-2][whole], bins[whole].astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log chance of each trigram bin (rows) in each language (columns)."""

    languages: list[str]
    log_chances: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Count trigrams by language over all texts whose ``lang`` is known."""
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                names = part.column(0).dictionary_encode()
                text, bins = trigram_counts(part.column(1))
                owner = names.indices.to_numpy()[text]
                totals = np.bincount(owner * BINS + bins, minlength=len(names.dictionary) * BINS)
                seen = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(seen // BINS)), pa.array(seen % BINS), pa.array(totals[seen])],
                    names=["lang", "bin", "n"])

    schema = StructType([StructField("lang", StringType()), StructField("bin", LongType()),
                         StructField("n", LongType())])
    rows = (docs.where("lang is not null").select("lang", "text").mapInArrow(count, schema)
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((BINS, len(languages)), 0.5)
    counts[rows["bin"].to_numpy(np.int64), rows["lang"].map(languages.index).to_numpy(np.int64)] += rows["n"]
    return TextModel(languages, np.log(counts / counts.sum(axis=0)))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")


def summed(values: Column, size: int) -> Column:
    """Sum arrays of ``size`` numbers element by element over a group."""
    return F.array(*(F.sum(values[i]) for i in range(size)))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id``, ``lang`` and ``probability`` of each page, with the evidence used.

    ``text_lang`` is what the text alone says; ``declared``, ``suffix`` and
    ``host`` are what markup and address hold ("" where they hold nothing).  A
    page without text, markup or address gets the most common language.  Pages
    are judged one by one, so repeated rows stay; without a trained language
    ``lang`` is null.
    """
    size = len(model.languages)
    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    evidence = pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"),
        visible_text(F.col("html")).alias("text"))
    if not size:
        return evidence.selectExpr("page_id", "cast(null as string) lang", "cast(null as double) probability",
                                   "cast(null as string) text_lang", "declared", "suffix", "host")

    def compute(texts: pa.Array) -> list[pa.Array]:
        text, bins = trigram_counts(texts)
        logs = np.column_stack([np.bincount(text, model.log_chances[bins, i], minlength=len(texts))
                                for i in range(size)]) * TEXT_WEIGHT
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        return [pa.array(list(chances), pa.list_(pa.float64()))]

    scored = saved(with_columns(evidence, "by_text array<double>", compute,
                                keep=["page_id", "host", "domain", "suffix", "declared"]), "languages")

    def by(key: str) -> DataFrame:
        return scored.groupBy(key).agg(summed(F.col("by_text"), size).alias(f"{key}_pages"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    corpus = scored.agg(summed(F.coalesce("by_text", F.array()), size)).first()[0]

    def without_own(counts: Column) -> Column:
        """What other pages add to ``counts``: a page's own text is no evidence from outside."""
        return F.zip_with(counts, "by_text", lambda n, own: F.greatest(n - own, F.lit(0.0)))

    rest = F.transform(without_own(F.array(*(F.lit(n or 0.0) for n in corpus))), lambda n: n + 1.0)

    # A common host or declaration may mark a large share of all pages, so both sides are dealt over salts.
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("page_id", "host"), F.lit(SALTS)).cast("int"))
    for key in ("host", "domain", "suffix", "declared"):
        counts = by(key).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = salted.join(counts, [key, "salt"]).withColumn(f"{key}_pages", without_own(F.col(f"{key}_pages")))
    salted = salted.withColumn("overall", F.transform(rest, lambda n: n / total(rest)))
    overall = F.col("overall")

    def leaning(own: Column, parent: Column) -> Column:
        """Shares of languages under a key, drawn towards those of its parent."""
        return F.zip_with(own, parent, lambda n, p: (n + PARENT_PAGES * p) / (total(own) + PARENT_PAGES))

    def worth(key: str) -> Column:
        """How much more often each language shows the key's value than the corpus does; no value says nothing."""
        share = leaning(F.col(f"{key}_pages"), overall)
        return F.zip_with(F.when(F.col(key) == "", overall).otherwise(share), overall, lambda s, p: s / p)

    product = F.col("by_text")
    steps = salted.withColumn("prior", leaning(F.col("domain_pages"), overall))
    steps = steps.withColumn("prior", F.when(F.col("host") == "", overall)
                             .otherwise(leaning(F.col("host_pages"), F.col("prior"))))
    for factor in (F.col("prior"), worth("declared"), worth("suffix")):
        product = F.zip_with(product, factor, lambda a, b: a * b)
    names = F.array(*map(F.lit, model.languages))
    best = F.array_position("chances", F.array_max("chances")).cast("int")
    return (steps.withColumn("chances", product)
            .select("page_id", F.element_at(names, best).alias("lang"),
                    (F.array_max("chances") / total(F.col("chances"))).alias("probability"),
                    F.element_at(names, F.array_position("by_text", F.array_max("by_text")).cast("int"))
                    .alias("text_lang"), "declared", "suffix", "host"))
