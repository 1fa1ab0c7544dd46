"""Fingerprints of documents from the terms that tell them apart (I-Match).

Terms that nearly every document has say nothing about one, and terms that
hardly any other has are often errors; only terms whose inverse document
frequency lies in a band between count. A document's distinct terms of the band
are sorted, and those in randomly chosen parts of the lexicon are hashed, part by
part. A small edit changes the terms of a few parts only, so the share of equal
hashes tells how alike two documents are.

Everything is built-in functions. The lexicon is a bitmap of fixed size over
classes of term hashes, so no document is shuffled to be fingerprinted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.operators.neighbours import slice_count

#: Natural logarithm of all documents over those with a term.
BAND = (2.0, 8.0)
#: Terms are counted in this many classes by their hash. The band holds at most
#: ``exp(BAND[1])`` times as many terms as a document has on average, so most
#: classes stay outside it at any size of the corpus.
CLASSES = 1 << 22
#: A term hash has 63 bits: the part of the lexicon, then its place there.
PARTS_BITS, PLACE_BITS = 6, 57
PLACE = (1 << PLACE_BITS) - 1


def term_hashes(text: str) -> Column:
    """Distinct hashes of a text's terms: letters and digits, in lower case."""
    terms = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))),
                    r"[^\p{L}\p{M}\p{N}]+")
    return F.array_distinct(F.transform(
        F.filter(terms, lambda t: t != ""),
        lambda t: F.shiftrightunsigned(F.xxhash64(t), 1)))


def _class(term: Column) -> Column:
    return term.bitwiseAND(F.lit(CLASSES - 1))


def lexicon(docs: DataFrame, text: str = "text",
            band: tuple[float, float] = BAND) -> DataFrame:
    """One row: the classes whose terms lie in the band, as an array of bits.

    Counts cover all documents.
    """
    total = docs.count()
    counts = (docs.select(F.explode(F.array_distinct(F.transform(
                  term_hashes(text), _class))).alias("c"))
              .groupBy("c").agg(F.count("*").alias("n"))
              .where(F.col("n").between(total * math.exp(-band[1]),
                                        total * math.exp(-band[0]))))
    words = counts.groupBy(F.shiftright("c", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(c & 63 AS int))")).alias("bits"))
    every = docs.sparkSession.range(CLASSES >> 6)
    return (every.join(words, F.col("id") == F.col("word"), "left")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct(
                "id", F.coalesce("bits", F.lit(0)).alias("bits")))),
                lambda w: w["bits"]).alias("lexicon")))


def _sealed(state: Column) -> Column:
    """The hash of one part, with the number of the part on top."""
    return (state["first"].bitwiseAND(F.lit(~PLACE))
            .bitwiseOR(state["hash"].bitwiseAND(F.lit(PLACE))))


def part_hashes(terms: Column) -> Column:
    """One hash for each part of the lexicon that sorted ``terms`` fall in.

    The terms of a part form nested subsets, each with half the terms of the
    one around it; the hash covers the smallest that is not empty. So one or two
    terms decide it, however long the document is.
    """
    def step(state: Column, term: Column) -> Column:
        first = state["first"]
        apart = first.bitwiseXOR(term)
        return (F.when(F.shiftrightunsigned(apart, PLACE_BITS) != 0, F.struct(
                    term.alias("first"), term.alias("hash"),
                    F.array_append(state["done"], _sealed(state))
                    .alias("done")))
                # Equal leading bits: of the same subset as the first term.
                .when(apart < first.bitwiseAND(F.lit(PLACE)), F.struct(
                    first.alias("first"),
                    F.xxhash64(state["hash"], term).alias("hash"),
                    state["done"].alias("done")))
                .otherwise(state))

    # The part of the start has the sign bit, which no term has.
    start = F.struct(F.lit(-1 << 63).cast("long").alias("first"),
                     F.lit(0).cast("long").alias("hash"),
                     F.array().cast("array<long>").alias("done"))
    return F.aggregate(terms, start, step, lambda s: F.slice(
        F.array_append(s["done"], _sealed(s)), 2, 1 << PARTS_BITS))


def with_hashes(docs: DataFrame, words: DataFrame, text: str,
                name: str) -> DataFrame:
    """``docs`` with the part hashes of a text column.

    ``words`` is the ``lexicon``. A text without a term of the band is
    fingerprinted by all its terms, one without terms has no hashes.
    """
    def known(term: Column) -> Column:
        word = F.get("_lexicon", F.shiftright(_class(term), 6).cast("int"))
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    return (docs.withColumn("_terms", F.sort_array(term_hashes(text)))
            .withColumn("_lexicon", words.scalar())
            .withColumn("_known", F.filter("_terms", known))
            .drop("_lexicon")
            .withColumn(name, part_hashes(F.when(
                F.size("_known") > 0, F.col("_known"))
                .otherwise(F.col("_terms"))))
            .drop("_terms", "_known"))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the parts that either text has terms in."""
    parts = F.array_distinct(F.transform(
        F.concat(a, b), lambda h: F.shiftrightunsigned(h, PLACE_BITS)))
    return F.when(F.size(parts) == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(parts))


def as_text(hashes: str) -> Column:
    """A fingerprint as text: 16 hex digits for each part."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(
        F.lpad(F.hex(h), 16, "0"))), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text",
                 band: tuple[float, float] = BAND) -> DataFrame:
    """``doc_id, text, hashes`` for every row; see ``with_hashes``.

    Equal texts have equal hashes. NULL counts as an empty text, which has
    none. Repeated rows stay; other columns are ignored; an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return with_hashes(rows, stored(lexicon(rows, band=band), "lexicon"),
                       "text", "hashes")


def with_next(rows: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row with the next id.

    The last row is followed by the first. Rows of an equal id follow each
    other by the hash of what is carried; NULL ids come first. Rows move once,
    to slices of consecutive ids; the first row of a slice is also sent to the
    slice before.
    """
    key = F.coalesce(F.col(id_col), F.lit(-1 << 63).cast("long"))
    slices = 4 * slice_count(rows)
    starts = rows.agg(F.min(key), F.percentile_approx(
        key, [i / slices for i in range(1, slices)], 100 * slices)).first()
    if starts[0] is None:
        return rows.withColumns({f"next_{c}": F.col(c) for c in carry})
    starts = sorted({starts[0], *starts[1]})
    bounds = F.array(*map(F.lit, starts)).cast("array<long>")
    # Binary search for the last start that is not above the key.
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    own = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step:
                      F.when(F.get(bounds, at + step) <= F.col("_key"),
                             at + step).otherwise(at))
    before = F.pmod(F.col("_own") - 1, F.lit(len(starts)))
    by_id = Window.partitionBy("_slice").orderBy("_copy", "_key", "_hash")

    def place(slice_: Column, copy: bool) -> Column:
        return F.struct(slice_.alias("slice"), F.lit(copy).alias("copy"))
    return (rows.withColumn("_key", key).withColumn("_own", own)
            .withColumn("_hash", F.xxhash64(*carry))
            .withColumn("_place", F.explode(F.when(
                F.get(bounds, F.col("_own")) == F.col("_key"),
                F.array(place(F.col("_own"), False), place(before, True)))
                .otherwise(F.array(place(F.col("_own"), False)))))
            .withColumns({"_slice": F.col("_place.slice"),
                          "_copy": F.col("_place.copy")})
            .withColumns({f"next_{c}": F.lead(c).over(by_id) for c in carry})
            .where(~F.col("_copy"))
            .drop("_key", "_own", "_hash", "_place", "_slice", "_copy"))


def corpus_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts.

    Edited, a document ends with the start of the next one instead of its own
    last quarter. ``near_edited`` and ``near_next`` tell how alike the
    fingerprints of the edited text and of the next document are to its own.
    """
    docs = documents(spark, data_dir).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"))
    words = stored(lexicon(docs), "lexicon")
    rows = with_next(with_hashes(docs, words, "text", "hashes"), "doc_id",
                     ["text", "hashes"])
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_chars"), "hashes",
        F.concat(F.substring("text", F.lit(1), n - cut),
                 F.substring("next_text", F.lit(1), cut)).alias("edited"),
        "next_hashes")
    return (with_hashes(rows, words, "edited", "edited_hashes")
            .select("doc_id", "n_chars",
                    F.sha2("edited", 256).alias("edited_sha256"),
                    as_text("hashes").alias("fingerprint"),
                    as_text("edited_hashes").alias("edited_fingerprint"),
                    likeness("hashes", "edited_hashes").alias("near_edited"),
                    likeness("hashes", "next_hashes").alias("near_next")))
