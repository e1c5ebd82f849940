"""Quality rules: how much more a text reads like trusted documents than like the raw corpus.

Every word is hashed into a fixed number of bins, and so is the pair that its
ending forms with the ending of the next word, which tells the language and the
style even where the words are rare. The bins' relative frequencies over a set of
trusted documents and over the whole corpus are two multinomials; a text's score
is the mean over its words and pairs of the log ratio of the two. Texts below a
fixed score, and texts that are too short or too repetitive, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import bind, saved, words_of

#: Characters of a word's ending in a pair. The words themselves are hashed whole.
ENDING = 3

#: Bins of the hashed words and pairs. The model has one number for each.
BINS = 1 << 16

#: A bin that the corpus fills this often counts half as much as a frequent one: a rare word tells little of a text.
RARE = 10

#: Most trusted documents that the target frequencies are taken from.
TRUSTED_LIMIT = 50_000

#: Lowest mean log ratio of a kept text.
THRESHOLD = -0.25

WINDOW = 8


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _pairs(words: Column) -> Column:
    """Hash of every word's ending with that of the next word; the last one pairs with the end."""
    ends = F.transform(words, lambda w: F.xxhash64(F.substring(w, -ENDING, ENDING)))
    return bind(ends, lambda e: F.zip_with(e, F.slice(e, 2, F.greatest(F.size(e), F.lit(1))), lambda a, b: F.xxhash64(a, b)))


def _bin(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BINS)).cast("int")


def _counts(texts: DataFrame) -> DataFrame:
    grams = bind(words_of(F.col("text")), lambda words: F.concat(_hashes(words), _pairs(words)))
    grams = texts.select(F.explode(grams).alias("gram"))
    return grams.groupBy(_bin(F.col("gram")).alias("bin")).agg(F.count("*").alias("n"))


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """``doc_id`` of up to ``limit`` documents labelled as good, picked by hash."""
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def log_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``, the log ratio of trusted to raw frequency of every bin.

    The raw frequencies are smoothed by one per bin. The trusted ones are mixed
    with the raw ones, one part to two, so that a bin without trusted texts
    counts the same for a small corpus and a large one. Bins that are rare in
    the corpus count less. Without trusted documents every ratio is zero.
    """
    texts = documents.select("doc_id", "text")
    raw = _counts(texts).withColumnRenamed("n", "raw")
    good = _counts(texts.join(F.broadcast(trusted), "doc_id", "left_semi")).withColumnRenamed("n", "good")
    bins = documents.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin"))
    counts = bins.join(raw, "bin", "left").join(good, "bin", "left").na.fill(0)
    sums = counts.agg(
        F.array_sort(F.collect_list(F.struct("bin", "raw", "good"))).alias("bins"),
        F.sum("raw").alias("all_raw"),
        F.sum("good").alias("all_good"),
    )

    def ratio(b: Column) -> Column:
        raw_share = (b["raw"] + 1) / (F.col("all_raw") + BINS)
        prior = F.greatest(F.col("all_good") / 2, F.lit(1.0))
        known = b["raw"] / (b["raw"] + RARE)
        return known * F.log((b["good"] + prior * raw_share) / (F.col("all_good") + prior) / raw_share)

    return sums.select(F.transform("bins", ratio).alias("ratios"))


def _score(words: Column, hashes: Column, ratios: Column) -> Column:
    """Mean log ratio over a text's words and pairs; null without words."""
    ratio_sums = F.zip_with(hashes, _pairs(words), lambda word, pair: ratios[_bin(word)] + ratios[_bin(pair)])
    total = F.aggregate(ratio_sums, F.lit(0.0), lambda total, both: total + both)
    return F.when(F.size(words) > 0, total / (2 * F.size(words)))


def _covered(windows: Column) -> Column:
    """Words lying in windows whose hash occurs twice or more."""

    def spread(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(WINDOW), b - a))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(order: Column) -> Column:
        """Starts of windows equal to the one before or after them in ``order``."""
        after = F.concat(F.slice(order, 2, F.size(order)), F.array(F.lit(None).cast("struct<hash:long,at:int>")))
        before = F.concat(F.array(F.lit(None).cast("struct<hash:long,at:int>")), order)
        joined = F.arrays_zip(order.alias("own"), after.alias("after"), F.slice(before, 1, F.size(order)).alias("before"))
        twice = F.filter(
            joined,
            lambda x: (x["own"]["hash"].eqNullSafe(x["after"]["hash"])) | (x["own"]["hash"].eqNullSafe(x["before"]["hash"])),
        )
        return F.array_sort(F.transform(twice, lambda x: x["own"]["at"]))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return bind(F.array_sort(placed), lambda order: bind(repeated(order), spread))


def _repeat_words(hashes: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur twice or more in the text, the first included."""

    def windows(n: Column) -> Column:
        starts = F.sequence(F.lit(0), n - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_covered(found))

    return F.when(F.size(hashes) > WINDOW, bind(windows(F.size(hashes)), count)).otherwise(F.lit(0)).cast("long")


def _line_repeats(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def quality_rules(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with a column ``quality``, a struct of figures and the verdict.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    (long), ``base_failed`` (under 20 words, or over 30% of them in repeated
    windows), ``score`` and ``kept``. A null text has no words. Without trusted
    labels the scores are zero and only the base rules reject. A column that is
    already called ``quality`` is replaced. Repeated rows get equal results.
    """
    trusted = saved(trusted_documents(labels), "trusted")
    ratios = saved(log_ratios(documents, trusted), "log-ratios")
    text = F.coalesce("text", F.lit(""))

    def figures(words: Column) -> Column:
        return bind(_hashes(words), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _line_repeats(text).cast("long").alias("n_dup_lines"),
            _repeat_words(hashes).alias("n_repeat_words"),
            _score(words, hashes, F.col("ratios")).alias("score"),
        ))

    def judged(x: Column) -> Column:
        failed = (x["n_words"] < 20) | (100 * x["n_repeat_words"] > 30 * x["n_words"])
        kept = ~failed & (F.coalesce(x["score"], F.lit(0.0)) >= threshold)
        return x.withField("base_failed", failed).withField("kept", kept)

    rows = documents.select(F.struct("*").alias("row")).withColumn("ratios", ratios.scalar())
    rows = rows.select("row", F.col("row.text").alias("text"), "ratios")
    rows = rows.select("row", bind(bind(words_of(text), figures), judged).alias("found"))
    return rows.select(F.col("row").withField("quality", F.col("found")).alias("row")).select("row.*")


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep, unchanged."""
    judged = quality_rules(documents.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text")), labels, threshold)
    return judged.filter("quality.kept").select("row.*")
