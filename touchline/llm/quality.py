"""Quality rules whose thresholds follow each language and source.

Per language and source, quantile sketches describe how texts usually look; a document is dropped when it lies
far outside. Sketches are built before the shuffle and merge exactly as their inputs do, so a dominant source
costs no more than its sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import SPACE, pinned, read

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Scores by which a document can be an outlier: a count, its least step, and the total that it is a share of. The least
#: repeat of words is two windows of three.
SCORES = {
    "symbols_per_word": ("n_symbols", 1, "n_words"), "dup_line_share": ("n_dup_lines", 1, "n_lines"),
    "repeated_share": ("n_repeat_words", 6, "n_words"), "word_length": ("word_chars", 1, "n_words")}
#: Groups with fewer documents use the sketches of their language, merged over its sources.
MIN_GROUP = 200


def word_array(text: Column) -> Column:
    """The words of a text in order; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    ``n_repeat_words`` counts the words inside 3-word windows found at least twice in the text. Windows are
    compared by 64-bit hash within one text; sorting them with their positions finds the repeats, which is done
    only for texts that have any.
    """
    others = [c for c in docs.columns if c != "text"]
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    symbols = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", ""))
    split = docs.select(*others, word_array(F.col("text")).alias("_words"), lines.alias("_lines"), symbols.cast("long").alias("n_symbols"))
    hashed = split.select(
        *others, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(_words) < 3, cast(array() as array<bigint>),
                     transform(slice(_words, 1, size(_words) - 2), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])))""").alias("_windows"))
    sorted_windows = hashed.withColumn("_sorted", F.expr("""
        if(size(array_distinct(_windows)) = size(_windows), null, array_sort(transform(_windows, (h, i) -> named_struct('h', h, 'i', i))))"""))
    starts = sorted_windows.withColumn("_starts", F.expr("""
        sort_array(transform(filter(_sorted, (x, j) -> (j > 0 and _sorted[j - 1].h = x.h) or (j + 1 < size(_sorted) and _sorted[j + 1].h = x.h)), x -> x.i))"""))
    # Each repeated window adds the words up to the next one's start, three at most.
    covered = F.expr("""
        coalesce(aggregate(_starts, named_struct('n', 0L, 'end', 0), (a, p) -> named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3), a -> a.n), 0L)""")
    return starts.select(*others, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", covered.alias("n_repeat_words"))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add the scores that thresholds are set on; 0 for texts without words."""
    return counts.withColumns({
        score: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) for score, (part, _, whole) in SCORES.items()})


def adaptive_fences(scored: DataFrame, width: float = 23.0, min_group: int = MIN_GROUP) -> DataFrame:
    """``lang``, ``source`` and, for each score, the range ``<score>_low`` to ``<score>_high`` of usual texts.

    The reach is ``width`` times the distance from the median to the nearer quartile, or times the least step of the
    score in a text of the group's median size, so that one symbol more than usual is no outlier where texts hardly
    differ. No range is set in units of a score: all come from the sketches. Outliers widen the reach only if they are
    half of a group on one side, or a quarter on each. The range goes that far beyond the 10th and 90th percentile; one
    that lies out of the median's own reach is among outliers, and the median takes its place. Shares are measured as
    odds, which have no upper end, so that widely varying shares leave a range too. A group under ``min_group``
    documents uses its language's merged sketches.
    """
    totals = sorted({whole for _, _, whole in SCORES.values()})
    sketched = [*SCORES, *totals]
    sketches = scored.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(c).cast("double")).alias(c) for c in sketched))
    languages = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(f"all_{c}") for c in sketched)).withColumnRenamed("lang", "_lang")
    joined = sketches.join(languages, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    quantile = lambda c, q: F.kll_sketch_get_quantile_double(F.when(F.col("n") >= min_group, F.col(c)).otherwise(F.col(f"all_{c}")), F.lit(q))
    quantiles = joined.select("lang", "source", *(quantile(c, 0.5).alias(c) for c in totals),
                              *(quantile(c, q / 100).alias(f"{c}_{q}") for c in SCORES for q in (10, 25, 50, 75, 90)))
    fences = []
    for c, (_, step, whole) in SCORES.items():
        share = c.endswith("_share")
        scaled = lambda x: F.try_divide(x, 1 - x) if share else x
        unscaled = lambda x: x / (1 + x) if share else x
        p10, p25, median, p75, p90 = (F.col(f"{c}_{q}") for q in (10, 25, 50, 75, 90))
        spread = F.least(scaled(median) - scaled(p25), scaled(p75) - scaled(median))
        reach = F.greatest(spread, F.try_divide(F.lit(float(step)), F.col(whole))) * width
        # No score is below 0.
        below = lambda x: unscaled(F.greatest(scaled(x) - reach, F.lit(0.0)))
        above = lambda x: unscaled(scaled(x) + reach)
        fences += [below(F.when(p10 >= below(median), p10).otherwise(median)).alias(f"{c}_low"),
                   above(F.when(p90 <= above(median), p90).otherwise(median)).alias(f"{c}_high")]
    return quantiles.select("lang", "source", *fences)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: under 50 words, or over half the words repeated in 3-word windows. The others are kept when
    every score lies in the usual range of the documents that passed in their language and source. The counts are
    taken once and pinned, as they serve both the sketches and the verdict.

    Null texts count as empty and fail; null languages and sources are groups of their own; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = with_text_counts(docs.select("doc_id", "text", "lang", "source"))
    scored = pinned(with_scores(counts).withColumn("base_failed", base_failed))
    fences = adaptive_fences(scored.where("not base_failed")).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    inside = F.lit(True)
    for c in SCORES:
        inside = inside & F.coalesce(F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high")), F.lit(True))
    matched = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (scored.join(fences, matched, "left").withColumn("kept", ~F.col("base_failed") & inside)
            .select(*scored.columns, "kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every text of ``documents``."""
    return judge_quality(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
