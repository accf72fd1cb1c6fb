"""Quality rules whose limits adapt to each language and source.

Fixed limits fit one corpus and fail on the next. Here each measure of a document is
compared with a fence drawn from the documents of the same language and source: an upper
quantile plus a multiple of its distance to the median. Quantiles come from KLL sketches,
which Spark merges across tasks, and once more across sources. A group's fence is averaged
with that of its language, which weighs as much as ``LANGUAGE_WEIGHT`` documents, so small
groups lean on their language. Everything is built from SQL functions, without Python in the
data path.

Most documents have no symbols and no repeated lines at all, so that their quantiles don't
spread. For these measures, values below a small limit are always accepted.

A document also fails on two plain grounds: fewer than ten words, or more than a fifth of
its words in repeated five-word windows.

Words are runs of anything but ASCII white space. A null or empty text has no words and
fails. Null languages and sources form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.rows import carry, restore, settle

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
LANGUAGE_WEIGHT = 200
#: Measures held against a fence, with the values that are accepted in any case.
FENCED = {"symbols_per_char": 0.02, "chars_per_word": 0.0, "duplicate_line_share": 0.2}
#: The upper quantile, and the distance of the fence from it, in distances from the median to it.
UPPER, REACH = 0.85, 8.0
#: That distance counts as this share of the median at least.
LEAST_SPREAD = 0.04


def _repeated_words() -> Column:
    """Words in windows that occur twice or more, from sorted (window, position) pairs."""
    near = lambda i: F.get(F.col("_pairs"), i)["h"]
    return F.filter(
        "_pairs",
        lambda p, i: p["h"].eqNullSafe(near(i - 1)) | p["h"].eqNullSafe(near(i + 1)),
    )


def measure(docs: DataFrame, text: str) -> DataFrame:
    """Add ``quality``: a struct of counts taken over the whole text."""
    clean = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(clean, SPACES), lambda w: w != "")
    lines = F.filter(F.split(clean, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    count = F.size("_words")
    windows = F.when(
        count >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.greatest(count - WINDOW, F.lit(0))), window),
    )
    pairs = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - p, F.lit(WINDOW))),
        ),
        F.lit(0),
        lambda total, n: total + n,
    )
    quality = F.struct(
        count.cast("long").alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.col("_lines").cast("long").alias("n_lines"),
        F.col("_dup_lines").cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    symbols = F.length(clean) - F.length(F.translate(clean, SYMBOLS, ""))
    carried = settle(carry(docs, text=text), _words=words, _line_list=lines, _symbols=symbols)
    carried = settle(
        carried,
        _windows=windows,
        _chars=F.length(F.array_join("_words", "")),
        _lines=F.size("_line_list"),
        _dup_lines=F.size("_line_list") - F.size(F.array_distinct("_line_list")),
    )
    carried = settle(carried, _pairs=pairs)
    carried = settle(carried, _starts=F.sort_array(F.transform(_repeated_words(), lambda p: p["i"])))
    return restore(docs, settle(carried, quality=quality), quality="quality")


def _fenced() -> dict[str, Column]:
    q = F.col("quality")
    per = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return {
        "symbols_per_char": per(q["n_symbols"], q["word_chars"]),
        "chars_per_word": per(q["word_chars"], q["n_words"]),
        "duplicate_line_share": per(q["n_dup_lines"], q["n_lines"]),
    }


def fences(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """One row per language and source with the highest accepted value of each measure."""
    sketches = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(x.cast("double"), F.lit(400)).alias(k) for k, x in _fenced().items()],
    ).checkpoint()  # few rows, which are read twice below, unlike the texts
    wide = sketches.groupBy("_lang").agg(
        *[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in FENCED]
    ).withColumnRenamed("_lang", "_all_lang")
    both = sketches.join(wide, F.col("_lang").eqNullSafe(F.col("_all_lang")))

    def drawn(sketch: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(p)) for p in (0.5, UPPER))
        return upper + REACH * F.greatest(upper - middle, LEAST_SPREAD * middle)

    def fence(k: str) -> Column:
        both = F.col("n") * drawn(k) + LANGUAGE_WEIGHT * drawn(f"all_{k}")
        return F.greatest(both / (F.col("n") + LANGUAGE_WEIGHT), F.lit(FENCED[k]))

    return both.select("_lang", "_source", *[fence(k).alias(f"_most_{k}") for k in FENCED])


def judge(measured: DataFrame, limits: DataFrame, lang: str, source: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the ``quality`` struct of measured documents."""
    q = F.col("quality")
    failed = (q["n_words"] < LEAST_WORDS) | (
        100 * q["n_repeat_words"] > MOST_REPEATED_PERCENT * q["n_words"]
    )
    within = F.lit(True)
    for k, x in _fenced().items():
        within = within & F.coalesce(x <= F.col(f"_most_{k}"), F.lit(True))
    judged = q.withField("base_failed", failed).withField("kept", ~failed & within)
    carried = carry(measured, quality="quality", lang=lang, source=source)
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return restore(measured, carried.join(limits, same, "left"), quality=judged)


def apply_quality_rules(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Add ``quality`` with the counts, ``base_failed`` and ``kept``; all rows stay.

    The fences need one pass over the texts and the verdicts another, so that texts are
    never shuffled.
    """
    measured = measure(docs, text)
    return judge(measured, fences(measured, lang, source), lang, source)
