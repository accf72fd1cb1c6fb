"""Tell the language of a text by how well sample text of each language helps to compress it.

Each language gets a dictionary of raw text for the zstandard compressor. A text is compressed
whole with every dictionary, and the language with the smallest result wins. Both sides are
reduced to lower-case letters and single blanks first, so that shouting, digits and layout
don't count. Equal sizes go to the language with more training documents.

The sizes are code lengths, hence their differences say how likely each language is: that is
the score. Where the best two sizes are too close, the guess is marked as not sure.

Dictionaries hold distinct pieces with the smallest hashes, taken from a bounded number of
training documents per language, so copies of a text count once. A text that is null or has
no letter is ``und`` (undetermined), as is every text when nothing was learned.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Characters in a piece of a dictionary, and pieces in a dictionary.
PIECE, PIECES = 128, 512
#: Strong enough to find short matches, which tell languages apart.
COMPRESSION = {"strategy": zstandard.STRATEGY_LAZY, "min_match": 4, "write_content_size": False}
LEVEL = 5
#: The second-best size must be larger by this share for a sure guess.
MARGIN = 0.01

_OTHER = re.compile(r"[\W\d_]+")


def letters_of(text: str | None) -> str:
    """Lower-case letters and single blanks; empty without a letter."""
    found = _OTHER.sub(" ", (text or "").lower())
    return found if any(map(str.isalpha, found)) else ""


def learn_languages(
    docs: DataFrame, key: str, text: str, lang: str, training: Column, documents: int = 2000
) -> dict[str, bytes]:
    """A dictionary of sample text per language, the commonest language first.

    It learns from about as many ``documents`` per language, chosen by a hash of their keys,
    among those where ``training`` holds and the language is known.
    """
    known = docs.where(training).select(
        F.xxhash64(key).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang")
    ).where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    common = {r.lang: r.n for r in counts.orderBy(F.desc("n"), "lang").collect()}  # one row per language

    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array) -> pa.Array:
        letters = [letters_of(t.as_py()) for t in texts]
        return pa.array([[t[i : i + PIECE] for i in range(0, len(t), PIECE)] for t in letters], pa.list_(pa.string()))

    span = 1_000_000
    drawn = F.pmod("draw", F.lit(span)) * F.col("n") < F.lit(documents * span)
    chosen = known.join(F.broadcast(counts), "lang").where(drawn)
    found = chosen.select("lang", F.explode(pieces("text")).alias("piece")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    kept = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIECES)
    learned: dict[str, list[str]] = {name: [] for name in common}
    for row in kept.orderBy("place").collect():  # at most PIECES rows per language
        learned[row.lang].append(row.piece)
    return {name: " ".join(found).encode() for name, found in learned.items() if found}


class Identifier:
    """Compresses texts with every dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, **COMPRESSION)
        for name, sample in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors[name] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def identify(self, text: str | None) -> dict:
        letters = letters_of(text).encode()
        if not letters or not self.compressors:
            return {"lang": UNDETERMINED, "score": 0.0, "sure": False}
        sizes = {name: len(c.compress(letters)) for name, c in self.compressors.items()}
        best = min(sizes, key=sizes.get)  # the first of equal ones
        behind = [size - sizes[best] for size in sizes.values()]
        chance = 1 / sum(2.0 ** (-8 * b) for b in behind)
        second = sorted(behind)[1:2]
        return {"lang": best, "score": chance, "sure": not second or second[0] > MARGIN * sizes[best]}


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang``, ``score`` (0 to 1) and ``sure`` of each text."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())])

    @F.arrow_udf("lang string, score double, sure boolean")
    def identify(texts: pa.Array) -> pa.Array:
        identifier = Identifier(dictionaries)
        return pa.array([identifier.identify(t.as_py()) for t in texts], kind)

    return identify(text)
