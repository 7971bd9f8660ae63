"""Many text searches at once over an index of short character runs ("grams").

Every text that contains a search text also contains the grams of its literal
parts. So each search looks up only its rarest gram, and only the texts that
hold it are tested. Testing is exact: the same rules as a single search, ASCII
letters compared case-insensitively, ``%`` and ``_`` as wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.text import ascii_lower
from lakelens.workspace import checkpointed

#: Longest gram; shorter ones serve searches without a literal part of this length.
GRAM = 3


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters, overlapping, in one pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def text_grams(text: Column) -> Column:
    """Distinct grams of every length; the empty one is in every text."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[_runs(text, n) for n in range(1, GRAM + 1)]))


def pattern_grams(pattern: Column) -> Column:
    """Grams that every text matching the pattern holds: the longest that its literal parts give."""

    def of_length(length: int) -> Column:
        return F.flatten(F.transform(F.split(pattern, "[%_]"), lambda part: _runs(part, length)))

    grams = F.array(F.lit(""))
    for length in range(1, GRAM + 1):
        grams = F.when(F.size(of_length(length)) > 0, of_length(length)).otherwise(grams)
    return F.array_distinct(grams)


def search_all(searches: DataFrame, entries: DataFrame, columns: list[str], id_col: str = "id") -> DataFrame:
    """(search_text, id) for each text of ``searches(search_text)`` and each entry with a column that contains it.

    Searches that differ only in ASCII case are looked up once, and a text that
    many entries share is tested once. Null texts match nothing; the empty
    search matches every entry with a text. Repeated rows count once.
    """
    searches = searches.where("search_text IS NOT NULL").select("search_text", ascii_lower(F.col("search_text")).alias("pattern")).distinct()
    held = entries.select(F.col(id_col).alias("id"), F.explode(F.array(*columns)).alias("text")).where("text IS NOT NULL")
    held = held.select("id", ascii_lower(F.col("text")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    texts = checkpointed(held.select("digest", "text").dropDuplicates(["digest"]))

    # long texts stay where they are: the index leads from grams to digests
    index = texts.select("digest", F.explode(text_grams(F.col("text"))).alias("gram"))
    common = index.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    wanted = searches.select("pattern").distinct().select("pattern", F.explode(pattern_grams(F.col("pattern"))).alias("gram"))
    rarest = checkpointed(
        wanted.join(common, "gram", "left")
        .groupBy("pattern").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")).alias("key"))
        .where("key.texts > 0")  # no text holds it: nothing to find
        .select("pattern", "key.gram")
    )
    wildcard = F.col("pattern").rlike("[%_]")
    like = F.like("text", F.concat(F.lit("%"), F.replace("pattern", F.lit("\\"), F.lit("\\\\")), F.lit("%")))
    found = (
        index.join(rarest, "gram").select("digest", "pattern")
        .join(texts, "digest")
        .where(F.when(wildcard, like).otherwise(F.contains("text", "pattern")))
        .select("digest", "pattern")
    )
    matches = found.join(held.select("digest", "id").distinct(), "digest").select("pattern", "id").distinct()
    return matches.join(searches, "pattern").select("search_text", "id")
