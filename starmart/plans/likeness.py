"""The catalog songs most like plays that match none, found by common words.

Two texts are as alike as the share of their words that both have.  For a
share of at least t, two sets of words must have one in common among the
rarest (1 - t) n + 1 of each.  Only songs that share such a word in the title
and another in the artist's name are compared, so common words bring no large
group together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize

FIELDS = ("title_words", "name_words")


def word_set(text: Column | str) -> Column:
    """The distinct lower-case runs of letters, marks and digits, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)))


def likeness(a: Column, b: Column) -> Column:
    """Common words by all words of two sets that aren't both empty."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def rarest_words(sets: DataFrame, field: str, at_least: float) -> DataFrame:
    """For each set in ``field``, the words one of which a set as alike as
    ``at_least`` has among its own, in a column ``word``."""
    each = sets.select(field).distinct().select(field, F.explode(field).alias("word"))
    ranked = each.join(each.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").groupBy(field).agg(
        F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words")
    )
    # The small amount keeps rounding from raising a whole number.
    needed = F.ceil(F.size(field) * F.lit(at_least) - 1e-9).cast("int")
    return ranked.select(field, F.explode(F.slice("words", 1, F.size(field) - needed + 1)).alias("word"))


def likely_songs(unmatched: DataFrame, songs: DataFrame, at_least: float = 0.5) -> DataFrame:
    """For each (song, artist) of ``unmatched`` the catalog record of at least one
    whole second that is most like it, if title and name both reach ``at_least``.

    ``similarity`` is the smaller of the two; ties go to the smallest song id,
    title and name.  Records with the same words are compared once."""
    d = F.col("duration")
    catalog = songs.where((d >= 1) & ~F.isnan(d.cast("double")) & F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    catalog = catalog.groupBy(word_set("title").alias(FIELDS[0]), word_set("artist_name").alias(FIELDS[1])).agg(
        F.min(F.struct("song_id", "title", "artist_name")).alias("record")
    )
    plays = unmatched.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        "song", "artist", "plays", word_set("song").alias(FIELDS[0]), word_set("artist").alias(FIELDS[1])
    )
    plays, catalog = materialize(plays, "unmatched"), materialize(catalog, "catalog-words")

    sought = plays.select(*FIELDS).distinct()
    both = sought.unionByName(catalog.select(*FIELDS))
    keys = {field: rarest_words(both, field, at_least) for field in FIELDS}

    def keyed(sets: DataFrame) -> DataFrame:
        for i, field in enumerate(FIELDS):
            sets = sets.join(keys[field].withColumnRenamed("word", f"key_{i}"), field)
        return sets

    ours = keyed(sought)
    theirs = keyed(catalog).withColumnsRenamed({f: f"their_{f}" for f in FIELDS})
    similarity = F.least(*(likeness(F.col(f), F.col(f"their_{f}")) for f in FIELDS))
    best = ours.join(theirs, ["key_0", "key_1"]).withColumn("similarity", similarity).where(F.col("similarity") >= at_least).groupBy(*FIELDS).agg(
        F.min(F.struct((-F.col("similarity")).alias("unlike"), "record")).alias("best")
    )
    return plays.join(best, list(FIELDS)).select("song", "artist", "plays", "best.record.*", (-F.col("best.unlike")).alias("similarity"))
