"""Cleaning documents line by line, then judging what is left.

Each line is held against three rules (punctuation, navigation,
boilerplate).  Lines that fail are taken out, and a document is rejected if
too much of its text went with them, if it is very short, or if most of it
repeats itself.  Everything is a column expression over one row, so there
is no shuffle."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words: space, tab, line feed and the like.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A sentence ends in one of these, in whatever script.
SENTENCE_ENDS = ".!?…‼⁇⁈⁉。！？｡．﹒﹖﹗।॥؟۔։՜՞።፧፨᙮᠃᠉។៕၊။།༎꓿꘎꘏꣎꣏꩝꩞꩟꯫𑁇𑁈"
#: Thai and Lao end sentences with a blank.
UNMARKED_SCRIPTS = "[\u0e00-\u0eff]"
MARKS = "!?#*$%&|<>=_~^{}[]\\/•·»›"
SEPARATORS = "|>•·»›"
#: Links that make up menus; a line of nothing else is navigation.
MENU_WORDS = (
    "home", "menu", "search", "log in", "login", "log out", "logout", "sign in", "sign up", "register", "next",
    "previous", "back", "back to top", "read more", "share", "print", "contact", "contact us", "about", "about us", "sitemap",
)
#: Phrases of notices that sites put on every page.
NOTICES = (
    "all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
    "privacy policy", "datenschutzerklärung", "politique de confidentialité", "política de privacidad",
    "terms of use", "terms of service", "cookie policy", "uses cookies", "enable javascript", "lorem ipsum",
    "subscribe to our newsletter",
)


ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    """The runs of characters other than BLANKS."""
    return F.filter(F.split(F.translate(text, BLANKS[1:], " " * 5), " "), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs at least twice.

    Runs are compared by 64-bit hashes; only texts with two equal ones are
    sorted to find where they are."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")),
    )

    def in_text(runs: Column) -> Column:
        ordered = F.sort_array(runs)
        return F.aggregate(
            F.transform(F.array(ordered), lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))),
            F.lit(0),
            lambda _, found: F.size(F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))),
        )

    judged = F.transform(
        F.array(runs), lambda r: F.when(F.size(F.array_distinct(F.transform(r, lambda x: x["h"]))) < F.size(r), in_text(r)).otherwise(0)
    )
    return F.when(F.size(words) < 4, 0).otherwise(F.get(judged, F.lit(0)))


def has_notice(text: Column) -> Column:
    lowered = F.lower(text)
    return reduce(or_, (F.contains(lowered, F.lit(x)) for x in NOTICES))


def line_fails(line: Column, may_have_notice: Column) -> Column:
    """True for a line with words that breaks a rule:

    * punctuation: no sentence ends in it (in scripts that mark the end), or marks other than full stops and
      commas make up over a tenth of it (three are free);
    * navigation: it has three or more separators of links, or consists of
      menu words;
    * boilerplate: it holds a notice found on every page of a site (looked
      for only where the document ``may_have_notice``)."""
    endless = (F.translate(line, SENTENCE_ENDS, "") == line) & ~line.rlike(UNMARKED_SCRIPTS)
    unpunctuated = endless | (10 * (_count_of(line, MARKS) - 3) > F.char_length(line))
    menu = "|".join(MENU_WORDS)
    navigation = (_count_of(line, SEPARATORS) >= 3) | line.rlike(rf"(?i)^\W*(?:(?:{menu})(?:\W+|$))+$")
    return (F.translate(line, BLANKS, "") != "") & (unpunctuated | navigation | (may_have_notice & has_notice(line)))


def clean_lines(docs: DataFrame, min_kept_percent: int = 50, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Adds to each document its counts, ``clean_text`` (the lines that pass)
    and the verdict ``kept``.

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word
    equal to an earlier one) and n_repeat_words (words in a run of three that
    occurs again).  ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeated_percent`` of them repeated.  ``kept``: not base_failed, and
    the passing lines hold at least ``min_kept_percent`` of the characters of
    words.  A NULL text has no words and fails; rows are judged one by one, so
    repeated rows get equal results.  Columns of these names are replaced."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = lambda s: F.char_length(F.translate(s, BLANKS, ""))
    lines = F.split(text, "\n")
    parsed = docs.withColumns({"_words": words_of(text), "_full": F.filter(lines, lambda x: F.translate(x, BLANKS, "") != ""), "_notice": has_notice(text)})
    found = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        bare(text).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
        F.array_join(F.filter(lines, lambda x: ~line_fails(x, F.col("_notice"))), "\n").alias("clean_text"),
    )
    # As the output of a generator this is worked out once, also where a
    # caller filters by it.
    kept_columns = [f"`{c}`" for c in docs.columns if c not in ADDED]
    counted = parsed.select(*kept_columns, F.inline(F.array(found)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    enough = 100 * bare(F.col("clean_text")) >= min_kept_percent * F.col("word_chars")
    return counted.withColumns({"base_failed": failed, "kept": ~failed & enough})
