"""Recognising licences by their sentences.

Each sentence of a text is brought to a plain form and looked up among known
sentences of licences; what is found gives a sequence of identifiers.  A rule
names the identifiers that make up a licence, in order.  SPDX tags, as source
files carry them, name their licences outright.  All of it is column expressions
on one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier -> (name, version, date of the version) of the GNU licences.
GNU = {
    "gpl-2": ("general public license", "2", "june 1991"),
    "gpl-3": ("general public license", "3", "29 june 2007"),
    "agpl-3": ("affero general public license", "3", "19 november 2007"),
    "lgpl-2": ("library general public license", "2", "june 1991"),
    "lgpl-2.1": ("lesser general public license", "2.1", "february 1999"),
    "lgpl-3": ("lesser general public license", "3", "29 june 2007"),
}
FSF = " as published by the free software foundation"
LATER = " or at your option any later version"


def _gnu_notices(name: str, version: str, date: str) -> tuple[str, ...]:
    """Sentences that name a GNU licence together with its version, and the
    title of its text."""
    numbered = (f"gnu {name} version {version}", f"gnu {name} v{version}", f"version {version} of the gnu {name}")
    later = ("", " only", " or later", " or any later version", LATER)
    initials = "".join(word[0] for word in name.split())
    number = f" {version}" if "." in version else f" {version}.0"
    short = tuple(f"{gnu}{initials}{x}" for gnu in ("", "gnu ") for x in (f"v{version}", f" v{version}", f" version {version}", f" {version}", number))
    return (
        *dict.fromkeys(f"{under}{x}{end}" for under in ("", "under ") for x in short for end in later[:3]),
        *(f"under {x}{by}{end}" for x in numbered for by in ("", FSF) for end in later),
        *(f"under gnu {name}{FSF} {x}" for x in _versions(version)),
        f"gnu {name} version {version} {date}",
    )


def _versions(version: str) -> tuple[str, ...]:
    return tuple(f"{either}version {version} of the license{end}" for either in ("", "either ") for end in ("", LATER))


#: Creative Commons licences by what they ask for.
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution sharealike",
    "by-nc": "attribution noncommercial",
    "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}
COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _earlier(version: str) -> str:
    """Marks the identifiers of versions before the current one."""
    return "" if version == COMMONS_VERSIONS[0] else f"-{version}"


def _commons_notices(short: str, version: str) -> tuple[str, ...]:
    name = f"creative commons {COMMONS[short]} {version}"
    return (
        f"under cc {short.replace('-', ' ')} {version}", f"cc {short.replace('-', ' ')} {version}", f"{name} international public license",
        *(f"{under}{name}{scope} license" for under in ("under ", "") for scope in (" international", " unported", " generic", "")),
    )


def _titles(name: str, version: str, after: str) -> tuple[str, ...]:
    """A licence named with its version, and with what often follows."""
    numbered = tuple(f"{name} {x}{version}" for x in ("version ", "v ", "v", ""))
    return (*(f"{under}{x}{end}" for under in ("under ", "") for x in numbered for end in ("", after)),)


#: Identifier -> plain forms of the sentence, as ``plain`` gives them.
SENTENCES = {
    "mit-notice": ("under mit license", "mit license", "the mit license", "the mit license mit"),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mit-keep": ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",),
    "isc-grant": tuple(
        f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
        for x in ("or ", "")
    ),
    "isc-notice": ("under isc license", "isc license"),
    "apache-2-notice": ("under apache license version 2.0", "under apache license version 2.0 the license", "under apache 2.0 license", "apache license version 2.0", "apache license version 2.0 january 2004", "apache license version 2.0 january 2004 http www.apache.org licenses", "apache license version 2.0 january 2004 https www.apache.org licenses"),
    "apache-comply": ("you may not use this file except in compliance with the license",),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ),
    "bsd-source": ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    "bsd-advert": ("all advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "bsd-names": ("be used to endorse or promote products derived from this software without specific prior written permission",),
    "bsd-2-notice": ("under bsd 2 clause license",),
    "bsd-3-notice": ("under bsd 3 clause license",),
    **{f"{key}-notice": _gnu_notices(*licence) for key, licence in GNU.items()},
    # headers often have a semicolon between the licence and its version
    **{f"{key}-terms": (f"under gnu {name} general public license{FSF}".replace("  ", " "),) for key, name in {"gpl": "", "agpl": "affero", "library-gpl": "library", "lgpl": "lesser"}.items()},
    **{f"gnu-version-{x}": _versions(x) for x in ("2", "2.1", "3")},
    "mpl-2-notice": ("this source code form is subject to the terms of the mozilla public license v 2.0", "under mozilla public license version 2.0", "mozilla public license version 2.0"),
    "cc0-notice": ("under cc0 1.0", "under cc0", "cc0 1.0 universal"),
    **{f"cc-{short}{_earlier(x)}-notice": _commons_notices(short, x) for short in COMMONS for x in COMMONS_VERSIONS},
    "boost-notice": _titles("boost software license", "1.0", " august 17th 2003"),
    **{f"epl-{x}-notice": _titles("eclipse public license", x, f" which is available at https www.eclipse.org legal epl {x}") for x in ("1.0", "2.0")},
    "public-domain": ("this is free and unencumbered software released into the public domain",),
    "reserved": ("all rights reserved",),
}

#: Licence -> sequences of identifiers, any one of which shows it.
RULES = {
    "MIT": (("mit-notice",), ("mit-grant", "mit-keep")),
    "ISC": (("isc-notice",), ("isc-grant",)),
    "Apache-2.0": (("apache-2-notice",), ("apache-2-notice", "apache-comply")),
    "BSD-2-Clause": (("bsd-2-notice",), ("bsd-grant", "bsd-source", "bsd-binary")),
    "BSD-3-Clause": (("bsd-3-notice",), ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    "BSD-4-Clause": (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-names"),),
    "GPL-2.0": (("gpl-2-notice",), ("gpl-terms", "gnu-version-2")),
    "GPL-3.0": (("gpl-3-notice",), ("gpl-terms", "gnu-version-3")),
    "AGPL-3.0": (("agpl-3-notice",), ("agpl-terms", "gnu-version-3")),
    "LGPL-2.0": (("lgpl-2-notice",), ("library-gpl-terms", "gnu-version-2")),
    "LGPL-2.1": (("lgpl-2.1-notice",), ("lgpl-terms", "gnu-version-2.1")),
    "LGPL-3.0": (("lgpl-3-notice",), ("lgpl-terms", "gnu-version-3")),
    "MPL-2.0": (("mpl-2-notice",),),
    "CC0-1.0": (("cc0-notice",),),
    **{f"CC-{short.upper()}-{x}": ((f"cc-{short}{_earlier(x)}-notice",),) for x in COMMONS_VERSIONS for short in COMMONS},
    "BSL-1.0": (("boost-notice",),),
    **{f"EPL-{x}": ((f"epl-{x}-notice",),) for x in ("1.0", "2.0")},
    "Unlicense": (("public-domain",),),
    "all rights reserved": (("reserved",),),
}

#: Licence -> identifiers after which its sentences are those of a longer one.
UNLESS_FOLLOWED = {"BSD-2-Clause": ("bsd-advert", "bsd-names")}

#: Every known sentence has one of these, so others need no look-up.
HINTS = ("licen", "permi", "copyright", "redistribut", "reserved", "advertising", "unencumbered", "cc by", "cc-by", "cc0", "gpl")


def hinted(text: Column) -> Column:
    found = F.lit(False)
    for hint in HINTS:
        found = found | F.contains(text, F.lit(hint))
    return found


def sentences(text: Column) -> Column:
    """Parts that end at a stop, colon or semicolon, or at a line without
    words; the stop of "v. 2.0" ends none."""
    return F.split(text, r"(?<=[.:;!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n")


def plain(sentence: Column) -> Column:
    """Words only, without what differs from text to text: what is licensed,
    whose names are protected, and titles or numbers before a clause."""
    words = F.trim(F.regexp_replace(sentence, r"(?:[^\p{L}\p{N}.]|\.(?![\p{L}\p{N}]))+", " "))
    before = r"^.*\b(?:licensed|released|distributed|available|published|provided|(?:re)?distribute (?:it|them) and or modify (?:it|them)) under "
    words = F.regexp_replace(words, before + r"(?:the terms (?:and conditions )?of )?(?:the |an? )?", "under ")
    return F.regexp_replace(words, r"^.*\b(?=permission is hereby granted free|permission to use copy|redistributions? (?:and use in|of|in) |be used to endorse or promote )", "")


#: A licence's name in an SPDX tag, and words that are none.
SPDX_NAME = r"\w(?:[\w.-]*\w)?\+?"
SPDX_WORDS = ("AND", "OR", "NONE", "NOASSERTION")


def tagged(text: Column) -> Column:
    """The licences that SPDX tags name, each once, without exceptions and
    without "only" or "or later".  Known names get their usual case."""
    more = rf"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{SPDX_NAME})*"
    tags = F.regexp_extract_all(text, F.lit(rf"\b(?i:SPDX-License-Identifier):[ \t(]*({SPDX_NAME}{more})"), 1)
    licences = F.transform(tags, lambda t: F.regexp_replace(t, rf"\bWITH[ \t(]+{SPDX_NAME}", ""))
    each = F.flatten(F.transform(licences, lambda t: F.regexp_extract_all(t, F.lit(SPDX_NAME), 0)))
    each = F.filter(each, lambda x: ~x.isin(*SPDX_WORDS))
    bare = F.transform(each, lambda x: F.regexp_replace(x, r"(?i)(?:-only|-or-later|\+)$", ""))
    usual = F.create_map(*(F.lit(x) for name in RULES for x in (name.lower(), name)))
    return F.array_distinct(F.transform(bare, lambda x: F.coalesce(F.element_at(usual, F.lower(x)), x)))


def find_licences(docs: DataFrame) -> DataFrame:
    """Adds ``licence_sentences``, the identifiers of the known sentences in
    the order of the text, and ``licences``, those whose rule they meet.

    Sentences end at a stop, colon or semicolon.  Each is looked up as a whole,
    as licence texts run over lines, and line by line, as short notices often
    have no stop; what either shows counts.  Up to three other sentences may
    stand between those of a rule, such as a list of names.  The longer BSD
    licences are not also reported as the two-clause one.  Licences named by SPDX
    tags follow, also unknown ones; their identifiers are "spdx:" and the name.
    A NULL or empty text has neither; rows are judged one by one.  Columns of
    these names are replaced."""
    docs = docs.drop("licences", "licence_sentences")
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = F.lower(whole)
    known = F.create_map(*(F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)))
    name = lambda s: F.when(hinted(s), F.element_at(known, plain(s)))
    read = lambda s: F.struct(F.array_compact(F.transform(F.split(s, "\n"), name)).alias("lines"), name(s).alias("whole"))
    both = lambda x: F.when(x["whole"].isNull() | F.array_contains(x["lines"], x["whole"]), x["lines"]).otherwise(F.array_append(x["lines"], x["whole"]))
    names = F.transform(F.transform(sentences(text), read), both)
    names = F.flatten(F.transform(names, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.lit("-")))))
    none = F.array().cast("array<string>")
    tags = F.when(F.contains(text, F.lit("spdx-license-identifier")), tagged(whole)).otherwise(none)
    # The document is kept in one column, so that no name of its own is in the way.
    named = docs.select(F.struct("*").alias("doc"), F.when(hinted(text), names).otherwise(none).alias("names"), tags.alias("tags"))
    named = named.withColumn("row", F.concat(F.lit(" "), F.array_join("names", " "), F.lit(" ")))
    gap = r" (?:- ){0,3}"
    unless = {licence: f"(?!(?:- ){{0,3}}(?:{'|'.join(names)}) )" for licence, names in UNLESS_FOLLOWED.items()}
    met = lambda licence, rules: F.col("row").rlike("|".join(" " + gap.join(rule) + " " + unless.get(licence, "") for rule in rules))
    found = F.array_compact(F.array(*(F.when(met(licence, rules), F.lit(licence)) for licence, rules in RULES.items())))
    known_names = F.filter("names", lambda x: x != "-")
    return named.select(
        "doc.*",
        F.concat(known_names, F.transform("tags", lambda x: F.concat(F.lit("spdx:"), x))).alias("licence_sentences"),
        F.array_union(F.when(F.size(known_names) > 0, found).otherwise(none), "tags").alias("licences"),
    )
