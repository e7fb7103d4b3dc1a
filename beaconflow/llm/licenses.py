"""License detection with ordered signature rules.

A text is lower-cased (A to Z) and reduced to its words. A cheap search for
keywords decides which rules can match at all; only their patterns run. Where
matches overlap, a match that lies within one of a rule of higher priority is
dropped. Exact phrases are counted apart, and their labels always stay.

Results for odd rows: a null text is an empty one; a text without words or
matches has no labels, no positions and score 0; texts are scanned whole,
however long; equal texts get equal results. Columns named like a new one are
replaced, all others pass through.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from heapq import merge
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, with_fields

#: Phrases that count wherever their words stand one after another, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, a keyword that every match contains, and the names that a license goes by in running text, as patterns over words.
#: Rules further up have priority over those further down.
NAMES = (
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: agpl)?(?: v(?:ersion)?)? ?3"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:v(?:ersion)?)? ?3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license(?: lgpl)?(?: v(?:ersion)?)? ?3"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: lgpl)?(?: v(?:ersion)?)? ?2 1"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2", "library general", r"(?:gnu )?library general public license"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion)?)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion)?)? ?2 1"),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion)?)? ?2(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3", "general public", r"(?:gnu )?general public license(?: gpl)?(?: v(?:ersion)?)? ?3"),
    ("gpl-2", "general public", r"(?:gnu )?general public license(?: gpl)?(?: v(?:ersion)?)? ?2"),
    ("gpl-1", "general public", r"(?:gnu )?general public license(?: gpl)?(?: v(?:ersion)?)? ?1"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:v(?:ersion)?)? ?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:v(?:ersion)?)? ?2(?: 0)?"),
    ("gpl-1", "gpl", r"(?:gnu )?gpl ?(?:v(?:ersion)?)? ?1(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version 1 [123])?"),
    ("apache-2", "apache", r"apache(?: software)? license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("apache-2", "apache", r"apache 2(?: 0)?(?: license)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: v(?:ersion)?)? ?1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"(?:the )?mit(?: x11)? licen[sc]e"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "mit no attribution", r"mit no attribution"),
    ("bsd-4", "bsd", r"(?:4|four) clause bsd(?: license)?|original bsd license"),
    ("bsd-3", "bsd", r"(?:3|three) clause bsd(?: license)?|(?:new|modified|revised) bsd license|bsd 3 clause"),
    ("bsd-2", "bsd", r"(?:2|two) clause bsd(?: license)?|simplified bsd license|bsd 2 clause|freebsd license"),
    ("bsd-0", "bsd", r"zero clause bsd|0bsd|bsd zero clause"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "isc", r"isc license"),
    ("isc", "permission to use copy", r"permission to use copy modify and or distribute this software for any purpose"),
    ("mpl-2", "mozilla", r"mozilla public license(?: mpl)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: mpl)?(?: v(?:ersion)?)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2", "eclipse", r"eclipse public license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("edl", "eclipse", r"eclipse distribution license"),
    ("cddl", "common development", r"common development and distribution license(?: cddl)?(?: version 1 [01])?"),
    ("cpl", "common public", r"common public license(?: version 1 0)?"),
    ("eupl", "european union", r"european union public licen[sc]e(?: v ?1 [012])?"),
    ("artistic-2", "artistic", r"artistic license 2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("boost", "boost", r"boost software license(?: version 1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("python", "python", r"python(?: software foundation)? license(?: version 2)?"),
    ("python", "psf license", r"psf license(?: version 2)?"),
    ("openssl", "openssl", r"openssl license"),
    ("php", "php", r"php license(?: version 3(?: 01?)?)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("ncsa", "ncsa", r"university of illinois ncsa open source license|ncsa license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("ofl", "open font", r"(?:sil )?open font license(?: version)?(?: 1 [01])?"),
    ("odbl", "open database", r"open database license"),
    ("odbl", "odbl", r"odbl"),
    ("odc-by", "open data commons", r"open data commons attribution license"),
    ("pddl", "open data commons", r"open data commons public domain dedication(?: and)?(?: license)?"),
    ("bsl", "business source", r"business source license(?: 1 1)?"),
    ("sspl", "server side public", r"server side public license(?: v(?:ersion)?)?(?: ?1)?"),
    ("elastic", "elastic", r"elastic license(?: 2(?: 0)?)?"),
    ("openrail", "openrail", r"(?:bigscience |creativeml )?openrail(?: m)?(?: license)?"),
    ("openrail", "open rail", r"(?:bigscience |creativeml )?open rail(?: m)?(?: license)?"),
    ("llama", "llama", r"llama(?: \d)* community license"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|is in) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("afl-3", "academic free", r"academic free license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("afl", "academic free", r"academic free license"),
    ("osl-3", "open software", r"open software license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("osl", "open software", r"open software license"),
    ("ecl-2", "educational community", r"educational community license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("ecl", "educational community", r"educational community license"),
    ("ms-pl", "microsoft public", r"microsoft public license(?: ms pl)?"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license(?: ms rl)?"),
    ("apsl-2", "apple public", r"apple public source license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("apsl", "apple public", r"apple public source license"),
    ("ipl", "ibm public", r"ibm public license(?: version 1 0)?"),
    ("npl", "netscape public", r"netscape public license(?: version 1 [01])?"),
    ("spl", "sun public", r"sun public license(?: version 1 0)?"),
    ("qpl", "q public", r"q public license(?: version 1 0)?"),
    ("lppl", "latex project", r"latex project public license(?: version 1 [0-3])?"),
    ("lppl", "lppl", r"lppl"),
    ("zpl", "zope public", r"zope public license(?: version [12] [01])?"),
    ("cecill-b", "cecill b", r"cecill b(?: licen[sc]e)?"),
    ("cecill-c", "cecill c", r"cecill c(?: licen[sc]e)?"),
    ("cecill", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?(?: agreement)?"),
    ("upl", "universal permissive", r"universal permissive license(?: v(?:ersion)? ?1 0)?"),
    ("mulan-psl-2", "mulan psl", r"mulan psl ?v2"),
    ("mulan-psl-2", "mulan permissive", r"mulan permissive software license ?v(?:ersion )?2"),
    ("blueoak", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("parity", "parity public", r"parity public license(?: [67] 0 0)?"),
    ("polyform-nc", "polyform noncommercial", r"polyform noncommercial license(?: 1 0 0)?"),
    ("polyform-sb", "polyform small", r"polyform small business license(?: 1 0 0)?"),
    ("polyform-shield", "polyform shield", r"polyform shield license(?: 1 0 0)?"),
    ("cpal", "common public attribution", r"common public attribution license(?: version 1 0)?"),
    ("rpl", "reciprocal public", r"reciprocal public license(?: 1 [15])?"),
    ("sleepycat", "sleepycat", r"sleepycat(?: public)? license"),
    ("watcom", "watcom", r"sybase open watcom public license(?: version 1 0)?"),
    ("vim", "vim license", r"vim license"),
    ("ruby", "ruby license", r"ruby license"),
    ("json", "json license", r"json license"),
    ("curl", "curl license", r"curl license"),
    ("libpng", "libpng", r"libpng license(?: version 2)?"),
    ("libtiff", "libtiff", r"libtiff license"),
    ("imagemagick", "imagemagick", r"imagemagick license"),
    ("freetype", "freetype", r"freetype(?: project)? license"),
    ("ijg", "independent jpeg", r"independent jpeg group license"),
    ("icu", "icu license", r"icu license"),
    ("unicode", "unicode", r"unicode license(?: v3)?"),
    ("w3c", "w3c", r"w3c software(?: notice)?(?: and)?(?: document)? license"),
    ("x11", "x11 license", r"x11 license"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("beerware", "beer ware", r"beer ware license"),
    ("beerware", "beerware", r"beerware(?: license)?"),
    ("commons-clause", "commons clause", r"commons clause(?: license condition)?"),
    ("fal", "free art", r"free art license(?: 1 [0-3])?"),
    ("ogl-uk", "open government", r"open government licen[sc]e(?: v(?:ersion)?)?(?: ?[123](?: 0)?)?"),
    ("etalab-2", "etalab", r"etalab open licen[sc]e(?: 2 0)?"),
    ("dl-de-by-2", "datenlizenz", r"datenlizenz deutschland namensnennung(?: version)? 2 0"),
    ("dl-de-zero-2", "datenlizenz", r"datenlizenz deutschland zero(?: version)? 2 0"),
    ("cdla-permissive", "community data", r"community data license agreement permissive(?: version [12] 0)?"),
    ("cdla-sharing", "community data", r"community data license agreement sharing(?: version 1 0)?"),
    ("gemma", "gemma terms", r"gemma terms of use"),
    ("cern-ohl", "cern open hardware", r"cern open hardware licen[sc]e(?: version [12])?"),
    ("solderpad", "solderpad", r"solderpad hardware licen[sc]e"),
    ("ogl", "open game", r"open game license(?: version 1 0a?)?"),
)

#: Label, keyword, and sentences from the licenses themselves and from the notices they ask for.
NOTICES = (
    ("agpl-3", "affero", r"affero general public license as published by the free software foundation(?: inc)?(?: either)? version 3"),
    ("lgpl-3", "lesser", r"lesser general public license as published by the free software foundation(?: inc)?(?: either)? version 3"),
    ("lgpl-2.1", "lesser", r"lesser general public license as published by the free software foundation(?: inc)?(?: either)? version 2 1"),
    ("lgpl-2", "library general", r"library general public license as published by the free software foundation(?: inc)?(?: either)? version 2"),
    ("gpl-3", "general public", r"gnu general public license as published by the free software foundation(?: inc)?(?: either)? version 3"),
    ("gpl-2", "general public", r"gnu general public license as published by the free software foundation(?: inc)?(?: either)? version 2"),
    ("mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd-4", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3", "endorse or promote", r"endorse or promote products derived from this software without specific prior written permission"),
    ("zlib", "held liable for", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("boost", "person or organization", r"to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("isc", "permission to use copy", r"permission to use copy modify and distribute this software for any purpose with or without fee"),
    ("postgresql", "permission to use copy", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", r"do what the fuck you want to public license"),
    ("cc0", "waived all", r"waived all copyright and related or neighboring rights"),
    ("json", "for good not evil", r"the software shall be used for good not evil"),
)

#: The parts that follow "by" in Creative Commons licenses, with their long names.
CC_PARTS = {"": "", "-nc-nd": " non ?commercial no ?deriv(?:ative|ativ)e?s?(?: works)?", "-nc-sa": " non ?commercial share ?alike",
            "-nc": " non ?commercial", "-nd": " no ?deriv(?:ative|ativ)e?s?(?: works)?", "-sa": " share ?alike"}

#: Identifiers that stand after "SPDX-License-Identifier:", as they read once reduced to words.
SPDX = ("agpl-3.0", "lgpl-3.0", "lgpl-2.1", "gpl-3.0", "gpl-2.0", "apache-2.0", "mit-0", "mit", "bsd-4-clause", "bsd-3-clause",
        "bsd-2-clause", "0bsd", "isc", "mpl-2.0", "mpl-1.1", "epl-2.0", "epl-1.0", "cddl-1.0", "eupl-1.2", "artistic-2.0", "bsl-1.0",
        "zlib", "python-2.0", "postgresql", "ncsa", "wtfpl", "unlicense", "ofl-1.1", "odbl-1.0", "pddl-1.0", "cc0-1.0",
        "lgpl-2.0", "gpl-1.0", "apache-1.1", "afl-3.0", "osl-3.0", "ecl-2.0", "ms-pl", "ms-rl", "apsl-2.0", "upl", "x11", "hpnd",
        "vim", "ruby", "json", "curl", "beerware", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: re.Pattern
    certainty: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, those with priority first.

    Notices and declarations ("licensed under ...") come before links, and those before
    plain mentions of the same names.
    """
    whole = lambda p: re.compile(rf"(?<= )(?:{p})(?= )")
    stated = r"(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by)(?: the)?(?: terms of)?(?: the)?"
    cc = [(f"cc-by{k}", "creative", rf"creative commons attribution{long}(?: \d \d)?(?: international| unported)?(?: licen[sc]e)?")
          for k, long in sorted(CC_PARTS.items(), key=lambda p: -len(p[0]))]
    # without "Creative Commons", the word alone isn't a license yet
    cc += [(f"cc-by{k}", "attribution", rf"attribution{long}(?: \d \d)?(?: international| unported)?(?: licen[sc]e)?")
           for k, long in sorted(CC_PARTS.items(), key=lambda p: -len(p[0])) if k]
    cc += [("cc-by", "attribution", r"attribution \d \d (?:international|unported)(?: licen[sc]e)?")]
    cc += [(f"cc-by{k}", "cc by", rf"cc by{k.replace('-', ' ')}(?: \d(?: \d)?)?") for k in sorted(CC_PARTS, key=lambda k: -len(k))]
    cc += [("cc0", "cc0", r"cc0(?: 1(?: 0)?)?(?: universal)?"), ("cc0", "creative", r"creative commons (?:zero|0)"),
           ("cc", "creative", r"creative commons(?: public)? licen[sc]e")]
    named = (*NAMES, *cc)
    links = [(f"cc-by{k}", "creativecommons", rf"creativecommons org licenses by{k.replace('-', ' ')}(?: \d \d)?")
             for k in sorted(CC_PARTS, key=lambda k: -len(k))]
    links += [("cc0", "creativecommons", r"creativecommons org publicdomain zero(?: 1 0)?"),
              ("apache-2", "apache org", r"(?:www )?apache org licenses license 2 0"), ("gpl", "gnu org", r"(?:www )?gnu org licenses(?: gpl)?"),
              ("mit", "opensource", r"opensource org licenses mit"), ("mpl-2", "mozilla org", r"mozilla org mpl 2 0")]
    spdx = [(i.removesuffix(".0").removesuffix("-clause"), "spdx", "spdx license identifier " + re.sub(r"[-.]", " ", i)) for i in SPDX]
    return tuple(
        [Rule(label, key, whole(p), 1.0) for label, key, p in spdx]
        + [Rule(label, key, whole(p), 0.95) for label, key, p in NOTICES]
        + [Rule(label, key, whole(f"{stated} (?:an? )?(?:{p})"), 0.95) for label, key, p in named if label != "proprietary"]
        + [Rule(label, key, whole(p), 0.8) for label, key, p in links]
        + [Rule(label, key, whole(p), 0.6) for label, key, p in named])


#: Lower-cases A to Z and turns every other byte that can't be in a word into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def scan(text: str | None) -> dict:
    """Counts, positions, matches (label, first and last word, certainty) and labels of a whole text."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "matches": []}
    line = f" {b' '.join(words).decode()} " if words else ""
    word_at = lambda at: line.count(" ", 0, at) - 1 if at < 4096 else words_before(at)
    spaces: list[int] = []

    def words_before(at: int) -> int:
        if not spaces:
            spaces.extend(m.start() for m in re.finditer(" ", line))
        low, high = 0, len(spaces)
        while low < high:
            mid = (low + high) // 2
            low, high = (mid + 1, high) if spaces[mid] < at else (low, mid)
        return low - 1

    starts, base = [], set()
    for phrase, label in PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            starts.append(word_at(at + 1))
            base.add(label)
            at = line.find(f" {phrase} ", at + 1)
    kept: list[tuple[int, int, str, float]] = []  # in order of their starts
    for rule in rules():
        if rule.keyword in line:
            # matches of one rule don't overlap, so each is only compared with those of earlier rules
            begins, reach = [a for a, *_ in kept], list(accumulate((b for _, b, *_ in kept), max))
            new = [(*m.span(), rule.label, rule.certainty) for m in rule.pattern.finditer(line)
                   if not (before := bisect_right(begins, m.start())) or reach[before - 1] < m.end()]
            kept = list(merge(kept, new, key=itemgetter(0))) if new else kept
    if starts:
        out |= {"n_base": len(starts), "first_word": min(starts), "last_word": max(starts), "base_labels": ",".join(sorted(base))}
    if starts or kept:
        out["labels"] = ",".join(sorted(base | {label for _, _, label, _ in kept}))
        out["score"] = max([1.0] * bool(starts) + [c for *_, c in kept])
        out["matches"] = [{"label": label, "first_word": word_at(a), "last_word": word_at(b), "certainty": c} for a, b, label, c in sorted(kept)]
    return out


FIELDS = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint", "base_labels": "string",
          "labels": "string", "score": "double",
          "matches": "array<struct<label:string,first_word:bigint,last_word:bigint,certainty:double>>"}


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what :func:`scan` finds in every row's whole text."""
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("certainty", pa.float64())])
    types = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    kind = pa.struct([(k, types.get(t, pa.list_(match))) for k, t in FIELDS.items()])

    @F.arrow_udf(", ".join(f"{k} {t}" for k, t in FIELDS.items()))
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([scan(t.as_py()) for t in batch], kind)

    return with_fields(df, find(F.col(text)), list(FIELDS))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text")).drop("text", "matches")
