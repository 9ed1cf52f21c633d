"""Find license and copyright statements in texts.

A rule is a regular expression over the words of a text, a label and a tier. Statements such
as "licensed under the MIT license" come before bare names, and those before vague hints. A
rule runs only on texts that have all words it needs, which few texts do. Where detections
overlap, one that lies within another of the same or a better tier says nothing new and is
dropped.

All of it is built-in column functions on one row at a time: no shuffle, no join, no Python.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.llm.urls import LOWER, UPPER

#: Strength of evidence by tier: identifier, statement, bare name, hint.
WEIGHTS = (1.0, 0.9, 0.7, 0.4)


class Rule(NamedTuple):
    """``label`` for places that ``phrase`` fits.

    The words of a phrase stand one after another. ``a|b`` is either word and ``a?`` may be
    missing. A ``kept`` rule's detections are never dropped.
    """

    phrase: str
    label: str
    tier: int
    kept: bool = False

    @property
    def pattern(self) -> str:
        """For texts in which every word follows its number and a colon."""
        first, *rest = self.phrase.split()
        parts = [rf"\d+:(?:{first})(?= |$)"]
        for word in rest:
            part = rf" \d+:(?:{word.rstrip('?')})(?= |$)"
            parts.append(f"(?:{part})?" if word.endswith("?") else part)
        return "".join(parts)

    @property
    def needs(self) -> list[str]:
        """Words without which the phrase can't fit."""
        return [w for w in self.phrase.split() if re.fullmatch(r"[a-z0-9]+", w)]


#: These are reported with their places.
PLACED_RULES = (
    Rule("cc by", "cc-by", 2, kept=True),
    Rule("general public license", "gpl", 2, kept=True),
    Rule("all rights reserved", "reserved", 2, kept=True),
)

_L = "license|licence"
# Names of licenses as texts write them; the version, where one is known, is part of the label.
_NAMES = {
    "apache-2.0": f"apache software? {_L} version? 2 0?", "apache-1.1": f"apache software? {_L} version? 1 1",
    "apache": f"apache software? {_L}", "mit": f"mit {_L}", "expat": f"expat {_L}", "isc": f"isc {_L}",
    "bsd-2-clause": f"bsd 2 clause {_L}?", "bsd-3-clause": f"bsd 3 clause {_L}?",
    "bsd-4-clause": f"bsd 4 clause {_L}?", "bsd": f"bsd {_L}", "simplified-bsd": f"simplified bsd {_L}",
    "gpl-3.0": f"gnu? general public {_L} version|v 3", "gpl-2.0": f"gnu? general public {_L} version|v 2",
    "gpl-1.0": f"gnu? general public {_L} version|v 1", "gpl-any": f"gnu general public {_L}",
    "lgpl-3.0": f"lesser general public {_L} version|v 3", "lgpl-2.1": f"lesser general public {_L} version|v 2 1",
    "lgpl": f"lesser general public {_L}", "lgpl-2.0": f"library general public {_L}",
    "agpl-3.0": f"affero general public {_L} version|v 3", "agpl": f"affero general public {_L}",
    "gfdl": f"free documentation {_L}", "mpl-2.0": f"mozilla public {_L} version|v? 2 0?",
    "mpl-1.1": f"mozilla public {_L} version|v? 1 1", "mpl": f"mozilla public {_L}",
    "epl-2.0": f"eclipse public {_L} version|v? 2 0?", "epl-1.0": f"eclipse public {_L} version|v? 1 0?",
    "epl": f"eclipse public {_L}", "cddl": f"common development and distribution {_L}",
    "cpl": f"common public {_L}", "eupl": f"european union public {_L}", "boost": f"boost software {_L}",
    "zlib": f"zlib {_L}", "libpng": f"libpng {_L}", "artistic-2.0": f"artistic {_L} version? 2 0?",
    "artistic": f"artistic {_L}", "ms-pl": f"microsoft public {_L}", "ms-rl": f"microsoft reciprocal {_L}",
    "ofl": f"open font {_L}", "php": f"php {_L}", "python": f"python software foundation {_L}",
    "ruby": f"ruby {_L}", "postgresql": f"postgresql {_L}", "openssl": f"openssl {_L}", "w3c": f"w3c software {_L}",
    "unlicense": "the unlicense", "wtfpl": "what the fuck you want to public license",
    "odbl": f"open database {_L}", "odc-by": f"open data commons attribution {_L}",
    "pddl": f"public domain dedication and {_L}", "ogl": f"open government {_L}", "x11": f"x11 {_L}",
    "academic": f"academic free {_L}", "osl": f"open software {_L}", "qpl": f"q public {_L}",
    "sleepycat": f"sleepycat {_L}", "vim": f"vim {_L}", "beerware": f"beerware {_L}", "sspl": f"server side public {_L}",
    "elastic": f"elastic {_L}", "busl": f"business source {_L}", "commons-clause": "commons clause",
}
_CC_FORMS = {"by": "by", "by-sa": "by sa", "by-nc": "by nc", "by-nd": "by nd", "by-nc-sa": "by nc sa", "by-nc-nd": "by nc nd"}
_CC_WORDS = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
_NAMES |= {f"cc-{label}-{major}.{minor}": f"cc {form} {major} {minor}"
           for label, form in _CC_FORMS.items() for major, minor in ((1, 0), (2, 0), (2, 5), (3, 0), (4, 0))}
_NAMES |= {f"cc-{label}-named": "creative commons " + " ".join(_CC_WORDS[w] for w in form.split())
           for label, form in _CC_FORMS.items()}
_ABBREVIATED = ("gplv2", "gplv3", "lgplv2", "lgplv3", "agplv3", "gpl", "lgpl", "agpl", "cc0", "wtfpl", "cddl", "eupl")
# Identifiers of the SPDX license list, without endings such as "only" and "or later".
_IDENTIFIERS = """
    0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0
    Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-1.0 CC-BY-2.0
    CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-1.0
    CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0
    CC-BY-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-1.0
    CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0
    ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ISC LGPL-2.0
    LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0
    OFL-1.1 OSL-3.0 PDDL-1.0 PSF-2.0 QPL-1.0 SSPL-1.0 Unlicense UPL-1.0 WTFPL X11 ZPL-2.1
""".lower().split()
# These also name software, so only an SPDX line or "licensed under" makes them licenses.
_SOFTWARE = "curl ImageMagick Libpng OpenSSL PHP-3.01 PostgreSQL Python-2.0 Ruby Sleepycat Vim W3C Zlib".lower().split()
_STATEMENTS = {
    "reserved": ("some rights reserved", "no rights reserved", "rights reserved worldwide"),
    "copyright": ("copyright c? (?:19|20)[0-9]{2}", "copyright by", "copyrighted material", "under copyright"),
    "proprietary": ("proprietary and confidential", "may not be reproduced", "may not be redistributed",
                    "unauthorized copying", "for internal use only", "without prior written permission"),
    "public-domain": ("public domain", "dedicated to the public domain", "no known copyright restrictions"),
    "mit-text": ("permission is hereby granted free of charge",),
    "bsd-text": ("redistribution and use in source and binary forms",),
    "warranty": ("without warranty of any kind", "provided as is"),
    "license-hint": (f"this {_L}", f"under {_L}", f"{_L} agreement", f"end user {_L}", f"terms of the? {_L}",
                     "licensed under", "licensed to", "licensed by"),
}


def _spelled(identifier: str) -> str:
    """The phrase for an identifier in running text, such as "apache 2.0", "apache v2" and "apache version 2"."""
    name, dash, version = identifier.rpartition("-")
    if not dash or "." not in version:
        return identifier.replace("-", " ")
    major, *minor = version.split(".")
    last = " ".join(f"{m}?" if m == "0" else m for m in minor)
    return f"{name.replace('-', ' ')} version? {major}|v{major} {last}"


RULES = (
    *PLACED_RULES,
    *(Rule(f"spdx license identifier {name}", name, 0) for name in _ABBREVIATED),
    *(Rule(f"spdx license identifier {re.sub('[-.]', ' ', name)}", name, 0) for name in (*_IDENTIFIERS, *_SOFTWARE)),
    Rule("spdx license identifier", "spdx", 0),
    *(Rule(f"licensed|released|distributed|published|available under the? {_spelled(name)}", name, 1)
      for name in _IDENTIFIERS),
    *(Rule(f"licensed under the? {_spelled(name)}", name, 1) for name in _SOFTWARE),
    *(Rule(f"licensed|released|distributed|published|available under the? {phrase}", label, 1)
      for label, phrase in _NAMES.items()),
    *(Rule(f"licensed|released|distributed|published|available under the? {name}", name, 1) for name in _ABBREVIATED),
    *(Rule(phrase, label, 2) for label, phrase in _NAMES.items()),
    *(Rule(name, name, 2) for name in _ABBREVIATED),
    *(Rule(phrase, label, 3) for label, phrases in _STATEMENTS.items() for phrase in phrases),
)

#: A text without any of these has no statement that a rule could find.
KEYWORDS = ("license", "licence", "licensed", "released", "distributed", "published", "available", "unlicense",
            "cc", "creative", "clause", "rights", "reserved", "copyright", "copyrighted", "proprietary", "reproduced",
            "redistributed", "redistribution", "unauthorized", "internal", "permission", "domain", "warranty",
            "provided", *_ABBREVIATED)


def _literal(rules: tuple[Rule, ...]) -> Column:
    return F.array(*[F.struct(
        F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.needs)).cast("array<string>").alias("needs"),
        F.lit(r.label).alias("label"), F.lit(r.tier).alias("tier"), F.lit(r.kept).alias("kept")) for r in rules])


def _detections(rules: tuple[Rule, ...]) -> Column:
    """Each place of each rule: number of the first word, and of the one after the last."""
    vocabulary = sorted({w for r in rules for w in r.needs})
    present = F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")
    # One evaluation per text of what every rule is tested against.
    return F.flatten(F.transform(F.array(present), lambda has: F.flatten(F.transform(
        F.filter(_literal(rules), lambda r: F.size(F.array_except(r["needs"], has)) == 0),
        lambda r: F.transform(F.regexp_extract_all("numbered", r["pattern"], F.lit(0)),
                              lambda place: _place(place, r))))))


def _place(place: Column, rule: Column) -> Column:
    start = F.split_part(place, F.lit(":"), F.lit(1)).cast("int")
    spaces = F.length(place) - F.length(F.replace(place, F.lit(" ")))
    # Containers come before what they contain: by start, then the longest, then the best tier.
    return F.struct(start.alias("start"), (-(start + spaces + 1)).alias("minus_end"), rule["tier"].alias("tier"),
                    rule["label"].alias("label"), rule["kept"].alias("kept"))


def _surviving(found: Column) -> Column:
    """Labels and the best tier of detections that no better one contains."""
    none = F.lit(0)
    begin = F.struct(F.array(none, none, none, none).alias("ends"), F.array().cast("array<string>").alias("labels"),
                     F.lit(len(WEIGHTS)).alias("tier"))

    def step(state: Column, d: Column) -> Column:
        ends, end = state["ends"], -d["minus_end"]
        reach = F.array_max(F.concat(F.array(none), F.slice(ends, F.lit(1), d["tier"] + 1)))
        stays = d["kept"] | (reach < end)
        return F.struct(
            F.transform(ends, lambda e, i: F.when(i == d["tier"], F.greatest(e, end)).otherwise(e)).alias("ends"),
            F.when(stays, F.array_union(state["labels"], F.array(d["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(stays, F.least(state["tier"], d["tier"])).otherwise(state["tier"]).alias("tier"))

    return F.aggregate(F.array_sort(found), begin, step)


def find_licenses(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's license ``labels`` and ``score``, with the places of the kept rules.

    One row per row of ``docs``, of which ``doc_id`` and ``text`` are read. Words are runs of
    ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. A null or
    empty text has no words, no labels and a score of 0. Places count words from 0.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    spaced = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = docs.select(F.col("doc_id").cast("long"), spaced.alias("spaced"))
    docs = docs.select("doc_id", F.when(F.col("spaced") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("spaced", " ")).alias("words"))
    has_keyword = F.arrays_overlap("words", F.array(*map(F.lit, KEYWORDS)))
    numbered = F.array_join(F.transform("words", lambda w, i: F.concat_ws(":", i, w)), " ")
    docs = docs.withColumn("numbered", F.when(has_keyword, numbered))
    docs = docs.withColumn("found", F.when(F.col("numbered").isNotNull(), _detections(rules)))
    kept = F.filter("found", lambda d: d["kept"])
    docs = docs.select("doc_id", F.size("words").cast("long").alias("n_words"), kept.alias("kept"),
                       F.when(F.size("found") > 0, _surviving(F.col("found"))).alias("result"))
    starts = F.transform("kept", lambda d: d["start"].cast("long"))
    weight = F.element_at(F.array(*map(F.lit, (*WEIGHTS, 0.0))), F.col("result.tier") + 1)

    def listed(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    return docs.select(
        "doc_id", "n_words", F.coalesce(F.size("kept"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(F.transform("kept", lambda d: d["label"])).alias("base_labels"),
        listed(F.col("result.labels")).alias("labels"), F.coalesce(weight, F.lit(0.0)).alias("score"))


def find_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label the license statements in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
