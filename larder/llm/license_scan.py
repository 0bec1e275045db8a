"""License statements in texts, found by ordered signature rules.

Texts are read as words: runs of letters, digits and non-ASCII characters,
with A-Z in lower case. A rule is a regular expression over those words with a
label, a priority and a keyword. Word hashes show which keywords a text has,
and only the rules of those keywords run, so most texts meet no expression.
Where two detections overlap the one of higher priority stays, then the longer
one; a detection inside another is thus suppressed. Base phrases are exempt:
they are always counted and always give their label.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.wordhash import hash_texts, hash_word, text_slices

# Phrases that are counted wherever they stand, with their keywords and labels.
BASE_PHRASES = {
    "cc by": ("cc", "cc-by"),
    "general public license": ("general", "gpl"),
    "all rights reserved": ("reserved", "reserved"),
}

# Licenses: label, keyword, the short identifier and the name as words. Every
# spelling of the name holds the keyword, since texts without it are not searched.
LICENSES = [
    ("apache-1.1", "apache", "apache 1 1", r"apache (?:software )?license (?:version |v)?1 1"),
    ("apache-2.0", "apache", "apache 2 0", r"apache (?:software )?license (?:version |v)?2(?: 0)?"),
    ("mit", "mit", "mit", r"mit license|mit licence"),
    ("mit", "expat", "mit", r"expat license"),
    ("mit-0", "mit", "mit 0", r"mit no attribution(?: license)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", r"(?:simplified|2 clause|two clause|freebsd) bsd license|bsd 2 clause license"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", r"(?:new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause license"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", r"(?:original|4 clause|four clause) bsd license|bsd 4 clause license"),
    ("0bsd", "0bsd", "0bsd", r"0bsd license"),
    ("0bsd", "zero", "0bsd", r"zero clause bsd(?: license)?"),
    ("gpl-1.0", "general", "gpl 1 0", r"(?:gnu )?general public license (?:version |v)1(?: 0)?"),
    ("gpl-2.0", "general", "gpl 2 0", r"(?:gnu )?general public license (?:version |v)2(?: 0)?"),
    ("gpl-3.0", "general", "gpl 3 0", r"(?:gnu )?general public license (?:version |v)3(?: 0)?"),
    ("lgpl-2.0", "general", "lgpl 2 0", r"(?:gnu )?(?:library|lesser) general public license (?:version |v)2(?: 0)?"),
    ("lgpl-2.1", "general", "lgpl 2 1", r"(?:gnu )?lesser general public license (?:version |v)2 1"),
    ("lgpl-3.0", "general", "lgpl 3 0", r"(?:gnu )?lesser general public license (?:version |v)3(?: 0)?"),
    ("agpl-3.0", "affero", "agpl 3 0", r"(?:gnu )?affero general public license(?: (?:version |v)3(?: 0)?)?"),
    ("gfdl-1.2", "documentation", "gfdl 1 2", r"(?:gnu )?free documentation license (?:version |v)?1 2"),
    ("gfdl-1.3", "documentation", "gfdl 1 3", r"(?:gnu )?free documentation license (?:version |v)?1 3"),
    ("mpl-1.1", "mozilla", "mpl 1 1", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", r"mozilla public license (?:version |v)?2(?: 0)?"),
    ("epl-1.0", "eclipse", "epl 1 0", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "eclipse", "epl 2 0", r"eclipse public license (?:version |v)?2(?: 0)?"),
    ("cddl-1.0", "distribution", "cddl 1 0", r"common development and distribution license(?: (?:version |v)?1 0)?"),
    ("cddl-1.1", "distribution", "cddl 1 1", r"common development and distribution license (?:version |v)?1 1"),
    ("cpl-1.0", "common", "cpl 1 0", r"common public license(?: (?:version |v)?1 0)?"),
    ("eupl-1.1", "european", "eupl 1 1", r"european union public licen[cs]e (?:version |v)?1 1"),
    ("eupl-1.2", "european", "eupl 1 2", r"european union public licen[cs]e(?: (?:version |v)?1 2)?"),
    ("isc", "isc", "isc", r"isc license"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? license"),
    ("libpng-2.0", "libpng", "libpng 2 0", r"libpng license"),
    ("libpng-2.0", "png", "libpng 2 0", r"png reference library license"),
    ("bsl-1.0", "boost", "bsl 1 0", r"boost software license(?: (?:version |v)?1 0)?"),
    ("busl-1.1", "business", "busl 1 1", r"business source license(?: (?:version |v)?1 1)?"),
    ("artistic-1.0", "artistic", "artistic 1 0", r"artistic license (?:version |v)?1(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic 2 0", r"artistic license (?:version |v)?2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense|unlicense license"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl(?: license)?"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("php-3.01", "php", "php 3 01", r"php license(?: (?:version |v)?3 01)?"),
    ("python-2.0", "python", "python 2 0", r"python (?:software foundation )?license(?: (?:version |v)?2)?"),
    ("ruby", "ruby", "ruby", r"ruby license"),
    ("openssl", "openssl", "openssl", r"openssl license"),
    ("ofl-1.1", "ofl", "ofl 1 1", r"(?:sil )?ofl(?: (?:version |v)?1 1)?"),
    ("ofl-1.1", "font", "ofl 1 1", r"(?:sil )?open font license(?: (?:version |v)?1 1)?"),
    ("odbl-1.0", "odbl", "odbl 1 0", r"odbl(?: (?:version |v)?1 0)?"),
    ("odbl-1.0", "database", "odbl 1 0", r"open database license(?: (?:version |v)?1 0)?"),
    ("odc-by-1.0", "odc", "odc by 1 0", r"odc attribution license"),
    ("odc-by-1.0", "commons", "odc by 1 0", r"open data commons attribution license"),
    ("pddl-1.0", "pddl", "pddl 1 0", r"pddl"),
    ("pddl-1.0", "dedication", "pddl 1 0", r"public domain dedication and license"),
    ("ms-pl", "microsoft", "ms pl", r"microsoft public license"),
    ("ms-rl", "microsoft", "ms rl", r"microsoft reciprocal license"),
    ("osl-3.0", "osl", "osl 3 0", r"osl (?:version |v)?3(?: 0)?"),
    ("afl-3.0", "academic", "afl 3 0", r"academic free license(?: (?:version |v)?3(?: 0)?)?"),
    ("ecl-2.0", "educational", "ecl 2 0", r"educational community license(?: (?:version |v)?2(?: 0)?)?"),
    ("ncsa", "ncsa", "ncsa", r"(?:university of illinois )?ncsa (?:open source )?license"),
    ("upl-1.0", "upl", "upl 1 0", r"upl 1 0"),
    ("upl-1.0", "permissive", "upl 1 0", r"universal permissive license"),
    ("vim", "vim", "vim", r"vim license"),
    ("w3c", "w3c", "w3c", r"w3c (?:software notice and |software )?license"),
    ("x11", "x11", "x11", r"x11 license"),
    ("sspl-1.0", "sspl", "sspl 1 0", r"sspl(?: 1 0)?|server side public license sspl"),
    ("cc0-1.0", "cc0", "cc0 1 0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-sa", "cc", "cc by sa", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-4.0", "cc", "cc by 4 0", r"cc by 4 0"),
    ("cc-by-3.0", "cc", "cc by 3 0", r"cc by 3 0"),
    ("cc-by-sa", "commons", "cc by sa", r"creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc", "commons", "cc by nc", r"creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-nd", "commons", "cc by nd", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "commons", "cc by nc sa", r"creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?"),
    ("cc-by-4.0", "commons", "cc by 4 0", r"creative commons attribution 4 0(?: international)?"),
]

# Statements that a license's name or identifier stands in: priority, confidence and form.
FORMS = [
    (4, 0.99, "spdx license identifier {id}(?: only| or later)?"),
    (3, 0.95, "(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the |an? )?(?:{name})"),
    (3, 0.95, "(?:licensed|released|distributed|published|available) under (?:the |an? )?{id}(?: license| licence)?"),
    (2, 0.9, "(?:{name})(?: or (?:any )?later(?: version)?)?"),
    (1, 0.8, "(?:license|licence) {id}|{id} (?:license|licence)"),
]

# Licenses that are mostly named by their initials, with their versions: "GPLv2", "LGPL 2.1 or later", "the MPL".
INITIALS = {
    "gpl": ["1.0", "2.0", "3.0"],
    "lgpl": ["2.0", "2.1", "3.0"],
    "agpl": ["3.0"],
    "gfdl": ["1.2", "1.3"],
    "mpl": ["1.1", "2.0"],
    "epl": ["1.0", "2.0"],
    "cddl": ["1.0", "1.1"],
    "eupl": ["1.1", "1.2"],
}

# Other statements about rights: label, keyword, priority, confidence and words.
NOTICES = [
    ("copyright", "copyright", 1, 0.6, r"copyright (?:c )?(?:19|20)\d\d"),
    ("public-domain", "domain", 1, 0.7, r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "proprietary", 1, 0.7, r"proprietary and confidential|proprietary license"),
    ("no-redistribution", "redistribution", 1, 0.7, r"redistribution (?:is )?(?:prohibited|not permitted|forbidden)"),
    ("permission-granted", "permission", 1, 0.8, r"permission is hereby granted free of charge"),
    ("bsd", "bsd", 1, 0.8, r"bsd (?:style )?licen[cs]ed?"),
    ("as-is", "warranty", 1, 0.6, r"as is without warranty of any kind"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    confidence: float
    pattern: re.Pattern
    base: bool = False


def _whole_words(words: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{words})(?![^ ])")


def _initials() -> Iterator[tuple[str, str, int, float, str]]:
    """Label, keyword, priority, confidence and words of the licenses named by initials."""
    for name, versions in INITIALS.items():
        yield name, name, 1, 0.7, name
        for version in versions:
            major, minor = version.split(".")
            rest = "(?: 0)?" if minor == "0" else f" {minor}"
            rest += "(?: only| or (?:any )?later(?: version)?)?"
            yield f"{name}-{version}", name, 2, 0.9, f"{name} (?:version |v ?)?{major}{rest}"
            for joined in (f"{name}v{major}", f"{name}{major}"):
                yield f"{name}-{version}", joined, 2, 0.9, joined + rest


def rules() -> list[Rule]:
    """All rules, highest priority first."""
    found = [Rule(label, keyword, 0, 1.0, _whole_words(phrase), True)
             for phrase, (keyword, label) in BASE_PHRASES.items()]
    found += [Rule(label, keyword if "{name}" in form else short.split()[0], priority, confidence,
                   _whole_words(form.format(id=short, name=name)))
              for priority, confidence, form in FORMS for label, keyword, short, name in LICENSES]
    found += [Rule(label, keyword, priority, confidence, _whole_words(words))
              for label, keyword, priority, confidence, words in [*_initials(), *NOTICES]]
    return sorted(found, key=lambda r: -r.priority)


# Between words: ASCII characters other than letters and digits.
_SEPARATORS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def scan_words(words: str, active: list[Rule]) -> tuple[list[int], set[str], set[str], float]:
    """Places of base phrases, their labels, all labels and the score of one text.

    ``words`` are separated by single spaces.
    """
    starts = [0, *(m.end() for m in re.finditer(" ", words))]
    places, base, found = [], set(), []
    for rule in active:
        for match in rule.pattern.finditer(words):
            if rule.base:
                places.append(bisect_right(starts, match.start()) - 1)
                base.add(rule.label)
            else:
                found.append((-rule.priority, match.start() - match.end(), match.start(), match.end(), rule))
    kept: list[tuple[int, int, Rule]] = []
    ends: list[int] = []
    for _, _, start, end, rule in sorted(found, key=lambda x: x[:4]):
        # Kept detections never overlap, so only the neighbour on each side can clash.
        at = bisect_right(ends, start)
        if at == len(kept) or kept[at][0] >= end:
            kept.insert(at, (start, end, rule))
            ends.insert(at, end)
    missing = 1.0
    for confidence in [1.0] * bool(base) + [rule.confidence for _, _, rule in kept]:
        missing *= 1 - confidence
    return places, base, base | {rule.label for _, _, rule in kept}, 1 - missing


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every = rules()
    keywords = {r.keyword: hash_word(r.keyword) for r in every}
    wanted = np.array(sorted(keywords.values()), np.uint64)
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            words = hash_texts(texts)
            hits = np.flatnonzero(np.isin(words.hashes, wanted))
            owners = np.searchsorted(words.bounds, hits, "right") - 1
            n = len(texts)
            places: list[list[int]] = [[] for _ in range(n)]
            base, labels, scores = [""] * n, [""] * n, [0.0] * n
            for row in np.unique(owners).tolist():
                has = set(words.hashes[hits[owners == row]].tolist())
                active = [r for r in every if keywords[r.keyword] in has]
                raw = texts[row].as_py().encode().lower().translate(_SEPARATORS)
                places[row], own, all_labels, scores[row] = scan_words(
                    b" ".join(w for w in raw.split(b" ") if w).decode(), active)
                base[row], labels[row] = ",".join(sorted(own)), ",".join(sorted(all_labels))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(rows.start, n), pa.array(np.diff(words.bounds)),
                pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()),
                pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array(base), pa.array(labels), pa.array(scores)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of every text.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places
    of base phrases), ``first_word`` and ``last_word`` (number of the word at
    which the first and last of them start), ``base_labels`` and ``labels``
    (sorted, joined by commas) and ``score``, the chance that any detection is
    right. A null text is an empty one; a text without statements has no
    places, empty labels and score 0.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")
