"""License mentions in texts: ordered signature rules, all within Spark's own functions.

A text is reduced to its words, each with one space before it, so a rule is a regular expression
over words and places are counted in words. Most rules put a license's name into the words by which
texts refer to it; others are titles, notices and telling sentences of the licenses' own texts, so a
whole license text can give its family ("bsd") besides its exact label ("bsd-3"). Rules are tried only on texts that hold their keyword.
Each rule has a tier. A detection that lies within one of a better tier, or within a longer one of
its own tier, is suppressed: "gpl version 3" within "licensed under the gpl version 3" says nothing
new. Fixed phrases that a caller asks for are searched by the same rules and never suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm.license_signatures import SIGNATURES, TITLES

# License label, a keyword that every mention holds, and how the license is named, in words.
NAMES = (
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-0", "0bsd", "0bsd"),
    ("gpl-2", "2", "(?:gnu )?(?:gpl|general public license)(?: version)? ?(?:v ?)?2(?: 0)?"),
    ("gpl-3", "3", "(?:gnu )?(?:gpl|general public license)(?: version)? ?(?:v ?)?3(?: 0)?"),
    ("lgpl-2.1", "2", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?(?:v ?)?2(?: 1)?"),
    ("lgpl-3", "3", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?(?:v ?)?3(?: 0)?"),
    ("agpl-3", "3", "(?:gnu )?(?:agpl|affero gpl|affero general public license)(?: version)? ?(?:v ?)?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "gpl", "(?:gnu )?(?:agpl|affero gpl)"),
    ("mpl-1.1", "1", "(?:mpl|mozilla public license)(?: version)? 1 1"),
    ("mpl-2", "2", "(?:mpl|mozilla public license)(?: version)? 2(?: 0)?"),
    ("epl-1", "1", "(?:epl|eclipse public license)(?: version)? (?:v ?)?1(?: 0)?"),
    ("epl-2", "2", "(?:epl|eclipse public license)(?: version)? (?:v ?)?2(?: 0)?"),
    ("cddl-1", "distribution", "common development and distribution(?: license)?(?: version)?(?: 1 [01])?"),
    ("eupl", "european", "european union public(?: licen[cs]e)?(?: version)?(?: 1 [0-2])?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("boost-1", "boost", "boost software(?: license)?(?: version)?(?: 1(?: 0)?)?"),
    ("unlicense", "unlicen", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("php-3", "php", "php(?: license)?(?: version)? 3(?: 01?)?"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("ofl-1.1", "open font", "(?:sil )?open font(?: license)?(?: version)?(?: 1 1)?"),
    ("odbl", "database", "open (?:data commons open )?database(?: license)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation(?: license)?(?: version)?(?: 1 [1-3])?"),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    ("cc", "creative commons", "creative commons"),
    ("cc-by", "by", "(?:cc|creative commons) by(?: [1-4] [05])?"),
    ("cc-by-sa", "by sa", "(?:cc|creative commons) by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "by nd", "(?:cc|creative commons) by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "by nc", "(?:cc|creative commons) by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "by nc sa", "(?:cc|creative commons) by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "by nc nd", "(?:cc|creative commons) by nc nd(?: [1-4] [05])?"),
    ("public-domain", "public domain", "public domain"),
    ("proprietary", "reserved", "all rights reserved"),
)

# How texts refer to a license: tier (1 is the best), confidence, and the words around its name.
MENTIONS = (
    (1, 1.0, "(?:licensed|released|distributed|available|published|provided|redistributed) under (?:the |an? )?(?:terms of (?:the |an? )?)?{name}(?: licen[cs]e)?"),
    (1, 1.0, "spdx license identifier {name}"),
    (1, 0.9, "(?:subject to|governed by|covered by) (?:the |an? )?(?:terms of (?:the |an? )?)?{name}(?: licen[cs]e)?"),
    (2, 0.8, "under (?:the |an? )?{name}(?: licen[cs]e)?"),
    (2, 0.7, "{name} licen[cs]e[ds]?"),
    (3, 0.5, "licen[cs]e {name}"),
)

# A text without any of these has no detection; spaces mark where a word starts.
KEYWORDS = (
    " licen", " spdx", " under ", " subject to", " governed by", " covered by", " creative", " public domain", " all rights reserved",
    " software", " permi", " redistribut", " prohibited", " reproduced", " proprietary and", " font name", " by contrast the gnu",
    " the mpl ", " you just do ", " this stuff ", " neighboring rights", " gnu org ",
)

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def license_rules() -> list[tuple[str, str, int, float, str]]:
    """Every rule: keyword, label, tier, confidence, and the wording as a regular expression."""
    rules = [(keyword, label, tier, sure, wording) for label, keyword, tier, sure, wording in SIGNATURES]
    for label, keyword, title in TITLES:
        rules.append((keyword, label, 3, 0.5, title))
    for label, keyword, name in (*NAMES, *TITLES):
        rules += [(keyword, label, tier, sure, around.format(name=name)) for tier, sure, around in MENTIONS]
    return [(*rule[:4], rule[4].replace("license", "licen[cs]e")) for rule in rules]


def _rules(phrases: dict[str, str]) -> Column:
    """All rules as one constant array, grouped by keyword; base phrases are in tier 0."""
    groups: dict[str, list[Column]] = {}
    for keyword, label, tier, sure, wording in (*((phrase, label, 0, 1.0, phrase) for phrase, label in phrases.items()), *license_rules()):
        values = {"label": label, "tier": tier, "sure": sure, "pattern": rf" {wording}(?= |\z)"}
        groups.setdefault(keyword, []).append(F.struct(*[F.lit(v).alias(n) for n, v in values.items()]))
    return F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*rules).alias("rules")) for keyword, rules in groups.items()])


def _count_words(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(documents: DataFrame, phrases: dict[str, str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find license mentions in every whole text.

    ``phrases`` maps base phrases (lower-case words with single spaces) to labels. Words are runs
    of ASCII letters and digits and of all characters beyond ASCII, compared in lower case.

    Returns one row per input row: id, n_words, n_base (places of base phrases), first_word and
    last_word (smallest and largest of these places, null without any), base_labels and labels
    (distinct, sorted, joined by commas, empty without any), and score, the surest mention's
    confidence or 0. Null texts count as empty, repeated rows stay apart, other columns are ignored.
    """
    words = F.concat(F.lit(" "), F.trim(F.lower(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), _NOT_WORD, " "))))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words.alias("words"))
    # A loop over an array keeps the compiled code small however many keywords there are.
    keywords = F.array(*[F.lit(keyword) for keyword in (*KEYWORDS, *(f" {phrase}" for phrase in phrases))])
    gate = F.exists(keywords, lambda keyword: F.contains("words", keyword))
    tried = texts.select(
        "row",
        "id",
        F.when(F.col("words") == " ", 0).otherwise(_count_words(F.col("words"))).cast("long").alias("n_words"),
        F.when(gate, F.col("words")).alias("words"),
    )
    held = F.filter(_rules(phrases), lambda group: F.contains("words", group["keyword"]))
    tried = tried.withColumn("rules", F.when(F.col("words").isNotNull(), F.flatten(held["rules"])))
    tried = tried.select("row", "id", "n_words", "words", F.explode_outer("rules").alias("rule"))
    # What stands before each match, and the match itself, give its place in words.
    found = tried.select(
        "row", "id", "n_words", F.col("rule.label").alias("label"), F.col("rule.tier").alias("tier"),
        F.col("rule.sure").alias("sure"), F.col("rule.pattern").alias("pattern"),
        F.when(F.col("rule").isNotNull(), F.arrays_zip(
            F.transform(F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)), _count_words).alias("length"),
            F.transform(F.split("words", F.col("rule.pattern")), _count_words).alias("gap"),
        )).alias("matches"),
    ).select("row", "id", "n_words", "label", "tier", "sure", "pattern", F.posexplode_outer("matches").alias("n", "match"))
    found = found.where("n is null or n = 0 or match.length is not null")
    in_rule = Window.partitionBy("row", "pattern").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        found.repartition("row")
        .withColumn("start", F.sum("match.gap").over(in_rule) + F.sum("match.length").over(in_rule) - F.col("match.length"))
        .withColumn("end", F.col("start") + F.col("match.length"))
    )
    # Whatever contains a detection starts no later and ends no earlier, so it comes before it here.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "tier", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = {t: F.max(F.when(F.col("tier").between(1, t), F.col("end"))).over(before) for t in (1, 2, 3)}
    covered = F.coalesce(F.when(F.col("tier") == 1, reach[1]).when(F.col("tier") == 2, reach[2]).when(F.col("tier") == 3, reach[3]), F.lit(-1))
    kept = placed.select("row", "id", "n_words", "label", "tier", "sure", "start", (covered < F.col("end")).alias("stays"))
    base = (F.col("tier") == 0) & F.col("start").isNotNull()

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return kept.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("stays")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("stays"), F.col("sure"))), F.lit(0.0)).alias("score"),
    ).drop("row")
