"""Find licence notices in documents by comparing their lines with templates.

Lines, paragraphs, their sentences and whole texts are normalised to lower-case words
and compared with licence templates by the Dice coefficient over word bigrams. Two texts can
only reach the threshold if their numbers of bigrams are close, so these bounds
rule out many lines before any bigram is built. So does a search for words that no
sufficiently similar text can lack. A notice is given once for every unit that is
close enough, such as a sentence and the line it stands on.

The folder ``license_texts`` holds full licence texts. Where only some texts of a
family of nearly equal ones are at hand, full copies are told by their titles.

Everything runs as native column expressions in one pass without a shuffle. Null
and empty texts have no notices. Repeated rows give repeated results. Extra
columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+"


def gnu_header(work: str, license_name: str, version: str) -> list[str]:
    """The usual file headers of the GNU licences, for later versions too and for one version only."""
    start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license_name}"
    return [f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
            f"{start} as published by the Free Software Foundation, version {version} of the License.",
            f"{start} version {version} as published by the Free Software Foundation."]


def creative_commons(short: str, name: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"Creative Commons {name} 4.0 International Public License"]


# Licence identifiers and wordings by which works are put under them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the BSD 2-Clause License."],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        *gnu_header("program", "General Public License", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        *gnu_header("program", "General Public License", "3"),
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        *gnu_header("library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        *gnu_header("library", "Lesser General Public License", "3"),
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        *gnu_header("program", "Affero General Public License", "3"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}
for text_file in files(__package__).joinpath("license_texts").iterdir():
    TEMPLATES[text_file.name.removesuffix(".txt")].append(text_file.read_text(encoding="utf-8"))


def normal_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def size_bounds(size: int, min_dice: float) -> tuple[float, float]:
    """Sizes that a set can have and still reach the coefficient with a set of ``size``."""
    return size * min_dice / (2 - min_dice), size * (2 - min_dice) / min_dice


def telling_words(grams: list[str], min_dice: float) -> set[str]:
    """Words of a template of which every text that reaches the coefficient has at least one.

    Such a text shares most bigrams, so it cannot miss all bigrams of a few words. Long words are taken
    first, since other texts seldom have them.
    """
    needed = math.ceil(min_dice * (math.ceil(size_bounds(len(grams), min_dice)[0]) + len(grams)) / 2 - 1e-9)
    left, chosen = [g.split() for g in grams], set()
    for word in sorted({w for g in left for w in g}, key=lambda w: (-len(w), w)):
        if len(left) < needed:
            break
        chosen.add(word)
        left = [g for g in left if word not in g]
    return chosen


def any_of(words: set[str]) -> str:
    """A pattern for any of the words that shares their beginnings, so that a search reads each letter about once."""
    heads: dict[str, set[str]] = {}
    for word in words - {""}:
        heads.setdefault(word[0], set()).add(word[1:])
    branches = "|".join(head + any_of(rest) for head, rest in sorted(heads.items()))
    return f"(?:{branches})?" if "" in words and heads else f"(?:{branches})" if len(heads) > 1 else branches


def once(column: Column) -> Column:
    """The column, made a single time: Spark neither moves filters below an explode nor repeats what is in it."""
    return F.explode(F.array(column))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """Notices found: doc_id, the notice as written, the closest template's licence and their Dice coefficient."""
    known = [(name, bigrams(normal_words(text))) for name, texts in templates.items() for text in texts]
    known = [(name, grams) for name, grams in known if grams]
    least = min(size_bounds(len(grams), min_dice)[0] for _, grams in known)
    most = max(size_bounds(len(grams), min_dice)[1] for _, grams in known)

    text = F.col("text")
    # A notice stands on a line, fills a paragraph of several lines, or is the whole text.
    lines = F.split(text, "\n")
    paragraphs = F.when(F.contains(text, F.lit("\n")), F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n"))))
    whole = F.when(F.contains(text, F.lit("\n\n")), F.array(text))
    units = F.concat(lines, *(F.coalesce(u, F.array().cast("array<string>")) for u in (paragraphs, whole)))
    # Every bigram needs a blank or sign and a letter, so short units fail before they are normalised;
    # a repeated bigram counts once, so a long unit is judged by its distinct bigrams.
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(units).alias("notice")).where(
        F.length("notice") >= 2 * int(least))
    telling = any_of({w for _, grams in known for w in telling_words(grams, min_dice)})
    found = found.where(F.lower("notice").rlike(f"(?<![a-z0-9]){telling}(?![a-z0-9])"))
    # A sentence has a telling word only if its line or paragraph has one. Sentences within a line come from
    # the line, those that run over line ends from the paragraph, none from the whole text.
    sentences = F.split("notice", SENTENCE_END)
    wrapped = F.contains("notice", F.lit("\n"))
    several = ~F.contains("notice", F.lit("\n\n")) & (F.size(sentences) > 1)
    parts = F.when(several, F.filter(sentences, lambda s: ~wrapped | F.contains(s, F.lit("\n")))).otherwise(
        F.array().cast("array<string>"))
    found = found.select("doc_id", F.explode(F.concat(F.array("notice"), parts)).alias("notice"))
    words = F.filter(F.split(F.lower("notice"), "[^a-z0-9]+"), lambda w: w != "")
    # A text has fewer bigrams than words.
    counted = found.select("doc_id", "notice", once(words).alias("words")).where(F.size("words") > least)
    pairs = F.array_distinct(F.zip_with(F.expr("slice(words, 1, greatest(size(words) - 1, 0))"),
                                        F.expr("slice(words, 2, greatest(size(words) - 1, 0))"), lambda a, b: F.concat_ws(" ", a, b)))
    sized = counted.select("doc_id", "notice", once(pairs).alias("pairs")).where(F.size("pairs").between(least, most))

    def closeness(grams: list[str]) -> Column:
        low, high = size_bounds(len(grams), min_dice)
        shared = F.size(F.array_intersect("pairs", F.split(F.lit("\n".join(grams)), "\n")))
        return F.when(F.size("pairs").between(low, high), 2.0 * shared / (F.size("pairs") + len(grams))).otherwise(0.0)

    best = F.array_max(F.array(*(F.struct(closeness(grams).alias("dice"), F.lit(name).alias("license")) for name, grams in known)))
    return sized.select("doc_id", "notice", once(best).alias("best")).where(F.col("best.dice") >= min_dice).select(
        "doc_id", "notice", "best.license", "best.dice")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
