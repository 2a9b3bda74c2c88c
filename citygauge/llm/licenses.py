"""Find license notices in texts.

Windows as long as a notice slide over each text, and the share of a notice's
shingles that a window holds decides.  A window's count changes only where a
shared shingle enters or leaves it, so running sums over those places give the
counts of all windows, also for licenses of thousands of words.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage
from citygauge.llm.words import SHINGLE_WORDS, bound

# The customary short notices of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# What files under the GNU licenses say at their top.
GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version. "
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details."
)
GNU_LICENSES = {
    "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "AGPL-3.0": ("Affero ", "3"),
    "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License."
)
# Whole licenses, as <license>.txt; <license>.holder.txt is the wording that names the copyright holder.
TEXTS = Path(__file__).parent / "license_texts"
CONTAINED_PERCENT = 75


def known_notices() -> list[tuple[str, str]]:
    """(license, text) of all notices, file headers and whole licenses."""
    known = [*NOTICES.items(), ("Apache-2.0", APACHE_HEADER)]
    for name, (kind, version) in GNU_LICENSES.items():
        known += [(name, GNU_HEADER.format(work=work, kind=kind, version=version)) for work in ("program", "library")]
        known.append((name, f"This work is licensed under the GNU {kind}General Public License, version {version}."))
    for sign, name in CREATIVE_COMMONS.items():
        known.append((f"CC-{sign}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License."))
        known.append((f"CC-{sign}-4.0", f"Licensed under CC {sign} 4.0."))
    known += [("MIT", f"{verb} under the {terms}MIT License.") for verb in ("Licensed", "Released", "Distributed", "Available") for terms in ("", "terms of the ")]
    known += [(path.stem.removesuffix(".holder"), path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    return list(dict.fromkeys(known))


def text_shingles(text: Column) -> Column:
    """Hashes of all runs of five words; signs other than letters and digits only part words."""
    def runs(own: Column) -> Column:
        last = F.size(own) - SHINGLE_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        # Single words are read in place; a slice would copy the whole text for every shingle.
        return F.transform(starts, lambda n: F.xxhash64(*[F.get(own, n + k) for k in range(SHINGLE_WORDS)]))

    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return bound(F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.xxhash64(word)), runs)


def notice_shingles(notices: DataFrame) -> DataFrame:
    """(notice, license, size, width, shingle): the distinct shingles of each notice, their number and the number of all."""
    def entries(every: Column) -> Column:
        return bound(F.array_distinct(every), lambda own: F.transform(own, lambda s: F.struct(F.size(own).alias("size"), F.size(every).alias("width"), s.alias("shingle"))))

    return notices.select("notice", "license", F.explode(bound(text_shingles(F.col("text")), entries)).alias("entry")).select("notice", "license", "entry.*")


def shared_places(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """(row, doc_id, notice, license, size, width, place, shingle): where a text has a shingle of a notice."""
    placed = texts.select("row", "doc_id", F.posexplode(text_shingles(F.col("text"))).alias("place", "shingle"))
    return placed.join(F.broadcast(templates), "shingle")


def best_windows(places: DataFrame) -> DataFrame:
    """(row, doc_id, notice, license, size, width, start, held) of every place that holds enough of a notice.

    ``held`` counts the notice's distinct shingles in the window that begins at
    ``start``.  Of overlapping windows the fullest one stays.
    """
    notice = Window.partitionBy("row", "notice")
    # A shingle counts for the windows that hold this place and not the one before with the same shingle.
    first = F.greatest(F.coalesce("previous", F.lit(-1)), F.col("place") - F.col("width"), F.lit(-1)) + 1
    places = places.withColumn("previous", F.lag("place").over(Window.partitionBy("row", "notice", "shingle").orderBy("place")))
    steps = F.explode(F.array(F.struct(first.alias("at"), F.lit(1).alias("change")), F.struct((F.col("place") + 1).alias("at"), F.lit(-1).alias("change"))))
    changes = places.select("row", "doc_id", "notice", "license", "size", "width", steps.alias("step")).select("*", "step.*").drop("step")
    held = F.sum("change").over(notice.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    windows = changes.withColumn("held", held).filter("change = -1").withColumn("start", F.col("at") - 1).drop("at", "change")
    enough = 100 * F.col("held") >= CONTAINED_PERCENT * F.col("size")
    apart = F.col("start") - F.lag("start").over(notice.orderBy("start")) >= F.col("width")
    windows = windows.withColumn("breaks", (~enough | F.coalesce(apart, F.lit(False))).cast("int"))
    windows = windows.withColumn("island", F.sum("breaks").over(notice.orderBy("start"))).filter(enough)
    return windows.groupBy("row", "doc_id", "notice", "license", "size", "width", "island").agg(
        F.max(F.struct("held", (-F.col("start")).alias("before"))).alias("best")
    ).select("row", "doc_id", "notice", "license", "size", "width", "best.held", (-F.col("best.before")).alias("start"))


def without_overlaps(matches: Column) -> Column:
    """Of overlapping matches the one that explains most of the text: licenses share sentences, and whole ones quote short notices."""
    def add(kept: Column, match: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < match["end"]) & (match["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(match)))

    return bound(F.array_sort(matches), lambda m: F.aggregate(m, F.slice(m, 1, 0), add))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, containment, start): the best place of every license that a document names or holds.

    ``notices`` has (license, text) and defaults to ``known_notices()``; texts
    have at least five words.  ``start`` counts words from 0.  Null and short
    texts hold no notice.  Rows without an id are not searched; rows that share
    one are one document.
    """
    templates = docs.sparkSession.createDataFrame([(n, *notice) for n, notice in enumerate(notices or known_notices())], "notice int, license string, text string")
    templates = stage(notice_shingles(templates).coalesce(1), "notices")
    texts = docs.filter("doc_id is not null").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    places = stage(shared_places(texts, templates), "license_places")
    found = best_windows(places)
    inside = places.select("row", "notice", "place")
    ends = found.join(inside, ["row", "notice"]).filter("place >= start and place < start + width")
    ends = ends.groupBy("row", "doc_id", "notice", "license", "size", "held", "start").agg((F.max("place") + SHINGLE_WORDS).alias("end"))
    match = F.struct((F.col("size") - 2 * F.col("held")).alias("lacking"), "license", "start", "end", (F.col("held") / F.col("size")).alias("containment"))
    matches = ends.groupBy("row", "doc_id").agg(F.collect_list(match).alias("matches"))
    return (
        matches.select("doc_id", F.explode(without_overlaps(F.col("matches"))).alias("m"))
        .groupBy("doc_id", "m.license")
        .agg(F.max(F.struct("m.containment", (-F.col("m.start")).alias("before"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.before")).alias("start"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in ``documents``."""
    return license_notices(read_table(spark, data_dir, "documents"))
