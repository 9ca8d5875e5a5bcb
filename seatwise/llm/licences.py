"""Licences of the files of a tree.

Licence files and the comments that files begin with are compared as a whole with
licence texts and standard headers, and single lines with short notices, by the
cosine of their TF-IDF vectors, with document frequencies counted over all files.
There is no full text of AGPL-3.0 and the CC BY licences, only their notices and
the header of AGPL-3.0. A file without a
notice of its own inherits the licence found in the nearest directory above it
that holds a licence file. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import beside, written

SIMILAR = 0.6
#: Long texts share their common words, so whole headers and files need more.
SIMILAR_WHOLE = 0.8

# Common notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause Simplified License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause New or Revised License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under the CC0 1.0 Universal license",
    "ISC": "Licensed under the ISC License",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under
the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the
License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a
copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
# Standard headers of source files by SPDX identifier.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "GPL-2.0": GNU_HEADER.format("General Public License", 2),
    "GPL-3.0": GNU_HEADER.format("General Public License", 3),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", 3),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}
#: Every short notice has a word of this form, and so has every line that is compared.
SIGNAL = r"(?i)licen[cs]e"
#: Files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Signs that begin a comment line.
COMMENT = r"(?:#|//|--|;|%)"
WORDS = r"[a-z]+\d*|\d+(?:\.\d+)*"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))


def _frequencies(files: DataFrame, text: str, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and how many of them hold each word of the templates."""
    held = F.explode(F.array_intersect(_words(F.col(text)), F.lit(vocabulary)))
    counts = files.select(held.alias("word")).groupBy("word").count().collect()
    return files.count(), {row["word"]: row["count"] for row in counts}


def whole_texts() -> list[tuple[str, str]]:
    """Identifier and text of every standard header and full licence."""
    files = sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))
    return [*HEADERS.items(), *((f.stem, f.read_text(encoding="utf-8")) for f in files)]


def stated_block(path: str, text: str) -> Column:
    """A licence file's whole text, or the comment that another file begins with."""
    body = F.regexp_replace(text, r"^\s*(?:#![^\n]*\n\s*)?", "")
    ends = {"/*": r"\*/", "<!--": "-->", '"""': '"""'}
    block = F.when(F.col(path).rlike(LICENCE_FILE), F.col(text))
    for start, end in ends.items():
        block = block.when(body.startswith(start), F.split(F.substring(body, len(start) + 1, 1 << 30), end, 2)[0])
    return block.when(body.rlike("^" + COMMENT), F.split(body, rf"\n(?!\s*{COMMENT})", 2)[0])


def best_whole(blocks: DataFrame, total: int, held: dict[str, int]) -> DataFrame:
    """``_block`` and ``_whole``, a struct of the most similar whole text:
    ``score`` and ``licence``. ``blocks`` has distinct ``_block`` with ``_text``."""
    spark, templates = blocks.sparkSession, whole_texts()
    counts = [Counter(re.findall(WORDS, text.lower())) for _, text in templates]
    rare = {word: math.log((1 + total) / (1 + held.get(word, 0))) + 1 for own in counts for word in own}
    sizes = [math.sqrt(sum((n * rare[w]) ** 2 for w, n in own.items())) for own in counts]
    weights = spark.createDataFrame(
        [(word, v, [own[word] * v / size for own, size in zip(counts, sizes)]) for word, v in rare.items()],
        "word string, rare double, own array<double>")
    value = F.col("count") * F.coalesce("rare", F.lit(math.log(1 + total) + 1))
    sums = (blocks.select("_block", F.explode(_words(F.col("_text"))).alias("word"))
            .groupBy("_block", "word").count().join(F.broadcast(weights), "word", "left")
            .withColumn("v", value).groupBy("_block")
            .agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("size"),
                 *[F.sum(F.col("v") * F.col("own")[i]).alias(f"t{i}") for i in range(len(templates))]))
    scores = [F.struct(F.round(F.coalesce(f"t{i}", F.lit(0.0)) / F.col("size"), 6).alias("score"),
                       F.lit(name).alias("licence")) for i, (name, _) in enumerate(templates)]
    return sums.select("_block", F.array_max(F.array(*scores)).alias("_whole"))


def best_notice(text: str, total: int, held: dict[str, int]) -> Column:
    """A struct of the template most similar to any line of a text: ``licence``
    and ``score``. Null if no line has the form of a notice."""
    rare = math.log(1 + total) + 1

    def weight(word: str) -> float:
        return math.log((1 + total) / (1 + held.get(word, 0))) + 1

    templates = {}
    for name, notice in NOTICES.items():
        own = {w: n * weight(w) for w, n in Counter(re.findall(WORDS, notice.lower())).items()}
        size = math.sqrt(sum(v * v for v in own.values()))
        templates[name] = {word: v / size for word, v in own.items()}
    known = {word: weight(word) for own in templates.values() for word in own}

    def literal_map(values: dict[str, float]) -> Column:
        return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))

    def total_of(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def compared(line: Column) -> Column:
        words = _words(line)
        vector = F.transform(F.array_distinct(words), lambda w: F.struct(
            w.alias("word"), (F.size(F.filter(words, lambda x: x == w))
                              * F.coalesce(F.element_at(literal_map(known), w), F.lit(rare))).alias("v")))
        return F.struct(vector.alias("words"), F.sqrt(total_of(
            F.transform(vector, lambda x: x["v"] * x["v"]))).alias("size"))

    def cosine(line: Column, own: dict[str, float]) -> Column:
        shared = F.transform(line["words"], lambda x: x["v"] * F.coalesce(
            F.element_at(literal_map(own), x["word"]), F.lit(0.0)))
        return total_of(shared) / line["size"]

    def nearest(line: Column) -> Column:
        scores = [F.struct(F.round(cosine(line, own), 6).alias("score"), F.lit(name).alias("licence"))
                  for name, own in templates.items()]
        return F.array_max(F.array(*scores))

    lines = F.array_distinct(F.filter(F.split(text, r"\R"), lambda x: x.rlike(SIGNAL)))
    best = F.array_max(F.transform(F.transform(lines, compared), nearest))
    return F.when(F.col(text).rlike(SIGNAL), best)


def file_licences(files: DataFrame, path: str = "path", text: str = "text",
                  similar: float = SIMILAR) -> DataFrame:
    """``files`` without ``text`` and with new columns ``licence``, ``score``
    (cosine of the file's own best notice, header or text) and ``licence_from``: ``file``, the
    directory it is inherited from ("" for the root), or null without a licence.

    ``path`` uses slashes. A file's own notice wins from ``similar`` on,
    and a whole header or licence text from ``SIMILAR_WHOLE`` on, before any notice. Of
    several licence files in one directory the most similar notice counts, ties
    by name. A null or empty text has no notice and may inherit; a null path
    inherits nothing. Repeated rows get equal results. Columns of ``files`` with
    the new names are replaced.
    """
    new = ("licence", "score", "licence_from")
    vocabulary = sorted({w for n in [*NOTICES.values(), *(t for _, t in whole_texts())]
                         for w in re.findall(WORDS, n.lower())})
    total, held = _frequencies(files, text, vocabulary)
    kept = [c for c in files.columns if c not in (*new, text)]
    block = stated_block(path, text)
    blocks = files.select(F.xxhash64(block).alias("_block"), block.alias("_text")).where(
        F.col("_text").isNotNull()).groupBy("_block").agg(F.first("_text").alias("_text"))
    whole = written(best_whole(blocks, total, held).where(F.col("_whole.score") >= max(similar, SIMILAR_WHOLE)),
                    "whole_texts")
    own = written(beside(files.withColumn("_block", F.xxhash64(block)), whole, ["_block"], "left").select(
        F.struct(*kept).alias("_row"), F.regexp_replace(path, r"/?[^/]*$", "").alias("_dir"),
        F.col(path).rlike(LICENCE_FILE).alias("_states"),
        F.coalesce("_whole", best_notice(text, total, held)).alias("_best")), "notices")
    first = Window.partitionBy("_above").orderBy(F.desc("_best.score"), "_best.licence")
    stated = (own.where(F.col("_states") & (F.col("_best.score") >= similar))
              .select(F.col("_dir").alias("_above"), "_best").distinct()
              .withColumn("_n", F.row_number().over(first)).where("_n = 1")
              .select("_above", F.col("_best.licence").alias("_inherited")))
    # Every directory with all those above it, the root "" included.
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    near = (own.select("_dir").where(F.col("_dir").isNotNull()).distinct()
            .withColumn("_above", F.explode(F.array_distinct(above)))
            .join(stated, "_above").groupBy("_dir")
            .agg(F.max_by(F.struct("_above", "_inherited"), F.length("_above")).alias("_near")))
    joined = beside(own, written(near, "inherited"), ["_dir"], "left")
    found = F.col("_best.score") >= similar
    return joined.select(
        "_row.*", F.when(found, F.col("_best.licence")).otherwise(F.col("_near._inherited")).alias("licence"),
        F.col("_best.score").alias("score"),
        F.when(found, F.lit("file")).otherwise(F.col("_near._above")).alias("licence_from"))
