"""Notices are found anywhere in a text, whole or nearly so."""

from __future__ import annotations

import pyspark

from citygauge.llm.licenses import NOTICES, TEXTS, license_notices


def test_every_notice_is_found(spark):
    filler = "lamp road tree park stone " * 9
    rows = [(n, filler * (n % 3) + text.upper() + " " + filler, "x") for n, text in enumerate(NOTICES.values())]
    changed = NOTICES["BSD-3-Clause"].replace("are met:", "hold")
    rows += [(50, changed, "x"), (51, filler + "the license of the tree", "x"), (52, None, "x"), (53, "", "x"), (0, rows[0][1], "x"), (None, rows[0][1], "x")]
    found = {(r.doc_id, r.license): r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()}
    assert set(found) == {(n, name) for n, name in enumerate(NOTICES)} | {(50, "BSD-3-Clause")}
    assert found[1, "BSD-3-Clause"].start == 45 and found[1, "BSD-3-Clause"].containment == 1


def test_file_headers_and_whole_licenses(spark):
    with open(pyspark.__file__) as file:
        asf = file.read()[:900]
    gpl = """/* This file is part of Lamp.
 *
 * Lamp is free software: you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation, either version %s of the License, or
 * (at your option) any later version.
 *
 * Lamp is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU %sGeneral Public License for more details. */"""
    cases = [
        (asf, {"Apache-2.0"}), ('# Licensed under the Apache License, Version 2.0 (the "License");', {"Apache-2.0"}),
        (gpl % ("", "3", ""), {"GPL-3.0"}), (gpl % ("", "2", ""), {"GPL-2.0"}), (gpl % ("Affero ", "3", "Affero "), {"AGPL-3.0"}),
        (gpl % ("Lesser ", "2.1", "Lesser "), {"LGPL-2.1"}), ("released under the MIT license", {"MIT"}), ("(Licensed under CC BY-NC 4.0)", {"CC-BY-NC-4.0"}),
        ("Released under the MIT License. Licensed under CC BY-NC 4.0.", {"MIT", "CC-BY-NC-4.0"}),
    ]
    cases += [("Copyright 2020 A. Lamp\n" + path.read_text().replace("\n", "\n# "), {path.stem.removesuffix(".holder")}) for path in TEXTS.glob("*.txt")]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {n: set() for n in range(len(cases))}
    for row in license_notices(docs).collect():
        found[row.doc_id].add(row.license)
    assert found == {n: licenses for n, (_, licenses) in enumerate(cases)}


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
