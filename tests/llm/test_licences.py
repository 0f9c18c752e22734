"""Tests for licence classification, using standard notices with fictional copyright holders."""

from footfall.llm.licence_rules import RULES, SENTENCE_PATTERNS
from footfall.llm.licences import filter_by_licence_category, scan_licences
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
)
from tests.support import assert_rows, physical_plan

BSD = """/* Copyright (c) 2001 Nobody Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this
 *    software must display an acknowledgement.
"""
ENDORSEMENT_CLAUSE = """ * 4. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("Distributed under GPLv2", ["GPL-2.0"], "copyleft"),
    (
        "no full stop\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Subject to the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "weak_copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Shared under a Creative\nCommons Attribution-ShareAlike 3.0.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("See https://creativecommons.org/licenses/by/4.0/", ["CC-BY-4.0"], "permissive"),
    (
        "This text is dedicated to the public\ndomain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "Licensed under the MIT or the Apache License 2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("© 2020 Nobody. Alle Rechte vorbehalten.", ["All-Rights-Reserved"], "proprietary"),
    (
        "Released under the MIT License.\nAll rights reserved.\nReleased under the MIT License.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under" + " the" * 20_000, [], "unknown"),
    ("They lost their driving licence.", [], "unknown"),
    ("A creative distribution of rights.", [], "none"),
    ("Ich komme mit dem Apache.", [], "none"),
    (
        generate_text(1, 200_000) + "Released under the MIT License",
        ["MIT"],
        "permissive",
    ),
]


def test_classifies_licence_notices(spark):
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert_rows(scan_licences(docs_df).drop("sentences"), expected)


def test_reports_matched_sentence_patterns(spark):
    (row,) = scan_licences(
        documents(spark, [(1, BSD + "We license nothing else.")])
    ).collect()
    clauses = ["bsd-grant", "bsd-source", "bsd-binary"]
    assert row.sentences == ["copyright", "all-rights-reserved", *clauses, "unknown"]


def test_scans_and_filters_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1011, "All rights reserved.", None)]
    docs_df = documents(spark, rows)
    assert scan_licences(docs_df).count() == len(rows)
    assert collect_retained_rows(
        filter_by_licence_category(docs_df, ["none", "permissive"])
    ) == sorted(rows[:-1], key=repr)


def test_rules_reference_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_scan_does_not_shuffle(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in physical_plan(scan_licences(docs_df))


def test_handles_empty_input(spark):
    assert (
        collect_retained_rows(
            filter_by_licence_category(documents(spark, []), ["none"])
        )
        == []
    )
