import textwrap

from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.known_licenses import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from clickloom.llm.licenses import (
    read_catalogue,
    scan_licenses,
    build_default_catalogue,
)
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    read_table_rows,
)


def test_license_matching_ignores_formatting_and_spelling_variants(spark):
    # The copyright holders are fictitious.
    british_mit = (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    commented_mit = textwrap.indent(
        textwrap.fill(british_mit.upper().replace('"', "“"), 50), " * "
    )
    renumbered_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "(a)")
        .replace("2.", "*")
        .replace("3.", "iii)")
    )
    notices = "# SPDX-License-Identifier: GPL-2.0\nLicenced under CC BY 4.0"
    cases = [
        *((text, name, [name]) for name, text in LICENSE_TEXTS.items()),
        (
            f"/* The MIT Licence (MIT)\r\n * Copyright (c) 2031 Ada Example\r\n{commented_mit}\n */",
            "MIT",
            ["MIT"],
        ),
        (
            f"© Example Ltd. All rights reserved.\n{renumbered_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), None, []),
        (LICENSE_TEXTS["MIT"] + "Except on Sundays.", None, []),
        (
            f"{make_text(1)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n{make_text(2)}",
            None,
            ["MPL-2.0"],
        ),
        (f"{make_text(3, 50_000)}\n{notices}", None, ["CC-BY-4.0", "GPL-2.0"]),
        ("This work is not licensed under the MIT License.", None, []),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licenses(
        make_documents_df(spark, enumerate(case[0] for case in cases)),
        build_default_catalogue(spark),
    )
    assert [row[2:] for row in sorted(result.collect())] == [case[1:] for case in cases]


def test_scan_with_file_catalogue_handles_edge_case_inputs(spark, tmp_path):
    # These licences are fictitious.
    for name, text in {
        "Kind-1.0": "Be kind.",
        "Nice-1.0": "BE\nKIND!",
        "Empty": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = read_catalogue(spark, str(tmp_path))
    expected_licenses = ["Kind-1.0", "Nice-1.0"]
    docs = make_documents_df(
        spark, [(1, "be kind"), (1, "be kind"), (None, "Be kind"), (2, None)]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("license", "digest", "passage")}
    )
    expected = [
        (1, "Kind-1.0", expected_licenses),
        (None, "Kind-1.0", expected_licenses),
        (2, None, []),
    ]
    assert_same_rows(scan_licenses(docs, catalogue).drop("digest"), expected)
    assert scan_licenses(docs.limit(0), catalogue).count() == 0


def test_query_detects_all_license_notices(spark, tables):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = {
        row["doc_id"]: sorted(
            {
                notices[line]
                for line in (row["text"] or "").split("\n")
                if line in notices
            }
        )
        for row in read_table_rows(tables, "documents")
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, tables).collect()
    } == expected
    assert any(expected.values())
