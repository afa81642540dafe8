import textwrap

from skyledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from skyledger.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, make_dataframe

# All files and authors in these tests are fictional.
FILE_SCHEMA = "doc_id bigint, path string, text string"


def test_detects_embedded_and_reworded_notices(spark):
    expected = {
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the terms of the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Copyright 2020 Example Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
        "All rights reserved.\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
        "She lost her driving license.": None,
        "The pub is licensed.": None,
        "See the license.": None,
        "Licensed under the Example Corporation License.": None,
        "He was licensed under the old rules.": None,
    }
    for name, texts in TEMPLATES.items():
        expected |= {
            f"\n{textwrap.indent(textwrap.fill(text), ' * ')}\n": name for text in texts
        }
    rows = [
        (
            i,
            None,
            f"{generate_text(i, 50 if i else 20_000)}\n{text}\n{generate_text(0, 50)}",
        )
        for i, text in enumerate(expected)
    ]
    actual = (
        scan_licenses(make_dataframe(spark, FILE_SCHEMA, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(expected, (row.license for row in actual))) == expected


def test_files_inherit_from_nearest_license_file(spark):
    mit = TEMPLATES["MIT"][-1]
    gpl = TEMPLATES["GPL-3.0"][-1]
    cases = [
        ("a/LICENSE", mit, "MIT", "license_file", "a/LICENSE"),
        ("a/main.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/main.py", None, "MIT", "inherited", "a/LICENSE"),
        ("/a//./x/y/license.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/lib/COPYING.txt", gpl, "GPL-3.0", "license_file", "a/lib/COPYING.txt"),
        ("a/lib/LICENSE-MIT", mit, "MIT", "license_file", "a/lib/LICENSE-MIT"),
        ("a/lib/z/deep.c", "code", "GPL-3.0", "inherited", "a/lib/COPYING.txt"),
        ("a/lib/own.c", "SPDX-License-Identifier: ISC", "ISC", "notice", "a/lib/own.c"),
        (
            "a/vendor/LICENCE.md",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "a/vendor/LICENCE.md",
        ),
        ("a/vendor/blob.c", "code", UNRECOGNISED, "inherited", "a/vendor/LICENCE.md"),
        ("ab/main.py", "code", None, None, None),
        ("", "code", None, None, None),
        (None, None, None, None, None),
    ]
    actual = scan_licenses(
        with_conflicting_columns(
            make_dataframe(spark, FILE_SCHEMA, [(None, *case[:2]) for case in cases])
        )
    )
    assert_same_rows(
        actual.drop("doc_id", "similarity"), [(case[0], *case[2:]) for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, FILE_SCHEMA, [])).collect() == []
