"""Tests for licence scanning. The copyright holders and the in-house licence are fictional."""

import hashlib
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import bag, create_df
from tillroll.llm import licence_catalogue, licences

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def read_licence_text(name: str) -> str:
    return files("tillroll.llm").joinpath("licence_texts", f"{name}.txt").read_text()


def test_full_text_match_ignores_formatting_but_not_wording_changes(spark):
    mit = read_licence_text("MIT")
    bsd = read_licence_text("BSD-3-Clause")
    expected_by_text = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2019-2024 Ada Example\r\n{mit}": "MIT",
        textwrap.indent(
            f"© Example Ltd\n{textwrap.fill(mit.upper(), 25)}", " * "
        ): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        f"Copyright <year> <owner>\n{read_licence_text('BSD-2-Clause')}": "BSD-2-Clause",
        read_licence_text("Apache-2.0.header").replace("http:", "https:"): "Apache-2.0",
        f"Copyright {{yyyy}} {{owner}}\n{read_licence_text('Apache-2.0.header')}": "Apache-2.0",
        textwrap.indent(
            read_licence_text("GPL-2.0-or-later.header"), "# "
        ): "GPL-2.0-or-later",
        textwrap.indent(
            read_licence_text("GPL-3.0-or-later.header"), "// "
        ): "GPL-3.0-or-later",
        mit.replace("without restriction", "with restriction"): None,
        f"{mit}\nCopyright holders may revoke this.": None,
        "Copyright 2020 Ada Example": None,
    }
    actual = sorted(
        licences.scan(
            create_documents_df(spark, enumerate(expected_by_text)),
            licence_catalogue.load_built_in(spark),
        ).collect()
    )
    assert [row.licence for row in actual] == list(expected_by_text.values())
    assert actual[1].digest == actual[2].digest


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system has no folder of licence texts"
)
def test_matches_long_licences_by_digest(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENCES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    expected_by_text = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2021 Ada Example"
        ): "Apache-2.0",
        apache.partition("APPENDIX")[0]: "Apache-2.0",
        apache.replace("royalty-free", "royalty-bearing"): None,
        gpl.replace("https:", "http:").replace("\n", "\r\n"): "GPL-3.0-only",
        mpl.upper(): "MPL-2.0",
    }
    actual = sorted(
        licences.scan(
            create_documents_df(spark, enumerate(expected_by_text)),
            licence_catalogue.load_built_in(spark),
        ).collect()
    )
    assert [row.licence for row in actual] == list(expected_by_text.values())


def test_catalogue_accepts_reported_digest_instead_of_text(spark):
    docs_df = create_documents_df(
        spark, enumerate(["Use it kindly.", "USE IT\nKINDLY", "Use it."])
    )
    digest = min(
        licences.scan(docs_df, licence_catalogue.load_built_in(spark)).collect()
    ).digest
    catalogue_df = create_df(
        spark,
        [("House-1.0", None, digest)],
        "licence string, text string, digest string",
    )
    assert [
        row.licence for row in sorted(licences.scan(docs_df, catalogue_df).collect())
    ] == ["House-1.0"] * 2 + [None]


def test_detects_notices_and_handles_edge_cases(spark):
    notices = "Released under the MIT License.\nLicenced under CC BY-NC 4.0\nALL RIGHTS RESERVED\n"
    rows = [
        (1, f"{generate_text(200_000, 1)}\n{notices * 2}"),
        (2, "This is not released under the MIT License."),
        (3, "// SPDX-License-Identifier: GPL-3.0-only"),
        *make_edge_case_rows(10),
    ]
    actual = licences.scan(
        create_documents_df(spark, rows), licence_catalogue.load_built_in(spark)
    ).collect()
    assert len(actual) == len(set(rows))
    assert bag(
        (row.doc_id, row.licence, row.notices)
        for row in actual
        if row.licence or row.notices
    ) == bag(
        [
            (1, None, ["CC-BY-NC-4.0", licence_catalogue.RIGHTS_RESERVED, "MIT"]),
            (3, "GPL-3.0-only", ["GPL-3.0-only"]),
        ]
    )
    digests = {row.doc_id: row.digest for row in actual}
    assert digests[9001] == digests[9003] == hashlib.sha256().hexdigest()
    assert digests[2**62] == hashlib.sha256(b"one").hexdigest()


def test_custom_catalogue_handles_ties_and_nulls(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it\nkindly.")
    (tmp_path / "Twin-2.0.header.txt").write_text("USE IT KINDLY")
    null_entries_df = create_df(
        spark, [("Blank", None), (None, "nameless")], "licence string, text string"
    )
    catalogue_df = licence_catalogue.load_from_folder(spark, str(tmp_path)).union(
        null_entries_df
    )
    result_df = licences.scan(
        create_documents_df(spark, enumerate(["use it, kindly", "", "nameless"])),
        catalogue_df,
    )
    assert [row.licence for row in sorted(result_df.collect())] == [
        "House-1.0",
        None,
        None,
    ]
