import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from aerostrata.frames import literal_frame
from aerostrata.llm import licences
from aerostrata.llm.licences import (
    KNOWN_LICENCES_SCHEMA,
    common_licences,
    read_licences,
    scan_licences,
    standard_licences,
)
from tests.llm.corpus import add_conflicting_columns, make_documents, generate_text

# Location of the full texts of long licences on Debian-based systems.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def longest(spark) -> dict[str, str]:
    return dict(sorted(common_licences(spark).collect(), key=lambda row: len(row.text)))


def collect_licence_scan(spark, texts, known_licences_df=None) -> list:
    docs_df = add_conflicting_columns(
        make_documents(spark, list(enumerate(texts))), "licence", "notices"
    )
    return (
        scan_licences(docs_df, known_licences_df or common_licences(spark))
        .orderBy("doc_id")
        .collect()
    )


def test_recognises_every_common_licence_text(spark):
    known_licences = common_licences(spark).collect()
    assert [
        row.licence
        for row in collect_licence_scan(spark, [row.text for row in known_licences])
    ] == [row.licence for row in known_licences]


def test_matching_ignores_case_punctuation_wrapping_copyright_lines_and_spelling(
    spark, longest
):
    mit, bsd = longest["MIT"], longest["BSD-3-Clause"]
    expected_by_text = {
        "MIT Licence\r\n\r\nCopyright (c) 2019 Made-up Ltd.\r\n"
        + mit.replace("\n", "\r\n"): "MIT",
        "\n".join(f" * {word}" for word in mit.upper().split()): "MIT",
        "© 2001 Nobody\n"
        + mit.replace('"', "”")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "): "MIT",
        "# Copyright 1999, Nobody\n# All rights reserved.\n"
        + textwrap.indent(bsd, "# "): "BSD-3-Clause",
        bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"): "BSD-3-Clause",
        longest["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
    }
    result = collect_licence_scan(spark, expected_by_text)
    assert [row.licence for row in result] == list(expected_by_text.values())
    assert all(row.notices == [] for row in result)


def strip_copyright_holder(tokens: list[str]) -> list[str]:
    """Return the tokens, including newlines, after the leading copyright holder and any "all rights reserved"."""
    tokens = list(tokens)
    while (
        tokens and tokens[0] != "\n" and tokens[0].strip("().,:") not in licences.TERMS
    ):
        token = tokens.pop(0)
        stem = re.split(r"\W", token[:-1])[-1]
        if token[-1] in ".;!" and not (
            len(stem) == 1 or stem.isdigit() or stem in licences.ABBREVIATIONS
        ):
            break
    word_indices = [
        n for n, token in enumerate(tokens) if any(map(str.isalnum, token))
    ][:3]
    return (
        tokens[word_indices[-1] + 1 :]
        if [tokens[n].strip(".") for n in word_indices] == ["all", "rights", "reserved"]
        else tokens
    )


def plain_digest(text: str) -> str:
    """Compute the reference SHA-256 digest by canonicalizing the text one token at a time."""
    tokens = re.findall(r"\S+|\n", text.lower())
    canonical_tokens = []
    title_words = {"mit", "bsd", "new", "2clause", "3clause", "license", "licence"}
    while tokens:
        token = tokens.pop(0)
        next_token = tokens[0] if tokens else ""
        normalized = "".join(filter(str.isalnum, token.replace("&", "and")))
        has_year = next_token[:4].isdigit()
        has_marker = has_year or next_token.startswith(("(c)", "©", "<", "[", "{"))
        if (
            token == "©"
            or (token == "(c)" and has_year)
            or (token == "copyright" and (has_marker or not canonical_tokens))
        ):
            tokens = strip_copyright_holder(tokens)
        elif normalized and (
            canonical_tokens
            or (next_token if normalized == "the" else normalized) not in title_words
        ):
            canonical_tokens.append(licences.SPELLINGS.get(normalized, normalized))
    canonical = (
        " ".join(canonical_tokens)
        .replace("copyright owner", "copyright holder")
        .replace("https", "http")
    )
    if "neither the name of" in canonical:
        canonical = (
            canonical[: canonical.index("neither the name of") + 7]
            + canonical[canonical.index(" nor the names") :]
        )
    return hashlib.sha256(canonical.replace(" ", "").encode()).hexdigest()


def test_recognises_common_layouts_and_matches_reference_digest(spark, longest):
    mit = longest["MIT"]
    bsd = longest["BSD-3-Clause"]
    apache = longest["Apache-2.0"]
    single_line_mit = " ".join(mit.split())
    bsd_with_holder = bsd.replace(
        "name of the copyright holder", "name of Made-up, Inc."
    )
    expected_by_text = {
        f"The MIT License (MIT)\n\nCopyright (c) 2015-2020 J. R. Nobody <no@made-up.invalid>\n\n{mit}": "MIT",
        f"(The MIT License)\n=====\n\nCopyright Made-up Inc. and contributors\n\n{mit}": "MIT",
        f"Copyright (c) 2024 Made-up {single_line_mit}": "MIT",
        f"MIT License Copyright © 2024. the made-up authors. All rights reserved. {single_line_mit}": "MIT",
        f"BSD 3-Clause License\n\nCopyright (c) 2008, A Ltd.\nCopyright B\nAll rights reserved.\n{bsd}": "BSD-3-Clause",
        "New BSD License\n(c) 2005 Made-up Co.\n"
        + re.sub(r"(?m)^\d\.", "  *", bsd_with_holder): "BSD-3-Clause",
        textwrap.indent(
            f"Copyright 2019 The Made-up Team. All Rights Reserved.\n\n{apache}", "# "
        ): "Apache-2.0",
        f"Copyright 2024 Made-up. Commercial use and redistribution are forbidden.\n{mit}": None,
        f"Copyright 2024 Made-up. Resale needs our consent.\n{mit}": None,
        f"Copyright Made-up Inc., for research only\n{mit}": None,
        f"The Strict MIT License\n{mit}": None,
    }
    result = collect_licence_scan(spark, expected_by_text)
    assert [row.licence for row in result] == list(expected_by_text.values())
    assert [row.text_digest for row in result] == list(
        map(plain_digest, expected_by_text)
    )


def test_reads_custom_licences_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nDo as\nyou like."
    )
    (row,) = collect_licence_scan(
        spark, ["(c) 2020 Nobody\nDo as you like"], read_licences(spark, str(tmp_path))
    )
    assert row.licence == "Made-Up-1.0"


def test_modified_licence_text_does_not_match(spark, longest):
    mit = longest["MIT"]
    modified_texts = [
        mit + "For good, not evil.",
        mit.replace("hereby", "not"),
        mit[:-30],
        generate_text(0, 20) + "\n" + mit,
    ]
    assert [row.licence for row in collect_licence_scan(spark, modified_texts)] == [
        None
    ] * 4


def test_detects_notices_on_any_line_of_long_text(spark):
    filler = generate_text(1, 300_000)
    text = f"Released under the MIT licence\n{filler}\nLICENSED UNDER CC-BY-NC 4.0!\nReleased under the MIT License."
    row, mention_row = collect_licence_scan(
        spark, [text, "It is not released under the MIT License."]
    )
    assert (row.licence, row.notices, mention_row.notices) == (
        None,
        ["CC-BY-NC-4.0", "MIT"],
        [],
    )
    canonical = f"releasedunderthemitlicense{filler.replace(' ', '')}licensedunderccbync40releasedunderthemitlicense"
    assert row.text_digest == hashlib.sha256(canonical.encode()).hexdigest()


def test_empty_texts_match_nothing_and_ties_are_broken_by_licence_name(spark):
    licence_rows = [
        ("b", "Use it."),
        ("a", "use it"),
        ("empty", "..."),
        ("none", None),
        (None, "x"),
    ]
    known_licences_df = literal_frame(spark, licence_rows, KNOWN_LICENCES_SCHEMA)
    result = collect_licence_scan(
        spark,
        [None, "", " -- ", "Copyright 2020 Nobody", "x", "USE IT"],
        known_licences_df,
    )
    assert [tuple(row)[1:] for row in result[:4]] == [(None, None, [])] * 4
    assert [(row.licence, row.notices) for row in result[4:]] == [
        (None, []),
        ("a", ["a"]),
    ]


def test_handles_duplicate_rows_null_keys_and_empty_tables(spark):
    docs_df = make_documents(
        spark,
        [(1, "All rights reserved."), (1, "All rights reserved."), (None, "text")],
    )
    assert sorted(
        len(row.notices)
        for row in scan_licences(docs_df, common_licences(spark)).collect()
    ) == [0, 1, 1]
    assert [
        row.licence
        for row in scan_licences(
            docs_df, literal_frame(spark, [], KNOWN_LICENCES_SCHEMA)
        ).collect()
    ] == [None] * 3
    assert collect_licence_scan(spark, []) == []


def test_texts_with_same_key_and_different_line_breaks_keep_separate_notices(spark):
    docs_df = make_documents(
        spark,
        [(None, "Mine.\nAll rights reserved."), (None, "Mine. All rights\nreserved.")],
    )
    assert sorted(
        len(row.notices)
        for row in scan_licences(docs_df, common_licences(spark)).collect()
    ) == [0, 1]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system has no licence texts"
)
def test_recognises_long_licences_by_digest(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENCES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    expected_by_text = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2021 Made-up Ltd."
        ): "Apache-2.0",
        apache.partition("APPENDIX")[0]: "Apache-2.0",
        textwrap.indent(gpl.replace("https:", "http:"), "// "): "GPL-3.0-only",
        mpl.upper(): "MPL-2.0",
        apache + "Not for sale.": None,
    }
    assert [
        row.licence
        for row in collect_licence_scan(
            spark, expected_by_text, standard_licences(spark)
        )
    ] == list(expected_by_text.values())
