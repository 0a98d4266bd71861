"""Test licence scans against a naive search, and licence expressions against hand-computed values."""

import re

import pytest

from memtide.llm.licence_catalog import BASE_PHRASES, LicenceTerms
from memtide.llm.licence_expressions import (
    evaluate_postfix,
    tokenize_expression,
    to_postfix,
)
from memtide.llm.licences import licence_labels, scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    recorded,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_rows

# Synthetic test cases: (text, labels, terms, score). None of these licences applies to this file.
LICENCE_CASES = [
    ("/* SPDX-License-Identifier: (MIT OR GPL-2.0+) */", "gpl,mit", "permissive", 1.0),
    (
        "é spdx-license-identifier: Zlib\nSPDX-License-Identifier: MPL-2.0.",
        "mpl,zlib",
        "weak_copyleft",
        1.0,
    ),
    (
        "SPDX-License-Identifier: ISC, not the General Public License",
        "gpl,isc",
        "permissive",
        1.0,
    ),
    ("SPDX-License-Identifier: MIT AND\nmore", "unknown", "unknown", 0.3),
    ("what an SPDX license identifier", "", None, 0.0),
    ("the GNU Lesser General\nPublic License", "gpl,lgpl", "weak_copyleft", 0.5),
    (
        "All rights reserved. Released under the MIT-License!",
        "mit,reserved",
        "permissive",
        0.8,
    ),
    ("All rights reserved.", "reserved", "restricted", 0.5),
    ("Creative Commons Attribution-NonCommercial", "cc-by-nc", "restricted", 0.5),
    ("mit license mit_license apache\x00license", "apache,mit", "permissive", 0.5),
    ("submit license, mit licensed, émit license, mit license", "", None, 0.0),
]


def evaluate_licence_expression(expression):
    return evaluate_postfix(
        to_postfix(list(tokenize_expression(expression.encode(), 0, len(expression))))
    )[0]


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", LicenceTerms.PERMISSIVE),
        ("(MIT or GPL-3.0-only) and CC-BY-NC-SA-4.0", LicenceTerms.RESTRICTED),
        ("GPL-3.0 AND CC-BY-NC-4.0 OR CC0-1.0", LicenceTerms.PUBLIC_DOMAIN),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", LicenceTerms.WEAK_COPYLEFT),
        ("GPL-2.0 WITH Nobody-knows-1.0", LicenceTerms.COPYLEFT),
        ("Apache-2.0 WITH LLVM-exception and prose follows", LicenceTerms.UNKNOWN),
        ("MITRE OR BSD-3-Clause (see the file)", LicenceTerms.PERMISSIVE),
        pytest.param(
            "(" * 5000 + "MIT" + ")" * 5000, LicenceTerms.PERMISSIVE, id="deep"
        ),
    ],
)
def test_evaluates_expressions(expression, terms):
    assert evaluate_licence_expression(expression) == terms


@pytest.mark.parametrize(
    "tokens",
    ["", "OR", "MIT OR", "( MIT", "MIT )", "( )", "MIT ISC", "( MIT OR ISC ) WITH x"],
)
def test_rejects_malformed_expressions(tokens):
    with pytest.raises(ValueError):
        evaluate_postfix(to_postfix(tokens.split()))


def test_labels_terms_and_scores(spark, tmp_path):
    result_by_id = collect_by_id(
        licence_labels(
            spark,
            write_documents(
                tmp_path, make_numbered_documents(text for text, *_ in LICENCE_CASES)
            ),
        )
    )
    for doc_id, (text, *expected) in enumerate(LICENCE_CASES):
        assert [
            result_by_id[doc_id].labels,
            result_by_id[doc_id].terms,
            result_by_id[doc_id].score,
        ] == expected, text


def test_base_phrases_match_naive_search(spark, medium_dir, tmp_path):
    def naive_search(text):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = (
            (start, " ".join(tokens[start : start + length]))
            for start in range(len(tokens))
            for length in (2, 3)
        )
        matches = {
            start: BASE_PHRASES[phrase]
            for start, phrase in phrases
            if phrase in BASE_PHRASES
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(tokens),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    rows = make_numbered_documents(
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " MIT LICENSE",
            *(text for text, *_ in LICENCE_CASES),
        ],
        -100,
    )
    rows += [*rows, document(None, "mit license", None, None)]
    rows += [tuple(row.values()) for row in recorded(medium_dir)]
    result = licence_labels(spark, write_documents(tmp_path, rows)).collect()
    expected = [(doc_id, *naive_search(text)) for doc_id, text, *_ in rows]
    assert sort_rows(row[:6] for row in result) == sort_rows(expected)


def test_findings_with_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_numbered_documents([f"see {LICENCE_CASES[0][0]}"])),
        "terms",
        "score",
        "findings",
    )
    findings = scan_licences(docs_df).first().findings
    assert list(map(tuple, findings)) == [
        (1, "tag", "( MIT OR GPL-2.0+ )", ["mit", "gpl"], "permissive")
    ]
    assert scan_licences(documents(spark, [])).collect() == []
