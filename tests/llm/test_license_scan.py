"""Tests for license detection in typical contexts, and for the pruned search against brute-force scoring."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import pairwise, permutations

import pytest

from cohortlens.llm.license_scan import find_licenses
from cohortlens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    load_builtin_templates,
)
from cohortlens.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)

FULL_TEXTS = {
    license_id: text for license_id, text in load_builtin_templates() if len(text) > 150
}


def collect_license_matches(spark, texts, **options) -> list[list[tuple]]:
    rows = collect_sorted_by_id(find_licenses(documents(spark, texts), **options))
    return [[tuple(match.values()) for match in row["licenses"]] for row in rows]


def test_each_template_matches_its_own_license(spark):
    templates = load_builtin_templates()
    assert collect_license_matches(spark, [text for _, text in templates]) == [
        [(license_id, 1.0)] for license_id, _ in templates
    ]


def test_detects_licenses_embedded_in_text(spark):
    commented = "".join(
        f" * {line}\r\n" for line in FULL_TEXTS["Apache-2.0"].splitlines()
    )
    cases = {
        f"Copyright (c) 2020 Somebody\n\n{FULL_TEXTS['MIT'].upper()}": ["MIT"],
        f"/*\n{commented} */\n{generate_text(1, 3000)}": ["Apache-2.0"],
        f"{generate_text(2, 500)} {FULL_TEXTS['BSD-3-Clause'].replace('the copyright holder', 'Acme Ltd')}": [
            "BSD-3-Clause"
        ],
        f"{generate_text(3, 300_000)}\nReleased under the MIT licence.": ["MIT"],
        "Photo by someone, licensed under CC BY-SA 4.0 and cropped by us for this page": [
            "CC-BY-SA-4.0"
        ],
        f"© 2021 Acme. All rights reserved.\n\n{FULL_TEXTS['BSD-2-Clause']}": [
            "BSD-2-Clause",
            ALL_RIGHTS_RESERVED,
        ],
        "He was released under the terms of his bail. A driving license was all rights groups asked for.": [],
        FULL_TEXTS["MIT"][:500]: [],
    }
    assert [
        [license_id for license_id, _ in matches]
        for matches in collect_license_matches(spark, cases)
    ] == list(cases.values())


def test_detects_concatenated_licenses(spark):
    id_sequences = [
        *permutations(FULL_TEXTS, 2),
        list(FULL_TEXTS)[:10],
        list(FULL_TEXTS)[:1:-1],
    ]
    # The copyright holder is made up for the test.
    texts = [
        "\nCopyright (c) 2020 Jane Doe\n".join(
            FULL_TEXTS[license_id] for license_id in ids
        )
        for ids in id_sequences
    ]
    single_line_texts = [
        " ".join(" ".join(FULL_TEXTS[license_id] for license_id in ids).split())
        for ids in id_sequences
    ]
    expected = [dict.fromkeys(ids, 1.0) for ids in id_sequences]
    assert (
        list(map(dict, collect_license_matches(spark, texts + single_line_texts)))
        == expected * 2
    )


def test_detects_concatenated_modified_licenses(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Acme Ltd")
    text = " ".join(
        [*FULL_TEXTS["MIT"].split()[3:], *bsd.split(), *FULL_TEXTS["ISC"].split()[2:-2]]
    )
    assert [
        license_id for license_id, _ in collect_license_matches(spark, [text])[0]
    ] == ["BSD-3-Clause", "MIT", "ISC"]


@pytest.mark.parametrize("min_dice", [Fraction(1, 2), Fraction(4, 5)])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = random.Random(0)
    vocabulary = ["a", "bb", "ccc", "dddd", "eeeee"]

    def sample_text(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    def find_best_match(text: str) -> list[tuple]:
        text_bigrams = set(pairwise(text.split()))
        scored = [
            (
                Fraction(
                    2 * len(text_bigrams & bigrams), len(text_bigrams) + len(bigrams)
                ),
                license_id,
            )
            for license_id, bigrams in template_bigrams.items()
        ]
        dice, license_id = min(scored, key=lambda pair: (-pair[0], pair[1]))
        return [(license_id, pytest.approx(float(dice)))] if dice >= min_dice else []

    templates = [
        LicenseTemplate(f"L{n:02}", sample_text(n)) for n in [*range(2, 30), 400]
    ]
    template_bigrams = {
        license_id: set(pairwise(text.split())) for license_id, text in templates
    }
    texts = [sample_text(rng.randrange(1, 40)) for _ in range(400)]
    assert collect_license_matches(
        spark, texts, templates=templates, min_dice=min_dice
    ) == list(map(find_best_match, texts))


def test_handles_edge_case_rows(spark):
    texts = [
        "All rights reserved",
        *EDGE_CASE_TEXTS,
        "Licensed under the ISC License",
        "Licensed under the ISC License",
        "",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, *range(len(EDGE_CASE_TEXTS)), 99, 99, 99])
    )
    rows = collect_sorted_by_id(find_licenses(docs_df.selectExpr("*", "0 AS licenses")))
    assert len(rows) == len(texts) and all(map(has_own_columns, rows))
    assert [row["text"] for row in rows if row["licenses"]] == [
        texts[0],
        texts[-2],
        texts[-2],
    ]
    assert collect_license_matches(spark, []) == []


def test_license_findings_on_sample_data(spark, medium_dir):
    statements = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "Released under the MIT License": "MIT",
    }
    texts = read_sorted_table(medium_dir, "documents")["text"].to_pylist()
    expected = [
        {
            license_id
            for statement, license_id in statements.items()
            if statement.lower() in text.lower()
        }
        for text in texts
    ]
    assert [
        set(row["license_ids"].split(",")) - {""}
        for row in collect_sorted_by_id(license_findings(spark, medium_dir))
    ] == expected
