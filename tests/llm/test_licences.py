"""Tests for licence matching and inheritance. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from apolaris.llm.licence_templates import TEMPLATES
from apolaris.llm.licences import match_templates, scan_licences
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "doc_id long, repository string, path string, text string"
SAMPLE_CODE = "\n\n\n\n\ndef main():\n    return 0\n"


def with_licence_header(licence_text: str, width: int) -> str:
    lines = [
        "Copyright (c) 2031 Nobody Example. All rights reserved.",
        "",
        *textwrap.wrap(licence_text, width),
    ]
    return "\n".join(f" * {line}" for line in lines) + SAMPLE_CODE


def test_cosine_similarity_matches_dense_tf_idf(spark):
    templates = {"X": ["red fish red boat"], "Y": ["blue fish"]}
    template_texts = [
        "spdx license identifier x",
        "red fish red boat",
        "spdx license identifier y",
        "blue fish",
    ]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text: str) -> dict:
        doc_freqs = {
            term: sum(term in count_terms(template) for template in template_texts) or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * math.log(1 + 4 / doc_freqs[term])
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice = "one red fish red fish"
    cosine = sum(
        weight * compute_tf_idf(template_texts[1]).get(term, 0)
        for term, weight in compute_tf_idf(notice).items()
    )
    notices_df = spark.createDataFrame([(notice,), ("nothing alike",)], "notice string")
    actual = match_templates(notices_df, templates).collect()
    assert [(row.notice, row.licence, row.similarity) for row in actual] == [
        (notice, "X", pytest.approx(cosine))
    ]


def test_distinguishes_all_templates_regardless_of_line_wrapping(spark):
    cases = [
        (with_licence_header(text, width), name)
        for name in TEMPLATES
        for text in TEMPLATES[name]
        for width in (70, 999)
    ]
    cases += [
        (f"// SPDX-License-Identifier: {name}{SAMPLE_CODE}", name) for name in TEMPLATES
    ]
    cases += [
        (SAMPLE_CODE * 50_000 + "Released under the MIT licence.", "MIT"),
        (SAMPLE_CODE, None),
        (None, None),
        ("", None),
    ]
    cases += [
        ("She lost her driving license under the sofa.", None),
        ("The permit was distributed widely.", None),
    ]
    files_df = spark.createDataFrame(
        [(i, "one", f"{i}.py", text) for i, (text, _) in enumerate(cases)], SCHEMA
    )
    assert_rows(
        scan_licences(files_df).select("doc_id", "licence"),
        [(i, name) for i, (_, name) in enumerate(cases)],
    )


def test_inheritance_with_edge_case_rows_and_conflicting_columns(spark):
    mit = TEMPLATES["MIT"][-1]
    apache = TEMPLATES["Apache-2.0"][-1]
    cases = [
        ("r", "LICENSE", mit, "MIT", "LICENSE"),
        ("r", "src/deep/a.py", SAMPLE_CODE, "MIT", "LICENSE"),
        ("r", "src/license.py", SAMPLE_CODE, "MIT", "LICENSE"),
        ("r", "lib/COPYING.txt", apache, "Apache-2.0", "lib/COPYING.txt"),
        ("r", "./lib//x\\b.py", None, "Apache-2.0", "lib/COPYING.txt"),
        ("r", "lib/own.py", with_licence_header(mit, 80), "MIT", "lib/own.py"),
        ("r", "library/c.py", "", "MIT", "LICENSE"),
        ("r", "vendor/LICENSE.md", "Ask us first.", None, "vendor/LICENSE.md"),
        ("r", "vendor/d.py", SAMPLE_CODE, None, "vendor/LICENSE.md"),
        ("r", None, SAMPLE_CODE, None, None),
        ("other", "src/e.py", SAMPLE_CODE, None, None),
        (None, "LICENSE-APACHE", apache, "Apache-2.0", "LICENSE-APACHE"),
        (None, "f.py", SAMPLE_CODE, "Apache-2.0", "LICENSE-APACHE"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (1, cases[1])]
    rows = [(i, *case[:3]) for i, case in indexed_cases] + [
        (None, "other", "LICENSE", mit)
    ]
    files_df = spark.createDataFrame(rows, SCHEMA)
    result_df = scan_licences(with_conflicting_columns(files_df)).select(
        "doc_id", "licence", "stated_in"
    )
    assert_rows(result_df, [(i, *case[3:]) for i, case in indexed_cases])


def test_lists_additional_licences_for_file_or_directory(spark):
    mit, apache, zlib = (TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "Zlib"))
    cases = [
        ("LICENSE-MIT", mit, ["MIT"]),
        ("LICENSE-APACHE", apache, ["Apache-2.0"]),
        ("COPYRIGHT", "All rights reserved.", ["LicenseRef-Proprietary"]),
        ("src/plain.rs", SAMPLE_CODE, ["Apache-2.0", "MIT"]),
        ("src/own.rs", with_licence_header(zlib, 70), ["Zlib"]),
        (
            "src/bundle.rs",
            with_licence_header(mit, 70) + with_licence_header(zlib, 70),
            ["MIT", "Zlib"],
        ),
        (
            "vendor/LICENSE",
            with_licence_header(apache, 70) + with_licence_header(zlib, 70),
            ["Apache-2.0", "Zlib"],
        ),
        ("vendor/plain.rs", SAMPLE_CODE, ["Apache-2.0", "Zlib"]),
        ("secret/LICENSE", "Ask us first.", [None]),
        ("secret/plain.rs", SAMPLE_CODE, [None]),
    ]
    files_df = spark.createDataFrame(
        [(i, "r", path, text) for i, (path, text, _) in enumerate(cases)], SCHEMA
    )
    actual = {
        row.path: sorted([row.licence, *row.other_licences])
        for row in scan_licences(files_df).collect()
    }
    assert actual == {path: licences for path, _, licences in cases}


def test_inheritance_in_skewed_repository_matches_recursive_parent_lookup(
    crowded_spark,
):
    rng = random.Random(0)
    folders = [tuple(rng.choices("ab", k=rng.choice([1, 1, 3, 6]))) for _ in range(600)]
    licence_by_folder = {
        folder: rng.choice(["MIT", "ISC", "MPL-2.0"])
        for folder in rng.sample(sorted(set(folders)), 15)
    }
    rows = [
        (i, "r", "/".join([*folder, f"{i}.c"]), SAMPLE_CODE)
        for i, folder in enumerate(folders)
    ]
    rows += [
        (-1, "r", "/".join([*folder, "LICENSE"]), TEMPLATES[name][-1])
        for folder, name in licence_by_folder.items()
    ]

    def find_nearest_licence(folder: tuple) -> str | None:
        return licence_by_folder.get(folder) or (
            find_nearest_licence(folder[:-1]) if folder else None
        )

    result_df = scan_licences(crowded_spark.createDataFrame(rows, SCHEMA)).filter(
        "doc_id >= 0"
    )
    assert_rows(
        result_df.select("doc_id", "licence"),
        enumerate(map(find_nearest_licence, folders)),
    )


def test_empty_input_returns_no_licences(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
