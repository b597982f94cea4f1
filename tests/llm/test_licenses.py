import math
import re
import textwrap
from collections import Counter

import pytest

from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

MIT = TEMPLATES["MIT"][-1]
APACHE = TEMPLATES["Apache-2.0"][-1]
GPL = TEMPLATES["GPL-3.0"][-1]


def detect_licenses_by_path(
    spark, files: dict[str, str], **options
) -> dict[str, tuple]:
    rows = [(n, text, path) for n, (path, text) in enumerate(files.items())]
    result = scan_licenses(make_documents_df(spark, rows, "path"), **options)
    return {
        row.path: (row.license, row.origin, row.license_path)
        for row in result.collect()
    }


def make_license_header(license_text: str) -> str:
    # The copyright holder is fictional.
    comment = textwrap.indent(textwrap.fill(license_text, 75), "# ")
    return f"# Copyright 2020 Example Works. All rights reserved.\n#\n{comment}\n\nimport os\n"


def test_detects_every_template_in_license_file(spark):
    files = {
        f"{name}/{n}/LICENSE": license_text
        for name, variants in TEMPLATES.items()
        for n, license_text in enumerate(
            [*variants, f"SPDX-License-Identifier: {name}"]
        )
    }
    detected = detect_licenses_by_path(spark, files)
    assert {path: detected[path][0] for path in files} == {
        path: path.split("/")[0] for path in files
    }


def test_file_uses_own_notice_or_inherits_from_nearest_directory(spark, either_join):
    files = {
        "p/LICENSE": f"Copyright (c) 2020 Example Works\n\n{MIT}",
        "p/a.py": generate_text(1),
        "p/deep/er/b.py": "The rights of way are a matter of permission.",
        "p/vendor/COPYING.txt": GPL,
        "/p//vendor/./lib/c.py": generate_text(2),
        "p/vendor/own.py": make_license_header(APACHE),
        "p/vendor/late.txt": f"{generate_text(3, 20_000)}\nReleased under the MIT License. {generate_text(4)}",
        "p/vendored/license.py": generate_text(5),
        "p/odd/LICENCE.md": "Ask us first.",
        "p/odd/d.py": generate_text(6),
        "q/LICENSE-MIT": MIT,
        "q/LICENSE-APACHE": APACHE,
        "q/e.py": None,
        "r/f.py": generate_text(7),
    }
    assert list(map(detect_licenses_by_path(spark, files).get, files)) == [
        ("MIT", "license_file", "p/LICENSE"),
        ("MIT", "inherited", "p/LICENSE"),
        ("MIT", "inherited", "p/LICENSE"),
        ("GPL-3.0", "license_file", "p/vendor/COPYING.txt"),
        ("GPL-3.0", "inherited", "p/vendor/COPYING.txt"),
        ("Apache-2.0", "header", "p/vendor/own.py"),
        ("MIT", "header", "p/vendor/late.txt"),
        ("MIT", "inherited", "p/LICENSE"),
        ("NOASSERTION", "license_file", "p/odd/LICENCE.md"),
        ("NOASSERTION", "inherited", "p/odd/LICENCE.md"),
        ("MIT", "license_file", "q/LICENSE-MIT"),
        ("Apache-2.0", "license_file", "q/LICENSE-APACHE"),
        ("Apache-2.0", "inherited", "q/LICENSE-APACHE"),
        (None, "none", None),
    ]


def test_detects_notice_without_license_keywords(spark):
    files = {
        "p/LICENSE": MIT,
        "p/a.md": f"CC BY-NC 4.0\n{generate_text(1)}",
        "p/b.md": f"{generate_text(2, 2_000)} Released under CC BY-SA 4.0. {generate_text(3)}",
    }
    detected = detect_licenses_by_path(spark, files)
    assert detected["p/a.md"] == ("CC-BY-NC-4.0", "header", "p/a.md")
    assert detected["p/b.md"] == ("CC-BY-SA-4.0", "header", "p/b.md")


def test_ignores_ordinary_word_matching_license_name(spark):
    files = {"a": "Ohne Milch? Nein. Mit. Danke.", "b": "MIT", "c": "mit license"}
    detected = detect_licenses_by_path(spark, files)
    assert [detected[path][0] for path in files] == [None, "MIT", "MIT"]


def test_detects_notices_from_custom_templates(spark):
    # The license terms are fictional.
    terms = "Share it gladly. Name every author. Never sell copies. Send us postcards. Be kind."
    templates = {"Tea": ["Buy me a cup of tea"], "Postcard": [terms]}
    files = {
        "a": f"{generate_text(1)}\nBuy me a cup of tea",
        "b": f"{terms}\n{generate_text(2)}",
        "c": generate_text(3),
    }
    detected = detect_licenses_by_path(spark, files, templates=templates)
    assert [detected[path][0] for path in files] == ["Tea", "Postcard", None]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6])
def test_line_matches_same_license_in_regular_and_license_files(spark, min_similarity):
    tokenized_templates = [
        t.replace(". ", " ").split()
        for variants in TEMPLATES.values()
        for t in variants
    ]
    lines = sorted(
        {
            " ".join(words[i : i + 4])
            for words in tokenized_templates
            for i in range(len(words))
        }
    )
    files = {
        f"{n}/{name}": line
        for n, line in enumerate(lines)
        for name in ("a/LICENSE", "b")
    }
    detected = detect_licenses_by_path(spark, files, min_similarity=min_similarity)
    for n, line in enumerate(lines):
        assert (detected[f"{n}/b"][0] or "NOASSERTION") == detected[f"{n}/a/LICENSE"][
            0
        ], line


def test_distinguishes_similar_licenses_in_wrapped_headers(spark):
    names = "BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-3.0 ISC MIT MPL-2.0".split()
    detected = detect_licenses_by_path(
        spark, {name: make_license_header(TEMPLATES[name][-1]) for name in names}
    )
    assert [detected[name][0] for name in names] == names


def test_distinguishes_bsd_variants_with_disclaimer_and_named_holder(spark):
    files = {}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        # The copyright holder is fictional.
        terms = re.sub(
            "(?i)the copyright holders?", "Example Works", max(TEMPLATES[name], key=len)
        )
        files[f"{name}/a/LICENSE"] = (
            f"Copyright 2020 Example Works. All rights reserved.\n{terms}"
        )
        files[f"{name}/b/main.py"] = make_license_header(terms)
    detected = detect_licenses_by_path(spark, files)
    assert {path: detected[path][0] for path in files} == {
        path: path.split("/")[0] for path in files
    }


def test_detects_long_license_by_title(spark):
    titles = {
        "Apache-2.0": "Apache License\n Version 2.0, January 2004",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991",
        "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991",
        "MPL-1.1": "MOZILLA PUBLIC LICENSE\n Version 1.1",
    }
    detected = detect_licenses_by_path(
        spark,
        {f"{n}/LICENSE": f"{t}\n\n{generate_text(1, 900)}" for n, t in titles.items()},
    )
    assert [detected[f"{name}/LICENSE"][0] for name in titles] == list(titles)


def test_similarity_matches_tfidf_cosine(spark):
    templates = {"A": ["free license for all, all free"], "B": ["license for one"]}
    text = "a free license for all"

    def count_terms(document: str) -> Counter:
        words = re.findall(r"\w+", document.lower())
        return Counter(words + list(zip(words, words[1:])))

    def idf(term) -> float:
        license_terms = [
            count_terms(t[0]) + count_terms(f"spdx license identifier {n}")
            for n, t in templates.items()
        ]
        return 1 + math.log(
            3 / (1 + max(sum(term in counts for counts in license_terms), 1))
        )

    vectors = [
        {
            term: (1 + math.log(n)) * idf(term)
            for term, n in count_terms(document).items()
        }
        for document in (text, templates["A"][0])
    ]
    dot = sum(weight * vectors[1].get(term, 0) for term, weight in vectors[0].items())
    cosine = dot / math.prod(math.hypot(*vector.values()) for vector in vectors)
    row = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, [(1, text, "a")], "path"), templates)
    )[1]
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_handles_edge_case_rows_and_paths(spark, without_broadcasts):
    rows = [
        (*row, [None, "", "a/", "a/b"][n % 4])
        for n, row in enumerate(EDGE_CASE_ROWS * 2)
    ]
    rows += [(None, MIT, "LICENSE"), (20, "License " + "1." * 50_000, "long-version")]
    result = scan_licenses(
        add_conflicting_columns(make_documents_df(spark, rows, "path"))
    )
    expected = [
        (doc_id, path, None if path is None else "MIT") for doc_id, _, path in rows
    ]
    assert to_sorted_tuples(
        result.select("doc_id", "path", "license").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert detect_licenses_by_path(spark, {}) == {}
