import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows, generate_prose, read_sample_column
from tests.support import as_multiset, get_executed_plan, make_df
from tripline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    standard_templates,
)
from tripline.llm.licenses import scan_licenses
from tripline.sources.dataset import read_table

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
GPL = "This work is licensed under the GNU General Public License, version 3."


def scan_licenses_by_path(spark, texts_by_path, **options):
    rows = [(doc_id, *entry) for doc_id, entry in enumerate(texts_by_path.items())]
    result_df = scan_licenses(
        make_df(spark, "doc_id bigint, path string, text string", rows), **options
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
    )
    return {row.path: row for row in result_df.collect()}


def term_counts(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
    return Counter([*words, *map(" ".join, pairwise(words))])


def max_cosine_similarity(text, templates):
    license_terms = {
        (name, term) for name, template in templates for term in term_counts(template)
    }
    doc_freq = Counter(term for _, term in license_terms)
    num_licenses = len(dict(templates))

    def tfidf_unit_vector(document):
        weights = {
            term: (1 + math.log(count))
            * math.log((num_licenses + 1) / doc_freq.get(term, 1))
            for term, count in term_counts(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = tfidf_unit_vector(text)
    template_vectors = (tfidf_unit_vector(template) for _, template in templates)
    return max(
        sum(text_vector.get(term, 0) * weight for term, weight in v.items())
        for v in template_vectors
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    texts = [
        MIT,
        "this tool is licensed under apache apache 2.0",
        "my driving license expired",
    ]
    results = scan_licenses_by_path(spark, dict(zip("abc", texts)), min_similarity=0.0)
    expected = [max_cosine_similarity(text, standard_templates()) for text in texts]
    assert [results[path].similarity for path in "abc"] == pytest.approx(
        expected, abs=1e-5
    )


def test_detects_license_headers_notices_and_full_texts(spark):
    license_texts = dict(LICENSE_TEXTS)
    header = "\n".join(
        f" * {line.strip()}" for line in license_texts["MIT"].splitlines()
    )
    cases = {
        "MIT": f"/* Copyright 2020 Someone\n{header}\n */\nint main() {{ return 0; }}",
        "BSD-3-Clause": f"Copyright Someone. All rights reserved.\n\n{license_texts['BSD-3-Clause']}",
        "BSD-2-Clause": license_texts["BSD-2-Clause"],
        "GPL-3.0": f"{generate_prose(1, 24_000)} {GPL} The end.",
        "LGPL-2.1": "# SPDX-License-Identifier: LGPL-2.1\nimport os",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "CC-BY-4.0": "This work is licensed under CC BY 4.0",
        ALL_RIGHTS_RESERVED: f"{generate_prose(2)}\nAll rights reserved.",
    }
    negative_cases = {
        "talk": "They asked for my license.",
        "own": "Licensed under the Frog License.",
    }
    results = scan_licenses_by_path(spark, cases | negative_cases)
    expected = {**{name: name for name in cases}, **dict.fromkeys(negative_cases)}
    assert {path: row.license for path, row in results.items()} == expected


def test_files_inherit_from_nearest_license_file(spark):
    files = {
        "repo/LICENSE": MIT,
        "repo/src/deep/a.py": "",
        "repo/src/b.py": GPL,
        "repo/vendor/COPYING.txt": GPL,
        "/repo//vendor/./lib/c.py": None,
        "repo/vendor2/d.py": "",
        "repo/dual/LICENSE-MIT": MIT,
        "repo/dual/LICENSE-APACHE": APACHE,
        "repo/dual/e.py": "",
        "repo/private/LICENSE.md": "Ask us first.",
        "repo/private/f.py": "",
        "other/license.py": MIT,
        "other/g.py": "",
        None: "",
    }
    results = scan_licenses_by_path(spark, files)
    assert {path: results[path][2:5] for path in files if not files[path]} == {
        "repo/src/deep/a.py": ("MIT", "inherited", "repo/LICENSE"),
        "/repo//vendor/./lib/c.py": ("GPL-3.0", "inherited", "repo/vendor/COPYING.txt"),
        "repo/vendor2/d.py": ("MIT", "inherited", "repo/LICENSE"),
        "repo/dual/e.py": (
            "Apache-2.0 AND MIT",
            "inherited",
            "repo/dual/LICENSE-APACHE",
        ),
        "repo/private/f.py": ("NOASSERTION", "inherited", "repo/private/LICENSE.md"),
        "other/g.py": (None, None, None),
        None: (None, None, None),
    }
    assert results["repo/src/b.py"][2:5] == ("GPL-3.0", "stated", "repo/src/b.py")


def test_detects_all_sample_notices_without_false_positives(spark, samples):
    docs_df = read_table(spark, str(samples / "sf0.01"), "documents").withColumn(
        "path", F.lit("a")
    )
    detected_ids = {
        row.doc_id
        for row in scan_licenses(docs_df).filter("origin = 'stated'").collect()
    }
    texts = read_sample_column(samples / "sf0.01", "documents")
    assert detected_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|reserved", text)
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    path = F.lit("repo/LICENSE")
    result_df = scan_licenses(odd_docs.withColumn("path", path)).select(
        "doc_id", "license"
    )
    assert as_multiset(result_df) == as_multiset(
        (doc_id, "NOASSERTION") for doc_id, _ in edge_case_rows()
    )
    assert scan_licenses(no_docs.withColumn("path", path)).collect() == []
