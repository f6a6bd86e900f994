"""Test the license classifier on notices not seen in training. All documents are synthetic."""

import pytest

from parcelmill.llm import queries
from parcelmill.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    make_df,
    make_edge_case_df,
    prose,
    read_table_rows,
)

UNSEEN_NOTICES = {
    "Everything in this folder is offered under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this "
    'software and associated documentation files (the "Software"), to deal\nin it.': "MIT",
    "/* SPDX-License-Identifier: Apache-2.0 */": "Apache",
    "Made available under the Apache License 2.0 by Example Corp.": "Apache",
    "Copyright 2020 Example. All rights reserved. Released under a BSD-style license.": "BSD",
    "You may copy it under the GNU General Public License, version 2 or later.": "GPL",
    "This library is distributed under the GNU Lesser General Public License.": "LGPL",
    "The server code is released under the GNU Affero General Public License.": "AGPL",
    "Files here are licensed under the Mozilla Public License 2.0.": "MPL",
    "Photos are licensed under CC BY 2.0.": "CC-BY",
    "CONTENT IS AVAILABLE UNDER CC BY-SA 3.0 UNLESS NOTED.": "CC-BY-SA",
    "Our posts are published under CC BY-ND 4.0.": "CC-BY-ND",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 licence.": "CC-BY-NC",
    "Lecture notes licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "The data set is released under CC0.": "public-domain",
    "© 2024 Example Press. All Rights Reserved.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "His fishing license expired last spring.",
    "Wir fahren mit dem Zug, und sie kommt mit.",
    "The Apache are a group of related peoples.",
    "The general public has a right to know, and all seats are reserved.",
    "This plugin is licensed under the Eclipse Public License.",
    "What is the difference between the MIT License and the others?",
]


@pytest.fixture(scope="module")
def model(spark):
    background_rows = [
        (n, prose(n) + "\nAll rights reserved." * (n % 4 == 0)) for n in range(10, 200)
    ]
    return train_license_model(make_edge_case_df(spark, *background_rows))


def scan(spark, model, texts: list[str]) -> list:
    return (
        scan_licenses(make_df(spark, list(enumerate(texts))), model)
        .sort("doc_id")
        .collect()
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [
        f"{prose(1)}\n\n{text}\n\n{prose(2)}"
        for text in [*UNSEEN_NOTICES, *NON_LICENSE_TEXTS]
    ]
    expected = [*UNSEEN_NOTICES.values(), *["unknown"] * len(NON_LICENSE_TEXTS)]
    assert [row.license for row in scan(spark, model, texts)] == expected


def test_scans_every_paragraph_of_long_document(spark, model):
    text = (
        f"Licensed under CC BY 4.0. {prose(1, 40_000)}\nReleased under the MIT License."
    )
    (row,) = scan(spark, model, [text])
    assert row.licenses == ["CC-BY", "MIT"]
    assert [(finding.paragraph, finding.overlap) for finding in row.findings] == [
        (0, 1.0),
        (1000, 1.0),
    ]
    assert all(0.5 < finding.probability <= 1 for finding in row.findings)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = scan(spark, model, ["Licensed under Mozilla terms, MPL."])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_edge_case_rows_are_unknown_and_duplicates_get_same_license(spark, model):
    added_columns = ["license", "licenses", "findings"]
    rows = assert_preserves_edge_case_rows(
        scan_licenses(make_edge_case_df(spark), model), added_columns
    )
    assert all(row[-3:] == ("unknown", [], []) for row in rows)
    duplicates = scan_licenses(
        make_df(spark, [(None, "All rights reserved.")] * 2), model
    ).collect()
    assert [(row.license, len(row.findings)) for row in duplicates] == [
        ("proprietary", 1)
    ] * 2


def test_training_on_empty_corpus_returns_usable_model(spark):
    model = train_license_model(make_df(spark, []))
    assert scan_licenses(make_df(spark, []), model).isEmpty()
    assert scan(spark, model, ["Released under the MIT License."])[0].license == "MIT"


def test_query_detects_exactly_the_declared_licenses(spark, sample_dir):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "rights reserved": "proprietary",
    }
    expected = {
        doc_id: next(
            (
                family
                for keyword, family in family_by_keyword.items()
                if keyword in text
            ),
            "unknown",
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual = {
        row.doc_id: row.license
        for row in queries.license_scan(spark, sample_dir).collect()
    }
    assert actual == expected and len(set(actual.values())) == 6
