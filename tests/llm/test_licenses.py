import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.llm import jobs
from ludolake.llm.licenses import (
    LICENSE_FAMILIES,
    notice_words,
    templates,
    train_classifier,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    make_random_text,
    read_texts,
)

# Synthetic texts mapped to their expected licenses. None appears in the training examples.
UNSEEN_LICENSE_TEXTS = {
    "These pages come to you under the MIT license, enjoy.": ["mit"],
    "# Covered by the GNU Lesser General\n# public license v2.1": ["lgpl"],
    "Our server code is under the GNU Affero General Public License.": ["agpl"],
    "Copying is governed by the GNU General Public License v2 only": ["gpl"],
    "Photo: CC BY-SA 3.0": ["cc-by-sa"],
    "Photo: CC BY-NC 2.5": ["cc-by-nc"],
    "Photo: CC BY 2.0": ["cc-by"],
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Code: Apache License 2.0.\nTools: Mozilla Public License 2.0.": ["apache", "mpl"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "/* SPDX-License-Identifier: GPL-2.0-only */": ["gpl"],
    "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    "# SPDX-License-Identifier: Apache-2.0": ["apache"],
    "# SPDX-License-Identifier: Frobnitz-1.0": [],
    "This manual is offered under the GNU Free Documentation License 1.3.": ["gfdl"],
    "He studied at MIT and got his pilot's license.": [],
    "The general told the public that the Apache helicopter was released.": [],
    "Licensed under the Frobnitz License.": [],
    "Sie kam mit der Bahn.": [],
    "under the terms of the GNU General\nPublic License as published by the Foundation": [
        "gpl"
    ],
    " * Shared in line with the Mozilla\r\n * Public Licence, v. 2.0": ["mpl"],
    "License: MIT": ["mit"],
    "Licence: MIT Licence": ["mit"],
    "License: GPLv3": ["gpl"],
    "Name: frob\nLicense: LGPLv2.1+\nAuthor: A. Nonymous, MIT": ["lgpl"],
    'license = "BSD-2-Clause"': ["bsd"],
    "Licensed under Apache-2.0": ["apache"],
    "Use it under either the Apache License 2.0 or the MIT License.": ["apache", "mit"],
    "SPDX-License-Identifier: MIT OR GPL-3.0-only": ["gpl", "mit"],
    "SPDX-License-Identifier: (MPL-2.0 AND ISC) OR CC0-1.0": [
        "isc",
        "mpl",
        "public-domain",
    ],
    "Frob is dual licensed under EPL 2.0 and BSD.": ["bsd", "epl"],
    "The engine was enlarged to 250 cc by the factory.": [],
    "@license BSD-3-Clause": ["bsd"],
    "License: Proprietary": ["proprietary"],
    "The software is distributed under GPL.": ["gpl"],
    "Photo by A. Nonymous (CC-BY-NC-ND 3.0)": ["cc-by-nc"],
    "This code is in the public domain.": ["public-domain"],
    "This is not MIT licensed.": [],
    "The 125 cc by 2 stroke engine": [],
    "Give 10 cc by mouth in 2024.": [],
    "This file is NOT licensed under the MIT License.": [],
    "The fonts aren't covered by the Apache License 2.0, but by the ISC License.": [
        "isc"
    ],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        documents(
            spark, [f"{make_random_text(seed, 40)} of the" for seed in range(300)]
        )
    )


def test_classifies_unseen_license_texts(spark, classifier):
    scanned_df = classifier.scan(documents(spark, list(UNSEEN_LICENSE_TEXTS)))

    assert (
        dict(zip(UNSEEN_LICENSE_TEXTS, collect_ordered_column(scanned_df, "licenses")))
        == UNSEEN_LICENSE_TEXTS
    )


def reference_findings(classifier, paragraph: str) -> list[tuple]:
    words = notice_words(paragraph)
    ngrams = {*words, *map(" ".join, pairwise(words))}
    feature_mask = [ngram in ngrams for ngram in classifier.vocabulary]
    logits = np.array(classifier.intercepts) + np.array(classifier.weights)[
        feature_mask
    ].sum(axis=0)
    findings = []
    for idx in np.argsort(-logits, kind="stable")[: (logits > logits[0]).sum()]:
        similarity = max(
            len(ngrams & set(template)) / len(template)
            for template in templates(LICENSE_FAMILIES[idx])
        )
        probability = pytest.approx(1 / (1 + math.exp(logits[0] - logits[idx])))
        if similarity >= 0.75 or not findings:
            findings.append(
                (0, LICENSE_FAMILIES[idx], probability, similarity, similarity >= 0.75)
            )
    return sorted(findings)


def test_findings_match_reference_scorer(spark, classifier):
    paragraphs = [" ".join(text.split()) for text in UNSEEN_LICENSE_TEXTS]

    findings = collect_ordered_column(
        classifier.scan(documents(spark, paragraphs)), "findings"
    )

    expected = [reference_findings(classifier, paragraph) for paragraph in paragraphs]
    assert [
        sorted(tuple(finding.values()) for finding in doc_findings)
        for doc_findings in findings
    ] == expected


def test_ties_resolve_to_unknown_then_first_family(spark, classifier):
    weights = [[float(family in ("bsd", "mit")) for family in LICENSE_FAMILIES]]
    tied_classifier = replace(
        classifier,
        vocabulary=["either"],
        weights=weights,
        intercepts=[0] * len(LICENSE_FAMILIES),
    )

    findings = collect_ordered_column(
        tied_classifier.scan(documents(spark, ["MIT License", "either"])), "findings"
    )

    assert [
        [finding["family"] for finding in doc_findings] for doc_findings in findings
    ] == [[], ["bsd"]]


def test_edge_cases_have_no_findings_and_long_texts_are_fully_scanned(
    spark, classifier
):
    long_text = (
        "\n".join(make_random_text(seed, 20).title() for seed in range(5000))
        + "\nUnder the BSD License."
    )
    conflicting_df = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text]
    ).withColumn("findings", F.lit(1))

    *edge_findings, findings, duplicate_findings = collect_ordered_column(
        classifier.scan(conflicting_df), "findings"
    )

    assert not any(edge_findings) and findings == duplicate_findings
    (notice,) = findings
    assert (notice["paragraph"], notice["family"], notice["confirmed"]) == (
        5000,
        "bsd",
        True,
    )
    assert 0.8 < notice["probability"] <= 1


def test_prediction_without_template_match_is_unconfirmed(spark, classifier):
    row = classifier.scan(documents(spark, ["Affero AGPL, GNU style"])).first()

    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ]
    assert row.licenses == []


def test_primary_license_is_first_grant_with_proprietary_as_fallback(spark, classifier):
    copyright_notice = "Copyright 2020 Example Ltd. All rights reserved."
    texts = [
        f"{copyright_notice}\nUnder the BSD License.",
        "Mozilla Public License 2.0\nWorks may be combined with the GNU General Public License.",
        copyright_notice,
        None,
    ]

    scanned_df = classifier.scan(documents(spark, texts))

    assert collect_ordered_column(scanned_df, "license") == [
        "bsd",
        "mpl",
        "proprietary",
        "unknown",
    ]


def test_license_job(spark, sample_dir):
    markers = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public": "gpl",
        "MIT License": "mit",
        "All rights reserved": "proprietary",
    }
    expected = [
        ",".join(family for marker, family in markers.items() if marker in text)
        for text in read_texts(sample_dir)
    ]

    assert (
        collect_ordered_column(jobs.license_findings(spark, sample_dir), "licenses")
        == expected
    )
    assert any(expected)
