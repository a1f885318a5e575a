"""Tests for license detection, using synthetic notices worded differently from the templates."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pytest

from strikeline.llm.licenses import (
    UNKNOWN,
    LicenseModel,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_sentence

NOTICES = {
    "This project is released under the MIT licence.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "The code is distributed under the GNU General Public License v3.0 or later.": "GPL-3.0",
    "Licensed under the terms of the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "OUR SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE VERSION 3.": "AGPL-3.0",
    "Photos are licensed under CC BY 4.0.": "CC-BY-4.0",
    "Photos are licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Photos are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
    "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "© 2019 Example Ltd. All Rights Reserved.": "LicenseRef-Proprietary",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
    "that the following\n * conditions are met.": "BSD-2-Clause",
}
SHORT_NOTICES = {
    "License: MIT": "mit",
    "MIT License": "mit",
    "License: GPL-2+": "gpl",
    "This code is GPLv3.": "gpl",
    "Text is available under CC-BY-SA.": "cc-by-sa",
}
UNMATCHED_NOTICES = [
    "This project is not licensed under the MIT License.",
    "Licensed under the Frobnitz Community License, Version 2.0.",
    "Her licence to practise was suspended, and all her rights with it.",
    "Researchers at MIT released a study of the general public.",
    "We reserved a table for all of us.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, *((n, generate_sentence(40, n)) for n in range(150))],
            "label",
            "line",
        )
    )


def test_detects_notices_with_license_ids_and_byte_offsets(spark, model):
    texts = [
        f"{generate_sentence(30, -n)}\n{notice}\n\n{generate_sentence(30, n + 999)}"
        for n, notice in enumerate(NOTICES)
    ]
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license_id for row in rows] == list(NOTICES.values())
    for row, notice in zip(rows, NOTICES):
        [finding] = row.findings
        assert (
            row.text.encode()[finding.start : finding.stop].decode().rstrip() == notice
        )
        assert (
            row.license_families == [row.license_family]
            and row.license_probability == finding.probability > 0.5
        )


def test_detects_short_and_dual_license_notices(spark, model):
    dual_notice = "Dual licensed under MIT or Apache-2.0."
    scanned = scan_licenses(
        make_documents_df(spark, enumerate([*SHORT_NOTICES, dual_notice])), model
    )
    families = dict(scanned.select("text", "license_family").collect())
    assert families.pop(dual_notice) in ("mit", "apache") and families == SHORT_NOTICES


def test_probability_and_similarity_match_reference_implementation(spark, model):
    def get_feature_ids(words: list[str]) -> set[int]:
        return set(model.space.features(pa.array([" ".join(words)]))[0].tolist())

    scanned = scan_licenses(
        make_documents_df(spark, enumerate([*NOTICES, *SHORT_NOTICES])), model
    )
    for text, [finding] in scanned.select("text", "findings").collect():
        words = [
            "\ufdd0",
            *re.findall(
                r"[a-z0-9\x80-\uffff]+", text.lower().replace("licenc", "licens")
            ),
            "\ufdd1",
        ]
        ngrams = [
            words[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(words) - n + 1)
        ]
        feature_ids = {
            n
            for ngram in ngrams
            for n in get_feature_ids(ngram)
            - get_feature_ids(ngram[1:])
            - get_feature_ids(ngram[:-1])
        }
        exp_logits = [
            math.exp(bias + sum(model.coefficients[n, c] for n in feature_ids))
            for c, bias in enumerate(model.intercepts)
        ]
        label = exp_logits.index(max(exp_logits))
        templates = [
            weights.tolist()
            for weights in model.evidence.T[model.template_family == label]
        ]
        similarity = max(
            sum(weights[n] for n in feature_ids) / sum(weights) for weights in templates
        )
        assert finding.family == model.families[
            label
        ] and finding.probability == pytest.approx(exp_logits[label] / sum(exp_logits))
        assert finding.similarity == pytest.approx(similarity, abs=1e-4)


def test_unsupported_licenses_non_notices_and_edge_cases_are_unknown(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(UNMATCHED_NOTICES),
        *((n, generate_sentence(60, n)) for n in range(500, 600)),
    ]
    scanned = scan_licenses(
        make_documents_df(spark, rows, "findings", "license_id"), model
    ).collect()
    assert [(row.license_family, row.license_id) for row in scanned] == [
        (UNKNOWN, None)
    ] * len(rows)
    assert (
        min(
            row.license_probability
            for row in scanned
            if row.text not in UNMATCHED_NOTICES
        )
        > 0.9
    )


def test_license_at_end_of_long_text_overrides_all_rights_reserved(spark, model):
    text = f"All rights reserved.\n{generate_sentence(50_000, 1)}\nReleased under the MIT License."
    docs = make_documents_df(spark, [(1, text)])
    assert scan_licenses(docs, model).select(
        "license_id", "license_families"
    ).collect() == [("MIT", ["mit", "proprietary"])]
    [strict_row] = scan_licenses(docs, model, min_similarity=1.1).collect()
    assert strict_row.license_family == UNKNOWN and [
        finding.confirmed for finding in strict_row.findings
    ] == [False, False]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "licenses.npz"))
    docs = make_documents_df(
        spark, enumerate([*NOTICES, *SHORT_NOTICES, *UNMATCHED_NOTICES, None])
    )
    expected, actual = (
        scan_licenses(docs, m).orderBy("doc_id")
        for m in (model, LicenseModel.load(spark, path))
    )
    assert actual.collect() == expected.collect()
    with pytest.raises(FileExistsError):
        model.save(spark, path)
