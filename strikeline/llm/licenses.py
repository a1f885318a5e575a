"""License notice detection: classify each paragraph by license family, then confirm it by template matching."""

from __future__ import annotations

import io
import itertools
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import run_concurrently
from strikeline.llm import arrays
from strikeline.llm.license_features import (
    NgramSpace,
    add_boundary_markers,
    split_paragraphs,
)
from strikeline.llm.license_templates import (
    DENIALS,
    DUAL_GRANT,
    GRANTS,
    LICENSES,
    NON_LICENSE_MENTIONS,
    OTHER_LICENSES,
    PROPRIETARY,
    License,
)
from strikeline.llm.sampling import sample_texts
from strikeline.llm.staging import create_file, open_file, qualified
from strikeline.llm.tasks import (
    Columns,
    apply_text_kernel,
    broadcast_model,
    sanitize_text,
    with_struct_fields,
)
from strikeline.sources.files import HadoopFileSystem

UNKNOWN = "unknown"

_FINDING_SCHEMA = """start int, stop int, family string, probability double, spdx_id string, similarity double,
    confirmed boolean"""
_SCAN_SCHEMA = f"""license_family string, license_id string, license_probability double, license_families array<string>,
    n_paragraphs long, findings array<struct<{_FINDING_SCHEMA}>>"""
# Sampled paragraphs containing these substrings might be notices, so they are excluded from the negative examples.
_NOTICE_CUES = (
    "licen",
    "copyright",
    "rights",
    "public domain",
    "permission",
    "redistribut",
    "spdx",
    "under the",
    "cc by",
)
_EXAMPLES_PER_FAMILY = 200
_CALIBRATION_SHARE = 0.25


class Finding(NamedTuple):
    """A paragraph classified as a license notice."""

    start: int
    stop: int
    family: str
    probability: float
    spdx_id: str
    similarity: float
    confirmed: bool


class LicenseModel(NamedTuple):
    """A calibrated multinomial logistic regression over n-grams, with templates to confirm its predictions.

    Class 0 is ``unknown``. ``evidence`` is an n-gram (row) by template (column) matrix of IDF weights, so rare n-grams
    have the highest weight.
    """

    space: NgramSpace
    families: list[str]
    coefficients: np.ndarray
    intercepts: np.ndarray
    evidence: np.ndarray
    template_family: np.ndarray
    template_spdx_id: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new NumPy archive, so later scans give consistent results without retraining."""
        if HadoopFileSystem(spark).exists(path):
            raise FileExistsError(path)
        np.savez_compressed(
            buffer := io.BytesIO(), **self._replace(space=self.space.phrases)._asdict()
        )
        with create_file(qualified(spark, path)) as file:
            file.write(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LicenseModel:
        """Load a model written by ``save``."""
        with open_file(qualified(spark, path)) as file, np.load(
            io.BytesIO(file.read())
        ) as archive:
            fields = {
                name: array.tolist() if array.dtype.kind == "U" else array
                for name, array in archive.items()
            }
        return cls(NgramSpace(fields.pop("space")), **fields)


def train_license_model(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    max_background_docs: int = 200,
    max_background_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on license templates, augmented with word dropout and random background text.

    Examples for the unknown class are grants of unlisted licenses, negated grants, mentions that grant nothing, and a
    hash-based sample of up to ``max_background_paragraphs`` paragraphs from ``max_background_docs`` documents in
    ``docs``, which may be empty. A dual-license grant is labeled with its first license.

    The temperature and the unknown class's bias are calibrated using a second model, trained with a quarter of the
    base texts and all their augmented variants held out. The licenses' own paragraphs have fixed wording, so they are
    never held out.
    """
    templates = [
        (license, text) for license in licenses for text in _generate_templates(license)
    ]
    names = [(license, name) for license in licenses for name in license.names]
    # Allow a dual-license grant to be confirmed when the classifier predicts its second license.
    second_license_templates = [
        (license, DUAL_GRANT.format("", name)) for license, name in names
    ]
    titles = [(license, name) for license, name in names if "License" in name]
    hard_negatives = [
        *NON_LICENSE_MENTIONS * 4,
        *(grant.format(name) for name in OTHER_LICENSES for grant in (*GRANTS, "{}")),
    ]
    hard_negatives += [denial.format(name) for _, name in names for denial in DENIALS]
    families = [UNKNOWN, *sorted({license.family for license in licenses})]
    body_texts, title_texts = (
        pa.array([text for _, text in pairs], pa.string())
        for pairs in (templates + second_license_templates, titles)
    )
    template_texts = pa.concat_arrays([body_texts, add_boundary_markers(title_texts)])
    space = NgramSpace(template_texts.to_pylist() + hard_negatives)

    rng = random.Random(seed)
    background = _sample_background(
        docs, max_background_docs, max_background_paragraphs
    )
    examples = [(0, text, text) for text in [*background, *hard_negatives]]
    examples += [
        (0, text, _add_random_context(text, background, rng)) for text in hard_negatives
    ]
    for label, family in enumerate(families[1:], 1):
        family_texts = [text for license, text in templates if license.family == family]
        for text in itertools.islice(
            itertools.cycle(family_texts),
            max(_EXAMPLES_PER_FAMILY, 3 * len(family_texts)),
        ):
            examples.append(
                (
                    label,
                    text,
                    _add_random_context(
                        _apply_word_dropout(text, rng), background, rng
                    ),
                )
            )
    dual_grants = [
        (license, DUAL_GRANT.format(name, rng.choice(names)[1]))
        for license, name in names * 3
    ]
    examples += [
        (families.index(license.family), text, text)
        for license, text in titles * 4 + dual_grants
    ]
    labels, base_texts, texts = zip(*examples)
    labels, (features, offsets) = np.array(labels), space.features(
        add_boundary_markers(pa.array(texts))
    )

    holdout_candidates = sorted(
        set(base_texts).difference(*(license.paragraphs for license in licenses))
    )
    holdout_texts = set(
        rng.sample(
            holdout_candidates, int(len(holdout_candidates) * _CALIBRATION_SHARE)
        )
    )
    holdout_mask = np.array([base_text in holdout_texts for base_text in base_texts])
    fit = partial(
        _fit, docs.sparkSession, features, offsets, labels, (len(space), len(families))
    )
    fit_jobs = partial(fit, np.ones_like(holdout_mask)), partial(fit, ~holdout_mask)
    (coefficients, intercepts), calibration_model = run_concurrently(
        docs.sparkSession, *fit_jobs
    )
    inv_temperature, unknown_bias = _calibrate(
        _logits(*calibration_model, features, offsets)[holdout_mask],
        labels[holdout_mask],
    )
    intercepts = intercepts * inv_temperature + unknown_bias * (
        np.arange(len(families)) == 0
    )

    templates, (features, offsets) = (
        templates + second_license_templates + titles,
        space.features(template_texts),
    )
    idf_weights = np.zeros((len(space), len(templates)), np.float32)
    idf_weights[features, arrays.segment_ids(offsets)] = np.log1p(
        len(templates) / np.bincount(features)[features]
    )
    template_family = np.array(
        [families.index(license.family) for license, _ in templates]
    )
    spdx_ids = [license.spdx_id for license, _ in templates]
    return LicenseModel(
        space,
        families,
        coefficients * inv_temperature,
        intercepts,
        idf_weights,
        template_family,
        spdx_ids,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Classify each document's paragraphs and add ``findings`` and document-level license columns.

    A finding is a paragraph, spanning byte offsets ``start`` to ``stop``, whose predicted class is a license
    ``family``. Its ``spdx_id`` comes from that family's best-matching template, and ``similarity`` is the weighted
    fraction of the template's n-grams in the paragraph. It is ``confirmed`` if ``similarity >= min_similarity``.

    ``license_families`` lists the confirmed families. ``license_family`` is the one with the highest sum of probability
    times similarity, though any license grant takes precedence over a proprietary notice. ``license_id`` and
    ``license_probability`` come from that family's most similar finding, with ties going to the last in the document.
    If nothing is confirmed, including for null and empty texts, the family is ``unknown`` and the probability is the
    minimum unknown-class probability across paragraphs.

    Each row is scanned independently and in full. Output columns overwrite existing columns with the same name.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_text_kernel(
            lambda texts: _scan_batch(texts, get_model(), min_similarity),
            _SCAN_SCHEMA,
            sanitize_text(),
        ),
    )


def _generate_templates(license: License) -> Iterator[str]:
    yield from license.paragraphs
    yield from (grant.format(name) for name in license.names for grant in GRANTS)
    if license.names:
        yield f"SPDX-License-Identifier: {license.spdx_id}"


def _sample_background(
    docs: DataFrame, max_docs: int, max_paragraphs: int
) -> list[str]:
    sample = sample_texts(
        docs.select(F.lit(UNKNOWN).alias("label"), sanitize_text().alias("text")),
        max_docs,
        1,
    )
    lines = sample.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    non_notice_lines = lines.where(~F.lower("line").rlike("|".join(_NOTICE_CUES)))
    return [
        "",
        *(
            row.line
            for row in non_notice_lines.orderBy(F.xxhash64("line")).take(max_paragraphs)
        ),
    ]


def _apply_word_dropout(text: str, rng: random.Random) -> str:
    """Randomly drop lowercase words from long templates. Keep capitalized words, since they distinguish families."""
    words = text.split()
    dropout_rate = rng.choice([0, 0.1]) if len(words) > 6 else 0
    return " ".join(
        word for word in words if not word.islower() or rng.random() >= dropout_rate
    )


def _add_random_context(
    text: str, background: Sequence[str], rng: random.Random
) -> str:
    return (
        text
        if rng.random() < 0.6
        else " ".join(rng.sample([text, rng.choice(background)], 2))
    )


def _fit(
    spark: SparkSession,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    taught: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (
            float(label),
            SparseVector(shape[0], features[start:stop], np.ones(stop - start)),
        )
        for label, start, stop in itertools.compress(
            zip(labels, offsets, offsets[1:]), taught
        )
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    return (
        model.coefficientMatrix.toArray().T.reshape(shape).copy(),
        model.interceptVector.toArray(),
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the inverse temperature and unknown-class bias that minimize cross-entropy on held-out examples.

    Targets are smoothed as in Platt scaling, since separable examples would otherwise favor infinite logits.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)

    def loss(params: tuple[float, float]) -> float:
        inv_temperature, bias = params
        return -np.sum(
            targets
            * _log_softmax(
                logits * inv_temperature + bias * (np.arange(n_classes) == 0)
            )
        )

    return min(
        itertools.product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss
    )


def _logits(
    coefficients: np.ndarray,
    intercepts: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    return intercepts + arrays.piece_sums(coefficients.take(features, axis=0), offsets)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _scan_batch(texts: pa.Array, model: LicenseModel, min_similarity: float) -> Columns:
    paragraphs = split_paragraphs(texts)
    features, offsets = model.space.features(add_boundary_markers(paragraphs.texts))
    probabilities = np.exp(
        _log_softmax(_logits(model.coefficients, model.intercepts, features, offsets))
    )
    predictions = probabilities.argmax(axis=1)
    text_indices = arrays.segment_ids(paragraphs.offsets)
    unknown_probability = np.ones(len(texts))
    np.minimum.at(unknown_probability, text_indices, probabilities[:, 0])

    findings = [[] for _ in texts]
    template_weight = model.evidence.sum(axis=0)
    for i in np.flatnonzero(predictions).tolist():
        label = predictions[i]
        start = int(paragraphs.starts[i])
        matched_weight = model.evidence[features[offsets[i] : offsets[i + 1]]].sum(
            axis=0
        )
        similarity = np.where(
            model.template_family == label,
            np.round(matched_weight / template_weight, 4),
            -1,
        )
        best_template = np.lexsort([matched_weight, similarity])[-1]
        stop = start + paragraphs.texts[i].as_buffer().size
        best_similarity = float(similarity[best_template])
        license_fields = (
            model.families[label],
            probabilities[i, label],
            model.template_spdx_id[best_template],
        )
        findings[text_indices[i]].append(
            Finding(
                start,
                stop,
                *license_fields,
                best_similarity,
                best_similarity >= min_similarity,
            )
        )

    summary_columns = zip(*map(_aggregate_findings, findings, unknown_probability))
    names = ("license_family", "license_id", "license_probability", "license_families")
    return {
        **dict(zip(names, summary_columns)),
        "n_paragraphs": np.diff(paragraphs.offsets),
        "findings": findings,
    }


def _aggregate_findings(
    findings: list[Finding], unknown_probability: float
) -> tuple[str, str | None, float, list[str]]:
    confirmed = [finding for finding in findings if finding.confirmed]
    family_scores = Counter()
    if not confirmed:
        return UNKNOWN, None, unknown_probability, []
    for finding in confirmed:
        family_scores[finding.family] += finding.probability * finding.similarity
    best = max(
        confirmed,
        key=lambda f: (
            f.family != PROPRIETARY,
            family_scores[f.family],
            f.similarity,
            f.start,
        ),
    )
    return best.family, best.spdx_id, best.probability, sorted(family_scores)
