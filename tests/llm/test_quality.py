import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tickloom.llm import queries
from tickloom.llm.quality import FEATURE_NAMES, QualityModel, extract_text_features

LABELS_SCHEMA = "doc_id long, quality int"


def generate_synthetic_text(rng, is_good):
    lengths = [rng.randint(1, 9) for _ in range(rng.randint(9, 90))]
    words = ["".join(rng.choices("aeinrst", k=length)) for length in lengths]
    corrupt = rng.choice(
        [str.upper, lambda word: f"{word}##", lambda word: f"{word} {word}"]
    )
    return " ".join(
        corrupt(w) if rng.random() < (0.05 if is_good else 0.2) else w for w in words
    )


def test_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["", "A a a a b,\n42 #x.", "a"]))
    byte_ratios = np.array([1, 2, 2, 1, 1]) / (17 + 30)
    word_ratios = np.array([4, 3, 3, 3, 1]) / (7 + 5)
    expected = [
        np.log(8),
        np.log(1 + 11 / 7),
        *np.arcsin(np.sqrt([*byte_ratios, *word_ratios])),
    ]
    assert features[:2].tolist() == [[0] * len(FEATURE_NAMES), pytest.approx(expected)]


def test_scores_match_regularized_discriminant_formula(spark):
    rng = random.Random(0)
    targets = np.array([n % 3 > 0 for n in range(300)])
    texts = [generate_synthetic_text(rng, label) for label in targets]
    labels = [(n, int(label)) for n, label in enumerate(targets)]
    labels += [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (9999, 0)]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(texts + EDGE_CASE_TEXTS), *[(None, "x")] * 2]
        )
    )
    labels = with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    model = QualityModel.fit(docs.repartition(3), labels, pooling=0.2, shrinkage=0.3)

    features = extract_text_features(
        pa.array([body or "" for body in texts + EDGE_CASE_TEXTS + ["x", "x"]])
    )
    class_features = [features[:300][targets == label] for label in (False, True)]
    priors = [(len(rows) + 1) / 302 for rows in class_features]
    pooled_cov = sum(
        prior * np.cov(rows.T, bias=True) for prior, rows in zip(priors, class_features)
    )
    log_joint = []
    for prior, rows in zip(priors, class_features):
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.7 * blended_cov + 0.3 * np.diag(
            features[:300].var(axis=0) + 1e-4
        )
        centred = features - rows.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_joint.append(
            np.log(prior) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    expected = np.exp(log_joint[1] - np.logaddexp(*log_joint))
    scores = [score for _, score in collect_rows(model.score(docs), "doc_id", "score")]
    assert scores == pytest.approx(expected.tolist(), abs=1e-6)
    assert model.keep_good(docs).count() == (expected >= 0.3).sum()


@pytest.mark.parametrize(
    "labels, prior", [([], 0.5), ([(3, 1)], 2 / 3), ([(3, 0), (4, 0)], 0.25)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored = QualityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA)).score(docs)
    assert collect_rows(scored, "score") == [(pytest.approx(prior),)] * len(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        collect_rows(
            QualityModel.fit(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA)).score(docs)
        )
        == []
    )


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = collect_rows(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)
    true_labels = dict(collect_rows(labels, "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.9

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = queries.documents(spark, data_dir).select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    rescored = collect_rows(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])
