"""Tests for the income models against single-node reference fits and on held-out records."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.census import income
from tallyhouse.census.records import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    is_usable,
    prepare,
)
from tallyhouse.jobs import income as jobs
from tallyhouse.ml import holdout, tuning
from tallyhouse.ml.scaling import partition_sweep, serial_fraction
from tallyhouse.operators.splits import with_fold, with_split
from tallyhouse.plans import census_files, income_models, matrices, streams
from tallyhouse.settings import BROADCAST_LIMIT, overridden
from tallyhouse.sources.tables import CENSUS, CENSUS_INTAKE
from tests.exact_models import (
    ExactIncomeModel,
    is_complete,
    get_labels,
    pr_auc,
    read_records,
    roc_auc,
    filter_usable,
)
from tests.helpers import is_cache_empty, write_table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, spark):
    yield request.getfixturevalue(request.param)
    assert is_cache_empty(spark)


def _read_usable_records(data_dir):
    return sorted(
        filter_usable(read_records(CENSUS.location(data_dir))),
        key=lambda record: record["record_id"],
    )


def _check_scores(scores, records):
    """Assert invariants common to all classifiers and return the reference logistic model's probabilities."""
    assert scores.record_id.tolist() == [record["record_id"] for record in records]
    assert (scores.label == get_labels(records)).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert set(scores.split) == {"train", "test"}
    feature_keys = [
        repr([record[name] for name in (*CATEGORY_COLUMNS, *NUMERIC_COLUMNS)])
        for record in records
    ]
    assert scores.groupby(feature_keys).probability.nunique().max() == 1
    train = [record for record, split in zip(records, scores.split) if split == "train"]
    return ExactIncomeModel(train).probabilities(records)


def _check_metrics(evaluation, scores, data_dir):
    test = scores[scores.split == "test"]
    unusable_count = len(read_records(CENSUS.location(data_dir))) - len(scores)
    row_counts = evaluation.train_rows, evaluation.test_rows, evaluation.unusable_rows
    assert row_counts == (len(scores) - len(test), len(test), unusable_count)
    expected = roc_auc(test.probability, test.label), pr_auc(
        test.probability, test.label
    )
    assert (evaluation.auc_roc, evaluation.auc_pr) == pytest.approx(expected)


def test_logistic_job_matches_reference_fit_and_logs_test_auc(
    spark, data_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        result = jobs.evaluate_logistic(spark, CENSUS.location(data_dir), str(tmp_path))
    scores = spark.read.parquet(str(tmp_path)).orderBy("record_id").toPandas()
    expected_probs = _check_scores(scores, _read_usable_records(data_dir))
    assert np.abs(scores.probability - expected_probs).mean() < 0.002
    _check_metrics(result, scores, data_dir)
    assert (
        f"{result.train_rows} train, {result.test_rows} test and {result.unusable_rows} unusable"
        in caplog.text
    )
    assert (
        f"ROC area {result.auc_roc}, precision-recall area {result.auc_pr}"
        in caplog.text
    )


def test_forest_holdout_auc_is_comparable_to_logistic_regression(spark, sample_dir):
    scores = (
        income_models.income_forest_job(spark, sample_dir)
        .orderBy("record_id")
        .toPandas()
    )
    lr_probs = _check_scores(scores, _read_usable_records(sample_dir))
    test = (scores.split == "test").to_numpy()
    assert (
        roc_auc(scores.probability[test], scores.label[test])
        > roc_auc(lr_probs[test], scores.label[test]) - 0.05
    )


def test_forest_scores_are_independent_of_input_file_layout(spark, tiny_dir, tmp_path):
    sharded_path = write_table(
        CENSUS, tmp_path, read_records(CENSUS.location(tiny_dir))[::-1], files=8
    )
    first, second = (
        jobs.evaluate_forest(spark, path)
        for path in (CENSUS.location(tiny_dir), sharded_path)
    )
    assert sorted(first.scores.collect()) == sorted(second.scores.collect())


def test_release_saves_evaluated_model_and_failed_release_is_not_loadable(
    spark, tiny_dir, tmp_path, monkeypatch
):
    census_path = CENSUS.location(tiny_dir)
    release_dir = str(tmp_path / "release")
    result = jobs.release_income_model(spark, census_path, release_dir)
    all_scores = result.scores.orderBy("record_id").toPandas()
    for name, evaluation in result.evaluations.items():
        scores = all_scores[all_scores.model == name]
        _check_metrics(evaluation, scores, tiny_dir)
        assert (
            scores.probability.tolist()
            == evaluation.scores.orderBy("record_id").toPandas().probability.tolist()
        )
        assert set(zip(scores.auc_roc, scores.is_released)) == {
            (evaluation.auc_roc, name == result.released)
        }
    assert result.evaluations[result.released].auc_roc == all_scores.auc_roc.max()
    expected_df = income.score(
        result.evaluations[result.released].model, CENSUS_INTAKE.read(spark, tiny_dir)
    )
    actual_df = jobs.score_intake(
        spark, CENSUS_INTAKE.location(tiny_dir), release_dir, str(tmp_path / "scores")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(income, "load_model", None)
        jobs.release_income_model(spark, census_path, release_dir, seed=1)
    with pytest.raises(FileNotFoundError):
        jobs.load_released_model(spark, release_dir)
    rerun = jobs.release_income_model(spark, census_path, release_dir, seed=1)
    assert (
        jobs.load_released_model(spark, release_dir).encoding.num_records
        == rerun.evaluations[jobs.FOREST].train_rows
    )


def test_release_checkpoints_only_test_scores_but_outputs_all_scores(
    spark, tiny_dir, tmp_path, monkeypatch
):
    original_checkpoint = holdout.checkpoint
    row_counts = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(holdout, "checkpoint", checkpoint_spy)
    result = jobs.release_income_model(spark, CENSUS.location(tiny_dir), str(tmp_path))
    assert row_counts == [result.evaluations[jobs.FOREST].test_rows] * 2
    assert result.scores.count() == 2 * len(_read_usable_records(tiny_dir))


def test_training_and_stream_scoring_handle_high_cardinality_categories(
    spark, tmp_path
):
    columns = dict.fromkeys(CATEGORY_COLUMNS, lit("same")) | dict.fromkeys(
        NUMERIC_COLUMNS, lit(1)
    )
    columns |= {
        "occupation": expr("'job ' || id"),
        "income": expr("if(id % 4 = 0, '>50K', '<=50K')"),
    }
    df = spark.range(260_000).withColumns(columns)
    df.withColumnRenamed("id", "record_id").write.parquet(CENSUS.location(tmp_path))
    df.where("id % 999 = 0").withColumnRenamed("id", "intake_id").write.parquet(
        CENSUS_INTAKE.location(tmp_path)
    )
    with overridden(spark, {BROADCAST_LIMIT: "100000"}):
        scores = streams.stream_income_scoring(spark, str(tmp_path)).collect()
    assert {row.intake_id: row.prediction for row in scores} == {
        key: key % 4 == 0 for key in range(0, 260_000, 999)
    }


@pytest.mark.parametrize(
    "query",
    [
        income_models.income_logistic_job,
        income_models.income_model_release_job,
        matrices.feature_matrix_classifier,
    ],
)
def test_scores_are_empty_without_usable_rows(spark, empty_dir, query):
    scores = query(spark, empty_dir)
    assert scores.isEmpty()
    assert {("split", "string"), ("label", "int"), ("probability", "double")} <= set(
        scores.dtypes
    )


def test_forest_handles_edge_cases_and_is_deterministic(spark, awkward_dir):
    first, second = (
        income_models.income_forest_job(spark, awkward_dir).orderBy("record_id")
        for _ in range(2)
    )
    _check_scores(first.toPandas(), _read_usable_records(awkward_dir))
    assert first.collect() == second.collect()


def test_comparison_evaluates_both_models_on_same_split(spark, data_dir):
    logistic, forest = income_models.income_model_comparison_job(
        spark, data_dir
    ).collect()
    records = filter_usable(
        with_split(census_files.census_prepare_job(spark, data_dir), "line_id")
        .toArrow()
        .to_pylist()
    )
    train, test = (
        [record for record in records if record["split"] == name]
        for name in ("train", "test")
    )
    expected_probs = ExactIncomeModel(train).probabilities(test)

    assert (logistic.model, forest.model) == ("Logistic Regression", "Random Forest")
    assert logistic[1:4] == forest[1:4] == (len(records), len(train), len(test))
    assert logistic.auc_roc == pytest.approx(
        roc_auc(expected_probs, get_labels(test)), abs=0.01
    )
    assert logistic.auc_pr == pytest.approx(
        pr_auc(expected_probs, get_labels(test)), abs=0.01
    )
    assert forest.is_better == (forest.auc_roc > logistic.auc_roc) != logistic.is_better


def test_coefficients_match_reference_fit(spark, data_dir):
    rows = {
        row[:2]: row
        for row in income_models.income_logistic_coefficients(spark, data_dir).collect()
    }
    reference = ExactIncomeModel(_read_usable_records(data_dir))
    intercept = rows.pop(("intercept", None))
    assert set(rows) == set(reference.features)
    assert [rows[key].feature_std for key in reference.features] == pytest.approx(
        reference.fit.std
    )
    assert [rows[key].coefficient for key in reference.features] == pytest.approx(
        reference.fit.weights[:-1], abs=0.002
    )
    assert intercept.coefficient == pytest.approx(reference.fit.weights[-1], abs=0.01)
    assert intercept.feature_std is None


@pytest.mark.parametrize(
    "query", [income_models.income_batch_scoring, streams.stream_income_scoring]
)
def test_intake_scores_match_reference_model(spark, data_dir, query):
    scores = {row.intake_id: row for row in query(spark, data_dir).collect()}
    intake = read_records(CENSUS_INTAKE.location(data_dir))
    reference = ExactIncomeModel(_read_usable_records(data_dir))
    assert len(scores) == len(intake)
    for record in intake:
        row = scores[record["intake_id"]]
        assert (row.probability is not None) == is_complete(record)
        assert row.prediction == (
            row.probability > 0.5 if is_complete(record) else None
        )
        assert "num_unknown" not in row or row.num_unknown == reference.unknown(record)
    complete_records = [record for record in intake if is_complete(record)]
    actual_probs = [
        scores[record["intake_id"]].probability for record in complete_records
    ]
    assert (
        np.abs(actual_probs - reference.probabilities(complete_records)).mean() < 0.002
    )


def test_forest_feature_importance_identifies_predictive_column(
    spark, tiny_dir, tmp_path
):
    records = _read_usable_records(tiny_dir)
    mode = max(
        {record["sex"] for record in records},
        key=[record["sex"] for record in records].count,
    )
    write_table(
        CENSUS,
        tmp_path,
        [row | {"income": ">50K" if row["sex"] == mode else ""} for row in records],
    )
    rows = income_models.income_forest_importance(spark, str(tmp_path)).collect()
    importance = {row.column_name: row.importance for row in rows}
    assert list(importance) == [*CATEGORY_COLUMNS, *NUMERIC_COLUMNS]
    assert {row.train_rows for row in rows} == {len(records)}
    assert min(importance.values()) >= 0
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["sex"] > 0.5


def test_tuning_matches_reference_fits_on_same_folds(spark, data_dir):
    rows = income_models.income_penalty_tuning(spark, data_dir).collect()
    records = _read_usable_records(data_dir)
    fold_by_id = dict(
        with_fold(
            CENSUS.read(spark, data_dir).select("record_id"), "record_id", 3
        ).collect()
    )

    def compute_fold_auc(penalty, fold):
        held_out = [
            record for record in records if fold_by_id[record["record_id"]] == fold
        ]
        model = ExactIncomeModel(
            [record for record in records if fold_by_id[record["record_id"]] != fold],
            penalty,
        )
        return roc_auc(model.probabilities(held_out), get_labels(held_out))

    assert [row.penalty for row in rows] == [0.001, 0.01, 0.1, 1]
    for row in rows:
        assert row.usable_rows == len(records)
        expected_auc = np.mean(
            [compute_fold_auc(row.penalty, fold) for fold in range(3)]
        )
        assert row.mean_auc_roc == pytest.approx(expected_auc, abs=0.002)
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: (row.mean_auc_roc, row.penalty))
    ]


def test_partition_sweep_fits_same_model_for_every_partition_count(spark, awkward_dir):
    rows = income_models.income_fit_partition_sweep(spark, awkward_dir).collect()
    split_by_id = dict(
        with_split(
            CENSUS.read(spark, awkward_dir).select("record_id"), "record_id"
        ).collect()
    )
    train = [
        record
        for record in _read_usable_records(awkward_dir)
        if split_by_id[record["record_id"]] == "train"
    ]
    reference = ExactIncomeModel(train)
    likelihoods = np.where(
        get_labels(train),
        reference.probabilities(train),
        1 - reference.probabilities(train),
    )
    min_loss = (
        -np.log(likelihoods).mean() + 0.01 / 2 * (reference.fit.weights[:-1] ** 2).sum()
    )

    assert [(row.num_partitions, row.train_rows) for row in rows] == [
        (n, len(train)) for n in (1, 2, 4, 8, 16)
    ]
    assert [row.final_loss for row in rows] == pytest.approx([min_loss] * 5, abs=1e-4)
    assert [row for row in rows if row.is_fastest] == [
        min(rows, key=lambda row: row.fit_seconds)
    ]


def test_partition_sweep_respects_max_rows(spark, tiny_dir):
    examples = income.get_training_examples(
        prepare(CENSUS.read(spark, tiny_dir)), "record_id"
    )
    assert (
        150
        < partition_sweep(examples, "record_id", [1], max_rows=200).first().train_rows
        <= 200
    )


def test_tuning_caches_one_fold_at_a_time_and_respects_parallel_fits(
    spark, tiny_dir, monkeypatch
):
    original_fit = tuning.fit_classifier
    original_held = tuning.held
    active_fits = []

    def fit_spy(classifier, df):
        active_fits.append(classifier)
        model = original_fit(classifier, df)
        assert active_fits == [classifier]
        active_fits.clear()
        return model

    def cache_spy(df):
        assert is_cache_empty(spark)
        return original_held(df)

    monkeypatch.setattr(tuning, "fit_classifier", fit_spy)
    monkeypatch.setattr(tuning, "held", cache_spy)
    records = prepare(CENSUS.read(spark, tiny_dir)).where(is_usable())
    assert (
        tuning.cross_validate_penalties(
            records, "record_id", ["sex"], ["age"], [1, 2], parallel_fits=1
        ).count()
        == 2
    )


def test_serial_fraction_inverts_amdahls_law():
    assert serial_fraction(1 / (0.1 + 0.9 / 36), 36) == pytest.approx(0.1)
    assert serial_fraction(1.0, 1) is None


@pytest.mark.parametrize("answer, label", [("<=50K", 0), (">50K", 1)])
@pytest.mark.parametrize("job", [jobs.evaluate_logistic, jobs.evaluate_forest])
def test_single_class_model_always_predicts_that_class(
    spark, tiny_dir, tmp_path, job, answer, label
):
    census_path = write_table(
        CENSUS,
        tmp_path,
        [record | {"income": answer} for record in _read_usable_records(tiny_dir)[:40]],
    )
    scores = job(spark, census_path).scores
    assert {(row.probability, row.prediction) for row in scores.collect()} == {
        (label, label)
    }


def test_training_raises_without_usable_records(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable records"):
        income.get_logistic_coefficients(prepare(CENSUS.read(spark, empty_dir)))


def test_scoring_is_idempotent_and_rejects_partially_saved_model(
    spark, tiny_dir, tmp_path
):
    model_dir = tmp_path / "model"
    output_dir = str(tmp_path / "scores")
    intake_path = CENSUS_INTAKE.location(tiny_dir)
    jobs.train_income_model(spark, CENSUS.location(tiny_dir), str(model_dir))
    first_scores = sorted(
        jobs.score_intake(spark, intake_path, str(model_dir), output_dir).collect()
    )
    assert (
        sorted(
            jobs.score_intake(spark, intake_path, str(model_dir), output_dir).collect()
        )
        == first_scores
    )

    (model_dir / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        jobs.score_intake(spark, intake_path, str(model_dir), output_dir)
