"""Encodings, metrics and classifiers: reference SQL, brute force and Spark's own evaluators."""

import itertools
import random

import pytest
from pyspark.ml.feature import StringIndexer
from staffwise.plans import models
from staffwise.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

WITH_SQL = [
    "model_input",
    "rating_and_title_codes",
    "category_indexes",
    "keyed_train_test_split",
    "majority_baseline",
    "classification_metrics",
    "roc_auc",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_model_query_matches_reference_sql(spark, name, scale, request):
    source = request.getfixturevalue(scale)
    df = getattr(models, name)(spark, source)
    cols, rows = duckdb_rows(reference_sql(name), source)
    assert [c.lower() for c in cols] == df.columns
    assert_same_rows(df, rows)


def test_category_indexes_agree_with_string_indexer(spark, odd):
    m = models.model_input(spark, odd)
    idx = {(r.column_name, r.value): r.category_index for r in models.category_indexes(spark, odd).collect()}
    fitted = StringIndexer(inputCols=["sex", "dept_name"], outputCols=["a", "b"],
                           stringOrderType="frequencyDesc").fit(m)
    for col, labels in zip(["sex", "dept_name"], fitted.labelsArray):
        assert [idx[(col, v)] for v in labels] == list(range(len(labels)))


def test_feature_vectors_follow_the_layout(spark, small):
    idx = {}
    for r in models.category_indexes(spark, small).collect():
        idx.setdefault(r.column_name, {})[r.value] = r.category_index
    k_sex, k_dept = len(idx["sex"]), len(idx["dept_name"])
    codes = {"S": 5, "A": 4, "B": 3, "C": 2}
    titles = {"Manager": 7, "Technique Leader": 6, "Senior Engineer": 5, "Engineer": 4,
              "Assistant Engineer": 3, "Senior Staff": 2}
    wide = models.workforce(spark, small).wide
    expected = []
    for r in wide.collect():
        if r.tenure_years is None or r.no_of_projects is None:
            continue
        sex = [0.0] * (k_sex - 1)
        if idx["sex"][r.sex] < k_sex - 1:
            sex[idx["sex"][r.sex]] = 1.0
        dept = [0.0] * (k_dept - 1)
        if idx["dept_name"][r.dept_name] < k_dept - 1:
            dept[idx["dept_name"][r.dept_name]] = 1.0
        nums = [r.no_of_projects, codes.get(r.last_performance_rating, 1), r.age, r.tenure_years,
                titles.get(r.title, 1), r.salary]
        expected.append((r.emp_no, float(r.left), sex + dept + [float(x) for x in nums]))
    got = models.feature_vectors(spark, small)
    assert_same_rows(got, expected)
    assert all(len(f) == k_sex + k_dept + 4 for _, _, f in expected)


def _pairs_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _accuracy(rows):
    return sum(1 for r in rows if r.label == r.prediction) / len(rows)


def _majority(spark, source):
    return {r.split: r.majority_accuracy for r in models.majority_baseline(spark, source).collect()}


def test_training_job_saves_pipelines_that_score_identically(spark, small, scratch):
    root = f"{scratch}/train-{random.randrange(10**9)}"
    metrics = {(r.model, r.split): r for r in models.train_attrition_models(spark, small, root).collect()}
    assert set(metrics) == {(m, s) for m in ("random_forest", "logistic_regression") for s in ("train", "test")}
    assert metrics[("random_forest", "test")].auc >= 0.75
    first = sorted(models.score_employees(spark, small, root).collect())
    again = sorted(models.score_employees(spark, small, root).collect())
    assert first == again
    from pyspark.ml import PipelineModel
    from staffwise.sources.store import latest_model_path
    path = latest_model_path(spark, "pipeline_random_forest", small, root)
    reloaded = PipelineModel.load(path)
    frame = models.eligible(models.model_frame(models.workforce(spark, small)))
    rescored = sorted(models.scores(reloaded.transform(frame.selectExpr("*", "CAST(label AS DOUBLE) AS l").drop("label").withColumnRenamed("l", "label"))).collect())
    assert rescored == first


def test_encoders_give_unseen_and_last_categories_no_slot(spark):
    # Made-up model rows: three departments and one sex.
    schema = "sex string, dept_name string, last_performance_rating string, title string, no_of_projects int, age int, tenure_years int, salary int"
    rest = ("A", "Manager", 3, 40, 5, 100)
    train = spark.createDataFrame([("M", name, *rest) for name in ("a", "a", "a", "b", "b", "c")], schema)
    encoders = models.fit_encoders(train)
    out = encoders.transform(spark.createDataFrame([("M", name, *rest) for name in ("a", "b", "c", "new")], schema))
    numbers = [3.0, 4.0, 40.0, 5.0, 7.0, 100.0]
    got = {row.dept_name: list(row.features.toArray()) for row in out.collect()}
    assert got == {"a": [1.0, 0.0, *numbers], "b": [0.0, 1.0, *numbers], "c": [0.0, 0.0, *numbers], "new": [0.0, 0.0, *numbers]}
