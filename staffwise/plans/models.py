"""Attrition models: model input, encodings, feature vectors, classifiers,
evaluation, saving and scoring, with Spark MLlib.

Feature layout (``onehot_first=True``, the pipeline default): one-hot sex,
one-hot department (both indexed by frequency, most frequent first, ties in
string order; the last index is all zeros), then projects, rating code, age,
tenure in years, title code and salary. The stepwise flow puts the six
numeric features first.

Tenure in years is ended by the left flag, so it carries the label into the
features; ``attrition_forest_without_tenure`` measures the model without it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.measures import RATING_CODES, TITLE_CODES, rating_code, split_hash, split_label, title_code
from staffwise.operators.metrics import classification_metrics as _classification_metrics
from staffwise.operators.metrics import exact_auc
from staffwise.plans.tables import Workforce, workforce
from staffwise.session import new_run_id, storage_root
from staffwise.sources import store

MODEL_COLUMNS = [
    "sex", "no_of_projects", "last_performance_rating", "label", "age", "tenure_years", "title",
    "salary", "dept_name",
]
CATEGORICAL = ["sex", "dept_name"]
NUMERIC_FEATURES = ["no_of_projects", "rating_code", "age", "tenure_years", "title_code", "salary"]
WITHOUT_TENURE = [c for c in NUMERIC_FEATURES if c != "tenure_years"]
FOREST = "random_forest"
LOGISTIC = "logistic_regression"
SEED = 42


# ---------------------------------------------------------------- inputs

def model_frame(wf: Workforce) -> DataFrame:
    """The nine model columns plus emp_no, one row per wide row; label = left."""
    w = wf.wide
    return w.select("emp_no", *[F.col("left").alias("label") if c == "label" else F.col(c) for c in MODEL_COLUMNS])


def model_input(spark: SparkSession, source) -> DataFrame:
    """The wide table reduced to the nine model columns."""
    return model_frame(workforce(spark, source)).select(MODEL_COLUMNS)


def rating_and_title_codes(spark: SparkSession, source) -> DataFrame:
    """Ordinal codes of rating and title for every wide row."""
    w = workforce(spark, source).wide
    return w.select("emp_no", rating_code("last_performance_rating").alias("rating_code"),
                    title_code("title").alias("title_code"))


def category_indexes(spark: SparkSession, source) -> DataFrame:
    """Frequency indexes of sex and department over all model rows: 0 for the
    most frequent value, ties in ascending string order. The window runs over
    the distinct values of each column only."""
    return _category_index_table(model_frame(workforce(spark, source)))


def keyed_train_test_split(spark: SparkSession, source) -> DataFrame:
    """'train' or 'test' per employee from a hash of emp_no (about 70/30),
    independent of partitioning and run."""
    w = workforce(spark, source).wide
    return w.select("emp_no").distinct().select("emp_no", split_label("emp_no").alias("split"))


# ---------------------------------------------------------------- encoders

def _case_sql(column: str, codes: dict[str, int]) -> str:
    cases = " ".join(f"WHEN '{value}' THEN {code}" for value, code in codes.items())
    return f"CAST(CASE {column} {cases} ELSE 1 END AS INT)"


CODES_SQL = (
    f"SELECT *, {_case_sql('last_performance_rating', RATING_CODES)} AS rating_code, "
    f"{_case_sql('title', TITLE_CODES)} AS title_code FROM __THIS__"
)


def fit_encoders(rows: DataFrame, onehot_first: bool = True, numeric: Sequence[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Stages that turn model columns into a ``features`` vector: ordinal codes,
    frequency indexes of sex and department, one-hot slots and assembly.

    The last known category has no slot, and a category not among ``rows`` is all
    zeros as well. A column with a single category has no slots.
    """
    indexed, encoded = [f"{c}_index" for c in CATEGORICAL], [f"{c}_vec" for c in CATEGORICAL]
    fitted = Pipeline(stages=[
        SQLTransformer(statement=CODES_SQL),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
    ]).fit(rows)
    # The indexer counts unknown values as one more category, so the encoder drops that one.
    slots = [
        VectorSlicer(inputCol=vector, outputCol=f"{name}_slots", indices=list(range(len(known) - 1)))
        for name, vector, known in zip(CATEGORICAL, encoded, fitted.stages[1].labelsArray) if len(known) > 1
    ]
    vectors = [slicer.getOutputCol() for slicer in slots]
    inputs = vectors + list(numeric) if onehot_first else list(numeric) + vectors
    return PipelineModel([*fitted.stages, *slots, VectorAssembler(inputCols=inputs, outputCol="features")])


def eligible(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Rows whose features are all present (tenure is NULL for leavers without a date)."""
    cond = F.col("no_of_projects").isNotNull()
    if "tenure_years" in numeric:
        cond = cond & F.col("tenure_years").isNotNull()
    return df.filter(cond)


def _prepared(wf: Workforce, onehot_first: bool = True,
              numeric: Sequence[str] = NUMERIC_FEATURES, root: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Encoders fitted on all model rows, and the eligible rows with their split, not yet encoded.

    The model rows are stored first, as fitting, training and scoring each read them."""
    frame = store.stored(model_frame(wf), "model_rows", root)
    rows = eligible(frame, numeric).withColumns({"split": split_label("emp_no"), "label": F.col("label").cast("double")})
    return fit_encoders(frame, onehot_first, numeric), rows


def _encoded(wf: Workforce, onehot_first: bool = True,
             numeric: Sequence[str] = NUMERIC_FEATURES, root: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """``_prepared`` with the features of all eligible rows."""
    encoders, rows = _prepared(wf, onehot_first, numeric, root)
    return encoders, encoders.transform(rows)


def feature_vectors(spark: SparkSession, source) -> DataFrame:
    """Each eligible wide row's feature vector as an array of doubles.

    The same layout as ``fit_encoders``, written as one lazy plan: the frequency
    indexes, one entry per distinct value, are attached to the rows as two maps.
    """
    frame = model_frame(workforce(spark, source))
    idx = _category_index_table(frame)
    entry = F.struct("value", "category_index")
    maps = idx.groupBy().agg(F.struct(*[
        F.map_from_entries(F.collect_list(F.when(F.col("column_name") == c, entry))).alias(c) for c in CATEGORICAL
    ])).scalar()
    rows = eligible(frame).withColumn("_maps", maps)

    def one_hot(name: str) -> Column:
        known = F.col("_maps")[name]
        index, k = F.element_at(known, F.col(name)), F.size(known)
        slots = F.when(k > 1, F.sequence(F.lit(0), k - 2)).otherwise(F.array().cast("array<int>"))
        return F.transform(slots, lambda i: F.when(i == index, 1.0).otherwise(0.0))

    numeric = F.array(
        F.col("no_of_projects").cast("double"),
        rating_code("last_performance_rating").cast("double"),
        F.col("age").cast("double"),
        F.col("tenure_years").cast("double"),
        title_code("title").cast("double"),
        F.col("salary").cast("double"),
    )
    features = F.concat(*[one_hot(name) for name in CATEGORICAL], numeric)
    return rows.select("emp_no", F.col("label").cast("double").alias("label"), features.alias("features"))


def _category_index_table(frame: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL])
    freq = (
        frame.select(F.explode(pairs).alias("p")).select("p.*")
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return freq.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def majority_baseline(spark: SparkSession, source) -> DataFrame:
    """Accuracy of predicting that nobody leaves, per split."""
    wf = workforce(spark, source)
    rows = eligible(model_frame(wf)).select(split_label("emp_no").alias("split"), F.col("label"))
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("leavers")
    )
    return agg.withColumn("majority_accuracy", (F.col("rows") - F.col("leavers")) / F.col("rows"))


# ---------------------------------------------------------------- stand-in rules

def classification_metrics(spark: SparkSession, source) -> DataFrame:
    """Metrics of the fixed rule 'a PIP or C rating predicts leaving'."""
    w = workforce(spark, source).wide
    pred = w.select(
        F.col("left").cast("double").alias("label"),
        F.when(F.col("last_performance_rating").isin("PIP", "C"), 1.0).otherwise(0.0).alias("prediction"),
    )
    return _classification_metrics(pred)


def roc_auc(spark: SparkSession, source) -> DataFrame:
    """Exact AUC of the score 6 - rating code as a predictor of leaving."""
    w = workforce(spark, source).wide
    scored = w.select(F.col("left").alias("label"), (6 - rating_code("last_performance_rating")).alias("score"))
    return exact_auc(scored, "score", "label")


# ---------------------------------------------------------------- classifiers

def forest() -> RandomForestClassifier:
    """50 trees of depth at most 5, a third of the features per split, fixed seed."""
    return RandomForestClassifier(
        numTrees=50, maxDepth=5, featureSubsetStrategy="onethird", seed=SEED,
        labelCol="label", featuresCol="features",
    )


def logistic() -> LogisticRegression:
    """Elastic-net logistic regression in multinomial form."""
    return LogisticRegression(
        maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial",
        labelCol="label", featuresCol="features",
    )


def scores(pred: DataFrame) -> DataFrame:
    """emp_no, label, predicted class and predicted probability of leaving."""
    return pred.select(
        "emp_no",
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability").getItem(1).alias("probability"),
    )


def _fit_and_score(wf: Workforce, classifier, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Scores of the test rows. Each split is picked before it is encoded, so every row is encoded once."""
    encoders, rows = _prepared(wf, True, numeric)
    train = encoders.transform(rows.filter("split = 'train'")).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = classifier.fit(train)
    finally:
        train.unpersist()
    return scores(model.transform(encoders.transform(rows.filter("split = 'test'"))))


def attrition_random_forest(spark: SparkSession, source) -> DataFrame:
    """Random forest trained on the training split, scores of the test split."""
    return _fit_and_score(workforce(spark, source), forest())


def attrition_logistic_regression(spark: SparkSession, source) -> DataFrame:
    """Logistic regression trained on the training split, scores of the test split."""
    return _fit_and_score(workforce(spark, source), logistic())


def attrition_forest_without_tenure(spark: SparkSession, source) -> DataFrame:
    """The random forest without the tenure feature, which leaks the label."""
    return _fit_and_score(workforce(spark, source), forest(), WITHOUT_TENURE)


# ---------------------------------------------------------------- training jobs

METRIC_SCHEMA = (
    "model string, split string, rows bigint, accuracy double, weighted_precision double, "
    "weighted_recall double, weighted_f1 double, auc double"
)


def evaluate(pred: DataFrame, model_name: str, split: str) -> DataFrame:
    """One metrics row of a scored split: rows, accuracy, weighted precision,
    recall and F1, and exact AUC of the probability of leaving."""
    s = scores(pred)
    auc = exact_auc(s, "probability", "label").select("auc").scalar()
    rows = s.agg(F.count(F.lit(1))).scalar()
    return _classification_metrics(s).select(
        F.lit(model_name).alias("model"), F.lit(split).alias("split"), rows.alias("rows"), "accuracy",
        "weighted_precision", "weighted_recall", "weighted_f1", auc.alias("auc"),
    )


def _model_tag(source) -> str:
    """What a model was trained on: a source folder, a database or other named tables."""
    return source if isinstance(source, str) else source.name


def _record_run(spark: SparkSession, metrics: list[DataFrame], root: str, job: str, run_id: str,
                extra: dict) -> DataFrame:
    """Store the run's metrics with its bookkeeping and return them as stored."""
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    out = out.withColumns({k: F.lit(v) for k, v in extra.items()})
    path = store.write_version(out.coalesce(1), f"{root}/training_runs/{job}", run_id)
    return spark.read.parquet(path).select(*[c.split()[0] for c in METRIC_SCHEMA.split(", ")])


def train_attrition_models(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Fit both classifiers as whole pipelines (encoders learned on training rows
    only), evaluate them on train and test, save them, and return the metrics.

    Rows without tenure or projects are left out, counted and stored with the
    metrics. Categories first seen in the test split have all-zero one-hot slots.
    """
    wf = workforce(spark, source)
    root = storage_root(spark, root)
    run_id = new_run_id()
    frame = store.stored(model_frame(wf), "model_rows", root).withColumn("split", split_label("emp_no")).withColumn(
        "label", F.col("label").cast("double")
    )
    usable = eligible(frame)
    left_out = frame.count() - usable.count()
    train = usable.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = usable.filter(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    metrics, paths = [], {}
    try:
        encoders = fit_encoders(train)
        for name, clf in ((FOREST, forest()), (LOGISTIC, logistic())):
            fitted = PipelineModel([*encoders.stages, clf.fit(encoders.transform(train))])
            paths[name] = store.save_model(spark, fitted, f"pipeline_{name}", _model_tag(source), root, run_id)
            metrics.append(evaluate(fitted.transform(train), name, "train"))
            metrics.append(evaluate(fitted.transform(test), name, "test"))
        result = _record_run(
            spark, metrics, root, "pipelines", run_id,
            {"rows_left_out": int(left_out), "forest_path": paths[FOREST], "logistic_path": paths[LOGISTIC]},
        )
    finally:
        train.unpersist()
        test.unpersist()
    return result


def train_attrition_stepwise(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Encode all rows first (numeric features first), then split, fit, score
    and evaluate each classifier, saving the fitted models."""
    wf = workforce(spark, source)
    root = storage_root(spark, root)
    run_id = new_run_id()
    _, enc = _encoded(wf, onehot_first=False, root=root)
    enc = enc.select("emp_no", "label", "features", "split")
    train = enc.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = enc.filter(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    metrics = []
    try:
        for name, clf in ((FOREST, forest()), (LOGISTIC, logistic())):
            model = clf.fit(train)
            store.save_model(spark, model, f"stepwise_{name}", _model_tag(source), root, run_id)
            metrics.append(evaluate(model.transform(train), name, "train"))
            metrics.append(evaluate(model.transform(test), name, "test"))
        result = _record_run(spark, metrics, root, "stepwise", run_id, {})
    finally:
        train.unpersist()
        test.unpersist()
    return result


def load_forest_pipeline(spark: SparkSession, source, root: str | None = None) -> PipelineModel:
    """The latest forest pipeline saved for ``source``, training one if none exists."""
    path = store.latest_model_path(spark, f"pipeline_{FOREST}", _model_tag(source), root)
    if path is None:
        train_attrition_models(spark, source, root)
        path = store.latest_model_path(spark, f"pipeline_{FOREST}", _model_tag(source), root)
    return PipelineModel.load(path)


def score_with(model: PipelineModel, wf: Workforce) -> DataFrame:
    """Scores of every eligible wide row."""
    return scores(model.transform(eligible(model_frame(wf)).withColumn("label", F.col("label").cast("double"))))


def score_employees(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Score every eligible wide row with the saved forest pipeline."""
    return score_with(load_forest_pipeline(spark, source, root), workforce(spark, source))


# ---------------------------------------------------------------- model studies

#: Rows among which values are exchanged when a column is scrambled.
SCRAMBLE_ROWS = 100_000


def scrambled(rows: DataFrame, columns: Sequence[str], groups: int = 1) -> DataFrame:
    """Each row once as it is (``scrambled`` NULL), and once for each of ``columns`` with
    that column's value taken from another row.

    Rows fall into random groups, stand in random order there, and each takes the value
    of the next one, so every value is used exactly once and no group grows with the data.
    """
    group = F.pmod(F.xxhash64("emp_no", F.lit("group")), F.lit(groups))
    order = Window.partitionBy(group).orderBy(F.xxhash64("emp_no", F.lit("order")))
    values = F.struct(*columns)
    following = F.coalesce(F.lead(values).over(order), F.first(values).over(order))

    def version(name: str | None) -> Column:
        fields = [F.col(f"following.{c}").alias(c) if c == name else F.col(c) for c in rows.columns]
        return F.struct(F.lit(name).cast("string").alias("scrambled"), *fields)

    return rows.withColumn("following", following).select(F.inline(F.array(*[version(c) for c in (None, *columns)])))


def attrition_drivers(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """How much the AUC of the forest without tenure drops on test rows when one column is scrambled."""
    root = storage_root(spark, root)
    columns = [c for c in MODEL_COLUMNS if c not in ("label", "tenure_years")]
    encoders, enc = _encoded(workforce(spark, source), numeric=WITHOUT_TENURE, root=root)
    enc = enc.select("emp_no", "label", "split", "features", *columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel([*encoders.stages, forest().fit(enc.filter("split = 'train'"))])
        test = enc.filter("split = 'test'").select("emp_no", "label", *columns)
        versions = scrambled(test, columns, 1 + test.count() // SCRAMBLE_ROWS)
        scored = model.transform(versions.withColumn("tenure_years", F.lit(None).cast("int"))).select(
            "scrambled", "label", vector_to_array("probability").getItem(1).alias("probability"))
        scored = spark.read.parquet(store.write_version(scored, f"{root}/attrition_drivers", new_run_id()))
    finally:
        enc.unpersist()
    base = exact_auc(scored.filter("scrambled IS NULL"), "probability").first().auc
    aucs = [(c, base, exact_auc(scored.filter(F.col("scrambled") == c), "probability").first().auc) for c in columns]
    drops = spark.createDataFrame(aucs, "column_name string, base_auc double, shuffled_auc double").withColumn(
        "auc_drop", F.col("base_auc") - F.col("shuffled_auc"))
    # One row per column of the model.
    return drops.withColumn("driver_rank", F.row_number().over(Window.orderBy(F.desc("auc_drop"), "column_name")))


LOGISTIC_SETTINGS = [(0.3, 0.8), (0.03, 0.8), (0.003, 0.8), (0.003, 0.0)]
FOREST_DEPTHS = [5, 10]


def tune_attrition_models(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Cross-validate classifier settings without the tenure feature, and save the best.

    The three folds come from the hash that splits train from test. The best setting
    is refitted on all training rows, tested, and saved with its encoders."""
    line, trees = logistic(), forest()
    grids = [
        (LOGISTIC, line, [{line.regParam: reg, line.elasticNetParam: net} for reg, net in LOGISTIC_SETTINGS]),
        (FOREST, trees, [{trees.maxDepth: depth} for depth in FOREST_DEPTHS]),
    ]
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC", numBins=0)
    encoders, enc = _encoded(workforce(spark, source), numeric=WITHOUT_TENURE, root=root)
    fold = (split_hash("emp_no") % 3).cast("int").alias("fold")
    enc = enc.select("emp_no", "label", "features", "split", fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, rows, best = enc.filter("split = 'train'"), [], {}
        for name, classifier, grid in grids:
            search = CrossValidator(estimator=classifier, estimatorParamMaps=grid, evaluator=area, numFolds=3,
                                    foldCol="fold", parallelism=4)
            found = search.fit(train)
            best[name] = found.bestModel
            for setting, auc in zip(grid, found.avgMetrics):
                values = {param.name: value for param, value in setting.items()}
                rows.append([len(rows) + 1, name, values.get("regParam"), values.get("elasticNetParam"),
                             values.get("maxDepth"), float(auc), False, None])
        chosen = max(rows, key=lambda row: (row[5], -row[0]))
        model = best[chosen[1]]
        tested = exact_auc(scores(model.transform(enc.filter("split = 'test'"))), "probability").first().auc
        chosen[6:] = [True, tested]
    finally:
        enc.unpersist()
    store.save_model(spark, PipelineModel([*encoders.stages, model]), "tuned", _model_tag(source), root)
    return spark.createDataFrame(rows, "candidate int, model string, reg_param double, elastic_net double, max_depth int, "
                                       "mean_auc double, chosen boolean, test_auc double")
