"""Activity classifiers on feature columns, as MLlib pipelines.

A pipeline indexes the label text, assembles the feature columns into a
vector, fits the classifier and maps the predicted index back to the label
text.  Training and scoring run on executors; only model parameters reach the
driver.  Rows with a missing feature are left out of training and get a null
prediction when scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Levels of a tree; MLlib builds none deeper.
MAX_DEPTH = 30
#: Rows of one task in training and scoring, about.
TASK_ROWS = 16_384


def complete(cols) -> Column:
    """True when every column in ``cols`` is non-null (and not NaN)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def in_even_parts(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to as many tasks as their number asks for; they are read once more to count them.

    In each pass of a fit a task sends statistics or gradients for the whole
    model, and in scoring it first loads the whole model, however few rows it has.
    """
    return rows.repartition(rows.count() // TASK_ROWS + 1)


def _stages(features, label: str, classifier, scale: bool):
    indexer = StringIndexer(inputCol=label, outputCol="_label_index", handleInvalid="error")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw_features", handleInvalid="keep")
    stages = [indexer, assembler]
    if scale:
        stages.append(StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True))
    else:
        assembler.setOutputCol("_features")
    classifier.setFeaturesCol("_features").setLabelCol("_label_index").setPredictionCol("_prediction")
    classifier.setProbabilityCol("_probability").setRawPredictionCol("_raw_prediction")
    return stages, indexer, classifier


def fit_forest(
    df: DataFrame,
    features,
    label: str = "activity",
    trees: int = 100,
    seed: int | None = None,
    max_depth: int = MAX_DEPTH,
) -> PipelineModel:
    """Random forest: ``trees`` trees of at most ``max_depth`` levels, Gini impurity, sqrt(p) features per split, bootstrap."""
    train = df.where(complete(features) & F.col(label).isNotNull())
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        bootstrap=True,
        maxBins=64,
        cacheNodeIds=True,  # else each level sends every row down all trees from their roots
    )
    if seed is not None:
        forest.setSeed(int(seed))
    stages, indexer, classifier = _stages(features, label, forest, scale=False)
    return _finish(Pipeline(stages=[*stages, classifier]), train.select(*features, label), indexer)


def fit_mlp(
    df: DataFrame,
    features,
    label: str = "activity",
    hidden=(14, 3),
    seed: int | None = None,
    max_iter: int = 200,
) -> PipelineModel:
    """Multilayer perceptron with the given hidden layers, fitted by L-BFGS on scaled inputs."""
    train = df.where(complete(features) & F.col(label).isNotNull())
    classes = train.select(label).distinct().count()
    mlp = MultilayerPerceptronClassifier(
        layers=[len(features), *hidden, max(int(classes), 2)], solver="l-bfgs", maxIter=max_iter
    )
    if seed is not None:
        mlp.setSeed(int(seed))
    stages, indexer, classifier = _stages(features, label, mlp, scale=True)
    return _finish(Pipeline(stages=[*stages, classifier]), train.select(*features, label), indexer)


def fit_mlp_by_stages(
    train: DataFrame,
    held_out: DataFrame,
    features,
    label: str = "activity",
    hidden=(14, 3),
    seed: int = 1,
    max_iter: int = 200,
    every: int = 10,
) -> tuple[PipelineModel, list[tuple[int, str, float]]]:
    """A perceptron and its losses: (iteration, 'train' or 'validation', loss).

    The network is fitted in stages of ``every`` iterations, each going on from
    the weights before, so that the held-out rows can be scored in between.
    Iteration 0 is the network before training.  A loss is the mean of
    ``-ln(p)``, p being the probability that the network gives a row's own label.
    """
    known = complete(features) & F.col(label).isNotNull()
    train, held_out = train.where(known), held_out.where(known)
    labels = sorted(r[0] for r in train.select(label).union(held_out.select(label)).distinct().collect())
    indexer = StringIndexerModel.from_labels(labels, inputCol=label, outputCol="_label_index")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True)
    scaler = scaler.fit(assembler.transform(train))
    ready = lambda rows: scaler.transform(assembler.transform(indexer.transform(rows))).select("_features", "_label_index")

    # The optimizer averages over blocks of rows, so blocks of equal size give the mean over rows.
    count = train.count()
    tasks = count // 65_536 + 1
    per_task = -(-count // tasks)
    block = -(-per_task // -(-per_task // 1024))
    rows, held_out = ready(train).repartition(tasks).persist(), ready(held_out).persist()
    mlp = MultilayerPerceptronClassifier(layers=[len(features), *hidden, max(len(labels), 2)], solver="l-bfgs", seed=seed, blockSize=block)
    mlp.setFeaturesCol("_features").setLabelCol("_label_index").setPredictionCol("_prediction")
    mlp.setProbabilityCol("_probability").setRawPredictionCol("_raw_prediction")

    own = F.element_at(vector_to_array("_probability"), (F.col("_label_index") + 1).cast("int"))
    loss = F.avg(-F.log(F.greatest(own, F.lit(1e-300))))
    history, done = [], 0
    model = mlp.copy({mlp.maxIter: 0}).fit(rows)
    history.append((0, "train", float(model.summary().objectiveHistory[0])))
    while True:
        if done % every == 0 and (held := model.transform(held_out).agg(loss).first()[0]) is not None:
            history.append((done, "validation", held))
        if done == max_iter:
            break
        steps = min(every, max_iter - done)
        model = mlp.copy({mlp.maxIter: steps, mlp.initialWeights: model.weights}).fit(rows)
        losses = model.summary().objectiveHistory[1:]
        history += [(done + k, "train", float(value)) for k, value in enumerate(losses, start=1)]
        done += len(losses)
        if len(losses) < steps:  # converged
            break
    rows.unpersist()
    held_out.unpersist()
    back = IndexToString(inputCol="_prediction", outputCol="_predicted_label", labels=labels)
    return PipelineModel(stages=[assembler, scaler, model, back]), history


def _finish(pipeline: Pipeline, train: DataFrame, indexer: StringIndexer) -> PipelineModel:
    dealt = in_even_parts(train).persist()
    try:
        fitted = pipeline.fit(dealt)
    finally:
        dealt.unpersist()
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="_prediction", outputCol="_predicted_label", labels=labels)
    return PipelineModel(stages=[*fitted.stages[1:], back])


def predict(model: PipelineModel, df: DataFrame, features, output: str = "prediction") -> DataFrame:
    """Add ``output``: the predicted label text, null when a feature is missing.

    The input keeps its rows and columns, so predictions stay on their rows
    whatever the number of source files.
    """
    scored = model.transform(df)
    value = F.when(complete(features), F.col("_predicted_label"))
    internal = [c for c in scored.columns if c.startswith("_") and c not in df.columns]
    return scored.withColumn(output, value).drop(*internal)


def accuracy(df: DataFrame, label: str, prediction: str) -> Column:
    """Aggregate: share of rows whose prediction equals the label."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved pipeline model is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    meta = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/metadata")
    fs = meta.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(meta))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the model saved at ``path``; None when there is none."""
    if not model_exists(spark, path):
        return None
    return PipelineModel.load(path)
