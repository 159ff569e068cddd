"""Track popularity: table preparation, encoding, seeded split and nine regressors.

The model table keeps tracks of allowed genres with no missing value.  The
split hashes each track's key, so it does not depend on partitioning or row
order.  The feature layout is twelve unscaled numeric features, then one
indicator per genre and per artist seen in training rows (code-point order);
a category never seen in training sets no indicator.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.boosting import boosted_predictions
from meridian.operators.categorical import dense_index, md5_split
from meridian.operators.joins import broadcast_if_small
from meridian.operators.knn import knn_regress
from meridian.operators.ridge import least_squares_regress, ridge_regress
from meridian.operators.trees import tree_predictions
from meridian.session import run_dir, ship_package
from meridian.sources.tables import read_table

# Genre values left out of the model table, compared exactly.
EXCLUDED_GENRES = ("Children's Music", "Comedy", "World", "'Children's Music'")
NUMERIC_FEATURES = ("acousticness", "danceability", "energy", "instrumentalness", "liveness",
                    "loudness", "speechiness", "tempo", "valence", "duration_ms", "key", "mode")
CATEGORICAL = ("genre", "artist_name")
KEY, LABEL = "unnamed_0", "popularity"
SEED = 1
# Models of the leaderboard that are fitted at the same time.
PARALLEL_MODELS = 4


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_features")


def keep_genre():
    return F.col("genre").isNull() | ~F.col("genre").isin(*EXCLUDED_GENRES)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    required = ["genre", "artist_name", LABEL, *NUMERIC_FEATURES]
    return (tracks(spark, data_dir).where(keep_genre()).na.drop(subset=required)
            .select(KEY, "genre", "artist_name", LABEL, *NUMERIC_FEATURES))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir).withColumn("split", md5_split(F.col(KEY), SEED))


# -- preparation queries ----------------------------------------------------------

def track_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, written once and returned as read back."""
    path = f"{run_dir(spark, 'track_ingest')}/model_rows"
    model_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def genre_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose genre is missing or not one of the excluded values."""
    return tracks(spark, data_dir).where(keep_genre()).select(
        KEY, "genre", "artist_name", "track_name", LABEL)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every column, in one pass."""
    df = tracks(spark, data_dir)
    counts = df.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
    long = counts.unpivot("_rows", df.columns, "column", "non_null")
    meta = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column string, pos int, data_type string")
    return (long.join(F.broadcast(meta), "column")
            .select("column", "pos", "data_type", F.col("non_null").cast("bigint"),
                    F.col("_rows").cast("bigint").alias("rows")))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct genre value (null included) with track and artist counts."""
    return tracks(spark, data_dir).groupBy("genre").agg(
        F.count("*").alias("tracks"), F.count_distinct("artist_name").alias("artists"))


def genre_sample(spark: SparkSession, data_dir: str, genre: str = "Soundtrack", n: int = 10,
                 seed: int = SEED) -> DataFrame:
    """``n`` tracks of one genre, drawn by a per-key hash so other rows never matter."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")))
    return (tracks(spark, data_dir).where(F.col("genre") == genre)
            .orderBy(digest, F.col(KEY)).limit(n).select(KEY, "genre", "track_name"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row, column) -> category and its index among all model-row categories."""
    rows = model_rows(spark, data_dir)
    parts = []
    for c in CATEGORICAL:
        idx = dense_index(rows, c, "index")
        parts.append(rows.select(KEY, F.col(c).alias("category"))
                     .join(broadcast_if_small(idx.withColumnRenamed(c, "category")), "category")
                     .select(KEY, F.lit(c).alias("column"), "category", "index"))
    return parts[0].unionByName(parts[1])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded md5 split of the model rows, about 70% train and 30% test."""
    return split_rows(spark, data_dir).select(KEY, "split")


def _layout(rows: DataFrame):
    """Training-category indexes and the layout offsets."""
    train = rows.where(F.col("split") == "train")
    g_idx = dense_index(train, "genre", "g_idx")
    a_idx = dense_index(train, "artist_name", "a_idx")
    n_g, n_a = g_idx.count(), a_idx.count()
    indexed = (rows.join(broadcast_if_small(g_idx), "genre", "left")
               .join(broadcast_if_small(a_idx), "artist_name", "left"))
    return indexed, n_g, n_a


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature vector (size, positions, values) and label per model row."""
    indexed, n_g, n_a = _layout(split_rows(spark, data_dir))
    base = len(NUMERIC_FEATURES)
    entries = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
               for i, c in enumerate(NUMERIC_FEATURES)]
    entries.append(F.struct((F.col("g_idx") + base).alias("i"), F.lit(1.0).alias("v")))
    entries.append(F.struct((F.col("a_idx") + base + n_g).alias("i"), F.lit(1.0).alias("v")))
    nz = F.filter(F.array(*entries), lambda e: e["i"].isNotNull() & (e["v"] != 0))
    return indexed.select(
        KEY, F.lit(base + n_g + n_a).cast("int").alias("size"),
        F.transform(nz, lambda e: e["i"].cast("int")).alias("idx"),
        F.transform(nz, lambda e: e["v"]).alias("val"), F.col(LABEL).alias("label"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², RMSE and MAE of a genre-mean predictor on the test rows."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    genre_mean = train.groupBy("genre").agg(F.avg(LABEL).alias("g_mean"))
    overall = train.agg(F.avg(LABEL)).first()[0]
    pred = (rows.where(F.col("split") == "test")
            .join(broadcast_if_small(genre_mean), "genre", "left")
            .withColumn("prediction", F.coalesce(F.col("g_mean"), F.lit(overall))))
    return metrics(pred.withColumn("model", F.lit("genre_mean"))).select(
        "model", "rows", "r2", "rmse", "mae")


def metrics(pred: DataFrame) -> DataFrame:
    """Per model: rows, R² (null for a constant test label), RMSE and MAE."""
    e = F.col(LABEL) - F.col("prediction")
    var = F.var_pop(LABEL)
    return pred.groupBy("model").agg(
        F.count("*").alias("rows"),
        F.when(var > 0, 1 - F.avg(e * e) / var).alias("r2"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


# -- models -----------------------------------------------------------------------

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with split and the MLlib feature vector in the layout above."""
    indexed, n_g, n_a = _layout(split_rows(spark, data_dir))
    # Unseen categories get the extra index n; with dropLast that slot is dropped,
    # leaving such a row with no indicator.
    indexed = (indexed.withColumn("g_idx", F.coalesce("g_idx", F.lit(n_g)).cast("double"))
               .withColumn("a_idx", F.coalesce("a_idx", F.lit(n_a)).cast("double"))
               .withMetadata("g_idx", {"ml_attr": {"type": "nominal", "num_vals": n_g + 1}})
               .withMetadata("a_idx", {"ml_attr": {"type": "nominal", "num_vals": n_a + 1}}))
    enc = OneHotEncoder(inputCols=["g_idx", "a_idx"], outputCols=["g_vec", "a_vec"],
                        dropLast=True)
    asm = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "g_vec", "a_vec"], outputCol="features")
    return Pipeline(stages=[enc, asm]).fit(indexed).transform(indexed).select(
        KEY, "split", F.col(LABEL).cast("double").alias(LABEL), "features",
        "genre", "artist_name", *NUMERIC_FEATURES)


def _label_sd(train: DataFrame) -> tuple[int, float]:
    r = train.agg(F.count("*").alias("n"), F.stddev_pop(LABEL).alias("sd")).first()
    return int(r["n"]), float(r["sd"] or 0.0)


# MLlib solves the normal equations exactly up to this many features; wider
# layouts use the iterative solver.
NORMAL_SOLVER_MAX_FEATURES = 4096


def n_features(features: DataFrame) -> int:
    return int(features.schema["features"].metadata["ml_attr"]["num_attrs"])


def estimator(name: str, n: int, sd: float, width: int = 0):
    """The MLlib estimator for one model name, penalties stated as in the objectives.

    MLlib minimises (1/2n)·RSS + λ(α‖w‖₁ + (1-α)/2‖w‖²) after scaling the label
    by its deviation, so the L2 part of an elastic net carries a factor sd.
    They use the normal-equation solver when the layout is narrow enough.
    """
    common = dict(featuresCol="features", labelCol=LABEL, predictionCol="prediction")
    lin = dict(standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, **common)
    solver = "normal" if width <= NORMAL_SOLVER_MAX_FEATURES else "l-bfgs"
    if name == "lasso":
        return LinearRegression(regParam=1.0, elasticNetParam=1.0, solver=solver, **lin)
    if name == "elastic_net":
        l1, l2 = 1.0 * 0.5, 1.0 * 0.5 * sd
        return LinearRegression(regParam=l1 + l2, elasticNetParam=l1 / (l1 + l2), solver=solver,
                                **lin)
    raise ValueError(name)


# Trees, depth, rate and leaf penalty of the boosted models.
BOOSTED = {"gbt": (100, 3, 0.1, 0.0), "xgb_style": (100, 6, 0.3, 1.0)}

MODELS = ("linear", "ridge", "lasso", "elastic_net", "extra_tree", "gbt", "knn", "tree",
          "xgb_style")


def _fit_predict(features: DataFrame, name: str) -> DataFrame:
    train = features.where(F.col("split") == "train")
    test = features.where(F.col("split") == "test")
    if name == "knn":
        return knn_predictions(train, test).select(KEY, "prediction")
    if name == "linear":
        return least_squares_regress(train, test, KEY, LABEL, NUMERIC_FEATURES, *CATEGORICAL)
    if name == "ridge":
        return ridge_regress(train, test, KEY, LABEL, NUMERIC_FEATURES, *CATEGORICAL)
    if name in BOOSTED:
        return boosted_predictions(features, F.col("split") == "train", KEY, LABEL, *BOOSTED[name])
    if name in ("tree", "extra_tree"):
        return tree_predictions(features, F.col("split") == "train", KEY, LABEL, NUMERIC_FEATURES, CATEGORICAL,
                                random=name == "extra_tree", seed=SEED)
    n, sd = _label_sd(train)
    model = estimator(name, n, sd, n_features(features)).fit(train)
    return model.transform(test).select(KEY, "prediction")


def predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    features = feature_table(spark, data_dir).cache()
    return _fit_predict(features, name)


def knn_predictions(train: DataFrame, test: DataFrame, slack: float = 1.0) -> DataFrame:
    return knn_regress(train, test, KEY, LABEL, NUMERIC_FEATURES, CATEGORICAL, k=5,
                       slack=slack, job="knn" if slack == 1.0 else "knn_approx")


def regress_linear(spark, data_dir):
    """Least-squares predictions for the test tracks."""
    return predictions(spark, data_dir, "linear")


def regress_ridge(spark, data_dir):
    """Ridge (penalty 1) predictions for the test tracks."""
    return predictions(spark, data_dir, "ridge")


def regress_lasso(spark, data_dir):
    """Lasso (penalty 1) predictions for the test tracks."""
    return predictions(spark, data_dir, "lasso")


def regress_elastic_net(spark, data_dir):
    """Elastic-net (penalty 1, L1 ratio 0.5) predictions for the test tracks."""
    return predictions(spark, data_dir, "elastic_net")


def regress_extra_tree(spark, data_dir):
    """One randomised tree's predictions for the test tracks."""
    return predictions(spark, data_dir, "extra_tree")


def regress_gbt(spark, data_dir):
    """Boosted trees (100, depth 3, rate 0.1) predictions for the test tracks."""
    return predictions(spark, data_dir, "gbt")


def regress_tree(spark, data_dir):
    """Single deep tree predictions for the test tracks."""
    return predictions(spark, data_dir, "tree")


def regress_xgb_style(spark, data_dir):
    """Boosted trees (100, depth 6, rate 0.3) predictions for the test tracks."""
    return predictions(spark, data_dir, "xgb_style")


def regress_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-nearest-neighbour predictions with the neighbour ids."""
    f = split_rows(spark, data_dir)
    return knn_predictions(f.where(F.col("split") == "train"), f.where(F.col("split") == "test"))


def regress_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate neighbours: each within 1.5 times the exact fifth distance."""
    f = split_rows(spark, data_dir)
    return knn_predictions(f.where(F.col("split") == "train"), f.where(F.col("split") == "test"),
                           slack=1.5)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all nine models on one cached split and rank them by test R².

    Writes every model's test predictions and the leaderboard; returns the
    leaderboard as read back.
    """
    out = run_dir(spark, "model_leaderboard")
    features = feature_table(spark, data_dir).cache()
    labels = features.where(F.col("split") == "test").select(KEY, LABEL)

    def fit(name: str) -> None:
        _fit_predict(features, name).write.parquet(f"{out}/predictions/model={name}")

    ship_package(spark)
    # Boosting is many short jobs in a row; other models use the cores meanwhile.
    with ThreadPool(PARALLEL_MODELS) as pool:
        pool.map(inheritable_thread_target(spark)(fit), MODELS, chunksize=1)
    preds = spark.read.parquet(f"{out}/predictions").join(labels, KEY)
    board = metrics(preds)
    ranked = board.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("r2").desc_nulls_last(), "model")).cast("int"))
    ranked.select("model", "r2", "rmse", "mae", "rank").write.parquet(f"{out}/leaderboard")
    features.unpersist()
    return spark.read.parquet(f"{out}/leaderboard")
