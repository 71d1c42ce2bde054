"""The eight listing models: fit on current listings, score validated requests.

Every model follows the same life cycle:

* ``fit(current)`` trains on listings outside the hash holdout (statistics
  such as medians, means and category lists come from training rows only,
  except where a model deliberately encodes over all listings);
* ``score(requests)`` maps accepted, defaulted requests to predictions;
* ``quality(current)`` measures the holdout metric next to a naive baseline;
* ``save(path)`` / ``load(path)`` store the fitted model so scoring jobs reuse
  it instead of refitting.

Fitted statistics, category lists and model parameters are the only things
that come back to the driver.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.columns import (
    AMENITY_FLAG_COLUMNS,
    amenity_flag_columns,
    annual_occupancy,
    in_holdout,
)
from staysight.functions.scoring import decode_code, median_absolute_error, positive_probability, verdict
from staysight.models.boosting import AdaBoostR2, AdaBoostR2Model, SoftmaxBoosting, SoftmaxBoostingModel
from staysight.models.forest import ForestModel, ForestRegressor
from staysight.models.kernel import KernelSVM, KernelSVMModel
from staysight.models.neighbours import knn_regress
from staysight.models.perceptron import Perceptron, PerceptronModel
from staysight.models.prep import sorted_labels
from staysight.sources.publish import stored_step

# Ensemble sizes.
FOREST_TREES = 100
BOOSTING_ROUNDS = 100
FOREST_DEPTH = 10
SEED = 42
MODELS_AT_A_TIME = 4


# ------------------------------------------------------------------ helpers


def split(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    flag = in_holdout("id")
    return current.where(~flag), current.where(flag)


class NumericPrep:
    """Training medians for NULLs, then optional (x - mean) / population deviation."""

    def __init__(self, columns: list[str], medians=None, means=None, stds=None):
        self.columns = list(columns)
        self.medians = medians
        self.means = means
        self.stds = stds

    def fit(self, train: DataFrame, scale: bool = True) -> "NumericPrep":
        row = train.agg(
            *[F.median(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(self.columns)]
        ).first()
        self.medians = [0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]) for i in range(len(self.columns))]
        if scale:
            imputed = self.imputed(train)
            aggs = []
            for i, c in enumerate(self.columns):
                aggs += [F.avg(imputed[i]).alias(f"mu{i}"), F.stddev_pop(imputed[i]).alias(f"sd{i}")]
            row = train.agg(*aggs).first()
            self.means = [float(row[f"mu{i}"] or 0.0) for i in range(len(self.columns))]
            self.stds = [float(row[f"sd{i}"]) if row[f"sd{i}"] else 1.0 for i in range(len(self.columns))]
        return self

    def imputed(self, df: DataFrame | None = None) -> list[Column]:
        return [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(self.columns, self.medians)]

    def scaled(self) -> list[Column]:
        return [(x - F.lit(mu)) / F.lit(sd) for x, mu, sd in zip(self.imputed(), self.means, self.stds)]

    def to_dict(self) -> dict:
        return {"columns": self.columns, "medians": self.medians, "means": self.means, "stds": self.stds}

    @classmethod
    def from_dict(cls, d: dict) -> "NumericPrep":
        return cls(d["columns"], d["medians"], d["means"], d["stds"])


def one_hot(column: str, labels: list[str], drop_first: bool = False) -> list[Column]:
    labels = labels[1:] if drop_first else labels
    c = F.col(column)
    return [F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in labels]


def code_of(column: str, labels: list[str]) -> Column:
    """Position of the value among ``labels``; NULL takes ``len(labels)``."""
    c = F.col(column)
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), c)
    return F.when(c.isNull(), F.lit(len(labels))).when(pos > 0, pos - 1).cast("double")


def _write_meta(path: str, meta: dict, spark: SparkSession) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta"
    )


def _read_meta(path: str, spark: SparkSession) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def _rmse_quality(model: str, holdout: DataFrame, label: str, prediction: str, train_mean: float) -> dict:
    stats = holdout.agg(
        F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)).alias("v"),
        F.sqrt(F.avg((F.col(label) - F.lit(train_mean)) ** 2)).alias("b"),
        F.count(label).alias("n"),
    ).first()
    return {"model": model, "metric": "rmse", "value": stats["v"], "baseline": stats["b"], "holdout_rows": stats["n"]}


def _accuracy_quality(model: str, holdout: DataFrame, label: str, prediction: str, majority) -> dict:
    stats = holdout.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("v"),
        F.avg((F.col(label) == F.lit(majority)).cast("double")).alias("b"),
        F.count(label).alias("n"),
    ).first()
    return {"model": model, "metric": "accuracy", "value": stats["v"], "baseline": stats["b"], "holdout_rows": stats["n"]}


def _majority(train: DataFrame, label: str):
    return train.groupBy(label).count().orderBy(F.desc("count"), F.asc(label)).first()[0]


# ---------------------------------------------------------- property type


class PropertyTypeModel:
    """Soft vote of a random forest, softmax gradient boosting and a (64, 32) perceptron."""

    name = "property_type"
    features = ["price", "accommodates", "bedrooms", "bathrooms", "review_scores_rating", "neighbourhood_code"]

    def __init__(self, trees=FOREST_TREES, rounds=BOOSTING_ROUNDS, depth=FOREST_DEPTH, mlp_rounds=40):
        self.trees, self.rounds, self.depth, self.mlp_rounds = trees, rounds, depth, mlp_rounds

    def _inputs(self, df: DataFrame) -> DataFrame:
        return df.withColumn("neighbourhood_code", code_of("neighbourhood_cleansed", self.neighbourhoods))

    def _scaled(self, df: DataFrame) -> DataFrame:
        cols = [c.alias(f"f{i}") for i, c in enumerate(self.prep.scaled())]
        return self._inputs(df).select("*", *cols)

    def fit(self, current: DataFrame) -> "PropertyTypeModel":
        self.neighbourhoods = sorted_labels(current, "neighbourhood_cleansed")
        data = current.where(F.col("property_type").isNotNull())
        train, _ = split(data)
        train = self._inputs(train)
        self.labels = sorted_labels(train, "property_type")
        self.prep = NumericPrep(self.features).fit(train)
        fcols = [f"f{i}" for i in range(len(self.features))]
        rows = (
            self._scaled(data.where(~in_holdout("id")))
            .select(*fcols, code_of("property_type", self.labels).alias("label"))
            .withColumn("features", array_to_vector(F.array(*fcols)))
            .persist()
        )
        k = len(self.labels)

        def forest():
            return RandomForestClassifier(
                numTrees=self.trees, maxDepth=self.depth, featureSubsetStrategy="sqrt", seed=SEED,
                maxMemoryInMB=64,
            ).fit(rows)

        def perceptron():
            return Perceptron(hidden=(64, 32), rounds=self.mlp_rounds, seed=SEED).fit(rows, fcols, "label", k)

        with ThreadPoolExecutor(2) as pool:
            f_forest, f_mlp = pool.submit(forest), pool.submit(perceptron)
            self.gbm = SoftmaxBoosting(rounds=self.rounds, most_exchanging=1).fit(rows, fcols, "label", k)
            self.forest, self.mlp = f_forest.result(), f_mlp.result()
        rows.unpersist()
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``predicted_property_type`` and ``confidence`` (mean probability of that type)."""
        fcols = [f"f{i}" for i in range(len(self.features))]
        x = self._scaled(df).withColumn("features", array_to_vector(F.array(*fcols)))
        x = self.forest.setProbabilityCol("_p_rf").setPredictionCol("_pred_rf").setRawPredictionCol("_raw_rf").transform(x)
        x = self.gbm.transform(self.mlp.transform(x, "_p_nn"), "_p_gb")
        from staysight.models.vote import soft_vote_columns

        idx, conf = soft_vote_columns([vector_to_array("_p_rf"), F.col("_p_nn"), F.col("_p_gb")])
        return x.select(
            *df.columns,
            decode_code(idx, self.labels).alias("predicted_property_type"),
            conf.alias("confidence"),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        return self.predict(requests).select("request_id", "predicted_property_type", "confidence")

    def quality(self, current: DataFrame) -> dict:
        data = current.where(F.col("property_type").isNotNull())
        train, holdout = split(data)
        scored = self.predict(holdout)
        return _accuracy_quality(self.name, scored, "property_type", "predicted_property_type", _majority(train, "property_type"))

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        self.forest.write().overwrite().save(f"{path}/forest")
        meta = {
            "neighbourhoods": self.neighbourhoods, "labels": self.labels, "prep": self.prep.to_dict(),
            "gbm": self.gbm.to_json(), "mlp": self.mlp.to_json(),
        }
        _write_meta(path, meta, spark)

    @classmethod
    def load(cls, path: str) -> "PropertyTypeModel":
        spark = SparkSession.active()
        m = cls()
        meta = _read_meta(path, spark)
        m.neighbourhoods, m.labels = meta["neighbourhoods"], meta["labels"]
        m.prep = NumericPrep.from_dict(meta["prep"])
        m.gbm = SoftmaxBoostingModel.from_json(meta["gbm"])
        m.mlp = PerceptronModel.from_json(meta["mlp"])
        m.forest = RandomForestClassificationModel.load(f"{path}/forest")
        return m


# ------------------------------------------------------------------ price


class PriceModel:
    """Random forest regression of price on sizes, amenity flags, room type and neighbourhood."""

    name = "price"
    numeric = ["accommodates", "bathrooms", "bedrooms", "beds"]

    def __init__(self, trees=FOREST_TREES, depth=FOREST_DEPTH):
        self.trees, self.depth = trees, depth

    @staticmethod
    def with_flags(current: DataFrame) -> DataFrame:
        return current.select("*", *amenity_flag_columns("amenities"))

    def feature_array(self) -> Column:
        parts = self.prep.imputed() + [F.col(c).cast("double") for c in AMENITY_FLAG_COLUMNS]
        parts += one_hot("room_type", self.room_types) + one_hot("neighbourhood_cleansed", self.neighbourhoods)
        return F.array(*parts)

    def ordered(self) -> list[Column]:
        return self.prep.imputed() + [F.col(c) for c in AMENITY_FLAG_COLUMNS]

    def categories(self) -> list[tuple[Column, int]]:
        """The one-hot columns of :meth:`feature_array` as codes; -1 sets no slot."""
        labels = {"room_type": self.room_types, "neighbourhood_cleansed": self.neighbourhoods}
        return [(F.coalesce(code_of(c, found), F.lit(-1.0)), len(found)) for c, found in labels.items()]

    def fit(self, current: DataFrame) -> "PriceModel":
        train, _ = split(self.with_flags(current).where(F.col("price").isNotNull()))
        self.prep = NumericPrep(self.numeric).fit(train, scale=False)
        self.room_types = sorted_labels(train, "room_type")
        self.neighbourhoods = sorted_labels(train, "neighbourhood_cleansed")
        forest = ForestRegressor(trees=self.trees, depth=self.depth, seed=SEED)
        self.forest = forest.fit(train, self.ordered(), self.categories(), F.col("price"))
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        return self.forest.transform(df, self.ordered() + [code for code, _ in self.categories()], "predicted_price")

    def score(self, requests: DataFrame) -> DataFrame:
        return self.predict(requests).select("request_id", "predicted_price")

    def quality(self, current: DataFrame) -> dict:
        train, holdout = split(self.with_flags(current).where(F.col("price").isNotNull()))
        mean = train.agg(F.avg("price")).first()[0]
        # A few absurd prices would swamp squared errors.
        return {
            "model": self.name, "metric": "median_absolute_error",
            "value": median_absolute_error(self.predict(holdout), F.col("price"), F.col("predicted_price")),
            "baseline": median_absolute_error(holdout, F.col("price"), F.lit(mean)), "holdout_rows": holdout.count(),
        }

    def save(self, path: str) -> None:
        meta = {"prep": self.prep.to_dict(), "room_types": self.room_types, "neighbourhoods": self.neighbourhoods,
                "forest": self.forest.to_json()}
        _write_meta(path, meta, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "PriceModel":
        m = cls()
        meta = _read_meta(path, SparkSession.active())
        m.prep = NumericPrep.from_dict(meta["prep"])
        m.room_types, m.neighbourhoods = meta["room_types"], meta["neighbourhoods"]
        m.forest = ForestModel.from_json(meta["forest"])
        return m


# -------------------------------------------------------------- superhost


class SuperhostModel:
    """Radial-kernel SVM (penalty 1) on imputed, standardised review features."""

    name = "superhost"
    features = [
        "review_scores_rating", "number_of_reviews", "review_scores_accuracy", "review_scores_cleanliness",
        "review_scores_checkin", "review_scores_communication", "review_scores_location", "review_scores_value",
        "instant_bookable",
    ]

    def _data(self, current: DataFrame) -> DataFrame:
        return current.where(F.col("host_is_superhost").isin(0, 1))

    def _scaled(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[c.alias(f"z{i}") for i, c in enumerate(self.prep.scaled())])

    def fit(self, current: DataFrame) -> "SuperhostModel":
        train, _ = split(self._data(current))
        self.prep = NumericPrep(self.features).fit(train)
        zcols = [f"z{i}" for i in range(len(self.features))]
        self.svm = KernelSVM(c=1.0, seed=SEED).fit(self._scaled(train), zcols, "host_is_superhost")
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.svm.transform(self._scaled(df))
        return out.select(
            *df.columns,
            F.col("prediction").cast("int").alias("is_superhost"),
            F.col("probability"),
            F.when(F.col("prediction") == 1, "Yes").otherwise("No").alias("verdict"),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        return self.predict(requests).select("request_id", "is_superhost", "probability", "verdict")

    def quality(self, current: DataFrame) -> dict:
        train, holdout = split(self._data(current))
        return _accuracy_quality(
            self.name, self.predict(holdout), "host_is_superhost", "is_superhost", _majority(train, "host_is_superhost")
        )

    def save(self, path: str) -> None:
        self.svm.save(f"{path}/svm")
        _write_meta(path, {"prep": self.prep.to_dict(), "svm": self.svm.params_json()}, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "SuperhostModel":
        m = cls()
        meta = _read_meta(path, SparkSession.active())
        m.prep = NumericPrep.from_dict(meta["prep"])
        m.svm = KernelSVMModel.load(f"{path}/svm", meta["svm"])
        return m


# ----------------------------------------------------------- booking rate


class BookingRateModel:
    """Mean booking rate of the five nearest training listings in standardised feature space."""

    name = "booking_rate"
    features = [
        "price", "review_scores_rating", "host_is_superhost", "instant_bookable", "accommodates", "bedrooms",
        "bathrooms", "number_of_reviews",
    ]

    def __init__(self, k: int = 5):
        self.k = k
        self.training: DataFrame | None = None

    def scaled(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *[c.alias(n) for c, n in zip(self.prep.scaled(), self.features)])

    def fit(self, current: DataFrame) -> "BookingRateModel":
        """The model is the standardised training rows, written to the shared work folder."""
        train, _ = split(current)
        train = train.select("id", "booking_rate", *self.features).persist()
        self.prep = NumericPrep(self.features).fit(train)
        self.training = stored_step(self.scaled(train, ["id", "booking_rate"]), "neighbour-training")
        train.unpersist()
        return self

    def predict(self, requests: DataFrame, key: str = "request_id") -> DataFrame:
        reqs = self.scaled(requests, [F.col(key).alias("request_id")])
        preds = knn_regress(self.training, reqs, self.features, "booking_rate", "id", self.k)
        return preds.select(F.col("request_id").alias(key), F.col("prediction").alias("predicted_booking_rate"))

    def score(self, requests: DataFrame) -> DataFrame:
        return self.predict(requests)

    def holdout_predictions(self, current: DataFrame) -> DataFrame:
        _, holdout = split(current)
        preds = self.predict(holdout, key="id")
        return holdout.select("id", "booking_rate").join(preds, "id")

    def quality(self, current: DataFrame) -> dict:
        train, _ = split(current)
        mean = train.agg(F.avg("booking_rate")).first()[0]
        return _rmse_quality(self.name, self.holdout_predictions(current), "booking_rate", "predicted_booking_rate", mean)

    def save(self, path: str) -> None:
        self.training.write.mode("overwrite").parquet(f"{path}/training")
        _write_meta(path, {"prep": self.prep.to_dict(), "k": self.k}, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "BookingRateModel":
        spark = SparkSession.active()
        meta = _read_meta(path, spark)
        m = cls(meta["k"])
        m.prep = NumericPrep.from_dict(meta["prep"])
        m.training = spark.read.parquet(f"{path}/training")
        return m


# ----------------------------------------------------------- verification


class VerificationModel:
    """Two L2 logistic regressions: above-median reviews and above-median yearly occupancy."""

    name = "verification"
    features = ["host_identity_verified", "price", "bedrooms", "bathrooms", "accommodates"]

    def labelled(self, current: DataFrame) -> DataFrame:
        occupancy = annual_occupancy("availability_365")
        if not hasattr(self, "medians"):
            row = current.agg(
                F.median(F.col("number_of_reviews").cast("double")).alias("r"), F.median(occupancy).alias("o")
            ).first()
            self.medians = (row["r"], row["o"])
        r_med, o_med = self.medians
        return current.select(
            "*",
            F.when(F.col("number_of_reviews") > F.lit(r_med), 1.0).otherwise(0.0).alias("reviews_label"),
            F.when(occupancy > F.lit(o_med), 1.0).otherwise(0.0).alias("occupancy_label"),
        )

    def _vector(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*self.prep.scaled())))

    def fit(self, current: DataFrame) -> "VerificationModel":
        train, _ = split(self.labelled(current))
        self.prep = NumericPrep(self.features).fit(train)
        rows = self._vector(train).select("features", "reviews_label", "occupancy_label").persist()
        n = rows.count()

        def logistic(label):
            return LogisticRegression(
                labelCol=label, regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False, maxIter=200
            ).fit(rows)

        with ThreadPoolExecutor(2) as pool:
            a, b = pool.submit(logistic, "reviews_label"), pool.submit(logistic, "occupancy_label")
            self.reviews, self.occupancy = a.result(), b.result()
        rows.unpersist()
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        x = self._vector(df)
        x = self.reviews.setProbabilityCol("_pr").setPredictionCol("_yr").setRawPredictionCol("_rr").transform(x)
        x = self.occupancy.setProbabilityCol("_po").setPredictionCol("_yo").setRawPredictionCol("_ro").transform(x)
        pr, po = positive_probability("_pr"), positive_probability("_po")
        return x.select(
            *df.columns,
            pr.alias("reviews_probability"),
            verdict(pr).alias("reviews_verdict"),
            po.alias("occupancy_probability"),
            verdict(po).alias("occupancy_verdict"),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        return self.predict(requests).select(
            "request_id", "reviews_probability", "reviews_verdict", "occupancy_probability", "occupancy_verdict"
        )

    def quality(self, current: DataFrame) -> list[dict]:
        labelled = self.labelled(current)
        train, holdout = split(labelled)
        scored = self.predict(holdout).select(
            "reviews_label", "occupancy_label",
            F.when(F.col("reviews_probability") > 0.5, 1.0).otherwise(0.0).alias("rp"),
            F.when(F.col("occupancy_probability") > 0.5, 1.0).otherwise(0.0).alias("op"),
        )
        return [
            _accuracy_quality("verification_reviews", scored, "reviews_label", "rp", _majority(train, "reviews_label")),
            _accuracy_quality(
                "verification_occupancy", scored, "occupancy_label", "op", _majority(train, "occupancy_label")
            ),
        ]

    def save(self, path: str) -> None:
        self.reviews.write().overwrite().save(f"{path}/reviews")
        self.occupancy.write().overwrite().save(f"{path}/occupancy")
        meta = {"prep": self.prep.to_dict(), "medians": list(self.medians)}
        _write_meta(path, meta, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "VerificationModel":
        m = cls()
        meta = _read_meta(path, SparkSession.active())
        m.prep = NumericPrep.from_dict(meta["prep"])
        m.medians = tuple(meta["medians"])
        m.reviews = LogisticRegressionModel.load(f"{path}/reviews")
        m.occupancy = LogisticRegressionModel.load(f"{path}/occupancy")
        return m


# ---------------------------------------------------------- response time


class ResponseTimeModel:
    """Gradient-boosted regressions of yearly availability and review count.

    MLlib fits each later tree to twice the residual, so its step size of
    0.05 gives the usual 0.1 shrinkage of the residual per round.
    """

    name = "response_time"
    features = ["response_code", "price", "accommodates", "number_of_reviews", "review_scores_rating"]

    def __init__(self, rounds=BOOSTING_ROUNDS):
        self.rounds = rounds

    def _vector(self, df: DataFrame) -> DataFrame:
        x = df.withColumn("response_code", code_of("host_response_time", self.codes))
        return x.withColumn("features", array_to_vector(F.array(*self.prep.imputed())))

    def fit(self, current: DataFrame) -> "ResponseTimeModel":
        self.codes = sorted_labels(current, "host_response_time")
        train, _ = split(current)
        train = train.withColumn("response_code", code_of("host_response_time", self.codes))
        self.prep = NumericPrep(self.features).fit(train, scale=False)
        rows = self._vector(train).select(
            "features", F.col("availability_365_raw").cast("double").alias("a"),
            F.col("number_of_reviews").cast("double").alias("r"),
        ).persist()

        def boosted(label):
            return GBTRegressor(
                labelCol=label, maxIter=self.rounds, maxDepth=3, stepSize=0.05, seed=SEED, maxMemoryInMB=64
            ).fit(rows)

        with ThreadPoolExecutor(2) as pool:
            a, r = pool.submit(boosted, "a"), pool.submit(boosted, "r")
            self.availability, self.reviews = a.result(), r.result()
        rows.unpersist()
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        x = self._vector(df)
        x = self.availability.setPredictionCol("predicted_availability_365").transform(x)
        x = self.reviews.setPredictionCol("predicted_number_of_reviews").transform(x)
        return x.select(*df.columns, "predicted_availability_365", "predicted_number_of_reviews")

    def score(self, requests: DataFrame) -> DataFrame:
        reqs = requests.withColumn("number_of_reviews", F.lit(0))
        return self.predict(reqs).select("request_id", "predicted_availability_365", "predicted_number_of_reviews")

    def quality(self, current: DataFrame) -> list[dict]:
        train, holdout = split(current)
        means = train.agg(F.avg("availability_365_raw").alias("a"), F.avg("number_of_reviews").alias("r")).first()
        scored = self.predict(holdout)
        return [
            _rmse_quality("response_availability", scored, "availability_365_raw", "predicted_availability_365", means["a"]),
            _rmse_quality("response_reviews", scored, "number_of_reviews", "predicted_number_of_reviews", means["r"]),
        ]

    def save(self, path: str) -> None:
        self.availability.write().overwrite().save(f"{path}/availability")
        self.reviews.write().overwrite().save(f"{path}/reviews")
        _write_meta(path, {"prep": self.prep.to_dict(), "codes": self.codes}, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "ResponseTimeModel":
        m = cls()
        meta = _read_meta(path, SparkSession.active())
        m.prep, m.codes = NumericPrep.from_dict(meta["prep"]), meta["codes"]
        m.availability = GBTRegressionModel.load(f"{path}/availability")
        m.reviews = GBTRegressionModel.load(f"{path}/reviews")
        return m


# ----------------------------------------------------------- availability


class AvailabilityModel:
    """AdaBoost.R2 (linear loss, depth-3 trees) of yearly availability."""

    name = "availability"
    numeric = ["price", "accommodates", "number_of_reviews", "review_scores_rating", "host_is_superhost"]

    def __init__(self, rounds=BOOSTING_ROUNDS):
        self.rounds = rounds

    def _features(self, df: DataFrame) -> DataFrame:
        cols = self.prep.imputed() + one_hot("room_type", self.room_types, drop_first=True)
        return df.select("*", *[c.alias(f"x{i}") for i, c in enumerate(cols)])

    def feature_names(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.numeric) + len(self.room_types) - 1)]

    def fit(self, current: DataFrame) -> "AvailabilityModel":
        train, _ = split(current)
        self.prep = NumericPrep(self.numeric).fit(train, scale=False)
        self.room_types = sorted_labels(train, "room_type")
        x = self._features(train)
        self.booster = AdaBoostR2(rounds=self.rounds, seed=SEED).fit(x, self.feature_names(), "availability_365_raw")
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        x = self._features(df)
        return self.booster.transform(x, "predicted_availability_365").select(*df.columns, "predicted_availability_365")

    def score(self, requests: DataFrame) -> DataFrame:
        reqs = requests.withColumn("number_of_reviews", F.lit(0))
        return self.predict(reqs).select("request_id", "predicted_availability_365")

    def quality(self, current: DataFrame) -> dict:
        train, holdout = split(current)
        mean = train.agg(F.avg("availability_365_raw")).first()[0]
        return _rmse_quality(
            self.name, self.predict(holdout), "availability_365_raw", "predicted_availability_365", mean
        )

    def save(self, path: str) -> None:
        meta = {"prep": self.prep.to_dict(), "room_types": self.room_types, "booster": self.booster.to_json()}
        _write_meta(path, meta, SparkSession.active())

    @classmethod
    def load(cls, path: str) -> "AvailabilityModel":
        m = cls()
        meta = _read_meta(path, SparkSession.active())
        m.prep, m.room_types = NumericPrep.from_dict(meta["prep"]), meta["room_types"]
        m.booster = AdaBoostR2Model.from_json(meta["booster"])
        return m


MODELS = {
    "property_type": PropertyTypeModel,
    "price": PriceModel,
    "superhost": SuperhostModel,
    "booking_rate": BookingRateModel,
    "verification": VerificationModel,
    "response_time": ResponseTimeModel,
    "availability": AvailabilityModel,
}

# The quality of the other models is measured when it is first asked for.
MEASURED_WHEN_FITTED = ("property_type", "price")

# Request table each model scores.
REQUEST_TABLE_OF = {
    "property_type": "property_type_requests",
    "price": "price_requests",
    "superhost": "superhost_requests",
    "booking_rate": "booking_rate_requests",
    "verification": "verification_requests",
    "response_time": "response_time_requests",
    "availability": "availability_requests",
}


def model_exists(path: str) -> bool:
    spark = SparkSession.active()
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def fit_or_load(name: str, current: DataFrame, store: str | None):
    """The fitted model ``name``: loaded from ``store`` when present, else fitted (and stored)."""
    cls = MODELS[name]
    if store:
        path = os.path.join(store, name) if "://" not in store else f"{store.rstrip('/')}/{name}"
        if model_exists(path):
            return cls.load(path)
        model = cls().fit(current)
        model.save(path)
        if name in MEASURED_WHEN_FITTED:
            holdout_quality(name, model, current, store)
        return model
    return cls().fit(current)


def fit_or_load_all(current: DataFrame, store: str, measure: bool = False) -> dict[str, tuple]:
    """Every model with its holdout measures (None unless asked for).

    A fit is a long row of short jobs that leave most cores idle, so several models are fitted at a time.
    """

    def one(name: str) -> tuple:
        model = fit_or_load(name, current, store)
        return model, holdout_quality(name, model, current, store) if measure else None

    with ThreadPoolExecutor(MODELS_AT_A_TIME) as pool:
        return dict(zip(MODELS, pool.map(one, MODELS)))


def write_quality(path: str, measures: list[dict], spark: SparkSession) -> None:
    """Keep a model's measures in the folder it is stored in."""
    _write_meta(f"{path}/quality", {"measures": measures}, spark)


def holdout_quality(name: str, model, current: DataFrame, store: str) -> list[dict]:
    """The stored model's measures on held-out listings; measured once and kept beside the model."""
    path = f"{store.rstrip('/')}/{name}/quality"
    spark = current.sparkSession
    if not model_exists(path):
        found = model.quality(current)
        write_quality(f"{store.rstrip('/')}/{name}", found if isinstance(found, list) else [found], spark)
    return _read_meta(path, spark)["measures"]


# ------------------------------------------------ reference SQL (DuckDB)


def _booking_rate_sql_parts() -> tuple[str, str]:
    """CTEs giving ``z`` (standardised features of every current listing) and ``st`` (statistics)."""
    from staysight.operators.current import CURRENT_LISTINGS_SQL

    feats = BookingRateModel.features
    hold = "CAST(concat('0x', substr(md5(concat('42:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT) < 858993459"
    med = ", ".join(f"COALESCE(median(CAST({f} AS DOUBLE)), 0) AS m_{f}" for f in feats)
    imp = ", ".join(f"COALESCE(CAST({f} AS DOUBLE), m_{f}) AS {f}" for f in feats)
    stats = ", ".join(f"avg({f}) AS mu_{f}, stddev_pop({f}) AS sd_{f}" for f in feats)
    z = ", ".join(
        f"({f} - mu_{f}) / CASE WHEN sd_{f} IS NULL OR sd_{f} = 0 THEN 1 ELSE sd_{f} END AS {f}" for f in feats
    )
    ctes = (
        f"WITH current AS ({CURRENT_LISTINGS_SQL}), "
        f"c AS (SELECT *, {hold} AS h FROM current), "
        f"med AS (SELECT {med} FROM c WHERE NOT h), "
        f"imp AS (SELECT c.id, c.h, c.booking_rate, {imp} FROM c, med), "
        f"st AS (SELECT {stats} FROM imp WHERE NOT h), "
        f"z AS (SELECT id, h, booking_rate, {z} FROM imp, st)"
    )
    distance = " + ".join(f"(q.{f} - t.{f}) * (q.{f} - t.{f})" for f in feats)
    return ctes, distance


def _build_booking_rate_sql() -> tuple[str, str, str]:
    from staysight.operators.validate import DEFAULTS, FLAG_INPUTS, _validation_sql

    feats = BookingRateModel.features
    ctes, distance = _booking_rate_sql_parts()
    scaled = f"{ctes} SELECT id, {', '.join(feats)} FROM z"
    holdout = (
        f"{ctes}, pairs AS (SELECT q.id AS qid, t.id AS tid, t.booking_rate AS rate, {distance} AS d "
        "FROM z q JOIN z t ON q.h AND NOT t.h), "
        "ranked AS (SELECT qid, rate, row_number() OVER (PARTITION BY qid ORDER BY round(d, 10), tid) AS rn FROM pairs) "
        "SELECT z.id, z.booking_rate, avg(rate) AS predicted_booking_rate FROM ranked JOIN z ON z.id = qid "
        "WHERE rn <= 5 GROUP BY z.id, z.booking_rate"
    )

    def filled(f):
        if f in DEFAULTS:
            return f"COALESCE(CAST({f} AS DOUBLE), {DEFAULTS[f]})"
        if f in FLAG_INPUTS:
            return f"COALESCE(CAST({f} AS DOUBLE), 0)"
        return f"CAST({f} AS DOUBLE)"

    req_z = ", ".join(
        f"({filled(f)} - mu_{f}) / CASE WHEN sd_{f} IS NULL OR sd_{f} = 0 THEN 1 ELSE sd_{f} END AS {f}" for f in feats
    )
    requests = (
        f"{ctes}, verdicts AS ({_validation_sql('booking_rate_requests')}), "
        "r AS (SELECT DISTINCT * FROM booking_rate_requests), "
        f"q AS (SELECT r.request_id, {req_z} FROM r JOIN verdicts v ON r.request_id = v.request_id AND v.accepted, st), "
        f"pairs AS (SELECT q.request_id AS qid, t.id AS tid, t.booking_rate AS rate, {distance} AS d "
        "FROM q JOIN z t ON NOT t.h), "
        "ranked AS (SELECT qid, rate, row_number() OVER (PARTITION BY qid ORDER BY round(d, 10), tid) AS rn FROM pairs) "
        "SELECT qid AS request_id, avg(rate) AS predicted_booking_rate FROM ranked WHERE rn <= 5 GROUP BY qid"
    )
    return scaled, holdout, requests


# Reference SQL (DuckDB): standardised neighbour features, holdout and request predictions.
SCALED_BOOKING_FEATURES_SQL, BOOKING_RATE_HOLDOUT_PREDICTIONS_SQL, PREDICT_BOOKING_RATE_SQL = _build_booking_rate_sql()
