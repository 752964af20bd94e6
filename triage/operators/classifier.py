"""The priority classifier: cleaning, keyed split, fit, score and decode.

The model is one Spark ML pipeline: tokenizer, stop-word remover, hashed term
counts, IDF, label indexer and random forest, with a label decoder appended
after fitting so that a saved model always decodes with the label order it
was fitted with.

Reproducibility: the forest draws its bootstrap samples per partition, so
the training rows are hash-partitioned by message id into a fixed number of
partitions and sorted inside each. The same rows then give the same model
whatever the layout of the input files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triage.functions.keyed import keyed_hash, keyed_uniform
from triage.functions.text import canonical_label, is_known_label
from triage.operators import features

TEXT = "message_text"
LABEL = "label"
LABEL_INDEX = "_label_index"
WEIGHT = "_weight"
COUNTS = "_raw_features"
PREDICTION = "prediction"
PREDICTED = "predicted_priority"
PROBABILITY = "_probability"


@dataclass(frozen=True)
class ForestSettings:
    """Model settings; the defaults are the production model's."""
    num_features: int = 4096
    num_trees: int = 30
    max_depth: int = 8
    seed: int = 42
    # Weigh rows so that every class counts the same, however rare it is.
    equal_classes: bool = False

    def tag(self) -> str:
        weighting = "-equal" if self.equal_classes else ""
        return f"f{self.num_features}-t{self.num_trees}-d{self.max_depth}-s{self.seed}{weighting}"

    def aggregation_mb(self) -> int:
        """Per-task memory for split statistics, shrinking as the feature space widens.

        Every task of a tree-level pass holds the statistics of the nodes in
        the pass, sized by the per-node feature subset; a lower budget means
        more, smaller passes. It bounds memory only: the trees are the same.
        """
        return max(32, min(256, 256 * 4096 // self.num_features))


DEFAULT_SETTINGS = ForestSettings()
EQUAL_CLASS_SETTINGS = ForestSettings(equal_classes=True)

SPLIT_SEED = 42
SPLIT_SALT = "split"
TRAIN_SHARE = 80


# ---------------------------------------------------------------- cleaning

def clean_labelled(df: DataFrame, key: str = "message_id", text_col: str = TEXT,
                   label_col: str = "priority", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows training can use: one per key, known label, text present.

    ``label`` is the trimmed, upper-cased priority. Rows are filtered before
    de-duplication (copies are identical, so this is equivalent and shuffles
    less); de-duplication aggregates map-side first, so a heavily repeated
    key is collapsed before the shuffle.
    """
    label = canonical_label(label_col)
    cols = [F.col(key), F.col(text_col), label.alias(LABEL)] + [F.col(c) for c in keep]
    return (df.where(F.col(text_col).isNotNull() & is_known_label(label))
              .select(*cols)
              .dropDuplicates([key]))


def split_hash(key: Column | str = "message_id", seed: int = SPLIT_SEED, salt: str = SPLIT_SALT) -> Column:
    return keyed_hash(key, salt, seed)


def with_split_side(df: DataFrame, key: str = "message_id", seed: int = SPLIT_SEED,
                    salt: str = SPLIT_SALT, train_share: int = TRAIN_SHARE) -> DataFrame:
    """Add ``h`` and ``side`` ('train' when h % 100 < train_share, else 'test')."""
    h = split_hash(key, seed, salt)
    return (df.withColumn("h", h)
              .withColumn("side", F.when(F.col("h") % 100 < train_share, F.lit("train")).otherwise(F.lit("test"))))


def train_test_split(df: DataFrame, key: str = "message_id", seed: int = SPLIT_SEED,
                     salt: str = SPLIT_SALT, train_share: int = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete keyed split; independent of partitioning and row order."""
    h = split_hash(key, seed, salt)
    return df.where(h % 100 < train_share), df.where(h % 100 >= train_share)


# ---------------------------------------------------------------- fitting

def text_stages(settings: ForestSettings = DEFAULT_SETTINGS, text_col: str = TEXT) -> list[Transformer]:
    """The stages from text to hashed term counts. They learn nothing from the rows."""
    return [
        features.tokenizer(text_col, "_words"),
        features.stop_words_remover("_words", "_filtered"),
        features.hashing_tf("_filtered", COUNTS, settings.num_features),
    ]


def learning_stages(settings: ForestSettings = DEFAULT_SETTINGS, label_col: str = LABEL) -> list[Estimator]:
    """The stages that are fitted, over term counts and labels."""
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol=LABEL_INDEX, predictionCol=PREDICTION,
        probabilityCol=PROBABILITY, rawPredictionCol="_raw_prediction",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, seed=settings.seed,
        maxMemoryInMB=settings.aggregation_mb())
    if settings.equal_classes:
        forest.setWeightCol(WEIGHT)
    return [
        features.idf(COUNTS, "_features"),
        StringIndexer(inputCol=label_col, outputCol=LABEL_INDEX, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        forest,
    ]


# The forest bins every feature of every training row densely (4 bytes per
# feature). Up to ENOUGH_PARTITIONS, a partition's share of that matrix stays
# within the first of these sizes, beyond that within the second.
BINNED_BYTES_PER_PARTITION = 32 * 1024 * 1024
MOST_BINNED_BYTES_PER_PARTITION = 1024 * 1024 * 1024
FEWEST_PARTITIONS = 8
ENOUGH_PARTITIONS = 64


def training_partitions(rows: int, num_features: int, partitions: int | None = None) -> int:
    """Partitions for a fit, with each partition's binned rows within budget.

    The forest draws its samples per partition, so the count depends on the
    data alone: the same rows give the same model on any cluster. Every
    partition shuffles the split statistics of all trees at each level, however few
    its rows, so beyond enough partitions to keep a cluster busy they
    grow larger instead of more. Binned rows that don't fit in memory are kept on disk.
    """
    if partitions:
        return partitions
    binned = rows * num_features * 4
    by_size = -(-binned // BINNED_BYTES_PER_PARTITION)
    return max(FEWEST_PARTITIONS, min(by_size, ENOUGH_PARTITIONS), -(-binned // MOST_BINNED_BYTES_PER_PARTITION))


def bounded_sample(rows: DataFrame, count: int, most: int, key: str = "message_id") -> DataFrame:
    """About ``most`` of ``count`` rows, drawn by a hash of their key; all of them if they are no more."""
    if count <= most:
        return rows
    return rows.where(keyed_uniform(key, "fitted") < most / count)


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add a weight per row, with which each label adds up to the same total."""
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    total = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(F.col(LABEL) == F.lit(label), F.lit(total / (len(counts) * count))).otherwise(weight)
    return rows.withColumn(WEIGHT, weight)


def fit_classifier(train: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS,
                   partitions: int | None = None, key: str = "message_id",
                   max_rows: int | None = None) -> PipelineModel:
    """Fit the pipeline on cleaned training rows and append the label decoder.

    All rows are used. A caller who wants a quicker, rougher model can ask for a
    keyed sample of about ``max_rows`` rows.

    The training rows are hash-partitioned by key into a count that depends
    only on the row count and feature space (so the same rows
    give the same model) and sorted inside each partition. Their term counts are
    persisted for the fit: the IDF, the label indexer and the forest read them
    several times, and splitting and hashing the texts costs more than reading them.
    """
    subset = train.select(key, TEXT, LABEL)
    count = subset.count()
    if max_rows is not None:
        subset, count = bounded_sample(subset, count, max_rows, key), min(count, max_rows)
    n = training_partitions(count, settings.num_features, partitions)
    if settings.equal_classes:
        subset = with_class_weights(subset)
    reading = text_stages(settings)
    counted = PipelineModel(stages=reading).transform(subset.repartition(n, key).sortWithinPartitions(key))
    rows = counted.drop(key, TEXT, "_words", "_filtered").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = Pipeline(stages=learning_stages(settings)).fit(rows)
    finally:
        rows.unpersist()
    return with_decoder(PipelineModel(stages=reading + fitted.stages))


def with_decoder(fitted: PipelineModel) -> PipelineModel:
    """Append an index-to-label decoder built from the fitted indexer's labels."""
    decoder = IndexToString(inputCol=PREDICTION, outputCol=PREDICTED, labels=fitted_labels(fitted))
    return PipelineModel(stages=list(fitted.stages) + [decoder])


def fitted_labels(model: PipelineModel) -> list[str]:
    """Label order of the fitted indexer: index 0 is the most frequent label."""
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return list(stage.labelsArray[0])
    raise ValueError("model has no fitted label indexer")


# ---------------------------------------------------------------- scoring

def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (class index) and ``predicted_priority`` from ``message_text``.

    Rows without text are kept with null predictions instead of failing the
    tokenizer; empty or blank text is scored like any text. Only the input
    columns and the two predictions are returned, so the planner prunes the
    model's intermediate columns.
    """
    cols = [c for c in df.columns if c not in (PREDICTION, PREDICTED)]
    staged = (df.withColumn("_text_missing", F.col(TEXT).isNull())
                .withColumn("_text_kept", F.col(TEXT))
                .withColumn(TEXT, F.coalesce(F.col(TEXT), F.lit(""))))
    scored = model.transform(staged)
    ok = ~F.col("_text_missing")
    out = [F.col("_text_kept").alias(TEXT) if c == TEXT else F.col(c) for c in cols]
    # Generated, not projected: a filter on the prediction would otherwise be
    # pushed below the projection with a copy of the whole model.
    predicted = F.struct(F.when(ok, F.col(PREDICTION)).alias(PREDICTION), F.when(ok, F.col(PREDICTED)).alias(PREDICTED))
    return scored.select(*out, F.inline(F.array(predicted)))


def score_with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Scores plus one probability column per fitted label, ``p_<label>`` in lower case.

    The slot reserved for unseen labels is dropped; it always holds zero
    because no training row carries an unseen label.
    """
    scored = model.transform(df)
    probs = vector_to_array(F.col(PROBABILITY))
    extra = [probs.getItem(i).alias(f"p_{lab.lower()}") for i, lab in enumerate(fitted_labels(model))]
    keep = [F.col(c) for c in df.columns]
    return scored.select(*keep, F.col(PREDICTION), F.col(PREDICTED), *extra)


def cross_predicted(rows: DataFrame, fold: str, settings: ForestSettings = DEFAULT_SETTINGS,
                    partitions: int | None = None) -> DataFrame:
    """Score each fold of cleaned rows by a model fitted on all the others.

    Where one fold holds all rows there is nothing to fit, and they stay without prediction.
    """
    folds = sorted(r[fold] for r in rows.select(fold).distinct().collect())
    if len(folds) < 2:
        return rows.withColumn(PREDICTION, F.lit(None).cast("double")).withColumn(PREDICTED, F.lit(None).cast("string"))
    scored = [score(fit_classifier(rows.where(F.col(fold) != k), settings, partitions), rows.where(F.col(fold) == k))
              for k in folds]
    return reduce(DataFrame.unionByName, scored)


# ---------------------------------------------------------------- persistence

def save_model(model: PipelineModel, path: str) -> None:
    """Persist every stage, replacing a model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing or unreadable path fails."""
    return PipelineModel.load(path)


def model_location(base: str, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> str:
    """Stable model folder for a labelled table and settings under ``base``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base.rstrip('/')}/models/priority-{settings.tag()}-{digest}"
