"""Row-anomaly queries: per-item features, labels, rule detectors, scores and their evaluation.

The evaluation queries accept any score column; registered here with the stand-in score
|unit_cost_z_by_item| (deterministic, so its results can be restated in SQL), while the
isolation forest supplies the real score in ``detect_row_anomalies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import evaluate as E
from starledger.operators.audit import class_profile as class_profile_of
from starledger.operators.features import FEATURE_COLUMNS, ID_COLUMNS, attach_labels as attach, build_features
from starledger.operators.forest import fit_isolation_forest, score_isolation_forest
from starledger.operators.joins import attach_scalars
from starledger.operators.stats import group_quantile
from starledger.plans.warehouse import Warehouse
from starledger.sources.extracts import work_folder, write_document, write_table, written_once

KEY_COLUMNS = ID_COLUMNS + ["quantity", "unit_cost"]
LABELLED_COLUMNS = ID_COLUMNS + [
    "quantity", "unit_cost", "transaction_amount", "unit_cost_z_by_item", "unit_cost_ratio_to_item", "defect_type",
]
PRICE = "CONTEXTUAL_PRICE"
QUANTITY = "CORRUPT_QUANTITY"


def is_class(*classes: str) -> Column:
    return F.col("defect_type").isin(*classes)


def labelled_features(wh: Warehouse) -> DataFrame:
    """Live inventory rows with all eleven features and their defect label (CLEAN if none).

    Written once: every detector and evaluation reads it several times.
    """
    return written_once(attach(build_features(wh.fct_inventory_cost), wh.labels), "labelled-features")


def labelled_measures(wh: Warehouse) -> DataFrame:
    """Live inventory rows with their own measures and defect label: all that the fixed rules need."""
    return attach(build_features(wh.fct_inventory_cost, ["quantity", "unit_cost", "transaction_amount"]), wh.labels)


def with_stand_in_score(rows: DataFrame) -> DataFrame:
    """Deterministic score used to exercise the evaluation operators: |unit-cost z by item|."""
    return rows.withColumn("score", F.abs(F.col("unit_cost_z_by_item")))


def item_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven numeric features per live inventory row, judged against the item's own history."""
    return build_features(Warehouse(spark, folder).fct_inventory_cost)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with their known defect label; unlabelled rows are CLEAN."""
    return labelled_features(Warehouse(spark, folder)).select(*LABELLED_COLUMNS)


def rule_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose quantity is absurd in absolute terms (above 1,000,000)."""
    rows = labelled_measures(Warehouse(spark, folder))
    return E.rule_absolute(rows).select(*ID_COLUMNS, "quantity", "defect_type")


def rule_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose unit cost is above the exact global 99.9th percentile."""
    rows = labelled_measures(Warehouse(spark, folder))
    return E.rule_percentile(rows).select(*KEY_COLUMNS, "threshold", "defect_type")


def approx_rule_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """The percentile price rule with an approximate global percentile (one sketch pass)."""
    rows = labelled_measures(Warehouse(spark, folder))
    return E.rule_percentile(rows, exact=False).select(*KEY_COLUMNS, "threshold", "defect_type")


def flag_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose score is at or above the 99.8% quantile of all scores."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.flag_contamination(rows, "score", 0.002).select(*KEY_COLUMNS, "score", "cut", "defect_type")


def _rule_flags(rows: DataFrame) -> DataFrame:
    cut = E.global_quantile(rows, "unit_cost", 0.999, out="_pct_cut")
    return attach_scalars(rows, cut).withColumn("_abs", F.col("quantity") > 1_000_000.0).withColumn(
        "_pct", F.col("unit_cost") > F.col("_pct_cut")
    )


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Both rule detectors scored against their defect class."""
    rows = _rule_flags(labelled_measures(Warehouse(spark, folder)))
    parts = [
        E.precision_recall_f1(rows, is_class(QUANTITY), F.col("_abs")).select(
            F.lit("rule_absolute").alias("detector"), F.lit(QUANTITY).alias("target"), "*"
        ),
        E.precision_recall_f1(rows, is_class(PRICE), F.col("_pct")).select(
            F.lit("rule_percentile").alias("detector"), F.lit(PRICE).alias("target"), "*"
        ),
    ]
    return parts[0].unionByName(parts[1])


def alert_budget(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k highest scores flagged and measured against contextual price defects."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.alert_budget(rows, "score", is_class(PRICE), k, tie_break=KEY_COLUMNS)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at every distinct score for planted value defects."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.pr_curve(rows, "score", is_class(PRICE, QUANTITY))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-sum average precision of the score for contextual price defects."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.average_precision(rows, "score", is_class(PRICE))


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The score threshold with the highest F1 for contextual price defects."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.best_f1_threshold(rows, "score", is_class(PRICE))


def detector_comparison(
    rows: DataFrame, score: str, k: int = 20, contamination: float = 0.002, flag: str | None = None, tally: DataFrame | None = None
) -> DataFrame:
    """Rules, the score flag, the alert budget and the best-F1 point against each defect class.

    The score levels that flag a row are found first; then one aggregate counts all
    (detector, target) combinations in a single pass. ``rows`` is read several times and
    should be a stored table. ``flag`` names its column with the score flag and ``tally`` is the
    stored score tally of contextual prices, where they are known already.
    """
    # one-row results are written first: Spark can't compile them all in one plan
    best = E.best_f1_threshold(rows, score, is_class(PRICE), tally).select(F.col("threshold").alias("_best_cut"))
    marked = _rule_flags(rows if flag else E.with_contamination_flag(rows, score, contamination, "_score"))
    marked = attach_scalars(marked, written_once(best, "best-threshold")).withColumn("_best", F.col(score) >= F.col("_best_cut"))
    budget = written_once(E.alert_budget(rows, score, is_class(PRICE), k, tie_break=KEY_COLUMNS), "alert-budget")
    score_flag = flag or "_score"
    combos = [
        ("rule_absolute", QUANTITY, "_abs", is_class(QUANTITY)),
        ("rule_absolute", PRICE, "_abs", is_class(PRICE)),
        ("rule_percentile", QUANTITY, "_pct", is_class(QUANTITY)),
        ("rule_percentile", PRICE, "_pct", is_class(PRICE)),
        ("score_flag", QUANTITY, score_flag, is_class(QUANTITY)),
        ("score_flag", PRICE, score_flag, is_class(PRICE)),
        ("score_flag", "BOTH", score_flag, is_class(QUANTITY, PRICE)),
        ("score_flag", "ANY", score_flag, F.col("defect_type") != "CLEAN"),
        ("best_f1", PRICE, "_best", is_class(PRICE)),
    ]
    aggs = []
    for i, (_, _, flag, truth) in enumerate(combos):
        p = F.coalesce(F.col(flag), F.lit(False))
        t = F.coalesce(truth, F.lit(False))
        aggs += [F.count_if(p & t).alias(f"tp{i}"), F.count_if(p & ~t).alias(f"fp{i}"), F.count_if(~p & t).alias(f"fn{i}")]
    counts = written_once(marked.agg(*aggs), "detector-counts")
    parts = [
        counts.select(
            F.lit(det).alias("detector"), F.lit(tgt).alias("target"),
            *E.prf(F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")),
        )
        for i, (det, tgt, _, _) in enumerate(combos)
    ]
    alerts = budget.select(F.lit("alert_budget").alias("detector"), F.lit(PRICE).alias("target"), *parts[0].columns[2:])
    parts.insert(len(parts) - 1, alerts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_detectors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One table of every detector against every defect class (stand-in score).

    The comparison is written as a table and as one JSON metrics document under ``target``.
    """
    target = target or work_folder(spark, "detector-comparison")
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    write_table(detector_comparison(rows, "score"), f"{target}/comparison")
    comparison = spark.read.parquet(f"{target}/comparison")
    write_document(comparison, f"{target}/metrics", "detectors")
    return comparison


def class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per defect class: rows and the mean, median and maximum item price ratio."""
    rows = labelled_features(Warehouse(spark, folder))
    med = group_quantile(rows, ["defect_type"], "unit_cost_ratio_to_item", 0.5, out="median_ratio", few_groups=True).select(
        "defect_type", "median_ratio"
    )
    return class_profile_of(rows, "defect_type", "unit_cost_ratio_to_item", med)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Scores in 89 equal bins over the global range, per defect class (stand-in score)."""
    rows = with_stand_in_score(labelled_features(Warehouse(spark, folder)))
    return E.score_histogram(rows, "score", "defect_type", 89)


def forest_scores(rows: DataFrame, n_trees: int = 300, max_samples: int = 4096, seed: int = 20260917) -> DataFrame:
    """Isolation-forest score for every row, fitted on the eleven features only."""
    model = fit_isolation_forest(rows, FEATURE_COLUMNS, n_trees, max_samples, seed)
    return score_isolation_forest(rows, model)


def isolation_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unsupervised isolation-forest score of every labelled feature row."""
    rows = labelled_features(Warehouse(spark, folder))
    scored = forest_scores(rows)
    return scored.select(*KEY_COLUMNS, "defect_type", "anomaly_score")
