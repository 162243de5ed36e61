"""xG jobs over the loaded tables, each a function of (spark, feeds_root).

The modelled shots (one row per shot, a small fraction of the events) are written once per run to
the shared folder and read back, so the cross-validation fits iterate over a short lineage instead of
re-deriving shots from the event table on every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import evaluation as ev
from touchline.operators import model as md
from touchline.operators import shots as sh
from touchline.plans.ingest_job import pin_rows, shared_dir
from touchline.plans.loading import loaded_tables

K_FOLDS = 5


def _modelled(spark: SparkSession, root: str) -> DataFrame:
    _, lineups, events = loaded_tables(spark, root)
    return sh.modelled_shots(events, lineups)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return sh.shot_features(_modelled(spark, root))


def _materialized_features(spark: SparkSession, root: str) -> DataFrame:
    """The model matrix written to the shared folder and read back (lineage cut before fitting)."""
    path = shared_dir(spark, "touchline-shots")
    _features(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def _cross_validated(spark: SparkSession, feats: DataFrame, k: int) -> DataFrame:
    """Out-of-fold scores; the folds are assigned once and kept, as every fit reads them."""
    return md.out_of_fold_xg(feats, pin_rows(spark)(md.stratified_folds(feats, k)), k)


def select_shots(spark: SparkSession, root: str) -> DataFrame:
    """Non-penalty shots of periods 1-4 with a listed shooter and their raw model inputs."""
    _, lineups, events = loaded_tables(spark, root)
    return sh.select_shots(events, lineups)


def shot_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Distance and angle of each selected shot."""
    return sh.shot_geometry(select_shots(spark, root))


def shot_features(spark: SparkSession, root: str) -> DataFrame:
    """The model matrix: label and the seven features in model order."""
    return _features(spark, root)


def shot_totals(spark: SparkSession, root: str) -> DataFrame:
    """Modelled shots and goals."""
    return sh.shot_totals(_features(spark, root))


def shot_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Every shot event by the first reason it is not modelled (six rows)."""
    _, lineups, events = loaded_tables(spark, root)
    return sh.shot_exclusions(events, lineups)


def stratified_folds(spark: SparkSession, root: str, k: int = K_FOLDS, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """A shuffled, class-stratified fold per modelled shot."""
    return md.stratified_folds(_features(spark, root), k, seed)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven features z-scored over all modelled shots."""
    return md.standardize_features(_features(spark, root))


def provider_xg_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Log loss, Brier, ROC AUC and total of the vendor's xG on the modelled shots."""
    return ev.probability_metrics(_features(spark, root), "label", "provider_xg")


def player_finishing(spark: SparkSession, root: str) -> DataFrame:
    """Goals against vendor xG for every shooter name."""
    return sh.player_finishing(_features(spark, root))


def team_xg_by_match(spark: SparkSession, root: str) -> DataFrame:
    """Modelled shots, goals and vendor xG per loaded match and side."""
    matches, lineups, events = loaded_tables(spark, root)
    return sh.team_xg_by_match(matches, sh.modelled_shots(events, lineups))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Decile calibration of the vendor's xG with exact quantile edges."""
    return ev.calibration_table(_features(spark, root), "label", "provider_xg")


def calibration_table_approx(spark: SparkSession, root: str) -> DataFrame:
    """Decile calibration of the vendor's xG with approximate quantile edges."""
    return ev.calibration_table_approx(_features(spark, root), "label", "provider_xg")


def auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the vendor's xG from binned scores."""
    return ev.binned_auc(_features(spark, root), "label", "provider_xg")


def out_of_fold_xg(spark: SparkSession, root: str, k: int = K_FOLDS) -> DataFrame:
    """Every modelled shot scored by a model fitted on the other folds."""
    feats = _materialized_features(spark, root)
    return _cross_validated(spark, feats, k)


def xg_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Standardized coefficients of the model refitted on all modelled shots."""
    return md.xg_coefficients(spark, _materialized_features(spark, root))


def top_finishers(spark: SparkSession, root: str, k: int = K_FOLDS) -> DataFrame:
    """The eight names with five or more shots that beat the vendor's xG by the most."""
    feats = _materialized_features(spark, root)
    oof = _cross_validated(spark, feats, k)
    return sh.top_finishers(feats.join(oof.select("id", "our_xg"), "id"))


def xg_model_report(spark: SparkSession, root: str, out_dir: str | None = None, k: int = K_FOLDS) -> DataFrame:
    """The whole xG job: cross-validate the own model, compare it with the vendor's xG, write the
    out-of-fold scores, coefficients, top finishers and both calibration tables, and return one
    metrics row per model ('own', 'provider')."""
    out_dir = out_dir or shared_dir(spark, "touchline-xg")
    feats = _materialized_features(spark, root)
    oof = _cross_validated(spark, feats, k)
    oof.write.mode("overwrite").parquet(f"{out_dir}/out_of_fold_xg")
    scored = feats.join(spark.read.parquet(f"{out_dir}/out_of_fold_xg").select("id", "our_xg"), "id")
    md.xg_coefficients(spark, feats).write.mode("overwrite").parquet(f"{out_dir}/xg_coefficients")
    sh.top_finishers(scored).write.mode("overwrite").parquet(f"{out_dir}/top_finishers")
    ev.calibration_table(scored, "label", "our_xg").write.mode("overwrite").parquet(f"{out_dir}/calibration_own")
    ev.calibration_table(scored, "label", "provider_xg").write.mode("overwrite").parquet(
        f"{out_dir}/calibration_provider")
    own = ev.probability_metrics(scored, "label", "our_xg").select(F.lit("own").alias("model"), "*")
    vendor = ev.probability_metrics(feats, "label", "provider_xg").select(F.lit("provider").alias("model"), "*")
    return own.unionByName(vendor)


def xg_for_against(spark: SparkSession, root: str) -> DataFrame:
    """Modelled shots, goals and vendor xG for and against per team id and season."""
    matches, lineups, events = loaded_tables(spark, root)
    return sh.xg_for_against(matches, sh.modelled_shots(events, lineups))
