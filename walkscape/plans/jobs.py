"""Ready-to-run jobs: each reads the tables in one folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
(``buildings.parquet``, ``building_edits.parquet``, ``model_meta.parquet``,
``tree_nodes.parquet``), and applies the library's operators with their
default parameters.  The returned DataFrame is lazy; the caller decides how to
collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkscape.columns import ID
from walkscape.operators import clusters, coverage, describe, features, indices, selection, splits
from walkscape.sources import model_meta as meta_src
from walkscape.session import balance, fresh_output
from walkscape.sources.tables import (
    REQUIRED_BUILDING_COLUMNS, read_building_edits, read_buildings, read_model_meta, table_path,
)
from walkscape.sources.tables import scan_validated as scan_table
from walkscape.sources.tables import table_version

HOT_ZONE = "Baixa Central e Sé Nova"


def _b(spark: SparkSession, folder: str) -> DataFrame:
    return read_buildings(spark, folder)


def _meta(spark: SparkSession, folder: str, model: str = "decision_tree") -> meta_src.ModelMeta:
    return meta_src.load_model_meta(read_model_meta(spark, folder), model)


# --- coverage ---------------------------------------------------------------

def service_gaps(spark, folder):
    """Which services are out of walking reach for the most buildings and older residents."""
    return coverage.service_gaps(_b(spark, folder))


def access_flags(spark, folder):
    return coverage.access_flags(_b(spark, folder))


def coverage_all(spark, folder):
    return coverage.coverage_all(_b(spark, folder))


def coverage_summary(spark, folder):
    return coverage.coverage_summary(_b(spark, folder), "centro_saude")


def zone_service_gaps(spark, folder):
    return coverage.zone_service_gaps(_b(spark, folder))


def zone_gap_matrix(spark, folder):
    return coverage.zone_gap_matrix(_b(spark, folder))


def zone_gap_ranking(spark, folder):
    return coverage.zone_gap_ranking(_b(spark, folder), "centro_saude")


def service_diversity(spark, folder):
    return coverage.service_diversity(_b(spark, folder))


def priority_flags(spark, folder):
    return coverage.priority_flags(_b(spark, folder))


def priority_flags_approx(spark, folder):
    return coverage.priority_flags_approx(_b(spark, folder))


def priority_summary(spark, folder):
    return coverage.priority_summary(_b(spark, folder))


def priority_by_zone(spark, folder):
    return coverage.priority_by_zone(_b(spark, folder))


# --- selection --------------------------------------------------------------

def filter_zones(spark, folder):
    return selection.filter_zones(_b(spark, folder), [HOT_ZONE])


def distinct_values(spark, folder):
    return selection.distinct_values(_b(spark, folder))


def select_numeric(spark, folder):
    return selection.select_numeric(_b(spark, folder))


def lookup_buildings(spark, folder):
    """Records of the buildings named in the change feed, looked up by padded id text."""
    edits = read_building_edits(spark, folder)
    ids = edits.select(F.concat(F.lit(" "), F.col(ID).cast("string"), F.lit(" ")).alias("id_text"))
    return selection.lookup_buildings(_b(spark, folder), ids)


def scan_validated(spark, folder):
    """The building table with its required columns checked (fails listing the missing ones)."""
    return _b(spark, folder)


def project_labelled(spark, folder):
    """Record view of every zoned building under display labels."""
    return selection.project_labelled(_b(spark, folder))


def drop_incomplete(spark, folder):
    return selection.drop_incomplete(_b(spark, folder))


def sample_capped(spark, folder):
    return selection.sample_capped(_b(spark, folder), 6000, 42)


def normalise_labels(spark, folder):
    return selection.normalise_labels(_b(spark, folder), _meta(spark, folder))


def conform_schema(spark, folder):
    raw = scan_table(spark, table_path(folder, "buildings"), REQUIRED_BUILDING_COLUMNS, "buildings")
    return selection.conform_schema(raw, _meta(spark, folder))


def model_meta_parse(spark, folder):
    return meta_src.model_meta_parse(read_model_meta(spark, folder))


# --- features ---------------------------------------------------------------

def impute_zero(spark, folder):
    return features.impute_zero(_b(spark, folder))


def impute_median(spark, folder):
    return features.impute_median(_b(spark, folder))


def winsorise(spark, folder):
    return features.winsorise(_b(spark, folder))


def standardise(spark, folder):
    return features.standardise(_b(spark, folder))


def minmax_scale(spark, folder):
    return features.minmax_scale(_b(spark, folder))


def regression_features(spark, folder):
    return features.regression_features(_b(spark, folder), "explanation")


# --- descriptive statistics -------------------------------------------------

def dataset_summary(spark, folder):
    return describe.dataset_summary(_b(spark, folder))


def describe_numeric(spark, folder):
    return describe.describe_numeric(_b(spark, folder))


def describe_numeric_approx(spark, folder):
    return describe.describe_numeric_approx(_b(spark, folder))


def zone_mean(spark, folder):
    return describe.zone_mean(_b(spark, folder))


def histogram(spark, folder):
    return describe.histogram(_b(spark, folder))


def box_summary(spark, folder):
    return describe.box_summary(_b(spark, folder))


def correlation_matrix(spark, folder):
    return describe.correlation_matrix(_b(spark, folder))


# --- clusters ---------------------------------------------------------------

def cluster_summary(spark, folder):
    return clusters.cluster_summary(_b(spark, folder))


def cluster_sizes(spark, folder):
    return clusters.cluster_sizes(_b(spark, folder))


def cluster_profiles(spark, folder):
    return clusters.cluster_profiles(_b(spark, folder))


def cluster_profiles_z(spark, folder):
    return clusters.cluster_profiles_z(_b(spark, folder))


def zone_composition(spark, folder):
    return clusters.zone_composition(_b(spark, folder))


def cluster_crosstab(spark, folder):
    return clusters.cluster_crosstab(_b(spark, folder))


def cluster_agreement(spark, folder):
    return clusters.cluster_agreement(_b(spark, folder))


def pca_projection(spark, folder):
    return clusters.pca_projection(_b(spark, folder))


# --- indices and allocation -------------------------------------------------

def index_pca(spark, folder):
    return indices.index_pca(_b(spark, folder))


def index_equal(spark, folder):
    return indices.index_equal(_b(spark, folder))


def index_weighted(spark, folder):
    return indices.index_weighted(_b(spark, folder))


def index_log(spark, folder):
    return indices.index_log(_b(spark, folder))


def index_weights(spark, folder):
    return indices.index_weights(_b(spark, folder))


def index_zone_ranking(spark, folder):
    return indices.index_zone_ranking(_b(spark, folder))


def index_comparison(spark, folder):
    """Differences of the indices per building; their correlation matrix is written beside them."""
    b = _b(spark, folder)
    indices.index_correlations(b).write.parquet(fresh_output(spark, "index_correlations"))
    return indices.index_comparison(b)


def index_difference_histogram(spark, folder):
    """Whether the three indices agree, as a histogram of their differences."""
    return indices.index_difference_histogram(_b(spark, folder))


def index_report(spark, folder):
    return indices.index_report(_b(spark, folder))


def allocate_threshold(spark, folder):
    return indices.allocate_threshold(_b(spark, folder))


def allocate_rounded(spark, folder):
    return indices.allocate_rounded(_b(spark, folder))


# --- splits -----------------------------------------------------------------

def split_random(spark, folder):
    b = _b(spark, folder)
    return splits.split_random(b, 0.2, 42).select(ID, "split")



# --- stored tree models -----------------------------------------------------

def _models(spark, folder, *names):
    from walkscape.operators.stored_models import load_models
    from walkscape.sources.tables import read_tree_nodes

    return load_models(read_tree_nodes(spark, folder), list(names))


def score_saved_model(spark, folder):
    from walkscape.operators import stored_models

    ens = _models(spark, folder, "random_forest")["random_forest"]
    return stored_models.score_saved_model(_b(spark, folder), ens, _meta(spark, folder, "random_forest"))


def class_probabilities(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.class_probabilities(_b(spark, folder), _models(spark, folder, "random_forest")["random_forest"])


def decision_paths(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.decision_paths(_b(spark, folder), _models(spark, folder, "decision_tree")["decision_tree"])


def tree_rules(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.tree_rules(_b(spark, folder), _models(spark, folder, "decision_tree")["decision_tree"])


def feature_importance(spark, folder):
    from walkscape.operators import stored_models
    from walkscape.sources.tables import read_tree_nodes

    return stored_models.feature_importance(read_tree_nodes(spark, folder))


def surrogate_agreement(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.surrogate_agreement(_b(spark, folder), _models(spark, folder, "decision_tree", "random_forest"))


def classification_metrics(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.classification_metrics(_b(spark, folder), _models(spark, folder, "decision_tree", "random_forest"))


def perturbation_effects(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.perturbation_effects(_b(spark, folder), _models(spark, folder, "decision_tree")["decision_tree"])


def predict_residuals(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.predict_residuals(_b(spark, folder), _models(spark, folder, "boosted_agents")["boosted_agents"])


def normalise_predictions(spark, folder):
    from walkscape.operators import stored_models

    return stored_models.normalise_predictions(_b(spark, folder), _models(spark, folder, "boosted_agents")["boosted_agents"])


def regression_metrics(spark, folder):
    from walkscape.operators import stored_models

    pairs = predict_residuals(spark, folder)
    return stored_models.regression_metrics(pairs)


def tree_shap(spark, folder):
    from walkscape.operators import explain

    return explain.tree_shap(_b(spark, folder), _models(spark, folder, "boosted_agents")["boosted_agents"])


def shap_importance(spark, folder):
    from walkscape.operators import explain

    return explain.shap_importance(tree_shap(spark, folder))


def shap_summary(spark, folder):
    from walkscape.operators import explain

    return explain.shap_summary(tree_shap(spark, folder))


def lime_explanations(spark, folder):
    from walkscape.operators import explain

    return explain.lime_explanations(_b(spark, folder), _models(spark, folder, "decision_tree")["decision_tree"])


# --- ingest and the change feed ---------------------------------------------

def building_ingest(spark, folder):
    """Clean building table: one record per id, conflicting ids and bad coordinates quarantined."""
    from walkscape.sources.ingest import ingested_buildings

    return ingested_buildings(spark, folder)


def building_edits_merge(spark, folder):
    """Current building table after applying the change feed as an upsert."""
    from walkscape.sources.ingest import merged_buildings

    return merged_buildings(spark, folder)


def _stream_state(spark, folder, name):
    from walkscape.sources.ingest import folder_key
    from walkscape.streaming.edits import feed_version, stream_root

    feed, base = table_path(folder, "building_edits"), table_path(folder, "buildings")
    key = folder_key(folder, feed_version(spark, feed), table_version(spark, base))
    return f"{stream_root(spark)}/walkscape-streams/{name}-{key}"


def building_edits_stream(spark, folder):
    """Current building table maintained by the streaming edit consumer (resumes across runs)."""
    from walkscape.streaming.edits import run_edit_stream

    state = _stream_state(spark, folder, "building_edits")
    return run_edit_stream(spark, _b(spark, folder), table_path(folder, "building_edits"), state)


def service_gaps_live(spark, folder):
    """Service gap table over the streamed current building table."""
    from walkscape.streaming.edits import run_edit_stream

    state = _stream_state(spark, folder, "service_gaps_live")
    current = run_edit_stream(spark, _b(spark, folder), table_path(folder, "building_edits"), state)
    return coverage.service_gaps(current)


# --- spatial ----------------------------------------------------------------

def project_coordinates(spark, folder):
    from walkscape.operators import spatial

    return spatial.project_coordinates(_b(spark, folder))


def validate_coordinates(spark, folder):
    from walkscape.operators import spatial

    return spatial.validate_coordinates(_b(spark, folder))


def map_centre(spark, folder):
    from walkscape.operators import spatial

    return spatial.map_centre(_b(spark, folder))


def _graph(spark, folder):
    """Ingested records and their 45-nearest-neighbour graph, stored by tile."""
    from walkscape.operators import spatial
    from walkscape.sources.ingest import ingested_buildings

    clean = ingested_buildings(spark, folder)
    return clean, spatial.neighbour_graph(clean)


def knn_weights(spark, folder):
    return _graph(spark, folder)[1].edges()


def spatial_lag(spark, folder):
    from walkscape.operators import spatial

    clean, graph = _graph(spark, folder)
    return spatial.spatial_lag(clean, graph, "numero_servicos_proximos")


def moran_i(spark, folder):
    from walkscape.operators import spatial

    clean, graph = _graph(spark, folder)
    return spatial.moran_i(clean, graph, "numero_servicos_proximos")


def moran_quadrants(spark, folder):
    from walkscape.operators import spatial

    clean, graph = _graph(spark, folder)
    return spatial.moran_quadrants(clean, graph, "numero_servicos_proximos")


def moran_permutation(spark, folder):
    from walkscape.operators.permutation import moran_permutation_test

    clean, graph = _graph(spark, folder)
    r = moran_permutation_test(clean, graph, ["numero_servicos_proximos"])[0]
    return spark.createDataFrame([(r["variable"], r["moran_i"], r["p"])], "variable string, moran_i double, p double")


def moran_many(spark, folder):
    """Moran's I and permutation p of several variables sharing one neighbour graph."""
    from walkscape.operators import indices
    from walkscape.operators.permutation import moran_permutation_test

    clean, graph = _graph(spark, folder)
    scored = clean.withColumn("index_weighted", indices.weighted_index_column(clean))
    names = ["numero_servicos_proximos", "distancia_media_servicos", "pop_64_mais", "index_weighted"]
    res = moran_permutation_test(scored, graph, names)
    return spark.createDataFrame([(r["variable"], r["moran_i"], r["p"]) for r in res], "variable string, moran_i double, p double")


# --- footprints and maps ----------------------------------------------------

def clean_footprints(spark, folder):
    from walkscape.operators import footprints

    return footprints.clean_footprints(_b(spark, folder))


def footprint_geojson_export(spark, folder):
    """Write accepted footprints as GeoJSON lines; return (osm_id, feature) read back."""
    from walkscape.operators import footprints
    from walkscape.plans.exports import write_csv

    out = fresh_output(spark, "footprints_geojson")
    footprints.checked_features(_b(spark, folder)).write.parquet(out + "/table")
    checked = spark.read.parquet(out + "/table")
    written = checked.where("feature is not null").select(ID, "feature")
    footprints.write_geojson_lines(written, out + "/lines")
    write_csv(footprints.reject_counts(checked), out + "/rejects")
    return written


def choropleth_continuous(spark, folder):
    from walkscape.operators import footprints

    return footprints.choropleth_continuous(_b(spark, folder))


def choropleth_categorical(spark, folder):
    from walkscape.operators import footprints

    return footprints.choropleth_categorical(_b(spark, folder))


# --- training ---------------------------------------------------------------

def _model_path(spark, name):
    return fresh_output(spark, f"models/{name}")


def filter_trainable(spark, folder):
    from walkscape.operators import training

    return training.filter_trainable(_b(spark, folder), _meta(spark, folder)).select(ID, "label")


def split_stratified(spark, folder):
    from walkscape.operators import training

    b = _b(spark, folder)
    rows = training.filter_trainable(b, _meta(spark, folder))
    key = list(b.columns) + ["label"]
    return splits.split_stratified(rows, "label", 0.25, 42, key_columns=key).select(ID, "label", "split")


def _fit_classifier(spark, folder, kind, name):
    from walkscape.operators import training
    from walkscape.sources.tables import read_model_meta

    # Classifier features and target come from the decision tree's metadata document.
    meta = meta_src.load_model_meta(read_model_meta(spark, folder), "decision_tree")
    trained, scored = training.fit_classifier(_b(spark, folder), meta, kind)
    path = _model_path(spark, name)
    training.save_model(trained.model, path)
    training.remember_model(spark, _model_data(spark, folder, kind), path)
    return trained, scored


def _model_data(spark, folder, kind):
    form = {"forest": "dealt forest"}.get(kind, kind)  # forests saved by MLlib have another form
    return f"{form} {table_version(spark, table_path(folder, 'buildings'), table_path(folder, 'model_meta'))}"


def fit_tree(spark, folder):
    return _fit_classifier(spark, folder, "tree", "fit_tree")[1]


def fit_forest(spark, folder):
    return _fit_classifier(spark, folder, "forest", "fit_forest")[1]


def score_classifier(spark, folder):
    """Every building row scored by the trained forest, with readable profile names.

    The forest is trained only if none is saved for the present tables.
    """
    from walkscape.operators import training
    from walkscape.operators.forest import Forest
    from walkscape.operators.selection import readable_name

    b, meta = _b(spark, folder), _meta(spark, folder, "decision_tree")
    saved = training.known_model(spark, _model_data(spark, folder, "forest"))
    if saved is None:
        trained, _ = _fit_classifier(spark, folder, "forest", "fit_forest")
    else:
        names = training.resolve_features(b, meta)
        trained = training.TrainedClassifier(Forest.load(spark, saved, [f"_x_{f}" for f in names]), names, b)
    scored = trained.score(balance(b.select(ID, *trained.features)))
    return scored.select(
        ID, F.col("_predicted_label").alias("prediction"),
        readable_name(F.col("_predicted_label"), meta).alias("class_name"), "confidence",
    )


def fit_boosted(spark, folder):
    from walkscape.operators import training

    model, scored = training.fit_boosted(_b(spark, folder))
    model.write().overwrite().save(_model_path(spark, "fit_boosted"))
    return scored.select(ID, "split", "agents", "prediction")


# --- exports and workflows --------------------------------------------------

def record_export(spark, folder):
    """Write the record view of all zoned buildings as CSV; returns it as read back."""
    from walkscape.plans import exports

    return exports.write_csv(project_labelled(spark, folder), fresh_output(spark, "record_export"))


def cluster_export(spark, folder):
    from walkscape.plans import exports

    return exports.write_csv(exports.cluster_records(_b(spark, folder)), fresh_output(spark, "cluster_export"))


def index_export(spark, folder):
    from walkscape.plans import exports

    return exports.write_csv(exports.index_records(_b(spark, folder)), fresh_output(spark, "index_export"))


def coverage_export(spark, folder):
    from walkscape.plans import exports

    return exports.write_csv(exports.coverage_records(_b(spark, folder)), fresh_output(spark, "coverage_export"))


def classifier_export(spark, folder):
    from walkscape.plans import exports

    ens = _models(spark, folder, "decision_tree")["decision_tree"]
    records = exports.classifier_records(_b(spark, folder), ens, _meta(spark, folder, "decision_tree"))
    return exports.write_csv(records, fresh_output(spark, "classifier_export"))


def regression_export(spark, folder):
    from walkscape.plans import exports

    records, _, model = exports.regression_records(_b(spark, folder))
    path = fresh_output(spark, "regression_export")
    model.write().overwrite().save(path + "/model")
    return exports.write_csv(records, path + "/records")


def diagnostics_export(spark, folder):
    """Run the spatial diagnostics on the ingested records; write the table and the summary."""
    from walkscape.plans import exports
    from walkscape.plans.diagnostics import run_diagnostics
    from walkscape.sources.ingest import ingested_buildings

    result = run_diagnostics(ingested_buildings(spark, folder))
    path = fresh_output(spark, "diagnostics_export")
    exports.write_csv(result.summary, path + "/summary")
    return exports.write_csv(result.table, path + "/records")


def zone_dashboard(spark, folder):
    from walkscape.plans import exports

    return exports.zone_dashboard(_b(spark, folder))
