"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that store
tables, models or progress write below the folder named by the session's
``spark.checkpoint.dir`` (see ``venuelens.session.job_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.ml import backtest, features, models
from venuelens.operators.relational import content_tag
from venuelens.plans import business, cleaning, dashboard, fundamentals, history, market, measures, reports, reviews
from venuelens.plans import star, statistics, studies, venues
from venuelens.plans.listings import bayesian_scores as _bayesian_scores
from venuelens.plans.listings import cleaning_audit as _cleaning_audit
from venuelens.plans.listings import parse_listing_fields as _parse_listing_fields
from venuelens.session import job_dir
from venuelens.sources import csv_lines, ingest
from venuelens.sources.store import current_version, files_tag, publish, read_current
from venuelens.sources.io import Source, load_table, read_first_available
from venuelens.sources.tables import read_table, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def _dashboard_dir(spark, tables_dir):
    """Folder of the dashboard table of the present sources."""
    return job_dir(spark, tables_dir, "dashboard", *[files_tag(spark, s.path) for s in _sources(tables_dir)])


def _dash(spark, tables_dir):
    """The dashboard table as last refreshed; new listings are cleaned and stored first."""
    base = f"{_dashboard_dir(spark, tables_dir)}/dashboard"
    if current_version(spark, base) is None:
        return dashboard_refresh(spark, tables_dir)
    return read_current(spark, base)


def _faceted(spark, tables_dir):
    return dashboard.facet_filter(_dash(spark, tables_dir), dashboard.DEFAULT_FACETS)


def _sources(tables_dir: str) -> list[Source]:
    return [Source("table", table_path(tables_dir, "listings")),
            Source("lines", table_path(tables_dir, "listing_files"))]


# Cleaning profiles ----------------------------------------------------------

def clean_eda(spark, tables_dir):
    return cleaning.clean_eda(_raw(spark, tables_dir))


def clean_segment(spark, tables_dir):
    return cleaning.clean_segment(_raw(spark, tables_dir))


def clean_market(spark, tables_dir):
    return cleaning.clean_market(_raw(spark, tables_dir))


def clean_dashboard(spark, tables_dir):
    return cleaning.clean_dashboard(_raw(spark, tables_dir))


def clean_strict(spark, tables_dir):
    return cleaning.clean_strict(_raw(spark, tables_dir))


def clean_training(spark, tables_dir):
    return cleaning.clean_training(_raw(spark, tables_dir))


def parse_listing_fields(spark, tables_dir):
    return _parse_listing_fields(_raw(spark, tables_dir))


def dedup_listings(spark, tables_dir):
    return cleaning.dedup_listings(_raw(spark, tables_dir))


def bayesian_scores(spark, tables_dir):
    return _bayesian_scores(_raw(spark, tables_dir))


def cleaning_audit(spark, tables_dir):
    return _cleaning_audit(_raw(spark, tables_dir))


# Dashboard views and measures -----------------------------------------------

def overview_kpis(spark, tables_dir):
    return dashboard.overview_kpis(_faceted(spark, tables_dir))


def dashboard_facet_cube(spark, tables_dir):
    """Headline figures of every facet selection, ready to look up."""
    return dashboard.facet_cube(_dash(spark, tables_dir))


def overview_insights(spark, tables_dir):
    return dashboard.overview_insights(_faceted(spark, tables_dir))


def locality_hubs(spark, tables_dir):
    return dashboard.locality_hubs(_faceted(spark, tables_dir))


def cuisine_dynamics(spark, tables_dir):
    return dashboard.cuisine_dynamics(_faceted(spark, tables_dir))


def rating_reliability(spark, tables_dir):
    return dashboard.rating_reliability(_faceted(spark, tables_dir))


def pricing_economics(spark, tables_dir):
    return dashboard.pricing_economics(_faceted(spark, tables_dir))


def overview_top_localities(spark, tables_dir):
    return dashboard.top_localities(_faceted(spark, tables_dir))


def bayesian_rankings(spark, tables_dir):
    return dashboard.bayesian_rankings(_faceted(spark, tables_dir))


# The explorer's facets for this report: delivering, mid-range or premium,
# rated at least 3.5.
EXPLORER_FACETS = dashboard.Facets(online="Yes", tiers=("Mid-Range", "Premium"), min_rating=3.5)


def explore_listings(spark, tables_dir):
    job_dir(spark, tables_dir)
    return dashboard.explore_listings(_dash(spark, tables_dir), EXPLORER_FACETS)


def search_listings(spark, tables_dir):
    """Well-rated places for biryani at up to 800 for two, cheapest first."""
    return dashboard.search_listings(
        _dash(spark, tables_dir), contains={"Cuisines": "biryani"},
        between={"Rating": (3.5, None), "Cost": (None, 800)}, sort=[("Cost", True), ("Rating", False), ("Votes", False)])


def compare_restaurants(spark, tables_dir):
    rows = _faceted(spark, tables_dir)
    return dashboard.compare_restaurants(rows, dashboard.most_listed_names(rows, 4))


def bi_measures(spark, tables_dir):
    return measures.measures(_dash(spark, tables_dir))


def bi_measures_by_location(spark, tables_dir):
    return measures.measures(_dash(spark, tables_dir), by=["location"])


def export_filtered_listings(spark, tables_dir):
    path = job_dir(spark, tables_dir, "exports", "filtered_listings")
    written = dashboard.export_filtered_listings(_dash(spark, tables_dir), path)
    return dashboard.read_export(spark, written)


def facet_domains(spark, tables_dir):
    return dashboard.facet_domains(_dash(spark, tables_dir))


def scoring_form_domains(spark, tables_dir):
    return dashboard.form_domains(_dash(spark, tables_dir))


def rating_histogram(spark, tables_dir):
    return statistics.rating_histogram(_dash(spark, tables_dir))


def approx_cost_quantiles_by_location(spark, tables_dir):
    return statistics.approx_cost_quantiles_by_location(_dash(spark, tables_dir))


def approx_distinct_names_by_location(spark, tables_dir):
    return statistics.approx_distinct_names_by_location(_raw(spark, tables_dir))


def approx_bayesian_prior(spark, tables_dir):
    return statistics.approx_bayesian_prior(cleaning.dashboard_parsed(_raw(spark, tables_dir)))


# Fundamentals and sales -----------------------------------------------------

def score_summary(spark, tables_dir):
    return fundamentals.score_summary(read_table(spark, tables_dir, "assessment_scores"))


def grade_bands(spark, tables_dir):
    return fundamentals.grade_bands(read_table(spark, tables_dir, "assessment_scores"))


def grade_distribution(spark, tables_dir):
    return fundamentals.grade_distribution(read_table(spark, tables_dir, "assessment_scores"))


def scaled_scores(spark, tables_dir):
    return fundamentals.scaled_scores(read_table(spark, tables_dir, "assessment_scores"))


def candidate_imputation(spark, tables_dir):
    return fundamentals.candidate_imputation(read_table(spark, tables_dir, "candidates"))


def region_summary(spark, tables_dir):
    return fundamentals.region_summary(read_table(spark, tables_dir, "sales_records"))


def category_revenue(spark, tables_dir):
    return fundamentals.category_revenue(read_table(spark, tables_dir, "sales_records"))


def high_revenue_records(spark, tables_dir):
    return fundamentals.high_revenue_records(read_table(spark, tables_dir, "sales_records"))


# Sources and sinks ----------------------------------------------------------

def ingest_listing_files(spark, tables_dir):
    """Load every delivered file once into the listings store and return
    the accepted records of the files delivered here."""
    target = job_dir(spark, tables_dir, "ingest")
    lines = read_table(spark, tables_dir, "listing_files")
    ingest.ingest_lines(spark, lines, target)
    return ingest.loaded_listings(spark, target).join(
        lines.select("file_name").distinct(), "file_name", "left_semi")


def ingest_quality_report(spark, tables_dir):
    return csv_lines.ingest_quality_report(read_table(spark, tables_dir, "listing_files"))


def load_listings_table(spark, tables_dir):
    path = job_dir(spark, tables_dir, "tables", "listings")
    return load_table(_raw(spark, tables_dir), path)


def read_first_available_source(spark, tables_dir):
    return read_first_available(spark, _sources(tables_dir))


# Study reports --------------------------------------------------------------

def service_kpis(spark, tables_dir):
    return reports.service_kpis(clean_eda(spark, tables_dir))


def top_locations(spark, tables_dir):
    return reports.top_locations(clean_eda(spark, tables_dir))


def tier_summary(spark, tables_dir):
    return reports.tier_summary(clean_segment(spark, tables_dir))


def tier_by_delivery(spark, tables_dir):
    return reports.tier_by_delivery(clean_segment(spark, tables_dir))


def top_location_cost(spark, tables_dir):
    return reports.top_location_cost(clean_segment(spark, tables_dir))


def delivery_penetration(spark, tables_dir):
    return reports.delivery_penetration(clean_market(spark, tables_dir))


def top_formats(spark, tables_dir):
    return reports.top_formats(clean_market(spark, tables_dir))


def business_model_mix(spark, tables_dir):
    return reports.business_model_mix(clean_market(spark, tables_dir))


def density_vs_cost(spark, tables_dir):
    return reports.density_vs_cost(clean_market(spark, tables_dir))


def top_cuisines(spark, tables_dir):
    return reports.top_cuisines(clean_market(spark, tables_dir))


def top_brands(spark, tables_dir):
    return reports.top_brands(clean_market(spark, tables_dir))


def ticket_by_model(spark, tables_dir):
    return reports.ticket_by_model(clean_market(spark, tables_dir))


def engagement_hubs(spark, tables_dir):
    return reports.engagement_hubs(clean_strict(spark, tables_dir))


def service_tier_pivot(spark, tables_dir):
    return reports.service_tier_pivot(clean_segment(spark, tables_dir))


# Statistics -----------------------------------------------------------------

def describe_numeric(spark, tables_dir):
    return statistics.describe_strict(clean_strict(spark, tables_dir))


def votes_skewness(spark, tables_dir):
    return statistics.votes_skewness(clean_strict(spark, tables_dir))


def correlation_matrix_segment(spark, tables_dir):
    return statistics.correlation_matrix_segment(clean_segment(spark, tables_dir))


def model_feature_correlations(spark, tables_dir):
    return statistics.model_feature_correlations(clean_strict(spark, tables_dir))


def booking_rating_welch_test(spark, tables_dir):
    return statistics.booking_rating_welch_test(clean_strict(spark, tables_dir))


def box_plot_stats(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    return statistics.box_plot_stats(cleaning.clean_eda(raw), cleaning.clean_segment(raw),
                                     cleaning.clean_market(raw), cleaning.clean_dashboard(raw))


def rating_density_by_online_order(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    return statistics.rating_density_by_online_order(cleaning.clean_eda(raw),
                                                     statistics.exploratory_medians(raw))


def cost_distribution(spark, tables_dir):
    return statistics.cost_distribution(clean_strict(spark, tables_dir))


def sample_plot_points(spark, tables_dir):
    return statistics.sample_plot_points(clean_eda(spark, tables_dir))


# Vote model -----------------------------------------------------------------

def model_frame(spark, tables_dir):
    return features.model_frame(clean_strict(spark, tables_dir))


def split_train_test(spark, tables_dir):
    return features.split_train_test(model_frame(spark, tables_dir)).select("listing_id", "split")


def _split(spark, tables_dir):
    split = features.split_train_test(model_frame(spark, tables_dir))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def fit_ridge(spark, tables_dir):
    train, _ = _split(spark, tables_dir)
    train = models.prepare_training(train)
    model = models.fit_candidate("Ridge Regression", train)
    regressor = model.stages[-1]
    names = features.feature_names(model)
    rows = [(n, float(v)) for n, v in zip(names, regressor.coefficients.toArray().tolist())]
    rows.append(("(intercept)", float(regressor.intercept)))
    train.unpersist()
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _fit_and_score(spark, tables_dir, name):
    train, test = _split(spark, tables_dir)
    train = models.prepare_training(train)
    model = models.fit_candidate(name, train)
    scored = models.evaluate(name, model, test)
    rows = scored.collect()
    train.unpersist()
    return spark.createDataFrame(rows, "model_name string, test_rows long, r2 double, rmse double")


def fit_random_forest(spark, tables_dir):
    return _fit_and_score(spark, tables_dir, "Random Forest")


def fit_gradient_boosting(spark, tables_dir):
    return _fit_and_score(spark, tables_dir, "Gradient Boosting")


def _selection_dir(spark, tables_dir):
    """Where the comparison over the present listings is stored: other rows
    have another folder, so a saved winner never answers for them."""
    return job_dir(spark, tables_dir, "models", "selection",
                   content_tag(clean_strict(spark, tables_dir)))


def select_best_model(spark, tables_dir):
    board, _, _ = studies.model_selection(clean_strict(spark, tables_dir),
                                          _selection_dir(spark, tables_dir))
    return board


def _winner(spark, tables_dir):
    """The saved winner of the model comparison, fitted first if absent."""
    model_dir = _selection_dir(spark, tables_dir)
    if studies.selection_version(spark, model_dir) is None:
        studies.model_selection(clean_strict(spark, tables_dir), model_dir)
    return studies.load_selection(spark, model_dir)


def feature_importances(spark, tables_dir):
    _, best = _winner(spark, tables_dir)
    if best is None:
        return spark.createDataFrame([], "rank_no int, feature string, importance double")
    return models.feature_importances(best, spark=spark)


def residual_diagnostics(spark, tables_dir):
    _, best = _winner(spark, tables_dir)
    _, test = _split(spark, tables_dir)
    return models.residuals(best, test)


def residual_histogram(spark, tables_dir):
    return statistics.residual_histogram(residual_diagnostics(spark, tables_dir))


def _deployed_path(spark, tables_dir):
    return job_dir(spark, tables_dir, "models", "deployed_votes",
                   content_tag(clean_training(spark, tables_dir)))


def train_deployed_model(spark, tables_dir):
    """Fit the deployed forest on all training-profile rows, save it, and
    report its fit on those rows from the reloaded artifact."""
    rows = models.prepare_training(clean_training(spark, tables_dir))
    path = _deployed_path(spark, tables_dir)
    models.save_model(models.train_deployed(rows), path)
    reloaded = models.load_model(spark, path)
    metrics = models.regression_metrics(reloaded.transform(rows)).collect()
    rows.unpersist()
    return spark.createDataFrame(
        [(m["test_rows"], m["r2"], m["rmse"]) for m in metrics],
        "training_rows long, r2_train double, rmse_train double")


def _deployed_model(spark, tables_dir):
    path = _deployed_path(spark, tables_dir)
    try:
        return models.load_model(spark, path)
    except models.ModelArtifactMissing:
        train_deployed_model(spark, tables_dir)
        return models.load_model(spark, path)


def predict_votes(spark, tables_dir):
    return models.predict_votes(_deployed_model(spark, tables_dir), read_table(spark, tables_dir, "scoring_scenarios"))


def service_option_gains(spark, tables_dir):
    """Votes that each listing would gain by online ordering or table booking."""
    return models.service_option_gains(_deployed_model(spark, tables_dir), clean_training(spark, tables_dir))


def scenario_comparables(spark, tables_dir):
    return market.scenario_comparables(read_table(spark, tables_dir, "scoring_scenarios"), _raw(spark, tables_dir))


def backtest_vote_model(spark, tables_dir):
    """Error of the deployed model on each delivery after those it was fitted on."""
    return backtest.backtest_vote_model(_raw(spark, tables_dir), read_table(spark, tables_dir, "listing_dates"))


# Venues over time, their competitors and reviews ------------------------------

def _dated(spark, tables_dir):
    return history.dated_records(_raw(spark, tables_dir), read_table(spark, tables_dir, "listing_dates"))


def listing_history(spark, tables_dir):
    """Merge the delivered records into the stored history of listings."""
    return history.update_history(spark, job_dir(spark, tables_dir, "listing_history"), _dated(spark, tables_dir))


def listing_snapshots_by_venue(spark, tables_dir):
    return history.listing_snapshots_by_venue(_dated(spark, tables_dir))


def market_over_time(spark, tables_dir):
    return market.market_over_time(_raw(spark, tables_dir), read_table(spark, tables_dir, "listing_dates"))


def rating_drift_by_location(spark, tables_dir):
    """Rating change between the early and the late delivered files, each loaded once."""
    return market.rating_drift_by_location(ingest_listing_files(spark, tables_dir))


def resolve_venues(spark, tables_dir):
    return venues.resolve_venues(_raw(spark, tables_dir))


def load_star_schema(spark, tables_dir):
    return star.load_star_schema(_raw(spark, tables_dir), job_dir(spark, tables_dir, "star"))


def closest_competitors(spark, tables_dir):
    return venues.closest_competitors(_raw(spark, tables_dir))


def cuisine_gaps_by_location(spark, tables_dir):
    return venues.cuisine_gaps_by_location(_raw(spark, tables_dir))


def price_elasticity_by_cuisine(spark, tables_dir):
    return venues.price_elasticity_by_cuisine(_raw(spark, tables_dir))


def parse_reviews(spark, tables_dir):
    """Store the single reviews of all listings, and aside the lists that can't be read."""
    base = job_dir(spark, tables_dir, "reviews")
    publish(reviews.malformed_reviews(_raw(spark, tables_dir)), f"{base}/quarantine")
    return spark.read.parquet(publish(reviews.parse_reviews(_raw(spark, tables_dir)), f"{base}/reviews"))


def review_word_ratings(spark, tables_dir):
    return reviews.review_word_ratings(reviews.parse_reviews(_raw(spark, tables_dir)))


REVIEW_QUESTIONS = ["biryani delivery late", "Friendly staff, great coffee", "crowded weekend dinner"]


def search_reviews(spark, tables_dir, questions=REVIEW_QUESTIONS):
    """The reviews that answer each free-text question best."""
    return reviews.search_reviews(reviews.parse_reviews(_raw(spark, tables_dir)), questions)


# Business queries -----------------------------------------------------------

def _business(name):
    def job(spark, tables_dir):
        return business.BUSINESS_QUERIES[name](_raw(spark, tables_dir))
    job.__name__ = name
    job.__doc__ = business.BUSINESS_QUERIES[name].__doc__
    return job


total_records = _business("total_records")
unrated_outlets = _business("unrated_outlets")
online_order_share = _business("online_order_share")
table_booking_share = _business("table_booking_share")
outlets_by_location = _business("outlets_by_location")
cost_by_rest_type = _business("cost_by_rest_type")
rating_by_pricing_tier = _business("rating_by_pricing_tier")
cost_by_online_order = _business("cost_by_online_order")
priciest_locations = _business("priciest_locations")
cost_by_service_type = _business("cost_by_service_type")
most_voted = _business("most_voted")
market_leaders = _business("market_leaders")
votes_by_location = _business("votes_by_location")
best_cuisine_combos = _business("best_cuisine_combos")
booking_impact = _business("booking_impact")
churn_risk = _business("churn_risk")
top_voted_per_location = _business("top_voted_per_location")
running_votes = _business("running_votes")
chain_dominance = _business("chain_dominance")
executive_summary = _business("executive_summary")


# End-to-end studies ---------------------------------------------------------

def eda_report_run(spark, tables_dir):
    return studies.eda_report_run(_raw(spark, tables_dir), job_dir(spark, tables_dir, "eda_report"))


def segment_report_run(spark, tables_dir):
    return studies.segment_report_run(_raw(spark, tables_dir),
                                      job_dir(spark, tables_dir, "segment_report"))


def market_report_run(spark, tables_dir):
    return studies.market_report_run(_raw(spark, tables_dir),
                                     job_dir(spark, tables_dir, "market_report"))


def sql_analytics_run(spark, tables_dir):
    table = load_listings_table(spark, tables_dir)
    return studies.sql_analytics_run(table, job_dir(spark, tables_dir, "sql_analytics"))


def capstone_model_run(spark, tables_dir):
    return studies.capstone_model_run(spark, _sources(tables_dir),
                                      job_dir(spark, tables_dir, "capstone"))


def dashboard_refresh(spark, tables_dir):
    return studies.dashboard_refresh(spark, _sources(tables_dir),
                                     _dashboard_dir(spark, tables_dir))
