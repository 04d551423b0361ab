"""End-to-end studies: each cleans once, stores the cleaned table, derives
its views from the stored table and writes every output under one folder.

Every output is published as a new version (``sources.store``); readers take
the newest complete version, so a rerun over the same input replaces each
output with identical content without deleting anything.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.ml import features, models
from venuelens.plans import business, cleaning, reports, statistics
from venuelens.plans.listings import cleaning_audit
from venuelens.sources.io import Source, read_first_available
from venuelens.sources.store import current_version, exists, publish, version_path


def write_output(df: DataFrame, path: str) -> str:
    """Publish ``df`` as a new version of the output at ``path``."""
    return publish(df, path)


def write_outputs(outputs: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, int]:
    """Write several small outputs concurrently and return their row counts.

    Each write is its own Spark job; running them from a few threads keeps
    every core busy while one job waits on its final stage.  The row count
    is observed while writing, so no output is read back to count it.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    def write(item):
        name, df = item
        seen = Observation(f"rows_{name}")
        write_output(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
        return name, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write, outputs.items()))


def _store(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_output(df, path))


def _audit_row(raw: DataFrame, profile: str) -> DataFrame:
    return cleaning_audit(raw).where(F.col("profile") == profile)


def eda_report_run(raw: DataFrame, out_dir: str) -> DataFrame:
    eda = _store(cleaning.clean_eda(raw), f"{out_dir}/clean_eda")
    medians = statistics.exploratory_medians(raw)
    write_outputs({
        "cleaning_audit": _audit_row(raw, "eda"),
        "service_kpis": reports.service_kpis(eda),
        "top_locations": reports.top_locations(eda),
        "box_plot_stats": statistics.box_panel(eda, "cost_by_online_order", "clean_cost",
                                               "online_order"),
        "rating_density_by_online_order": statistics.rating_density_by_online_order(eda, medians),
        "sample_plot_points": statistics.sample_plot_points(eda),
    }, out_dir)
    return eda


def segment_report_run(raw: DataFrame, out_dir: str) -> DataFrame:
    segment = _store(cleaning.clean_segment(raw), f"{out_dir}/clean_segment")
    write_outputs({
        "cleaning_audit": _audit_row(raw, "segment"),
        "tier_summary": reports.tier_summary(segment),
        "service_tier_pivot": reports.service_tier_pivot(segment),
        "tier_by_delivery": reports.tier_by_delivery(segment),
        "top_location_cost": reports.top_location_cost(segment),
        "correlation_matrix_segment": statistics.correlation_matrix_segment(segment),
        "box_plot_stats": statistics.box_panel(segment, "rating_by_service", "clean_rate",
                                               "listed_in_type"),
    }, out_dir)
    return segment


MARKET_VIEWS = {
    "delivery_penetration": reports.delivery_penetration,
    "top_formats": reports.top_formats,
    "business_model_mix": reports.business_model_mix,
    "density_vs_cost": reports.density_vs_cost,
    "top_cuisines": reports.top_cuisines,
    "top_brands": reports.top_brands,
    "ticket_by_model": reports.ticket_by_model,
}


def market_report_run(raw: DataFrame, out_dir: str) -> DataFrame:
    market = _store(cleaning.clean_market(raw), f"{out_dir}/clean_market")
    outputs = {name: view(market) for name, view in MARKET_VIEWS.items()}
    outputs["cleaning_audit"] = _audit_row(raw, "market")
    outputs["box_plot_stats"] = statistics.box_panel(market, "rating_by_complexity", "clean_rate",
                                                     "menu_complexity")
    write_outputs(outputs, out_dir)
    return market


def sql_analytics_run(table: DataFrame, out_dir: str) -> DataFrame:
    """Run the twenty business queries over a loaded listings table, store
    each result under its name and report the stored row counts."""
    spark = table.sparkSession
    counts = write_outputs({name: query(table) for name, query in business.BUSINESS_QUERIES.items()},
                           out_dir)
    return spark.createDataFrame(sorted(counts.items()), "query_name string, result_rows long")


def model_selection(strict: DataFrame, model_dir: str):
    """Fit the three candidates on the seeded split, save the leaderboard,
    the winner and its test rows; return (leaderboard, winner, test rows)."""
    spark = strict.sparkSession
    frame = features.model_frame(strict)
    split = features.split_train_test(frame).persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    board, best, _ = models.select_best(train, test)
    # One version folder per comparison: the winner first, the leaderboard
    # last, so a complete leaderboard marks a complete version.
    version = version_path(model_dir)
    if best is not None:
        best.write().save(f"{version}/best")
    board.write.mode("errorifexists").parquet(f"{version}/leaderboard")
    split.unpersist()
    return read_leaderboard(spark, model_dir), best, test


def selection_version(spark: SparkSession, model_dir: str) -> str | None:
    return current_version(spark, model_dir, "leaderboard/_SUCCESS")


def read_leaderboard(spark: SparkSession, model_dir: str) -> DataFrame:
    """The newest stored leaderboard, in candidate order."""
    version = selection_version(spark, model_dir)
    order = F.array_position(F.array(*[F.lit(n) for n in models.CANDIDATES]), F.col("model_name"))
    return spark.read.parquet(f"{version}/leaderboard").orderBy(order)


def load_selection(spark: SparkSession, model_dir: str) -> tuple[DataFrame, PipelineModel | None]:
    """The newest leaderboard and its winner (None when no model won)."""
    version = selection_version(spark, model_dir)
    board = read_leaderboard(spark, model_dir)
    if not exists(spark, f"{version}/best"):
        return board, None
    return board, PipelineModel.load(f"{version}/best")


def capstone_model_run(spark: SparkSession, sources: list[Source], out_dir: str) -> DataFrame:
    """The modelling study: strict cleaning, description, skewness, t-test,
    correlations, three-model comparison, winner saved with diagnostics."""
    raw = read_first_available(spark, sources)
    strict = _store(cleaning.clean_strict(raw), f"{out_dir}/clean_strict")
    if "votes" not in strict.columns:
        raise ValueError("the cleaned modelling table has no votes column")
    if strict.isEmpty():
        raise ValueError("the cleaned modelling table is empty; nothing to model")
    descriptive = {
        "describe_numeric": statistics.describe_strict(strict),
        "votes_skewness": statistics.votes_skewness(strict),
        "booking_rating_welch_test": statistics.booking_rating_welch_test(strict),
        "model_feature_correlations": statistics.model_feature_correlations(strict),
        "engagement_hubs": reports.engagement_hubs(strict),
        "cost_distribution": statistics.cost_distribution(strict),
    }
    # The descriptive outputs are small jobs; they run while the models fit.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(write_outputs, descriptive, out_dir)
        board, best, test = model_selection(strict, f"{out_dir}/model")
        pending.result()
    if best is not None:
        write_output(models.feature_importances(best, spark=spark), f"{out_dir}/feature_importances")
        resid = _store(models.residuals(best, test), f"{out_dir}/residual_diagnostics")
        write_output(statistics.residual_histogram(resid), f"{out_dir}/residual_histogram")
    return board


def dashboard_refresh(spark: SparkSession, sources: list[Source], out_dir: str) -> DataFrame:
    """Read the first available source, clean it with the dashboard profile
    and store it once; views read the stored table."""
    raw = read_first_available(spark, sources)
    return _store(cleaning.clean_dashboard(raw), f"{out_dir}/dashboard")
