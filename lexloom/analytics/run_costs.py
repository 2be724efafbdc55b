"""Historical run cost comparison across presets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.aggregates import exact_median
from lexloom.plans.reports import BYTES_PER_MB
from lexloom.storage import checkpoint


def cost_by_preset(stage_metrics: DataFrame) -> DataFrame:
    """Return run and stage counts, executor time, input size, median run time and the slowest run per model key.

    Duplicate rows are counted once. Stage retries produce distinct rows, so every attempt is counted.
    """
    runs = checkpoint(
        stage_metrics.distinct()
        .groupBy(expr("coalesce(model_key, 'unknown') AS model_key"), "run_tag")
        .agg(
            expr("count(*) AS n_stages"),
            expr("sum(coalesce(executor_run_time, 0)) AS executor_ms"),
            expr("sum(CAST(coalesce(bytes_read, 0) AS DECIMAL(20))) AS input_bytes"),
            expr("sum(coalesce(stage_duration, 0)) AS run_ms"),
        )
    )
    totals = runs.groupBy("model_key").agg(
        expr("count(*) AS n_runs"),
        expr("sum(n_stages) AS n_stages"),
        expr("sum(executor_ms) / 1000 AS executor_sec"),
        expr(f"CAST(sum(input_bytes) AS DOUBLE) / {BYTES_PER_MB} AS input_mb"),
        expr("min(struct(-run_ms, run_tag)).run_tag AS slowest_run"),
    )
    return totals.join(
        exact_median(runs, "model_key", "run_ms"), "model_key"
    ).selectExpr(
        "model_key",
        "n_runs",
        "n_stages",
        "executor_sec",
        "input_mb",
        "median / 1000 AS median_run_sec",
        "slowest_run",
    )
