"""Named performance reports on an extract."""

from pyspark.sql import DataFrame, SparkSession

from plantlake.models.dimensions import get_machine_workshops
from plantlake.models.star import build_star_schema
from plantlake.reports import changeovers, downtime, oee, output, scrap, sketches
from plantlake.runs import DEFAULT_RUN, Run


def oee_machine_week(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return weekly OEE per machine, with its three factors and the number of orders under target."""
    return oee.summarize_by_machine_and_week(
        build_star_schema(spark, data_dir, run).int_production_cadence
    )


def oee_rolling_week(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return daily and trailing 7-day OEE per workshop, for trend lines without gaps."""
    return oee.compute_rolling_oee_by_workshop(
        build_star_schema(spark, data_dir, run).int_production_cadence
    )


def downtime_pareto(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank each workshop's stop reasons by downtime minutes, with cumulative shares."""
    star = build_star_schema(spark, data_dir, run)
    return downtime.compute_pareto(
        star.stg_arrets, get_machine_workshops(star.stg_realisations)
    )


def machine_reliability(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return mean time between failures and mean time to repair per machine."""
    return downtime.compute_reliability(
        build_star_schema(spark, data_dir, run).stg_arrets
    )


def machine_daily_downtime(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return downtime per machine and day, counting overlaps once and splitting stops at midnight."""
    return downtime.compute_daily_downtime(
        build_star_schema(spark, data_dir, run).stg_arrets
    )


def scrap_top_reasons(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each product's top three scrap reasons by quantity."""
    star = build_star_schema(spark, data_dir, run)
    return scrap.get_top_reasons(star.stg_rebuts, star.stg_realisations)


def scrap_after_stop(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match each scrap entry to its order's preceding stop, to find stops that cause restart scrap."""
    star = build_star_schema(spark, data_dir, run)
    return scrap.with_last_stop(star.stg_rebuts, star.stg_arrets)


def plan_attainment_rollup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return plan attainment and scrap rate by month, workshop and machine."""
    return output.compute_plan_attainment(
        build_star_schema(spark, data_dir, run).stg_realisations
    )


def machine_day_scorecard(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return production, stop and scrap metrics per machine and day."""
    star = build_star_schema(spark, data_dir, run)
    return output.summarize_by_machine_and_day(
        star.stg_realisations, star.stg_arrets, star.stg_rebuts
    )


def changeover_matrix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return changeover minutes per product pair, to plan cheaper production sequences."""
    star = build_star_schema(spark, data_dir, run)
    return changeovers.summarize_by_product_pair(
        star.changeovers, star.stg_realisations
    )


def changeover_campaigns(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group orders into campaigns, to trace the impact of contamination or an incorrect setting."""
    return changeovers.find_campaigns(
        build_star_schema(spark, data_dir, run).changeovers
    )


def changeover_sequence_depth(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the root of each order's production sequence and the number of changeovers since it."""
    return changeovers.compute_sequence_depth(
        build_star_schema(spark, data_dir, run).changeovers
    )


def approx_stop_quantiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate stop duration quantiles per stop type and month, within 0.5% rank error."""
    return sketches.estimate_duration_quantiles(
        build_star_schema(spark, data_dir, run).stg_arrets
    )


def approx_active_orders(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate distinct orders and machines with stops per day, week and month, within 5%."""
    return sketches.estimate_distinct_per_period(
        build_star_schema(spark, data_dir, run).stg_arrets
    )


def approx_heavy_stop_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find the order codes, machines and reasons that account for about 1% or more of all stops."""
    stops = build_star_schema(spark, data_dir, run).stg_arrets
    return sketches.find_heavy_hitters(stops, ["code_of", "machine", "motif"])
