"""Reports over the live tables."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.operators.extraction import extract_roster_entries
from boutbook.plans import derived
from boutbook.reports import careers, charts, competitions, records, submissions
from boutbook.sources.catalog import read_live_tables, read_table
from boutbook.sources.store import create_scratch_store


def athlete_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute win and finish counts and percentages for every athlete with a profile page."""
    return records.athlete_records(read_live_tables(spark, data_dir), strict)


def records_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per athlete for the chart of win rate against finish rate."""
    return charts.build_chart_points(read_live_tables(spark, data_dir))


def records_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the chart points into cells of five by five percentage points."""
    return charts.build_density_grid(records_chart_data(spark, data_dir))


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of the chart points, stratified by win rate."""
    return charts.stratified_sample(records_chart_data(spark, data_dir))


def wins_vs_finishes_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of finish rate on win rate for each season."""
    return charts.fit_seasonal_trend(read_live_tables(spark, data_dir))


def approx_record_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles by debut year as a benchmark for athlete records."""
    return charts.estimate_record_quantiles(read_live_tables(spark, data_dir))


def submission_specialists(
    spark: SparkSession,
    data_dir: str,
    method: str = submissions.DEFAULT_METHOD,
    strict: bool = False,
) -> DataFrame:
    """Return experienced athletes who win by ``method``, with its share of their wins."""
    return submissions.specialists(read_live_tables(spark, data_dir), method, strict)


def specialists_every_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the specialists for all methods so a lookup reads only the requested method."""
    store = create_scratch_store(spark, "specialists")
    return derived.publish_specialists(read_live_tables(spark, data_dir), store)


def submission_frequency(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the occurrences of each common finish, ordered by name."""
    return submissions.finish_frequency(read_table(spark, data_dir, "db_match"), strict)


def submission_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the menu options for common finishes."""
    return submissions.build_finish_menu(submission_frequency(spark, data_dir))


def submission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's yearly share of finishes and its year-over-year change."""
    return submissions.compute_finish_trends(read_table(spark, data_dir, "db_match"))


def signature_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finish each athlete most often wins with, and the one they most often lose to."""
    return submissions.get_top_finishes_per_athlete(read_live_tables(spark, data_dir))


def finish_wins_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins by a known finish per athlete, including those without a profile page."""
    return submissions.count_finish_wins(read_live_tables(spark, data_dir))


def method_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each method string and flag those that may be misclassified as finishes."""
    return submissions.classify_methods(read_table(spark, data_dir, "db_match"))


def match_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join performances to athletes and matches, write them partitioned by year, and read them back."""
    store = create_scratch_store(spark, "history")
    return derived.publish_match_history(read_live_tables(spark, data_dir), store)


def career_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's record per season, with running totals and gaps between seasons."""
    return careers.compute_career_seasons(read_live_tables(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's longest and current win streaks."""
    return careers.compute_win_streaks(read_live_tables(spark, data_dir))


def weight_class_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes for each weight class and year."""
    return careers.rank_weight_class_leaders(read_live_tables(spark, data_dir))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win and finish rates for each team on the roster."""
    roster = extract_roster_entries(read_table(spark, data_dir, "roster_pages"))
    return records.aggregate_team_records(roster, read_live_tables(spark, data_dir))


def finish_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finish rates for every combination of dashboard filters."""
    return competitions.compute_finish_rates(read_table(spark, data_dir, "db_match"))


def score_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the score margins of matches decided on points, by competition and year."""
    return competitions.compute_points_margins(read_table(spark, data_dir, "db_match"))


def approx_athletes_per_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct athletes per competition."""
    return competitions.estimate_distinct_athletes(read_live_tables(spark, data_dir))
