"""Queries over the graph of bouts between named athletes."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.graph import rankings, reach, rivals
from boutbook.graph.bouts import find_bouts
from boutbook.graph.brackets import compute_placings, rebuild_brackets
from boutbook.graph.circuits import find_circuits
from boutbook.graph.elo import elo_by_year
from boutbook.sources.catalog import read_live_tables
from boutbook.sources.store import create_scratch_store


def _load_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_bouts(read_live_tables(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of athletes who have faced each other."""
    return rivals.compute_pair_records(_load_bouts(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average win rate of each athlete's opponents against all other athletes."""
    return rivals.compute_schedule_strength(_load_bouts(spark, data_dir))


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each head-to-head pair of athletes by their results against common opponents."""
    return rivals.compare_shared_opponents(_load_bouts(spark, data_dir))


def similar_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close peers or duplicate athletes by the Jaccard similarity of their opponent sets."""
    return rivals.similar_schedules(_load_bouts(spark, data_dir))


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bout graph's connected components; records are only comparable within one."""
    live = read_live_tables(spark, data_dir)
    return reach.connected_components(live.athlete, find_bouts(live))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest win paths from the athlete with the most wins to every reachable athlete."""
    return reach.find_win_chains(
        _load_bouts(spark, data_dir), create_scratch_store(spark, "chains")
    )


def athlete_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of athletes who mostly compete among themselves."""
    return find_circuits(_load_bouts(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PageRank-style score for each athlete over loser-to-winner edges."""
    return rankings.prestige(_load_bouts(spark, data_dir))


def paired_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one strength per athlete to the pairwise win/loss outcomes."""
    return rankings.strengths(_load_bouts(spark, data_dir))


def yearly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings by year; wins over stronger opponents count for more."""
    return elo_by_year(_load_bouts(spark, data_dir))


def rebuild_tournament_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each knockout match with its next match, the champion and the placings it decided."""
    return rebuild_brackets(read_live_tables(spark, data_dir))


def tournament_placings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's results and placing in each tournament."""
    live = read_live_tables(spark, data_dir)
    return compute_placings(rebuild_brackets(live), live.athlete)
