"""Machine learning and entity resolution queries over the live tables."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.graph.bouts import find_bouts
from boutbook.models import aliases, outcomes, styles, vocabulary
from boutbook.operators.spelling import find_alias_candidates
from boutbook.sources.catalog import read_live_tables, read_table


def predict_bout_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's win probability in recent bouts, training on earlier seasons."""
    return outcomes.predict_winners(find_bouts(read_live_tables(spark, data_dir)))


def predict_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a finish in recent matches, training on earlier seasons."""
    return outcomes.predict_finishes(read_table(spark, data_dir, "db_match"))


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five styles by the distribution of their winning finishes."""
    return styles.cluster_styles(read_live_tables(spark, data_dir))


def recommend_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three finishes per athlete that they haven't won with but similar athletes have."""
    return styles.recommend_finishes(read_live_tables(spark, data_dir))


def unlinked_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair name-only opponents with profiles whose names are within an edit distance of one."""
    return find_alias_candidates(read_table(spark, data_dir, "db_athlete"))


def resolve_athlete_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name-only opponents to athlete profiles and report the supporting evidence."""
    return aliases.resolve_aliases(read_live_tables(spark, data_dir))


def canonical_method_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each method string to a technique, a variation and a family."""
    return vocabulary.build_method_vocabulary(read_table(spark, data_dir, "db_match"))


def technique_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finishes by canonical technique, combining spellings and variations."""
    return vocabulary.count_techniques(canonical_method_names(spark, data_dir))
