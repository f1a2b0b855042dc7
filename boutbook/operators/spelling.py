"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import PLACEHOLDER_NAME, normalize_text, has_profile
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.sources.scratch import materialize


def _generate_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Hash every variant of a string with one wildcard inserted or substituted for a character.

    Barring hash collisions, two strings share a key exactly when their edit distance is at most 1.
    A key combines the characters before the wildcard, indexed from the start, with those after it,
    indexed from the end. Both parts are cumulative XORs, so time and space are linear in the
    string's length.
    """
    digest_col = f"{text_col}_digest"
    # The trailing empty match represents the wildcard position after the last character.
    chars_expr = rf"posexplode(regexp_extract_all({text_col}, r'(?s).|\z', 0)) AS (place, letter)"
    running_window = (
        f"OVER (PARTITION BY {digest_col} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    full_window = f"OVER (PARTITION BY {digest_col})"
    char_hashes = df.selectExpr(digest_col, chars_expr).selectExpr(
        "*",
        "xxhash64(place, letter) AS from_start",
        f"IF(letter = '', 0, xxhash64(place - max(place) {full_window}, letter)) AS from_end",
    )
    substitution_key = f"bit_xor(from_start ^ from_end) {running_window} ^ bit_xor(from_end) {full_window} ^ from_start"
    keys_expr = "explode(array_distinct(array(instead, instead ^ from_end))) AS gap_key"
    return char_hashes.selectExpr("*", f"{substitution_key} AS instead").selectExpr(
        digest_col, keys_expr
    )


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct value pairs from two single-column DataFrames with edit ``distance`` 0 or 1.

    The blocking join produces only true matches and carries only their digests, so the cost scales
    with the size of the result.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left, right = (
        df.distinct().withColumn(f"{text_col}_digest", F.sha1(text_col))
        for df, text_col in ((left, left_col), (right, right_col))
    )
    candidates = _generate_blocking_keys(left, left_col).join(
        hint_shuffle_join(_generate_blocking_keys(right, right_col)), "gap_key"
    )
    pairs = skew_join(
        candidates.drop("gap_key").distinct(),
        hint_shuffle_join(left),
        f"{left_col}_digest",
    )
    pairs = skew_join(pairs, hint_shuffle_join(right), f"{right_col}_digest")
    # False positives from hash collisions exceed the threshold, so levenshtein returns -1.
    distance = F.levenshtein(left_col, right_col, threshold=1).alias("distance")
    return pairs.select(left_col, right_col, distance).filter("distance >= 0")


def find_alias_candidates(athlete: DataFrame) -> DataFrame:
    """Pair name-only athletes with athletes who have a profile and a name within one edit.

    Names are normalized first, and each distinct spelling is compared only once.
    """
    derived_cols = {"linked": has_profile(), "folded": normalize_text("name")}
    normalized = materialize(
        athlete.withColumns(derived_cols).select("id", "name", *derived_cols)
    )
    named_athletes = normalized.filter(
        ~F.col("folded").isin("", PLACEHOLDER_NAME.lower())
    )
    unlinked = named_athletes.filter("NOT linked").selectExpr(
        "id AS unlinked_id", "name AS unlinked_name", "folded AS unlinked_text"
    )
    profiles = named_athletes.filter("linked").selectExpr(
        "id AS profile_id", "name AS profile_name", "folded AS profile_text"
    )
    similar_names = join_within_one_edit(
        unlinked.select("unlinked_text"), profiles.select("profile_text")
    )
    candidates = materialize(
        skew_join(profiles, hint_shuffle_join(similar_names), "profile_text")
    )
    candidate_counts = candidates.groupBy("unlinked_text").agg(
        F.count("*").alias("candidates")
    )
    unlinked_with_counts = skew_join(
        unlinked, hint_shuffle_join(candidate_counts), "unlinked_text"
    )
    return skew_join(
        unlinked_with_counts, hint_shuffle_join(candidates), "unlinked_text"
    ).select(
        "unlinked_id",
        "profile_id",
        "unlinked_name",
        "profile_name",
        "distance",
        "candidates",
    )
