"""Sample training data within a character budget, regardless of corpus size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, map_from_arrays

from mixwell.functions.draws import uniform

# Per-row overhead added to the text length, so that the budget also limits the row count.
ROW_CHARACTERS = 200


def sample_texts(
    df: DataFrame, char_budget: int, max_labels: int, seed: int = 1
) -> DataFrame:
    """Return a sample of distinct, untruncated ``text`` values, stratified by ``label``.

    Each label gets an equal share of ``char_budget`` and at least one text. Only a label's last
    text can exceed its share. The ``ticket`` column holds each row's random sampling key.
    Duplicates get the same key, so they cannot displace other texts.
    """
    candidates_df = df.select("label", "text", uniform(seed, "text").alias("ticket"))
    row_cost = length("text") + ROW_CHARACTERS
    label_stats = (
        candidates_df.groupBy("label")
        .agg(F.sum(row_cost), F.min("ticket"))
        .take(max_labels + 1)
    )
    if len(label_stats) > max_labels:
        raise ValueError(f"the rows have more than {max_labels} different labels")
    if not label_stats:
        return candidates_df.limit(0)
    label_budget = char_budget / len(label_stats)
    thresholds = {
        label: max(label_budget / total, min_key)
        for label, total, min_key in label_stats
    }
    threshold = map_from_arrays(lit(list(thresholds)), lit(list(thresholds.values())))[
        col("label")
    ]
    preceding_cost = (
        F.sum(row_cost).over(Window.partitionBy("label").orderBy("ticket")) - row_cost
    )
    sampled_df = candidates_df.filter(col("ticket") <= threshold).distinct()
    return (
        sampled_df.withColumn("before", preceding_cost)
        .filter(col("before") < label_budget)
        .drop("before")
    )
