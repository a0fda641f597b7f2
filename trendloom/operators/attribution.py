"""SHAP values for linear models over hashed tags (Lundberg and Lee, 2017), in log-odds.

Feature j contributes ``weights[j] * (x[j] - means[j])``. A tag occurrence activates one hash slot, so
each feature has only two possible contributions, and summaries can be computed from counts alone.

Rows carry their model in the columns ``intercept``, ``weights``, ``idf``, ``means`` and
``base_value``. These are literals for a saved model, or come from a join for per-batch models.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal, sigmoid
from trendloom.functions.tags import lower_case, or_placeholder
from trendloom.operators.features import (
    hash_occurrences,
    count_rows_by_slot,
    with_slot,
    with_slots,
)
from trendloom.operators.logistic import LinearModel
from trendloom.operators.ranking import with_row_number

FEATURE_PREFIX = "feature_"


def with_margin(tags: DataFrame) -> DataFrame:
    """Add each occurrence's model ``margin`` and ``phi``, the contribution of its active slot."""
    slot = F.col("slot")
    value = F.col("idf")[slot]
    margin = F.col("intercept") + F.col("weights")[slot] * value
    return tags.withColumns({"margin": margin, "phi": _compute_contribution(value)})


def attribution_vectors(records: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each occurrence's full ``phi`` vector, using the mean of the input as the baseline."""
    tags = hash_occurrences(records, model.slots)
    counts = count_rows_by_slot(tags, model.slots)
    model = replace(model, means=model.idf * counts / max(counts.sum(), 1))
    phi_absent = nested_literal(
        (model.weights * (0 - model.means)).tolist(), "ARRAY<DOUBLE>"
    )
    slot = F.col("slot")
    phi = F.concat(
        F.slice(phi_absent, 1, slot),
        F.array("phi"),
        F.slice(phi_absent, slot + 2, model.slots),
    )
    scored = with_margin(tags.withColumns(model.columns()))
    return scored.select("seq", "pos", "slot", "base_value", "margin", phi.alias("phi"))


def attribution_summary(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each model's features by mean absolute contribution, for a SHAP summary plot.

    The ``examples`` column holds the per-slot counts of the occurrences being explained.
    """
    n_present = F.col("present")
    n_absent = F.col("total") - F.col("present")
    phi_present = _compute_contribution(F.col("idf")[F.col("slot")])
    phi_absent = _compute_contribution(F.lit(0.0))
    observed_phis = F.when(n_present > 0, phi_present), F.when(n_absent > 0, phi_absent)

    def weighted_mean(when_present: Column, when_absent: Column) -> Column:
        return (n_present * when_present + n_absent * when_absent) / F.col("total")

    statistics = {
        "mean_phi": weighted_mean(phi_present, phi_absent),
        "min_phi": F.least(*observed_phis),
        "max_phi": F.greatest(*observed_phis),
        "mean_abs_phi": weighted_mean(F.abs(phi_present), F.abs(phi_absent)),
    }
    total = F.aggregate(
        "examples", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    features = (
        models.withColumn("total", total)
        .filter(F.col("total") > 0)
        .select("*", F.posexplode("examples").alias("slot", "present"))
        .withColumns({"feature": F.concat(F.lit(FEATURE_PREFIX), "slot"), **statistics})
    )
    ranked = with_row_number(features, [F.desc("mean_abs_phi"), "slot"], by)
    return ranked.select(*by, "slot", "feature", "place", *statistics)


def feature_importance(records: DataFrame, model: LinearModel) -> DataFrame:
    """Compute :func:`attribution_summary` for a saved model over all tag occurrences in the records."""
    counts = hash_occurrences(records, model.slots).groupBy("slot").count()
    counts_by_slot = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("counts")
    )
    examples = F.transform(
        F.sequence(F.lit(0), F.lit(model.slots - 1)),
        lambda slot: F.coalesce(F.try_element_at("counts", slot), F.lit(0)),
    )
    return attribution_summary(
        counts_by_slot.withColumns({"examples": examples, **model.columns()})
    )


def first_tag_slots(batches: DataFrame, by: Sequence[str], num_slots: int) -> DataFrame:
    """Return the ``seq`` and ``slot`` of the first tag occurrence in each batch."""
    first_tag = F.slice(F.array_compact(F.min_by("hashtags", "seq")), 1, 1)
    first_records = batches.groupBy(*by).agg(
        F.min("seq").alias("seq"), first_tag.alias("hashtags")
    )
    return hash_occurrences(first_records, num_slots).select(*by, "seq", "slot")


def compute_force_plot_steps(tags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accumulate contributions from the base value to the margin, largest first, for a force plot.

    ``by`` identifies a single occurrence. The result has one row per occurrence and feature.
    """
    slot = F.col("slot")
    value = F.when(slot == F.col("own_slot"), F.col("idf")[slot]).otherwise(0.0)
    window = Window.partitionBy(*by).orderBy(F.desc("size"), "slot")
    cumulative_phi = F.sum("phi").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        tags.withColumnRenamed("slot", "own_slot")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("idf") - 1)))
        .withColumns({"feature_value": value, "phi": _compute_contribution(value)})
        .withColumn("size", F.abs("phi"))
        .select(
            *by,
            "slot",
            "seq",
            F.row_number().over(window).alias("step_no"),
            "feature_value",
            "phi",
            (F.col("base_value") + cumulative_phi).alias("running_value"),
            "base_value",
        )
    )


def score_records_by_top_hashtag(records: DataFrame, model: LinearModel) -> DataFrame:
    """Score each record by its highest-margin hashtag, breaking ties by earliest position.

    Avoids a shuffle by keeping the tag that has the row's maximum margin when no preceding tag does.
    """
    margins = nested_literal(
        (model.intercept + model.weights * model.idf).tolist(), "ARRAY<DOUBLE>"
    )

    def with_max_margin(df: DataFrame, tags: Column, output_col: str) -> DataFrame:
        max_margin = F.array_max(F.transform("slots", lambda slot: margins[slot]))
        return with_slots(df, F.transform(tags, lower_case), model.slots).withColumn(
            output_col, max_margin
        )

    tags = F.array_distinct(F.array_compact(or_placeholder(F.col("hashtags"))))
    df = with_max_margin(
        records.select("seq", "video_id", tags.alias("tags")), F.col("tags"), "margin"
    )
    df = df.select("*", F.posexplode_outer("tags").alias("pos", "hashtag"))
    df = with_slot(df.withColumn("token", lower_case(F.col("hashtag"))), model.slots)
    top_tags = df.filter(margins[F.col("slot")] == F.col("margin"))
    return (
        with_max_margin(top_tags, F.slice("tags", 1, F.col("pos")), "before")
        .filter("NOT before <=> margin")
        .select("seq", "video_id", "hashtag", "slot", "margin")
        .withColumn("probability", sigmoid(F.col("margin")))
    )


def get_top_contributions(
    df: DataFrame, model: LinearModel, extra_names: Sequence[str] = (), k: int = 3
) -> DataFrame:
    """Return each row's top ``k`` features by absolute contribution, for any ``features`` vectors.

    ``extra_names`` names the features that follow the hashed slots. Requires no shuffle.
    """
    feature_names = [
        *(f"{FEATURE_PREFIX}{slot}" for slot in range(model.slots)),
        *extra_names,
    ]
    model_cols = model.columns()

    def build_contribution(value: Column, index: Column) -> Column:
        phi = model_cols["weights"][index] * (value - model_cols["means"][index])
        fields = {
            "rank": -F.abs(phi),
            "index": index,
            "feature_value": value,
            "phi": phi,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    top_features = F.slice(
        F.sort_array(
            F.transform(vector_to_array(F.col("features")), build_contribution)
        ),
        1,
        k,
    )
    return (
        df.withColumn("margin", model.margin(F.col("features")))
        .select("*", F.posexplode_outer(top_features).alias("pos", "entry"))
        .select(
            *(name for name in df.columns if name != "features"),
            (F.col("pos") + 1).alias("place"),
            nested_literal(feature_names, "ARRAY<STRING>")[F.col("entry.index")].alias(
                "feature"
            ),
            "entry.feature_value",
            "entry.phi",
            model_cols["base_value"].alias("base_value"),
            "margin",
        )
    )


def _compute_contribution(value: Column) -> Column:
    slot = F.col("slot")
    return F.col("weights")[slot] * (value - F.col("means")[slot])
