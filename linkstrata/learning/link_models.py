"""Logistic regression models for predicting link survival and new links."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    rint,
)

from linkstrata.graph.two_hops import find_unlinked_two_hop_pairs
from linkstrata.operators.links import (
    LINK_KEY,
    PAGE_KEY,
    as_graph_edges,
    join_endpoints,
    count_links,
    resolve_links,
    reverse_links,
)
from linkstrata.operators.scoring import FEATURES, score_links
from linkstrata.operators.years import Years
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)

COUNT_FEATURES = ("paths", "flow", "citers", "choices")
CANDIDATE_FEATURES = (
    *(f"log_{name}" for name in COUNT_FEATURES),
    "links_back",
    "activity",
)


class LogisticModel(NamedTuple):
    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as a native expression over the feature columns."""
        margin = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], penalty: float = 1e-4
) -> LogisticModel | None:
    """Fit an L2-regularised logistic regression on ``label``.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights. Duplicate
    examples are first aggregated into one weighted row. Returns None unless both classes occur.
    """
    weighted_examples, has_both_labels = materialize_measuring(
        examples.groupBy("label", *feature_cols).count(),
        bool_or("label") & ~bool_and("label"),
    )
    if not has_both_labels:
        return None
    training_data = weighted_examples.select(
        col("label").cast("double"),
        "count",
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-10,
        maxIter=200,
    ).fit(training_data)
    release_materialized(weighted_examples)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def _add_next_snapshot_label(
    pairs: DataFrame, links: DataFrame, years: Years
) -> DataFrame:
    """Add ``label``: whether the pair is linked in the next snapshot."""
    next_links = years.moved_to_previous(links.select(*LINK_KEY)).withColumn(
        "label", lit(True)
    )
    return pairs.join(next_links, LINK_KEY, "left").fillna({"label": False})


def predict_link_survival(
    snapshots: DataFrame,
) -> tuple[LogisticModel | None, DataFrame]:
    """Train on the three similarity scores to predict which links survive to the next snapshot.

    Returns the model and the ``survival_probability`` of each link in the latest year.
    """
    years = Years(snapshots)
    links = materialize(as_graph_edges(score_links(snapshots), *FEATURES))
    scored_links = links.dropna(subset=list(FEATURES))
    is_latest_year = col("revision_year") == years.from_end()
    model = fit_logistic(
        _add_next_snapshot_label(scored_links.filter(~is_latest_year), links, years),
        FEATURES,
    )
    probability = model.probability() if model else lit(None).cast("double")
    predictions = scored_links.filter(is_latest_year).select(
        "src", "dst", probability.alias("survival_probability")
    )
    return model, predictions.dropna()


def _compute_edit_activity(snapshots: DataFrame) -> DataFrame:
    """Compute the smoothed fraction of years to date in which each page was edited.

    This helps predict new links because a page can only add links when it is edited.
    """
    running_window = Window.partitionBy("id").orderBy("revision_year")
    edited_years = count_if(F.year("revision_date") == col("revision_year")).over(
        running_window
    )
    edit_rate = (edited_years + 1) / (count("*").over(running_window) + 2)
    return snapshots.select(*PAGE_KEY, F.round(edit_rate, 1).alias("activity"))


def _build_candidate_features(snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Build point-in-time features for two-hop pairs, rounded so examples can be deduplicated."""
    src_features = count_links(links, "src", "choices").join(
        _compute_edit_activity(snapshots), PAGE_KEY
    )
    dst_features = count_links(links, "dst", "citers")
    return (
        join_endpoints(
            materialize(find_unlinked_two_hop_pairs(links)), src_features, dst_features
        )
        .join(reverse_links(links).withColumn("links_back", lit(1.0)), LINK_KEY, "left")
        .fillna({"links_back": 0.0})
        .withColumns(
            {f"log_{name}": rint(4 * log(name)) / 4 for name in COUNT_FEATURES}
        )
    )


def predict_new_links(snapshots: DataFrame) -> DataFrame:
    """Score the two-hop pairs of the second-latest year and label whether they became links.

    The model is trained on earlier years, so the latest year supplies only the held-out labels.
    """
    years = Years(snapshots)
    links = materialize(resolve_links(snapshots))
    year = col("revision_year")
    test_year = years.from_end(1)
    candidates = _build_candidate_features(snapshots, links.filter(year <= test_year))
    examples = _add_next_snapshot_label(candidates, links, years)
    model = fit_logistic(
        examples.filter(year < test_year), CANDIDATE_FEATURES, penalty=1e-6
    )
    score = model.probability() if model else lit(0.5)
    return examples.filter((year == test_year) & years.from_end(2).isNotNull()).select(
        "src", "dst", "paths", col("label").alias("became_link"), score.alias("score")
    )
