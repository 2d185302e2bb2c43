"""Classify customers with fitted forests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.axes import REGULAR, LoyaltyForm
from forecourt.errors import ModelError
from forecourt.functions.labels import CUTOFF, reaches_cutoff
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.features import build_axis_features
from forecourt.operators.forest import Forest
from forecourt.operators.reshape import explode_by_axis


def build_scoring_features(
    usage: DataFrame,
    forests: Sequence[Forest],
    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE,
) -> DataFrame:
    """Build the input features for ``forests``, using the loyalty form they were trained on."""
    loyalty_forms = {
        forest.loyalty_form for forest in forests if forest.axis == REGULAR
    }
    if len(loyalty_forms) > 1:
        raise ModelError(
            "the loyalty forests were trained on different forms of the ratio"
        )
    loyalty_form = loyalty_forms.pop() if loyalty_forms else LoyaltyForm.MEMBER
    return build_axis_features(
        usage, [forest.axis for forest in forests], rule, loyalty_form
    )


def score(
    usage: DataFrame,
    forests: Sequence[Forest],
    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Score the eligible rows, adding ``p_<axis>`` and ``is_<axis>`` for each forest.

    Both columns are null if the row is missing a feature for that axis.
    """
    axes = [forest.axis for forest in forests]
    return (
        build_scoring_features(usage, forests, rule)
        .withColumns(
            {forest.axis.probability_column: forest.probability() for forest in forests}
        )
        .withColumns(
            {a.label_column: reaches_cutoff(a.probability_column, cutoff) for a in axes}
        )
    )


def score_by_axis(
    usage: DataFrame, forests: Sequence[Forest], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``score`` in long format: ``probability`` and ``predicted`` per axis and usable row."""
    scores = explode_by_axis(
        score(usage, forests),
        [forest.axis for forest in forests],
        lambda a: {
            "probability": col(a.probability_column),
            "predicted": col(a.label_column),
        },
        keep,
    )
    return scores.filter(col("probability").isNotNull())
