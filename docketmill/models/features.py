"""Case features that are available as of the filing date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.operators.slicing import ALL_CASES
from docketmill.operators.subjects import get_subject_lookup

SIDES = ("plaintiff", "defendant")
PARTY_COUNTS = tuple(f"{side}s" for side in SIDES)
PARTY_FLAGS = {
    f"{kind}_{side}": (kind, side)
    for kind in ("company", "government")
    for side in SIDES
}

_COMPANY_NAME = r"(?i)\b(inc|corp|co|ltd|llc|llp|lp|plc|company|corporation)\b"
_GOVERNMENT_NAME = r"(?i)\b(united states|(state|city|county|office|department|commissioner|secretary) of)\b"


def with_party_features(cases: DataFrame, parties: DataFrame) -> DataFrame:
    """Add the party count and the company and government flags for each side of a case."""
    role = F.lower("role")
    party_type = F.lower("party_type")
    case_parties = (
        parties.filter(role.isin(*SIDES))
        .groupBy("case_id", "party_id", role.alias("side"))
        .agg(
            *(
                F.bool_or(party_type == name).alias(name)
                for name in ("company", "government")
            )
        )
    )
    side_col = F.col("side")
    party_features = case_parties.groupBy("case_id").agg(
        *(F.count_if(side_col == side).alias(f"{side}s") for side in SIDES),
        *(
            F.bool_or(F.col(kind) & (side_col == side)).alias(name)
            for name, (kind, side) in PARTY_FLAGS.items()
        ),
    )
    defaults = dict.fromkeys(PARTY_COUNTS, 0) | dict.fromkeys(PARTY_FLAGS, False)
    return cases.join(party_features, "case_id", "left").fillna(defaults)


def subject() -> Column:
    """Return the nature-of-suit code, falling back to the cause of action for the many cases without one."""
    return F.coalesce(
        F.col("nature_of_suit_numeric").cast("string"),
        F.concat(F.lit("cause "), "cause"),
    )


def matchup() -> Column:
    """Infer the plaintiff and defendant types from the case name, such as ``person v. company``."""

    def classify_party(party_name: Column) -> Column:
        private_type = F.when(party_name.rlike(_COMPANY_NAME), "company").otherwise(
            "person"
        )
        return F.when(party_name.rlike(_GOVERNMENT_NAME), "government").otherwise(
            private_type
        )

    return F.concat_ws(
        " v. ",
        *(
            classify_party(F.substring_index("case_name", " v. ", index))
            for index in (1, -1)
        ),
    )


def with_label(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the outcome's ``win_bool`` as ``label``, its ``outcome_date``, and ``has_outcome``."""
    labels = outcomes.selectExpr(
        "case_id", "win_bool AS label", "outcome_date", "true AS has_outcome"
    )
    return cases.join(labels, "case_id", "left").fillna({"has_outcome": False})


def with_judge_history(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``label``, plus the count and win rate of the judge's other cases labelled before the filing date.

    Outcomes and filings are combined into one event timeline per judge and aggregated by day. Cumulative sums
    then give point-in-time values for all cases filed on a day, which avoids a case-to-case self-join.
    """
    labelled = with_label(cases, outcomes)
    has_dated_label = F.col("label").isNotNull() & F.col("outcome_date").isNotNull()
    events = F.array(
        F.struct(
            F.col("filing_date").alias("day"),
            F.lit(None).cast("boolean").alias("label"),
        ),
        F.when(has_dated_label, F.struct(F.col("outcome_date").alias("day"), "label")),
    )
    history_window = (
        Window.partitionBy("judge_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    judge_history = (
        labelled.select("judge_id", F.inline(events))
        .dropna(subset=["judge_id", "day"])
        .groupBy("judge_id", "day")
        .agg(F.count("label").alias("decided"), F.count_if("label").alias("won"))
        .select(
            "judge_id",
            F.col("day").alias("filing_date"),
            *(
                F.sum(name).over(history_window).alias(name)
                for name in ("decided", "won")
            ),
        )
    )
    # An outcome dated before its own filing is counted in the history. Subtract it to prevent label leakage.
    includes_self = F.coalesce(
        has_dated_label & (F.col("outcome_date") < F.col("filing_date")), F.lit(False)
    )
    prior_cases = F.col("decided") - includes_self.cast("int")
    prior_wins = F.col("won") - (includes_self & F.col("label")).cast("int")
    return (
        join_lookup(
            labelled, judge_history, ["judge_id", "filing_date"], "left", like=cases
        )
        .withColumns(
            {
                "judge_prior_cases": F.coalesce(prior_cases, F.lit(0)),
                "judge_prior_win_rate": F.try_divide(prior_wins, prior_cases),
            }
        )
        .drop("decided", "won")
    )


def win_features(
    cases: DataFrame,
    outcomes: DataFrame,
    parties: DataFrame,
    nos_codes: DataFrame,
    split_date: date,
) -> DataFrame:
    """Build the win prediction features: one row per dated case, with a train/test split at ``split_date``."""
    projected = cases.selectExpr(
        "case_id",
        "court_slug",
        "judge_id",
        "filing_date",
        "nature_of_suit_numeric AS nos",
    )
    with_chapter = join_lookup(
        projected, get_subject_lookup(nos_codes, "chapter"), "nos", "left"
    )
    dated_cases = ALL_CASES.dated(with_judge_history(with_chapter, outcomes))
    return with_party_features(dated_cases, parties).select(
        "case_id",
        "court_slug",
        "judge_id",
        "nos",
        "chapter",
        F.year("filing_date").alias("filing_year"),
        *PARTY_COUNTS,
        "company_plaintiff",
        "government_defendant",
        "judge_prior_cases",
        "judge_prior_win_rate",
        "label",
        F.when(F.col("filing_date") < split_date, "train")
        .otherwise("test")
        .alias("split"),
    )
