"""Draft case notes generated from case files. They are for an investigator to edit and drive no decisions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_overlap,
    col,
    concat_ws,
    expr,
    lit,
    when,
)

from ledgerwatch.functions.verdicts import STR, STR_REVIEW, SUSPICIOUS


class Typology(NamedTuple):
    """A financial crime pattern: its indicating reasons and model features, interpretation and recommended action."""

    reasons: tuple[str, ...]
    features: tuple[str, ...]
    reading: str
    action: str


# In order of urgency.
TYPOLOGIES = (
    Typology(
        ("sanctions_hit",),
        (),
        "A party is on the list of sanctioned or politically exposed entities.",
        "Hold further payments between the parties and confirm the list match.",
    ),
    Typology(
        ("structuring_suspected", "high_velocity"),
        ("velocity_10m",),
        "The pace of payments may mean that a larger sum was split up or is being dispersed.",
        "Add up the payer's payments of the last 30 days by beneficiary, and look at linked accounts.",
    ),
    Typology(
        ("reversal_loop",),
        ("reversal_count",),
        "The payer's record of reversals may point to layering.",
        "Match each reversal to its original payment and ask why it was undone.",
    ),
    Typology(
        ("ip_reputation",),
        (),
        "The payment came from an address with a bad reputation.",
        "Compare the device and address with those that the payer normally uses.",
    ),
    Typology(
        ("dormant_account_spike",),
        (),
        "A long-idle account has become active, as happens when one is taken over.",
        "Reach the customer through a known channel to confirm that they use the account.",
    ),
    Typology(
        ("non_kyc_high_amount",),
        ("is_kyc",),
        "The state of the payer's identity check weighs on this case.",
        "Complete or refresh the identity check before further large payments.",
    ),
    Typology(
        ("high_absolute_value",),
        ("amount", "log_amount", "is_round_1000"),
        "The amount stands out.",
        "Ask for documents on the source of the funds and the purpose of the payment.",
    ),
    Typology(
        ("rtgs_unusual_small_amount",),
        ("ps_neft", "ps_rtgs", "ps_upi"),
        "The choice of payment rail stands out.",
        "Look at the payer's earlier use of this rail and this beneficiary.",
    ),
    Typology(
        (),
        ("hour",),
        "The time of day stands out.",
        "Compare the time with the payer's usual hours, and look for signs of automation.",
    ),
)

# A signal is omitted from the note if any value in it is null.
_SIGNALS_SQL = (
    "concat('Blended risk score ', format_number(combined_score, 3), ', from a rule score of ', nvl(score, 0), '.')",
    "concat('Checks that fired: ', nullif(array_join(array_distinct(reasons), ', '), ''), '.')",
    "concat('The model gives a report a probability of ', format_number(ml_prob_str, 3), ' (', ml_label, ').')",
    "concat('Ensemble score ', format_number(ensemble_prob, 3), '.')",
    "concat('Feature with the largest effect on the boosted model: ', top_feature, '.')",
    "concat('Payments by this payer in 30 days: ', n_30d, '.')",
    "concat('Paid by this payer in 30 days: ', format_number(amount_30d, 2), '.')",
    "concat('Last review verdict: ', review_flag, '.')",
)
_SUMMARY_SQL = """concat(
    'Payment ', tx_id, nvl(concat(' of ', format_number(amount, 2)), ' of unknown amount'), ' from ', payer_id,
    nvl(concat(' (', trim(customer_name), ')'), ''), ' to ', nvl(beneficiary_id, 'an unknown beneficiary'),
    nvl(concat(' by ', nullif(trim(payment_system), '')), ''), ' at ', left(STRING(ts), 19), '.')"""
_AGREEMENT_SQL = f"""CASE
    WHEN ml_label IS NULL THEN 'The rules alone escalated this payment; the model did not score it.'
    WHEN ml_label = '{STR_REVIEW}' AND nvl(score, 0) <= 0 THEN 'The model alone escalated this payment.'
    WHEN ml_label IN ('{STR_REVIEW}', '{SUSPICIOUS}') THEN 'The rules and the model both find this payment suspicious.'
    ELSE 'The rules escalated this payment although the model finds it ordinary.' END"""
_FINAL_ACTION_SQL = f"""IF(
    review_flag = '{STR}', 'A review has confirmed the suspicion: prepare the suspicious transaction report.',
    'Record a verdict, and prepare a suspicious transaction report if the evidence holds.')"""


def _collect_typology_field(field: str) -> Column:
    def matches(typology: Typology) -> Column:
        matches_reason = arrays_overlap(
            "reasons", lit(list(typology.reasons)).cast("array<string>")
        )
        return matches_reason | col("top_feature").isin(list(typology.features))

    return array_compact(
        array(
            *[
                when(matches(typology), getattr(typology, field))
                for typology in TYPOLOGIES
            ]
        )
    )


def draft_case_notes(case_files: DataFrame) -> DataFrame:
    """Return one draft note per case file, with a column for each section and the full text in ``note``."""
    sections = case_files.select(
        "tx_id",
        "payer_id",
        "combined_score",
        "top_feature",
        expr(_SUMMARY_SQL).alias("summary"),
        array_compact(array(*map(expr, _SIGNALS_SQL))).alias("key_signals"),
        concat_ws(" ", expr(_AGREEMENT_SQL), _collect_typology_field("reading")).alias(
            "interpretation"
        ),
        array_append(_collect_typology_field("action"), expr(_FINAL_ACTION_SQL)).alias(
            "recommended_actions"
        ),
    )
    note_sql = r"""concat_ws('\n',
        summary, '', 'Key signals:', transform(key_signals, signal -> concat('- ', signal)),
        '', 'Interpretation:', interpretation,
        '', 'Recommended actions:',
        transform(recommended_actions, (action, index) -> concat(index + 1, '. ', action)))"""
    return sections.withColumn("note", expr(note_sql))
