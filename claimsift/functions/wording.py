"""Templated notes and recommended actions, used when scoring without a model."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    substring,
    when,
)

from claimsift.functions.text import map_lookup, dollars, first_sentence, concat_text
from claimsift.rulebook import MISSING_DOCUMENTS_PLACEHOLDER, Action
from claimsift.schema import AMOUNT


def recommended_action(
    tier: Column,
    submitted_docs: Column,
    missing_docs: Column,
    actions: Sequence[Action],
) -> Column:
    """Render the recommended action template for the tier.

    Both document lists are string columns. ``missing_docs`` is '' if nothing is missing.
    """

    def render_action(action: Action) -> Column:
        incomplete_text = replace(
            lit(action.if_incomplete), lit(MISSING_DOCUMENTS_PLACEHOLDER), missing_docs
        )
        suffix = when(missing_docs == "", action.if_complete).otherwise(incomplete_text)
        return concat_text(
            f"{action.opening} Documents submitted: ", submitted_docs, ". ", suffix
        )

    return map_lookup(tier, {action.tier: render_action(action) for action in actions})


def note_parts() -> dict[str, Column]:
    """Return the derived columns that ``initial_notes`` requires, keyed by column name."""
    return {
        "amount_text": dollars(col(AMOUNT)),
        "narrative_lead": first_sentence(col("claim_narrative")),
        "police_lead": first_sentence(col("police_report_text")),
    }


def initial_notes() -> Column:
    """Build a four-sentence note from a claim's type, severity and the ``note_parts`` columns."""

    def format_field(
        prefix: str, col_name: str, suffix: Column | str, default: str
    ) -> Column:
        return coalesce(concat_text(prefix, col(col_name), suffix), lit(default))

    def format_excerpt(prefix: str, col_name: str, default: str) -> Column:
        terminator = when(substring(col_name, -1, 1).isin(".", "!", "?"), "").otherwise(
            "."
        )
        return format_field(prefix, col_name, terminator, default)

    return concat_ws(
        " ",
        format_field(
            "The incident is filed as ",
            "incident_type",
            "",
            "The incident has no stated type",
        ),
        format_field(
            "and rated ", "incident_severity", ".", "and its severity is not given."
        ),
        format_field(
            "The claim is for ", "amount_text", " in total.", "No amount is given."
        ),
        format_excerpt(
            "The claimant writes: ", "narrative_lead", "There is no narrative."
        ),
        format_excerpt(
            "The police report reads: ",
            "police_lead",
            "There is no police report text.",
        ),
    )
