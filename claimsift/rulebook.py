"""Business rules for claim triage: fraud rules, tiers, required documents and decisions."""

import json
from dataclasses import dataclass
from decimal import Decimal

LOW = "Low_Standard_Review"
MEDIUM = "Medium_Needs_Review"
HIGH = "High_Escalate"
CRITICAL = "Critical_Fraud_Suspected"

# Workflow status assigned to a scored claim, by tier.
STATUS_BY_TIER = {
    LOW: "Pending_Approval",
    MEDIUM: "Under_Review",
    HIGH: "Escalated",
    CRITICAL: "Fraud_Investigation",
}
TIERS = tuple(STATUS_BY_TIER)

# Status of a claim that has been filed but not yet scored.
PENDING = "Pending"

# Maps each fraud rule's flag column to its audit trail label, in rule order. The first five rules
# are computed from a claim's columns; the last is an assessment of its free-text fields.
RULE_LABELS = {
    "r1_police_missing": "Police report not available",
    "r2_zero_witnesses": "Zero witnesses",
    "r3_high_amount": "High claim amount",
    "r4_no_injury_ambulance": "No injuries but ambulance called",
    "r5_odd_hour": "Odd hour incident",
    "narrative_inconsistent": "Narrative inconsistent",
}
RULE_FLAGS = tuple(RULE_LABELS)
COLUMN_RULE_FLAGS = RULE_FLAGS[:-1]

# The weight of each rule, in rule order.
DEFAULT_WEIGHTS = ("0.25", "0.15", "0.20", "0.15", "0.10", "0.15")

# Documents required for a claim to be complete.
KEY_DOCUMENTS = (
    "Police_Report.pdf",
    "Repair_Estimate.pdf",
    "Medical_Bills.pdf",
    "Witness_Statement.pdf",
    "Damage_Photos.jpg",
    "Vehicle_Registration.pdf",
    "Drivers_License.pdf",
    "Third_Party_Statement.pdf",
)

# Options on the adjuster decision form, and the recommended decision by tier.
APPROVE = "Approve"
REJECT = "Reject"
ESCALATE = "Escalate_To_Senior_Adjuster"
REFER = "Refer_To_Special_Investigations_Unit"
DECISIONS = (APPROVE, REJECT, ESCALATE, REFER)
DECISION_BY_TIER = {LOW: APPROVE, HIGH: ESCALATE, CRITICAL: REFER}

INCIDENT_TYPES = (
    "Multi-vehicle Collision",
    "Single Vehicle Collision",
    "Parked Car",
    "Vehicle Theft",
    "Weather Damage",
)

# Placeholder for the list of missing documents in an action template.
MISSING_DOCUMENTS_PLACEHOLDER = "<missing documents>"


@dataclass(frozen=True)
class Action:
    """Template for a tier's recommended action: opening, submitted documents, then closing text."""

    tier: str
    opening: str
    if_complete: str
    if_incomplete: str


# Default recommended action template for each tier.
DEFAULT_ACTIONS = (
    Action(
        LOW,
        "Claim looks good for processing.",
        "All key documents are present. Recommend approval subject to adjuster review.",
        f"However the following documents are missing: {MISSING_DOCUMENTS_PLACEHOLDER}. "
        "Request from claimant before approving.",
    ),
    Action(
        MEDIUM,
        "Additional review needed.",
        "Schedule adjuster review call with claimant.",
        f"Missing documents: {MISSING_DOCUMENTS_PLACEHOLDER}. Schedule adjuster review call with claimant.",
    ),
    Action(
        HIGH,
        "Escalation required.",
        "Escalate to senior adjuster. Do not process until fully reviewed.",
        f"Missing documents: {MISSING_DOCUMENTS_PLACEHOLDER}. "
        "Escalate to senior adjuster. Do not process until fully reviewed.",
    ),
    Action(
        CRITICAL,
        "Fraud suspected.",
        "Flag for Special Investigations Unit immediately. Suspend all claim processing.",
        "Flag for Special Investigations Unit immediately. Suspend all claim processing.",
    ),
)


@dataclass(frozen=True)
class Rulebook:
    """Scoring configuration. ``version`` is recorded on every claim scored with it.

    Weights and score thresholds are decimals, so a sum of weights compares exactly to a threshold.
    """

    weights: tuple[Decimal, ...] = tuple(map(Decimal, DEFAULT_WEIGHTS))
    critical_score: Decimal = Decimal("0.80")
    high_score: Decimal = Decimal("0.60")
    medium_score: Decimal = Decimal("0.30")
    high_amount: float = 70000.0
    medium_amount: float = 25000.0
    odd_hours: tuple[int, int] = (0, 5)
    key_documents: tuple[str, ...] = KEY_DOCUMENTS
    actions: tuple[Action, ...] = DEFAULT_ACTIONS
    version: str = "v1.0"

    def __post_init__(self) -> None:
        if len(self.weights) != len(RULE_FLAGS):
            raise ValueError(
                f"expected {len(RULE_FLAGS)} weights, got {len(self.weights)}"
            )
        if min(self.weights) < 0:
            raise ValueError(
                "weights must not be negative: a fired rule never lowers the score"
            )
        if sorted(action.tier for action in self.actions) != sorted(TIERS):
            raise ValueError(f"expected one action for each of {', '.join(TIERS)}")

    @classmethod
    def from_json(cls, text: str) -> "Rulebook":
        """Parse a JSON object of field overrides, which must include a non-default ``version``."""
        overrides = json.loads(text, parse_float=Decimal)
        if overrides.get("version", cls.version) == cls.version:
            raise ValueError(
                f"a changed rulebook needs a version other than {cls.version}"
            )
        for key in overrides.keys() & {"weights", "odd_hours", "key_documents"}:
            overrides[key] = tuple(overrides[key])
        for key in overrides.keys() & {"high_amount", "medium_amount"}:
            overrides[key] = float(overrides[key])
        if "actions" in overrides:
            overrides["actions"] = tuple(
                Action(**action) for action in overrides["actions"]
            )
        return cls(**overrides)


DEFAULT_RULEBOOK = Rulebook()
