"""DuckDB SQL equivalents of the rule backtests."""

from claimsift.queries.shared_sql import TRIAGED_BY_CUES

_LABELLED_CLAIMS = f"(FROM {TRIAGED_BY_CUES} WHERE fraud_reported IN ('Y', 'N'))"

RULE_FIRING_RATES = f"""
    WITH rates AS (
        SELECT date_trunc('month', incident_date)::DATE AS incident_month, rule_no,
            count(*) AS claim_count, count(*) FILTER (flags[rule_no]) AS fired_count,
            count(*) FILTER (flags[rule_no] AND list_sum(flags::INT[]) = 1) AS alone_count,
            fired_count / claim_count AS fired_rate
        FROM {TRIAGED_BY_CUES}, range(1, 7) AS rules(rule_no) GROUP BY incident_month, rule_no)
    SELECT rates.*, earlier.fired_rate AS previous_rate
    FROM rates LEFT JOIN rates earlier ON earlier.rule_no = rates.rule_no
        AND earlier.incident_month = rates.incident_month - INTERVAL 1 MONTH"""

RULE_COMBINATIONS = f"""
    SELECT array_to_string(flags::INT[], '') AS rule_pattern, new_score AS ai_fraud_score,
        count(*) AS claim_count, count(*) FILTER (fraud_reported IN ('Y', 'N')) AS labelled_count,
        count(*) FILTER (fraud_reported = 'Y') AS fraud_count,
        fraud_count / nullif(labelled_count, 0) AS fraud_rate,
        fraud_rate / (
            SELECT nullif(avg((fraud_reported = 'Y')::INT), 0)
            FROM claims WHERE fraud_reported IN ('Y', 'N')) AS lift
    FROM {TRIAGED_BY_CUES} GROUP BY flags, new_score"""

SCORE_THRESHOLD_SWEEP = f"""
    SELECT threshold_pct,
        count(*) FILTER (points >= threshold_pct AND fraud_reported = 'Y') AS true_pos,
        count(*) FILTER (points >= threshold_pct AND fraud_reported = 'N') AS false_pos,
        count(*) FILTER (points < threshold_pct AND fraud_reported = 'Y') AS false_neg,
        count(*) FILTER (points < threshold_pct AND fraud_reported = 'N') AS true_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
        true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
        coalesce(sum(total_claim_amount_usd)
            FILTER (points >= threshold_pct AND fraud_reported = 'Y'), 0) AS caught_amount_usd
    FROM range(0, 101, 5) AS cutoffs(threshold_pct) LEFT JOIN {_LABELLED_CLAIMS} ON true
    GROUP BY threshold_pct"""

RULE_SCENARIO_IMPACT = f"""
    WITH rescored AS (
        SELECT *, total_claim_amount_usd AS amount,
            least(1, weight_r1 * flags[1]::INT + weight_r2 * flags[2]::INT
                + if(amount > high_amount, weight_r3, 0) + weight_r4 * flags[4]::INT
                + weight_r5 * flags[5]::INT + weight_r6 * flags[6]::INT) AS score
        FROM {TRIAGED_BY_CUES}, rule_scenarios)
    SELECT scenario_id, new_tier AS current_tier,
        CASE WHEN score >= critical_score THEN 'Critical_Fraud_Suspected'
            WHEN score >= high_score OR amount > high_amount THEN 'High_Escalate'
            WHEN score >= medium_score OR amount >= medium_amount THEN 'Medium_Needs_Review'
            ELSE 'Low_Standard_Review' END AS scenario_tier,
        scenario_name, count(*) AS claim_count,
        count(*) FILTER (fraud_reported = 'Y') AS fraud_count,
        coalesce(sum(amount), 0) AS total_value_usd
    FROM rescored GROUP BY ALL"""

RESCORE_HISTORY = f"""
    SELECT ai_prompt_version AS old_version, ai_triage_category AS old_tier, new_tier,
        count(*) AS claim_count,
        count(*) FILTER (new_score - ai_fraud_score > 0.005) AS raised_count,
        count(*) FILTER (ai_fraud_score - new_score > 0.005) AS lowered_count,
        avg(ai_fraud_score) AS avg_old_score, avg(new_score) AS avg_new_score,
        count(adjuster_final_decision) AS decided_count
    FROM {TRIAGED_BY_CUES}
    WHERE ai_fraud_score IS NOT NULL AND ai_prompt_version IS DISTINCT FROM 'v1.0' GROUP BY ALL"""

TRIAGE_RATES_BY_GROUP = f"""
    WITH triaged AS MATERIALIZED (
        SELECT *, (new_tier IN ('High_Escalate', 'Critical_Fraud_Suspected'))::INT AS escalated
        FROM {TRIAGED_BY_CUES})
    SELECT attribute, group_value, count(*) AS claim_count, avg(escalated) AS escalated_rate,
        escalated_rate / (SELECT nullif(avg(escalated), 0) FROM triaged) AS rate_ratio,
        avg(escalated) FILTER (fraud_reported = 'N') AS false_alarm_rate
    FROM (
        SELECT escalated, fraud_reported,
            unnest(['insured_sex', 'insured_education_level', 'policy_state', 'age_band'])
                AS attribute,
            unnest([insured_sex, insured_education_level, policy_state,
                (floor(age / 10)::BIGINT * 10)::VARCHAR]) AS group_value
        FROM triaged)
    GROUP BY attribute, group_value"""

# Isotonic regression via the max-min formula: among intervals containing a score, take the minimum
# mean for each interval start, then the maximum of those minimums.
CALIBRATE_FRAUD_SCORE = f"""
    WITH levels AS MATERIALIZED (
        SELECT points AS score_pct, count(*) AS labelled_count,
            count(*) FILTER (fraud_reported = 'Y') AS fraud_count
        FROM {_LABELLED_CLAIMS} GROUP BY points),
    stretches AS (
        SELECT low.score_pct AS start_pct, high.score_pct AS end_pct,
            sum(inside.fraud_count) / sum(inside.labelled_count) AS mean
        FROM levels low, levels high, levels inside
        WHERE inside.score_pct BETWEEN low.score_pct AND high.score_pct GROUP BY ALL)
    SELECT score_pct, labelled_count, fraud_count, max(smallest) AS fraud_probability
    FROM (
        SELECT levels.*, start_pct, min(mean) AS smallest
        FROM levels JOIN stretches ON score_pct BETWEEN start_pct AND end_pct GROUP BY ALL)
    GROUP BY ALL"""
