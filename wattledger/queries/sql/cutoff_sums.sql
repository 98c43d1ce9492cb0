-- The revenue of the legacy and corrected events in every observed month, and of the candidate in its one month.
WITH dated AS (
    SELECT * REPLACE (@month(accrual_month) AS accrual_month) FROM (
        SELECT unnest(['corrected', 'candidate']) AS version, * FROM cutoff_payment_events
        UNION ALL BY NAME SELECT unnest(['legacy', 'original']) AS version, * FROM legacy_payment_events
    )
), calendar AS (
    SELECT version, accrual_month AS cut_off FROM dated WHERE version <> 'candidate'
    UNION SELECT 'candidate', DATE '2025-03-01'
), flagged AS (
    SELECT *, CAST(cut_off - INTERVAL 2 MONTH AS DATE) AS report_month, accrual_month = report_month AS own,
           own AND cash_month < cut_off AS is_current, NOT own AND cash_month = cut_off - INTERVAL 1 MONTH AS is_prior
    FROM dated JOIN calendar USING (version) WHERE accrual_month <= report_month
)
SELECT version, generator, plant, utility, report_month,
       @total(if(own AND issue_month < cut_off, gross, 0)) AS billed_current,
       @total(if(NOT own AND issue_month = cut_off - INTERVAL 1 MONTH, gross, 0)) AS billed_prior,
       @total(if(is_current, settled, 0)) AS settled_current, @total(if(is_prior, settled, 0)) AS settled_prior,
       @total(if(is_current, net_paid, 0)) AS net_paid_current, @total(if(is_prior, net_paid, 0)) AS net_paid_prior,
       @total(if(is_current, penalties, 0)) AS penalties_current, @total(if(is_prior, penalties, 0)) AS penalties_prior,
       @total(if(is_current, credits, 0)) AS credits_current, @total(if(is_prior, credits, 0)) AS credits_prior,
       settled_current + settled_prior AS revenue, penalties_current + penalties_prior AS penalties,
       credits_current + credits_prior AS credits_paid,
       @total(if(own AND issue_month IS NOT NULL, gross, 0)) AS billed_ever
FROM flagged GROUP BY version, generator, plant, utility, report_month
