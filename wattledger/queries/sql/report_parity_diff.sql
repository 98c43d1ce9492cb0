WITH corrected AS (SELECT * FROM cutoff_report_corrected WHERE report_month = DATE '2025-01-01')
SELECT 'corrected_only' AS side, * FROM (FROM corrected EXCEPT FROM cutoff_report_candidate)
UNION ALL
SELECT 'candidate_only', * FROM (FROM cutoff_report_candidate EXCEPT FROM corrected)
