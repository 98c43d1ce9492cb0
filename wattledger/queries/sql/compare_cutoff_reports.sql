WITH sides AS (
    SELECT version, (generator, plant, utility, report_month) AS key, count(*) AS n, max(billed_current) AS billed,
           max(settled_current) AS settled, max(penalties_current) AS penalties, max(generator_payout) AS payout,
           max(performance) AS performance
    FROM cutoff_reports GROUP BY ALL
)
SELECT key[1] AS generator, key[2] AS plant, key[3] AS utility, key[4] AS report_month,
       coalesce(l.n, 0) AS legacy_rows, coalesce(c.n, 0) AS corrected_rows,
       l.billed AS legacy_billed, c.billed AS corrected_billed, c.billed - l.billed AS billed_change,
       l.settled AS legacy_settled, c.settled AS corrected_settled, c.settled - l.settled AS settled_change,
       l.penalties AS legacy_penalties, c.penalties AS corrected_penalties,
       c.penalties - l.penalties AS penalties_change,
       l.payout AS legacy_payout, c.payout AS corrected_payout, c.payout - l.payout AS payout_change,
       l.performance AS legacy_performance, c.performance AS corrected_performance
FROM (SELECT * FROM sides WHERE version = 'legacy') l
FULL JOIN (SELECT * FROM sides WHERE version = 'corrected') c USING (key)
