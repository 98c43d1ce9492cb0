SELECT billing_id,
       CASE WHEN o.as_of IS NULL THEN 'inserted' WHEN n._ingested_at IS NULL THEN 'removed'
            WHEN n._ingested_at >= TIMESTAMP '2025-06-02' THEN 'updated' ELSE 'unchanged' END AS action,
       o.status AS old_status, n.status, n.amount, n.billing_paid_total, n._ingested_at
FROM (SELECT * FROM dated_billings WHERE as_of = DATE '2025-06-01') o
FULL JOIN load_billings n USING (billing_id)
