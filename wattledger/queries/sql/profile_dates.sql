WITH parsed AS (
    SELECT *,
           column_name IN ('create_at', 'cancelled_at', 'ingestion_time', 'update_time', 'billing_payment_date')
               AS timed,
           if(timed, @time(cell), CAST(@date(cell) AS TIMESTAMP)) AS moment
    FROM raw_cells
    WHERE regexp_matches(column_name, '^(mes_.*|data_.*|.*_date|.*_time|reference_month|create_at|cancelled_at)$')
), timelines AS (
    SELECT 'finance_billings' AS table_name, create_at, ingestion_time, cancelled_at, billing_payment_date
    FROM cleaned_billings
    UNION ALL SELECT 'finance_charges', create_at, ingestion_time, cancelled_at, NULL FROM cleaned_charges
    UNION ALL SELECT 'finance_boletos', create_at, ingestion_time, NULL, NULL FROM cleaned_bank_slips
    UNION ALL SELECT 'finance_pixs', create_at, ingestion_time, NULL, NULL FROM cleaned_instant_payments
    UNION ALL SELECT 'finance_relations', create_at, ingestion_time, NULL, NULL FROM cleaned_edges
), early AS (
    SELECT table_name, column_name, @count(moment < create_at) AS before_creation
    FROM timelines
        UNPIVOT INCLUDE NULLS (moment FOR column_name IN (ingestion_time, cancelled_at, billing_payment_date))
    GROUP BY ALL
)
SELECT table_name, column_name, @count(@text(cell) IS NULL) AS missing,
       @count(@text(cell) IS NOT NULL AND moment IS NULL) AS unreadable, count(moment) AS readable,
       min(moment) AS earliest, max(moment) AS latest, before_creation
FROM parsed LEFT JOIN early USING (table_name, column_name) GROUP BY ALL
