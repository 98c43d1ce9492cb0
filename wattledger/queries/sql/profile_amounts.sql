SELECT entity, grouping(status) = 1 AS is_total, status, count(*) AS row_count, @count(amount IS NULL) AS null_amounts,
       round(min(amount), 2) AS min_amount, @two_place_mean(amount) AS mean_amount,
       round(max(amount), 2) AS max_amount, round(sum(amount), 2) AS total_amount
FROM finance_records GROUP BY GROUPING SETS ((entity, status), (entity))
