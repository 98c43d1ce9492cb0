-- The edges of each source, by type of target.
SELECT source, @count(starts_with(target, 'charge#')) AS charges, @count(starts_with(target, 'boleto#')) AS slips,
       @count(starts_with(target, 'pix#')) AS pixs, count(*) AS edges
FROM load_edges GROUP BY ALL
