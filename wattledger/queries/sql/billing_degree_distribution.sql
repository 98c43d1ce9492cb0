SELECT charges, slips, pixs, edges, count(*) AS billings FROM source_degrees GROUP BY ALL
