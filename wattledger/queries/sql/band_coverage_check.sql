SELECT generator, plant, utility, accrual_month, performance, closed, bands
FROM dated_band_matches WHERE as_of = DATE 'infinity' AND bands <> 1
